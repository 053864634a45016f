"""Near copies, languages, secrets and packing, on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import string
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from peoplemart.llm import language, near_text, packing, secrets
from peoplemart.llm.darts import dart_signatures
from peoplemart.llm.shingles import shingle_hashes
from peoplemart.llm.sources import read_corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, tokens string"


def documents(spark, texts, first=0):
    """Rows with columns whose names clash with those that the operators add."""
    return spark.createDataFrame([(first + i, t, None, None, None, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}


def test_shingles_do_not_depend_on_the_other_texts():
    texts = ["One two three four five six", "", None, "one, TWO three", "é ü one two three four five six"]
    hashes, owner = shingle_hashes(texts)
    for i, text in enumerate(texts):
        assert (hashes[owner == i] == shingle_hashes([text])[0]).all()
    assert np.bincount(owner, minlength=5).tolist() == [2, 0, 0, 1, 4]
    assert hashes[0] == hashes[owner == 4][2]


def test_long_texts_are_hashed_in_pieces():
    text = " ".join(words(1, 900_000)) + " é" * 10
    hashes, owner = shingle_hashes(["a b", text, None, "x"])
    assert np.bincount(owner).tolist() == [1, 900_010 - 4, 0, 1]
    middle = text[2_097_000 // 6 * 6:][:600]  # around the place where the text is cut
    assert np.isin(shingle_hashes([middle])[0], hashes).all()


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 2**63, 300, dtype=np.uint64)
    a, b = rng.uniform(0, 3, 300), rng.uniform(0, 3, 300)
    a[200:], b[:80] = 0, 0
    use = [np.flatnonzero(w) for w in (a, b)]
    signature, there = dart_signatures(np.concatenate([elements[u] for u in use]),
                                       np.concatenate([a[use[0]], b[use[1]]]),
                                       np.repeat([0, 1], [len(u) for u in use]), 3, 4000)
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert there.tolist() == [True, True, False]
    assert (signature[0] == signature[1]).mean() == pytest.approx(similarity, abs=0.04)


def test_near_copies_match_all_pairs(spark):
    base = [words(k, 120) for k in range(12)]
    texts = [" ".join(b) for b in base]
    for k, b in enumerate(base):
        for edits in (1, 2, 4, 9):
            changed = list(b)
            for at in random.Random(k * 10 + edits).sample(range(len(b)), edits):
                changed[at] = "edited"
            texts.append(" ".join(changed))
    texts += [texts[0]] * 30 + [None, None, "", "!?", "two words", "two words"]
    found = {r["doc_id"]: r for r in near_text.near_duplicates(documents(spark, texts)).collect()}
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if not any(c.isalpha() for c in texts[i] or "") or not any(c.isalpha() for c in texts[j] or ""):
            continue
        x, y = shingles(texts[i]), shingles(texts[j])
        if len(x & y) >= 0.8 * len(x | y):
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    assert {i: r["class_id"] for i, r in found.items()} == dict(enumerate(root))
    assert all(r["kept"] == (i == r["class_id"]) for i, r in found.items())


def edited(text, count, seed):
    changed, rng = list(text), random.Random(seed)
    for at in rng.sample(range(len(text)), count):
        changed[at] = f"edit{rng.random()}"
    return " ".join(changed)


def test_edits_are_found_through_an_original_with_a_middle_id(spark):
    original = words(5, 400)
    texts = [edited(original, 8, k) for k in range(700)]
    texts[350] = " ".join(original)
    near = [len(shingles(t) & shingles(texts[350])) >= 0.8 * len(shingles(t) | shingles(texts[350])) for t in texts]
    rows = near_text.near_duplicates(documents(spark, texts)).collect()
    assert all(near) and {r["class_id"] for r in rows} == {0}


def test_repeated_ids_lose_no_text_and_leave_no_copy(spark):
    v, w, z = (" ".join(words(k, 60)) for k in range(3))
    rows = [(1, w), (1, w), (2, v), (2, w), (3, v), (1, z), (4, z + " more"), (None, w), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(3)
    found = sorted(map(str, ((r["doc_id"], r["class_id"], r["kept"]) for r in near_text.near_duplicates(docs).collect())))
    assert found == sorted(map(str, [(1, 1, True), (1, 1, False), (2, 1, False), (2, 2, True), (3, 2, False), (1, 1, True),
                                     (4, 1, False), (None, None, True), (5, 5, True), (5, 5, True)]))
    kept = sorted(((r["doc_id"], r["text"]) for r in near_text.without_near_copies(docs).collect()), key=str)
    assert kept == sorted([(1, w), (2, v), (1, z), (None, w), (5, None), (5, None)], key=str)


def test_texts_with_common_passages_are_not_all_compared(spark, monkeypatch):
    """300 texts share two thirds of their words; 30 of them have a near copy that leads no band."""
    monkeypatch.setattr(near_text, "_BLOCK", 32)
    compared = []
    deal = near_text.rare_shingles
    monkeypatch.setattr(near_text, "rare_shingles", lambda *a: compared.append(deal(*a)) or compared[0])
    common, texts = words(1, 200), []
    for k in range(300):
        own = words(1000 + k, 60)
        texts.append(" ".join(common + own))
        if k % 10 == 0:
            texts.append(" ".join(common + own[:-4] + words(5000 + k, 4)))
    found = {r["doc_id"]: r["class_id"] for r in near_text.near_duplicates(documents(spark, texts)).collect()}
    sets = [shingles(t) for t in texts]
    copies = {i + 1: i for i in range(len(texts) - 1) if len(sets[i] & sets[i + 1]) >= 0.8 * len(sets[i] | sets[i + 1])}
    assert len(copies) == 30 and found == {i: copies.get(i, i) for i in range(len(texts))}
    sharing = Counter(band for row in compared[0].collect() for band in row["bands"])
    assert max(sharing.values()) <= 2 * 32


def test_texts_that_differ_in_how_often_a_line_repeats_are_near_copies(spark):
    texts = []
    for k in range(12):
        body, line = words(k, 500), words(100 + k, 30)
        texts += [" ".join(body + line), " ".join(body + line * 30)]
    rows = near_text.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: i - i % 2 for i in range(24)}


def test_shared_counts_match_sets():
    rng = np.random.default_rng(2)
    sets = [rng.choice(9000, n, replace=False) for n in (1, 400, 3000, 8000)]
    shared = near_text.shared_counts(sets)
    assert all(shared[i, j] == len(np.intersect1d(sets[i], sets[j])) for i, j in itertools.permutations(range(4), 2))


def test_no_documents(spark):
    none = documents(spark, []).cache()
    assert near_text.near_duplicates(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert language.identify_languages(none, language.learn_filters(none)).count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    known = {r["doc_id"]: r["lang"] for r in read_corpus(spark, folder, "documents").collect()}
    rows = [r for r in language.document_languages(spark, folder).collect() if r["held_out"]]
    right = sum(r["lang_pred"] == known[r["doc_id"]] for r in rows)
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in rows)
    assert right >= 0.98 * len(rows) > 0


def test_texts_without_letters_have_no_language(spark, data_dir):
    filters = language.learn_filters(read_corpus(spark, os.path.join(data_dir, "sf0.001"), "documents"))
    odd = documents(spark, [None, "", "12 %&", "a", "ж" * 50])
    rows = language.identify_languages(odd, filters).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in rows] == [True, True, True, False, False]
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_more_than_64_languages():
    contained = {f"l{k:03}": np.arange(k * 100, k * 100 + 50, dtype=np.uint64) for k in range(70)}
    filters = language.build_filters(contained, 1 << 20)
    masks = filters.masks(np.array([6901], np.uint64))
    assert masks[0, 1] >> np.uint64(5) & np.uint64(1)


# Made-up credentials.
RANDOM_TOKENS = [hashlib.sha256(str(k).encode()).hexdigest()[:40].upper() for k in range(200)]


def test_random_tokens_are_told_from_ordinary_ones(spark):
    ordinary = [f"see-the-{a}-{b}-page-2024" for a, b in itertools.product(
        ("long", "short", "little", "simple", "final"), ("article", "summary", "overview", "history"))]
    texts = [f"and {t} is" for t in RANDOM_TOKENS] + [f"and {t} is" for t in ordinary] + [
        "Donaudampfschifffahrtsgesellschaft", "1234567890123456789012", None]
    rows = secrets.find_secrets(documents(spark, texts)).collect()
    hits = [[s["kind"] for s in r["secret_spans"]] for r in sorted(rows, key=lambda r: r["doc_id"])]
    assert sum(h == ["random"] for h in hits[:200]) >= 195
    assert not any(hits[200:])


def test_a_random_token_is_found_without_others_like_it(spark, data_dir):
    # Made-up credentials, one of each encoding and length.
    rng = random.Random(4)
    tokens = ["".join(rng.choices(alphabet, k=n)) for alphabet in secrets.ENCODINGS.values() for n in (22, 32, 64)]
    docs = read_corpus(spark, os.path.join(data_dir, "sf0.001"), "documents").select("text")
    ordinary = secrets.learn_ordinary_text(docs)
    missed = [t for t in tokens if not ordinary.excludes(t, secrets.encoding_of(t))]
    assert not missed
    for token in tokens[-3:]:
        row = secrets.find_secrets(documents(spark, [f"and {token} is", "some ordinary text"])).first()
        assert [s["kind"] for s in row["secret_spans"]] == ["random"]


def test_known_formats_and_redaction(spark):
    text = ('é PASSWORD = "hunter22", token=ab, api-key, AKIA' + "Q7" * 8 + " " + "0a" * 12 + " end")
    row = secrets.find_secrets(documents(spark, [text]), redact=True).select("secret_spans", "text").first()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in row[0]] == [
        ("assign", 'PASSWORD = "hunter22'), ("access", "AKIA" + "Q7" * 8), ("hex", "0a" * 12)]
    assert row[1] == 'é [assign]", token=ab, api-key, [access] [hex] end'


def plain_spans(text):
    """Spans of the known formats, read off their patterns one by one."""
    assign = r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    found = [("assign", m.start(), m.end()) for m in re.finditer(f"(?ai:{assign})", text) if len(m[1]) >= 6]
    for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)):
        found += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if m.end() - m.start() >= least]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_known_spans_of_all_documents_match_the_plain_patterns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    texts = {r["doc_id"]: r["text"] or "" for r in read_corpus(spark, folder, "documents").collect()}
    total = 0
    for r in secrets.document_secrets(spark, folder).collect():
        known = plain_spans(texts[r["doc_id"]])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in known)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in secrets.KINDS[:3]] == [sum(k == kind for k, *_ in known) for kind in secrets.KINDS[:3]]
        assert [s for s in r["spans"].split(",") if s and not s.startswith("random")] == [s for s in listed.split(",") if s]
        total += len(known)
    assert total > 20


def test_random_keys_behind_equals_signs_and_of_letters_only(spark, data_dir):
    # Made-up credentials.
    rng = random.Random(9)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(60)]
    letters = ["".join(rng.choices(string.ascii_uppercase, k=28)) for _ in range(60)]
    texts = [form.format(key) for key, form in zip(keys, itertools.cycle(["session_id={}", "KEY={}==", "http://a.example/?sig={}&b=c"]))]
    folder = os.path.join(data_dir, "sf0.001")
    corpus = read_corpus(spark, folder, "documents").select("text")
    found = secrets.find_secrets(corpus.unionByName(spark.createDataFrame([(t,) for t in texts + letters], "text string"))).collect()
    hits = {r["text"]: [r["text"][s["start"]:s["end"]] for s in r["secret_spans"] if s["kind"] == "random"] for r in found}
    assert sum(hits[t] == [key] for t, key in zip(texts, keys)) >= 59
    assert sum(hits[t] == [t] for t in letters) >= 58


def test_the_randomness_tests_alone_tell_words_from_keys(spark, data_dir):
    # Made-up page names and credentials.
    docs = read_corpus(spark, os.path.join(data_dir, "sf0.01"), "documents").select("text")
    ordinary = secrets.learn_ordinary_text(docs)
    words = sorted({w for r in docs.limit(200).collect() for w in re.findall("[a-z]{3,9}", r["text"] or "")})
    rng = random.Random(2)
    slugs = ["-".join(rng.choices(words, k=6)) for _ in range(300)]
    alphabet = secrets.ENCODINGS["base64url"]
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    passed = [sum(secrets.randomness(t, ordinary.alphabets["base64url"]) >= secrets.LEAST_RANDOMNESS for t in tokens)
              for tokens in (slugs, keys)]
    assert passed[0] <= 15 and passed[1] >= 295


def test_a_text_of_many_checksums_takes_seconds():
    # Made-up checksums.
    text = " ".join(hashlib.sha256(str(k).encode()).hexdigest() for k in range(100_000))
    start = time.perf_counter()
    known, rest = secrets._candidates(text)
    assert len(known) == 100_000 and not rest
    assert secrets.redacted(text, known) == " ".join(["[hex]"] * 100_000)
    assert time.perf_counter() - start < 10


def test_packing_is_a_round_trip(spark):
    texts = ["one two", None, "", "  spaces \n\n and <|endoftext|> ", "a <|endoftext|> b", "größer 漢字 🙂", " " * 1_000_000 + "x",
             "a" + "\n" * 1_000_000 + " b"] + [
        " ".join(words(k, 10 + 37 * k)) for k in range(60)]
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack_documents(documents(spark, texts).repartition(2)).collect()
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    read, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(read.setdefault(r["doc_id"], [])) and r["length"] == len(ids)
        read[r["doc_id"]] += ids
    for i, text in enumerate(texts):
        assert read[i] == reference.encode(text or "", add_special_tokens=False).ids + [1]
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 2048 and (n & (n - 1)) == 0 for n in ends.values())


def test_packed_sequences_cost_about_the_same():
    lengths = [random.Random(k).randint(20, 1500) for k in range(2000)]
    placed, left, sequences = packing.pack(lengths)
    cost = np.zeros(sequences)
    for _, _, length, sequence, _ in placed:
        cost[sequence] += packing.attention_cost(length)
    assert sum(n for _, _, n in left) < 2048
    assert cost.std() < 0.1 * cost.mean()
