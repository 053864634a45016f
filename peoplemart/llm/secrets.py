"""Secrets in texts: known formats, and tokens that a battery of tests finds random."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from peoplemart.llm.sources import read_corpus

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
SPAN = StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType())
FALSE_DISCOVERIES = 0.05  # accepted chance that any ordinary token is reported as random
LEAST_RANDOMNESS = 0.001  # p-value under which a token is not random; so many random ones are lost

_WORDS = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")  # an equals sign is padding or stands before a value
_JOINT = re.compile(r"[+/_-]+")
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets of the encodings that random bytes are written in, the narrowest first.
ENCODINGS = {"hex": _DIGITS + "abcdef", "hex_upper": _DIGITS + "ABCDEF", "base32": _LOWER.upper() + "234567",
             "base36": _DIGITS + _LOWER, "base36_upper": _DIGITS + _LOWER.upper(),
             "base64": _LOWER.upper() + _LOWER + _DIGITS + "+/", "base64url": _LOWER.upper() + _LOWER + _DIGITS + "-_"}
#: Letters and digits by number; whatever separates words is 0, in tokens as in running text.
_SYMBOLS = 63
_SYMBOL_OF = np.zeros(256, np.int64)
_SYMBOL_OF[np.frombuffer((_DIGITS + _LOWER + _LOWER.upper()).encode(), np.uint8)] = np.arange(1, _SYMBOLS)


def encoding_of(token: str) -> str | None:
    """The narrowest encoding that has all characters; None for numbers."""
    if not any(c.isalpha() for c in token):
        return None
    characters = set(token)
    return next((name for name, alphabet in ENCODINGS.items() if characters <= set(alphabet)), None)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str, alphabet: str) -> float:
    """A p-value for the token being random characters of the alphabet.

    The alphabet lists the characters of ordinary text first, the frequent
    before the rare, so whatever words are made of crowds at its beginning.
    Three tests look for that: chi-squared for equal use of the alphabet, in as
    many parts as leave five characters in each; the number of runs in its upper and
    lower half; and the correlation of neighbouring characters.  The smallest
    p-value counts, corrected for being the smallest of three.
    """
    places = np.array([alphabet.index(c) for c in token])
    n, size = len(places), len(alphabet)

    parts = max(2, min(size, n // 5))
    part_of = np.arange(size) * parts // size
    expected = n * np.bincount(part_of, minlength=parts) / size
    chi = ((np.bincount(part_of[places], minlength=parts) - expected) ** 2 / expected).sum()
    free = parts - 1
    # The cube root of chi-squared is close to normal.
    z = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    uniform = math.erfc(z / math.sqrt(2)) / 2

    upper = places >= size / 2
    ups, downs = int(upper.sum()), int(n - upper.sum())
    runs = 1 + int((upper[1:] != upper[:-1]).sum())
    mean = 1 + 2 * ups * downs / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    alternating = _two_sided((runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0

    centred = places - places.mean()
    total = float((centred ** 2).sum())
    serial = _two_sided(float((centred[1:] * centred[:-1]).sum()) / total * math.sqrt(n)) if total else 0.0
    return 1 - (1 - min(uniform, alternating, serial)) ** 3


def known_secrets(text: str, tokens: list[re.Match]) -> list[tuple[str, int, int]]:
    """Spans of the known formats.  ``tokens`` are the text's long tokens, which hold the last two."""
    lower = text.lower()
    found = []
    if any(word in lower for word in _WORDS):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        found += [(kind, m.start(), m.end()) for t in tokens for m in pattern.finditer(text, t.start(), t.end())]
    return found


def _candidates(text: str) -> tuple[list, list]:
    """Known spans by start, and (start, end, token, encoding) of other tokens with an encoding."""
    tokens = list(_TOKEN.finditer(text))
    known, rest, at, reached = sorted(known_secrets(text, tokens), key=lambda s: (s[1], KINDS.index(s[0]))), [], 0, 0
    for match in tokens:
        start, end = match.span()
        # Spans are passed once; ``reached`` is where those that start before the token's end end.
        while at < len(known) and known[at][1] < end:
            reached, at = max(reached, known[at][2]), at + 1
        encoding = encoding_of(match[0]) if reached <= start else None
        if encoding:
            rest.append((start, end, match[0], encoding))
    return known, rest


def _symbols(text: str) -> np.ndarray:
    return _SYMBOL_OF[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]


def _words_of(token: re.Match) -> str:
    """The words and numbers of a long token that joins nothing else; empty for any other token."""
    parts = [part for part in _JOINT.split(token[0]) if part]
    ordinary = all(part.isdigit() or part.isalpha() and part in (part.lower(), part.upper(), part.capitalize())
                   for part in parts)
    return " ".join(parts) if ordinary else " "


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often symbols follow each other in words and numbers; the last count is that of long tokens."""
    total = np.zeros(_SYMBOLS ** 2 + 1, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            words, tokens = _TOKEN.subn(_words_of, text or "")
            symbols = _symbols(f" {words} ")
            total[:-1] += np.bincount(symbols[:-1] * _SYMBOLS + symbols[1:], minlength=_SYMBOLS ** 2)
            total[-1] += tokens
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])


@dataclass
class OrdinaryText:
    """How likely characters follow each other in the running text of a corpus.

    ``alphabets`` has the characters of every encoding, the most frequent
    first.  ``log_chances`` is the logarithm of each symbol's chance after another,
    ``limit`` how much more likely a token must be as random characters, as a
    logarithm, to be told from ordinary text.
    """
    alphabets: dict[str, str]
    log_chances: np.ndarray
    limit: float

    def is_random(self, token: str, encoding: str) -> bool:
        """Whether the token passes the tests for random characters and is too unlikely as text."""
        return randomness(token, self.alphabets[encoding]) >= LEAST_RANDOMNESS and self.excludes(token, encoding)

    def excludes(self, token: str, encoding: str) -> bool:
        """Whether the token is too unlikely as ordinary text."""
        symbols, size = _symbols(token), len(ENCODINGS[encoding])
        as_random = np.where(symbols > 0, 1, size - sum(map(str.isalnum, ENCODINGS[encoding]))) / size
        as_text = self.log_chances[np.append(0, symbols[:-1]), symbols]
        return float(np.log(as_random).sum() - as_text.sum()) >= self.limit


def learn_ordinary_text(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> OrdinaryText:
    """Learn from all documents what ordinary text looks like; long tokens count if they only join words.

    Ordinary text is more likely as random characters than as text by a
    factor of x with a chance of at most 1/x.  The limit is the number of long
    tokens over ``false_discoveries``, so the chance that any ordinary token
    passes it stays under that.  A random token is far beyond it by itself,
    whatever other tokens there are.
    """
    counts = np.zeros(_SYMBOLS ** 2 + 1)
    for pair, n in (docs.select("text").mapInArrow(_counted, "pair long, n long")
                    .groupBy("pair").agg(F.sum("n")).collect()):
        counts[pair] = n
    pairs = counts[:-1].reshape(_SYMBOLS, _SYMBOLS)
    single = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * _SYMBOLS)
    following = (pairs + single) / (pairs.sum(axis=1, keepdims=True) + 1)
    # Tokens join words and numbers more freely than running text does.
    alphabets = {name: "".join(sorted(alphabet, key=lambda c: (-single[_symbols(c)[0]], c)))
                 for name, alphabet in ENCODINGS.items()}
    return OrdinaryText(alphabets, np.log(0.9 * following + 0.1 * single), math.log(max(counts[-1], 1) / false_discoveries))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _with_spans(ordinary: OrdinaryText, redact: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts, spans = batch.column("text").to_pylist(), []
            for row, text in enumerate(texts):
                known, rest = _candidates(text or "")
                known += [("random", start, end) for start, end, token, encoding in rest
                          if ordinary.is_random(token, encoding)]
                known.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                if redact and known:
                    texts[row] = redacted(text, known)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in known])
            columns = dict(zip(batch.schema.names, batch.columns))
            if redact:
                columns["text"] = pa.array(texts, batch.schema.field("text").type)
            yield pa.RecordBatch.from_pydict({**columns, "secret_spans": pa.array(spans, kind)})
    return scan


def find_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES, redact: bool = False) -> DataFrame:
    """``docs`` with ``secret_spans``: kind, start and end (exclusive, in characters), by start.

    Three kinds have known formats: values assigned to names such as
    ``password``, access keys, and long hexadecimal numbers.  The fourth,
    ``random``, is any other token of 20 or more characters, letters alone
    included, whose characters look drawn at random from an encoding and
    unlike the documents' ordinary text.  With ``redact`` the spans are
    replaced in ``text`` by their kinds; their places are those in the text as it was.
    A null text has no spans and stays null.  A column named
    ``secret_spans`` is replaced.
    """
    docs = docs.drop("secret_spans")
    schema = StructType(list(docs.schema.fields)).add("secret_spans", ArrayType(SPAN))
    return docs.mapInArrow(_with_spans(learn_ordinary_text(docs, false_discoveries), redact), schema)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of secrets in every document, with counts and a checksum of those in known formats."""
    found = find_secrets(read_corpus(spark, folder, "documents").select("doc_id", "text")).drop("text")
    known = F.filter("secret_spans", lambda s: s["kind"] != "random")
    kinds = F.transform("secret_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secret_spans")).alias("spans"))
