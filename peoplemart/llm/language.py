"""Language identification with language-bitmask filters of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from peoplemart.llm.shingles import mix, slices
from peoplemart.llm.sources import read_corpus

GRAM_BYTES = 5
TRAINING_DOCUMENTS = 2_000   # about the most documents of a language that are learned from
CHARACTERISTIC = 0.2         # least share of a gram's highest rate that counts as containing it
SLOTS = 1 << 20
UNDETERMINED = "und"
_SEEDS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram as a number, text index) for every run of bytes that holds a letter.

    Texts are in lower case between blanks; signs, digits and white space
    count as blanks.
    """
    encoded = [b" " * 3 + (t or "").lower().encode("utf-8", "replace") + b" " * 3 for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    letter = (data >= 97) & (data <= 122) | (data >= 128)
    data = np.where(letter, data, 32).astype(np.uint64)
    count = max(0, len(data) - GRAM_BYTES + 1)
    packed = np.zeros(count, np.uint64)
    for k in range(GRAM_BYTES):
        packed = packed << np.uint64(8) | data[k:k + count]
    owner = np.repeat(np.arange(len(texts)), [len(e) for e in encoded])[:count]
    keep = letter[GRAM_BYTES // 2:][:count]
    return packed[keep], owner[keep]


@dataclass
class LanguageFilters:
    """Bloom filters of all languages, sliced by bit: a slot holds one bit for each language.

    One look-up of an n-gram gives the mask of all languages that contain
    it.  ``chance`` is each language's share of hits by n-grams it lacks.
    """
    languages: list[str]
    slots: np.ndarray   # slots x words of 64 languages
    chance: np.ndarray

    def masks(self, packed: np.ndarray) -> np.ndarray:
        found = None
        for seed in _SEEDS:
            at = (packed * seed >> np.uint64(44)).astype(np.int64) % len(self.slots)
            found = self.slots[at] if found is None else found & self.slots[at]
        return found

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """For each text and language the share of n-grams it contains, without chance hits."""
        packed, owner = grams(texts)
        masks = self.masks(packed)
        totals = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        out = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            hit = masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)
            share = np.bincount(owner, weights=hit, minlength=len(texts)) / totals
            out[:, k] = (share - self.chance[k]) / (1 - self.chance[k])
        return np.clip(out, 0, 1)


def build_filters(contained: dict[str, np.ndarray], slots: int = SLOTS) -> LanguageFilters:
    """Filters from each language's n-grams, at most one per eight slots without crowding."""
    languages = sorted(contained)
    table = np.zeros((slots, max(1, -(-len(languages) // 64))), np.uint64)
    chance = np.zeros(len(languages))
    for k, language in enumerate(languages):
        bit = np.uint64(1) << np.uint64(k % 64)
        for seed in _SEEDS:
            at = (contained[language] * seed >> np.uint64(44)).astype(np.int64) % slots
            table[at, k // 64] |= bit
        filled = np.count_nonzero(table[:, k // 64] & bit) / slots
        chance[k] = min(filled ** len(_SEEDS), 0.99)
    return LanguageFilters(languages, table, chance)


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n): n-grams of a batch, counted by language."""
    for batch in batches:
        texts, languages = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
        for language in sorted(set(languages)):
            mine = [t for t, x in zip(texts, languages) if x == language]
            for start, end in slices(mine):
                found, counts = np.unique(grams(mine[start:end])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found)), pa.array(found.view(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"])


def learn_filters(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageFilters:
    """Filters from the languages of (text, lang), learned from a bounded sample.

    Of each language about ``documents`` texts are used, picked by a hash of
    the text, or all if there are fewer.  A language
    contains an n-gram when its rate there is at least ``CHARACTERISTIC``
    times the gram's highest rate in any language, which keeps out stray
    words of other languages and wrong labels.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "lang", "text", F.xxhash64("text").alias("order"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = documents / F.greatest("n", F.lit(documents))
    counted = (known.join(F.broadcast(sizes), "lang")
               .filter(F.pmod("order", F.lit(1 << 30)) <= share * (1 << 30))
               .select("lang", "text").mapInArrow(_gram_rows, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).filter("n > 1").toPandas())
    if not len(counted):
        return build_filters({})
    counted["rate"] = counted["n"] / counted.groupby("lang")["n"].transform("sum")
    top = counted.groupby("gram")["rate"].transform("max")
    counted = counted[counted["rate"] >= CHARACTERISTIC * top]
    return build_filters({language: part["gram"].to_numpy().view(np.uint64)
                          for language, part in counted.groupby("lang")})


def _predicted(filters: LanguageFilters):
    names = np.array(filters.languages + [UNDETERMINED], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, best, score = batch.column("text").to_pylist(), [], []
            for start, end in slices(texts):
                shares = filters.shares(texts[start:end])
                if not filters.languages:
                    best += [0] * (end - start)
                    score += [0.0] * (end - start)
                    continue
                best += shares.argmax(axis=1).tolist()
                score += shares.max(axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])
    return predict


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every document.

    The language with the largest share of the text's n-grams in its filter
    wins, and that share is the score.  A text that is null or has no letter
    is ``und`` with score 0; so is every text when no language was learned.
    Only the text counts; ties go to the first language by name.  Columns
    named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType(list(docs.schema.fields)).add("lang_pred", StringType()).add("score", DoubleType())
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.mapInArrow(_predicted(filters), schema)
            .withColumn("lang_pred", F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED))
            .withColumn("score", F.when(lettered, F.col("score")).otherwise(0.0)))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labels."""
    docs = read_corpus(spark, folder, "documents")
    filters = learn_filters(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
