"""Whitening: embeddings along their main directions, each with variance 1."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplemart.llm.eigen import leading_eigenpairs
from peoplemart.llm.sources import read_corpus
from peoplemart.session import settle

COMPONENTS = 16
STEPS = 64            # steps of the fixed-point grid in one unit
OFFSET = 1_000_000    # added to grid numbers
_MOST = float(2 ** 48)  # larger grid numbers could not be summed exactly
_OUT = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass
class Whitening:
    """What whitening learned: the number of distinct vectors, their sums, and the directions.

    ``values`` are the variances along the columns of ``directions`` and
    ``variance`` that over all dimensions.  ``identity_error`` is the largest
    difference between the whitened vectors' covariance and the identity.
    """
    rows: int
    sums: list[int]
    values: np.ndarray
    directions: np.ndarray
    variance: float
    identity_error: float

    def split_mean(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and the remainders, in parts of ``rows``."""
        whole, rest = zip(*(divmod(s, self.rows) for s in self.sums)) if self.rows else ((), ())
        return np.array(whole, np.int64), np.array(rest, np.int64)

    def deviations(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(squared distance from the mean times ``rows`` squared, whether that fits a long)."""
        whole, rest = self.split_mean()
        steps = rows - whole
        fits = ((steps * float(self.rows) - rest) ** 2).sum(axis=1) < 2.0 ** 62
        exact = np.where(fits[:, None], steps, 0) * self.rows - rest
        return (exact ** 2).sum(axis=1), fits

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        whole, rest = self.split_mean()
        return (rows - whole - rest / self.rows) @ self.directions / np.sqrt(self.values)


def grid_numbers(vector: str, steps: int = STEPS, offset: int = OFFSET) -> Column:
    """The vector on a grid of whole numbers; null if it is null or has a null, non-finite or huge entry."""
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda c: c * steps)
    usable = F.forall(scaled, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _MOST))
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c) + offset))


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield pd.DataFrame({"rows": [len(batch)], "sums": [np.stack(batch["x"].to_numpy()).sum(axis=0)]})


def _multiplied(model: Whitening):
    """The sum of the centred vectors' outer products over a task, row by row."""
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole, rest = model.split_mean()
        total = np.zeros((len(whole), len(whole)))
        for batch in batches:
            if len(batch):
                centred = np.stack(batch["x"].to_numpy()) - whole - rest / model.rows
                total += centred.T @ centred
        yield pd.DataFrame({"i": np.arange(len(total)), "products": list(total)})
    return multiply


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from the distinct vectors of ``rows`` (``x``, whole numbers, all of one length).

    Sums are exact and vectors are centred before they are multiplied, so a
    large common offset costs no precision.  Only the covariance comes to the
    driver; its size depends on the dimensions, not on the rows.
    """
    distinct = settle(rows.select("x").distinct())
    sums = (distinct.mapInPandas(_summed, "rows long, sums array<long>")
            .select("rows", F.posexplode("sums").alias("i", "part")).groupBy("i")
            .agg(F.sum("rows"), F.sum(F.col("part").cast("decimal(38,0)"))).orderBy("i").collect())
    model = Whitening(sums[0][1] if sums else 0, [int(s[2]) for s in sums], np.zeros(0), np.zeros((len(sums), 0)), 0.0, 0.0)
    if not sums:
        return model
    products = (distinct.mapInPandas(_multiplied(model), "i long, products array<double>")
                .select("i", F.posexplode("products").alias("j", "part"))
                .groupBy("i", "j").agg(F.sum("part").alias("part")).toPandas())
    covariance = np.zeros((len(sums), len(sums)))
    covariance[products["i"], products["j"]] = products["part"] / model.rows
    covariance = (covariance + covariance.T) / 2
    model.values, model.directions = leading_eigenpairs(covariance, components)
    scaled = model.directions / np.sqrt(model.values)
    model.variance = float(np.trace(covariance))
    model.identity_error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(model.values))).max(initial=0))
    return model


def _along_components(model: Whitening):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = len(model.values)
        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack(batch["x"].to_numpy())
            deviation, fits = model.deviations(rows)
            deviation = pd.Series(deviation).astype("Int64").where(fits)
            yield pd.DataFrame({
                "id": batch["id"].repeat(count).array, "component": np.tile(np.arange(1, count + 1), len(rows)),
                "n": model.rows, "deviation": deviation.repeat(count).array, "whitened": model.whitened(rows).ravel(),
                "explained": np.tile(model.values / model.variance, len(rows)), "identity_error": model.identity_error})
    return place


def whitened_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     components: int = COMPONENTS) -> DataFrame:
    """One row per vector and main direction (``component``, from 1, by falling variance).

    Vectors are put on a grid of whole numbers, and each distinct one counts
    once in what is learned.  ``whitened`` is the vector's place along the
    direction, from the mean and in standard deviations, ``explained`` the
    direction's share of the whole variance, ``n`` the number of distinct
    vectors, and ``deviation`` the squared distance from the mean times the
    square of ``n`` in grid steps, null if too large for a long.

    Vectors that are null or have null or non-finite entries, entries over
    10**12, or another length than most are left out.  Rows may repeat an id
    or have none.  If all vectors are equal there is no direction and no row.
    Other columns are ignored.
    """
    rows = df.select(F.col(id_column).cast("long").alias("id"), grid_numbers(vector_column).alias("x")).filter("size(x) > 0")
    length = (rows.groupBy(F.size("x").alias("length")).count()
              .orderBy(F.desc("count"), "length").first())
    rows = rows.filter(F.size("x") == (length["length"] if length else 0))
    placed = rows.mapInPandas(_along_components(fit_whitening(rows, components)), _OUT)
    return placed.withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 16 main directions."""
    return whitened_vectors(read_corpus(spark, folder, "embeddings"))
