"""Rolling turnover: headcount and leaver counts with 'All' subtotals.

Distinct counts are taken once, at the finest grain, from employee-level fact
rows; every subtotal is a sum of those counts built with grouping sets over
the (months x groups) sized base, never a second distinct count.  Everything
after the first aggregation touches only months x regions x reasons rows, so
the joins between the headcount and termination sides are small and adaptive
execution broadcasts them from their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peoplemart.functions.rates import safe_ratio
from peoplemart.operators.fact import METRIC_HEADCOUNT, METRIC_TERMINATIONS

ALL_LABEL = "All"
ROLLING_ROWS = 12
# log2 of the sketch's register count: about 0.8% relative standard error.
APPROX_LG_CONFIG_K = 14


def reject_reserved_label(c: str, what: str) -> Column:
    """The value itself, or a runtime error when it equals the subtotal label."""
    return (F.when(F.col(c) == F.lit(ALL_LABEL),
                   F.raise_error(F.lit(f"{what} value '{ALL_LABEL}' is reserved for subtotals")))
            .otherwise(F.col(c)))


def headcount_by(fact: DataFrame, dim: str = "region") -> DataFrame:
    """Distinct non-NULL employee_ids per (period, dim) over Headcount rows."""
    return (fact.filter(F.col("metric") == METRIC_HEADCOUNT)
            .groupBy(F.col("period_date").alias("period_start"), F.col(dim))
            .agg(F.count_distinct("employee_id").alias("ending_headcount")))


def headcount_by_region(fact: DataFrame) -> DataFrame:
    return headcount_by(fact, "region")


def approx_headcount_by_region(fact: DataFrame, lg_config_k: int = APPROX_LG_CONFIG_K) -> DataFrame:
    """HyperLogLog estimate of distinct employees per month and region.

    Sketches are built map-side and merged, so no set of IDs is shuffled.
    The DataSketches HLL keeps a plain list of hashed coupons while a group
    is small, which makes small counts exact.  A sketch fed in one pass
    estimates from its insertion history; passing every sketch through a
    union makes the estimate a function of its registers alone, which do
    not depend on row order or partitioning.
    """
    sketch = F.hll_sketch_agg("employee_id", lg_config_k)
    settled = F.hll_union(sketch, sketch)
    return (fact.filter(F.col("metric") == METRIC_HEADCOUNT)
            .groupBy(F.col("period_date").alias("period_start"), "region")
            .agg(F.hll_sketch_estimate(settled).cast("bigint").alias("ending_headcount_estimate")))


def with_totals(base: DataFrame, dim: str, measure: str) -> DataFrame:
    """Add one 'All' row per period whose measure sums the period's rows."""
    checked = base.withColumn(dim, reject_reserved_label(dim, dim))
    sets = checked.groupingSets([["period_start", dim], ["period_start"]], "period_start", dim)
    out = sets.agg(F.sum(measure).alias(measure), F.grouping(dim).alias("_g"))
    return out.select(
        "period_start",
        F.when(F.col("_g") == 1, F.lit(ALL_LABEL)).otherwise(F.col(dim)).alias(dim),
        F.col(measure).cast("bigint").alias(measure))


def headcount_with_totals(by_dim: DataFrame, dim: str = "region") -> DataFrame:
    return with_totals(by_dim, dim, "ending_headcount")


def rolling_window(partition: list[str], rows: int = ROLLING_ROWS):
    return (Window.partitionBy(*partition).orderBy(F.col("period_start").asc_nulls_last())
            .rowsBetween(-(rows - 1), Window.currentRow))


def rolling_avg_headcount(totals: DataFrame, dim: str = "region",
                          rows: int = ROLLING_ROWS) -> DataFrame:
    """Mean ending headcount over the series' last ``rows`` rows, this one included."""
    return totals.withColumn(
        "avg_headcount_12m",
        F.avg("ending_headcount").over(rolling_window([dim], rows)).cast("double"))


def terminations_by(fact: DataFrame, dim: str = "region") -> DataFrame:
    """Distinct non-NULL leavers per (period, dim, reason) over Terminations rows."""
    return (fact.filter(F.col("metric") == METRIC_TERMINATIONS)
            .groupBy(F.col("period_date").alias("period_start"), F.col(dim),
                     F.col("termination_reason"))
            .agg(F.count_distinct("employee_id").alias("terminations")))


def terminations_by_region_reason(fact: DataFrame) -> DataFrame:
    return terminations_by(fact, "region")


def terminations_cube(base: DataFrame, dim: str = "region") -> DataFrame:
    """Base rows plus 'All' over reasons, over the dimension, and over both, per month."""
    checked = (base.withColumn(dim, reject_reserved_label(dim, dim))
               .withColumn("termination_reason",
                           reject_reserved_label("termination_reason", "termination_reason")))
    sets = checked.groupingSets(
        [["period_start", dim, "termination_reason"], ["period_start", dim],
         ["period_start", "termination_reason"], ["period_start"]],
        "period_start", dim, "termination_reason")
    out = sets.agg(F.sum("terminations").alias("terminations"),
                   F.grouping(dim).alias("_gd"), F.grouping("termination_reason").alias("_gr"))
    return out.select(
        "period_start",
        F.when(F.col("_gd") == 1, F.lit(ALL_LABEL)).otherwise(F.col(dim)).alias(dim),
        F.when(F.col("_gr") == 1, F.lit(ALL_LABEL)).otherwise(F.col("termination_reason"))
        .alias("termination_reason"),
        F.col("terminations").cast("bigint").alias("terminations"))


def turnover(fact: DataFrame, dim: str = "region", rows: int = ROLLING_ROWS) -> DataFrame:
    """Rolling ``rows``-row turnover per period, ``dim`` and reason with subtotals.

    terminations_12m sums the leaver series; avg_headcount_12m is the
    headcount series' rolling mean on the same period and group (NULL when the
    group has no headcount that month, and a NULL group never matches).
    """
    rolling = rolling_avg_headcount(headcount_with_totals(headcount_by(fact, dim), dim), dim, rows)
    cube = terminations_cube(terminations_by(fact, dim), dim)
    joined = cube.join(rolling, ["period_start", dim], "left")
    t12 = F.sum("terminations").over(rolling_window([dim, "termination_reason"], rows))
    out = (joined
           .withColumn("terminations_12m", t12.cast("bigint"))
           .withColumn("turnover_rate_12m",
                       safe_ratio(F.col("terminations_12m"), F.col("avg_headcount_12m"))))
    return (out.select("period_start", dim, "termination_reason", "terminations",
                       "ending_headcount", "terminations_12m", "avg_headcount_12m",
                       "turnover_rate_12m")
            .orderBy(F.col("period_start").desc_nulls_last(), F.col(dim).asc_nulls_last(),
                     F.col("termination_reason").asc_nulls_last()))


def turnover_mart(fact: DataFrame) -> DataFrame:
    """Rolling twelve-row turnover by month, region and termination reason."""
    return turnover(fact, "region")


def turnover_by_exec_leader(fact: DataFrame) -> DataFrame:
    """The turnover mart with the executive leader in place of the region."""
    return turnover(fact, "exec_leader")
