"""Headcount forecasts and projections from the monthly history.

Both run on the months x regions sized monthly series, after one
aggregation of the employee-level fact, so the per-region models are tiny
and are fitted with Spark's own regression aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peoplemart.functions.dates import month_index
from peoplemart.functions.rates import safe_ratio
from peoplemart.operators.fact import METRIC_HEADCOUNT, METRIC_HIRES, METRIC_TERMINATIONS
from peoplemart.operators.turnover import headcount_by

DEFAULT_HORIZON = 12
DEFAULT_RATE_WINDOW = 6
UNUSUAL_LIMIT = 4.0     # usual deviations from what is expected
NORMAL_SPREAD = 1.4826  # standard deviation over median distance, for a normal distribution


def _future_months(df: DataFrame, horizon: int) -> DataFrame:
    return df.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))) \
        .withColumn("period_start", F.add_months("last_period", F.col("months_ahead")))


def reported_months(fact: DataFrame, through) -> DataFrame:
    """Fact rows of months up to ``through`` (damaged years can reach later months)."""
    return fact.filter(F.col("period_date").isNotNull() & (F.col("period_date") <= F.lit(through)))


def _fitted(series: DataFrame) -> DataFrame:
    """Per region a least-squares line of ending headcount on the calendar month."""
    x = month_index("period_start").cast("double")
    return series.groupBy("region").agg(
        F.regr_slope("ending_headcount", x).alias("slope"),
        F.regr_intercept("ending_headcount", x).alias("intercept"),
        F.max("period_start").alias("last_period"),
        F.max_by("ending_headcount", "period_start").alias("last_headcount"),
        F.count(F.lit(1)).alias("history_months"))


def _trend() -> Column:
    """The fitted line at ``period_start``, not below zero; flat after a single month."""
    x = month_index("period_start").cast("double")
    line = F.coalesce(F.col("intercept") + F.col("slope") * x, F.col("last_headcount").cast("double"))
    return F.when(line.isNotNull(), F.greatest(line, F.lit(0.0)))


def headcount_forecast(fact: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Linear-trend forecast of ending headcount per region, ``horizon`` months past the latest of all.

    The line is fitted over all of a region's months.  A region without
    anybody in the latest month is closed and stays empty.
    """
    fitted = _fitted(headcount_by(fact, "region"))
    latest = F.max("last_period").over(Window.partitionBy())  # one row per region
    closed = F.col("last_period") < F.col("latest")
    fitted = (fitted.withColumn("latest", latest).withColumn("last_headcount", F.when(closed, 0).otherwise(F.col("last_headcount")))
              .withColumn("closed", closed).withColumn("last_period", F.col("latest")))
    return _future_months(fitted, horizon).select(
        "region", "period_start", F.col("months_ahead").cast("int"),
        F.when(F.col("closed"), F.lit(0.0)).otherwise(_trend()).alias("forecast_headcount"),
        F.col("last_headcount").cast("bigint"), F.col("history_months").cast("int"))


def headcount_forecast_backtest(fact: DataFrame, held_out: int = 6) -> DataFrame:
    """Errors of the forecast for the latest ``held_out`` months, fitted on the months before them.

    Every region has a row for each of these months; a region without any
    earlier month has no forecast.
    """
    series = headcount_by(fact, "region")
    months = [r[0] for r in series.select("period_start").distinct().orderBy(F.desc("period_start"))
              .limit(held_out).collect()]
    recent = F.col("period_start").isin(months)
    frame = series.select("region").distinct().withColumn(
        "period_start", F.explode(F.array(*[F.lit(m) for m in months]).cast("array<date>")))
    fit = _fitted(series.filter(~recent)).withColumnRenamed("region", "_region")
    actual = series.filter(recent).select(F.col("region").alias("_of"), F.col("period_start").alias("_at"),
                                          "ending_headcount")
    rows = (frame.join(fit, F.col("region").eqNullSafe(F.col("_region")), "left")
            .join(actual, F.col("region").eqNullSafe(F.col("_of")) & (F.col("period_start") == F.col("_at")), "left")
            .select("region", "period_start",
                    F.coalesce("ending_headcount", F.lit(0)).cast("bigint").alias("actual_headcount"),
                    _trend().alias("forecast_headcount"))
            .withColumn("error", F.col("forecast_headcount") - F.col("actual_headcount")))
    return rows.withColumn("mean_abs_error", F.avg(F.abs("error")).over(Window.partitionBy("region")))


def monthly_flows(fact: DataFrame) -> DataFrame:
    """Per region and month with a snapshot: ending headcount, hires and leavers, all distinct employees.

    Hires count in the region of the same month's snapshot.  Leavers count in
    the region of their latest snapshot up to the month; one who was never in
    a snapshot was never part of a headcount and is no loss to it.
    """
    def has(metric):
        return F.col("metric") == metric

    months = (fact.filter(F.col("employee_id").isNotNull() & F.col("period_date").isNotNull())
              .groupBy("employee_id", "period_date")
              .agg(F.collect_set(F.when(has(METRIC_HEADCOUNT), F.struct("region"))).alias("_places"),
                   F.max(has(METRIC_HIRES).cast("int")).alias("_hired"),
                   F.max(has(METRIC_TERMINATIONS).cast("int")).alias("_left")))
    present = F.size("_places") > 0
    so_far = Window.partitionBy("employee_id").orderBy("period_date")
    known = F.last(F.when(present, F.col("_places")), ignorenulls=True).over(so_far)
    placed = (months.select("period_date", "_hired", "_left", present.cast("int").alias("_present"),
                            known.alias("_known"))
              .filter((F.col("_present") == 1) | (F.col("_left") == 1))
              .select("*", F.explode("_known").alias("_place")))
    return (placed.groupBy("period_date", F.col("_place.region").alias("region"))
            .agg(F.sum("_present").alias("ending_headcount"),
                 F.sum(F.col("_present") * F.col("_hired")).alias("hires"), F.sum("_left").alias("leavers"))
            .filter(F.col("ending_headcount") > 0))


def headcount_projection(fact: DataFrame, horizon: int = DEFAULT_HORIZON,
                         rate_window: int = DEFAULT_RATE_WINDOW) -> DataFrame:
    """Project headcount a year ahead by compounding recent monthly rates.

    Per region the hire rate and the attrition rate are the mean monthly
    hires and leavers over its latest ``rate_window`` months divided by the
    mean ending headcount of those months; the projection applies
    ``(1 + hire_rate - attrition_rate)`` once per month from the last
    ending headcount.
    """
    flows = monthly_flows(fact)
    recent = flows.withColumn("_r", F.row_number().over(
        Window.partitionBy("region").orderBy(F.col("period_date").desc()))).filter(
        F.col("_r") <= rate_window)
    rates = recent.groupBy("region").agg(
        F.max("period_date").alias("last_period"),
        F.max_by("ending_headcount", "period_date").alias("base_headcount"),
        F.avg("ending_headcount").alias("_avg_hc"), F.avg("hires").alias("_avg_hires"),
        F.avg("leavers").alias("_avg_leavers"))
    rates = (rates.withColumn("hire_rate", F.coalesce(safe_ratio(F.col("_avg_hires"),
                                                                 F.col("_avg_hc")), F.lit(0.0)))
             .withColumn("attrition_rate", F.coalesce(safe_ratio(F.col("_avg_leavers"),
                                                                 F.col("_avg_hc")), F.lit(0.0))))
    future = _future_months(rates, horizon)
    growth = F.lit(1.0) + F.col("hire_rate") - F.col("attrition_rate")
    projected = F.col("base_headcount") * F.pow(F.greatest(growth, F.lit(0.0)), F.col("months_ahead"))
    return future.select(
        "region", "period_start", F.col("months_ahead").cast("int"),
        projected.alias("projected_headcount"), F.col("base_headcount").cast("bigint"),
        "hire_rate", "attrition_rate")


def unusual_months(fact: DataFrame, limit: float = UNUSUAL_LIMIT) -> DataFrame:
    """Every region's months with the headcount and leavers to expect, and whether they are far from that.

    Expected are last month's people times the growth, or the leaving rate,
    usual in that region and calendar month: the median over the years, once there are three,
    else over all months.  How far counts usually are from what is expected
    comes from a quantile too, so unusual months do not hide each other.  Both grow with
    the root of the count, as counts do, and one person more or less is
    always usual.  After a gap in a region's months nothing is expected.
    """
    series = Window.partitionBy("region").orderBy("period_date")
    adjacent = month_index("period_date") - month_index(F.lag("period_date").over(series)) == 1
    months = monthly_flows(fact).withColumn("opening", F.when(adjacent, F.lag("ending_headcount").over(series)))
    values = months.select("region", F.col("period_date").alias("period_start"), "opening", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(column).cast("bigint").alias("actual"))
        for name, column in (("headcount", "ending_headcount"), ("leavers", "leavers"))])))
    of_measure = Window.partitionBy("region", "measure")
    of_month = Window.partitionBy("region", "measure", F.month("period_start"))
    rate = safe_ratio(F.col("actual"), F.col("opening"))
    usual = F.when(F.count("rate").over(of_month) >= 3, F.median("rate").over(of_month)).otherwise(F.median("rate").over(of_measure))
    # Of three years one is itself the median and differs by nothing, so the middle of the others lies at two thirds.
    apart = F.percentile(F.abs("difference"), F.lit(2 / 3)).over(of_measure)
    return (values.withColumn("rate", rate).withColumn("expected", usual * F.col("opening"))
            .withColumn("difference", (F.col("actual") - F.col("expected")) / F.sqrt(F.col("expected") + 1))
            .withColumn("spread", F.greatest(apart * NORMAL_SPREAD, 1 / F.sqrt(F.col("expected") + 1)))
            .withColumn("deviation", F.col("difference") / F.col("spread"))
            .select("region", "period_start", "measure", "actual", "expected", "deviation",
                    F.coalesce(F.abs("deviation") > limit, F.lit(False)).alias("unusual")))
