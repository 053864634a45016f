"""Survey response summaries, participation, score quantiles and review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplemart.functions.rates import safe_ratio

DEFAULT_SAMPLE_FRACTION = 0.1
DEFAULT_SAMPLE_SEED = 42
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Largest number of copies of one row expanded by a single task when sampling.
COPY_CHUNK = 100_000


def survey_response_summary(surveys: DataFrame) -> DataFrame:
    """Responses, answered share, respondents and mean score per survey and section."""
    return (surveys.groupBy("survey_name", "survey_section")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(F.col("section_answered") == "Yes").cast("bigint").alias("answered"),
                 F.count_distinct("employee_id").alias("respondents"),
                 F.avg("section_score").alias("mean_score"))
            .select("survey_name", "survey_section", "responses", "answered", "respondents",
                    safe_ratio(F.col("answered"), F.col("responses")).alias("answered_share"),
                    "mean_score"))


def survey_scores_by_leader(surveys: DataFrame) -> DataFrame:
    """Respondents, scored rows and mean score per executive leader and survey."""
    return (surveys.groupBy("exec_leader", "survey_name")
            .agg(F.count_distinct("employee_id").alias("respondents"),
                 F.count("section_score").alias("scored_rows"),
                 F.avg("section_score").alias("mean_score")))


def latest_region(headcount: DataFrame) -> DataFrame:
    """Each employee's region in their latest month; the smallest non-NULL on ties."""
    per_month = (headcount.filter(F.col("employee_id").isNotNull()
                                  & F.col("period_date_clean").isNotNull())
                 .groupBy("employee_id", "period_date_clean")
                 .agg(F.min("region").alias("_region")))
    return per_month.groupBy("employee_id").agg(
        F.max_by("_region", "period_date_clean").alias("region"))


def survey_participation_by_region(headcount: DataFrame, surveys: DataFrame) -> DataFrame:
    """Share of each region's employees that answered each survey."""
    members = latest_region(headcount)
    eligible = members.groupBy("region").agg(F.count(F.lit(1)).alias("eligible"))
    answered = (surveys.filter((F.col("section_answered") == "Yes")
                               & F.col("employee_id").isNotNull())
                .select("employee_id", "survey_name").distinct())
    participants = (answered.join(members, "employee_id")
                    .groupBy("region", "survey_name")
                    .agg(F.count(F.lit(1)).alias("participants")))
    joined = participants.join(eligible, participants["region"].eqNullSafe(eligible["region"]))
    return joined.select(participants["region"], "survey_name", "eligible", "participants",
                         safe_ratio(F.col("participants"), F.col("eligible"))
                         .alias("participation"))


def approx_score_quantiles(surveys: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of scores per section (Greenwald-Khanna
    sketches merged map-side; each answer is a score that occurs in the group)."""
    scored = surveys.filter(F.col("section_score").isNotNull())
    q = F.percentile_approx("section_score", [0.5, 0.9], accuracy)
    return (scored.groupBy("survey_section")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("survey_section", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def sample_rows(df: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION,
                seed: int = DEFAULT_SAMPLE_SEED, chunk: int = COPY_CHUNK) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The draw is a 64-bit hash of the row's values, its occurrence number among
    identical rows and the seed, so repeated rows are judged separately and the
    sample does not depend on file splits, partitioning or row order.  Occurrence
    numbers are cut into ranges of ``chunk`` that are spread over tasks before
    they are expanded, so a hot repeated row never expands in one task.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    ranges = (counted.select(*cols, "_copies", F.explode(F.sequence(
        F.lit(0).cast("bigint"), ((F.col("_copies") - 1) / chunk).cast("bigint"))).alias("_c"))
        .select(*cols, (F.col("_c") * chunk + 1).alias("_from"),
                F.least((F.col("_c") + 1) * chunk, F.col("_copies")).alias("_to"))
        .repartition(F.col("_from"), *[F.col(c) for c in cols]))
    copies = ranges.select(
        *cols, F.explode(F.sequence("_from", "_to")).alias("_copy"))
    draw = F.xxhash64(*[F.col(c) for c in cols], F.col("_copy"), F.lit(seed))
    unit = (F.pmod(draw, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    return copies.filter(unit < F.lit(fraction)).select(*cols)


def sample_survey_responses(surveys: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION,
                            seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    return sample_rows(surveys, fraction, seed)
