"""Cleaning of the five raw HR tables into their staged forms.

Staging is lazy: each function returns a projection (and for headcount and
hires a filter) that Catalyst fuses with whatever reads it, so the raw scan
sees only the columns and predicates the consumer needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplemart.functions.dates import month_start, quarter_start, repair_century
from peoplemart.functions.flags import (HEADCOUNT_CONTRACTOR_PATTERN, HIRES_CONTRACTOR_PATTERN,
                                        TERMINATIONS_CONTRACTOR_PATTERN, classify_contractor)
from peoplemart.functions.text import canonical_job_title, job_description, title_case
from peoplemart.sources.schemas import LEADER_COLUMNS

DEFAULT_TERMINATION_REASON = "Other"

STAGE_HEADCOUNT_COLUMNS = (
    "employee_id", "period_date_clean", "beg_of_quarter", "metric", "job_name_clean",
    "job_code", "job_description", "is_contractor", *LEADER_COLUMNS, "direct_manager",
    "region", "state")
STAGE_HIRES_COLUMNS = (
    "employee_id", "period_date_clean", "beg_of_quarter", "hire_date", "metric",
    "job_name_clean", "job_code", "job_description", "is_contractor", *LEADER_COLUMNS)
STAGE_TERMINATIONS_COLUMNS = (
    "employee_id", "period_date_clean", "beg_of_quarter", "termination_date",
    "termination_type", "termination_reason", "metric", "job_name_clean", "job_code",
    "job_description", "is_contractor", *LEADER_COLUMNS)
STAGE_TRAININGS_COLUMNS = (
    "employee_id", "training_start_date_clean", "training_end_date_clean",
    "training_end_date_final", "training_status", "training_name")
STAGE_SURVEYS_COLUMNS = (
    "employee_id", "survey_name", "survey_section", "section_score", "section_answered",
    *LEADER_COLUMNS, "direct_manager")


def period_cutoff(as_of: dt.date):
    """First day of the run date's month; later reporting months are future months."""
    return month_start(F.lit(as_of))


def exclude_future_periods(df: DataFrame, as_of: dt.date, column: str = "period_date") -> DataFrame:
    """Keep rows whose raw period is on or before the first of as_of's month.

    The test reads the raw date, so a damaged year (0026 for 2026) passes and
    only becomes a future month after repair.  NULL periods are dropped.
    """
    return df.filter(F.col(column) <= period_cutoff(as_of))


def stage_headcount(src: DataFrame, as_of: dt.date) -> DataFrame:
    """Clean the monthly headcount snapshot (repeated rows are kept)."""
    kept = exclude_future_periods(src, as_of)
    return kept.select(
        "employee_id",
        repair_century("period_date").alias("period_date_clean"),
        quarter_start(repair_century("period_date")).alias("beg_of_quarter"),
        title_case("metric").alias("metric"),
        canonical_job_title("job_name", "job_name_code").alias("job_name_clean"),
        F.col("job_name_code").alias("job_code"),
        job_description(canonical_job_title("job_name", "job_name_code"),
                        "job_name_code").alias("job_description"),
        classify_contractor("employee_id", "period_date", "is_contractor",
                            HEADCOUNT_CONTRACTOR_PATTERN).alias("is_contractor"),
        *LEADER_COLUMNS,
        "direct_manager",
        F.upper("region").alias("region"),
        "state",
    )


def stage_hires(src: DataFrame, as_of: dt.date) -> DataFrame:
    """Clean hire events.  Titles are only title-cased; the code is upper-cased
    but the description carries the raw code."""
    kept = exclude_future_periods(src, as_of)
    return kept.select(
        "employee_id",
        repair_century("period_date").alias("period_date_clean"),
        quarter_start(repair_century("period_date")).alias("beg_of_quarter"),
        repair_century("hire_date").alias("hire_date"),
        title_case("metric").alias("metric"),
        title_case("job_name").alias("job_name_clean"),
        F.upper("job_name_code").alias("job_code"),
        job_description(title_case("job_name"), "job_name_code").alias("job_description"),
        classify_contractor("employee_id", "period_date", "is_contractor",
                            HIRES_CONTRACTOR_PATTERN).alias("is_contractor"),
        *LEADER_COLUMNS,
    )


def normalize_termination_metric(raw_metric) -> F.Column:
    """'Termination' for text starting with 'term' in any case, else title case."""
    m = F.col(raw_metric) if isinstance(raw_metric, str) else raw_metric
    return F.when(m.ilike("term%"), F.lit("Termination")).otherwise(title_case(m))


def clean_terminations(src: DataFrame, *more) -> DataFrame:
    """Clean termination events, repeats included, with ``more`` columns behind them.

    There is no date filter.  A NULL reason becomes 'Other'; blanks and odd
    case are kept as written.
    """
    return src.select(
        "employee_id",
        repair_century("period_date").alias("period_date_clean"),
        quarter_start(repair_century("period_date")).alias("beg_of_quarter"),
        repair_century("termination_date").alias("termination_date"),
        title_case("termination_type").alias("termination_type"),
        F.coalesce(F.col("termination_reason"),
                   F.lit(DEFAULT_TERMINATION_REASON)).alias("termination_reason"),
        normalize_termination_metric("metric").alias("metric"),
        title_case("job_name").alias("job_name_clean"),
        F.col("job_name_code").alias("job_code"),
        job_description(title_case("job_name"), "job_name_code").alias("job_description"),
        classify_contractor("employee_id", "period_date", "is_contractor",
                            TERMINATIONS_CONTRACTOR_PATTERN).alias("is_contractor"),
        *LEADER_COLUMNS,
        *more,
    )


def stage_terminations(src: DataFrame) -> DataFrame:
    """Clean termination events and remove exact repeats (NULLs equal)."""
    return clean_terminations(src).distinct()


def stage_trainings(src: DataFrame, as_of: dt.date) -> DataFrame:
    """Repair training dates, close open trainings at the run date and flag the
    trainings whose (closed) end is the run date as active."""
    run_date = F.lit(as_of)
    end_final = F.coalesce(repair_century("training_end_date"), run_date)
    return src.select(
        "employee_id",
        repair_century("training_start_date").alias("training_start_date_clean"),
        repair_century("training_end_date").alias("training_end_date_clean"),
        end_final.alias("training_end_date_final"),
        F.when(end_final == run_date, F.lit("Active")).otherwise(F.lit("Inactive"))
        .alias("training_status"),
        "training_name",
    )


def stage_surveys(src: DataFrame) -> DataFrame:
    """Pass responses through and flag whether the section was answered."""
    return src.select(
        "employee_id", "survey_name", "survey_section", "section_score",
        F.when(F.col("section_score").isNotNull(), F.lit("Yes")).otherwise(F.lit("No"))
        .alias("section_answered"),
        *LEADER_COLUMNS, "direct_manager",
    )
