"""Jobs of the HR flow: staging, the monthly fact and the reports built on it.

Each job takes a session and the folder holding the raw tables, and returns
a DataFrame.  Jobs whose result is a stored model (the fact, the turnover
mart and the attrition report) write it to its layer first and return the
stored rows; the others are lazy queries with no side effects.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplemart.operators import (attrition, disclosure, fact as fact_ops, forecasting, history, leaver_analysis,
                                  people_reports, quality, retention, surveys, turnover, workforce)
from peoplemart.operators.feeds import quarantined_feeds
from peoplemart.plans.inputs import RunInputs
from peoplemart.plans.refresh import ATTRITION_TABLE, TURNOVER_TABLE, current_fact, store_fact
from peoplemart.sources.models import store_model
from peoplemart.sources.sinks import PRODUCTION_LAYER, RETAINED_LAYER, SHAREABLE_LAYER

log = logging.getLogger(__name__)


def stage_headcount(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return RunInputs(spark, source_dir, as_of).headcount()


def stage_hires(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return RunInputs(spark, source_dir, as_of).hires()


def stage_terminations(spark: SparkSession, source_dir: str) -> DataFrame:
    return RunInputs(spark, source_dir).terminations()


def stage_trainings(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return RunInputs(spark, source_dir, as_of).trainings()


def stage_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    return RunInputs(spark, source_dir).surveys()


def employee_monthly(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Build and store the monthly employee fact."""
    return store_fact(RunInputs(spark, source_dir, as_of))


def store_turnover_mart(fact: DataFrame) -> DataFrame:
    stored = store_model(turnover.turnover_mart(fact), PRODUCTION_LAYER, TURNOVER_TABLE)
    return stored.orderBy(F.col("period_start").desc_nulls_last(),
                          F.col("region").asc_nulls_last(),
                          F.col("termination_reason").asc_nulls_last())


def store_attrition_report(fact: DataFrame) -> DataFrame:
    stored = store_model(attrition.attrition_report(fact), SHAREABLE_LAYER, ATTRITION_TABLE)
    return stored.orderBy(F.col("period_start").asc_nulls_last())


def turnover_mart(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Bring the stored fact up to date, then store the rolling turnover mart built from it."""
    return store_turnover_mart(current_fact(RunInputs(spark, source_dir, as_of)))


def attrition_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Bring the stored fact up to date, then store the attrition report built from it."""
    return store_attrition_report(current_fact(RunInputs(spark, source_dir, as_of)))


def _countable(spark: SparkSession, source_dir: str, as_of: dt.date | None) -> DataFrame:
    return RunInputs(spark, source_dir, as_of).countable()


def headcount_by_region(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return turnover.headcount_by_region(_countable(spark, source_dir, as_of))


def approx_headcount_by_region(spark: SparkSession, source_dir: str,
                               as_of: dt.date | None = None) -> DataFrame:
    return turnover.approx_headcount_by_region(_countable(spark, source_dir, as_of))


def headcount_with_totals(spark: SparkSession, source_dir: str,
                          as_of: dt.date | None = None) -> DataFrame:
    return turnover.headcount_with_totals(turnover.headcount_by_region(_countable(spark, source_dir, as_of)))


def rolling_avg_headcount(spark: SparkSession, source_dir: str,
                          as_of: dt.date | None = None) -> DataFrame:
    base = turnover.headcount_by_region(_countable(spark, source_dir, as_of))
    return turnover.rolling_avg_headcount(turnover.headcount_with_totals(base))


def terminations_by_region_reason(spark: SparkSession, source_dir: str,
                                  as_of: dt.date | None = None) -> DataFrame:
    return turnover.terminations_by_region_reason(_countable(spark, source_dir, as_of))


def terminations_cube(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return turnover.terminations_cube(
        turnover.terminations_by_region_reason(_countable(spark, source_dir, as_of)))


def turnover_by_exec_leader(spark: SparkSession, source_dir: str,
                            as_of: dt.date | None = None) -> DataFrame:
    return turnover.turnover_by_exec_leader(_countable(spark, source_dir, as_of))


def termination_location(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return fact_ops.termination_location(inputs.terminations(), inputs.headcount())


def leavers_without_snapshot(spark: SparkSession, source_dir: str,
                             as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return fact_ops.leavers_without_snapshot(inputs.terminations(), inputs.headcount())


def attrition_by_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return attrition.attrition_by_job(_countable(spark, source_dir, as_of))


def attrition_by_region(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return attrition.attrition_by_region(_countable(spark, source_dir, as_of))


# --- data checks and profiles ---------------------------------------------

def check_terminations_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_terminations_not_null(RunInputs(spark, source_dir).raw("source_terminations"))


def check_fact_employee_not_null(spark: SparkSession, source_dir: str,
                                 as_of: dt.date | None = None) -> DataFrame:
    return quality.check_fact_employee_not_null(RunInputs(spark, source_dir, as_of).fact())


def check_fact_metric_values(spark: SparkSession, source_dir: str,
                             as_of: dt.date | None = None) -> DataFrame:
    return quality.check_fact_metric_values(RunInputs(spark, source_dir, as_of).fact())


def check_staged_termination_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_staged_termination_key_unique(RunInputs(spark, source_dir).terminations())


def check_attrition_duplicate_periods(spark: SparkSession, source_dir: str,
                                      as_of: dt.date | None = None) -> DataFrame:
    report = attrition.attrition_report(_countable(spark, source_dir, as_of))
    return quality.check_attrition_duplicate_periods(report)


def data_quality_summary(spark: SparkSession, source_dir: str,
                         as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    fact = inputs.fact()
    return quality.data_quality_summary(inputs.raw("source_terminations"), fact,
                                        inputs.terminations(), attrition.attrition_report(fact))


def source_freshness(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    declared = {"source_headcount": "period_date", "source_hires": "period_date",
                "source_terminations": "period_date", "source_trainings": "training_end_date"}
    return quality.source_freshness(
        {name: (inputs.raw(name), col) for name, col in declared.items()}, inputs.as_of)


def damaged_century_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = RunInputs(spark, source_dir)
    columns = {"source_headcount": ["period_date"],
               "source_hires": ["period_date", "hire_date"],
               "source_terminations": ["period_date", "termination_date"],
               "source_trainings": ["training_start_date", "training_end_date"]}
    return quality.damaged_century_dates(
        {name: (inputs.raw(name), cols) for name, cols in columns.items()})


HR_SOURCES = ("source_headcount", "source_hires", "source_terminations", "source_trainings",
              "source_surveys")


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = RunInputs(spark, source_dir)
    return quality.duplicate_source_rows({name: inputs.raw(name) for name in HR_SOURCES})


def unparsed_contractor_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = RunInputs(spark, source_dir)
    return quality.unparsed_contractor_flags(
        {name: inputs.raw(name) for name in HR_SOURCES[:3]})


def future_period_rows(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return quality.future_period_rows(
        {name: inputs.raw(name) for name in ("source_headcount", "source_hires")}, inputs.as_of)


# --- workforce breakdowns -------------------------------------------------

def employment_spells(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return workforce.employment_spells(RunInputs(spark, source_dir, as_of).headcount())


def late_hire_entries(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return workforce.late_hire_entries(RunInputs(spark, source_dir, as_of).hires())


def termination_reason_mix(spark: SparkSession, source_dir: str,
                           as_of: dt.date | None = None) -> DataFrame:
    return workforce.termination_reason_mix(_countable(spark, source_dir, as_of))


def trainings_after_termination(spark: SparkSession, source_dir: str,
                                as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return workforce.trainings_after_termination(inputs.trainings(), inputs.terminations())


def headcount_without_hire(spark: SparkSession, source_dir: str,
                           as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return workforce.headcount_without_hire(inputs.headcount(), inputs.hires())


def quarterly_headcount_snapshot(spark: SparkSession, source_dir: str,
                                 as_of: dt.date | None = None) -> DataFrame:
    return workforce.quarterly_headcount_snapshot(_countable(spark, source_dir, as_of))


def headcount_movement(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return workforce.headcount_movement(_countable(spark, source_dir, as_of))


def tenure_at_termination(spark: SparkSession, source_dir: str,
                          as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return workforce.tenure_at_termination(inputs.hires(), inputs.terminations())


def rehires(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return workforce.rehires(inputs.hires(), inputs.terminations())


def span_of_control(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return workforce.span_of_control(RunInputs(spark, source_dir, as_of).headcount())


def leader_headcount_rollup(spark: SparkSession, source_dir: str,
                            as_of: dt.date | None = None) -> DataFrame:
    return workforce.leader_headcount_rollup(RunInputs(spark, source_dir, as_of).headcount())


def contractor_share(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return workforce.contractor_share(RunInputs(spark, source_dir, as_of).headcount())


def job_title_map(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return workforce.job_title_map(workforce.job_title_feeds(
        inputs.raw("source_headcount"), inputs.raw("source_hires"),
        inputs.raw("source_terminations"), inputs.as_of))


def active_trainings_by_name(spark: SparkSession, source_dir: str,
                             as_of: dt.date | None = None) -> DataFrame:
    return workforce.active_trainings_by_name(RunInputs(spark, source_dir, as_of).trainings())


def late_terminations(spark: SparkSession, source_dir: str) -> DataFrame:
    return workforce.late_terminations(RunInputs(spark, source_dir).raw("source_terminations"))


def termination_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return workforce.termination_corrections(RunInputs(spark, source_dir).raw("source_terminations"))


# --- surveys --------------------------------------------------------------

def survey_response_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return surveys.survey_response_summary(RunInputs(spark, source_dir).surveys())


def survey_scores_by_leader(spark: SparkSession, source_dir: str) -> DataFrame:
    return surveys.survey_scores_by_leader(RunInputs(spark, source_dir).surveys())


def survey_participation_by_region(spark: SparkSession, source_dir: str,
                                   as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return surveys.survey_participation_by_region(inputs.headcount(), inputs.surveys())


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return surveys.approx_score_quantiles(RunInputs(spark, source_dir).surveys())


def sample_survey_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return surveys.sample_survey_responses(RunInputs(spark, source_dir).surveys())


# --- forecasts ------------------------------------------------------------

def _reported_fact(spark: SparkSession, source_dir: str, as_of: dt.date | None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return forecasting.reported_months(inputs.countable(), inputs.as_of.replace(day=1))


def headcount_forecast(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Twelve-month linear-trend forecast per region from the reported months."""
    return forecasting.headcount_forecast(_reported_fact(spark, source_dir, as_of))


def headcount_projection(spark: SparkSession, source_dir: str,
                         as_of: dt.date | None = None) -> DataFrame:
    """Twelve-month projection per region from recent hire and attrition rates."""
    return forecasting.headcount_projection(_reported_fact(spark, source_dir, as_of))


def attrition_risk_model(spark: SparkSession, source_dir: str,
                         as_of: dt.date | None = None) -> DataFrame:
    """Three-month leaving probability of each employee in the latest reported month."""
    from peoplemart.operators import risk
    inputs = RunInputs(spark, source_dir, as_of)
    return risk.attrition_risk_scores(inputs.headcount(), inputs.hires(), inputs.terminations(),
                                      inputs.trainings(), inputs.surveys(),
                                      inputs.as_of.replace(day=1))


def internal_moves(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Employees changing region, job or manager per month."""
    return workforce.internal_moves(RunInputs(spark, source_dir, as_of).headcount())


def headcount_forecast_backtest(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return forecasting.headcount_forecast_backtest(forecasting.reported_months(inputs.countable(), inputs.as_of))


def training_completion_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return people_reports.training_completion_summary(RunInputs(spark, source_dir).raw("source_trainings"))


def hire_cohort_retention(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return people_reports.hire_cohort_retention(inputs.hires(), inputs.headcount(), inputs.as_of)


def manager_turnover(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return people_reports.manager_turnover(inputs.headcount(), inputs.terminations(), inputs.as_of)


def exec_leader_scorecard(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Build and store the leaders' scorecard."""
    inputs = RunInputs(spark, source_dir, as_of)
    card = people_reports.exec_leader_scorecard(inputs.fact(), inputs.trainings(), inputs.surveys(), inputs.as_of)
    return store_model(card, PRODUCTION_LAYER, "exec_leader_scorecard")


def employee_history(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return history.employee_history(inputs.headcount(), inputs.as_of)


def tenure_survival(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return leaver_analysis.tenure_survival(inputs.headcount(), inputs.hires(), inputs.terminations(), inputs.as_of)


def late_leaver_estimate(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return leaver_analysis.late_leaver_estimate(inputs.raw("source_terminations"), inputs.as_of)


def turnover_change_breakdown(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return leaver_analysis.turnover_change_breakdown(inputs.headcount(), inputs.terminations(), inputs.as_of)


def training_retention_effect(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    inputs = RunInputs(spark, source_dir, as_of)
    return leaver_analysis.training_retention_effect(
        inputs.headcount(), inputs.terminations(), inputs.raw("source_trainings"), inputs.as_of)


def attrition_restatements(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How each month's attrition changed as late and corrected leavers were loaded."""
    inputs = RunInputs(spark, source_dir, as_of)
    return attrition.attrition_restatements(inputs.headcount(), inputs.hires(), inputs.loaded_terminations())


def unusual_months(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Whole months before the run date in which a region's headcount or leavers broke from their usual course."""
    inputs = RunInputs(spark, source_dir, as_of)
    whole = inputs.as_of.replace(day=1) - dt.timedelta(days=1)
    return forecasting.unusual_months(forecasting.reported_months(inputs.countable(), whole))


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = RunInputs(spark, source_dir)
    return quality.profile_sources({name: inputs.raw(name) for name in HR_SOURCES})


def purge_expired_leavers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                          retention_months: int = retention.RETENTION_MONTHS) -> DataFrame:
    """Store the raw tables and saved exports without people who left longer ago than the retention period.

    They are stored in the layer ``retained`` under their own names, with the
    exports that could not be searched in ``unreadable_exports``.  The source
    folder and older builds still hold the people until their owner removes them.
    """
    inputs = RunInputs(spark, source_dir, as_of)
    tables = {name: inputs.raw(name) for name in (*HR_SOURCES, retention.EXPORTS)}
    unreadable = store_model(quarantined_feeds(tables[retention.EXPORTS]), RETAINED_LAYER, "unreadable_exports")
    if not unreadable.isEmpty():
        log.warning("%d export(s) are unreadable and were not searched", unreadable.count())
    stored = {name: store_model(df, RETAINED_LAYER, name)
              for name, df in retention.without_expired(tables, inputs.as_of, retention_months).items()}
    return quality.union_all([
        retention.count_records(name, tables[name]).select(
            F.lit(name).alias("table_name"), F.col("rows").alias("rows_before"),
            retention.count_records(name, stored[name]).scalar().alias("rows_after"))
        for name in tables]).select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
                                    "rows_after")


def protected_leaver_counts(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                            min_group: int = disclosure.MIN_GROUP) -> DataFrame:
    """Protect the cube of leavers and store it for sharing."""
    counts = disclosure.protected_leaver_counts(terminations_cube(spark, source_dir, as_of), min_group)
    return store_model(counts, SHAREABLE_LAYER, "protected_leaver_counts")
