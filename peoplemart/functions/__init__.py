"""Column expressions shared by the jobs.  All are built-in Spark functions."""

from peoplemart.functions.dates import month_start, quarter_start, repair_century
from peoplemart.functions.flags import classify_contractor, parse_flag
from peoplemart.functions.rates import safe_ratio
from peoplemart.functions.text import canonical_job_title, job_description, title_case

__all__ = [
    "canonical_job_title", "classify_contractor", "job_description", "month_start",
    "parse_flag", "quarter_start", "repair_century", "safe_ratio", "title_case",
]
