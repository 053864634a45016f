"""Command-line entry for schedulers (``python -m peoplemart.plans.cli ...``, or the file
given to ``spark-submit``).

    python -m peoplemart.plans.cli refresh --source DIR [--as-of 2025-12-15] [--fail-on-check]
    python -m peoplemart.plans.cli checks  --source DIR [--as-of 2025-12-15]
    python -m peoplemart.plans.cli load    --source DIR --table raw.source_terminations

``load`` replaces the table with the records of all JSON export files in DIR.
``refresh`` rebuilds the fact and both reports as stored tables and then runs
the data checks; ``checks`` only runs the checks.  A failing check makes the
process exit with status 1 (for ``refresh`` only with ``--fail-on-check``), so
the scheduler marks the run failed; stored tables are never changed by a check.
"""

from __future__ import annotations

import argparse
import logging
import sys

from peoplemart.operators import attrition, quality
from peoplemart.plans import loads, refresh
from peoplemart.plans.inputs import RunInputs
from peoplemart.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="peoplemart")
    parser.add_argument("command", choices=["refresh", "checks", "load"])
    parser.add_argument("--source", required=True, help="folder holding the raw tables")
    parser.add_argument("--table", default="raw.source_terminations", help="table that ``load`` replaces")
    parser.add_argument("--as-of", default=None, help="run date, yyyy-mm-dd")
    parser.add_argument("--fail-on-check", action="store_true")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = build_session("peoplemart-" + args.command)
    if args.command == "load":
        loads.load_termination_files(spark, args.source, args.table)
        return 0
    if args.command == "refresh":
        try:
            refresh.daily_hr_refresh(spark, args.source, args.as_of,
                                     fail_on_error=args.fail_on_check).show(truncate=False)
        except refresh.DataQualityError as err:
            logging.error("data checks failed: %s", err)
            return 1
        return 0
    inputs = RunInputs(spark, args.source, args.as_of)
    fact = inputs.fact()
    summary = quality.data_quality_summary(inputs.raw("source_terminations"), fact,
                                           inputs.terminations(),
                                           attrition.attrition_report(fact)).collect()
    for row in summary:
        logging.log(logging.INFO if row["passed"] else logging.ERROR, "%s: %d failing row(s)",
                    row["check_name"], row["failing_rows"])
    return 0 if all(row["passed"] for row in summary) else 1


if __name__ == "__main__":
    sys.exit(main())
