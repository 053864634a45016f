"""peoplemart: workforce analytics as composable Spark DataFrame jobs.

The package cleans raw HR extracts (headcount snapshots, hires, terminations,
trainings and surveys), stacks them into a long monthly employee fact, and
builds turnover and attrition reports, data-quality checks and summaries of
saved REST responses.  Every step is a function from DataFrames to a lazy
DataFrame built from Spark's own functions, so Catalyst plans the whole job.

Layout:

- ``functions``: column expressions (date repair, text cleaning, flag parsing,
  JSON helpers, guarded division).
- ``sources``: source schemas, table readers, JSON payload parsers and sinks.
- ``operators``: the DataFrame-to-DataFrame transformations.
- ``plans``: runnable jobs that read a folder of source tables and return a
  result, plus the daily refresh and incremental rebuilds.
- ``streaming``: Structured Streaming loaders.
"""

__version__ = "0.1.0"
