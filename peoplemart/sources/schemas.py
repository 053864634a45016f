"""Schemas of the raw HR tables, the saved responses and the JSON payloads."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, B, L, I, DB = (T.StringType(), T.DateType(), T.TimestampType(), T.BooleanType(),
                         T.LongType(), T.IntegerType(), T.DoubleType())

LEADER_COLUMNS = ("exec_leader", "l1_from_top_leader", "l2_from_top_leader", "l3_from_top_leader")


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _leaders() -> list[tuple[str, T.DataType]]:
    return [(c, S) for c in LEADER_COLUMNS]


SOURCE_HEADCOUNT = struct(
    ("employee_id", S), ("period_date", D), ("metric", S), ("job_name", S),
    ("job_name_code", S), ("is_contractor", S), *_leaders(), ("direct_manager", S),
    ("region", S), ("state", S))

SOURCE_HIRES = struct(
    ("employee_id", S), ("period_date", D), ("hire_date", D), ("metric", S), ("job_name", S),
    ("job_name_code", S), ("is_contractor", S), *_leaders())

SOURCE_TERMINATIONS = struct(
    ("employee_id", S), ("is_contractor", S), ("job_name", S), ("job_name_code", S),
    ("period_date", D), ("termination_date", D), ("termination_type", S),
    ("termination_reason", S), ("metric", S), *_leaders(), ("ingested_at", TS))

SOURCE_TRAININGS = struct(
    ("employee_id", S), ("training_start_date", D), ("training_end_date", D),
    ("training_name", S), ("training_completion", S))

SOURCE_SURVEYS = struct(
    ("employee_id", S), ("survey_name", S), ("survey_section", S), ("section_score", DB),
    *_leaders(), ("direct_manager", S))

TERMINATION_FEEDS = struct(("feed_id", L), ("file_name", S), ("received_at", TS), ("body", S))
CATALOG_LISTING = struct(("listing_id", L), ("page_offset", I), ("fetched_at", TS), ("body", S))
CATALOG_DETAILS = struct(("detail_id", L), ("url", S), ("fetched_at", TS), ("body", S))
COUNTRY_SNAPSHOTS = struct(("snapshot_id", L), ("fetched_at", TS), ("body", S))
CHARACTER_PAGES = struct(("page_id", L), ("crawl_id", L), ("page", I), ("fetched_at", TS),
                         ("body", S))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "source_headcount": SOURCE_HEADCOUNT,
    "source_hires": SOURCE_HIRES,
    "source_terminations": SOURCE_TERMINATIONS,
    "source_trainings": SOURCE_TRAININGS,
    "source_surveys": SOURCE_SURVEYS,
    "termination_feeds": TERMINATION_FEEDS,
    "catalog_listing": CATALOG_LISTING,
    "catalog_details": CATALOG_DETAILS,
    "country_snapshots": COUNTRY_SNAPSHOTS,
    "character_pages": CHARACTER_PAGES,
}

# --- JSON payloads -------------------------------------------------------
# String leaves receive JSON booleans and numbers as their JSON text.

TERMINATION_RECORD = struct(
    ("employee", struct(("employee_id", S), ("is_contractor", S),
                        ("job", struct(("name", S), ("code", S))))),
    ("termination", struct(("period_date", S), ("termination_date", S),
                           ("termination_type", S), ("termination_reason", S), ("metric", S))),
    ("org", struct(*_leaders())))

TERMINATION_EXPORT = struct(("export_id", S), ("data", T.ArrayType(TERMINATION_RECORD)))

CATALOG_LISTING_BODY = struct(
    ("count", L), ("next", S), ("previous", S),
    ("results", T.ArrayType(struct(("name", S), ("url", S)))))

CATALOG_DETAIL_BODY = struct(
    ("id", L), ("name", S), ("height", L), ("weight", L),
    ("moves", T.ArrayType(struct(("move", struct(("name", S)))))),
    ("types", T.ArrayType(struct(("slot", L), ("type", struct(("name", S)))))),
    ("abilities", T.ArrayType(struct(("ability", struct(("name", S))), ("is_hidden", B),
                                     ("slot", L)))))

NATIVE_NAME = struct(("official", S), ("common", S))
COUNTRY_ELEMENT = struct(
    ("name", struct(("common", S), ("official", S),
                    ("nativeName", T.MapType(S, NATIVE_NAME)))),
    ("population", L), ("cca3", S))
COUNTRY_ARRAY = T.ArrayType(COUNTRY_ELEMENT)

CHARACTER_PAGE_BODY = struct(
    ("info", struct(("count", L), ("pages", I), ("next", S), ("prev", S))),
    ("results", T.ArrayType(struct(("id", L), ("name", S), ("episode", T.ArrayType(S)),
                                   ("status", S)))))
