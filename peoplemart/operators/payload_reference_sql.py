"""DuckDB SQL stating what the saved-response queries return, for tests.

A body counts as parsable when it is valid JSON whose top-level value has
the expected kind; elements keep their 1-based position in the document.
"""

from __future__ import annotations


def _valid(kind: str) -> str:
    return f"coalesce(json_valid(body), FALSE) AND json_type(body) = '{kind}'"


RECORD_PATHS = [
    ("employee_id", "$.employee.employee_id"), ("is_contractor", "$.employee.is_contractor"),
    ("job_name", "$.employee.job.name"), ("job_name_code", "$.employee.job.code"),
    ("period_date", "$.termination.period_date"),
    ("termination_date", "$.termination.termination_date"),
    ("termination_type", "$.termination.termination_type"),
    ("termination_reason", "$.termination.termination_reason"),
    ("metric", "$.termination.metric"), ("exec_leader", "$.org.exec_leader"),
    ("l1_from_top_leader", "$.org.l1_from_top_leader"),
    ("l2_from_top_leader", "$.org.l2_from_top_leader"),
    ("l3_from_top_leader", "$.org.l3_from_top_leader"),
]

def feed_records_sql(extra: str = "") -> str:
    """Records of every parsable export with feed id, file name and position,
    plus the feed columns named in ``extra`` (e.g. ", received_at")."""
    return f"""
WITH v AS (SELECT feed_id, file_name{extra}, json_extract(body, '$.data[*]') AS recs
           FROM termination_feeds WHERE {_valid('OBJECT')}),
e AS (SELECT feed_id, file_name{extra}, unnest(recs) AS rec,
             generate_subscripts(recs, 1) AS position FROM v)
SELECT feed_id, file_name{extra}, CAST(position AS BIGINT) AS position,
  {", ".join(f"json_extract_string(rec, '{p}') AS {n}" for n, p in RECORD_PATHS)}
FROM e"""


TERMINATION_FEED_RECORDS_SQL = feed_records_sql()

LISTED_CTE = f"""li AS (SELECT unnest(json_extract(body, '$.results[*]')) AS r
                FROM catalog_listing WHERE {_valid('OBJECT')}),
listed AS (SELECT DISTINCT json_extract_string(r, '$.url') AS url FROM li
           WHERE json_extract_string(r, '$.url') IS NOT NULL)"""

CHOSEN_DETAIL_CTE = f"""chosen AS (SELECT url, detail_id, fetched_at, body FROM catalog_details
                 WHERE {_valid('OBJECT')}
                 QUALIFY row_number() OVER (PARTITION BY url
                         ORDER BY fetched_at DESC, detail_id DESC) = 1)"""

CATALOG_PROFILE_SQL = f"""
WITH {LISTED_CTE}, {CHOSEN_DETAIL_CTE}
SELECT c.url, json_extract_string(body, '$.name') AS name,
  json_extract_string(body, '$.types[0].type.name') AS primary_type,
  json_extract_string(body, '$.abilities[0].ability.name') AS primary_ability,
  CAST(coalesce(json_array_length(body, '$.moves'), 0) AS BIGINT) AS moves_count,
  TRY_CAST(json_extract_string(body, '$.height') AS BIGINT) AS height,
  TRY_CAST(json_extract_string(body, '$.weight') AS BIGINT) AS weight
FROM chosen c JOIN listed l ON l.url = c.url"""

LATEST_CATALOG_DETAILS_SQL = f"""
WITH {CHOSEN_DETAIL_CTE},
n AS (SELECT url, count(*) AS fetches FROM catalog_details GROUP BY 1)
SELECT c.url, detail_id, fetched_at, n.fetches, json_extract_string(body, '$.name') AS name,
  TRY_CAST(json_extract_string(body, '$.height') AS BIGINT) AS height,
  TRY_CAST(json_extract_string(body, '$.weight') AS BIGINT) AS weight
FROM chosen c JOIN n USING (url)"""

CATALOG_FIRST_LISTED_SQL = f"""
WITH v AS (SELECT listing_id, page_offset, json_extract(body, '$.results[*]') AS rs
           FROM catalog_listing WHERE {_valid('OBJECT')}),
e AS (SELECT listing_id, page_offset, unnest(rs) AS r, generate_subscripts(rs, 1) AS i FROM v),
o AS (SELECT row_number() OVER (ORDER BY page_offset, listing_id, i) AS position,
             json_extract_string(r, '$.name') AS name, json_extract_string(r, '$.url') AS url
      FROM e)
SELECT * FROM o WHERE position <= 50"""

COUNTRY_NAMES_SQL = f"""
WITH v AS (SELECT snapshot_id, json_extract(body, '$[*]') AS cs FROM country_snapshots
           WHERE {_valid('ARRAY')}),
e AS (SELECT snapshot_id, unnest(cs) AS c, generate_subscripts(cs, 1) AS position FROM v),
f AS (SELECT *, json_extract(c, '$.name.nativeName.*')[1] AS nn FROM e)
SELECT snapshot_id, CAST(position AS BIGINT) AS position,
  json_extract_string(c, '$.name.official') AS official,
  json_extract_string(nn, '$.official') AS native_official,
  json_extract_string(nn, '$.common') AS native_common,
  TRY_CAST(json_extract_string(c, '$.population') AS BIGINT) AS population
FROM f"""

CHOSEN_PAGES_CTE = f"""lp AS (SELECT crawl_id, page, page_id, body,
             coalesce(json_valid(body), FALSE) AND json_type(body) = 'OBJECT' AS ok
           FROM character_pages
           QUALIFY row_number() OVER (PARTITION BY crawl_id, page
                   ORDER BY fetched_at DESC, page_id DESC) = 1),
ann AS (SELECT crawl_id, TRY_CAST(json_extract_string(body, '$.info.pages') AS INTEGER) AS n
        FROM lp WHERE page = 1 AND ok),
rd AS (SELECT lp.crawl_id, lp.page, json_extract(body, '$.results[*]') AS rs
       FROM lp JOIN ann USING (crawl_id) WHERE ok AND lp.page BETWEEN 1 AND ann.n),
ch AS (SELECT crawl_id, page, unnest(rs) AS c, generate_subscripts(rs, 1) AS position FROM rd)"""

CHARACTER_EPISODE_COUNTS_SQL = f"""
WITH {CHOSEN_PAGES_CTE}
SELECT crawl_id, page, CAST(position AS BIGINT) AS position, json_extract_string(c, '$.name') AS name,
  CAST(coalesce(json_array_length(c, '$.episode'), 0) AS BIGINT) AS episodes FROM ch"""

MALFORMED_PAYLOADS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, {i} AS row_id, {ts} AS arrived_at, "
    f"CAST(length(body) AS INTEGER) AS body_chars FROM {t} "
    f"WHERE NOT (coalesce(json_valid(body), FALSE) AND "
    f"CASE WHEN json_valid(body) THEN json_type(body) END = '{k}')"
    for t, i, ts, k in [("termination_feeds", "feed_id", "received_at", "OBJECT"),
                        ("catalog_listing", "listing_id", "fetched_at", "OBJECT"),
                        ("catalog_details", "detail_id", "fetched_at", "OBJECT"),
                        ("country_snapshots", "snapshot_id", "fetched_at", "ARRAY"),
                        ("character_pages", "page_id", "fetched_at", "OBJECT")])

PROFILE_CTE = f"""{LISTED_CTE}, {CHOSEN_DETAIL_CTE},
profile AS (SELECT c.url, json_extract_string(body, '$.name') AS name,
  json_extract_string(body, '$.types[0].type.name') AS primary_type,
  json_extract_string(body, '$.abilities[0].ability.name') AS primary_ability,
  CAST(coalesce(json_array_length(body, '$.moves'), 0) AS BIGINT) AS moves_count,
  TRY_CAST(json_extract_string(body, '$.height') AS BIGINT) AS height,
  TRY_CAST(json_extract_string(body, '$.weight') AS BIGINT) AS weight, body
FROM chosen c JOIN listed l ON l.url = c.url)"""

CATALOG_TYPE_COUNTS_SQL = f"""WITH {PROFILE_CTE}
SELECT primary_type, count(*) AS count FROM profile WHERE primary_type IS NOT NULL
GROUP BY 1 ORDER BY count DESC, primary_type"""

CATALOG_TYPE_MEANS_SQL = f"""WITH {PROFILE_CTE}
SELECT primary_type, avg(height) AS avg_height, avg(weight) AS avg_weight FROM profile
WHERE primary_type IS NOT NULL GROUP BY 1 ORDER BY avg_height DESC NULLS LAST, primary_type"""

CATALOG_TOP_MOVES_SQL = f"""WITH {PROFILE_CTE}
SELECT name, moves_count, url FROM profile
ORDER BY moves_count DESC, name ASC NULLS LAST, url LIMIT 10"""

CATALOG_ABILITY_COUNTS_SQL = f"""WITH {PROFILE_CTE},
a AS (SELECT url, unnest(json_extract(body, '$.abilities[*]')) AS e FROM profile),
per AS (SELECT url, json_extract_string(e, '$.ability.name') AS ability,
          bool_or(coalesce(TRY_CAST(json_extract_string(e, '$.is_hidden') AS BOOLEAN), FALSE))
            AS hidden
        FROM a WHERE json_extract_string(e, '$.ability.name') IS NOT NULL GROUP BY 1, 2)
SELECT ability, count(*) AS items, count(CASE WHEN hidden THEN 1 END) AS hidden_items
FROM per GROUP BY 1 ORDER BY items DESC, ability"""

COUNTRY_LATEST_POPULATION_SQL = f"""
WITH v AS (SELECT snapshot_id, fetched_at, json_extract(body, '$[*]') AS cs
           FROM country_snapshots WHERE {_valid('ARRAY')}),
e AS (SELECT snapshot_id, fetched_at, unnest(cs) AS c, generate_subscripts(cs, 1) AS position
      FROM v),
r AS (SELECT snapshot_id, fetched_at, position,
        json_extract_string(c, '$.name.official') AS official,
        TRY_CAST(json_extract_string(c, '$.population') AS BIGINT) AS population FROM e
      WHERE json_extract_string(c, '$.name.official') IS NOT NULL),
n AS (SELECT official, count(DISTINCT snapshot_id) AS snapshots FROM r GROUP BY 1),
l AS (SELECT official, population, snapshot_id, fetched_at FROM r WHERE population IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY official
              ORDER BY fetched_at DESC, snapshot_id DESC, position DESC) = 1)
SELECT n.official, l.population, l.snapshot_id, l.fetched_at, n.snapshots
FROM n LEFT JOIN l USING (official)"""

EPISODE_CAST_SIZE_SQL = f"""
WITH {CHOSEN_PAGES_CTE},
ep AS (SELECT DISTINCT crawl_id, page, position,
          unnest(json_extract_string(c, '$.episode[*]')) AS episode FROM ch)
SELECT crawl_id, episode, count(*) AS characters FROM ep WHERE episode IS NOT NULL
GROUP BY 1, 2"""

PAGING_COVERAGE_SQL = f"""
WITH {CHOSEN_PAGES_CTE},
pp AS (SELECT crawl_id, page, count(*) AS fetches FROM character_pages GROUP BY 1, 2),
cr AS (SELECT DISTINCT crawl_id FROM character_pages)
SELECT cr.crawl_id, ann.n AS pages_expected,
  CASE WHEN ann.n IS NOT NULL THEN (SELECT count(*) FROM pp WHERE pp.crawl_id = cr.crawl_id
       AND pp.page BETWEEN 1 AND ann.n) END AS pages_found,
  CASE WHEN ann.n IS NOT NULL THEN ann.n - (SELECT count(*) FROM pp WHERE pp.crawl_id = cr.crawl_id
       AND pp.page BETWEEN 1 AND ann.n) END AS pages_missing,
  coalesce((SELECT count(*) FROM pp WHERE pp.crawl_id = cr.crawl_id AND pp.page > ann.n), 0)
    AS stale_pages,
  (SELECT count(*) FROM pp WHERE pp.crawl_id = cr.crawl_id AND pp.fetches > 1) AS refetched_pages
FROM cr LEFT JOIN ann USING (crawl_id)"""

INGEST_TERMINATION_FEEDS_SQL = f"""
WITH r AS ({TERMINATION_FEED_RECORDS_SQL})
SELECT employee_id, is_contractor, job_name, job_name_code,
  CAST(period_date AS DATE) AS period_date, CAST(termination_date AS DATE) AS termination_date,
  termination_type, termination_reason, metric, exec_leader, l1_from_top_leader,
  l2_from_top_leader, l3_from_top_leader, TIMESTAMPTZ '2025-12-15 00:00:00+00' AS ingested_at
FROM r"""

_KEYED_RECORDS = f"""
WITH r AS ({feed_records_sql(", received_at")})"""

UPSERT_SOURCE_TERMINATIONS_SQL = f"""{_KEYED_RECORDS}
SELECT employee_id, is_contractor, job_name, job_name_code,
  CAST(period_date AS DATE) AS period_date, CAST(termination_date AS DATE) AS termination_date,
  termination_type, termination_reason, metric, exec_leader, l1_from_top_leader,
  l2_from_top_leader, l3_from_top_leader, received_at AS ingested_at
FROM r QUALIFY row_number() OVER (PARTITION BY employee_id, CAST(period_date AS DATE),
  CAST(termination_date AS DATE) ORDER BY received_at DESC, feed_id DESC, position DESC) = 1"""

STREAM_TERMINATION_FEEDS_SQL = f"""{_KEYED_RECORDS},
firsts AS (SELECT feed_id FROM termination_feeds
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at, feed_id) = 1)
SELECT employee_id, is_contractor, job_name, job_name_code,
  CAST(period_date AS DATE) AS period_date, CAST(termination_date AS DATE) AS termination_date,
  termination_type, termination_reason, metric, exec_leader, l1_from_top_leader,
  l2_from_top_leader, l3_from_top_leader, received_at AS ingested_at
FROM r WHERE feed_id IN (SELECT feed_id FROM firsts)"""

PAYLOAD_REFERENCE_SQL: dict[str, str] = {
    "catalog_type_counts": CATALOG_TYPE_COUNTS_SQL,
    "catalog_type_means": CATALOG_TYPE_MEANS_SQL,
    "catalog_top_moves": CATALOG_TOP_MOVES_SQL,
    "catalog_ability_counts": CATALOG_ABILITY_COUNTS_SQL,
    "country_latest_population": COUNTRY_LATEST_POPULATION_SQL,
    "episode_cast_size": EPISODE_CAST_SIZE_SQL,
    "paging_coverage": PAGING_COVERAGE_SQL,
    "ingest_termination_feeds": INGEST_TERMINATION_FEEDS_SQL,
    "upsert_source_terminations": UPSERT_SOURCE_TERMINATIONS_SQL,
    "stream_termination_feeds": STREAM_TERMINATION_FEEDS_SQL,
    "termination_feed_records": TERMINATION_FEED_RECORDS_SQL,
    "catalog_profile": CATALOG_PROFILE_SQL,
    "latest_catalog_details": LATEST_CATALOG_DETAILS_SQL,
    "catalog_first_listed": CATALOG_FIRST_LISTED_SQL,
    "country_names": COUNTRY_NAMES_SQL,
    "character_episode_counts": CHARACTER_EPISODE_COUNTS_SQL,
    "malformed_payloads": MALFORMED_PAYLOADS_SQL,
}
