"""DuckDB SQL stating what the HR queries return, for tests against the jobs.

The SQL reads the raw tables registered as views under their own names.
Staging steps are written once as common table expressions and composed
into each query.  The run date is the jobs' default (2025-12-15), so the
future-month cutoff is 2025-12-01.
"""

from __future__ import annotations

from peoplemart.sources.schemas import SOURCE_SCHEMAS

CUTOFF = "DATE '2025-12-01'"
AS_OF = "DATE '2025-12-15'"
LEADERS = "exec_leader, l1_from_top_leader, l2_from_top_leader, l3_from_top_leader"


def repair(c: str) -> str:
    return f"(CASE WHEN year({c}) < 100 THEN CAST({c} + INTERVAL 2000 YEAR AS DATE) ELSE {c} END)"


def title(c: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({c}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def flag(c: str) -> str:
    n = f"lower(trim({c}, ' '))"
    return (f"(CASE WHEN {n} IN ('true','t','yes','y','on','1') THEN TRUE "
            f"WHEN {n} IN ('false','f','no','n','off','0') THEN FALSE END)")


def contractor(pattern: str) -> str:
    return (f"(CASE WHEN employee_id LIKE '{pattern}' AND length(employee_id) >= 5 THEN TRUE "
            f"WHEN employee_id IN ('10256','10257','10258') AND period_date = DATE '2025-08-01' "
            f"THEN TRUE ELSE {flag('is_contractor')} END)")


HC_TITLE = (f"(CASE WHEN job_name ILIKE '%hr generalist%' THEN 'HR Generalist' "
            f"WHEN job_name ILIKE '%ml engineer%' THEN 'ML Engineer' "
            f"WHEN job_name IS NULL AND job_name_code LIKE 'MLE%' THEN 'ML Engineer' "
            f"ELSE {title('job_name')} END)")

STAGE_HEADCOUNT_CTE = f"""stage_headcount AS (
  SELECT employee_id, {repair('period_date')} AS period_date_clean,
    CAST(date_trunc('quarter', {repair('period_date')}) AS DATE) AS beg_of_quarter,
    {title('metric')} AS metric, {HC_TITLE} AS job_name_clean, job_name_code AS job_code,
    {HC_TITLE} || ' - ' || job_name_code AS job_description,
    {contractor('%101%')} AS is_contractor, {LEADERS}, direct_manager,
    upper(region) AS region, state
  FROM source_headcount WHERE period_date <= {CUTOFF})"""

STAGE_HIRES_CTE = f"""stage_hires AS (
  SELECT employee_id, {repair('period_date')} AS period_date_clean,
    CAST(date_trunc('quarter', {repair('period_date')}) AS DATE) AS beg_of_quarter,
    {repair('hire_date')} AS hire_date, {title('metric')} AS metric,
    {title('job_name')} AS job_name_clean, upper(job_name_code) AS job_code,
    {title('job_name')} || ' - ' || job_name_code AS job_description,
    {contractor('%101%')} AS is_contractor, {LEADERS}
  FROM source_hires WHERE period_date <= {CUTOFF})"""

STAGE_TERMINATIONS_CTE = f"""stage_terminations AS (
  SELECT DISTINCT employee_id, {repair('period_date')} AS period_date_clean,
    CAST(date_trunc('quarter', {repair('period_date')}) AS DATE) AS beg_of_quarter,
    {repair('termination_date')} AS termination_date,
    {title('termination_type')} AS termination_type,
    coalesce(termination_reason, 'Other') AS termination_reason,
    CASE WHEN metric ILIKE 'term%' THEN 'Termination' ELSE {title('metric')} END AS metric,
    {title('job_name')} AS job_name_clean, job_name_code AS job_code,
    {title('job_name')} || ' - ' || job_name_code AS job_description,
    {contractor('999%')} AS is_contractor, {LEADERS}
  FROM source_terminations)"""

STAGE_TRAININGS_CTE = f"""stage_trainings AS (
  SELECT employee_id, {repair('training_start_date')} AS training_start_date_clean,
    {repair('training_end_date')} AS training_end_date_clean,
    coalesce({repair('training_end_date')}, {AS_OF}) AS training_end_date_final,
    CASE WHEN coalesce({repair('training_end_date')}, {AS_OF}) = {AS_OF}
         THEN 'Active' ELSE 'Inactive' END AS training_status,
    training_name
  FROM source_trainings)"""

STAGE_SURVEYS_CTE = f"""stage_surveys AS (
  SELECT employee_id, survey_name, survey_section, section_score,
    CASE WHEN section_score IS NOT NULL THEN 'Yes' ELSE 'No' END AS section_answered,
    {LEADERS}, direct_manager
  FROM source_surveys)"""

PLACED_CTE = f"""loc AS (SELECT DISTINCT employee_id, period_date_clean, region, state
                FROM stage_headcount),
placed AS (
  SELECT t.*, CASE WHEN t.exec_leader = 'Alex Kim' THEN 'WEST'
                   WHEN l.region IS NULL THEN 'EAST' ELSE l.region END AS region,
         l.state AS state
  FROM stage_terminations t LEFT JOIN loc l
    ON l.employee_id = t.employee_id AND l.period_date_clean = t.period_date_clean)"""

FACT_CTE = f"""employee_monthly AS (
  SELECT DISTINCT * FROM (
    SELECT 'Headcount' AS metric, employee_id, period_date_clean AS period_date, beg_of_quarter,
      CAST(NULL AS DATE) AS hire_date, CAST(NULL AS DATE) AS termination_date,
      CAST(NULL AS VARCHAR) AS termination_type, CAST(NULL AS VARCHAR) AS termination_reason,
      job_name_clean AS job_name, job_code, job_description, is_contractor, {LEADERS},
      region, state FROM stage_headcount
    UNION ALL
    SELECT 'Hires', employee_id, period_date_clean, beg_of_quarter, hire_date, NULL, NULL, NULL,
      job_name_clean, job_code, job_description, is_contractor, {LEADERS}, NULL, NULL
    FROM stage_hires
    UNION ALL
    SELECT 'Terminations', employee_id, period_date_clean, beg_of_quarter, NULL,
      termination_date, termination_type, termination_reason, job_name_clean, job_code,
      job_description, is_contractor, {LEADERS}, region, state FROM placed))"""

ALL_STAGES = ",\n".join([STAGE_HEADCOUNT_CTE, STAGE_HIRES_CTE, STAGE_TERMINATIONS_CTE,
                         STAGE_TRAININGS_CTE, STAGE_SURVEYS_CTE])
WITH_FACT = f"WITH {ALL_STAGES},\n{PLACED_CTE},\n{FACT_CTE}"
WITH_STAGES = f"WITH {ALL_STAGES}"


ATTRITION_RESTATEMENTS_SQL = f"""{WITH_FACT},
loads AS (
  SELECT employee_id, {repair('period_date')} AS period_date, {repair('termination_date')} AS termination_date,
    {title('termination_type')} AS termination_type, coalesce(termination_reason, 'Other') AS termination_reason,
    {title('job_name')} AS job_name, job_name_code AS job_code, {contractor('999%')} AS is_contractor, {LEADERS},
    CAST(timezone('UTC', ingested_at) AS DATE) AS loaded_on FROM source_terminations),
t AS (
  SELECT f.period_date, (SELECT min(loaded_on) FROM loads l WHERE {' AND '.join(
      f'l.{c} IS NOT DISTINCT FROM f.{c}' for c in (
          'employee_id', 'period_date', 'termination_date', 'termination_type', 'termination_reason', 'job_name', 'job_code',
          'is_contractor', *LEADERS.split(', ')))}) AS loaded_on
  FROM employee_monthly f WHERE metric = 'Terminations'),
m AS (SELECT period_date, count(DISTINCT CASE WHEN metric = 'Headcount' THEN employee_id END) AS e
      FROM employee_monthly GROUP BY 1),
d AS (SELECT period_date, (lag(e) OVER (ORDER BY period_date NULLS LAST) + e) / 2 AS mean FROM m),
a AS (SELECT period_date, loaded_on, count(*) AS added FROM t WHERE period_date IS NOT NULL GROUP BY 1, 2)
SELECT a.period_date AS period_start, loaded_on, added AS terminations_added,
  CAST(sum(added) OVER w AS BIGINT) AS terminations, sum(added) OVER w / nullif(mean, 0) AS attrition_monthly
FROM a JOIN d USING (period_date) WINDOW w AS (PARTITION BY a.period_date ORDER BY loaded_on)"""

TRAINING_RETENTION_EFFECT_SQL = f"""{WITH_STAGES},
r AS (SELECT employee_id, lower(trim(training_name, ' 	
')) AS training_name, {repair('training_end_date')} AS ended
      FROM source_trainings WHERE lower(trim(training_completion, ' 	
')) IN ('complete', 'completed')
        AND employee_id IS NOT NULL AND training_name IS NOT NULL),
c AS (SELECT employee_id, training_name, date_trunc('month', min(ended)) AS done FROM r GROUP BY 1, 2),
s AS (SELECT DISTINCT employee_id, period_date_clean AS p, job_name_clean AS j, region AS g FROM stage_headcount
      WHERE employee_id IS NOT NULL AND period_date_clean <= {CUTOFF} - INTERVAL 12 MONTH),
f AS (SELECT *, EXISTS (FROM stage_terminations t WHERE t.employee_id = s.employee_id
        AND t.period_date_clean > s.p AND t.period_date_clean <= s.p + INTERVAL 12 MONTH)::INTEGER AS leaves FROM s),
pairs AS (
  SELECT c.training_name, a.employee_id, a.p, a.j, a.g, any_value(a.leaves) AS leaves, avg(b.leaves) AS others
  FROM f a JOIN c ON c.employee_id = a.employee_id AND c.done = a.p
  JOIN f b ON b.p = a.p AND b.j IS NOT DISTINCT FROM a.j AND b.g IS NOT DISTINCT FROM a.g
  ANTI JOIN c AS x ON x.employee_id = b.employee_id AND x.training_name = c.training_name
  GROUP BY 1, 2, 3, 4, 5)
SELECT training_name, count(*) AS participants, avg(leaves) AS left_rate, avg(others) AS comparison_left_rate
FROM pairs GROUP BY 1"""


def _column_profile(table: str, column: str, kind: str) -> str:
    text = {"date": f"strftime({column}, '%Y-%m-%d')", "timestamp": f"strftime(timezone('UTC', {column}), '%Y-%m-%d %H:%M:%S')",
            "double": f"CAST({column} AS VARCHAR)"}.get(kind, column)
    return f"""SELECT '{table}', '{column}', sum(n)::BIGINT, sum(CASE WHEN v IS NULL THEN n ELSE 0 END)::BIGINT,
  sum(CASE WHEN trim(t, ' ') = '' THEN n ELSE 0 END)::BIGINT,
  count(v), arg_min(t, v), arg_max(t, v), first(t ORDER BY v IS NULL, n DESC, v), coalesce(max(CASE WHEN v IS NOT NULL THEN n END), 0)
FROM (SELECT {column} AS v, {text} AS t, count(*) AS n FROM {table} GROUP BY 1, 2)"""


PROFILE_SOURCES_SQL = "\nUNION ALL\n".join(
    _column_profile(table, field.name, field.dataType.simpleString()) for table, schema in SOURCE_SCHEMAS.items()
    if table in ("source_headcount", "source_hires", "source_terminations", "source_trainings", "source_surveys")
    for field in schema.fields)

TERMINATION_CORRECTIONS_SQL = """
WITH g AS (SELECT employee_id, period_date, termination_date,
             list_sort(list_distinct(list(termination_reason) FILTER
               (WHERE termination_reason IS NOT NULL))) AS reasons,
             bool_or(termination_reason IS NULL) AS has_null_reason,
             max(ingested_at) AS latest_ingested_at,
             count(DISTINCT termination_reason)
               + max(CASE WHEN termination_reason IS NULL THEN 1 ELSE 0 END) AS n
           FROM source_terminations GROUP BY 1, 2, 3),
l AS (SELECT s.employee_id, s.period_date, s.termination_date,
        count(DISTINCT s.termination_reason)
          + max(CASE WHEN s.termination_reason IS NULL THEN 1 ELSE 0 END) AS ln,
        any_value(s.termination_reason) AS any_reason
      FROM source_terminations s JOIN g
        ON s.employee_id IS NOT DISTINCT FROM g.employee_id
       AND s.period_date IS NOT DISTINCT FROM g.period_date
       AND s.termination_date IS NOT DISTINCT FROM g.termination_date
       AND s.ingested_at = g.latest_ingested_at
      GROUP BY 1, 2, 3)
SELECT g.employee_id, g.period_date, g.termination_date, coalesce(g.reasons, []) AS reasons,
       g.has_null_reason, g.latest_ingested_at,
       CASE WHEN l.ln = 1 THEN l.any_reason END AS latest_reason
FROM g JOIN l ON g.employee_id IS NOT DISTINCT FROM l.employee_id
  AND g.period_date IS NOT DISTINCT FROM l.period_date
  AND g.termination_date IS NOT DISTINCT FROM l.termination_date
WHERE g.n > 1"""

INTERNAL_MOVES_SQL = f"""{WITH_STAGES},
mo AS (SELECT employee_id, CAST(date_trunc('month', period_date_clean) AS DATE) AS period_start,
         min(region) AS region, min(job_name_clean) AS job, min(direct_manager) AS manager
       FROM stage_headcount WHERE employee_id IS NOT NULL AND period_date_clean IS NOT NULL
       GROUP BY 1, 2),
lg AS (SELECT *, lag(period_start) OVER w AS pp, lag(region) OVER w AS pr,
         lag(job) OVER w AS pj, lag(manager) OVER w AS pm
       FROM mo WINDOW w AS (PARTITION BY employee_id ORDER BY period_start)),
adj AS (SELECT * FROM lg WHERE CAST(pp + INTERVAL 1 MONTH AS DATE) = period_start),
mv AS (SELECT period_start, 'region' AS move_kind FROM adj WHERE region IS DISTINCT FROM pr
       UNION ALL SELECT period_start, 'job' FROM adj WHERE job IS DISTINCT FROM pj
       UNION ALL SELECT period_start, 'manager' FROM adj WHERE manager IS DISTINCT FROM pm)
SELECT period_start, move_kind, count(*) AS employees FROM mv GROUP BY 1, 2"""

VERSION = f"job_name_clean, job_code, is_contractor, {LEADERS}, direct_manager, region, state"
EMPLOYEE_HISTORY_SQL = f"""{WITH_STAGES},
m AS (SELECT DISTINCT employee_id, {VERSION}, CAST(date_trunc('month', period_date_clean) AS DATE) AS month
      FROM stage_headcount WHERE employee_id IS NOT NULL AND period_date_clean <= {AS_OF}),
i AS (SELECT *, year(month) * 12 + month(month) - row_number() OVER
        (PARTITION BY employee_id, {VERSION} ORDER BY month) AS island FROM m)
SELECT employee_id, min(month) AS valid_from, last_day(max(month)) AS valid_to,
       max(month) = (SELECT max(month) FROM m) AS is_current, {VERSION}
FROM i GROUP BY employee_id, {VERSION}, island"""

TENURE_SURVIVAL_SQL = f"""{WITH_STAGES},
s AS (SELECT employee_id, min(hire_date) AS start FROM stage_hires
      WHERE employee_id IS NOT NULL AND hire_date <= {AS_OF} GROUP BY 1),
j AS (SELECT DISTINCT s.employee_id, s.start, h.job_name_clean AS job_name
      FROM s JOIN stage_hires h ON h.employee_id = s.employee_id AND h.hire_date = s.start),
f AS (SELECT j.*, (SELECT min(termination_date) FROM stage_terminations t WHERE t.employee_id = j.employee_id
                     AND t.termination_date BETWEEN j.start AND {AS_OF}) AS gone,
             (SELECT max(least(last_day(period_date_clean), {AS_OF})) FROM stage_headcount h
              WHERE h.employee_id = j.employee_id AND h.period_date_clean <= {AS_OF}) AS seen FROM j),
d AS (SELECT job_name, gone, CAST(coalesce(gone, seen) - start AS INTEGER) AS days FROM f
      WHERE coalesce(gone, seen) >= start),
r AS (SELECT job_name, days, count(gone) AS leavers,
             CAST(sum(count(*)) OVER (PARTITION BY job_name ORDER BY days DESC) AS BIGINT) AS at_risk
      FROM d GROUP BY 1, 2)
SELECT a.job_name, a.days AS tenure_days, a.at_risk, a.leavers, product(1 - b.leavers / b.at_risk) AS survival
FROM r a JOIN r b ON b.job_name IS NOT DISTINCT FROM a.job_name AND b.days <= a.days
WHERE a.leavers > 0 GROUP BY ALL"""

_MONTHS = "year({0}) * 12 + month({0})"
LATE_LEAVER_ESTIMATE_SQL = f"""
WITH c AS (SELECT year({AS_OF}) * 12 + month({AS_OF}) - 1 AS latest),
l AS (SELECT employee_id, {_MONTHS.format(repair('period_date'))} AS p,
        min({_MONTHS.format("timezone('UTC', ingested_at)")}) AS loaded
      FROM source_terminations WHERE employee_id IS NOT NULL AND period_date IS NOT NULL GROUP BY 1, 2),
k AS (SELECT p, greatest(loaded - p, 0) AS delay, latest - p AS a FROM l, c WHERE p <= latest AND loaded <= latest),
m AS (SELECT p, a, count(*) AS reported FROM k GROUP BY 1, 2),
cum AS (SELECT m.p, m.a, d, (SELECT count(*) FROM k WHERE k.p = m.p AND k.delay <= d) AS n
        FROM m, range(0, (SELECT max(a) + 1 FROM m)) r(d) WHERE d <= m.a),
f AS (SELECT x.d, sum(y.n) / nullif(sum(x.n), 0) AS factor FROM cum x JOIN cum y ON y.p = x.p AND y.d = x.d + 1
      WHERE x.a > x.d GROUP BY 1),
e AS (SELECT m.p, m.reported, m.reported * CASE WHEN count(f.d) = count(f.factor)
               THEN coalesce(product(f.factor), 1.0) END AS total
      FROM m LEFT JOIN f ON f.d >= m.a GROUP BY 1, 2)
SELECT make_date(CAST((p - 1) // 12 AS BIGINT), CAST((p - 1) % 12 + 1 AS BIGINT), 1) AS period_start, reported,
       total AS expected_total, greatest(total - reported, 0.0) + 0 * total AS expected_missing FROM e"""

TURNOVER_CHANGE_BREAKDOWN_SQL = f"""{WITH_STAGES},
h AS (SELECT DISTINCT employee_id, period_date_clean AS p, job_name_clean AS job_name, region FROM stage_headcount
      WHERE employee_id IS NOT NULL AND period_date_clean <= {AS_OF}),
t AS (SELECT DISTINCT employee_id, (SELECT max(p) FROM h WHERE h.employee_id = t.employee_id
        AND h.p <= t.period_date_clean) AS p
      FROM stage_terminations t WHERE employee_id IS NOT NULL AND period_date_clean <= {AS_OF}),
g AS (SELECT year(h.p) AS y, job_name, region, count(*) AS staff, count(t.employee_id) AS leavers
      FROM h LEFT JOIN t ON t.employee_id = h.employee_id AND t.p = h.p GROUP BY 1, 2, 3),
r AS (SELECT *, staff / sum(staff) OVER w AS s, leavers / staff AS r, sum(leavers) OVER w / sum(staff) OVER w AS mean
      FROM g WINDOW w AS (PARTITION BY y)),
years AS (SELECT a.y, any_value(a.mean) AS now, any_value(b.mean) AS before FROM r a JOIN r b ON b.y = a.y - 1 GROUP BY 1),
names AS (SELECT DISTINCT years.y, job_name, region FROM years JOIN r ON r.y IN (years.y, years.y - 1)),
x AS (SELECT n.y, n.job_name, n.region, coalesce(a.s, 0) AS s1, coalesce(b.s, 0) AS s0, coalesce(a.r, b.r) AS r1,
        coalesce(b.r, a.r) AS r0, (years.now + years.before) / 2 AS mean
      FROM names n JOIN years ON years.y = n.y
      LEFT JOIN r a ON a.y = n.y AND a.job_name IS NOT DISTINCT FROM n.job_name AND a.region IS NOT DISTINCT FROM n.region
      LEFT JOIN r b ON b.y = n.y - 1 AND b.job_name IS NOT DISTINCT FROM n.job_name
        AND b.region IS NOT DISTINCT FROM n.region)
SELECT CAST(y AS INTEGER) AS year, job_name, region, (s1 + s0) / 2 * (r1 - r0) AS rate_effect,
       (s1 - s0) * ((r1 + r0) / 2 - mean) AS mix_effect FROM x"""

HR_REFERENCE_SQL: dict[str, str] = {
    "employee_history": EMPLOYEE_HISTORY_SQL,
    "attrition_restatements": ATTRITION_RESTATEMENTS_SQL,
    "training_retention_effect": TRAINING_RETENTION_EFFECT_SQL,
    "profile_sources": PROFILE_SOURCES_SQL,
    "tenure_survival": TENURE_SURVIVAL_SQL,
    "late_leaver_estimate": LATE_LEAVER_ESTIMATE_SQL,
    "turnover_change_breakdown": TURNOVER_CHANGE_BREAKDOWN_SQL,
    "internal_moves": INTERNAL_MOVES_SQL,
    "termination_corrections": TERMINATION_CORRECTIONS_SQL,
    "incremental_employee_monthly": f"{WITH_FACT} SELECT * FROM employee_monthly",
    "stage_headcount": f"{WITH_STAGES} SELECT * FROM stage_headcount",
    "stage_hires": f"{WITH_STAGES} SELECT * FROM stage_hires",
    "stage_terminations": f"{WITH_STAGES} SELECT * FROM stage_terminations",
    "stage_trainings": f"{WITH_STAGES} SELECT * FROM stage_trainings",
    "stage_surveys": f"{WITH_STAGES} SELECT * FROM stage_surveys",
    "employee_monthly": f"{WITH_FACT} SELECT * FROM employee_monthly",
    "termination_location": f"""{WITH_FACT}
SELECT DISTINCT employee_id, period_date_clean, termination_date, termination_reason,
       exec_leader, region, state FROM placed""",
    "leavers_without_snapshot": f"""{WITH_STAGES}
SELECT DISTINCT employee_id, period_date_clean, termination_date, exec_leader,
       CASE WHEN exec_leader = 'Alex Kim' THEN 'WEST' ELSE 'EAST' END AS assigned_region
FROM stage_terminations t WHERE NOT EXISTS (
  SELECT 1 FROM stage_headcount h
  WHERE h.employee_id = t.employee_id AND h.period_date_clean = t.period_date_clean)""",
    "check_terminations_not_null": """
SELECT 'employee_id' AS failed_column, * FROM source_terminations WHERE employee_id IS NULL
UNION ALL
SELECT 'termination_date', * FROM source_terminations WHERE termination_date IS NULL""",
    "check_fact_employee_not_null": f"{WITH_FACT} SELECT * FROM employee_monthly "
                                    f"WHERE employee_id IS NULL",
    "check_fact_metric_values": f"""{WITH_FACT}
SELECT metric, count(*) AS row_count FROM employee_monthly
WHERE metric NOT IN ('Headcount','Hires','Terminations','Surveys','Trainings') GROUP BY 1""",
    "check_staged_termination_key_unique": f"""{WITH_STAGES}
SELECT employee_id, period_date_clean, termination_date, count(*) AS row_count
FROM stage_terminations GROUP BY ALL HAVING count(*) > 1""",
    "source_freshness": f"""
SELECT 'source_headcount' AS source_name, 'period_date' AS loaded_at_field,
       max(period_date) AS latest_loaded,
       CAST({AS_OF} - max(period_date) AS INTEGER) AS age_days FROM source_headcount
UNION ALL SELECT 'source_hires', 'period_date', max(period_date),
       CAST({AS_OF} - max(period_date) AS INTEGER) FROM source_hires
UNION ALL SELECT 'source_terminations', 'period_date', max(period_date),
       CAST({AS_OF} - max(period_date) AS INTEGER) FROM source_terminations
UNION ALL SELECT 'source_trainings', 'training_end_date', max(training_end_date),
       CAST({AS_OF} - max(training_end_date) AS INTEGER) FROM source_trainings""",
    "damaged_century_dates": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
        f"count(CASE WHEN year({c}) < 100 THEN 1 END) AS damaged_rows, "
        f"count(CASE WHEN {c} IS NULL THEN 1 END) AS null_rows FROM {t}"
        for t, c in [("source_headcount", "period_date"), ("source_hires", "period_date"),
                     ("source_hires", "hire_date"), ("source_terminations", "period_date"),
                     ("source_terminations", "termination_date"),
                     ("source_trainings", "training_start_date"),
                     ("source_trainings", "training_end_date")]),
    "duplicate_source_rows": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
        f"AS repeated_rows"
        for t in ["source_headcount", "source_hires", "source_terminations", "source_trainings",
                  "source_surveys"]),
    "unparsed_contractor_flags": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, is_contractor AS raw_value, count(*) AS row_count "
        f"FROM {t} WHERE is_contractor IS NULL OR lower(trim(is_contractor, ' ')) NOT IN "
        f"('true','t','yes','y','on','1','false','f','no','n','off','0') GROUP BY 1, 2"
        for t in ["source_headcount", "source_hires", "source_terminations"]),
    "future_period_rows": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(CASE WHEN period_date > {CUTOFF} THEN 1 END) "
        f"AS dropped_future, count(CASE WHEN period_date IS NULL THEN 1 END) AS dropped_null, "
        f"count(CASE WHEN period_date <= {CUTOFF} AND year(period_date) < 100 AND "
        f"{repair('period_date')} > {CUTOFF} THEN 1 END) AS kept_damaged_future, "
        f"count(CASE WHEN period_date <= {CUTOFF} THEN 1 END) AS kept_rows FROM {t}"
        for t in ["source_headcount", "source_hires"]),
    "span_of_control": f"""{WITH_STAGES}
SELECT period_date_clean AS period_start, direct_manager,
       count(DISTINCT employee_id) AS direct_reports, count(*) AS snapshot_rows
FROM stage_headcount WHERE direct_manager IS NOT NULL GROUP BY 1, 2""",
    "active_trainings_by_name": f"""{WITH_STAGES}
SELECT training_name, count(CASE WHEN training_status = 'Active' THEN 1 END) AS active_rows,
       count(CASE WHEN training_status = 'Inactive' THEN 1 END) AS inactive_rows,
       count(DISTINCT employee_id) AS employees FROM stage_trainings GROUP BY 1""",
    "survey_response_summary": f"""{WITH_STAGES}
SELECT survey_name, survey_section, count(*) AS responses,
       count(CASE WHEN section_answered = 'Yes' THEN 1 END) AS answered,
       count(DISTINCT employee_id) AS respondents,
       count(CASE WHEN section_answered = 'Yes' THEN 1 END) / count(*) AS answered_share,
       avg(section_score) AS mean_score FROM stage_surveys GROUP BY 1, 2""",
    "survey_scores_by_leader": f"""{WITH_STAGES}
SELECT exec_leader, survey_name, count(DISTINCT employee_id) AS respondents,
       count(section_score) AS scored_rows, avg(section_score) AS mean_score
FROM stage_surveys GROUP BY 1, 2""",
    "headcount_movement": f"""{WITH_FACT},
mv AS (SELECT period_date AS period_start,
        count(DISTINCT CASE WHEN metric = 'Hires' THEN employee_id END) AS hires,
        count(DISTINCT CASE WHEN metric = 'Terminations' THEN employee_id END) AS terminations,
        count(DISTINCT CASE WHEN metric = 'Headcount' THEN employee_id END) AS ending_headcount
       FROM employee_monthly WHERE period_date IS NOT NULL GROUP BY 1)
SELECT period_start, lag(ending_headcount) OVER (ORDER BY period_start) AS beginning_headcount,
       hires, terminations, ending_headcount FROM mv ORDER BY period_start""",
    "tenure_at_termination": f"""{WITH_STAGES},
p AS (SELECT DISTINCT employee_id, termination_date FROM stage_terminations
      WHERE employee_id IS NOT NULL AND termination_date IS NOT NULL),
x AS (SELECT p.employee_id, p.termination_date, max(h.hire_date) AS hire_date
      FROM p JOIN stage_hires h ON h.employee_id = p.employee_id
       AND h.hire_date <= p.termination_date GROUP BY 1, 2)
SELECT employee_id, termination_date, hire_date,
       CAST(termination_date - hire_date AS INTEGER) AS tenure_days FROM x""",
    "rehires": f"""{WITH_STAGES},
p AS (SELECT DISTINCT employee_id, termination_date FROM stage_terminations
      WHERE employee_id IS NOT NULL AND termination_date IS NOT NULL),
x AS (SELECT p.employee_id, p.termination_date, min(h.hire_date) AS rehire_date
      FROM p JOIN stage_hires h ON h.employee_id = p.employee_id
       AND h.hire_date > p.termination_date GROUP BY 1, 2)
SELECT employee_id, termination_date, rehire_date,
       CAST(rehire_date - termination_date AS INTEGER) AS gap_days FROM x""",
    "late_hire_entries": f"""{WITH_STAGES}
SELECT employee_id, period_date_clean, hire_date,
       CAST((year(period_date_clean) * 12 + month(period_date_clean))
          - (year(hire_date) * 12 + month(hire_date)) AS INTEGER) AS months_off
FROM stage_hires WHERE period_date_clean IS NOT NULL AND hire_date IS NOT NULL
  AND date_trunc('month', period_date_clean) <> date_trunc('month', hire_date)""",
    "employment_spells": f"""{WITH_STAGES},
mo AS (SELECT DISTINCT employee_id, CAST(date_trunc('month', period_date_clean) AS DATE) AS month
       FROM stage_headcount WHERE employee_id IS NOT NULL AND period_date_clean IS NOT NULL),
isl AS (SELECT *, (year(month) * 12 + month(month)) - row_number() OVER
               (PARTITION BY employee_id ORDER BY month) AS g FROM mo)
SELECT employee_id, min(month) AS spell_start, max(month) AS spell_end,
       CAST(count(*) AS INTEGER) AS months FROM isl GROUP BY employee_id, g""",
    "job_title_map": f"""
SELECT 'headcount' AS feed, job_name, job_name_code, {HC_TITLE} AS job_name_clean,
       job_name_code AS job_code, {HC_TITLE} || ' - ' || job_name_code AS job_description,
       count(*) AS row_count
FROM source_headcount WHERE period_date <= {CUTOFF} GROUP BY 1, 2, 3
UNION ALL
SELECT 'hires', job_name, job_name_code, {title('job_name')}, upper(job_name_code),
       {title('job_name')} || ' - ' || job_name_code, count(*)
FROM source_hires WHERE period_date <= {CUTOFF} GROUP BY 1, 2, 3
UNION ALL
SELECT 'terminations', job_name, job_name_code, {title('job_name')}, job_name_code,
       {title('job_name')} || ' - ' || job_name_code, count(*)
FROM source_terminations GROUP BY 1, 2, 3""",
    "late_terminations": f"""
SELECT * FROM (
  SELECT employee_id, {repair('period_date')} AS period_date,
         {repair('termination_date')} AS termination_date, termination_reason, ingested_at,
         CAST(CAST(timezone('UTC', ingested_at) AS DATE)
              - last_day({repair('period_date')}) AS INTEGER) AS days_late
  FROM source_terminations) WHERE period_date IS NOT NULL AND days_late > 31""",
    "termination_reason_mix": f"""{WITH_FACT},
l AS (SELECT beg_of_quarter AS quarter_start, termination_reason, employee_id
      FROM employee_monthly WHERE metric = 'Terminations' AND employee_id IS NOT NULL
        AND beg_of_quarter IS NOT NULL),
q AS (SELECT quarter_start, count(DISTINCT employee_id) AS n FROM l GROUP BY 1)
SELECT l.quarter_start, l.termination_reason, count(DISTINCT l.employee_id) AS leavers,
       count(DISTINCT l.employee_id) / any_value(q.n) AS share
FROM l JOIN q USING (quarter_start) GROUP BY 1, 2""",
    "quarterly_headcount_snapshot": f"""{WITH_FACT},
c AS (SELECT beg_of_quarter AS quarter_start, max(period_date) AS closing_month
      FROM employee_monthly WHERE metric = 'Headcount' GROUP BY 1)
SELECT c.quarter_start, c.closing_month, f.region, f.job_name,
       count(DISTINCT f.employee_id) AS headcount
FROM employee_monthly f JOIN c ON f.beg_of_quarter IS NOT DISTINCT FROM c.quarter_start
  AND f.period_date = c.closing_month WHERE f.metric = 'Headcount' GROUP BY 1, 2, 3, 4""",
    "leader_headcount_rollup": f"""{WITH_STAGES}
SELECT period_date_clean AS period_start,
       CAST(4 - grouping(exec_leader) - grouping(l1_from_top_leader)
            - grouping(l2_from_top_leader) - grouping(l3_from_top_leader) AS INTEGER) AS level,
       {LEADERS}, count(DISTINCT employee_id) AS headcount
FROM stage_headcount GROUP BY GROUPING SETS ((period_date_clean),
  (period_date_clean, exec_leader), (period_date_clean, exec_leader, l1_from_top_leader),
  (period_date_clean, exec_leader, l1_from_top_leader, l2_from_top_leader),
  (period_date_clean, {LEADERS}))""",
    "contractor_share": f"""{WITH_STAGES},
e AS (SELECT period_date_clean AS period_start, region, employee_id,
        bool_or(coalesce(is_contractor = TRUE, FALSE)) AS any_true,
        bool_or(is_contractor IS NULL) AS any_null
      FROM stage_headcount WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT DISTINCT period_date_clean AS period_start, region FROM stage_headcount),
c AS (SELECT period_start, region, count(*) AS employees,
        count(CASE WHEN any_true THEN 1 END) AS contractors,
        count(CASE WHEN NOT any_true AND any_null THEN 1 END) AS unknown FROM e GROUP BY 1, 2)
SELECT g.period_start, g.region, coalesce(c.employees, 0) AS employees,
       coalesce(c.contractors, 0) AS contractors, coalesce(c.unknown, 0) AS unknown,
       coalesce(c.contractors, 0) / nullif(coalesce(c.employees, 0), 0) AS contractor_share
FROM g LEFT JOIN c ON g.period_start IS NOT DISTINCT FROM c.period_start
  AND g.region IS NOT DISTINCT FROM c.region""",
    "headcount_without_hire": f"""{WITH_STAGES},
f AS (SELECT employee_id, min(period_date_clean) AS first_month FROM stage_headcount
      WHERE employee_id IS NOT NULL AND period_date_clean IS NOT NULL GROUP BY 1)
SELECT first_month, count(*) AS employees FROM f
WHERE first_month > (SELECT min(period_date_clean) FROM stage_headcount)
  AND employee_id NOT IN (SELECT employee_id FROM stage_hires WHERE employee_id IS NOT NULL)
GROUP BY 1""",
    "trainings_after_termination": f"""{WITH_STAGES},
lt AS (SELECT employee_id, max(termination_date) AS last_termination FROM stage_terminations
       WHERE employee_id IS NOT NULL AND termination_date IS NOT NULL GROUP BY 1)
SELECT t.employee_id, t.training_name, t.training_start_date_clean, lt.last_termination
FROM stage_trainings t JOIN lt ON lt.employee_id = t.employee_id
WHERE t.training_start_date_clean > lt.last_termination""",
    "survey_participation_by_region": f"""{WITH_STAGES},
pm AS (SELECT employee_id, period_date_clean, min(region) AS region FROM stage_headcount
       WHERE employee_id IS NOT NULL AND period_date_clean IS NOT NULL GROUP BY 1, 2),
er AS (SELECT employee_id, arg_max_null(region, period_date_clean) AS region FROM pm GROUP BY 1),
el AS (SELECT region, count(*) AS eligible FROM er GROUP BY 1),
pa AS (SELECT er.region, s.survey_name, count(DISTINCT s.employee_id) AS participants
       FROM stage_surveys s JOIN er ON er.employee_id = s.employee_id
       WHERE s.section_answered = 'Yes' GROUP BY 1, 2)
SELECT pa.region, pa.survey_name, el.eligible, pa.participants,
       pa.participants / el.eligible AS participation
FROM pa JOIN el ON pa.region IS NOT DISTINCT FROM el.region""",
}
