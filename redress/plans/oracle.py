"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each statement reads the input tables as views named after them
(``complaint_export``, ``complaint_revisions``, ``product_groups``,
``state_population``, ``name_overrides``) and uses the warehouse's default run
parameters. The tests compare the Spark jobs with these statements; they are
a second, independent statement of the semantics, not the implementation.
"""

from __future__ import annotations

from redress.functions.text import SPACE_CHARS
from redress.sources.tables import EXPORT_COLUMNS

_SP = "".join(SPACE_CHARS)


def _clean(col: str) -> str:
    return f"nullif(trim({col}, '{_SP}'), '')"


# Run parameters: start date, clock, load stamp, audit window and products.
LOADED_AT = "TIMESTAMPTZ '2026-08-06 00:00:00+00'"


STAGING_CTE = f"""
staged AS (
  SELECT
    complaint_id::varchar AS complaint_id,
    (date_received AT TIME ZONE 'UTC')::date AS received_date,
    (date_sent_to_company AT TIME ZONE 'UTC')::date AS sent_to_company_date,
    {_clean('product')} AS product,
    {_clean('sub_product')} AS sub_product,
    {_clean('issue')} AS issue,
    {_clean('sub_issue')} AS sub_issue,
    {_clean('tags')} AS tags,
    {_clean('company')} AS company_name_raw,
    CASE upper({_clean('state')})
      WHEN 'NONE' THEN NULL
      WHEN 'UNITED STATES MINOR OUTLYING ISLANDS' THEN 'UM'
      ELSE upper({_clean('state')}) END AS state_code,
    {_clean('zip_code')} AS zip_code,
    {_clean('submitted_via')} AS submission_channel,
    {_clean('company_response_to_consumer')} AS company_response,
    {_clean('company_public_response')} AS company_public_response,
    timely_response AS is_timely_response,
    {LOADED_AT} AS loaded_at
  FROM complaint_export
  WHERE complaint_id IS NOT NULL AND date_received >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


STAGE_COMPLAINTS = _with(STAGING_CTE) + " SELECT * FROM staged"


DIM_STATE = """
SELECT state_code, state_name, census_region, jurisdiction_type, population,
       population IS NULL AS is_unpopulated
FROM state_population"""


STAGING_DROP_REPORT = """
SELECT 'null_id' AS reason, count(*)::bigint AS row_count FROM complaint_export
WHERE complaint_id IS NULL
UNION ALL
SELECT 'before_start', count(*)::bigint FROM complaint_export
WHERE complaint_id IS NOT NULL
  AND NOT coalesce(date_received >= TIMESTAMPTZ '2020-01-01 00:00:00+00', false)
UNION ALL
SELECT 'kept', count(*)::bigint FROM complaint_export
WHERE complaint_id IS NOT NULL AND date_received >= TIMESTAMPTZ '2020-01-01 00:00:00+00'"""

CHANNEL_VIOLATIONS = _with(STAGING_CTE) + """
SELECT submission_channel, count(*)::bigint AS rows FROM staged
WHERE submission_channel IS NOT NULL
  AND submission_channel NOT IN ('Web', 'Phone', 'Referral', 'Postal mail', 'Fax', 'Email',
                                 'Web Referral')
GROUP BY submission_channel"""

UNMAPPED_PRODUCTS = _with(STAGING_CTE) + """
SELECT s.product, count(*)::bigint AS complaints, min(s.received_date) AS first_received,
       max(s.received_date) AS last_received
FROM staged s WHERE s.product IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_groups g WHERE g.product = s.product)
GROUP BY s.product"""

RAW_DUPLICATE_IDS = """
SELECT complaint_id, sum(n)::bigint AS occurrences, count(*)::bigint AS distinct_versions
FROM (SELECT *, count(*) AS n FROM complaint_export WHERE complaint_id IS NOT NULL
      GROUP BY ALL) v
GROUP BY complaint_id HAVING sum(n) > 1"""

OVERRIDE_COLLISIONS = """
SELECT upper(variant_name) AS variant_upper, count(*)::bigint AS rows,
       count(DISTINCT canonical_name)::bigint AS targets
FROM name_overrides WHERE variant_name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""


ZIP3_SUMMARY = _with(STAGING_CTE) + """
SELECT state_code, substr(zip_code, 1, 3) AS zip3, count(*)::bigint AS complaint_count,
       count(*) FILTER (WHERE NOT regexp_full_match(zip_code, '[0-9]{5}'))::bigint
         AS truncated_count
FROM staged
WHERE zip_code IS NOT NULL AND regexp_full_match(substr(zip_code, 1, 3), '[0-9]{3}')
GROUP BY 1, 2"""

NARRATIVE_COVERAGE = """
SELECT product, count(*)::bigint AS rows,
       count(*) FILTER (WHERE consumer_complaint_narrative <> '')::bigint AS with_narrative,
       avg(length(consumer_complaint_narrative))
         FILTER (WHERE consumer_complaint_narrative <> '')::double AS mean_chars,
       max(length(consumer_complaint_narrative))
         FILTER (WHERE consumer_complaint_narrative <> '')::bigint AS max_chars
FROM complaint_export GROUP BY product"""


MERGE_REVISIONS = """
WITH versions AS (
  SELECT DISTINCT complaint_id, NULL::timestamptz AS exported_at, date_received, product,
         sub_product, issue, company, state, zip_code, submitted_via, date_sent_to_company,
         company_response_to_consumer, timely_response
  FROM complaint_export WHERE complaint_id IS NOT NULL
  UNION
  SELECT complaint_id, exported_at, date_received, product, sub_product, issue, company, state,
         zip_code, submitted_via, date_sent_to_company, company_response_to_consumer,
         timely_response
  FROM complaint_revisions WHERE complaint_id IS NOT NULL
),
newest AS (SELECT complaint_id, max(exported_at) AS m FROM versions GROUP BY complaint_id)
SELECT v.* FROM versions v JOIN newest n ON v.complaint_id = n.complaint_id
WHERE v.exported_at IS NOT DISTINCT FROM n.m"""

ISSUE_TOP_BY_PRODUCT = _with(STAGING_CTE) + """,
counted AS (
  SELECT product, issue, count(*)::bigint AS complaint_count FROM staged
  WHERE product IS NOT NULL AND issue IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product
                               ORDER BY complaint_count DESC, issue)::int AS rank,
         complaint_count / sum(complaint_count) OVER (PARTITION BY product) AS share_of_product
  FROM counted
)
SELECT product, rank, issue, complaint_count, share_of_product::double AS share_of_product
FROM ranked WHERE rank <= 5"""


DEV_STAGE_COMPLAINTS = _with(STAGING_CTE) + \
    " SELECT * FROM staged WHERE received_date >= DATE '2026-05-08'"

_EXPORT_NAMES = [f.name for f in EXPORT_COLUMNS.fields]
_RAW_NAMES = [c for c in _EXPORT_NAMES if c != "consumer_complaint_narrative"]

INGEST_EXPORT = ("SELECT " + ", ".join(_RAW_NAMES) + f", {LOADED_AT} AS _loaded_at "
                 "FROM complaint_export")

CSV_EXPORT_ROUNDTRIP = ("SELECT " + ", ".join(_RAW_NAMES + ["consumer_complaint_narrative"])
                        + " FROM complaint_export")

SOURCE_FRESHNESS = f"""
WITH recent AS (
  SELECT {LOADED_AT} AS _loaded_at FROM complaint_export
  WHERE date_received >= TIMESTAMPTZ '2025-07-03 00:00:00+00'
), newest AS (SELECT max(_loaded_at) AS newest_loaded_at FROM recent)
SELECT newest_loaded_at,
       (epoch_us(TIMESTAMPTZ '2026-08-07 00:00:00+00') - epoch_us(newest_loaded_at))
         / 3600000000.0::double AS age_hours,
       CASE WHEN newest_loaded_at IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2026-08-07 00:00:00+00') - epoch_us(newest_loaded_at))
                 / 3600000000.0 > 72 THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2026-08-07 00:00:00+00') - epoch_us(newest_loaded_at))
                 / 3600000000.0 > 26 THEN 'warn'
            ELSE 'pass' END AS status
FROM newest"""

STREAM_DAILY_COUNTS = _with(STAGING_CTE) + """
SELECT received_date, product, count(*)::bigint AS complaint_count,
       count(*) FILTER (WHERE is_timely_response = 'Yes')::bigint AS timely_count
FROM staged GROUP BY 1, 2"""

STREAM_REVISION_UPSERT = MERGE_REVISIONS


def _checks(rows: list[tuple[str, str]]) -> str:
    body = "\nUNION ALL\n".join(f"SELECT '{name}' AS check_name, ({expr})::bigint AS failures"
                                 for name, expr in rows)
    return (f"SELECT check_name AS \"check\", failures, "
            f"CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({body})")


def _repeated(table: str, expr: str, null_is_value: bool = False) -> str:
    where = "" if null_is_value else f" WHERE {expr} IS NOT NULL"
    return (f"SELECT count(*) FROM (SELECT {expr} FROM {table}{where} "
            f"GROUP BY {expr} HAVING count(*) > 1)")


_CHANNELS = "('Web', 'Phone', 'Referral', 'Postal mail', 'Fax', 'Email', 'Web Referral')"

STAGING_CHECKS = _with(STAGING_CTE) + " " + _checks([
    ("raw_id_not_null", "SELECT count(*) FROM complaint_export WHERE complaint_id IS NULL"),
    ("raw_id_unique", _repeated("complaint_export", "complaint_id")),
    ("staging_id_not_null", "SELECT count(*) FROM staged WHERE complaint_id IS NULL"),
    ("staging_id_unique", _repeated("staged", "complaint_id")),
    ("received_date_not_null", "SELECT count(*) FROM staged WHERE received_date IS NULL"),
    ("channel_accepted", "SELECT count(*) FROM staged WHERE submission_channel IS NOT NULL "
                         f"AND submission_channel NOT IN {_CHANNELS}"),
])

LOOKUP_TABLE_CHECKS = _with(STAGING_CTE) + " " + _checks([
    ("product_unique", _repeated("product_groups", "product")),
    ("product_not_null", "SELECT count(*) FROM product_groups WHERE product IS NULL"),
    ("product_group_not_null", "SELECT count(*) FROM product_groups WHERE product_group IS NULL"),
    ("state_code_unique", _repeated("state_population", "state_code")),
    ("state_code_not_null", "SELECT count(*) FROM state_population WHERE state_code IS NULL"),
    ("state_name_not_null", "SELECT count(*) FROM state_population WHERE state_name IS NULL"),
    ("jurisdiction_type_not_null",
     "SELECT count(*) FROM state_population WHERE jurisdiction_type IS NULL"),
    ("census_region_accepted", "SELECT count(*) FROM state_population WHERE census_region "
     "NOT IN ('Northeast', 'Midwest', 'South', 'West')"),
    ("jurisdiction_type_accepted", "SELECT count(*) FROM state_population WHERE "
     "jurisdiction_type NOT IN ('state', 'district', 'territory', 'freely_associated_state', "
     "'military')"),
    ("variant_name_not_null", "SELECT count(*) FROM name_overrides WHERE variant_name IS NULL"),
    ("canonical_name_not_null",
     "SELECT count(*) FROM name_overrides WHERE canonical_name IS NULL"),
    ("variant_upper_unique", _repeated("name_overrides", "upper(variant_name)")),
    ("variant_in_staging", "SELECT count(*) FROM name_overrides o WHERE variant_name IS NOT NULL "
     "AND NOT EXISTS (SELECT 1 FROM staged s WHERE s.company_name_raw = o.variant_name)"),
])

OVERRIDE_UNMATCHED = _with(STAGING_CTE) + """
SELECT variant_name, canonical_name FROM name_overrides o
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.company_name_raw = o.variant_name)"""


CHANNEL_MONTHLY_MIX = _with(STAGING_CTE) + """,
counted AS (
  SELECT date_trunc('month', received_date)::date AS month_start_date, submission_channel,
         count(*) AS n
  FROM staged GROUP BY 1, 2
)
SELECT month_start_date, submission_channel, n::bigint AS complaint_count,
       (n / sum(n) OVER (PARTITION BY month_start_date))::double AS share_of_month
FROM counted"""


OPEN_BACKLOG = "WITH merged AS (" + MERGE_REVISIONS + f"""),
per_id AS (
  SELECT complaint_id,
         bool_or(coalesce({_clean('company_response_to_consumer')} = 'In progress', false))
           AS is_open,
         min(CASE WHEN {_clean('company_response_to_consumer')} = 'In progress'
                  THEN {_clean('product')} END) AS product,
         min((date_received AT TIME ZONE 'UTC')::date) AS received
  FROM merged GROUP BY complaint_id
)
SELECT product, count(*)::bigint AS open_count, min(received) AS oldest_received,
       avg(DATE '2026-10-15' - received)::double AS mean_age_days
FROM per_id WHERE is_open GROUP BY product"""


def _profile_row(name: str, kind: str) -> str:
    text = kind == "string"
    blank = (f"count(*) FILTER (WHERE {name} IS NOT NULL AND trim({name}, '{_SP}') = '')"
             if text else "0")
    padded = (f"count(*) FILTER (WHERE {name} IS NOT NULL AND trim({name}, '{_SP}') <> {name} "
              f"AND trim({name}, '{_SP}') <> '')" if text else "0")
    return (f"SELECT '{name}' AS column_name, count(*)::bigint AS row_count, "
            f"count(*) FILTER (WHERE {name} IS NULL)::bigint AS null_count, "
            f"({blank})::bigint AS blank_count, ({padded})::bigint AS padded_count, "
            f"count(DISTINCT {name})::bigint AS distinct_count FROM complaint_export")


EXPORT_PROFILE = "\nUNION ALL\n".join(_profile_row(f.name, f.dataType.simpleString())
                                       for f in EXPORT_COLUMNS.fields)

RESPONSE_HISTORY = """
WITH cand AS (
  SELECT complaint_id, 0 AS src, NULL::timestamptz AS at_ts, date_received AS valid_from,
         company_response_to_consumer AS r, timely_response AS t, date_sent_to_company AS s,
         state AS st
  FROM complaint_export WHERE complaint_id IS NOT NULL
  UNION ALL
  SELECT complaint_id, 1, exported_at, exported_at, company_response_to_consumer,
         timely_response, date_sent_to_company, state
  FROM complaint_revisions WHERE complaint_id IS NOT NULL
),
bad AS (
  SELECT DISTINCT complaint_id FROM (
    SELECT complaint_id, src, at_ts FROM (SELECT DISTINCT complaint_id, src, at_ts, r, t, s, st FROM cand)
    GROUP BY 1, 2, 3 HAVING count(*) > 1)
),
points AS (
  SELECT complaint_id, src, at_ts, r, t, s, st, min(valid_from) AS valid_from
  FROM cand WHERE complaint_id NOT IN (SELECT complaint_id FROM bad)
  GROUP BY complaint_id, src, at_ts, r, t, s, st
),
walked AS (
  SELECT *, lag(r) OVER w AS pr, lag(t) OVER w AS pt, lag(s) OVER w AS ps, lag(st) OVER w AS pst,
         row_number() OVER w AS rn
  FROM points WINDOW w AS (PARTITION BY complaint_id ORDER BY src, valid_from)
),
kept AS (
  SELECT * FROM walked
  WHERE rn = 1 OR r IS DISTINCT FROM pr OR t IS DISTINCT FROM pt OR s IS DISTINCT FROM ps
        OR st IS DISTINCT FROM pst
),
dated AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY complaint_id ORDER BY src, valid_from) AS valid_to
  FROM kept
)
SELECT complaint_id, r AS company_response, t AS timely_response, s AS sent_to_company_at,
       st AS state, valid_from, valid_to, valid_to IS NULL AS is_current
FROM dated"""

RESPONSE_TRANSITION_COUNTS = "WITH hist AS (" + RESPONSE_HISTORY + """),
steps AS (
  SELECT complaint_id, lag(company_response) OVER w AS from_response,
         company_response AS to_response, row_number() OVER w AS rn
  FROM hist WINDOW w AS (PARTITION BY complaint_id ORDER BY valid_from)
)
SELECT from_response, to_response, count(*)::bigint AS transitions,
       count(DISTINCT complaint_id)::bigint AS complaints
FROM steps WHERE rn > 1 GROUP BY 1, 2"""


REFERENCE_SQL: dict[str, str] = {
    "dev_stage_complaints": DEV_STAGE_COMPLAINTS,
    "ingest_export": INGEST_EXPORT,
    "csv_export_roundtrip": CSV_EXPORT_ROUNDTRIP,
    "source_freshness": SOURCE_FRESHNESS,
    "stream_daily_counts": STREAM_DAILY_COUNTS,
    "stream_revision_upsert": STREAM_REVISION_UPSERT,
    "staging_checks": STAGING_CHECKS,
    "lookup_table_checks": LOOKUP_TABLE_CHECKS,
    "override_unmatched": OVERRIDE_UNMATCHED,
    "channel_monthly_mix": CHANNEL_MONTHLY_MIX,
    "open_backlog": OPEN_BACKLOG,
    "export_profile": EXPORT_PROFILE,
    "response_history": RESPONSE_HISTORY,
    "response_transition_counts": RESPONSE_TRANSITION_COUNTS,
    "stage_complaints": STAGE_COMPLAINTS,
    "dim_state": DIM_STATE,
    "staging_drop_report": STAGING_DROP_REPORT,
    "channel_violations": CHANNEL_VIOLATIONS,
    "unmapped_products": UNMAPPED_PRODUCTS,
    "raw_duplicate_ids": RAW_DUPLICATE_IDS,
    "override_collisions": OVERRIDE_COLLISIONS,
    "zip3_summary": ZIP3_SUMMARY,
    "narrative_coverage": NARRATIVE_COVERAGE,
    "merge_revisions": MERGE_REVISIONS,
    "issue_top_by_product": ISSUE_TOP_BY_PRODUCT,
}
