"""DuckDB reference SQL for the expected campaign query results on the sample extract."""

from outreach.queries import rules_sql as rules
from outreach.queries.rules_sql import (
    ENTRIES,
    LOG,
    REGIONS,
    THIS_RUN,
    count_if,
    month_of,
    stages,
)

CAMPAIGN_ALL_REGIONS = (
    f"{stages()} SELECT DATE '2026-05-01' AS campaign_month, * FROM lists"
)
CAMPAIGN_BRUSSELS = f"{CAMPAIGN_ALL_REGIONS} WHERE region = 'Brussels'"
CAMPAIGN_WALLONIE = f"{CAMPAIGN_ALL_REGIONS} WHERE region = 'Wallonie'"
CAMPAIGN_FROM_READER_TABLE = CAMPAIGN_ALL_REGIONS

CAMPAIGN_COHORT_SCOPED = (
    f"{CAMPAIGN_ALL_REGIONS} SEMI JOIN cohort USING (region, member_id)"
)

CAMPAIGN_SINGLE_CONTACT = f"""{stages()}
SELECT DATE '2026-05-01' AS campaign_month,
       coalesce((SELECT min(region) FROM due WHERE due.member_id = l.member_id),
                (SELECT min(region) FROM cohort WHERE cohort.member_id = l.member_id),
                'Brussels') AS region,
       if(bool_or(channel = 'paper'), 'paper', 'ebox') AS channel, member_id
FROM lists l WHERE member_id NOT IN ({rules.CLEAN_OPT_OUT_IDS}) GROUP BY member_id"""

_JANUARY = "DATE '2026-01-31'"
_OTHER_ELIGIBLE = rules.ranked(
    rules.current_records_with_coverage(
        f"(SELECT {_JANUARY} AS run_date)", signal="NOMAIL"
    ),
    "province IN (3, 5, 6, 10)",
)
CAMPAIGN_CUSTOM_PRESET = f"""
WITH log AS (SELECT * FROM {LOG} WHERE id IS NOT NULL),
active AS (SELECT id FROM log WHERE {rules.is_recent_read(_JANUARY, "ORG2", "23")})
SELECT DATE '2026-01-01' AS campaign_month, 'Other' AS region, * FROM (
    SELECT if(member_id IN (FROM active), 'ebox', 'paper') AS channel, member_id
    FROM {_OTHER_ELIGIBLE} SEMI JOIN {ENTRIES} ON id = member_id
    WHERE opt_out = 0 AND {rules.BIRTH_MONTH} = 12
    UNION SELECT 'paper', id FROM log WHERE {rules.is_unread_reminder(_JANUARY, "ORG2", "INVOICE")})"""


def _send_lists_sql(run_dates_sql: str, is_read_expr: str) -> str:
    """Build SQL for each run_date's send lists, replacing the log's is_read with `is_read_expr`."""
    return f"""
WITH log AS (SELECT * REPLACE ({is_read_expr} AS is_read) FROM {run_dates_sql} JOIN {LOG} ON id IS NOT NULL),
active AS (SELECT DISTINCT run_date, id AS member_id FROM log WHERE {rules.is_recent_read("run_date")})
SELECT {month_of("run_date")} AS campaign_month, region, channel, member_id FROM (
    SELECT run_date, region, if(active.member_id IS NULL, 'paper', 'ebox') AS channel, member_id
    FROM {rules.cohort(run_dates_sql)} LEFT JOIN active USING (run_date, member_id) WHERE {rules.IS_DUE}
    UNION SELECT run_date, unnest(['Brussels', 'Wallonie']), 'paper', id
    FROM log WHERE {rules.is_unread_reminder("run_date")})"""


CAMPAIGN_RESTART = _send_lists_sql(
    rules.monthly_date_series("2026-04-15", 2, "run_date"), "is_read"
)
CAMPAIGN_BACKFILL = _send_lists_sql(
    rules.monthly_date_series("2025-06-15", 12, "run_date"),
    f"if({rules.KNOWN_READ} AND read_at >= run_date, 0, is_read)",
)

CAMPAIGN_CALENDAR = f"""
SELECT run_date, {month_of("run_date")} AS campaign_month,
       month(run_date - INTERVAL 1 MONTH)::INT AS data_month,
       campaign_month - INTERVAL 1 MONTH AS data_start,
       campaign_month - INTERVAL 1 SECOND AS data_end,
       strftime(last_day(run_date), '%Y%m%d')::INT AS snapshot_end,
       strftime(last_day(run_date) + 1, '%Y%m%d')::INT AS next_start,
       (run_date - INTERVAL 18 MONTH)::DATE AS lookback_start,
       strftime(run_date, '%m_%Y') AS file_suffix
FROM (SELECT DISTINCT received_at::DATE AS run_date FROM inbox WHERE received_at IS NOT NULL)"""

OPT_OUT_IDS = rules.opt_outs()

ELIGIBLE_MEMBERS = f"SELECT * EXCLUDE (run_date) FROM {rules.eligible(THIS_RUN)}"
ELIGIBLE_MEMBERS_COLLAPSED = f"SELECT * EXCLUDE (run_date) FROM {rules.collapsed(rules.current_records_with_coverage(THIS_RUN))}"
ELIGIBLE_MEMBERS_RANKED = f"""
SELECT * EXCLUDE (run_date) FROM {rules.ranked(rules.current_records_with_coverage(THIS_RUN), rules.WALLONIE_FILTER)}"""

TARGET_POPULATION = f"""
SELECT region, id AS member_id, count(*) AS entry_count
FROM {ENTRIES} WHERE id IS NOT NULL GROUP BY ALL"""

CONTACTABLE_COHORT = f"SELECT * EXCLUDE (run_date) FROM {rules.cohort(THIS_RUN)}"
ACTIVE_READERS = f"{stages()} SELECT * FROM active"
UNREAD_RECIPIENTS = f"{stages()} SELECT * FROM unread"
EBOX_SEND_LIST = f"{stages()} SELECT * FROM ebox JOIN active USING (member_id)"

PAPER_SEND_LIST = f"""{stages()}
SELECT region, member_id, no_ebox.region IS NOT NULL AS no_ebox,
       member_id IN (SELECT member_id FROM unread) AS not_read
FROM paper LEFT JOIN no_ebox USING (region, member_id)"""

MATCHED_MEMBERS = f"""
SELECT * FROM ({ELIGIBLE_MEMBERS}) SEMI JOIN ({TARGET_POPULATION}) USING (region, member_id)"""

VALIDATION_SUMMARY = f"""{stages()}, matched AS ({MATCHED_MEMBERS})
SELECT region,
       (SELECT count(*) FROM cohort WHERE region = regions.region) AS base,
       (SELECT count(*) FROM matched WHERE region = regions.region AND opt_out = 1) AS opted_out,
       (SELECT count(*) FROM ebox WHERE region = regions.region) AS ebox_send,
       (SELECT count(*) FROM paper WHERE region = regions.region) AS paper_send,
       (SELECT count(*) FROM no_ebox WHERE region = regions.region) AS no_ebox,
       (SELECT count(*) FROM unread) AS not_read
FROM {REGIONS}"""

STAGE_FUNNEL = f"""{stages()},
staged(region, stage, id, bad) AS (
    SELECT region, 'cohort', member_id, birth_month IS NULL FROM cohort
    UNION ALL SELECT NULL, 'extract', member_id, member_id IS NULL FROM {rules.current_records_with_coverage(THIS_RUN)}
    UNION ALL SELECT NULL, 'active', id, id IS NULL FROM log WHERE {rules.is_recent_read()}
    UNION ALL SELECT NULL, 'unread', id, id IS NULL FROM log WHERE {rules.is_unread_reminder()}
    UNION ALL SELECT region, 'targets', id, id IS NULL FROM {ENTRIES}
    UNION ALL SELECT region, 'eligible', member_id, false FROM ({ELIGIBLE_MEMBERS})
    UNION ALL SELECT region, 'matched', member_id, false FROM ({MATCHED_MEMBERS})
    UNION ALL SELECT region, 'ebox', member_id, false FROM ebox
    UNION ALL SELECT region, 'no_ebox', member_id, false FROM no_ebox
    UNION ALL SELECT region, 'paper', member_id, false FROM paper),
expected AS (
    SELECT region, unnest(['extract', 'eligible', 'targets', 'matched', 'cohort', 'active',
                           'unread', 'ebox', 'no_ebox', 'paper']) AS stage FROM {REGIONS})
SELECT e.region, e.stage, count(s.stage) AS row_count, count(DISTINCT id) AS id_count,
       {count_if("bad")} AS bad_rows
FROM expected e LEFT JOIN staged s ON s.stage = e.stage AND coalesce(s.region, e.region) = e.region
GROUP BY ALL"""
