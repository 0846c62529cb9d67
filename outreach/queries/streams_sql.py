"""DuckDB reference SQL for the final output of the streaming jobs on the sample extract."""

from outreach.queries import rules_sql as rules
from outreach.queries.campaign_sql import TARGET_POPULATION
from outreach.queries.rules_sql import NOTIFIED, count_if
from outreach.queries.transfers_sql import INBOX_CHANGE_MERGE

STREAM_DELIVERY_COUNTS = f"""
SELECT received_at::DATE AS received_day, org, count(*) AS documents,
       {count_if(NOTIFIED)} AS notified, {count_if("starts_with(doc_name, 'REMIND')")} AS reminders
FROM (SELECT DISTINCT * FROM inbox)
WHERE received_at IS NOT NULL AND org IS NOT NULL GROUP BY ALL"""

STREAM_ACTIVE_READERS = f"""
SELECT id AS member_id, min(read_at) AS first_read_at, max(read_at) AS last_read_at,
       last_read_at >= DATE '2024-11-15' AS active
FROM {rules.LOG} WHERE {rules.DIGITAL} AND {rules.KNOWN_READ} AND id IS NOT NULL GROUP BY id"""

STREAM_UNREAD_REMINDERS = f"""
SELECT document_id, id AS member_id, last_day(received_at) + 1 AS followup_month
FROM {rules.with_clean_id(f"({INBOX_CHANGE_MERGE})", "beneficiary_id")}
WHERE {rules.REMINDER} AND {NOTIFIED} AND is_read = 0
  AND received_at IS NOT NULL AND id IS NOT NULL"""

STREAM_OPT_OUT_SUPPRESSION = f"""
SELECT region, member_id FROM ({TARGET_POPULATION}) WHERE member_id IN ({rules.CLEAN_OPT_OUT_IDS})"""

STREAM_TARGET_ROUTING = f"""{rules.stages()}
SELECT *, 'ebox' AS channel FROM ebox UNION ALL SELECT *, 'paper' FROM no_ebox"""
