"""DuckDB reference SQL for the exact read statistics on the sample extract."""

from outreach.queries import rules_sql as rules
from outreach.queries.rules_sql import (
    DIGITAL,
    DOCUMENTS,
    REMINDER,
    TIMED_READ,
    count_if,
)

REMINDER_STATUS_AT_RECEIPT = f"""
SELECT document_id, d.id AS member_id, row_seq, status,
       (status IN ('A', 'B', 'C', 'L', 'T') AND member_class = 'B' AND end_ymd >= ymd)
           IS TRUE AS affiliated
FROM (SELECT *, strftime(received_at, '%Y%m%d')::INT AS ymd FROM {DOCUMENTS}
      WHERE {REMINDER} AND received_at IS NOT NULL AND id IS NOT NULL) d
LEFT JOIN {rules.with_clean_id("members", "member_id")} m ON m.id = d.id AND status_ymd <= ymd
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY status_ymd DESC, row_seq DESC) = 1"""

_READ_WITHIN = "is_read = 1 AND read_at BETWEEN received_at AND received_at + INTERVAL"
DOCUMENT_READ_RATES = f"""
SELECT {rules.month_of("received_at")} AS received_month, {rules.KIND} AS kind,
       count(*) AS documents, {count_if(rules.NOTIFIED)} AS notified,
       {count_if("is_read = 1")} AS read_documents,
       {count_if(f"{_READ_WITHIN} 7 DAY")} AS read_in_7_days,
       {count_if(f"{_READ_WITHIN} 30 DAY")} AS read_in_30_days,
       read_documents / documents AS read_rate
FROM {DOCUMENTS} WHERE {DIGITAL} AND received_at IS NOT NULL GROUP BY 1, 2"""

_CUTOFF = "TIMESTAMP '2026-05-15'"
READ_DELAY_CURVE = f"""
WITH durations AS (
    SELECT is_read = 1 AND read_at < {_CUTOFF} AS was_read,
           (epoch_us(if(was_read, read_at, {_CUTOFF})) - epoch_us(received_at))
               // 86400000000 AS days
    FROM {DOCUMENTS}
    WHERE {REMINDER} AND {rules.NOTIFIED} AND received_at < {_CUTOFF}
      AND (is_read = 0 OR {TIMED_READ})),
steps AS (
    SELECT days::INT AS delay_days,
           (SELECT count(*) FROM durations WHERE days >= r.days) AS at_risk, read_documents
    FROM (SELECT days, count(*) AS read_documents FROM durations WHERE was_read GROUP BY days) r)
SELECT *, product(1 - read_documents / at_risk) OVER (ORDER BY delay_days) AS unread_share
FROM steps"""

_FAILED = "notify_status = 'FAILED'"
NOTIFICATION_FAILURE_SPIKES = f"""
WITH daily AS (
    SELECT received_at::DATE AS received_day, count(*) AS documents, {count_if(_FAILED)} AS failed,
           {count_if(f"{_FAILED} AND is_read = 0 AND {REMINDER}")} AS failed_reminders
    FROM {DOCUMENTS} WHERE org = 'ORG1' AND received_at IS NOT NULL GROUP BY 1)
SELECT d.*, sum(e.failed) / sum(e.documents) AS usual_rate,
       (d.failed >= 5 AND d.failed * sum(e.documents) > 3 * sum(e.failed) * d.documents)
           IS TRUE AS spike
FROM daily d LEFT JOIN daily e ON d.received_day - e.received_day BETWEEN 1 AND 28
GROUP BY d.received_day, d.documents, d.failed, d.failed_reminders"""

MEMBER_ENGAGEMENT_PROFILE = f"""
SELECT id AS member_id, count(*) AS documents, {count_if("is_read = 1")} AS read_documents,
       {count_if(REMINDER)} AS reminders, min(received_at) AS first_received_at,
       max(read_at) FILTER (WHERE {TIMED_READ}) AS last_read_at,
       median((epoch_us(read_at) - epoch_us(received_at)) / 3600e6)
           FILTER (WHERE {TIMED_READ}) AS median_delay_hours
FROM {DOCUMENTS} WHERE {DIGITAL} AND id IS NOT NULL GROUP BY id"""

UNREAD_STREAKS = f"""
WITH ordered AS (
    SELECT id, is_read, received_at,
           sum(is_read) OVER (PARTITION BY id ORDER BY received_at DESC, document_id DESC) AS later
    FROM {DOCUMENTS}
    WHERE {DIGITAL} AND is_read IN (0, 1) AND received_at IS NOT NULL AND id IS NOT NULL),
runs AS (SELECT id, later, count(*) AS n, min(received_at) AS began
         FROM ordered WHERE is_read = 0 GROUP BY ALL)
SELECT id AS member_id, count(*) AS streaks, max(n) AS longest,
       first(began ORDER BY n DESC, later DESC) AS longest_start,
       max(if(later = 0, n, 0)) AS ongoing
FROM runs GROUP BY id"""

ACTIVE_READER_TREND = f"""
WITH runs AS {rules.monthly_date_series("2023-05-15", 37, "run_date")},
readers AS (SELECT DISTINCT run_date, id FROM runs JOIN {rules.LOG}
            ON {rules.is_recent_read("run_date")} AND read_at < run_date WHERE id IS NOT NULL),
earlier AS (SELECT (run_date + INTERVAL 1 MONTH)::DATE AS run_date, id FROM readers),
moves AS (SELECT run_date, readers.id IS NOT NULL AS is_in, earlier.id IS NOT NULL AS was_in
          FROM readers FULL JOIN earlier USING (run_date, id))
SELECT run_date, {count_if("is_in")} AS active, {count_if("is_in AND NOT was_in")} AS gained,
       {count_if("was_in AND NOT is_in")} AS lost
FROM runs LEFT JOIN moves USING (run_date) WHERE run_date > DATE '2023-05-15' GROUP BY ALL"""
