"""DuckDB reference SQL for the expected rule effectiveness query results on the sample extract."""

from outreach.queries import rules_sql as rules
from outreach.queries.rules_sql import (
    DIGITAL,
    KNOWN_READ,
    NOTIFIED,
    REMINDER,
    SENT,
    count_if,
)

LOOKBACK_RULE_BACKTEST = f"""
WITH documents AS (SELECT * FROM {rules.DOCUMENTS} WHERE id IS NOT NULL),
reads AS (SELECT id, read_at::DATE AS read_day FROM documents WHERE {DIGITAL} AND {KNOWN_READ})
SELECT date_diff('month', read_day, received_at::DATE)::INT AS months_since_read,
       count(*) AS reminders,
       {count_if("is_read = 1 AND read_at BETWEEN received_at AND received_at + INTERVAL 30 DAY")}
           AS read_in_time,
       read_in_time / reminders AS read_rate
FROM documents d ASOF LEFT JOIN reads r ON d.id = r.id AND received_at::DATE > read_day
WHERE {DIGITAL} AND {REMINDER} AND {NOTIFIED} AND received_at < DATE '2026-04-15'
GROUP BY 1"""

FOLLOW_UP_EFFECT = f"""
WITH sent AS {SENT},
months AS (SELECT DISTINCT campaign_month FROM sent WHERE campaign_month < DATE '2026-05-01'),
waiting AS (
    SELECT campaign_month, id,
           bool_or(is_read = 1 AND read_at < campaign_month + 14 + 30) AS read_late
    FROM months JOIN {rules.LOG}
      ON {rules.month_of("received_at")} = campaign_month - INTERVAL 1 MONTH
    WHERE {REMINDER} AND {NOTIFIED} AND id IS NOT NULL
      AND (is_read = 0 OR {KNOWN_READ} AND read_at >= campaign_month + 14)
    GROUP BY ALL),
letters AS (SELECT DISTINCT campaign_month, id FROM sent WHERE channel = 'paper')
SELECT campaign_month, letters.id IS NOT NULL AS lettered, count(*) AS recipients,
       {count_if("read_late")} AS late_readers, late_readers / recipients AS late_read_rate
FROM waiting LEFT JOIN letters USING (campaign_month, id) GROUP BY 1, 2"""

CHANNEL_SWITCHES = f"""
WITH contacts AS (SELECT campaign_month, region, id, bool_or(channel = 'ebox') AS digital
                  FROM {rules.INVITATIONS} GROUP BY ALL)
SELECT n.campaign_month, n.region,
       {count_if("b.digital AND n.digital")} AS stayed_digital,
       {count_if("NOT b.digital AND n.digital")} AS to_digital,
       {count_if("b.digital AND NOT n.digital")} AS to_paper,
       {count_if("NOT b.digital AND NOT n.digital")} AS stayed_paper
FROM contacts n JOIN contacts b
  ON b.id = n.id AND b.region = n.region AND b.campaign_month = n.campaign_month - INTERVAL 1 YEAR
GROUP BY ALL"""
