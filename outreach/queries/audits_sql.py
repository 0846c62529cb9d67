"""DuckDB reference SQL for the expected results of the audit queries on the sample extract."""

from outreach.queries import rules_sql as rules
from outreach.queries.campaign_sql import ELIGIBLE_MEMBERS, TARGET_POPULATION
from outreach.queries.rules_sql import SENT, count_if, month_of, stages
from outreach.queries.transfers_sql import FILE_NAME, INBOX_CHANGE_MERGE

TARGET_DECISION_TRACE = f"""{stages()},
records AS (SELECT {rules.strip_whitespace("member_id")} AS id, {rules.is_current_record()} AS is_current
            FROM members WHERE member_id IS NOT NULL)
SELECT region, member_id,
       CASE WHEN member_id NOT IN (SELECT id FROM records) THEN 'unknown_member'
            WHEN member_id NOT IN (SELECT id FROM records WHERE is_current) THEN 'not_current'
            WHEN e.member_id IS NULL THEN 'not_eligible'
            WHEN region = 'Brussels' AND province IS DISTINCT FROM 10 THEN 'other_province'
            WHEN opt_out = 1 THEN 'opted_out'
            WHEN {rules.BIRTH_MONTH} IS DISTINCT FROM 4 THEN 'not_due'
            WHEN member_id IN (SELECT member_id FROM active) THEN 'ebox'
            ELSE 'paper' END AS outcome,
       member_id IN (SELECT member_id FROM unread) AS follow_up
FROM ({TARGET_POPULATION}) LEFT JOIN ({ELIGIBLE_MEMBERS}) e USING (region, member_id)
WHERE region IN ('Brussels', 'Wallonie')"""

OPT_OUT_BREACH_AUDIT = f"""{stages()}
SELECT region, channel, member_id,
       if(cohort.member_id IS NULL, 'unread_follow_up', 'id_spelling') AS cause
FROM lists LEFT JOIN cohort USING (region, member_id) WHERE member_id IN ({rules.CLEAN_OPT_OUT_IDS})"""

DOUBLE_SEND_AUDIT = f"""{stages()},
homes AS (SELECT member_id, if(count(*) = 2, 'both', min(region)) AS home FROM cohort GROUP BY 1)
SELECT member_id, count(*)::INT AS list_count,
       bool_or(region = 'Brussels' AND channel = 'ebox') AS brussels_ebox,
       bool_or(region = 'Brussels' AND channel = 'paper') AS brussels_paper,
       bool_or(region = 'Wallonie' AND channel = 'ebox') AS wallonie_ebox,
       bool_or(region = 'Wallonie' AND channel = 'paper') AS wallonie_paper,
       coalesce(min(home), 'none') AS home_region
FROM lists LEFT JOIN homes USING (member_id) GROUP BY member_id HAVING count(*) > 1"""

_MERGED_LOG = rules.with_clean_id(f"({INBOX_CHANGE_MERGE})", "beneficiary_id")
SEND_LIST_CORRECTIONS = f"""
WITH earlier AS ({stages()} FROM lists), later AS ({stages(_MERGED_LOG)} FROM lists)
SELECT *, 'add' AS correction FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'remove' FROM (FROM earlier EXCEPT FROM later)"""

EXPORT_RECONCILIATION = f"""
SELECT campaign_month, region, channel, {FILE_NAME} AS file_name, count(s.region) > 0 AS present,
       count(s.region) AS row_count, count(DISTINCT member_id) AS id_count
FROM (SELECT *, unnest(['ebox', 'paper']) AS channel
      FROM (SELECT *, unnest(['Brussels', 'Wallonie']) AS region
            FROM {rules.monthly_date_series("2024-05-01", 25, "campaign_month")}))
LEFT JOIN {SENT} s USING (campaign_month, region, channel)
GROUP BY ALL"""

EBOX_DELIVERY_RECONCILIATION = f"""
WITH sent AS {SENT},
listed AS (SELECT DISTINCT campaign_month, id FROM sent WHERE channel = 'ebox'),
reminders AS (
    SELECT {month_of("received_at")} AS campaign_month, id, count(*) AS n,
           bool_or({rules.NOTIFIED}) AS notified
    FROM {rules.DOCUMENTS} WHERE {rules.REMINDER} GROUP BY ALL)
SELECT campaign_month, id AS member_id, coalesce(n, 0) AS documents,
       CASE WHEN listed.id IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'missing'
            WHEN notified THEN 'delivered' ELSE 'not_notified' END AS outcome
FROM listed FULL JOIN reminders USING (campaign_month, id)
WHERE id IS NOT NULL AND campaign_month IN (SELECT campaign_month FROM sent)"""

PAPER_FOLLOWUP_AUDIT = f"""
WITH sent AS {SENT},
months AS (SELECT DISTINCT campaign_month FROM sent),
owed AS (SELECT DISTINCT campaign_month, id FROM months
         JOIN {rules.LOG} ON {rules.is_unread_reminder("campaign_month")} WHERE id IS NOT NULL),
letters AS (SELECT campaign_month, id, count(DISTINCT region) AS n
            FROM sent WHERE channel = 'paper' GROUP BY ALL)
SELECT campaign_month, count(id) AS owed, count(id) - count(n) AS missed,
       {count_if("n = 1")} AS followed_once, {count_if("n > 1")} AS followed_twice
FROM months LEFT JOIN owed USING (campaign_month) LEFT JOIN letters USING (campaign_month, id)
GROUP BY ALL"""

CONTACT_FREQUENCY = f"""
WITH contacts AS (SELECT DISTINCT id, campaign_month, region, channel FROM {SENT})
SELECT id AS member_id, count(*) AS contacts, {count_if("channel = 'paper'")} AS paper_contacts,
       max(campaign_month) AS last_month, max(in_year) AS peak_12_months,
       min(date_diff('month', campaign_month, next_month))::INT AS shortest_gap
FROM (SELECT *,
             count(*) OVER (w RANGE INTERVAL 11 MONTH PRECEDING) AS in_year,
             min(campaign_month) OVER (
                 w RANGE BETWEEN INTERVAL 1 MONTH FOLLOWING AND UNBOUNDED FOLLOWING) AS next_month
      FROM contacts WINDOW w AS (PARTITION BY id ORDER BY campaign_month))
WHERE id IS NOT NULL GROUP BY id"""

LIST_VOLUME_DRIFT = f"""
WITH sent AS {SENT},
series AS (
    SELECT region, channel, unnest((
        SELECT generate_series(min(campaign_month), max(campaign_month), INTERVAL 1 MONTH)
        FROM sent))::DATE AS campaign_month
    FROM (SELECT DISTINCT region, channel FROM sent)),
sizes AS (SELECT campaign_month, region, channel, count(sent.region) AS row_count
          FROM series LEFT JOIN sent USING (campaign_month, region, channel) GROUP BY ALL)
SELECT *, coalesce(abs(row_count - usual) > usual / 4, false) AS flagged
FROM (SELECT *, median(row_count) OVER (PARTITION BY region, channel ORDER BY campaign_month
                                        ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS usual
      FROM sizes)"""
