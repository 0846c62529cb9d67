"""DuckDB reference SQL for the expected exclusion query results on the sample extract."""

from outreach.queries import rules_sql as rules
from outreach.queries.rules_sql import ALLOWED_CODE, count_if, stages, strip_whitespace

ELIGIBILITY_RULE_IMPACT = f"""
WITH records AS (
    SELECT m.row_seq, if(province = 10, 'Brussels', 'Wallonie') AS region,
           [bool_or(member_class = 'B') IS TRUE, bool_or({rules.is_active_through_month_end()}) IS TRUE,
            bool_or({rules.has_effective_status()}) IS TRUE,
            bool_or({ALLOWED_CODE} OR province = 10 AND coverage_code IS NULL) IS TRUE,
            count(o.member_id) = 0] AS passed
    FROM members m
    LEFT JOIN coverage c ON rtrim(c.member_id, ' ') = rtrim(m.member_id, ' ')
    LEFT JOIN ({rules.opt_outs()}) o ON o.member_id = rtrim(m.member_id, ' ')
    WHERE m.member_id IS NOT NULL AND province IN (4, 5, 6, 7, 10, 12) GROUP BY 1, 2),
checks AS (
    SELECT region, unnest(['member_class', 'end_date', 'status', 'coverage', 'opt_out']) AS rule,
           unnest([1, 2, 3, 4, 5]) AS n FROM {rules.REGIONS})
SELECT region, rule, count(row_seq) AS records, {count_if("NOT passed[n]")} AS failing,
       {count_if("NOT passed[n] AND list_sum(passed::INT[]) = 4")} AS failing_alone
FROM checks LEFT JOIN records USING (region) GROUP BY ALL"""

COVERAGE_CODE_PROFILE = f"""
SELECT coverage_code,
       CASE WHEN coverage_code IS NULL THEN 'missing' WHEN {ALLOWED_CODE} THEN 'allowed'
            WHEN coverage_code < '000' THEN 'too_low' ELSE 'barred' END AS verdict,
       regexp_full_match(coverage_code, '[0-9]{{3}}') IS TRUE AS well_formed,
       count(*) AS row_count, count(DISTINCT rtrim(member_id, ' ')) AS members
FROM coverage GROUP BY coverage_code"""

LOG_CODE_NEAR_MISSES = rf"""{stages()},
lenient AS (
    SELECT * REPLACE (
        upper({strip_whitespace("org")}) AS org, upper({strip_whitespace("doc_name")}) AS doc_name,
        upper({strip_whitespace("notify_status")}) AS notify_status,
        if(regexp_matches({strip_whitespace("channel")}, '(^|,)\s*inbox\s*(,|$)', 'i'), 'inbox', NULL)
            AS channel)
    FROM log WHERE id IS NOT NULL)
SELECT * FROM (
    SELECT id AS member_id,
           reads AND id NOT IN (SELECT member_id FROM active) AS missed_reader,
           ignores AND id NOT IN (SELECT member_id FROM unread) AS missed_follow_up
    FROM (SELECT id, bool_or({rules.is_recent_read()}) IS TRUE AS reads,
                 bool_or({rules.is_unread_reminder()}) IS TRUE AS ignores FROM lenient GROUP BY id))
WHERE missed_reader OR missed_follow_up"""

UNNOTIFIED_RECIPIENTS = f"""
SELECT id AS member_id, count(*) AS reminders, max(received_at) AS last_received_at
FROM {rules.DOCUMENTS}
WHERE {rules.REMINDER} AND id IS NOT NULL
  AND received_at BETWEEN TIMESTAMP '2026-04-01' AND TIMESTAMP '2026-04-30 23:59:59'
GROUP BY id HAVING {count_if(f"{rules.NOTIFIED} OR is_read = 1")} = 0"""

UNRECOGNISED_OPT_OUTS = f"""{stages()}
SELECT region, member_id, birth_month FROM cohort WHERE member_id IN ({rules.CLEAN_OPT_OUT_IDS})"""

UNINVITED_MEMBERS = f"""{stages()}
SELECT cohort.region, cohort.member_id, birth_month, max(campaign_month) AS last_month,
       (birth_month BETWEEN 1 AND 12) IS NOT TRUE AS never_due
FROM cohort LEFT JOIN {rules.SENT} ON id = cohort.member_id AND campaign_month < DATE '2026-05-01'
GROUP BY 1, 2, 3 HAVING {count_if("campaign_month >= DATE '2025-05-01'")} = 0"""
