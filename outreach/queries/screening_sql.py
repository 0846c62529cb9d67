"""DuckDB reference SQL for the screening queries on the sample extract."""

from outreach.queries import rules_sql as rules
from outreach.queries.rules_sql import RUN_DATE, SENT, count_if, month_of, stages

_COMMON_CTES = f"""
sent AS {SENT},
tests AS (SELECT DISTINCT id, test_date FROM {rules.with_clean_id("screenings", "member_id")}),
invitations AS (SELECT id, campaign_month, min(channel) AS channel
                FROM {rules.INVITATIONS} GROUP BY ALL)"""


def _is_tested(id_expr: str, months: int) -> str:
    return f"""EXISTS (FROM tests t WHERE t.id = {id_expr} AND test_date >= campaign_month + 14
                       AND test_date < campaign_month + 14 + INTERVAL {months} MONTH)"""


SCREENING_UPTAKE = f"""WITH {_COMMON_CTES}
SELECT campaign_month, channel, letter_followed, count(*) AS invited,
       {count_if("in_time")} AS screened, {count_if("early")} AS screened_early,
       screened / invited AS uptake
FROM (SELECT *, {_is_tested("i.id", 6)} AS in_time, {_is_tested("i.id", 1)} AS early,
             channel = 'ebox' AND EXISTS (
                 FROM sent s WHERE s.id = i.id AND s.channel = 'paper'
                  AND s.campaign_month = i.campaign_month + INTERVAL 1 MONTH) AS letter_followed
      FROM invitations i)
WHERE campaign_month > (SELECT min(campaign_month) FROM sent) AND campaign_month <= '2025-11-01'
GROUP BY 1, 2, 3"""

MEMBER_SCREENING_STATUS = f"""{stages()}, {_COMMON_CTES},
tested AS (
    SELECT region, member_id, count(test_date) AS tests, max(test_date) AS last_test_date
    FROM cohort LEFT JOIN tests
      ON id = member_id AND test_date > DATE '1900-01-01' AND test_date < {RUN_DATE}
    GROUP BY ALL)
SELECT *, CASE WHEN last_test_date >= DATE '2024-05-15' THEN 'up_to_date'
               WHEN tests > 0 THEN 'overdue' ELSE 'untested' END AS state,
       (SELECT count(DISTINCT campaign_month) FROM sent
        WHERE id = tested.member_id AND campaign_month < {month_of(RUN_DATE)}
          AND (campaign_month + 14 > last_test_date) IS NOT FALSE) AS unanswered_campaigns
FROM tested"""

INVITATION_LIFT = f"""{stages()}, {_COMMON_CTES},
months AS {rules.monthly_date_series("2024-12-01", 17, "campaign_month")},
states AS (
    SELECT campaign_month, {_is_tested("member_id", 1)} AS tested,
           EXISTS (FROM invitations i WHERE id = member_id AND i.campaign_month
                   BETWEEN m.campaign_month - INTERVAL 5 MONTH AND m.campaign_month) AS asked
    FROM months m, (SELECT DISTINCT member_id FROM cohort WHERE birth_month BETWEEN 1 AND 12))
SELECT campaign_month, {count_if("asked")} AS prompted, {count_if("NOT asked")} AS waiting,
       {count_if("asked AND tested")} AS prompted_tested,
       {count_if("NOT asked AND tested")} AS waiting_tested,
       prompted * waiting_tested / nullif(waiting, 0) AS expected_tested,
       prompted_tested / nullif(expected_tested, 0) AS lift
FROM months LEFT JOIN states USING (campaign_month) GROUP BY 1"""
