"""DuckDB reference SQL for the expected planning query results on the sample extract."""

from outreach.queries import rules_sql as rules
from outreach.queries.campaign_sql import ELIGIBLE_MEMBERS_COLLAPSED, TARGET_POPULATION
from outreach.queries.rules_sql import (
    REGIONS,
    count_if,
    month_of,
    monthly_date_series,
    stages,
)

_COMING_RUNS = monthly_date_series("2026-05-15", 12, "run_date")
_HAS_EIGHT_DIGIT_BIRTH_YMD = "birth_ymd BETWEEN 10000000 AND 99999999"

CAMPAIGN_YEAR_PLAN = f"""{stages()},
planned AS (SELECT * FROM {rules.cohort(_COMING_RUNS)} WHERE {rules.IS_DUE})
SELECT {month_of("run_date")} AS campaign_month, region, count(member_id) AS due,
       count(last_read_at) AS ebox, count(member_id) - count(last_read_at) AS no_ebox
FROM (SELECT run_date, unnest(['Brussels', 'Wallonie']) AS region FROM {_COMING_RUNS})
LEFT JOIN planned USING (run_date, region) LEFT JOIN active USING (member_id)
GROUP BY ALL"""

LOOKBACK_SENSITIVITY = f"""{stages()},
scenarios AS (SELECT region, unnest(range(1, 37))::INT AS months FROM {REGIONS}),
routed AS (
    SELECT region, months, member_id,
           EXISTS (FROM log WHERE id = member_id AND {rules.is_recent_read(months="months")}) AS reads
    FROM scenarios JOIN due USING (region))
SELECT region, months AS lookback_months, {count_if("reads")} AS ebox_send,
       {count_if("NOT reads")} AS no_ebox,
       {count_if("NOT reads AND unread_documents IS NULL")}
           + (SELECT count(*) FROM unread) AS paper_send
FROM scenarios LEFT JOIN routed USING (region, months) LEFT JOIN unread USING (member_id)
GROUP BY region, months"""

COHORT_CHANNEL_ROLLUP = f"""{stages()}
SELECT CASE grouping(region, province, birth_decade)
           WHEN 0 THEN 'decade' WHEN 1 THEN 'province' WHEN 3 THEN 'region' ELSE 'total'
       END AS grain,
       region, province, birth_decade, count(*) AS cohort_size, count(last_read_at) AS active,
       count(last_read_at) / nullif(count(*), 0) AS active_share
FROM (SELECT *, if({_HAS_EIGHT_DIGIT_BIRTH_YMD}, birth_ymd // 100000 * 10, -1) AS birth_decade FROM cohort)
LEFT JOIN active USING (member_id)
GROUP BY ROLLUP (region, province, birth_decade)"""

ELIGIBILITY_CHANGES = f"""
WITH eligible AS (SELECT member_id, {month_of("run_date")} AS campaign_month
                  FROM {rules.collapsed(rules.current_records_with_coverage(monthly_date_series("2026-04-15", 13, "run_date")))}),
earlier AS (SELECT member_id, (campaign_month + INTERVAL 1 MONTH)::DATE FROM eligible)
SELECT * FROM (SELECT *, 'enters' AS movement FROM (FROM eligible EXCEPT FROM earlier)
               UNION ALL SELECT *, 'leaves' FROM (FROM earlier EXCEPT FROM eligible))
WHERE campaign_month BETWEEN DATE '2026-05-01' AND DATE '2027-04-01'"""

TARGET_COVERAGE_GAP = f"""
WITH listings AS (SELECT member_id, list(region) AS regions FROM ({TARGET_POPULATION}) GROUP BY 1)
SELECT region, province, if({_HAS_EIGHT_DIGIT_BIRTH_YMD}, birth_ymd // 10000, -1) AS birth_year,
       count(*) AS eligible, {count_if("list_contains(regions, region)")} AS listed,
       {count_if("NOT list_contains(regions, region)")} AS listed_elsewhere,
       {count_if("regions IS NULL")} AS unlisted
FROM (SELECT *, if(province = 10, 'Brussels', 'Wallonie') AS region
      FROM ({ELIGIBLE_MEMBERS_COLLAPSED}) WHERE opt_out = 0 AND province IN (4, 5, 6, 7, 10, 12))
LEFT JOIN listings USING (member_id)
GROUP BY ALL"""

LAPSING_READERS = f"""{stages()}
SELECT region, member_id, last_read_at, next_run
FROM cohort JOIN active USING (member_id)
JOIN {monthly_date_series("2026-06-15", 12, "next_run")} ON month(next_run - INTERVAL 1 MONTH) = birth_month
WHERE last_read_at < next_run - INTERVAL 18 MONTH"""
