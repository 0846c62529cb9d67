"""DuckDB reference SQL for the data quality queries on the sample extract."""

from outreach.queries import rules_sql as rules
from outreach.queries.campaign_sql import (
    ELIGIBLE_MEMBERS_COLLAPSED,
    ELIGIBLE_MEMBERS_RANKED,
    TARGET_POPULATION,
)
from outreach.queries.rules_sql import (
    WALLONIE_PROVINCES,
    count_if,
    strip_whitespace,
    with_clean_id,
)

_RAW_IDS = "(SELECT raw_id FROM population UNION ALL SELECT beneficiary_id FROM inbox)"
ID_CANONICALIZE = f"""
SELECT raw_id, id AS clean_id, if(regexp_matches(raw_id, '[.eE]'), NULL, id) AS strict_id,
       count(*) AS row_count
FROM {with_clean_id(_RAW_IDS, "raw_id")} WHERE raw_id IS NOT NULL GROUP BY ALL"""

_FLAT_IDS = f"(SELECT change_seq, {strip_whitespace(rules.CONCATENATED_ID_PARTS)} AS flat_id FROM inbox_changes)"
ID_FLATTEN = f"""
SELECT DISTINCT change_seq, flat_id, id AS member_id FROM {with_clean_id(_FLAT_IDS, "flat_id")}"""

_ALL_IDS = """(
SELECT 'members' AS source, member_id AS text FROM members
UNION ALL SELECT 'coverage', member_id FROM coverage
UNION ALL SELECT 'signals', replace(target_id, ',', '') FROM signals
UNION ALL SELECT 'inbox', beneficiary_id FROM inbox
UNION ALL SELECT 'population', raw_id FROM population)"""
ID_QUALITY_REPORT = f"""
WITH texts AS {with_clean_id(_ALL_IDS, "text")},
known AS (SELECT DISTINCT id FROM texts WHERE source = 'members')
SELECT source,
       CASE WHEN text IS NULL THEN 'missing' WHEN id IS NULL THEN 'rejected'
            WHEN id = text THEN 'plain' ELSE 'repaired' END AS form,
       count(*) AS row_count, count(DISTINCT text) AS text_count,
       {count_if("id IS NOT NULL AND known.id IS NULL")} AS unknown_rows
FROM texts LEFT JOIN known USING (id) GROUP BY ALL"""

PADDED_ID_MISSES = f"""
SELECT region, t.member_id, arg_min(m.member_id, row_seq) AS stored_id, count(*) AS record_count
FROM ({TARGET_POPULATION}) t JOIN {with_clean_id("members", "member_id")} m ON m.id = t.member_id
WHERE {rules.is_current_record()}
GROUP BY ALL HAVING NOT bool_or({strip_whitespace("m.member_id")} = m.id)"""

MEMBER_RECORD_VALIDATION = f"""
SELECT row_seq, 'bad_id' AS problem, member_id AS found
FROM {with_clean_id("members", "member_id")} WHERE id IS NULL
UNION ALL SELECT row_seq, 'bad_province', province::VARCHAR FROM members
WHERE (province BETWEEN 1 AND 12) IS NOT TRUE
UNION ALL SELECT row_seq, 'bad_status', status FROM members
WHERE (status IN ('A', 'B', 'C', 'L', 'T', 'O')) IS NOT TRUE
UNION ALL SELECT * FROM (
    SELECT row_seq, unnest(['bad_birth_ymd', 'bad_end_ymd', 'bad_status_ymd']),
           unnest([birth_ymd, end_ymd, status_ymd])::VARCHAR AS ymd FROM members)
WHERE (regexp_full_match(ymd, '[0-9]{{8}}')
       AND try_strptime(ymd, '%Y%m%d') IS NOT NULL) IS NOT TRUE"""

MEMBER_RECORD_CONFLICTS = f"""
SELECT {strip_whitespace("member_id")} AS member_id, count(*) AS record_count,
       coalesce(array_to_string(list_sort(list_distinct(list(province))), ','), '') AS provinces,
       count(DISTINCT birth_ymd) AS birth_dates,
       (bool_or(province = 10) AND bool_or(province IN {WALLONIE_PROVINCES}))
           IS TRUE AS both_regions
FROM members WHERE member_id IS NOT NULL AND {rules.is_current_record()}
GROUP BY 1 HAVING count(DISTINCT province) > 1 OR count(DISTINCT birth_ymd) > 1"""

REGIONAL_RULE_DIFFERENCES = f"""
SELECT member_id,
       CASE WHEN r.member_id IS NULL THEN 'collapsed_only'
            WHEN c.member_id IS NULL THEN 'ranked_only' ELSE 'values' END AS difference,
       c.province AS collapsed_province, r.province AS ranked_province,
       c.birth_ymd AS collapsed_birth_ymd, r.birth_ymd AS ranked_birth_ymd
FROM (SELECT * FROM ({ELIGIBLE_MEMBERS_COLLAPSED}) WHERE province IN {WALLONIE_PROVINCES}) c
FULL JOIN ({ELIGIBLE_MEMBERS_RANKED}) r USING (member_id)
WHERE c.province IS DISTINCT FROM r.province OR c.birth_ymd IS DISTINCT FROM r.birth_ymd
   OR c.opt_out IS DISTINCT FROM r.opt_out"""

TARGET_LIST_REJECTS = f"""
SELECT region, source_file, count(*) AS entries, count(*) - count(id) AS rejected
FROM {rules.ENTRIES} GROUP BY ALL"""

TARGET_LIST_OVERLAP = f"""
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS size
    FROM (SELECT DISTINCT source_file, id FROM {rules.ENTRIES} WHERE id IS NOT NULL))
SELECT a.source_file AS file_a, b.source_file AS file_b, a.size AS ids_a, b.size AS ids_b,
       count(*) AS shared_ids, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM listed a JOIN listed b ON a.id = b.id AND a.source_file < b.source_file
GROUP BY 1, 2, 3, 4"""
