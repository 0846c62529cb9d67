"""DuckDB reference SQL for the ingestion and publishing queries on the sample extract."""

from outreach.queries import rules_sql as rules

MEMBER_EXTRACT = f"""
SELECT member_id, province, coverage_code, birth_ymd, opt_out FROM {rules.current_records_with_coverage(rules.THIS_RUN)}"""
JDBC_QUERY_SCAN = MEMBER_EXTRACT

OBJECT_TEXT_SCAN = """
SELECT object_key, try(decode(body)) AS text, octet_length(body) AS byte_count FROM text_objects"""

_LIST_LINES = rf"""(
SELECT object_key, unnest(regexp_split_to_array(text, '\r?\n')[2:]) AS line
FROM ({OBJECT_TEXT_SCAN}) WHERE ends_with(object_key, '.csv'))"""

OBJECT_LIST_INGEST = f"""
SELECT id AS member_id, count(*) AS line_count, count(DISTINCT object_key) AS object_count,
       min(object_key) AS first_object
FROM {rules.with_clean_id(_LIST_LINES, "split_part(line, ';', 1)")}
WHERE id IS NOT NULL AND len(string_split(line, ';')) = 2 GROUP BY id"""

FILE_NAME = """region || if(channel = 'ebox', '_eBox', '_Paper')
    || strftime(campaign_month, '_Send_%m_%Y.xlsx')"""

WORKBOOK_EXPORT = f"""
SELECT DISTINCT {FILE_NAME} AS file_name, id AS member_id FROM {rules.SENT}
WHERE id IS NOT NULL AND region IN ('Brussels', 'Wallonie') AND channel IN ('ebox', 'paper')"""

OBJECT_STORE_PUBLISH = """
WITH faulty AS (SELECT campaign_month, region, channel FROM sent_lists
                GROUP BY ALL HAVING count(member_id) > count(DISTINCT member_id))
SELECT * FROM sent_lists ANTI JOIN faulty USING (campaign_month, region, channel)
UNION ALL
SELECT DISTINCT * FROM sent_lists SEMI JOIN faulty USING (campaign_month, region, channel)
WHERE member_id IS NOT NULL"""

INBOX_ARCHIVE_LOAD = f"""
SELECT document_id, id AS member_id, {rules.month_of("received_at")} AS received_month,
       CASE WHEN id IS NULL THEN 'bad_id'
            WHEN received_at IS NULL THEN 'no_received_at'
            WHEN is_read IS NULL OR is_read NOT IN (0, 1) THEN 'bad_flag'
            WHEN is_read = 1 AND (read_at IS NULL OR read_at < received_at
                                  OR read_at >= TIMESTAMP '9999-01-01') THEN 'bad_read_at'
            ELSE 'loaded' END AS outcome
FROM {rules.DOCUMENTS}"""

INBOX_CHANGE_MERGE = f"""
SELECT * REPLACE (if(read_at < TIMESTAMP '9999-01-01', read_at, NULL) AS read_at) FROM (
    SELECT DISTINCT * FROM inbox ANTI JOIN inbox_changes USING (document_id)
    UNION ALL
    SELECT document_id, {rules.CONCATENATED_ID_PARTS}, org, is_read, channel, read_at, received_at,
           doc_name, notify_status
    FROM inbox_changes
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY change_seq DESC) = 1
        AND is_deleted IS DISTINCT FROM 1)"""
