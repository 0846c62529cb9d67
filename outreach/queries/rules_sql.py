"""Campaign rules as DuckDB SQL fragments, used to build the reference queries.

The fragments implement the rules as directly as possible, including the row-multiplying joins and
window functions that the Spark code avoids. They use the settings of the sample extract.
"""

from __future__ import annotations

RUN_DATE = "DATE '2026-05-15'"
REGIONS = "(VALUES ('Brussels'), ('Wallonie')) regions(region)"
WALLONIE_PROVINCES = "(4, 5, 6, 7, 12)"

DIGITAL = "org = 'ORG1' AND channel = 'inbox'"
REMINDER = "org = 'ORG1' AND starts_with(doc_name, 'REMIND')"
NOTIFIED = "notify_status = 'DELIVERED'"
KNOWN_READ = "is_read = 1 AND read_at < TIMESTAMP '9999-01-01'"
TIMED_READ = f"{KNOWN_READ} AND read_at >= received_at"
KIND = "coalesce(split_part(doc_name, '_', 1), '')"
ALLOWED_CODE = "coverage_code >= '000' AND coverage_code NOT BETWEEN '750' AND '755'"
WALLONIE_FILTER = f"province IN {WALLONIE_PROVINCES} AND coverage_code IS NOT NULL"
BIRTH_MONTH = "TRY_CAST(substr(birth_ymd::VARCHAR, 5, 2) AS INTEGER)"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = rf"^{_WHITESPACE_PATTERN}*([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?{_WHITESPACE_PATTERN}*$"


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def month_of(date_expr: str) -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def monthly_date_series(start_date: str, num_months: int, col_name: str) -> str:
    """Build a subquery of `num_months` monthly dates in `col_name`, starting at `start_date`."""
    return f"(SELECT (DATE '{start_date}' + to_months(n::INT))::DATE AS {col_name} FROM range({num_months}) t(n))"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def with_clean_id(table: str, id_expr: str) -> str:
    """Build a subquery that adds `id` to `table`: the normalised `id_expr`, or null if invalid."""
    return f"""(
SELECT * EXCLUDE (part, digits, places), CASE WHEN part.whole || part.fraction <> '' THEN TRY_CAST(
    part.sign || '0' || left(digits || repeat('0', 20),
                             least(20, greatest(0, length(digits) - places))::INT)
    AS BIGINT)::VARCHAR END AS id
FROM (SELECT *, ltrim(part.whole || part.fraction, '0') AS digits,
             length(part.fraction) - coalesce(TRY_CAST(part.exponent AS DOUBLE), 0) AS places
      FROM (SELECT *, regexp_extract({id_expr}, '{_NUMBER_PATTERN}',
                                     ['sign', 'whole', 'fraction', 'exponent']) AS part
            FROM {table})))"""


LOG = with_clean_id("inbox", "beneficiary_id")
DOCUMENTS = with_clean_id("(SELECT DISTINCT * FROM inbox)", "beneficiary_id")
ENTRIES = with_clean_id("population", "raw_id")
SENT = with_clean_id(
    f"(SELECT * REPLACE ({month_of('campaign_month')} AS campaign_month) FROM sent_lists)",
    "member_id",
)
INVITATIONS = f"""(
WITH listed AS (SELECT * FROM {SENT} WHERE id IS NOT NULL)
SELECT * FROM listed l WHERE channel = 'ebox' OR channel = 'paper' AND NOT EXISTS (
    FROM listed d WHERE d.id = l.id AND d.channel = 'ebox'
     AND d.campaign_month = l.campaign_month - INTERVAL 1 MONTH))"""
CLEAN_OPT_OUT_IDS = f"""
SELECT id FROM {with_clean_id("signals", "replace(target_id, ',', '')")}
WHERE signal_id = 'OPTOUT' AND inactive = 0 AND id IS NOT NULL"""
CONCATENATED_ID_PARTS = """CASE WHEN beneficiary_pieces IS NOT NULL
    THEN coalesce(list_aggregate(beneficiary_pieces, 'string_agg', ''), '') END"""


def is_active_through_month_end(run_date: str = RUN_DATE) -> str:
    return f"end_ymd >= strftime(last_day({run_date}), '%Y%m%d')::INT"


def has_effective_status(run_date: str = RUN_DATE) -> str:
    next_month_start = f"strftime(last_day({run_date}) + 1, '%Y%m%d')::INT"
    return f"""(status = 'T' AND status_ymd <= {next_month_start}
        OR status IN ('A', 'B', 'C', 'L') AND status_ymd < {next_month_start})"""


def is_current_record(run_date: str = RUN_DATE) -> str:
    return f"member_class = 'B' AND {is_active_through_month_end(run_date)} AND {has_effective_status(run_date)}"


def is_recent_read(
    run_date: str = RUN_DATE, org: str = "ORG1", months: str = "18"
) -> str:
    return f"""org = '{org}' AND channel = 'inbox' AND {KNOWN_READ}
        AND read_at >= {run_date} - to_months({months})"""


def is_unread_reminder(
    run_date: str = RUN_DATE, org: str = "ORG1", prefix: str = "REMIND"
) -> str:
    month_start = month_of(run_date)
    return f"""org = '{org}' AND is_read = 0 AND {NOTIFIED} AND starts_with(doc_name, '{prefix}')
        AND received_at BETWEEN {month_start} - INTERVAL 1 MONTH AND {month_start} - INTERVAL 1 SECOND"""


def opt_outs(signal: str = "OPTOUT") -> str:
    return f"""
SELECT DISTINCT rtrim(replace(target_id, ',', ''), ' ') AS member_id
FROM signals WHERE signal_id = '{signal}' AND inactive = 0 AND target_id IS NOT NULL"""


def current_records_with_coverage(runs: str, signal: str = "OPTOUT") -> str:
    """Build a subquery joining current member records to coverage for each run_date in `runs`."""
    return f"""(
SELECT run_date, m.row_seq, c.row_seq AS code_seq, m.member_id, province, coverage_code, birth_ymd,
       (o.member_id IS NOT NULL)::INT AS opt_out
FROM {runs} JOIN members m ON {is_current_record("run_date")}
LEFT JOIN coverage c ON rtrim(c.member_id, ' ') = rtrim(m.member_id, ' ')
LEFT JOIN ({opt_outs(signal)}) o ON o.member_id = rtrim(m.member_id, ' '))"""


def collapsed(joined_records: str) -> str:
    first_non_null_exprs = ", ".join(
        f"first({name} ORDER BY row_seq, code_seq) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in ("province", "coverage_code", "birth_ymd")
    )
    return f"""(
SELECT run_date, {strip_whitespace("member_id")} AS member_id, {first_non_null_exprs}, max(opt_out) AS opt_out
FROM {joined_records} WHERE member_id IS NOT NULL AND (coverage_code IS NULL OR {ALLOWED_CODE})
GROUP BY 1, 2)"""


def ranked(joined_records: str, condition: str = "true") -> str:
    return f"""(
SELECT run_date, trim(p.member_id, ' ') AS member_id, province, coverage_code, birth_ymd, opt_out
FROM {joined_records} p
WHERE p.member_id IS NOT NULL AND (coverage_code IS NULL OR {ALLOWED_CODE}) AND {condition}
QUALIFY row_number() OVER (
    PARTITION BY run_date, trim(p.member_id, ' ') ORDER BY row_seq, code_seq) = 1)"""


def eligible(runs: str) -> str:
    return f"""(
WITH record_pairs AS {current_records_with_coverage(runs)}
SELECT 'Brussels' AS region, * FROM {collapsed("record_pairs")}
UNION ALL SELECT 'Wallonie', * FROM {ranked("record_pairs", WALLONIE_FILTER)})"""


def cohort(runs: str) -> str:
    return f"""(
SELECT run_date, region, member_id, province, birth_ymd, {BIRTH_MONTH} AS birth_month
FROM {eligible(runs)} e SEMI JOIN {ENTRIES} t ON t.region = e.region AND t.id = e.member_id
WHERE opt_out = 0 AND (region = 'Wallonie' OR province = 10))"""


IS_DUE = "birth_month = month(run_date - INTERVAL 1 MONTH)"
THIS_RUN = f"(SELECT {RUN_DATE} AS run_date)"


def stages(log_table: str = LOG) -> str:
    """Build a WITH clause with one CTE per stage of this month's run, ending with `lists`."""
    return f"""
WITH cohort AS {cohort(THIS_RUN)},
due AS (SELECT region, member_id FROM cohort WHERE {IS_DUE}),
log AS {log_table},
active AS (SELECT id AS member_id, max(read_at) AS last_read_at
           FROM log WHERE {is_recent_read()} AND id IS NOT NULL GROUP BY id),
unread AS (SELECT id AS member_id, count(DISTINCT document_id) AS unread_documents
           FROM log WHERE {is_unread_reminder()} AND id IS NOT NULL GROUP BY id),
ebox AS (SELECT * FROM due SEMI JOIN active USING (member_id)),
no_ebox AS (SELECT * FROM due ANTI JOIN active USING (member_id)),
paper AS (SELECT * FROM no_ebox
          UNION SELECT unnest(['Brussels', 'Wallonie']), member_id FROM unread),
lists AS (SELECT region, 'ebox' AS channel, member_id FROM ebox
          UNION ALL SELECT region, 'paper', member_id FROM paper)"""
