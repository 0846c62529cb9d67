"""Small synthetic tables of boundary values, inconsistent formats, nulls and duplicates."""

import random
from datetime import date, timedelta

from tests.support.tables import at
from tests.support.workbooks import delivered, make_workbook

_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
_MALFORMED_IDS = [
    None,
    None,
    "",
    " ",
    "n/a",
    "12d",
    "NaN",
    "9" * 24,
    "1e400",
    "-0.5",
    ".",
    "e5",
    "1 2",
]
_STORED_ID_FORMATS = [
    "{}",
    "{}",
    "{}",
    "{}",
    "{}  ",
    " {}",
    "{}\t",
    "00{}",
    "{}" + _NO_BREAK_SPACE,
]
_ENTERED_ID_FORMATS = [
    *_STORED_ID_FORMATS,
    "{}.0",
    "{}.9",
    "+{}",
    "{}00e-2",
    "\t{}\r\n",
    "-{}",
]
_BOUNDARY_TIMESTAMPS = [
    None,
    "2021-11-14 23:59:59",
    "2021-11-15",
    "2023-06-15",
    "2024-02-28 23:59:59",
    "2024-02-29",
    "2024-11-14 23:59:59.999999",
    "2024-11-15",
    "2025-03-30 02:30:00",
    "2025-10-26 01:30:00",
    "2025-12-01",
    "2025-12-31 23:59:59.5",
    "2026-03-28 12:00:00",
    "2026-03-31 23:59:59.999999",
    "2026-04-01",
    "2026-04-10",
    "2026-04-30 23:59:59",
    "2026-04-30 23:59:59.000001",
    "2026-05-15",
]
_BOUNDARY_DELAYS = [
    timedelta(days=days, microseconds=micros)
    for days in (0, 1, 7, 30, 45)
    for micros in (-1, 0, 1)
]


def generate_edge_case_tables(seed, num_members=150):
    """Generate rows for all tables, keyed by table name and skewed so one ID has about 20%."""
    rng = random.Random(seed)
    choice = rng.choice

    def biased_choice(default, *alternatives, prob=0.75):
        return default if rng.random() < prob else choice(alternatives)

    def random_skewed_id():
        return biased_choice(rng.randrange(1000, 1000 + num_members), 1000, prob=0.8)

    def random_raw_id(formats):
        return biased_choice(
            choice(formats).format(random_skewed_id()), *_MALFORMED_IDS, prob=0.94
        )

    def with_row_seq(rows):
        row_seqs = rng.sample(range(-len(rows), len(rows)), len(rows))
        return [
            {**row, "row_seq": seq} for row, seq in zip(rows, row_seqs, strict=True)
        ]

    def with_duplicates(rows):
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    def make_member():
        birth_ymd = 19500001 + 100 * rng.randint(1, 12)
        return {
            "member_id": random_raw_id(_STORED_ID_FORMATS),
            "province": biased_choice(10, 4, 5, 6, 7, 12, 5, 3, 1, 99, None, prob=0.4),
            "birth_ymd": biased_choice(
                choice([19600410, 19711203, birth_ymd]),
                *(
                    None,
                    0,
                    19614,
                    196104,
                    19610000,
                    19610431,
                    20240229,
                    19000229,
                    -19600410,
                ),
            ),
            "end_ymd": biased_choice(
                99991231, 20260530, 20260531, 20260131, 20250930, 20261099, 0, None
            ),
            "status": biased_choice(
                choice("ABCLT"), "O", "a", "A ", "", None, prob=0.85
            ),
            "status_ymd": biased_choice(
                20000101, 20260601, 20260600, 20260602, 20260201, 20261301, None
            ),
            "member_class": biased_choice("B", "b", "B ", "X", None, prob=0.9),
        }

    def make_document_state():
        received_at = at(choice(_BOUNDARY_TIMESTAMPS))
        read_at = biased_choice(
            received_at and received_at + choice(_BOUNDARY_DELAYS),
            at(choice(_BOUNDARY_TIMESTAMPS)),
            at("9999-01-01"),
        )
        return {
            "org": biased_choice(
                "ORG1", "ORG2", "ORG2", "ORG2", "org1", "ORG1 ", None, prob=0.65
            ),
            "is_read": biased_choice(choice([0, 0, 1]), 2, None, prob=0.95),
            "channel": biased_choice("inbox", "post", "INBOX", "inbox,post", None),
            "read_at": read_at,
            "received_at": received_at,
            "doc_name": biased_choice(
                "REMIND_1",
                "INVOICE_1",
                "INVOICE",
                "remind",
                " REMIND",
                "_",
                None,
                prob=0.55,
            ),
            "notify_status": biased_choice(
                "DELIVERED", "FAILED", "FAILED", "delivered", None
            ),
        }

    def make_change(seq):
        raw_id = random_raw_id(_ENTERED_ID_FORMATS) or ""
        return {
            "change_seq": seq,
            "document_id": rng.randrange(num_members * 8, num_members * 11),
            "is_deleted": biased_choice(0, 1, 1, 2, None),
            "beneficiary_pieces": biased_choice(
                [raw_id[:2], None, raw_id[2:]], list(raw_id), [], [None], None
            ),
            **make_document_state(),
        }

    def make_coverage():
        edge_codes = (
            "749",
            "750",
            "755",
            "756",
            "7500",
            "80",
            "000",
            "00",
            " 110",
            "",
            "é",
            None,
        )
        coverage_code = biased_choice("110", *edge_codes, prob=0.3)
        return {
            "member_id": random_raw_id(_STORED_ID_FORMATS),
            "coverage_code": coverage_code,
        }

    def make_signal():
        return {
            "target_id": random_raw_id(["{:,}", "{:,}  ", " {:,}", "{:,}.00", "0{}"]),
            "signal_id": biased_choice(
                "OPTOUT", "NOMAIL", "optout", "OPTOUT ", None, prob=0.6
            ),
            "inactive": biased_choice(0, 1, 2, None),
        }

    def random_region():
        return biased_choice(
            choice(["Brussels", "Wallonie"]), "brussels", "", "a/b=%c", prob=0.95
        )

    def make_population_row():
        file_name = choice(["a.xlsx", "B.xlsx", "é.xlsx", "", "z.xlsx"])
        return {
            "raw_id": random_raw_id(_ENTERED_ID_FORMATS),
            "region": random_region(),
            "source_file": file_name,
        }

    def make_sent_list_row():
        date_parts = [
            (2024, 12, 1),
            (2025, 4, 1),
            (2025, 11, 17),
            (2025, 12, 1),
            (2026, 5, 1),
        ]
        return {
            "campaign_month": date(*choice(date_parts)),
            "region": random_region(),
            "channel": biased_choice(
                choice(["ebox", "paper"]), "Paper", "007", prob=0.95
            ),
            "member_id": random_raw_id(_ENTERED_ID_FORMATS),
        }

    def make_screening(index):
        test_date = date(
            choice([2024, 2025, 2025, 2026]),
            choice([4, 5, 10, 11, 12]),
            choice([14, 15]),
        )
        edge_dates = date(1900, 1, 1), date(9999, 12, 31), None
        fields = {
            "member_id": random_raw_id(_ENTERED_ID_FORMATS),
            "test_date": biased_choice(test_date, *edge_dates),
        }
        return {"report_id": index, **fields}

    def make_workbook_row(index):
        header = biased_choice(
            ["Name", "ExId", "EXID"], ["exid"], ["EXID "], [None, "Note"]
        )
        data_rows = (
            [random_raw_id(_ENTERED_ID_FORMATS) for _ in range(3)]
            for _ in range(rng.randrange(30))
        )
        content = make_workbook(header, *data_rows)
        return delivered(
            f"in/{index}.xlsx",
            biased_choice(content, content[:99], b""),
            random_region(),
        )

    def make_text_object(index):
        lines = (
            biased_choice("{};FR", "{};", "{}", "{};FR;x", "").format(
                random_raw_id(_ENTERED_ID_FORMATS)
            )
            for _ in range(rng.randrange(12))
        )
        body = (
            choice(["\n", "\r\n"])
            .join(["1000;FR", *lines])
            .encode(choice(["utf-8", "utf-8-sig"]))
        )
        # Deliberately invalid UTF-8: a truncated sequence, a surrogate and an overlong encoding.
        corrupt_body = body + choice([b"\xc3", b"\xed\xa0\x80", b"\xc0\xaf"])
        key = f"reçu {index}{biased_choice('.csv', '.CSV', '.txt')}"
        return {"object_key": key, "body": biased_choice(body, corrupt_body, b"")}

    return {
        "members": with_row_seq(
            with_duplicates([make_member() for _ in range(num_members * 3)])
        ),
        "coverage": with_row_seq(
            with_duplicates([make_coverage() for _ in range(num_members * 4)])
        ),
        "signals": with_duplicates([make_signal() for _ in range(num_members)]),
        "inbox": with_duplicates(
            [
                {
                    "document_id": i,
                    "beneficiary_id": random_raw_id(_ENTERED_ID_FORMATS),
                    **make_document_state(),
                }
                for i in range(num_members * 10)
            ]
        ),
        "inbox_changes": with_duplicates(
            [make_change(seq) for seq in range(-num_members, num_members * 3)]
        ),
        "population": with_duplicates(
            [make_population_row() for _ in range(num_members * 5)]
        ),
        "sent_lists": with_duplicates(
            [make_sent_list_row() for _ in range(num_members * 2)]
        ),
        "workbooks": [make_workbook_row(index) for index in range(24)],
        "text_objects": [make_text_object(index) for index in range(30)],
        "screenings": [make_screening(index) for index in range(num_members * 3)],
    }
