"""One synthetic member per rule boundary, with hand-computed expected send lists."""

from typing import NamedTuple

from tests.support.tables import document, member

B_EBOX = ("Brussels", "ebox")
B_PAPER = ("Brussels", "paper")
W_EBOX = ("Wallonie", "ebox")
W_PAPER = ("Wallonie", "paper")
_READ, _UNREAD = {"read": "2026-01-10"}, {}


class Case(NamedTuple):
    """A test case. Defaults to a targeted, covered Brussels member who is due, with no documents."""

    lists: tuple = ()
    records: tuple = ({},)
    codes: tuple = ("110",)
    documents: tuple = ()
    signal_inactive: int | None = None
    stored_as: str = "{}"
    listed_as: tuple = ("{}",)


CASES = {
    "1001": Case([B_PAPER]),
    "1002": Case([B_EBOX], documents=[_READ]),
    "1003": Case([B_EBOX], documents=[{"read": "2024-11-15"}]),
    "1004": Case([B_PAPER], documents=[{"read": "2024-11-14"}]),
    "1005": Case([B_PAPER], documents=[{"read": "9999-12-31"}]),
    "1006": Case([B_PAPER], documents=[_READ | {"channel": "post"}]),
    "1007": Case(records=[{"birth_ymd": 19600510}]),
    "1008": Case([B_PAPER], records=[{"end_ymd": 20260531}]),
    "1009": Case(records=[{"end_ymd": 20260530}]),
    "1010": Case([B_PAPER], records=[{"status": "T", "status_ymd": 20260601}]),
    "1011": Case(records=[{"status_ymd": 20260601}]),
    "1012": Case(records=[{"status": "O"}]),
    "1013": Case(records=[{"member_class": "X"}]),
    "1014": Case(codes=["750", "755"]),
    "1015": Case([B_PAPER], codes=["752", "756"]),
    "1016": Case([B_PAPER], codes=[]),
    "1017": Case(records=[{"province": 4}], codes=[]),
    "1018": Case([W_PAPER], records=[{"province": 12}]),
    "1019": Case([W_EBOX], records=[{"province": 5}], documents=[_READ]),
    "1020": Case(signal_inactive=0),
    "1021": Case([B_PAPER], signal_inactive=1),
    "1022": Case([B_PAPER, W_PAPER], documents=[_UNREAD], signal_inactive=0),
    "1023": Case([B_EBOX, B_PAPER, W_PAPER], documents=[_READ, _UNREAD]),
    "1024": Case(
        records=[{"birth_ymd": 19600510}],
        documents=[{"received": "2026-04-30 23:59:59.5"}],
    ),
    "1025": Case(stored_as="00{}"),
    "1026": Case([B_PAPER], listed_as=["{}.0", "0{}"]),
    "1027": Case(records=[{"province": 1}, {"province": 10}]),
    "1028": Case([W_PAPER], records=[{"province": 1}, {"province": 4}]),
    "1029": Case([B_PAPER], records=[{"province": None}, {"province": 10}]),
    "1030": Case(records=[{"province": 1}], signal_inactive=0),
    "1031": Case(
        [B_PAPER, W_PAPER], records=[], codes=[], listed_as=[], documents=[_UNREAD]
    ),
    "abc": Case(records=[], codes=[], listed_as=[], documents=[_UNREAD]),
}
EXPECTED_LISTS = sorted(
    (*send_list, key) for key, case in CASES.items() for send_list in case.lists
)
EXPECTED_COUNTS = [("Brussels", 16, 3, 3, 14, 11, 3), ("Wallonie", 3, 0, 1, 5, 2, 3)]


def build_case_tables():
    """Build the rows of the five input tables for all cases, keyed by table name."""
    cases = CASES.items()
    documents = [
        (key, overrides) for key, case in cases for overrides in case.documents
    ]
    raw_ids = [
        id_format.format(key) for key, case in cases for id_format in case.listed_as
    ]
    return {
        "members": [
            member(c.stored_as.format(key), **r) for key, c in cases for r in c.records
        ],
        "coverage": [
            {"member_id": case.stored_as.format(key), "coverage_code": code}
            for key, case in cases
            for code in case.codes
        ],
        "signals": [
            {
                "target_id": f"{int(key):,}",
                "signal_id": "OPTOUT",
                "inactive": case.signal_inactive,
            }
            for key, case in cases
            if case.signal_inactive is not None
        ],
        "population": [
            {"raw_id": raw_id, "region": region, "source_file": f"{region}.xlsx"}
            for raw_id in [*raw_ids, "unknown"]
            for region in ("Brussels", "Wallonie")
        ],
        "inbox": [
            document(i, key, **overrides)
            for i, (key, overrides) in enumerate(documents)
        ],
    }
