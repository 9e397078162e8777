"""Small input tables that are dense with edge cases.

All card numbers, addresses and malformed text are synthetic. Values are drawn from short lists to
produce duplicate and colliding keys, and timestamps fall on or within one microsecond of the jobs'
time boundaries. The data is skewed: one hot (card, IP) pair makes up about a third of every table.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 8, 22, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)
HOT_PAIR = ("4000000000000002", "10.0.0.1")

CARDS = [
    *("4000000000000002", "4000000000000010", "4000000000000011", "5100000000000008"),
    *("340000000000009", "30000000000004", "30200000000000", "6011000000000004"),
    *("180000000000002", "3500000000000009", "5612000000000000", "2221000000000009"),
    *("0400000000000006", "56##000000000000", "222%00000000", "4000-0000-0000-0002"),
    *(
        "4000\N{NO-BREAK SPACE}0000 0000 0010",
        " 4000000000000002",
        "4000000000000002\n",
    ),
    *(
        "4",
        "35",
        "53",
        "4é😀4567890123",
        "４000000000000002",
        '4"00\\0',
        "10.0.0.2",
        "",
        "- ",
        None,
    ),
]
ADDRESSES = [
    *("10.0.0.1", "10.0.0.2", "10.0.1.255", "0.0.0.0", "010.000.0.01", "10.0.0.1:443"),
    *(
        "10.0.0.256",
        " 10.0.0.2 ",
        "10.0.0.1\n",
        "10.0.0",
        "::1",
        "a,b",
        "4",
        "",
        " ",
        None,
    ),
]
STATES = [
    *(
        "AA",
        "AA",
        "BB",
        "BB",
        "CC",
        "aa",
        " AA",
        "AA\n",
        "07",
        "N/A",
        "É😀",
        '"AA"',
        "a=b%20",
    ),
    *(
        "null",
        "x,\r\ny",
        "\\",
        "#",
        "..",
        "a long note " * 40,
        "__HIVE_DEFAULT_PARTITION__",
    ),
    *("", None),
]
STATUSES = [
    "AA",
    "BB",
    "aa",
    "É",
    "😀",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "",
    None,
    None,
]
PREFIXES = [
    "4",
    "40",
    "4000",
    "400000",
    "5",
    "56##",
    "35",
    "3_",
    "4é",
    " ",
    "10.",
    "4.",
    None,
]

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_PAIR = {"credit_card_number": _TEXT, "ipv4": _TEXT}
COLUMNS = {
    "card_transactions": {
        "txn_id": _ID,
        **_PAIR,
        "state": _TEXT,
        "txn_time": _TIME,
        "received_at": _TIME,
    },
    "transaction_lines": {
        "file_id": _ID,
        "line_no": _ID,
        "line": _TEXT,
        "landed_at": _TIME,
    },
    "watch_list": {**_PAIR, "status": _TEXT},
    "watch_list_lines": {"file_id": _ID, "line_no": _ID, "line": _TEXT},
    "watch_list_changes": {
        "change_id": _ID,
        "change_type": _TEXT,
        **_PAIR,
        "status": _TEXT,
        "changed_at": _TIME,
        "received_at": _TIME,
    },
    "review_labels": {"txn_id": _ID, "is_fraud": pa.bool_(), "reviewed_at": _TIME},
    "prefix_rules": {"rule_no": _ID, "vendor": _TEXT, "prefixes": pa.list_(_TEXT)},
}


def write_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows of the named input table as one Parquet file."""
    columns = COLUMNS[table_name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table to `folder`; omitted tables are written empty."""
    for table_name in COLUMNS:
        write_file(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "card_transactions": _transactions(rng),
        "transaction_lines": _generate_transaction_lines(rng),
        "watch_list": [(*_random_pair(rng), rng.choice(STATUSES)) for _ in range(36)],
        "watch_list_lines": _generate_watch_list_lines(rng),
        "watch_list_changes": _changes(rng),
        "review_labels": [
            (
                txn_id,
                rng.choice([True, False, False, None]) or txn_id % 10 == 0,
                _random_timestamp(rng),
            )
            for txn_id in range(0, 1300, 2)
        ]
        + [(txn_id, None, START + timedelta(days=17)) for txn_id in (1, 3)],
        "prefix_rules": _rules(rng),
    }


def _random_pair(rng: random.Random) -> tuple:
    return (
        HOT_PAIR if rng.random() < 1 / 3 else (rng.choice(CARDS), rng.choice(ADDRESSES))
    )


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice([0, 0, 1, 3, 4, 8])
    minutes = 5 * rng.randrange(100)
    return (
        START
        + timedelta(days=days, minutes=minutes)
        + rng.choice([0, 0, 0, 1, -1]) * ONE_MICROSECOND
    )


def _transactions(rng: random.Random) -> list[tuple]:
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24) + ONE_MICROSECOND,
        -ONE_MICROSECOND,
        timedelta(5),
    ]
    edge_case_times = [None, None, datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)]
    rows = []
    for txn_id in range(1200):
        card, address = _random_pair(rng)
        txn_time = _random_timestamp(rng)
        received_at = txn_time + rng.choice(delays)
        if rng.random() < 0.05:
            txn_time = rng.choice(edge_case_times)
        if txn_id < 101:
            # Two IP addresses on either side of the gateway threshold: 50 and 51 cards.
            card = f"4111{txn_id:012d}"
            address = f"10.9.9.{txn_id % 2}"
        state = "DD" if txn_id % 20 == 0 else rng.choice(STATES)
        rows += [(txn_id, card, address, state, txn_time, received_at)] * rng.choice(
            [1, 1, 1, 2]
        )
        if rng.random() < 0.15:
            pair = _random_pair(rng) if rng.random() < 0.3 else (card, address)
            corrected_time = rng.choice([txn_time, None, _random_timestamp(rng)])
            correction_received_at = received_at + rng.choice(
                [ONE_MICROSECOND, timedelta(days=6)]
            )
            rows.append(
                (
                    txn_id,
                    *pair,
                    rng.choice(STATES),
                    corrected_time,
                    correction_received_at,
                )
            )
    rng.shuffle(rows)
    return rows


def _format_line(*fields: str | None) -> str:
    return ",".join(field or "" for field in fields).replace("\n", "").replace("\r", "")


def _generate_transaction_lines(rng: random.Random) -> list[tuple]:
    malformed_lines = [
        "",
        " ",
        "4111",
        "4111,10.0.0.1",
        ",,",
        "# note",
        _format_line(*HOT_PAIR),
    ]
    bom_line = "\N{ZERO WIDTH NO-BREAK SPACE}" + _format_line(*HOT_PAIR, "AA")

    def random_line() -> str:
        extra_fields = rng.choice([(), (), ("",), ("note", '"a')])
        record = _format_line(*_random_pair(rng), rng.choice(STATES), *extra_fields)
        return rng.choice(malformed_lines) if rng.random() < 0.1 else record

    bom_file = [bom_line, *(random_line() for _ in range(150))]
    header_file = ["credit_card_number,ipv4,state", *(random_line() for _ in range(90))]
    days_and_lines = [
        *(
            (3, bom_file),
            (1, bom_file),
            (0, header_file),
            (0, header_file),
            (5, header_file),
        ),
        *(
            (2, header_file[::-1]),
            (4, header_file[:-1]),
            (4, [""]),
            (6, ["", ""]),
            (6, [""]),
        ),
    ]
    return [
        (file_id, line_no, text, START + timedelta(days=day))
        for file_id, (day, lines) in enumerate(days_and_lines)
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_watch_list_lines(rng: random.Random) -> list[tuple]:
    def random_entries(count: int) -> list[str]:
        padding = ["", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
        trailing_fields = [(), (), ("AA",), ("",), ("😀😀",), ("AAA",), ("AA", "")]
        return [
            rng.choice(padding)
            + _format_line(*_random_pair(rng), *rng.choice(trailing_fields))
            + rng.choice(padding)
            for _ in range(count)
        ]

    header = "credit_card_number,ipv4"
    boundary_lines = [
        _format_line("4" * 25, "1" * 20),
        _format_line("4" * 26, "1"),
        _format_line("4", "1" * 21),
        "4111",
    ]
    files = [
        [header, *random_entries(40), header, *boundary_lines],
        ["", *random_entries(10)],
        [*random_entries(10), " \N{NO-BREAK SPACE}", *random_entries(5), "", "4111"],
        [header],
    ]
    return [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]


def _changes(rng: random.Random) -> list[tuple]:
    change_types = ["add"] * 5 + ["remove"] * 4 + ["ADD", "hold", None]
    rows = []
    for change_id in range(240):
        changed_at = rng.choice(
            [
                _random_timestamp(rng),
                START + timedelta(days=3, seconds=rng.randrange(3)),
            ]
        )
        row = (
            change_id,
            rng.choice(change_types),
            *_random_pair(rng),
            rng.choice(STATUSES),
            changed_at,
        )
        rows += [(*row, _random_timestamp(rng))] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _rules(rng: random.Random) -> list[tuple]:
    vendors = ["north", "south", "east", "", None]
    rows = [
        (rule_no, rng.choice(vendors), rng.choices(PREFIXES, k=3))
        for rule_no in range(12)
    ]
    rows += [(-2, "unset", None), (-1, "bare", []), (50, "catch-all", [""])]
    rng.shuffle(rows)
    return rows
