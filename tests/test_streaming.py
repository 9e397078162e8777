"""Check that streaming jobs match a plain Python reference computation after crash recovery.

Files arrive out of event-time order, so most rows are late. A failure is injected after a batch
has written data but before it is fully committed, and an already stored batch is also replayed.
"""

import os
from bisect import bisect
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cardsieve import cli, schemas
from cardsieve.functions.vendors import STANDARD_RULES
from cardsieve.plans.watch_list_store import open_watch_list
from cardsieve.sources.tables import Tables
from cardsieve.streaming.alerts import DeduplicatedAlerts, RetroactiveAlerts
from cardsieve.streaming.base import FileFeed, StreamingJob
from cardsieve.streaming.card_testing import CardTestingBursts
from cardsieve.streaming.file_screening import FileScreening
from cardsieve.streaming.incidents import FraudIncidents
from cardsieve.streaming.live_counts import HourlyHitCounts, RunningReports
from cardsieve.streaming.live_screening import LiveScreening
from cardsieve.streaming.watch_list_upserts import WatchListUpserts
from tests.awkward_tables import HOT_PAIR, START, write_file
from tests.helpers import to_multiset, rows, settings, task_metrics

FILE_COUNT = 3
MIDNIGHT = START + timedelta(hours=2)
FEED_SCHEMAS = {
    "card_transactions": schemas.CARD_TRANSACTIONS_SCHEMA,
    "watch_list_changes": schemas.WATCH_LIST_CHANGES_SCHEMA,
}


def expected_vendor(card: str | None) -> str | None:
    matches = (
        name
        for name, prefixes in STANDARD_RULES.items()
        if (card or "").startswith(prefixes)
    )
    return next(matches, None)


def expected_mask(card: str) -> str:
    return card[:-9].ljust(max(len(card), 9), "*")


@pytest.fixture
def watch_list(spark, awkward_dir):
    return Tables(spark, awkward_dir).watch_list


@pytest.fixture
def entries(awkward):
    return Counter(row[:2] for row in awkward["watch_list"] if None not in row[:2])


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def land(spark, tmp_path):
    def write_feed_files(table: str, *files: list[tuple]) -> FileFeed:
        for records in files:
            file_index = len(list(tmp_path.glob(f"{table}/*")))
            path = tmp_path / table / f"{file_index}.parquet"
            write_file(path, table, records)
            os.utime(path, (path.stat().st_mtime + file_index,) * 2)
        return FileFeed(
            spark, str(tmp_path / table), FEED_SCHEMAS[table], files_per_batch=1
        )

    return write_feed_files


@pytest.fixture
def feed(land, awkward):
    return lambda table: land(
        table, *(awkward[table][part::FILE_COUNT] for part in range(FILE_COUNT))
    )


@pytest.fixture
def run_with_crashes(monkeypatch, fail_commit, as_if_huge):
    def run(job: StreamingJob, failing_commit: int | None = 2) -> Counter:
        write_batch, attempts = job.write_batch, Counter()

        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            attempts[batch_id] += 1
            if batch_id == 1 and attempts[batch_id] == 1:
                raise OSError("stopped after the batch was stored")

        monkeypatch.setattr(job, "write_batch", write_then_crash)
        if failing_commit:
            fail_commit(failing_commit)
            with pytest.raises(StreamingQueryException, match="before the commit"):
                job.catch_up()
        with pytest.raises(StreamingQueryException, match="after the batch"):
            job.catch_up()
        job.catch_up()
        assert attempts == {0: 1, 1: 2, 2: 1}
        return to_multiset(job.read())

    return run


def test_file_screening(
    spark, awkward, watch_list, entries, tmp_path, folder, run_with_crashes
):
    lines = [row[2] for row in awkward["transaction_lines"]]
    (tmp_path / "files").mkdir()
    for part in range(FILE_COUNT):
        content = "".join(
            f"{line}\n" for line in ["card,address,state", *lines[part::FILE_COUNT]]
        )
        (tmp_path / "files" / f"{part}.csv").write_text(content, encoding="utf-8")
    expected = [
        (card, address, state, expected_vendor(card), expected_mask(card))
        for card, address, state, *_ in (
            line.split(",") for line in lines if line.count(",") > 1
        )
        if expected_vendor(card)
        for _ in range(entries[card, address])
    ]
    job = FileScreening(
        FileFeed.of_text(spark, str(tmp_path / "files"), 1), watch_list, folder
    )
    assert rows(job.read()) == []
    assert run_with_crashes(job, failing_commit=None) == to_multiset(expected)
    quarantined_df = spark.read.parquet(f"{folder}/quarantine").select("line")
    assert to_multiset(quarantined_df) == to_multiset(
        [(line,) for line in lines if line.count(",") < 2]
    )


def test_running_reports(awkward, feed, watch_list, entries, folder, run_with_crashes):
    counts = Counter()
    for _, card, address, state, *_ in awkward["card_transactions"]:
        if expected_vendor(card):
            groups = [
                ("total", None),
                ("state", state),
                ("vendor", expected_vendor(card)),
            ]
            counts.update(groups * entries[card, address])
    job = RunningReports(feed("card_transactions"), watch_list, folder)
    assert rows(job.read()) == [("total", None, 0)]
    assert run_with_crashes(job) == to_multiset(
        [(*group, count) for group, count in counts.items()]
    )


def test_hourly_hit_counts(
    spark, awkward, feed, watch_list, entries, folder, run_with_crashes
):
    hourly_counts = defaultdict(Counter)
    late_rows = []
    for row in awkward["card_transactions"]:
        _, card, address, _, paid_at, received_at = row
        if expected_vendor(card) and paid_at:
            counts = hourly_counts[
                paid_at.replace(minute=0, second=0, microsecond=0),
                expected_vendor(card),
            ]
            if received_at - paid_at > timedelta(hours=24):
                counts.update(late=1)
                late_rows.append((*row, expected_vendor(card)))
            else:
                counts.update(prompt=1, listed=int((card, address) in entries))
    expected = [
        (*key, counts["prompt"], counts["listed"], counts["late"])
        for key, counts in hourly_counts.items()
    ]
    job = HourlyHitCounts(feed("card_transactions"), watch_list, folder)
    assert run_with_crashes(job) == to_multiset(expected)
    assert to_multiset(
        spark.read.parquet(f"{folder}/late").drop("batch")
    ) == to_multiset(late_rows)


def test_deduplicated_alerts(
    awkward, feed, watch_list, entries, folder, run_with_crashes
):
    expected = [
        (txn_id, expected_mask(card), address, expected_vendor(card))
        for txn_id, card, address in {row[:3] for row in awkward["card_transactions"]}
        if expected_vendor(card) and (card, address) in entries
    ]
    job = DeduplicatedAlerts(feed("card_transactions"), watch_list, folder)
    assert run_with_crashes(job) == to_multiset(expected)


def test_deduplication_state_expires_only_after_ttl(land, watch_list, folder):
    alert_counts = []
    for txn_id, day in [(1, 0), (1, 1), (2, 10), (1, 11)]:
        delivery = (txn_id, *HOT_PAIR, "AA", None, START + timedelta(day))
        payment_feed = land("card_transactions", [delivery])
        job = DeduplicatedAlerts(
            payment_feed, watch_list, folder, forget_after=timedelta(days=2)
        )
        job.catch_up()
        alert_counts.append(job.read().count())
    assert alert_counts == [1, 1, 2, 3]


def test_watch_list_upserts(
    awkward, feed, watch_list, entries, folder, run_with_crashes
):
    states = {}
    for pair in entries:
        statuses = [
            row[2]
            for row in awkward["watch_list"]
            if row[:2] == pair and row[2] is not None
        ]
        states[pair] = (True, max(statuses, default=None), None)
    sorted_changes = sorted(
        awkward["watch_list_changes"], key=lambda row: (row[5], row[0])
    )
    for change_id, change_type, card, address, status, *_ in sorted_changes:
        if change_type in ("add", "remove") and None not in (card, address):
            states[card, address] = (
                change_type == "add",
                status if change_type == "add" else None,
                change_id,
            )
    job = WatchListUpserts(feed("watch_list_changes"), watch_list, folder)
    assert run_with_crashes(job) == to_multiset(
        [(*pair, *state) for pair, state in states.items()]
    )
    stored_df = open_watch_list(job.spark, f"{folder}/watch_list").select(*schemas.PAIR)
    assert to_multiset(stored_df) == to_multiset(
        [pair for pair, state in states.items() if state[0]]
    )


def test_live_screening(awkward, land, watch_list, entries, folder, run_with_crashes):
    expected = []
    for txn_id, card, address, state, _, txn_received_at in awkward[
        "card_transactions"
    ]:
        known_changes = [
            (changed_at, change_id, change_type == "add")
            for change_id, change_type, *pair, _, changed_at, change_received_at in awkward[
                "watch_list_changes"
            ]
            if pair == [card, address] and change_type in ("add", "remove")
            if max(changed_at, change_received_at) <= txn_received_at
        ]
        _, change_id, is_listed = max(
            known_changes, default=(None, None, (card, address) in entries)
        )
        if is_listed and expected_vendor(card) and address is not None:
            expected.append(
                (
                    txn_id,
                    txn_received_at,
                    expected_mask(card),
                    address,
                    state,
                    expected_vendor(card),
                    change_id,
                )
            )

    arrival_times = sorted(row[-1] for row in awkward["card_transactions"])
    boundaries = [
        arrival_times[len(arrival_times) * part // FILE_COUNT]
        for part in range(1, FILE_COUNT)
    ]

    def make_aligned_feed(table: str) -> FileFeed:
        batches = (
            [r for r in awkward[table] if bisect(boundaries, r[-1]) == n]
            for n in range(FILE_COUNT)
        )
        return land(table, *batches)

    job = LiveScreening(*map(make_aligned_feed, FEED_SCHEMAS), watch_list, folder)
    assert run_with_crashes(job) == to_multiset(expected)


def test_retroactive_alerts(awkward, feed, folder, run_with_crashes):
    expected = {
        (change_id, txn_id, paid_at, card, address, changed_at)
        for change_id, change_type, *reported_pair, _, changed_at, _ in awkward[
            "watch_list_changes"
        ]
        for txn_id, card, address, _, paid_at, _ in awkward["card_transactions"]
        if change_type == "add"
        and reported_pair == [card, address]
        and None not in (card, address, paid_at)
        if changed_at - timedelta(hours=72) <= paid_at < changed_at
    }
    job = RetroactiveAlerts(
        feed("card_transactions"), feed("watch_list_changes"), folder
    )
    assert run_with_crashes(job) == to_multiset(list(expected))


def test_card_testing_bursts(awkward, feed, folder, run_with_crashes):
    cards_by_window = defaultdict(set)
    for _, card, address, _, paid_at, _ in awkward["card_transactions"]:
        if card and address and paid_at:
            window_start = paid_at.replace(
                minute=paid_at.minute // 5 * 5, second=0, microsecond=0
            )
            cards_by_window[address, window_start].add(card)
            cards_by_window[address, window_start - timedelta(minutes=5)].add(card)
    expected = [
        (*window, len(cards))
        for window, cards in cards_by_window.items()
        if len(cards) >= 2
    ]
    job = CardTestingBursts(feed("card_transactions"), folder, min_cards=2)
    assert run_with_crashes(job) == to_multiset(expected)


def make_payment_attempts(minute: int, cards: str) -> list[tuple]:
    return [
        (1, card, "a", "AA", MIDNIGHT + timedelta(minutes=minute), START)
        for card in cards
    ]


def test_burst_across_midnight_and_batches(land, folder):
    job = CardTestingBursts(
        land(
            "card_transactions",
            make_payment_attempts(-1, "123"),
            make_payment_attempts(1, "345"),
        ),
        folder,
    )
    job.catch_up()
    assert rows(job.read()) == [("a", MIDNIGHT - timedelta(minutes=5), 5)]


def test_partial_window_read_preserves_existing_burst(land, folder, as_if_huge):
    for batch in (
        make_payment_attempts(-1, "67") + make_payment_attempts(1, "12345"),
        make_payment_attempts(36 * 60, "1"),
    ):
        job = CardTestingBursts(land("card_transactions", batch), folder)
        job.catch_up()
    assert to_multiset(job.read()) == to_multiset(
        [("a", MIDNIGHT - timedelta(minutes=5), 7), ("a", MIDNIGHT, 5)]
    )


def test_fraud_incidents(awkward, feed, watch_list, entries, folder, run_with_crashes):
    incidents = []
    hits = (
        row for row in awkward["card_transactions"] if row[1:3] in entries and row[4]
    )
    for card, paid_at in sorted((row[1], row[4]) for row in hits):
        previous = incidents[-1] if incidents else None
        if (
            previous
            and previous[0] == card
            and paid_at - previous[2] <= timedelta(minutes=30)
        ):
            incidents[-1] = (card, previous[1], paid_at, previous[3] + 1)
        else:
            incidents.append((card, paid_at, paid_at, 1))
    job = FraudIncidents(feed("card_transactions"), watch_list, folder)
    assert run_with_crashes(job) == to_multiset(incidents)


def test_late_row_merges_two_incidents_in_running_query(land, watch_list, folder):
    def make_payments_at(*minutes: int) -> list[tuple]:
        return [
            (1, *HOT_PAIR, "AA", START + timedelta(minutes=n), START) for n in minutes
        ]

    job = FraudIncidents(
        land("card_transactions", make_payments_at(0, 60)), watch_list, folder
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.read().count() == 2
        land("card_transactions", make_payments_at(30))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.read()) == [(HOT_PAIR[0], START, START + timedelta(hours=1), 3)]


def make_high_volume_payments(
    first_id: int, count: int, card_count: int
) -> list[tuple]:
    """Generate payments two seconds apart, cycling through cards with five cards per address."""
    return [
        (
            n,
            f"4{n % card_count}",
            f"{n % card_count // 5}",
            "AA",
            MIDNIGHT + timedelta(0, 2 * n),
            START,
        )
        for n in range(first_id, first_id + count)
    ]


@pytest.mark.parametrize("name", ["deduplicated", "retroactive", "bursts", "incidents"])
def test_small_batch_avoids_full_history_scan(spark, land, folder, tmp_path, name):
    def make_additions(*change_ids: int) -> list[tuple]:
        changed_at = START + timedelta(2)
        return [
            (n, "add", f"4{n}", f"{n // 5}", None, changed_at, START)
            for n in change_ids
        ]

    history_size = 40_000
    card_count = 2 * history_size if name == "retroactive" else 1000
    payment_feed = land(
        "card_transactions", make_high_volume_payments(10, history_size, card_count)
    )
    change_feed = land(
        "watch_list_changes", make_additions(*range(10, history_size, 2))
    )
    watch_list_df = spark.range(card_count).selectExpr(
        "concat('4', id)", "string(id div 5)"
    )
    watch_list_df = watch_list_df.toDF(*schemas.PAIR)
    job = {
        "deduplicated": lambda: DeduplicatedAlerts(payment_feed, watch_list_df, folder),
        "retroactive": lambda: RetroactiveAlerts(payment_feed, change_feed, folder),
        "bursts": lambda: CardTestingBursts(payment_feed, folder),
        "incidents": lambda: FraudIncidents(payment_feed, watch_list_df, folder),
    }[name]()
    job.catch_up()
    initial_count = job.read().count()

    land(
        "card_transactions",
        make_high_volume_payments(0, 5, card_count)
        + make_high_volume_payments(history_size + 10, 5, card_count),
    )
    land("watch_list_changes", make_additions(1, 20_001))
    with task_metrics(spark, tmp_path / "events") as tasks:
        job.catch_up()
    assert (
        10
        <= sum(task["Input Metrics"]["Records Read"] for task in tasks)
        < history_size / 5
    )
    assert job.read().count() - initial_count == {"retroactive": 2, "bursts": 4}.get(
        name, 10
    )


LARGE_BATCH_SIZE = 30_000
# Synthetic edge cases: payments and watch list entries with duplicates, nulls or empty fields.
NULL_KEY_PAIRS = [(HOT_PAIR[0], None), (None, HOT_PAIR[1]), (None, None)]
EDGE_CASE_PAYMENTS = [
    *[(-1, *HOT_PAIR, None, START, START)] * 2,
    *[(-2, *HOT_PAIR, "", START, START + timedelta(2))] * 2,
    (-3, *HOT_PAIR, "AA", None, START),
    *(
        (-4 - n, *pair, "AA", START, START)
        for n, pair in enumerate([*NULL_KEY_PAIRS, ("", "")])
    ),
]


@pytest.fixture
def large_batch(land):
    """Return a feed of one large file (a payment per pair, plus edge cases), then an empty file."""
    return land(
        "card_transactions",
        make_high_volume_payments(0, LARGE_BATCH_SIZE, LARGE_BATCH_SIZE)
        + EDGE_CASE_PAYMENTS,
        [],
    )


@pytest.fixture
def short_list(spark):
    pairs = [HOT_PAIR, HOT_PAIR, *NULL_KEY_PAIRS, ("41", "0"), ("42", "0")]
    return spark.createDataFrame(
        [(*pair, None) for pair in pairs], schemas.WATCH_LIST_SCHEMA
    )


@pytest.fixture(
    params=["10m", "300"], ids=["list is broadcast", "summary is broadcast"]
)
def passes_to_catch_up(request, spark, tmp_path_factory):
    """Yield a function that runs `catch_up` and returns rows read divided by `LARGE_BATCH_SIZE`."""

    def measure_passes(job: StreamingJob) -> float:
        with task_metrics(
            spark, tmp_path_factory.mktemp("metrics") / "events"
        ) as tasks:
            job.catch_up()
        return (
            sum(task["Input Metrics"]["Records Read"] for task in tasks)
            / LARGE_BATCH_SIZE
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield measure_passes


def test_hourly_hit_counts_scan_large_batch_once(
    spark, land, large_batch, short_list, folder, passes_to_catch_up
):
    # Synthetic edge case: a payment with a null arrival time is neither late nor on time.
    land("card_transactions", [(-9, "51", "0", "AA", START, None)])
    job = HourlyHitCounts(large_batch, short_list, folder)
    assert 1 <= passes_to_catch_up(job) < 1.1

    payment_times = (
        row[4] for row in make_high_volume_payments(0, LARGE_BATCH_SIZE, 1)
    )
    hourly_counts = Counter(
        paid_at.replace(minute=0, second=0) for paid_at in payment_times
    )
    expected = [
        (hour, "visa", count, 2 * (hour == MIDNIGHT), 0)
        for hour, count in hourly_counts.items()
    ]
    expected += [(START, "visa", 3, 2, 2), (START, "mastercard", None, 0, None)]
    assert to_multiset(job.read()) == to_multiset(expected)
    late_rows = [(-2, *HOT_PAIR, "", START, START + timedelta(2), "visa")] * 2
    assert to_multiset(
        spark.read.parquet(f"{folder}/late").drop("batch")
    ) == to_multiset(late_rows)


def test_live_screening_scans_large_batch_at_most_twice(
    spark, land, large_batch, short_list, folder, passes_to_catch_up
):
    valid_changes = [(1, "remove", "41", "0")] * 2 + [(2, "add", "43", "0")]
    invalid_changes = [(3, "add", "44", None)] * 2 + [(4, None, "42", "0")]
    change_feed = land(
        "watch_list_changes",
        [(*row, None, START, START) for row in valid_changes + invalid_changes],
    )
    job = LiveScreening(large_batch, change_feed, short_list, folder)
    assert 1 <= passes_to_catch_up(job) < 2.1

    expected_alerts = [(txn_id, None) for txn_id in (-1, -1, -2, -2, -3, 2)] + [(3, 2)]
    assert to_multiset(job.read().select("txn_id", "change_id")) == to_multiset(
        expected_alerts
    )
    watch_list_df = job.table.listed_pairs().select(*schemas.PAIR)
    assert to_multiset(watch_list_df) == to_multiset(
        [HOT_PAIR, ("42", "0"), ("43", "0")]
    )
    quarantined_df = spark.read.parquet(f"{folder}/quarantine")
    assert to_multiset(
        quarantined_df.select("change_id", "change_type", *schemas.PAIR)
    ) == to_multiset(invalid_changes)


def test_live_screening_small_batch_avoids_full_watch_list_scan(
    spark, land, folder, tmp_path
):
    pair_count = 40_000
    watch_list_df = spark.range(pair_count).selectExpr(
        "concat('4', id)", "string(id div 5)", "'AA'"
    )
    feeds = land(
        "card_transactions", make_high_volume_payments(0, 5, pair_count)
    ), land("watch_list_changes", [])
    job = LiveScreening(*feeds, watch_list_df.toDF(*schemas.WATCH_LIST_FIELDS), folder)
    with task_metrics(spark, tmp_path / "events") as tasks:
        job.catch_up()
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < pair_count / 5
    assert job.read().count() == 5


def test_live_screening_skips_validity_periods_before_batch(
    spark, land, short_list, folder, tmp_path
):
    history_size = 2000
    timestamps = [START + timedelta(minutes=n) for n in range(history_size + 3)]
    changes = [
        (n, "add" if n % 2 else "remove", *HOT_PAIR, None, ts, ts)
        for n, ts in enumerate(timestamps)
    ]
    feeds = land("card_transactions", []), land(
        "watch_list_changes", changes[:history_size]
    )
    job = LiveScreening(*feeds, short_list, folder)
    job.catch_up()

    # Synthetic edge cases: a listed card with no vendor; a change and a payment with null times.
    edge_case_changes = [
        (-1, "add", "9", "0", None, START, START),
        (-2, "remove", "41", "0", None, None, None),
    ]
    pairs = [("9", "0"), ("41", "0"), ("", ""), *NULL_KEY_PAIRS]
    edge_case_payments = [
        (-1, *pair, "AA", START, timestamps[-1]) for pair in pairs
    ] + [(-2, *HOT_PAIR, *[None] * 3)]
    payments = [
        (n, *HOT_PAIR, None, None, timestamps[n])
        for n in range(history_size - 1, history_size + 3)
    ]
    land("card_transactions", payments * 2 + edge_case_payments)
    land("watch_list_changes", changes[history_size:] + edge_case_changes)
    with task_metrics(spark, tmp_path / "events") as tasks:
        job.catch_up()
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in tasks)
        < 1.2 * history_size
    )
    expected_alerts = [
        (history_size - 1, history_size - 1),
        (history_size + 1, history_size + 1),
    ] * 2
    assert to_multiset(job.read().select("txn_id", "change_id")) == to_multiset(
        expected_alerts
    )


def test_retroactive_alerts_reread_new_payments_once(
    land, large_batch, folder, passes_to_catch_up
):
    def make_duplicated_additions(first_id: int, *pairs: tuple) -> list[tuple]:
        indexed_pairs = enumerate(pairs, first_id)
        return [
            (n, "add", *pair, None, START + timedelta(2), START)
            for n, pair in indexed_pairs
        ] * 2

    payment_pairs = [(f"4{n}", f"{n // 5}") for n in range(200)]
    change_feed = land(
        "watch_list_changes",
        make_duplicated_additions(0, *payment_pairs, HOT_PAIR, *NULL_KEY_PAIRS),
    )
    job = RetroactiveAlerts(large_batch, change_feed, folder)
    assert 1 <= passes_to_catch_up(job) < 3.3
    expected_alerts = [(n, n) for n in range(200)] + [(200, -1), (200, -2)]
    assert to_multiset(job.read().select("change_id", "txn_id")) == to_multiset(
        expected_alerts
    )

    land(
        "card_transactions", [*EDGE_CASE_PAYMENTS, (-9, *HOT_PAIR, "AA", START, START)]
    )
    land(
        "watch_list_changes",
        make_duplicated_additions(200, HOT_PAIR)
        + make_duplicated_additions(300, HOT_PAIR, ("4500", "100")),
    )
    job.catch_up()
    expected_alerts += [(200, -9), (300, -1), (300, -2), (300, -9), (301, 500)]
    assert to_multiset(job.read().select("change_id", "txn_id")) == to_multiset(
        expected_alerts
    )


def test_retroactive_alerts_store_both_feeds_in_one_pass(
    land, large_batch, folder, passes_to_catch_up
):
    land("card_transactions", [(-9, "41", "0", "AA", START, START)])
    first_batch, second_batch = (
        [(n, "add", *pair, None, START + timedelta(2), START) for pair in pairs] * 2
        for n, pairs in enumerate(
            [[HOT_PAIR, ("", ""), *NULL_KEY_PAIRS], [("41", "0")]]
        )
    )
    # Synthetic edge cases: an addition with a null change time, and one whose lookback window
    # contains another addition.
    second_batch += [(2, "add", *HOT_PAIR, None, None, START)]
    second_batch += [(3, "add", *HOT_PAIR, None, START + timedelta(4), START)]
    job = RetroactiveAlerts(
        large_batch, land("watch_list_changes", first_batch, second_batch), folder
    )
    assert 1 <= passes_to_catch_up(job) < 2.3
    expected_alerts = [(0, -1), (0, -2), (0, -7), (1, 1), (1, -9)]
    assert to_multiset(job.read().select("change_id", "txn_id")) == to_multiset(
        expected_alerts
    )


@pytest.mark.parametrize("kind", [RunningReports, DeduplicatedAlerts])
def test_mitigates_skew_that_appears_mid_stream(
    spark, watch_list, folder, tmp_path, as_if_huge, kind
):
    (tmp_path / "feed").mkdir()
    for file_index in range(8):
        payments = [
            (file_index * 500 + n, *HOT_PAIR, "AA", START, START) for n in range(500)
        ]
        write_file(
            tmp_path / "wave" / f"{file_index}.parquet", "card_transactions", payments
        )
    payment_feed = FileFeed(
        spark, str(tmp_path / "feed"), schemas.CARD_TRANSACTIONS_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        query = kind(payment_feed, watch_list, folder).start("100 milliseconds")
    try:
        query.processAllAvailable()
        with task_metrics(spark, tmp_path / "events") as tasks:
            (tmp_path / "wave").rename(tmp_path / "feed" / "wave")
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    join_tasks = (
        task
        for task in tasks
        if task["Shuffle Write Metrics"]["Shuffle Records Written"]
    )
    assert (
        500
        <= max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in join_tasks
        )
        < 2000
    )


def test_new_file_with_old_mtime_is_not_skipped(land, watch_list, folder):
    payment_feed = land("card_transactions", [(1, *HOT_PAIR, "AA", START, START)])
    job = DeduplicatedAlerts(payment_feed, watch_list, folder)
    job.catch_up()
    land("card_transactions", [(2, *HOT_PAIR, "AA", START, START)])
    old_mtime = (
        os.path.getmtime(f"{payment_feed.path}/0.parquet")
        - timedelta(30).total_seconds()
    )
    os.utime(f"{payment_feed.path}/1.parquet", (old_mtime, old_mtime))
    job.catch_up()
    assert job.read().count() == 2


def test_cli_stream_resumes_from_checkpoint(
    spark, land, awkward_dir, entries, tmp_path
):
    result_path = str(tmp_path / "result")
    for run_count in (1, 2):
        payment_feed = land(
            "card_transactions", [(run_count, *HOT_PAIR, "AA", START, START)]
        )
        paths = [
            payment_feed.path,
            f"{awkward_dir}/watch_list.parquet",
            str(tmp_path / "job"),
        ]
        cli.main(["stream", "running_reports", *paths, "--result", result_path])
        assert ("total", None, run_count * entries[HOT_PAIR]) in rows(
            spark.read.parquet(result_path)
        )
