"""Test that streaming matches batch results regardless of arrival order, batching or failures."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quoteloom.operators.activity import quoted_days
from quoteloom.operators.cleaning import standardize
from quoteloom.plans.inputs import read_archived_ticks
from quoteloom.streaming import cleaned, raw
from quoteloom.streaming.consumer import Consumer, read_feed_stream
from tests.comparison import (
    assert_same_rows,
    parquet_mtimes,
    collect_sorted_rows,
    stated,
)
from tests.markets import (
    DAY,
    MINUTE,
    make_edge_case_ticks,
    make_df,
    millis,
    make_pair,
    table,
    tick,
    make_ticks_df,
)


def deliver(consumer: Consumer, input_dir: Path, rows: list[dict]):
    """Write the rows to a new file in the input directory and process all available data."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        table("ticks", rows), input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    )
    return consumer.catch_up(read_feed_stream(consumer.spark, input_dir))


def replay_feed(consumer_factory: Callable[[], Consumer], input_dir: Path) -> Consumer:
    """Replay whole symbol-days in random order, followed by late and duplicate ticks.

    Each batch uses a new consumer, and the second fails just before committing its batch.
    The logs are compacted mid-stream, after the failed batch is replayed.
    """
    rng, bucket_by_symbol_day = random.Random(3), {}
    batches = [[], [], []]
    for row in make_edge_case_ticks():
        bucket = bucket_by_symbol_day.setdefault(
            (row["symbol"], row["time_msc"] // DAY), rng.randrange(7)
        )
        is_late = bucket == 0 and rng.random() < 0.1
        batches[2 if is_late else bucket % 3].append(row)
    batches[2] += batches[0][:5]

    deliver(consumer_factory(), input_dir, batches[0])
    failing_consumer = consumer_factory()
    original_process = failing_consumer.process

    def process_then_fail(batch):
        original_process(batch)
        raise ConnectionError

    failing_consumer.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        deliver(failing_consumer, input_dir, batches[1])
    restarted_consumer = consumer_factory()
    restarted_consumer.batches_per_compaction, restarted_consumer.max_small_files = 2, 1
    deliver(restarted_consumer, input_dir, batches[2])
    return restarted_consumer


@pytest.fixture
def market(data_dirs) -> str:
    return data_dirs["awkward"]


@pytest.fixture
def history(spark, market):
    return standardize(read_archived_ticks(spark, market))


def test_store_consumer_matches_batch_result(spark, market, tmp_path):
    consumer = replay_feed(
        lambda: raw.StoreConsumer(spark, tmp_path), tmp_path / "inbox"
    )
    assert_same_rows(quoted_days(consumer.read()), stated("stream_ingest", market))


@pytest.mark.parametrize(
    "kind, statement",
    [
        (raw.GapConsumer, "stream_feed_gaps"),
        (raw.LatestQuoteConsumer, "stream_latest_quotes"),
    ],
)
def test_gap_and_latest_quote_consumers_match_batch_result(
    spark, market, tmp_path, kind, statement
):
    consumer = replay_feed(lambda: kind(spark, tmp_path), tmp_path / "inbox")
    assert_same_rows(consumer.read(), stated(statement, market))


def test_clean_tick_consumer_matches_batch_result(spark, market, history, tmp_path):
    consumer = replay_feed(
        lambda: cleaned.CleanTickConsumer(spark, tmp_path, history), tmp_path / "inbox"
    )
    assert_same_rows(consumer.read(), stated("stream_clean_ticks", market))


def test_micro_batch_rewrites_only_affected_clean_tick_partitions(spark, tmp_path):
    initial_ticks = [tick("A", f"2024-01-03 {hour:02}:00", hour) for hour in (9, 17)]
    history_df = make_ticks_df(spark, initial_ticks)
    input_dir = tmp_path / "inbox"
    deliver(
        cleaned.CleanTickConsumer(spark, tmp_path, history_df), input_dir, initial_ticks
    )
    unaffected_partition = tmp_path / "clean_ticks/date=2024-01-03/hour=9"
    mtimes_before = parquet_mtimes(unaffected_partition)

    restarted_consumer = cleaned.CleanTickConsumer(spark, tmp_path, history_df)
    corrected_df = deliver(
        restarted_consumer, input_dir, [tick("A", "2024-01-03 17:00", 20, 101)]
    )
    assert collect_sorted_rows(corrected_df, "datetime_utc", "bid") == [
        ("2024-01-03 09:00:00", 100),
        ("2024-01-03 17:00:00", 101),
    ]
    assert mtimes_before and parquet_mtimes(unaffected_partition) == mtimes_before


@pytest.mark.parametrize(
    "kind, tables",
    [
        (cleaned.StrictConsumer, ["bars", "strict"]),
        (cleaned.AlertConsumer, ["session", "alerts"]),
    ],
)
def test_late_tick_rewrites_only_its_hour_partition(spark, tmp_path, kind, tables):
    start = millis("2024-01-03 17:00")
    rng = random.Random(1)
    prices = {
        "A": [100 + rng.random() + 9 * (n in (70, 320)) for n in range(350)],
        "B": [50] * 350,
    }
    ticks = [
        tick(s, start + n * MINUTE, n, bid)
        for s in prices
        for n, bid in enumerate(prices[s])
    ]
    pairs_df = make_df(spark, "symbol_pairs", [make_pair(1, "A", "B")])
    consumer = kind(spark, tmp_path, make_ticks_df(spark, ticks), pairs_df)
    deliver(consumer, tmp_path / "inbox", ticks)
    mtimes_before = {name: parquet_mtimes(tmp_path / name) for name in tables}

    deliver(consumer, tmp_path / "inbox", [tick("A", "2024-01-03 20:10:30", 999, 120)])
    for name in tables:
        changed_files = {
            path
            for path, _ in mtimes_before[name].items()
            ^ parquet_mtimes(tmp_path / name).items()
        }
        changed_hours = {
            path.split("/")[1] for path in changed_files if path.startswith("date=")
        }
        assert changed_hours == {"hour=20"} and len(mtimes_before[name]) > 1, name


def test_late_spike_retracts_bar_and_dependent_session_days(spark, tmp_path):
    initial_ticks = [
        tick(symbol, time, 1)
        for symbol in "AB"
        for time in ("2024-01-03 17:00", "2024-01-05 22:58")
    ]
    pairs_df = make_df(spark, "symbol_pairs", [make_pair(1, "A", "B")])
    consumer = cleaned.SessionConsumer(
        spark, tmp_path, make_ticks_df(spark, initial_ticks), pairs_df
    )

    def deliver_and_get_days(rows: list[dict]) -> set[str]:
        times = collect_sorted_rows(
            deliver(consumer, tmp_path / "inbox", rows), "datetime_utc"
        )
        return {time[5:10] for (time,) in times}

    assert deliver_and_get_days(initial_ticks) == {"01-03", "01-05"}
    mtimes_before = parquet_mtimes(tmp_path / "session")
    assert deliver_and_get_days([tick("A", "2024-01-09 10:00", 2)]) == {
        "01-03",
        "01-05",
        "01-06",
    }
    assert deliver_and_get_days([tick("A", "2024-01-09 10:00", 3, ask=200)]) == {
        "01-03",
        "01-05",
    }
    assert mtimes_before.items() <= parquet_mtimes(tmp_path / "session").items()


def test_running_query_processes_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    consumer = raw.GapConsumer(spark, tmp_path)
    query = consumer.start(read_feed_stream(spark, input_dir), every="200 milliseconds")
    try:
        for minutes, expected_gaps in (([0, 10], [(600_000,)]), ([5], [])):
            rows = [
                tick("A", f"2024-01-03 17:{minute:02}", minute) for minute in minutes
            ]
            pq.write_table(table("ticks", rows), tmp_path / "next")
            (tmp_path / "next").rename(input_dir / f"{minutes[0]}.parquet")
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(consumer.read(), "gap_ms") == expected_gaps
    finally:
        query.stop()
