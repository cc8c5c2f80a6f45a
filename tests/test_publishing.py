import csv
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quoteloom.datasets import preparation
from quoteloom.operators.bars import BAR_FIELDS
from quoteloom.operators.calendars import Session
from quoteloom.operators.cleaning import standardize
from quoteloom.operators.filling import NO_FILL
from quoteloom.plans.publishing import jobs
from quoteloom.sources.daily_files import write_daily_files
from quoteloom.sources.sinks import write_parquet
from quoteloom.sources.tables import read_table
from tests.comparison import assert_same_rows, parquet_mtimes, collect_sorted_rows
from tests.markets import make_df, millis, make_pair, stored, tick, write_tables

TIMES = ["2023-11-20 16:30", "2023-11-20 16:31", "2023-11-21 22:58", "2023-11-24 17:00"]
TICKS = [
    tick(symbol, time, seq, price + seq / 3)
    for symbol, price in (("ETF.US", 400), ("IDX500", 4000))
    for seq, time in enumerate(TIMES)
] + [tick("NIGHT", "2023-11-20 03:00", 0)]
HEADER = [
    "datetime_utc",
    *(f"{s}_{field}" for s in ("ETF.US", "IDX500") for field in BAR_FIELDS),
]
OTHER_TABLES = {
    "stored_ticks": [
        stored(row) for row in TICKS if row["time_msc"] < millis("2023-11-21")
    ],
    "instruments": [{"symbol": symbol} for symbol in ("ETF.US", "IDX500", "NIGHT")],
    "symbol_pairs": [
        make_pair(1, "ETF.US", "IDX500"),
        make_pair(2, "NIGHT", "IDX500"),
        make_pair(3, "ETF.US", None),
    ],
}


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("market"), ticks=TICKS, **OTHER_TABLES)


def read_csv_rows(directory: Path) -> list[list[str]]:
    texts = (path.read_text() for path in sorted(directory.rglob("part-*.csv")))
    return [row for text in texts for row in csv.reader(text.splitlines())]


def test_prepare_dataset_publishes_files_and_reports_idempotently(
    spark, market, tmp_path
):
    first_run = jobs.prepare_dataset(spark, market, output_dir=tmp_path).toArrow()
    mtimes_before = parquet_mtimes(tmp_path / "store")
    assert_same_rows(
        jobs.prepare_dataset(spark, market, output_dir=tmp_path), first_run
    )
    assert parquet_mtimes(tmp_path / "store") == mtimes_before

    master_file = pq.ParquetFile(next((tmp_path / "master.parquet").glob("part-*")))
    assert master_file.schema_arrow.names == HEADER
    assert master_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    header, *rows = read_csv_rows(tmp_path / "master.csv")
    assert header == HEADER
    assert [(row[0], *map(float, row[1:])) for row in rows] == [
        (f"{time}+00:00", *prices) for time, *prices in collect_sorted_rows(first_run)
    ]
    strict_times = [row[0] for row in read_csv_rows(tmp_path / "master_strict.csv")]
    assert strict_times == ["datetime_utc", *(f"{time}:00+00:00" for time in TIMES)]

    def read_report(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/master_reports/{name}"), *columns
        )

    assert read_report("reconciliation") == [(4, 18, -14, 1, 15, 0)]
    assert read_report("first_lost") == [("2023-11-20 16:30:00",)]
    assert read_report("coverage") == [
        (18, "2023-11-20 16:31:00", "2023-11-24 17:05:00")
    ]
    assert (read_report("head"), read_report("tail")) == (
        collect_sorted_rows(first_run)[:5],
        collect_sorted_rows(first_run)[-5:],
    )
    assert (
        read_report("fidelity", "sync", "real_rows")
        == [("session", 3)] * 2 + [("strict", 4)] * 2
    )


def test_prepare_dataset_requires_two_distinct_symbols_before_writing(
    spark, market, tmp_path
):
    with pytest.raises(ValueError, match="at least 2"):
        jobs.prepare_dataset(
            spark, market, symbols=["IDX500", "IDX500"], output_dir=tmp_path
        )
    assert not list(tmp_path.iterdir())


def test_write_parquet_does_not_overwrite_external_files(spark, market):
    mtimes_before = parquet_mtimes(Path(market))
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(1), f"{market}/ticks.parquet")
    assert parquet_mtimes(Path(market)) == mtimes_before


def test_prepare_watch_list_accepts_custom_settings(spark, market, tmp_path):
    manifest_df = preparation.prepare_watch_list(
        preparation.Broker(read_table(spark, market, "ticks")),
        read_table(spark, market, "symbol_pairs"),
        "2023-11-01",
        "2023-11-30",
        f"{tmp_path}/store",
        f"{tmp_path}/pairs",
        preparation.Settings(session=Session("30s", open_minute=16 * 60), fill=NO_FILL),
    ).manifest
    assert collect_sorted_rows(
        manifest_df, "pair_id", "session_rows", "first_slot"
    ) == [
        (1, 4, "2023-11-20 16:30:00"),
        (2, 0, None),
        (3, None, None),
    ]


def test_publish_watch_list_reuses_row_counts_with_edge_case_pairs(
    spark, tmp_path, monkeypatch
):
    rows_read = {
        label: spark.sparkContext.accumulator(0) for label in ("bars", "strict")
    }
    materialize = preparation.materialize

    def materialize_spy(df, label):
        def count_rows(batches):
            for batch in batches:
                rows_read[label].add(len(batch))
                yield batch

        result_df = materialize(df, label)
        return (
            result_df.mapInArrow(count_rows, result_df.schema)
            if label in rows_read
            else result_df
        )

    monkeypatch.setattr(preparation, "materialize", materialize_spy)
    invalid_ticks = [
        {**TICKS[0], "symbol": None},
        {**TICKS[0], "symbol": "UNPRICED", "bid": None},
    ]
    pairs = [*OTHER_TABLES["symbol_pairs"], make_pair(2, "NIGHT", "IDX500")]
    pairs += [make_pair(4, "UNPRICED", "IDX500"), make_pair(None, "NIGHT", "ETF.US")]
    ticks_df = standardize(make_df(spark, "ticks", TICKS * 2 + invalid_ticks))
    published = preparation.publish_watch_list(
        ticks_df, make_df(spark, "symbol_pairs", pairs), str(tmp_path)
    )
    manifest_df = published.manifest.select(
        "pair_id", "status", "strict_rows", "session_rows"
    )
    assert [tuple(row) for row in manifest_df.orderBy("pair_id").collect()] == [
        (None, "no_data", None, None),
        (1, "written", 4, 18),
        *[(2, "written", 0, 0)] * 4,
        (3, "invalid", None, None),
        (4, "no_data", None, None),
    ]
    # Each table is scanned four times: the bars for their summary, both strict legs and the
    # session table; the strict table for two reports, the CSV headers and the CSV rows.
    assert (rows_read["bars"].value, rows_read["strict"].value) == (
        4 * len(TICKS),
        4 * 4,
    )


def test_publish_watch_list_returns_manifest_for_empty_ticks(spark, market, tmp_path):
    ticks_df = standardize(make_df(spark, "ticks", []))
    pairs_df = read_table(spark, market, "symbol_pairs")
    published = preparation.publish_watch_list(ticks_df, pairs_df, str(tmp_path))
    assert published.session.isEmpty()
    assert collect_sorted_rows(
        published.manifest, "pair_id", "status", "strict_rows"
    ) == [(1, "no_data", None), (2, "no_data", None), (3, "invalid", None)]


def test_upsert_bars_rewrites_only_changed_partitions(spark, market, tmp_path):
    jobs.upsert_bars(spark, market, output_dir=tmp_path)
    mtimes_before = parquet_mtimes(tmp_path / "bars")
    updated_dir = write_tables(
        tmp_path / "in", ticks=[*TICKS, tick("IDX500", TIMES[2], 9, 4100)]
    )
    merged_df = jobs.upsert_bars(spark, updated_dir, output_dir=tmp_path)
    assert collect_sorted_rows(merged_df.groupBy("action").count()) == [
        ("unchanged", 8),
        ("updated", 1),
    ]
    changed_files = mtimes_before.items() ^ parquet_mtimes(tmp_path / "bars").items()
    assert {path.split("/")[0] for path, _ in changed_files} == {"date=2023-11-21"}
