"""Tests for direct writes of new symbol/date partitions to a mounted filesystem.

These writes use Spark's directory layout but avoid Hadoop's per-file overhead.
"""

import pyarrow.parquet as pq
import pytest

from quoteloom.plans.storage import jobs
from quoteloom.sources import mounted
from quoteloom.sources.partitioned import PartitionedTable
from quoteloom.sources.tick_store import TickStore, to_store_schema
from tests.comparison import parquet_mtimes, collect_sorted_rows
from tests.markets import EDGE_CASE_SYMBOLS, make_df, stored, tick, write_tables

SCHEMA = "id long, symbol string, date date"
DATE = "DATE '2024-01-02' AS date"


def make_table(spark, path, many_partitions: bool = True) -> PartitionedTable:
    return PartitionedTable(
        spark, str(path), SCHEMA, ("symbol", "date"), "id", many_partitions
    )


def find_hadoop_written_partitions(root) -> set[str]:
    """Return the partitions containing checksum files left by Hadoop's writer."""
    return {
        str(path.parent.relative_to(root))
        for path in root.glob("symbol=*/date=*/.*.crc")
    }


def test_partition_directory_names_match_spark(spark, tmp_path):
    symbols = [
        *EDGE_CASE_SYMBOLS,
        "é x",
        *("".join(map(chr, range(n, 128, 4))) for n in range(1, 5)),
    ]
    df = spark.createDataFrame([*enumerate(symbols)], "id long, symbol string")
    direct_table = make_table(spark, tmp_path / "a b%")
    spark_table = make_table(spark, tmp_path / "spark", False)
    for table in (direct_table, spark_table):
        table.append(df.selectExpr("*", DATE))
    direct_dirs, spark_dirs = (
        sorted(path.rpartition("/")[0] for path in parquet_mtimes(tmp_path / name))
        for name in ("a b%", "spark")
    )
    assert direct_dirs == spark_dirs and collect_sorted_rows(
        direct_table.read()
    ) == collect_sorted_rows(spark_table.read())
    assert not find_hadoop_written_partitions(tmp_path / "a b%")


def test_overwrite_uses_spark_writer_only_for_existing_partitions(spark, tmp_path):
    table = make_table(spark, tmp_path)
    table.overwrite(spark.range(2).selectExpr("id", "string(id) AS symbol", DATE))
    table.overwrite(
        spark.range(11, 13).selectExpr("id", "string(id - 10) AS symbol", DATE)
    )
    assert collect_sorted_rows(table.read(), "id", "symbol") == [
        (0, "0"),
        (11, "1"),
        (12, "2"),
    ]
    assert find_hadoop_written_partitions(tmp_path) == {"symbol=1/date=2024-01-02"}


def test_uncommitted_files_from_failed_write_are_not_read(spark, tmp_path, monkeypatch):
    table = make_table(spark, tmp_path)
    df = spark.range(2).selectExpr("id", "'A' AS symbol", DATE)

    def fail_after_write(result_df, _):
        result_df.collect()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(mounted, "materialize", fail_after_write)
        table.append(df)
    assert parquet_mtimes(tmp_path) and table.read().isEmpty()
    table.append(df)
    assert collect_sorted_rows(table.read(), "id") == [(0,), (1,)]


@pytest.fixture
def market(tmp_path):
    """Input tables for one symbol with a stored day, a new day and a download request for both."""
    ticks = [tick("A", f"2024-01-0{day}", day) for day in (2, 3)]
    request = {
        "request_id": 1,
        "symbol": "A",
        "start_date": "2024-01-02",
        "end_date": "2024-01-03",
    }
    return write_tables(
        tmp_path / "in",
        ticks=ticks,
        stored_ticks=[stored(ticks[0])],
        instruments=[{"symbol": "A"}],
        download_requests=[request],
    )


def test_ingest_incremental_writes_new_partitions_directly(spark, market, tmp_path):
    days_df = jobs.ingest_incremental(spark, market, output_dir=tmp_path)
    assert collect_sorted_rows(days_df, "origin", "tick_rows") == [
        ("added", 1),
        ("stored", 1),
    ]
    assert not find_hadoop_written_partitions(tmp_path / "store")


def test_restart_overwrites_only_incomplete_partition(spark, tmp_path):
    store = TickStore(spark, tmp_path)
    feed_df = make_df(
        spark, "ticks", [tick("A", f"2024-01-0{seq // 2}", seq) for seq in (4, 5, 6)]
    )
    store.files.overwrite(to_store_schema(feed_df.where("seq = 4")))
    store.ingest(feed_df, feed_df.select("symbol"), "2024-01-02", "2024-01-03")
    assert collect_sorted_rows(store.read(), "seq") == [(4,), (5,), (6,)]
    assert find_hadoop_written_partitions(tmp_path) == {"symbol=A/date=2024-01-02"}


def test_ingest_report_writes_requested_days_directly(spark, market, tmp_path):
    report_df = jobs.ingest_report(spark, market, output_dir=tmp_path)
    assert collect_sorted_rows(report_df, "status", "saved_rows") == [
        ("saved", 1),
        ("skipped", 0),
    ]
    assert not find_hadoop_written_partitions(tmp_path / "store")


def test_ingest_daily_writes_directly_to_empty_store(spark, market, tmp_path):
    assert collect_sorted_rows(
        jobs.ingest_daily(spark, market, output_dir=tmp_path), "seq"
    ) == [(2,), (3,)]
    assert not find_hadoop_written_partitions(tmp_path / "store")


@pytest.mark.parametrize("kind, measured", [("double", False), ("string", True)])
def test_arrow_batch_byte_limit_applies_only_with_string_data_columns(
    spark, tmp_path, monkeypatch, kind, measured
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    materialize = mounted.materialize
    original_limit = spark.conf.get(config_key)
    recorded_limits = []

    def materialize_spy(result_df, label):
        recorded_limits.append(spark.conf.get(config_key))
        return materialize(result_df, label)

    monkeypatch.setattr(mounted, "materialize", materialize_spy)
    df = spark.range(2).selectExpr(f"{kind}(id) AS note", "'A' AS symbol", DATE)
    mounted.append_files(df, str(tmp_path), ["symbol", "date"], only_new=False)
    assert recorded_limits == [original_limit if measured else str(2**31 - 1)]
    assert (
        spark.conf.get(config_key) == original_limit
        and spark.read.parquet(str(tmp_path)).count() == 2
    )


def test_parquet_columns_have_statistics_and_no_dictionary_encoding(
    spark, market, tmp_path
):
    jobs.ingest_report(spark, market, output_dir=tmp_path)
    (path,) = tmp_path.glob("store/symbol=A/date=2024-01-03/*.parquet")
    row_group = pq.read_metadata(path).row_group(0)
    columns = [row_group.column(i) for i in range(row_group.num_columns)]
    assert all(
        column.is_stats_set and not column.has_dictionary_page for column in columns
    )
