"""DataFrame helpers for large corpora: materialization, skew-safe joins and bounded sampling."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.tables import drop_null_keys
from quoteloom.runtime import (
    scratch_folder,
    short_lived_scratch,
    repartition_across_cores,
    task_count,
)

# Lookup rows contain only a few numbers, so this limit keeps a broadcast under about 100 MB.
BROADCAST_ROWS = 1_000_000
# A task's hash table needs about 20 MB for this many array elements.
MAX_HASH_JOIN_ITEMS = 200_000
# Arrow batches use off-heap memory, with one copy in the JVM and another in Python.
ARROW_BATCH_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_RESOLUTION = 1 << 40


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # Not restored, so it also applies to lazy steps after an operator's last materialization.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage and clean up the upstream shuffle files."""
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, label))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = scratch_folder(spark, label)
    with short_lived_scratch(spark):
        return _write_and_reload(build(), path)


def salted_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` salted by ``salt_by``, replicating lookup rows for each salt in use."""
    salt = F.pmod(F.xxhash64(salt_by), F.lit(task_count(rows.sparkSession)))
    salted_rows = rows.withColumn("salt", salt)
    salted_lookup = (
        salted_rows.select(*keys, "salt").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    *keys: str,
    how: str = "inner",
    salt_by: str | None = None,
) -> DataFrame:
    """Join a narrow ``lookup`` table, counting it first and broadcasting it only if it is small.

    Pass ``salt_by`` if ``rows`` may be skewed on the join key. The join is then salted when the
    lookup exceeds the broadcast limit.
    """
    lookup = store(lookup, "lookup")
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    if salt_by is None:
        return rows.join(lookup, list(keys), how)
    return salted_join(rows, lookup, *keys, how=how, salt_by=salt_by)


def join_array_lookup(
    rows: DataFrame, lookup: DataFrame, *keys: str, items: Column | str
) -> DataFrame:
    """Left-join a materialized ``lookup`` whose ``items`` column is an array of small values.

    ``rows`` is the streamed side of the join, so no task buffers its texts. It is not shuffled if
    the lookup has few enough items to broadcast. Otherwise the partition count scales with the
    item count to keep task size bounded.
    """
    n_items = lookup.agg(F.sum(F.size(items))).first()[0] or 0
    if n_items <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), "left")
    n_partitions = max(
        task_count(rows.sparkSession), math.ceil(n_items / MAX_HASH_JOIN_ITEMS)
    )
    build_side = lookup.repartition(n_partitions, *keys).hint("shuffle_hash")
    return rows.repartition(n_partitions, *keys).join(build_side, list(keys), "left")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is non-null and not in ``rejected``, preserving all columns."""
    filtered = join_lookup(
        drop_null_keys(documents), rejected.select("doc_id"), "doc_id", how="left_anti"
    )
    return filtered.to(documents.schema)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``. Full rows are shuffled only for duplicate keys.

    The row whose ``text`` sorts last is kept, so downstream steps and retries see the same text.
    """
    duplicate_keys = store(
        rows.groupBy(key).count().where("count > 1").select(key), "repeated"
    )
    if duplicate_keys.isEmpty():
        return rows
    max_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    deduplicated = (
        join_lookup(rows, duplicate_keys, key).groupBy(key).agg(max_row).select("row.*")
    )
    unique_rows = join_lookup(rows, duplicate_keys, key, how="left_anti")
    return unique_rows.unionByName(deduplicated).to(rows.schema.toNullable())


def repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores and sort so each group's rows are contiguous.

    Groups must be bounded in size.
    """
    return repartition_across_cores(rows, key).sortWithinPartitions(key)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest ``doc_id`` hashes, regardless of partitioning."""
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_RESOLUTION))
    fraction = min(1.0, (1.2 * size + 100) / max(rows.count(), 1))
    return (
        rows.where(id_hash < int(fraction * _SAMPLE_RESOLUTION))
        .orderBy(id_hash, "doc_id")
        .limit(size)
    )
