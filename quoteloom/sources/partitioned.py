"""A single-writer Parquet table with partition-level updates."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import filesystem
from quoteloom.operators.load import repartition_by_size, max_rows_per_task
from quoteloom.operators.lookup import join_lookup
from quoteloom.runtime import repartition_for_write, materialize, short_lived_scratch
from quoteloom.sources import mounted

# Maximum number of partitions listed individually in a filter. Above this, filter by period only.
MAX_NAMED_PARTITIONS = 32
SMALL_FILE_BYTES = 4 << 20
MAX_SMALL_FILES = 16
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _partition_predicate(values: dict) -> Column:
    """Build a predicate matching these partition values. Empty strings are read back as null."""
    conditions = (
        F.col(key).eqNullSafe(None if value == "" else value)
        for key, value in values.items()
    )
    return reduce(and_, conditions)


@dataclass(frozen=True)
class PartitionedTable:
    """A Hive-style partitioned Parquet table that any engine can read.

    ``partition_by`` must include ``date`` or end with a low-cardinality column. ``never_null``
    names a non-partition column that is populated in every row. Spark cannot overwrite a
    partition with zero rows, so an emptied partition keeps a placeholder row of nulls, which
    ``read`` filters out.

    Every write calls ``recover`` first. Callers that derive a write from this table's rows must
    call ``recover`` before reading them.

    The optional ``sizes`` argument gives the row count (``tick_rows``) of each partition to write.
    All other partitions are then skipped, and skewed ones are not shuffled into a single task.

    On a mounted disk, a table with ``many_partitions`` writes new files through ``mounted``.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]
    never_null: str
    many_partitions: bool = False

    @property
    def columns(self) -> list[str]:
        return self._rows_in([]).columns

    def read(self, periods_of: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to a superset of the partitions in ``periods_of``.

        ``periods_of`` must contain the period column (``date``, or else the last partition
        column) and may contain other partition columns.
        """
        if not filesystem.exists(self.spark, self.path):
            return self._rows_in([])
        df = self._rows_in([self.path])
        if periods_of is None:
            return df
        period_col = "date" if "date" in self.partition_by else self.partition_by[-1]
        partitions_df = periods_of.select(
            *(key for key in self.partition_by if key in periods_of.columns)
        )
        partition_rows = partitions_df.distinct().take(MAX_NAMED_PARTITIONS + 1)
        if len(partition_rows) > MAX_NAMED_PARTITIONS:
            periods = [
                row[0] for row in partitions_df.select(period_col).distinct().collect()
            ]
            return df.where(F.col(period_col).isin(periods))
        predicates = (_partition_predicate(row.asDict()) for row in partition_rows)
        return df.where(reduce(or_, predicates, F.lit(False)))

    def read_named(self, partition_values: Iterable[str]) -> DataFrame:
        """Read the given top-level partitions without listing the files of any others."""
        requested_values = {
            value or mounted.HIVE_DEFAULT_PARTITION for value in partition_values
        }
        return self._rows_in(
            [
                filesystem.escape_glob(partition_dir)
                for partition_dir in filesystem.glob(self.spark, self._outer_folders)
                if unquote(partition_dir.rpartition("=")[2]) in requested_values
            ]
        )

    def append(self, df: DataFrame, sizes: DataFrame | None = None) -> None:
        self.recover()
        repartitioned_df = self._grouped(df, sizes)
        if self._is_mounted(repartitioned_df):
            with short_lived_scratch(self.spark):
                mounted.append_files(
                    repartitioned_df, self.path, self.partition_by, only_new=False
                )
        else:
            repartitioned_df.write.partitionBy(*self.partition_by).mode(
                "append"
            ).parquet(self.path)

    def overwrite(self, df: DataFrame, sizes: DataFrame | None = None) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table."""
        self.recover()
        repartitioned_df = self._grouped(df, sizes)
        if not self._is_mounted(repartitioned_df):
            self._replace(repartitioned_df)
            return
        with short_lived_scratch(self.spark):
            replacement_df = mounted.append_files(
                repartitioned_df, self.path, self.partition_by, only_new=True
            )
            if not replacement_df.isEmpty():
                # Each file holds one task's output, so these rows are still clustered by partition.
                self._replace(replacement_df)

    def upsert(self, df: DataFrame, scope_df: DataFrame) -> None:
        """Replace the rows that match ``scope_df`` on all of its columns with ``df``.

        ``scope_df`` must include the partition columns. Other partitions are left untouched.
        The operation is idempotent, and a retry completes an interrupted upsert.
        """
        self.recover()
        if not filesystem.exists(self.spark, self.path):
            self.append(df)
            return
        self._merge_into(scope_df.select(*self.partition_by).distinct(), df, scope_df)

    def upsert_changes(self, df: DataFrame, scope_df: DataFrame) -> None:
        """Like ``upsert``, but rewrite only the partitions whose rows have changed.

        The period column is the only partition column required in ``scope_df``.
        """
        self.recover()
        if not filesystem.exists(self.spark, self.path):
            self.append(df)
            return
        keys = list(self.partition_by)
        new_df = materialize(self._typed(df), "new-rows")
        existing_df = self.read(periods_of=scope_df).join(
            scope_df, scope_df.columns, "left_semi"
        )
        signed_df = new_df.withColumn("sign", F.lit(1)).unionByName(
            existing_df.withColumn("sign", F.lit(-1))
        )
        diff_df = (
            signed_df.groupBy(*new_df.columns)
            .agg(F.sum("sign").alias("net"))
            .where("net <> 0")
        )
        changed_partitions_df = materialize(
            diff_df.select(*keys).distinct(), "changed-partitions"
        )
        if not changed_partitions_df.isEmpty():
            self._merge_into(
                changed_partitions_df,
                new_df.join(changed_partitions_df, keys, "left_semi"),
                scope_df,
            )

    def rewrite(self, partitions_df: DataFrame, df: DataFrame) -> None:
        """Replace the given partitions' contents with ``df``, which may be derived from this table.

        Partition overwrite is not atomic, so the new data is first written to a staging directory,
        from which ``recover`` can publish it after an interruption.
        """
        self.recover()
        staging_dir = f"{self.path}/_staged/{uuid.uuid4().hex}"
        df.unionByName(partitions_df, allowMissingColumns=True).write.parquet(
            staging_dir
        )
        self._publish(staging_dir)
        fs, staging_path = filesystem.resolve_hadoop_path(self.spark, staging_dir)
        fs.delete(staging_path.suffix("/_SUCCESS"), False)
        fs.delete(staging_path, True)

    def compact(self, max_small_files: int = MAX_SMALL_FILES) -> None:
        """Compact partitions that have more than ``max_small_files`` small files.

        Candidates are identified from the file listing alone, so no other partition is read.
        """
        self.recover()
        if not filesystem.exists(self.spark, self.path):
            return
        keys = list(self.partition_by)
        dtypes = dict(self._rows_in([]).dtypes)
        listing_schema = ", ".join(
            [_FILE_SCHEMA, *(f"{key} {dtypes[key]}" for key in keys)]
        )
        small_files_df = (
            self.spark.read.load(self.path, "binaryFile", listing_schema)
            .where(F.col("length") < SMALL_FILE_BYTES)
            .dropna(subset=keys)
        )
        file_counts_df = small_files_df.groupBy(*keys).count()
        fragmented_df = materialize(
            file_counts_df.where(F.col("count") > max_small_files).select(*keys)
        )
        if not fragmented_df.isEmpty():
            df = self.read(periods_of=fragmented_df).join(
                fragmented_df, keys, "left_semi"
            )
            self.rewrite(fragmented_df, df)

    def recover(self) -> None:
        """Complete any rewrite that was fully staged but not published."""
        pattern = f"{filesystem.escape_glob(self.path)}/_staged/*/_SUCCESS"
        for marker_path in filesystem.glob(self.spark, pattern):
            staging_dir = marker_path.removesuffix("/_SUCCESS")
            if not filesystem.exists(self.spark, f"{staging_dir}/_PUBLISHED"):
                self._publish(staging_dir)
                filesystem.touch(self.spark, f"{staging_dir}/_PUBLISHED")

    @property
    def _is_row(self) -> Column:
        return F.col(self.never_null).isNotNull()

    @property
    def _outer_folders(self) -> str:
        return f"{filesystem.escape_glob(self.path)}/{self.partition_by[0]}=*"

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.to(self._rows_in([]).schema)

    def _merge_into(
        self, partitions_df: DataFrame, df: DataFrame, scope_df: DataFrame
    ) -> None:
        retained_df = (
            self.read(periods_of=partitions_df)
            .join(partitions_df, list(self.partition_by), "left_semi")
            .join(scope_df, scope_df.columns, "left_anti")
        )
        self.rewrite(partitions_df, retained_df.unionByName(self._typed(df)))

    def _is_mounted(self, df: DataFrame) -> bool:
        return self.many_partitions and mounted.can_write(
            df, self.path, self.partition_by
        )

    def _replace(self, repartitioned_df: DataFrame) -> None:
        writer = repartitioned_df.write.partitionBy(*self.partition_by)
        writer = writer.option("partitionOverwriteMode", "dynamic")
        # If no partitions exist yet, append mode avoids an extra rename per directory on commit.
        has_partitions = filesystem.has_glob_matches(self.spark, self._outer_folders)
        writer.mode("overwrite" if has_partitions else "append").parquet(self.path)

    def _publish(self, staging_dir: str) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(staging_dir)
        data_df = staged_df.where(self._is_row)
        nonempty_partitions_df = data_df.select(*self.partition_by).distinct()
        placeholders_df = staged_df.where(~self._is_row).join(
            nonempty_partitions_df, list(self.partition_by), "left_anti"
        )
        self._replace(self._grouped(data_df.unionByName(placeholders_df), sizes=None))

    def _rows_in(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        empty_df = reader.parquet()
        if not paths:
            return empty_df.limit(0)
        df = reader.option("basePath", self.path).parquet(*paths)
        return df.where(self._is_row).to(empty_df.schema)

    def _group_by_sizes(self, df: DataFrame, sizes: DataFrame) -> DataFrame:
        """Repartition by the partition keys, leaving skewed partitions in their input tasks.

        Rebalancing alone would not split them: it is based on bytes, and duplicates compress well.
        """
        keys = list(self.partition_by)
        stats_df = sizes.agg(F.count("*"), F.sum("tick_rows"), F.max("tick_rows"))
        partition_count, total_rows, max_partition_rows = stats_df.fillna(0).first()
        skew_threshold = max_rows_per_task(self.spark, total_rows)
        unskewed_partitions_df = sizes.where(
            F.col("tick_rows") <= skew_threshold
        ).select(*keys)
        unskewed_df = join_lookup(
            df,
            unskewed_partitions_df,
            keys,
            partition_count,
            "left_semi",
            self.never_null,
        )
        repartitioned_df = repartition_by_size(unskewed_df, total_rows, *keys)
        if max_partition_rows <= skew_threshold:
            return repartitioned_df
        # Safe to broadcast: each exceeds one task's share of rows, so there are fewer than tasks.
        skewed_partitions_df = F.broadcast(
            sizes.where(F.col("tick_rows") > skew_threshold)
        )
        return repartitioned_df.unionByName(
            df.join(skewed_partitions_df, keys, "left_semi")
        )

    def _grouped(self, df: DataFrame, sizes: DataFrame | None) -> DataFrame:
        typed_df = self._typed(df)
        if sizes is None:
            return repartition_for_write(typed_df, *self.partition_by)
        return self._group_by_sizes(typed_df, sizes)
