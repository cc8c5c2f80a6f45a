"""Test that block-partitioned windows match a sequential pass over the series at any block size."""

import itertools

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.operators.sequences import find_runs, number_rows, with_neighbours
from tests.comparison import collect_sorted_rows

series = st.dictionaries(st.integers(-30, 60), st.integers(0, 1), min_size=15)
block_sizes = st.integers(1, 12)
few_examples = settings(max_examples=8, deadline=None, database=None)


def make_sequence_df(spark, values: dict[int, int]):
    table = pa.table(
        {"key": ["k"] * len(values), "at": list(values), "value": list(values.values())}
    )
    return spark.createDataFrame(table).withColumn(
        "datetime_utc", F.timestamp_millis("at")
    )


@few_examples
@given(series, block_sizes)
def test_row_numbers_and_neighbours_match_global_order(spark, values, block_size):
    block = F.floor(F.col("at") / block_size)
    result_df = with_neighbours(
        number_rows(make_sequence_df(spark, values), ["key"], block),
        ["key"],
        block,
        "value",
    )
    padded_values = [None, *(values[time_ms] for time_ms in sorted(values)), None]
    assert collect_sorted_rows(result_df, "row", "previous", "next") == [
        (i, padded_values[i], padded_values[i + 2]) for i in range(len(values))
    ]


@few_examples
@given(series, block_sizes, st.integers(1, 3))
def test_find_runs_matches_itertools_groupby(spark, values, block_size, min_length):
    runs_df = find_runs(
        make_sequence_df(spark, values),
        ["key"],
        F.floor(F.col("at") / block_size),
        F.col("value"),
        {"length": (F.sum, F.lit(1))},
        F.col("length") >= min_length,
    ).select(F.unix_millis("first_utc"), F.unix_millis("next_utc"), "length")
    groups = [list(group) for _, group in itertools.groupby(sorted(values), values.get)]
    assert collect_sorted_rows(runs_df) == [
        (group[0], next_group[0], len(group))
        for group, next_group in itertools.pairwise([*groups, [None]])
        if len(group) >= min_length
    ]


def test_non_matching_single_row_runs_are_filtered_before_aggregation(spark):
    values = {time_ms: time_ms % 2 for time_ms in range(40)} | dict.fromkeys(
        (7, 8, 19, 20, 21), 2
    )
    is_boundary_or_repeated = F.col("at").isin(0, 39) | (F.col("value") == 2)

    def checked_sum(name):
        return F.sum(
            F.when(F.col(name) > 0, F.col(name)).otherwise(F.raise_error("A lone row"))
        )

    runs_df = find_runs(
        make_sequence_df(spark, values),
        ["key"],
        F.floor(F.col("at") / 20),
        F.col("value"),
        {"length": (checked_sum, is_boundary_or_repeated.cast("int"))},
        F.col("length") >= 2,
    ).select(F.unix_millis("first_utc"), F.unix_millis("next_utc"), "length")
    assert collect_sorted_rows(runs_df) == [(7, 9, 2), (19, 22, 3)]
