import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteloom.operators import audit, cleaning, lookup, spikes
from quoteloom.operators.quantiles import exact_quantiles, histogram
from tests.comparison import assert_rows, assert_same_rows, collect_sorted_rows, stated
from tests.markets import DAY, make_df, millis, parametrize_job, tick, make_ticks_df

START = millis("2024-01-02 16:31")

# (offset from START in seconds, bid, ask, expected rejection rule or None)
SPECIAL_TICKS = [
    (300, None, 100.25, "missing"),
    (301, 100, math.nan, "missing"),
    (302, 0, 100.25, "invalid"),
    (303, 100.5, 100.25, "invalid"),
    (304, 100, 100, None),
    (305, 100, 100.25, "duplicate"),
    (305, 101, 101.25, None),
    (306, 100, 100.25, "duplicate"),
    (306, 100, 110, "spike"),
    (307, 100, 101.25, "spike"),
]
FEED = [tick("A", START + 1000 * second, second) for second in range(200)] + [
    tick("A", START + 1000 * second, seq, bid, ask=ask)
    for seq, (second, bid, ask, _) in enumerate(SPECIAL_TICKS, start=200)
]


def test_each_cleaning_rule_drops_expected_ticks(spark):
    ticks = make_ticks_df(spark, FEED)
    assert cleaning.drop_missing_quotes(ticks).count() == 208
    assert cleaning.keep_valid_quotes(ticks).count() == 206
    assert collect_sorted_rows(
        cleaning.spike_thresholds(cleaning.unique_ticks(ticks))
    ) == [("A", 204, 0.25, 1.25)]

    clean_rows = collect_sorted_rows(cleaning.clean(ticks))
    assert len(clean_rows) == 202
    assert clean_rows[-2:] == [
        ("A", "2024-01-02 16:36:04", 100, 100, 0),
        ("A", "2024-01-02 16:36:05", 101, 101.25, 0.25),
    ]


def test_quarantine_reports_rejection_rule_and_copy_count(spark):
    rejected_df = audit.find_rejected_rows(
        make_df(spark, "ticks", [*FEED, FEED[0], FEED[200], *[FEED[208]] * 3])
    )
    expected = {
        (seq, rule): 1
        for seq, (*_, rule) in enumerate(SPECIAL_TICKS, start=200)
        if rule
    }
    expected |= {(0, "duplicate"): 1, (200, "missing"): 2, (208, "duplicate"): 3}
    assert collect_sorted_rows(rejected_df, "seq", "class", "copies") == sorted(
        (*k, n) for k, n in expected.items()
    )


def test_deduplication_breaks_seq_ties_by_highest_bid_then_ask(spark):
    duplicates = [
        tick("A", START, 1, bid, ask=ask)
        for bid, ask in [(9, 12), (10, 10.5), (10, 11)]
    ]
    assert collect_sorted_rows(
        cleaning.unique_ticks(make_ticks_df(spark, duplicates)), "bid", "ask"
    ) == [(10, 11)]


def test_symbol_with_only_locked_quotes_has_no_clean_ticks(spark):
    locked_ticks = [tick("A", START + seq, seq, 5, ask=5) for seq in range(10)]
    assert cleaning.clean(make_ticks_df(spark, locked_ticks)).isEmpty()


def test_cleaning_is_independent_of_order_partitioning_and_join_strategy(
    spark, monkeypatch
):
    expected = cleaning.clean(make_ticks_df(spark, FEED)).toArrow()
    monkeypatch.setattr(lookup, "BROADCAST_ROW_LIMIT", 0)
    shuffled_df = make_ticks_df(
        spark, random.Random(1).sample(FEED, len(FEED))
    ).repartition(5)
    assert_same_rows(cleaning.clean(shuffled_df), expected, rtol=0, atol=0)


@pytest.mark.parametrize("settings", [{"quantile": 1.5}, {"multiplier": 0}])
def test_spike_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        cleaning.SpikeRule(**settings)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    samples = {
        "one": np.array([3.5]),
        "two": np.array([0.0, 1e300]),
        "zeros": np.zeros(40),
        "few values": rng.choice([0.0, 0.01, 0.02, 5.0], 500),
        "one band": 1 + rng.random(500) * 1e-9,
        "many bands": rng.lognormal(0, 30, 500),
    }
    df = spark.createDataFrame(
        [(k, float(v)) for k in samples for v in samples[k]], "k string, v double"
    )
    quantiles = {"lowest": 0.0, "median": 0.5, "tail": 0.99, "highest": 1.0}
    assert_rows(
        exact_quantiles(histogram(df, ["k"], "v"), ["k"], quantiles).toArrow(),
        [
            (k, len(v), *np.quantile(v, list(quantiles.values())))
            for k, v in samples.items()
        ],
        rtol=1e-12,
        atol=0,
    )


def test_trailing_window_cleaning_has_no_lookahead(spark):
    feed = [
        tick(
            "A",
            START + day * 3 * DAY + n,
            day * 100 + n,
            ask=100 + 0.1 * (1 + day) ** 3,
        )
        for day in range(8)
        for n in range(5)
    ]
    full_history_df = spikes.clean_by_trailing_days(make_ticks_df(spark, feed))
    before_cutoff_df = full_history_df.where(
        F.unix_millis("datetime_utc") < START + 12 * DAY
    )
    assert_same_rows(
        before_cutoff_df, spikes.clean_by_trailing_days(make_ticks_df(spark, feed[:20]))
    )


def _load_sorted_spreads(data_dir: str) -> dict[str, np.ndarray]:
    deduped_ticks = stated("dedup_ticks", data_dir).to_pandas()
    return {
        symbol: np.sort(ticks["spread"])
        for symbol, ticks in deduped_ticks.groupby("symbol")
    }


def _filter_until_stable(spreads: np.ndarray) -> tuple[int, int, int, float]:
    remaining, passes = spreads, 0
    while True:
        threshold = 5 * np.quantile(remaining, 0.99)
        filtered = remaining[remaining < threshold]
        passes += len(filtered) < len(remaining)
        if len(filtered) in (0, len(remaining)):
            return len(spreads), len(filtered), passes, threshold
        remaining = filtered


@parametrize_job("spike_filter_fixpoint")
def test_fixpoint_matches_repeated_filtering(result, data_dir):
    assert_rows(
        result,
        [
            (s, *_filter_until_stable(v))
            for s, v in _load_sorted_spreads(data_dir).items()
        ],
    )


def test_fixpoint_removes_spikes_over_multiple_passes(spark):
    spreads = np.array([1.0] * 150 + [10.0**power for power in range(1, 8)])
    feed = [
        tick("A", START + seq, seq, 1, ask=1 + spread)
        for seq, spread in enumerate(spreads)
    ]
    expected = _filter_until_stable(spreads)
    assert expected[2] > 3
    result_df = spikes.filter_spikes_until_stable(
        cleaning.unique_ticks(make_ticks_df(spark, feed))
    )
    assert_rows(result_df.toArrow(), [("A", *expected)])


@parametrize_job("clean_ticks_approx")
def test_approximate_threshold_is_within_rank_error_bounds(result, data_dir):
    spreads = _load_sorted_spreads(data_dir)
    assert sorted(result["symbol"].to_pylist()) == sorted(spreads)
    for symbol, count, threshold, retained_count in collect_sorted_rows(result):
        values, max_rank = spreads[symbol], count - 1
        assert count == len(values)
        assert (
            5 * values[math.floor(0.989 * max_rank)]
            <= threshold
            <= 5 * values[math.ceil(0.991 * max_rank)]
        )
        assert retained_count == (values < threshold).sum()
