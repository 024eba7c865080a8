"""Compare operators with brute-force references, using tiny blocks to exercise block boundaries."""

import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import to_pandas, to_sorted_tuples, view
from tradestream.functions.clock import floor_to
from tradestream.operators.clipping import sigma_clip
from tradestream.operators.combine import salted_lookup_join, salt_mask_agg
from tradestream.operators.correlation_matrix import correlation_matrix
from tradestream.operators.firsts import first_per_key
from tradestream.operators.interval_join import Salt, interval_join
from tradestream.operators.quantiles import weighted_quantiles
from tradestream.operators.running import (
    EARLIEST,
    LATEST,
    MAX,
    SUM,
    as_of_join,
    with_lagged_aggregates,
    with_running_aggregates_by_id,
)
from tradestream.operators.spacing import throttle_events
from tradestream.operators.trailing import TrailingAggregate, with_trailing_aggregates
from tradestream.plans.anomalies import clipped_move_baseline
from tradestream.session import temporary_settings

EVENT_SCHEMA = "id long, key string, at long, value long"


def generate_events(count, seed):
    """Generate rows with a hot key, duplicate and negative timestamps, and null values."""
    rng = random.Random(seed)
    return [
        (
            id_,
            rng.choice("hhhab"),
            rng.randrange(-90, 90),
            rng.choice([None, *range(9)]),
        )
        for id_ in range(count)
    ]


@pytest.mark.parametrize(
    "how, salt", [("inner", None), ("inner", Salt(3, ["id"])), ("left", None)]
)
def test_interval_join(spark, how, salt):
    points = [*generate_events(150, 1), (150, None, 0, 0), (151, "h", None, 0)]
    intervals = [
        (id_, key, ts, ts + (length or 0) - 1)
        for id_, key, ts, length in generate_events(60, 2)
    ]
    intervals += [(60, None, 0, 0), (61, "h", None, 5)]
    expected = []
    for id_, key, ts, _ in points:
        matches = [
            interval_id
            for interval_id, interval_key, start, end in intervals
            if None not in (key, ts, start)
            and key == interval_key
            and start <= ts <= end
        ]
        expected += [
            (id_, interval_id)
            for interval_id in matches or ([None] if how == "left" else [])
        ]

    joined_df = interval_join(
        spark.createDataFrame(points, EVENT_SCHEMA),
        spark.createDataFrame(intervals, "span long, key string, start long, end long"),
        ["key"],
        at=F.timestamp_millis("at"),
        start=F.timestamp_millis("start"),
        end=F.timestamp_millis("end"),
        bucket=3,
        how=how,
        salt=salt,
    )
    assert to_sorted_tuples(joined_df, "id", "span") == expected


def test_as_of_join_looks_back_across_empty_blocks(spark):
    timeline = sorted(
        {(key, ts): value for _, key, ts, value in generate_events(60, 3)}.items()
    )
    probes = [*generate_events(120, 4), (120, "unknown", 0, 0)]
    expected = []
    for id_, key, ts, _ in probes:
        history = [
            v for (k, t), v in timeline if k == key and t <= ts and v is not None
        ]
        expected.append(
            (
                id_,
                *((history[-1], sum(history), max(history)) if history else [None] * 3),
            )
        )

    aggregates = {"latest": LATEST, "total": SUM, "peak": MAX}
    timeline_df = spark.createDataFrame(
        [(0, *key_ts, value) for key_ts, value in timeline], EVENT_SCHEMA
    )
    timeline_df = timeline_df.withColumns(dict.fromkeys(aggregates, F.col("value")))
    joined_df = as_of_join(
        spark.createDataFrame(probes, EVENT_SCHEMA),
        timeline_df,
        ["key"],
        "at",
        aggregates,
        block=7,
    )
    assert to_sorted_tuples(joined_df, "id", *aggregates) == expected


def test_lagged_aggregates_accept_input_partitioned_by_key(spark):
    events = sorted({(key, ts) for _, key, ts, _ in generate_events(60, 3)})
    expected = []
    for key, ts in events:
        history = [t for k, t in events if k == key and t <= ts - 5] or [None]
        expected.append((key, ts, history[0], history[-1]))

    aggregates = {"earliest": EARLIEST, "latest": LATEST}
    df = spark.createDataFrame(events, "key string, at long").repartition("key")
    df = df.withColumns(dict.fromkeys(aggregates, F.col("at")))
    assert (
        to_sorted_tuples(
            with_lagged_aggregates(df, ["key"], F.col("at"), 5, aggregates, block=7)
        )
        == expected
    )


def test_running_aggregates_carry_across_block_and_span_boundaries(spark):
    bounds = [sign * 2**bits for sign in (-1, 1) for bits in (20, 21, 42, 43, 62)]
    ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *(bound + offset for bound in bounds for offset in (-1, 0, 1)),
        }
    )
    df = spark.createDataFrame(
        [(id_, 1, id_) for id_ in ids], "id long, place long, first long"
    )
    result = with_running_aggregates_by_id(df, "id", {"place": SUM, "first": EARLIEST})
    assert to_sorted_tuples(result) == [
        (id_, rank, ids[0]) for rank, id_ in enumerate(ids, 1)
    ]


def test_running_aggregates_order_ids_beyond_double_precision(spark):
    ids = sorted([-(2**63), *range(40), *range(2**62, 2**62 + 40)])
    df = spark.createDataFrame(
        [(id_, 1) for id_ in reversed(ids)], "id long, place long"
    )
    assert to_sorted_tuples(
        with_running_aggregates_by_id(df, "id", {"place": SUM})
    ) == list(zip(ids, range(1, 82)))


@pytest.mark.parametrize("oldest, newest", [(25, 2), (3, 0), (-1, -12)])
def test_trailing_aggregates(spark, oldest, newest):
    rows = generate_events(200, 5)
    expected = [
        (id_, sum(k == key and newest <= ts - t <= oldest for _, k, t, _ in rows))
        for id_, key, ts, _ in rows
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA).withColumn(
        "at", F.timestamp_millis("at")
    )
    result = with_trailing_aggregates(
        df, {"n": TrailingAggregate(F.count("*"), oldest, newest)}, ["key"], "at", 10
    )
    assert to_sorted_tuples(result, "id", "n") == expected


@pytest.mark.parametrize("band_width", [None, 1, 20])
def test_weighted_quantiles_return_exact_median(spark, band_width):
    rows = [
        *generate_events(200, 6),
        (0, "pair", 1, 0),
        (0, "pair", 80, 0),
        (0, "pair", None, 0),
    ]
    times_by_key = pd.DataFrame(rows).groupby(1)[2]
    band = F.floor(F.col("at") / band_width) if band_width else None
    medians = weighted_quantiles(
        spark.createDataFrame(rows, EVENT_SCHEMA), ["key"], "at", {"m": 0.5}, band=band
    )
    assert to_sorted_tuples(medians) == list(
        times_by_key.agg(["count", "median"]).itertuples(name=None)
    )


def test_throttle_events_matches_sequential_reference(spark):
    events = sorted({(key, ts) for _, key, ts, _ in generate_events(250, 7)})
    expected = []
    for key, ts in events:
        if not expected or (key, ts - 25) >= expected[-1]:
            expected.append((key, ts))
    df = spark.createDataFrame(events, "key string, at long")
    assert to_sorted_tuples(throttle_events(df, ["key"], "at", 25)) == expected


def clipped(values):
    retained, iterations = list(values), 0
    while True:
        mean = statistics.fmean(retained)
        stddev = statistics.stdev(retained) if len(retained) > 1 else None
        inliers = [
            value
            for value in retained
            if abs(value - mean) <= (3 + 1e-9) * (stddev or 0)
        ]
        if not stddev or stddev <= 1e-9 or inliers == retained:
            return len(values), len(retained), mean, stddev, iterations
        retained, iterations = inliers, iterations + 1


def test_sigma_clip_matches_iterative_reference(spark):
    noise = np.random.default_rng(8).normal(size=200).tolist()
    groups = {"flat": [2.0] * 9, "one": [1.0], "wild": [*noise, 40.0, -1e3, 1e9]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "key string, value double")
    result = sigma_clip(df, "key", "value")
    assert to_sorted_tuples(result) == [
        pytest.approx((k, *clipped(v))) for k, v in groups.items()
    ]


def test_clipped_move_baseline(spark, data_dir):
    moves = view("minute_bars", data_dir).groupby("ticker").pct_move
    expected = [pytest.approx((ticker, *clipped(values))) for ticker, values in moves]
    assert to_sorted_tuples(clipped_move_baseline(spark, data_dir)) == expected


def test_correlation_matrix_across_multiple_tiles_and_blocks(spark):
    rng = np.random.default_rng(9)
    wide = pd.DataFrame(rng.normal(1e6, 1, (40, 7)), columns=list("abcdefg")).assign(
        flat=1.0
    )
    wide = wide.mask(rng.random(wide.shape) < 0.4)
    unpivoted = (
        wide.rename_axis("slot").reset_index().melt("slot", var_name="member").dropna()
    )
    matrix = correlation_matrix(
        spark.createDataFrame(unpivoted), 8, floor_to(F.col("slot"), 9), 3
    )

    result = to_pandas(matrix)
    expected = wide.corr(min_periods=3)
    assert len(result) == len(set(zip(result.a, result.b))) == 28
    for a, b, overlap_count, correlation in result.itertuples(index=False):
        assert a < b and overlap_count == len(wide[[a, b]].dropna())
        assert correlation == pytest.approx(expected[a][b], abs=1e-7, nan_ok=True)


def test_first_per_key_preserves_entire_first_row(spark):
    rows = [(3, "h", 1, 7), (1, "h", 2, None), (2, "h", 3, 8), (4, None, 4, 9)]
    result = first_per_key(
        spark.createDataFrame(rows, EVENT_SCHEMA), ["key"], ["id"], n=F.count("*")
    )
    assert to_sorted_tuples(result) == [("h", 1, 2, None, 3), (None, 4, 4, 9, 1)]


def test_salted_lookup_join_distributes_hot_key_and_preserves_all_rows(spark):
    key = F.when(F.col("id") % 3 > 0, F.floor(F.col("id") / 3))
    df = spark.range(6000).withColumn("key", key)
    lookup_df = df.groupBy("key").agg(F.count("*").alias("size"), salt_mask_agg("id"))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup_join(df, lookup_df, ["key"], "id")
        assert joined_df.columns == ["id", "key", "size"]
        assert to_sorted_tuples(joined_df, "id", "size") == [
            (id_, 2 if id_ % 3 else 2000) for id_ in range(6000)
        ]
        row_partitions = to_sorted_tuples(
            joined_df.select("size", F.spark_partition_id().alias("task"))
        )
    hot_key_partitions = [
        partition_id for size, partition_id in row_partitions if size == 2000
    ]
    assert max(map(hot_key_partitions.count, set(hot_key_partitions))) < 2000 / 3
