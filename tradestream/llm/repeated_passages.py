"""Exact substring deduplication: remove long repeated passages from a corpus by suffix sorting.

1. Only suffixes at content-defined anchors (see `suffix_sorting`) whose leading bytes occur more
   than once are sorted. Neither filter can miss a repeat. A hash of those bytes assigns them to
   shards (the ``share`` column), sorted one at a time so sample size does not grow with the corpus.
2. Suffixes are range-partitioned into buckets by their leading bytes, using sampled boundaries.
   Ties are broken by position to avoid skew: a passage in a third of all documents spans many buckets.
3. Each bucket is sorted with multikey quicksort, and adjacent suffixes are compared byte by byte.
4. Suffixes that match a bucket's first or last suffix are compared across bucket boundaries: they
   are reversed and sorted again, which co-locates those with the same preceding bytes. The few
   that fall on a boundary in both passes are compared window by window.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream.functions.arrays import let
from tradestream.llm.frames import (
    ROW_KEY,
    arrow_schema,
    join_on_row_key,
    row_key,
    checkpoint_step,
    slice_batches,
)
from tradestream.llm.shared_words import add_overlapping_documents
from tradestream.llm.suffix_sorting import (
    compare_bucket,
    core_length,
    find_anchored_segments,
)
from tradestream.llm.texts import Ragged, concat_ranges
from tradestream.session import temporary_settings
from tradestream.storage import release

_SPAN_SCHEMA = "doc_id long, text_hash long, start int, size int, lead int, echo int"
_CACHE_SIZED_SLICE = 1 << 17
# Spark oversamples by 3x, so bucket sizes have a standard deviation of 13%.
_RANGE_SAMPLING_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20"
}


def remove_repeats(
    docs_df: DataFrame,
    length: int = 400,
    bucket_rows: int = 40_000,
    share_buckets: int = 4096,
    words: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every substring of ``length`` bytes that also occurs at another position.

    Adds ``removed``, the maximal removed spans as ``(start, end)`` UTF-8 byte offsets, and
    ``kept``, the remaining bytes, overwriting any columns with those names. The result is exact.
    All occurrences are removed, including overlapping ones within a document, and matches never
    cross document boundaries. Null text is treated as empty. Each row is a separate document
    regardless of ``doc_id``, so duplicate rows match each other. Empty input gives an empty result.

    If ``words`` is set, also adds ``repeated``: whether the document had bytes removed or shares
    that many consecutive words with another document. This flags copied passages too short to be
    removed; they stay in ``kept``. Words are split on ASCII whitespace, and word n-grams are
    compared by 64-bit hash. This costs two extra passes over the texts.

    Each task sorts about ``bucket_rows`` suffixes, using roughly 3 kB of memory per suffix. Each
    shard has about ``share_buckets`` buckets, or more if a single passage needs them, and range
    boundaries come from 60 sampled suffixes per bucket. Neither parameter affects the result.
    """
    if min(length, bucket_rows, share_buckets) < 1:
        raise ValueError("length, bucket_rows and share_buckets must be at least 1")
    if words is not None and words < 1:
        raise ValueError("words must be at least 1")
    texts_df = docs_df.select(*row_key(), _text_bytes().alias("text"))
    segments_df, num_shards = _find_candidate_segments(
        texts_df, length, bucket_rows * share_buckets
    )
    span_dfs = [
        _find_repeated_spans(
            segments_df.filter(F.col("share") == shard).drop("share"),
            length,
            bucket_rows,
        )
        for shard in range(num_shards)
    ]
    release(segments_df)

    removals_df = _merge_spans(reduce(DataFrame.union, span_dfs))
    if words:
        removals_df, _ = checkpoint_step(removals_df, "cuts")
        repeated_df = add_overlapping_documents(
            texts_df, removals_df, words
        ).withColumn("repeated", F.lit(True))
        result_df = join_on_row_key(docs_df.drop("kept"), repeated_df).withColumn(
            "repeated", F.isnotnull("repeated")
        )
    else:
        result_df = join_on_row_key(docs_df.drop("kept"), removals_df)
    result_df = result_df.withColumn("removed", F.coalesce("removed", F.array()))
    return result_df.withColumn("kept", _remove_spans(_text_bytes(), F.col("removed")))


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def _find_candidate_segments(
    texts_df: DataFrame, length: int, shard_rows: int
) -> tuple[DataFrame, int]:
    """Return the segments whose core repeats, with ``bytes`` and ``share``, and the shard count."""
    ddl = f"{_SPAN_SCHEMA}, core long"
    schema = arrow_schema(ddl)

    def extract_segments(batches):
        for batch in slice_batches(batches, size=_CACHE_SIZED_SLICE):
            rows, columns = find_anchored_segments(
                Ragged.of_texts(batch["text"]), length
            )
            keys = {name: batch[name].take(rows) for name in ROW_KEY}
            yield pa.record_batch(keys | columns, schema=schema)

    segments_df, _ = checkpoint_step(
        texts_df.mapInArrow(extract_segments, ddl), "stretches"
    )
    cores_df = segments_df.groupBy("core").agg(
        F.count("*").alias("count"), F.max("echo").alias("echo")
    )
    # A periodic segment (echo > 0) repeats even if its core appears in only one row.
    cores_df, _ = checkpoint_step(
        cores_df.filter((F.col("count") > 1) | (F.col("echo") > 0)), "cores"
    )
    positions_df, _ = checkpoint_step(
        segments_df.join(cores_df, "core", "left_semi")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "size", "lead", "echo")).alias("places")),
        "places",
    )
    num_shards = math.ceil((cores_df.agg(F.sum("count")).first()[0] or 1) / shard_rows)
    release(segments_df, cores_df)
    core = F.col("bytes").substr(F.col("lead") + 1, F.lit(core_length(length)))
    candidates_df = (
        join_on_row_key(texts_df, positions_df)
        .select(*ROW_KEY, "text", F.inline("places"))
        .withColumn("bytes", F.col("text").substr(F.col("start") + 1, F.col("size")))
        .withColumn("share", F.pmod(F.xxhash64(core), num_shards))
        .drop("text")
    )
    candidates_df, _ = checkpoint_step(candidates_df, "shares", ["share"])
    release(positions_df)
    return candidates_df, num_shards


def _find_repeated_spans(
    segments_df: DataFrame, length: int, bucket_rows: int
) -> DataFrame:
    """Return the ``start`` and ``size`` of each span of repeated windows within one shard."""
    span_dfs = []
    for direction in ("onwards", "backwards"):
        num_buckets = max(1, math.ceil(segments_df.count() / bucket_rows))
        with temporary_settings(segments_df.sparkSession, _RANGE_SAMPLING_CONF):
            compared_df, _ = checkpoint_step(
                _sort_and_compare(segments_df, num_buckets, length), direction
            )
        span_dfs.append(
            compared_df.filter(F.isnull("bytes")).select(*ROW_KEY, "start", "size")
        )
        segments_df = compared_df.filter(F.isnotnull("bytes"))
    forward_df, reversed_df = span_dfs
    backward_df = reversed_df.withColumn("start", -F.col("start") - F.col("size"))
    return forward_df.unionByName(backward_df).unionByName(
        _find_duplicate_windows(segments_df, length)
    )


def _sort_and_compare(
    segments_df: DataFrame, num_buckets: int, length: int
) -> DataFrame:
    """Return repeated spans (with null ``bytes``) and the reversed segments at bucket boundaries."""
    ddl = f"{_SPAN_SCHEMA}, bytes binary"
    schema = arrow_schema(ddl)

    def process_partition(batches):
        batches = list(batches)
        if batches:
            bucket = pa.concat_batches(batches)
            batches.clear()
            for rows, columns in _process_bucket(bucket, length):
                columns |= {name: bucket[name].take(rows) for name in ROW_KEY}
                columns = [
                    columns.get(name, pa.nulls(len(rows))) for name in schema.names
                ]
                yield pa.record_batch(columns, schema=schema)

    suffix = F.col("bytes").substr(F.col("lead") + 1, F.lit(length))
    return segments_df.repartitionByRange(
        num_buckets, suffix, *ROW_KEY, "start"
    ).mapInArrow(process_partition, ddl)


def _process_bucket(
    bucket: pa.RecordBatch, length: int
) -> Iterator[tuple[np.ndarray, dict]]:
    segments = Ragged.of_texts(bucket["bytes"])
    starts = bucket["start"].to_numpy()
    anchor_offsets = bucket["lead"].to_numpy()
    repeated, at_boundary = compare_bucket(segments, anchor_offsets, length)

    rows, low, high = repeated.spans(starts + anchor_offsets, length)
    yield rows, {"start": low, "size": high - low}

    repeat_lengths = bucket["echo"].fill_null(0).to_numpy()
    rows = np.flatnonzero(repeat_lengths)
    yield rows, {"start": starts[rows], "size": (segments.sizes + repeat_lengths)[rows]}

    rows, low, high = at_boundary.spans(anchor_offsets, length)
    reversed_indices = -concat_ranges(1 - segments.offsets[rows] - high, high - low)
    reversed_segments = {
        "start": -starts[rows] - high,
        "size": high - low,
        "lead": high - anchor_offsets[rows] - core_length(length),
        "bytes": Ragged.of_sizes(
            segments.values[reversed_indices], high - low
        ).to_binary(),
    }
    yield rows, reversed_segments


def _find_duplicate_windows(segments_df: DataFrame, length: int) -> DataFrame:
    """Find windows shared between segments. Buckets emit few copies of each, so no key is hot."""
    shift = F.explode(F.sequence(F.lit(0), F.col("size") - length)).alias("shift")
    window_bytes = F.col("bytes").substr(F.col("shift") + 1, F.lit(length))
    return (
        segments_df.select(*ROW_KEY, "start", "bytes", shift)
        .withColumn("copies", F.count("*").over(Window.partitionBy(window_bytes)))
        .filter(F.col("copies") > 1)
        .withColumns({"start": F.col("start") + F.col("shift"), "size": F.lit(length)})
        .select(*ROW_KEY, "start", "size")
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's spans, sorting starts and ends independently to find the gaps."""
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    merged_spans = F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )
    return (
        spans_df.groupBy(*ROW_KEY)
        .agg(F.collect_set(span).alias("spans"))
        .withColumns(
            {"starts": F.sort_array("spans.start"), "ends": F.sort_array("spans.end")}
        )
        .select(*ROW_KEY, merged_spans.alias("removed"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))

    def slice_remaining(data: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )

    # Only strings can be joined in linear time. The casts preserve the bytes of split characters.
    return F.array_join(let(data, slice_remaining).cast("array<string>"), "").cast(
        "binary"
    )
