"""Find documents that share a word n-gram with another document.

A *window* is ``width`` consecutive words, and its *minimizer* is the smallest hash of the shorter
n-grams in it. Equal windows have equal minimizers, and consecutive windows usually share one. The
few minimizers are therefore counted first, followed by only those windows whose minimizer occurs
in at least two documents. This prefilter has no false negatives.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestream.llm.frames import (
    ROW_KEY,
    arrow_schema,
    join_on_row_key,
    checkpoint_step,
    slice_batches,
    hint_hash_join,
)
from tradestream.llm.suffix_sorting import core_length
from tradestream.llm.texts import (
    Ragged,
    distinct_in_rows,
    mix64,
    concat_ranges,
    hash_whitespace_tokens,
)
from tradestream.storage import release

_CACHE_SIZED_SLICE = 1 << 18


def add_overlapping_documents(
    texts_df: DataFrame, known_df: DataFrame, width: int
) -> DataFrame:
    """Extend ``known_df`` with each other text that shares ``width`` consecutive words with another.

    Both inputs must have the `ROW_KEY` columns, and ``known_df`` at most one row per key. Its other
    columns are null in the added rows. Windows that occur only in known texts are not compared.
    """

    def compute_minimizer_hashes(batch: pa.RecordBatch) -> Ragged:
        return _compute_minimizers(
            hash_whitespace_tokens(batch["text"], lower_ascii=False), width
        )

    def compute_window_hashes(batch: pa.RecordBatch) -> Ragged:
        words = hash_whitespace_tokens(batch["text"], lower_ascii=False)
        hashes = _select_window_hashes(
            words, width, _sliding_reduce(words.values, width, _combine_hashes)
        )
        is_candidate = np.isin(
            _compute_minimizers(words, width).values,
            Ragged.of_lists(batch["hashes"]).values,
        )
        indices = np.flatnonzero(is_candidate)
        return Ragged(hashes.values[indices], np.searchsorted(indices, hashes.offsets))

    minimizers_df = _find_shared_hashes(texts_df, known_df, compute_minimizer_hashes)
    candidates_df = join_on_row_key(
        texts_df, hint_hash_join(minimizers_df.drop("known"))
    ).filter(F.isnotnull("hashes"))
    shared_windows_df = _find_shared_hashes(
        candidates_df, known_df, compute_window_hashes
    )
    release(minimizers_df)
    new_matches_df = shared_windows_df.filter(~F.col("known")).select(*ROW_KEY)
    return known_df.unionByName(new_matches_df, allowMissingColumns=True)


def _find_shared_hashes(
    texts_df: DataFrame,
    known_df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], Ragged],
) -> DataFrame:
    """Return the ``hashes`` each text shares with another, except those only in known texts."""
    ddl = "doc_id long, text_hash long, hashes array<long>"
    schema = arrow_schema(ddl)

    def extract_hashes(batches):
        for batch in slice_batches(batches, size=_CACHE_SIZED_SLICE):
            hashes = distinct_in_rows(hash_fn(batch)).to_lists()
            yield pa.record_batch(
                [*(batch[name] for name in ROW_KEY), hashes], schema=schema
            )

    # A struct key makes the join null-safe, since null fields compare equal.
    join_key = F.struct(*ROW_KEY).alias("key")
    hashes_df, _ = checkpoint_step(
        texts_df.mapInArrow(extract_hashes, ddl)
        .select(join_key, "hashes")
        .join(
            hint_hash_join(known_df.select(join_key, F.lit(True).alias("known"))),
            "key",
            "left",
        )
        .select("key.*", "hashes", F.isnotnull("known").alias("known")),
        "word-hashes",
    )
    exploded_df = hashes_df.select(*ROW_KEY, "known", F.explode("hashes").alias("hash"))
    should_keep = ((F.count("*") > 1) & ~F.bool_and("known")).alias("wanted")
    shared_df, _ = checkpoint_step(
        exploded_df.groupBy("hash").agg(should_keep).filter("wanted"), "shared-hashes"
    )
    matches_df, _ = checkpoint_step(
        exploded_df.join(hint_hash_join(shared_df), "hash", "left_semi")
        .groupBy(*ROW_KEY, "known")
        .agg(F.collect_set("hash").alias("hashes")),
        "sharing-texts",
    )
    release(hashes_df, shared_df)
    return matches_df


def _compute_minimizers(words: Ragged, width: int) -> Ragged:
    ngram_size = core_length(width)
    ngram_hashes = _sliding_reduce(words.values, ngram_size, _combine_hashes)
    return _select_window_hashes(
        words, width, _sliding_reduce(ngram_hashes, width - ngram_size + 1, np.minimum)
    )


def _select_window_hashes(words: Ragged, width: int, hashes: np.ndarray) -> Ragged:
    """Select the ``hashes``, indexed by first word, whose window fits within a single text."""
    counts = np.maximum(words.sizes - width + 1, 0)
    return Ragged.of_sizes(
        hashes[concat_ranges(words.offsets[:-1], counts)].view(np.int64), counts
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first) + second
