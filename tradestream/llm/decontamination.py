"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Each text is split into overlapping passages, weighted by TF-IDF and projected into a latent space
learned from all passages (see `latent_space`). A passage with high cosine similarity to a chunk of
an item is a candidate. The surrounding words are then verified against the full item, using the
longest common subsequence and the presence of the item's answer.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestream.llm.frames import (
    ROW_KEY,
    arrow_schema,
    join_on_row_key,
    row_key,
    checkpoint_step,
    slice_batches,
)
from tradestream.llm.latent_space import (
    Passages,
    TfidfMatrix,
    Vocabulary,
    compute_idf,
    latent_basis,
    project,
    hashes_to_term_ids,
)
from tradestream.llm.texts import Ragged, hash_normalized_words, concat_ranges

_EVIDENCE_SCHEMA = "item_id long, cosine double, overlap double, answer_found boolean"
_LEAK_SCHEMA = f"doc_id long, text_hash long, {_EVIDENCE_SCHEMA}"
_COSINE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class LeakRule:
    """Search parameters and thresholds for benchmark leak detection.

    Passages start every ``stride`` words and span ``2 * stride`` words. The *overlap* is the
    fraction of an item's words that appear in order near a candidate. A match is a leak if its
    overlap reaches ``sure_overlap``, or if it reaches ``min_overlap`` and either includes the
    answer or has at least ``long_match`` words. In both cases, the words present must account for
    ``min_overlap`` of the item's total IDF, because common words match by chance. Items with fewer
    than ``min_words`` words are skipped. The benchmark is searched in blocks of about
    ``block_bytes`` to limit the amount of data sent to tasks.
    """

    stride: int = 8
    rank: int = 88
    min_cosine: float = 0.35
    sure_overlap: float = 0.7
    min_overlap: float = 0.5
    long_match: int = 20
    min_words: int = 6
    block_bytes: int = 2 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per row of ``docs`` and ``benchmark`` item found in its ``text``.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``cosine``, ``overlap`` and
    ``answer_found``. Each item has an ``item_id``, a ``text`` and an optional ``answer``, which
    defaults to the last quarter of its words. Matching ignores case and punctuation. Null and
    empty texts never match; null ids and duplicate rows are preserved. The result is empty if
    either input is empty.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.col("text").cast("string"),
        answer.cast("string"),
    ).toDF("item_id", "text", "answer")
    total_bytes = F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))
    num_blocks = math.ceil((items.agg(total_bytes).first()[0] or 0) / rule.block_bytes)
    texts = docs.select(*row_key(), F.col("text").cast("string").alias("text"))
    idf = compute_idf(texts, rule.stride)

    leak_dfs = []
    for block in range(num_blocks):
        block_items = (
            items.filter(F.pmod(F.xxhash64(*items.columns), num_blocks) == block)
            .distinct()
            .toArrow()
        )
        block_items = block_items.filter(
            hash_normalized_words(block_items["text"].combine_chunks()).sizes
            >= rule.min_words
        )
        if len(block_items):
            index = _ItemIndex(block_items.sort_by("item_id"), texts, idf, rule)
            leak_dfs.append(checkpoint_step(_search_index(texts, index), "leaks")[0])
    return reduce(
        DataFrame.union,
        leak_dfs or [docs.sparkSession.createDataFrame([], _LEAK_SCHEMA)],
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``leaked_items`` and their maximum ``overlap`` (or 0).

    Existing columns with these names are replaced. Every row of ``docs`` is returned exactly once.
    """
    leaks_by_doc = find_leaks(docs, benchmark, rule).groupBy(*ROW_KEY)
    leak_summary = leaks_by_doc.agg(
        F.lit(True).alias("contaminated"),
        F.sort_array(F.collect_set("item_id")).alias("leaked_items"),
        F.max("overlap").alias("overlap"),
    )
    defaults = {
        "contaminated": F.lit(False),
        "leaked_items": F.array(),
        "overlap": F.lit(0.0),
    }
    return join_on_row_key(docs, leak_summary).withColumns(
        {k: F.coalesce(k, value) for k, value in defaults.items()}
    )


def lcs_length(item_words: Sequence[int], words: Sequence[int]) -> int:
    """Return the longest common subsequence length, computed bit-parallel (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(item_words):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = unmatched = (1 << len(item_words)) - 1
    for word in words:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(item_words) - unmatched.bit_count()


def _search_index(texts: DataFrame, index: "_ItemIndex") -> DataFrame:
    schema = arrow_schema(_LEAK_SCHEMA)

    def search_partition(batches):
        for batch in slice_batches(batches):
            if leaks := index.leaks(hash_normalized_words(batch["text"])):
                row_indices, *evidence = map(list, zip(*leaks))
                keys = [batch[name].take(row_indices) for name in ROW_KEY]
                yield pa.record_batch(keys + evidence, schema=schema)

    return texts.mapInArrow(search_partition, _LEAK_SCHEMA)


class _ItemIndex:
    """A latent-space index of a block of items, split evenly into chunks of up to two passages."""

    def __init__(
        self, items: pa.Table, texts: DataFrame, idf: np.ndarray, rule: LeakRule
    ):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._words = words = hash_normalized_words(items["text"].combine_chunks())
        self._answers = hash_normalized_words(items["answer"].combine_chunks())
        chunk_counts = -(-words.sizes // (4 * rule.stride))
        self._owners = item_indices = np.repeat(np.arange(len(words)), chunk_counts)
        starts = (
            words.offsets[item_indices]
            + concat_ranges(0, chunk_counts)
            * words.sizes[item_indices]
            // chunk_counts[item_indices]
        )

        self._vocabulary = Vocabulary.of(words, idf)
        offsets = np.append(starts, len(words.values))
        chunk_tfidf = TfidfMatrix(Ragged(words.values, offsets), self._vocabulary)
        basis = latent_basis(
            texts, chunk_tfidf, self._vocabulary, rule.stride, rule.rank
        )
        self._vectors = (basis * self._vocabulary.weights()).astype(np.float32)
        # Rescale so that each chunk has similarity 1 with itself, regardless of projection loss.
        embeddings = chunk_tfidf.times(basis)
        self._points = (
            embeddings.T / np.maximum((embeddings**2).sum(axis=1), 1e-12)
        ).astype(np.float32)

    def leaks(self, words: Ragged) -> list[tuple]:
        """Return the best ``(row, item_id, cosine, overlap, answer_found)`` per row and item."""
        best_matches: dict[tuple[int, int], tuple[float, bool, float]] = {}
        for row, position, item_index, cosine in self._candidates(words):
            current_best = best_matches.get((row, item_index), (0.0, False, 0.0))
            if current_best[:2] != (1.0, True) and (
                match := self._check(words[row], position, item_index)
            ):
                best_matches[row, item_index] = max(current_best, (*match, cosine))
        return [
            (row, self._ids[item_index], cosine, overlap, answer_found)
            for (row, item_index), (
                overlap,
                answer_found,
                cosine,
            ) in best_matches.items()
        ]

    def _candidates(self, words: Ragged) -> Iterator[tuple[int, int, int, float]]:
        passages = Passages(words, self._rule.stride)
        embeddings = project(self._vocabulary.columns[passages.blocks], self._vectors)
        embeddings *= passages.inverse_lengths(self._vocabulary)[:, None]
        batch_size = max(64, _COSINE_BATCH_SIZE // len(self._owners))
        for start in range(0, len(embeddings), batch_size):
            cosines = (embeddings[start : start + batch_size] @ self._points).ravel()
            hits = np.flatnonzero(cosines >= self._rule.min_cosine)
            blocks, chunks = np.divmod(
                hits + start * len(self._owners), len(self._owners)
            )
            rows = np.searchsorted(passages.first_blocks, blocks, "right") - 1
            positions = (blocks - passages.first_blocks[rows]) * self._rule.stride
            candidates = (
                rows,
                positions,
                self._owners[chunks],
                np.minimum(cosines[hits], 1),
            )
            yield from zip(*(values.tolist() for values in candidates))

    def _check(
        self, doc_words: np.ndarray, position: int, item_index: int
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, answer_found)`` if there is a leak around ``position``, else None."""
        rule = self._rule
        item_words = self._words[item_index]
        answer = self._answers[item_index]
        margin = len(item_words) + len(answer) + rule.stride
        window = doc_words[
            max(position - margin, 0) : position + 2 * rule.stride + margin
        ]
        match_length = lcs_length(item_words.tolist(), window.tolist())
        overlap = match_length / len(item_words)
        if overlap < rule.min_overlap:
            return None
        weights = self._vocabulary.idf[hashes_to_term_ids(item_words)]
        if (
            weights[np.isin(item_words, window)].sum()
            < rule.min_overlap * weights.sum()
        ):
            return None
        answer = answer if len(answer) else item_words[-max(3, len(item_words) // 4) :]
        answer_found = answer.tobytes() in window.tobytes()
        is_leak = (
            overlap >= rule.sure_overlap
            or answer_found
            or match_length >= rule.long_match
        )
        return (overlap, answer_found) if is_leak else None
