"""SentencePiece unigram segmentation, vectorised over a batch of texts."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import SparkSession

from tradestream.llm.double_array import ROOT, DoubleArrayTrie
from tradestream.llm.texts import SPACE, Ragged

SPACE_MARKER = "▁"
# SentencePiece's surface form for an unknown piece, and its penalty relative to the lowest score.
_UNKNOWN_TEXT = " ⁇ "
_FALLBACK_PENALTY = 10.0


class UnigramModel:
    """A tokenizer that encodes text as the pieces with the highest total log score, and decodes them.

    ``pieces`` maps an id to its piece and score, ``byte_ids`` holds the id of each byte, and
    ``control_ids`` decode to empty strings. The trie stores the whitespace marker as a plain space,
    so texts need no escaping, and a literal marker falls back to bytes and survives the round trip.
    """

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        control_ids: Sequence[int] = (),
    ):
        piece_surfaces = {
            id_: piece.replace(SPACE_MARKER, " ").encode()
            for id_, (piece, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie(
            {surface: id_ for id_, surface in piece_surfaces.items()}
        )
        self._byte_ids = np.array(byte_ids, np.int32)

        # The last surface form is the placeholder for all out-of-vocabulary ids.
        surfaces = dict.fromkeys(control_ids, b"") | piece_surfaces
        surfaces |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        surfaces = [
            surfaces.get(id_, _UNKNOWN_TEXT.encode())
            for id_ in range(max(surfaces) + 2)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._sizes = np.array([len(surface) for surface in surfaces])
        self._scores = np.zeros(len(surfaces))
        self._scores[list(pieces)] = [score for _, score in pieces.values()]

        is_continuation = np.arange(256) & 0xC0 == 0x80
        self._fallback_scores = np.where(
            is_continuation, 0, self._scores.min() - _FALLBACK_PENALTY
        )
        self._separable = np.tile(~is_continuation, 256)
        for surface in piece_surfaces.values():
            self._separable[[a << 8 | b for a, b in zip(surface, surface[1:])]] = False

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids (none if null or empty). Ties favour the longer last piece.

        Texts are split between bytes that are never adjacent in any piece, since no token can span
        them. The resulting chunks, mostly words, are deduplicated so each is segmented only once.
        """
        texts = Ragged.of_texts(texts)
        non_empty = texts.sizes > 0
        data = np.insert(texts.values, texts.offsets[:-1][non_empty], SPACE)
        offsets = texts.offsets + np.append(0, np.cumsum(non_empty))

        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        chunks = Ragged(data, boundaries).to_binary().dictionary_encode()
        segmented = self._viterbi(Ragged.of_texts(chunks.dictionary))
        tokens = Ragged.of_lists(segmented.to_lists().take(chunks.indices))
        return Ragged(
            tokens.values, tokens.offsets[np.searchsorted(boundaries, offsets)]
        )

    def decode(self, tokens: Ragged) -> list[str]:
        """Decode each row of token ids to text. Invalid UTF-8 is replaced with U+FFFD."""
        unknown_id = len(self._surfaces) - 1
        ids = np.where(
            (tokens.values >= 0) & (tokens.values < unknown_id),
            tokens.values,
            unknown_id,
        )
        surfaces = Ragged.of_texts(self._surfaces.take(ids.astype(np.int32)))
        texts = Ragged(surfaces.values, surfaces.offsets[tokens.offsets]).to_binary()
        return [
            text.removeprefix(b" ").decode(errors="replace")
            for text in texts.to_pylist()
        ]

    def _viterbi(self, chunks: Ragged) -> Ragged:
        """Run Viterbi over all chunks byte by byte, with one trie cursor per partial match."""
        data = chunks.values
        chunk_starts = chunks.offsets[:-1]
        chunk_ends = chunks.offsets[1:]
        # Track the best score before and after each byte, and the best path's last token at it.
        best_before = np.zeros(len(data))
        best_after = np.zeros(len(data))
        last_token = np.zeros(len(data), np.int32)
        positions, limits = chunk_starts, chunk_ends
        cursors = np.zeros((4, 0), np.int64)
        while len(positions):
            best_after[positions] = (
                best_before[positions] + self._fallback_scores[data[positions]]
            )
            last_token[positions] = self._byte_ids[data[positions]]
            new_cursors = np.stack(
                [np.full(len(positions), ROOT), positions, positions, limits]
            )
            cursors = np.concatenate([new_cursors, cursors], axis=1)
            active, children = self._trie.step(cursors[0], data[cursors[2]])
            nodes, starts, read_positions, stops = cursors = cursors.take(
                active, axis=1
            )
            nodes[:] = children

            matches = np.flatnonzero(self._trie.value[nodes] >= 0)
            piece_ids = self._trie.value[nodes[matches]]
            match_ends = read_positions[matches]
            path_scores = best_before[starts[matches]] + self._scores[piece_ids]
            np.maximum.at(best_after, match_ends, path_scores)
            is_best = path_scores == best_after[match_ends]
            last_token[match_ends[is_best]] = piece_ids[is_best]

            read_positions += 1
            cursors = cursors.compress(read_positions < stops, axis=1)
            has_next = positions + 1 < limits
            positions = positions[has_next] + 1
            limits = limits[has_next]
            best_before[positions] = best_after[positions - 1]

        on_path = np.zeros(len(data), bool)
        positions, limits = chunk_ends - 1, chunk_starts
        while len(positions):
            on_path[positions] = True
            positions = positions - self._sizes[last_token[positions]]
            positions, limits = (
                positions[positions >= limits],
                limits[positions >= limits],
            )
        return Ragged(
            last_token[on_path],
            np.searchsorted(np.flatnonzero(on_path), chunks.offsets),
        )


def to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert piece scores to log probabilities. Unigram scores are returned unchanged.

    BPE scores are integers that only rank the pieces. Summing ranks would favour many early merges
    over one whole word, so each rank is converted to a probability using Zipf's law.
    """
    if (scores != np.round(scores)).any():
        return scores
    ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
    return -np.log(ranks * (1 / ranks).sum())


def load_model(spark: SparkSession, path: str) -> UnigramModel:
    """Load a ``.model`` file from any Spark-readable path, scored with `to_log_probabilities`.

    The model must support byte fallback and apply no normalisation beyond adding a leading space.
    """
    content = spark.read.format("binaryFile").load(path).first()["content"]
    processor = sentencepiece.SentencePieceProcessor(model_proto=bytes(content))
    ids = range(processor.get_piece_size())
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if (
        not all(map(processor.is_byte, byte_ids))
        or processor.normalize("ﬁ  A") != "▁ﬁ▁▁A"
    ):
        raise ValueError(f"{path} has no byte fallback, or normalises its input")
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = [
        id_ for id_ in ids if not any(is_special(id_) for is_special in special_checks)
    ]
    scores = to_log_probabilities(np.array(processor.get_score(normal_ids)))
    pieces = dict(zip(normal_ids, zip(processor.id_to_piece(normal_ids), scores)))
    return UnigramModel(pieces, byte_ids, list(filter(processor.is_control, ids)))
