"""SentencePiece encoding and decoding, using unigram Viterbi segmentation (Kudo, 2018).

Text is not normalized, so decoding reproduces it exactly. The whitespace marker in a piece
represents a space; the same symbol in input text is treated as an ordinary character.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from serieslake.llm import piece_model
from serieslake.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from serieslake.llm.batches import Texts, to_list_array, map_slices
from serieslake.llm.corpus import select_texts
from serieslake.llm.double_array import DoubleArrayTrie
from serieslake.llm.piece_model import Piece, PieceModel

# Each distinct word is segmented once per slice, so larger slices reduce repeated work.
_MAX_SLICE_BYTES = 1 << 20
_SPACE = ord(" ")
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "
_NO_PIECE = -1


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    Uses the segmentation with the highest total score, breaking ties by the longer last piece. An
    out-of-vocabulary character falls back to its UTF-8 bytes, or to the unknown piece if the model
    has no byte pieces. ``round_trip`` indicates whether the ids decode back to the text. Null and
    empty texts have no tokens. Every input row produces an output row, regardless of its id. No
    shuffle is required.
    """
    tokenizer = Tokenizer(model)

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = tokenizer.encode(batch["text"])
        round_trip = pc.equal(tokenizer.decode(ids), batch["text"].cast(pa.string()))
        return [batch["doc_id"], ids, ids.value_lengths(), round_trip]

    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    return map_slices(texts, encode_batch, schema, _MAX_SLICE_BYTES)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``text``.

    Control pieces are skipped. A null list decodes to empty text, a null or out-of-range id to the
    unknown piece's symbol, and invalid UTF-8 bytes to the replacement character.
    """
    tokenizer = Tokenizer(model)
    rows = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<long>")
    )
    return map_slices(
        rows,
        lambda batch: [batch["doc_id"], tokenizer.decode(batch["token_ids"])],
        "doc_id long, text string",
    )


class Tokenizer:
    """An array-backed model for vectorized encoding and decoding of Arrow columns."""

    def __init__(self, model: PieceModel):
        surfaces = [_decode_piece(piece) for piece in model.pieces]
        kinds = np.array([piece.kind for piece in model.pieces])
        trie_ids = np.flatnonzero(
            np.isin(kinds, [piece_model.NORMAL, piece_model.USER_DEFINED])
        )
        self._trie = DoubleArrayTrie({surfaces[id_]: id_ for id_ in trie_ids})
        self._surfaces = Texts.of(pa.array(surfaces, pa.binary()))
        self._prefix = " " if model.dummy_prefix else ""
        self._words_apart = not any(
            b" " in surfaces[id_].lstrip(b" ") for id_ in trie_ids
        )
        self._unknown = int(np.flatnonzero(kinds == piece_model.UNKNOWN)[0])
        byte_to_id = {
            surfaces[id_][0]: id_ for id_ in np.flatnonzero(kinds == piece_model.BYTE)
        }
        self._byte_ids = (
            np.array([byte_to_id[byte] for byte in range(256)]) if byte_to_id else None
        )
        scores = np.array([piece.score for piece in model.pieces])
        # Append the out-of-vocabulary score last, so that _NO_PIECE (-1) indexes it.
        self._scores = np.append(
            scores, scores[trie_ids].min(initial=0) - _UNKNOWN_PENALTY
        )

    def encode(self, column: pa.Array) -> pa.ListArray:
        column = column.cast(pa.string()).fill_null("")
        prefixes = pc.if_else(pc.equal(column, ""), "", self._prefix)
        texts = Texts.of(pc.binary_join_element_wise(prefixes, column, ""))
        word_bounds = self._word_bounds(texts)
        words = Texts(texts.data, word_bounds).to_arrow().dictionary_encode()
        ids, bounds = self._segment(Texts.of(words.dictionary))
        word_indices = words.indices.to_numpy()
        counts = np.diff(bounds)[word_indices]
        text_bounds = lengths_to_offsets(counts)[
            np.searchsorted(word_bounds, texts.bounds)
        ]
        return to_list_array(
            ids[concat_ranges(bounds[word_indices], counts)], text_bounds
        )

    def decode(self, column: pa.ListArray) -> pa.StringArray:
        ids = column.flatten().fill_null(self._unknown).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids >= len(self._surfaces))] = self._unknown
        pieces = Texts.of(self._surfaces.to_arrow().take(ids))
        bounds = pieces.bounds[
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = (
            pieces.data[a:b].decode(errors="replace")
            for a, b in zip(bounds, bounds[1:])
        )
        return pa.array(
            [text.removeprefix(self._prefix) for text in texts], pa.string()
        )

    def _word_bounds(self, texts: Texts) -> np.ndarray:
        """Return text boundaries, plus the start of each run of spaces if no piece spans words."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._words_apart:
            is_space = texts.octets == _SPACE
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _segment(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's best segmentation as a flat array of token ids with offsets."""
        starts, ends, pieces = self._lattice(words)
        path = _viterbi_path(starts, ends, self._scores[pieces], len(words.data))
        id_by_position = np.full(len(words.data), _NO_PIECE, np.int32)
        id_by_position[starts[path]] = pieces[path]
        oov_edges = path[pieces[path] == _NO_PIECE]
        if self._byte_ids is None:
            id_by_position[starts[oov_edges]] = self._unknown
        else:
            positions = concat_ranges(
                starts[oov_edges], ends[oov_edges] - starts[oov_edges]
            )
            id_by_position[positions] = self._byte_ids[words.octets[positions]]
        positions = np.flatnonzero(id_by_position != _NO_PIECE)
        return id_by_position[positions], np.searchsorted(positions, words.bounds)

    def _lattice(self, words: Texts) -> list[np.ndarray]:
        """Return the start, end and id of every matching piece and out-of-vocabulary character."""
        starts = np.flatnonzero(words.octets & 0xC0 != 0x80)
        character_end = np.zeros(len(words.data), np.int64)
        character_end[starts] = np.append(starts, len(words.data))[1:]
        limits = np.repeat(words.bounds[1:], np.diff(words.bounds))[starts]
        edges = list(self._trie.matches(words.octets, starts, limits))
        for edge_starts, edge_ends, _ in edges:
            character_end[edge_starts[character_end[edge_starts] == edge_ends]] = 0
        oov_starts = np.flatnonzero(character_end)
        oov_edges = (
            oov_starts,
            character_end[oov_starts],
            np.full(len(oov_starts), _NO_PIECE),
        )
        return [np.concatenate(parts) for parts in zip(oov_edges, *edges)]


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edges of the best path from 0 to ``size``; ties go to the last edge into a node.

    Every path visits the cut nodes, which no edge spans. The segments between cut nodes are
    searched in parallel, in as many steps as the longest segment has characters.
    """
    max_ends = np.zeros(size + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    nodes = np.arange(size + 1)
    is_cut = np.maximum.accumulate(max_ends) <= nodes
    steps = ends - np.maximum.accumulate(nodes * is_cut)[starts]
    order = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )
    # Map the start of every segment to node 0, whose score stays zero.
    sources = (nodes * ~is_cut)[starts[order]]
    targets = ends[order]
    weights = scores[order]
    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    best_scores[0] = 0
    bounds = [*find_run_starts(steps[order]).tolist(), len(order)]
    for step in map(slice, bounds, bounds[1:]):
        totals = best_scores[sources[step]] + weights[step]
        step_targets = targets[step]
        np.maximum.at(best_scores, step_targets, totals)
        np.maximum.at(
            backpointers,
            step_targets,
            order[step] * (totals == best_scores[step_targets]),
        )
    on_path = np.zeros(len(starts), bool)
    frontier = np.flatnonzero(is_cut)[1:]
    while len(frontier):
        edges = backpointers[frontier]
        on_path[edges] = True
        frontier = starts[edges]
        frontier = frontier[~is_cut[frontier]]
    return np.flatnonzero(on_path)


def _decode_piece(piece: Piece) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.kind == piece_model.BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    if piece.kind == piece_model.UNKNOWN:
        return _UNKNOWN_SURFACE.encode()
    if piece.kind == piece_model.CONTROL:
        return b""
    return piece.text.replace(piece_model.SPACE_MARKER, " ").encode()
