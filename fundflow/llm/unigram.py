"""SentencePiece encoding and decoding with the Unigram model: Kudo, "Subword Regularization" (2018).

Text is segmented into the pieces that maximize the total log score. No normalization is applied and
out-of-vocabulary characters use byte fallback, so encoding is lossless.
"""

import os
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fundflow.llm import arrays
from fundflow.llm.documents import unwrap_struct, wrap_in_struct, or_empty
from fundflow.llm.trie import DoubleArrayTrie
from fundflow.session import add_package_to_pythonpath

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and the penalty it subtracts from the minimum score for unknown characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# Limits the broadcast vocabulary to about 100 MB.
MAX_VOCABULARY_BYTES = 4 * 2**20


class Vocabulary:
    """Pieces and log scores keyed by token id, plus 256 byte fallback ids. Other ids decode to an empty string."""

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        # Pieces match literal spaces, so a whitespace marker in the input is treated as an ordinary character.
        id_to_bytes = {
            token_id: piece.replace(SPACE_MARKER, " ").encode()
            for token_id, (piece, _) in pieces.items()
        }
        if (
            len(byte_ids) != 256
            or not 0 < sum(map(len, id_to_bytes.values())) <= MAX_VOCABULARY_BYTES
        ):
            raise ValueError(
                f"A vocabulary needs byte fallback and 1 to {MAX_VOCABULARY_BYTES} bytes of pieces"
            )
        self._trie = DoubleArrayTrie(
            {piece_bytes: token_id for token_id, piece_bytes in id_to_bytes.items()}
        )
        self._spans_words = any(
            b" " in piece_bytes.lstrip(b" ") for piece_bytes in id_to_bytes.values()
        )
        self._byte_ids = np.array(byte_ids)
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )
        self._scores = np.zeros(len(self._spellings))
        self._scores[list(pieces)] = [score for _, score in pieces.values()]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a SentencePiece model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        BPE models store integer ranks as scores. These are converted to log probabilities using Zipf's
        law, so the model's pieces and ids are preserved but its merge order is not followed.
        """
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        token_ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in token_ids])
        if (scores % 1 == 0).all():
            zipf_weights = 1 / np.arange(1, len(token_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        byte_ids = sorted(
            filter(model.is_byte, range(len(model))), key=model.id_to_piece
        )
        return cls(
            {i: (model.id_to_piece(i), score) for i, score in zip(token_ids, scores)},
            byte_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, prepending a space to non-empty texts. Each distinct word is tokenized once."""
        data, offsets = arrays.to_utf8_buffer(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], 0x20)
        offsets = offsets + arrays.offsets(is_non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.from_utf8_buffer(data, word_offsets).dictionary_encode()
        encoded = self._best_paths(*arrays.to_utf8_buffer(words.dictionary)).take(
            words.indices
        )
        return arrays.to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 bytes become replacement characters."""
        empty_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        data, token_offsets = arrays.to_utf8_buffer(
            self._spellings.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        text_offsets = token_offsets[
            arrays.offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = arrays.from_utf8_buffer(data, text_offsets).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts],
            pa.string(),
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the starts, ends, ids and scores of all matching pieces, with byte fallback for unknown characters."""
        starts, ends, ids = self._trie.find_all(data, offsets)
        is_lead_byte = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_lead_byte)
        has_piece = np.zeros(len(data) + 1, bool)
        has_piece[
            char_indices[starts[char_indices[starts] == char_indices[ends - 1]]]
        ] = True
        unknown = np.flatnonzero(~has_piece[char_indices])
        fallback = (
            unknown,
            unknown + 1,
            self._byte_ids[data[unknown]],
            is_lead_byte[unknown] * (self._scores.min() - UNKNOWN_PENALTY),
        )
        return [
            np.concatenate(pair)
            for pair in zip((starts, ends, ids, self._scores[ids]), fallback)
        ]

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Run Viterbi search, vectorized over the independent segments between positions that no piece crosses."""
        starts, ends, ids, scores = self._lattice(data, offsets)
        positions = np.arange(len(data) + 1)
        n_crossing = np.cumsum(
            np.bincount(starts + 1, None, len(positions))
            - np.bincount(ends, None, len(positions))
        )
        depths = positions - np.maximum.accumulate(
            np.where(n_crossing == 0, positions, 0)
        )

        best_scores = np.full(len(positions), -np.inf)
        backpointers = np.zeros(len(positions), np.int64)
        by_depth = np.argsort(depths[starts], kind="stable")
        for step, (low, high) in enumerate(
            pairwise(arrays.find_run_offsets(depths[starts[by_depth]]))
        ):
            edges = by_depth[low:high]
            path_scores = scores[edges] + (best_scores[starts[edges]] if step else 0)
            is_better = path_scores > best_scores[ends[edges]]
            edges = edges[is_better]
            best_scores[ends[edges]], backpointers[ends[edges]] = (
                path_scores[is_better],
                edges,
            )

        is_piece_end = np.zeros(len(positions), bool)
        frontier = np.flatnonzero(depths == 0)[1:]
        while len(frontier):
            is_piece_end[frontier] = True
            frontier = starts[backpointers[frontier]]
            frontier = frontier[depths[frontier] > 0]
        return arrays.to_list_array(
            ids[backpointers[is_piece_end]].astype(np.int32),
            np.cumsum(is_piece_end)[offsets],
        )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, overwriting any existing columns with those names.

    With ``verify``, each task also decodes its ids, and ``round_trips`` flags whether they match the input.

    Null or empty text yields no tokens, and long text is never truncated. Ties between segmentations are
    broken in favor of the longer last piece. Rows are encoded independently without a shuffle, so null
    ids and duplicate rows pass through. Empty input returns no rows.
    """
    add_package_to_pythonpath(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        round_trips = (
            pc.equal(broadcast_vocab.value.decode(ids), texts)
            if verify
            else pa.nulls(len(texts), pa.bool_())
        )
        return pa.StructArray.from_arrays(
            [ids, round_trips], ["token_ids", "round_trips"]
        )

    @F.arrow_udf("struct<token_ids: array<int>, round_trips: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode_chunk(chunk)
                for chunk in _iter_chunks(texts, pc.binary_length(texts))
            ]
        )

    encoded = wrap_in_struct(docs).withColumn("encoded", encode(or_empty("doc.text")))
    with_counts = encoded.selectExpr(
        "doc", "encoded.*", "bigint(size(encoded.token_ids)) AS n_tokens"
    )
    return unwrap_struct(
        with_counts, "token_ids", "n_tokens", *(["round_trips"] if verify else [])
    )


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null lists, null ids and unknown ids decode to empty strings."""
    add_package_to_pythonpath(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_vocab.value.decode(chunk)
                for chunk in _iter_chunks(id_lists, id_lists.value_lengths())
            ]
        )

    return unwrap_struct(
        wrap_in_struct(docs).withColumn("decoded", decode("doc.token_ids")), "decoded"
    )


def _iter_chunks(values: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    for start, end in arrays.chunk_spans(
        sizes.fill_null(0).to_numpy(), 2 * arrays.CHUNK_BYTES
    ):
        yield values[start:end]
