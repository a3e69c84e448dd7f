"""Distributed substring deduplication that co-locates passages which may share a window of words or bytes.

A window's anchor is its minimizer: the n-gram of units (words or bytes) with the smallest hash. Identical
windows have identical anchors, so comparing text only within an anchor misses no duplicates. Consecutive
windows usually share an anchor and form one passage. The distinct passages of an anchor form a shard.

Documents are shuffled once into blocks of a few megabytes, and anchors are hash-partitioned into buckets:

1. Buckets count the anchors and report the shared ones to the blocks.
2. Blocks emit the passages for those anchors. Passages are deduplicated before and after the shuffle.
3. Buckets run the caller's matcher on each shard and report duplicate windows to the blocks.
4. Blocks remove those windows.

Passages with a skewed anchor are repartitioned by window hash, so shard size does not grow with the corpus.
Hashes are used only for partitioning. Duplicates are always confirmed by comparing the text itself.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm import arrays
from fundflow.llm.documents import select_id_and_text
from fundflow.session import add_package_to_pythonpath

BLOCK_BYTES = 2 * 2**20
MAX_SHARD_PASSAGES = 1024

_BLOCKS_PER_BUCKET = 4
_LOW_BITS = 2**32 - 1

# Each row batches all records sent from one block to one bucket, or vice versa.
_ANCHOR_COUNTS_SCHEMA = "to long, sender long, anchor array<int>, n_passages array<int>"
_SHARED_ANCHORS_SCHEMA = (
    "to long, sender long, anchor array<int>, is_crowded array<boolean>"
)
_PASSAGES_SCHEMA = """to long, sender long, anchor array<int>, doc_id array<long>, start array<int>, n_windows array<int>,
    n_bytes array<int>, texts binary"""
_REPEATS_SCHEMA = "to long, sender long, start array<int>, n_windows array<int>"
_RESULT_SCHEMA = "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


class Shards(NamedTuple):
    """Distinct passages, stored contiguously by shard and ordered by first occurrence within each shard."""

    texts: list[bytes]
    doc_ids: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class RepeatRule:
    """Duplicate detection settings. ``matcher`` returns a duplicate flag for every window of every passage."""

    window: int
    anchor: int
    by_words: bool
    within_documents: bool
    matcher: Callable[[Shards, int], np.ndarray]
    max_shard_passages: int = MAX_SHARD_PASSAGES


def remove_repeated_spans(docs: DataFrame, rule: RepeatRule) -> DataFrame:
    """Remove duplicate spans from each document.

    Return ``doc_id``, ``n_units``, ``n_removed``, the removed ``spans`` (in units) and the ``kept`` bytes per row.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    add_package_to_pythonpath(spark)
    n_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text") + 8))).first()[0]
    n_blocks = max(
        math.ceil(n_bytes / BLOCK_BYTES), spark.sparkContext.defaultParallelism
    )
    stages = _DeduplicationStages(
        rule, n_buckets=math.ceil(n_blocks / _BLOCKS_PER_BUCKET)
    )

    blocks = docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    ).groupBy("block")
    counts = blocks.applyInArrow(
        lambda key, rows: stages.count(key, rows), _ANCHOR_COUNTS_SCHEMA
    ).groupBy("to")
    shared = counts.applyInArrow(
        lambda key, rows: stages.find_shared(key, rows), _SHARED_ANCHORS_SCHEMA
    ).groupBy("to")
    passages = blocks.cogroup(shared).applyInArrow(
        lambda key, left, right: stages.send(key, left, right), _PASSAGES_SCHEMA
    )
    duplicates = (
        passages.groupBy("to")
        .applyInArrow(lambda key, rows: stages.match(key, rows), _REPEATS_SCHEMA)
        .groupBy("to")
    )
    return blocks.cogroup(duplicates).applyInArrow(
        lambda left, right: stages.cut(left, right), _RESULT_SCHEMA
    )


class _DocumentBlock:
    """A block's documents concatenated into one sequence of units, in a deterministic order across stages and retries."""

    def __init__(self, docs: pa.Table, rule: RepeatRule):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.rule, self.given_ids = rule, docs["doc_id"]
        self.doc_ids = self.given_ids.fill_null(2**63 - 1).to_numpy()
        self.data, self.byte_bounds = arrays.to_utf8_buffer(
            docs["text"].combine_chunks()
        )
        self.bounds = self.byte_bounds
        if rule.by_words:
            self.word_starts, self.word_ends, self.bounds = arrays.find_word_spans(
                self.data, self.byte_bounds
            )

    def hashes(self) -> arrays.SpanHasher:
        byte_hasher = arrays.SpanHasher(self.data)
        return (
            arrays.SpanHasher(byte_hasher.between(self.word_starts, self.word_ends))
            if self.rule.by_words
            else byte_hasher
        )

    def passages(
        self, hasher: arrays.SpanHasher
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's start offset in units, window count and anchor hash."""
        ngram_hashes = hasher.sliding(self.rule.anchor)
        indexed_hashes = ngram_hashes << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minimizers = arrays.sliding_min(
            indexed_hashes, self.rule.window - self.rule.anchor + 1
        )
        anchor_pos = np.empty(self.bounds[-1], np.int32)
        anchor_pos[: len(minimizers)] = minimizers.astype(np.int32)
        anchor_pos[
            arrays.find_incomplete_window_starts(self.bounds, self.rule.window)
        ] = -1
        offsets = arrays.find_run_offsets(anchor_pos)
        anchor_pos = anchor_pos[offsets[:-1]]
        return (
            offsets[:-1][anchor_pos >= 0],
            np.diff(offsets)[anchor_pos >= 0],
            arrays.mix64(ngram_hashes[anchor_pos[anchor_pos >= 0]]),
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            (self.word_starts[starts], self.word_ends[ends - 1])
            if self.rule.by_words
            else (starts, ends)
        )


@dataclass(frozen=True)
class _DeduplicationStages:
    """Executor-side stages. A shard key packs an anchor's bucket (high 32 bits) and hash (low 32 bits)."""

    rule: RepeatRule
    n_buckets: int

    def count(self, key: tuple, docs: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs, self.rule)
        hasher = block.hashes()
        starts, n_windows, anchors = block.passages(hasher)
        passage_hashes = hasher.between(
            starts, starts + n_windows + self.rule.window - 1
        )
        occurrence_ids = starts if self.rule.within_documents else block.owners(starts)
        shard_keys, codes = np.unique(self._addresses(anchors), return_inverse=True)
        # Identical passages are sent only once, but their anchor must still count as shared.
        n_passages = np.maximum(
            _count_distinct(codes, passage_hashes),
            np.minimum(_count_distinct(codes, occurrence_ids), 2),
        )
        return _pack(
            key,
            shard_keys >> 32,
            anchor=shard_keys.astype(np.int32),
            n_passages=n_passages.astype(np.int32),
        )

    def find_shared(self, key: tuple, anchor_counts: pa.Table) -> pa.Table:
        senders, anchors, n_passages = _unpack(anchor_counts, "anchor", "n_passages")
        codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, n_passages)[codes]
        is_shared = totals > 1
        is_skewed = totals > self.rule.max_shard_passages
        return _pack(
            key,
            senders[is_shared],
            anchor=anchors[is_shared],
            is_crowded=is_skewed[is_shared],
        )

    def send(self, key: tuple, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs, self.rule)
        starts, n_windows, shard_keys = self._shared_passages(block, shared_anchors)
        doc_ids = block.doc_ids[block.owners(starts)]
        data = block.data.tobytes()
        byte_starts, byte_ends = block.byte_spans(
            starts, starts + n_windows + self.rule.window - 1
        )
        texts = pa.array(
            [
                data[start:end]
                for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
            ],
            pa.binary(),
        )
        _, is_duplicate = self._merge_equal(texts, doc_ids)

        # Duplicates within the block are resolved here. Forward them without text via an anchor-independent bucket.
        resolved_starts, resolved_lengths = _merge_runs(
            starts[is_duplicate], n_windows[is_duplicate]
        )
        passthrough_keys = np.full(
            len(resolved_starts), key[0].as_py() % self.n_buckets << 32
        )
        shard_keys = np.concatenate([shard_keys[~is_duplicate], passthrough_keys])
        return _pack(
            key,
            shard_keys >> 32,
            texts=pa.concat_arrays(
                [texts.filter(~is_duplicate), pa.repeat(b"", len(resolved_starts))]
            ),
            anchor=shard_keys.astype(np.int32),
            doc_id=np.concatenate(
                [doc_ids[~is_duplicate], np.zeros_like(resolved_starts)]
            ),
            start=np.concatenate([starts[~is_duplicate], resolved_starts]).astype(
                np.int32
            ),
            n_windows=np.concatenate(
                [n_windows[~is_duplicate], resolved_lengths]
            ).astype(np.int32),
        )

    def match(self, key: tuple, passages: pa.Table) -> pa.Table:
        senders, anchors, doc_ids, starts, n_windows, n_bytes = _unpack(
            passages, "anchor", "doc_id", "start", "n_windows", "n_bytes"
        )
        positions = senders << 32 | starts
        is_full_duplicate = n_bytes == 0
        rows = np.lexsort((starts, doc_ids, anchors))
        rows = rows[~is_full_duplicate[rows]]
        texts = _unpack_texts(passages, n_bytes).take(rows)
        first_indices, is_duplicate = self._merge_equal(texts, doc_ids[rows])
        is_full_duplicate[rows[is_duplicate]] = True

        # Skip single-passage shards, which have nothing to compare.
        distinct_indices = np.flatnonzero(first_indices == np.arange(len(rows)))
        sizes = np.diff(arrays.find_run_offsets(anchors[rows[distinct_indices]]))
        candidates = distinct_indices[np.repeat(sizes > 1, sizes)]
        shards = Shards(
            texts.take(candidates).to_pylist(),
            doc_ids[rows[candidates]],
            arrays.offsets(sizes[sizes > 1]),
        )
        match_mask = self.rule.matcher(shards, self.rule.window)

        mask_offsets = np.full(len(rows), -1)
        mask_offsets[candidates] = arrays.offsets(n_windows[rows[candidates]])[:-1]
        is_checked = ~is_duplicate & (mask_offsets[first_indices] >= 0)
        checked_rows = rows[is_checked]
        windows = arrays.concat_ranges(positions[checked_rows], n_windows[checked_rows])
        windows = windows[
            match_mask[
                arrays.concat_ranges(
                    mask_offsets[first_indices[is_checked]], n_windows[checked_rows]
                )
            ]
        ]
        positions, lengths = _merge_runs(
            np.concatenate([positions[is_full_duplicate], windows]),
            np.concatenate([n_windows[is_full_duplicate], np.ones_like(windows)]),
        )
        return _pack(
            key,
            positions >> 32,
            start=positions.astype(np.int32),
            n_windows=lengths.astype(np.int32),
        )

    def cut(self, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs, self.rule)
        _, starts, n_windows = _unpack(duplicates, "start", "n_windows")
        # Add one unit of padding between documents so that spans never merge across document boundaries.
        padded_offsets = block.bounds + np.arange(len(block.bounds))
        starts, lengths = _merge_runs(
            starts + block.owners(starts), n_windows + self.rule.window - 1
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        doc_indices = np.repeat(np.arange(len(block.doc_ids)), np.diff(span_offsets))
        local_starts = starts - padded_offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [local_starts, local_starts + lengths], ["start", "end"]
        )

        byte_starts, byte_ends = block.byte_spans(
            starts - doc_indices, starts - doc_indices + lengths
        )
        kept_bytes = np.delete(
            block.data, arrays.concat_ranges(byte_starts, byte_ends - byte_starts)
        )
        return pa.table(
            {
                "doc_id": block.given_ids,
                "n_units": np.diff(block.bounds),
                "n_removed": np.diff(arrays.offsets(lengths)[span_offsets]),
                "spans": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.from_utf8_buffer(
                    kept_bytes,
                    block.byte_bounds
                    - arrays.offsets(byte_ends - byte_starts)[span_offsets],
                ),
            }
        )

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) % self.n_buckets << 32 | hashes & _LOW_BITS).view(
            np.int64
        )

    def _shared_passages(
        self, block: _DocumentBlock, shared_anchors: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and shard key of each passage to send, in block order."""
        buckets, anchors, is_skewed = _unpack(shared_anchors, "anchor", "is_crowded")
        reported_keys = buckets << 32 | anchors.view(np.uint32)
        hasher = block.hashes()
        starts, n_windows, anchors = block.passages(hasher)
        shard_keys = self._addresses(anchors)
        unsplit = np.isin(shard_keys, reported_keys[~is_skewed])
        split = np.isin(shard_keys, reported_keys[is_skewed])
        windows = arrays.concat_ranges(starts[split], n_windows[split])
        window_keys = self._addresses(
            hasher.between(windows, windows + self.rule.window)
        )
        passages = np.hstack(
            [
                [starts[unsplit], n_windows[unsplit], shard_keys[unsplit]],
                [windows, np.ones_like(windows), window_keys],
            ]
        )
        return tuple(passages[:, np.argsort(passages[0], kind="stable")])

    def _merge_equal(
        self, texts: pa.Array, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's first-occurrence index and duplicate flag. Passages must be in corpus order."""
        codes = texts.dictionary_encode().indices.to_numpy()
        first_indices = arrays.find_run_offsets(np.maximum.accumulate(codes))[codes]
        ranks = np.arange(len(codes)) if self.rule.within_documents else doc_ids
        return first_indices, ranks[first_indices] < ranks


def _count_distinct(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count distinct values per code, comparing only the low 32 bits of each value."""
    pairs = np.sort(codes << 32 | values.astype(np.uint32))
    return np.bincount(pairs[arrays.find_run_offsets(pairs)[:-1]] >> 32)


def _merge_runs(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals and return their starts and lengths, sorted by start."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]] - starts[is_gap[:-1]]


def _pack(
    key: tuple,
    destinations: np.ndarray,
    texts: pa.Array | None = None,
    **columns: np.ndarray
) -> pa.Table:
    """Pack records into one row of arrays per destination. Texts overlap, so they compress well together."""
    order = np.argsort(destinations, kind="stable")
    offsets = arrays.find_run_offsets(destinations[order])
    packed = {
        "to": destinations[order[offsets[:-1]]],
        "sender": pa.repeat(key[0], len(offsets) - 1),
    }
    packed |= {
        name: arrays.to_list_array(values[order], offsets)
        for name, values in columns.items()
    }
    if texts is not None:
        data, byte_offsets = arrays.to_utf8_buffer(texts.take(order))
        compressed = [
            pa.compress(data[start:end], "zstd", asbytes=True)
            for start, end in pairwise(byte_offsets[offsets])
        ]
        packed["n_bytes"] = arrays.to_list_array(
            np.diff(byte_offsets).astype(np.int32), offsets
        )
        packed["texts"] = pa.array(compressed, pa.binary())
    return pa.table(packed)


def _unpack(packed: pa.Table, *column_names: str) -> list[np.ndarray]:
    """Flatten packed rows, returning each record's sender followed by the requested columns."""
    columns = [packed[name].combine_chunks() for name in column_names]
    senders = np.repeat(
        packed["sender"].to_numpy(), columns[0].value_lengths().to_numpy()
    )
    return [
        senders,
        *[column.flatten().to_numpy(zero_copy_only=False) for column in columns],
    ]


def _unpack_texts(packed: pa.Table, n_bytes: np.ndarray) -> pa.Array:
    byte_offsets = arrays.offsets(n_bytes)
    sizes = np.diff(
        byte_offsets[
            arrays.offsets(
                packed["n_bytes"].combine_chunks().value_lengths().to_numpy()
            )
        ]
    )
    data = b"".join(
        pa.decompress(part, size, "zstd")
        for part, size in zip(packed["texts"].to_pylist(), sizes)
    )
    return arrays.from_utf8_buffer(np.frombuffer(data, np.uint8), byte_offsets)
