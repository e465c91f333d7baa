"""Exact substring deduplication across documents, using sharded suffix arrays.

Identical byte windows must be routed to the same shard. Each window has an anchor (a minimizer):
the minimum hash over its substrings of about half its length. Identical windows have the same
anchor, so a window whose anchor occurs in no other document is unique. All other windows are
partitioned by their anchor's first occurrence. Adjacent windows usually go to the same shard and
are shuffled as one text segment. Each shard sorts the suffixes of its segments and finds repeats
from their longest common prefixes (LCP).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm import arrays
from orderloom.llm.frames import choose_partition_count
from orderloom.llm.induced_sort import iter_sorted_suffixes
from orderloom.llm.spill import Spool, Workspace
from orderloom.llm.tally import ChunkedCorpus, KeyCounts

# Corpus bytes per shard; a shard receives only the portion that may be duplicated.
SHARD_BYTES = 16 << 20
# Anchors that first occur in the same 2**9-byte range are routed to the same shard.
PLACE_BITS = 9
STRETCH_WINDOWS = 2048
# Above this anchor frequency, each window is partitioned by its own hash to avoid skew.
HOT_ANCHOR = 1 << 14
# This byte never occurs in valid UTF-8.
SEPARATOR = 0xFF

# ``start`` and ``stop`` are byte offsets from the beginning of a chunk's first text.
REPEATS = pa.schema({"chunk": pa.int32(), "start": pa.int64(), "stop": pa.int64()})
# Text segments sent to the shards. A segment with null text is already known to be a repeat.
STRETCHES = pa.schema(
    [*REPEATS, ("doc_id", pa.int64()), ("text", pa.binary()), ("shard", "int32")]
)
ORIGIN = np.dtype([("chunk", "i4"), ("shift", "i8"), ("doc_id", "i8")])
SPAN = pa.struct({"start": pa.int64(), "stop": pa.int64()})
RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(SPAN),
        "kept": pa.binary(),
    }
)


class Anchors(NamedTuple):
    """Runs of consecutive windows sharing an anchor: hash, row, start offset and window count."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @property
    def places(self) -> np.ndarray:
        return self.starts >> PLACE_BITS


def remove_repeats(
    docs: DataFrame, length: int = 50, space: Workspace = Workspace()
) -> DataFrame:
    """Remove every ``length``-byte window of ``text`` that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Matching uses
    the original input, so overlapping matches count; repeats within one document are kept. Returns,
    per row, ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (zero-based, end exclusive) and
    the ``kept`` bytes, which may contain a partial character at a span boundary.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other,
    and rows with a null id are kept intact and excluded from matching. Other columns are ignored,
    and empty input produces empty output.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    corpus = ChunkedCorpus.of(docs)
    n_shards = choose_partition_count(docs.sparkSession, corpus.n_bytes, SHARD_BYTES)
    build_segments = partial(_build_segments, length=length, n_shards=n_shards)
    repeats_df = (
        corpus.with_tally(
            partial(_find_anchors, length=length), build_segments, STRETCHES
        )
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("text", "doc_id")
        .mapInArrow(
            partial(_search_shard, length=length, space=space),
            from_arrow_schema(REPEATS),
        )
    )
    return corpus.revisit(repeats_df, _remove_repeated_spans, RESULT)


def _find_anchors(chunk: pa.RecordBatch, length: int) -> Anchors:
    data, offsets = arrays.to_byte_buffer(chunk["text"])
    n_windows = max(0, len(data) - length + 1)
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[window_ends] = True
    hashes = [np.empty(0, np.uint64)]
    for block in Workspace().blocks(n_windows):
        minimizers = _window_minimizers(
            data[block.start : block.stop + length - 1], length
        )
        is_start[block.start] = True
        is_start[block][1:] |= minimizers[1:] != minimizers[:-1]
        hashes.append(minimizers[is_start[block]])
    starts = np.flatnonzero(is_start[:n_windows])
    rows = np.searchsorted(offsets, starts, "right") - 1
    has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    is_valid = (starts < window_ends[rows]) & has_id[rows]
    hashes = arrays.mix_hash64(np.concatenate(hashes))
    counts = np.diff(starts, append=n_windows)
    return Anchors(hashes[is_valid], rows[is_valid], starts[is_valid], counts[is_valid])


def _window_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor (minimum substring hash) of every window."""
    words64 = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    width = 8 * max(1, length // 16)
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for shift in range(0, width, 8):
        hashes += words64[shift : shift + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    covered = 1
    while step := min(covered, length - width + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _build_segments(
    chunk: pa.RecordBatch,
    anchors: Anchors,
    tally: KeyCounts,
    length: int,
    n_shards: int,
) -> pa.Table:
    """Build the segments a chunk sends to the shards, resolving in-chunk duplicates locally."""
    data, offsets = arrays.to_byte_buffer(chunk["text"])
    data, repeats = data.tobytes(), []

    def build_deduped_batch(
        starts: np.ndarray, counts: np.ndarray, shard_keys: np.ndarray
    ) -> pa.RecordBatch:
        stops = starts + counts + length - 1
        doc_ids = chunk["doc_id"].take(np.searchsorted(offsets, starts, "right") - 1)
        texts = [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        chunk_ids = pa.repeat(chunk["chunk"][0], len(starts))
        shards = shard_keys % n_shards
        batch = pa.record_batch(
            [chunk_ids, starts, stops, doc_ids, texts, shards], schema=STRETCHES
        )
        is_duplicate = _duplicate_segment_mask(batch)
        repeats.append(batch.select(REPEATS.names).filter(is_duplicate))
        return batch.filter(~is_duplicate)

    is_hot = tally.counts > HOT_ANCHOR
    non_hot = np.flatnonzero((tally.counts > 1) & ~is_hot)
    starts, counts, owners = (
        anchors.starts[non_hot],
        anchors.counts[non_hot],
        tally.owners[non_hot],
    )
    run_starts = arrays.run_starts(
        owners, starts - arrays.lengths_to_offsets(counts)[:-1]
    )
    starts, counts, run_ids = _split_runs(
        starts[run_starts], np.add.reduceat(counts, run_starts), STRETCH_WINDOWS
    )
    outgoing = [
        build_deduped_batch(
            starts, counts, arrays.mix_hash64(owners[run_starts][run_ids])
        )
    ]

    hot_segments = build_deduped_batch(
        anchors.starts[is_hot], anchors.counts[is_hot], anchors.hashes[is_hot]
    )
    starts, stops = hot_segments["start"].to_numpy(), hot_segments["stop"].to_numpy()
    windows = arrays.concat_ranges(starts, stops - starts - length + 1)
    for block in Workspace().blocks(len(windows)):
        starts = windows[block]
        hashes = [
            xxhash.xxh3_64_intdigest(data[start : start + length])
            for start in starts.tolist()
        ]
        outgoing.append(
            build_deduped_batch(
                starts, np.ones_like(starts), np.array(hashes, np.uint64)
            )
        )

    starts, stops = _merge_spans(pa.Table.from_batches(repeats))
    chunk_ids = np.full(len(starts), chunk["chunk"][0].as_py())
    nulls = [None] * len(starts)
    known_repeats = [chunk_ids, starts, stops, nulls, nulls, chunk_ids % n_shards]
    return pa.Table.from_batches(
        [*outgoing, pa.record_batch(known_repeats, schema=STRETCHES)]
    )


def _split_runs(
    starts: np.ndarray, counts: np.ndarray, max_count: int
) -> tuple[np.ndarray, ...]:
    """Split runs into parts of at most ``max_count``; return their starts, counts and run ids."""
    n_parts = -(-counts // max_count)
    run_ids = np.repeat(np.arange(len(n_parts)), n_parts)
    offsets = max_count * arrays.concat_ranges(np.zeros_like(n_parts), n_parts)
    return (
        starts[run_ids] + offsets,
        np.minimum(counts[run_ids] - offsets, max_count),
        run_ids,
    )


def _duplicate_segment_mask(segments: pa.RecordBatch) -> np.ndarray:
    """Flag segments identical to one with a smaller ``doc_id``. All their windows are repeats."""
    codes = segments["text"].dictionary_encode().indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _merge_spans(spans: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Adjacent spans stay separate, as they may be in different texts."""
    starts = np.sort(spans["start"].to_numpy())
    stops = np.sort(spans["stop"].to_numpy())
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] >= stops[:-1]
    return starts[is_first], stops[np.roll(is_first, -1)]


def _search_shard(
    batches: Iterable[pa.RecordBatch], length: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    text = Spool(space, np.uint8)
    origins = Spool(space, ORIGIN)
    # For each byte of the text, the segment index if a full window starts there, else -1.
    segment_ids = Spool(space, np.int32)
    n_bytes = n_segments = 0
    for batch in arrays.bounded_batches(batches, "text", space.memory // 8):
        yield batch.select(REPEATS.names).filter(batch["text"].is_null())
        batch = batch.drop_null()
        is_duplicate = _duplicate_segment_mask(batch)
        yield batch.select(REPEATS.names).filter(is_duplicate)
        batch = batch.filter(~is_duplicate)
        data, offsets = arrays.to_byte_buffer(batch["text"])
        row_indices = np.arange(len(batch))
        shifts = batch["start"].to_numpy() - (n_bytes + offsets[:-1] + row_indices)
        origins.append(
            arrays.make_structured_array(
                ORIGIN, batch["chunk"], shifts, batch["doc_id"]
            )
        )
        text.append(np.insert(data, offsets[1:], SEPARATOR))
        labels = np.column_stack([n_segments + row_indices, np.full(len(batch), -1)])
        widths = np.column_stack(
            [np.diff(offsets) - length + 1, np.full(len(batch), length)]
        )
        segment_ids.append(np.repeat(labels.astype(np.int32), widths.ravel()))
        n_bytes = n_bytes + len(data) + len(batch)
        n_segments = n_segments + len(batch)

    segment_ids = segment_ids.finish()
    origins = origins.finish()
    is_repeat = _mark_repeated_windows(
        text.finish(), segment_ids, origins["doc_id"], length, space
    )
    for block in space.blocks(n_bytes):
        edges = block.start + np.flatnonzero(
            np.diff(is_repeat[block], prepend=False, append=False)
        )
        sources = origins[segment_ids[edges[::2]]]
        starts = edges[::2] + sources["shift"]
        stops = edges[1::2] + sources["shift"] + length - 1
        yield pa.record_batch([sources["chunk"].copy(), starts, stops], schema=REPEATS)


def _mark_repeated_windows(
    text: np.ndarray,
    segment_ids: np.ndarray,
    doc_ids: np.ndarray,
    length: int,
    space: Workspace,
) -> np.ndarray:
    """Flag windows also found in an earlier document. Equal windows are adjacent in suffix order."""
    is_repeat = space.zeros(len(text), bool)
    # Windows with the smallest doc_id so far in the last run, which may continue in the next block.
    pending = np.empty(0, np.int64)
    for positions, lcp in iter_sorted_suffixes(text, length, space):
        is_first = lcp < length
        candidates = np.flatnonzero(~is_first | np.append(~is_first[1:], True))
        candidates = candidates[segment_ids[positions[candidates]] >= 0]
        run_ids = np.concatenate(
            [np.zeros_like(pending), np.cumsum(is_first)[candidates]]
        )
        windows = np.concatenate([pending, positions[candidates]])
        window_doc_ids = doc_ids[segment_ids[windows]]
        run_starts = arrays.run_starts(run_ids)
        min_doc_ids = np.minimum.reduceat(window_doc_ids, run_starts)
        is_later = window_doc_ids > np.repeat(
            min_doc_ids, np.diff(run_starts, append=len(run_ids))
        )
        is_repeat[windows[is_later]] = True
        pending = windows[~is_later & (run_ids == np.count_nonzero(is_first))]
    return is_repeat


def _remove_repeated_spans(chunk: pa.RecordBatch, repeats: pa.Table) -> pa.Table:
    data, offsets = arrays.to_byte_buffer(chunk["text"])
    starts, stops = _merge_spans(repeats)
    rows = np.searchsorted(offsets, starts, "right") - 1
    run_starts = arrays.run_starts(
        rows, starts - arrays.lengths_to_offsets(stops - starts)[:-1]
    )
    starts = starts[run_starts]
    stops = np.maximum.reduceat(stops, run_starts)
    rows = rows[run_starts]

    widths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    kept = data[np.repeat(np.arange(len(widths)) % 2 == 0, widths)]
    span_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
    kept_offsets = offsets - arrays.lengths_to_offsets(stops - starts)[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], stops - offsets[rows]], type=SPAN
    )
    removed = pa.ListArray.from_arrays(span_offsets, spans)
    columns = [
        chunk["doc_id"],
        np.diff(offsets),
        removed,
        arrays.from_byte_buffer(kept, kept_offsets),
    ]
    return pa.table(columns, schema=RESULT)
