"""Corpus-wide frequency counts for the keys of each document.

Keys, such as shingle hashes, are larger than their source text, so they are never materialized as
rows. The corpus is hash-partitioned into chunks of a few megabytes. Each chunk sends its distinct
keys to the counting tasks in compressed blocks, then recomputes the keys to read the responses.

No task exchanges blocks with more than ``FAN_OUT`` others. With more chunks than that, keys pass
through relays that merge and split blocks, as in a butterfly network, which keeps blocks large at
any scale. Counts are aggregated at every hop, so even a key in every document causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.arrays import (
    BlockCodec,
    lengths_to_offsets,
    make_structured_array,
    run_starts,
    iter_runs,
    shared_allocator,
)
from orderloom.llm.frames import hash_partition_id, choose_partition_count

CHUNK_BYTES = 6 << 20
FAN_OUT = 1024

MESSAGES = pa.schema({"chunk": pa.int32(), "sender": pa.int32(), "block": pa.binary()})
QUESTION = np.dtype([("gap", "<u8"), ("count", "<u4"), ("owner", "<u8")])
ANSWER = np.dtype([("count", "<u4"), ("owner", "<u8")])


class ChunkKeys(Protocol):
    """A chunk's keys: their 64-bit hashes, row indices and 16-bit location ids."""

    hashes: np.ndarray
    rows: np.ndarray
    places: np.ndarray


class KeyCounts(NamedTuple):
    """Each key's occurrence count and owner, an id for the location of its first occurrence.

    The count is 1 for a key that occurs in no other row, and only then is the owner undefined. About
    one key in several thousand collides with another, so counts can be overestimated but never
    underestimated. Equal keys always get the same result.
    """

    counts: np.ndarray
    owners: np.ndarray

    def take(self, index: np.ndarray) -> KeyCounts:
        return KeyCounts(self.counts[index], self.owners[index])


@dataclass(frozen=True)
class ChunkedCorpus:
    """``doc_id`` and ``text`` grouped by ``chunk``. All steps of a query reuse one corpus shuffle."""

    chunks: GroupedData
    n_bytes: int
    fan_out: int
    hops: int

    @classmethod
    def of(cls, docs: DataFrame) -> ChunkedCorpus:
        texts_df = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
        row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + 16
        n_bytes = texts_df.agg(F.sum(row_bytes)).first()[0] or 0
        min_chunks = choose_partition_count(docs.sparkSession, n_bytes, CHUNK_BYTES)
        hops = max(1, math.ceil(math.log(min_chunks, FAN_OUT)))
        fan_out = math.ceil(min_chunks ** (1 / hops))
        chunked_df = texts_df.withColumn(
            "chunk", hash_partition_id(fan_out**hops, "doc_id", "text")
        )
        return cls(_group_by_chunk(chunked_df, fan_out**hops), n_bytes, fan_out, hops)

    def revisit(
        self,
        side_input: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        out: pa.Schema,
    ) -> DataFrame:
        """Apply ``func`` to each chunk, sorted by id, cogrouped with ``side_input`` on ``chunk``."""

        def process_chunk(chunk: pa.Table, side_rows: pa.Table) -> pa.Table:
            with shared_allocator():
                return func(_sort_chunk(chunk), side_rows)

        side_input = _group_by_chunk(side_input, self.fan_out**self.hops)
        return self.chunks.cogroup(side_input).applyInArrow(
            process_chunk, from_arrow_schema(out)
        )

    def with_tally(
        self,
        extract_keys: Callable[[pa.RecordBatch], ChunkKeys],
        func: Callable[[pa.RecordBatch, ChunkKeys, KeyCounts], pa.Table],
        out: pa.Schema,
    ) -> DataFrame:
        """Apply ``func`` to each chunk, its keys, and their corpus-wide counts."""
        n_chunks = self.fan_out**self.hops
        stride = self.fan_out ** (self.hops - 1)

        def request_counts(table: pa.Table) -> pa.Table:
            with shared_allocator():
                keys = extract_keys(_sort_chunk(table))
                chunk_id = table["chunk"][0].as_py()
            groups = _AddressGroups(_key_addresses(keys.hashes, n_chunks))
            in_one_row = groups.reduce(np.minimum, keys.rows) == groups.reduce(
                np.maximum, keys.rows
            )
            locations = groups.reduce(np.minimum, keys.places.astype(np.uint16))
            local_counts = KeyCounts(
                np.where(in_one_row, 1, groups.sizes),
                locations + np.uint64(chunk_id << 16),
            )
            return _build_count_requests(
                chunk_id, stride, groups.addresses, local_counts
            )

        def apply_with_counts(chunk: pa.RecordBatch, responses: pa.Table) -> pa.Table:
            keys = extract_keys(chunk)
            group_ids = _AddressGroups(_key_addresses(keys.hashes, n_chunks)).groups()
            return func(chunk, keys, _read_count_responses(responses).take(group_ids))

        requests_df = self.chunks.applyInArrow(
            request_counts, from_arrow_schema(MESSAGES)
        )
        return self.revisit(self._answers(requests_df, stride), apply_with_counts, out)

    def _answers(self, requests_df: DataFrame, stride: int) -> DataFrame:
        """Return responses to count requests that are within ``stride`` tasks of their destination."""
        received = _group_by_chunk(requests_df, self.fan_out**self.hops)
        schema = from_arrow_schema(MESSAGES)
        next_stride = stride // self.fan_out

        def count_keys(table: pa.Table) -> pa.Table:
            buffer = _RequestBuffer(table)
            return buffer.reply(buffer.merged())

        def forward_requests(table: pa.Table) -> pa.Table:
            buffer = _RequestBuffer(table)
            return _build_count_requests(
                buffer.me, next_stride, buffer.merge.addresses, buffer.merged()
            )

        if stride == 1:
            return received.applyInArrow(count_keys, schema)
        responses_df = self._answers(
            received.applyInArrow(forward_requests, schema), next_stride
        )
        return received.cogroup(
            _group_by_chunk(responses_df, self.fan_out**self.hops)
        ).applyInArrow(
            lambda table, responses: _RequestBuffer(table).reply(
                _read_count_responses(responses)
            ),
            schema,
        )


class _AddressGroups:
    """Groups equal key addresses, in ascending order."""

    def __init__(self, addresses: np.ndarray) -> None:
        self._order = np.argsort(addresses)
        sorted_addresses = addresses[self._order]
        self._starts = run_starts(sorted_addresses)
        self.addresses = sorted_addresses[self._starts]
        self.sizes = np.diff(self._starts, append=len(sorted_addresses))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values[self._order], self._starts)

    def groups(self) -> np.ndarray:
        """Return the group index of each input address."""
        group_ids = np.empty(len(self._order), np.int32)
        group_ids[self._order] = np.repeat(
            np.arange(len(self.sizes), dtype=np.int32), self.sizes
        )
        return group_ids


class _RequestBuffer:
    """The count requests received by one task."""

    def __init__(self, table: pa.Table) -> None:
        self.me = table["chunk"][0].as_py()
        self._senders = table["sender"]
        self._packer = BlockCodec()
        blocks = [
            self._packer.unpack(block, QUESTION) for block in table["block"].to_pylist()
        ]
        self._ends = lengths_to_offsets([len(block) for block in blocks])[1:-1]
        self._asked = KeyCounts(
            *(np.concatenate([b[name] for b in blocks]) for name in ANSWER.names)
        )
        self.merge = _AddressGroups(
            np.concatenate([np.cumsum(block["gap"]) for block in blocks])
        )

    def merged(self) -> KeyCounts:
        counts = np.minimum(
            self.merge.reduce(np.add, self._asked.counts), np.iinfo(np.uint32).max
        )
        return KeyCounts(
            counts.astype(np.uint32), self.merge.reduce(np.minimum, self._asked.owners)
        )

    def reply(self, totals: KeyCounts) -> pa.Table:
        responses = make_structured_array(
            ANSWER, totals.counts, np.where(totals.counts > 1, totals.owners, 0)
        )
        groups_by_sender = np.split(self.merge.groups(), self._ends)
        blocks = [
            self._packer.pack(responses.take(group_ids))
            for group_ids in groups_by_sender
        ]
        return pa.table(
            [self._senders, [self.me] * len(blocks), blocks], schema=MESSAGES
        )


def _group_by_chunk(rows: DataFrame, n_chunks: int) -> GroupedData:
    return rows.repartitionById(n_chunks, "chunk").groupBy("chunk")


def _sort_chunk(chunk: pa.Table) -> pa.RecordBatch:
    """Sort the rows deterministically, regardless of shuffle order."""
    sorted_chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return pa.concat_batches(sorted_chunk.to_batches())


def _key_addresses(hashes: np.ndarray, n_tasks: int) -> np.ndarray:
    """Return each key's address: its counting task id followed by a 32-bit key fingerprint."""
    return ((hashes >> 32) * np.uint64(n_tasks) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _build_count_requests(
    sender: int, stride: int, addresses: np.ndarray, partial_counts: KeyCounts
) -> pa.Table:
    codec, receivers, blocks = BlockCodec(), [], []
    for region, run in iter_runs((addresses >> 32) // stride):
        deltas = np.diff(addresses[run], prepend=np.uint64(0))
        receivers.append(region * stride + sender % stride)
        blocks.append(
            codec.pack(
                make_structured_array(QUESTION, deltas, *partial_counts.take(run))
            )
        )
    return pa.table([receivers, [sender] * len(blocks), blocks], schema=MESSAGES)


def _read_count_responses(table: pa.Table) -> KeyCounts:
    responses = BlockCodec().unpack_all(table.sort_by("sender")["block"], ANSWER)
    return KeyCounts(responses["count"].copy(), responses["owner"].copy())
