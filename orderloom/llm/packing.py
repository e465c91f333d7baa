"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.arrays import bounded_batches, shared_allocator
from orderloom.llm.tokens import TOKEN, Encoder

TEXT_BYTES_PER_STEP = 4 << 20
TOKENS_PER_OUTPUT_BATCH = 1 << 20

PIECE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
SEQUENCES = pa.schema(
    {"sequence_id": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(PIECE)}
)

# (document id, piece index, token offset within the document, token ids)
Piece = tuple[int | None, int, int, bytes]


@dataclass
class Bin:
    """A training sequence being packed."""

    ids: bytearray = field(default_factory=bytearray)
    pieces: list[tuple] = field(default_factory=list)


class OpenBins:
    """Bins indexed by free space, with a bitmask whose bit ``n`` is set if a bin has ``n`` free."""

    def __init__(self, capacity: int) -> None:
        self._by_space: list[list[Bin]] = [[] for _ in range(capacity + 1)]
        self._spaces = 0
        self.count = 0

    def put(self, space: int, open_bin: Bin) -> None:
        self._by_space[space].append(open_bin)
        self._spaces |= 1 << space
        self.count += 1

    def take_fullest(self, min_space: int = 0) -> tuple[int, Bin] | None:
        """Pop the fullest bin with at least ``min_space`` free; return ``(space, bin)`` or None."""
        fit_mask = self._spaces >> min_space
        if not fit_mask:
            return None
        space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        open_bin = self._by_space[space].pop()
        if not self._by_space[space]:
            self._spaces ^= 1 << space
        self.count -= 1
        return space, open_bin


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int
) -> Iterator[Bin]:
    """Pack each piece, in input order, into the fullest open bin that has room for it.

    When more than ``open_bins`` bins are open, the fullest is closed and yielded.
    """
    bins = OpenBins(capacity)
    for *metadata, token_ids in pieces:
        length = len(token_ids) // TOKEN.itemsize
        space, target_bin = bins.take_fullest(length) or (capacity, Bin())
        target_bin.ids += token_ids
        target_bin.pieces.append((*metadata, length, capacity - space))
        bins.put(space - length, target_bin)
        if bins.count > open_bins:
            yield bins.take_fullest()[1]
    while bins.count:
        yield bins.take_fullest()[1]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 1024,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and pack into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder.
    Each partition is packed as an independent stream, so there is no shuffle and a task keeps at
    most ``open_bins`` sequences open.

    Returns ``sequence_id``, ``ids`` (little-endian uint32) and ``pieces``. Each piece has its
    ``doc_id``, ``piece`` index, ``start`` in the document, ``length`` and ``offset`` in the
    sequence. Null or empty text yields only ``end_id``. All rows are packed, including duplicates
    and rows with a null id. Other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("The capacity and the number of open bins must be positive")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    end_token = np.array(end_id, TOKEN).tobytes()
    capacity_bytes = capacity * TOKEN.itemsize

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for batch in bounded_batches(batches, "text", TEXT_BYTES_PER_STEP):
            encoder = encoder or Encoder(tokenizer.value)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                token_ids += end_token
                for piece_idx, offset in enumerate(
                    range(0, len(token_ids), capacity_bytes)
                ):
                    yield doc_id, piece_idx, piece_idx * capacity, token_ids[
                        offset : offset + capacity_bytes
                    ]

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 33
        closed_bins = enumerate(
            pack_best_fit(tokenize_and_split(batches), capacity, open_bins), first_id
        )
        with shared_allocator():
            for output_batch in batched(
                closed_bins, max(1, TOKENS_PER_OUTPUT_BATCH // capacity)
            ):
                sequence_ids, bins = zip(*output_batch)
                columns = [
                    sequence_ids,
                    [b.ids for b in bins],
                    [b.pieces for b in bins],
                ]
                yield pa.record_batch(columns, schema=SEQUENCES)

    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(pack_partition, from_arrow_schema(SEQUENCES))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with ``sequence_id``, ``ids`` and their CRC-32."""
    bytes_per_token = TOKEN.itemsize
    token_ids = substring(
        "ids", col("offset") * bytes_per_token + 1, col("length") * bytes_per_token
    )
    pieces = sequences.select(inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", token_ids
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))
