"""NumPy and Arrow helpers used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(column: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of consecutive equal values."""
    for start, stop in pairwise([*run_starts(column).tolist(), len(column)]):
        yield column[start].item(), slice(start, stop)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a contiguous byte buffer and offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the text in ``column`` exceeds ``most_bytes`` by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for _, row_slice in iter_runs(lengths_to_offsets(sizes)[:-1] // most_bytes):
            yield batch[row_slice]


def release_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap a task to release unused allocator memory before and after it runs.

    Workers are reused across tasks, and neither allocator can use memory cached by the other.
    """

    @wraps(task)
    def wrapper(*args, **kwargs) -> Iterator:
        release_memory()
        yield from task(*args, **kwargs)
        release_memory()

    return wrapper


@contextmanager
def shared_allocator() -> Iterator[None]:
    """Temporarily switch Arrow to NumPy's (system) allocator, releasing unused memory on exit.

    Arrow's default allocator retains tens of megabytes even after an explicit release.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        release_memory()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by integer keys. A group must fit in memory."""
    chunks, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in key_cols]
        for start, stop in pairwise([*run_starts(*columns).tolist(), len(batch)]):
            key = [column[start] for column in columns]
            if chunks and key != current_key:
                yield pa.concat_batches(chunks)
                chunks = []
            current_key = key
            chunks.append(batch[start:stop])
    if chunks:
        yield pa.concat_batches(chunks)


def make_structured_array(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one array per field. Fields after the first may be scalars."""
    result = np.empty(len(fields[0]), dtype)
    for name, field in zip(dtype.names, fields, strict=True):
        result[name] = field
    return result


class BlockCodec:
    """Codec that packs arrays of small integers into compressed blocks for shuffling.

    Spark adds tens of bytes of overhead per row. Splitting a block of records into byte planes
    (bytes of equal significance) and compressing them takes only a few bytes per record.
    """

    def __init__(self) -> None:
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray) -> bytes:
        planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        )
        stream = self._compressor.compressobj(size=values.nbytes)
        chunks = []
        for plane in planes:
            chunks.append(stream.compress(plane.copy()))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*chunks, stream.flush()])

    def count(self, block: bytes, dtype: np.dtype) -> int:
        """Return the number of records in a block without decompressing it."""
        return zstandard.frame_content_size(block) // dtype.itemsize

    def unpack(self, block: bytes, dtype: np.dtype) -> np.ndarray:
        planes = np.frombuffer(self._decompressor.decompress(block), np.uint8)
        return planes.reshape(dtype.itemsize, -1).T.flatten().view(dtype)

    def unpack_fields(
        self, block: bytes, dtype: np.dtype, *field_names: str
    ) -> list[np.ndarray]:
        """Decode the named fields into separate arrays, skipping all-zero byte planes."""
        planes = np.frombuffer(self._decompressor.decompress(block), np.uint8)
        planes = planes.reshape(dtype.itemsize, -1)
        fields = []
        for field_dtype, offset in map(dtype.fields.get, field_names):
            field_planes = planes[offset : offset + field_dtype.itemsize]
            field_bytes = np.zeros(field_planes.T.shape, np.uint8)
            for byte_index in field_planes.max(axis=1, initial=0).nonzero()[0]:
                field_bytes[:, byte_index] = field_planes[byte_index]
            fields.append(field_bytes.ravel().view(field_dtype))
        return fields

    def unpack_all(
        self, blocks: pa.Array | pa.ChunkedArray, dtype: np.dtype
    ) -> np.ndarray:
        """Decode all non-null blocks and concatenate their records."""
        chunks = [self.unpack(block, dtype) for block in blocks.drop_null().to_pylist()]
        return np.concatenate([np.empty(0, dtype), *chunks])
