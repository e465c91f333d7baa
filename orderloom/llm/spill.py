"""Arrays and queues that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, the files are private to one task attempt and are stored in the
executor's local directory. They are anonymous, and are deleted when released or when the task dies.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Workspace:
    """The memory budget per array or queue, in bytes, and the processing block size, in items."""

    memory: int = 16 << 20
    block: int = 1 << 16

    def file(self) -> BinaryIO:
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        return tempfile.TemporaryFile(dir=spill_dir or None)

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        if length * np.dtype(dtype).itemsize <= self.memory:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def collect(self, chunks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        spool = Spool(self, dtype)
        for chunk in chunks:
            spool.append(chunk)
        return spool.finish()

    def blocks(self, length: int) -> Iterator[slice]:
        for start in range(0, length, self.block):
            yield slice(start, min(start + self.block, length))


class Spool:
    """An append-only array builder that spills to disk."""

    def __init__(self, space: Workspace, dtype: DTypeLike) -> None:
        self._space, self._dtype = space, dtype
        self._buffer, self._file = bytearray(), None

    def append(self, chunk: np.ndarray) -> None:
        self._buffer += chunk.astype(self._dtype, copy=False).tobytes()
        if len(self._buffer) > self._space.memory:
            self._file = self._file or self._space.file()
            self._file.write(self._buffer)
            self._buffer = bytearray()

    def finish(self) -> np.ndarray:
        if self._file is None:
            return np.frombuffer(self._buffer, self._dtype)
        with self._file as file:
            file.write(self._buffer)
            file.flush()
            self._buffer = bytearray()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class BucketQueue:
    """A stable priority queue of 64-bit items with small integer priorities.

    Items are buffered in chunks. When the memory budget is exceeded, all buffered chunks are spilled
    in one pass, bucket by bucket, so that each bucket can be read back with long sequential reads.
    """

    def __init__(self, space: Workspace) -> None:
        self._space = space
        self._file = None
        self._held_bytes = 0
        self._held: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._stored: dict[int, deque[tuple[int, int]]] = defaultdict(deque)

    def put(self, priority: int, items: np.ndarray) -> None:
        if len(items):
            self._held[priority].append(items.copy())
            self._held_bytes += items.nbytes
            if self._held_bytes > self._space.memory:
                self._spill()

    def drain(self, priority: int, newest_first: bool = False) -> Iterator[np.ndarray]:
        """Remove and yield a bucket's items in blocks, including any added during iteration."""
        buffered = self._held[priority]
        spilled = self._stored[priority]
        pop = deque.pop if newest_first else deque.popleft
        while buffered or spilled:
            chunks, count = [], 0
            while (buffered or spilled) and count < self._space.block:
                if buffered and (newest_first or not spilled):
                    chunk = pop(buffered)
                    self._held_bytes -= chunk.nbytes
                else:
                    chunk = np.frombuffer(
                        os.pread(self._file.fileno(), *pop(spilled)), np.int64
                    )
                chunks.append(chunk[::-1] if newest_first else chunk)
                count += len(chunk)
            yield np.concatenate(chunks)

    def close(self) -> None:
        if self._file:
            self._file.close()

    def _spill(self) -> None:
        self._file = self._file or self._space.file()
        for priority, chunks in self._held.items():
            if chunks:
                items = np.concatenate(chunks)
                chunks.clear()
                for block in self._space.blocks(len(items)):
                    self._stored[priority].append(
                        (items[block].nbytes, self._file.tell())
                    )
                    self._file.write(items[block])
        self._file.flush()
        self._held_bytes = 0
