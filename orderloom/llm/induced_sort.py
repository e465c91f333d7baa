"""External-memory induced suffix sorting, or SA-IS (Nong, Zhang and Chan; Bingmann et al.).

A suffix is S-type if it is smaller than the next one and L-type otherwise. An LMS (leftmost S)
suffix, or valley, is an S-type suffix that follows an L-type suffix. Given the sorted LMS suffixes,
an ascending pass through a priority queue sorts all L-type suffixes and a descending pass sorts all
S-type suffixes: when a suffix is dequeued, its predecessor in the text is enqueued under its first
symbol. The LMS suffixes are sorted by the same two passes, recursing on their ranks to break ties.

A queue item packs a suffix's position and its longest common prefix (LCP) length with the previous
item. LCPs are induced along with the order. Only the byte level needs them, so recursive levels
leave them at 0 and sorted LMS suffixes get theirs by direct comparison, bounded by the LCP limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from orderloom.llm.arrays import iter_runs
from orderloom.llm.spill import BucketQueue, Workspace

COMMON_BITS = 16
COMMON_MASK = (1 << COMMON_BITS) - 1


def iter_sorted_suffixes(
    text: np.ndarray, max_lcp: int, space: Workspace = Workspace()
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a byte array in descending order, block by block.

    Each block holds suffix positions and their LCP with the previous suffix, capped at ``max_lcp``.
    """
    if not 0 < max_lcp <= COMMON_MASK:
        raise ValueError(f"The limit must lie between 1 and {COMMON_MASK}")
    if len(text):
        for items in _RecursionLevel(text, np.arange(257), space).sort(max_lcp):
            yield items >> COMMON_BITS, items & COMMON_MASK


class _RecursionLevel:
    """One level of the SA-IS recursion.

    ``bands`` partitions the alphabet into ranges, one per queue priority. A band is either a single
    symbol, whose suffixes are streamed, or several rare symbols, whose suffixes fit in one block.
    """

    def __init__(self, text: np.ndarray, bands: np.ndarray, space: Workspace) -> None:
        self.text = text
        self.bands = bands
        self.space = space
        self.index_type = np.int32 if len(text) < 2**31 else np.int64
        self.is_s = self._classify()
        raw = text.view(np.uint8)
        raw = raw if len(raw) >= 8 else np.pad(raw, (0, 8))
        self._eight_bytes = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))

    def sort(self, max_lcp: int = 0) -> Iterator[np.ndarray]:
        sorted_lms = self._sorted_valleys()

        def iter_seeds() -> Iterator[np.ndarray]:
            for block in self.space.blocks(len(sorted_lms)):
                current, previous = _with_predecessors(sorted_lms, block)
                yield current << COMMON_BITS | self._common_prefix(
                    current, previous, max_lcp
                )

        return self._induce(iter_seeds(), max_lcp)

    def _classify(self) -> np.ndarray:
        is_s = self.space.zeros(len(self.text), bool)
        for block in reversed(list(self.space.blocks(len(self.text) - 1))):
            current = self.text[block]
            following = self.text[block.start + 1 : block.stop + 1]
            run_ends = np.flatnonzero(current != following)
            run_is_s = np.append(
                current[run_ends] < following[run_ends], is_s[block.stop]
            )
            is_s[block] = np.repeat(
                run_is_s, np.diff(run_ends, prepend=-1, append=len(current) - 1)
            )
        return is_s

    def _only_valleys(self, positions: np.ndarray) -> np.ndarray:
        return positions[
            self.is_s[positions] & ~self.is_s[positions - 1] & (positions > 0)
        ]

    def _sorted_valleys(self) -> np.ndarray:
        space, index_type = self.space, self.index_type
        all_positions = (
            np.arange(b.start, b.stop) for b in space.blocks(len(self.text))
        )
        lms = space.collect(map(self._only_valleys, all_positions), index_type)
        seeds = (lms[b].astype(np.int64) << COMMON_BITS for b in space.blocks(len(lms)))
        presorted = (
            self._only_valleys(items >> COMMON_BITS) for items in self._induce(seeds, 0)
        )
        presorted = space.collect(presorted, index_type)[::-1]
        ranks, bands = self._rank_substrings(lms, presorted)
        if bands[-1] == len(lms):
            return presorted
        del presorted
        order = _RecursionLevel(ranks, bands, space).sort()
        return space.collect(
            (lms[items >> COMMON_BITS] for items in order), index_type
        )[::-1]

    def _rank_substrings(
        self, lms: np.ndarray, sorted_lms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS substring ranks in text order, and the band boundaries for those ranks."""
        # LMS positions are never adjacent, so position // 2 is a unique index.
        lms_index = self.space.zeros(len(self.text) // 2 + 1, self.index_type)
        for block in self.space.blocks(len(lms)):
            lms_index[lms[block] >> 1] = np.arange(block.start, block.stop)
        ranks = self.space.zeros(len(lms), self.index_type)
        bands, last_rank, last_length = {0}, -1, 0
        for block in self.space.blocks(len(sorted_lms)):
            current, previous = _with_predecessors(sorted_lms, block)
            indices = lms_index[current >> 1]
            next_lms = lms.take(indices + 1, mode="clip")
            lengths = (
                np.where(next_lms > current, next_lms, len(self.text)) - current + 1
            )
            max_lcp = lengths * (np.diff(lengths, prepend=last_length) == 0)
            block_ranks = last_rank + np.cumsum(
                self._common_prefix(current, previous, max_lcp) < lengths
            )
            ranks[indices] = block_ranks
            last_rank = block_ranks[-1]
            last_length = lengths[-1]
            bands |= {last_rank, last_rank + 1}
        return ranks, np.array(sorted(bands))

    def _induce(
        self, lms_blocks: Iterable[np.ndarray], max_lcp: int
    ) -> Iterator[np.ndarray]:
        """Yield all suffixes in the descending order induced by the given LMS order."""
        with closing(BucketQueue(self.space)) as l_suffixes:
            with closing(BucketQueue(self.space)) as seeds:
                for items in lms_blocks:
                    order, bands = self._by_band(items >> COMMON_BITS)
                    for band, run in iter_runs(bands):
                        seeds.put(band, items[order[run]])
                for band, items in self._sweep(seeds, False, max_lcp):
                    l_suffixes.put(band, items[~self.is_s[items >> COMMON_BITS]])
            for _, items in self._sweep(l_suffixes, True, max_lcp):
                yield items

    def _sweep(
        self, seeds: BucketQueue, descending: bool, max_lcp: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Merge seeds with the suffixes they induce: L-type if ascending, S-type if descending."""
        # Minimum LCP per byte value since a suffix was last enqueued under it; -1 until the first.
        running_min = np.full(256, -1, np.int32)
        previous = np.array([len(self.text)])
        with closing(BucketQueue(self.space)) as queue:
            if not descending:
                # The empty suffix sorts first and induces the suffix at the last symbol.
                band = self._by_band(previous - 1)[1].item()
                queue.put(band, (previous - 1) << COMMON_BITS)
                if max_lcp:
                    running_min[band] = 0
            for band in range(len(self.bands) - 1)[:: -1 if descending else 1]:
                for items, are_seeds in self._leave(band, queue, seeds, descending):
                    positions, lcp = items >> COMMON_BITS, (items & COMMON_MASK).astype(
                        np.int32
                    )
                    if max_lcp and are_seeds:
                        lcp = np.roll(lcp, 1) if descending else lcp
                        lcp[:1] = self._common_prefix(positions[:1], previous, max_lcp)
                        items = positions << COMMON_BITS | lcp
                    self._enter(
                        queue, band, positions, descending, (lcp, running_min, max_lcp)
                    )
                    previous = positions[-1:]
                    yield band, items

    def _leave(
        self, band: int, queue: BucketQueue, seeds: BucketQueue, descending: bool
    ) -> Iterator[tuple[np.ndarray, bool]]:
        """Dequeue a band's items in order. For each symbol, induced suffixes precede the seeds."""
        if self._is_single(band):
            yield from ((items, False) for items in queue.drain(band))
            yield from (
                (items, True) for items in seeds.drain(band, newest_first=descending)
            )
            return
        induced = _unpack_positions(queue.drain(band))
        seed_positions = _unpack_positions(seeds.drain(band, newest_first=descending))
        if len(induced) or len(seed_positions):
            yield self._sort_band(
                band, induced, seed_positions, descending
            ) << COMMON_BITS, False

    def _enter(
        self,
        queue: BucketQueue,
        band: int,
        positions: np.ndarray,
        descending: bool,
        lcp_state: tuple[np.ndarray, np.ndarray, int],
    ) -> None:
        """Enqueue the text predecessors induced by the dequeued suffixes at ``positions``."""
        sources = np.flatnonzero(
            (self.is_s[positions - 1] == descending) & (positions > 0)
        )
        order, bands = self._by_band(positions[sources] - 1)
        sources = sources[order]
        items = (positions[sources] - 1) << COMMON_BITS
        lcp, running_min, max_lcp = lcp_state
        if max_lcp:
            items |= np.minimum(
                _min_lcp_between(lcp, sources, bands, running_min) + 1, max_lcp
            )
        for target_band, run in iter_runs(bands):
            if target_band != band or self._is_single(band):
                queue.put(target_band, items[run])

    def _sort_band(
        self, band: int, induced: np.ndarray, seeds: np.ndarray, descending: bool
    ) -> np.ndarray:
        """Sort a multi-symbol band in memory, including all suffixes induced within the band."""
        low, high = self.bands[band], self.bands[band + 1]
        frontiers = [np.concatenate([induced, seeds])]
        successors = [np.arange(len(frontiers[0]))]
        offset = 0
        while len(frontier := frontiers[-1]):
            symbols = self.text[frontier - 1]
            in_band = np.flatnonzero(
                (symbols >= low) & (symbols < high) & (frontier > 0)
            )
            in_band = in_band[self.is_s[frontier[in_band] - 1] == descending]
            frontiers.append(frontier[in_band] - 1)
            successors.append(offset + in_band)
            offset += len(frontier)
        positions = np.concatenate(frontiers)
        successor = np.concatenate(successors)
        # Suffixes induced within the band start out tied, between earlier ones and the seeds.
        arrival_order = np.full(len(positions), len(induced))
        arrival_order[: len(frontiers[0])] = successors[0] + (
            successors[0] >= len(induced)
        )
        symbols = self.text[positions].astype(np.int64)
        keys = (high - symbols if descending else symbols - low) * (
            len(positions) + 1
        ) + arrival_order
        # Break ties by successor rank, using prefix doubling.
        for _ in range((len(frontiers) - 2).bit_length()):
            ranks = np.unique(keys, return_inverse=True)[1]
            keys = ranks * len(positions) + ranks[successor]
            successor = successor[successor]
        return positions[np.argsort(keys)]

    def _is_single(self, band: int) -> bool:
        return self.bands[band + 1] - self.bands[band] == 1

    def _by_band(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort the suffixes by band, and the sorted bands."""
        bands = self.text[positions]
        if self.text.dtype != np.uint8:
            bands = np.searchsorted(self.bands, bands, "right") - 1
            bands = bands.astype(np.min_scalar_type(len(self.bands)))
        order = np.argsort(bands, kind="stable")
        return order, bands[order]

    def _common_prefix(
        self, a: np.ndarray, b: np.ndarray, max_lcp: np.ndarray | int
    ) -> np.ndarray:
        """Return pairwise LCPs in symbols, up to ``max_lcp``, comparing eight bytes at a time."""
        width = self.text.itemsize
        max_bytes = np.minimum(max_lcp, len(self.text) - np.maximum(a, b)) * width
        matched_bytes = np.zeros(len(a), np.int64)
        active, offset = np.flatnonzero(max_bytes > 0), 0
        while len(active):
            left, right = (
                self._load(positions[active] * width + offset) for positions in (a, b)
            )
            difference = left ^ right
            matched_bytes[active] += (
                np.bitwise_count(~difference & (difference - 1)) >> 3
            )
            offset += 8
            active = active[(difference == 0) & (max_bytes[active] > offset)]
        return np.minimum(matched_bytes, max_bytes) // width

    def _load(self, offsets: np.ndarray) -> np.ndarray:
        clamped = np.minimum(offsets, len(self._eight_bytes) - 1)
        return self._eight_bytes[clamped] >> (8 * (offsets - clamped)).view(np.uint64)


def _min_lcp_between(
    lcp: np.ndarray, sources: np.ndarray, symbols: np.ndarray, running_min: np.ndarray
) -> np.ndarray:
    """Return each source's minimum LCP since the previous source with the same symbol.

    ``sources`` are indices into ``lcp``, sorted by symbol and index. ``running_min`` is updated
    in place to carry each symbol's minimum across blocks.
    """
    min_lcp = np.empty(len(sources), np.int32)
    run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
    run_ends = np.flatnonzero(np.diff(symbols, append=-1))
    padded = np.append(lcp, np.int32(COMMON_MASK))
    min_lcp[1:] = np.minimum.reduceat(padded, sources + 1)[:-1]
    prefix_min = np.minimum.accumulate(lcp)
    min_lcp[run_starts] = np.minimum(
        running_min[symbols[run_starts]], prefix_min[sources[run_starts]]
    )
    np.minimum(running_min, prefix_min[-1], out=running_min)
    running_min[symbols[run_ends]] = np.minimum.accumulate(padded[::-1])[::-1][
        sources[run_ends] + 1
    ]
    return min_lcp


def _with_predecessors(
    values: np.ndarray, block: slice
) -> tuple[np.ndarray, np.ndarray]:
    current = values[block].astype(np.int64)
    return current, np.append(values[block.start - 1], current[:-1])


def _unpack_positions(blocks: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *blocks]) >> COMMON_BITS
