"""Signature trees: similarity joins over a bounded number of sets without comparing all pairs.

A leaf represents one set as a bitmap, with a bit for each token it shares with another set. An
internal node stores the OR of its descendants' bitmaps and the range of their set sizes. A node
pair is expanded only if the upper bound on its overlap meets the Jaccard similarity threshold. For
two leaves the bound is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import lengths_to_offsets


class Member(NamedTuple):
    """A set of ``size`` tokens in group ``label``. Only ``shared`` tokens can be in other sets."""

    label: int
    size: int
    shared: np.ndarray


@dataclass(slots=True)
class Node:
    bitmap: int
    least_size: int
    most_size: int
    most_bits: int
    # Set once all descendant leaves are known to belong to the same group.
    label: int | None = None
    children: tuple[Node, ...] = ()


def merge_similar_groups(
    members: Sequence[Member], others: Sequence[Member] | None, threshold: Fraction
) -> list[tuple[int, int]]:
    """Merge the groups of similar sets within ``members``, or between them and ``others`` if given.

    Returns a ``(label, smallest label in its group)`` pair for each label merged into a smaller one.
    """
    leaves = _build_leaves([*members, *(others or [])])
    traversal = _DualTreeTraversal(threshold)
    tree = _build_tree(members, leaves[: len(members)])
    if others is None:
        traversal.within(tree)
    else:
        traversal.between(tree, _build_tree(others, leaves[len(members) :]))
    return traversal.links()


def _build_leaves(members: Sequence[Member]) -> list[Node]:
    tokens = np.concatenate([member.shared for member in members])
    _, codes, token_counts = np.unique(tokens, return_inverse=True, return_counts=True)
    # Tokens that occur in only one set all map to index 0, which is excluded from the bitmap.
    code_to_bit = np.cumsum(token_counts > 1) * (token_counts > 1)
    ends = lengths_to_offsets([len(member.shared) for member in members])[1:-1]
    leaves, width = [], code_to_bit.max() + 1
    for member, bit_indices in zip(members, np.split(code_to_bit[codes], ends)):
        bits = np.zeros(width, bool)
        bits[bit_indices] = True
        bitmap = int.from_bytes(np.packbits(bits[1:]).tobytes())
        leaves.append(
            Node(bitmap, member.size, member.size, bitmap.bit_count(), member.label)
        )
    return leaves


def _build_tree(members: Sequence[Member], leaves: Sequence[Node]) -> Node:
    """Build a binary tree bottom-up. Sorting by minimum token keeps similar sets adjacent."""
    order = sorted(
        range(len(members)), key=lambda i: (members[i].shared[0], members[i].size)
    )
    level = [leaves[i] for i in order]
    while len(level) > 1:
        unpaired = level[-1:] if len(level) % 2 else []
        level = [*map(_parent, level[::2], level[1::2]), *unpaired]
    return level[0]


def _parent(a: Node, b: Node) -> Node:
    min_size = min(a.least_size, b.least_size)
    max_size = max(a.most_size, b.most_size)
    return Node(
        a.bitmap | b.bitmap,
        min_size,
        max_size,
        max(a.most_bits, b.most_bits),
        None,
        (a, b),
    )


class _DualTreeTraversal:
    """A dual-tree traversal that uses union-find to skip node pairs already in the same group.

    This keeps the cost close to linear on a large cluster of mutually similar sets.
    """

    def __init__(self, threshold: Fraction) -> None:
        self._part = threshold.numerator
        self._whole = threshold.denominator
        self._parent: dict[int, int] = {}

    def links(self) -> list[tuple[int, int]]:
        return [(label, self._root(label)) for label in self._parent]

    def within(self, node: Node) -> None:
        if node.children:
            for child in node.children:
                self.within(child)
            self.between(*node.children)
            self._note_if_joined(node)

    def between(self, a: Node, b: Node) -> None:
        if self._joined(a, b) or not self._may_link(a, b):
            return
        if not a.children:
            a, b = b, a
        if a.children:
            for child in a.children:
                self.between(b, child)
            self._note_if_joined(a)
        else:
            low, high = sorted([self._root(a.label), self._root(b.label)])
            self._parent[high] = low

    def _may_link(self, a: Node, b: Node) -> bool:
        num, denom = self._part, self._whole
        if (
            num * a.least_size > denom * b.most_size
            or num * b.least_size > denom * a.most_size
        ):
            return False
        # overlap / (sizes - overlap) >= num / denom, solved for the overlap and rounded up
        min_overlap = -(-num * (a.least_size + b.least_size) // (num + denom))
        if min(a.most_bits, b.most_bits) < min_overlap:
            return False
        return (a.bitmap & b.bitmap).bit_count() >= min_overlap

    def _joined(self, a: Node, b: Node) -> bool:
        if a.label is None or b.label is None:
            return False
        return self._root(a.label) == self._root(b.label)

    def _note_if_joined(self, node: Node) -> None:
        if node.label is None and self._joined(*node.children):
            node.label = node.children[0].label

    def _root(self, label: int) -> int:
        root = label
        while root in self._parent:
            root = self._parent[root]
        while label != root:
            self._parent[label], label = root, self._parent[label]
        return root
