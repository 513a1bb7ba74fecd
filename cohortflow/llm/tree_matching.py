"""Simple tree matching (Yang, 1991): the maximum matching of equal labels that preserves parents and sibling order.

Subtrees are compared by *shape*, which excludes labels missing from the other tree, so most rows of a long
table share one shape. Only scores are cached. The dynamic programming (DP) table for two nodes' children is held
one row at a time, and recomputed with two traceback bits per cell for the pairs on the selected path.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Sequence
from functools import lru_cache

import numpy as np

from cohortflow.llm.page_trees import Tree, tree_of

_SCORE_CACHE_SIZE = 1 << 17

# A coroutine that yields shape pairs and receives their scores. Pages can be nested too deeply for recursion.
_ScoreCoroutine = Generator[tuple[int, int], int, int]


@lru_cache(maxsize=256)
def align(layout: str, template: str) -> list[int]:
    """Return the matching template slot for each layout slot, or -1 if it is unmatched."""
    layout_tree = tree_of(layout)
    template_tree = tree_of(template)
    if layout == template:
        return list(layout_tree.subtree(0))
    matcher = _Matcher(layout_tree, template_tree)
    slots = [-1] * len(layout_tree.labels)
    pairs = [(0, 0)]
    while pairs:
        layout_slot, template_slot = pairs.pop()
        slots[layout_slot] = template_slot
        pairs += matcher.partners(
            layout_tree.children[layout_slot], template_tree.children[template_slot]
        )
    return slots


class _Matcher:
    def __init__(self, tree: Tree, other: Tree) -> None:
        self._numbers: dict[tuple, int] = {}
        self._sizes: list[int] = []
        self._scores: dict[tuple[int, int], int] = {}
        shared_labels = set(tree.labels) & set(other.labels)
        self._mine, self._theirs = self._shapes_of(
            tree, shared_labels
        ), self._shapes_of(other, shared_labels)
        self._shapes = list(self._numbers)

    def partners(self, left: list[int], right: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the pairs in the best matching of two lists of sibling slots, preferring the earliest on ties."""
        left, right = [slot for slot in left if slot in self._mine], [
            slot for slot in right if slot in self._theirs
        ]
        left_shapes = [self._mine[slot] for slot in left]
        right_shapes = [self._theirs[slot] for slot in right]
        prefix_length = _common_prefix_length(left_shapes, right_shapes)
        traceback_bits = []
        yield from zip(left[:prefix_length], right[:prefix_length])
        self._answer(
            self._table(
                left_shapes[prefix_length:],
                right_shapes[prefix_length:],
                traceback_bits,
            )
        )
        row, column = len(traceback_bits) - 1, len(right_shapes) - prefix_length - 1
        while row >= 0 and column >= 0:
            exceeds_above, exceeds_left = (
                bits[column >> 3] >> (column & 7) & 1 for bits in traceback_bits[row]
            )
            if exceeds_above and exceeds_left:
                yield left[prefix_length + row], right[prefix_length + column]
            row, column = (
                row - (exceeds_left or not exceeds_above),
                column - exceeds_above,
            )

    def _shapes_of(self, tree: Tree, labels: set[str]) -> dict[int, int]:
        shapes = {}
        for slot in reversed(tree.subtree(0)):
            if tree.labels[slot] in labels:
                children = [
                    shapes[child] for child in tree.children[slot] if child in shapes
                ]
                shapes[slot] = self._numbers.setdefault(
                    (tree.labels[slot], *children), len(self._numbers)
                )
                if len(self._sizes) < len(self._numbers):
                    self._sizes.append(
                        1 + sum(self._sizes[child] for child in children)
                    )
        return shapes

    def _table(
        self,
        left: Sequence[int],
        right: Sequence[int],
        traceback_bits: list | None = None,
    ) -> _ScoreCoroutine:
        """Score two shape lists. ``traceback_bits`` collects per-row masks of cells that exceed their neighbours."""
        if not left or not right:
            return 0
        shape_indices = {
            shape: index for index, shape in enumerate(dict.fromkeys(right))
        }
        columns = np.array([shape_indices[shape] for shape in right])
        row = np.zeros(len(right) + 1, np.int64)
        prev_shape = None
        for shape in left:
            if shape != prev_shape:
                scores, prev_shape = [], shape
                for other in shape_indices:
                    scores.append(
                        (yield shape, other)
                        if self._shapes[shape][0] == self._shapes[other][0]
                        else 0
                    )
                weights = np.array(scores)[columns]
            prev_row = row.copy()
            np.maximum.accumulate(
                np.maximum(prev_row[1:], prev_row[:-1] + weights), out=row[1:]
            )
            if traceback_bits is not None:
                neighbours = prev_row[1:], row[:-1]
                traceback_bits.append(
                    [
                        np.packbits(row[1:] > neighbour, bitorder="little").tobytes()
                        for neighbour in neighbours
                    ]
                )
        return int(row[-1])

    def _score(self, left_shape: int, right_shape: int) -> _ScoreCoroutine:
        left = self._shapes[left_shape][1:]
        right = self._shapes[right_shape][1:]
        prefix_length = _common_prefix_length(left, right)
        score = 1 + sum(self._sizes[shape] for shape in left[:prefix_length])
        score += yield from self._table(left[prefix_length:], right[prefix_length:])
        if len(self._scores) >= _SCORE_CACHE_SIZE + len(self._shapes):
            self._scores.clear()
        self._scores[left_shape, right_shape] = score
        return score

    def _answer(self, coroutine: _ScoreCoroutine) -> None:
        stack, score = [coroutine], None
        while stack:
            try:
                pair = stack[-1].send(score)
            except StopIteration as exc:
                stack.pop()
                score = exc.value
            else:
                if (score := self._scores.get(pair)) is None:
                    stack.append(self._score(*pair))


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the number of equal leading shapes. Matching these in full is always optimal."""
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
