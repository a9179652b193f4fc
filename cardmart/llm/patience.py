"""Patience diff: align two sequences on the items that occur exactly once in each."""

import bisect
import itertools
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> dict[int, int]:
    """Return an order-preserving map from indices in ``left`` to matching indices in ``right``.

    Common prefixes and suffixes are matched first. Among the remaining items that are unique on
    both sides, the longest common subsequence is matched, and the gaps are aligned the same way.
    """
    matches: dict[int, int] = {}
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        for end, rest in (0, slice(1, None)), (-1, slice(-1)):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches[left_range[end]] = right_range[end]
                left_range = left_range[rest]
                right_range = right_range[rest]
        if not left_range or not right_range:
            continue
        left_unique, right_unique = _index_unique_items(
            left, left_range
        ), _index_unique_items(right, right_range)
        if anchors := _longest_increasing_subsequence(
            [
                (idx, right_unique[item])
                for item, idx in left_unique.items()
                if item in right_unique
            ]
        ):
            matches.update(anchors)
            boundaries = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            for (i, j), (next_i, next_j) in itertools.pairwise(boundaries):
                gaps.append((range(i + 1, next_i), range(j + 1, next_j)))
    return matches


def _index_unique_items(
    items: Sequence[Hashable], indices: range
) -> dict[Hashable, int]:
    counts = Counter(items[idx] for idx in indices)
    return {items[idx]: idx for idx in indices if counts[items[idx]] == 1}


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second indices, using patience sorting."""
    pile_tops: list[Pair] = []
    predecessors: dict[Pair, Pair | None] = {}
    for pair in pairs:
        pile = bisect.bisect(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
