"""Patience diff: align two sequences on the items that occur once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def common_blocks(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> Iterator[range]:
    """Yield the index ranges in `target` that match a contiguous block in `source`.

    Alignment preserves order on both sides, so it misses moved or repeated blocks. Their items are
    then used as additional anchors, rarest first, and each match is extended in both directions.
    """
    matches = {j: i for i, j in align(source, target)}
    first_indices = _first_indices(source)
    counts = Counter(source)
    unmatched = [
        j for j, item in enumerate(target) if item in counts and j not in matches
    ]
    for anchor in sorted(unmatched, key=lambda j: counts[target[j]]):
        if anchor in matches:
            continue
        offset = first_indices[target[anchor]] - anchor
        start = max(0, -offset)
        stop = min(len(target), len(source) - offset)
        for indices in (range(anchor, stop), reversed(range(start, anchor))):
            for j in indices:
                if j in matches or source[j + offset] != target[j]:
                    break
                matches[j] = j + offset
    diagonals = ((j - n, matches[j] - n, j) for n, j in enumerate(sorted(matches)))
    for _, run in groupby(diagonals, key=lambda match: match[:2]):
        indices = [index for *_, index in run]
        yield range(indices[0], indices[-1] + 1)


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items, in increasing order in both sequences."""
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_stop, b_start, b_stop = gaps.pop()
        while a_start < a_stop and b_start < b_stop and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_stop and b_start < b_stop and a[a_stop - 1] == b[b_stop - 1]:
            a_stop, b_stop = a_stop - 1, b_stop - 1
            matches.append((a_stop, b_stop))
        local_anchors = _longest_increasing_subsequence(
            _anchors(a[a_start:a_stop], b[b_start:b_stop])
        )
        if anchors := [(a_start + i, b_start + j) for i, j in local_anchors]:
            matches += anchors
            bounds = pairwise([(a_start - 1, b_start - 1), *anchors, (a_stop, b_stop)])
            gaps += [
                (i + 1, k, j + 1, m)
                for (i, j), (k, m) in bounds
                if k - i > 1 and m - j > 1
            ]
    return sorted(matches)


def _first_indices(items: Sequence[Hashable]) -> dict[Hashable, int]:
    return {items[index]: index for index in reversed(range(len(items)))}


def _anchors(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return the first indices of the rarest shared items (the unique ones, if any exist)."""
    a_indices = _first_indices(a)
    b_indices = _first_indices(b)
    common = a_indices.keys() & b_indices.keys()
    counts = Counter([*a, *b])
    min_count = min((counts[item] for item in common), default=0)
    return sorted(
        (a_indices[item], b_indices[item])
        for item in common
        if counts[item] == min_count
    )


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Find the longest subsequence with increasing second indices, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
