"""Reference sequence alignment of two sheets using a full dynamic programming table."""

from itertools import pairwise


def full_alignment(
    links: list, truth: list, gap_penalty: int = 3
) -> tuple[dict[int, int], list[tuple], int]:
    """Align two lists of labels, which may contain None.

    Return the aligned positions, the gaps, and the score gain over an ungapped alignment.
    """

    def score_moves(i: int, j: int) -> list[int]:
        is_match = links[i] is not None and links[i] == truth[j]
        return [
            is_match + scores[i + 1][j + 1],
            scores[i][j + 1] - gap_penalty,
            scores[i + 1][j] - gap_penalty,
        ]

    scores = [[0] * (len(truth) + 1) for _ in range(len(links) + 1)]
    for i in reversed(range(len(links))):
        for j in reversed(range(len(truth))):
            scores[i][j] = max(score_moves(i, j))
    pairs, gaps, i, j = {}, [], 0, 0
    while i < len(links) and j < len(truth):
        if move := score_moves(i, j).index(scores[i][j]):
            gaps.append((i, j, move == 2))
        else:
            pairs[i] = j
        i, j = i + (move != 1), j + (move != 2)
    return (
        pairs,
        gaps,
        scores[0][0]
        - sum(
            label is not None and label == true_label
            for label, true_label in zip(links, truth)
        ),
    )


def sparse_alignment(links: dict, truth: dict) -> tuple[dict[int, int], int]:
    """Align labels keyed by position and return the aligned positions and the score gain.

    Ranges that are empty on both sides are compressed to a length that still exceeds any possible shift.
    """
    compressed = {-1: -1}
    max_distance = len(links) + 1
    for prev_pos, pos in pairwise(
        sorted({-1, *(position for position in (*links, *truth) if position >= 0)})
    ):
        compressed[pos] = compressed[prev_pos] + min(pos - prev_pos, max_distance)
    sides = (
        {compressed[pos]: label for pos, label in side.items() if pos >= 0}
        for side in (links, truth)
    )
    pairs, _, gain = full_alignment(
        *([side.get(n) for n in range(max(side, default=-1) + 1)] for side in sides)
    )
    return {
        pos: pos + pairs[compressed[pos]] - compressed[pos]
        for pos in links
        if compressed.get(pos) in pairs
    }, gain
