"""Optimal alignment of two sparse label sequences using banded dynamic programming.

An alignment starts at position 0 of both sequences. Each step either pairs the next two positions, scoring 1 if their
labels match, or skips one of them and pays a gap penalty. The *shift* is the truth position minus the link position.

Banding does not affect optimality. The label counts give an upper bound on the score, which limits the number of gaps
in any alignment as good as the best so far, and the band is widened until it covers that many (after Ukkonen, 1985).
The widest pass usually just confirms that all optimal alignments lie in a narrow band, which is used for the traceback.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

_FIRST_WIDTH, _GROWTH = 64, 8
# Maximum matrix cells held in memory. A larger matrix is split in half and its second half is recomputed on demand.
_MAX_CELLS = 2**24
_MAX_POSITION = 2**63 - 1


class EncodedLabels(NamedTuple):
    """A sparse label sequence: labelled ``positions`` in ascending order and their labels as small integer ``codes``."""

    positions: np.ndarray
    codes: np.ndarray


class AlignmentGap(NamedTuple):
    """The link and truth positions at a gap. ``is_link`` is true if the link position was the one skipped."""

    link_idx: int
    truth_idx: int
    is_link: bool


def find_alignment_gaps(
    links: EncodedLabels,
    truth: EncodedLabels,
    gap_penalty: int,
    max_cells: int = _MAX_CELLS,
) -> tuple[list[AlignmentGap], int]:
    """Return the gaps of the optimal alignment, in order, and its score gain over the unshifted alignment.

    Ties are broken at the first differing step, preferring to pair positions, then to skip a truth position.
    """
    _, link_indices, truth_indices = np.intersect1d(
        links.positions, truth.positions, assume_unique=True, return_indices=True
    )
    score = baseline_score = int(
        np.sum(links.codes[link_indices] == truth.codes[truth_indices])
    )
    max_score = int(sum(map(min, np.bincount(links.codes), np.bincount(truth.codes))))
    width = 0
    traceback_width = 0
    while (required_width := (max_score - score) // gap_penalty) > width:
        width = min(required_width, max(_FIRST_WIDTH, _GROWTH * width))
        score, exceeds_inner_band = _BandedScoreMatrix(
            links, truth, gap_penalty, width, traceback_width
        ).total()
        traceback_width = width if exceeds_inner_band else traceback_width
    gaps = (
        list(
            _BandedScoreMatrix(
                links, truth, gap_penalty, traceback_width, traceback_width
            ).skips(max_cells)
        )
        if score > baseline_score
        else []
    )
    return gaps, score - baseline_score


class _BandedScoreMatrix:
    """Score matrix with one row per labelled link and one column per shift from ``-width`` to ``width``.

    Each cell holds twice the best score from that cell to the end, plus 1 if an optimal path from it shifts by more
    than ``inner_width``.
    """

    def __init__(
        self,
        links: EncodedLabels,
        truth: EncodedLabels,
        gap_penalty: int,
        width: int,
        inner_width: int,
    ):
        self._positions = links.positions.tolist()
        self._codes = links.codes.tolist()
        self._gaps = [
            current - previous - 1
            for previous, current in zip([-1, *self._positions], self._positions)
        ] + [0]
        self._places = {
            code: truth.positions[truth.codes == code] for code in set(self._codes)
        }
        self._width, self._cost = width, 2 * gap_penalty
        self._ramp = self._cost * np.arange(2 * width + 1, dtype=np.int32)
        self._strays = (abs(np.arange(-width, width + 1)) > inner_width).astype(
            np.int32
        )
        self._past_the_end = np.zeros_like(self._ramp)

    def total(self) -> tuple[int, int]:
        """Return the best score within the band and whether any optimal alignment leaves the inner band."""
        first_row = self._back_to(0, len(self._positions), self._past_the_end)
        return divmod(int(self._before_gap(0, first_row)[self._width]), 2)

    def skips(self, max_cells: int) -> Iterator[AlignmentGap]:
        """Trace the optimal alignment from the start and yield its gaps."""
        column = self._width
        rows = self._rows(0, len(self._positions), self._past_the_end, max_cells)
        for position, num_unlabelled, (scores, paired_scores) in zip(
            self._positions, self._gaps, rows
        ):
            # Skip as few unlabelled links as possible, and as late as possible.
            num_skipped = (
                int(
                    np.argmax(
                        (scores + self._ramp)[
                            max(column - num_unlabelled, 0) : column + 1
                        ][::-1]
                    )
                )
                if num_unlabelled
                else 0
            )
            truth_idx = position - num_skipped + column - self._width
            yield from (
                AlignmentGap(link_idx, truth_idx, True)
                for link_idx in range(position - num_skipped, position)
            )
            column -= num_skipped
            while scores[column] != paired_scores[column]:
                is_link = column == 2 * self._width or bool(
                    scores[column] != scores[column + 1] - self._cost
                )
                yield AlignmentGap(position, position + column - self._width, is_link)
                column += -1 if is_link else 1
                if is_link:
                    break

    def _rows(
        self, start: int, end: int, next_row: np.ndarray, max_cells: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matrix rows in ``[start, end)`` in order, given the row at ``end``."""
        if end - start > max(1, max_cells // len(next_row)):
            middle = (start + end) // 2
            yield from self._rows(
                start, middle, self._back_to(middle, end, next_row), max_cells
            )
            yield from self._rows(middle, end, next_row, max_cells)
            return
        rows = []
        for row_idx in reversed(range(start, end)):
            rows.append(self._row(row_idx, rows[-1][0] if rows else next_row))
        yield from reversed(rows)

    def _back_to(self, start: int, end: int, next_row: np.ndarray) -> np.ndarray:
        return reduce(
            lambda row, row_idx: self._row(row_idx, row)[0],
            reversed(range(start, end)),
            next_row,
        )

    def _row(self, row_idx: int, next_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute a link's best scores, overall and when it is paired immediately, from the next labelled link's row."""
        position = self._positions[row_idx]
        match_positions = self._places[self._codes[row_idx]]
        bounds = position - self._width - 1, min(position + self._width, _MAX_POSITION)
        next_scores = self._before_gap(row_idx + 1, next_row)
        paired_scores = next_scores.copy()
        paired_scores[
            match_positions[slice(*match_positions.searchsorted(bounds, "right"))]
            - position
            + self._width
        ] += 2
        best = paired_scores.copy()
        np.maximum(paired_scores[1:], next_scores[:-1] - self._cost, out=best[1:])
        # Any number of truth positions can be skipped first; a running maximum handles all cases in one pass.
        best = (
            np.maximum.accumulate(((best | self._strays) - self._ramp)[::-1])[::-1]
            + self._ramp
        )
        return best | self._strays, paired_scores

    def _before_gap(self, row_idx: int, row: np.ndarray) -> np.ndarray:
        """Return the best scores from the start of the unlabelled positions before a link, each of which may be skipped."""
        max_skips = min(self._gaps[row_idx], 2 * self._width)
        covered = 0
        if not max_skips:
            return row
        best = row + self._ramp
        while step := min(covered + 1, max_skips - covered):
            best[step:] = np.maximum(best[step:], best[:-step])
            covered += step
        return best - self._ramp
