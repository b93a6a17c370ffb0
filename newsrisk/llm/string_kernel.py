"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between whole sentences and short landmark strings.

The kernel of order ``n`` sums a weight over all length-``n`` subsequences common to two texts. The weight decays with
each character skipped in either text. Any number of characters may be skipped, including spaces, so "id iot" and
"idxiot" both retain part of the similarity between "idiot" and a landmark.

Sentences are compared by the sum of the kernels of all orders, each with its own Nyström approximation. A landmark
of length ``n`` is used for order ``n``, which matches all its characters, and order ``n - 1``, which omits any one.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np

DECAY = 0.5

# Weights by gap length, truncated once adding the weight to 1 has no effect in float32.
_ZERO = np.float32(0)
_GAP_WEIGHTS = np.append(
    DECAY ** np.arange(math.log(np.finfo(_ZERO).epsneg, DECAY) + 1, dtype=np.float32),
    _ZERO,
)
_CHARS_AT_ONCE = 2**17
_END_MARKER = "\n"


class Landmarks:
    """Reference strings, each at least three characters long, that sentences are compared against."""

    def __init__(self, strings: Sequence[str]):
        self.strings = list(strings)
        self.orders = np.array(
            [len(string) - num_omitted for string in strings for num_omitted in (0, 1)]
        )

    def kernel(self, sentences: Sequence[str]) -> np.ndarray:
        """Return a row per sentence and a column per entry of ``orders``. Sentences must not contain line feeds."""
        code_points = np.frombuffer(
            _END_MARKER.join(sentences).encode("utf-32-le"), np.uint32
        )
        sentence_ids = np.cumsum(code_points == ord(_END_MARKER), dtype=np.int32)
        values = np.zeros((len(self.orders), len(sentences)))
        for start in range(0, len(code_points), _CHARS_AT_ONCE):
            # Each match is counted in exactly one chunk, which overlaps its neighbours enough to contain the match.
            overlap = self.orders.max() * len(_GAP_WEIGHTS)
            left_overlap = min(start, overlap)
            end = start + _CHARS_AT_ONCE + overlap
            chunk = _Part(
                code_points[start - left_overlap : end],
                sentence_ids[start - left_overlap : end] - sentence_ids[start],
                left_overlap,
            )
            sums = np.array(
                [row for landmark in self.strings for row in chunk.kernel(landmark)]
            )
            values[:, sentence_ids[start] :][:, : sums.shape[1]] += sums
        return values.T

    def nystrom_map(self) -> np.ndarray:
        """Return the inverse square root of the landmarks' Gram matrix, with cross-order entries set to zero."""
        gram_matrix = np.repeat(self.kernel(self.strings), 2, axis=0) * (
            self.orders[:, None] == self.orders
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        is_stable = eigenvalues > 1e-6
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])


def _memoize_method(method: Callable) -> Callable:
    """Cache a method's results on the instance, so they are shared across landmarks and freed with the instance."""

    @wraps(method)
    def wrapper(instance: "_Part", *args: str) -> object:
        if (key := (method, *args)) not in instance.known:
            instance.known[key] = method(instance, *args)
        return instance.known[key]

    return wrapper


class _Part:
    """Computes the kernel for one chunk of text by dynamic programming over landmark prefixes.

    Weights are stored sparsely, only at the positions where a prefix's last character occurs.
    """

    def __init__(
        self, code_points: np.ndarray, sentence_ids: np.ndarray, left_overlap: int
    ):
        self._codes = code_points
        self._owners = sentence_ids
        self._run_up = left_overlap
        self.known: dict[tuple, object] = {}

    def kernel(self, landmark: str) -> Iterator[np.ndarray]:
        """Yield the per-sentence kernel values for order ``len(landmark)``, then for the order below."""
        third_last, second_last, last = landmark[-3:]
        prefix_weights = self._exact(landmark[:-1])
        suffix_weights = self._ahead(second_last, last)
        yield self._per_sentence(prefix_weights * suffix_weights, second_last)
        skip_sums = self._per_sentence(
            self._exact(landmark[:-2]) * self._ahead(third_last, last), third_last
        )
        yield self._per_sentence(
            prefix_weights + self._lacking(landmark[:-1]) * suffix_weights, second_last
        ) + DECAY * skip_sums

    @_memoize_method
    def _exact(self, prefix: str) -> np.ndarray:
        if len(prefix) == 1:
            return np.ones(len(self._places(prefix)), np.float32)
        return self._extended(self._exact_so_far(prefix[:-1]), *prefix[-2:])

    @_memoize_method
    def _exact_so_far(self, prefix: str) -> np.ndarray:
        return self._so_far(self._exact(prefix), prefix[-1])

    @_memoize_method
    def _lacking(self, prefix: str) -> np.ndarray:
        """Return the match weights for ``prefix`` with any one character except the last omitted.

        Omitting a character opens a gap in the landmark unless it is the first one.
        """
        if len(prefix) == 2:
            return self._exact(prefix[-1])
        earlier_omissions = self._extended(
            self._so_far(self._lacking(prefix[:-1]), prefix[-2]), *prefix[-2:]
        )
        return earlier_omissions + DECAY * self._extended(
            self._exact_so_far(prefix[:-2]), prefix[-3], prefix[-1]
        )

    def _so_far(self, weights: np.ndarray, char: str) -> np.ndarray:
        """Return the decayed cumulative sum of ``weights`` over the occurrences of ``char``, with a leading 0."""
        sums = np.concatenate([[_ZERO], weights])
        for lag, factors in self._decays(char):
            sums[1 + lag :] += factors * sums[1:-lag]
        return sums

    def _extended(self, sums: np.ndarray, prev_char: str, char: str) -> np.ndarray:
        nearest, factors = self._bridge(prev_char, char)
        return sums.take(nearest, mode="clip") * factors

    @_memoize_method
    def _bridge(self, prev_char: str, char: str) -> tuple[np.ndarray, np.ndarray]:
        """For each ``char``, return the count of preceding ``prev_char`` and the weight of the gap to the nearest."""
        nearest = (
            self._passed(prev_char)
            .take(self._places(char), mode="clip")
            .astype(np.intp)
        )
        gaps = (
            self._offsets(char)[1:-1]
            - self._offsets(prev_char).take(nearest, mode="clip")
            - 1
        )
        return nearest, _GAP_WEIGHTS.take(gaps, mode="clip")

    @_memoize_method
    def _ahead(self, char: str, later: str) -> np.ndarray:
        """For each occurrence of ``char``, return the decayed count of subsequent occurrences of ``later``."""
        nearest = (
            self._passed(later)
            .take(self._places(char) + 1, mode="clip")
            .astype(np.intp)
        )
        gaps = (
            self._offsets(later)[1:].take(nearest, mode="clip")
            - self._offsets(char)[1:-1]
            - 1
        )
        return self._to_come(later).take(nearest, mode="clip") * _GAP_WEIGHTS.take(
            gaps, mode="clip"
        )

    @_memoize_method
    def _to_come(self, char: str) -> np.ndarray:
        sums = np.concatenate([self._exact(char), [_ZERO]])
        for lag, factors in self._decays(char):
            sums[: -1 - lag] += factors * sums[lag:-1]
        return sums

    @_memoize_method
    def _decays(self, char: str) -> list[tuple[int, np.ndarray]]:
        """Return the decay factors between occurrences of ``char`` at lags 1, 2, 4 and so on."""
        offsets = self._offsets(char)[1:-1]
        steps = []
        lag = 1
        while (
            factors := _GAP_WEIGHTS.take(offsets[lag:] - offsets[:-lag], mode="clip")
        ).any():
            steps.append((lag, factors))
            lag *= 2
        return steps

    @_memoize_method
    def _places(self, char: str) -> np.ndarray:
        return np.flatnonzero(self._codes == ord(char))

    @_memoize_method
    def _offsets(self, char: str) -> np.ndarray:
        """Return the positions of ``char`` between two sentinels, spaced so that no match spans two sentences."""
        positions = self._places(char)
        return np.concatenate(
            [[0], positions + self._owners[positions] * len(_GAP_WEIGHTS), [0]]
        )

    @_memoize_method
    def _passed(self, char: str) -> np.ndarray:
        """Return the number of occurrences of ``char`` before each position, including one past the end."""
        run_lengths = np.diff(self._places(char), prepend=-1, append=len(self._codes))
        return np.repeat(np.arange(len(run_lengths), dtype=np.int32), run_lengths)

    def _per_sentence(self, weights: np.ndarray, char: str) -> np.ndarray:
        match_indices = np.flatnonzero(weights > 0)
        positions = self._places(char)[match_indices]
        in_chunk = (positions >= self._run_up) & (
            positions < self._run_up + _CHARS_AT_ONCE
        )
        return np.bincount(
            self._owners[positions[in_chunk]],
            weights[match_indices[in_chunk]],
            self._owners[-1] + 1,
        )
