"""A support vector machine for sentence classification, using the string subsequence kernel.

Landmarks approximate the kernel with explicit features (the Nyström method), on which a linear SVM is fitted.
Inference then needs one kernel evaluation per sentence and landmark, regardless of the number of support vectors.
"""

import random
import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

from newsrisk.llm.string_kernel import Landmarks

# Maximum fraction of landmarks that are insult stems, and landmark length bounds, including the leading space.
_INSULT_SHARE = 0.75
_MIN_STEM_CHARS = 4
_MAX_STEM_CHARS = 16
# Stem scoring: the penalty per clean occurrence relative to a toxic one, and the bonus per character.
_CLEAN_USE_COST, _LENGTH_BONUS = 2, 0.02
_MAX_INSERTED_CHARS = 3
_PASSAGE_WORDS = 64
_NEWTON_STEPS = 30

# Returns the first and second derivatives of a loss at each signed margin.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class SentenceSvm(NamedTuple):
    """A fitted SVM. A sentence's margin is ``bias`` plus the dot product of its landmark kernel values and ``weights``."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def margins(self, sentences: Sequence[str]) -> np.ndarray:
        """Return each sentence's margin: about 1 or more if toxic, and -1 or less if clean.

        Benign words lower the margin slightly, so enough of them could mask an insult. A long sentence therefore gets
        the maximum of its own margin and those of its passages.
        """
        long_indices = [
            i
            for i, sentence in enumerate(sentences)
            if sentence.count(" ") >= _PASSAGE_WORDS
        ]
        passages = [
            (i, passage)
            for i in long_indices
            for passage in _split_passages(sentences[i])
        ]
        scores = (
            self.bias
            + self.landmarks.kernel(
                _normalize_and_pad([*sentences, *(passage for _, passage in passages)])
            )
            @ self.weights
        )
        np.maximum.at(
            scores,
            np.array([i for i, _ in passages], np.intp),
            scores[len(sentences) :],
        )
        return scores[: len(sentences)]


def fit_svm(
    toxic: Sequence[str],
    clean: Sequence[str],
    insults: Sequence[str],
    num_landmarks: int,
    cost: float,
) -> SentenceSvm:
    """Fit an SVM to labeled sentences. ``cost`` is the penalty for margin violations (the SVM's C parameter).

    Most landmarks are the stems that best cover ``insults``, the suspected word in each toxic sentence. The rest are
    hard negatives: the clean words that an initial fit scores as most toxic. Toxic sentences are augmented with an
    obfuscated spelling of their insult to make the model robust to such variants.
    """
    rng = random.Random(0)
    clean_counts = Counter(word for sentence in clean for word in sentence.split())
    augmented = [
        sentence.replace(insult, _obfuscate_word(insult, rng))
        for sentence, insult in zip(toxic, insults)
    ]
    sentences = _normalize_and_pad([*toxic, *augmented, *clean])
    labels = np.repeat([1.0, -1.0], [2 * len(toxic), len(clean)])

    stems = list(
        islice(
            _greedy_stem_cover(insults, clean_counts),
            max(int(_INSULT_SHARE * num_landmarks), 1),
        )
    )
    kernel = Landmarks(stems).kernel(sentences)
    clean_words = list(clean_counts)
    initial_model = _fit_nystrom_svm(stems, kernel, labels, cost)
    word_losses = np.maximum(
        initial_model.margins(clean_words) - initial_model.bias, 0
    ) ** 2 * np.fromiter(clean_counts.values(), int)
    top_indices = np.argsort(-word_losses, kind="stable")[: num_landmarks - len(stems)]
    hard_negatives = [
        word[:_MAX_STEM_CHARS]
        for word in _normalize_and_pad([clean_words[i] for i in top_indices])
    ]
    if not hard_negatives:
        return initial_model
    return _fit_nystrom_svm(
        stems + hard_negatives,
        np.hstack([kernel, Landmarks(hard_negatives).kernel(sentences)]),
        labels,
        cost,
    )


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of the squared hinge loss used by the SVM."""
    return -2 * np.maximum(1 - margins, 0), 2.0 * (margins < 1)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of the logistic loss. Models fitted with it output log odds."""
    error_prob = sigmoid(-margins)
    return -error_prob, error_prob * (1 - error_prob)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_linear(
    features: np.ndarray,
    labels: np.ndarray,
    costs: np.ndarray | float,
    loss: LossFunction,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half the squared weights plus the cost-weighted loss. Labels are 1 or -1."""
    features = np.column_stack([features, np.ones(len(features), features.dtype)])
    penalty = np.append(np.ones(features.shape[1] - 1), 1e-3)
    coef = np.zeros(features.shape[1])
    margins = np.zeros(len(features))
    for _ in range(_NEWTON_STEPS):
        slopes, curvatures = loss(margins)
        gradient = (
            penalty * coef + (costs * slopes * labels).astype(features.dtype) @ features
        )
        active = features[curvatures > 0]
        active *= np.sqrt(costs * curvatures)[curvatures > 0, None]
        step = -np.linalg.solve(np.diag(penalty) + active.T @ active, gradient)
        if -gradient @ step < 1e-4:
            break
        margin_delta = labels * (features @ step.astype(features.dtype))
        # Backtracking line search: halve the step while the slope at its end exceeds half the initial rate of descent.
        while (
            penalty * (coef + step) @ step
            + (costs * loss(margins + margin_delta)[0]) @ margin_delta
            > -gradient @ step / 2
        ):
            step, margin_delta = step / 2, margin_delta / 2
        coef = coef + step
        margins = margins + margin_delta
    return coef[:-1], float(coef[-1])


def fit_nonnegative_linear(
    features: np.ndarray,
    labels: np.ndarray,
    costs: np.ndarray | float,
    loss: LossFunction,
) -> tuple[np.ndarray, float]:
    """Run ``fit_linear`` repeatedly, dropping the feature with the lowest weight until all weights are nonnegative."""
    weights = np.zeros(features.shape[1])
    active_cols = np.arange(features.shape[1])
    while True:
        active_weights, bias = fit_linear(features[:, active_cols], labels, costs, loss)
        if (active_weights >= 0).all():
            weights[active_cols] = active_weights
            return weights, bias
        active_cols = np.delete(active_cols, active_weights.argmin())


def _normalize_and_pad(texts: Sequence[str]) -> list[str]:
    """Pad each text with a space on both sides and collapse runs of the same character to at most two."""
    codes = np.frombuffer(
        "".join([f" {text} \n" for text in texts]).encode("utf-32-le"), np.uint32
    )
    excess_repeats = np.flatnonzero(
        (codes[:-2] == codes[1:-1]) & (codes[:-2] == codes[2:])
    )
    return (
        np.delete(codes, excess_repeats).tobytes().decode("utf-32-le").split("\n")[:-1]
    )


def _split_passages(sentence: str) -> list[str]:
    """Split a sentence into sliding windows of words with 50% overlap."""
    words = sentence.split(" ")
    stride = _PASSAGE_WORDS // 2
    return [
        " ".join(words[start : start + _PASSAGE_WORDS])
        for start in range(0, len(words) - stride, stride)
    ]


def _fit_nystrom_svm(
    landmark_strings: list[str], kernel: np.ndarray, labels: np.ndarray, cost: float
) -> SentenceSvm:
    landmarks = Landmarks(landmark_strings)
    nystrom = landmarks.nystrom_map()
    weights, bias = fit_linear(kernel @ nystrom, labels, cost, squared_hinge)
    return SentenceSvm(landmarks, nystrom @ weights, bias)


def _greedy_stem_cover(insults: Sequence[str], clean_counts: Counter) -> Iterator[str]:
    """Greedily yield the word prefix that covers the most remaining insults, penalizing matches with clean words."""

    def count_stems(word_counts: Counter) -> Counter:
        counts = Counter()
        for word, count in zip(
            _normalize_and_pad(list(word_counts)), word_counts.values()
        ):
            counts.update(
                {
                    word[:end]: count
                    for end in range(
                        min(_MIN_STEM_CHARS, len(word)), _MAX_STEM_CHARS + 1
                    )
                }
            )
        return counts

    uncovered, clean_stem_counts = Counter(insults), count_stems(clean_counts)
    while insult_stem_counts := count_stems(uncovered):
        gains = {
            stem: count - _CLEAN_USE_COST * clean_stem_counts[stem]
            for stem, count in insult_stem_counts.items()
        }
        yield (
            best_stem := max(
                gains, key=lambda stem: gains[stem] * (1 + _LENGTH_BONUS * len(stem))
            )
        )
        uncovered = Counter(
            {
                word: count
                for word, count in uncovered.items()
                if not f" {word} ".startswith(best_stem)
            }
        )


def _obfuscate_word(word: str, rng: random.Random) -> str:
    """Randomly insert a few letters or spaces into the word, or delete one of its letters."""
    num_insertions = rng.randint(0, _MAX_INSERTED_CHARS)
    for _ in range(num_insertions or 1) if len(word) > 2 else ():
        position = rng.randrange(1, len(word))
        inserted_char = rng.choice(
            [" ", word[position], rng.choice(string.ascii_lowercase)]
        )
        word = (
            word[:position]
            + (inserted_char + word[position] if num_insertions else "")
            + word[position + 1 :]
        )
    return word
