"""Maximum-likelihood word clustering for a class bigram model, using the exchange algorithm (Kneser and Ney, 1993).

Up to a constant, the log likelihood is ``sum f(class bigram count) - 2 * sum f(class count)`` with ``f(n) = n log n``.
"""

import numpy as np

MAX_SWEEPS = 10


def run_exchange(
    bigrams: np.ndarray,
    classes: np.ndarray,
    movable_words: np.ndarray,
    num_target_classes: int,
) -> np.ndarray:
    """Greedily reassign ``movable_words`` among the first ``num_target_classes`` until stable or ``MAX_SWEEPS``."""
    classes, num_classes = classes.copy(), max(classes.max() + 1, num_target_classes)
    class_bigrams = count_class_bigrams(bigrams, classes, num_classes)
    for _ in range(MAX_SWEEPS):
        previous_classes = classes.copy()
        for word in movable_words:
            self_loops = bigrams[word, word]
            successors, predecessors = (
                np.bincount(classes, counts, num_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            successors[classes[word]] -= self_loops
            predecessors[classes[word]] -= self_loops
            _add(class_bigrams, classes[word], -successors, -predecessors, -self_loops)
            classes[word] = _likelihood_gains(
                class_bigrams, successors, predecessors, self_loops
            )[:num_target_classes].argmax()
            _add(class_bigrams, classes[word], successors, predecessors, self_loops)
        if (classes == previous_classes).all():
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(num_classes)[classes]
    return membership.T @ bigrams @ membership


def best_classes(
    class_bigrams: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    num_target_classes: int,
) -> np.ndarray:
    """Run one exchange step for a batch of words, given each word's successor and predecessor counts by class.

    Word counts must be small relative to class counts, so that the gain of a move is linear in the word's counts.
    """
    smoothed = class_bigrams + 0.5
    log_forward, log_backward = (
        np.log(counts / counts.sum(axis=1, keepdims=True))
        for counts in (smoothed, smoothed.T)
    )
    return (
        successors @ log_forward[:num_target_classes].T
        + predecessors @ log_backward[:num_target_classes].T
    ).argmax(axis=1)


def best_move(
    class_bigrams: np.ndarray,
    current_class: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
    num_target_classes: int,
) -> int:
    """Return the best class for a word of any frequency in ``current_class``, holding all other words fixed."""
    remaining_bigrams = class_bigrams.copy()
    _add(remaining_bigrams, current_class, -successors, -predecessors, -self_loops)
    return _likelihood_gains(remaining_bigrams, successors, predecessors, self_loops)[
        :num_target_classes
    ].argmax()


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the log likelihood of a corpus with these class bigram counts, up to a constant."""
    return _xlogx(class_bigrams).sum() - 2 * _xlogx(class_bigrams.sum(axis=1)).sum()


def _add(
    class_bigrams: np.ndarray,
    class_id: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[class_id] += successors
    class_bigrams[:, class_id] += predecessors
    class_bigrams[class_id, class_id] += self_loops


def _likelihood_gains(
    class_bigrams: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the log likelihood gain from adding an unassigned word to each class."""
    baseline = _xlogx(class_bigrams)
    class_totals = class_bigrams.sum(axis=1) + predecessors
    diagonal = class_bigrams.diagonal()
    bigram_gains = (
        _xlogx(class_bigrams + successors)
        - baseline
        + _xlogx(class_bigrams.T + predecessors)
        - baseline.T
    )
    np.fill_diagonal(
        bigram_gains,
        _xlogx(diagonal + successors + predecessors + self_loops) - _xlogx(diagonal),
    )
    return bigram_gains.sum(axis=1) - 2 * (
        _xlogx(class_totals + successors.sum() + self_loops) - _xlogx(class_totals)
    )


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
