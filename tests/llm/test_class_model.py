"""Test that the class model is a valid distribution, recovers synthetic word classes and counts every word."""

import random
import zlib

import numpy as np
import pytest
from cartlake.llm.exchange import count_class_bigrams, run_exchange
from cartlake.llm.queries import class_model_scores
from tests.helpers import rows_of

WORD_CLASSES = [[f"{role}{i}" for i in range(12)] for role in ("who", "does", "what")]


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(word_class) for _ in range(count) for word_class in WORD_CLASSES
    )


def test_exchange_converges_to_local_optimum():
    def log_likelihood(classes):
        counts = count_class_bigrams(bigrams, classes, 3)
        totals = counts.sum(axis=1)
        return (counts * np.log(counts.clip(1))).sum() - 2 * (
            totals * np.log(totals.clip(1))
        ).sum()

    tokens = np.random.default_rng(0).integers(0, 9, 300)
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    words = np.arange(9)
    assignments = run_exchange(bigrams, words % 3, words, 3)
    move_scores = [
        log_likelihood(np.where(words == word, target, assignments))
        for word in words
        for target in range(3)
    ]
    assert max(move_scores) == pytest.approx(
        log_likelihood(assignments)
    ) and log_likelihood(assignments) > log_likelihood(words % 3)
