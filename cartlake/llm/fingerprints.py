"""Weighted MinHash text fingerprints, using improved consistent weighted sampling (ICWS; Ioffe, 2010).

Each text is a bag of words weighted by term frequency. The probability that two texts match on a sample equals their
weighted Jaccard similarity: the sum of the per-term minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    length,
    lit,
    regexp_extract_all,
    zip_with,
)

from cartlake.llm.arrays import GOLDEN_GAMMA, distinct_per_list, mix64
from cartlake.llm.tasks import SLICE_BYTES, make_arrow_udf
from cartlake.llm.words import Words

_DIGITS_PER_SAMPLE = 4
_TABLE_CELLS = 1 << 24
_CELLS_PER_BATCH = 1 << 15


def with_fingerprints(
    df: DataFrame, text_cols: Mapping[str, Column | str], num_samples: int = 128
) -> DataFrame:
    """Add or replace a fingerprint column for each entry of ``text_cols``, named after its key. Requires no shuffle.

    A fingerprint has four hex digits per sample and depends only on the text, which is never truncated. Text is split
    on ASCII whitespace and A-Z is lowercased. Null and blank texts get the all-zero fingerprint.
    """
    slice_bytes = len(text_cols) * SLICE_BYTES
    fingerprint_udf = make_arrow_udf(
        df.sparkSession,
        partial(_compute_fingerprints, num_samples),
        "array<string>",
        slice_bytes,
    )
    temp_col = "_" * max(map(len, [*df.columns, *text_cols])) + "all"
    fingerprinted = df.withColumn(temp_col, fingerprint_udf(*text_cols.values()))
    return fingerprinted.withColumns(
        {name: col(temp_col)[i] for i, name in enumerate(text_cols)}
    ).drop(temp_col)


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching samples in two fingerprint columns."""
    left, right = (
        regexp_extract_all(name, lit("." * _DIGITS_PER_SAMPLE), 0)
        for name in (left_col, right_col)
    )
    num_matches = array_size(
        array_remove(zip_with(left, right, lambda a, b: a == b), False)
    )
    return num_matches * _DIGITS_PER_SAMPLE / length(left_col)


def weighted_minhash(
    terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return a 16-bit hash per ``(term, step)`` sample for each bag of hashed terms with positive weights.

    The random draws depend only on the term and weight, so they are computed once per pair and shared across bags.
    """
    pair_ids, unique_pairs = pd.factorize(
        terms ^ mix64(weights.astype(float).view(np.uint64))
    )
    unique_indices = np.empty(len(unique_pairs), dtype=np.int64)
    unique_indices[pair_ids] = np.arange(len(pair_ids))
    terms = terms[unique_indices]
    log_weights = np.log(weights[unique_indices]).astype(np.float32)
    bags = [
        (row, pair_ids[start:stop])
        for row, (start, stop) in enumerate(pairwise(offsets.tolist()))
        if stop > start
    ]
    signatures = np.zeros((len(offsets) - 1, num_samples), dtype=">u2")
    if not bags:
        return signatures
    nonempty_rows = np.array([[row] for row, _ in bags])
    for sample_ids in np.array_split(
        np.arange(num_samples),
        min(num_samples, len(terms) * num_samples // _TABLE_CELLS + 1),
    ):
        seeds = mix64(sample_ids.astype(np.uint64) + GOLDEN_GAMMA)
        batch_size = max(1, _CELLS_PER_BATCH // len(sample_ids))
        keys = np.empty((len(terms), len(sample_ids)), dtype=np.float32)
        for batch_start in range(0, len(terms), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            keys[batch], _ = _draw_keys_and_steps(
                terms[batch, None] ^ seeds, log_weights[batch, None]
            )
        min_pair_ids = np.array(
            [members[keys.take(members, axis=0).argmin(axis=0)] for _, members in bags]
        )
        _, steps = _draw_keys_and_steps(
            terms[min_pair_ids] ^ seeds, log_weights[min_pair_ids]
        )
        step_codes = (steps.astype(np.int64) + 1).view(np.uint64)
        signatures[nonempty_rows, sample_ids] = mix64(
            (terms[min_pair_ids] ^ seeds) + step_codes * GOLDEN_GAMMA
        )
    return signatures


def _draw_keys_and_steps(
    seeds: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ICWS log keys (the term with the smallest key is sampled) and steps (quantised log weights).

    Step width and key scale are Gamma(2, 1) variates, each the negative log of a product of two uniform variates.
    """
    hashes = mix64(seeds)
    bits16 = hashes.view(np.uint16).reshape(*seeds.shape, 4)
    bits32 = mix64(hashes).view(np.uint32).reshape(*seeds.shape, 2)
    width = -np.log(_uniform(bits16[..., 0], 16) * _uniform(bits16[..., 1], 16))
    scale = -np.log(
        _uniform(bits32[..., 0] >> 9, 23) * _uniform(bits32[..., 1] >> 9, 23)
    )
    shift = _uniform(bits16[..., 2], 16)
    steps = np.floor(log_weights / width + shift)
    return np.log(scale) - width * (steps - shift + 1), steps


def _uniform(values: np.ndarray, num_bits: int) -> np.ndarray:
    return (values.astype(np.float32) + 0.5) * 2.0**-num_bits


def _compute_fingerprints(num_samples: int, *columns: pa.Array) -> pa.ListArray:
    texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
    words = Words.between_spaces(texts.dictionary)
    signatures = weighted_minhash(
        *distinct_per_list(words.hashes(), words.bounds), num_samples
    )
    hex_signatures = pa.array([signature.tobytes().hex() for signature in signatures])
    row_major_indices = texts.indices.to_numpy().reshape(len(columns), -1).T.ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(row_major_indices) + 1, len(columns)),
        hex_signatures.take(row_major_indices),
    )
