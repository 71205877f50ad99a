"""Content-defined anchors for sliding text windows, selected by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is the hash of its minimizer, the n-gram that ranks lowest by hash. Identical windows have the same
anchor regardless of position, and adjacent windows usually share one, so a text has far fewer anchors than windows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from cartlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    positions_in_list,
    run_offsets,
)

# A run covers ``count`` windows from ``start``. ``grams`` is 1 if its anchor has a single position in the run, otherwise 2.
RUNS_SCHEMA = "array<struct<anchor: long, start: int, count: int, grams: int>>"

_WINDOWS_PER_BATCH = 1 << 15


def gram_length(window_size: int) -> int:
    """Return the largest power of two up to a third of the window size, balancing chance matches against anchor count."""
    return 1 << (max(window_size // 3, 1).bit_length() - 1)


def anchor_runs(texts: Sequence[bytes], window_size: int) -> pa.ListArray:
    """Return each text's maximal runs of consecutive windows sharing an anchor, as ``RUNS_SCHEMA``.

    The texts are concatenated and scanned once, then each is assigned the minimizer segments that overlap its windows.
    """
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    starts, gram_positions, anchors = np.concatenate(
        [*_sliding_minimizers(b"".join(texts), window_size), np.empty((3, 0), int)],
        axis=1,
    )
    stops = np.append(starts[1:], text_offsets[-1])

    window_starts = text_offsets[:-1]
    window_stops = text_offsets[1:] - window_size + 1
    first_segments = np.searchsorted(starts, window_starts, side="right") - 1
    segment_offsets = lengths_to_offsets(
        np.where(
            window_stops > window_starts,
            np.searchsorted(starts, window_stops) - first_segments,
            0,
        )
    )
    text_idx = parent_indices(segment_offsets)
    segment_idx = first_segments[text_idx] + positions_in_list(segment_offsets)
    starts = np.maximum(starts[segment_idx], window_starts[text_idx])
    stops = np.minimum(stops[segment_idx], window_stops[text_idx])

    run_bounds = run_offsets(text_idx, anchors[segment_idx])
    first_idx = run_bounds[:-1]
    last_idx = run_bounds[1:] - 1
    fields = {
        "anchor": anchors[segment_idx[first_idx]],
        "start": starts[first_idx] - window_starts[text_idx[first_idx]],
        "count": stops[last_idx] - starts[first_idx],
        "grams": 1
        + (
            gram_positions[segment_idx[first_idx]]
            != gram_positions[segment_idx[last_idx]]
        ),
    }
    run_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(run_bounds, segment_offsets), run_structs
    )


def _sliding_minimizers(data: bytes, window_size: int) -> Iterator[np.ndarray]:
    """Yield the window offsets where the leftmost minimizer changes, along with its position and hash.

    The n-gram hashes and their sliding minimum are both computed by span doubling, in a few passes per small chunk.
    """
    gram_size = gram_length(window_size)
    word_size = min(gram_size, 8)
    grams_per_window = window_size - gram_size + 1
    for chunk_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + window_size - 1]
        hashes = mix64(
            np.ndarray(
                len(chunk) - word_size + 1, f"<u{word_size}", chunk, strides=1
            ).astype(np.uint64)
        )
        span = word_size
        while span < gram_size:
            hashes = hashes[:-span] * (GOLDEN_GAMMA + 2 * span) + hashes[span:]
            span = 2 * span
        minimizers = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < grams_per_window:
            step = min(span, grams_per_window - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        starts = run_offsets(minimizers)[:-1]
        gram_positions = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
        yield np.array(
            [
                chunk_start + starts,
                chunk_start + gram_positions,
                hashes[gram_positions].view(np.int64),
            ]
        )
