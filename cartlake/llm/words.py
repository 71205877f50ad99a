"""Split a batch of texts into words and hash them, without allocating a Python object per word.

Downstream code identifies words and shingles by 64-bit hashes. The probability of any collision is about 3% among a
billion distinct words, and negligible among the shingles of a document pair.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    distinct_per_list,
    mix64,
    positions_in_list,
)

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_MAX_VECTORISED_LENGTH = 64


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``, empty if it is null."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Split on ASCII whitespace and lowercase A-Z."""
        return cls._split(texts, _WHITE_SPACE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Self:
        """Split into lowercased runs of Unicode letters and digits. The texts must be valid UTF-8."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        return cls._split(normalized, _NOT_ALPHANUMERIC)

    @classmethod
    def _split(cls, texts: pa.Array, separators: bytes) -> Self:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        edges = (in_word[1:] != in_word[:-1]).nonzero()[0]
        starts = edges[::2] + 1
        offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        return cls(data, starts, edges[1::2] - edges[::2], offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = (
            mix64(windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        pending = (lengths > 8).nonzero()[0]
        for offset in range(8, _MAX_VECTORISED_LENGTH, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = windows[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.starts[i] + lengths[i]]
            )
        return hashes

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct ``width``-word shingles as ascending signed hashes, and the per-text offsets.

        A text with fewer words yields one shingle of all its words, and a text without words yields none. The high
        bits of a hash encode the negated shingle length, so long shingles, which rarely match by chance, sort first.
        """
        hashes = self.hashes()
        counts = np.diff(self.bounds)
        short_texts = ((counts > 0) & (counts < width)).nonzero()[0]
        rolling = hashes.copy()
        short_hashes = hashes[self.bounds[short_texts]]
        for shift in range(1, width):
            rolling *= GOLDEN_GAMMA
            rolling[:-shift] += hashes[shift:]
            short_hashes = np.where(
                counts[short_texts] > shift,
                rolling[self.bounds[short_texts]],
                short_hashes,
            )
        rolling[self.bounds[short_texts]] = short_hashes
        num_shingles = np.minimum(counts, np.maximum(counts - width + 1, 1))
        offsets = lengths_to_offsets(num_shingles)
        starts = np.repeat(self.bounds[:-1], num_shingles) + positions_in_list(offsets)
        byte_offsets = lengths_to_offsets(self.lengths)
        lengths = (
            byte_offsets[starts + np.repeat(np.minimum(counts, width), num_shingles)]
            - byte_offsets[starts]
        )
        shingles = (mix64(rolling[starts]) >> 7).view(np.int64) - (
            np.minimum(lengths // 2, 63) << 57
        )
        distinct, _, offsets = distinct_per_list(shingles, offsets)
        return distinct, offsets
