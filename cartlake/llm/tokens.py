"""Tokenise documents and split them into chunks that fit a training sequence."""

import os
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from cartlake.llm.arrays import lengths_to_offsets, parent_indices, positions_in_list
from cartlake.llm.tasks import map_batches

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 512
_ID_LIST_TYPE = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer stored in the ``tokenizers`` library's file format. The file is only read on the driver.

    Attributes:
        file: Path to the tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``.
        end_id: The end-of-document token id, appended to each document.
        drops_white_space: Whether tokenising a text is equivalent to concatenating the token ids of its words. If so,
            each worker caches the ids of distinct words, which is many times faster.
    """

    file: str
    end_id: int
    drops_white_space: bool = False

    def definition(self) -> str:
        return Path(os.environ.get("TOKENIZER_DIR", ""), self.file).read_text(
            encoding="utf-8"
        )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenise each ``(doc_id, text)`` row, append the end token, and split into chunks of up to ``max_length`` ids.

    A null or empty text produces one chunk containing only the end token. Rows are processed independently, even if
    ``doc_id`` is null or duplicated. Other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (0-based), ``start`` (token offset), ``length``, and ``ids`` as little-endian uint32.
    """
    tokenize = partial(_tokenize_batch, vocabulary.definition(), vocabulary, max_length)
    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    return map_batches(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _tokenize_batch(
    definition: str, vocabulary: Vocabulary, max_length: int, batch: pa.RecordBatch
) -> list:
    encoder = _get_encoder(definition)
    ids, offsets = (
        encoder.by_word(batch["text"])
        if vocabulary.drops_white_space
        else encoder.by_text(batch["text"])
    )
    ids = np.insert(ids, offsets[1:], vocabulary.end_id).astype("<u4", copy=False)
    lengths = np.diff(offsets) + 1
    piece_offsets = lengths_to_offsets(-(-lengths // max_length))
    row_idx = parent_indices(piece_offsets)
    piece_idx = positions_in_list(piece_offsets)
    piece_lengths = np.minimum(lengths[row_idx] - piece_idx * max_length, max_length)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(piece_lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(row_idx), buffers)
    return [
        batch["doc_id"].take(row_idx),
        piece_idx,
        piece_idx * max_length,
        piece_lengths,
        packed_ids,
    ]


class _Encoder:
    """Encodes texts as flattened token ids and per-text offsets, using a bounded word cache."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = pa.array((encode(text).ids for text in texts.to_pylist()), _ID_LIST_TYPE)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            word_lists.offsets.to_numpy()
        ].astype(np.int64)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = (
            input_indices >= 0
        ).nonzero()[0]
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL].to_pylist()
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        words = pa.concat_arrays([self._words, misses])
        ids = pa.concat_arrays([self._ids, *map(self._encode, batches)])
        cache_size = (
            len(words) if len(words) <= _WORD_CACHE_SIZE else _WORD_CACHE_SIZE // 2
        )
        self._words, self._ids = words[:cache_size], ids[:cache_size]
        return ids.take(cache_indices)

    def _encode(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


_get_encoder = lru_cache(maxsize=1)(_Encoder)
