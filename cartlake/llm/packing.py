"""Pack token pieces into training sequences by vector best fit (Panigrahy, Talwar, Uyeda and Wieder, 2011).

A sequence is a bin with three capacities: tokens, documents and attention cost. With block-diagonal attention (one
block per document), that cost is the sum of the squared document lengths.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from cartlake.llm.tables import materialize
from cartlake.llm.tasks import map_groups

_SEQUENCE_BITS = 24


@dataclass(frozen=True)
class VectorBestFit:
    """A vector bin packer, configured with the sequence capacities and a bin selection heuristic.

    Attributes:
        max_tokens: Sequence length in tokens.
        max_documents: Maximum number of pieces per sequence.
        attention_share: Maximum attention cost, as a fraction of the cost of one full-length piece. A piece that
            exceeds this limit gets its own sequence.
        weights: Weights for tokens, documents and attention cost, each normalized by its capacity.
        rule: ``residual_norm`` picks the sequence with the least residual capacity after placement; ``dot_product``
            picks the one whose residual capacity has the largest dot product with the piece's demand.
        shard_size: Approximate number of pieces per task. Each shard wastes less than one additional sequence.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"
    shard_size: int = 8192

    def __post_init__(self) -> None:
        if (
            min(
                self.max_tokens,
                self.max_documents,
                self.attention_share,
                self.shard_size,
            )
            <= 0
        ):
            raise ValueError("The capacities and shard_size must be positive")
        if self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"Unknown rule {self.rule!r}")

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Add ``sequence_id`` and ``offset`` to rows with a ``length``, replacing any columns with those names.

        Each row, including duplicates, is placed exactly once, and the pieces in a sequence are contiguous. A null
        length is treated as 0, and an oversized piece gets its own sequence. Other columns are preserved.
        """
        pieces = pieces.drop("sequence_id", "offset")
        indexed = pieces.select(
            struct("*").alias("row"),
            coalesce("length", lit(0)).cast("long").alias("length"),
            monotonically_increasing_id().alias("number"),
        )
        indexed = materialize(indexed)
        num_shards = max(1, math.ceil(indexed.count() / self.shard_size))
        sharded = indexed.withColumn("shard", pmod(xxhash64("number"), lit(num_shards)))
        schema = f"row struct<{pieces.schema.toNullable().toDDL()}>, sequence_id long, offset long"
        packed = map_groups(
            sharded, ["shard"], partial(_pack_shards, self), schema, order=["number"]
        )
        return packed.select("row.*", "sequence_id", "offset")

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack pieces in decreasing order of length, and return each piece's sequence index and token offset."""
        capacity = np.array(
            [
                [self.max_tokens],
                [self.max_documents],
                [self.attention_share * self.max_tokens**2],
            ]
        )
        demands = np.array([lengths, np.ones_like(lengths), lengths**2], dtype=float)
        scale = np.array(self.weights) / capacity.ravel() ** 2
        residual = np.repeat(capacity, len(lengths), axis=1)
        num_bins = 0
        sequences, offsets = np.zeros((2, len(lengths)), dtype=np.int64)
        for piece_idx in np.argsort(-lengths, kind="stable").tolist():
            demand = demands[:, piece_idx, None]
            feasible_bins = (residual[:, :num_bins] >= demand).all(axis=0).nonzero()[0]
            if not len(feasible_bins):
                best_bin, num_bins = num_bins, num_bins + 1
            elif self.rule == "residual_norm":
                best_bin = feasible_bins[
                    (
                        scale @ (residual.take(feasible_bins, axis=1) - demand) ** 2
                    ).argmin()
                ]
            else:
                best_bin = feasible_bins[
                    (scale @ (residual.take(feasible_bins, axis=1) * demand)).argmax()
                ]
            sequences[piece_idx], offsets[piece_idx] = (
                best_bin,
                self.max_tokens - residual[0, best_bin],
            )
            residual[:, best_bin] -= demand[:, 0]
        return sequences, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with the concatenated ``ids`` and the pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    metadata_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", token_ids.alias("ids"), *metadata_cols)


def _pack_shards(
    packer: VectorBestFit, batch: pa.RecordBatch, bounds: np.ndarray
) -> list:
    lengths = batch["length"].to_numpy()
    sequences, offsets = np.concatenate(
        [packer.place(lengths[start:end]) for start, end in pairwise(bounds)], axis=1
    )
    return [
        batch["row"],
        batch["shard"].to_numpy() << _SEQUENCE_BITS | sequences,
        offsets,
    ]
