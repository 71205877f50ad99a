"""Distributed exchange clustering for a vocabulary of any size (based on Uszkoreit and Brants, 2008).

Words have contiguous ids and are partitioned into shards, with one row of class assignments per shard. Bigrams are
counted once, in tiles keyed by a word's shard and its neighbour's shard. Each sweep joins the assignments to the
tiles, aggregates each word's context counts by class, and reassigns all words in parallel. Only the class bigram
counts are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, spark_partition_id

from cartlake.llm.arrays import mix64, run_offsets
from cartlake.llm.exchange import MAX_SWEEPS, best_classes, best_move, log_likelihood
from cartlake.llm.tables import materialize
from cartlake.llm.tasks import SLICE_BYTES, map_batches, map_groups, map_runs

_SLOT_BITS = 15
_SLOTS = 1 << _SLOT_BITS
_LINK_BITS = 2 * _SLOT_BITS + 1
_TOKENS_PER_TASK = 4_000_000
# Class assignments for this many shards take 8 MB. Above that, a shuffle join gives the same result.
_BROADCAST_SHARDS = 128
# Below this fraction of all tokens, the gain from moving a word is approximately linear in its counts.
_SMALL_SHARE = 1e-4
_TILE_SCHEMA = "shard long, source long, links binary, counts binary"
_SHARD_SCHEMA = "shard long, tokens binary, classes binary"


@dataclass(frozen=True)
class ShardedExchange:
    """Clusters ``symbols`` words, with ``total`` occurrences overall, into the first ``open_classes`` classes.

    The first symbol marks the end of a text and the last represents all rare words. Each has its own fixed class.
    """

    symbols: int
    total: int
    open_classes: int

    @property
    def _shards(self) -> int:
        return -(-self.symbols // _SLOTS)

    @property
    def _shape(self) -> tuple[int, int, int]:
        """Shape of a shard's context counts: (word, next or previous, class). The last column counts self-bigrams."""
        return -(-self.symbols // self._shards), 2, self.open_classes + 3

    def run(self, texts: DataFrame, words: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Return the ``class`` of each ``token`` and the matrix of class bigram counts.

        Moves that each improve the likelihood may worsen it when applied together. Such a sweep is rolled back, and
        later sweeps move half as many words.

        Args:
            texts: Each text's token ids, as 32-bit ``codes``.
            words: The ``code``, ``token`` and initial ``class`` of every symbol except the last. Words that start in
                the rare-word class are assigned before the first sweep.
        """
        tiles = self._tiles(texts)
        words = words.withColumn("shard", col("code") % self._shards)
        shards = materialize(map_groups(words, ["shard"], self._pack, _SHARD_SCHEMA))
        contexts, pair_counts = self._surroundings(tiles, shards)
        modulus = 1
        for sweep in range(MAX_SWEEPS + 1):
            new_shards = materialize(
                map_runs(
                    contexts,
                    ["shard"],
                    partial(self._move, pair_counts, sweep, modulus),
                    _SHARD_SCHEMA,
                )
            )
            new_contexts, new_pair_counts = self._surroundings(tiles, new_shards)
            if not sweep or log_likelihood(new_pair_counts) > log_likelihood(
                pair_counts
            ):
                shards = new_shards
                contexts = new_contexts
                pair_counts = new_pair_counts
            elif (new_pair_counts != pair_counts).any():
                modulus *= 2
            elif modulus == 1:
                break
        return (
            map_runs(shards, ["shard"], self._unpack, "token long, class int"),
            pair_counts,
        )

    def _tiles(self, texts: DataFrame) -> DataFrame:
        tasks_per_shard = -(-self.total // (self._shards * _TOKENS_PER_TASK))
        links = map_batches(texts, self._link, _TILE_SCHEMA, SLICE_BYTES // 2)
        salted = links.repartition("shard", spark_partition_id() % tasks_per_shard)
        return materialize(
            map_batches(
                salted.sortWithinPartitions("shard", "source"),
                _merge_tiles,
                _TILE_SCHEMA,
                2 * SLICE_BYTES,
            )
        )

    def _surroundings(
        self, tiles: DataFrame, shards: DataFrame
    ) -> tuple[DataFrame, np.ndarray]:
        """Return the shards with each word's context counts by class, and the class bigram counts."""
        classes = shards.select(col("shard").alias("source"), "classes")
        joined = tiles.join(
            broadcast(classes) if self._shards <= _BROADCAST_SHARDS else classes,
            "source",
        )
        partial_counts = map_runs(
            joined, ["shard"], self._count, "shard long, around binary"
        )
        combined = shards.unionByName(
            partial_counts, allowMissingColumns=True
        ).repartition("shard")
        combined = combined.sortWithinPartitions("shard", isnull("classes"))
        contexts = materialize(
            map_runs(
                combined,
                ["shard"],
                self._add_up,
                f"{_SHARD_SCHEMA}, around binary, pairs array<long>",
            )
        )
        pair_counts = (
            contexts.select("pairs")
            .toArrow()["pairs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        return contexts, pair_counts.reshape(
            -1, self.open_classes + 2, self.open_classes + 2
        ).sum(axis=0, dtype=float)

    def _pack(self, batch: pa.RecordBatch, offsets: np.ndarray) -> list:
        rows = []
        for start, end in pairwise(offsets):
            words = batch.slice(start, end - start)
            slots = words["code"].to_numpy() // self._shards
            tokens = np.zeros(self._shape[0], np.int64)
            classes = np.full(self._shape[0], self.open_classes + 1, np.int16)
            tokens[slots], classes[slots] = (
                words["token"].to_numpy(),
                words["class"].to_numpy(),
            )
            rows.append(
                (words["shard"][0].as_py(), tokens.tobytes(), classes.tobytes())
            )
        return list(zip(*rows))

    def _unpack(self, rows: Iterator[dict]) -> Iterator[list]:
        for row in rows:
            slots = self._word_slots(row["shard"])
            yield [
                np.frombuffer(row["tokens"], np.int64)[slots],
                np.frombuffer(row["classes"], np.int16)[slots],
            ]

    def _word_slots(self, shard: int) -> np.ndarray:
        return (
            np.arange(shard or self._shards, self.symbols - 1, self._shards)
            // self._shards
        )

    def _link(self, batch: pa.RecordBatch) -> list:
        """Count bigrams in both directions. A link packs the word's slot, the direction and the neighbour's slot."""
        codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.int32).astype(
            np.int64
        )
        slots, shards = np.divmod(codes, self._shards)
        word_bits = shards * self._shards << _LINK_BITS | slots << _SLOT_BITS + 1
        neighbour_bits = shards << _LINK_BITS | slots
        directed_keys = word_bits + np.roll(
            neighbour_bits, -1
        ), word_bits + _SLOTS + np.roll(neighbour_bits, 1)
        keys, counts = np.unique(np.concatenate(directed_keys), return_counts=True)
        tiles = keys >> _LINK_BITS
        links = (keys & (1 << _LINK_BITS) - 1).astype(np.int32)
        offsets = run_offsets(tiles)
        packed = (
            [part.tobytes() for part in np.split(array, offsets[1:-1])]
            for array in (links, counts.astype(np.uint32))
        )
        return [*np.divmod(tiles[offsets[:-1]], self._shards), *packed]

    def _count(self, tiles: Iterator[dict]) -> Iterator[list]:
        contexts = np.zeros(self._shape, np.int64).ravel()
        width = self._shape[2]
        for tile in tiles:
            links = np.frombuffer(tile["links"], np.int32)
            row_idx = links >> _SLOT_BITS
            neighbours = links & _SLOTS - 1
            classes = np.frombuffer(tile["classes"], np.int16)[neighbours]
            if tile["shard"] == tile["source"]:
                classes[row_idx >> 1 == neighbours] = width - 1
            np.add.at(
                contexts,
                row_idx * width + classes,
                np.frombuffer(tile["counts"], np.uint32).astype(np.int64),
            )
        yield [[tile["shard"]], [_compress_counts(contexts)]]

    def _add_up(self, rows: Iterator[dict]) -> Iterator[list]:
        shard_row = next(rows)
        num_classes = self.open_classes + 2
        contexts = sum(
            (_decompress_counts(row["around"], self._shape) for row in rows),
            np.zeros(self._shape, np.int64),
        )
        classes = np.frombuffer(shard_row["classes"], np.int16)
        *following, self_counts = (
            np.bincount(classes, column, num_classes) for column in contexts[:, 0].T
        )
        pair_counts = (np.column_stack(following) + np.diag(self_counts)).astype(
            np.int64
        )
        yield [
            [shard_row["shard"]],
            [shard_row["tokens"]],
            [shard_row["classes"]],
            [_compress_counts(contexts.ravel())],
            [pair_counts.ravel()],
        ]

    def _move(
        self, pair_counts: np.ndarray, sweep: int, modulus: int, rows: Iterator[dict]
    ) -> Iterator[list]:
        for row in rows:
            old_classes = np.frombuffer(row["classes"], np.int16)
            slots = self._word_slots(row["shard"])
            hashes = mix64(np.frombuffer(row["tokens"], np.uint64)[slots] + sweep)
            slots = slots[
                (
                    hashes % modulus == 0
                    if sweep
                    else old_classes[slots] > self.open_classes
                )
            ]
            contexts = _decompress_counts(row["around"], self._shape).astype(float)
            classes = old_classes.copy()
            following = contexts[:, 0, :-1]
            preceding = contexts[:, 1, :-1]
            self_counts = contexts[:, 0, -1]
            classes[slots] = best_classes(
                pair_counts, following[slots], preceding[slots], self.open_classes
            )
            needs_exact_gain = (
                contexts[:, 0].sum(axis=1) > _SMALL_SHARE * self.total
            ) | (self_counts > 0)
            for slot in slots[needs_exact_gain[slots]] if sweep else ():
                word_context = following[slot], preceding[slot], self_counts[slot]
                classes[slot] = best_move(
                    pair_counts, old_classes[slot], *word_context, self.open_classes
                )
            yield [[row["shard"]], [row["tokens"]], [classes.tobytes()]]


def _merge_tiles(batch: pa.RecordBatch) -> list:
    """Merge each tile's rows by summing their counts, unless a sum would overflow uint32."""
    rows = []
    for start, end in pairwise(
        run_offsets(batch["shard"].to_numpy(), batch["source"].to_numpy())
    ):
        shards, sources, links, counts = (
            batch.slice(start, end - start).to_pydict().values()
        )
        keys = np.frombuffer(b"".join(links), np.int32).astype(np.int64) << 32
        keys = np.sort(keys | np.frombuffer(b"".join(counts), np.uint32))
        starts = run_offsets(keys >> 32)[:-1]
        distinct_links = (keys[starts] >> 32).astype(np.int32)
        sums = np.add.reduceat(keys & 0xFFFFFFFF, starts)
        if sums.max() >> 32:
            rows.extend(zip(shards, sources, links, counts))
        else:
            rows.append(
                (
                    shards[0],
                    sources[0],
                    distinct_links.tobytes(),
                    sums.astype(np.uint32).tobytes(),
                )
            )
    return list(zip(*rows))


def _compress_counts(counts: np.ndarray) -> bytes:
    """Encode each count as one byte capped at 255, then append the full values of the few that reach the cap."""
    return (
        np.minimum(counts, 255).astype(np.uint8).tobytes()
        + counts[counts >= 255].tobytes()
    )


def _decompress_counts(data: bytes, shape: tuple[int, ...]) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, np.prod(shape)).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[len(counts) :], np.int64)
    return counts.reshape(shape)
