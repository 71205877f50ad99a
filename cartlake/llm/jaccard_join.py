"""An exact Jaccard self-join on word shingles, with count-vector R-trees.

Each tree is local to one task, so the corpus is first partitioned into tiles such that every similar pair shares one:

1. Prefix filtering: shingles are ordered from rare to frequent. Two similar sets must have overlapping prefixes.
2. Blocking: every shingle has a leader, the first document seen with it. A document is assigned to the *block* of each
   leader in its prefix. Shingles from one passage have few distinct leaders, so replication stays low. Prefixes are
   slightly extended, which lets a document prune a few shingles *per* candidate partner. Incidental phrases shared
   with unrelated documents, which grow in number with the corpus, therefore don't cause extra replication.
3. Tiling: a large block is split into parts, and a *tile* compares one part with itself or with another part.

Within a tile the tree bounds overlaps, and the remaining candidate pairs are verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.arrays import parent_indices, positions_in_list, run_offsets
from cartlake.llm.components import connected_components
from cartlake.llm.rtree import RTree
from cartlake.llm.tables import materialize, workspace
from cartlake.llm.tasks import map_batches, map_groups
from cartlake.llm.words import Words
from cartlake.operators.joins import lookup_join

_FREQUENT_IN_SLICE = 3
# A set may prune ``size * percent / _SPARE_DIVISOR`` shingles per partner, which is 2% of the minimum overlap.
_SPARE_DIVISOR = 5000
# Width of the bitmask that partners are hashed into. Collisions only make pruning more conservative.
_PARTNER_BITS = 64
_POSTING_SCHEMA = "shingle long, doc_id long, leader long, ties long"
_BYTES_PER_EXTRA_SLOT = 16_384
_CROSS_PART_SAMPLE_MODULUS = 16
_TILE_KEYS = ["block", "probe_part", "index_part"]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents ``(doc_id, text)`` whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words has one shingle.
    Null or blank texts have none and never match, nor do rows with a null id. Texts are never truncated. Rows that
    share an id are treated as one document with the union of their matches. Other columns are ignored.

    Attributes:
        part_size: Approximate number of texts per block that a task processes at once; a long text counts as several.
        frequent_limit: Maximum number of frequent shingles to broadcast. Neither setting affects the results.
    """

    width: int = 5
    percent: int = 75
    part_size: int = 256
    frequent_limit: int = 500_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).

        Pairs that are already connected are skipped, so the cost of a duplicate cluster is linear in its size. Each
        part of a large block is self-joined first. After that, only the members outside the block's largest
        component need to be compared with the other parts.
        """
        with workspace(docs.sparkSession) as retain:
            stats = self._census(docs)
            representatives = _map_to_representatives(stats)
            members = self._members(docs, stats, representatives)
            exact_duplicates = representatives.where("doc_id != original_id").select(
                "doc_id", "original_id"
            )
            roots = connected_components(
                self._spanning_links(_within_part_tiles(members)).union(
                    exact_duplicates
                )
            )
            split_members = members.where("parts > 1")
            if not split_members.isEmpty():
                labelled = split_members.join(
                    roots.toDF("doc_id", "root"), "doc_id", "left"
                )
                labelled = materialize(
                    labelled.withColumn("label", coalesce("root", "doc_id"))
                )
                cross_edges = materialize(
                    self._spanning_links(
                        _cross_part_tiles(_minority_label_members(labelled), labelled)
                    )
                )
                if not cross_edges.isEmpty():
                    roots = connected_components(roots.union(cross_edges))
            result = stats.join(roots.toDF("doc_id", "root"), "doc_id", "left")
            return retain(
                result.select(
                    "doc_id",
                    "n_shingles",
                    coalesce("root", "doc_id").alias("component_id"),
                )
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Find all similar pairs of distinct shingle sets, and map each document to its set's representative.

        Returns:
            The pairs ``(doc_id, other_id, overlap, union)`` of representatives (the minimum id per set), with
            ``doc_id < other_id``; and the mapping ``(doc_id, original_id)`` for all documents that have shingles.
        """
        stats = self._census(docs)
        representatives = _map_to_representatives(stats)
        with workspace(docs.sparkSession) as retain:
            members = self._members(docs, stats, representatives)
            tiles = _cross_part_tiles(members, members)
            edges = map_groups(
                tiles,
                _TILE_KEYS,
                self._all_links,
                "doc_id long, other_id long, overlap long, union long",
            )
            return retain(edges.distinct()), representatives.drop("n_shingles")

    def _census(self, docs: DataFrame) -> DataFrame:
        schema = "doc_id long, n_shingles long, set_digest binary, led array<long>, led_counts array<long>"
        return materialize(
            map_batches(docs.select("doc_id", "text"), self._count_shingles, schema)
        )

    def _count_shingles(self, batch: pa.RecordBatch) -> list:
        """Compute each set's size and digest. Shingles frequent in this batch are listed on their first document."""
        shingles, bounds = Words.between_spaces(batch["text"]).shingle_sets(self.width)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(bounds)
        ]
        ordered = np.sort(shingles)
        lag = _FREQUENT_IN_SLICE - 1
        frequent, excess_counts = np.unique(
            ordered[lag:][ordered[lag:] == ordered[:-lag]], return_counts=True
        )
        frequent_idx = pd.Index(frequent).get_indexer(shingles)
        hits = (frequent_idx >= 0).nonzero()[0]
        first_hits = hits[~pd.Index(frequent_idx[hits]).duplicated()]
        to_list_array = partial(
            pa.ListArray.from_arrays, np.searchsorted(first_hits, bounds)
        )
        counts = excess_counts[frequent_idx[first_hits]] + lag
        return [
            batch["doc_id"],
            np.diff(bounds),
            digests,
            to_list_array(shingles[first_hits]),
            to_list_array(counts),
        ]

    def _members(
        self, docs: DataFrame, stats: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Return the documents in each block, with the number of ``parts`` the block is split into."""
        valid_docs = docs.select(col("doc_id").cast("long"), "text").where(
            "doc_id IS NOT NULL"
        )
        members = valid_docs.join(
            materialize(self._seats(valid_docs, stats, representatives)).hint(
                "shuffle_hash"
            ),
            "doc_id",
        )
        weight = 1 + floor(octet_length("text") / _BYTES_PER_EXTRA_SLOT)
        members = materialize(members.withColumn("share", weight / self.part_size))
        with_parts = lookup_join(
            members,
            _part_counts(members, "parts").where("parts > 1"),
            ["block"],
            "left",
        )
        return with_parts.fillna({"parts": 1}).withColumn("label", col("doc_id"))

    def _seats(
        self, docs: DataFrame, stats: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Assign documents to blocks, skipping exact duplicates."""
        batch_counts = stats.selectExpr(
            "coalesce(doc_id, 0) AS doc_id", "inline(arrays_zip(led, led_counts))"
        )
        totals = batch_counts.groupBy("led").agg(
            F.sum("led_counts").alias("total"), F.min("doc_id").alias("leader")
        )
        frequent = (
            totals.orderBy(desc("total"), "led").limit(self.frequent_limit).toArrow()
        )
        ranked_shingles, leaders = (
            frequent[name].to_numpy()[::-1] for name in ("led", "leader")
        )
        extract_prefixes = partial(self._prefixes, pd.Index(ranked_shingles), leaders)
        sizes = (
            representatives.where("doc_id = original_id")
            .groupBy("doc_id")
            .agg(F.min("n_shingles").alias("size"))
        )
        postings = materialize(
            _shared_postings(map_batches(docs, extract_prefixes, _POSTING_SCHEMA)).drop(
                "block", "partners"
            )
        )
        sized_postings = _shared_postings(postings.join(sizes, "doc_id")).fillna(
            {"ties": 1}
        )
        pruned = map_groups(
            sized_postings,
            ["doc_id"],
            self._without_spare_ties,
            _POSTING_SCHEMA,
            order=["block", "partners"],
        )
        return _shared_postings(pruned).select("doc_id", "block").distinct()

    def _without_spare_ties(self, batch: pa.RecordBatch, bounds: np.ndarray) -> list:
        """Prune each document's lowest-weight postings without exceeding the per-partner shingle budget."""
        doc_ids, blocks, partner_masks = (
            batch[name].to_numpy() for name in ("doc_id", "block", "partners")
        )
        runs = run_offsets(doc_ids, blocks, partner_masks)
        weights = np.add.reduceat(batch["ties"].to_numpy(), runs[:-1])
        doc_idx = parent_indices(bounds)[runs[:-1]]
        order = np.lexsort((weights, doc_idx))
        weights = weights[order]
        partner_masks = partner_masks[runs[order]]
        budget = batch["size"].to_numpy()[runs[:-1]] * self.percent // _SPARE_DIVISOR
        doc_starts = run_offsets(doc_idx)[:-1]
        keep_mask = np.zeros(len(weights), dtype=bool)
        for bit in range(_PARTNER_BITS):
            cost = (partner_masks >> bit & 1) * weights
            running_cost = np.cumsum(cost)
            keep_mask[
                order[
                    (cost > 0)
                    & (
                        running_cost - (running_cost - cost)[doc_starts][doc_idx]
                        > budget
                    )
                ]
            ] = True
        return (
            batch.select(["shingle", "doc_id", "leader", "ties"])
            .filter(np.repeat(keep_mask, np.diff(runs)))
            .columns
        )

    def _prefixes(
        self, frequent: pd.Index, leaders: np.ndarray, batch: pa.RecordBatch
    ) -> list:
        """Build postings for the rare shingles in each prefix and for the leaders of its frequent shingles.

        Shuffling on a frequent shingle would cause skew, so its leader is keyed by the document's own id instead.
        Each prefix is extended by the pruning budgets of its set and of the largest possible partner, so that similar
        sets still share a shingle after pruning.
        """
        shingles, bounds = Words.between_spaces(batch["text"]).shingle_sets(self.width)
        sizes = np.diff(bounds)
        doc_idx = parent_indices(bounds)
        rank = frequent.get_indexer(shingles)
        prefix_sizes = (
            sizes * (100 - self.percent) // 100
            + 1
            + sizes * (self.percent + 100) // _SPARE_DIVISOR
        )
        frequency_order = np.argsort(
            doc_idx * (len(frequent) + 1) + rank, kind="stable"
        )
        prefix = frequency_order[
            positions_in_list(bounds) < np.repeat(prefix_sizes, sizes)
        ]
        doc_ids = batch["doc_id"].to_numpy()[doc_idx[prefix]]
        rank = rank[prefix]
        rare = pa.table(
            {"shingle": shingles[prefix[rank < 0]], "doc_id": doc_ids[rank < 0]}
        )
        by_leader = pa.table(
            {"doc_id": doc_ids[rank >= 0], "leader": leaders[rank[rank >= 0]]}
        )
        by_leader = by_leader.group_by(
            by_leader.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        postings = pa.concat_tables(
            [rare, by_leader.append_column("shingle", by_leader["doc_id"])],
            promote_options="default",
        )
        return [column.combine_chunks() for column in postings.columns]

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        return map_groups(tiles, _TILE_KEYS, self._merge_labels, "node long, root long")

    def _merge_labels(self, batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        """Within each tile, map every label to the minimum label reachable through verified pairs."""
        edges = set()
        for labels, sets, candidates in self._tiles(batch, bounds):
            roots = labels.copy()
            for probes, hits in candidates:
                unconnected = roots[probes] != roots[hits]
                for left, right in zip(
                    probes[unconnected].tolist(), hits[unconnected].tolist()
                ):
                    if roots[left] != roots[right] and self._verify(
                        sets[left], sets[right]
                    ):
                        min_root, max_root = sorted((roots[left], roots[right]))
                        roots[roots == max_root] = min_root
            edges.update(
                zip(labels[labels != roots].tolist(), roots[labels != roots].tolist())
            )
        return np.array(list(edges), dtype=np.int64).reshape(-1, 2).T

    def _all_links(self, batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        edges = [
            (labels[left], labels[right], *sizes)
            for labels, sets, candidates in self._tiles(batch, bounds)
            for probes, hits in candidates
            for left, right in zip(probes.tolist(), hits.tolist())
            if labels[left] < labels[right]
            and (sizes := self._verify(sets[left], sets[right]))
        ]
        return np.array(edges, dtype=np.int64).reshape(-1, 4).T

    def _tiles(
        self, batch: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list, Iterator]]:
        """Yield the labels, shingle sets and R-tree candidate pairs of each tile that needs comparisons."""
        shingles, bounds = Words.between_spaces(batch["text"]).shingle_sets(self.width)
        labels, is_probe, is_indexed = (
            np.asarray(batch[name]) for name in ("label", "probing", "indexed")
        )
        for start, end in pairwise(tile_bounds.tolist()):
            probes = is_probe[start:end].nonzero()[0]
            entries = is_indexed[start:end].nonzero()[0]
            if (
                len(probes)
                and len(entries)
                and (labels[start:end] != labels[start]).any()
            ):
                offsets = bounds[start : end + 1]
                tree = RTree.of_sets(
                    shingles[offsets[0] : offsets[-1]], offsets - offsets[0], entries
                )
                sets = [
                    shingles[set_start:set_end]
                    for set_start, set_end in pairwise(offsets.tolist())
                ]
                yield labels[start:end], sets, tree.candidates(probes, self.percent)

    def _verify(self, left: np.ndarray, right: np.ndarray) -> tuple[int, int] | None:
        """Return the intersection and union sizes of two sorted sets, or ``None`` if below the similarity threshold."""
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        union = len(left) + len(right) - overlap
        return (overlap, union) if 100 * overlap >= self.percent * union else None


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, preserving all columns.

    If several rows have that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    root_counts = (
        join.groups(docs).where("doc_id = component_id").groupBy("doc_id").count()
    )
    root_counts = materialize(root_counts.toDF("doc_id", "rows"))
    unique_rows = docs.join(
        root_counts.where("rows = 1").hint("shuffle_hash"), "doc_id", "left_semi"
    )
    deduped = unique_rows.select(*(docs[f"`{name}`"] for name in docs.columns)).union(
        docs.where("doc_id IS NULL")
    )
    if root_counts.where("rows > 1").isEmpty():
        return deduped
    row_structs = docs.select(
        "doc_id", struct("text").alias("order"), struct("*").alias("row")
    )
    duplicate_rows = row_structs.join(
        root_counts.where("rows > 1"), "doc_id", "left_semi"
    )
    return deduped.union(
        duplicate_rows.groupBy("doc_id")
        .agg(min_by("row", "order").alias("row"))
        .select("row.*")
    )


def _map_to_representatives(stats: DataFrame) -> DataFrame:
    sets = stats.where("doc_id IS NOT NULL AND n_shingles > 0").select(
        "doc_id", "n_shingles", "set_digest"
    )
    representatives = materialize(
        sets.groupBy("set_digest").agg(F.min("doc_id").alias("original_id"))
    )
    return materialize(sets.join(representatives, "set_digest").drop("set_digest"))


def _shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose shingle is frequent or shared, adding its ``block`` and a ``partners`` bitmask."""
    shingle_window = Window.partitionBy("shingle")
    is_rare = isnull("leader")
    doc_bit = expr(f"shiftleft(1L, int(pmod(xxhash64(doc_id), {_PARTNER_BITS})))")
    doc_count = count("*").over(shingle_window)
    doc_mask = bit_or(doc_bit).over(shingle_window)
    partner_mask = when(
        bit_count(doc_mask) == doc_count, doc_mask.bitwiseXOR(doc_bit)
    ).otherwise(doc_mask)
    block = coalesce(
        "leader", when(doc_count > 1, F.min("doc_id").over(shingle_window))
    )
    with_blocks = postings.withColumns(
        {"block": block, "partners": when(is_rare, partner_mask).otherwise(-1)}
    )
    return with_blocks.where("block IS NOT NULL")


def _part_counts(members: DataFrame, output_col: str) -> DataFrame:
    return materialize(
        members.groupBy("block").agg(ceil(F.sum("share")).alias(output_col))
    )


def _hash_bucket(num_buckets: Column | str, seed: int = 0) -> Column:
    return pmod(xxhash64("block", "doc_id", lit(seed)), num_buckets)


def _assign_to_tiles(
    members: DataFrame,
    probe_part: Column,
    index_part: Column,
    is_probe: bool,
    is_indexed: bool,
) -> DataFrame:
    role_flags = lit(is_probe).alias("probing"), lit(is_indexed).alias("indexed")
    tile_keys = "block", probe_part.alias("probe_part"), index_part.alias("index_part")
    return members.select(*tile_keys, "label", "text", *role_flags)


def _within_part_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per part, replicating a sample of members to a second part to connect duplicates across parts."""
    extra_part = when(
        _hash_bucket(lit(_CROSS_PART_SAMPLE_MODULUS), seed=1) == 0,
        _hash_bucket("parts", seed=2),
    ).otherwise(_hash_bucket("parts"))
    return _assign_to_tiles(
        members,
        lit(0),
        explode(array_distinct(array(_hash_bucket("parts"), extra_part))),
        True,
        True,
    )


def _minority_label_members(members: DataFrame) -> DataFrame:
    """Return the members whose label isn't the most common one in their block."""
    counts = members.groupBy("block", "label").count()
    top_labels = materialize(
        counts.groupBy("block").agg(
            F.max(struct("count", "label"))["label"].alias("largest")
        )
    )
    return lookup_join(members, top_labels, ["block"]).where("label != largest")


def _cross_part_tiles(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Build tiles that pair each probe with every member of its block."""
    counts = _part_counts(probes, "probe_parts")
    probes = lookup_join(probes, counts, ["block"])
    members = lookup_join(members, counts, ["block"])
    probe_side = _assign_to_tiles(
        probes,
        _hash_bucket("probe_parts"),
        expr("explode(sequence(0, parts - 1))"),
        True,
        False,
    )
    return probe_side.union(
        _assign_to_tiles(
            members,
            expr("explode(sequence(0, probe_parts - 1))"),
            _hash_bucket("parts"),
            False,
            True,
        )
    )
