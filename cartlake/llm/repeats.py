"""Find and deduplicate repeated substrings in a corpus using sharded suffix arrays.

A *window* is a substring of ``min_length`` bytes. Its *anchor* (minimizer) is its n-gram with the smallest hash, so
identical windows share an anchor. Consecutive windows with the same anchor form a *segment*. Only segments whose anchor
occurs more than once are extracted. These are deduplicated and grouped by anchor, so that all segments of an anchor
are in the same suffix array, whose LCP interval tree yields the maximal repeats and all their occurrences.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    xxhash64,
)

from cartlake.llm.anchors import RUNS_SCHEMA, anchor_runs, gram_length
from cartlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    positions_in_list,
    run_offsets,
)
from cartlake.llm.suffix_array import Suffixes
from cartlake.llm.tables import materialize, workspace
from cartlake.llm.tasks import map_batches, map_groups

_SEGMENT_SLICE_BYTES = 1 << 19
_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"
_DOCUMENT_KEYS = ["doc_id", "version"]
_SEGMENT_KEYS = ["anchor", "digest"]


@dataclass(frozen=True)
class RepeatFinder:
    """Finds repeated substrings of at least ``min_length`` UTF-8 bytes in documents ``(doc_id, text)``.

    Matches may overlap but never cross document boundaries. Null text is treated as empty, and texts are never
    truncated. Rows with a null id are excluded from matching. Rows with the same id and text count as one document;
    different texts with the same id are separate documents, in an arbitrary but deterministic order. Other columns
    are ignored.

    Attributes:
        shard_limit: Maximum number of distinct segments per anchor in a suffix array. Skewed anchors above the limit
            are split into individual windows and distributed across all tasks. This does not change which bytes match.
    """

    min_length: int = 100
    shard_limit: int = 32_768

    def __post_init__(self) -> None:
        if self.min_length < 1:
            raise ValueError("min_length must be positive")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove all but the first occurrence of each repeat, ordered by id and then by position.

        Returns:
            For each row, the ``doc_id``, the maximal ``removed`` byte ranges ``(start, stop)``, and the ``kept`` bytes.
            A range may split a multi-byte character; use ``make_valid_utf8`` to convert ``kept`` back to text.
        """
        with workspace(docs.sparkSession) as save_result:
            occurrences, segments = self._segments(docs)
            duplicated = occurrences.join(
                segments.filter("copied").select(*_SEGMENT_KEYS, "first"), _SEGMENT_KEYS
            )
            duplicate_spans = duplicated.filter("place != first").selectExpr(
                "place.*", "place.start + size AS stop"
            )
            schema = "doc_id long, version long, start long, stop long"
            spans = _map_by_anchor(segments, self._later_occurrences, schema).union(
                duplicate_spans
            )
            spans = save_result(
                spans.groupBy(*_DOCUMENT_KEYS).agg(
                    collect_list(struct("start", "stop")).alias("spans")
                )
            )
        with_spans = _to_versioned_bytes(docs).join(
            spans.hint("shuffle_hash"), _DOCUMENT_KEYS, "left"
        )
        return map_batches(
            with_spans,
            _remove_spans,
            f"doc_id long, removed {_SPANS_SCHEMA}, kept binary",
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return every occurrence of each repeat as a row ``(repeat_id, length, doc_id, start)``.

        Repeats that are maximal within their segments are merged as long as they have the same occurrences. A group
        therefore also ends inside a passage with additional occurrences, which forms a separate group.
        """
        with workspace(docs.sparkSession) as save_result:
            occurrences, segments = self._segments(docs)
            schema = "anchor long, digest long, piece long, offset long, length long"
            pieces = _map_by_anchor(segments, self._pieces, schema).distinct()
            matches = occurrences.join(materialize(pieces), _SEGMENT_KEYS)
            matches = matches.select("piece", "length", "place.*", "offset").withColumn(
                "start", expr("start + offset")
            )
            return save_result(
                _merge_overlapping_pieces(
                    materialize(matches.drop("offset").distinct())
                )
            )

    def _segments(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all occurrences of candidate segments, and the distinct segments with their ``first`` location."""
        texts = _to_versioned_bytes(docs).filter("doc_id IS NOT NULL")
        with workspace(docs.sparkSession) as save_result:
            with_runs = texts.join(
                self._marks(texts).hint("shuffle_hash"), _DOCUMENT_KEYS
            )
            schema = "doc_id long, version long, start long, anchor long, periodic boolean, bytes binary"
            candidates = save_result(
                _with_digests(map_batches(with_runs, self._cut_out, schema))
            )
        segment_counts = candidates.groupBy("anchor").agg(
            count_distinct("digest").alias("variety")
        )
        skewed_anchors = materialize(
            segment_counts.filter(col("variety") > self.shard_limit)
        )
        if not skewed_anchors.isEmpty():
            windows = self._windows(
                candidates.join(skewed_anchors, "anchor", "left_semi")
            )
            candidates = candidates.join(
                skewed_anchors, "anchor", "left_anti"
            ).unionByName(windows)
        occurrences = candidates.withColumn("place", struct(*_DOCUMENT_KEYS, "start"))
        segments = occurrences.groupBy(*_SEGMENT_KEYS, "periodic", "bytes").agg(
            F.min("place").alias("first"),
            (F.min("place") != F.max("place")).alias("copied"),
        )
        return occurrences.select(*_SEGMENT_KEYS, "place", "size"), materialize(
            segments
        )

    def _marks(self, texts: DataFrame) -> DataFrame:
        """Return the anchor ``runs`` and the repeated (``shared``) anchors of each document with a repeated anchor."""
        with workspace(texts.sparkSession) as save_result:
            runs = materialize(
                map_batches(
                    texts,
                    self._anchored,
                    f"doc_id long, version long, runs {RUNS_SCHEMA}",
                )
            )
            anchor_counts = (
                runs.selectExpr("inline(runs)")
                .groupBy("anchor")
                .agg(F.sum("grams").alias("grams"))
            )
            repeated = materialize(anchor_counts.filter("grams > 1").select("anchor"))
            anchors = runs.select("doc_id", explode("runs.anchor").alias("anchor"))
            shared = anchors.join(repeated.hint("shuffle_hash"), "anchor", "left_semi")
            shared = shared.groupBy("doc_id").agg(collect_set("anchor").alias("shared"))
            return save_result(
                runs.join(shared.hint("shuffle_hash"), "doc_id").dropDuplicates(
                    _DOCUMENT_KEYS
                )
            )

    def _anchored(self, batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["version"],
            anchor_runs(batch["bytes"].to_pylist(), self.min_length),
        ]

    def _cut_out(self, batch: pa.RecordBatch) -> list:
        """Extract runs with a shared anchor as segments. A run is split only where its text is periodic."""
        anchors, starts, counts, grams = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        row_idx = parent_indices(
            lengths_to_offsets(batch["runs"].value_lengths().to_numpy())
        )
        max_windows = self.min_length - gram_length(self.min_length) + 1
        offsets = lengths_to_offsets(
            np.where(
                np.isin(anchors, batch["shared"].flatten().to_numpy()),
                -(-counts // max_windows),
                0,
            )
        )
        run = parent_indices(offsets)
        offset_in_run = positions_in_list(offsets) * max_windows
        starts, row_idx = starts[run] + offset_in_run, row_idx[run]
        stops = (
            starts
            + np.minimum(counts[run] - offset_in_run, max_windows)
            + self.min_length
            - 1
        )
        texts = batch["bytes"].to_pylist()
        segments = [
            texts[i][start:stop]
            for i, start, stop in zip(row_idx.tolist(), starts.tolist(), stops.tolist())
        ]
        return [
            batch["doc_id"].take(row_idx),
            batch["version"].take(row_idx),
            starts,
            anchors[run],
            grams[run] > 1,
            segments,
        ]

    def _windows(self, segments: DataFrame) -> DataFrame:
        exploded = segments.withColumn(
            "offset", explode(sequence(lit(0), col("size") - self.min_length))
        )
        window = substring("bytes", col("offset") + 1, self.min_length)
        updates = {
            "anchor": xxhash64("anchor", window),
            "start": expr("start + offset"),
            "periodic": lit(False),
        }
        return _with_digests(
            exploded.withColumns(updates | {"bytes": window}).drop("offset")
        )

    def _suffixes(
        self, batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> tuple[pa.RecordBatch, Suffixes]:
        """Return the filtered batch and its suffixes in corpus order.

        A non-periodic segment that is the only one for its anchor is skipped, as it can only match its own duplicates.
        """
        shares_anchor = np.repeat(np.diff(group_offsets) > 1, np.diff(group_offsets))
        batch = batch.filter(
            shares_anchor | batch["periodic"].to_numpy(zero_copy_only=False)
        )
        return batch, Suffixes(batch["bytes"].to_pylist(), self.min_length)

    def _later_occurrences(
        self, batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> list:
        """Return the byte ranges to remove from the first occurrence of each segment."""
        batch, suffixes = self._suffixes(batch, group_offsets)
        max_lengths = np.zeros(len(suffixes.string), dtype=np.int64)
        for length, suffix_ids in suffixes.maximal_repeats():
            duplicate_ids = suffix_ids[suffix_ids != suffix_ids.min()]
            max_lengths[duplicate_ids] = np.maximum(max_lengths[duplicate_ids], length)
        matched_ids = max_lengths.nonzero()[0]
        segment = suffixes.string[matched_ids]
        offset = suffixes.offset[matched_ids]
        length = max_lengths[matched_ids]
        running_max_stop = np.maximum.accumulate(
            segment * 2 * self.min_length + offset + length
        )
        maximal_idx = run_offsets(running_max_stop)[:-1]
        doc_id, version, start = batch["first"].take(segment[maximal_idx]).flatten()
        start = start.to_numpy() + offset[maximal_idx]
        return [doc_id, version, start, start + length[maximal_idx]]

    def _pieces(self, batch: pa.RecordBatch, group_offsets: np.ndarray) -> np.ndarray:
        """Locate each maximal repeat by segment and offset. A duplicated segment also counts as a repeat."""
        columns = ["anchor", "digest", "bytes"]
        duplicated = zip(
            *batch.filter(batch["copied"]).select(columns).to_pydict().values()
        )
        pieces = [
            (anchor, digest, _piece_id(text), 0, len(text))
            for anchor, digest, text in duplicated
        ]
        batch, suffixes = self._suffixes(batch, group_offsets)
        anchors, digests, texts = batch.select(columns).to_pydict().values()
        for length, suffix_ids in suffixes.maximal_repeats():
            segments, offsets = (
                suffixes.string[suffix_ids].tolist(),
                suffixes.offset[suffix_ids].tolist(),
            )
            piece_id = _piece_id(texts[segments[0]][offsets[0] : offsets[0] + length])
            pieces += [
                (anchors[i], digests[i], piece_id, offset, length)
                for i, offset in zip(segments, offsets)
            ]
        return np.array(pieces, dtype=np.int64).reshape(-1, 5).T


def _to_versioned_bytes(docs: DataFrame) -> DataFrame:
    text = coalesce("text", lit("")).cast("binary")
    return docs.select(
        col("doc_id").cast("long"), xxhash64(text).alias("version"), text.alias("bytes")
    )


def _map_by_anchor(segments: DataFrame, func: Callable, schema: str) -> DataFrame:
    return map_groups(
        segments,
        ["anchor"],
        func,
        schema,
        order=["first"],
        slice_bytes=_SEGMENT_SLICE_BYTES,
    )


def _with_digests(segments: DataFrame) -> DataFrame:
    return segments.withColumns(
        {"digest": xxhash64("bytes", "periodic"), "size": F.length("bytes")}
    )


def _piece_id(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _merge_overlapping_pieces(matches: DataFrame) -> DataFrame:
    """Merge overlapping pieces whose occurrences are identical up to a constant offset."""
    origins = materialize(
        matches.groupBy("piece").agg(
            F.min(struct(*_DOCUMENT_KEYS, "start"))["start"].alias("origin")
        )
    )
    matches = matches.join(origins, "piece")
    layout_hash = bit_xor(xxhash64(*_DOCUMENT_KEYS, expr("start - origin")))
    pieces = matches.groupBy("piece", "origin", "length").agg(
        layout_hash.alias("layout")
    )
    window_spec = Window.partitionBy("layout").orderBy("origin", "length")
    prev_max_stop = F.max(expr("origin + length")).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    pieces = pieces.withColumn(
        "apart", coalesce(prev_max_stop <= col("origin"), lit(True))
    )
    chains = pieces.withColumn("chain", count_if("apart").over(window_spec)).groupBy(
        "layout", "chain"
    )
    length = expr("max(origin + length) - min(origin) AS length")
    chains = chains.agg(
        min_by("piece", struct("origin", "piece")).alias("piece"), length
    )
    joined = matches.drop("length").join(materialize(chains), "piece")
    return joined.select(col("piece").alias("repeat_id"), "length", "doc_id", "start")


def _remove_spans(batch: pa.RecordBatch) -> list:
    """Merge overlapping or adjacent spans and remove them from each text."""
    texts = batch["bytes"].to_pylist()
    row_idx = parent_indices(
        lengths_to_offsets(batch["spans"].value_lengths().fill_null(0).to_numpy())
    )
    base = lengths_to_offsets([len(text) + 1 for text in texts])[row_idx]
    starts, stops = (
        np.sort(field.to_numpy() + base) for field in batch["spans"].flatten().flatten()
    )
    gaps = np.ones(len(row_idx) + 1, dtype=bool)
    gaps[1:-1] = starts[1:] > stops[:-1]
    starts, stops = (starts - base)[gaps[:-1]], (stops - base)[gaps[1:]]
    offsets = np.searchsorted(row_idx[gaps[:-1]], np.arange(len(texts) + 1))
    deduped_texts = [
        b"".join(
            text[start:stop]
            for start, stop in zip(
                [0, *stops[low:high]], [*starts[low:high], len(text)]
            )
        )
        for text, low, high in zip(texts, offsets.tolist(), offsets[1:].tolist())
    ]
    removed_spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    )
    return [batch["doc_id"], removed_spans, deduped_texts]
