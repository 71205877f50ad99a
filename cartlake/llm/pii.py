"""Pseudonymize PII in a corpus with a consistent, one-to-one mapping from entities to surrogates."""

from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from cartlake.llm.entities import find_entities
from cartlake.llm.surrogates import generate_surrogate, match_mention_format
from cartlake.llm.tables import materialize, workspace
from cartlake.llm.tasks import make_arrow_udf
from cartlake.operators.joins import lookup_join

_ENTITIES_SCHEMA = (
    "array<struct<start: int, stop: int, kind: string, value: string, gender: string>>"
)
_REPLACED_SPANS_SCHEMA = "array<struct<start: int, stop: int, kind: string>>"


def replace_personal_data(
    docs: DataFrame, secret: str, spans: str | None = "replaced"
) -> DataFrame:
    """Replace PII in the ``text`` column. Other columns are preserved, and only rows containing PII are shuffled.

    All mentions of an entity get the same surrogate across the corpus, formatted to match each mention. Surrogates
    never collide with each other or with an original value. Results are deterministic for a given secret.

    Texts are scanned in full regardless of length. Texts with no detected PII, including null and empty ones, are
    unchanged. Rows are rewritten independently, regardless of their ids or of duplicates.

    Args:
        spans: Name of the column to add or overwrite with the ``(start, stop, kind)`` of each surrogate in the
            rewritten text, in code points. Pass None to omit the column.
    """
    if not secret:
        raise ValueError("The key for surrogates must not be empty")
    spark = docs.sparkSession
    entities = make_arrow_udf(spark, find_entities, _ENTITIES_SCHEMA)(
        make_valid_utf8("text")
    )
    scanned = docs.select(struct("*").alias("row"), entities.alias("entities"))
    with_pii = materialize(
        scanned.filter("size(entities) > 0").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    mentions = with_pii.selectExpr("number", "inline(entities)")
    resolved = lookup_join(
        mentions, build_surrogate_table(mentions, secret), ["kind", "value"]
    )
    edit = struct("start", "stop", "kind", "surrogate")
    with_edits = with_pii.join(
        resolved.groupBy("number").agg(collect_list(edit).alias("edits")), "number"
    )
    rewrite_udf = make_arrow_udf(
        spark, _rewrite_texts, f"struct<text: string, spans: {_REPLACED_SPANS_SCHEMA}>"
    )
    rewritten = with_edits.select(
        "row", rewrite_udf(make_valid_utf8("row.text"), "edits").alias("new")
    )
    passthrough = struct(
        "row.text", array().cast(_REPLACED_SPANS_SCHEMA).alias("spans")
    )
    without_pii = scanned.filter("size(entities) = 0").select("row", passthrough)
    row = col("row").withField("text", col("new.text"))
    row = row.withField(spans, col("new.spans")) if spans else row
    return rewritten.union(without_pii).select(row.alias("row")).select("row.*")


def build_surrogate_table(entities: DataFrame, secret: str) -> DataFrame:
    """Map each distinct ``(kind, value)`` to a unique ``surrogate`` that differs from every original value.

    Each attempt generates one candidate per pending entity. A candidate is rejected if it is already in use or if a
    smaller value generated it too, and rejected entities are retried. The table can reverse the pseudonymization, so
    it is as sensitive as the corpus.

    If the mentions have a ``gender`` column, uncommon given names preserve the majority gender of their mentions.
    """
    candidate_udf = make_arrow_udf(
        entities.sparkSession, partial(_propose_surrogates, secret.encode()), "string"
    )
    with workspace(entities.sparkSession) as save_result:
        pending = materialize(_with_majority_gender(entities))
        reserved, assigned = pending.select(col("value").alias("surrogate")), []
        for attempt in count():
            candidate = candidate_udf("kind", "value", lit(attempt), "gender")
            candidates = pending.select(
                "kind", "value", "gender", candidate.alias("surrogate")
            )
            combined = candidates.unionByName(reserved, allowMissingColumns=True)
            rank = row_number().over(
                Window.partitionBy("surrogate").orderBy(
                    asc_nulls_first("value"), "kind"
                )
            )
            ranked = materialize(
                combined.withColumn("granted", rank == 1).filter("value IS NOT NULL")
            )
            assigned.append(
                ranked.filter("granted").select("kind", "value", "surrogate")
            )
            pending, reserved = ranked.filter("NOT granted"), reserved.union(
                assigned[-1].select("surrogate")
            )
            if pending.isEmpty():
                return save_result(reduce(DataFrame.union, assigned))


def _with_majority_gender(mentions: DataFrame) -> DataFrame:
    """Return one row per entity with its majority gender, which is null if tied or unknown."""
    gender = col("gender") if "gender" in mentions.columns else lit("")
    margin = count_if(gender == "female") - count_if(gender == "male")
    return mentions.groupBy("kind", "value").agg(
        when(margin > 0, "female").when(margin < 0, "male").alias("gender")
    )


def _propose_surrogates(secret: bytes, *columns: pa.Array) -> list[str]:
    return [
        generate_surrogate(secret, *entity)
        for entity in zip(*(column.to_pylist() for column in columns))
    ]


def _rewrite_texts(texts: pa.Array, edits: pa.Array) -> list[tuple]:
    sorted_edits = (
        sorted(tuple(edit.values()) for edit in row_edits)
        for row_edits in edits.to_pylist()
    )
    return list(map(_apply_edits, texts.to_pylist(), sorted_edits))


def _apply_edits(text: str, edits: list[tuple]) -> tuple[str, list[tuple]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, stop, kind, value in edits:
        replacement = match_mention_format(text[start:stop], kind, value)
        parts += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = stop
        shift = shift + len(replacement) - (stop - start)
    return "".join([*parts, text[cursor:]]), spans
