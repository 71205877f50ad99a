"""Transform valid rows into the events and metrics stored in a lake."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from cartlake.declarations import Declaration, Field
from cartlake.functions.columns import case_when
from cartlake.functions.masking import MaskingKey
from cartlake.functions.text import label, trimmed
from cartlake.functions.times import format_utc
from cartlake.operators.validation import (
    REASON,
    STAGE,
    UNMASKABLE,
    raw_column_name,
    parse_columns,
    select_rejects,
    get_rules,
)
from cartlake.settings import LoadSettings

IS_ABANDONED = "is_abandoned"
ABANDONED_COUNT = "abandoned_count"


def select_declared_columns(source_df: DataFrame, settings: LoadSettings) -> DataFrame:
    """Select the ID columns, then the declared columns present in the source, in declaration order.

    A lake with multiple sources has one ID column per source; the other sources' ID columns are null.
    """
    missing_id_columns = [
        name
        for name in settings.id_columns
        if name not in (*source_df.columns, settings.row_id)
    ]
    with_ids_df = source_df.withColumns(
        {name: lit(None).cast("bigint") for name in missing_id_columns}
    )
    return with_ids_df.select(
        *settings.source_ids, *settings.declaration.only(source_df.columns).names
    )


def standardize_text(df: DataFrame, declaration: Declaration) -> DataFrame:
    """Trim the declared string columns and upper-case the label columns. Blank strings are not converted to null."""
    return df.withColumns(
        {
            field.name: (label if field.label else trimmed)(field.name)
            for field in declaration
            if field.type == "string"
        }
    )


def canonical_text(field: Field) -> Column:
    """Return a parsed value's canonical string. Masking uses this form, so equal values get equal digests."""
    return (
        format_utc(field.name)
        if field.type == "timestamp"
        else col(field.name).cast("string")
    )


def mask_pii_columns(
    df: DataFrame, declaration: Declaration, key: MaskingKey
) -> DataFrame:
    """Replace the PII columns of parsed rows with their digests."""
    return df.withColumns(
        {
            field.name: key.digest(canonical_text(field))
            for field in declaration.personal
        }
    )


def maskable_text(field: Field) -> Column:
    """Return the canonical string, or the trimmed raw text if parsing failed. Requires ``parse_columns`` output."""
    return coalesce(canonical_text(field), trimmed(raw_column_name(field.name)))


def raw_digest(field: Field, key: MaskingKey) -> Column:
    """Hash a value as the lake does, or its trimmed raw text if parsing failed. Requires ``parse_columns`` output."""
    return key.digest(maskable_text(field))


def mask_raw_rows(
    df: DataFrame, declaration: Declaration, key: MaskingKey
) -> tuple[DataFrame, DataFrame]:
    """Mask unvalidated rows, such as rejects, so that they can be shared and still be joined.

    Returns:
        The masked rows, and the rows rejected because a PII value isn't valid UTF-8 and can't be masked.
    """
    pii_fields = declaration.personal
    reason = case_when(
        (rule.broken, rule.reason)
        for rule in get_rules(df, pii_fields)
        if rule.check == UNMASKABLE
    )
    parsed_df = parse_columns(df, pii_fields).withColumns(
        {REASON: reason, STAGE: lit(UNMASKABLE.stage)}
    )
    digests = {field.name: raw_digest(field, key) for field in pii_fields}
    non_pii_columns = [name for name in df.columns if name not in pii_fields.names]
    return parsed_df.filter(isnull(REASON)).withColumns(digests).select(
        *df.columns
    ), select_rejects(parsed_df, pii_fields, non_pii_columns)


def flag_abandoned(df: DataFrame, settings: LoadSettings) -> DataFrame:
    """Add ``is_abandoned``, which is false if the status is null or the status column is missing."""
    if settings.status_column not in df.columns:
        return df.withColumn(IS_ABANDONED, lit(False))
    return df.withColumn(
        IS_ABANDONED, col(settings.status_column).eqNullSafe(settings.abandoned_status)
    )


def nullify_unless_abandoned(source_df: DataFrame, settings: LoadSettings) -> DataFrame:
    """Null the declared columns of raw rows that can't affect the metrics, keeping the rows to preserve batch boundaries.

    A non-abandoned row can affect the metrics only if the status is not part of the deduplication key.
    """
    status_column = settings.status_column
    if (
        status_column not in settings.dedup_key
        or dict(source_df.dtypes).get(status_column) != "string"
    ):
        return source_df
    is_abandoned = label(status_column) == settings.abandoned_status.upper()
    declared_columns = settings.declaration.only(source_df.columns).names
    return source_df.withColumns(
        {name: when(is_abandoned, col(name)) for name in declared_columns}
    )


def stored_value(field: Field, key: MaskingKey) -> Column:
    """Cast a parsed value to its storage type, masking it first if it is PII."""
    return (
        key.digest(canonical_text(field)) if field.personal else col(f"`{field.name}`")
    ).cast(field.stored_type)


def to_events(
    valid_df: DataFrame, settings: LoadSettings, key: MaskingKey
) -> DataFrame:
    """Convert valid rows to lake events: flag abandonment, mask PII and cast to the declared output types."""
    masked_df = mask_pii_columns(
        flag_abandoned(valid_df, settings), settings.declaration, key
    )
    cast_exprs = [
        f"CAST(`{field.name}` AS {field.stored_type}) AS `{field.name}`"
        for field in settings.declaration
    ]
    return masked_df.selectExpr(
        *(f"`{name}`" for name in settings.id_columns), *cast_exprs, IS_ABANDONED
    )


def count_abandoned(events: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count abandoned items per group. Null keys form their own group; groups with no abandoned items are omitted."""
    return (
        events.filter(IS_ABANDONED)
        .groupBy(*group_by)
        .agg(count("*").alias(ABANDONED_COUNT))
    )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sources by column name, tagging each row with its ``source`` and filling missing columns with null."""
    tagged_dfs = [
        df.select(lit(name).alias("source"), "*") for name, df in sources.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
