"""Read raw rows by their declaration and decide which of them are valid.

Everything here is a projection: no shuffle and no Python, on batch and streaming DataFrames alike. Columns outside
the declaration pass through.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    expr,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    nanvl,
    upper,
    when,
)

from cartlake.declarations import Declaration, Field
from cartlake.functions import numbers, times
from cartlake.functions.columns import case_when
from cartlake.functions.text import blank_as_null, trimmed

REASON = "_quarantine_reason"
STAGE = "_quarantine_stage"
FAILED_COLUMNS = "failed_columns"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOAT_TYPES = ("float", "double")


@dataclass(frozen=True)
class Check:
    """A kind of fault, with the reason and stage under which its rows are quarantined."""

    name: str
    reason: str
    stage: str


# The checks in the order in which they are applied, with the reasons and stages that readers of a quarantine rely on.
UNREADABLE = Check("unreadable", "schema_dtype_mismatch", "validate_schema")
MISSING = Check("missing", "missing_required_identifier", "check_missing_identifiers")
NEGATIVE = Check("negative", "negative_numeric_value", "check_negative_values")
UNMASKABLE = Check(
    "unmaskable", "pii_masking_failed:{column}:invalid UTF-8", "mask_pii"
)


@dataclass(frozen=True, eq=False)
class Rule:
    """One check on one column. ``broken`` is never null, and applies to the output of ``read_values``."""

    check: Check
    column: str
    broken: Column

    @property
    def reason(self) -> str:
        return self.check.reason.format(column=self.column)


def raw_column_name(name: str) -> str:
    """The name of the column in which ``read_values`` keeps a declared column's original text."""
    return f"_raw_{name}"


def parse_columns(rows: DataFrame, declaration: Declaration) -> DataFrame:
    """Replace each declared column by its value as read, null if it is unreadable, and keep the original in ``raw``.

    The parsed values pass through a one-row generator. Catalyst can't push a filter below it, and so doesn't copy
    the parsers into each predicate on them. Filters on text columns still go first and spare rows the parsing.
    """
    source_types = dict(rows.dtypes)
    typed_fields = tuple((field, source_types[field.name]) for field in declaration)
    prepared, values = _build_parse_projections(
        rows.sparkSession.sparkContext, typed_fields
    )
    read = rows.withColumns(prepared).withColumns(values)
    parsed = ", ".join(
        f"`{field.name}`" for field in declaration if field.type != "string"
    )
    if not parsed:
        return read
    return read.selectExpr(f"* EXCEPT ({parsed})", f"inline(array(struct({parsed})))")


def get_rules(rows: DataFrame, declaration: Declaration) -> tuple[Rule, ...]:
    """The rules on rows with this declaration, in order of check and then of column."""
    return _build_rules(rows.sparkSession.sparkContext, declaration)


def validate(rows: DataFrame, declaration: Declaration) -> DataFrame:
    """``read_values``, plus the reason, stage and ``failed_columns`` of the first check that each row fails.

    A valid row has a null reason and stage, and no failed columns.
    """
    return parse_columns(rows, declaration).withColumns(
        _build_validation_columns(rows.sparkSession.sparkContext, declaration)
    )


def filter_valid_rows(rows: DataFrame, declaration: Declaration) -> DataFrame:
    """The rows that pass every check, with their values as read."""
    return (
        validate(rows, declaration)
        .filter(isnull(REASON))
        .selectExpr(*(f"`{name}`" for name in rows.columns))
    )


def select_rejects(
    validated: DataFrame, declaration: Declaration, ids: Sequence[str]
) -> DataFrame:
    """From the output of ``validate``, the rejected rows with their original text, so that they can be repaired."""
    originals = [f"`{raw_column_name(name)}` AS `{name}`" for name in declaration.names]
    return validated.filter(isnotnull(REASON)).selectExpr(
        *[f"`{name}`" for name in ids], *originals, REASON, STAGE
    )


def clear_valid_raw_text(validated: DataFrame, declaration: Declaration) -> DataFrame:
    """Keep the original text for rejects only, which halves what has to be cached or staged."""
    originals = [raw_column_name(name) for name in declaration.names]
    slimmed = {
        name: expr(f"CASE WHEN {REASON} IS NOT NULL THEN `{name}` END")
        for name in originals
    }
    return validated.withColumns(slimmed).drop(FAILED_COLUMNS)


def values_if_valid(declaration: Declaration) -> list[Column]:
    """Columns over the output of ``validate``: each value as read, or null throughout a rejected row."""
    return [
        expr(f"CASE WHEN {REASON} IS NULL THEN `{name}` END AS `{name}`")
        for name in declaration.names
    ]


def coerce(rows: DataFrame, declaration: Declaration) -> DataFrame:
    """Read the declared columns without rejecting any row; ``failed_columns`` names the unreadable values."""
    unreadable = [
        rule for rule in get_rules(rows, declaration) if rule.check == UNREADABLE
    ]
    return parse_columns(rows, declaration).select(
        *rows.columns, _failed_column_names(unreadable).alias(FAILED_COLUMNS)
    )


def _failed_column_names(candidates: Iterable[Rule]) -> Column:
    """The columns of those rules that the row breaks, as an array."""
    names = array(*[when(rule.broken, rule.column) for rule in candidates])
    return array_except(names.cast("array<string>"), array(lit(None).cast("string")))


# Building these expressions takes hundreds of calls into the JVM, so they are kept for as long as its context.
@lru_cache(maxsize=64)
def _build_parse_projections(
    _: SparkContext, typed_fields: tuple[tuple[Field, str], ...]
) -> tuple[dict, dict]:
    """Two projections: the first trims text once, so that the many branches of the second can share it."""
    prepared, values = {}, {}
    for field, source_type in typed_fields:
        source = _normalize_typed_value(col(field.name), source_type)
        original = (
            times.format_utc(source)
            if source_type.startswith("timestamp")
            else source.cast("string")
        )
        converted = _convert(field, source, source_type)
        prepared[raw_column_name(field.name)] = original
        prepared[field.name] = trimmed(original) if converted is None else converted
        if converted is None:
            values[field.name] = _parse(field, col(field.name))
    return prepared, values


def _normalize_typed_value(source: Column, source_type: str) -> Column:
    """In a typed source, NaN means no value and a zoneless time means UTC."""
    if source_type in _FLOAT_TYPES:
        return nanvl(source, lit(None))
    return times.from_utc_ntz(source) if source_type == "timestamp_ntz" else source


def _convert(field: Field, source: Column, source_type: str) -> Column | None:
    """The value straight from a typed source, or None if it has to be read from its text."""
    if field.type == "timestamp" and source_type.startswith("timestamp"):
        return source
    if field.type in _INTEGER_TYPES and source_type in _FLOAT_TYPES:
        return numbers.to_exact_long(source).try_cast(field.type)
    if field.type in _FLOAT_TYPES and source_type in _FLOAT_TYPES:
        return (source + 0.0).cast(field.type)
    return source if field.type == source_type != "string" else None


def _parse(field: Field, text: Column) -> Column:
    if field.type == "string":
        text = blank_as_null(text) if field.blank_is_null else text
        return upper(text) if field.label else text
    if field.type in _INTEGER_TYPES:
        return numbers.read_integer(text).try_cast(field.type)
    if field.type in _FLOAT_TYPES:
        return numbers.read_number(text).cast(field.type)
    if field.type == "timestamp":
        return (
            times.parse_timestamp_with_format(text, field.time_format)
            if field.time_format
            else times.read_time(text)
        )
    if field.type == "date":
        return times.parse_date(text)
    if field.type == "boolean":
        return numbers.read_boolean(text)
    if decimal := re.fullmatch(r"decimal\((\d+), *(\d+)\)", field.type):
        return numbers.parse_decimal(text, int(decimal[1]), int(decimal[2]))
    return text.try_cast(field.type)


@lru_cache(maxsize=64)
def _build_rules(_: SparkContext, declaration: Declaration) -> tuple[Rule, ...]:
    found = {UNREADABLE: [], MISSING: [], NEGATIVE: [], UNMASKABLE: []}
    for field in declaration:
        value = col(field.name)
        original = col(raw_column_name(field.name))
        is_text = field.type == "string"
        if not is_text:
            found[UNREADABLE].append(
                (field.name, original.isNotNull() & value.isNull())
            )
        if field.required:
            found[MISSING].append(
                (
                    field.name,
                    (value.isNull() | (value == "")) if is_text else original.isNull(),
                )
            )
        if field.non_negative:
            found[NEGATIVE].append((field.name, value.isNotNull() & (value < 0)))
        if field.personal and is_text:
            found[UNMASKABLE].append(
                (field.name, original.isNotNull() & ~is_valid_utf8(original))
            )
    return tuple(
        Rule(check, name, broken)
        for check, columns in found.items()
        for name, broken in columns
    )


@lru_cache(maxsize=64)
def _build_validation_columns(
    context: SparkContext, declaration: Declaration
) -> dict[str, Column]:
    ordered = _build_rules(context, declaration)
    reason = case_when((rule.broken, rule.reason) for rule in ordered)
    stage = case_when((rule.broken, rule.check.stage) for rule in ordered)
    by_check = groupby(ordered, key=lambda rule: rule.check)
    failed = [
        (stage == check.stage, _failed_column_names(its_rules))
        for check, its_rules in by_check
    ]
    return {
        REASON: reason,
        STAGE: stage,
        FAILED_COLUMNS: case_when(failed, otherwise=_failed_column_names([])),
    }
