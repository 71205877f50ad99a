"""Schema declarations for source tables: columns, data types and validation rules."""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

# Order statuses and sentinel values in the shop's data.
PENDING = "PENDING"
CHECKOUT = "CHECKOUT"
ABANDONED = "ABANDONED"
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
OPEN_STATUSES = (PENDING, CHECKOUT)
CLOSING_STATUSES = (ABANDONED, COMPLETED, CANCELLED)
GUEST_SESSION = "s-guest"
PLACEHOLDER_ORDER = 0

# Natural key of a shopper action. Rows with the same key are duplicates caused by retries.
ACTION_KEY = ("session_id", "order_status", "order_date")

# Reserved names: a load adds these columns, along with others prefixed with an underscore.
_DERIVED_COLUMNS = ("batch_id", "failed_columns", "kept_row_id", "is_abandoned")


@dataclass(frozen=True)
class Field:
    """A column definition with its parsing, validation and masking rules.

    Attributes:
        type: Spark SQL type name. ``string``, ``bigint``, ``double``, ``decimal(p,s)``, ``boolean``, ``date``
            and ``timestamp`` have strict parsers; other types fall back to ``try_cast``.
        required: Reject rows where the value is null or blank.
        non_negative: Reject rows where the value is negative.
        personal: Treat the value as PII and replace it with an HMAC digest before writing it to the lake.
        label: Treat the value as categorical and convert it to uppercase.
        blank_is_null: Convert blank strings to null.
        time_format: strftime format that timestamps must match. If unset, any supported format is accepted.
    """

    name: str
    type: str = "string"
    required: bool = False
    non_negative: bool = False
    personal: bool = False
    label: bool = False
    blank_is_null: bool = False
    time_format: str | None = None

    def __post_init__(self):
        if (
            not re.fullmatch(r"[^_.`][^.`]*", self.name)
            or self.name in _DERIVED_COLUMNS
        ):
            raise ValueError(
                f"Rename column {self.name!r}: it has a dot or a backtick, or its name is reserved"
            )
        if self.type != self.type.lower() or self.type in (
            "byte",
            "short",
            "integer",
            "long",
            "real",
            "timestamp_ltz",
        ):
            raise ValueError(
                f"Name the type of column {self.name} as Spark prints it, for example bigint"
            )
        if self.time_format and self.type != "timestamp":
            raise ValueError(
                f"Column {self.name} has a time format but is no timestamp"
            )
        if (self.label or self.blank_is_null) and self.type != "string":
            raise ValueError(f"Column {self.name} has text options but is no string")

    @property
    def stored_type(self) -> str:
        """The column's data type in the lake, where PII is stored as a hex digest string."""
        return "string" if self.personal else self.type


@dataclass(frozen=True)
class Declaration:
    """A table schema, defined as an ordered collection of fields."""

    fields: tuple[Field, ...]

    def __post_init__(self):
        if len(set(self.names)) < len(self.fields):
            raise ValueError(f"A column is declared twice in {self.names}")

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.names.index(name)]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def personal(self) -> "Declaration":
        """The PII columns that require masking."""
        return Declaration(tuple(field for field in self.fields if field.personal))

    def only(self, names: Collection[str]) -> "Declaration":
        """Return a schema with only the given columns, preserving their declared order."""
        return Declaration(tuple(field for field in self.fields if field.name in names))


# Grain: one row per cart item status event.
CART = Declaration(
    (
        Field("order_id", "bigint", required=True),
        Field("session_id", required=True, personal=True),
        Field("product_department", label=True, blank_is_null=True),
        Field("item_price", "double", non_negative=True),
        Field("cart_action_count", "bigint", non_negative=True),
        Field("order_status", label=True),
        Field("order_date", "timestamp", required=True, personal=True),
    )
)

# Grain: one row per closed line item in the order system.
ORDER_EXPORT = Declaration(
    (
        Field("order_id", "bigint", required=True),
        Field("session_id", personal=True),
        Field("customer_email", personal=True),
        Field("product_id", required=True),
        Field("product_department", label=True, blank_is_null=True),
        Field("quantity", "bigint", non_negative=True),
        Field("unit_price", "decimal(12,2)", non_negative=True),
        Field("is_gift", "boolean"),
        Field("ship_date", "date"),
        Field("order_status", label=True),
        Field(
            "order_timestamp",
            "timestamp",
            required=True,
            time_format="%Y-%m-%d %H:%M:%S%z",
        ),
    )
)
