"""Settings for a load job. They contain no secrets or paths, so one file can serve every environment."""

import logging
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from cartlake.declarations import ABANDONED, CART, ORDER_EXPORT, Declaration, Field

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for loading a source table into the data lake.

    Attributes:
        row_id: The unique, non-null integer column that defines the source's row order.
        id_columns: Integer columns that are stored with each event, before the declared columns.
        dedup_key: The columns used to deduplicate valid rows, keeping the first. The default excludes
            ``session_id``, so simultaneous events from different shoppers can also be treated as duplicates.
        dedup_scope: Whether to deduplicate within each batch or across the whole source.
        group_by: The grouping keys for the abandonment count.
        partition_by: The columns used for Hive-style partitioning.
        ids_per_folder: Sub-partition events into id ranges of this size. An update, delete or
            compaction then rewrites one range instead of a whole department partition.
        max_length: Quarantine an entire batch if any raw value in it exceeds this many code points, which indicates
            a misaligned or corrupted extract.
        quarantine_name: The name of the quarantine in append mode, and the name prefix of each snapshot.
        quarantine_append: Append rejected rows to a single quarantine instead of writing a new snapshot per run.
    """

    declaration: Declaration = CART
    row_id: str = "row_id"
    id_columns: tuple[str, ...] = ()
    batch_size: int = 5000
    dedup_key: tuple[str, ...] = ("order_status", "order_date")
    dedup_scope: Literal["batch", "global"] = "batch"
    status_column: str = "order_status"
    abandoned_status: str = ABANDONED
    group_by: tuple[str, ...] = ("product_department",)
    partition_by: tuple[str, ...] = ("product_department",)
    ids_per_folder: int | None = None
    max_length: int | None = None
    compression: str = "snappy"
    quarantine_format: Literal["csv", "parquet"] = "csv"
    quarantine_name: str = "null_product_ids"
    quarantine_append: bool = False

    def __post_init__(self):
        if self.batch_size < 1:
            raise ValueError(f"batch_size must be positive, not {self.batch_size}")
        if self.dedup_scope not in ("batch", "global"):
            raise ValueError(
                f"dedup_scope must be 'batch' or 'global', not {self.dedup_scope!r}"
            )
        if self.quarantine_format not in ("csv", "parquet"):
            raise ValueError(
                f"quarantine_format must be 'csv' or 'parquet', not {self.quarantine_format!r}"
            )
        if self.ids_per_folder is not None and (
            self.ids_per_folder < 1 or not self.id_columns
        ):
            raise ValueError("ids_per_folder must be positive, and needs id_columns")
        if set(self.source_ids) & set(self.declaration.names):
            raise ValueError(
                f"The id columns {self.source_ids} can't also be declared; copy one under another name"
            )
        if not self.group_by or set(self.group_by) - set(self.declaration.names):
            raise ValueError(
                f"Can't group by {list(self.group_by)} with the columns {self.declaration.names}"
            )

    def updated_from(self, toml_text: str) -> "LoadSettings":
        """Return a copy with overrides from TOML text. Keys map to attributes, and each ``[[columns]]`` to a ``Field``."""
        overrides = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in tomllib.loads(toml_text).items()
        }
        if "columns" in overrides:
            overrides["declaration"] = Declaration(
                tuple(Field(**column) for column in overrides.pop("columns"))
            )
        return replace(self, **overrides)

    @property
    def source_ids(self) -> tuple[str, ...]:
        """The id columns that are read from the source."""
        return tuple(dict.fromkeys((self.row_id, *self.id_columns)))

    def fitted_to(self, columns: Sequence[str]) -> "LoadSettings":
        """Return a copy adapted to the given source columns, warning of any drift from the declared schema.

        Undeclared columns are dropped. Missing columns are not added, and their rules and dedup keys are skipped;
        only a missing grouping key is an error.
        """
        undeclared = [
            name
            for name in columns
            if name not in (*self.declaration.names, *self.source_ids)
        ]
        missing = [name for name in self.declaration.names if name not in columns]
        if undeclared:
            log.warning("Dropping undeclared columns: %s", ", ".join(undeclared))
        if missing:
            log.warning("Skipping the rules on absent columns: %s", ", ".join(missing))
        declaration = self.declaration.only(columns)
        return replace(
            self,
            declaration=declaration,
            dedup_key=tuple(
                name for name in self.dedup_key if name in declaration.names
            ),
        )


DEFAULT_SETTINGS = LoadSettings()

# An id range size that yields a few full-size files for a large department, assuming mostly contiguous ids.
USUAL_IDS_PER_FOLDER = 20_000_000

ORDER_EXPORT_SETTINGS = LoadSettings(
    declaration=ORDER_EXPORT,
    id_columns=("row_id",),
    dedup_key=("order_id", "product_id", "order_status", "order_timestamp"),
)
