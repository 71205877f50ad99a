"""Build the shop dataset used by most tests: the smallest sample tables plus generated edge-case rows.

All generated rows are synthetic, including the addresses and corrupt values. The data is skewed: a third of the rows
belong to one order and to the guest session. Many timestamps tie, and their gaps fall on or near the jobs' thresholds.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartlake.declarations import CART
from tests.comparison import SHOP_TABLES

DEPARTMENTS = [
    *["Toys", " toys\u3000", "Electronics", "Health/Beauty"] * 12,
    *[
        "Electronic",
        "Toy",
        "Tóys",
        "Home  & Garden",
        "null",
        "007",
        "1e5",
        "a%41",
        "..",
        "Fußball",
        "文具",
        "",
        None,
    ],
    "__HIVE_DEFAULT_PARTITION__",
    "Seasonal/" * 40,
]
STATUSES = [
    *["Pending"] * 6,
    *["Checkout", " abandoned ", "ABANDONED", "Completed"] * 2,
    *["Cancelled", "On_hold", "", None],
]
PRICES = [
    *["5", "5.", "5.00", "19.99", "7.5"] * 3,
    "80",
    "80.01",
    "0.3125",
    "-0.0",
    "1e3",
    "inf",
    None,
]
CORRUPT_VALUES = [
    "",
    " ",
    "N/A",
    "\\N",
    "NaN",
    "-1",
    "2.5",
    'a "b", c\r\nd\\',
    "\r",
    '""',
    "2023-02-29",
    str(2**63),
    None,
]
TIME_GAPS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 1, 2, 30, 60, 1800, 7200, 86400, 7 * 86400)
]
TIMESTAMP_FORMATS = [
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y-%m-%dT%H:%M:%S.%fZ",
    "\t%Y-%m-%d %H:%M:%S.%f+00:00 ",
]
FIRST_ID = 2**60


def build_shop(
    sample_dir: str, output_dir: Path, seed: int = 7, size: int = 900
) -> str:
    generator = _EdgeCaseRowGenerator(random.Random(seed), size)
    for name in SHOP_TABLES:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            getattr(generator, name, list)(), sample.schema
        )
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_empty_shop(sample_dir: str, output_dir: Path) -> str:
    for name in SHOP_TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _EdgeCaseRowGenerator:
    """Generates edge-case rows. Each method named after a table returns the rows to add to that table."""

    def __init__(self, rng: random.Random, size: int):
        self.rng = rng
        self.size = size
        self.pick = rng.choice

    def moment(self, start: datetime) -> datetime:
        return (
            start
            + self.pick(TIME_GAPS)
            + self.pick(TIME_GAPS)
            + timedelta(microseconds=self.pick([0, 0, 0, 0, 1, -1]))
        )

    def session(self) -> str:
        return self.pick(
            [
                "s-guest",
                " s-guest",
                "s-bot",
                *(f"s-{self.rng.randrange(self.size // 4)}" for _ in "abc"),
            ]
        )

    def cart_row(self, start: datetime) -> dict:
        order_ids = [
            "0",
            f"{self.rng.randrange(-3, self.size // 8)}",
            f"{self.rng.randrange(self.size)}.0",
        ]
        row = {
            "order_id": self.pick(order_ids),
            "session_id": self.session(),
            "product_department": self.pick(DEPARTMENTS),
            "item_price": self.pick(PRICES),
            "cart_action_count": self.pick(["1", "1", "3.0", "1e2", None]),
            "order_status": self.pick(STATUSES),
            "order_date": self.moment(start).strftime(self.pick(TIMESTAMP_FORMATS)),
        }
        while self.rng.random() < 0.15:
            row[self.pick(CART.names)] = self.pick(CORRUPT_VALUES)
        return row

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.rng.choices(rows, k=len(rows) // 8)
            + rows[:1] * (len(rows) // 8)
        )
        self.rng.shuffle(rows)
        return rows

    def cart_rows(self, count: int, *start_times: datetime) -> list[dict]:
        return self.with_repeats(
            [self.cart_row(self.pick(start_times)) for _ in range(count)]
        )

    def cart_events(self) -> list[dict]:
        rows = self.cart_rows(
            3 * self.size, datetime(2023, 12, 30, 23, 30), datetime(2024, 1, 26)
        )
        rows += self.cart_rows(
            20, datetime(1001, 1, 2), datetime(1969, 12, 31, 23), datetime(9999, 12, 1)
        )
        ids = [
            -(2**63),
            2**63 - 1,
            *range(-40, 0),
            *range(FIRST_ID, FIRST_ID + 3 * len(rows), 3),
        ]
        referrers = [
            None,
            "",
            "https://me@Shop.example:80/a",
            "https://find.example/?q=x",
            "no url",
        ]
        return [
            {
                "row_id": row_id,
                **row,
                "device": self.pick(["app", " app", None]),
                "referrer": self.pick(referrers),
            }
            for row_id, row in zip(self.rng.sample(ids[: len(rows)], len(rows)), rows)
        ]

    def cart_feed(self) -> list[dict]:
        start = datetime(2024, 2, 2)
        delivery_ids = [-1, 900, 901]
        other_start_times = [datetime(2024, 2, 13, 23)] * 3 + [datetime(1001, 1, 2)]
        rows = [
            {
                "event_id": FIRST_ID + n,
                "delivery_id": self.pick(delivery_ids),
                "arrived_at": self.moment(start),
                **row,
            }
            for n, row in enumerate(
                self.cart_rows(self.size, *[start] * 6, *other_start_times)
            )
        ]
        poison_rows = [
            rows[0]
            | {"event_id": -n, "delivery_id": 902, "session_id": "x" * (999 + n)}
            for n in (1, 2)
        ]
        return self.with_repeats(
            [
                *rows,
                *poison_rows,
                rows[1] | {"event_id": -3, "order_date": "2099-01-01"},
            ]
        )

    def cart_changes(self) -> list[dict]:
        change_types = ["INSERT", "UPDATE", "UPDATE", "DELETE", "HEARTBEAT", "update"]
        rows = [
            {
                "change_id": FIRST_ID + index,
                "row_id": self.pick(
                    [
                        None,
                        *[FIRST_ID] * 3,
                        *(FIRST_ID + self.rng.randrange(200) for _ in range(6)),
                    ]
                ),
                "change_type": self.pick(change_types),
                "changed_at": self.moment(datetime(2024, 2, 2)),
                **row,
            }
            for index, row in enumerate(
                self.cart_rows(self.size // 2, datetime(2024, 2, 2))
            )
        ]
        return self.with_repeats(rows)

    def cart_file_lines(self) -> list[dict]:
        lines = [
            ("csv", ",".join(CART.names)),
            ("csv", " \t"),
            ("json", ""),
            ("json", "[]"),
            ("json", "null"),
        ]
        for row in self.cart_rows(self.size // 4, datetime(2024, 2, 2)):
            buffer = io.StringIO()
            csv.writer(buffer).writerow(row.values())
            for file_format, line in (
                ("csv", buffer.getvalue()[:-2]),
                ("json", json.dumps(row)),
            ):
                lines.append(
                    (
                        file_format,
                        self.pick(
                            [line] * 5
                            + [line[: self.rng.randrange(len(line))], line + ",{}"]
                        ),
                    )
                )
        return [
            {
                "line_id": FIRST_ID + index,
                "file_name": f"odd.{file_format}",
                "file_format": file_format,
                "line_text": line,
            }
            for index, (file_format, line) in enumerate(lines)
        ]

    def cart_archive(self) -> list[dict]:
        numbers = [
            1.0,
            1.0,
            2.0,
            2.0,
            2.5,
            -0.0,
            -1.0,
            2.0**62,
            2.0**63,
            float("inf"),
            float("nan"),
            None,
        ]
        return [
            {
                "row_id": FIRST_ID + index,
                "order_date": self.pick(
                    [
                        None,
                        *(self.moment(datetime(2023, 3, 12, 1, 30)) for _ in range(9)),
                    ]
                ),
                "order_id": self.pick([None, 0, 1, 2, 3]),
                "order_status": self.pick(STATUSES),
                "product_department": self.pick(DEPARTMENTS[:50]),
                "item_price": self.pick(numbers),
                "cart_action_count": self.pick(numbers),
            }
            for index in range(self.size // 4)
        ]

    def order_export(self) -> list[dict]:
        def make_order_item() -> dict:
            customer_id = self.rng.randrange(self.size // 6)
            emails = [
                f"u{customer_id}@shop.test",
                f" U{customer_id}@SHOP.test",
                "É@shop.test",
                "",
                None,
            ]
            order_time = self.moment(datetime(2023, 12, 31))
            utc_offsets = ["Z", "Z", "+0200", "-00:30", "+18:00", ""]
            return self.cart_row(order_time) | {
                "customer_email": self.pick(emails),
                "product_id": self.pick(
                    [
                        "P1",
                        "P1",
                        " P1",
                        "p1",
                        f"P{self.rng.randrange(30)}",
                        f"Q{customer_id}",
                        " ",
                    ]
                ),
                "quantity": self.pick(
                    ["1", "2", "2.0", "9000000000000000000", "-1", None]
                ),
                "unit_price": self.pick(
                    [
                        "1.005",
                        "2.5",
                        "2.50",
                        "-0.004",
                        "9999999999.994",
                        "9999999999.995",
                        None,
                    ]
                ),
                "is_gift": self.pick(["TRUE", "false", "0", " 1", None, None, "yes"]),
                "ship_date": self.pick(
                    [None] * 8 + ["2024-02-29", "2023-02-29", "2024-1-1"]
                ),
                "order_timestamp": f"{order_time:%Y-%m-%d %H:%M:%S}"
                + self.pick(utc_offsets),
            }

        rows = self.with_repeats([make_order_item() for _ in range(2 * self.size)])
        return [row | {"row_id": FIRST_ID + index} for index, row in enumerate(rows)]

    def quarantine_backlog(self) -> list[dict]:
        metadata = {
            "_quarantine_reason": 'error:"a",\nb',
            "_quarantine_stage": "batch_1",
            "_quarantine_ts": "2023-10-01",
        }
        rows = self.cart_rows(self.size // 4, datetime(2023, 10, 1))
        return [
            {"row_id": FIRST_ID + self.rng.randrange(len(rows)), **row, **metadata}
            for row in rows
        ]

    def quarantine_fixes(self) -> list[dict]:
        def make_fix(index: int) -> dict:
            column = self.pick([*CART.names, "Order_ID", None])
            return {
                "fix_id": FIRST_ID + index,
                "row_id": self.pick(
                    [None, *(FIRST_ID + self.rng.randrange(60) for _ in range(9))]
                ),
                "column_name": column,
                "new_value": self.cart_row(datetime(2023, 10, 1)).get(column),
                "fixed_at": self.pick(
                    [None, datetime(2023, 11, 5, 1), datetime(2023, 11, 5, 2)]
                ),
            }

        return [make_fix(index) for index in range(self.size // 2)]

    def privacy_requests(self) -> list[dict]:
        return [
            {
                "request_id": FIRST_ID + index,
                "session_id": self.pick(
                    [
                        self.session(),
                        f" {self.session()}\n",
                        self.session().upper(),
                        "",
                        None,
                    ]
                ),
                "request_type": self.pick(
                    ["ERASE", " erase ", "Access", "ACCESS", "opt_out", "other", None]
                ),
                "requested_at": datetime(2024, 2, 3),
            }
            for index in range(self.size // 4)
        ]
