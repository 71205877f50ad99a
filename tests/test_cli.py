"""End-to-end CLI tests, from loading a SQLite file through lake maintenance."""

import logging
import sqlite3
from contextlib import closing
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartlake import CART, Field, Lake, LoadSettings
from cartlake.cli import main
from cartlake.plans.load import open_run_log
from tests.helpers import make_cart_row, digest, rows_of, list_data_files

# Dummy masking keys, for tests only.
SECRET = "first-made-up-key"
NEXT_SECRET = "second-made-up-key"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands each ``@name`` to a path under ``tmp_path``."""
    monkeypatch.setenv("PII_SALT", SECRET)
    monkeypatch.setenv("PII_SALT_NEXT", NEXT_SECRET)
    monkeypatch.setattr(logging.getLogger("cartlake"), "handlers", [])
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def insert_cart_events(tmp_path, *rows: dict) -> None:
    with closing(sqlite3.connect(tmp_path / "shop.db")) as connection, connection:
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS cart_events ({', '.join(CART.names)})"
        )
        connection.executemany(
            f"INSERT INTO cart_events VALUES (:{', :'.join(CART.names)})", rows
        )


def write_parquet(path, *rows: dict) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows), path)


def test_lake_lifecycle_end_to_end(spark, run, tmp_path, capsys):
    misspelled_row = make_cart_row(2, product_department="Toy")
    insert_cart_events(
        tmp_path,
        make_cart_row(1, order_id=1, item_price=2.5),
        misspelled_row,
        make_cart_row(3, order_id="x"),
    )
    (tmp_path / "lake.toml").write_text('id_columns = ["row_id"]')
    storage_args = "--lake @lake --quarantine @held"
    run(
        f"load --source @shop.db {storage_args} --audit @audit --batch-size 2 --settings @lake.toml --log-file @logs/run.log"
    )
    output = capsys.readouterr().out + (tmp_path / "logs/run.log").read_text()
    assert (
        output.count("total_in=3, total_out=2, quarantined=1, duplicates=0") == 2
        and SECRET not in output
    )
    assert (
        "Rejected 1 rows at the stage validate_schema: schema_dtype_mismatch" in output
        and "Wrote 2 rows" in output
    )
    run_log_rows = rows_of(
        open_run_log(spark, f"{tmp_path}/lake/run_log").read().drop("run_time", "stage")
    )
    assert run_log_rows == [(1, 1, "clean", 2), (1, 2, "schema_dtype_mismatch", 1)]

    fix = {
        "fix_id": 1,
        "row_id": 3,
        "column_name": "order_id",
        "new_value": "3",
        "fixed_at": datetime(2024, 1, 1),
    }
    write_parquet(tmp_path / "fixes", fix)
    write_parquet(
        tmp_path / "changes",
        misspelled_row | {"change_id": 1, "change_type": "UPDATE", "item_price": "4"},
    )
    write_parquet(
        tmp_path / "requests",
        {"request_id": 1, "session_id": "S1", "request_type": "ERASE"},
    )
    run(f"replay --fixes @fixes {storage_args}")
    run("compact --lake @lake --report @report")
    assert "TOYS,2,1" in next((tmp_path / "report").glob("*.csv")).read_text()
    assert len(list_data_files(tmp_path / "lake/events")) == 2
    run(f"merge-changes --changes @changes {storage_args}")
    run("rename --lake @lake --name TOY TOYS")
    run(f"erase --requests @requests {storage_args}")
    assert "TOYS,3,1,2,2" in capsys.readouterr().out
    run(
        f"rotate-key --source @shop.db --also @fixes --also @changes {storage_args} --crosswalk @crosswalk"
    )
    run("inspect --lake @lake")
    events_df = Lake.open(spark, f"{tmp_path}/lake").events.read()
    assert rows_of(
        events_df, "row_id", "session_id", "product_department", "item_price"
    ) == [
        (2, digest("S2", NEXT_SECRET), "TOYS", 4.0),
        (3, digest("S3", NEXT_SECRET), "TOYS", 9.99),
    ]


def test_incremental_load_appends_new_rows_without_duplicates(spark, run, tmp_path):
    for new_rows in ([make_cart_row(1)], [make_cart_row(1), make_cart_row(2)]):
        insert_cart_events(tmp_path, *new_rows)
        run("increment --source @shop.db --lake @lake --quarantine @held")
    assert rows_of(
        Lake.open(spark, f"{tmp_path}/lake").events.read(), "row_id", "order_id"
    ) == [(1, 1), (3, 2)]


def test_ingest_processes_all_landing_files(spark, run, tmp_path):
    write_parquet(
        tmp_path / "landing/1.parquet", make_cart_row(1, event_id=5, delivery_id=1)
    )
    write_parquet(
        tmp_path / "landing/2.parquet", make_cart_row(2, event_id=6, delivery_id=1)
    )
    write_parquet(
        tmp_path / "landing/3.parquet",
        make_cart_row(3, event_id=7, delivery_id=2, session_id="x" * 51),
    )
    (tmp_path / "feed.toml").write_text("max_length = 50")
    run("ingest --landing @landing --root @stream --max-files 1 --settings @feed.toml")
    assert rows_of(Lake.open(spark, f"{tmp_path}/stream/lake").metrics.read()) == [
        ("TOYS", 2)
    ]


def test_retention_masks_rejects_past_age_threshold(run, tmp_path, capsys):
    write_parquet(tmp_path / "source", make_cart_row(1, order_id="x"))
    run("load --source @source --lake @lake --quarantine @held")
    run("retain --quarantine @held --mask-after 0 --remove-after 1")
    assert "removed=0, masked=1, in_clear=0" in capsys.readouterr().out


def test_load_fails_on_missing_masking_key_or_source(run, tmp_path, monkeypatch):
    with pytest.raises(sqlite3.Error):
        run("load --source @absent.db --lake @lake --quarantine @held")
    monkeypatch.delenv("PII_SALT")
    with pytest.raises(ValueError, match="PII_SALT"):
        run("load --source @absent.db --lake @lake --quarantine @held")
    assert not list(tmp_path.iterdir())


def test_settings_from_toml():
    settings = LoadSettings(batch_size=7).updated_from("""
        group_by = ["shelf"]
        [[columns]]
        name = "shelf"
        label = true
        [[columns]]
        name = "seen"
        type = "timestamp"
        time_format = "%d.%m.%Y"
        """)
    assert (settings.batch_size, settings.group_by) == (7, ("shelf",))
    assert settings.declaration.fields == (
        Field("shelf", label=True),
        Field("seen", "timestamp", time_format="%d.%m.%Y"),
    )
