import os

import pytest
from pyspark.sql import SparkSession

from cartlake import MaskingKey, Paths
from cartlake.operators import batches, sizing
from cartlake.sources.shop import SAMPLE_KEY
from tests import row_groups
from tests.large_source import ROWS_PER_TASK, write_skewed_source
from tests.shop_data import build_empty_shop, build_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time to expose any session time zone dependence."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty("derby.system.home", str(base_dir))
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop(samples, tmp_path_factory) -> str:
    return build_shop(f"{samples}/sf0.001", tmp_path_factory.mktemp("shop"))


@pytest.fixture(scope="session")
def empty_shop(samples, tmp_path_factory) -> str:
    return build_empty_shop(f"{samples}/sf0.001", tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture
def large_shop(tmp_path_factory, monkeypatch) -> str:
    """Create current and archive tables, each with enough rows for three tasks per core."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    folder = tmp_path_factory.mktemp("large_shop")
    write_skewed_source(folder, "cart_events")
    write_skewed_source(folder, "cart_archive", "Books", "Toys")
    return str(folder)


@pytest.fixture
def unsplittable_shop(spark, tmp_path_factory, monkeypatch):
    """Create single-row-group current and archive tables. A task fails if it sort-shuffles over a quarter of one."""
    dataframe_cls = type(spark.range(0))
    threshold_key = "spark.shuffle.sort.bypassMergeThreshold"
    repartition = dataframe_cls.repartitionById

    def guarded_repartition(df, num_partitions, partition_id_col):
        uses_sort_shuffle = num_partitions > row_groups.WIDEST_UNSORTED
        return repartition(
            (
                row_groups.enforce_max_rows_per_task(df, row_groups.ROWS // 4)
                if uses_sort_shuffle
                else df
            ),
            num_partitions,
            partition_id_col,
        )

    monkeypatch.setattr(dataframe_cls, "repartitionById", guarded_repartition)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", row_groups.ROWS_PER_TASK)
    monkeypatch.setattr(batches, "_ROWS_PER_GROUP", row_groups.ROWS_PER_TASK // 2)
    folder = tmp_path_factory.mktemp("unsplittable_shop")
    row_groups.write_row_group(folder, "cart_events")
    row_groups.write_row_group(folder, "cart_archive", "Books", "Toys")
    jvm_conf = spark.sparkContext._jsc.sc().conf()
    jvm_conf.set(threshold_key, str(row_groups.WIDEST_UNSORTED))
    yield str(folder)
    jvm_conf.remove(threshold_key)


@pytest.fixture(scope="session")
def key(spark) -> MaskingKey:
    return MaskingKey(SAMPLE_KEY)


@pytest.fixture
def paths(tmp_path) -> Paths:
    return Paths.under(str(tmp_path))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins use the same strategy as they would at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
