"""Tests for file, catalog table, database and Kafka topic sources."""

import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tapewright import scratch
from tapewright.sources import appends, datasets, synthetic, tables, topics
from tapewright.sources.database import SETTINGS_PREFIX, Database
from tapewright.sources.files import FileSystem
from tapewright.sources.warehouse import MissingTableError, Warehouse
from tests.support.faults import SimulatedJobFailure, stop_at_call
from tests.support.rows import get_physical_plan, table, collect_sorted_rows


def test_retry_completes_partial_append(spark, folder):
    df = spark.range(100, numPartitions=4)
    appends.append_idempotent(df, folder, "first")
    with stop_at_call(FileSystem, "move", 3), pytest.raises(SimulatedJobFailure):
        appends.append_idempotent(df, folder, "second")
    assert spark.read.parquet(folder).count() == 150

    assert appends.append_idempotent(df, folder, "second").count() == 100
    assert collect_sorted_rows(spark.read.parquet(folder)) == collect_sorted_rows(
        df.union(df)
    )


def test_append_adds_no_rows_when_write_fails(spark, folder):
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        appends.append_idempotent(failing_df, folder, "only")
    appends.append_idempotent(spark.range(100), folder, "only")
    assert collect_sorted_rows(spark.read.parquet(folder)) == collect_sorted_rows(
        spark.range(100)
    )


def test_append_id_rejects_path_traversal(spark, folder):
    with pytest.raises(ValueError, match="append id"):
        appends.append_idempotent(spark.range(1), folder, "../elsewhere")


def test_list_data_files_returns_relative_paths(spark, tmp_path):
    path = tmp_path / "a b+c"
    df = table(spark, "part string, value int", [("x/y", 1), ("x/y", 2), ("é +", 3)])
    datasets.write_partitioned(df, str(path), "part", spread_by=col("value") > 0)
    files = sorted(path.rglob("*.parquet"))
    result_df = datasets.list_data_files(spark, str(path))
    assert collect_sorted_rows(result_df, "file_name", "size_bytes", "row_count") == [
        (str(file.relative_to(path)), file.stat().st_size, row_count)
        for file, row_count in zip(files, (2, 1), strict=True)
    ]
    assert collect_sorted_rows(
        datasets.list_data_files(spark, str(files[0])), "file_name"
    ) == [(files[0].name,)]


def test_recreating_table_discards_previous_rows_and_schema(spark):
    warehouse = Warehouse.temporary(spark, "test")
    assert warehouse.replace("items", spark.range(5)) == (5, 1)
    warehouse.create("items", "name VARCHAR(3)")
    assert collect_sorted_rows(warehouse.read("items")) == []
    assert warehouse.append("items", table(spark, "name string", [("abc",)])) == (1, 1)
    assert warehouse.tables() == ["items"]
    assert collect_sorted_rows(warehouse.read("items")) == [("abc",)]
    with pytest.raises(MissingTableError, match="others"):
        warehouse.read("others")


def test_new_warehouse_discovers_existing_tables_in_location(spark, folder):
    Warehouse(spark, f"before_{uuid.uuid4().hex}", folder).replace(
        "items", spark.range(2)
    )
    new_warehouse = Warehouse(spark, f"after_{uuid.uuid4().hex}", folder)
    assert collect_sorted_rows(new_warehouse.read("items")) == [(0,), (1,)]


def test_warehouse_supports_non_default_catalog(spark, configure):
    database = Database.embedded("catalog")
    catalog_class = (
        "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
    )
    configure("spark.sql.catalog.other", catalog_class)
    for key, value in {"url": database.url, **database.properties}.items():
        configure(f"spark.sql.catalog.other.{key}", value)
    warehouse = Warehouse(spark, "APP", catalog="other")
    assert warehouse.replace("items", spark.range(5)) == (5, 1)
    warehouse.create("items", "code INT")
    assert warehouse.append("items", table(spark, "code int", [(7,)])) == (1, 1)
    assert warehouse.tables() == ["items"] and collect_sorted_rows(
        warehouse.read("items")
    ) == [(7,)]


def test_jdbc_read_uses_range_partitions_and_predicate_pushdown(spark):
    database = Database.embedded("ranges")
    df = spark.range(50)
    database.create(spark, "items", df.schema)
    database.append("items", df)
    stored_df = database.read(spark, "items", split_on="id")
    assert database.count(spark, "items") == 50
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)
    plan = get_physical_plan(stored_df.where("id = 7"))
    assert "numPartitions=8" in plan and "EqualTo(id,7)" in plan


def test_database_settings_load_from_session_and_are_omitted_from_repr(
    spark, configure
):
    # The URL and password are dummy values for this test.
    configure(f"{SETTINGS_PREFIX}.url", "jdbc:postgresql://db.invalid/bars")
    configure(f"{SETTINGS_PREFIX}.password", "made-up")
    database = Database.of_session(spark)
    assert database.url.endswith("/bars") and database.properties == {
        "password": "made-up"
    }
    assert "made-up" not in repr(database) and "invalid" not in repr(database)


def test_kafka_rows_are_converted_to_order_table_schema(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_df = table(
        spark, schema, [(2, 40, datetime(2025, 6, 30, 14, tzinfo=UTC), "é".encode())]
    )
    assert collect_sorted_rows(topics.from_kafka_rows(kafka_df)) == [
        (2, 40, datetime(2025, 6, 30, 10), "é")
    ]


def test_run_folders_are_unique_and_under_checkpoint_folder(spark):
    first, second = (scratch.create_run_folder(spark, "test") for _ in range(2))
    assert first != second and Path(first).parent == Path(
        scratch.get_checkpoint_folder(spark)
    )


@pytest.mark.parametrize("name", ["balances", "bank_transactions", "pii_records"])
def test_synthetic_tables_match_schema_and_are_deterministic(spark, configure, name):
    generate = getattr(synthetic, name)
    df = generate(spark, 200)
    assert df.dtypes == table(spark, name, []).dtypes
    baseline_rows = collect_sorted_rows(df)
    configure("spark.sql.leafNodeDefaultParallelism", "7")
    assert (
        baseline_rows
        == collect_sorted_rows(generate(spark, 200))
        != collect_sorted_rows(generate(spark, 200, seed=1))
    )


def test_synthetic_data_has_unique_ids_and_expected_product_shares(spark):
    pii_df = synthetic.pii_records(spark, 100_001)
    assert pii_df.select("id").distinct().count() == 100_001
    product_counts_df = (
        synthetic.bank_transactions(spark, 50_000).groupBy("product_name").count()
    )
    actual_shares = {
        product: count / 50_000 for product, count in product_counts_df.collect()
    }
    assert actual_shares == pytest.approx(synthetic.PRODUCT_SHARES, abs=0.01)


def test_small_raw_tables_are_repartitioned_to_default_parallelism(spark, data_dir):
    df = tables.read_raw_table(spark, data_dir, "order_messages")
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
