"""Read, write and list the tables in a catalog schema."""

import atexit

from pyspark.sql import DataFrame, SparkSession

from tapewright.scratch import create_run_folder
from tapewright.sources.datasets import (
    Shape,
    create_empty_df,
    log_shape,
    write_with_row_count,
)
from tapewright.sources.files import FileSystem

SESSION_CATALOG = "spark_catalog"


class MissingTableError(LookupError):
    """Raised when a step needs a table that no upstream step has written."""


class Warehouse:
    """Manages the tables in one schema, which is created at `location` if it does not exist.

    In Spark's session catalog, each table is a Parquet folder named after it. Other catalogs
    manage their own files and format, so row counts are queried after each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        location: str | None = None,
        catalog: str = SESSION_CATALOG,
    ):
        self.spark = spark
        self._namespace = f"{_quote_identifier(catalog)}.{_quote_identifier(schema)}"
        location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._namespace} {location_clause}")
        self._location = None
        if catalog == SESSION_CATALOG:
            self._location = spark.catalog.getDatabase(self._namespace).locationUri
            self._adopt_stored_tables()

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty schema in the shared scratch space. It is dropped when Python exits."""
        folder = create_run_folder(spark, label)
        warehouse = cls(spark, folder.rpartition("/")[2], folder)

        @atexit.register
        def drop_schema() -> None:
            if SparkSession.getActiveSession():
                spark.sql(f"DROP SCHEMA IF EXISTS {warehouse._namespace} CASCADE")

        return warehouse

    def tables(self) -> list[str]:
        """Return the sorted names of the schema's tables."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self._namespace}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise MissingTableError(
                f"Table {self._name(table)} does not exist; run the step that writes it first."
            )
        return self.spark.table(self._name(table))

    def replace(self, table: str, df: DataFrame) -> Shape:
        """Overwrite the table with `df`, discarding any data left by an interrupted run."""
        name = self._name(table)
        if not self._location:
            df.writeTo(name).createOrReplace()
            return log_shape(self.read(table).count(), df, name)
        options = {
            "format": "parquet",
            "mode": "overwrite",
            "path": self._folder(table),
        }
        return write_with_row_count(
            df, name, lambda writer: writer.saveAsTable(name, **options)
        )

    def create(self, table: str, columns_ddl: str) -> None:
        """Create or replace an empty table with the column definitions in `columns_ddl`."""
        name = self._name(table)
        if not self._location:
            self.spark.sql(f"CREATE OR REPLACE TABLE {name} ({columns_ddl})")
            return
        folder = _quote_literal(self._folder(table))
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION {folder}"
        )
        # Dropping an external table leaves its files behind, so overwrite them.
        create_empty_df(self.spark, self.spark.table(name).schema).write.insertInto(
            name, overwrite=True
        )

    def append(self, table: str, df: DataFrame) -> Shape:
        """Append `df`, matching columns by name and casting to the table's declared types."""
        aligned_df = df.select(*self.read(table).columns)
        name = self._name(table)
        if not self._location:
            count_before = self.read(table).count()
            aligned_df.writeTo(name).append()
            return log_shape(self.read(table).count() - count_before, aligned_df, name)
        return write_with_row_count(
            aligned_df, name, lambda writer: writer.insertInto(name)
        )

    def _adopt_stored_tables(self) -> None:
        """Re-register fully written tables, as a catalog without a metastore is not persistent."""
        for marker in FileSystem(self.spark, self._location).find(
            self._location, "*/_SUCCESS"
        ):
            table = marker.split("/")[-2]
            if table.isidentifier() and not self.exists(table):
                self.spark.catalog.createTable(
                    self._name(table), self._folder(table), "parquet"
                )

    def _name(self, table: str) -> str:
        return f"{self._namespace}.{_quote_identifier(table)}"

    def _folder(self, table: str) -> str:
        if not table.isidentifier():
            raise ValueError(
                f"A table name holds letters, digits and '_'; got {table!r}."
            )
        return f"{self._location}/{table.lower()}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
