"""Parallel JDBC reads and writes for relational database tables."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Row, SparkSession
from pyspark.sql.types import StructField, StructType

from tapewright.session import is_local_mode
from tapewright.sources.datasets import create_empty_df

# Prefix of the Spark config keys `url` (a JDBC URL), `user` and `password`.
SETTINGS_PREFIX = "spark.tapewright.database"


@dataclass(frozen=True)
class Database:
    """A JDBC database client with connection settings and load limits.

    `properties` are passed to the JDBC connection (user, password, etc.). `connections` caps the
    concurrent connections per job. `batch_size` sets both the fetch size and the write batch size.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def embedded(cls, name: str = "tapewright") -> "Database":
        """Return an in-memory Derby database. Local mode only, as other JVMs cannot access it."""
        url = f"jdbc:derby:memory:{name};create=true"
        return cls(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the session's configured database, falling back to an embedded one in local mode."""
        if url := spark.conf.get(f"{SETTINGS_PREFIX}.url", None):
            credentials = {
                key: spark.conf.get(f"{SETTINGS_PREFIX}.{key}", None)
                for key in ("user", "password")
            }
            return cls(
                url,
                {key: value for key, value in credentials.items() if value is not None},
            )
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}.url to a database that all executors can reach."
            )
        return cls.embedded()

    def read(
        self, spark: SparkSession, table: str, split_on: str | None = None
    ) -> DataFrame:
        """Read `table`, optionally range-partitioned on the numeric or date column `split_on`.

        Rows where `split_on` is null are included. Filters and projections are pushed down.
        """
        reader = self._reader(spark).option("dbtable", table)
        if split_on is None:
            return reader.load()
        columns_by_lower_name = {name.lower(): name for name in reader.load().columns}
        if split_on.lower() not in columns_by_lower_name:
            raise ValueError(f"Table {table} has no column {split_on}.")
        column = self._quoted(spark, columns_by_lower_name[split_on.lower()])
        bounds_query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = self._ask(spark, bounds_query)
        if lower_bound is None:
            return reader.load()
        return reader.options(
            partitionColumn=split_on,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=self.connections,
        ).load()

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the row count of `table`, computed in the database."""
        query = f"SELECT CAST(COUNT(*) AS DECIMAL(19)) AS row_count FROM {table}"
        return int(self._ask(spark, query)[0])

    def create(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        column_types: str | None = None,
    ) -> None:
        """Create or replace `table` as an empty table in which every column is NOT NULL.

        `column_types` overrides the database's default types, e.g. 'ticker VARCHAR(10)'.
        """
        non_nullable_schema = StructType(
            [StructField(column.name, column.dataType, False) for column in schema]
        )
        writer = self._writer(create_empty_df(spark, non_nullable_schema), table)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.save(mode="overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        """Bulk insert `df` into `table`, using one transaction per partition."""
        self._writer(df, table).save(
            mode="append", batchsize=self.batch_size, numPartitions=self.connections
        )

    def append_atomically(
        self,
        table: str,
        df: DataFrame,
        column_types: str | None = None,
        max_attempts: int = 3,
    ) -> int:
        """Atomically insert an already materialised `df` exactly once and return its row count.

        Rows are loaded into a staging table, then copied to `table` in a single INSERT. A task
        retried after its commit causes a row count mismatch, in which case staging is restarted.
        """
        spark = df.sparkSession
        expected_count = df.count()
        schema, dot, _ = table.rpartition(".")
        staging_table = f"{schema}{dot}incoming_{uuid.uuid4().hex[:16]}"
        columns = ", ".join(self._quoted(spark, name) for name in df.columns)
        for _ in range(max_attempts):
            self.create(spark, staging_table, df.schema, column_types)
            try:
                self.append(staging_table, df)
                if self.count(spark, staging_table) == expected_count:
                    insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                    self._execute(spark, insert_sql)
                    return expected_count
            finally:
                self._execute(spark, f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Could not stage the rows for {table} exactly in {max_attempts} attempts."
        )

    def _ask(self, spark: SparkSession, query: str) -> Row:
        return self._reader(spark).option("query", query).load().collect()[0]

    def _execute(self, spark: SparkSession, statement: str) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.update(self.properties)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def _quoted(self, spark: SparkSession, column: str) -> str:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **self._options(), fetchsize=self.batch_size
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self._options(), dbtable=table)

    def _options(self) -> dict[str, str]:
        return {**self.properties, "url": self.url, "preferTimestampNTZ": "true"}
