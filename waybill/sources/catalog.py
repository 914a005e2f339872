"""Schemas and tables in a Spark catalog.

Tables are replaced using write-audit-publish: a new version is staged in its own directory, where
it can be validated before the catalog entry is pointed at it. Old versions are never deleted here.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from waybill.sources import files, storage

_PLAIN_FORMAT = "parquet"
_PUBLISHED = "_published"


class RowCountMismatchError(RuntimeError):
    """Raised when a written table's row count differs from the expected count."""

    def __init__(self, table: str, actual: int, expected: int):
        super().__init__(f"{table} holds {actual} rows, expected {expected}")


def quoted(*parts: str) -> str:
    """Build a backtick-quoted multipart identifier whose parts may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class StagedTable:
    """A table version that is written but not yet published. `rows` reads the staged data."""

    table: str
    folder: str
    rows: DataFrame
    partition_by: str | None

    def check_row_count(self, expected: int) -> None:
        actual = self.rows.count()
        if actual != expected:
            raise RowCountMismatchError(self.table, actual, expected)


@dataclass(frozen=True)
class Lakehouse:
    """One schema of a catalog, whose tables are addressed as `catalog.schema.table`.

    `location` is an optional storage URI for the schema. `provider` is the table format, for
    example `iceberg` on a cluster that supports it.
    """

    spark: SparkSession
    schema: str = "shipping"
    catalog: str = "spark_catalog"
    location: str | None = None
    provider: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Return a temporary schema in a scratch directory, kept for the application's lifetime."""
        scratch_dir = storage.create_scratch_folder(spark, "lakehouse")
        return cls(spark, storage.unique_name("shipping"), location=scratch_dir)

    def name_of(self, table: str) -> str:
        return quoted(self.catalog, self.schema, table)

    def create_schema(self) -> None:
        """Create the schema if it does not exist."""
        statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)"
        params = {"name": quoted(self.catalog, self.schema)}
        if self.location:
            statement += " LOCATION :location"
            params["location"] = storage.qualify_path(self.spark, self.location)
        self.spark.sql(statement, params)

    def has(self, table: str) -> bool:
        """Return whether a table exists, re-registering it if necessary.

        Without a metastore, catalog entries are lost when the session ends. In that case, the
        latest version published at the schema's location is registered again.
        """
        if self.spark.catalog.tableExists(self.name_of(table)):
            return True
        version_dir = self.folder_of(table)
        entries = storage.list_names(self.spark, version_dir) if version_dir else []
        if all(name.startswith((".", "_")) for name in entries):
            return False
        self.attach(table, version_dir)
        return True

    def attach(self, table: str, path: str) -> None:
        """Register existing files as an external table, without copying them."""
        catalog = self.spark.catalog
        name = self.name_of(table)
        self.create_schema()
        catalog.createTable(name, storage.qualify_path(self.spark, path), self.provider)
        if any(column.isPartition for column in catalog.listColumns(name)):
            catalog.recoverPartitions(name)

    def folder_of(self, table: str) -> str | None:
        """Return the directory of a Parquet table's latest published version, if any."""
        table_root = self._home_of(table)
        markers = (
            storage.list_names(self.spark, f"{table_root}/{_PUBLISHED}")
            if table_root
            else []
        )
        return f"{table_root}/{markers[-1].partition('-')[2]}" if markers else None

    def read(self, table: str) -> DataFrame:
        if not self.has(table):
            raise LookupError(f"There is no table {self.name_of(table)}")
        return self.spark.table(self.name_of(table))

    def draft(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> StagedTable:
        """Stage a new table version, which is invisible to readers until passed to `publish`."""
        self.create_schema()
        table_root = self._home_of(table) or storage.create_scratch_folder(
            self.spark, "draft"
        )
        version_dir = f"{table_root}/{storage.unique_name('version')}"
        df.write.parquet(version_dir, partitionBy=partition_by)
        stored = self.spark.read.schema(df.schema).parquet(version_dir)
        return StagedTable(
            table, version_dir, stored.select(*map(quoted, df.columns)), partition_by
        )

    def publish(self, staged: StagedTable) -> DataFrame:
        """Publish a staged version and return the table in the staged column order."""
        if self.provider == _PLAIN_FORMAT:
            self._point_at(staged)
        else:
            # Table formats handle their own versioning and overwrite in one atomic commit.
            name = self.name_of(staged.table)
            staged.rows.write.saveAsTable(
                name, self.provider, "overwrite", staged.partition_by
            )
        return self.read(staged.table).select(*map(quoted, staged.rows.columns))

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table and return it. A failed write leaves the old table intact."""
        return self.publish(self.draft(table, df, partition_by))

    def replace_partition(
        self, table: str, df: DataFrame, column: str, value: str
    ) -> DataFrame:
        """Overwrite one partition with the matching rows of `df` and return the whole table.

        This is a static partition overwrite, so empty input clears the partition. The input is
        materialised first, so a source failure leaves the partition intact.
        """
        df = df.where(col(column) == value)
        if not self.has(table):
            return self.replace(table, df, partition_by=column)
        self.spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION ({quoted(column)} = :value) "
            "BY NAME SELECT * FROM {rows}",
            {"table": self.name_of(table), "value": value},
            rows=storage.snapshot(df.drop(column)),
        )
        return self.read(table).select(*map(quoted, df.columns))

    def load_csv(
        self, table: str, path: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Create or replace a table from well-formed CSV, inferring the schema if none is given."""
        return self.replace(table, files.read_csv(self.spark, path, schema))

    def _home_of(self, table: str) -> str | None:
        """Return the root directory that contains all versions of a Parquet table."""
        if self.provider != _PLAIN_FORMAT:
            return None
        schema = quoted(self.catalog, self.schema)
        location = self.location
        if not location and self.spark.catalog.databaseExists(schema):
            location = self.spark.catalog.getDatabase(schema).locationUri
        return (
            storage.qualify_path(self.spark, f"{location}/{table}")
            if location
            else None
        )

    def _point_at(self, staged: StagedTable) -> None:
        table_root, _, version = staged.folder.rpartition("/")
        seq_no = len(storage.list_names(self.spark, f"{table_root}/{_PUBLISHED}"))
        storage.write_marker(
            self.spark, f"{table_root}/{_PUBLISHED}/{seq_no:010d}-{version}"
        )

        name = self.name_of(staged.table)
        partition_clause = (
            f"PARTITIONED BY ({quoted(staged.partition_by)})"
            if staged.partition_by
            else ""
        )
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({staged.rows.schema.toDDL()}) "
            f"USING {_PLAIN_FORMAT} {partition_clause} LOCATION :folder",
            {"folder": staged.folder},
        )
        if staged.partition_by:
            self.spark.catalog.recoverPartitions(name)
