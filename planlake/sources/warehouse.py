"""Warehouse table storage and the catalog database in which tables can be registered."""

import uuid
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, catalog
from pyspark.sql.types import StructType

from planlake.session import (
    PARTITIONED_WRITE_CONF,
    SCRATCH_DATABASE_PREFIX,
    scratch_path,
    settings,
)
from planlake.sources.storage import Folder

FILE_FORMATS = ("parquet", "orc")


def quoted_name(name: str) -> str:
    """Escape and quote a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_to_ddl(schema: StructType | str) -> str:
    """Convert a schema to DDL with all columns nullable. Strings are returned unchanged."""
    return schema if isinstance(schema, str) else schema.toNullable().toDDL()


class Warehouse:
    """The storage location and catalog database for a job's Parquet or ORC tables.

    The database is created lazily, the first time a table name is qualified.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        file_format: str = "parquet",
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"The file format must be one of {FILE_FORMATS}, not {file_format}"
            )
        self.spark = spark
        self.database = database
        self.folder = Folder(spark, location)
        self.file_format = file_format

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        database = f"{SCRATCH_DATABASE_PREFIX}{uuid.uuid4().hex}"
        return cls(spark, database, scratch_path(spark, "warehouse"))

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{self._created_database}.{quoted_name(table)}"

    def has_table(self, table: str) -> bool:
        """Return whether a table exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name(table))

    def catalog_entry(self, table: str) -> catalog.Table | None:
        """Return a table's catalog metadata, or None if it does not exist."""
        return (
            self.spark.catalog.getTable(self.full_name(table))
            if self.has_table(table)
            else None
        )

    def read(self, table: str) -> DataFrame:
        """Read a catalog table, refreshing it first to include writes from other sessions."""
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.spark.table(self.full_name(table))

    def declare(
        self,
        table: str,
        schema: StructType | str,
        partition_by: Sequence[str],
        folder: str,
        comment: str = "",
    ) -> None:
        """Register a folder as a catalog table, unless the table already exists.

        The table is external, so dropping it never deletes its files.
        """
        self.folder.make_folder(folder)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted_name, partition_by))})"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({schema_to_ddl(schema)}) "
            f"USING {self.file_format} {partition_clause if partition_by else ''} "
            f"LOCATION {quote_sql_string(self.folder.path(folder))} COMMENT {quote_sql_string(comment)}"
        )

    def point_view(self, view: str, query: str) -> None:
        """Create or alter a view. Unlike replacing it, this never temporarily drops the view."""
        command = "ALTER" if self.has_table(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.full_name(view)} AS {query}")

    @cached_property
    def _created_database(self) -> str:
        name = quoted_name(self.database)
        expected_uri = self.folder.uri
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_sql_string(expected_uri)}"
        )
        actual_uri = dict(self.spark.sql(f"DESCRIBE DATABASE {name}").collect())[
            "Location"
        ]
        if unquote(actual_uri).rstrip("/") != expected_uri:
            raise ValueError(
                f"Database {self.database} is at {actual_uri}, not at {expected_uri}"
            )
        return name


class Table:
    """A catalog table stored in its own folder, created if it does not exist.

    An existing folder from an earlier run is registered with its data, so nothing is lost when
    the catalog is session-scoped. Writes resolve columns by name, regardless of their order or
    case.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.warehouse = warehouse
        self.name = name
        self._full_name = warehouse.full_name(name)
        self._partition_by = [quoted_name(column) for column in partition_by]
        if not warehouse.has_table(name):
            folder_existed = warehouse.folder.exists(name)
            warehouse.declare(name, schema, partition_by, folder=name)
            if folder_existed and partition_by:
                warehouse.spark.catalog.recoverPartitions(self._full_name)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.warehouse.read(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        self._insert(df, f"INTO {self._full_name}")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        with settings(df.sparkSession, PARTITIONED_WRITE_CONF):
            self._insert(df, self._overwrite("dynamic"))

    def replace_partition(self, df: DataFrame, partition_value: int) -> None:
        """Overwrite one value of a numeric first partition column, even if ``df`` is empty."""
        static_column, *dynamic_columns = self._partition_by
        partition_spec = ", ".join(
            [f"{static_column} = {partition_value:d}", *dynamic_columns]
        )
        self._insert(df, f"{self._overwrite('static')} PARTITION ({partition_spec})")

    def partitions(self) -> list[list[str]]:
        """Return each partition's values as strings, in partition column order."""
        names = self.warehouse.spark.sql(f"SHOW PARTITIONS {self._full_name}").collect()
        return [
            [unquote(part.split("=")[1]) for part in name.split("/")]
            for (name,) in names
        ]

    def _overwrite(self, mode: str) -> str:
        # Set the mode in the statement so that the session config cannot override it.
        return f"OVERWRITE {self._full_name} WITH (partitionOverwriteMode '{mode}')"

    @staticmethod
    def _insert(df: DataFrame, target: str) -> None:
        # A micro-batch has its own SparkSession, and the statement must run in that session.
        df.sparkSession.sql(f"INSERT {target} BY NAME SELECT * FROM {{rows}}", rows=df)
