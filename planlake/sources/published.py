"""Versioned tables that analysts can query by name."""

import hashlib
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql.types import StructType

from planlake.session import settings
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse, schema_to_ddl, quote_sql_string

log = logging.getLogger(__name__)

# A table created with this setting discovers its partitions from the file system instead of the
# catalog, so a single location change switches all of them atomically.
_PARTITIONS_FROM_FOLDER = {"spark.sql.hive.manageFilesourcePartitions": "false"}


class PublishedTable(VersionedTable):
    """A versioned table with an external catalog table that points at its current version.

    An existing catalog entry of a different table type is rejected before anything is written,
    since replacing a managed table would delete its files.
    """

    _ENTRY_TYPE = "EXTERNAL"

    def __init__(
        self, warehouse: Warehouse, name: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(warehouse, name, partition_by)
        self._full_name = warehouse.full_name(self.name)
        entry = warehouse.catalog_entry(self.name)
        if entry and entry.tableType != self._ENTRY_TYPE:
            raise ValueError(
                f"The {entry.tableType} entry {self._full_name} will not be replaced"
            )

    def create_if_absent(self, schema: str) -> None:
        """Register the table in the catalog. It is empty until the first version is written."""
        if self.current():
            self._publish_current()
        elif not self.warehouse.has_table(self.name):
            normalized_ddl = schema_to_ddl(StructType.fromDDL(schema))
            self._show(normalized_ddl, self._partition_by, f"{self.name}/empty")

    def _publish_current(self) -> None:
        if commit := self.current():
            self._show(commit.columns, commit.partition_by, commit.folder)

    def _show(self, schema: str, partition_by: Sequence[str], folder: str) -> None:
        self._point(self.name, schema, partition_by, folder)

    def _point(
        self, table: str, schema: str, partition_by: Sequence[str], folder: str
    ) -> None:
        """Set an external table's location. Atomic unless the schema or partitioning changes."""
        entry = self.warehouse.catalog_entry(table)
        comment = _build_table_comment(schema, partition_by)
        if entry and entry.description == comment:
            name = self.warehouse.full_name(table)
            location = self._storage.path(folder)
            self._spark.sql(
                f"ALTER TABLE {name} SET LOCATION {quote_sql_string(location)}"
            )
            return
        new_table = f"{table}_{uuid.uuid4().hex}" if entry else table
        with settings(self._spark, _PARTITIONS_FROM_FOLDER):
            self.warehouse.declare(new_table, schema, partition_by, folder, comment)
        if entry:
            log.info("Replacing the schema of %s", self.warehouse.full_name(table))
            self._swap(table, new_table)

    def _swap(self, table: str, new_table: str) -> None:
        """Swap in a new table by renaming it, rolling back to the old table on failure."""
        name, new, old = map(
            self.warehouse.full_name, (table, new_table, f"{new_table}_old")
        )
        try:
            self._spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
            self._spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
        finally:
            if not self.warehouse.has_table(table):
                self._spark.sql(f"ALTER TABLE {old} RENAME TO {name}")
            for temp_table in (new, old):
                self._spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


class EvolvableTable(PublishedTable):
    """A published table that supports schema and partition evolution during concurrent reads.

    Each combination of schema and partitioning gets its own external backing table, and the
    published name is a view over the current one. A schema change is therefore a single catalog
    operation, so the name resolves to a complete table even after a failure.
    """

    _ENTRY_TYPE = "VIEW"

    def _show(self, schema: str, partition_by: Sequence[str], folder: str) -> None:
        schema_hash = hashlib.sha256(
            _build_table_comment(schema, partition_by).encode()
        ).hexdigest()[:12]
        backing_table = f"{self.name}_shape_{schema_hash}"
        self._point(backing_table, schema, partition_by, folder)
        self.warehouse.point_view(
            self.name, f"SELECT * FROM {self.warehouse.full_name(backing_table)}"
        )


def _build_table_comment(schema: str, partition_by: Sequence[str]) -> str:
    """Build the table comment that later runs use to detect schema or partitioning changes."""
    return f"Current version of ({schema}) partitioned by ({', '.join(partition_by)})"
