"""Append-only tables with idempotent batch writes."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from planlake.sources.warehouse import Table, Warehouse, schema_to_ddl


class BatchLog:
    """A catalog table partitioned by batch ID. Replaying a batch overwrites its partition."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType | str):
        self.name = name
        ddl = f"{schema_to_ddl(schema)}, batch_id bigint"
        self._table = Table(warehouse, name, ddl, partition_by=["batch_id"])

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, replacing any existing rows with the same batch ID."""
        self._table.replace_partition(df, batch_id)

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        df = self._table.read()
        if batch_ids is not None:
            df = df.filter(col("batch_id").isin(*batch_ids))
        return df.drop("batch_id")
