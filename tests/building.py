"""Builders for small test inputs. All names, addresses and records are synthetic."""

import json
import re
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from planlake.functions.times import EPOCH, to_millis
from planlake.sources.dataset import TABLE_SCHEMAS
from planlake.sources.landing import LandingZone
from planlake.sources.storage import Folder
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse

START = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 UTC."""
    return START + timedelta(**offset)


def format_epoch_millis(timestamp: datetime) -> str:
    return str(to_millis(timestamp - EPOCH))


def make_event(
    message_id: int, uid: str | None, update_time: datetime = START, **fields
) -> dict:
    """Build an archived event, defaulting to an active Basic plan received with no delay."""
    defaults = {"received_at": update_time, "plan": "Basic", "status": "Active"}
    return (
        {
            "message_id": message_id,
            "uid": uid,
            "updatedat": format_epoch_millis(update_time),
        }
        | defaults
        | fields
    )


def make_arrow_table(schema_ddl: str, rows: list[dict] | list[tuple]) -> pa.Table:
    fields = (column.split() for column in schema_ddl.split(","))
    schema = pa.schema((name, _ARROW_TYPES[type_name]) for name, type_name in fields)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema_or_table: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame using a DDL schema string or the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema_or_table, schema_or_table), rows)
    )


def make_events_df(spark: SparkSession, *events: dict) -> DataFrame:
    return make_df(spark, "subscription_events", list(events))


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema_ddl, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def get_local_path(folder: Folder) -> Path:
    return Path(folder.uri.removeprefix("file:"))


def list_stored_versions(table: VersionedTable) -> list[int]:
    """List the versions that have a directory on disk, regardless of the table history."""
    version_dirs = (get_local_path(table.warehouse.folder) / table.name).glob(
        "table_version=*"
    )
    return sorted(int(re.search("[0-9]+", path.name)[0]) for path in version_dirs)


def write_landing_file(landing: LandingZone, path: str, *lines: str | dict) -> None:
    """Write a file to the landing zone, serializing dictionaries as JSON lines."""
    file = get_local_path(landing.folder) / path
    file.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    file.write_text("".join(f"{text}\n" for text in texts), "utf-8")


def list_landing_files(landing: LandingZone) -> list[Path]:
    """List the non-hidden files in all hourly partitions."""
    return sorted(get_local_path(landing.folder).glob("[0-9]*/*/*/*/[!_.]*"))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse folder with an empty catalog to simulate a new process."""
    return Warehouse(
        warehouse.spark, f"reopened_{uuid.uuid4().hex}", warehouse.folder.uri
    )
