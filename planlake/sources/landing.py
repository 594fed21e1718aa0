"""Landing zone of JSON Lines files, partitioned by local hour as ``yyyy/MM/dd/HH``."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    substring_index,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from planlake.functions.json import (
    CORRUPT_RECORD_COLUMN,
    PARSER_OPTIONS,
    parsed_as_json_object,
)
from planlake.functions.text import is_blank
from planlake.functions.times import HOUR, LANDING_TIMEZONE, as_utc
from planlake.operators.skew import broadcast_if_small
from planlake.schema import RECORD_FIELDS, record_schema
from planlake.session import PARTITIONED_WRITE_CONF, scratch_path, settings
from planlake.sources.storage import Folder

HOUR_FOLDERS = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
# A scheduled load reads either the current hour or the previous one.
HOUR_OFFSETS = (0, -1)

_STAGING = "_staging"
_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
# AQE sizes tasks by their compressed shuffle input, which is several times smaller than the JSON
# output. A lower advisory size splits a high-volume hour into reasonably sized files.
_TEXT_WRITE = PARTITIONED_WRITE_CONF | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"
}
_TEXT_OPTIONS = {
    "maxRecordsPerFile": 0,
    "compression": "none",
    # Each task commits its own output and cleans up its own temporary files. A job therefore never
    # commits a failed job's temporary files or deletes those of another job in the same directory.
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
    "mapreduce.fileoutputcommitter.task.cleanup.enabled": True,
    "mapreduce.fileoutputcommitter.cleanup.skipped": True,
}


class MissingHourError(FileNotFoundError):
    """Raised when the directory for a requested hour does not exist."""


def format_hour_folder(
    timestamp: datetime, zone: str = LANDING_TIMEZONE, offset_hours: int = 0
) -> str:
    """Return the ``yyyy/MM/dd/HH`` path in ``zone`` for a timestamp shifted by ``offset_hours``."""
    local_time = (as_utc(timestamp) + offset_hours * HOUR).astimezone(ZoneInfo(zone))
    return local_time.strftime("%Y/%m/%d/%H")


def is_hidden(file_name_col: str) -> Column:
    """Check whether a file name starts with ``_`` or ``.``, as temporary and checksum files do."""
    return left(file_name_col, lit(1)).isin("_", ".")


class LandingZone:
    """Reads and writes hourly partitions under a root directory.

    Files whose names start with ``_`` or ``.`` are excluded from all reads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "LandingZone":
        """Create an empty landing zone in the shared scratch directory."""
        return cls(spark, scratch_path(spark, "landing"))

    def hours(self) -> list[str]:
        """List the existing hourly partitions, oldest first."""
        return self.folder.find(HOUR_FOLDERS)

    def read(self, hours: Sequence[str] | None = None) -> DataFrame:
        """Read records for the given hours (all by default), adding an ``hour_folder`` column.

        The schema is explicit, so nothing is inferred and unknown fields are dropped. Blank lines
        are skipped, and lines that are not JSON objects produce all-null records. An ``id`` that
        is not a 64-bit integer becomes null while the other fields are preserved.
        """
        return _extract_records(_json_reader(self.spark.read).json(self._paths(hours)))

    def read_stream(self, max_files_per_batch: int = 10_000) -> DataFrame:
        """Like :meth:`read`, but stream each new file once, regardless of its partition's age."""
        reader = _json_reader(self.spark.readStream)
        reader = reader.options(
            maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
        )
        return _extract_records(reader.json(self.folder.pattern(HOUR_FOLDERS)))

    def read_lines(
        self, hours: Sequence[str] | None = None, file_metadata: DataFrame | None = None
    ) -> DataFrame:
        """Read raw lines byte for byte. ``chunk`` identifies the input split of each line.

        Pass materialized :meth:`describe_files` output for the same hours to avoid an extra scan.
        """
        return _read_lines_preserving_bom(self.spark, self._paths(hours), file_metadata)

    def describe_files(self, hours: Sequence[str] | None = None) -> DataFrame:
        """Return the ``n_bytes`` of non-blank lines and a leading-BOM flag per visible file."""
        return _read_file_metadata(self.spark, self._paths(hours))

    def write_lines(self, lines: DataFrame, delivery: str) -> None:
        """Append each ``line_text`` to its ``hour_folder``, in one new file per task and hour.

        File names are prefixed with ``delivery``. Retries are idempotent: they append only the
        lines that an interrupted attempt did not write.
        """
        with self._receiving(lines.sparkSession) as write_batch:
            write_batch(lines, delivery)

    def restore(self, listing: DataFrame, file_by_file: bool = False) -> "LandingZone":
        """Write a ``landing_lines`` listing back to its hourly partitions.

        Each hour is compacted into a few large files, and lines from hidden files stay hidden.
        With ``file_by_file``, each listed file is written separately under a new name.
        """
        hidden = is_hidden("file_name")
        prefix = f"records-{uuid.uuid4().hex[:12]}"
        if file_by_file:
            partitioned = _repartition_by_file(listing)
        else:
            partitioned = listing.hint("rebalance", "hour_folder")
        with self._receiving(
            listing.sparkSession
        ) as write_batch, ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    write_batch,
                    map(partitioned.where, (~hidden, hidden)),
                    (prefix, f"_{prefix}"),
                )
            )
        return self

    @contextmanager
    def _receiving(
        self, spark: SparkSession
    ) -> Iterator[Callable[[DataFrame, str], None]]:
        """Yield a batch writer that needs one operation per hour, regardless of file count.

        Spark only writes ``column=value`` partitions, so new hours are staged together and each
        directory is renamed on exit. Executors append directly to hours that already exist.
        """
        is_new_zone = not self.folder.exists("")
        staging_dir = self.folder.new_name(_STAGING)

        def write_batch(lines: DataFrame, delivery: str) -> None:
            target_hours = (
                [] if is_new_zone else lines.select("hour_folder").distinct().collect()
            )
            existing_hours = sorted(
                hour for (hour,) in target_hours if self.folder.exists(hour)
            )
            for hour in existing_hours:
                self._add_to_hour(
                    lines.filter(col("hour_folder") == hour), hour, delivery
                )
            new_hour_lines = lines.filter(
                ~col("hour_folder").isin(existing_hours)
            ).select("line_text", translate("hour_folder", "/", "-").alias("hour"))
            self._write_text(new_hour_lines, staging_dir, delivery)

        with settings(spark, _TEXT_WRITE):
            yield write_batch
        staged_paths = self.folder.find(f"{staging_dir}/hour=*")
        self.folder.move(
            {path: path.rpartition("=")[2].replace("-", "/") for path in staged_paths}
        )
        self.folder.discard(staging_dir)

    def _add_to_hour(self, lines: DataFrame, hour: str, delivery: str) -> None:
        pending = lines.select("line_text")
        file_glob = f"{hour}/{delivery}-part-*"
        if self.folder.find_last(file_glob):
            written = _read_lines_preserving_bom(
                lines.sparkSession, [self.folder.pattern(file_glob)]
            )
            pending = pending.exceptAll(written.select("line_text"))
            if pending.isEmpty():
                return
        self._write_text(pending, hour, delivery)

    def _write_text(self, lines: DataFrame, folder: str, delivery: str) -> None:
        """Append the first column as text, partitioned by any remaining columns."""
        writer = (
            lines.write.mode("append")
            .partitionBy(lines.columns[1:])
            .options(**_TEXT_OPTIONS)
        )
        prefixed_writer = writer.option("mapreduce.output.basename", f"{delivery}-part")
        prefixed_writer.text(self.folder.path(folder))

    def _paths(self, hours: Sequence[str] | None) -> list[str]:
        if hours is None:
            hours = self.hours()
        elif missing := [hour for hour in hours if not self.folder.exists(hour)]:
            raise MissingHourError(
                f"No landing folder {', '.join(missing)} in {self.folder.uri}"
            )
        return [self.folder.pattern(hour) for hour in sorted(set(hours))]


def _json_reader(reader):
    """Configure a batch or streaming reader with the record schema and parser options."""
    return reader.schema(record_schema().add(CORRUPT_RECORD_COLUMN, "string")).options(
        **PARSER_OPTIONS
    )


def _extract_records(parsed: DataFrame) -> DataFrame:
    flagged = _exclude_hidden_files(parsed).withColumns(
        {
            "hour_folder": _input_hour_folder(),
            "readable": parsed_as_json_object(col(CORRUPT_RECORD_COLUMN)),
        }
    )
    field_exprs = [
        f"if(readable, {name}, null) AS {name.lower()}" for name in RECORD_FIELDS
    ]
    return flagged.selectExpr(*field_exprs, "hour_folder")


def _exclude_hidden_files(df: DataFrame) -> DataFrame:
    """Filter out hidden files that Spark does not skip, such as those with ``=`` in the name."""
    return df.filter(~is_hidden("_metadata.file_name"))


def _input_hour_folder() -> Column:
    """Extract ``yyyy/MM/dd/HH`` from the path of each row's source file."""
    return substring_index(substring_index("_metadata.file_path", "/", -5), "/", 4)


def _read_file_metadata(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Count bytes per file. Spark strips a leading BOM, so detect it from the file size."""
    non_blank_bytes = when(~is_blank("value"), octet_length("value"))
    file_stats = (
        _exclude_hidden_files(spark.read.text(paths, lineSep="\n"))
        .groupBy(
            _input_hour_folder().alias("hour_folder"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        .agg(
            zeroifnull(F.sum(non_blank_bytes)).alias("n_bytes"),
            F.sum(octet_length("value") + 1).alias("bytes_seen"),
        )
    )
    # A BOM leaves a difference of 3 bytes, or 2 if the last line has no trailing newline.
    size_diff = col("file_size") - col("bytes_seen")
    has_bom = size_diff.isin(2, 3) & ~col("file_path").rlike(_COMPRESSED)
    return file_stats.withColumn("is_marked", has_bom).drop("file_size", "bytes_seen")


def _read_lines_preserving_bom(
    spark: SparkSession, paths: Sequence[str], file_metadata: DataFrame | None = None
) -> DataFrame:
    """Read lines, restoring any byte order mark that Spark stripped from a file's first line."""
    lines = _exclude_hidden_files(spark.read.text(paths)).select(
        _input_hour_folder().alias("hour_folder"),
        "_metadata.file_name",
        col("value").alias("line_text"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("chunk"),
    )
    bom_files = (
        _read_file_metadata(spark, paths) if file_metadata is None else file_metadata
    ).filter("is_marked")
    if bom_files.isEmpty():
        return lines
    first_splits = bom_files.select(
        xxhash64("file_path", lit(0).cast("bigint")).alias("chunk")
    )
    is_first = row_number().over(Window.partitionBy("chunk").orderBy("place")) == 1
    restored_lines = (
        lines.withColumn("place", monotonically_increasing_id())
        .join(first_splits, "chunk", "left_semi")
        .withColumn(
            "line_text", concat_ws("", when(is_first, _BYTE_ORDER_MARK), "line_text")
        )
    )
    unchanged_lines = lines.join(first_splits, "chunk", "left_anti")
    return unchanged_lines.select(lines.columns).union(
        restored_lines.select(lines.columns)
    )


def _repartition_by_file(listing: DataFrame) -> DataFrame:
    """Repartition by file number within each hour, so an hour's files never share a task."""
    file_key = ["hour_folder", "file_name"]
    file_no = row_number().over(Window.partitionBy("hour_folder").orderBy("file_name"))
    file_numbers = broadcast_if_small(
        listing.select(*file_key).distinct().withColumn("file_no", file_no)
    )
    (n_tasks,) = file_numbers.agg(F.max("file_no")).first()
    return listing.join(file_numbers, file_key).repartitionById(n_tasks or 1, "file_no")
