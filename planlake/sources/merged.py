"""Tables with partition-level merges, so that a small batch does not rewrite the whole table.

Rows are partitioned by date or by a hash of their key. A merge rewrites the affected partitions,
and the new version references them along with the unchanged partitions of the previous version::

    current_state/table_version=0-<id>/bucket_of_2=0/    unchanged: reused by version 1
    current_state/table_version=0-<id>/bucket_of_2=1/
    current_state/table_version=1-<id>/bucket_of_2=1/

The table is registered in the catalog as a view that simply scans those directories.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, pmod, xxhash64
from pyspark.sql.types import StructType

from planlake.operators.skew import (
    MAX_BROADCAST_BYTES,
    SALT,
    join_on_values,
    salt_hot_keys,
    json_size_bytes,
)
from planlake.session import (
    PARTITIONED_WRITE_CONF,
    SHUFFLE_PARTITIONS,
    cached,
    settings,
)
from planlake.sources.history import MERGE, OVERWRITE
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse, schema_to_ddl, quoted_name

_BUCKET = "bucket_of_"


@dataclass(frozen=True)
class Split:
    """A partition spec: an unused column name and a non-null numeric or date expression."""

    name: str
    value: Column


class MergedTable(VersionedTable):
    """A versioned table that supports upserts by key and partition overwrites.

    ``split`` must map all rows with the same key to the same partition. It defaults to hash buckets
    on the keys, with the bucket count fixed at the first writer's number of shuffle partitions.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        split: Split | None = None,
    ):
        super().__init__(warehouse, name)
        self._keys = list(keys)
        self._split = split or self._buckets()
        self._partition_by = [self._split.name]
        self._publish_current()

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the whole table, regardless of its previous partitioning."""
        self._store(self._placed(df), None, OVERWRITE)

    def replace_parts(
        self, df: DataFrame, partition_values: Collection[object]
    ) -> None:
        """Overwrite the given partitions. ``df`` may be empty, but its rows must belong to them."""
        self._store(self._placed(df), self._part_names(partition_values), OVERWRITE)

    def replace_keys(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys."""
        with cached(df):
            self._exchange(df, lambda _matched: df)

    def append(self, df: DataFrame) -> None:
        """Append rows. Existing rows are copied without a shuffle, regardless of batch size."""
        with cached(df):
            (partition_values,) = df.agg(collect_set(self._split.value)).first()
            partitions = self._part_names(partition_values)
            existing = self._read_parts(partitions, df).withColumn(
                self._split.name, self._split.value
            )
            self._store(self._placed(df).unionByName(existing), partitions, MERGE)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Merge ``df`` with the existing rows by key. Each batch ID is applied only once.

        ``combine`` reduces the rows for each key. It must support partial aggregation: applying
        it to a subset first must not change the result, as with last-write-wins or summing counts.
        """
        if self.commit_of(batch):
            self._publish_current()
            return
        with cached(combine(df)) as updates:
            self._exchange(
                updates, lambda matched: combine(updates.unionByName(matched)), batch
            )

    def rows_for(self, df: DataFrame) -> DataFrame:
        """Return existing rows whose keys appear in ``df``, scanning only their partitions."""
        _, matched, _ = self._touched_by(df)
        return matched

    def _exchange(
        self,
        updates: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Rewrite the affected partitions, replacing matched rows with ``resolve(matched)``."""
        partitions, matched, unmatched = self._touched_by(updates)
        self._store(
            self._placed(resolve(matched)).unionByName(unmatched),
            partitions,
            MERGE,
            batch,
        )

    def _touched_by(self, df: DataFrame) -> tuple[set[str], DataFrame, DataFrame]:
        """Return the partitions affected by ``df`` and their matched and unmatched rows, by key.

        Small key sets are broadcast, so unmatched rows are copied without a shuffle. Large ones use
        a salted join, then rebalance unmatched rows to avoid every task writing to every partition.
        """
        keys = df.select(*self._keys).distinct()
        values, n_bytes = keys.agg(
            collect_set(self._split.value), json_size_bytes(keys)
        ).first()
        partitions = self._part_names(values)
        existing = self._read_parts(partitions, df)
        if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
            join = partial(join_on_values, existing, broadcast(keys), self._keys)
            unmatched = join("left_anti").withColumn(
                self._split.name, self._split.value
            )
            return partitions, join("left_semi"), unmatched
        hashable_cols = [name for name, dtype in existing.dtypes if "map<" not in dtype]
        salted, replicated_keys = salt_hot_keys(
            existing, keys, self._keys, hashable_cols
        )
        join = partial(join_on_values, salted, replicated_keys, [*self._keys, SALT])
        return (
            partitions,
            join("left_semi").drop(SALT),
            self._placed(join("left_anti").drop(SALT)),
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        partition_col = self._split.name
        return df.withColumn(partition_col, self._split.value).hint(
            "rebalance", partition_col
        )

    def _store(
        self,
        df: DataFrame,
        replaced: set[str] | None,
        operation: str,
        batch: int | None = None,
    ) -> None:
        """Commit ``df`` in place of the ``replaced`` partitions, or the whole table if ``None``."""
        previous_commit = self.current()
        data_df = df.drop(self._split.name)
        # Sort by key so that large partitions compress as well as small ones, both on disk and
        # in downstream shuffles.
        sorted_df = df.sortWithinPartitions(self._split.name, *self._keys)
        with settings(df.sparkSession, PARTITIONED_WRITE_CONF):
            commit = self._write(sorted_df, operation, batch=batch)
        written_paths = self._storage.find(f"{commit.folder}/{self._split.name}=*")
        partitions = {
            commit.folder: [path.rpartition("/")[2] for path in written_paths]
        }
        n_rows = commit.n_rows
        if previous_commit and replaced is not None:
            n_rows += (
                previous_commit.n_rows - self._read_parts(replaced, data_df).count()
            )
            for folder, names in previous_commit.parts.items():
                if unchanged := sorted(set(names) - replaced):
                    partitions[folder] = unchanged
        self._enter(
            replace(
                commit,
                n_rows=n_rows,
                columns=schema_to_ddl(data_df.schema),
                parts=partitions,
            )
        )

    def _read_parts(self, partitions: set[str], template_df: DataFrame) -> DataFrame:
        current = self.current()
        if current and current.partition_by != self._partition_by:
            raise ValueError(
                f"{self.name} is not split by {self._split.name}; rebuild it first"
            )
        folders = current.folders() if current else []
        selected = [
            folder for folder in folders if folder.rpartition("/")[2] in partitions
        ]
        return self._read_folders(
            selected, current.columns if current else schema_to_ddl(template_df.schema)
        )

    def _part_names(self, partition_values: Collection[object]) -> set[str]:
        return {f"{self._split.name}={value}" for value in partition_values}

    def _buckets(self) -> Split:
        current = self.current()
        bucket_cols = (
            [name for name in current.partition_by if _BUCKET in name]
            if current
            else []
        )
        name = (
            bucket_cols[0]
            if bucket_cols
            else _BUCKET + self._spark.conf.get(SHUFFLE_PARTITIONS)
        )
        return Split(name, pmod(xxhash64(*self._keys), int(name.removeprefix(_BUCKET))))

    def _publish_current(self) -> None:
        commit = self.current()
        if commit is None:
            return
        if folders := commit.folders():
            path_glob = self._storage.pattern("{" + ",".join(folders) + "}")
            query = f"SELECT * FROM {self._format}.{quoted_name(path_glob)}"
        else:
            row_type = StructType.fromDDL(commit.columns).simpleString()
            query = f"SELECT inline(CAST(array() AS array<{row_type}>))"
        self.warehouse.point_view(self.name, query)
