"""A star schema for reporting tools: record facts with plan, payment and subscriber dimensions.

All four tables are append-only. Dimensions are written before the facts that reference them, so
rerunning a load, or retrying after a partial failure, inserts only the missing rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from planlake.functions.values import fingerprint
from planlake.operators.skew import SALT, salt_hot_keys, join_lookup
from planlake.operators.zones import with_price_and_sla
from planlake.schema import RECORD_COLUMNS
from planlake.session import intermediates, materialize
from planlake.sources.warehouse import Table, Warehouse

# Surrogate keys come from this many independent sequences, to avoid a single-partition window.
KEY_SERIES = 65_536

_FACT_VALUES = ("id", "uid", "status", "createdat", "updatedat")
_FACT_SCHEMA = (
    "source string, source_id bigint, plan_key bigint, payment_key bigint, subscriber_key bigint, "
    "id bigint, uid string, status string, createdat string, updatedat string"
)


class ReferentialIntegrityError(RuntimeError):
    """A fact's foreign key matches zero or multiple rows in a dimension."""


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row per natural key (``columns``), plus attributes from ``derive``."""

    name: str
    columns: tuple[str, ...]
    derived_schema: tuple[str, ...] = ()
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def key(self) -> str:
        """The surrogate key column name, in both the dimension and the fact table."""
        return f"{self.name}_key"

    @property
    def schema(self) -> str:
        """The dimension table's schema as a DDL string."""
        column_defs = (f"{column} string" for column in self.columns)
        return ", ".join([f"{self.key} bigint", *column_defs, *self.derived_schema])


PLAN = Dimension(
    "plan", ("plan",), ("price decimal(4,2)", "sla string"), with_price_and_sla
)
PAYMENT = Dimension("payment", ("payment_method", "payment_term", "subscription_term"))
SUBSCRIBER = Dimension(
    "subscriber", ("user_name", "birth_date", "gender", "address", "state_uf")
)
DIMENSIONS = (PLAN, PAYMENT, SUBSCRIBER)


class ReportingStar:
    """The table ``fact_records`` and a table ``dim_<name>`` per dimension, created if absent."""

    def __init__(self, warehouse: Warehouse):
        self.facts = Table(warehouse, "fact_records", _FACT_SCHEMA)
        self.tables = {
            d: Table(warehouse, f"dim_{d.name}", d.schema) for d in DIMENSIONS
        }

    def load(
        self, records: DataFrame, source: str, id_column: str, is_stored: bool = False
    ) -> int:
        """Append one fact per id not yet loaded from ``source`` and return the number added.

        Each table reads its own columns of the records, so they are materialized first. Set
        ``is_stored`` for records read directly from columnar files to skip that step on a
        source's initial load.
        """
        new_records = records.select(col(id_column).alias("source_id"), *RECORD_COLUMNS)
        existing_facts = self._facts_from(source).select("source_id", "plan_key")
        n_existing = existing_facts.count()
        with intermediates(records.sparkSession):
            if n_existing:
                joined = new_records.distinct().join(
                    existing_facts, "source_id", "left"
                )
                new_records = joined.filter("plan_key IS NULL").drop("plan_key")
            if n_existing or not is_stored:
                new_records = materialize(new_records)
            for dimension, table in self.tables.items():
                table.append(
                    _build_new_dimension_rows(dimension, new_records, table.read())
                )
            self.facts.append(
                self._as_facts(new_records).withColumn("source", lit(source))
            )
        return self._facts_from(source).count() - n_existing

    def validate(self) -> None:
        """Raise unless every fact matches exactly one row in each dimension."""
        facts, key_dfs = self.facts.read(), []
        for dimension, table in self.tables.items():
            for df, is_member in ((facts, False), (table.read(), True)):
                key_dfs.append(
                    df.select(lit(dimension.name), dimension.key, lit(is_member))
                )
        keys = reduce(DataFrame.union, key_dfs).toDF("dimension", "key", "is_member")
        match_counts = keys.groupBy("dimension", "key").agg(
            count_if("is_member").alias("n_rows")
        )
        if violation := match_counts.filter("n_rows != 1").first():
            raise ReferentialIntegrityError(
                f"Key {violation.key} finds {violation.n_rows} rows in the {violation.dimension} dimension"
            )

    def read(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        df = self.facts.read()
        dim_dfs = {
            dimension.key: table.read() for dimension, table in self.tables.items()
        }
        attributes = [
            name
            for key, dim_df in dim_dfs.items()
            for name in dim_df.columns
            if name != key
        ]
        columns = [*df.columns, *attributes]
        # Join subscribers first, so that the facts are shuffled while they are still narrow.
        for key, dim_df in reversed(dim_dfs.items()):
            df = join_lookup(df, dim_df, [key], spread=["source_id"], is_stored=True)
        return df.select(*columns)

    def _facts_from(self, source: str) -> DataFrame:
        return self.facts.read().filter(col("source") == source)

    def _as_facts(self, records: DataFrame) -> DataFrame:
        """Deduplicate records and replace their dimension attributes with surrogate keys.

        The subscriber join and the deduplication share one shuffle. It carries subscriber
        fingerprints, which are far narrower than names and addresses.
        """
        facts, subscribers = salt_hot_keys(
            records,
            self.tables[SUBSCRIBER].read(),
            SUBSCRIBER.columns,
            spread=["source_id"],
        )
        for dimension in (PLAN, PAYMENT):
            lookup = (
                self.tables[dimension].read().select(dimension.key, *dimension.columns)
            )
            joined = join_lookup(
                facts, lookup, dimension.columns, spread=["source_id"], is_stored=True
            )
            facts = joined.drop(*dimension.columns)
        facts, subscribers = (
            df.withColumn("print", fingerprint(*SUBSCRIBER.columns)).drop(
                *SUBSCRIBER.columns
            )
            for df in (facts, subscribers)
        )
        # Exact duplicates get the same salt, so deduplicate hot-key rows before the join.
        is_hot_key = col(SALT) > 0
        pre_deduped = facts.filter(~is_hot_key).union(
            facts.filter(is_hot_key).distinct()
        )
        return (
            pre_deduped.join(subscribers, ["print", SALT])
            .distinct()
            .drop("print", SALT)
        )


def _build_new_dimension_rows(
    dimension: Dimension, records: DataFrame, existing: DataFrame
) -> DataFrame:
    """Build the rows missing from a dimension, with surrogate keys above its current maximum."""
    row_hash = fingerprint(*dimension.columns)
    candidates = (
        records.select(*dimension.columns).distinct().withColumn("print", row_hash)
    )
    # Use a left join, since the optimizer would push an anti join below the deduplication.
    existing_keys = existing.select(row_hash.alias("print"), dimension.key)
    joined = candidates.join(existing_keys, "print", "left")
    (max_key,) = existing.agg(zeroifnull(F.max(dimension.key))).first()
    bucket = pmod(xxhash64("print"), KEY_SERIES)
    row_num = (
        row_number().over(Window.partitionBy(bucket).orderBy("print")).cast("bigint")
    )
    new_rows = joined.filter(isnull(dimension.key)).withColumn(
        dimension.key, max_key + row_num * KEY_SERIES + bucket
    )
    return dimension.derive(new_rows.drop("print"))
