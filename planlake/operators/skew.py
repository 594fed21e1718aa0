"""Salting and broadcast helpers for joins on skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    try_element_at,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from planlake.functions.values import constant_rows, alias_columns
from planlake.session import SHUFFLE_PARTITIONS, materialize_with_metrics

SALT = "_salt"
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Keys are counted in this many hash slots per shuffle partition. The target row count per salt is
# the mean partition size divided by _PIECES_PER_PARTITION. Slots above it are hot and get salted.
_SLOTS_PER_PARTITION = 64
_PIECES_PER_PARTITION = 4


def with_salt(df: DataFrame, spread: Sequence[str]) -> DataFrame:
    """Add a salt column with one possible value per shuffle partition.

    The salt is a deterministic hash of the ``spread`` columns rather than a random number, so a
    retried task sends every row to the same partition.
    """
    n_salts = _shuffle_partitions(df)
    return df.withColumn(SALT, pmod(xxhash64(*spread), lit(n_salts)).cast("int"))


def aggregate_salted_groups(
    salted_df: DataFrame,
    keys: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate salted rows per key, ready to be joined back on key and salt.

    Each result is replicated only for the salts present in its group, so hot groups spread over
    all partitions without inflating small ones. ``having`` filters the aggregated groups.
    """
    groups = salted_df.groupBy(*keys).agg(
        collect_set(SALT).alias(SALT), *alias_columns(aggregates)
    )
    if having is not None:
        groups = groups.filter(having)
    return groups.withColumn(SALT, explode(SALT))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to every row, like a window over ``keys`` but without the skew.

    ``spread`` names the columns to salt by, which should vary within a group. ``having`` keeps
    only the rows of matching groups. Null keys form their own group.
    """
    salted_df = with_salt(df, spread)
    groups = aggregate_salted_groups(salted_df, keys, having, **aggregates)
    return join_on_values(salted_df, groups, [*keys, SALT]).drop(SALT)


def join_on_values(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its JSON size fits ``max_bytes``.

    A larger table uses a shuffle join, in which adaptive execution can split hot keys because
    the table is read from files.
    """
    materialized, (n_bytes,) = materialize_with_metrics(df, json_size_bytes(df))
    return broadcast(materialized) if n_bytes <= max_bytes else materialized


def json_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the total size in bytes of all rows as JSON."""
    return F.sum(octet_length(to_json(struct(*df.columns))))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    is_stored: bool = False,
) -> DataFrame:
    """Join to a lookup table with one row per key, handling large lookups and skewed keys.

    A small lookup is broadcast, and a larger one uses a salted join. The lookup is materialized
    while its size is measured, unless ``is_stored`` indicates it is already backed by files.
    """
    if is_stored:
        (n_bytes,) = lookup.agg(zeroifnull(json_size_bytes(lookup))).first()
    else:
        lookup, (n_bytes,) = materialize_with_metrics(lookup, json_size_bytes(lookup))
    if n_bytes <= MAX_BROADCAST_BYTES:
        return join_on_values(df, broadcast(lookup), keys)
    return salted_join(df, lookup, keys, spread)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join with salted hot keys, shuffling each side once.

    ``df`` is scanned twice. The first scan is eager and reads only the join keys.
    """
    salted_df, replicated_lookup = salt_hot_keys(df, lookup, keys, spread)
    return join_on_values(salted_df, replicated_lookup, [*keys, SALT], how).drop(SALT)


def salt_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a salt to both sides of a join: 1 or more for hot keys, and 0 for all others.

    A hot key gets salts in proportion to its share of ``df``, and its lookup rows are replicated
    for each salt. The counts only affect partitioning, never the join result.
    """
    # Equal values of different types, such as int and bigint, must hash to the same slot.
    key_schema = df.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    slot = pmod(key_hash, _shuffle_partitions(df) * _SLOTS_PER_PARTITION)
    n_salts = try_element_at(_salts_per_hot_slot(df, slot), slot)
    salt = zeroifnull(pmod(xxhash64(*spread), n_salts) + 1).cast("int")
    all_salts = coalesce(sequence(lit(1), n_salts), array(lit(0)))
    return df.withColumn(SALT, salt), lookup.withColumn(SALT, explode(all_salts))


def _salts_per_hot_slot(df: DataFrame, slot: Column) -> Column:
    """Build a literal map of hot slot to salt count. The shuffle partition count bounds its size."""
    n_partitions = _shuffle_partitions(df)
    slot_sizes = dict(df.groupBy(slot).count().collect())
    rows_per_salt = sum(slot_sizes.values()) / (n_partitions * _PIECES_PER_PARTITION)
    hot_slots = [
        {"slot": slot_id, "n_salts": min(ceil(size / rows_per_salt), n_partitions)}
        for slot_id, size in sorted(slot_sizes.items())
        if size > rows_per_salt
    ]
    return map_from_entries(
        constant_rows(hot_slots, StructType.fromDDL("slot bigint, n_salts int"))
    )


def repartition_before_explode(df: DataFrame, spread: Sequence[str]) -> DataFrame:
    """Repartition rows across all shuffle partitions before they are exploded.

    Adaptive execution sees only the pre-explode size and would coalesce them into a few tasks.
    """
    return df.repartition(_shuffle_partitions(df), *spread)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
