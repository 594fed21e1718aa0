"""Entity resolution for subscriptions that belong to the same person."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from planlake.functions.text import is_non_empty, lower_ascii
from planlake.functions.values import fingerprint, floor_div
from planlake.operators.components import connected_components
from planlake.operators.similarity import find_similar_pairs
from planlake.operators.skew import repartition_before_explode, with_group_aggregates
from planlake.operators.updates import get_latest_updates, filter_valid_updates
from planlake.schema import PII_COLUMNS
from planlake.session import materialize

# Approximate number of same-name subscriptions per tile (salt bucket), the unit of parallelism.
TILE_SIZE = 1_024

_NAME_KEY_COLUMNS = ("block", "text")


def group_subscribers(records: DataFrame) -> DataFrame:
    """Group subscriptions that are transitively linked by records matching on two PII columns.

    Returns each ``uid`` with its group's minimum uid and size. Subscriptions that share a match
    key are linked to the minimum uid among them rather than pairwise, so a hot key adds only one
    edge per subscription.
    """

    def build_match_key(column_a: str, column_b: str) -> Column:
        return when(
            is_non_empty(column_a) & is_non_empty(column_b),
            fingerprint(column_a, column_b),
        )

    records_with_uid = records.filter(isnotnull("uid"))
    match_keys = array(
        *(build_match_key(*pair) for pair in combinations(PII_COLUMNS, 2))
    )
    uid_match_keys = (
        records_with_uid.select("uid", explode(match_keys).alias("clue"))
        .dropna()
        .distinct()
    )
    edges = with_group_aggregates(
        uid_match_keys,
        keys=["clue"],
        spread=["uid"],
        having=col("sharers") > 1,
        sharers=count("*"),
        least_uid=F.min("uid"),
    )
    components = materialize(connected_components(edges.select("uid", "least_uid")))
    groups = with_group_aggregates(
        components.withColumnRenamed("node", "uid"),
        keys=["component"],
        spread=["uid"],
        group_uid=F.min("uid"),
        group_size=count("*"),
    )
    all_subscriptions = (
        records_with_uid.select("uid").distinct().join(groups, "uid", "left")
    )
    return all_subscriptions.select(
        "uid",
        coalesce("group_uid", "uid").alias("group_uid"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def match_names(events: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Find subscription pairs with the same birth date and state and names within edit distance 2.

    Only distinct names are compared; matching pairs are then joined back to their subscriptions.
    """
    subscribers = materialize(
        with_group_aggregates(
            _get_current_names(events), _NAME_KEY_COLUMNS, ["uid"], namesakes=count("*")
        )
    )
    names = subscribers.drop("uid").distinct()
    exact_matches = names.filter(col("namesakes") > 1).select(
        "block",
        col("text").alias("text_a"),
        col("text").alias("text_b"),
        lit(0).alias("distance"),
    )
    name_pairs = find_similar_pairs(names.select(*_NAME_KEY_COLUMNS)).unionByName(
        exact_matches
    )
    return _expand_to_subscription_pairs(
        materialize(name_pairs), subscribers, tile_size
    )


def _get_current_names(events: DataFrame) -> DataFrame:
    """Return each subscription's current name as ``text`` and birth date and state as ``block``."""
    latest = get_latest_updates(
        filter_valid_updates(events), ["user_name", "birth_date", "state_uf"]
    )
    is_complete = (
        is_non_empty("user_name")
        & is_non_empty("birth_date")
        & is_non_empty("state_uf")
    )
    return latest.filter(is_complete).select(
        "uid",
        struct("birth_date", "state_uf").alias("block"),
        lower_ascii("user_name").alias("text"),
    )


def _expand_to_subscription_pairs(
    name_pairs: DataFrame, subscribers: DataFrame, tile_size: int
) -> DataFrame:
    """Expand name pairs into subscription pairs.

    To avoid skew, subscriptions with a common name are salted into tiles. Tiles are paired before
    subscriptions, which distributes that name's output across many tasks.
    """
    n_tiles = floor_div(col("namesakes") - 1, tile_size) + 1
    salted = subscribers.select(
        *_NAME_KEY_COLUMNS, pmod(xxhash64("uid"), n_tiles), "uid"
    )
    side_a = salted.toDF("block", "text_a", "tile_a", "uid_a")
    side_b = salted.toDF("block", "text_b", "tile_b", "uid_b")
    tiles_a = side_a.drop("uid_a").distinct()
    tiles_b = side_b.drop("uid_b").distinct()
    tile_pairs = name_pairs.join(tiles_a, ["block", "text_a"]).join(
        tiles_b, ["block", "text_b"]
    )
    return (
        repartition_before_explode(tile_pairs, ["block", "text_a", "tile_a", "tile_b"])
        .join(side_a, ["block", "text_a", "tile_a"])
        .join(side_b, ["block", "text_b", "tile_b"])
        .filter((col("distance") > 0) | (col("uid_a") < col("uid_b")))
        .select(
            least("uid_a", "uid_b").alias("uid_a"),
            greatest("uid_a", "uid_b").alias("uid_b"),
            "distance",
        )
    )
