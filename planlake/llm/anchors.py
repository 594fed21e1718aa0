"""Hamming-distance self-join of 64-bit fingerprints using the anchor points algorithm.

Based on Afrati et al., "Fuzzy joins using MapReduce" (ICDE 2012). The anchors form a Hamming code:
the values whose set bit positions XOR to zero. For any other value, that XOR (the syndrome) is the
position of the bit to flip to get its home anchor, so the covering radius is 1.

If two fingerprints differ in at most d bits, each is within 1 + d bits of the other's home anchor.
The probe side (``visitor``) is therefore exploded to the anchors within that radius and joined to
the build side (``resident``), which is keyed by home anchor. At most 64 distinct fingerprints share
a home anchor, so no input can produce a hot join key.

Anchors with the same bit prefix (``region``) are processed by one task. Each fingerprint is
shuffled once per prefix and exploded to its anchors afterwards, which cuts the shuffled rows to a
sixth. Skewed prefixes are split into tiles by anchor hash, with one probe row shuffled per tile.
"""

from collections import defaultdict
from functools import cache, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from planlake.operators.skew import repartition_before_explode
from planlake.session import materialize, settings

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
# The probe radius covers about 33, 684 and 10,611 anchors for distances of 1, 2 and 3 bits.
MAX_SUPPORTED_DISTANCE = 3
PREFIX_BITS = 16
# Target tile size: this many build rows, or PROBES_PER_BUILD_ROW times as many probe rows from
# other prefixes.
BUILD_ROWS_PER_TILE = 2_000_000
PROBES_PER_BUILD_ROW = 64

_PREFIX_MASK = -1 << (FINGERPRINT_BITS - PREFIX_BITS)
# Lets the join on (tile, anchor) reuse the partitioning by tile without another shuffle.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, rows_per_tile: int = BUILD_ROWS_PER_TILE
) -> DataFrame:
    """Return each pair within ``max_distance`` bits once, as ``visitor`` and ``resident``.

    The input must be a single column of distinct fingerprints. A pair would match at both of its
    home anchors, so only the greater anchor emits it, which halves the shuffled probe rows.
    ``rows_per_tile`` affects partitioning but not the result.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must lie between 0 and {MAX_SUPPORTED_DISTANCE} bits"
        )
    spark = fingerprints.sparkSession
    probe, build, home, anchor = map(col, ("visitor", "resident", "home", "anchor"))
    masks_df = broadcast(
        spark.createDataFrame(_build_probe_table(COVERING_RADIUS + max_distance))
    )
    anchored_df = _with_anchor(
        repartition_before_explode(fingerprints.toDF("visitor"), ["visitor"])
    )
    probe_df, build_df = _partition_by_tile(anchored_df, masks_df, rows_per_tile)

    exploded_df = (
        _with_anchor(probe_df)
        .withColumn("region_flips", _bit_prefix(probe.bitwiseXOR(col("tile"))))
        .join(masks_df, ["syndrome", "region_flips"])
        .select("tile", probe, home, explode("routes").alias("flips"))
        .withColumn("anchor", probe.bitwiseXOR(col("flips")))
        .filter(anchor >= home)
    )
    pairs_df = (
        exploded_df.join(build_df.hint("shuffle_hash"), ["tile", "anchor"])
        .filter(bit_count(probe.bitwiseXOR(build)) <= max_distance)
        .filter((anchor != home) | (probe < build))
    )
    with settings(spark, _COPARTITION_JOIN_CONF):
        return materialize(pairs_df.select(probe, build))


def _partition_by_tile(
    anchored_df: DataFrame, masks_df: DataFrame, rows_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and build sides of the join, co-partitioned by ``tile``."""
    probe, home, prefix, n_tiles = map(col, ("visitor", "home", "region", "n_tiles"))
    prefix_probes_df = (
        anchored_df.join(masks_df, "syndrome")
        .withColumn("region", _bit_prefix(probe).bitwiseXOR(col("region_flips")))
        .filter(prefix >= _bit_prefix(home))
    )
    load = F.sum(when(prefix == _bit_prefix(home), PROBES_PER_BUILD_ROW).otherwise(1))
    required_tiles = ceil(load / (PROBES_PER_BUILD_ROW * rows_per_tile)).alias(
        "n_tiles"
    )
    # Safe to broadcast: there are at most 2 ** PREFIX_BITS prefixes, regardless of input size.
    skewed_df = broadcast(
        materialize(
            prefix_probes_df.groupBy(prefix).agg(required_tiles).filter(n_tiles > 1)
        )
    )

    def get_tile_id(anchor: Column) -> Column:
        return prefix + pmod(xxhash64(anchor), coalesce(n_tiles, lit(1)))

    probed_tiles = transform("routes", lambda mask: get_tile_id(probe.bitwiseXOR(mask)))
    tiles = when(n_tiles.isNull(), array(prefix)).otherwise(
        array_distinct(probed_tiles)
    )
    probe_df = prefix_probes_df.join(skewed_df, "region", "left").select(
        probe, explode(tiles).alias("tile")
    )
    build_df = (
        anchored_df.withColumn("region", _bit_prefix(home))
        .join(skewed_df, "region", "left")
        .select(
            probe.alias("resident"),
            home.alias("anchor"),
            get_tile_id(home).alias("tile"),
        )
    )
    return repartition_before_explode(probe_df, ["tile"]), repartition_before_explode(
        build_df, ["tile"]
    )


def _bit_prefix(value: Column) -> Column:
    """Keep the leading ``PREFIX_BITS`` bits of a value and clear the rest."""
    return value.bitwiseAND(_PREFIX_MASK)


def _with_anchor(df: DataFrame) -> DataFrame:
    """Add the ``syndrome`` and ``home`` anchor of each fingerprint in the ``visitor`` column."""
    fingerprint = col("visitor")
    syndrome = col("syndrome")
    flip_mask = call_function("shiftleft", lit(1).cast("bigint"), syndrome)
    home = when(syndrome == 0, fingerprint).otherwise(fingerprint.bitwiseXOR(flip_mask))
    return df.withColumn("syndrome", _syndrome(fingerprint)).withColumn("home", home)


def _syndrome(value: Column) -> Column:
    """Compute the XOR of a value's set bit positions, one parity bit at a time."""
    syndrome = lit(0)
    for parity_bit in (1, 2, 4, 8, 16, 32):
        mask = np.uint64(
            sum(
                1 << position
                for position in range(FINGERPRINT_BITS)
                if position & parity_bit
            )
        )
        syndrome += (
            bit_count(value.bitwiseAND(int(mask.view(np.int64)))) % 2 * parity_bit
        )
    return syndrome


@cache
def _build_probe_table(reach: int) -> pa.Table:
    """Build a lookup table of the XOR masks that lead to an anchor within ``reach`` bit flips.

    Masks are grouped by syndrome and mask prefix.
    """
    bit_masks = (1 << np.arange(FINGERPRINT_BITS, dtype=np.int64)).tolist()
    masks_by_key = defaultdict(list)
    for n_flips in range(reach + 1):
        for positions in combinations(range(FINGERPRINT_BITS), n_flips):
            mask = sum(bit_masks[position] for position in positions)
            masks_by_key[reduce(xor, positions, 0), mask & _PREFIX_MASK].append(mask)
    syndromes, mask_prefixes = zip(*masks_by_key)
    columns = [
        pa.array(syndromes, pa.int32()),
        pa.array(mask_prefixes),
        pa.array(masks_by_key.values()),
    ]
    return pa.table(columns, ["syndrome", "region_flips", "routes"])
