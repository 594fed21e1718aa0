"""Exact ranks and quantiles for datasets too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    struct,
    when,
)

from planlake.functions.values import floor_div, alias_columns
from planlake.operators.skew import join_on_values, join_lookup
from planlake.session import materialize

BUCKET_WIDTH = 1 << 22


def exact_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Compute ``n``, ``mean``, ``max`` and the named percentiles of an integer column per group.

    Percentiles use the nearest-rank method. Spark's exact percentile holds a whole group in one
    task, so this uses bucket counts to locate each percentile and sorts only the buckets that
    contain one. No task sorts more than ``band_width`` distinct values of a group.
    """
    counts = materialize(df.groupBy(*keys, value_col).agg(count("*").alias("copies")))
    bucketed = counts.withColumn("band", floor_div(col(value_col), band_width))

    def has_percentile(percent: int, n_below: Column, size: Column) -> Column:
        scaled_rank = col("n") * percent
        return (n_below * 100 < scaled_rank) & ((n_below + size) * 100 >= scaled_rank)

    group_window = Window.partitionBy(*keys)
    bucket_stats = (
        bucketed.groupBy(*keys, "band")
        .agg(
            F.sum("copies").alias("size"),
            F.sum(col(value_col).cast("decimal(20,0)") * col("copies")).alias("total"),
            F.max(value_col).alias("max"),
        )
        .withColumns(
            {
                "below": F.sum("size").over(group_window.orderBy("band")) - col("size"),
                "n": F.sum("size").over(group_window),
                "total": F.sum("total").over(group_window),
                "max": F.max("max").over(group_window),
            }
        )
    )
    in_bucket = [
        has_percentile(percent, col("below"), col("size"))
        for percent in percentiles.values()
    ]
    candidates = join_on_values(
        bucketed,
        bucket_stats.filter(array_contains(array(*in_bucket), True)),
        [*keys, "band"],
    )

    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    ranked = candidates.withColumn(
        "below", col("below") + F.sum("copies").over(bucket_window) - col("copies")
    )
    percentile_exprs = {
        name: F.min(
            when(has_percentile(percent, col("below"), col("copies")), col(value_col))
        )
        for name, percent in percentiles.items()
    }
    mean = (col("total").cast("double") / col("n")).alias("mean")
    return ranked.groupBy(*keys, "n", mean, "max").agg(*alias_columns(percentile_exprs))


def with_rank(
    df: DataFrame, value_col: str, band_width: int = BUCKET_WIDTH
) -> DataFrame:
    """Add a descending ``rank`` over an integer column, starting at 1. Ties share a rank.

    Distinct values are ranked within buckets, then offset by the row count of all higher buckets.
    Bucket sizes are collected into one array, so ``band_width`` should yield at most a few
    thousand buckets.
    """
    counts = df.groupBy(value_col).agg(count("*").alias("copies"))
    bucketed = counts.withColumn("band", floor_div(col(value_col), band_width))
    bucket_sizes = bucketed.groupBy("band").agg(F.sum("copies").alias("size"))
    higher_buckets = F.filter("sizes", lambda bucket: bucket["band"] > col("band"))
    n_above = aggregate(
        higher_buckets, lit(0).cast("bigint"), lambda acc, bucket: acc + bucket["size"]
    )
    offsets = (
        bucket_sizes.agg(collect_list(struct("band", "size")).alias("sizes"))
        .withColumn("band", explode("sizes.band"))
        .select("band", n_above.alias("above"))
    )
    bucket_window = Window.partitionBy("band").orderBy(desc(value_col))
    rank = col("above") + F.sum("copies").over(bucket_window) - col("copies") + 1
    ranks = bucketed.join(offsets, "band").select(value_col, rank.alias("rank"))
    return join_lookup(df, ranks, [value_col], spread=df.columns)
