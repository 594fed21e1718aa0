"""Skew-resistant window operations for comparing consecutive rows per key.

A plain window sorts all rows of a key in one task. These operators detect hot keys from a small
sample and use the sampled rows as split points (``cuts``) that divide each hot key into slices
of similar size. The window then runs per slice. Other keys are not split and need a single
shuffle. Sampling only affects partitioning: any choice of split points gives the same result.

The key and the integer ordering columns define a row's position and must not be null. Rows are
deduplicated by position, keeping the greatest row as compared column by column.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    rand,
    row_number,
    struct,
    when,
)

from planlake.functions.values import constant_rows
from planlake.session import materialize

ROWS_PER_SLICE = 4_096
# Beyond this limit the slices grow instead, to about 1/32,768 of all rows each.
MAX_SPLIT_POINTS = 32_768

_ROW = "_row"
_SLICE = "_slice"
_HOME_SLICE = "_home_slice"
_IS_OVERLAP = "_borrowed"


def with_previous(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``previous``: the key's preceding row as a struct, or null for its first row."""
    cuts = _sample_split_points(df.select(key, *order_cols), rows_per_slice)
    return _with_previous_by_slice(df, key, order_cols, cuts).drop(_SLICE)


def runs(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Collapse consecutive rows with equal values into runs, using null-safe comparison.

    Each run has the position and values of its first row, a 1-based ``run_no`` per key, and
    ``next``: the start of the following run as a struct, or null for the last run.
    """
    cuts = _sample_split_points(df.select(key, *order_cols), rows_per_slice)
    if not cuts:
        return _compute_sliced_runs(df, key, order_cols, value_cols, cuts)
    # Only the runs of hot keys need to be materialized and shuffled a second time.
    is_hot = _is_split_key(key, cuts)
    unsplit_runs = _compute_sliced_runs(
        df.filter(~is_hot), key, order_cols, value_cols, cuts=[]
    )
    return unsplit_runs.unionByName(
        _compute_sliced_runs(df.filter(is_hot), key, order_cols, value_cols, cuts)
    )


def _compute_sliced_runs(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    cuts: list[Row],
) -> DataFrame:
    run_start = struct(*order_cols, *value_cols)
    previous_values = struct(
        *(col("previous")[name].alias(name) for name in value_cols)
    )
    is_run_start = isnull("previous") | (struct(*value_cols) != previous_values)
    run_starts = _with_previous_by_slice(df, key, order_cols, cuts).filter(is_run_start)
    if cuts:
        run_starts = materialize(run_starts)

    window = Window.partitionBy(*_window_keys(key, cuts)).orderBy(*order_cols)
    numbered = run_starts.withColumns(
        {
            "run_no": row_number().over(window).cast("bigint"),
            "next": lead(run_start).over(window),
        }
    )
    if cuts:
        boundaries = _get_slice_boundaries(
            run_starts.filter(isnotnull(_SLICE)), key, run_start
        )
        numbered = (
            numbered.join(broadcast(boundaries), [key, _SLICE], "left")
            .withColumn("run_no", col("run_no") + coalesce("runs_before", lit(0)))
            .withColumn("next", coalesce("next", "start_after"))
        )
    return numbered.select(key, *order_cols, *value_cols, "run_no", "next")


def _get_slice_boundaries(
    run_starts: DataFrame, key: str, run_start: Column
) -> DataFrame:
    """Return each slice's run offset and the next run start: at most two rows per split point."""
    window = Window.partitionBy(key).orderBy(_SLICE)
    slice_stats = run_starts.groupBy(key, _SLICE).agg(
        F.count("*").alias("n_runs"), F.min(run_start).alias("first_start")
    )
    return slice_stats.select(
        key,
        _SLICE,
        (F.sum("n_runs").over(window) - col("n_runs")).alias("runs_before"),
        lead("first_start").over(window).alias("start_after"),
    )


def _with_previous_by_slice(
    df: DataFrame, key: str, order_cols: Sequence[str], cuts: list[Row]
) -> DataFrame:
    """Add ``previous`` and the row's slice ID, which is null for keys that are not split."""
    sliced = df.withColumns({_SLICE: lit(None).cast("int"), _IS_OVERLAP: lit(False)})
    if cuts:
        is_hot = _is_split_key(key, cuts)
        # Duplicates cannot be split across slices, so deduplicate before repartitioning.
        hot_df = _deduplicate_by_position(df.filter(is_hot), *order_cols, key)
        sliced = sliced.filter(~is_hot).unionByName(
            _assign_slices(hot_df, [key, *order_cols], cuts)
        )

    # Repartition first so the aggregation and the window share one shuffle and one sort.
    keys = _window_keys(key, cuts)
    deduplicated = _deduplicate_by_position(
        sliced.repartition(*keys), *keys, *order_cols
    )
    row = struct(*(name for name in df.columns if name != key))
    previous = lag(row).over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (
        deduplicated.withColumn("previous", previous)
        .filter(~col(_IS_OVERLAP))
        .drop(_IS_OVERLAP)
    )


def _deduplicate_by_position(df: DataFrame, *position_cols: str) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in position_cols))
    return (
        df.groupBy(*position_cols)
        .agg(F.max(values).alias(_ROW))
        .select(*position_cols, f"{_ROW}.*")
    )


def _is_split_key(key: str, cuts: list[Row]) -> Column:
    return col(key).isin(sorted({point[key] for point in cuts}))


def _window_keys(key: str, cuts: list[Row]) -> list[str]:
    return [key, _SLICE] if cuts else [key]


def _assign_slices(
    df: DataFrame, position_cols: Sequence[str], cuts: list[Row]
) -> DataFrame:
    """Assign slice IDs. A split-point row ends its slice and is copied to the next as overlap."""
    position = struct(*position_cols)
    slice_id = col(_HOME_SLICE)
    split_points = constant_rows(
        [point.asDict() for point in cuts], df.select(*position_cols).schema
    )
    is_split_point = get(split_points, slice_id) == position
    slice_ids = when(is_split_point, array(slice_id, slice_id + 1)).otherwise(
        array(slice_id)
    )
    return (
        df.withColumn(_HOME_SLICE, _count_below(split_points, len(cuts), position))
        .withColumn(_SLICE, explode(slice_ids))
        .withColumn(_IS_OVERLAP, col(_SLICE) != slice_id)
        .drop(_HOME_SLICE)
    )


def _sample_split_points(positions: DataFrame, rows_per_slice: int) -> list[Row]:
    """Return the sorted sample positions of keys that were sampled more than once.

    Keeping one row from each of ``MAX_SPLIT_POINTS`` random buckets bounds the number of rows
    collected to the driver.
    """
    sampled = positions.sample(fraction=1 / rows_per_slice, seed=1)
    randomised = sampled.withColumn("lot", rand(seed=1 << 32))
    representative = min_by(struct(*positions.columns), "lot").alias("winner")
    buckets = randomised.groupBy(floor(col("lot") * MAX_SPLIT_POINTS)).agg(
        representative
    )
    sample = buckets.select("winner.*").collect()
    key_counts = Counter(position[0] for position in sample)
    return sorted({position for position in sample if key_counts[position[0]] > 1})


def _count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    steps = array(*(lit(1 << bit) for bit in reversed(range(length.bit_length()))))

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
