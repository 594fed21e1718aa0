"""Streaming deduplication that tolerates skew from heavily duplicated keys.

Spark's streaming ``dropDuplicates`` shuffles all duplicates of a key to one task. Both operators
here deduplicate map-side first. Neither uses a watermark, as duplicates can be arbitrarily late.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

_BATCH_TIME = "_batch_time"
_IS_NEW = "_is_new"


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Intended for narrow rows.

    Partial aggregation combines duplicates before the shuffle. The state store holds each row with
    the timestamps of the first and last batch that contained it, and a row is new when the two are
    equal. The query must run in update mode.
    """
    grouped = stream.withColumn(_BATCH_TIME, current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min(_BATCH_TIME) == F.max(_BATCH_TIME)
    return grouped.agg(is_new.alias(_IS_NEW)).filter(_IS_NEW).drop(_IS_NEW)


def deduplicate_by_key(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the first batch that contains it. Only keys are kept in state.

    An aggregation would keep full rows in state indefinitely. Instead, each task first deduplicates
    within each Arrow batch, which requires neither state nor a shuffle.
    """
    key_columns = list(keys)

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_columns)).append_column(
                "_at", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        key_columns
    )
