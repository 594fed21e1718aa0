"""Benchmark decontamination: find documents that share word n-grams with evaluation items.

Each task searches its partition against a broadcast index of the benchmark's word windows, so the
corpus is scanned once with no shuffle. A benchmark too large to broadcast is split into shards and
searched in one pass per shard, with the same result.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from planlake.llm.columns import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    unique_column_name,
    text_or_empty,
    flatten_distinct,
    expand_struct,
    join_document_results,
)
from planlake.llm.words import (
    bare_words,
    tokenize_batch,
    count_normalised_words,
    lookup_word_ids,
)
from planlake.llm.workers import map_batches_chunked, map_values
from planlake.llm.wu_manber import PatternSet, concat_ranges
from planlake.session import materialize, materialize_with_metrics

WINDOW_WORDS = 10
# In each Python worker, the search tables use about five times as much memory as the indexed text.
MAX_SHARD_BYTES = 24 * 1024 * 1024
# Items are split into chunks of this many windows so that long items can be spread across shards.
WINDOWS_PER_CHUNK = 512
# A common phrase can match thousands of items, so a batch is flushed once it holds this many ids.
IDS_PER_OUTPUT_BATCH = 500_000

_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_share_bytes: int = MAX_SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (matched word positions) and ``item_ids`` (matched items).

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores ASCII case and
    punctuation. A window is ``window_words`` consecutive words of an item, or the whole item if it
    is shorter, and every word in a matched window counts as a hit. Positions are zero-based, and
    ids are sorted as strings. A window shared by several items reports all of their ids. An item
    with no words matches nothing. An item with a null id produces hits but is left out of
    ``item_ids``.

    Null or empty text has no words. Long texts are not truncated, duplicate rows get the same
    result, and duplicate items count once. Existing columns with an output name are overwritten.
    """
    overlap_column = unique_column_name(docs, "overlap")
    overlap_df = _with_overlap(
        docs,
        overlap_column,
        benchmark,
        window_words,
        max_share_bytes,
        id_column,
        text_column,
    )
    return expand_struct(overlap_df, col(overlap_column)).drop(overlap_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_share_bytes: int = MAX_SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows with no :func:`with_benchmark_overlap` hits, keeping the input schema.

    Item ids are not collected, so a window's cost does not depend on how many items contain it.
    """
    overlap_column = unique_column_name(docs, "overlap")
    benchmark_without_ids = benchmark.withColumn("item_id", lit(None))
    overlap_df = _with_overlap(
        docs,
        overlap_column,
        benchmark_without_ids,
        window_words,
        max_share_bytes,
        id_column,
        text_column,
    )
    return overlap_df.filter(size(col(overlap_column)["hit_words"]) == 0).drop(
        overlap_column
    )


class _WindowIndex:
    """A search index that maps the windows of benchmark chunks to their item ids.

    A Wu-Manber shift cannot exceed the shortest pattern, so each pattern length gets its own
    tables. This keeps a few short items from slowing down the whole search.
    """

    def __init__(self, chunks: pa.Table, window_words: int):
        words, offsets = tokenize_batch(chunks["stretch"].combine_chunks())
        self._vocabulary = words.unique()
        self._item_ids = chunks["item_id"].unique().sort()
        word_ids = lookup_word_ids(words, self._vocabulary)
        item_indices = pc.index_in(chunks["item_id"], self._item_ids).to_numpy()
        lengths = np.minimum(np.diff(offsets), window_words)
        self._pattern_sets = []
        for length in np.unique(lengths).tolist():
            chunk_indices = np.flatnonzero(lengths == length)
            starts = offsets[chunk_indices]
            stops = offsets[chunk_indices + 1] - length + 1
            window_items = item_indices[chunk_indices].repeat(stops - starts)
            self._pattern_sets.append(
                PatternSet(word_ids, concat_ranges(starts, stops), length, window_items)
            )

    def overlaps(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield per-text results in batches, flushing at ``IDS_PER_OUTPUT_BATCH`` ids or more."""
        n_words, hit_words, matches_by_text = self._search(texts)
        item_indices, n_ids = [], 0
        for text_idx in range(len(texts)):
            matched_items = (
                patterns.owners_of(pattern_ids)
                for patterns, pattern_ids in matches_by_text[text_idx]
            )
            item_indices.append(
                reduce(np.union1d, matched_items, np.empty(0, np.int32))
            )
            n_ids += len(item_indices[-1])
            if n_ids >= IDS_PER_OUTPUT_BATCH or text_idx == len(texts) - 1:
                batch_slice = slice(text_idx + 1 - len(item_indices), text_idx + 1)
                fields = [
                    n_words[batch_slice],
                    hit_words[batch_slice],
                    self._ids_of(item_indices),
                ]
                yield pa.StructArray.from_arrays(fields, type=_OVERLAP_TYPE)
                item_indices, n_ids = [], 0

    def _search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, dict[int, list]]:
        """Return each text's word count, hit positions and matched patterns per pattern set."""
        words, offsets = tokenize_batch(texts)
        word_ids = lookup_word_ids(words, self._vocabulary)
        is_hit = np.zeros(len(words), bool)
        matches_by_text = defaultdict(list)
        for patterns in self._pattern_sets:
            starts, pattern_ids = patterns.occurrences(word_ids)
            # The texts are concatenated, so exclude matches that cross a text boundary.
            lower = starts.searchsorted(offsets[:-1])
            upper = starts.searchsorted(offsets[1:] - patterns.length, side="right")
            for text_idx in np.flatnonzero(lower < upper).tolist():
                match_slice = slice(lower[text_idx], upper[text_idx])
                for offset in range(patterns.length):
                    is_hit[starts[match_slice] + offset] = True
                matches_by_text[text_idx].append((patterns, pattern_ids[match_slice]))

        hits = np.flatnonzero(is_hit)
        hit_offsets = hits.searchsorted(offsets)
        positions = (hits - offsets[:-1].repeat(np.diff(hit_offsets))).astype(np.int32)
        return (
            np.diff(offsets),
            pa.ListArray.from_arrays(hit_offsets, positions),
            matches_by_text,
        )

    def _ids_of(self, item_indices: list[np.ndarray]) -> pa.Array:
        """Map each text's item indices to item ids, dropping nulls."""
        index_lists = pa.array(item_indices, pa.list_(pa.int32()))
        ids = self._item_ids.take(index_lists.values).cast(pa.string())
        non_null_offsets = np.append(
            0, np.cumsum(ids.is_valid().to_numpy(zero_copy_only=False))
        )
        return pa.ListArray.from_arrays(
            non_null_offsets[index_lists.offsets.to_numpy()], ids.drop_null()
        )


def _chunk_benchmark(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split items into chunks and return the distinct (``item_id``, ``stretch``) rows.

    ``stretch`` holds the chunk text. Chunks overlap so that each window is fully contained in one.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")

    def split_into_chunks(text: bytes) -> list[bytes]:
        words = bare_words(text)
        starts = (
            range(0, max(len(words) - window_words + 1, 1), WINDOWS_PER_CHUNK)
            if words
            else ()
        )
        return [
            b" ".join(words[start : start + WINDOWS_PER_CHUNK + window_words - 1])
            for start in starts
        ]

    text = text_or_empty("text").cast("binary")
    chunk = explode(
        map_values(
            benchmark.sparkSession, text, split_into_chunks, pa.list_(pa.binary())
        )
    )
    return benchmark.select(
        col("item_id").cast("string"), chunk.alias("stretch")
    ).distinct()


def _with_overlap(
    docs: DataFrame,
    output_column: str,
    benchmark: DataFrame,
    window_words: int,
    max_shard_bytes: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add the overlap result as one struct column, sharding the benchmark by size if needed."""
    spark = docs.sparkSession
    text = text_or_empty(text_column)
    size_metric = F.sum(octet_length("stretch") + zeroifnull(octet_length("item_id")))
    chunks_df, (n_bytes,) = materialize_with_metrics(
        _chunk_benchmark(benchmark, window_words), size_metric
    )
    n_shards = max(1, ceil(n_bytes / max_shard_bytes))

    def broadcast_index(shard_id: int) -> Broadcast:
        shard_df = chunks_df.filter(
            pmod(xxhash64("item_id", "stretch"), n_shards) == shard_id
        )
        return spark.sparkContext.broadcast(
            _WindowIndex(shard_df.toArrow(), window_words)
        )

    def search(index: Broadcast) -> Column:
        text_bytes = text.cast("binary")
        return map_batches_chunked(
            spark, text_bytes, lambda texts: index.value.overlaps(texts), _OVERLAP_TYPE
        )

    if n_shards == 1:
        return docs.withColumn(output_column, search(broadcast_index(0)))

    join_key = document_key(id_column, text_column)
    array_fields = ("hit_words", "item_ids")
    shard_results = []
    for index in map(broadcast_index, range(n_shards)):
        overlap_df = docs.select(
            join_key.alias(DOCUMENT_KEY_COLUMN), inline(array(search(index)))
        )
        shard_results.append(materialize(overlap_df.filter(size("hit_words") > 0)))
        index.destroy()
    merged_hits = struct(
        *(flatten_distinct(collect_set(field)).alias(field) for field in array_fields)
    )
    hits_df = (
        reduce(DataFrame.union, shard_results)
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(merged_hits.alias("found"))
    )

    def build_overlap_struct(hits: Column) -> Column:
        coalesced_fields = (
            coalesce(hits[field], array()).alias(field) for field in array_fields
        )
        return struct(
            struct(col(output_column).alias("n_words"), *coalesced_fields).alias(
                output_column
            )
        )

    word_counts_df = docs.withColumn(output_column, count_normalised_words(spark, text))
    return join_document_results(
        word_counts_df, join_key, materialize(hits_df), build_overlap_struct
    )
