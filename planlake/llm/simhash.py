"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku et al., WWW 2007).

Fingerprints are deduplicated before the search, paired through shared anchor points, and grouped
into connected components. Pairs and groups are never collected to the driver.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, struct
from xxhash import xxh64_intdigest

from planlake.llm.anchors import FINGERPRINT_BITS, find_near_duplicate_pairs
from planlake.llm.columns import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    unique_column_name,
    text_or_empty,
    join_document_results,
)
from planlake.llm.words import iter_text_chunks
from planlake.llm.workers import map_values
from planlake.operators.components import connected_components
from planlake.operators.skew import SALT, with_group_aggregates, with_salt
from planlake.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def with_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each text's ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null.

    Null texts and texts without words have fingerprint 0 and are grouped like any other. Long texts
    are not truncated, duplicate rows get the same result, and existing columns with an output name
    are overwritten.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    representatives_df = _find_group_representatives(
        fingerprints_df, max_distance
    ).withColumn(SALT, explode(SALT))
    result = struct("fingerprint", col("leader.id").alias("component_id"))
    members_df = fingerprints_df.join(representatives_df, ["fingerprint", SALT]).select(
        DOCUMENT_KEY_COLUMN, result
    )
    return join_document_results(
        docs, document_key(id_column, text_column), members_df, lambda x: x
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per group found by :func:`with_near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by text hash. Among rows with the same
    id and text, the choice is arbitrary.
    """
    key = unique_column_name(docs, DOCUMENT_KEY_COLUMN)
    representatives_df = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words, id_column, text_column), max_distance
    )
    retained_keys_df = materialize(
        representatives_df.filter("first = leader").select(col("leader").alias(key))
    )
    # Match the materialized key type exactly, so the join needs no cast and reuses the dedup shuffle.
    doc_key = document_key(id_column, text_column).cast(
        retained_keys_df.schema[key].dataType
    )
    return (
        docs.withColumn(key, doc_key)
        .dropDuplicates([key])
        .join(retained_keys_df, key)
        .drop(key)
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    words = []
    is_short = True
    for chunk in iter_text_chunks(text):
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
        words = overlap + chunk.lower().split()
        if len(words) >= shingle_words:
            bit_votes += _compute_bit_votes(words, shingle_words)
            is_short = False
    if is_short:
        bit_votes = _compute_bit_votes(words, len(words))
    return np.packbits(bit_votes > 0).view(np.int64).item()


def _compute_bit_votes(words: list[bytes], width: int) -> np.ndarray:
    """Return, per bit, the number of shingle hashes with it set minus the number with it unset."""
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return 2 * bit_counts - len(hashes)


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    """Materialize one fingerprint per document, salted to spread duplicate texts across tasks."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    simhash = map_values(
        docs.sparkSession,
        text_or_empty(text_column).cast("binary"),
        lambda text: fingerprint(text, shingle_words),
        pa.int64(),
    )
    fingerprints_df = docs.select(document_key(id_column, text_column), simhash).toDF(
        DOCUMENT_KEY_COLUMN, "fingerprint"
    )
    return materialize(with_salt(fingerprints_df.distinct(), [DOCUMENT_KEY_COLUMN]))


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return one row per distinct fingerprint, with its salts and group representative.

    ``first`` is the smallest document key with that fingerprint, and ``leader`` is the smallest
    document key in its group.
    """
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(DOCUMENT_KEY_COLUMN).alias("first"), collect_set(SALT).alias(SALT)
        )
    )
    components_df = connected_components(
        find_near_duplicate_pairs(distinct_df.select("fingerprint"), max_distance)
    )
    members_df = components_df.toDF("fingerprint", "component").join(
        distinct_df.drop(SALT), "fingerprint"
    )
    representatives_df = with_group_aggregates(
        materialize(members_df),
        keys=["component"],
        spread=["fingerprint"],
        leader=F.min("first"),
    )
    joined_df = distinct_df.join(
        representatives_df.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return joined_df.withColumn("leader", coalesce("leader", "first"))
