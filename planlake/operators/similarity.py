"""Similarity self-join for strings within edit distance 2, without an all-pairs comparison.

Candidate pairs come from two filters, neither of which has false negatives:

Segments
    Two edits leave one of a string's three segments intact, near its original position (Li, Deng,
    Wang and Feng, "Pass-Join", VLDB 2012). This generates twelve signatures per string.
Deletions
    Two matching strings become equal after deleting at most two characters from each (Bocek, Hunt
    and Stiller, "Fast similarity search in large dictionaries", 2007). This generates a signature
    per pair of characters but matches only near-duplicates, so it is the fallback when many
    strings share a segment, such as a common first name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from planlake.functions.values import floor_div
from planlake.operators.skew import repartition_before_explode, with_group_aggregates
from planlake.session import materialize, materialize_with_metrics

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 1
# Segments shared by more than this many strings fall back to the deletion filter.
HOT_BUCKET_THRESHOLD = 64

# Possible alignments of a shorter string's segments within the longer one, by length difference.
_PLACEMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(NUM_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]


def find_similar_pairs(
    df: DataFrame, hot_threshold: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Find similar ``text`` values within each ``block``, given distinct rows of both columns.

    Returns ``block``, ``text_a``, ``text_b`` (the greater string) and their Levenshtein
    ``distance`` in code points, which is at most ``MAX_EDITS``.
    """
    signatures = with_group_aggregates(
        _segment_signatures(df),
        keys=["signature"],
        spread=["text"],
        having=(col("sharers") > 1) & col("has_owner"),
        sharers=count("*"),
        has_owner=bool_or("own"),
    )
    # The deletion signature count is quadratic in length, so long strings get a higher threshold.
    # It depends only on the signature, so all strings in a bucket use the same filter.
    is_hot = col("sharers") > hot_threshold * greatest(
        lit(1), F.pow(col("length") / 64, 2)
    )
    signatures, (n_hot_rows,) = materialize_with_metrics(signatures, count_if(is_hot))
    candidates = _match_by_segment(signatures.filter(~is_hot))
    if n_hot_rows:
        hot_df = signatures.filter(is_hot).select("block", "text").distinct()
        candidates = candidates.union(_match_by_deletion(hot_df))
    pairs = candidates.select(
        "block",
        least("text", "other").alias("text_a"),
        greatest("text", "other").alias("text_b"),
        levenshtein("text", "other", MAX_EDITS).alias("distance"),
    )
    return pairs.filter(col("distance") >= 0).distinct()


def _segment_signatures(df: DataFrame) -> DataFrame:
    """Hash each string's index segments (``own``) and the substrings used to probe for matches."""
    placements = array(*(struct(*map(lit, placement)) for placement in _PLACEMENTS))
    exploded = df.select(
        "block", "text", inline(placements).alias("shorter_by", "segment", "shift")
    ).withColumn("length", length("text") - col("shorter_by"))

    def get_offset(segment: Column) -> Column:
        return floor_div(col("length") * segment, NUM_SEGMENTS).cast("int")

    start = get_offset(col("segment"))
    end = get_offset(col("segment") + 1)
    substring = F.substring("text", start + col("shift") + 1, end - start)
    return exploded.filter(col("length") >= 0).select(
        "block",
        "text",
        "length",
        xxhash64("block", "length", "segment", substring).alias("signature"),
        ((col("shorter_by") == 0) & (col("shift") == 0)).alias("own"),
    )


def _match_by_segment(signatures: DataFrame) -> DataFrame:
    segment_index = signatures.filter("own").select(
        "block", "signature", col("text").alias("other")
    )
    # Strings that share an index segment match in both directions, so keep only one direction.
    text, other = col("text"), col("other")
    is_candidate = when(col("own"), text < other).otherwise(text != other)
    matches = signatures.join(segment_index, ["block", "signature"])
    return matches.filter(is_candidate).select("block", "text", "other")


def _match_by_deletion(df: DataFrame) -> DataFrame:
    """Self-join on deletion signatures, replacing strings with IDs to keep the shuffle small."""
    texts = materialize(df.withColumn("text_no", monotonically_increasing_id()))
    # Force a sort-merge join: the optimizer underestimates the signature count and would broadcast.
    signatures = _deletion_signatures(
        repartition_before_explode(texts, ["text_no"])
    ).hint("merge")
    matches = signatures.join(
        signatures.withColumnRenamed("text_no", "other_no"), "signature"
    )
    id_pairs = (
        matches.filter(col("text_no") < col("other_no")).drop("signature").distinct()
    )
    other_texts = texts.withColumnsRenamed({"text_no": "other_no", "text": "other"})
    text_pairs = id_pairs.join(texts, "text_no").join(
        other_texts, ["block", "other_no"]
    )
    return text_pairs.select("block", "text", "other")


def _deletion_signatures(df: DataFrame) -> DataFrame:
    """Hash each variant of a string with up to two deletions. Position 0 deletes nothing."""

    def delete_char(text_col: str, position: Column) -> Column:
        return concat(left(text_col, position - 1), substr(text_col, position + 1))

    first_position = col("first")
    exploded = df.withColumn("first", explode(sequence(lit(0), length("text"))))
    signatures = transform(
        sequence(lit(0), greatest(first_position - 1, lit(0))),
        lambda second_position: xxhash64("block", delete_char("rest", second_position)),
    )
    variants = exploded.withColumn("rest", delete_char("text", first_position))
    return variants.select(
        "text_no", explode(array_distinct(signatures)).alias("signature")
    )
