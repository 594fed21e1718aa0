"""Token counting by dynamic programming over a pre-token trie, without building token id arrays.

The best score of a prefix does not depend on what follows it, so each task inserts a batch's
distinct pre-tokens into a trie, computes the forward score once per node, and sums the terminal
node counts for each text. No text is shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, make_valid_utf8, octet_length

from planlake.llm.columns import share, text_or_empty
from planlake.llm.pieces import PieceModel, broadcast_model, load_model
from planlake.llm.workers import map_batches

# Maximum pre-tokens per trie and maximum shared prefix length. Both limits only bound memory
# usage: extra pre-tokens go to the next trie, and characters past the prefix are still scored.
PRE_TOKENS_PER_TRIE = 256
SHARED_DEPTH = 32
# Larger batches have a smaller fraction of distinct pre-tokens.
BATCH_BYTES = 16 * 1024 * 1024


def with_token_counts(
    docs: DataFrame,
    model_path: str | None = None,
    text_column: str = "text",
    output: str = "n_tokens",
) -> DataFrame:
    """Add the number of tokens that :func:`planlake.llm.encoding.encode` would produce per text.

    Segmentation ties are broken as in ``encode``. Null or empty text has 0 tokens. Long texts are
    not truncated, duplicate rows get the same result, and an existing ``output`` column is
    overwritten.
    """
    spark = docs.sparkSession
    model = broadcast_model(spark, model_path)
    text = make_valid_utf8(text_or_empty(text_column))
    counts = map_batches(
        spark,
        text,
        lambda texts: _count_tokens(texts, model.value),
        pa.int64(),
        BATCH_BYTES,
    )
    return docs.withColumn(output, counts)


def token_totals(
    docs: DataFrame,
    by: Sequence[str],
    model_path: str | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Aggregate ``n_docs``, ``n_tokens`` and ``bytes_per_token`` per group to plan a training mix.

    All rows are counted, and null keys form their own group. Partial aggregation runs before the
    shuffle.
    """
    counts_df = with_token_counts(docs, model_path, text_column)
    n_bytes = F.sum(octet_length(text_or_empty(text_column)))
    return counts_df.groupBy(*by).agg(
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        share(n_bytes, F.sum("n_tokens")).alias("bytes_per_token"),
    )


class PrefixTrie:
    """A character trie of pre-tokens. A node is ``(children, window, (score, piece, count))``."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._root = ({}, [], (0.0, "", 0))

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token, scoring any new prefixes, and return its token count."""
        node = self._root
        for char in pre_token[:SHARED_DEPTH]:
            children = node[0]
            if char not in children:
                children[char] = self._child(node, char)
            node = children[char]
        for char in pre_token[SHARED_DEPTH:]:
            node = self._child(node, char)
        _, _, (_, _, n_tokens) = node
        return n_tokens

    def _child(self, node: tuple, char: str) -> tuple:
        _, window, boundary = node
        window, score, piece, (_, _, prefix_count) = self._model.advance(
            window, boundary, char
        )
        return {}, window, (score, piece, prefix_count + len(self._model.ids_of(piece)))


def _count_tokens(texts: pa.Array, model_bytes: bytes) -> pa.Array:
    model = load_model(model_bytes)
    pre_tokens = model.pre_tokenize(texts)
    # Sort so that pre-tokens with a common prefix go to the same trie.
    order = sorted(range(len(pre_tokens.distinct)), key=pre_tokens.distinct.__getitem__)
    terminal_counts = np.zeros(len(order), np.int64)
    for start in range(0, len(order), PRE_TOKENS_PER_TRIE):
        trie, codes = PrefixTrie(model), order[start : start + PRE_TOKENS_PER_TRIE]
        terminal_counts[codes] = [
            trie.insert(pre_tokens.distinct[code]) for code in codes
        ]
    cumulative_counts = np.concatenate(
        [[0], terminal_counts[pre_tokens.codes].cumsum()]
    )
    return pa.array(np.diff(cumulative_counts[pre_tokens.bounds]))
