"""SentencePiece encoding (using streaming Viterbi) and decoding.

The search follows Šrámek, Brejová and Vinař, "On-line Viterbi algorithm for analysis of long
biological sequences" (WABI 2007). Encoding and decoding are both row-wise and need no shuffle.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, make_valid_utf8

from planlake.llm.columns import text_or_empty, expand_struct
from planlake.llm.pieces import PieceModel, broadcast_model, load_model
from planlake.llm.workers import from_byte_buffer, to_byte_buffer, map_batches

# Limits for each worker's LRU cache of token ids: entry count and pre-token length in characters.
PRE_TOKEN_CACHE_SIZE = 300_000
MAX_CACHED_LENGTH = 32

# A lattice node is a list: [best path score, last piece, backpointer, position].
_PIECE, _PREVIOUS, _POSITION = 1, 2, 3

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_VERIFIED_IDS_TYPE = pa.struct({"token_ids": _TOKEN_IDS_TYPE, "round_trip": pa.bool_()})


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each text's best segmentation, matching SentencePiece's output.

    Out-of-vocabulary characters fall back to byte pieces, or to one unknown id each if the model
    has no byte pieces. Text that matches a control piece is encoded as plain text, and invalid
    UTF-8 is replaced with U+FFFD. U+2581 is preserved, whereas SentencePiece treats it as a space.
    Score ties are broken in favour of the path with the longer last piece.

    Null or empty text produces no ids. Long texts are not truncated, duplicate rows get the same
    result, and ``output_column`` is overwritten if it already exists.
    """
    spark = docs.sparkSession
    model = broadcast_model(spark, model_path)
    text = make_valid_utf8(text_or_empty(text_column))
    ids = map_batches(
        spark, text, lambda texts: _encode(texts, model.value), _TOKEN_IDS_TYPE
    )
    return docs.withColumn(output_column, ids)


def decode(
    df: DataFrame,
    model_path: str | None = None,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add the decoded text for each list of token ids.

    This is the exact inverse of :func:`encode` if the model has byte pieces and does not normalise.
    A null or empty list decodes to the empty string, and control ids are skipped. Null ids,
    out-of-range ids and byte pieces that form invalid UTF-8 decode to U+FFFD. ``output_column`` is
    overwritten if it already exists.
    """
    spark = df.sparkSession
    model = broadcast_model(spark, model_path)
    ids = coalesce(ids_column, F.array())
    decoded_bytes = map_batches(
        spark, ids, lambda id_lists: _decode(id_lists, model.value), pa.binary()
    )
    return df.withColumn(output_column, make_valid_utf8(decoded_bytes.cast("string")))


def encode_and_verify(
    docs: DataFrame, model_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` as in :func:`encode`, and a ``round_trip`` flag set if they decode exactly.

    Both steps run in one Python worker, whereas chaining :func:`encode` and :func:`decode` would
    use two. Null text is treated as empty. Existing columns with either name are overwritten.
    """
    spark = docs.sparkSession
    model = broadcast_model(spark, model_path)
    text = make_valid_utf8(text_or_empty(text_column))

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, model.value)
        is_exact = pc.equal(_decode(ids, model.value), texts.cast(pa.large_binary()))
        return pa.StructArray.from_arrays([ids, is_exact], type=_VERIFIED_IDS_TYPE)

    return expand_struct(
        docs, map_batches(spark, text, encode_and_verify_batch, _VERIFIED_IDS_TYPE)
    )


def stream_ids(chars: Iterable[str], model: PieceModel) -> Iterator[int]:
    """Yield the ids of the best segmentation as soon as no later character can change them.

    Only the lattice nodes in the window can still be extended. Once their backpointers converge on
    a common ancestor, the ids before it are final, so they are emitted and their nodes released.
    """
    committed = current = [0.0, "", None, 0]
    window, next_check = [], 0
    for position, char in enumerate(chars, 1):
        window, score, piece, previous = model.advance(window, current, char)
        current = [score, piece, previous, position]
        if position < next_check or window and window[0][1] is committed:
            continue
        ancestor = _find_common_ancestor(current, window)
        if ancestor is not committed:
            yield from _commit(ancestor, model)
            committed = ancestor
        # Paths can be slow to converge (e.g. "aaaa..."). Back off the checks to keep runtime linear.
        next_check = position + (position - committed[_POSITION]) // 32
    yield from _commit(current, model)


def _find_common_ancestor(current: list, window: list) -> list:
    """Return the latest lattice node shared by all surviving paths."""
    ancestor = current
    for _, node in window:
        while node is not ancestor:
            if node[_POSITION] > ancestor[_POSITION]:
                node = node[_PREVIOUS]
            else:
                ancestor = ancestor[_PREVIOUS]
    return ancestor


def _commit(end_node: list, model: PieceModel) -> list[int]:
    """Return the ids from the last commit to ``end_node``, and unlink earlier nodes to free them."""
    reversed_ids, node = [], end_node
    while node[_PREVIOUS]:
        reversed_ids += model.ids_of(node[_PIECE])[::-1]
        node = node[_PREVIOUS]
    end_node[_PREVIOUS] = None
    return reversed_ids[::-1]


@lru_cache(maxsize=1)
def _get_pre_token_encoder(content: bytes) -> Callable[[str], bytes]:
    """Return this worker's cached function for encoding a pre-token as packed 32-bit ids."""
    model = load_model(content)

    def encode_pre_token(pre_token: str) -> bytes:
        return array("i", stream_ids(pre_token, model)).tobytes()

    encode_cached = lru_cache(PRE_TOKEN_CACHE_SIZE)(encode_pre_token)
    return lambda text: (
        encode_cached(text)
        if len(text) <= MAX_CACHED_LENGTH
        else encode_pre_token(text)
    )


def _encode(texts: pa.Array, content: bytes) -> pa.Array:
    pre_tokens = load_model(content).pre_tokenize(texts)
    packed_ids = pa.array(
        list(map(_get_pre_token_encoder(content), pre_tokens.distinct)),
        pa.large_binary(),
    )
    data, offsets = to_byte_buffer(packed_ids.take(pre_tokens.codes))
    ids = data.view(np.int32)
    return pa.ListArray.from_arrays(offsets[pre_tokens.bounds] // ids.itemsize, ids)


def _decode(id_lists: pa.Array, content: bytes) -> pa.Array:
    model = load_model(content)
    surfaces = pa.array(
        [*model.surfaces, "\N{REPLACEMENT CHARACTER}".encode()], pa.large_binary()
    )
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    invalid_id = len(model.surfaces)
    data, offsets = to_byte_buffer(
        surfaces.take(np.where((ids >= 0) & (ids < invalid_id), ids, invalid_id))
    )
    list_offsets = id_lists.offsets.to_numpy()
    texts = from_byte_buffer(data, offsets[list_offsets - list_offsets[0]])
    if not model.adds_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
