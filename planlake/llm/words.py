"""Word tokenization for passage matching.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased, so
results do not depend on the Unicode version.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from planlake.llm.workers import from_byte_buffer, to_byte_buffer, map_batches

SLICE_BYTES = 256 * 1024

_WORD_DELIMITER_RE = re.compile(rb"\s|\Z")
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


def bare_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters and dropping ASCII punctuation."""
    return text.translate(_NORMALISATION_TABLE).split()


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks of text split at ASCII whitespace, to limit memory use during tokenization."""
    start = 0
    while start < len(text):
        end = _WORD_DELIMITER_RE.search(text, start + SLICE_BYTES).end()
        yield text[start:end]
        start = end


def tokenize_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and the offsets that delimit each text's words."""
    data, offsets = to_byte_buffer(texts)
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    in_word = data != _SPACE
    is_boundary = np.append(True, ~in_word)
    is_boundary[offsets] = True
    is_word_start = in_word & is_boundary[:-1]
    words = from_byte_buffer(
        data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    return words, np.flatnonzero(is_word_start).searchsorted(offsets)


def lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Map words to vocabulary indices, using ``len(vocabulary)`` for out-of-vocabulary words."""
    word_ids = pc.index_in(words, vocabulary).fill_null(len(vocabulary))
    return word_ids.to_numpy().astype(np.uint32)


def count_normalised_words(spark: SparkSession, text: Column) -> Column:
    """Count the words in each value of a non-null text column."""
    text_bytes = text.cast("binary")
    return map_batches(
        spark, text_bytes, lambda texts: np.diff(tokenize_batch(texts)[1]), pa.int64()
    )
