"""Tests for tokenizer encoding, decoding and token counts."""

import math
import os
import random
from itertools import count, islice
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from planlake.llm.encoding import decode, encode, encode_and_verify, stream_ids
from planlake.llm.pieces import DEFAULT_MODEL, load_model
from planlake.llm.token_counts import PrefixTrie, token_totals, with_token_counts
from tests.building import make_df
from tests.comparing import read_input_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column_by_id, make_texts_df


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def as_unigram(model_file) -> ModelProto:
    """Build a unigram model with the same vocabulary and scores that sum exactly in float32."""
    model = ModelProto.FromString(model_file)
    for rank, piece in enumerate(model.pieces[259:], 1):
        piece.score = -round(16 * math.log(10 * rank)) / 16
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    return model


@pytest.fixture(scope="module")
def encoded(spark, small_data) -> list:
    texts = [row["text"] for row in read_input_rows(small_data, "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        " " * 100,
        "x = [1,\t2];\r\n\r\n<s> 漢字😀\x00",
        "ab" * 50_000,
    ]
    return with_token_counts(decode(encode(make_texts_df(spark, texts)))).collect()


def test_encode_decode_round_trip(encoded, model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    for row in encoded:
        assert row.decoded == reference.decode(row.token_ids) == (row.text or "")


def test_token_ids_match_sentencepiece(encoded, model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    for row in encoded:
        if "▁" not in row.decoded:
            assert row.token_ids == reference.encode(row.text or "")


def test_token_counts_equal_number_of_ids(encoded):
    assert [row.n_tokens for row in encoded] == [len(row.token_ids) for row in encoded]


@pytest.mark.parametrize("kind", ["unigram", "bpe"])
def test_streaming_matches_sentencepiece_on_unsplit_text(model_file, as_unigram, kind):
    model_bytes = as_unigram.SerializeToString() if kind == "unigram" else model_file
    reference = SentencePieceProcessor(model_proto=model_bytes)
    rng = random.Random(1)
    for length in range(1, 300):
        text = "".join(
            rng.choices(rng.choice(["a", "ab", "the rsin", "=- ", "é漢😀"]), k=length)
        )
        assert list(
            stream_ids(f" {text}", load_model(model_bytes))
        ) == reference.encode(text)


def test_streaming_emits_ids_with_bounded_lookahead(model_file):
    positions = count()
    char_stream = ("international"[position % 13] for position in positions)
    model = load_model(model_file)
    decoded_bytes = b"".join(
        model.surfaces[token_id]
        for token_id in islice(stream_ids(char_stream, model), 500)
    )
    assert next(positions) - len(decoded_bytes) <= 32


def test_shared_prefix_is_scored_once(model_file):
    model = Mock(wraps=load_model(model_file))
    trie = PrefixTrie(model)
    words = (" inter", " internet", " interval", " inter")
    assert [trie.insert(word) for word in words] == [1] * 4
    assert model.advance.call_count == len(" inter") + len("net") + len("val")


def test_unigram_model_with_normalization_and_no_byte_fallback(
    spark, as_unigram, tmp_path
):
    model = ModelProto.FromString(as_unigram.SerializeToString())
    del model.pieces[3:259]
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.remove_extra_whitespaces = True
    (path := tmp_path / "plain.model").write_bytes(model.SerializeToString())
    texts = ["  spaced   out ", "a \U00010348 b", "  ", "plain words", ""]
    rows = sorted(encode_and_verify(make_texts_df(spark, texts), str(path)).collect())
    reference = SentencePieceProcessor(model_file=str(path))
    assert [row.token_ids for row in rows] == reference.encode(texts)
    assert [row.round_trip for row in rows] == [False, False, False, True, True]


def test_decode_handles_empty_input_and_special_or_invalid_ids(spark):
    id_arrays_sql = (
        "array(NULL, array(), array(1, 272, 2), array(-1, 32000, NULL), array(258))"
    )
    decoded_df = decode(
        spark.sql(f"SELECT posexplode({id_arrays_sql}) AS (doc_id, token_ids)")
    )
    assert collect_column_by_id(decoded_df, "decoded") == [
        "",
        "",
        "the",
        "\ufffd" * 3,
        "\ufffd",
    ]


def test_group_totals_count_all_rows_and_handle_invalid_utf8(spark):
    rows = [("en", b"the cat"), ("en", b"the cat"), (None, None), ("xx", b"\xff")]
    docs_df = make_df(spark, "lang string, text binary", rows)
    totals_df = token_totals(
        docs_df.withColumn("text", col("text").cast("string")), ["lang"]
    )
    assert collect_sorted_rows(totals_df) == [
        (None, 1, 0, 0.0),
        ("en", 2, 4, 3.5),
        ("xx", 1, 2, 0.5),
    ]
