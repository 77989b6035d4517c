import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesweep.llm import bpe
from tablesweep.llm.words import WORD_PATTERN, split_words, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_rank_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    encoding = tiktoken.Encoding(
        "expected", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t\x1c\x85\xa0\u2003\u3000'sa1.é漢"), min_size=1))
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    distinct_words = [word.decode() for word in words.distinct.to_pylist()]
    actual = [
        [distinct_words[code] for code in codes] for codes in words.codes.to_pylist()
    ]
    assert actual == [regex.findall(WORD_PATTERN, text) for text in texts]


@pytest.mark.parametrize("frequent_word_bytes", [0, 2_000])
def test_encode_matches_tiktoken_and_round_trips(
    spark, vocabulary, expected_ids, frequent_word_bytes
):
    noise = "".join(random.Random(0).choices(string.ascii_lowercase, k=5_000))
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 20_000),
        "a" * 50_001,
        "=" * 999,
        " " * 300,
        "aaab" * 50,
        noise,
    ]
    docs = make_documents(spark, texts, [None, 1] * 7)
    encoded = bpe.encode(
        with_conflicting_columns(docs, "token_ids"), vocabulary, frequent_word_bytes
    )
    rows = encoded.withColumn(
        "decoded", vocabulary.decode(F.col("token_ids"))
    ).collect()
    assert [row.token_ids for row in rows] == [expected_ids(text) for text in texts]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_blockwise_merge_of_long_words_matches_tiktoken(
    spark, vocabulary, expected_ids
):
    rng = random.Random(1)
    words = ["".join(rng.choices(string.digits, k=80_000)), " " + "=" * 9_000]
    for alphabet in ("01", "ACGT", "-=_*", "éß漢"):
        words += [
            "".join(rng.choices(alphabet, k=size))
            for size in (63, 64, 65, 4_096, 4_097)
        ]
    merged = vocabulary.merge(F.col("text").cast("binary")).alias("ids")
    rows = make_documents(spark, words).select(merged).collect()
    assert [row.ids for row in rows] == [expected_ids(word) for word in words]


def test_last_byte_can_change_all_preceding_token_ids(spark):
    # Later pairs have lower ranks, so bytes are merged from right to left.
    pairs = [bytes([byte, byte + 1]) for byte in reversed(range(255))]
    vocabulary = bpe.Vocabulary([*(bytes([byte]) for byte in range(256)), *pairs])
    words = [bytes(range(size)) for size in (1, 64, 65, 129, 255, 256)]
    words_df = spark.createDataFrame(
        [(word,) for word in words], "word binary"
    ).coalesce(1)
    actual = words_df.select(vocabulary.merge(F.col("word")).alias("ids")).collect()
    for word, row in zip(words, actual, strict=True):
        expected = [word[max(end - 2, 0) : end] for end in range(len(word), 0, -2)][
            ::-1
        ]
        assert [vocabulary.pieces[token_id] for token_id in row.ids] == expected


def test_round_trip_digests_match_reference_on_sample_documents(
    spark, data_root, expected_ids
):
    data_dir = data_root / "sf0.001"
    expected = set()
    for doc in spark.read.parquet(str(data_dir / "documents.parquet")).collect():
        token_ids = np.array(expected_ids(doc.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (token_ids, doc.text.encode())
        )
        expected.add((doc.doc_id, len(token_ids), *digests))
    assert (
        set(map(tuple, bpe.run_bpe_round_trip(spark, str(data_dir)).collect()))
        == expected
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(make_documents(spark, []), vocabulary).collect() == []
