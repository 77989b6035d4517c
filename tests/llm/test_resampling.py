"""Test importance resampling against a pure Python reference implementation."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tablesweep.llm.resampling import (
    HashedNgramFeatures,
    sample_by_weight,
    compute_importance_weights,
    filter_sampled_docs,
    run_importance_resampling,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, largest_partition_share, to_arrow


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def ngram_buckets(text, max_words=2):
    words = tokenize(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, max_words + 1)
        for i in range(len(words) - n + 1)
    )
    return [crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def brute_force(docs, target_texts):
    buckets_by_doc = {doc_id: ngram_buckets(text) for doc_id, text in docs}
    source = Counter(
        bucket for buckets in buckets_by_doc.values() for bucket in buckets
    )
    target = Counter(bucket for text in target_texts for bucket in ngram_buckets(text))
    source_total = source.total() + 10_000
    target_total = target.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target[b] + 1) * source_total / ((source[b] + 1) * target_total)
            )
        )
        for b in source
    }
    rows = {}
    for doc_id, buckets in buckets_by_doc.items():
        weight = sum(map(log_ratios.get, buckets)) // len(buckets) if buckets else 0
        uniform = (
            int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        rows[doc_id] = (
            len(buckets),
            weight,
            weight + math.floor(-1000 * math.log(-math.log(uniform))),
        )
    eligible = sorted((-rows[i][2], i) for i, text in docs if len(tokenize(text)) >= 20)
    ranks = {
        i: rank for rank, (_, i) in enumerate(eligible[: len(eligible) // 4], start=1)
    }
    return Counter((doc_id, *row, ranks.get(doc_id)) for doc_id, row in rows.items())


@given(st.text("aZ09 \n_-@[`{\x00\x7f\x85\u00a0ÉK😀"), st.integers(1, 4))
def test_overlapping_scan_finds_each_ngram_once(text, max_words):
    n_words, buckets = HashedNgramFeatures(max_words).scan(text.encode())
    assert n_words == len(tokenize(text))
    assert np.frombuffer(buckets, "<u2").tolist() == ngram_buckets(text, max_words)


def test_job_matches_brute_force_on_sample_and_edge_case_rows(
    spark, data_root, tmp_path
):
    sample = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    benchmark = pq.read_table(data_root / "sf0.001" / "benchmark.parquet")
    edge_cases = [*EDGE_CASE_TEXTS, prose(1, 19), prose(1, 20), prose(2, 600_000)]
    docs = [(row["doc_id"], row["text"]) for row in sample] + list(
        enumerate(edge_cases, start=-100)
    )
    pq.write_table(
        to_arrow(docs, "doc_id long, text string"), tmp_path / "documents.parquet"
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    result_df = run_importance_resampling(spark, str(tmp_path))
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert to_multiset(result_df) == brute_force(docs, benchmark["text"].to_pylist())


def test_samples_documents_similar_to_target_and_preserves_columns(spark):
    texts = [prose(i, 40) if i % 4 else "x y z " * 10 for i in range(200)]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "rank", "row", "scanned", "weight"
    )
    target = make_documents(spark, ["x y z " * 100_000]).select("text")
    sampled_df = filter_sampled_docs(
        docs, sample_by_weight(compute_importance_weights(docs, target), percent=10)
    )
    assert sampled_df.columns == docs.columns
    ids = [row.doc_id for row in sampled_df.collect()]
    assert len(ids) == 20 and sum(doc_id % 4 == 0 for doc_id in ids) >= 18


def test_tied_rows_with_null_ids_get_consecutive_ranks_without_skew(spark):
    tied_df = spark.range(4000).selectExpr(
        "CAST(NULL AS long) AS doc_id",
        "20L AS n_words",
        "39L AS n_features",
        "0L AS weight",
    )
    ranked_df = sample_by_weight(tied_df)
    assert to_multiset(ranked_df.select("rank")) == {(None,): 3000} | {
        (rank,): 1 for rank in range(1, 1001)
    }
    assert largest_partition_share(ranked_df) < 0.3


def test_empty_source_returns_no_rows_and_empty_target_is_uniform(spark):
    docs = make_documents(spark, ["a b", "a b", None])
    assert sample_by_weight(compute_importance_weights(docs.limit(0), docs)).isEmpty()
    result_df = sample_by_weight(compute_importance_weights(docs, docs.limit(0))).drop(
        "n_words"
    )
    assert to_multiset(result_df) == brute_force(docs.collect(), [])
