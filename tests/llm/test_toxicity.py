import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from tablesweep.llm import toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    random_words,
)

# Made-up words that stand in for real insults.
INSULTS = ["blockwit", "gumpfool", "vexmuck"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed, count):
    rng = random.Random(seed)
    words = random_words(seed, count)
    for _ in range(3):
        words.insert(rng.randrange(count), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (insulting if i % 5 == 0 else prose)(i, 20 + i * 7 % 400) for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (1, None), (0, 0)]
    return toxicity.fit_toxicity(
        make_documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_held_out_precision_and_recall_on_sample_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = spark.read.parquet(str(data_dir / "labels.parquet"))
    scored_df = (
        toxicity.run_toxicity(spark, str(data_dir))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    rows = scored_df.collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
    assert true_positives >= 0.88 * sum(row.toxic for row in rows)


def test_drops_long_text_with_toxic_ending_and_keeps_edge_case_rows(spark, model):
    long_text = prose(1, 50_000)
    clean_texts = [*EDGE_CASE_TEXTS, long_text, "x" * 300_000]
    texts = [
        *clean_texts,
        f"{long_text} {insulting(1, 40)} {insulting(2, 40)}",
        "GumpFool!! you, (vexmuck)",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None, 1] * 6), "score", "toxic"
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row.text for row in filtered_df.collect()] == clean_texts


def test_untrained_model_flags_nothing_as_toxic(spark):
    untrained_model = toxicity.fit_toxicity(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    scores = (
        make_documents(spark, EDGE_CASE_TEXTS)
        .select(toxicity.toxicity_score(untrained_model))
        .collect()
    )
    assert all(0 < score < toxicity.TOXICITY_THRESHOLD for (score,) in scores)
    assert (
        toxicity.drop_toxic(make_documents(spark, []), untrained_model).collect() == []
    )


def test_features_match_direct_zstandard_calls(model):
    toxic = model.dictionaries.toxic
    ordinary = model.dictionaries.ordinary
    assert all(
        zstandard.ZstdCompressionDict(dict_data).dict_id()
        for dict_data in (toxic, ordinary)
    )

    def hash_word(word):
        return xxhash.xxh3_64_digest(word.encode())[::-1]

    def compressed_size(window, dict_data):
        params = zstandard.ZstdCompressionParameters(**toxicity.COMPRESSION_PARAMS)
        raw_dict = zstandard.ZstdCompressionDict(
            dict_data + hash_word("") * 11, zstandard.DICT_TYPE_RAWCONTENT
        )
        raw_dict.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=raw_dict, compression_params=params
        )
        return len(
            compressor.compress(b"".join(window) + hash_word("") * (11 - len(window)))
        )

    def compute_reference_features(text):
        hashes = [hash_word(word) for word in re.findall(r"\w+", text.lower())]
        windows = [
            hashes[start : start + 8] for start in range(0, max(len(hashes) - 1, 1), 7)
        ]
        savings = [
            compressed_size(w, ordinary) - compressed_size(w, toxic + ordinary)
            for w in windows
        ]
        raw_features = [len(windows)]
        for threshold in toxicity.SAVINGS_THRESHOLDS:
            masked = [saving * (saving >= threshold) for saving in savings]
            raw_features += [
                sum(masked),
                max(sum(masked[i : i + 30]) for i in range(len(masked))),
            ]
        return [1, *np.log1p(raw_features)]

    texts = [
        "",
        "?!",
        *(prose(1, n) for n in (7, 8, 9, 15, 16)),
        insulting(1, 600),
        "(Vexmuck),x",
    ]
    actual = toxicity.CompressionFeatureExtractor(model.dictionaries).features(
        pa.array(texts)
    )
    assert actual.tolist() == [compute_reference_features(text) for text in texts]
    assert actual[-2:, 2].all() and not actual[:-2, 2].any()


def test_learns_insult_in_script_without_spaces(spark):
    def make_cjk_text(seed):
        # The insult is a made-up character bigram; each character is common on its own.
        rng = random.Random(seed)
        segments = ["".join(rng.choices("山川天地日月水火", k=40)) for _ in range(4)]
        return ("木石" if seed % 4 == 0 else "木山石").join(segments)

    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(200)], LABELS_SCHEMA
    )
    cjk_model = toxicity.fit_toxicity(
        make_documents(spark, list(map(make_cjk_text, range(200)))), labels
    )
    filtered_df = toxicity.drop_toxic(
        make_documents(spark, list(map(make_cjk_text, range(200, 208)))), cjk_model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1, 2, 3, 5, 6, 7]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_that_class(spark, label):
    docs = make_documents(spark, [prose(i, 30) for i in range(60)])
    single_class_model = toxicity.fit_toxicity(
        docs, docs.select("doc_id", F.lit(label).alias("toxic"))
    )
    assert toxicity.drop_toxic(docs, single_class_model).count() == (0 if label else 60)


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = F.when(toxicity.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = spark.read.parquet(str(data_dir / "labels.parquet")).withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    scores = [
        sorted(toxicity.run_toxicity(spark, str(d)).collect())
        for d in (data_dir, tmp_path)
    ]
    assert scores[0] == scores[1]
