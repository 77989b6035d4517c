import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablesweep.llm import quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "\n", "#| ", "😀\r\n", "\x0b", "\xa0"]
    texts = [
        "".join(rng.choices(fragments, [9, 5, 3, 1, 1, 1, 1, 1], k=n))
        for n in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        prose(1, 30_000) + " " + prose(1, 9_000),
        "x" * 10**5,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None, 1] * 66), "signals", "kept"
    )
    rows = quality.assess_quality(docs).collect()
    actual = Counter(tuple(row[name] for name in COUNT_COLUMNS) for row in rows)
    assert actual == Counter(map(brute_force, texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = quality.fit_label_model(list(pattern_counts.items()), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good + model.on_bad == pytest.approx(accuracies * 2, abs=0.03)


def test_predictions_agree_with_unseen_labels(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet"))
    assessed_df = quality.run_quality(spark, str(data_root / "sf0.01")).filter(
        "NOT base_failed"
    )
    rows = assessed_df.drop("quality").join(labels, "doc_id").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.97 * len(rows)


def test_random_rule_does_not_reject_good_documents(spark):
    random_rule = quality.LabelingRule(
        "whim", lambda signals: signals["word_chars"] % 3, 1, 1
    )
    texts = [prose(seed, 80) for seed in range(200)]
    texts += [prose(seed, 80).upper().replace(" ", "!!! $$ ") for seed in range(30)]
    rows = quality.assess_quality(
        make_documents(spark, texts), [*quality.RULES, random_rule]
    ).collect()
    assert any(row.votes[-1] == -1 and row.kept for row in rows)
    assert {row.doc_id for row in rows if row.kept} == set(range(200))


def test_handles_empty_input_and_computes_signals_without_python_udfs(spark):
    docs = make_documents(spark, [])
    assert quality.assess_quality(docs).collect() == []
    signals = spark.range(1).select(
        quality.compute_text_signals(F.col("id").cast("string"))
    )
    assert "Python" not in signals._jdf.queryExecution().executedPlan().toString()


def test_drop_low_quality_matches_assess_quality(spark):
    # Synthetic spam text.
    spam = " ".join(f"WIN{i}!!! $$$ {i}%" for i in range(40))
    good_texts = [prose(seed, 150) for seed in [0, *range(20)]]
    texts = [*good_texts, spam, *EDGE_CASE_TEXTS, prose(1, 20_000)]
    expected_rows = (
        quality.assess_quality(make_documents(spark, texts)).filter("kept").collect()
    )
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None, 1] * 16), "votes", "signals"
    )
    model = quality.fit_quality_model(docs)
    filtered_df = quality.drop_low_quality(docs, model)
    filtered_texts = sorted(row.text for row in filtered_df.collect())
    assert filtered_df.columns == docs.columns
    assert filtered_texts == sorted(texts[row.doc_id] for row in expected_rows)
    assert filtered_texts.count(good_texts[0]) == 2 and spam not in filtered_texts
    assert quality.drop_low_quality(make_documents(spark, []), model).collect() == []
