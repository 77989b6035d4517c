import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesweep.llm import repeats
from tablesweep.llm.run_length_index import RunLengthIndex
from tests.llm.support import make_documents, prose, with_conflicting_columns

PASSAGES = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes), min_size=1
)


def brute_force(texts, length):
    """Return the repeated byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        d[i : i + length] for d in encoded for i in range(len(d) - length + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(data)), repeat_mask.item)
            if is_repeat
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def assert_matches_brute_force(docs, length, **passage_options):
    rows = repeats.remove_repeats(docs, length, **passage_options).collect()
    assert len(rows) == docs.count()
    actual = [
        ([tuple(span) for span in row.repeated_spans], row.kept_bytes) for row in rows
    ]
    assert actual == brute_force([row.text for row in rows], length)
    if passage_options:
        expected = find_long_passages(
            [row.text for row in rows], length, **passage_options
        )
        assert [list(map(tuple, row.passage_spans)) for row in rows] == expected
    return rows


def find_long_passages(texts, length, passage_words, match_bytes):
    """Return each text's repeated spans that meet the byte or word count threshold."""

    def is_long(passage):
        return len(passage) >= length or len(passage.split()) >= passage_words

    return [
        [(start, end) for start, end in spans if is_long(text.encode()[start:end])]
        for text, (spans, _) in zip(texts, brute_force(texts, match_bytes))
    ]


@settings(deadline=None)
@given(PASSAGES)
def test_matching_statistics_equal_longest_match_at_other_positions(passages):
    substring_counts = Counter(
        p[i:j] for p in passages for j in range(len(p) + 1) for i in range(j)
    )
    expected = [
        max(
            (j - i for j in range(i + 1, len(p) + 1) if substring_counts[p[i:j]] > 1),
            default=0,
        )
        for p in passages
        for i in range(len(p) + 1)
    ]
    assert RunLengthIndex(passages).matching_statistics().tolist() == expected


@settings(deadline=None)
@given(PASSAGES, st.integers(0, 99))
def test_matching_statistics_ignore_unselected_positions(passages, seed):
    suffixes = [p[i:] for p in passages for i in range(len(p) + 1)]
    mask = np.random.default_rng(seed).random(len(suffixes)) < 0.5
    selected = [
        suffix if is_selected else b"" for suffix, is_selected in zip(suffixes, mask)
    ]
    prefix_counts = Counter(
        suffix[:n] for suffix in selected for n in range(1, len(suffix) + 1)
    )
    expected = [
        sum(prefix_counts[s[:n]] > 1 for n in range(1, len(s) + 1)) for s in selected
    ]
    assert RunLengthIndex(passages).matching_statistics(mask).tolist() == expected


@pytest.mark.parametrize("home_bytes", [2**20, 600])
def test_single_search_is_exact_for_both_length_thresholds(
    spark, monkeypatch, home_bytes
):
    monkeypatch.setattr(repeats, "MAX_HOME_BYTES", home_bytes)
    rng, source = random.Random(0), prose(0, 300)
    quotes = [
        source[rng.randrange(len(source)) :][: rng.randrange(30, 140)]
        for _ in range(150)
    ]
    texts = [
        f"{prose(i, 9)}{quote}{prose(-i - 500, i % 9)}"
        for i, quote in enumerate(quotes, 1)
    ]
    texts += [
        f"{prose(i, 9)}{source[:90]}{prose(i + 500, i % 4)}" for i in range(900, 1000)
    ]
    texts += [
        *texts[:9],
        None,
        "",
        "a" * 40,
        "b" * 41,
        "c" * 80,
        "d" * 81,
        prose(7_000, 2_000),
    ]
    texts += [source[:60], source[:60], source[:200], source[:200]]
    assert_matches_brute_force(
        make_documents(spark, texts), 80, passage_words=8, match_bytes=40
    )


def test_duplicate_passages_add_few_runs_to_index():
    passage = prose(1, 200).encode()
    assert (
        len(RunLengthIndex([passage] * 50).starts)
        <= len(RunLengthIndex([passage]).starts) + 50
    )


def test_handles_boundary_lengths_overlaps_and_edge_case_rows(spark):
    duplicate = prose(1, 200).encode()[:900].decode(errors="ignore")
    short = "k" + "xyz-1234" * 49
    at_limit = "".join(random.Random(0).choices("0123456789", k=400))
    texts = [
        None,
        "",
        "a" * 400,
        "b" * 401,
        "ab" * 40_000,
        f"A{at_limit}B",
        f"C{at_limit}D",
        short,
    ]
    texts += [
        f"E{at_limit[::-1][:399]}F",
        f"G{at_limit[::-1][:399]}H",
        duplicate,
        duplicate,
        short,
    ]
    texts += [
        at_limit[200:] + "!" + at_limit[:200],
        prose(2, 30_000) + duplicate,
        prose(3, 90),
        duplicate,
    ]
    ids = [*range(10), 10, 10, 12, None, None, 0, 0]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "id", "row", "spans", "kept_text"
    )
    rows = assert_matches_brute_force(docs, 400)
    assert {(row.id, row.row, row.spans) for row in rows} == {("mine",) * 3}


def test_splits_skewed_group_when_most_texts_share_a_passage(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_HOME_BYTES", 3_000)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20_000)
    shared = prose(0, 25)
    texts = [f"{prose(i, 12)} {shared} {prose(-i - 500, 12)}" for i in range(1, 300)]
    assert_matches_brute_force(
        make_documents(spark, texts + texts[:5] + ["na " * 900]), 60
    )


def test_passage_is_deduplicated_across_partitions_before_search(spark, monkeypatch):
    original_search = repeats._pack_and_search
    n_rows = spark.sparkContext.accumulator(0)

    def search_spy(lengths, batches):
        return original_search(
            lengths, (n_rows.add(len(batch)) or batch for batch in batches)
        )

    monkeypatch.setattr(repeats, "_pack_and_search", search_spy)
    text = "".join(random.Random(0).choices("0123456789", k=400))
    docs = spark.range(0, 120, 1, 12).selectExpr("id AS doc_id", f"'{text}' AS text")
    assert_matches_brute_force(docs, 400)
    assert n_rows.value == 1


def test_job_returns_counts_digests_and_kept_text(spark, data_root):
    data_dir = data_root / "sf0.001"
    docs = (
        spark.read.parquet(str(data_dir / "documents.parquet"))
        .orderBy("doc_id")
        .collect()
    )
    rows = sorted(repeats.run_remove_repeats(spark, str(data_dir)).collect())
    assert len(rows) == len(docs)
    for row, doc, (spans, kept_bytes) in zip(
        rows, docs, brute_force([d.text for d in docs], 400)
    ):
        n_bytes = len(doc.text.encode())
        digest = sha256(kept_bytes).hexdigest()
        assert row[:5] == (
            doc.doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            digest,
        )
        assert (row.kept_text == doc.text) == (not spans)
    for row, doc, spans in zip(
        rows, docs, find_long_passages([d.text for d in docs], 400, 51, 200)
    ):
        assert (
            row.n_passage_bytes
            == sum(end - start for start, end in spans)
            >= row.n_removed
        )
        assert (row.text == doc.text) == (not spans)


def test_kept_text_preserves_multibyte_characters_at_span_boundaries(spark):
    shared = "0123456789" * 2 + "abcdefghij"
    docs = make_documents(spark, [f"é{shared}é.", f"©{shared}è!"])
    rows = repeats.remove_repeats(docs, 24).orderBy("doc_id").collect()
    assert [row.kept_bytes for row in rows] == [b"\xc3\xa9.", b"\xc2\xa8!"]
    assert [row.kept_text for row in rows] == ["éé.", "©è!"]


def test_removes_only_passages_meeting_word_or_byte_threshold(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{i:03}" for i in range(count))

    digits = "".join(random.Random(0).choices("0123456789", k=799))
    long_passages = [
        make_numbered_words("a", 51),
        make_numbered_words("é", 51),
        digits[:400],
    ]
    short_passages = [make_numbered_words("b", 50), digits[400:]]
    tagged = zip(
        "ABCDEFGHIJ", [*long_passages, *long_passages, *short_passages, *short_passages]
    )
    texts = [
        f"{tag} {passage} {tag}" if " " in passage else tag + passage
        for tag, passage in tagged
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, None, "", long_passages[0]]), "row", "spans"
    )
    deduplicated_df = repeats.remove_repeated_passages(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = ["AA", "BB", "C", "DD", "EE", "F", *texts[6:], None, ""]
    assert [row.text for row in deduplicated_df.orderBy("doc_id").collect()] == expected


def test_matches_brute_force_on_sample_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert any(row.repeated_spans for row in assert_matches_brute_force(docs, 400))


def test_handles_empty_input_and_rejects_too_short_length(spark):
    assert repeats.remove_repeats(make_documents(spark, [])).collect() == []
    assert (
        repeats.remove_repeats(make_documents(spark, []), passage_words=51).collect()
        == []
    )
    with pytest.raises(ValueError):
        repeats.remove_repeats(make_documents(spark, []), 5)
