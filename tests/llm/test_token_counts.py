"""Test token counts against the reference tokenizer libraries and brute-force BPE merging."""

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablesweep.llm import token_counts
from tablesweep.llm.token_counts import (
    MergeTable,
    TokenCounter,
    count_tokens,
    run_token_counts,
)
from tablesweep.llm.words import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
# Synthetic fragments that exercise special cases in normalizers, split patterns and added tokens.
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2000",
        "\u3000",
        "\u200b",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
        "'s",
        "'LL",
        "'",
        "!",
    ),
    *("a", "the", "e", "\u0301", "\u0338", "İ", "ΟΣ", "ß", "ﬁ"),
    *("12", "½", "😀", "漢", "\u1100\u1161"),
    *("<s>", "</s>", "<unk>", "<0x41>", "▁", " " * 7, " " * 19),
]


@cache
def both(name):
    if name == PIECE_BPE:
        path = get_tokenizer_path(name)
        return token_counts.SentencePieceCounter(path), SentencePieceProcessor(
            model_file=path
        )
    return TokenCounter(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def reference_token_counts(name, texts):
    if name == PIECE_BPE:
        return [len(both(name)[1].encode(text or "")) for text in texts]
    encodings = both(name)[1].encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECE_BPE])
@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_counts_match_reference_tokenizer_on_arbitrary_texts(name, texts):
    assert both(name)[0].count(
        pa.array(texts, pa.string())
    ).tolist() == reference_token_counts(name, texts)


@given(
    st.text("abc?", min_size=1, max_size=30),
    st.permutations(["a a", "a b", "aa b", "a ab", "b c", "ab c", "aa aa"]),
)
def test_heap_based_merging_matches_brute_force(word, merge_order):
    merges = [tuple(merge.split()) for merge in merge_order]
    vocab = sorted({*"abc", *map("".join, merges)})
    table = MergeTable.from_model(
        {"vocab": {t: i for i, t in enumerate(vocab)}, "merges": merges}
    )
    tokens = list(word.replace("?", ""))
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    assert table.count(word) == len(tokens)


def test_counts_are_independent_of_cache_state(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_BYTES", 2_000)
    texts = [*(prose(seed, 300) for seed in range(5)), "x" * 5_000, prose(0, 300)]
    counts = [both(WORD_BPE)[0].count(pa.array([text])).item() for text in texts]
    assert counts == reference_token_counts(WORD_BPE, texts)


@pytest.mark.parametrize("name", [WORD_BPE, PIECE_BPE])
def test_counts_edge_case_and_very_long_texts_without_shuffle(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 200_000),
        "a" * 200_001,
        prose(2, 20_000).replace(" ", ""),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "n_tokens"
    )
    counts_df = count_tokens(docs, get_tokenizer_path(name))
    assert counts_df.columns == docs.columns
    assert "Exchange" not in get_physical_plan(counts_df)
    assert [row.n_tokens for row in counts_df.collect()] == reference_token_counts(
        name, texts
    )
    assert count_tokens(docs.limit(0), get_tokenizer_path(name)).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["model"].update(dropout=0.1),
        lambda config: config["added_tokens"][0].update(lstrip=True),
        lambda config: config.update(pre_tokenizer=None),
        lambda config: config["pre_tokenizer"]["pretokenizers"].pop(0),
    ],
)
def test_rejects_tokenizer_incompatible_with_per_word_counting(tmp_path, change):
    config = json.loads(Path(get_tokenizer_path(WORD_BPE)).read_text(encoding="utf-8"))
    change(config)
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        TokenCounter(str(tmp_path / "changed.json"))


def test_job_matches_reference_tokenizer_on_sample_data(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    counts = reference_token_counts(WORD_BPE, docs["text"])
    expected = [
        (doc_id, len((text or "").encode()), count, count > 2048)
        for doc_id, text, count in zip(docs["doc_id"], docs["text"], counts)
    ]
    assert sorted(
        run_token_counts(spark, str(data_root / "sf0.01")).collect()
    ) == sorted(expected)
    assert max(counts) > 2048
