import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablesweep.llm import packing
from tablesweep.llm.words import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


def expected_pieces(docs, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    for doc in docs.collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc.doc_id, piece, start, end - start, zlib.crc32(
                np.array(ids[start:end], "<u4")
            )


def assert_packed(rows, docs, tokenizer_path, capacity):
    """Validate the pieces and their offsets, and return the length of each sequence."""
    assert Counter(row[:5] for row in rows) == Counter(
        expected_pieces(docs, tokenizer_path, capacity)
    )
    seq_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity
    return seq_lengths


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(n * n for gap, n in Counter(gaps).items() if 0 < gap < 12)

    gaps = [12] * len(lengths)
    for length, (sequence_id, offset) in zip(
        lengths, packing.pack_sum_of_squares(lengths, 12)
    ):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        min_cost = min(
            sum_of_squares([*gaps[:i], gaps[i] - length, *gaps[i + 1 :]])
            for i in candidates
        )
        assert sequence_id in candidates and offset == 12 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert sum_of_squares(gaps) == min_cost


def test_packing_is_near_optimal_on_sample_documents(spark, data_root, path):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    rows = packing.run_pack_documents(spark, str(data_root / "sf0.01")).collect()
    seq_lengths = assert_packed(rows, docs, path, 1024)
    lower_bound = max(
        math.ceil(seq_lengths.total() / 1024), sum(row.length > 512 for row in rows)
    )
    assert len(seq_lengths) <= 1.01 * lower_bound


def test_edge_case_rows_across_shards_assemble_into_sequences(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 500)
    texts = [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31, prose(1, 10_000)]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None, 1, 1] * 4), "shard", "length"
    )
    pieces = packing.pack_documents(docs, path, capacity=16, with_ids=True)
    rows = pieces.collect()
    assert_packed(rows, docs, path, 16)
    sequences = {
        s.sequence_id: s.token_ids for s in packing.assemble_sequences(pieces).collect()
    }
    assert all(
        sequences[r.sequence_id][r.offset :][: r.length] == r.token_ids for r in rows
    )


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark, path):
    assert packing.pack_documents(make_documents(spark, []), path).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        packing.pack_documents(
            make_documents(spark, []), get_tokenizer_path("word_bpe_49k.json")
        )
