"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts open sequences by remaining capacity (gap), and places
each piece to minimize the sum of the squared counts. This keeps gaps of all sizes available, so
most later pieces fit exactly. Pieces are hash-partitioned into shards of bounded size with the same
length distribution, and each shard is packed independently, longest piece first.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablesweep.llm.batches import slice_by_bytes, sizes_to_offsets, concat_ranges
from tablesweep.llm.corpus import read_table, text_or_empty
from tablesweep.llm.words import expand_codes, split_words, get_tokenizer_path
from tablesweep.sources.scratch import materialize_with_metric

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
# Target number of pieces per shard. Larger shards pack slightly more efficiently.
SHARD_PIECES = 100_000
# Maximum number of times a shard's underfilled sequences are repacked.
_REPACK_ROUNDS = 5
# Bytes of text to encode at once. Encoding uses about 15 times this much memory.
_ENCODE_SLICE_BYTES = 2 * 2**20
# Number of words whose token IDs are cached per task.
_WORD_CACHE_SIZE = 1_000_000
# Byte-level vocabularies map non-printing Latin-1 bytes to code points starting at U+0100.
_NON_PRINTING_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = {byte: 0x100 + i for i, byte in enumerate(_NON_PRINTING_BYTES)}

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to ``capacity`` tokens.

    ``docs_df`` must have an integer ``doc_id`` and a ``text`` column. ``tokenizer_path`` points to
    a byte-level BPE file from the tokenizers library. Each document is encoded as its token IDs
    followed by ``end_id``. Only documents longer than ``capacity`` are split, and every piece after
    the first is full. The output has one row per piece, with ``doc_id``, ``piece``, its ``start``
    in the document, ``length``, ``ids_crc32``, ``sequence_id`` and its ``offset`` in the sequence.
    ``with_ids`` adds the ``token_ids`` column required by :func:`assemble_sequences`.

    Null or empty text is encoded as just ``end_id``. All rows are packed, including those with null
    or duplicate IDs. Pieces of equal length are placed in ``doc_id`` order. Empty input produces
    empty output. Texts may be of any length, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_tokenizer(Tokenizer.from_str(tokenizer_json))
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _WordEncoder(Tokenizer.from_str(tokenizer_broadcast.value))
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _ENCODE_SLICE_BYTES):
                doc_ids, texts = batch[chunk].columns
                pieces = _split_into_pieces(
                    doc_ids, encoder.encode(texts), capacity, end_id
                )
                yield pieces if with_ids else pieces.drop_columns("token_ids")

    schema = _PIECE_SCHEMA + ", token_ids array<int>" * with_ids
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    pieces_df, n_pieces = materialize_with_metric(
        texts_df.mapInArrow(tokenize_and_split, schema), F.count("*")
    )
    n_shards = max(1, math.ceil(n_pieces / SHARD_PIECES))
    # The file row index spreads duplicate rows across shards and is stable across retries.
    shard = F.pmod(F.xxhash64("doc_id", "piece", "_metadata.row_index"), n_shards)
    return (
        pieces_df.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(
            lambda table: _pack_shard(table, capacity),
            f"{schema}, sequence_id long, offset long",
        )
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Build each sequence's ``token_ids``, ``doc_ids`` and ``offsets`` from its pieces.

    The pieces must have been packed using ``with_ids=True``.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.token_ids").alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: Iterable[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield a (sequence ID, offset) pair for each length, breaking ties by the smallest gap."""
    sequences_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a sequence is removed from or added to a gap's bucket.
    # Empty and full sequences are not counted, and an empty sequence is always available.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0
    n_sequences = 0
    for length in lengths:
        gap = length + int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        sequence_id = sequences_by_gap[gap].pop() if gap < capacity else n_sequences
        n_sequences += gap == capacity
        sequences_by_gap[gap - length].append(sequence_id)
        for changed_gap in (gap, gap - length):
            if 0 < changed_gap < capacity:
                count = len(sequences_by_gap[changed_gap])
                remove_cost[changed_gap] = 1 - 2 * count if count else np.inf
                add_cost[changed_gap] = 1 + 2 * count
        yield sequence_id, capacity - gap


def _pack_shard(pieces: pa.Table, capacity: int) -> pa.Table:
    tiebreakers = [(column, "ascending") for column in ("doc_id", "piece", "ids_crc32")]
    pieces = pieces.sort_by([("length", "descending"), *tiebreakers])
    sequence_ids, offsets = _pack_and_repack(pieces["length"].to_numpy(), capacity)
    return (
        pieces.drop_columns("shard")
        .append_column(
            "sequence_id", pa.array(pieces["shard"].to_numpy() << 32 | sequence_ids)
        )
        .append_column("offset", pa.array(offsets))
    )


def _pack_and_repack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence ID and offset of each piece.

    Sum-of-squares packing leaves unused gaps at the end. To reduce them, finalize the fullest
    sequences and repack the remaining pieces, unless doing so would require more sequences.
    """
    sequence_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    pending, next_id = np.arange(len(lengths)), 0
    for _ in range(1 + _REPACK_ROUNDS):
        placements = np.array(
            list(pack_sum_of_squares(lengths[pending].tolist(), capacity))
        )
        fill_levels = np.bincount(placements[:, 0], lengths[pending])
        if len(fill_levels) > len(np.unique(sequence_ids[pending])):
            break
        sequence_ids[pending], offsets[pending] = (
            next_id + placements[:, 0],
            placements[:, 1],
        )
        next_id += len(fill_levels)
        fill_threshold = np.quantile(
            np.append(fill_levels[fill_levels < capacity], capacity), 0.75
        )
        pending = pending[fill_levels[placements[:, 0]] < fill_threshold]
        if not len(pending):
            break
    return sequence_ids, offsets


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.values.to_numpy(), doc_offsets[1:], end_id).astype(
        "<i4", copy=False
    )
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    offsets = sizes_to_offsets(ends - starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids_crc32": [
                zlib.crc32(tokens[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            "token_ids": pa.ListArray.from_arrays(offsets, tokens),
        }
    )


def _validate_tokenizer(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if tokenizer.normalizer is not None or not is_standard:
        raise ValueError(
            "the tokenizer must be a byte-level BPE with the standard word split"
        )


class _WordEncoder:
    """Text encoder that caches token IDs per word. Special tokens are treated as plain text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenize = tokenizer.model.tokenize
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words, self._ids = self._words[:0], self._ids[:0]
        words = split_words(texts)
        cache_idx = (
            pc.index_in(words.distinct, self._words).fill_null(-1).to_numpy().copy()
        )
        new_words = words.distinct.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        byte_level_words = (
            w.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            for w in new_words.to_numpy(False)
        )
        ids = pa.array(
            ([token.id for token in self._tokenize(w)] for w in byte_level_words),
            self._ids.type,
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, ids])
        return expand_codes(words.codes, self._ids.take(cache_idx))


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into 1,024-token sequences and return each piece's placement."""
    docs_df = read_table(spark, data_dir, "documents")
    return pack_documents(docs_df, get_tokenizer_path("byte_bpe_50k.json"))
