"""Byte-level BPE that implements all merging and decoding with Spark higher-order functions.

Merging is the expensive step, so it runs once per distinct word for the most frequent words. These
are encoded up front, up to a fixed byte budget, and broadcast. All other words are encoded inline
by the same expression. No text is shuffled. Python is only used to split texts into words and look
up the frequent ones, because Spark map lookups are linear scans.

Long words are encoded block by block. This is exact: a token sequence is the encoding of its bytes
if and only if every adjacent pair of tokens is the encoding of that pair's bytes.
"""

import base64
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.llm.batches import slice_by_bytes
from tablesweep.llm.corpus import let, read_table, text_or_empty
from tablesweep.llm.words import SPLIT_BYTES, split_words, get_tokenizer_path
from tablesweep.operators.joins import get_shuffle_partitions
from tablesweep.sources.scratch import materialize

# Byte budget for broadcast words. Including token ids, the table is at most 13 times this size.
FREQUENT_WORD_BYTES = 8 * 2**20
# Longer words are never broadcast and are encoded in blocks of this size.
_BLOCK_BYTES = 64
# F.aggregate copies its accumulator at each step, so a word's blocks are grouped into sections.
_SECTION_BYTES = 64 * _BLOCK_BYTES
# Numbers of trailing tokens to re-encode with the next bytes, tried in order. The last means all.
_OVERLAPS = (6, 48, 2**31 - 1)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. ``pieces`` is ordered by rank, which is also the token id."""

    pieces: Sequence[bytes]

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one base64 piece and its 0-based rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        pieces = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        return cls([pieces[rank] for rank in range(len(pieces))])

    def merge(self, word: Column) -> Column:
        """Apply BPE merges to the binary column ``word`` and return its token ids."""

        def encode_word(rank_map: Column) -> Column:
            short_ids = self._fold(word, rank_map)
            long_ids = self._fold_in_blocks(word, rank_map)
            return F.when(F.length(word) <= _BLOCK_BYTES, short_ids).otherwise(long_ids)

        return let(self._rank_map, encode_word)

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` to bytes, skipping unknown and null ids. A null array decodes to null."""
        return _concat_pieces(ids, self.pieces)

    def _fold(self, data: Column, rank_map: Column) -> Column:
        """Encode a short byte sequence as token ids.

        Starts with one token per byte. Each step merges the leftmost adjacent pair whose
        concatenation has the lowest rank, until no pair can be merged.
        """

        def get_pair_rank(left: Column, right: Column) -> Column:
            return F.get(rank_map, left.bitwiseXOR(right))[left]

        def merge_step(state: Column, _: Column) -> Column:
            ids = state["ids"]
            ranks = F.zip_with(ids, F.slice(ids, 2, F.size(ids)), get_pair_rank)
            next_state = let(
                ranks, lambda pair_ranks: _merge_best_pair(ids, pair_ranks)
            )
            return F.when(state["done"], state).otherwise(next_state)

        byte_ids = _large_literal(
            [self._ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )
        single_bytes = F.split(F.decode(data, "ISO-8859-1"), "")
        initial_ids = F.transform(
            single_bytes, lambda byte: F.get(byte_ids, F.ascii(byte))
        )
        steps = F.array_repeat(F.lit(0), F.length(data) - 1)
        return F.aggregate(steps, _make_merge_state(initial_ids), merge_step)["ids"]

    def _fold_in_blocks(self, word: Column, rank_map: Column) -> Column:
        def append_block(ids: Column, start: Column) -> Column:
            def reencode_tail(tail: Column) -> Column:
                offset = F.aggregate(
                    tail, start, lambda pos, token: pos - F.get(lengths, token)
                )
                data = let(
                    offset,
                    lambda pos: F.substring(word, pos, start - pos + _BLOCK_BYTES),
                )
                return let(data, lambda chunk: self._fold(chunk, rank_map))

            return _extend_encoding(ids, reencode_tail)

        def append_section(ids: Column, start: Column) -> Column:
            end = F.least(start + (_SECTION_BYTES - 1), F.length(word))
            block_starts = F.sequence(start, end, F.lit(_BLOCK_BYTES))
            return _extend_encoding(
                ids, lambda tail: F.aggregate(block_starts, tail, append_block)
            )

        lengths = _large_literal([len(piece) for piece in self.pieces], "array<int>")
        section_starts = F.sequence(F.lit(1), F.length(word), F.lit(_SECTION_BYTES))
        return F.aggregate(section_starts, F.array().cast("array<int>"), append_section)

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}

    @cached_property
    def _rank_map(self) -> Column:
        """Merge ranks, bucketed into many small maps because Spark map lookups are linear."""
        buckets = [{} for _ in range(1 << len(self.pieces).bit_length())]
        for piece, rank in self._ranks.items():
            for split in range(1, len(piece)):
                left = self._ranks.get(piece[:split])
                right = self._ranks.get(piece[split:])
                if left is not None and right is not None:
                    buckets[left ^ right][left] = rank
        return _large_literal(buckets, "array<map<string, int>>").cast(
            "array<map<int, int>>"
        )


def _large_literal(value: list, data_type: str) -> Column:
    """Build a literal from JSON. The optimizer parses it once; ``lit`` builds it per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _make_merge_state(ids: Column, done: bool = False) -> Column:
    return F.struct(ids.alias("ids"), F.lit(done).alias("done"))


def _merge_best_pair(ids: Column, ranks: Column) -> Column:
    """Merge the lowest-ranked adjacent pair and return the new merge state.

    Sequences much longer than a block come from long, repetitive pieces. For those, all
    occurrences of the pair are merged in one step, since they would be merged next anyway.
    """

    def serialize(tokens: Column) -> Column:
        return F.concat(
            F.lit(" "), F.array_join(tokens.cast("array<string>"), " , "), F.lit(" ")
        )

    def merge_at(pos: Column) -> Column:
        pair = F.slice(ids, pos, 2)
        new_id = F.slice(ranks, pos, 1)
        first_merged = F.concat(
            F.slice(ids, 1, pos - 1), new_id, F.slice(ids, pos + 2, F.size(ids))
        )
        all_merged = F.split(
            F.replace(serialize(ids), serialize(pair), serialize(new_id)), ","
        )
        merged = F.when(F.size(ids) <= 2 * _BLOCK_BYTES, first_merged).otherwise(
            all_merged.cast("array<int>")
        )
        return F.when(pos.isNull(), _make_merge_state(ids, done=True)).otherwise(
            _make_merge_state(merged)
        )

    return let(F.array_position(ranks, F.array_min(ranks)).cast("int"), merge_at)


def _extend_encoding(ids: Column, extend_tail: Callable[[Column], Column]) -> Column:
    """Extend the encoding ``ids`` with more bytes by re-encoding only its tail.

    ``extend_tail`` encodes a suffix of ``ids`` together with the new bytes. If the suffix's first
    id is unchanged, all earlier ids remain valid. Otherwise the new bytes affect earlier tokens,
    and a longer suffix is tried.
    """

    def try_overlap(result: Column, overlap: Column) -> Column:
        n_prefix = F.greatest(F.size(ids) - overlap, F.lit(0))

        def splice(tail: Column) -> Column:
            is_aligned = F.get(tail, 0) == F.get(ids, n_prefix)
            return F.when(n_prefix == 0, tail).when(
                is_aligned, F.concat(F.slice(ids, 1, n_prefix), tail)
            )

        return F.coalesce(
            result, let(extend_tail(F.slice(ids, n_prefix + 1, F.size(ids))), splice)
        )

    return F.aggregate(
        F.lit(list(_OVERLAPS)), F.lit(None).cast("array<int>"), try_overlap
    )


def _concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate ``pieces[id]`` for each id. Uses strings, as only they join in linear time."""
    encoded = [base64.b64encode(piece).decode() for piece in pieces]
    lookup = _large_literal(encoded, "array<binary>").cast("array<string>")
    return F.array_join(F.transform(ids, lambda token: F.get(lookup, token)), "").cast(
        "binary"
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    frequent_word_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each row's full ``text``, without special tokens.

    Null or empty text yields an empty array. Rows are encoded independently, so document ids,
    duplicate rows and ``frequent_word_bytes`` do not affect the result. Empty input returns an
    empty DataFrame.

    Texts and words can be any length, and run time is linear in that length.
    """
    frequent = _find_frequent_words(
        docs.select(text_or_empty().alias("text")), frequent_word_bytes
    )
    table = frequent.select(
        "word", vocabulary.merge(F.col("word")).alias("ids")
    ).toArrow()
    lookup_bc = docs.sparkSession.sparkContext.broadcast(table.combine_chunks())

    @F.arrow_udf("array<struct<known: array<int>, rare: binary>>")
    def lookup_words(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, SPLIT_BYTES)
        return pa.concat_arrays(
            [_lookup_word_ids(texts[chunk], lookup_bc.value) for chunk in chunks]
        )

    def encode_run(run: Column) -> Column:
        with_rare = F.concat(run["known"], vocabulary.merge(run["rare"]))
        return F.when(run["rare"].isNull(), run["known"]).otherwise(with_rare)

    return docs.withColumn(
        "token_ids", F.flatten(F.transform(lookup_words(text_or_empty()), encode_run))
    )


def _find_frequent_words(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Return the distinct words of the highest frequency buckets that fit within ``max_bytes``."""
    words = materialize(
        texts.mapInArrow(_count_words, "word binary, times long")
        .groupBy("word")
        .agg(F.floor(4 * F.log2(F.sum("times"))).alias("frequency"))
    )
    bucket_sizes = words.groupBy("frequency").agg(F.sum(F.length("word"))).collect()
    top_buckets = []
    for frequency, size in sorted(bucket_sizes, reverse=True):
        max_bytes -= size
        if max_bytes >= 0:
            top_buckets.append(frequency)
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    return words.filter(F.col("frequency").isin(top_buckets)).repartition(
        n_partitions, "word"
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], SPLIT_BYTES):
            words = split_words(batch["text"][chunk])
            counts = np.bincount(
                words.codes.values.to_numpy(), minlength=len(words.distinct)
            )
            word_counts = pa.record_batch({"word": words.distinct, "times": counts})
            yield word_counts.filter(
                pc.less_equal(pc.binary_length(words.distinct), _BLOCK_BYTES)
            )


def _lookup_word_ids(texts: pa.Array, lookup_table: pa.Table) -> pa.ListArray:
    """Split each text into runs: ``known`` ids of frequent words, then a ``rare`` word or null."""
    words = split_words(texts)
    codes = words.codes.values
    text_offsets = words.codes.offsets.to_numpy()
    lookup_indices = pc.index_in(words.distinct, value_set=lookup_table["word"]).take(
        codes
    )
    token_ids = lookup_table["ids"].combine_chunks().take(lookup_indices)
    miss_positions = np.flatnonzero(
        lookup_indices.is_null().to_numpy(zero_copy_only=False)
    )
    rare = words.distinct.take(codes.take(miss_positions))

    run_offsets = np.union1d(text_offsets, miss_positions + 1)
    rare_indices = np.full(len(run_offsets) - 1, len(rare))
    rare_indices[np.searchsorted(run_offsets, miss_positions, "right") - 1] = np.arange(
        len(rare)
    )
    known_ids = pa.ListArray.from_arrays(
        token_ids.offsets.take(run_offsets), token_ids.values
    )
    trailing_words = pa.concat_arrays([rare, pa.nulls(1, rare.type)]).take(rare_indices)
    runs = pa.StructArray.from_arrays([known_ids, trailing_words], ["known", "rare"])
    return pa.ListArray.from_arrays(np.searchsorted(run_offsets, text_offsets), runs)


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    packed_ids = [
        token.to_bytes(4, "little") for token in range(len(vocabulary.pieces))
    ]
    ids = F.col("token_ids")
    return encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(_concat_pieces(ids, packed_ids), 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode(ids), 256).alias("decoded_sha256"),
    )
