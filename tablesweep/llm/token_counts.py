"""Count byte-pair encoding (BPE) tokens without materializing token IDs.

Each word is stored as a linked list of symbols, with its mergeable adjacent pairs in a heap. The
lowest-ranked pair is popped and merged until none remain, which takes O(n log n) time for n
symbols. The token count is the initial number of symbols minus the number of merges.

Counts are additive across words, so texts are split into *chunks* at guaranteed word boundaries.
Each worker caches chunk counts and runs BPE only on a cache miss. No shuffle is needed, and only
one count per text is returned to Spark.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablesweep.llm.batches import slice_by_bytes, sizes_to_offsets
from tablesweep.llm.corpus import broadcast_with_code, read_table, text_or_empty
from tablesweep.llm.words import split_chunks, get_tokenizer_path

CONTEXT_TOKENS = 2048
# Number of bytes of text to split into chunks at a time.
_SLICE_BYTES = 8 * 2**20
# Maximum total size, in bytes, of the chunks in a worker's token count cache.
REMEMBERED_BYTES = 32 * 2**20

# Unsupported tokenizer options: with these, counts cannot be derived from per-word merges alone.
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
# Used to check that a tokenizer produces the same words from the full text as from its chunks.
_PROBE_TEXT = "It's a b.c d4 ... 12 3  é\n 'll e\n\nZ"
# Matches a SentencePiece word, where spaces are encoded as leading metaspace characters.
_METASPACE_WORD_PATTERN = re.compile("▁+[^▁]*|[^▁]+")


@dataclass(frozen=True)
class MergeTable:
    """BPE lookup tables: ``symbols`` maps text to IDs, and each mergeable ID pair has a priority
    in ``ranks`` and a merged ID in ``products``.
    """

    symbols: dict[str, int]
    ranks: dict[tuple[int, int], int]
    products: dict[tuple[int, int], int]
    word_end: str = ""

    @classmethod
    def from_model(cls, model: dict) -> "MergeTable":
        """Build a merge table from the ``model`` section of a tokenizer file."""
        symbols = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {
            (symbols[left], symbols[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        merged_ids = {(symbols[a], symbols[b]): symbols[a + b] for a, b in merges}
        return cls(symbols, ranks, merged_ids, model.get("end_of_word_suffix") or "")

    @classmethod
    def from_scores(cls, scores: dict[str, float]) -> "MergeTable":
        """Build a merge table from piece scores.

        Two pieces can merge if their concatenation is also a piece. Higher scores merge first.
        """
        symbols = {piece: piece_id for piece_id, piece in enumerate(scores)}
        rank_by_score = {
            score: n for n, score in enumerate(sorted(scores.values(), reverse=True))
        }
        ranks, merged_ids = {}, {}
        for piece, score in scores.items():
            for split_pos in range(1, len(piece)):
                pair = symbols.get(piece[:split_pos]), symbols.get(piece[split_pos:])
                if None not in pair:
                    ranks[pair], merged_ids[pair] = rank_by_score[score], symbols[piece]
        return cls(symbols, ranks, merged_ids)

    def count(self, word: str) -> int:
        """Count the tokens in a non-empty ``word``. Pairs of equal rank merge left to right."""
        get_rank = self.ranks.get
        merged_ids = self.products
        symbols = [
            *map(self.symbols.get, word[:-1]),
            self.symbols.get(word[-1] + self.word_end),
        ]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        n_tokens = len(symbols)
        pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = [(rank, pos) for pos, rank in pair_ranks if rank is not None]
        heapify(heap)
        # This sentinel terminates both ends of the linked list, since index -1 also points to it.
        symbols.append(None)
        next_pos = list(range(1, n_tokens + 2))
        prev_pos = list(range(-1, n_tokens))
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            pair = symbols[pos], symbols[right_pos]
            if get_rank(pair) != rank:
                continue
            n_tokens -= 1
            merged_id = symbols[pos] = merged_ids[pair]
            symbols[right_pos] = None
            before, after = prev_pos[pos], next_pos[right_pos]
            next_pos[pos], prev_pos[after] = after, pos
            if (rank := get_rank((symbols[before], merged_id))) is not None:
                heappush(heap, (rank, before))
            if (rank := get_rank((merged_id, symbols[after]))) is not None:
                heappush(heap, (rank, pos))
        return n_tokens


class TokenCounter:
    """Token counter for a BPE ``tokenizer.json``. No special tokens are inserted.

    Each occurrence of an added token counts as one token. Words are produced by the tokenizer's own
    normalizer and pre-tokenizer, which must split at spaces and punctuation.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or any(map(model.get, _MODEL_OPTIONS)):
            raise ValueError(f"{path} is not a plain byte-pair tokenizer")
        for token in added_tokens:
            is_normalized = token["normalized"] and config["normalizer"]
            is_multi_chunk = len(_chunks(token["content"])) > 1
            if (
                is_multi_chunk
                or is_normalized
                or any(map(token.get, _ADDED_TOKEN_OPTIONS))
            ):
                raise ValueError(f"{token['content']!r} is not matched as it stands")
        self.table = MergeTable.from_model(model)
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        if self._pre_tokenizer is None or not self._splits_chunks_alike():
            raise ValueError(f"{path} does not end words at spaces and punctuation")
        self._recent = _TokenCountCache()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. ``texts`` must not contain nulls."""
        totals = [np.zeros(0, np.int64)]
        for batch_slice in slice_by_bytes(texts, _SLICE_BYTES):
            chunks, offsets = split_chunks(texts[batch_slice])
            counts = self._recent.counts_of(chunks.dictionary, self._count_chunk)
            totals.append(
                np.diff(sizes_to_offsets(counts[chunks.indices.to_numpy()])[offsets])
            )
        return np.concatenate(totals)

    def _count_chunk(self, chunk: str) -> int:
        segments = self._added.split(chunk)
        n_tokens = len(segments) - 1
        for text in segments:
            for word in self._words(text):
                n_tokens += self.table.count(word)
        return n_tokens

    def _splits_chunks_alike(self) -> bool:
        chunked_words = [
            word for chunk in _chunks(_PROBE_TEXT) for word in self._words(chunk)
        ]
        return chunked_words == self._words(_PROBE_TEXT)

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]


class SentencePieceCounter:
    """Token counter for a SentencePiece BPE ``.model`` file with byte fallback.

    Texts are preprocessed by the model's own normalizer. Strings such as ``<s>`` are treated as
    plain text, and an out-of-vocabulary character counts as one token per byte.
    """

    def __init__(self, path: str) -> None:
        model = self._model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        self.table = MergeTable.from_scores(scores)
        self._recent = _TokenCountCache()
        probe = " ".join(scores) + "".join(scores)
        is_supported = any(map(model.is_byte, ids)) and all(
            map(_METASPACE_WORD_PATTERN.fullmatch, scores)
        )
        if not is_supported or self.count(pa.array([probe]))[0] != len(
            model.encode(probe)
        ):
            raise ValueError(
                f"{path} is not a plain byte-pair model with byte fallback"
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. ``texts`` must not contain nulls."""
        totals = [np.zeros(0, np.int64)]
        for batch_slice in slice_by_bytes(texts, _SLICE_BYTES):
            normalized = map(self._model.normalize, texts[batch_slice].to_pylist())
            word_lists = pa.array(
                map(_METASPACE_WORD_PATTERN.findall, normalized),
                pa.list_(pa.large_string()),
            )
            words = word_lists.values.dictionary_encode()
            offsets = word_lists.offsets.to_numpy()
            counts = self._recent.counts_of(words.dictionary, self._count_word)
            totals.append(
                np.diff(sizes_to_offsets(counts[words.indices.to_numpy()])[offsets])
            )
        return np.concatenate(totals)

    def _count_word(self, word: str) -> int:
        n_tokens = 0
        for in_vocab, characters in groupby(word, self.table.symbols.__contains__):
            run = "".join(characters)
            n_tokens += self.table.count(run) if in_vocab else len(run.encode())
        return n_tokens


class _TokenCountCache:
    """Per-worker cache of chunk token counts. Evicts the least frequently used half when full."""

    def __init__(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._counts = np.zeros(0, np.int32)
        self._uses = np.zeros(0, np.int32)

    def counts_of(self, chunks: pa.Array, count_fn: Callable[[str], int]) -> np.ndarray:
        """Return token counts for distinct ``chunks``, calling ``count_fn`` on cache misses."""
        indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        is_hit = indices >= 0
        counts = np.full(len(chunks), -1, np.int32)
        counts[indices[is_hit]] = self._counts[is_hit]
        is_miss = counts < 0
        new_chunks = chunks.filter(is_miss)
        counts[is_miss] = np.fromiter(map(count_fn, new_chunks.to_pylist()), np.int32)
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._counts = np.concatenate([self._counts, counts[is_miss]])
        self._uses = np.concatenate(
            [self._uses + is_hit, np.ones(len(new_chunks), np.int32)]
        )
        while self._chunks.nbytes > REMEMBERED_BYTES:
            keep_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) // 2
            ]
            self._chunks = self._chunks.take(keep_indices)
            self._counts, self._uses = (
                self._counts[keep_indices],
                self._uses[keep_indices] // 2,
            )
        return counts


def _chunks(text: str) -> list[str]:
    return split_chunks(pa.array([text]))[0].to_pylist()


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each document's full ``text``.

    ``tokenizer_path`` points to a ``tokenizer.json`` or a SentencePiece file ending in ``.model``.

    Null or empty text has zero tokens. There is no limit on text or word length. Rows are counted
    independently, so duplicate rows and null IDs do not affect the counts. An existing ``n_tokens``
    column is overwritten and other columns are preserved. Empty input returns an empty DataFrame.
    """
    counter_cls = (
        SentencePieceCounter
        if Path(tokenizer_path).suffix == ".model"
        else TokenCounter
    )
    # Workers reuse broadcast values across tasks, so the token count cache is reused too.
    counter = broadcast_with_code(docs.sparkSession, counter_cls(tokenizer_path))

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value.count(texts))

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty()))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 2,048-token context."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, get_tokenizer_path("word_bpe_49k.json")).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
