"""Score toxicity by comparing compressed sizes under toxic and non-toxic Zstandard dictionaries.

One dictionary is trained on toxic texts and one on non-toxic texts. Each text is split into
overlapping eight-word *windows*, and a window's *savings* are the bytes by which the toxic
dictionary reduces its compressed size. A logistic regression on a text's savings, fitted on
out-of-fold features, gives the probability.

A slur saves only a few bytes, so three measures reduce the noise from chance matches:

- Each word is encoded as an eight-byte hash, so that only whole words and phrases can match.
- Most words in a toxic text are benign, so words common to both classes are removed from the toxic
  training samples.
- The toxic dictionary is concatenated with the non-toxic one, so that benign words cost the same
  with both compressors. Their entropy tables, which would differ by chance, are not used.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesweep.llm.batches import (
    rows_to_batch,
    slice_by_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from tablesweep.llm.corpus import bounded_sample, read_table, text_or_empty
from tablesweep.llm.words import expand_codes
from tablesweep.sources.scratch import materialize_with_metric

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_DOCS = 30_000
NON_TOXIC_DICTIONARY_DOCS = 500
WINDOW_WORDS = 8
WINDOW_STRIDE = 7
# Zstandard does not search the end of its input, so windows are padded with the empty word's hash.
PADDING_WORDS = 3
_EMPTY_WORD_HASH = xxhash.xxh3_64_intdigest(b"")
# Minimum bytes saved for a window to count: less than a one-word match, and about a two-word match.
SAVINGS_THRESHOLDS = (2, 8)
# Number of consecutive windows in a burst, i.e. the length of the rolling sum of savings.
BURST_WINDOWS = 30
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 24,
    "hash_log": 18,
    "chain_log": 18,
    "search_log": 3,
    "min_match": 6,
    "write_content_size": False,
}

_N_FEATURES = 2 * len(SAVINGS_THRESHOLDS) + 2
# Each fold's features use dictionaries trained on the other folds. The last model uses all folds.
_N_FOLDS = 4
_MODEL_IDS = range(_N_FOLDS + 1)
# Log-likelihood ratio (natural log) against class independence that a toxic word must exceed.
_MIN_EVIDENCE = 6.0
# Dictionary sizes: fixed for the non-toxic one, per distinct sample word for the toxic one.
_NON_TOXIC_DICTIONARY_BYTES = 2**14
_TOXIC_BYTES_PER_WORD = 64
_SCORING_BATCH_BYTES = 4 * 2**20
# Scripts written without spaces, which are tokenized into overlapping character bigrams.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_SAMPLES_SCHEMA = pa.schema(
    {"model": pa.int32(), "toxic": pa.int32(), "codes": pa.binary()}
)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The trained toxic and non-toxic (``ordinary``) Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the logistic regression weights for their features."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_non_toxic_docs: int = NON_TOXIC_DICTIONARY_DOCS,
) -> ToxicityModel:
    """Train a model on the ``docs`` that have ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_docs`` labels are sampled by id hash, and up to ``max_non_toxic_docs`` of their
    texts train the non-toxic dictionary. Texts are not truncated. Null ids and labels are skipped,
    conflicting labels resolve to toxic, and rows are deduplicated. With a single class or no
    examples, all texts get about the same score, which is low unless all examples were toxic.
    """
    deduped_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    sampled_labels = bounded_sample(deduped_labels, "doc_id", max_docs)
    examples, (toxic_bytes, total_bytes) = materialize_with_metric(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", F.pmod(F.hash("text"), _N_FOLDS)),
        F.array(
            F.sum(F.octet_length("text") * F.col("toxic")),
            F.sum(F.octet_length("text")),
        ),
    )
    toxic_words = _select_toxic_words(
        examples, ((toxic_bytes or 0) + 1) / ((total_bytes or 0) + 2)
    )
    samples = (
        examples.filter("toxic = 1")
        .union(bounded_sample(examples.filter("toxic = 0"), "text", max_non_toxic_docs))
        .mapInArrow(
            partial(_generate_training_samples, toxic_words),
            from_arrow_schema(_SAMPLES_SCHEMA),
        )
        .toArrow()
        .sort_by("codes")
    )
    *held_out, final = (
        _train_dictionaries(samples.filter(pc.field("model") == m)) for m in _MODEL_IDS
    )
    out_of_fold = examples.mapInArrow(
        partial(_extract_out_of_fold_features, held_out),
        "toxic int, features array<double>",
    ).toArrow()
    features = (
        pc.list_flatten(out_of_fold["features"]).to_numpy().reshape(-1, _N_FEATURES)
    )
    return ToxicityModel(
        final, _fit_logistic(features, out_of_fold["toxic"].to_numpy())
    )


def toxicity_score(model: ToxicityModel, column: str = "text") -> Column:
    """Return the probability that the text in ``column`` is toxic, without truncating it.

    The score depends only on the text, so duplicates score the same. Null is scored as empty text.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = CompressionFeatureExtractor(model.dictionaries)
        for texts in batches:
            yield pa.array(_sigmoid(extractor.features(texts) @ model.weights).round(9))

    return score(text_or_empty(column))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Empty input gives empty output."""
    return docs.filter(toxicity_score(model) < threshold)


def is_held_out() -> Column:
    """Flag the 25% of ``doc_id`` values whose labels are held out for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


class CompressionFeatureExtractor:
    """Extracts compression features from texts using a pair of dictionaries."""

    def __init__(self, dictionaries: CompressionDictionaries) -> None:
        self._ordinary = _build_compressor(dictionaries.ordinary)
        self._toxic = _build_compressor(dictionaries.toxic + dictionaries.ordinary)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per text.

        The columns are the intercept, the window count and, for each savings threshold, the total
        and maximum burst savings in bytes. All but the intercept are ``log1p``-transformed.
        """
        parts = [
            self._describe(texts[row_slice])
            for row_slice in slice_by_bytes(texts, _SCORING_BATCH_BYTES)
        ]
        return np.concatenate([np.zeros((0, _N_FEATURES)), *parts])

    def _describe(self, texts: pa.Array) -> np.ndarray:
        windows, offsets = _build_windows(texts)
        non_toxic_sizes, toxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, windows)), np.int64)
            for compressor in (self._ordinary, self._toxic)
        )
        savings = non_toxic_sizes - toxic_sizes
        counts = [np.diff(offsets)]
        text_ends = offsets[1:].repeat(counts[0])
        burst_ends = np.minimum(np.arange(len(windows)) + BURST_WINDOWS, text_ends)
        for threshold in SAVINGS_THRESHOLDS:
            prefix_sums = sizes_to_offsets(savings * (savings >= threshold))
            max_bursts = np.maximum.reduceat(
                prefix_sums[burst_ends] - prefix_sums[:-1], offsets[:-1]
            )
            counts += [np.diff(prefix_sums[offsets]), max_bursts]
        return np.column_stack([np.ones(len(texts)), *np.log1p(counts)])


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
    content = dictionary + _EMPTY_WORD_HASH.to_bytes(8, "little") * (
        WINDOW_WORDS + PADDING_WORDS
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into them, and per-text word offsets.

    Words are lowercased sequences of letters, marks and digits.
    """
    split = pc.utf8_split_whitespace(texts)
    chunks = split.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(chunks.dictionary), r"[^\pL\pM\pN]+", " "
    )
    tokens = pc.split_pattern(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r"\0 \0"), " "
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).cast(pa.binary()).dictionary_encode()
    encoded = expand_codes(
        pa.ListArray.from_arrays(split.offsets, chunks.indices),
        pa.ListArray.from_arrays(
            sizes_to_offsets(is_word)[tokens.offsets.to_numpy()], words.indices
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), "<u8"
    )
    return hashes, encoded.values.to_numpy(), encoded.offsets.to_numpy()


def _build_windows(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return the padded sliding windows (at least one per text) and per-text window offsets."""
    hashes, word_ids, offsets = _encode_words(texts)
    n_windows = np.maximum(
        (np.diff(offsets) - WINDOW_WORDS - 1) // WINDOW_STRIDE + 2, 1
    )
    starts = offsets[:-1].repeat(n_windows) + WINDOW_STRIDE * concat_ranges(
        0 * n_windows, n_windows
    )
    positions = starts[:, None] + np.arange(WINDOW_WORDS)
    is_word = positions < offsets[1:].repeat(n_windows)[:, None]
    padded = np.full(
        (len(starts), WINDOW_WORDS + PADDING_WORDS), _EMPTY_WORD_HASH, hashes.dtype
    )
    padded[:, :WINDOW_WORDS][is_word] = hashes[word_ids[positions[is_word]]]
    return padded.view(f"V{8 * padded.shape[1]}").ravel().tolist(), sizes_to_offsets(
        n_windows
    )


def _select_toxic_words(examples: DataFrame, toxic_prior: float) -> list[np.ndarray]:
    """Return, per model, the hashes of words associated with toxic texts in its training folds."""

    def is_toxic_word(model_id: int) -> Column:
        n_non_toxic, n_toxic = (
            F.sum(
                F.when(
                    (F.col("fold") != model_id) & (F.col("toxic") == label),
                    F.col("texts"),
                )
            )
            for label in (0, 1)
        )
        n_non_toxic = F.zeroifnull(n_non_toxic)
        toxic_rate = F.least(n_toxic / (n_toxic + n_non_toxic), F.lit(1 - 1e-9))
        llr = n_toxic * F.log(toxic_rate / toxic_prior)
        llr += n_non_toxic * F.log((1 - toxic_rate) / (1 - toxic_prior))
        return ((toxic_rate > (1 + toxic_prior) / 2) & (llr > _MIN_EVIDENCE)).alias(
            f"in{model_id}"
        )

    toxic_words = (
        examples.mapInArrow(
            _count_words, "code long, fold long, toxic long, texts long"
        )
        .groupBy("code")
        .agg(*map(is_toxic_word, _MODEL_IDS))
        .filter(" OR ".join(f"in{model_id}" for model_id in _MODEL_IDS))
        .toArrow()
    )
    return [
        toxic_words["code"].filter(mask).to_numpy().view("<u8")
        for mask in toxic_words.columns[1:]
    ]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies by word, fold and class."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SCORING_BATCH_BYTES):
            examples = batch[row_slice]
            hashes, word_ids, offsets = _encode_words(examples["text"])
            doc_word_pairs = np.unique(
                np.repeat(np.arange(len(examples)), np.diff(offsets)) << 32 | word_ids
            )
            fold_class_ids = (
                2 * examples["fold"].to_numpy() + examples["toxic"].to_numpy()
            )[doc_word_pairs >> 32]
            doc_counts = np.bincount(
                (doc_word_pairs & 0xFFFFFFFF) * 2 * _N_FOLDS + fold_class_ids
            )
            nonzero_bins = np.flatnonzero(doc_counts)
            key_columns = {
                "code": hashes[nonzero_bins // (2 * _N_FOLDS)].view(np.int64),
                "fold": nonzero_bins // 2 % _N_FOLDS,
            }
            yield pa.record_batch(
                key_columns
                | {"toxic": nonzero_bins % 2, "texts": doc_counts[nonzero_bins]}
            )


def _generate_training_samples(
    toxic_words: list[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SCORING_BATCH_BYTES):
            hashes, word_ids, offsets = _encode_words(batch["text"][row_slice])
            labels, folds = (
                batch[name][row_slice].to_pylist() for name in ("toxic", "fold")
            )
            samples = []
            for model_id, toxic_hashes in enumerate(toxic_words):
                is_toxic_word = np.isin(hashes, toxic_hashes)
                for doc_words, is_toxic, fold in zip(
                    np.split(word_ids, offsets[1:-1]), labels, folds
                ):
                    sample_words = (
                        doc_words[is_toxic_word[doc_words]] if is_toxic else doc_words
                    )
                    if fold != model_id and len(sample_words):
                        samples.append(
                            (model_id, is_toxic, hashes[sample_words].tobytes())
                        )
            yield rows_to_batch(samples, _SAMPLES_SCHEMA)


def _train_dictionaries(samples: pa.Table) -> CompressionDictionaries:
    non_toxic, toxic = (
        samples.filter(pc.field("toxic") == label)["codes"].to_pylist()
        for label in (0, 1)
    )
    n_words = len(np.unique(np.frombuffer(b"".join(toxic), "<u8")))
    toxic_bytes = 1024 + _TOXIC_BYTES_PER_WORD * n_words
    return CompressionDictionaries(
        _train_dictionary(toxic, toxic_bytes),
        _train_dictionary(non_toxic, _NON_TOXIC_DICTIONARY_BYTES),
    )


def _train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary of two-word segments, or concatenate the samples if there are too few."""
    if len(samples) < 8:
        return b"".join(samples)
    return zstandard.train_dictionary(
        size, samples, k=16, d=8, split_point=1.0
    ).as_bytes()


def _extract_out_of_fold_features(
    held_out: list[CompressionDictionaries], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    extractors = [
        CompressionFeatureExtractor(dictionaries) for dictionaries in held_out
    ]
    for batch in batches:
        for fold, extractor in enumerate(extractors):
            examples = batch.filter(pc.equal(batch["fold"], fold))
            offsets = sizes_to_offsets(np.full(len(examples), _N_FEATURES))
            features = pa.ListArray.from_arrays(
                offsets, extractor.features(examples["text"]).ravel()
            )
            yield pa.record_batch({"toxic": examples["toxic"], "features": features})


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression by damped Newton steps, with a non-toxic prior."""
    prior = np.zeros(_N_FEATURES)
    prior[0] = -3
    weights = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(_N_FEATURES)
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - (weights - prior)
        )
        weights += step / max(1, 2 * np.abs(step).max())
    return weights.round(6)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), toxicity_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
