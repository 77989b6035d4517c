"""Select the documents most similar to a target corpus using importance resampling.

Follows Xie, Santurkar, Ma and Liang (2023). Word n-grams are hashed into buckets, each bucket gets
the log ratio of its relative frequencies in the target and the corpus, and a document's *weight* is
the mean log ratio of its n-grams. Adding Gumbel noise and taking the top scores then samples
without replacement. Log ratios, weights and scores are fixed-point: scaled by 1000 and floored.

To extract n-grams, separators are collapsed to single spaces. An overlapped regex scan then matches
once per word, between lookarounds for spaces, with one capture group per n-gram length. This is the
expensive step, so it runs once and the bucket ids are materialized at two bytes each. Only bucket
counts and one small row per document are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.llm.batches import (
    slice_by_bytes,
    get_bytes_and_offsets,
    sizes_to_offsets,
)
from tablesweep.llm.corpus import read_table, text_or_empty
from tablesweep.operators.joins import lookup_join, get_shuffle_partitions
from tablesweep.sources.scratch import materialize

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0x20 for b in range(256)
).lower()
_BUCKET_TYPE = np.dtype("<u2")
_FIXED_POINT_SCALE = 1000
# Chunk size in bytes for processing texts or bucket ids.
_SLICE_BYTES = 2 * 2**20
# monotonically_increasing_id stores the row index in this many low bits and the partition id above.
_POSITION_BITS = 33


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Feature hasher that maps n-grams of 1 to ``max_words`` words to ``crc32(ngram) % n_buckets``.

    Words consist of lowercased ASCII letters, digits and any non-ASCII characters.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= 2**16:
            raise ValueError("need max_words >= 1 and 1 <= n_buckets <= 65536")

    def scan(self, text: bytes) -> tuple[int, bytes]:
        """Return the word count of ``text`` and the packed bucket ids of its n-grams."""
        normalized = regex.sub(
            b"  +", b" ", b" %b " % text.translate(_BYTE_NORMALIZATION_TABLE)
        )
        matches = self._pattern.finditer(normalized, overlapped=True)
        ngrams = chain.from_iterable(map(regex.Match.groups, matches))
        hashes = np.fromiter(map(crc32, ngrams), np.uint32).reshape(-1, self.max_words)
        n_words = len(hashes)
        # Capture groups are ordered longest first. Drop the incomplete n-grams at the end of the text.
        valid_hashes = [
            hashes[: max(n_words - n + 1, 0), -n] for n in range(1, self.max_words + 1)
        ]
        return (
            n_words,
            (np.concatenate(valid_hashes) % self.n_buckets)
            .astype(_BUCKET_TYPE)
            .tobytes(),
        )

    @cached_property
    def _pattern(self) -> "regex.Pattern":
        groups = b"([^ ]+)"
        for _ in range(1, self.max_words):
            groups = b"(%b(?: [^ ]+)?)" % groups
        return regex.compile(b"(?<= )%b(?= )" % groups)


def compute_importance_weights(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and the importance ``weight`` of each document.

    Both distributions are estimated from the full ``text`` of every row with add-one smoothing, so
    an empty target is uniform. A text that is null or has no words has no features and weight 0.
    Texts may be of any length, duplicate rows are all counted, and other columns are ignored.
    """
    featurized = materialize(_extract_features(docs, features, "doc_id"))
    doc_counts, target_counts = (
        _count_buckets(df, features)
        for df in (featurized, _extract_features(target, features))
    )
    doc_total, target_total = (
        float(c.sum() + features.n_buckets) for c in (doc_counts, target_counts)
    )
    ratios = (target_counts + 1.0) * doc_total / ((doc_counts + 1.0) * target_total)
    log_ratios = np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    )

    @F.arrow_udf("long")
    def compute_weight(buckets: pa.Array) -> pa.Array:
        means = [
            _mean_log_ratios(buckets[chunk], log_ratios)
            for chunk in slice_by_bytes(buckets, _SLICE_BYTES)
        ]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *means]))

    n_features = (
        (F.length("buckets") / _BUCKET_TYPE.itemsize).cast("long").alias("n_features")
    )
    return featurized.select(
        "doc_id", "n_words", n_features, compute_weight("buckets").alias("weight")
    )


def sample_by_weight(
    weighted: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """Add a ``score`` and a sample ``rank`` to the output of :func:`compute_importance_weights`.

    Samples ``percent`` percent of the rows with at least ``min_words``, rounded down. The noise in
    a score depends only on ``seed`` and the id, with a null id hashed as an empty string. Ranks are
    consecutive from 1, ordered by descending score, then by id with nulls last. Ties get successive
    ranks, and unsampled rows have a null rank. Empty input gives empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    hash_key = F.concat(F.lit(f"{seed}:"), text_or_empty("doc_id"))
    uniform = (
        F.conv(F.substring(F.sha2(hash_key, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    score = F.col("weight") + F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))
    columns = ["doc_id", "n_words", "n_features", "weight"]
    scored = materialize(weighted.select(*columns, score.alias("score")))

    is_eligible = F.col("n_words") >= min_words
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_words")]
    ranked, n_eligible = _with_global_rank(scored.filter(is_eligible), order)
    rank = F.when(F.col("rank") <= percent * n_eligible // 100, F.col("rank"))
    return ranked.withColumn("rank", rank).unionByName(
        scored.filter(~is_eligible), allowMissingColumns=True
    )


def filter_sampled_docs(docs: DataFrame, sampled: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows whose ``doc_id`` is not null and has a rank in ``sampled``."""
    ids = materialize(
        sampled.filter(F.col("rank").isNotNull()).select("doc_id").distinct()
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(rows, ids, "doc_id", "left_semi").select("row.*")


def _extract_features(
    df: DataFrame, features: HashedNgramFeatures, *columns: str
) -> DataFrame:
    @F.arrow_udf("struct<n_words: long, buckets: binary>")
    def scan(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"n_words": pa.int64(), "buckets": pa.binary()})
        chunks = (
            texts[chunk].to_pylist() for chunk in slice_by_bytes(texts, _SLICE_BYTES)
        )
        results = [pa.array(map(features.scan, chunk), result_type) for chunk in chunks]
        return pa.concat_arrays([pa.array([], result_type), *results])

    # Mark the UDF as nondeterministic so that Spark does not evaluate it once per struct field.
    feature_struct = scan.asNondeterministic()(text_or_empty().cast("binary"))
    return df.select(*columns, feature_struct.alias("scanned")).select(
        *columns, "scanned.*"
    )


def _count_buckets(featurized: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    count_partition = partial(_count_partition_buckets, features.n_buckets)
    partial_counts = featurized.select("buckets").mapInArrow(
        count_partition, "bucket long, times long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("times").alias("times")).toArrow()
    )
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["times"].to_numpy()
    return counts


def _count_partition_buckets(
    n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets, np.int64)
    for batch in batches:
        for chunk in slice_by_bytes(batch["buckets"], _SLICE_BYTES):
            data, _ = get_bytes_and_offsets(batch["buckets"][chunk])
            counts += np.bincount(data.view(_BUCKET_TYPE), minlength=n_buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "times": counts[nonempty_buckets]}
    )


def _mean_log_ratios(buckets: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(buckets)
    offsets = offsets // _BUCKET_TYPE.itemsize
    return np.diff(
        sizes_to_offsets(log_ratios[data.view(_BUCKET_TYPE)])[offsets]
    ) // np.maximum(np.diff(offsets), 1)


def _with_global_rank(df: DataFrame, order: list[Column]) -> tuple[DataFrame, int]:
    """Rank a materialized ``df`` from 1 by ``order`` and return it with its row count.

    To avoid a single-partition sort, each task sorts and numbers one range partition, and its row
    numbers are offset by the sizes of the preceding partitions.
    """
    # A unique id breaks ties, so that any number of equal rows can be spread across partitions.
    with_ids = df.withColumn("place", F.monotonically_increasing_id())
    sorted_df = materialize(
        with_ids.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *order, "place"
        )
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", _POSITION_BITS).cast("int")
    row_index = F.col("place") % 2**_POSITION_BITS
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    offset = F.from_json(F.lit(str(offsets)), "array<long>")[partition_id]
    return (
        sorted_df.select(*df.columns, (offset + row_index + 1).alias("rank")),
        offsets[-1],
    )


def run_importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark and rank the 25% that are sampled."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sampled = sample_by_weight(compute_importance_weights(docs, target))
    return sampled.select(
        F.col("doc_id").cast("long"), "n_features", "weight", "score", "rank"
    )
