"""Find near-duplicate documents with a Chosen Path similarity join on word n-gram sets.

1. Each text is sketched map-side, and texts with identical shingle sets collapse into one *node*.
2. ``chosen_paths`` generates candidate edges between nodes that may be similar. It runs enough
   repetitions to reach the target recall for a pair at the threshold.
3. Each connected component of the candidate graph forms a group. Only these nodes' texts are read
   again, and ``link_counts`` computes exact link counts within each group from the shingle hashes.

No step emits the full set of similar pairs, and each text is shuffled at most once.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesweep.llm.batches import rows_to_batch, slice_by_bytes, mix_hashes
from tablesweep.llm.chosen_paths import (
    SKETCH_SAMPLES,
    SKETCH_TYPE,
    find_candidate_edges,
)
from tablesweep.llm.components import connected_components
from tablesweep.llm.corpus import read_table, text_or_empty
from tablesweep.llm.link_counts import count_links
from tablesweep.llm.shingles import minhash_shingles, build_shingle_sets
from tablesweep.operators.joins import lookup_join, merge_join
from tablesweep.sources.scratch import materialize, materialize_with_metric

# Bytes of text to shingle per chunk.
_SHINGLE_SLICE_BYTES = 4 * 2**20

# Composite key of id and row hash. The hash distinguishes rows with duplicate or null ids.
_ROW_KEY = ["id", "tag"]
_SKETCH_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "tag": pa.int64(), "node": pa.binary()}
    | {"paths": pa.list_(pa.int64()), "sketch": pa.binary()}
)


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking ``n_words``-gram sets with Jaccard similarity of at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold. It is higher for more
    similar pairs.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999

    def __post_init__(self) -> None:
        if (
            self.n_words < 1
            or not 0.5 <= self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "need n_words >= 1, 0.5 <= threshold <= 1 and 0 < recall < 1"
            )

    @property
    def branches(self) -> int:
        """Shingles to sample per split, so that a similar pair shares more than one on average."""
        return math.ceil(1.5 / self.threshold)

    @property
    def runs(self) -> int:
        """Number of repetitions needed to reach ``recall`` at any split depth."""
        miss_probability = 0.0
        for _ in range(200):
            miss_probability = (
                1 - self.threshold * (1 - miss_probability)
            ) ** self.branches
        n_runs = 1
        while miss_probability**n_runs > (1 - self.recall) / 2:
            n_runs += 1
        return n_runs

    @property
    def reach(self) -> int:
        """Maximum Hamming distance between a similar pair's sketches, at the target recall."""
        z_score = NormalDist().inv_cdf((1 + self.recall) / 2)
        mean_distance = SKETCH_SAMPLES * (1 - self.threshold)
        return (
            math.ceil(
                mean_distance + z_score * math.sqrt(mean_distance * self.threshold)
            )
            + 1
        )


def jaccard_join(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the cluster and link count of each row in ``docs_df`` (integer ``doc_id``, ``text``).

    ``n_links`` is the number of other similar rows, including exact duplicates. ``class_id`` is the
    smallest ``doc_id`` in the row's connected component. Links are verified on full shingle sets.

    Tokenization splits on whitespace and is case-sensitive. A text shorter than one n-gram matches
    only texts with the same words, and null or blank texts match nothing. Repeated rows count as
    exact duplicates. A row with a null id is linked normally but never supplies the cluster id.
    Texts are never truncated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _cluster_documents(docs_df, settings).select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each :func:`jaccard_join` cluster.

    Rows with the same id and text are reduced to one. All columns are preserved.
    """
    row_counts_df = (
        _cluster_documents(docs_df, settings)
        .groupBy(_id_or_zero("doc_id"), "tag", "is_first")
        .count()
    )
    duplicates_df, n_repeated = materialize_with_metric(
        row_counts_df.filter("NOT is_first OR count > 1"), F.count_if("is_first")
    )
    keyed_df = docs_df.select(
        _id_or_zero("doc_id"), _row_hash(), F.struct("*").alias("row")
    )
    deduped_df = merge_join(keyed_df, duplicates_df, _ROW_KEY, "left_anti")
    if n_repeated:
        repeated_df = lookup_join(
            keyed_df, duplicates_df.filter("is_first"), _ROW_KEY, "left_semi"
        )
        deduped_df = deduped_df.union(repeated_df.dropDuplicates(_ROW_KEY))
    return deduped_df.select("row.*")


def _id_or_zero(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(0)).alias("id")


def _row_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty()).alias("tag")


def _cluster_documents(docs_df: DataFrame, settings: JoinSettings) -> DataFrame:
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), _row_hash(), text_or_empty().alias("text")
    )
    sketches_df = materialize(
        texts_df.mapInArrow(
            partial(_compute_sketches, settings), from_arrow_schema(_SKETCH_SCHEMA)
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "tag")
    nodes_df = materialize(
        sketches_df.filter(F.col("node").isNotNull())
        .groupBy("node", "paths", "sketch")
        .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
    )
    groups_df = connected_components(
        find_candidate_edges(nodes_df, settings.branches, settings.reach)
    )
    shingles_df = _with_shingles(
        nodes_df.join(groups_df.toDF("node", "group"), "node"),
        texts_df,
        settings.n_words,
    )
    links_df = materialize(count_links(shingles_df, settings.threshold))

    linked_nodes_df = materialize(
        nodes_df.join(connected_components(links_df), "node", "left")
        .join(
            links_df.groupBy(F.col("a").alias("node")).agg(F.sum("n_links")),
            "node",
            "left",
        )
        .select(
            "node",
            "first",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("sum(n_links)", F.lit(0)) + F.col("copies") - 1).alias(
                "n_links"
            ),
        )
        .filter(F.col("n_links") > 0)
    )
    representatives_df = linked_nodes_df.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    clusters_df = materialize(
        lookup_join(linked_nodes_df.drop("first"), representatives_df, "root").drop(
            "root"
        )
    )
    return lookup_join(
        sketches_df.drop("paths", "sketch"), clusters_df, "node", "left"
    ).select(
        "doc_id",
        "tag",
        F.coalesce("leader.doc_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("leader.tag") == F.col("tag"), F.lit(True)).alias("is_first"),
    )


def _compute_sketches(
    settings: JoinSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's shingle set digest, initial bucket per path, and MinHash sketch."""
    n_paths = settings.runs * settings.branches
    rng = np.random.default_rng(0)
    hash_seeds = rng.integers(2**32, size=n_paths + SKETCH_SAMPLES, dtype=np.uint32) | 1

    def sketch_shingles(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return None, None, None
        minhashes = minhash_shingles(shingles, hash_seeds)
        paths = mix_hashes(minhashes[:n_paths] + hash_seeds[:n_paths]).view(np.int64)
        sketch = minhashes[n_paths:].astype(SKETCH_TYPE).tobytes()
        return xxhash.xxh3_128_digest(shingles), paths, sketch

    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _SHINGLE_SLICE_BYTES):
            doc_ids, row_hashes, texts = batch[chunk].columns
            keys = zip(doc_ids.to_pylist(), row_hashes.to_pylist())
            shingle_sets = build_shingle_sets(texts, settings.n_words)
            yield rows_to_batch(
                [
                    (*key, *sketch_shingles(shingles))
                    for key, shingles in zip(keys, shingle_sets)
                ],
                _SKETCH_SCHEMA,
            )


def _with_shingles(nodes_df: DataFrame, texts_df: DataFrame, n_words: int) -> DataFrame:
    """Join each node to the text of its ``first`` row and return its shingle hashes as ``tokens``."""

    @F.arrow_udf("array<long>")
    def hash_shingles_udf(batch: pa.Array) -> pa.Array:
        shingled_chunks = (
            build_shingle_sets(batch[chunk], n_words)
            for chunk in slice_by_bytes(batch, _SHINGLE_SLICE_BYTES)
        )
        signed_hashes = (
            shingles.view(np.int64)
            for shingle_sets in shingled_chunks
            for shingles in shingle_sets
        )
        return pa.array(signed_hashes, pa.list_(pa.int64()))

    columns = ["group", "node", "copies"]
    node_keys_df = nodes_df.select(_id_or_zero("first.doc_id"), "first.tag", *columns)
    joined_df = merge_join(
        texts_df.select(_id_or_zero("doc_id"), "tag", "text"), node_keys_df, _ROW_KEY
    )
    return joined_df.dropDuplicates(_ROW_KEY).select(
        *columns, hash_shingles_udf("text").alias("tokens")
    )


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using 5-word shingles and a 0.8 threshold."""
    return jaccard_join(read_table(spark, data_dir, "documents"))
