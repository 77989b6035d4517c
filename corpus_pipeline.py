"""Pipeline that converts raw documents into packed training sequences.

Every stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns, including any extra ones. Null texts pass through
as null and are packed as empty, texts are never truncated, and empty input produces empty output.
Stages that modify the text update ``n_chars``, if the column exists, to the new length as a long.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.llm import jaccard_join, packing, repeats, secret_scan, toxicity
from tablesweep.llm.corpus import read_table
from tablesweep.llm.words import get_tokenizer_path
from tablesweep.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Rows are scored independently."""
    labels = read_table(spark, sf_dir, "labels").filter(~toxicity.is_held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows and exact or near duplicates, keeping the smallest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or more than 50 words.

    Documents that contain nothing else are dropped. Passages under 200 bytes are kept regardless of
    word count. A removed span that overlaps a secret is extended to cover it, because the next
    stage would not detect the remaining fragment.
    """
    return _with_char_count(
        repeats.remove_repeated_passages(docs, widen=secret_scan.widen_over_secrets)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped."""
    model = secret_scan.fit_secret_model(secret_scan.bootstrap_samples(docs))
    return _with_char_count(secret_scan.redact_secrets(docs, model))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per document chunk."""
    return packing.pack_documents(docs, get_tokenizer_path("byte_bpe_50k.json"))


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
