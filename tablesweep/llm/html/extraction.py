"""Train the DOM node classifier and decode its scores into each page's main text."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesweep.llm.batches import (
    rows_to_batch,
    slice_by_bytes,
    sizes_to_offsets,
    iter_rows,
)
from tablesweep.llm.corpus import bounded_sample, read_table, text_or_empty
from tablesweep.llm.html.boosting import BoostedTrees, fit_trees
from tablesweep.llm.html.dom import Page, join_block_text, parse_page
from tablesweep.llm.html.features import extract_node_features
from tablesweep.llm.html.layouts import generate_synthetic_pages
from tablesweep.llm.html.names import (
    fit_token_scores,
    extract_name_features,
    out_of_fold_features,
    outline_of,
)

MAX_TRAINING_PAGES = 1_500
_PARSE_SLICE_BYTES = 2**20
_OUTLINE_TYPE = pa.list_(
    pa.struct({"parent": pa.int32(), "tokens": pa.list_(pa.int32())})
)
_EXAMPLE_SCHEMA = pa.schema(
    {"features": pa.binary(), "labels": pa.binary(), "outline": _OUTLINE_TYPE}
)


@dataclass(frozen=True)
class Extractor:
    """A node classifier over structural and attribute features, with token scores in ``leans``."""

    trees: BoostedTrees
    leans: Mapping[int, float]

    def log_odds(self, pages: Sequence[Page]) -> np.ndarray:
        """Predict the log-odds that each node in ``pages`` contains main text."""
        name_features = extract_name_features(map(outline_of, pages), self.leans)
        return self.trees.log_odds(
            np.hstack([extract_node_features(pages), name_features])
        )


def fit_extractor(
    labeled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    n_trees: int = 50,
    depth: int = 7,
) -> Extractor:
    """Train an extractor on pages with ``html`` and the expected ``text``, one block per line.

    Samples at most ``max_pages`` pages by hash. Pages without any text contribute no training
    examples. Raises ``ValueError`` if no page has text.
    """
    pages_df = labeled_df.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    sample_df = bounded_sample(pages_df, "html", max_pages).repartition(8)
    examples = sorted(
        sample_df.mapInArrow(
            _build_training_examples, from_arrow_schema(_EXAMPLE_SCHEMA)
        ).collect()
    )
    labels = np.frombuffer(b"".join(example.labels for example in examples), bool)
    if not len(labels):
        raise ValueError("no labeled page has any text")
    node_features = np.frombuffer(
        b"".join(example.features for example in examples), np.float32
    )
    labeled_outlines = [(example.outline, example.labels) for example in examples]
    features = np.hstack(
        [node_features.reshape(len(labels), -1), out_of_fold_features(labeled_outlines)]
    )
    return Extractor(
        fit_trees(features, labels, n_trees, depth), fit_token_scores(labeled_outlines)
    )


def _build_training_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for html, text in iter_rows(batch):
            page = parse_page(html)
            label_cumsum = sizes_to_offsets(
                np.fromiter(_label_blocks(page, text), bool)
            )
            labels = bytes(
                bool(label_cumsum[node.end] > label_cumsum[node.first])
                for node in page.nodes
            )
            examples.append(
                (extract_node_features([page]).tobytes(), labels, outline_of(page))
            )
        yield rows_to_batch(examples, _EXAMPLE_SCHEMA)


def _label_blocks(page: Page, text: str) -> Iterator[bool]:
    """Yield whether each block belongs to a line of ``text``, which may omit inline elements."""
    target_lines = dict.fromkeys(text.split("\n"))
    line_starts = [
        index for index, block in enumerate(page.blocks) if block.gap == "\n"
    ]
    for start, end in pairwise([*line_starts, len(page.blocks)]):
        blocks = page.blocks[start:end]
        is_full_match = join_block_text(blocks, repeat(True)) in target_lines
        labels = [is_full_match] * len(blocks)
        for line in () if is_full_match or len(blocks) == 1 else target_lines:
            match_mask = [block.text in line for block in blocks]
            if line and join_block_text(blocks, match_mask) == line:
                labels = match_mask
        yield from labels


def extract_main_text(pages_df: DataFrame, model: Extractor) -> DataFrame:
    """Add a ``text`` column holding the main content of ``html``, with boilerplate removed.

    Character references are decoded, whitespace within a block (including ``<br>``) is collapsed
    to one space, and blocks are joined with newlines in document order.

    Each row is parsed independently and in full, regardless of length or nesting depth, with no
    shuffle. Malformed markup is tolerated. Null or empty HTML and pages without an article produce
    an empty string. An existing ``text`` column is overwritten and all other columns are preserved.
    Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        texts = []
        for chunk in slice_by_bytes(html_batch, _PARSE_SLICE_BYTES):
            pages = [parse_page(html) for html in html_batch[chunk].to_pylist()]
            node_offsets = sizes_to_offsets(
                np.array([len(page.nodes) for page in pages])
            )
            texts += map(
                decode, pages, np.split(model.log_odds(pages), node_offsets[1:])
            )
        return pa.array(texts, pa.string())

    return pages_df.withColumn("text", extract_text_udf(text_or_empty("html")))


def decode(page: Page, log_odds: np.ndarray) -> str:
    """Return the text of the most likely set of nodes in which every node's parent is also kept.

    A bottom-up pass scores each node as its own log-odds plus its children's positive scores. A
    top-down pass then keeps each node whose score is positive and whose parent is kept.
    """
    subtree_scores = log_odds.tolist()
    for index in range(len(subtree_scores) - 1, 0, -1):
        subtree_scores[page.nodes[index].parent] += max(subtree_scores[index], 0)
    keep_mask = []
    for node, score in zip(page.nodes, subtree_scores):
        keep_mask.append(score > 0 and (node.parent < 0 or keep_mask[node.parent]))
    return join_block_text(
        page.blocks, (keep_mask[block.node] for block in page.blocks)
    )


def run_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on synthetic pages, then return each input page's main text and character count."""
    model = fit_extractor(generate_synthetic_pages(spark, MAX_TRAINING_PAGES))
    return extract_main_text(read_table(spark, data_dir, "pages"), model).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
