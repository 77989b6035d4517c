"""Compute exact similarity link counts within groups of sets, avoiding most pairwise comparisons.

For a threshold of p/q, define a set's *excess* as 2p times its size. Two sets are linked if and
only if 2(p + q) times their overlap is at least the sum of their excesses. Small groups are checked
by brute force. Large groups first have their *core*, the tokens found in most sets, factored out:

1. Replace each set with its symmetric difference from the core, and adjust its excess to preserve
   the link condition.
2. Pairs whose excesses sum to zero or less are linked regardless of overlap. Count these links with
   cumulative sums over the distinct excesses. This resolves tight clusters of near-duplicates.
3. All other links require overlapping differences, so drop tokens unique to one set, then drop sets
   with too few remaining tokens. This resolves documents that only share a template.
4. Deduplicate the sets that are now identical, and regroup the result using prefix filtering.

These steps are all linear. Only groups left with many distinct borderline sets are compared
pairwise, in tiles containing just the differences. Each such group gets about one tile per task, so
the replication factor of each set is constant until a tile would no longer fit in memory.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import combinations_with_replacement, groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesweep.llm.batches import rows_to_batch, iter_rows, slice_by_size
from tablesweep.llm.components import (
    connected_components,
    find_component_roots,
    merge_components,
)
from tablesweep.llm.shingles import overlaps
from tablesweep.operators.joins import lookup_join, get_shuffle_partitions
from tablesweep.sources.scratch import materialize, materialize_with_metric

# Factoring out the core pays off for groups with more sets than this.
SMALL_GROUP_SIZE = 512
# Target number of sets per tile side. Exceeded once a group has one tile per task.
TILE_SETS = 256
# Approximate token limit per tile side, and the number of sets per side compared at once.
TILE_TOKENS = 2**20
CELL_SETS = 1024
_ROWS_PER_BATCH = 50_000

_SET_COLUMNS = ("group", "n_sets", "node", "copies", "excess", "needed")
_LINK_SCHEMA = pa.schema({"a": pa.binary(), "b": pa.binary(), "n_links": pa.int64()})


def count_links(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Count links with Jaccard similarity of at least ``threshold`` within each ``group``.

    Each input row has a binary ``node`` ID, distinct integer ``tokens`` and the number of
    ``copies`` it represents. Summing the output's ``n_links`` by node ``a`` gives the total copies
    of the other sets linked to it. Edges from ``a`` to ``b`` connect linked sets, sometimes through
    synthetic nodes.
    """
    p, q = Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    size = F.size("tokens").cast("long")
    derived_columns = {
        "excess": 2 * p * size,
        # Minimum overlap required for a link.
        "needed": F.floor((p * size + q - 1) / q),
        "parent_size": F.lit(2**62),
    }
    return _find_links_by_overlap(
        materialize(sets_df.withColumns(derived_columns)), p + q
    )


def _find_links_by_overlap(sets_df: DataFrame, weight: int) -> DataFrame:
    """Find links between materialized sets in the same group whose combined excess is positive."""
    n_sets = F.count("*")
    blocks_for_all_tasks = math.sqrt(2 * get_shuffle_partitions(sets_df.sparkSession))
    target_blocks = F.least(n_sets / TILE_SETS, F.lit(blocks_for_all_tasks))
    n_blocks = F.ceil(F.greatest(target_blocks, F.sum(F.size("tokens")) / TILE_TOKENS))
    # A group containing most of its parent has no new core. Factoring a group with a negative
    # excess would double-count the links that require no overlap.
    has_new_core = (2 * n_sets <= F.max("parent_size")) & (F.min("excess") > 0)
    groups_df, n_large_groups = materialize_with_metric(
        sets_df.groupBy("group")
        .agg(
            n_sets.alias("n_sets"),
            F.least(n_blocks, n_sets).alias("n_blocks"),
            (((n_sets > SMALL_GROUP_SIZE) | (n_blocks > 2)) & has_new_core).alias(
                "is_crowded"
            ),
        )
        .filter(F.col("n_sets") > 1),
        F.count_if("is_crowded"),
    )
    links_df = _compare_in_tiles(
        lookup_join(sets_df, groups_df.filter("NOT is_crowded"), "group"), weight
    )
    if not n_large_groups:
        return links_df
    large_group_sets_df = lookup_join(sets_df, groups_df.filter("is_crowded"), "group")
    shared_tokens_df = _find_shared_tokens(large_group_sets_df)
    factored_df = _factor_out_cores(large_group_sets_df, shared_tokens_df, weight)
    enriched_df = lookup_join(
        factored_df, _find_guaranteed_matches(factored_df), ["group", "excess"]
    )
    n_guaranteed = F.col("sure_copies") - F.when(
        F.col("excess") <= 0, F.col("copies")
    ).otherwise(0)
    links_df = links_df.union(
        enriched_df.filter(n_guaranteed > 0).select("node", "hub", n_guaranteed)
    )
    unresolved_df, n_unresolved = materialize_with_metric(
        _find_unresolved_sets(enriched_df, shared_tokens_df, weight), n_sets
    )
    return (
        links_df.union(_link_unresolved_sets(unresolved_df, weight))
        if n_unresolved
        else links_df
    )


def _find_shared_tokens(sets_df: DataFrame) -> DataFrame:
    """Return tokens found in multiple sets of a group, with their set count as ``holders``."""
    return materialize(
        sets_df.select("group", "n_sets", "tokens")
        .mapInArrow(
            _count_sets_per_token, "group binary, n_sets long, token long, holders long"
        )
        .groupBy("group", "n_sets", "token")
        .agg(F.sum("holders").alias("holders"))
        .filter(F.col("holders") > 1)
    )


def _factor_out_cores(
    sets_df: DataFrame, shared_tokens_df: DataFrame, weight: int
) -> DataFrame:
    """Replace each set with its symmetric difference from its group's core.

    The core is at most twice the average set size.
    """
    majority_tokens_df = shared_tokens_df.filter(2 * F.col("holders") > F.col("n_sets"))
    cores_df = materialize(
        majority_tokens_df.groupBy("group").agg(F.collect_list("token").alias("core"))
    )
    core = F.coalesce("core", F.array())
    size = F.size("tokens").cast("long")
    return materialize(
        lookup_join(sets_df, cores_df, "group", "left")
        .withColumn("extra", F.array_except("tokens", core))
        .withColumn("difference", F.concat("extra", F.array_except(core, "tokens")))
        .select(
            *("group", "n_sets", "node", "copies"),
            (F.col("excess") + weight * (F.size("difference") - size)).alias("excess"),
            (F.col("needed") - size + F.size("extra")).alias("needed"),
            F.col("difference").alias("tokens"),
        )
    )


def _find_unresolved_sets(
    sets_df: DataFrame, shared_tokens_df: DataFrame, weight: int
) -> DataFrame:
    """Return factored sets that may have more links, with their shared tokens, rarest first."""
    frequency = F.col("holders")
    min_pair_excess = F.col("excess") + F.col("next_excess")
    has_enough_tokens = F.size("tokens") >= F.col("needed")
    exploded_df = (
        sets_df.filter(min_pair_excess.isNotNull())
        .withColumn(
            "needed", F.greatest("needed", F.ceil(min_pair_excess / (2 * weight)))
        )
        .filter(has_enough_tokens)
        .select(*_SET_COLUMNS, F.explode("tokens").alias("token"))
    )
    diff_frequency = F.least(frequency, F.col("n_sets") - frequency).alias("holders")
    shared_diffs_df = shared_tokens_df.select("group", "token", diff_frequency).filter(
        frequency > 1
    )
    return (
        lookup_join(exploded_df, shared_diffs_df, ["group", "token"])
        .groupBy(*_SET_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct(frequency, "token")))["token"].alias(
                "tokens"
            )
        )
        .filter(has_enough_tokens)
    )


def _find_guaranteed_matches(sets_df: DataFrame) -> DataFrame:
    """Summarize the matches that require no overlap, for each group and excess.

    Return their total copies (``sure_copies``), a representative node (``hub``) and the smallest
    excess that does not guarantee a match (``next_excess``).
    """
    excess, sort_key = F.col("excess"), F.col("at")
    excess_totals_df = sets_df.groupBy("group", excess).agg(
        F.sum("copies").alias("copies"), F.min("node").alias("node")
    )
    candidates_df = excess_totals_df.select(
        "group", excess.alias("at"), "copies", "node"
    )
    probes_df = excess_totals_df.select("group", (-excess).alias("at"), excess)
    group_window = Window.partitionBy("group")
    candidate_excess = F.when(excess.isNull(), sort_key)
    cumulative_window = group_window.orderBy(sort_key)
    higher_key_window = group_window.orderBy(sort_key.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return materialize(
        candidates_df.unionByName(probes_df, allowMissingColumns=True)
        .select(
            "group",
            excess,
            F.sum("copies").over(cumulative_window).alias("sure_copies"),
            F.min_by("node", candidate_excess).over(cumulative_window).alias("hub"),
            F.min(candidate_excess).over(higher_key_window).alias("next_excess"),
        )
        .filter(excess.isNotNull())
    )


def _link_unresolved_sets(sets_df: DataFrame, weight: int) -> DataFrame:
    """Deduplicate factored sets by content hash (``kind``), then regroup and link them."""
    excess, tokens = F.col("excess"), F.col("tokens")
    sets_df = sets_df.withColumn("kind", _make_node_id("group", "excess", "tokens"))
    deduped_df = materialize(
        sets_df.groupBy(F.col("kind").alias("node"), "group", excess, tokens).agg(
            F.sum("copies").alias("copies"),
            F.min("needed").alias("needed"),
            F.max("n_sets").alias("parent_size"),
        )
    )
    # Prefix filter: sets that meet the minimum overlap must share one of their rarest tokens.
    prefix = F.slice(tokens, 1, (F.size(tokens) - F.col("needed") + 1).cast("int"))
    prefix_tokens_df = deduped_df.select(
        "node", "group", F.explode(prefix).alias("token")
    )
    edges_df = prefix_tokens_df.select(
        F.col("node").alias("a"), _make_node_id("group", "token").alias("b")
    )
    regrouped_df = deduped_df.drop("group").join(
        connected_components(edges_df).toDF("node", "group"), "node"
    )
    links_df = materialize(_find_links_by_overlap(materialize(regrouped_df), weight))

    totals_df = deduped_df.select(
        F.col("node").alias("kind"), F.col("copies").alias("of_kind")
    ).join(
        links_df.groupBy(F.col("a").alias("kind")).agg(
            F.sum("n_links").alias("of_other_kinds")
        ),
        "kind",
        "left",
    )
    matches_duplicates = (excess > 0) & (excess <= weight * F.size(tokens).cast("long"))
    n_duplicate_links = F.when(
        matches_duplicates, F.col("of_kind") - F.col("copies")
    ).otherwise(0)
    n_links = n_duplicate_links + F.zeroifnull("of_other_kinds")
    members_df = lookup_join(sets_df, totals_df, "kind").filter(n_links > 0)
    return links_df.union(members_df.select("node", "kind", n_links))


def _make_node_id(*columns: str) -> Column:
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def _count_sets_per_token(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["tokens"].value_lengths().to_numpy()
        for chunk in slice_by_size(sizes, TILE_TOKENS):
            row_indices = np.arange(chunk.start, chunk.stop).repeat(sizes[chunk])
            exploded = pa.table(batch.drop_columns("tokens").take(row_indices))
            exploded = exploded.append_column("token", batch["tokens"][chunk].flatten())
            by_token = exploded.group_by(exploded.schema.names, use_threads=False)
            token_counts = by_token.aggregate([([], "count_all")])
            yield from token_counts.rename_columns(
                {"count_all": "holders"}
            ).to_batches()


def _compare_in_tiles(sets_df: DataFrame, weight: int) -> DataFrame:
    """Compare each set against all ``n_blocks`` blocks of its group (one for a small group)."""
    block = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    other_block = F.col("other")
    tile = F.struct(
        "group",
        F.least(block, other_block).alias("i"),
        F.greatest(block, other_block).alias("j"),
    )
    return (
        sets_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .withColumns({"tile": tile, "is_right": block > other_block})
        .select("tile", "is_right", "node", "copies", "excess", "tokens")
        .repartition(get_shuffle_partitions(sets_df.sparkSession), "tile")
        .sortWithinPartitions("tile", "is_right", "node")
        .mapInArrow(
            partial(_compare_tile_batches, weight), from_arrow_schema(_LINK_SCHEMA)
        )
    )


def _iter_rows_with_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row, tokens in zip(
            iter_rows(batch.drop_columns("tokens")), batch["tokens"]
        ):
            yield *row, tokens.values.to_numpy()


def _compare_tile_batches(
    weight: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    link_rows = []
    for tile, rows in groupby(_iter_rows_with_tokens(batches), itemgetter(0)):
        link_rows += _compare_tile(rows, tile["i"] == tile["j"], weight)
        if len(link_rows) > _ROWS_PER_BATCH:
            yield rows_to_batch(link_rows, _LINK_SCHEMA)
            link_rows = []
    yield rows_to_batch(link_rows, _LINK_SCHEMA)


def _compare_tile(rows: Iterable[tuple], is_diagonal: bool, weight: int) -> list[tuple]:
    """Return one (node, component root, link count) row for each set with links in the tile."""
    _, is_right, nodes, copies, excesses, token_sets = zip(*rows)
    is_right, copies, excesses = map(np.array, (is_right, copies, excesses))
    left_chunks, right_chunks = (
        [side[start : start + CELL_SETS] for start in range(0, len(side), CELL_SETS)]
        for side in (np.flatnonzero(~is_right), np.flatnonzero(is_right))
    )
    cells = (
        combinations_with_replacement(left_chunks, 2)
        if is_diagonal
        else product(left_chunks, right_chunks)
    )
    roots, n_links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    for left_idx, right_idx in cells:
        members = (
            left_idx if left_idx is right_idx else np.concatenate([left_idx, right_idx])
        )
        left = slice(len(left_idx))
        right = slice(-len(right_idx), None)
        overlap = overlaps([token_sets[member] for member in members], left, right)
        pair_excess = np.add.outer(excesses[left_idx], excesses[right_idx])
        adjacency = np.zeros((len(members), len(members)), bool)
        adjacency[left, right] = (pair_excess > 0) & (
            np.int64(2 * weight) * overlap >= pair_excess
        )
        adjacency[right, left] = adjacency[left, right].T
        np.fill_diagonal(adjacency, False)
        n_links[members] += np.einsum("ij,j->i", adjacency, copies[members])
        roots = merge_components(
            roots, members, members[find_component_roots(adjacency)]
        )
    return [(a, nodes[b], n) for a, b, n in zip(nodes, roots, n_links.tolist()) if n]
