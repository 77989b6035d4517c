"""Exact substring deduplication of a corpus using run-length indexes.

A *window* is a substring of exactly the minimum repeat length. The corpus is too large to index in
one task, so windows are partitioned into small shards such that equal windows are co-located:

1. A window's *core* is a content-defined substring, so equal windows have equal cores and adjacent
   windows usually share one. Windows whose core occurs only once are filtered out.
2. The remaining windows are extracted as *passages* and shuffled by their core's partition key,
   ``home``. Cores shared by the same few texts get the same key to avoid fragmenting passages.
3. Passages are grouped by key and packed into shards. Each shard is indexed, its passages are
   streamed through the index, and positions whose matching statistic reaches the window length
   are marked.

A skewed key, as when a third of all texts quote one passage in different contexts, is searched
recursively with longer cores. Hashes only partition the windows; the index verifies the matches.

One search can cover several lengths, since equal longer substrings begin with equal windows. A
passage then has a *tail*: lookahead bytes that matches may extend into but cannot start in.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesweep.llm.batches import (
    rows_to_batch,
    mix_hashes,
    iter_rows,
    find_run_starts,
    iter_sorted_groups,
)
from tablesweep.llm.corpus import let, read_table, text_or_empty
from tablesweep.llm.run_length_index import RunLengthIndex
from tablesweep.operators.joins import lookup_join, merge_join, get_shuffle_partitions
from tablesweep.sources.scratch import materialize, materialize_with_metric

MIN_REPEAT_BYTES = 400
# Passages of over 50 words are often under MIN_REPEAT_BYTES, but in prose rarely under half of it.
MIN_PASSAGE_WORDS = 51
MIN_MATCH_BYTES = 200
# Shards are flushed at SHARD_BYTES, and partition keys are split above MAX_HOME_BYTES.
# Indexing takes 100 times the input size in memory.
SHARD_BYTES = 2**19
MAX_HOME_BYTES = 2**20
# Maximum windows per passage, and maximum occurrences for a core to share its neighbors' key.
_PASSAGE_WINDOWS = 2048
_MAX_RARE_OCCURRENCES = 64
# Long texts are hashed in chunks of this many windows.
_WINDOWS_PER_HASH_BATCH = 2**15

# Texts are keyed by id and checksum. The checksum distinguishes rows with duplicate or null ids.
_TEXT_KEY = ["id", "tag"]
_TEXT_KEY_FIELDS = {"id": pa.int64(), "tag": pa.int64()}
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
# A span's level is the index of its match length in the list of lengths being searched.
_LEVEL_FIELDS = _TEXT_KEY_FIELDS | _SPAN_FIELDS | {"level": pa.int32()}
_SPAN_SCHEMA = pa.schema(_LEVEL_FIELDS)
_WINDOW_RUN_SCHEMA = pa.schema(
    _TEXT_KEY_FIELDS | _SPAN_FIELDS | {"core": pa.int64(), "times": pa.int32()}
)
_PASSAGE_FIELDS = {
    "home": pa.int64(),
    "digest": pa.int64(),
    "data": pa.binary(),
    "tail": pa.int32(),
}
_PASSAGE_SCHEMA = pa.schema(_LEVEL_FIELDS | _PASSAGE_FIELDS | {"copies": pa.int32()})


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    passage_words: int | None = None,
    match_bytes: int = MIN_MATCH_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    ``docs`` must have an integer ``doc_id`` and a ``text`` column, read as UTF-8. All occurrences
    are removed, whether in one text or several. They may overlap but never cross text boundaries.
    Adds these columns:

    - ``repeated_spans``: the maximal removed spans, as half-open byte ranges ``[start, end)``;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remainder as valid text, keeping any character that a span would split.

    If ``passage_words`` is set, the same search also adds ``passage_spans``: the spans that
    :func:`remove_repeated_passages` would remove with that word count and ``match_bytes``. This
    does not affect the columns above.

    Null text is treated as empty, and texts may be of any length. Every row counts as an occurrence
    regardless of its id, so duplicate rows lose their text if it is long enough. Empty input gives
    empty output.
    """
    if passage_words is None:
        lengths, row = [min_bytes], F.col("row")
    else:
        lengths = [min(match_bytes, min_bytes), min_bytes]
        passage_spans = _filter_long_spans(
            F.col("row.text"), F.col("spans")[0], min_bytes, passage_words
        )
        row = F.col("row").withField("passage_spans", passage_spans)
    row = row.withField("repeated_spans", F.element_at("spans", -1))
    rows = _with_repeated_spans(docs, lengths).select(row.alias("row"))
    spans = F.col("repeated_spans")
    data = text_or_empty().cast("binary")
    return rows.select("row.*").withColumns(
        {
            "kept_bytes": _remove_spans(data, spans, whole_characters=False).cast(
                "binary"
            ),
            "kept_text": _remove_spans(data, spans, whole_characters=True),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    min_words: int = MIN_PASSAGE_WORDS,
    match_bytes: int = MIN_MATCH_BYTES,
    widen: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Remove repeated passages of at least ``min_bytes`` or ``min_words`` from each ``text``.

    A passage is a maximal span that :func:`remove_repeats` finds with substrings of
    ``match_bytes``, so it is at least that long. Words are separated by whitespace, and characters
    are never split. The optional ``widen`` callback receives a text and the byte spans of its
    passages, and may return wider spans to remove.

    Rows whose entire text is removed are dropped. Rows without a repeated passage, including null
    or empty ones, and all other columns are unchanged. Empty input gives empty output.
    """
    has_spans = F.size("spans") > 0
    remaining = _remove_spans(
        F.col("row.text").cast("binary"), F.col("spans"), whole_characters=True
    )
    text = F.when(has_spans, remaining).otherwise(F.col("row.text"))
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.octet_length("row.text").alias("end"))
    )
    passage_spans = _filter_long_spans(
        F.col("row.text"), F.col("spans")[0], min_bytes, min_words
    )
    annotated = _with_repeated_spans(docs, [min(match_bytes, min_bytes)]).withColumn(
        "spans", passage_spans
    )
    if widen:
        widened = widen(F.when(has_spans, F.col("row.text")), F.col("spans"))
        annotated = annotated.withColumn("spans", widened)
    return (
        annotated.filter(F.col("spans") != full_span)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _filter_long_spans(
    text: Column, spans: Column, min_bytes: int, min_words: int
) -> Column:
    """Keep the ``spans`` of ``text`` that have at least ``min_bytes`` or ``min_words``."""

    def is_long(data: Column, span: Column) -> Column:
        size = span["end"] - span["start"]
        passage = F.substring(data, span["start"] + 1, size).cast("string")
        return (size >= min_bytes) | (
            F.regexp_count(passage, F.lit(r"\S+")) >= min_words
        )

    return let(
        text.cast("binary"),
        lambda data: F.filter(spans, lambda span: is_long(data, span)),
    )


def _with_repeated_spans(docs: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return each document as a ``row`` struct with its repeated ``spans`` per length (ascending)."""
    min_bytes = lengths[0]
    if min_bytes < 24:
        raise ValueError("min_bytes must be at least 24")
    data = text_or_empty().cast("binary")
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64(data).alias("tag"),
        F.struct("*").alias("row"),
    )
    texts = keyed.select(
        *_TEXT_KEY, text_or_empty("row.text").cast("binary").alias("data")
    )
    max_slack = min_bytes - _anchor_bytes(min_bytes) + 1
    slacks = [max_slack, *(slack for slack in (32, 4, 1) if slack < max_slack)]
    spans = _find_repeated_spans(texts.withColumn("tail", F.lit(0)), lengths, slacks)
    return merge_join(
        keyed, _group_spans_by_text(spans, len(lengths)), _TEXT_KEY, "left"
    ).select(
        "row",
        F.coalesce("spans", F.array_repeat(F.array(), len(lengths))).alias("spans"),
    )


def _group_spans_by_text(spans: DataFrame, n_levels: int) -> DataFrame:
    levels = (
        F.when(F.col("level") == n, F.struct("start", "end")) for n in range(n_levels)
    )
    merged = F.array(*(_merge_spans(F.collect_set(level)) for level in levels))
    return materialize(spans.groupBy(*_TEXT_KEY).agg(merged.alias("spans")))


def _find_repeated_spans(
    texts: DataFrame, lengths: Sequence[int], slacks: list[int]
) -> DataFrame:
    """Find possibly overlapping spans covering the repeated substrings of ``texts`` at each length."""
    candidates = materialize(_extract_candidate_passages(texts, lengths, slacks[0]))
    is_passage = F.col("home").isNotNull()
    passages = candidates.filter(is_passage).select(*_PASSAGE_FIELDS, "copies")
    size = (F.col("end") - F.col("start")).alias("size")
    sizes = candidates.filter(is_passage).select("home", "digest", size).distinct()
    skewed_keys, n_skewed_keys = materialize_with_metric(
        sizes.groupBy("home").sum("size").filter(F.col("sum(size)") > MAX_HOME_BYTES),
        F.count("*"),
    )
    if n_skewed_keys and slacks[1:]:
        skewed_passages = materialize(
            _deduplicate_passages(
                lookup_join(passages, skewed_keys, "home", "left_semi")
            )
        ).toDF(*_TEXT_KEY, "data", "tail", "copies")
        spans = _search_shards(
            lookup_join(passages, skewed_keys, "home", "left_anti"), lengths
        )
        spans = spans.union(
            _find_repeated_spans(skewed_passages.drop("copies"), lengths, slacks[1:])
        )
        for level, length in enumerate(lengths):
            end = F.length("data") - F.greatest(
                F.col("tail") - (length - lengths[0]), F.lit(0)
            )
            duplicates = skewed_passages.filter(
                (F.col("copies") > 1) & (F.length("data") >= length)
            )
            spans = spans.union(
                duplicates.select(*_TEXT_KEY, F.lit(0), end, F.lit(level))
            )
    else:
        spans = _search_shards(passages, lengths)

    offset = F.col("offset")
    locations = candidates.filter(F.col("copies") == 1).withColumnRenamed(
        "start", "offset"
    )
    by_passage = _group_spans_by_text(spans, len(lengths)).toDF(
        "home", "digest", "spans"
    )
    matched = (
        lookup_join(
            locations.select(*_TEXT_KEY, offset, "home", "digest"),
            by_passage,
            ["home", "digest"],
        )
        .select(*_TEXT_KEY, offset, F.posexplode("spans").alias("level", "spans"))
        .select(*_TEXT_KEY, offset, "level", F.inline("spans"))
        .select(*_TEXT_KEY, offset + F.col("start"), offset + F.col("end"), "level")
    )
    return candidates.filter(~is_passage).select(_SPAN_SCHEMA.names).union(matched)


def _extract_candidate_passages(
    texts: DataFrame, lengths: Sequence[int], slack: int
) -> DataFrame:
    """Extract the passages whose cores occur more than once, each with its partition key."""
    list_runs = partial(_list_window_runs, lengths[0], slack)
    window_runs = materialize(
        texts.mapInArrow(list_runs, from_arrow_schema(_WINDOW_RUN_SCHEMA))
    )
    locality_key = F.xxhash64(
        *_TEXT_KEY, F.floor(F.col("start") / (2 * _PASSAGE_WINDOWS))
    )
    partition_key = F.when(
        F.sum("times") <= _MAX_RARE_OCCURRENCES, F.min(locality_key)
    ).otherwise(F.col("core"))
    repeated_cores = (
        window_runs.groupBy("core")
        .agg(partition_key.alias("home"), F.sum("times").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select("core", "home")
    )
    candidate_runs = (
        lookup_join(window_runs.drop("times"), repeated_cores, "core")
        .groupBy(*_TEXT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.array("start", "end", "home"))).alias(
                "stretches"
            )
        )
    )
    return merge_join(texts, candidate_runs, _TEXT_KEY).mapInArrow(
        partial(_extract_passages, lengths), from_arrow_schema(_PASSAGE_SCHEMA)
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate passages across tasks into one row each, summing their ``copies``."""
    return passages.groupBy(*_PASSAGE_FIELDS).agg(F.sum("copies").alias("copies"))


def _search_shards(passages: DataFrame, lengths: Sequence[int]) -> DataFrame:
    return (
        _deduplicate_passages(passages)
        .repartition(get_shuffle_partitions(passages.sparkSession), "home")
        .sortWithinPartitions("home")
        .mapInArrow(partial(_pack_and_search, lengths), from_arrow_schema(_SPAN_SCHEMA))
    )


def _list_window_runs(
    min_bytes: int, slack: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the start offset range, core hash and core count of each run of windows sharing a core."""
    for batch in batches:
        row_indices, runs = [], []
        for row_index, (_, _, full_data, tail) in enumerate(iter_rows(batch)):
            data = full_data[: len(full_data) - tail]
            for offset in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_HASH_BATCH):
                chunk = data[offset : offset + _WINDOWS_PER_HASH_BATCH + min_bytes - 1]
                bounds, cores, counts = _find_core_runs(chunk, min_bytes, slack)
                row_indices.append(np.full(len(cores), row_index))
                runs.append((bounds[:-1] + offset, bounds[1:] + offset, cores, counts))
        if runs:
            key_columns = (
                batch.select(_TEXT_KEY).take(np.concatenate(row_indices)).columns
            )
            columns = [*key_columns, *map(np.concatenate, zip(*runs))]
            yield pa.record_batch(columns, names=_WINDOW_RUN_SCHEMA.names).cast(
                _WINDOW_RUN_SCHEMA
            )


def _find_core_runs(
    data: bytes, min_bytes: int, slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the boundaries, core hashes and core counts of the runs of windows with equal cores.

    A window's anchor is its minimizer: the leftmost k-gram with the smallest hash. Its core starts
    a multiple of ``slack`` before the anchor, and is ``slack - 1`` bytes shorter than the window.
    """
    anchor_bytes = _anchor_bytes(min_bytes)
    core_bytes = min_bytes - slack + 1
    hashes = _hash_substrings(data, anchor_bytes)
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes))
    for step in _doubling_steps(anchor_bytes, min_bytes, covered=1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    core_starts = minimizers & 0xFFFFFFFF
    if core_bytes > anchor_bytes:
        window_starts = np.arange(len(minimizers))
        core_starts = window_starts + (core_starts - window_starts) % slack
        hashes = _hash_substrings(data, core_bytes)
    first_windows = find_run_starts(core_starts)
    cores = hashes[core_starts[first_windows]]
    bounds = np.append(find_run_starts(cores), len(cores))
    return (
        np.append(first_windows, len(minimizers))[bounds],
        cores[bounds[:-1]],
        bounds[1:] - bounds[:-1],
    )


def _anchor_bytes(min_bytes: int) -> int:
    return min_bytes // 3


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes. ``length`` must be at least 8."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    for step in _doubling_steps(8, length, covered=8):
        hashes = mix_hashes(hashes[:-step]) + hashes[step:]
    return mix_hashes(hashes).view(np.int64)


def _doubling_steps(length: int, target: int, covered: int) -> Iterator[int]:
    """Yield shifts that grow ``length`` to ``target``, each at most the size ``covered`` so far."""
    while length < target:
        step = min(covered, target - length)
        yield step
        length, covered = length + step, covered + step


def _extract_passages(
    lengths: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct passages of each batch with their first location and occurrence count.

    Duplicate passages match each other in full and need no index lookup, so their locations are
    appended directly as spans with a null ``home``.
    """
    for batch in batches:
        locations_by_passage = defaultdict(list)
        for text_id, checksum, data, text_tail, window_runs in iter_rows(batch):
            for partition_key, start, end, tail in _passage_bounds(
                window_runs, len(data), text_tail, lengths
            ):
                locations_by_passage[
                    partition_key, data[start : end + tail], tail
                ].append(((text_id, checksum), start))
        rows, duplicate_spans = [], []
        for (partition_key, data, tail), locations in locations_by_passage.items():
            text_key, start = locations[0]
            digest = xxhash.xxh3_64_intdigest(data, seed=tail) - 2**63
            passage = partition_key, digest, data, tail
            rows.append(
                (*text_key, start, start + len(data), None, *passage, len(locations))
            )
            for level, length in enumerate(lengths):
                if len(locations) > 1 and len(data) >= length:
                    size = len(data) - max(tail - (length - lengths[0]), 0)
                    duplicate_spans += [
                        ((text_key, level), start, start + size)
                        for text_key, start in locations
                    ]
        for (text_key, level), start, end in _merge_adjacent_ranges(
            sorted(duplicate_spans)
        ):
            rows.append(
                (*text_key, start, end, level, *[None] * (len(_PASSAGE_FIELDS) + 1))
            )
        yield rows_to_batch(rows, _PASSAGE_SCHEMA)


def _passage_bounds(
    window_runs: list[list[int]], n_bytes: int, text_tail: int, lengths: Sequence[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the partition key, start, end (excluding the tail) and tail size of each passage.

    A repeat cannot contain a filtered-out window, so a tail stops before the next such window ends.
    """
    window_bytes = lengths[0]
    max_end, next_start = n_bytes, n_bytes - text_tail - window_bytes + 1
    for key, run_start, run_end in reversed(
        _merge_adjacent_ranges((key, a, b) for a, b, key in window_runs)
    ):
        if run_end < next_start:
            max_end = run_end + window_bytes - 1
        next_start = run_start
        for start in range(run_start, run_end, _PASSAGE_WINDOWS):
            end = min(start + _PASSAGE_WINDOWS, run_end) + window_bytes - 1
            max_length = max(length for length in lengths if length <= max_end - start)
            yield key, start, end, min(max_length - window_bytes, max_end - end)


def _merge_adjacent_ranges(ranges: Iterable[tuple[Hashable, int, int]]) -> list[list]:
    """Merge sorted (label, start, end) ranges that share a label and overlap or are adjacent."""
    merged = []
    for label, start, end in ranges:
        if merged and merged[-1][0] == label and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([label, start, end])
    return merged


def _pack_and_search(
    lengths: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard, size = Counter(), 0
    for _, rows in iter_sorted_groups(batches):
        for partition_key, digest, data, tail, copies in rows:
            size += len(data)
            shard[partition_key, digest, data, tail] = copies
        if size >= SHARD_BYTES:
            yield from _find_long_matches(shard, lengths)
            shard, size = Counter(), 0
    if shard:
        yield from _find_long_matches(shard, lengths)


def _find_long_matches(
    shard: Counter, lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """For each length, yield the spans of a shard's passages covered by matches at least that long."""
    partition_keys, digests, passages, tails = zip(*shard)
    index = RunLengthIndex(passages)
    sizes = np.diff(index.offsets)
    remaining_bytes = np.repeat(index.offsets[1:] - 1, sizes) - np.arange(
        index.offsets[-1]
    )
    # A tail overlaps the start of the text's next passage, so exclude it to avoid self-matches.
    is_window_start = remaining_bytes - np.repeat(tails, sizes) >= lengths[0]
    # Duplicate passages are indexed only once, but match each other in full.
    is_duplicate = is_window_start & (np.repeat(list(shard.values()), sizes) > 1)
    match_lengths = np.where(
        is_duplicate, remaining_bytes, index.matching_statistics(is_window_start)
    )
    for level, length in enumerate(lengths):
        run_starts, run_ends = (
            np.flatnonzero(np.diff(match_lengths >= length, prepend=False))
            .reshape(-1, 2)
            .T
        )
        passage_ids = np.searchsorted(index.offsets, run_starts, "right") - 1
        starts = run_starts - index.offsets[passage_ids]
        ends = run_ends - index.offsets[passage_ids] + length - 1
        columns = [
            np.array(partition_keys)[passage_ids],
            np.array(digests)[passage_ids],
            starts,
            ends,
        ]
        levels = np.full(len(passage_ids), level)
        yield pa.record_batch([*columns, levels], names=_SPAN_SCHEMA.names).cast(
            _SPAN_SCHEMA
        )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted separately, so a start greater than the previous end marks a gap.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    return let(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge_sorted
    )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``data`` outside ``spans`` as a string."""

    def concat_gaps(text_bytes: Column) -> Column:
        def is_char_boundary(pos: Column) -> Column:
            return ~F.substring(text_bytes, pos + 1, 1).between(b"\x80", b"\xbf")

        def align_offset(pos: Column, direction: int) -> Column:
            if not whole_characters:
                return pos
            candidates = F.array(*(pos + direction * step for step in range(4)))
            return F.filter(candidates, is_char_boundary)[0]

        def extract_gap(start: Column, end: Column) -> Column:
            start = align_offset(start, -1)
            end = align_offset(F.coalesce(end, F.length(text_bytes)), 1)
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        return F.array_join(
            F.zip_with(F.array_prepend(spans["end"], 0), spans["start"], extract_gap),
            "",
        )

    return let(data, concat_gaps)


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes and report each document's byte counts, remainder and digest.

    Many repeated passages of over 50 words are shorter than 400 bytes. ``n_passage_bytes`` counts
    the bytes in repeats that meet either threshold, and ``text`` is the document without them.
    """
    data = text_or_empty().cast("binary")
    passage_spans = F.col("passage_spans")
    n_bytes = F.length(data).cast("long")
    zero = F.lit(0).cast("long")
    n_passage_bytes = F.aggregate(
        passage_spans, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, passage_words=MIN_PASSAGE_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "kept_text",
        n_passage_bytes.alias("n_passage_bytes"),
        _remove_spans(data, passage_spans, whole_characters=True).alias("text"),
    )
