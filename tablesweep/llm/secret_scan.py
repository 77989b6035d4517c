"""Detect credentials in text using regex patterns and a randomness score.

The patterns match common secret formats. Other secrets are detected by two character-level Markov
models, one trained on random strings and one on ordinary identifiers. A long run of key-like
characters is flagged if its log-likelihood ratio strongly favors the random model.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tablesweep.llm.batches import rows_to_batch
from tablesweep.llm.corpus import bounded_sample, read_table, text_or_empty

REDACTED = "[SECRET]"
SAMPLE_DOCS = 1_000
# Minimum log-likelihood ratio (natural log) for a string to be classified as random.
MIN_LOG_RATIO = 12.0

# Secret kind -> (regex, minimum secret length). The last capture group is the secret value.
# Spans with the same start offset follow this order. Only "random" matches are scored by the models.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
    "random": (r"([\w+/-]{16,}={0,2})", 16),
}
_SECRET_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_REMOVAL_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

# The model alphabet, grouped by character class. Unknown characters map to the last character.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CODES = np.array(
    [_ALPHABET.find(chr(byte)) % len(_ALPHABET) for byte in range(256)]
)
# Pseudocount weight of the lower-order estimate when smoothing a higher-order one.
_BACKOFF = 30

# Alphabets commonly used to encode keys.
_KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_letters,
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    "0123456789abcdef",
    "0123456789ABCDEF",
)
# Words that are common in code identifiers and paths but may be missing from prose.
_CODE_WORDS = """
    abstract account adapter add address api application array async attribute auth backup base
    buffer build by cache callback check class client column com config connection content context
    controller count create current customer data date default delete description display document
    download element error event example exception execute factory field file filter find format
    from function get global group handler header helper http id image implementation index info
    input instance interface international item java json key label layout length library limit
    line list load local lock log main manager map max message method model module name network new
    node number object of on option order org output package page parameter parse path payment
    process product profile project property provider public query queue read report request
    resource response result retry row run schema search security select server service session set
    settings size source src start state static status storage stream string system table task
    template test text thread time to transaction type update url user util validate value version
    view web widget window with work wrapper write
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random vs. ordinary) of each character given the previous two."""

    log_ratios: np.ndarray

    def log_ratio(self, candidate: str) -> float:
        """Return the natural-log likelihood ratio of ``candidate`` being random vs. ordinary."""
        codes = _encode("--" + candidate)
        return float(self.log_ratios[codes[:-2], codes[1:-1], codes[2:]].sum())


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both models on ``samples`` (``text``, boolean ``is_random``), dropping rows with nulls.

    Trigrams are counted in Spark. Only the aggregated counts, bounded by the alphabet size, are
    collected to the driver.
    """
    normalized_text = F.concat(F.lit("--"), F.regexp_replace("text", r"[^\w+/=-]", "-"))
    trigrams = F.regexp_extract_all(normalized_text, F.lit("(?=(...))"))
    trigram_counts = (
        samples.dropna(subset=["text", "is_random"])
        .select(F.col("is_random").cast("int"), F.explode(trigrams).alias("trigram"))
        .groupBy("is_random", "trigram")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    char_codes = (
        _encode("".join(trigram_counts["trigram"].to_pylist())).reshape(-1, 3).T
    )
    counts[(trigram_counts["is_random"].to_numpy(), *char_codes)] = trigram_counts[
        "count"
    ].to_numpy()
    return SecretModel(
        np.log(
            _estimate_transition_probs(counts[1])
            / _estimate_transition_probs(counts[0])
        ).astype(np.float32)
    )


def _encode(text: str) -> np.ndarray:
    return _CHAR_CODES[np.frombuffer(text.encode(), np.uint8)]


def _estimate_transition_probs(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(char | previous two), backing off to the previous character, then its class."""
    class_ids = np.repeat(
        np.arange(len(_CHAR_CLASSES)), [len(chars) for chars in _CHAR_CLASSES]
    )
    bigram_counts = trigram_counts.sum(0)
    probs = np.full(len(_ALPHABET), 1 / len(_ALPHABET))
    for counts in (
        (class_ids[:, None] == class_ids) @ bigram_counts,
        bigram_counts,
        trigram_counts,
    ):
        estimate = (counts + _BACKOFF * probs) / (
            counts.sum(-1, keepdims=True) + _BACKOFF
        )
        # Interpolate with the lower-order estimate so that unseen words do not score as random.
        probs = 0.8 * estimate + 0.2 * probs if probs.ndim > 1 else estimate
    return probs


def bootstrap_samples(docs: DataFrame, max_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Generate labeled samples (random keys and synthetic identifiers) for an unlabeled corpus.

    Identifiers are built from common code words and from the words of at most ``max_docs``
    documents, sampled by hash.
    """
    sampled_docs = bounded_sample(
        docs.select(text_or_empty().alias("text")), "text", max_docs
    )
    code_seeds = docs.sparkSession.range(0, max_docs, 1, 4).select(
        F.col("id").cast("string")
    )
    return sampled_docs.union(code_seeds).mapInArrow(
        _make_samples, "text string, is_random boolean"
    )


def _make_samples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        samples = []
        for text in batch["text"].to_pylist():
            rng = random.Random(text)
            words = sorted(set(re.findall("[a-z]{2,}", text.lower()))) or _CODE_WORDS
            for alphabet in _KEY_ALPHABETS:
                samples.append(
                    ("".join(rng.choices(alphabet, k=rng.randint(16, 48))), True)
                )
                samples += [(_generate_identifier(rng, words), False) for _ in range(2)]
        yield rows_to_batch(
            samples, pa.schema({"text": pa.string(), "is_random": pa.bool_()})
        )


def _generate_identifier(rng: random.Random, words: list[str]) -> str:
    apply_case = rng.choice([str.lower, str.lower, str.title, str.title, str.upper])
    parts = [apply_case(word) for word in rng.choices(words, k=rng.randint(1, 5))]
    if rng.random() < 0.4:
        parts[0] = parts[0].lower()
    for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 3])):
        number = rng.choice(
            [rng.randrange(32), rng.randrange(1990, 2040), rng.randrange(10**9)]
        )
        parts.insert(rng.choice([rng.randint(1, len(parts)), len(parts)]), str(number))
    if rng.random() < 0.1:
        parts.append(rng.choice(rng.choice(_CHAR_CLASSES)) * rng.randint(3, 20))
    return rng.choice(["", "", "_", "_", "-", "/"]).join(parts)


def find_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind:
    ``assign`` (a full assignment to a name such as password), ``access`` (an access key ID),
    ``hex`` and ``random`` (flagged by the models and not contained in another span). Spans of
    different kinds may overlap.

    Each row is scanned independently, without truncation. Null text yields no secrets. Empty input
    returns an empty DataFrame.
    """

    @F.arrow_udf(from_arrow_type(_SECRET_SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        results = _scan_texts(texts, model, min_log_ratio)
        return pa.array(
            [[(kind, *m.span()) for kind, m in matches] for _, matches in results],
            _SECRET_SPANS_TYPE,
        )

    return docs.withColumn("secrets", find_spans_udf(text_or_empty()))


def redact_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Replace each secret that :func:`find_secrets` detects in ``text`` with a placeholder.

    Only the value of an assignment is redacted. Overlapping secrets share one placeholder, and
    nulls are preserved.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        results = _scan_texts(texts, model, min_log_ratio)
        return pa.array(
            (text and _redact(text, matches) for text, matches in results), pa.string()
        )

    return docs.withColumn("text", redact_udf(F.col("text").cast("string")))


def widen_over_secrets(text: Column, cuts: Column) -> Column:
    """Expand the sorted byte spans (``start``, ``end``) in ``cuts`` so that none splits a secret.

    Removing only ``password=`` would leave a value that later scans cannot detect, so each removal
    span is extended to cover every pattern match it overlaps. Spans are unchanged if ``text`` is
    null.
    """

    @F.arrow_udf(from_arrow_type(_REMOVAL_SPANS_TYPE))
    def expand_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        contents = (data.as_py() or b"" for data in texts)
        return pa.array(
            map(_expand_removal_spans, contents, spans.to_pylist()), _REMOVAL_SPANS_TYPE
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return expand_spans_udf.asNondeterministic()(text.cast("binary"), cuts)


def _expand_removal_spans(
    data: bytes, cuts: list[dict[str, int]]
) -> list[tuple[int, int]]:
    spans = [(span["start"], span["end"], True) for span in cuts]
    for regex, min_length in _SECRET_PATTERNS.values() if cuts else ():
        matches = re.finditer(regex.encode(), data)
        spans += [
            (*m.span(), False) for m in matches if len(m[m.lastindex]) >= min_length
        ]
    merged = []
    for start, end, is_removal in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = (
                merged[-1][0],
                max(merged[-1][1], end),
                merged[-1][2] or is_removal,
            )
        else:
            merged.append((start, end, is_removal))
    return [(start, end) for start, end, is_removal in merged if is_removal]


def _scan_texts(
    texts: pa.Array, model: SecretModel, min_log_ratio: float
) -> Iterator[tuple[str | None, list[tuple[str, re.Match]]]]:
    """Yield each text with its matches, using Arrow's faster regex engine as a prefilter."""
    searches = [
        (
            kind,
            re.compile(regex, re.ASCII),
            min_length,
            pc.match_substring_regex(texts, regex).tolist(),
        )
        for kind, (regex, min_length) in _SECRET_PATTERNS.items()
    ]
    for row, scalar in enumerate(texts):
        text = scalar.as_py()
        candidates = [
            (kind, match)
            for kind, pattern, min_length, may_match in searches
            if may_match[row]
            for match in pattern.finditer(text)
            if len(match[match.lastindex]) >= min_length
        ]
        matches, max_end = [], 0
        for kind, match in sorted(
            candidates, key=lambda candidate: candidate[1].start()
        ):
            extends_coverage = match.end() > max_end
            if kind != "random" or (
                extends_coverage and model.log_ratio(match[0]) >= min_log_ratio
            ):
                matches.append((kind, match))
                max_end = max(max_end, match.end())
        yield text, matches


def _redact(text: str, matches: list[tuple[str, re.Match]]) -> str:
    parts, offset = [], 0
    for start, end in sorted(match.span(match.lastindex) for _, match in matches):
        if start >= offset:
            parts += [text[offset:start], REDACTED]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts, their span digest and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    docs = read_table(spark, data_dir, "documents")
    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(docs, fit_secret_model(bootstrap_samples(docs))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
