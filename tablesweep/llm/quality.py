"""Score text quality with weak supervision, using only built-in Spark functions.

Each labeling rule votes good, votes bad or abstains. With no ground-truth labels, rule accuracies
are estimated from their agreement using expectation-maximization (Dawid and Skene, 1979). Each text
is scored by its posterior probability of being good, so a single unreliable rule cannot reject it.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.llm.corpus import let, read_table, text_or_empty
from tablesweep.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Priors as (successes, failures) pseudocounts for a text being good, a rule accepting a good text,
# and a rule rejecting a bad one. These prevent label switching on a small or uniform corpus.
_PRIOR_GOOD = (8, 2)
_PRIOR_PASS = (20, 0.1)
_PRIOR_CATCH = (2, 2)


@dataclass(frozen=True)
class LabelingRule:
    """Threshold rule that votes good if ``measure`` is at most ``good``, and bad above ``bad``."""

    name: str
    measure: Callable[[Column], Column]
    good: float
    bad: float

    def vote(self, signals: Column) -> Column:
        """Return 1 for good, -1 for bad, or 0 if the measure is null or between the thresholds."""
        value = self.measure(signals)
        return F.when(value <= self.good, 1).when(value > self.bad, -1).otherwise(0)


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda signals: F.try_divide(signals[numerator], signals[denominator])


RULES = (
    LabelingRule("symbols per word", _ratio("n_symbols", "n_words"), 0.05, 0.2),
    LabelingRule("punctuation", _ratio("n_marks", "word_chars"), 0.1, 0.2),
    LabelingRule(
        "words without letters", _ratio("n_letterless_words", "n_words"), 0.1, 0.3
    ),
    LabelingRule("capitals", _ratio("n_capitals", "word_chars"), 0.15, 0.4),
    LabelingRule("repeated marks", _ratio("n_mark_runs", "n_words"), 0.03, 0.2),
    LabelingRule("duplicate lines", _ratio("n_dup_lines", "n_lines"), 0.1, 0.4),
    LabelingRule("repeated phrases", _ratio("n_repeat_words", "n_words"), 0.05, 0.2),
    LabelingRule("small vocabulary", _ratio("n_words", "n_distinct_words"), 3, 8),
    LabelingRule(
        "word length", lambda s: F.abs(_ratio("word_chars", "n_words")(s) - 6), 2, 4
    ),
    LabelingRule(
        "few short words", lambda s: s["n_words"] / (s["n_short_words"] + 1), 8, 25
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Fraction of good texts and per-rule accuracy on good and bad texts, excluding abstentions."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def weights(self) -> list[dict[int, float]]:
        """Return each vote's contribution to the log-odds that a text is good, per rule."""
        return [
            {
                -1: math.log((1 - sensitivity) / specificity),
                0: 0.0,
                1: math.log(sensitivity / (1 - specificity)),
            }
            for sensitivity, specificity in zip(self.on_good, self.on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good, given its array of ``votes``."""
        log_odds = F.lit(_logit(self.good_share))
        for i, weight in enumerate(self.weights()):
            log_odds += F.get(F.lit([weight[-1], weight[0], weight[1]]), votes[i] + 1)
        return 1 / (1 + F.exp(-log_odds))


def compute_text_signals(text: Column) -> Column:
    """Return a struct of counts over the full ``text``. Words are delimited by ASCII whitespace."""

    def count_matches(pattern: str, column: Column = text) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def build_signals(parts: Column) -> Column:
        words = parts[0]
        lines = parts[1]
        punctuation = parts[2]
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]", F.array_join(punctuation, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_short_words": F.size(
                F.filter(words, lambda word: F.length(word).isin(2, 3))
            ),
            "n_letterless_words": count_matches(r"\s[\p{Punct}\d]++(?!\S)"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_marks": F.length(F.array_join(punctuation, "")),
            "n_mark_runs": count_matches(
                r"[!?#*$%&|<>]{2,}", F.array_join(punctuation, " ")
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(
        F.array(words, lines, F.regexp_extract_all(text, F.lit(r"\p{Punct}+"), 0)),
        build_signals,
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        n_repeated = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_repeated
        ).otherwise(0)

    width = F.lit(_REPEAT_WINDOW)
    # Trailing n-grams are truncated to distinct lengths, so they cannot be duplicates.
    ngrams = F.transform(
        words, lambda _, i: F.array_join(F.slice(words, i + 1, width), " ")
    )
    return let(ngrams, count_repeated_words)


def fit_label_model(
    pattern_counts: Sequence[tuple[Sequence[int], int]], n_rules: int
) -> LabelModel:
    """Fit a label model to (vote pattern, text count) pairs using expectation-maximization."""

    def estimate_rate(
        successes: float, failures: float, prior: tuple[float, float]
    ) -> float:
        return (successes + prior[0]) / (successes + failures + sum(prior))

    posteriors = [0.5 ** (2 * list(votes).count(-1)) for votes, _ in pattern_counts]
    for _ in range(200):
        good_counts, bad_counts = (
            [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(n_rules)] for _ in range(2)
        )
        for (votes, n_texts), posterior in zip(pattern_counts, posteriors):
            for rule_idx, vote in enumerate(votes):
                good_counts[rule_idx][vote] += n_texts * posterior
                bad_counts[rule_idx][vote] += n_texts * (1 - posterior)
        model = LabelModel(
            estimate_rate(
                sum(good_counts[0].values()), sum(bad_counts[0].values()), _PRIOR_GOOD
            ),
            tuple(
                estimate_rate(counts[1], counts[-1], _PRIOR_PASS)
                for counts in good_counts
            ),
            tuple(
                estimate_rate(counts[-1], counts[1], _PRIOR_CATCH)
                for counts in bad_counts
            ),
        )
        prior_log_odds, weights = _logit(model.good_share), model.weights()
        log_odds = (
            prior_log_odds + sum(w[v] for w, v in zip(weights, votes))
            for votes, _ in pattern_counts
        )
        prev_posteriors, posteriors = posteriors, [
            (1 + math.tanh(x / 2)) / 2 for x in log_odds
        ]
        if all(abs(old - new) < 1e-6 for old, new in zip(prev_posteriors, posteriors)):
            break
    return model


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def assess_quality(
    docs_df: DataFrame, rules: Sequence[LabelingRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the ``doc_id``, signals, ``votes``, quality score and filter flags for each input row.

    ``quality`` is the posterior probability that the text is good. ``base_failed`` flags texts that
    are too short or too repetitive, regardless of the votes. ``kept`` is true if ``quality`` is at
    least ``min_quality`` and ``base_failed`` is false. The model is fitted to the votes of all
    rows; only the counts per vote pattern, at most 3 ** len(rules), are collected to the driver.

    Null text is treated as empty and fails the base filter. Texts are never truncated. Rows with
    null or duplicate IDs are scored normally, and other columns are ignored. Empty input produces
    empty output.
    """
    signals_df = materialize(
        docs_df.select("doc_id", compute_text_signals(text_or_empty()).alias("signals"))
    )
    signals = F.col("signals")
    votes_df = signals_df.withColumn("votes", _apply_rules(signals, rules))
    scored_df = votes_df.select(
        "doc_id",
        "signals.*",
        "votes",
        _fit_to_votes(votes_df, rules).posterior(F.col("votes")).alias("quality"),
        _fails_base_filter(signals).alias("base_failed"),
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def fit_quality_model(
    docs_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Fit the same model as :func:`assess_quality`, for use on this corpus or later batches."""
    votes = let(
        compute_text_signals(text_or_empty()),
        lambda signals: _apply_rules(signals, rules),
    )
    return _fit_to_votes(docs_df.select(votes.alias("votes")), rules)


def drop_low_quality(
    docs_df: DataFrame,
    model: LabelModel,
    rules: Sequence[LabelingRule] = RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Filter out low-quality rows using a ``model`` fitted with the same ``rules``.

    Each row is scored independently on its full text, without a shuffle, so IDs may be null or
    duplicated and identical texts get the same result. Null and empty texts are dropped, and
    retained rows are unchanged. Empty input produces empty output.
    """
    if len(rules) != len(model.on_good):
        raise ValueError("the model was fitted with other rules")

    def passes_filters(signals: Column) -> Column:
        return ~_fails_base_filter(signals) & (
            let(_apply_rules(signals, rules), model.posterior) >= min_quality
        )

    return docs_df.filter(let(compute_text_signals(text_or_empty()), passes_filters))


def _apply_rules(signals: Column, rules: Sequence[LabelingRule]) -> Column:
    return F.array(*(rule.vote(signals) for rule in rules))


def _fit_to_votes(votes_df: DataFrame, rules: Sequence[LabelingRule]) -> LabelModel:
    return fit_label_model(
        sorted(votes_df.groupBy("votes").count().collect()), len(rules)
    )


def _fails_base_filter(signals: Column) -> Column:
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main signal counts, filter flags and quality score for each document."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = assess_quality(read_table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "quality")
