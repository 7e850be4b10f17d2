"""Quality rules with thresholds fitted to the corpus for each language and source.

A fixed threshold that suits English prose rejects German for its long words and source code for its
symbols. Instead, each signal gets a quantile sketch per language and source, and a document fails a
rule when it falls far outside its group's interquartile range. There is no fixed rejection rate: a
group without outliers loses no rows. A null language or source is treated as its own group.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from ordermill.llm import quantile_sketch
from ordermill.llm.tasks import make_text_udf
from ordermill.llm.texts import text_bytes
from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_QUARTILES = {"low": 0.25, "high": 0.75}


@dataclass(frozen=True)
class QualityRule:
    """Rejects an unusually high (or also low, if ``two_sided``) ratio of two ``COUNT_COLUMNS``.

    ``min_spread`` is a floor on the interquartile range. Without it, a group that mostly has no
    symbols would reject a document for having one. ``padding`` is added to the denominator for
    smoothing, because two duplicates in six lines are weaker evidence than twenty in sixty.
    """

    name: str
    count: str
    per: str
    min_spread: float
    padding: int = 0
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars", "n_words", min_spread=0.3, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", min_spread=0.03),
    QualityRule(
        "duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.08, padding=5
    ),
    QualityRule(
        "repeated_phrases", "n_repeat_words", "n_words", min_spread=0.08, padding=50
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration for document quality checks.

    A document with fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in
    repeated phrases, fails the base checks and is excluded from threshold fitting. Thresholds lie
    ``fence`` interquartile ranges beyond a quartile. Group quartiles are shrunk towards the
    language's, and those towards the corpus's, with prior weight ``prior_documents``, so that a
    small group of bad documents cannot set its own baseline.
    """

    rules: Sequence[QualityRule] = RULES
    fence: float = 4.0
    prior_documents: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``failed_rules`` and ``kept`` per row.

    Null or empty text has counts of 0 and fails the base checks. Duplicate rows are counted
    separately and get the same result. Thresholds are inclusive. The texts are scanned once.
    """
    counts = materialize(_compute_text_counts(documents, struct("doc_id")))
    assessed = _apply_quality_rules(
        counts, fit_thresholds(_sketch_rule_ratios(counts, policy), policy), policy
    )
    return assessed.select(
        "document.doc_id", *COUNT_COLUMNS, "base_failed", "failed_rules", "kept"
    )


def filter_by_quality(
    documents: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that pass, fitting ``thresholds`` to the input if none are given.

    Only the base checks apply to a language and source missing from ``thresholds``.
    """
    if thresholds is None:
        thresholds = fit_thresholds(sketch_signals(documents, policy), policy)
    assessed = _apply_quality_rules(
        _compute_text_counts(documents, struct("*")), thresholds, policy
    )
    # Avoid a plain filter: predicate pushdown would evaluate the counting UDF twice.
    return assessed.select(inline(when(col("kept"), array("document"))))


def sketch_signals(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build a quantile sketch per ``rule``, ``lang`` and ``source``. Union results to merge."""
    return _sketch_rule_ratios(
        _compute_text_counts(documents, struct("doc_id")), policy
    )


def fit_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Fit ``least`` and ``most`` bounds per ``lang`` and ``source``, one struct column per rule."""
    sketches = materialize(quantile_sketch.merge(sketches, ["rule", "lang", "source"]))
    quartiles = quantile_sketch.estimate_quantiles(sketches, ["rule"], _QUARTILES)
    for keys in (["rule", "lang"], ["rule", "lang", "source"]):
        observed = quantile_sketch.estimate_quantiles(sketches, keys, _QUARTILES)
        quartiles = _shrink_towards_prior(
            observed, quartiles, keys, policy.prior_documents
        )

    def compute_bounds(rule: QualityRule) -> Column:
        margin = policy.fence * greatest(col("high") - col("low"), lit(rule.min_spread))
        lower_bound = col("low") - margin if rule.two_sided else lit(0.0)
        bounds = struct(
            lower_bound.alias("least"), (col("high") + margin).alias("most")
        )
        return F.max(when(col("rule") == rule.name, bounds)).alias(rule.name)

    thresholds = quartiles.groupBy("lang", "source").agg(
        *map(compute_bounds, policy.rules)
    )
    return materialize(thresholds, instead_of=[sketches])


def count_text(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` values for one text.

    Blank lines are ignored. A word counts as repeated if it is part of a word trigram that occurs
    more than once in the text.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = set()
    if len(trigram_counts) < len(trigrams):
        for start, trigram in enumerate(trigrams):
            if trigram_counts[trigram] > 1:
                repeated_positions.update((start, start + 1, start + 2))
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_CHARACTERS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _compute_text_counts(documents: DataFrame, payload: Column) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    counts = make_text_udf(documents.sparkSession, count_text, schema)(text_bytes())
    df = documents.select(
        payload.alias("document"), "lang", "source", counts.alias("counts")
    )
    return df.select("document", "lang", "source", "counts.*")


def _fails_base_checks(policy: QualityPolicy) -> Column:
    is_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    return (col("n_words") < policy.min_words) | is_repetitive


def _rule_ratio(rule: QualityRule) -> Column:
    return try_divide(rule.count, col(rule.per) + rule.padding)


def _sketch_rule_ratios(counts: DataFrame, policy: QualityPolicy) -> DataFrame:
    signals = [_rule_ratio(rule).alias(rule.name) for rule in policy.rules]
    ratios = counts.select(
        "lang", "source", _fails_base_checks(policy).alias("failed"), *signals
    )
    values = ratios.unpivot(["lang", "source", "failed"], None, "rule", "value")
    values = values.withColumn("value", when(~col("failed"), col("value")))
    return quantile_sketch.build_sketches(values, ["rule", "lang", "source"], "value")


def _shrink_towards_prior(
    observed: DataFrame, parent: DataFrame, keys: list[str], prior_weight: int
) -> DataFrame:
    # Use a struct join key, because struct equality is null-safe for its fields.
    parent_key = struct(*keys[:-1]).alias("parent")
    prior = parent.select(parent_key, struct(*_QUARTILES).alias("prior"))
    group_weight = col("n") / (col("n") + prior_weight)
    smoothed = [
        (group_weight * col(name) + (1 - group_weight) * col("prior")[name]).alias(name)
        for name in _QUARTILES
    ]
    return skew_join(observed.select("*", parent_key), prior, "parent").select(
        *keys, *smoothed
    )


def _apply_quality_rules(
    counts: DataFrame, thresholds: DataFrame, policy: QualityPolicy
) -> DataFrame:
    def flag_violation(rule: QualityRule) -> Column:
        bounds = col("limits")[rule.name]
        return when(
            ~_rule_ratio(rule).between(bounds["least"], bounds["most"]), rule.name
        )

    join_key = struct("lang", "source").alias("kind")
    limits = thresholds.select(
        join_key, struct(*(r.name for r in policy.rules)).alias("limits")
    )
    return (
        skew_join(counts.select("*", join_key), limits, "kind", "left")
        .withColumn("base_failed", _fails_base_checks(policy))
        .withColumn(
            "failed_rules", array_compact(array(*map(flag_violation, policy.rules)))
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )
