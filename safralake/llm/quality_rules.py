"""Quality rules with adaptive thresholds per language and source, using only DataFrame functions.

A fixed threshold tuned for English prose would reject German compounds or source code. Instead,
each metric is summarised per language and source in a quantile sketch, and a document fails a rule
only if it falls far outside its own group's interquartile range (IQR).

The sketch counts values in logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019). It is a small
table that merges by summing counts and gives the same quantiles regardless of partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exp,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    rint,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from safralake.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    checkpoint,
    filter_by_keys,
    row_key,
    salt,
    sliding_reduce,
    sanitize_text,
)
from safralake.operators.joins import join_lookup

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_GROUP_KEYS = ["lang", "source"]
_REPEAT_NGRAM_SIZE = 8
_BASE_FAILED_EXPR = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two metrics. Flags high values, and low if ``two_sided``.

    Each occurrence adds ``unit`` to the numerator, so a text's ratio changes in steps of
    ``unit / denominator``. These step sizes are also sketched, under :attr:`step_name`.
    """

    name: str
    numerator: str
    denominator: str
    unit: int = 1
    two_sided: bool = False

    @property
    def step_name(self) -> str:
        """Value of the ``rule`` column that identifies this rule's step size sketch."""
        return f"{self.name} step"


DEFAULT_RULES = (
    QualityRule("word_length", "word_chars", "n_words", two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("capitals", "n_capitals", "word_chars"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines"),
    QualityRule("repeats", "n_repeat_words", "n_words", unit=2 * _REPEAT_NGRAM_SIZE),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``lang``, ``source`` and the metrics used by the rules.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words
    covered by any 8-gram that occurs more than once in the text.
    """
    text = sanitize_text()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    # Use a generator so the arrays are computed once, however many metrics reference them.
    words_and_lines = inline(array(struct(words.alias("words"), lines.alias("lines"))))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return docs.select(
        row_key().alias("key"), *_GROUP_KEYS, text, words_and_lines
    ).select(
        "key",
        *_GROUP_KEYS,
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, idx - 1)["text"], get(sorted_ngrams, idx + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, idx: least(
                start - get(starts, idx - 1), lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, idx: struct(ngram.alias("text"), idx.alias("start"))
        )
        starts = bind_once(sort_array(indexed_ngrams), find_duplicate_starts)
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(has_duplicates, bind_once(starts, count_covered_words)).otherwise(0)

    return bind_once(
        sliding_reduce(words, _REPEAT_NGRAM_SIZE, lambda a, b: concat(a, lit(" "), b)),
        count_from_ngrams,
    )


def _build_ratio_columns(rules: Sequence[QualityRule]) -> dict[str, Column]:
    steps = {
        rule.step_name: try_divide(lit(rule.unit), rule.denominator) for rule in rules
    }
    return {
        rule.name: try_divide(rule.numerator, rule.denominator) for rule in rules
    } | steps


def sketch_ratios(
    metrics: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    relative_error: float = 0.01,
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``rule``, with ``n_docs`` per bucket ``value``.

    Documents without words have null ratios and are excluded.
    """
    bucket_width = 2 * math.log1p(relative_error)
    bucket_value = when(
        col("ratio") > 0, exp(rint(log("ratio") / bucket_width) * bucket_width)
    ).otherwise(0.0)
    ratios = [ratio.alias(name) for name, ratio in _build_ratio_columns(rules).items()]
    return (
        metrics.unpivot(_GROUP_KEYS, ratios, "rule", "ratio")
        .filter("ratio IS NOT NULL")
        .groupBy(*_GROUP_KEYS, "rule", bucket_value.alias("value"))
        .agg(count("*").alias("n_docs"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys`` and ``rule``, for example across sources or crawls."""
    return sketches.groupBy(*keys, "rule", "value").agg(F.sum("n_docs").alias("n_docs"))


def _compute_quartiles(
    sketches: DataFrame, keys: Sequence[str], min_documents: int, output_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys, "rule")
    cumulative_share = F.sum("n_docs").over(window.orderBy("value")) / F.sum(
        "n_docs"
    ).over(window)
    quartiles = struct(
        expr("min(value) FILTER (WHERE share >= 0.25) AS lower"),
        expr("min(value) FILTER (WHERE share >= 0.5) AS median"),
        expr("min(value) FILTER (WHERE share >= 0.75) AS upper"),
    )
    return (
        merge_sketches(sketches, keys)
        .withColumn("share", cumulative_share)
        .groupBy(*keys, "rule")
        .agg(when(F.sum("n_docs") >= min_documents, quartiles).alias(output_col))
    )


def compute_group_quartiles(sketches: DataFrame, min_documents: int = 100) -> DataFrame:
    """Return a map from each sketched ratio to its ``quartiles``, per ``lang`` and ``source``.

    Groups with fewer than ``min_documents`` documents fall back to the merged sketch for their
    language, then to the corpus-wide sketch.
    """
    group_quartiles = _compute_quartiles(sketches, _GROUP_KEYS, min_documents, "own")
    language_quartiles = _compute_quartiles(
        sketches, ["lang"], min_documents, "language"
    )
    # Safe to broadcast: there is only one row per rule.
    corpus_quartiles = broadcast(_compute_quartiles(sketches, [], 0, "corpus"))
    entry = struct("rule", coalesce("own", "language", "corpus"))
    return (
        join_lookup(group_quartiles, language_quartiles, ["lang", "rule"])
        .join(corpus_quartiles, "rule")
        .groupBy(*_GROUP_KEYS)
        .agg(map_from_entries(collect_list(entry)).alias("quartiles"))
    )


def violates_rule(rule: QualityRule, iqr_multiplier: float) -> Column:
    """Check if a ratio is more than ``iqr_multiplier`` IQRs outside its group's ``quartiles``.

    The IQR is widened for texts shorter than the median to account for their higher sampling noise.
    Most clean texts have no symbols or repeats, which makes the IQR 0, so it is floored at one
    step: the larger of the group's median step size and the text's own.
    """
    ratio, step = _build_ratio_columns([rule]).values()
    quartiles = col("quartiles")[rule.name]
    median_step = col("quartiles")[rule.step_name]["median"]
    step = greatest(step, median_step)
    margin = iqr_multiplier * greatest(
        (quartiles["upper"] - quartiles["lower"]) * sqrt(step / median_step), step
    )
    too_high = ratio > quartiles["upper"] + margin
    return (
        too_high | (ratio < quartiles["lower"] - margin) if rule.two_sided else too_high
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Evaluate the base check and the quality rules for each row.

    Returns ``doc_id``, the base metrics, ``base_failed``, ``kept``, ``failed_rules`` and
    ``text_hash``. Regardless of source, a text fails the base check if it has fewer than 20 words
    (including null or empty texts) or more than 30% of its words are in repeated n-grams. Other
    texts are kept unless they fail a rule (see :func:`violates_rule`).

    A null ``lang`` or ``source`` forms its own group. Rows with null or duplicate ids are evaluated
    and counted independently. Very long texts are not truncated.
    """
    metrics = checkpoint(compute_text_metrics(docs).withColumn("salt", salt("key")))
    quartiles = compute_group_quartiles(
        checkpoint(sketch_ratios(metrics, rules)), min_documents
    )
    salted_quartiles = join_lookup(
        metrics.select(*_GROUP_KEYS, "salt").distinct(), quartiles, _GROUP_KEYS
    )
    violations = array(
        *(when(violates_rule(rule, iqr_multiplier), rule.name) for rule in rules)
    )
    failed_rules = sort_array(array_compact(violations))
    return join_lookup(
        metrics, salted_quartiles, [*_GROUP_KEYS, "salt"], "left"
    ).select(
        "key.doc_id",
        *BASE_MEASURES,
        expr(_BASE_FAILED_EXPR).alias("base_failed"),
        (~expr(_BASE_FAILED_EXPR) & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        "key.text_hash",
    )


def drop_rule_violations(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Keep the rows of ``docs`` that pass :func:`apply_quality_rules`, with all columns."""
    rejected = apply_quality_rules(docs, rules).filter("NOT kept")
    return filter_by_keys(docs, rejected.select("doc_id", "text_hash"), "left_anti")
