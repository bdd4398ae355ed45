"""Quality rules with a statistical guarantee on the false rejection rate, using only built-in Spark functions.

Two base rules are fixed. The cutoffs for all other rules are learned per stratum, such as language, from documents
labelled good or bad (Learn then Test, Angelopoulos et al. 2021):

1. A third of the good documents are used to fit each rule's centre (mean) and spread (standard deviation). At *level*
   ``t`` every cutoff is ``t`` spreads above its centre, so the rules are tested jointly and the bound covers their
   combined false rejections.
2. The remaining labelled documents form the holdout set. A level is *certified* if the exact binomial bound on its
   false rejection rate is within the limit. Levels are nested, which makes this a fixed-sequence test starting from
   the loosest level. The significance level is split equally across strata (Bonferroni correction).
3. The guarantee holds for all certified levels simultaneously, so the one with the lowest holdout error can be chosen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    avg,
    ceil,
    col,
    exp,
    explode,
    expr,
    factorial,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.documents import with_row_key
from halfstar.llm.staging import stage
from halfstar.llm.text_measures import with_text_metrics
from halfstar.operators.lookup import lookup_join
from halfstar.operators.sizing import repartition_if_small

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# Candidate levels, geometrically spaced from 1 to 64 spreads.
THRESHOLD_LEVELS = tuple(2 ** (step / 4) for step in range(25))


class QualityRule(NamedTuple):
    """A rule that rejects a document if ``measure`` exceeds the learned cutoff.

    ``measure`` is a SQL expression over the columns added by :func:`with_text_metrics`. The spread is floored at
    ``min_spread`` because all good documents may have the same value.
    """

    name: str
    measure: str
    min_spread: float


RULES = (
    QualityRule("symbols", "n_symbols / n_words", 0.01),
    QualityRule("capitals", "n_capitals / word_chars", 0.01),
    QualityRule("non_letters", "n_non_letters / word_chars", 0.01),
    QualityRule("repeated_lines", "n_dup_lines / n_words", 0.005),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.02),
    QualityRule("long_words", "word_chars / n_words", 0.2),
    QualityRule("short_words", "n_words / word_chars", 0.01),
)


@dataclass(frozen=True)
class RiskControlConfig:
    """Settings for the false rejection guarantee of the learned rules.

    With probability ``confidence``, the false rejection rate is at most ``max_false_rejection`` in every stratum.
    The rate is measured over distinct good texts that pass the base rules, and the guarantee assumes that the labelled
    documents are a random sample of their stratum. ``stratum`` names the column to stratify by.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = RULES
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie between 0 and 1."
            )


class ScreeningResult(NamedTuple):
    """Per-document ``verdicts`` and the learned ``cutoffs``, which can be saved and applied to other documents.

    ``cutoffs`` has one row per stratum with a certified level: ``stratum``, ``level``, the holdout counts ``n_good``,
    ``good_rejected``, ``n_bad`` and ``bad_rejected``, ``p_value``, and a ``cutoffs`` struct with one field per rule.
    """

    verdicts: DataFrame
    cutoffs: DataFrame


def screen_documents(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> ScreeningResult:
    """Learn cutoffs from ``labels`` (``doc_id`` and ``quality``, 1 or 0) and evaluate every row of ``docs``.

    Each verdict has ``doc_id``, ``stratum``, the counts from :func:`with_text_metrics`, ``base_failed`` (fewer than 50
    words, or more than half of them in repeats), ``failed_rules`` (rule names) and ``kept``. Texts are never truncated,
    and null or empty texts fail the base rules. A value equal to its cutoff passes. Null is a valid stratum, and a
    stratum with too few labels for the guarantee uses only the base rules. Null and conflicting labels are ignored,
    and labelled texts are deduplicated. Duplicate rows each get a verdict, and empty input returns no rows. Extra
    columns are ignored, regardless of name.
    """
    texts = repartition_if_small(
        docs.select("doc_id", col(config.stratum).alias("stratum"), "text")
    )
    metrics = stage(
        with_text_metrics(
            texts.withColumn("text_id", xxhash64("text")), col("text")
        ).drop("text")
    )
    cutoffs = _learn_cutoffs(_join_labels(metrics, labels), config)
    return ScreeningResult(
        _apply_quality_rules(metrics.drop("text_id"), cutoffs, config), cutoffs
    )


def filter_by_quality(
    docs: DataFrame, cutoffs: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Return the original rows that :func:`screen_documents` would keep with the given ``cutoffs``."""
    rows = with_row_key(repartition_if_small(docs)).select(
        "row", col("row")[config.stratum].alias("stratum")
    )
    return (
        _apply_quality_rules(with_text_metrics(rows, col("row.text")), cutoffs, config)
        .filter("kept")
        .select("row.*")
    )


def binomial_cdf(failures: Column, trials: Column, rate: float) -> Column:
    """Compute the exact probability of at most ``failures`` failures by summing the binomial terms.

    Terms more than twelve standard deviations from the largest term are below floating-point precision. Skipping them
    makes the cost O(sqrt(trials)).
    """
    mode = floor(trials * rate)
    radius = ceil(12 * sqrt(trials * rate * (1 - rate))) + 60
    counts = sequence(
        greatest(least(failures, mode) - radius, lit(0)), least(failures, mode + radius)
    )

    def add_term(acc: Column, count: Column) -> Column:
        log_comb = (
            _log_factorial(trials)
            - _log_factorial(count)
            - _log_factorial(trials - count)
        )
        return acc + exp(
            log_comb + count * math.log(rate) + (trials - count) * math.log1p(-rate)
        )

    return aggregate(counts, lit(0.0), add_term)


def _log_factorial(n: Column) -> Column:
    """Compute log(n!). Once n! overflows 64 bits, use Stirling's series, which is then accurate to double precision."""
    x = n.cast("double")
    correction = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / x**2) / x**2) / x**2) / x
    series = x * log(x) - x + log(2 * math.pi * x) / 2 + correction
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(series)


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _rule_metric(rule: QualityRule) -> Column:
    return when(~_fails_base_rules(), expr(rule.measure))


def _join_on_stratum(df: DataFrame, how: str, lookup_df: DataFrame) -> DataFrame:
    """Join a lookup table with one row per stratum. Hashing the join key makes the join null-safe."""
    df, lookup_df = (
        side.withColumn("stratum_id", xxhash64("stratum")) for side in (df, lookup_df)
    )
    return lookup_join(df, how, stratum_id=lookup_df.drop("stratum")).drop("stratum_id")


def _join_labels(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct texts that pass the base rules and are consistently labelled, with an ``is_good`` column."""
    is_good = col("quality").cast("boolean")
    doc_labels = labels.groupBy("doc_id").agg(
        F.min(is_good).alias("is_good"), F.max(is_good).alias("any_good")
    )
    labelled_docs = lookup_join(
        metrics.filter(~_fails_base_rules()), "inner", doc_id=stage(doc_labels)
    )
    texts = labelled_docs.groupBy(*metrics.drop("doc_id").columns).agg(
        F.min("is_good").alias("is_good"), F.max("any_good").alias("any_good")
    )
    return stage(texts.filter(col("is_good") == col("any_good")))


def _learn_cutoffs(labelled: DataFrame, config: RiskControlConfig) -> DataFrame:
    is_train = col("is_good") & (
        pmod(xxhash64("text_id", lit(config.seed)), lit(3)) == 0
    )

    def fit_scale(rule: QualityRule) -> Column:
        spread = greatest(stddev_pop(_rule_metric(rule)), lit(rule.min_spread))
        return struct(
            avg(_rule_metric(rule)).alias("centre"), spread.alias("spread")
        ).alias(rule.name)

    scales = stage(
        labelled.filter(is_train)
        .groupBy("stratum")
        .agg(struct(*map(fit_scale, config.rules)).alias("scales"))
    )
    level_stats = _count_holdout_errors(
        _join_on_stratum(labelled.filter(~is_train), "inner", scales), config.rules
    ).withColumn(
        "p_value",
        binomial_cdf(col("good_rejected"), col("n_good"), config.max_false_rejection),
    )
    certified_levels = level_stats.filter(
        col("p_value") <= (1 - config.confidence) / max(1, scales.count())
    )
    rule_scales = {rule.name: col("scales")[rule.name] for rule in config.rules}
    cutoffs = (
        (scale.centre + col("level") * scale.spread).alias(name)
        for name, scale in rule_scales.items()
    )
    best_levels = _join_on_stratum(
        stage(_select_best_level(certified_levels)), "inner", scales
    )
    return stage(best_levels.withColumn("cutoffs", struct(*cutoffs)).drop("scales"))


def _count_holdout_errors(
    holdout: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count the good and bad documents, and how many of each are rejected, per stratum and ``level``."""
    rule_scales = ((rule, col("scales")[rule.name]) for rule in rules)
    max_z_score = array_max(
        array(
            *(
                (_rule_metric(rule) - scale.centre) / scale.spread
                for rule, scale in rule_scales
            )
        )
    )
    levels_failed = size(
        F.filter(lit(list(THRESHOLD_LEVELS)), lambda level: col("worst") > level)
    )
    histogram = (
        holdout.select("stratum", "is_good", explode(array(max_z_score)).alias("worst"))
        .groupBy("stratum", "is_good", levels_failed.alias("levels_failed"))
        .agg(F.count("*").alias("n"))
    )

    def count_where(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0)).alias(name)

    is_good = col("is_good")
    is_rejected = col("step") < col("levels_failed")
    return (
        histogram.select(
            "*", posexplode(lit(list(THRESHOLD_LEVELS))).alias("step", "level")
        )
        .groupBy("stratum", "level")
        .agg(
            count_where("n_good", is_good),
            count_where("good_rejected", is_good & is_rejected),
            count_where("n_bad", ~is_good),
            count_where("bad_rejected", ~is_good & is_rejected),
        )
    )


def _select_best_level(levels: DataFrame) -> DataFrame:
    """Select the lowest-error level per stratum. Ties go to the median level, which leaves a margin on both sides."""
    window = Window.partitionBy("stratum")
    error_score = col("good_rejected") - col("bad_rejected")
    best_levels = levels.withColumn(
        "is_best", error_score == F.min(error_score).over(window)
    ).filter("is_best")
    is_median = (
        row_number().over(window.orderBy("level"))
        == floor(F.count("*").over(window) / 2) + 1
    )
    return (
        best_levels.withColumn("is_best", is_median).filter("is_best").drop("is_best")
    )


def _apply_quality_rules(
    metrics: DataFrame, cutoffs: DataFrame, config: RiskControlConfig
) -> DataFrame:
    failed_rules = (
        when(_rule_metric(rule) > col("cutoffs")[rule.name], rule.name)
        for rule in config.rules
    )
    return (
        _join_on_stratum(metrics, "left", cutoffs.select("stratum", "cutoffs"))
        .withColumns(
            {
                "base_failed": _fails_base_rules(),
                "failed_rules": array_compact(array(*failed_rules)),
            }
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("cutoffs")
    )
