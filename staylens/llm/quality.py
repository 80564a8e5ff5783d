"""Document quality filtering with a bounded false rejection rate, using only built-in Spark functions.

Each rule has a grid of cutoff levels from lenient to strict. For each stratum, the documents labelled good
give the rules' combined false rejection count at each level, and an exact binomial test certifies the levels
whose true rate is at most the allowed risk (Learn then Test; Angelopoulos et al., 2021). Levels are nested,
so fixed-sequence testing needs no multiple-testing correction; a Bonferroni correction is applied across strata.

Each rule then uses the certified level at which it misclassifies the fewest labelled documents.
Relaxing a rule can only reduce rejections, so the guarantee holds for any choice of certified levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import SYMBOL_PATTERN, WORD_PATTERN, let, text_or_empty
from staylens.operators.skew import HotKeys
from staylens.runtime import stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
LEVELS = 24
BISECTIONS = 30


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose `score`, an SQL expression over the columns of `text_metrics`, exceeds a cutoff."""

    name: str
    score: str
    lenient: float
    strict: float

    def __post_init__(self) -> None:
        if not self.lenient >= self.strict > 0:
            raise ValueError(f"rule {self.name} needs lenient >= strict > 0")

    def ladder(self) -> list[float]:
        return [
            self.lenient * (self.strict / self.lenient) ** (level / (LEVELS - 1))
            for level in range(LEVELS)
        ]

    def first_level(self) -> Column:
        """Return the most lenient level at which the rule rejects a document, or `LEVELS` if it never does."""
        return LEVELS - F.size(
            F.filter(F.lit(self.ladder()), lambda cutoff: F.expr(self.score) > cutoff)
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 2.0, 0.05),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.9, 0.2),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.9, 0.3),
    QualityRule("word_length", "try_divide(word_chars, n_words)", 60.0, 10.0),
    QualityRule("word_reuse", "try_divide(n_words, n_distinct_words)", 50.0, 3.0),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
)


@dataclass(frozen=True)
class RiskGuarantee:
    """Bounds the false rejection rate by `risk` in all strata simultaneously, with probability `confidence`.

    Applies to documents that pass the base checks, and assumes the labelled ones are a random sample of them.
    """

    risk: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "risk must be between 0 and 1, and confidence between 0.5 and 1"
            )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["window"] == prev_ngram["window"]) | (
                ngram["window"] == next_ngram["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_repeated)["start"])

    def count_words_in_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            let(let(F.sort_array(indexed), find_repeat_starts), count_covered_words),
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda start: F.concat_ws(
            " ", F.array(*(words[start + offset] for offset in range(WINDOW_WORDS)))
        ),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(ngrams, count_words_in_repeats)
    ).otherwise(0)


def text_metrics(text: Column) -> Column:
    """Return a struct of word, character and line counts for an entire non-null text.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points; `n_symbols`,
    `n_capitals` and `n_non_letters` count subsets of those. `n_lines` counts non-blank lines and
    `n_dup_lines` those that duplicate an earlier one. `n_repeat_words` counts the words covered by
    8-grams that occur more than once, including their first occurrences.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def binomial_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Return the exact binomial P(X <= `successes`), for 0 < probability < 1. Terms are computed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_ratio = F.log((trials - k) / (k + 1) * probability / (1 - probability))
        return F.array(acc[0] + F.exp(acc[1]), acc[1] + log_ratio)

    initial = F.array(F.lit(0.0), trials * F.log1p(-probability))
    return F.least(
        F.aggregate(F.sequence(F.lit(0), successes), initial, add_term)[0], F.lit(1.0)
    )


def binomial_upper_bound(successes: Column, trials: Column, alpha: Column) -> Column:
    """Return the one-sided Clopper-Pearson upper bound on a rate, at confidence level 1 - `alpha`."""

    def bisect(bounds: Column, _: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        is_below_bound = binomial_cdf(successes, trials, midpoint) > alpha
        return F.when(is_below_bound, F.array(midpoint, bounds[1])).otherwise(
            F.array(bounds[0], midpoint)
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTIONS)), F.lit([0.0, 1.0]), bisect
    )[1]


def compute_document_metrics(
    documents: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Materialize `doc_id`, `stratum`, the `text_metrics` counts and `base_failed` for each row.

    A text fails the base checks if it has under 20 words (including null and empty texts) or over 30% repeated words.
    """
    metrics = documents.select(
        "doc_id",
        F.col(stratum_col).cast("string").alias("stratum"),
        F.inline(F.array(text_metrics(text_or_empty()))),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stored(
        metrics.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
        ),
        "measures",
    )


def _stratum_key() -> Column:
    """Wrap the stratum in a struct to make a null-safe join key."""
    return F.struct("stratum").alias("stratum_key")


def _holdout_counts(
    metrics: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count documents by stratum, label (`good`, null if unknown) and the first level at which each rule rejects."""
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    resolved_labels = labels_by_doc.agg(
        F.when(F.min("quality") == F.max("quality"), F.min("quality") == 1).alias(
            "good"
        )
    )
    labelled = HotKeys.of(metrics, ["doc_id"]).join(metrics, resolved_labels, "left")
    is_good = F.when(~F.col("base_failed"), F.col("good"))
    levels = F.when(
        is_good.isNotNull(), F.array(*(rule.first_level() for rule in rules))
    )
    return labelled.groupBy(
        _stratum_key(), is_good.alias("good"), levels.alias("levels")
    ).count()


def _certify_levels(holdout: DataFrame, risk: float, alpha: float) -> DataFrame:
    """Return each test group's strictest level, if any, whose combined false rejection rate is certified within `risk`."""
    rejected_count = F.sum(
        F.when(F.array_min("levels") <= F.col("level"), F.col("count")).otherwise(0)
    )
    level_counts = (
        holdout.filter("good")
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
        .groupBy("tested", "level")
        .agg(F.sum("count").alias("n_good"), rejected_count.alias("n_rejected"))
    )
    n_rejected = F.col("n_rejected")
    n_good = F.col("n_good")
    # P-values increase with the level, so this filter is equivalent to fixed-sequence testing.
    passed = level_counts.filter(
        F.when(
            n_rejected < risk * n_good,
            binomial_cdf(n_rejected, n_good, F.lit(risk)) <= alpha,
        )
    )
    strictest = passed.groupBy("tested", "n_good").agg(
        F.max("level").alias("certified_level"), F.max("n_rejected").alias("n_rejected")
    )
    return strictest.withColumn(
        "risk_bound", binomial_upper_bound(n_rejected, n_good, F.lit(alpha))
    )


def _choose_cutoffs(
    holdout: DataFrame, certified: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Select each rule's cutoff with the fewest misclassifications per certified group. Ties use the median level."""
    is_misclassified = (F.col("first_level") <= F.col("level")) == F.col("good")
    best_levels = (
        holdout.select("*", F.posexplode("levels").alias("rule", "first_level"))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
        .groupBy("tested", "rule", "level")
        .agg(
            F.sum(F.when(is_misclassified, F.col("count")).otherwise(0)).alias("errors")
        )
        .join(certified, "tested")
        .filter("level <= certified_level")
        .withColumn(
            "fewest", F.min("errors").over(Window.partitionBy("tested", "rule"))
        )
        .filter("errors = fewest")
        .groupBy("tested", "rule")
        .agg(
            F.expr(
                "CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY level) AS int) AS level"
            )
        )
    )
    rule_name = F.lit([rule.name for rule in rules])[F.col("rule")]
    cutoff = F.lit([rule.ladder() for rule in rules])[F.col("rule")][F.col("level")]
    entries = F.sort_array(F.collect_list(F.struct(rule_name, cutoff)))
    return best_levels.groupBy("tested").agg(
        F.map_from_entries(entries).alias("cutoffs")
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    guarantee: RiskGuarantee = RiskGuarantee(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Select cutoffs for each stratum of `compute_document_metrics` from `labels` (doc_id, quality: 1 good, 0 bad).

    Null and conflicting labels are ignored and duplicates count once. Strata with too few good labels
    to pass any test are `pooled` and share one guarantee. `cutoffs` is null if no level can be certified.

    Returns:
        `stratum`, `pooled`, `cutoffs` by rule name, and the test statistics: `n_rejected` of the `n_good`
        documents labelled good are rejected at `certified_level`, giving the upper bound `risk_bound` on
        the true false rejection rate.
    """
    holdout = stored(_holdout_counts(metrics, labels, rules), "holdout")
    strata = holdout.groupBy("stratum_key").agg(
        F.sum(F.when(F.col("good"), F.col("count"))).alias("own_good")
    )
    alpha = (1 - guarantee.confidence) / max(strata.filter("own_good > 0").count(), 1)
    is_pooled = F.pow(F.lit(1 - guarantee.risk), F.zeroifnull("own_good")) > alpha
    test_group = F.struct(
        is_pooled.alias("pooled"),
        F.when(~is_pooled, F.col("stratum_key.stratum")).alias("stratum"),
    )
    strata = strata.select("stratum_key", test_group.alias("tested"))
    holdout = holdout.filter("good IS NOT NULL").join(strata, "stratum_key")
    certified = stored(_certify_levels(holdout, guarantee.risk, alpha), "certified")
    cutoffs = certified.join(_choose_cutoffs(holdout, certified, rules), "tested")
    stat_cols = ["n_good", "n_rejected", "certified_level", "risk_bound"]
    calibration = strata.join(cutoffs, "tested", "left").select(
        "stratum_key.*", "tested.pooled", "cutoffs", *stat_cols
    )
    return stored(calibration, "cutoffs")


def apply_rules(
    metrics: DataFrame, calibration: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add `kept`, the names of the `failed_rules` and the stratum's `risk_bound`. A score equal to its cutoff passes."""
    keyed = metrics.select("*", _stratum_key())
    cutoffs = calibration.select(_stratum_key(), "cutoffs", "risk_bound")
    failures = (
        F.when(F.expr(rule.score) > F.col("cutoffs")[rule.name], rule.name)
        for rule in rules
    )
    failed_rules = F.array_compact(F.array(*failures))
    passes_checks = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    joined = HotKeys.of(keyed, ["stratum_key"]).join(keyed, cutoffs, "left")
    return joined.select(
        *metrics.columns,
        passes_checks.alias("kept"),
        failed_rules.alias("failed_rules"),
        "risk_bound",
    )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Calibrate and apply the quality rules, returning metrics and a pass/fail result for every input row.

    Duplicate rows are preserved, null is treated as its own stratum, and a row with a null `doc_id` is
    unlabelled. Other columns are ignored. Without usable labels only the base checks apply, and an
    empty input returns no rows.
    """
    metrics = compute_document_metrics(documents, stratum_col)
    return apply_rules(metrics, calibrate(metrics, labels, guarantee))
