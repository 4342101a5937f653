"""Heuristic quality filters with cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed. The others are calibrated per stratum on labelled documents, which are a
true holdout because the rules and their candidate cutoffs are defined in advance. A cutoff is
certified if an exact binomial test rejects the hypothesis that it exceeds its share of the false
rejection budget. A Bonferroni correction covers all strata, rules and budget splits. The cutoffs of
one rule are nested, so they form a fixed-sequence test that needs no further correction.

Only built-in Spark functions are used, and document text is never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.corpus import configure_for_text, sanitized_text
from rollcall.llm.expressions import binomial_lower_tail, let
from rollcall.operators.relational import join_lookup, drop_nulls
from rollcall.session import is_broadcastable
from rollcall.sources.scratch import materialize, materialize_and_measure

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3
# Candidate cutoffs, as multiples of a rule's conventional threshold (``customary_limit``).
CUTOFF_MULTIPLIERS = [2 ** (step / 4) for step in range(-12, 25)]


class QualityRule(NamedTuple):
    """Rejects documents whose ``signal`` exceeds a cutoff.

    ``signal`` is a SQL expression over the columns added by ``compute_quality_metrics``.
    """

    name: str
    signal: str
    customary_limit: float

    def cutoffs(self) -> Column:
        return F.lit([self.customary_limit * factor for factor in CUTOFF_MULTIPLIERS])


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    QualityRule("repetition", "try_divide(n_repeat_words, n_words)", 0.3),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.3),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.3),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 10.0),
    QualityRule("short_words", "try_divide(n_words, word_chars)", 1 / 3),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the rules, plus ``text_hash`` and ``base_failed``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any word trigram that occurs more than once. A text fails the base rules if
    it has under 50 words or over half its words are in such trigrams. All counts are 0 for null
    text.
    """

    def build_metrics(text: Column, words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "text_hash": F.xxhash64(text),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    def compute_text_metrics(text: Column) -> Column:
        all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            all_words,
            lambda words: let(
                non_blank_lines, lambda lines: build_metrics(text, words, lines)
            ),
        )

    # Use a generator expression so that downstream filters don't recompute the metrics per use.
    metric_cols = F.inline(F.array(let(sanitized_text(), compute_text_metrics)))
    metrics_df = docs.drop(*docs.select(metric_cols).columns).select("*", metric_cols)
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the calibrated ``cutoff`` per ``stratum`` and ``rule``, with its test statistics.

    With the given confidence, simultaneously across all strata, the selected rules together reject
    at most ``max_false_rejection`` of the good documents that pass the base rules. ``labels`` has
    ``doc_id`` and ``label`` (1 means good). Rows with a null in either are ignored, and duplicate
    texts count once. Among the certified choices, the one that classifies the most labelled
    documents correctly is selected. A stratum with too few labels gets no cutoffs. A null stratum
    is treated as the empty string.
    """
    configure_for_text(metrics_df.sparkSession)
    histogram_df, stats = materialize_and_measure(
        _build_cutoff_histogram(metrics_df, labels, stratum_col, rules),
        strata=F.count_distinct("stratum"),
    )
    significance = (1 - confidence) / (max(stats["strata"], 1) * len(rules) ** 2)

    def count_rejected(count_col: str) -> Column:
        return F.sum(
            F.when(F.col("exceeded") > F.col("step"), F.col(count_col)).otherwise(0)
        )

    rule_budget = max_false_rejection / F.col("parts")
    p_value = binomial_lower_tail(F.col("good_rejected"), F.col("n_good"), rule_budget)
    certified_df = (
        histogram_df.repartition("stratum")
        .withColumn("step", F.explode(F.lit(list(range(len(CUTOFF_MULTIPLIERS))))))
        .groupBy("stratum", "number", "step")
        .agg(
            F.sum("good").alias("n_good"),
            count_rejected("good").alias("good_rejected"),
            count_rejected("bad").alias("bad_rejected"),
        )
        .withColumn("gain", F.col("bad_rejected") - F.col("good_rejected"))
        .filter("gain > 0")
        .withColumn("parts", F.explode(F.lit(list(range(1, len(rules) + 1)))))
        .withColumn("p_value", p_value)
        .filter(F.col("p_value") <= significance)
    )
    rule_index = F.col("number")
    return materialize(
        _select_best_cutoffs(certified_df).select(
            "stratum",
            F.lit([rule.name for rule in rules])[rule_index].alias("rule"),
            F.array(*(rule.cutoffs() for rule in rules))[rule_index][
                F.col("step")
            ].alias("cutoff"),
            rule_budget.alias("max_false_rejection"),
            *("n_good", "good_rejected", "bad_rejected", "p_value"),
        )
    )


def evaluate_quality_rules(
    metrics_df: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` (rule names) and ``kept`` (true if no base or calibrated rule fails)."""
    metrics_df = metrics_df.drop("failed_rules", "kept")
    cutoffs_by_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    rule_names = F.lit([rule.name for rule in rules])
    signals_df = metrics_df.select(
        F.struct(metrics_df["*"]).alias("row"),
        _stratum_name(stratum_col),
        F.array(*(F.expr(rule.signal) for rule in rules)).alias("signals"),
    )
    failed_rules = F.filter(
        rule_names, lambda name, i: F.col("signals")[i] > F.col("cutoffs")[name]
    )
    evaluated_df = join_lookup(
        signals_df, materialize(cutoffs_by_stratum), "stratum"
    ).select("row.*", failed_rules.alias("failed_rules"))
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Calibrate the rules on the labelled subset and return the passing rows with all columns."""
    input_df = docs.select(
        F.struct(docs["*"]).alias("document"),
        "doc_id",
        "text",
        _stratum_name(stratum_col),
    )
    labelled_ids = labels.select("doc_id")
    holdout_df = input_df
    if is_broadcastable(labelled_ids):
        holdout_df = input_df.join(F.broadcast(labelled_ids), "doc_id", "left_semi")
    cutoffs = calibrate_cutoffs(compute_quality_metrics(holdout_df), labels, "stratum")
    return (
        evaluate_quality_rules(compute_quality_metrics(input_df), cutoffs, "stratum")
        .filter("kept")
        .select("document.*")
    )


def _stratum_name(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("stratum")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-gram hashes finds a small set of candidates, which are then compared by text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def filter_duplicates(sorted_entries: Column, key) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            entry_key = key(entry)
            return (key(F.get(sorted_entries, i - 1)) == entry_key) | (
                key(F.get(sorted_entries, i + 1)) == entry_key
            )

        return F.filter(sorted_entries, is_duplicate)

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def unpack_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    candidates = let(
        F.sort_array(F.transform(starts, pack_hash_and_start)),
        lambda sorted_entries: filter_duplicates(
            sorted_entries, lambda entry: F.shiftright(entry, 32)
        ),
    )
    repeated_ngrams = let(
        F.sort_array(F.transform(candidates, unpack_ngram)),
        lambda sorted_entries: filter_duplicates(
            sorted_entries, lambda entry: entry["words"]
        ),
    )
    covered_positions = F.transform(
        repeated_ngrams["start"],
        lambda start: F.sequence(start, start + WINDOW_WORDS - 1),
    )
    count = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def _build_cutoff_histogram(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum_col: str,
    rules: Sequence[QualityRule],
) -> DataFrame:
    """Count labelled texts by stratum, rule index (``number``) and number of cutoffs ``exceeded``.

    A bad text is attributed only to the rule it violates most, so that no rule is selected for
    rejecting texts that another rule already rejects.
    """

    def count_exceeded(rule: QualityRule) -> Column:
        return F.size(
            F.filter(rule.cutoffs(), lambda cutoff: F.expr(rule.signal) > cutoff)
        )

    valid_labels = drop_nulls(
        labels.select("doc_id", (F.col("label") == 1).alias("is_good"))
    )
    examples_df = (
        metrics_df.filter("NOT base_failed")
        .select(
            "doc_id",
            "text_hash",
            _stratum_name(stratum_col),
            F.array(*map(count_exceeded, rules)),
        )
        .toDF("doc_id", "text_hash", "stratum", "by_rule")
        .join(valid_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    is_worst_violation = F.col("number") + 1 == F.array_position(
        "by_rule", F.array_max("by_rule")
    )
    return (
        examples_df.select("*", F.posexplode("by_rule").alias("number", "exceeded"))
        .groupBy("stratum", "number", "exceeded")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good") & is_worst_violation).alias("bad"),
        )
    )


def _select_best_cutoffs(certified_df: DataFrame) -> DataFrame:
    """Select each stratum's highest-gain cutoffs, with at most ``parts`` rules per budget split."""
    steps_from_default = F.abs(F.col("step") - CUTOFF_MULTIPLIERS.index(1))
    rule_window = Window.partitionBy("stratum", "parts", "number")
    split_window = Window.partitionBy("stratum", "parts")
    stratum_window = Window.partitionBy("stratum").orderBy(
        F.desc("total_gain"), "parts"
    )
    by_gain = F.desc("gain")
    return (
        certified_df.withColumn(
            "place",
            F.rank().over(rule_window.orderBy(by_gain, steps_from_default, "step")),
        )
        .filter("place = 1")
        .withColumn("place", F.rank().over(split_window.orderBy(by_gain, "number")))
        .filter("place <= parts")
        .withColumn("total_gain", F.sum("gain").over(split_window))
        .withColumn("place", F.rank().over(stratum_window))
        .filter("place = 1")
    )
