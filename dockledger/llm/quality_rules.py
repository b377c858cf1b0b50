"""Document quality rules, with failures stored as a bitmask in a metrics table.

The texts are scanned once to compute each document's metrics and one bit per failed rule. A policy
is a mask over those bits, so changing the policy or running a rule ablation reads only the metrics
table. Only built-in Spark expressions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.llm.columns import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    window_at,
    window_starts,
    split_words,
)
from dockledger.session import resolve_work_dir

REPEAT_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityRule:
    """A named predicate on the metrics struct that is true when a document fails the rule."""

    name: str
    fails: Callable[[Column], Column]


def _exceeds_percent(
    numerator: str, percent: int, denominator: str
) -> Callable[[Column], Column]:
    return lambda metrics: 100 * metrics[numerator] > percent * metrics[denominator]


# A rule's index is its bit position in stored metrics tables, so append new rules at the end.
QUALITY_RULES = (
    QualityRule("few_words", lambda metrics: metrics.n_words < 20),
    QualityRule("repeated_passages", _exceeds_percent("n_repeat_words", 30, "n_words")),
    QualityRule("symbols", _exceeds_percent("n_symbols", 10, "n_words")),
    QualityRule("capitals", _exceeds_percent("n_capitals", 60, "n_letters")),
    QualityRule(
        "few_letters", lambda metrics: 2 * metrics.n_letters < metrics.word_chars
    ),
    QualityRule(
        "short_words", lambda metrics: metrics.word_chars < 2 * metrics.n_words
    ),
    QualityRule(
        "long_words", lambda metrics: metrics.word_chars > 15 * metrics.n_words
    ),
    QualityRule("repeated_lines", _exceeds_percent("n_dup_lines", 30, "n_lines")),
    QualityRule("bullet_lines", _exceeds_percent("n_bullet_lines", 90, "n_lines")),
    QualityRule("ellipsis_lines", _exceeds_percent("n_ellipsis_lines", 30, "n_lines")),
    QualityRule("many_words", lambda metrics: metrics.n_words > 100_000),
)
RULE_BITMASKS = {rule.name: 1 << index for index, rule in enumerate(QUALITY_RULES)}


@dataclass(frozen=True)
class FilterPolicy:
    """A versioned set of rules to enforce. Published versions must not be modified."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the enforced rules."""
        return sum(RULE_BITMASKS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to the rules this policy enforces."""
        return F.col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = FilterPolicy(1, ("few_words", "repeated_passages"))
STANDARD_POLICY = FilterPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "capitals",
        "few_letters",
        "short_words",
        "long_words",
    ),
)
STRICT_POLICY = FilterPolicy(
    3,
    (
        *STANDARD_POLICY.rules,
        "repeated_lines",
        "bullet_lines",
        "ellipsis_lines",
        "many_words",
    ),
)


def _find_repeated_window_starts(hashes: Column) -> Column:
    """Return the ascending positions of duplicate hashes, found by sorting to make them adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            previous = F.get(sorted_entries, i - 1)
            following = F.get(sorted_entries, i + 1)
            return (previous["hash"] == entry["hash"]) | (
                following["hash"] == entry["hash"]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    entries = F.transform(
        hashes, lambda value, i: F.named_struct(F.lit("hash"), value, F.lit("start"), i)
    )
    return bind_once(F.sort_array(entries), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be sorted ascending."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(
            start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    def count_from_hashes(hashes: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            bind_once(_find_repeated_window_starts(hashes), _count_covered_words),
        ).otherwise(0)

    window_hashes = F.transform(
        window_starts(words, REPEAT_WINDOW_WORDS),
        lambda start: F.xxhash64(*window_at(words, start, REPEAT_WINDOW_WORDS)),
    )
    return bind_once(window_hashes, count_from_hashes)


def _compute_text_metrics(
    text: Column, words: Column, lines: Column
) -> dict[str, Column]:
    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    word_chars = F.length(F.concat_ws("", words))
    return {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars_excluding(r"[^#*$%&|<>]+"),
        "n_letters": word_chars - count_chars_excluding(r"[\p{L}\p{M}\s]+"),
        "n_capitals": count_chars_excluding(r"\P{Lu}+"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"\A\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"[.…](?<=\.\.\.|…)\s*\z"),
        "n_repeat_words": _count_repeated_words(words),
    }


def _compute_failure_bits(metrics: Column) -> Column:
    bits = (
        F.when(rule.fails(metrics), RULE_BITMASKS[rule.name]).otherwise(0)
        for rule in QUALITY_RULES
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits).cast("long")


def compute_quality_metrics(text: Column) -> Column:
    """Return a struct of the text's quality metrics and ``failure_bits``, all of type long.

    Characters are counted as code points; ``word_chars`` counts those within words. Lines are split
    on line feeds and ignored if they contain no words; ``n_dup_lines`` counts lines that duplicate
    an earlier one. ``n_repeat_words`` counts words covered by an 8-word window that occurs more
    than once in the text, including its first occurrence.
    """

    def build_struct(words: Column, lines: Column) -> Column:
        fields = _compute_text_metrics(text, words, lines).items()
        return F.struct(*(value.cast("long").alias(name) for name, value in fields))

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics_struct = bind_once(
        split_words(text),
        lambda words: bind_once(
            nonblank_lines, lambda lines: build_struct(words, lines)
        ),
    )
    return bind_once(
        metrics_struct,
        lambda metrics: metrics.withField(
            "failure_bits", _compute_failure_bits(metrics)
        ),
    )


def write_quality_metrics(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``doc_id`` and the ``compute_quality_metrics`` fields to a new directory and read back.

    Each input row produces one output row, even with a null or duplicate id; other columns are
    ignored. Null text is treated as empty: all its metrics are zero and it fails only
    ``few_words``. Texts are never truncated. Empty input produces an empty table.
    """
    metrics_df = docs.select(
        "doc_id", F.inline(F.array(compute_quality_metrics(text_or_empty())))
    )
    output_dir = resolve_work_dir(docs.sparkSession, output_dir)
    metrics_df.write.parquet(output_dir)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(output_dir)


def apply_policy(
    metrics_df: DataFrame, policy: FilterPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version`` columns to the metrics, overwriting any existing ones."""
    policy_columns = {
        "kept": policy.violations() == 0,
        "policy_version": F.lit(policy.version),
    }
    return metrics_df.withColumns(policy_columns)


def filter_by_policy(
    docs: DataFrame, policy: FilterPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows whose text passes the policy, unchanged. Runs per row, with no shuffle."""
    failure_bits = compute_quality_metrics(text_or_empty())["failure_bits"]
    return docs.where(failure_bits.bitwiseAND(policy.mask) == 0)


def compute_rule_ablations(
    metrics_df: DataFrame, policy: FilterPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the impact of each rule. Returns one row per rule, or no rows for empty input.

    ``n_failing`` counts the documents that fail the rule. ``n_decided`` counts those that fail no
    other rule in the policy, and ``decided_words`` is their total word count. They would be kept if
    an ``enforced`` rule were disabled, or dropped if an unenforced one were enabled.
    ``always_with`` and ``ever_with`` are the bitwise AND and OR of the failing documents' bits.
    """
    pattern_counts = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = F.map_from_arrays(
        F.lit(list(RULE_BITMASKS)), F.lit(list(RULE_BITMASKS.values()))
    )
    bit = F.col("bit")
    fails = F.col("failure_bits").bitwiseAND(bit) != 0
    is_sole_failure = fails & (policy.violations().bitwiseAND(F.bitwise_not(bit)) == 0)
    return (
        pattern_counts.select("*", F.explode(rules).alias("rule", "bit"))
        .groupBy("rule", "bit", (bit.bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            F.sum(F.when(fails, F.col("documents")).otherwise(0)).alias("n_failing"),
            F.sum(F.when(is_sole_failure, F.col("documents")).otherwise(0)).alias(
                "n_decided"
            ),
            F.sum(F.when(is_sole_failure, F.col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            F.bit_and(F.when(fails, F.col("failure_bits"))).alias("always_with"),
            F.bit_or(F.when(fails, F.col("failure_bits"))).alias("ever_with"),
        )
    )
