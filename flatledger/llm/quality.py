"""Evaluate documents against quality rules and record the failures in a bitmask ledger.

Metrics are computed once per text, and each rule sets one bit of ``failed_rules``. A policy is a
mask over those bits. Once the ledger is stored, applying a new policy or measuring a rule's impact
takes only bitwise operations on that column, without rereading the text. No UDFs are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flatledger.llm.tasks import quoted, text_or_empty
from flatledger.llm.words import WORD_PATTERN

WHITE_SPACE = " \t\n\x0b\x0c\r"
ELLIPSES = ("...", "…", "...\r", "…\r")
WINDOW_WORDS = 8
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_exclamations",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_broken_chars",
)


@dataclass(frozen=True)
class QualityRule:
    """A SQL failure predicate over the metrics. Stored ledgers rely on stable bit assignments."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_few_words", "n_words < 20"),
    QualityRule(1, "repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    QualityRule(2, "symbols", "100 * n_symbols > 25 * n_words"),
    QualityRule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(
        4, "word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
    ),
    QualityRule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    QualityRule(6, "capitals", "100 * n_capitals > 50 * n_letters"),
    QualityRule(7, "exclamations", "100 * n_exclamations > 25 * n_words"),
    QualityRule(8, "broken_characters", "100 * n_broken_chars > word_chars"),
    QualityRule(9, "bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(10, "ellipsis_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(11, "short", "n_words < 50"),
    QualityRule(12, "too_many_words", "n_words > 100000"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that reject a document. Published versions are immutable; add a new one instead."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        bit_by_name = {rule.name: rule.bit for rule in RULES}
        return sum(1 << bit_by_name[name] for name in set(self.rules))

    def failures(self) -> Column:
        """Return ``failed_rules`` masked to this policy's rules."""
        return col("failed_rules").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return self.failures() == 0


BASE_POLICY = QualityPolicy("base", 1, ("too_few_words", "repeated_windows"))
WEB_POLICY_V1 = QualityPolicy(
    "web",
    1,
    (*BASE_POLICY.rules, "symbols", "repeated_lines", "word_length", "few_letters"),
)
WEB_POLICY_V2 = QualityPolicy(
    "web", 2, (*WEB_POLICY_V1.rules, "capitals", "exclamations", "broken_characters")
)
STRICT_POLICY = QualityPolicy(
    "strict",
    1,
    (*WEB_POLICY_V2.rules, "bullet_lines", "ellipsis_lines", "short", "too_many_words"),
)
POLICIES = (BASE_POLICY, WEB_POLICY_V1, WEB_POLICY_V2, STRICT_POLICY)
DEFAULT_POLICY = WEB_POLICY_V2


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns and ``failed_rules``, computed over the full ``text``.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by an eight-word window
    that occurs more than once in the text. Null or empty text scores zero on every metric, so it
    fails ``too_few_words``. Rows are evaluated independently, without a shuffle. Existing columns
    with the output names are replaced; others pass through.
    """
    passthrough_cols = map(quoted, docs.drop(*QUALITY_METRICS, "failed_rules").columns)
    # Unlike a projection, a generator is not inlined into the filters and rules that reference it.
    metrics_df = docs.select(
        *passthrough_cols, inline(array(_compute_metrics(text_or_empty("text"))))
    )
    failure_bits = [
        shiftleft(expr(rule.fails_if).cast("long"), rule.bit) for rule in RULES
    ]
    return metrics_df.withColumn(
        "failed_rules", reduce(lambda a, b: a.bitwiseOR(b), failure_bits)
    )


def apply_quality_policy(
    docs: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the rows that pass ``policy``, with the input columns unchanged."""
    ledger = with_quality_metrics(docs.select("text", struct("*").alias("document")))
    return ledger.filter(policy.keeps()).select("document.*")


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count retained documents and words per policy and rule, before and after toggling the rule.

    ``failing`` counts documents that fail the rule. ``kept_if_switched`` and ``words_if_switched``
    are the totals with the rule removed if it ``is_active``, or added otherwise. The ledger is
    pre-aggregated by failure bitmask. An empty ledger returns no rows.
    """
    policy_rule_pairs = [
        struct(
            lit(policy.name).alias("policy"),
            lit(policy.version).alias("version"),
            lit(rule.name).alias("rule"),
            lit(policy.mask).cast("long").alias("mask"),
            lit(1 << rule.bit).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in RULES
    ]
    bitmask_counts = ledger.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def sum_passing(count_col: str, mask_expr: str) -> Column:
        return expr(f"sum(IF(failed_rules & ({mask_expr}) = 0, {count_col}, 0))")

    return (
        bitmask_counts.select("*", inline(array(*policy_rule_pairs)))
        .groupBy("policy", "version", "rule", expr("mask & bit != 0 AS is_active"))
        .agg(
            (F.sum("documents") - sum_passing("documents", "bit")).alias("failing"),
            sum_passing("documents", "mask").alias("kept"),
            sum_passing("documents", "mask ^ bit").alias("kept_if_switched"),
            sum_passing("words", "mask").alias("words"),
            sum_passing("words", "mask ^ bit").alias("words_if_switched"),
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _compute_metrics(text: Column) -> Column:
    normalised_text = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), WHITE_SPACE[1:], text
    )
    text_parts = struct(
        array_remove(split(normalised_text, " "), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Strip the most common characters so that later regexes scan a much shorter string.
        regexp_replace(text, "[a-z ]+", "").alias("rare"),
    )

    def build_metrics_struct(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        rare_chars = parts["rare"]

        def count_chars(char_class: str) -> Column:
            return length(regexp_replace(rare_chars, f"[^{char_class}]+", ""))

        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        non_space_bytes = octet_length(replace(text, lit(" ")))
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _evaluate_once(words, _count_repeated_words),
            "n_lines": size(lines),
            "n_letters": non_space_bytes
            - octet_length(rare_chars)
            + count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_exclamations": count_chars("!"),
            "n_bullet_lines": count_matching_lines(r"\A\s*[-*•‣▪]\s"),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
            "n_broken_chars": count_chars(r"\x00-\x08\x0E-\x1F\x7F\x{FFFD}"),
        }
        return struct(
            *(metrics[name].cast("long").alias(name) for name in QUALITY_METRICS)
        )

    return _evaluate_once(text_parts, build_metrics_struct)


def _ends_with_ellipsis(line: Column) -> Column:
    return reduce(or_, (rtrim(line).endswith(suffix) for suffix in ELLIPSES))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Most texts have no duplicate window hashes and skip the exact comparison.
    """

    def get_window_words(start: Column) -> list[Column]:
        # Inside a lambda, ``slice`` would copy the whole text for every window.
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window_words(start)).alias("text"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    hashes = transform(starts, lambda start: xxhash64(*get_window_words(start)))
    windows = transform(starts, build_window_struct)
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) == size(starts), 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(sort_array(windows), _find_repeated_window_starts),
                _count_covered_words,
            )
        )
    )


def _find_repeated_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_text = get(ordered, index - 1)["text"]
        next_text = get(ordered, index + 1)["text"]
        return (window["text"] == prev_text) | (window["text"] == next_text)

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count covered words, clipping each window at the next start to avoid double counting."""
    clipped_lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(WINDOW_WORDS)),
    )
    return aggregate(clipped_lengths, lit(0), lambda total, words: total + words)
