"""Document quality rules as a short-circuit cascade, using only Spark SQL expressions.

Each rule's cost and rejections are profiled on a sample. The rules are then combined into a single
`CASE WHEN`, ordered by rejections per unit cost, so evaluation stops at the first rule that rejects
a document. Rule order affects cost, never pass/fail. Applying the rules needs no groupBy or join.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simcost.llm.corpus import columns_except, spread, text_or_empty
from simcost.llm.words import WORD_PATTERN
from simcost.session import cached

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOL_PATTERN = r"[#*$%&|<>]"

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Timing differences below this threshold are measurement noise.
_CLOCK_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A quality rule. `rejects` is a SQL predicate on `text` and `METRIC_COLUMNS`; null passes."""

    name: str
    rejects: str

    @property
    def condition(self) -> Column:
        return F.coalesce(F.expr(self.rejects), F.lit(False))


DEFAULT_RULES = (
    Rule(
        "few_letters",
        r"2 * regexp_count(text, r'(?:^|\s)[^\s\p{L}]++(?!\S)') > n_words",
    ),
    Rule("shouting", r"2 * regexp_count(text, r'\p{Lu}{2,}+\S*+') > n_words"),
    Rule("trailing_off", r"10 * regexp_count(text, r'(?m)(?:\.\.\.|…)$') > n_words"),
    Rule("broken_encoding", r"20 * regexp_count(text, r'\x{FFFD}') > n_words"),
    Rule(
        "repeated_lines",
        r"n_dup_lines > 2 AND 2 * n_dup_lines > regexp_count(text, r'\S[^\n]*')",
    ),
    Rule("symbols", "4 * n_symbols > n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its runtime on the sample, and its rejection rate among the rows that reach it."""

    rule: Rule
    seconds: float
    rejection_rate: float


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the `METRIC_COLUMNS`. Null or blank text gets zero counts and fails the base check.

    * `word_chars`: code points in words. `n_symbols`: occurrences of characters in `#*$%&|<>`.
    * `n_dup_lines`: non-blank lines that duplicate an earlier line in the document.
    * `n_repeat_words`: words covered by 8-word windows that occur more than once in the document.
    * `base_failed`: fewer than 20 words, or more than 30% of words in repeated windows.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = _let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            _let(lines, _repeat_count).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    # A generator is evaluated once per row; a projection would be inlined into downstream filters.
    metrics_df = docs.select(
        *columns_except(docs, METRIC_COLUMNS), F.inline_outer(F.array(counts))
    )
    return metrics_df.withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 1000
) -> list[CascadeStep]:
    """Order `rules` by rejections per second on a random sample of about `sample_rows` documents.

    Each step picks the best rule for the documents that passed all previous rules, so a rule that
    is redundant with an earlier one is ranked lower.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    texts = spread(docs).select("text").sample(fraction, seed=0)
    with cached(measure_quality(texts).where("NOT base_failed")) as sample:
        reject_flags = F.array(*(rule.condition for rule in rules)).alias("verdicts")
        patterns = [
            tuple(row) for row in sample.groupBy(reject_flags).count().collect()
        ]
        overhead = _time_condition(sample, F.lit(False))
        costs = [
            max(_time_condition(sample, r.condition) - overhead, _CLOCK_SECONDS)
            for r in rules
        ]
    return order_rules(rules, costs, patterns)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    patterns: Sequence[tuple[Sequence[bool], int]],
) -> list[CascadeStep]:
    """Order rules greedily, given `patterns` of (per-rule rejection flags, document count)."""
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejections = {
            i: sum(count for flags, count in patterns if flags[i]) for i in remaining
        }
        best = max(remaining, key=lambda i: (rejections[i] / costs[i], -costs[i]))
        input_count = max(sum(count for _, count in patterns), 1)
        steps.append(
            CascadeStep(rules[best], costs[best], rejections[best] / input_count)
        )
        remaining.remove(best)
        patterns = [(flags, count) for flags, count in patterns if not flags[best]]
    return steps


def apply_cascade(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `METRIC_COLUMNS`, `rejected_by` ('base', the first failed rule, or null) and `kept`.

    Each row is evaluated on its own text, so duplicate rows get the same result. IDs are ignored.
    """
    reason = F.when(F.col("base_failed"), "base")
    for rule in rules:
        reason = reason.when(rule.condition, rule.name)
    evaluated_df = measure_quality(spread(docs)).withColumn("rejected_by", reason)
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 1000
) -> DataFrame:
    """Order the rules for `docs` with `plan_cascade`, then run them with `apply_cascade`."""
    return apply_cascade(
        docs, [step.rule for step in plan_cascade(docs, rules, sample_rows)]
    )


def _time_condition(sample: DataFrame, condition: Column) -> float:
    """Time `condition` in seconds. Takes the best of two runs, since the first includes codegen."""

    def time_once() -> float:
        start = time.perf_counter()
        sample.select(condition).write.format("noop").mode("append").save()
        return time.perf_counter() - start

    return min(time_once(), time_once())


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _repeat_count(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1),
        lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )

    def count_covered(windows: Column) -> Column:
        n_covered = _let(_repeated_window_starts(windows), _count_covered_words)
        return F.when(_repeat_count(windows) > 0, n_covered).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW, _let(windows, count_covered)
    ).otherwise(0)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the ascending positions of duplicate windows, found by comparing sorted neighbors."""
    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )

    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda entry, i: (entry["window"] == F.get(sorted_windows, i - 1)["window"])
            | (entry["window"] == F.get(sorted_windows, i + 1)["window"]),
        )

    return F.sort_array(_let(F.sort_array(indexed_windows), find_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)
