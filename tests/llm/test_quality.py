from __future__ import annotations

import re
from collections import Counter

from simcost.llm.quality import (
    METRIC_COLUMNS,
    Rule,
    apply_cascade,
    evaluate_quality,
    order_rules,
)
from tests.llm.support import (
    assert_columns_preserved,
    collect_row_counts,
    documents,
    build_edge_case_corpus,
    generate_text,
    windows,
    with_conflicting_columns,
    words,
)
from tests.support import physical_plan


def expected_measures(text):
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    repeated_positions = {
        n + k
        for n, ngram in enumerate(windows(tokens, 8))
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_without_python_udfs(spark):
    records = [
        *build_edge_case_corpus(),
        (1, "a #\n \n \na #\na # \n<a>"),
        (2, "w " * 8),
        (3, "w " * 9),
    ]
    docs = with_conflicting_columns(documents(spark, records), "kept", "n_words")
    result = evaluate_quality(docs)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
    assert collect_row_counts(result, "doc_id", *METRIC_COLUMNS) == Counter(
        (i, *expected_measures(t)) for i, t in records
    )
    assert result.where("base_failed AND kept").isEmpty()
    assert_columns_preserved(result, docs)


def test_each_rule_rejects_matching_low_quality_text(spark):
    # The low-quality samples are synthetic.
    clean_words = words(generate_text("clean", 60))
    texts_by_rule = {
        None: " ".join(clean_words),
        "base": "too short",
        "shouting": " ".join(clean_words).upper(),
        "symbols": "** ".join(clean_words),
        "few_letters": " ".join(map(str, range(100, 160))),
        "trailing_off": "...\n".join(
            f"{word}{n}" for n, word in enumerate(clean_words)
        ),
        "broken_encoding": "� ".join(clean_words),
        "repeated_lines": "\n".join([" ".join(clean_words), *["Buy"] * 7]),
        "word_length": " ".join(word * 9 for word in clean_words),
    }
    rows = (
        evaluate_quality(documents(spark, enumerate(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.rejected_by, row.kept) for row in rows] == [
        (r, r is None) for r in texts_by_rule
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [Rule("first", "n_words > 0"), Rule("second", "raise_error(text) IS NULL")]
    assert (
        apply_cascade(documents(spark, [(1, generate_text(1, 30))]), rules)
        .first()
        .rejected_by
        == "first"
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, "false") for name in ("dear", "echo", "cheap", "rare")]
    rejection_patterns = [
        ([1, 1, 1, 0], 50),
        ([1, 0, 0, 0], 20),
        ([0, 0, 0, 1], 5),
        ([0, 0, 0, 0], 25),
    ]
    steps = order_rules(rules, [10, 1.5, 1, 1], rejection_patterns)
    assert [step.rule.name for step in steps] == ["cheap", "rare", "dear", "echo"]
    assert [step.rejection_rate for step in steps[:2]] == [0.5, 0.1]


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
