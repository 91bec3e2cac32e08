from __future__ import annotations

from collections import Counter

from simcost.llm.line_dedup import LineDedupConfig, remove_duplicate_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    apply_random_edits,
    id_order,
    generate_text,
    shingle_set,
    cluster_by_similarity,
    with_conflicting_columns,
    words,
)


def expected_texts(records):
    distinct_lines = sorted(
        {
            line
            for _, text in records
            for line in (text or "").split("\n")
            if words(line)
        }
    )
    shingle_sets = [
        shingle_set(line, LineDedupConfig.shingle_chars) for line in distinct_lines
    ]
    labels = dict(zip(distinct_lines, cluster_by_similarity(shingle_sets)))
    first_occurrences = {}
    for doc_id, text in sorted(records, key=lambda record: id_order(record[0])):
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for n, line in enumerate(doc_lines)
            if not words(line)
            or first_occurrences.setdefault(labels[line], (doc_id, n)) == (doc_id, n)
        ]
        yield doc_id, "\n".join(retained_lines), len(doc_lines), len(doc_lines) - len(
            retained_lines
        )


def test_line_dedup_matches_pairwise_comparison(spark):
    banner = generate_text("banner", 40)
    long_line = generate_text("long", 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(n, 20)}\n\n{apply_random_edits(banner, n, n % 5)}\nHome\n{generate_text(n, 20)}!\n"
            for n in range(40)
        ),
        long_line,
        f"ab\n{apply_random_edits(long_line, 0, 50)}\nabc\nab",
    ]
    duplicate_row = (-5, f"{generate_text('repeated', 20)}\nHome")
    records = [
        *enumerate(reversed(texts)),
        duplicate_row,
        duplicate_row,
        (None, f"{banner}\nnameless line"),
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "n_lines", "lines", "removed"
    )
    result = remove_duplicate_lines(docs).cache()
    assert collect_row_counts(
        result, "doc_id", "text", "n_lines", "n_removed"
    ) == Counter(expected_texts(records))
    assert_columns_preserved(result, docs)


def test_deduplicates_line_shared_by_all_documents_without_broadcast(spark, at_scale):
    banner = generate_text("banner", 40)
    records = [
        (
            n,
            f"Home\n{generate_text(n, 15)}\n{apply_random_edits(banner, n, n % 2)}\nHome",
        )
        for n in range(60)
    ]
    result = remove_duplicate_lines(documents(spark, records))
    assert collect_row_counts(
        result, "doc_id", "text", "n_lines", "n_removed"
    ) == Counter(expected_texts(records))


def test_empty_table(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
