"""Tests for line deduplication against a sequential reference implementation."""

import random

from pyspark.sql.functions import length

from tallyband.llm import queries
from tallyband.llm.duckdb_sql import LINE_DEDUP
from tallyband.llm.lines import dedup_lines, drop_repeated_lines
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import documents


def process_rows_sequentially(rows: list[tuple]) -> list[tuple]:
    seen_windows, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n") if text else [], set()
        for start, window in enumerate(zip(lines, lines[1:], lines[2:])):
            if window in seen_windows and "".join(window).strip():
                removed_indices.update(range(start, start + 3))
            seen_windows.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append(
            (doc_id, text and deduplicated_text, len(lines), sorted(removed_indices))
        )
    return results


def test_duplicate_window_removal_matches_sequential_reference(spark):
    rng = random.Random(0)
    lines = ["a", "A", "b", "c\r", "d", "é", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(300)]
    texts += [
        None,
        "",
        "\n".join(str(i % 60_000) for i in range(100_000)),
        *["x\ny\nz"] * 150,
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        dedup_lines(documents(spark, rows[::-1])), process_rows_sequentially(rows)
    )


def test_drops_emptied_documents_and_preserves_columns(spark):
    input_rows = [
        (None, "a\nb\nc\nmine"),
        *[(1, "a\nb\nc\nd")] * 2,
        (2, "b\nc\nd"),
        (3, "x\na\nb\nc\nd\ny"),
        (4, None),
        (5, ""),
    ]
    expected_rows = [
        (None, "mine"),
        *[(1, "a\nb\nc\nd")] * 2,
        (3, "x\ny"),
        (4, None),
        (5, ""),
    ]
    input_df, expected_df = (
        documents(spark, rows).withColumn("n_chars", length("text"))
        for rows in (input_rows, expected_rows)
    )
    assert_same_rows(drop_repeated_lines(input_df), expected_df)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(queries.line_dedup(spark, medium_dir), LINE_DEDUP, medium_dir)


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
