"""Corpus-wide passage deduplication over sliding windows of lines, using only built-in functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyband.llm.columns import (
    document_key,
    fingerprint,
    to_keyed_rows,
    recount_chars,
)
from tallyband.operators.joins import broadcast_if_small
from tallyband.operators.skew import with_group_totals
from tallyband.workspace import materialize

WINDOW_LINES = 3


def dedup_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``removed_lines``.

    Lines are split on LF, indexed from 0 and compared exactly. The first occurrence of each window of ``window_size``
    lines is kept, ordered by ``doc_id`` and then position. A line is removed if it falls within any later occurrence,
    even in the same document.

    Whitespace-only windows are ignored. Texts shorter than one window are unchanged, as are null and empty texts,
    which have zero lines. Null ids sort last, and texts that share an id are ordered by hash. Rows with the same id
    and text are treated as one document and get the same result. Other columns are ignored.
    """
    return _remove_duplicate_windows(docs.select("doc_id", "text"), window_size).select(
        "row.*", "n_lines", "removed_lines"
    )


def drop_repeated_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate text as in ``dedup_lines``, keeping all columns and dropping rows whose lines were all removed."""
    deduplicated = _remove_duplicate_windows(docs, window_size)
    all_lines_removed = (col("n_lines") > 0) & (size("removed_lines") == col("n_lines"))
    return recount_chars(deduplicated.filter(~all_lines_removed).select("row.*"))


def _find_duplicate_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the ``key`` and ``start`` of every window that duplicates an earlier one."""
    lines = docs.select(document_key(), split("text", "\n").alias("lines"))
    n_windows = greatest(size("lines") - (window_size - 1), lit(0))
    shifted = [
        F.slice("lines", offset + 1, n_windows).alias(f"line_{offset}")
        for offset in range(window_size)
    ]
    windows = lines.select(
        "key", posexplode(arrays_zip(*shifted)).alias("start", "lines")
    )
    passage = concat_ws(
        "\n", *[f"lines.line_{offset}" for offset in range(window_size)]
    )
    hashed = windows.filter(passage.rlike(r"\S")).select(
        fingerprint(passage).alias("passage"), struct("key", "start").alias("place")
    )
    occurrences = with_group_totals(
        materialize(hashed, "windows"),
        "passage",
        "place",
        {"first": (F.min, col("place"))},
    )
    return occurrences.filter(col("place") != col("first")).select("place.*")


def _remove_duplicate_windows(docs: DataFrame, window_size: int) -> DataFrame:
    window_indices = sequence("start", col("start") + (window_size - 1))
    merged = sort_array(array_distinct(flatten(collect_list(window_indices))))
    removals = materialize(
        _find_duplicate_windows(docs, window_size)
        .groupBy("key")
        .agg(merged.alias("removed")),
        "removals",
    )
    rows = to_keyed_rows(docs).join(broadcast_if_small(removals), "key", "left")
    rows = rows.withColumn("lines", split("row.text", "\n"))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return rows.select(
        col("row")
        .withField("text", coalesce(deduplicated_text, "row.text"))
        .alias("row"),
        when(col("row.text") != "", size("lines")).otherwise(0).alias("n_lines"),
        coalesce("removed", array()).alias("removed_lines"),
    )
