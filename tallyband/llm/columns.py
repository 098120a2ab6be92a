"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    forall,
    length,
    lit,
    lpad,
    make_valid_utf8,
    struct,
    unhex,
    xxhash64,
)


def sanitised_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 bytes as the replacement character."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by ``doc_id``, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.hash("text").alias("text_hash")
    ).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` with its columns nested in ``row``, avoiding collisions with temporary columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def recount_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, after ``text`` has been modified."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def fingerprint(*cols: Column | str) -> Column:
    """Compute a 128-bit hash of ``cols``. A 64-bit hash would produce collisions on a large corpus."""
    hashes = [lpad(F.hex(xxhash64(lit(salt), *cols)), 16, "0") for salt in range(2)]
    return unhex(concat(*hashes))


def is_valid_vector(vector: Column) -> Column:
    """Check that cosine similarity is defined for a vector: it is non-null, non-empty, non-zero and finite."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))
