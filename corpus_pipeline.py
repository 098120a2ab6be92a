"""Five-stage pipeline that turns raw documents into token ids packed into training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Each result is materialized
before the next stage reads it, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyband.llm.jaccard import drop_near_duplicates
from tallyband.llm.language import filter_identified, train_language_model
from tallyband.llm.lines import drop_repeated_lines
from tallyband.llm.queries import is_held_out, pack_documents
from tallyband.llm.secret_scan import mask_secrets
from tallyband.sources.parquet import repartition_for_parallelism
from tallyband.sources.tables import load_table
from tallyband.workspace import ARROW_BATCH_SETTING, ARROW_BATCH_SIZE, materialize


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Repartition a stage's input for parallelism and limit the session's Arrow batch size.

    Stages are evaluated lazily, so the limit is left in place. A batch size already set on the session is preserved.
    """
    conf = docs.sparkSession.conf
    conf.set(ARROW_BATCH_SETTING, conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE))
    return repartition_for_parallelism(docs, "doc_id")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified by a model trained on the corpus's own labels."""
    docs = _prepare_documents(docs)
    return filter_identified(docs, train_language_model(docs.filter(~is_held_out())))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents that contain only duplicates."""
    return drop_repeated_lines(_prepare_documents(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(_prepare_documents(docs), width=5, threshold=0.8)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, preserving the surrounding text."""
    return mask_secrets(_prepare_documents(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a training sequence."""
    return pack_documents(_prepare_documents(docs))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
