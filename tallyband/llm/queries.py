"""Queries that apply the corpus operators to the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    regexp_extract,
    sha2,
    size,
    transform,
    xxhash64,
)

from tallyband.llm import language, sentencepieces
from tallyband.llm.columns import sanitised_text
from tallyband.llm.embedding_dedup import embedding_groups
from tallyband.llm.jaccard import jaccard_groups
from tallyband.llm.lattice import PieceModel
from tallyband.llm.licences import scan_licences
from tallyband.llm.lines import dedup_lines
from tallyband.llm.neighbours import nearest_neighbours
from tallyband.llm.packing import pack_pieces
from tallyband.llm.secret_scan import PATTERN_SECRET_TYPES, find_secrets
from tallyband.llm.tokens import tokenize_into_pieces
from tallyband.llm.urls import Rule, classify_urls, url_path
from tallyband.sources.parquet import repartition_for_parallelism
from tallyband.sources.tables import load_table, load_tables

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Flag the third of the documents held out from training the language identification model."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return each piece of ``docs`` with its ``ids``, checksum and packed position, for ``assemble_sequences``."""
    return pack_pieces(_tokenize_documents(docs), SEQUENCE_TOKENS)


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the position of each piece of ``docs`` in the training sequences, with a checksum instead of its ids."""
    return pack_pieces(_tokenize_documents(docs).drop("ids"), SEQUENCE_TOKENS)


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    pieces = tokenize_into_pieces(
        docs, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        load_table(spark, data_dir, "documents"), "doc_id"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of at least 0.93, and select one to keep per group."""
    return embedding_groups(
        load_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    names = [kind.name for kind in PATTERN_SECRET_TYPES]
    return find_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *[size(filter_by_kind(name)).cast("long").alias(f"n_{name}") for name in names],
        sha2(format_spans(filter_by_kind(*names)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each embedding whose id is a multiple of 50."""
    vectors = load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_groups(_load_documents(spark, data_dir), width=3, threshold=0.9)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the category of the most restrictive one."""
    return scan_licences(_load_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document using a model trained without the held-out third."""
    docs = _load_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check whether the ids decode back to its text."""
    model = PieceModel.load(tokenizer_file("piece_bpe_32k.model"))
    docs = _load_documents(spark, data_dir).select(
        "doc_id", "text", xxhash64(sanitised_text()).alias("text_hash")
    )
    hash_matches = xxhash64(sentencepieces.decode(col("ids"), model)) == col(
        "text_hash"
    )
    encoded = sentencepieces.encode(docs, model)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_ids"),
        "ids",
        hash_matches.alias("round_trip"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all document pieces into sequences of 1,024 tokens."""
    return packing_manifest(_load_documents(spark, data_dir))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the URL of each page.

    A page's URL path ends in its document id. The page is ``bad`` if that document is labelled toxic or low quality.
    """
    pages, labels = load_tables(spark, data_dir, "pages", "labels")
    doc_id = regexp_extract(url_path(col("url")), r"/(\d+)(\.html|/)?$", 1).try_cast(
        "long"
    )
    doc_flags = labels.select(
        "doc_id", greatest(col("quality") == 0, col("toxic") == 1).alias("bad")
    )
    return classify_urls(
        pages,
        pages.select("url", doc_id.alias("doc_id")).join(doc_flags, "doc_id"),
        URL_RULES,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across all documents, keeping the first occurrence."""
    return dedup_lines(_load_documents(spark, data_dir))
