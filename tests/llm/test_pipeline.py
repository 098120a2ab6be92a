"""End-to-end tests of the five pipeline stages on the sample documents plus injected test cases."""

import numpy as np
from pyspark.sql.functions import col, crc32, length
from tokenizers import Tokenizer

import corpus_pipeline
from tallyband.llm.packing import assemble_sequences
from tallyband.llm.queries import END_OF_DOCUMENT, tokenizer_file
from tallyband.sources.literal import create_literal_df
from tallyband.sources.tables import load_table
from tallyband.workspace import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def test_each_stage_handles_injected_case_and_preserves_clean_documents(
    spark, small_dir
):
    sample_df = load_table(spark, small_dir, "documents")
    vocabulary = sorted(
        {
            word
            for row in sample_df.filter("lang = 'en'").take(20)
            for word in row.text.split()
            if word.isalpha()
        }
    )
    lines = [" ".join(vocabulary[start::9]) for start in range(9)]
    # The password is a fake test value.
    injected_texts = [
        None,
        "1234 5678",
        "\n".join(lines[:3]),
        "\n".join(lines[:4]),
        lines[4],
        lines[4] + " the",
    ]
    injected_texts += [f"{lines[5]} password=madeup123", lines[6]]
    injected_df = create_literal_df(
        spark, enumerate(injected_texts, 1000), "doc_id long, text string"
    )
    docs_df = with_conflicting_columns(
        sample_df.unionByName(injected_df, allowMissingColumns=True)
    )
    input_dtypes, expected = docs_df.dtypes, dict(enumerate(injected_texts, 1000))
    expected_changes = [
        {1000: None, 1001: None},
        {1003: lines[3]},
        {1005: None},
        {1006: f"{lines[5]} [REDACTED]"},
    ]

    for (name, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        input_count, docs_df = docs_df.count(), materialize(
            stage(spark, docs_df, small_dir), name
        )
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        assert (
            dict(
                collect_sorted_rows(
                    docs_df.filter("doc_id >= 1000").select("doc_id", "text")
                )
            )
            == expected
        ), name
        assert docs_df.dtypes == input_dtypes and docs_df.count() >= 0.85 * input_count

    manifest_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, small_dir)
    assert collect_sorted_rows(
        manifest_df.filter("piece = 0").select("doc_id")
    ) == collect_sorted_rows(docs_df.select("doc_id"))
    assert docs_df.filter(col("n_chars") != length("text")).isEmpty()

    assert manifest_df.filter(crc32("ids") != col("ids_crc32")).isEmpty()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(manifest_df).collect()
    }
    token_ids_by_doc = {}
    for row in manifest_df.orderBy("doc_id", "piece").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            sequences[row.sequence_id][row.offset : row.offset + row.length]
        )
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
        for doc_id, text in collect_sorted_rows(docs_df.select("doc_id", "text"))
    }


def test_empty_corpus_returns_no_rows(spark, small_dir, out):
    load_table(spark, small_dir, "documents").limit(0).write.parquet(
        f"{out}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, out).isEmpty()
