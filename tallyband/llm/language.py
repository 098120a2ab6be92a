"""Document language identification, using a classifier trained on the corpus's own labels."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    create_map,
    inline,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tallyband.llm.columns import sanitised_text
from tallyband.llm.subwords import SubwordClassifier, sample_subwords, fit_classifier

UNDETERMINED = "und"
MAX_EXAMPLES = 12_000
MAX_LANGUAGES = 1000
MIN_CONFIDENCE = 0.65

# Every nth example of each language is held out from training and used for calibration.
CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier and its language labels. Model size is independent of corpus size."""

    languages: tuple[str, ...] = ()
    classifier: SubwordClassifier | None = None

    def predict(self, text: str, min_confidence: float) -> tuple[str, float, bool]:
        """Return the most probable language, its probability, and whether the text is rejected."""
        if not _has_letter(text):
            return UNDETERMINED, 0.0, True
        if self.classifier is None:
            return UNDETERMINED, 0.0, False
        probabilities = self.classifier.probabilities(text)
        score = float(probabilities.max())
        return self.languages[probabilities.argmax()], score, score < min_confidence


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def train_language_model(
    labelled_docs: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` documents, with an equal quota per language.

    Documents are sampled by text hash, so duplicates count once and the sample is independent of partitioning.
    Documents with no label or no letters are skipped; if none remain, the model is empty.
    """
    sample = (
        _sample_examples(labelled_docs, max_examples, seed)
        .toArrow()
        .sort_by([("lang", "ascending"), ("turn", "ascending")])
    )
    if not sample.num_rows:
        return LanguageModel()
    languages = sample["lang"].combine_chunks().dictionary_encode()
    labels = languages.indices.to_numpy()
    subword_counts = sample["total"].to_numpy()
    features = (
        pc.list_flatten(sample["buckets"]).to_numpy().reshape(sample.num_rows, -1)
    )
    held_out = sample["turn"].to_numpy() % CALIBRATION_INTERVAL == 0
    classifier = fit_classifier(
        features[~held_out], labels[~held_out], len(languages.dictionary), seed
    )
    if held_out.any():
        classifier = classifier.calibrated(
            features[held_out], subword_counts[held_out], labels[held_out]
        )
    return LanguageModel(tuple(languages.dictionary.to_pylist()), classifier)


def _sample_examples(
    labelled_docs: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    rows = labelled_docs.select(col("lang").cast("string"), sanitised_text())
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("lot", shiftrightunsigned(xxhash64("text", lit(seed)), 1))
    lang_counts = (
        rows.groupBy("lang")
        .agg(approx_count_distinct("lot"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"at most {min(MAX_LANGUAGES, max_examples)} languages can be learned"
        )
    quota = max_examples // max(len(lang_counts), 1)
    sample_fractions = create_map(
        *[
            lit(value)
            for lang, n_texts in lang_counts
            for value in (lang, (1.2 * quota + 20) / n_texts)
        ]
    )

    @arrow_udf("struct<buckets:array<int>,total:long>")
    def extract_features(texts: pa.Array, text_hashes: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), text_hashes.to_pylist())
        features = [
            sample_subwords(text, text_hash) if _has_letter(text) else ([], 0)
            for text, text_hash in pairs
        ]
        return pa.array(
            features,
            pa.struct([("buckets", pa.list_(pa.int32())), ("total", pa.int64())]),
        )

    sampled_rows = rows.filter(
        col("lot") / 2.0**63 < sample_fractions.cast("map<string,double>")[col("lang")]
    )
    examples = sampled_rows.select(
        "lang", "lot", inline(array(extract_features("text", "lot")))
    ).filter("total > 0")
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return (
        examples.distinct().withColumn("turn", sample_rank).filter(col("turn") <= quota)
    )


def _predict_language(model: LanguageModel, min_confidence: float) -> Column:
    @arrow_udf("struct<lang_pred:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [
                ("lang_pred", pa.string()),
                ("score", pa.float64()),
                ("rejected", pa.bool_()),
            ]
        )
        return pa.array(
            [model.predict(text.as_py(), min_confidence) for text in texts], result_type
        )

    return predict(sanitised_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, calibrated probability ``score`` and ``rejected`` flag.

    Predictions use the full text and nothing else; ties are broken by language name. Scores below ``min_confidence``
    are rejected. Null texts and texts with no letters are labelled ``und`` with score 0 and rejected. An empty model
    also labels all other texts ``und``, but does not reject them. Other columns are ignored.
    """
    return docs.select(
        "doc_id", _predict_language(model, min_confidence).alias("found")
    ).select("doc_id", "found.*")


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the rows of ``docs`` that ``identify_languages`` does not reject, unchanged."""
    return docs.filter(~_predict_language(model, min_confidence)["rejected"])
