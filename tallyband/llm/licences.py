"""Licence detection by sentence matching, in a single pass of built-in functions with no shuffle.

Each text is converted to a sequence of sentence ids, which is matched against ordered licence rules. Based on
German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification" (2010).
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyband.llm.columns import sanitised_text
from tallyband.llm.licence_rules import (
    CATEGORIES,
    CUES,
    NEGATION_PATTERN,
    NORMALISATION_RULES,
    GRANT_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN = "?"

# Maximum number of unknown sentences between a rule's sentences, e.g. the halves of a sentence split at "Inc.".
MAX_GAP = 2

# A sentence ends at terminal punctuation or a blank line, but can span a single line break.
SENTENCE_END = r"(?i)(?<!\bv)[.!?](?=\s|$)|\n[^\p{L}\p{N}\n]*+\n|(?<=identifier: [\w.+-]{1,40})\r?\n"


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, its ``licences`` in rule order, their ``category`` and the matched ``sentences``.

    The category is that of the most restrictive licence. If no licence matches, it is ``proprietary`` when the text
    reserves all rights, ``unrecognised`` when its licence sentences match no rule, and otherwise ``none``, including
    for null and empty texts. Each row is scanned in full and independently, so null and duplicate ids have no effect.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", sanitised_text())
    sentences = when(
        col("text").rlike(f"(?i){CUES}"), split("text", SENTENCE_END)
    ).otherwise(array())
    clean_sentences = F.filter(
        transform(sentences, normalised), lambda sentence: sentence.rlike(r"\p{L}")
    )
    sequences = texts.select(
        "doc_id",
        flatten(transform(clean_sentences, _match_sentence_ids)).alias("sequence"),
    )
    matches = sequences.select(
        "doc_id",
        _match_rules(col("sequence")).alias("licences"),
        array_remove("sequence", UNKNOWN).alias("sentences"),
    )
    return matches.select(
        "doc_id", "licences", _licence_category().alias("category"), "sentences"
    )


def normalised(sentence: Column) -> Column:
    """Normalise a sentence to lowercase words in canonical spelling, separated and surrounded by single spaces."""
    lowered = concat(lit(" "), lower(sentence), lit(" "))
    words = regexp_replace(
        regexp_replace(lowered, r"(?<!\d)\.|\.(?!\d)", " "), r"[^\p{L}\p{N}.]+", " "
    )
    for pattern, replacement in NORMALISATION_RULES:
        words = regexp_replace(words, pattern, replacement)
    return words


def _match_sentence_ids(sentence: Column) -> Column:
    """Return all matching sentence ids by position, as a list of conditions often has no full stop after its intro."""
    has_grant = sentence.rlike(f" {GRANT_PATTERN} ") & ~sentence.rlike(NEGATION_PATTERN)
    matches = {
        name: struct(
            regexp_instr(sentence, lit(f" {pattern} ")).alias("place"),
            lit(name).alias("name"),
        )
        for name, pattern in SENTENCE_PATTERNS.items()
    }
    notices = array(
        *[
            match
            for name, match in matches.items()
            if SENTENCE_PATTERNS[name].startswith(GRANT_PATTERN)
        ]
    )
    clauses = array(
        *[
            match
            for name, match in matches.items()
            if not SENTENCE_PATTERNS[name].startswith(GRANT_PATTERN)
        ]
    )
    candidates = concat(clauses, when(has_grant, notices).otherwise(array()))
    matched_ids = array_join(
        sort_array(F.filter(candidates, lambda match: match["place"] > 0))["name"], " "
    )
    return split(regexp_replace(matched_ids, "^$", UNKNOWN), " ")


def _match_rules(sequence: Column) -> Column:
    gap = f"(<{re.escape(UNKNOWN)}>){{0,{MAX_GAP}}}"
    rules = [
        [name, f"<{steps[0]}>", gap.join(f"<{re.escape(step)}>" for step in steps)]
        for name, steps in RULES
    ]

    def apply_rule(state: Column, rule: Column) -> Column:
        licence = rule[0]
        prefix = rule[1]
        pattern = rule[2]
        rest = regexp_replace(state["left"], pattern, lit("<>"))
        licences = array_append(state["found"], licence)
        is_match = state["left"].contains(prefix) & regexp_like(state["left"], pattern)
        return when(
            is_match, struct(rest.alias("left"), licences.alias("found"))
        ).otherwise(state)

    sequence_text = concat(lit("<"), array_join(sequence, "><"), lit(">"))
    initial_state = struct(
        sequence_text.alias("left"), array().cast("array<string>").alias("found")
    )
    return aggregate(
        lit(rules),
        initial_state,
        apply_rule,
        lambda state: array_distinct(state["found"]),
    )


def _licence_category() -> Column:
    licence_ids = array_join("licences", " ")
    category = when(size("sentences") == 0, "none")
    for name, prefix_pattern in CATEGORIES:
        category = category.when(licence_ids.rlike(f"(^| )({prefix_pattern})"), name)
    return category.when(
        array_contains("sentences", "rights-reserved"), "proprietary"
    ).otherwise("unrecognised")
