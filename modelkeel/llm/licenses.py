"""Rule-based licence detection using only DataFrame expressions.

Each text is split into sentences. Those containing legal keywords are normalised and mapped to known sentence ids, and
the id sequence is matched against ordered rules. Matching therefore ignores line wrapping, comment markers, case and
punctuation, while a missing clause results in a different licence.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from modelkeel.functions.columns import nested_literal, evaluate_once
from modelkeel.llm.frames import let, sanitize_text, with_isolated_columns
from modelkeel.llm.license_catalog import CATEGORIES, COMMON_LICENSES, LicenseCatalog

# A sentence ends at terminal punctuation that is not part of an abbreviation, or at a line without letters or digits.
_SENTENCE_BREAK = r"""[.!?\n](?:(?<=\n)[^\p{L}\p{N}\n]*+\n|(?<!\n|\bv\.|\binc\.|\bltd\.|\be\.g\.)["')]?\s)"""


def scan_licenses(
    documents: DataFrame, catalog: LicenseCatalog = COMMON_LICENSES
) -> DataFrame:
    """Scan the full ``text`` of each document and add columns describing the detected licences.

    ``licenses`` lists SPDX identifiers in order of appearance, and ``category`` is their most restrictive category. If
    no licence is detected, the category is "unknown" when a sentence mentions licensing or copyright, and "none"
    otherwise, including for null or empty text. ``sentence_ids`` lists the recognised sentences in order, and
    ``n_unrecognized`` counts the remaining sentences that mention licensing or copyright.

    Rows are scanned independently without a shuffle, so duplicate rows and null ids are preserved and empty input
    yields empty output. Other columns pass through unless an output column has the same name.
    """
    return with_isolated_columns(
        documents, ["text"], lambda df: _detect_licenses(df, catalog)
    )


def _detect_licenses(documents: DataFrame, catalog: LicenseCatalog) -> DataFrame:
    sentences = transform(
        _extract_legal_sentences(sanitize_text(), catalog),
        lambda x: _match_sentence_ids(x, catalog),
    )
    sentence_ids = flatten("_sentences.ids")
    n_unrecognized = size(
        F.filter("_sentences", lambda x: x["is_legal"] & (size(x["ids"]) == 0))
    )
    ranks = nested_literal(
        {rule.license: CATEGORIES.index(rule.category) for rule in catalog.rules},
        "map<string, int>",
    )
    strictest = get(
        nested_literal(CATEGORIES, "array<string>"),
        array_max(transform("licenses", lambda x: ranks[x])),
    )
    fallback = when(exists("_sentences", lambda x: x["is_legal"]), "unknown").otherwise(
        "none"
    )
    return (
        documents.withColumn("_sentences", evaluate_once(sentences))
        .withColumn("licenses", _apply_rules(sentence_ids, catalog))
        .withColumn("category", coalesce(strictest, fallback))
        .withColumns(
            {
                "sentence_ids": sentence_ids,
                "n_unrecognized": n_unrecognized.cast("bigint"),
            }
        )
        .drop("_sentences")
    )


def _extract_legal_sentences(text: Column, catalog: LicenseCatalog) -> Column:
    """Return the normalised sentences that contain a catalog keyword. Texts without a keyword skip the split."""

    def has_keyword(lowercased: Column) -> Column:
        return reduce(or_, [lowercased.contains(keyword) for keyword in catalog.cues])

    def normalize(sentence: Column) -> Column:
        without_periods = regexp_replace(sentence, r"(?<![0-9])\.|\.(?![0-9])", " ")
        cleaned = trim(regexp_replace(without_periods, r"[^\p{L}\p{N}.]+", " "))
        return replace(cleaned, lit("licenc"), lit("licens"))

    def extract_sentences(lowercased: Column) -> Column:
        sentences = transform(
            F.filter(split(lowercased, _SENTENCE_BREAK), has_keyword), normalize
        )
        return when(has_keyword(lowercased), sentences).otherwise(array())

    return let(lower(text), extract_sentences)


def _match_sentence_ids(sentence: Column, catalog: LicenseCatalog) -> Column:
    """Match a sentence to catalog ids in order of appearance. Several may match, as notices often omit full stops."""
    match_positions = [
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("place"),
            lit(sentence_id).alias("id"),
        )
        for sentence_id, pattern in catalog.sentences.items()
    ]
    ids = sort_array(F.filter(array(*match_positions), lambda x: x["place"] > 0))["id"]
    return struct(
        ids.alias("ids"), sentence.rlike(r"\b(?:licens|copyright)").alias("is_legal")
    )


def _apply_rules(sentence_ids: Column, catalog: LicenseCatalog) -> Column:
    """Serialise the ids as ``<a><b>``, replace each rule's sequence with ``[licence]`` in order, and extract those."""
    rewrites = [
        ["".join(f"<{name}>" for name in rule.sentences), f"[{rule.license}]"]
        for rule in catalog.rules
    ]
    serialized = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    rules = nested_literal(rewrites, "array<array<string>>")
    rewritten = aggregate(
        rules, serialized, lambda acc, rule: replace(acc, rule[0], rule[1])
    )
    licenses = array_distinct(regexp_extract_all(rewritten, lit(r"\[([^\]]+)\]")))
    return when(size(sentence_ids) > 0, licenses).otherwise(array())
