"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output of
the previous stage. Every stage except the last returns the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from modelkeel.llm.decontamination import drop_contaminated
from modelkeel.llm.line_dedup import remove_repeated_lines
from modelkeel.llm.near_duplicates import drop_near_duplicates
from modelkeel.llm.quality import clean_lines
from modelkeel.llm.queries import build_packing_plan
from modelkeel.sources.tables import load_table
from modelkeel.sources.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that fail the quality rules, including null and empty ones."""
    return _recompute_n_chars(
        clean_lines(_select_document_columns(docs)).where("kept"), docs
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. Drop a document only if this removes all of its words."""
    cleaned_df = remove_repeated_lines(_select_document_columns(docs))
    return _recompute_n_chars(
        cleaned_df.where((col("n_dropped") == 0) | col("text").rlike(r"\S")), docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id in each group.

    Rows with a null id or text are retained.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item. Other documents are unchanged."""
    return drop_contaminated(
        _select_document_columns(docs), load_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. Null text yields only the EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet before the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Drop extra columns so they cannot collide with columns added by an operator."""
    return docs.select(*[name for name in DOCUMENT_COLUMNS if name in docs.columns])


def _recompute_n_chars(cleaned_df: DataFrame, docs: DataFrame) -> DataFrame:
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *_select_document_columns(docs).columns
    )
