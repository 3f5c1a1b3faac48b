"""Predefined corpus queries over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Each query applies one operator to a full table and returns per-document results, with digests in place of text and
token ids. Tokenizer files are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from modelkeel.llm.chat_layouts import collect_turns, turns_from_columns
from modelkeel.llm.chat_template import ChatTemplate
from modelkeel.llm.decontamination import find_contamination
from modelkeel.llm.encoding import tokenizer_path
from modelkeel.llm.licenses import scan_licenses
from modelkeel.llm.line_dedup import remove_repeated_lines
from modelkeel.llm.near_duplicates import near_duplicate_groups
from modelkeel.llm.packing import SEQUENCE_LENGTH, tokenize_and_split, pack_pieces
from modelkeel.llm.quality import clean_lines
from modelkeel.llm.shingles import JaccardSimilarity
from modelkeel.llm.token_counts import count_tokens
from modelkeel.llm.token_store import TokenStore
from modelkeel.llm.toxicity import ToxicityModel
from modelkeel.sources.tables import load_table
from modelkeel.sources.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result after removing low-quality lines, with the underlying metrics."""
    return clean_lines(_load_texts(spark, data_dir)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A third of the labels are held out for model evaluation."""
    documents = _load_texts(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = ToxicityModel.fit(
        documents, load_table(spark, data_dir, "labels").where(~is_held_out)
    )
    nearest_neighbor = get("evidence", 0)
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        nearest_neighbor["doc_id"].alias("nearest_example"),
        nearest_neighbor["similarity"].alias("nearest_similarity"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their restriction category and the ids of the matching sentences."""
    return scan_licenses(_load_texts(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "category",
        array_join("sentence_ids", ",").alias("sentence_ids"),
        "n_unrecognized",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary shards, then fetch each document by key and return its offset, length and checksum."""
    documents = _load_texts(spark, data_dir)
    token_store = TokenStore.write(
        documents, new_scratch_path(spark, "tokens"), tokenizer_path(BYTE_TOKENIZER)
    )
    return token_store.fetch(documents).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matched items."""
    return find_contamination(
        _load_texts(spark, data_dir), load_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts_df = count_tokens(
        _load_texts(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position after packing into as few training sequences as possible (best effort)."""
    return build_packing_plan(_load_texts(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles, and flag the one to keep in each cluster."""
    return near_duplicate_groups(
        _load_texts(spark, data_dir), JaccardSimilarity(width=4)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and a digest of each remaining text."""
    deduplicated_df = remove_repeated_lines(_load_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(documents, tokenizer_path(WORD_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def compute_chat_digests(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as chats, then parse the output and hash it."""
    conversations = turns_from_columns(collect_turns(turns_df, "conv_id"))
    parsed_df = template.format(conversations).select(
        "conv_id",
        template.parse(col("formatted")).alias("turns"),
        template.trained_text(col("formatted"), col("loss_spans")).alias("trained"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")
