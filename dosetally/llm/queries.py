"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.llm.decontamination import find_contamination
from dosetally.llm.frames import sanitize_text
from dosetally.llm.line_dedup import dedupe_lines
from dosetally.llm.mixing import cyclic_weights, mix_sources, word_count
from dosetally.llm.pseudonyms import pseudonymise
from dosetally.llm.quality import evaluate_quality, train_line_model
from dosetally.llm.similarity_join import JaccardJoin
from dosetally.llm.token_counts import count_tokens
from dosetally.llm.toxicity import score_toxicity, train_toxicity
from dosetally.llm.warc import read_warc, write_warc
from dosetally.sources.tables import load_table, load_tables
from dosetally.workspace import checkpoint_as_table, session_folder

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PSEUDONYM_SECRET_SETTING = "spark.dosetally.pseudonymSecret"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words taken from each document for a corpus-sized mixture, with source weights cycling 5, 2, 1."""
    sizes = load_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    mixture = mix_sources(checkpoint_as_table(sizes), cyclic_weights(SOURCE_WEIGHTS))
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, with revisit records for duplicate payloads, and read their metadata back."""
    archive_dir = output_dir or session_folder(spark, "archives")
    write_warc(load_table(spark, data_dir, "pages"), archive_dir)
    page_id, refers_to = (
        F.col("headers")[field].cast("long")
        for field in ("page-id", "refers-to-page-id")
    )
    corrupt_record_error = F.raise_error(
        F.format_string("%s at byte %d: %s", "file", "offset", "problem")
    )
    record_type = F.when(F.col("problem").isNull(), F.col("record_type")).otherwise(
        corrupt_record_error
    )
    return read_warc(spark, archive_dir).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        record_type.alias("record_type"),
        refers_to.alias("refers_to"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the secret from the Spark session config."""
    secret = spark.conf.get(PSEUDONYM_SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set: anyone can reverse these pseudonyms.",
            PSEUDONYM_SECRET_SETTING,
        )
    return pseudonymise(
        load_table(spark, data_dir, "documents").select("doc_id", "text"),
        secret or "not a secret",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching benchmark items."""
    return find_contamination(
        *load_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context window."""
    token_counts = count_tokens(
        load_table(spark, data_dir, "documents"), TOKENIZER_FILE, tokenizer_dir
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line model on the quality labels and return each document's metrics and pass/fail flags."""
    docs, labels = load_tables(spark, data_dir, "documents", "labels")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(docs, train_line_model(docs, labels))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a fifth of the ids are held out for evaluation."""
    docs, labels = load_tables(spark, data_dir, "documents", "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin(load_table(spark, data_dir, "documents")).classes()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate common lines, keeping them in the highest-id document, and return line counts and text hashes."""
    deduped = dedupe_lines(
        load_table(spark, data_dir, "documents"), highest_id_first=True
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitize_text(), 256).alias("kept_sha256"),
    )
