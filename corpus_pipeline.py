"""Build a training mix from raw documents: quality filtering, line and near dedup, decontamination, source mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output
of the previous stage. All but the last preserve their input columns. Every stage accepts nulls in any column,
duplicate rows and empty input, and handles them as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.llm.decontamination import decontaminate
from dosetally.llm.line_dedup import drop_common_lines
from dosetally.llm.mixing import cyclic_weights, mix_sources, word_count
from dosetally.llm.quality import drop_low_quality, train_line_model
from dosetally.llm.queries import SOURCE_WEIGHTS
from dosetally.llm.similarity_join import drop_near_duplicates
from dosetally.sources.tables import load_table
from dosetally.workspace import checkpoint_as_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null and empty ones), repetitive or mostly boilerplate."""
    return drop_low_quality(
        docs, train_line_model(docs, load_table(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each common line only in the document with the highest id. Rows are retained even if left empty."""
    return _recount_chars(drop_common_lines(docs, highest_id_first=True))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group. Blank texts form one group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix: one row per document occurrence in a shard, with the ``taken`` words as its text."""
    mixture = mix_sources(
        docs.withColumn("size", word_count()), cyclic_weights(SOURCE_WEIGHTS)
    )
    return _recount_chars(mixture.pieces())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir))
    return docs


def _recount_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
