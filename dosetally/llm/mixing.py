"""Weighted mixing of data sources in fixed-size blocks of words, using only built-in Spark functions.

1. Each source gets a target: its weighted share of the budget, capped at ``max_repeats`` times its size.
2. Blocks are apportioned to sources by the Sainte-Laguë method, which gives each shard integer quotas.
3. The seed determines which blocks fill those quotas. Each source's documents are randomly ordered into one
   stream of words that wraps around at the end, and each shard takes the next blocks from that stream.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.llm.frames import unique_column_name, with_lookup_struct
from dosetally.operators.joins import as_lookup, checkpoint_measured
from dosetally.operators.numbering import number_rows

WeightFunction = Callable[[DataFrame], DataFrame]

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long")


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that weights sources by name. Unlisted sources get a weight of 0."""
    weight = F.lit(0.0)
    if weights:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = F.coalesce(*cases, weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, [F.asc_nulls_last("source")])
        index = ((F.col("position") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit([float(value) for value in weights]), index)
        ).drop("position")

    return assign_weights


@dataclass(frozen=True)
class MixturePlan:
    """The shard quotas and per-document allocations of a data mixture.

    ``quotas`` has ``shard, source, first_block, blocks``. ``documents`` has the input rows plus ``source_size``,
    ``target``, ``stream_start`` (the document's word offset in its source's stream) and ``taken`` (the number
    of words sampled from it, including repeats).
    """

    quotas: DataFrame
    documents: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return the mixture, with one row per document span assigned to a shard.

        ``repeat`` is the document's zero-based repetition index. ``first_word`` and ``taken`` are the span's
        offset and length, and ``text``, if present, is sliced to match. Documents are split only at quota
        boundaries. Unsampled documents are omitted.
        """
        docs = self.documents.filter(F.col("taken") > 0)
        size = F.col("size")
        bin_size_col, bin_col, quota_col = (
            unique_column_name(docs, name) for name in ("_stride", "_cell", "_quota")
        )
        doc_start = F.col("repeat") * F.col("source_size") + F.col("stream_start")
        repeated_docs = docs.withColumn(
            "repeat", F.explode(F.sequence(F.lit(0), _div(F.col("taken") - 1, size)))
        )

        # Turn the range join into an equi-join by binning each stream. The bin size is the source's largest quota.
        bin_sizes = self.quotas.groupBy(_source_key()).agg(
            (F.max("blocks") * self.block_words).alias("words")
        )
        bin_sizes, bin_size = as_lookup(bin_sizes), F.col(bin_size_col)["words"]

        def explode_bins(df: DataFrame, begin: Column, end: Column) -> DataFrame:
            bins = F.sequence(_div(begin, bin_size), _div(end - 1, bin_size))
            return with_lookup_struct(
                df, _source_key(), bin_sizes, bin_size_col
            ).withColumn(bin_col, F.explode(bins))

        begin = (F.col("first_block") * self.block_words).alias("begin")
        end = (begin + F.col("blocks") * self.block_words).alias("end")
        ranges = explode_bins(self.quotas, begin, end).select(
            F.struct(_source_key(), bin_col, "shard", begin, end)
        )
        ranges = as_lookup(ranges.toDF(quota_col))
        quota = F.col(quota_col)
        span_start = F.greatest(doc_start, quota["begin"])
        span_end = F.least(doc_start + size, quota["end"])
        join_condition = (_source_key() == quota["key"]) & (
            F.col(bin_col) == quota[bin_col]
        )
        spans = explode_bins(repeated_docs, doc_start, doc_start + size).join(
            ranges, join_condition
        )
        spans = spans.filter(
            (span_start < span_end) & (_div(span_start, bin_size) == F.col(bin_col))
        )
        spans = spans.withColumns(
            {
                "shard": quota["shard"],
                "first_word": span_start - doc_start,
                "taken": span_end - span_start,
            }
        )
        return _slice_text(spans.drop(bin_size_col, bin_col, quota_col))


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 64,
    blocks_per_shard: int = 1 << 18,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture whose budget is ``budget_share`` times the total word count of ``docs``.

    ``docs`` must have ``doc_id``, ``source`` and ``size``. ``weight_fn`` adds a ``weight`` column to a DataFrame
    of sources. Any budget a source cannot fill within ``max_repeats`` is redistributed to the others by weight;
    if none has capacity, the mixture is smaller. Each source's sampled word count is within about one block of
    its target. ``docs`` is scanned twice and shuffled once, and the result is deterministic for the same rows
    and seed, regardless of partitioning.

    A null source is treated as a separate source. Rows with a null or negative size count as 0 and are never
    sampled. Rows with duplicate or null ids are separate documents. Quotient ties go to the source that sorts first.
    """
    if min(max_repeats, block_words, blocks_per_shard) < 1 or budget_share < 0:
        raise ValueError(
            "Repeats, blocks and shards must be at least 1, and the budget must not be negative."
        )
    docs = docs.withColumn("size", F.greatest(F.col("size").cast("long"), F.lit(0)))

    # Bucket each stream by ranges of its sort hash, so a large source's running sum is spread across many tasks.
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "size")
    num_buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_id = _div(
        F.shiftrightunsigned(sort_hash, 2), F.lit((1 << 62) // num_buckets)
    )
    bucket_key = F.struct(F.col("source").alias("source"), bucket_id.alias("number"))
    bucket_sizes = checkpoint_measured(
        docs.groupBy(bucket_key.alias("lane")).agg(F.sum("size").alias("words"))
    ).rows

    source_sizes = bucket_sizes.groupBy("lane.source").agg(
        F.sum("words").alias("source_size")
    )
    sources, budget = _with_targets(
        checkpoint_measured(weight_fn(source_sizes)).rows, budget_share, max_repeats
    )
    quotas = checkpoint_measured(
        apportion(sources, round(budget / block_words), blocks_per_shard)
    ).rows

    allocations = quotas.groupBy(_source_key()).agg(
        (F.sum("blocks") * block_words).alias("granted")
    )
    source_plans = sources.select(_source_key(), "source_size", "target").join(
        allocations, "key", "left"
    )
    bucket_start = _exclusive_running_sum(
        "words", Window.partitionBy("lane.source").orderBy("lane.number")
    )
    bucket_offsets = bucket_sizes.select(
        "lane", F.struct("lane.source").alias("key"), bucket_start.alias("start")
    )
    bucket_plans = as_lookup(bucket_offsets.join(source_plans, "key").drop("key"))

    plan_col = unique_column_name(docs, "_plan")
    plan, size = F.col(plan_col), F.col("size")
    stream_start = plan["start"] + _exclusive_running_sum(
        "size", Window.partitionBy(bucket_key).orderBy(sort_hash, "doc_id", "size")
    )
    docs_with_offsets = with_lookup_struct(
        docs, bucket_key, bucket_plans, plan_col
    ).withColumn("stream_start", stream_start)
    allocated_words = F.least(
        F.coalesce(plan["granted"], F.lit(0)), max_repeats * plan["source_size"]
    )
    stream_size = F.greatest(plan["source_size"], F.lit(1))
    last_pass_words = F.greatest(
        F.lit(0), F.least(size, allocated_words % stream_size - F.col("stream_start"))
    )
    sampled_words = _div(allocated_words, stream_size) * size + last_pass_words
    documents = docs_with_offsets.withColumns(
        {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "taken": sampled_words,
        }
    )
    return MixturePlan(quotas, documents.drop(plan_col), block_words)


def apportion(sources: DataFrame, num_blocks: int, blocks_per_shard: int) -> DataFrame:
    """Return Sainte-Laguë quotas as ``(shard, source, first_block, blocks)`` for ``sources`` with a ``target``.

    Each block goes to the source with the highest quotient ``target / (2 * allocated blocks + 1)``. Shards fill
    in that order, so any prefix of the shards is also a well-proportioned mixture. The computation is not
    sequential: once ``h`` blocks are allocated to ``n`` sources, each has between its rounded shares of
    ``h - n`` and ``h + n``, so only the quotients within those bounds are ranked at each shard boundary.
    """
    active_sources = sources.filter(F.col("target") > 0)
    num_sources, total_target = active_sources.agg(
        F.count("*"), F.coalesce(F.sum("target"), F.lit(1.0))
    ).first()
    num_shards = max(1, math.ceil(num_blocks / blocks_per_shard))
    end_block = F.least((F.col("shard") + 1) * blocks_per_shard, F.lit(num_blocks))
    min_blocks, max_blocks = (
        F.floor(
            F.greatest(end_block + delta, F.lit(0)) * F.col("target") / total_target
            + 0.5
        )
        for delta in (-num_sources, num_sources)
    )
    boundaries = active_sources.select(
        "source",
        "target",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_shards - 1))),
    )
    boundaries = (
        boundaries.toDF("source", "target", "shard")
        .repartition("shard")
        .withColumn("sure", min_blocks)
    )
    candidates = boundaries.withColumn(
        "held", F.explode(F.sequence("sure", max_blocks))
    )

    shard_window = Window.partitionBy("shard")
    quotient = F.col("target") / (2 * F.col("held") + 1)
    unallocated = end_block - F.sum(
        F.when(F.col("held") == F.col("sure"), F.col("sure"))
    ).over(shard_window)
    is_selected = (
        F.row_number().over(
            shard_window.orderBy(quotient.desc(), F.asc_nulls_last("source"))
        )
        <= unallocated
    )
    cumulative_blocks = (F.max("sure") + F.count_if("wins")).alias("so_far")
    totals = (
        candidates.withColumn("wins", is_selected)
        .groupBy("shard", "source")
        .agg(cumulative_blocks)
    )
    offset = F.lag("so_far", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    quotas = totals.select(
        "shard",
        "source",
        offset.alias("first_block"),
        (F.col("so_far") - offset).alias("blocks"),
    )
    return quotas.filter(F.col("blocks") > 0)


def _with_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> tuple[DataFrame, float]:
    """Return ``sources`` with a ``target`` column, and the sum of the targets.

    Uses water-filling: the number of words per unit of weight increases until the budget is met.
    """
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= level * weight)
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        next_level = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return (
                sources.withColumn("target", F.least(capacity, level * weight)),
                capped_words + level * uncapped_weight,
            )
        level = next_level


def _slice_text(spans: DataFrame) -> DataFrame:
    if "text" not in spans.columns:
        return spans
    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(rf"{_WORD}[\x20\x09-\x0D]*"), 0
    )
    span_words = F.slice(
        words_with_whitespace,
        (F.col("first_word") + 1).cast("int"),
        F.col("taken").cast("int"),
    )
    is_full_doc = F.col("taken") == F.col("size")
    return spans.withColumn(
        "text",
        F.when(is_full_doc, F.col("text")).otherwise(F.array_join(span_words, "")),
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").alias("source")).alias("key")


def _exclusive_running_sum(column: str, window: Window) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
