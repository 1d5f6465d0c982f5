"""Co-locate candidate texts in bounded-size tiles without materialising candidate pairs.

Each LSH forest leaf is assigned to a cell keyed by the smallest leaf id in any of its nodes, so near-duplicates
usually share a cell. Cells are partitioned into blocks, and a leaf's text is replicated to the tiles that pair its
block with the blocks of its candidate cells. A candidate pair is therefore compared in exactly one tile, regardless
of how many trees it collides in.

A large near-duplicate cluster would require many tiles. Leaves close enough to its centre are provably all linked
to each other, so they are moved to a separate cell, called a core, which needs no internal comparisons.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.llm.frames import row_key, sanitize_text
from dosetally.llm.shingles import ShingleSets
from dosetally.operators.joins import MeasuredCheckpoint, as_lookup, checkpoint_measured
from dosetally.operators.ranking import first_n
from dosetally.workspace import checkpoint

_SMALL_CELL_LEAVES = 128
_BLOCK_BYTES = 1024 * 1024
_PIVOTS = 7
_DENSE_CELL_LEAVES = 4 * _PIVOTS


@dataclass(frozen=True)
class Tiling:
    """Candidate leaves' ``texts`` and cell assignments (``visits``): a ``home`` cell and all candidate ``cells``."""

    texts: DataFrame
    visits: MeasuredCheckpoint

    def tiles(self, within_cores: bool) -> DataFrame:
        """Return one row per leaf and tile it belongs to, with its text and row/column block membership flags."""
        cells = self.texts.join(self.visits.lookup, "leaf").withColumn(
            "cell", F.explode("cells")
        )
        if not within_cores:
            cells = cells.filter(~_in_core() | (F.col("cell") != F.col("home")))
        home_block = F.concat_ws("/", "home.id", _leaf_block_id("home.blocks"))
        candidate_block = F.concat_ws("/", "cell.id", "block")
        return cells.withColumn("block", _explode_block_ids("cell.blocks")).select(
            F.least(home_block, candidate_block).alias("row_block"),
            F.greatest(home_block, candidate_block).alias("column_block"),
            (home_block <= candidate_block).alias("is_row"),
            (home_block >= candidate_block).alias("is_column"),
            "leaf",
            "copies",
            F.col("first.doc_id").cast("long").alias("doc_id"),
            "text",
        )

    def cores(self) -> DataFrame:
        """Return ``(core, leaf, copies)`` for every leaf in a core."""
        return self.visits.rows.filter(_in_core()).select(
            F.col("home.id").alias("core"), "leaf", "copies"
        )


def plan_tiles(
    docs: DataFrame,
    leaves: DataFrame,
    matches: DataFrame,
    shingle_words: int,
    similarity: float,
    block_leaves: int,
) -> Tiling:
    """Plan comparisons between ``leaves`` that share a node in ``matches``, and fetch their texts from ``docs``."""
    nodes = matches.groupBy("node").agg(
        F.min("leaf").alias("lowest"), F.count("*").alias("size")
    )
    members = matches.join(as_lookup(nodes.filter("size > 1").drop("size")), "node")
    leaf_cells = members.groupBy("leaf").agg(
        F.min("lowest").alias("id"), F.collect_list("node").alias("nodes")
    )
    leaf_cells = checkpoint_measured(
        leaves.select("leaf", "first", "copies", "bytes").join(leaf_cells, "leaf")
    )

    keyed_docs = docs.select(row_key().alias("first"), sanitize_text().alias("text"))
    texts = checkpoint(
        keyed_docs.join(leaf_cells.lookup, "first")
        .select("leaf", "text")
        .dropDuplicates(["leaf"])
    )
    n_blocks = _count_blocks(block_leaves)
    return Tiling(
        texts,
        _build_cell_assignments(
            _split_dense_cells(
                leaf_cells.rows, texts, n_blocks, shingle_words, similarity
            ),
            n_blocks,
        ),
    )


def _split_dense_cells(
    leaf_cells: DataFrame,
    texts: DataFrame,
    n_blocks: Column,
    width: int,
    similarity: float,
) -> DataFrame:
    """Move the core of each dense cell to a new cell. All blocks in a cell are compared with the same pivots."""
    cells = leaf_cells.groupBy("id").agg(n_blocks, F.count("*").alias("leaves"))
    dense_cells = checkpoint_measured(
        cells.filter((F.col("blocks") > 1) & (F.col("leaves") > _DENSE_CELL_LEAVES))
    )
    if not dense_cells.count:
        return leaf_cells

    def find_core_leaves(block: pa.Table) -> pa.Table:
        is_pivot = block["is_pivot"].to_numpy()
        is_near_centre = ShingleSets(block["text"].combine_chunks(), width).near_centre(
            is_pivot, similarity
        )
        return block.filter(is_near_centre & ~is_pivot).select(["leaf"])

    members = leaf_cells.join(dense_cells.lookup, "id").select("id", "leaf", "blocks")
    pivots = first_n(members, ["id"], ["leaf"], _PIVOTS).select(
        "id", "leaf", _explode_block_ids("blocks"), F.lit(True)
    )
    leaf_blocks = members.select(
        "id",
        "leaf",
        _leaf_block_id("blocks").alias("block"),
        F.lit(False).alias("is_pivot"),
    )
    block_texts = texts.join(as_lookup(leaf_blocks.union(pivots)), "leaf")
    cores = (
        block_texts.groupBy("id", "block")
        .applyInArrow(find_core_leaves, "leaf bigint")
        .withColumn("core", F.lit(True))
    )
    cell_id = F.when(F.col("core"), -1 - F.col("id")).otherwise(F.col("id"))
    return (
        leaf_cells.join(as_lookup(cores), "leaf", "left")
        .withColumn("id", cell_id)
        .drop("core")
    )


def _in_core() -> Column:
    return F.col("home.id") < 0


def _build_cell_assignments(
    leaf_cells: DataFrame, n_blocks: Column
) -> MeasuredCheckpoint:
    assignments = leaf_cells.join(
        as_lookup(leaf_cells.groupBy("id").agg(n_blocks)), "id"
    ).withColumn("home", F.struct("id", "blocks"))

    # Most nodes fall within one cell; only multi-cell nodes add candidate cells beyond a leaf's own. A node's cells are
    # keyed by leaf ids no greater than its minimum, and leaf ids are assigned by hash, so larger nodes have fewer
    # possible cells. This bounds the cells per node at roughly the square root of the total leaf count.
    leaf_nodes = assignments.select("leaf", "home", F.explode("nodes").alias("node"))
    multi_cell_nodes = as_lookup(
        leaf_nodes.groupBy("node")
        .agg(F.collect_set("home").alias("cells"))
        .filter(F.size("cells") > 1)
    )
    candidate_cells = (
        leaf_nodes.join(multi_cell_nodes, "node")
        .groupBy("leaf")
        .agg(F.flatten(F.collect_set("cells")).alias("cells"))
    )
    cells = F.coalesce(F.array_distinct("cells"), F.array("home")).alias("cells")
    return checkpoint_measured(
        assignments.join(candidate_cells, "leaf", "left").select(
            "first", "leaf", "copies", "home", cells
        )
    )


def _count_blocks(block_leaves: int) -> Column:
    """Count blocks per cell. Block size scales with sqrt(cell size), capped, to balance parallelism and replication."""
    n_leaves = F.count("*")
    block_size = F.least(
        F.greatest(4 * F.sqrt(n_leaves), F.lit(_SMALL_CELL_LEAVES)), F.lit(block_leaves)
    )
    return F.least(
        n_leaves,
        F.ceil(F.greatest(n_leaves / block_size, F.sum("bytes") / _BLOCK_BYTES)),
    ).alias("blocks")


def _leaf_block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("leaf"), n_blocks_col)


def _explode_block_ids(n_blocks_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(n_blocks_col) - 1))
