"""Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Group documents with identical shingle sets into a single leaf.
2. Find candidate leaves with an LSH forest.
3. Verify candidates with exact Jaccard similarity, in tiles; see :mod:`dosetally.llm.tiling`. Each tile emits only
   per-leaf link counts and enough edges to preserve connectivity.
4. Compute connected components over those edges to get the duplicate classes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.llm.frames import row_key, unique_column_name, with_lookup_struct
from dosetally.llm.lsh_forest import LshForest
from dosetally.llm.shingles import ShingleSets
from dosetally.llm.tiling import plan_tiles
from dosetally.operators.components import with_component
from dosetally.operators.joins import as_lookup, checkpoint_measured
from dosetally.workspace import checkpoint_as_table


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Shingles cover the full text; a text shorter than the shingle width forms a single shingle. There are no false
    positives, and each true link is found with probability at least ``target_recall``. A task compares at most
    about ``2 * block_leaves`` texts at a time.

    Null, empty and blank texts are duplicates of each other and match nothing else. Rows with duplicate or null ids
    are treated as separate documents, and null ids sort last within a class.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: float = 0.8,
        target_recall: float = 0.9999,
        forest: LshForest = LshForest(),
        block_leaves: int = 1024,
    ):
        self._similarity = similarity
        self._width = forest.shingle_words
        signatures = docs.select(
            row_key(), F.octet_length("text"), forest.signatures()
        ).toDF("row", "bytes", "signature")
        rows = checkpoint_as_table(signatures.select("row", "bytes", "signature.*"))
        leaves = checkpoint_as_table(
            rows.groupBy("fingerprint")
            .agg(
                F.count("*").alias("copies"),
                F.min(F.struct("row", "bytes", "labels")).alias("first"),
            )
            .sortWithinPartitions("fingerprint")
            .select(F.monotonically_increasing_id(), "fingerprint", "copies", "first.*")
            .toDF("leaf", "fingerprint", "copies", "first", "bytes", "labels")
        )
        matches = checkpoint_measured(
            forest.matches(leaves.dropna(subset="labels"), similarity, target_recall)
        ).rows
        self._rows = rows.select("row", "fingerprint")
        self._leaves = leaves.drop("labels")
        self._tiling = plan_tiles(
            docs, leaves, matches, self._width, similarity, block_leaves
        )

    def classes(self) -> DataFrame:
        """Return ``(doc_id, class_id, n_links)`` for every row.

        ``n_links`` counts the other rows that meet the similarity threshold, including exact duplicates.
        ``class_id`` is the smallest ``doc_id`` in the row's connected component.
        """
        rows = self._rows.join(self._linked_leaves(), "fingerprint", "left")
        class_id = F.coalesce("keeper.doc_id", "row.doc_id").alias("class_id")
        return rows.select(
            "row.doc_id", class_id, F.coalesce("n_links", F.lit(0)).alias("n_links")
        )

    def pairs(self) -> DataFrame:
        """Return one ``(doc_id, other_id, jaccard)`` row per link between distinct shingle sets.

        Identical sets are represented by their smallest id; use :meth:`copies` for the rest. Unlike :meth:`classes`,
        the output is quadratic in the size of a near-duplicate group.
        """
        return self._verify(
            _list_pairs,
            "doc_id bigint, other_id bigint, jaccard double",
            within_cores=True,
        )

    def copies(self) -> DataFrame:
        """Return ``(doc_id, copy_of)``, mapping every row to the smallest id with the same shingle set."""
        duplicates = as_lookup(
            self._leaves.filter(F.col("copies") > 1).select("fingerprint", "first")
        )
        rows = self._rows.join(duplicates, "fingerprint", "left")
        return rows.select(
            "row.doc_id", F.coalesce("first.doc_id", "row.doc_id").alias("copy_of")
        )

    def surplus(self) -> DataFrame:
        """Return ``(row, is_keeper)`` for row keys that are not first in their class or that occur more than once."""
        linked = self._rows.join(self._linked_leaves(), "fingerprint")
        key_counts = linked.groupBy(
            "row", (F.col("row") == F.col("keeper")).alias("is_keeper")
        ).count()
        return key_counts.filter(~F.col("is_keeper") | (F.col("count") > 1)).drop(
            "count"
        )

    def _verify(
        self,
        build_output: Callable[..., pa.Table],
        schema: str,
        within_cores: bool = False,
    ) -> DataFrame:
        """Verify candidates, passing each tile and its links' endpoint indices and similarities to ``build_output``."""
        similarity, width = self._similarity, self._width

        def verify_tile(tile: pa.Table) -> pa.Table:
            is_row = tile["is_row"].to_numpy()
            is_col = tile["is_column"].to_numpy()
            jaccard = ShingleSets(tile["text"].combine_chunks(), width).jaccard(
                is_row, is_col
            )
            row, col = np.nonzero(
                (np.triu(jaccard, 1) if (is_row & is_col).any() else jaccard)
                >= similarity
            )
            return build_output(
                tile,
                np.flatnonzero(is_row)[row],
                np.flatnonzero(is_col)[col],
                jaccard[row, col],
            )

        return (
            self._tiling.tiles(within_cores)
            .groupBy("row_block", "column_block")
            .applyInArrow(verify_tile, schema)
        )

    def _links(self) -> DataFrame:
        """Return ``(leaf, links, root)`` for every tile and core in which a leaf has links."""
        cores = self._tiling.cores()
        totals = as_lookup(
            cores.groupBy("core").agg(
                F.sum("copies").alias("rows"), F.min("leaf").alias("root")
            )
        )
        core_links = cores.join(totals, "core").select(
            "leaf", F.col("rows") - F.col("copies"), "root"
        )
        return self._verify(
            _summarise_links, "leaf bigint, links bigint, root bigint"
        ).union(core_links)

    def _linked_leaves(self) -> DataFrame:
        """Return ``(fingerprint, keeper, n_links)`` for leaves with at least one duplicate or link."""
        edges = checkpoint_measured(self._links()).rows
        link_counts = as_lookup(
            edges.groupBy("leaf").agg(F.sum("links").alias("links"))
        )
        n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
        linked = self._leaves.join(link_counts, "leaf", "left").select(
            "leaf", "fingerprint", "first", n_links
        )
        members = with_component(
            linked.filter("n_links > 0"), "leaf", edges.select("leaf", "root")
        )
        members = checkpoint_measured(members).rows
        canonical_keys = as_lookup(
            members.groupBy("component").agg(F.min("first").alias("keeper"))
        )
        return as_lookup(
            members.join(canonical_keys, "component").select(
                "fingerprint", "keeper", "n_links"
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row with the smallest id per :class:`JaccardJoin` class."""
    lookup_col = unique_column_name(docs, "_surplus")
    duplicates = checkpoint_measured(JaccardJoin(docs, **options).surplus())
    deduped = (
        with_lookup_struct(docs, row_key(), duplicates.lookup, lookup_col)
        .filter(F.col(lookup_col).isNull())
        .drop(lookup_col)
    )
    tied_keys = checkpoint_measured(duplicates.rows.filter("is_keeper"))
    if not tied_keys.count:
        return deduped
    tied_rows = with_lookup_struct(
        docs, row_key(), tied_keys.lookup, lookup_col
    ).filter(F.col(lookup_col).isNotNull())
    return deduped.union(tied_rows.dropDuplicates([lookup_col]).drop(lookup_col))


def _list_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    ids = tile["doc_id"]
    sort_keys = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    low, high = np.where(
        sort_keys[left] <= sort_keys[right], [left, right], [right, left]
    )
    return pa.table(
        {"doc_id": ids.take(low), "other_id": ids.take(high), "jaccard": jaccard}
    )


def _summarise_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    """Return each linked leaf's count of linked rows and its connected component root within this tile."""
    src = np.append(left, right)
    dst = np.append(right, left)
    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    root = np.arange(len(tile))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, root[src], root[dst])
        root = root[root]
    leaves = tile["leaf"].to_numpy()
    is_linked = link_counts > 0
    return pa.table(
        {
            "leaf": leaves[is_linked],
            "links": link_counts[is_linked],
            "root": leaves[root[is_linked]],
        }
    )
