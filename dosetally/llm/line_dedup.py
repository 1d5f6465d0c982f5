"""Line-level deduplication of boilerplate shared by many documents, such as menus, notices and signatures."""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.llm.frames import (
    map_texts,
    make_struct_array,
    row_key,
    unique_column_name,
    sanitize_text,
    with_lookup_struct,
)
from dosetally.llm.repeat_filter import BITS_PER_KEY, find_candidate_duplicates
from dosetally.llm.words import WHITE_SPACE, expand_groups, lists_by_owner
from dosetally.operators.joins import as_lookup
from dosetally.workspace import checkpoint_as_table


def dedupe_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove the lines found by :func:`find_common_lines` from ``text``, and add ``n_lines`` and ``n_dropped``.

    ``n_lines`` is the line count before deduplication. A null or empty text counts as one empty line, and a text
    with no dropped lines is unchanged.
    """
    return _drop_lines(
        docs, find_common_lines(docs, **options), ["text", "n_lines", "n_dropped"]
    )


def drop_common_lines(docs: DataFrame, **options) -> DataFrame:
    """Like :func:`dedupe_lines`, but without adding columns."""
    return _drop_lines(docs, find_common_lines(docs, **options), ["text"])


def find_common_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    highest_id_first: bool = False,
    bits_per_line: float = BITS_PER_KEY,
) -> DataFrame:
    """Return ``(row, line_nos)``: the row key and zero-based line numbers to drop for each affected document.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a
    key has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents, its lines are
    dropped from all but the document with the lowest ``doc_id`` (the highest if ``highest_id_first``).

    Bloom filters sized by ``bits_per_line`` prune keys that occur only once. Only the remaining candidates are
    shuffled and counted by SHA-256 digest, so filter size affects cost but never the result. Map-side partial
    aggregation prevents skew from very frequent lines.

    Rows with the same id count as one document. So do rows with a null id, which sort last.
    """
    keys = map_texts(
        lambda: partial(_line_keys, min_chars=min_chars),
        "array<struct<line_no: int, key: binary>>",
    )
    lines = checkpoint_as_table(
        docs.select(row_key().alias("row"), keys.alias("keys")).select(
            "row", F.inline("keys")
        )
    )
    candidates = checkpoint_as_table(
        find_candidate_duplicates(lines, "key", bits_per_line)
    )

    canonical_doc_id = (F.max if highest_id_first else F.min)("doc_id")
    key_doc_pairs = candidates.select("key", "row.doc_id").distinct()
    doc_counts = key_doc_pairs.groupBy("key").agg(
        F.count("*").alias("documents"), canonical_doc_id.alias("keeper")
    )
    common_keys = as_lookup(
        doc_counts.filter(F.col("documents") >= min_documents).select("key", "keeper")
    )
    return as_lookup(
        candidates.join(common_keys, "key")
        .filter(~F.col("row.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("row")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )


def _line_keys(texts: pa.Array, min_chars: int) -> pa.Array:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim(lines.flatten(), WHITE_SPACE)
    eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    text_idx, line_no = (
        values[eligible_idx]
        for values in expand_groups(pc.list_value_length(lines).to_numpy())
    )
    digests = [
        hashlib.sha256(key).digest()
        for key in keys.take(eligible_idx).cast(pa.binary()).to_numpy(False)
    ]
    return lists_by_owner(
        make_struct_array(line_no=line_no, key=pa.array(digests, pa.binary())),
        text_idx,
        len(texts),
    )


def _drop_lines(
    docs: DataFrame, lines_to_drop: DataFrame, output_columns: list[str]
) -> DataFrame:
    lookup_col = unique_column_name(docs, "_drops")
    lines_col = unique_column_name(docs, "_lines")
    drop_idx = F.col(lookup_col)["line_nos"]
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines_col) - 1), drop_idx),
        lambda i: F.get(lines_col, i),
    )
    output_exprs = {
        "text": F.when(drop_idx.isNull(), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.coalesce(F.array_size(drop_idx), F.lit(0)).cast("long"),
    }
    joined = with_lookup_struct(docs, row_key(), lines_to_drop, lookup_col).withColumn(
        lines_col, F.split(sanitize_text(), "\n")
    )
    return joined.withColumns(
        {column: output_exprs[column] for column in output_columns}
    ).drop(lookup_col, lines_col)
