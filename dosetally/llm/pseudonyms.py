"""Format-preserving pseudonymisation of PII. Equal values always map to the same pseudonym."""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.llm.feistel import rotate
from dosetally.llm.frames import map_texts, make_struct_array, unique_column_name
from dosetally.llm.private_formats import (
    PII_FORMATS,
    PII_KINDS,
    PiiFormat,
    PermuteFunction,
)

_REWRITE_SCHEMA = "text string, spans array<struct<kind: string, start: bigint, end: bigint, pseudonym: string>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "pseudonym": pa.string(),
    }
)


def pseudonymise(
    docs: DataFrame, secret: str, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Replace the PII in ``text`` with pseudonyms, and add ``n_replaced`` and ``spans`` columns.

    ``kinds`` selects among e-mail addresses, secrets, IBANs, cards, national ids (CPF, CNPJ, SSN), IP addresses,
    phone numbers and dates. A value is replaced only if it passes its format's validation, such as a check digit
    or calendar check, and its pseudonym is also valid. The pseudonym depends only on ``secret`` and the value,
    ignoring punctuation. The mapping is one-to-one and never maps a value to itself. No lookup table is stored
    or shuffled.

    ``spans`` lists ``(kind, start, end, pseudonym)``, with code point offsets into the new text. Null texts and
    texts without PII are unchanged. Each row is processed in full and independently, regardless of its id.
    """
    return _rewrite_texts(docs, secret, kinds, steps=1)


def reidentify(
    docs: DataFrame, secret: str, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Reverse :func:`pseudonymise`. Restored dates may differ in leading zeros or have the month spelled out."""
    return _rewrite_texts(docs, secret, kinds, steps=-1)


def find_shared_pseudonyms(pseudonymised: DataFrame) -> DataFrame:
    """Return ``(kind, pseudonym, documents)`` for pseudonyms that appear in two or more documents."""
    mentions = (
        pseudonymised.select("doc_id", F.inline("spans"))
        .select("kind", "pseudonym", "doc_id")
        .distinct()
    )
    return (
        mentions.groupBy("kind", "pseudonym")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > 1)
    )


def rewrite_text(
    text: str, formats: Sequence[PiiFormat], permute: PermuteFunction
) -> tuple[str, list[tuple]]:
    """Replace the PII in a single text, returning the new text and the replacement spans."""
    parts, spans, cursor, output_length = [], [], 0, 0
    for start, end, kind, replacement in _find_replacements(text, formats, permute):
        parts += [text[cursor:start], replacement]
        output_length += start - cursor + len(replacement)
        spans.append(
            (kind, output_length - len(replacement), output_length, replacement)
        )
        cursor = end
    return "".join(parts) + text[cursor:], spans


def _rewrite_texts(
    docs: DataFrame, secret: str, kinds: Sequence[str], steps: int
) -> DataFrame:
    if not secret:
        raise ValueError("The secret must not be empty.")
    if unknown := set(kinds) - set(PII_KINDS):
        raise ValueError(f"Unknown kinds {sorted(unknown)}; choose among {PII_KINDS}.")
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    permute = partial(rotate, secret.encode(), steps=steps)
    temp_col = unique_column_name(docs, "_rewritten")
    text = F.col(temp_col)["text"]
    spans = F.col(temp_col)["spans"]
    return (
        docs.withColumn(
            temp_col,
            map_texts(
                lambda: partial(_rewrite_batch, formats, permute), _REWRITE_SCHEMA
            ),
        )
        .withColumns(
            {
                "text": F.coalesce(text, "text"),
                "n_replaced": F.size(spans).cast("long"),
                "spans": spans,
            }
        )
        .drop(temp_col)
    )


def _rewrite_batch(
    formats: Sequence[PiiFormat], permute: PermuteFunction, texts: pa.Array
) -> pa.Array:
    """Rewrite a batch of texts. Unchanged texts are returned as null to avoid sending them back to the JVM."""
    rewritten = [None] * len(texts)
    spans = [[]] * len(texts)
    prefilter = "|".join({fmt.telltale for fmt in formats})
    for i in np.flatnonzero(
        pc.match_substring_regex(texts, prefilter).to_numpy(zero_copy_only=False)
    ):
        text, spans[i] = rewrite_text(texts[i].as_py(), formats, permute)
        rewritten[i] = text if spans[i] else None
    return make_struct_array(
        text=pa.array(rewritten, pa.string()),
        spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
    )


def _find_replacements(
    text: str, formats: Sequence[PiiFormat], permute: PermuteFunction
) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(start, end, kind, replacement)`` for each valid, non-overlapping PII match, in text order."""
    prefilters = {fmt.telltale: re.compile(fmt.telltale) for fmt in formats}
    for line in re.finditer("[^\n]+", text):
        content = line[0]
        matched_prefilters = {
            prefilter
            for prefilter, pattern in prefilters.items()
            if pattern.search(content)
        }
        replaced_mask = bytearray(len(content))
        replacements = []
        for kind, _, pattern, rewrite in (
            fmt for fmt in formats if fmt.telltale in matched_prefilters
        ):
            for match in pattern.finditer(content):
                start, end = match.span("value")
                if (
                    replaced_mask.find(1, start, end) < 0
                    and (replacement := rewrite(match, permute)) is not None
                ):
                    replaced_mask[start:end] = b"\1" * (end - start)
                    replacements.append(
                        (line.start() + start, line.start() + end, kind, replacement)
                    )
        yield from sorted(replacements)
