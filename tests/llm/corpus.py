"""Small test corpora. All texts, labels and pages are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Column names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "row key keys lines words size draw label leaf first lane target taken shard score kept spans n_words n_lines "
    "n_tokens content payload page original _fields _findings _drops _lines _plan _measures _surplus _rewritten _cell"
).split() + ["a.b", "N_HIT"]
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n",
    "x",
    "É é É 🦩\0a\x1cb\x85",
    "a\r\nb\r\n",
    "z" * 50_000,
    "la " * 300,
]


def generate_prose(seed, n_words: int, per_line: int = 25) -> str:
    """Generate sentences of random synthetic words, one sentence per line."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprtvñ" for vowel in "aeioué"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]).capitalize() + "."
        for i in range(0, n_words, per_line)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts: list | dict, partitions: int = 2) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame from a list of texts (IDs start at 0) or a dict keyed by ID."""
    ids, texts = zip(*(texts.items() if isinstance(texts, dict) else enumerate(texts)))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(partitions)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write all four tables as Parquet, adding ``CLASHING_COLUMNS`` to each. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [
            row | dict.fromkeys(CLASHING_COLUMNS, "extra")
            for row in tables.get(name, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(CLASHING_COLUMNS, "string"))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def edge_case_corpus() -> dict[str, list[dict]]:
    """Build tables with nulls in every column, duplicate rows and IDs, and empty and very long texts."""
    rng = random.Random(0)
    footer = generate_prose("footer", 12)
    item = generate_prose("item", 30)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose("long", 120_000) + f"\n{item}\n{footer}",
        f"{footer}\n{footer}",
    ]
    texts += [
        f"{generate_prose(seed, 80)}\n{rng.choice([footer, f' {footer.upper()} ', item, ''])}"
        for seed in range(40)
    ]
    texts += [
        replace_random_words(generate_prose("copied", 200), seed, seed % 3)
        for seed in range(9)
    ]
    sources = ["hot"] * 4 + ["b", "B", "", "\U0001f9a9", "Ａ", None]
    docs = [
        {
            "doc_id": 7 * i - 20,
            "text": text,
            "source": rng.choice(sources),
            "n_chars": len(text) if text else None,
        }
        for i, text in enumerate(texts)
    ]
    docs += [docs[0], docs[20], docs[20], docs[21] | {"doc_id": docs[22]["doc_id"]}, {}]
    docs += [doc | {"doc_id": None} for doc in docs[30:33]] + [
        {"doc_id": 2**63 - 1, "text": generate_prose("last", 40)}
    ]
    items = [item, item, footer, "LA la", "x", "é É 🦩", "?!", "", None]
    benchmark = [
        {"item_id": item_id, "text": text}
        for item_id, text in zip([10, 9, None, 3, 3, 4, 5, 6, 7], items)
    ]
    labels = [
        {"doc_id": doc.get("doc_id"), "quality": rng.choice([1, 1, None]), "toxic": 0}
        for doc in docs
    ]
    labels += [
        {"doc_id": docs[9]["doc_id"], "quality": 0, "toxic": 1},
        {"doc_id": 10**9, "quality": 0, "toxic": 1},
        {},
    ]
    urls = [
        "http://example.com/a",
        "http://example.com/é ü",
        "http://example.com/\r\nWARC-Type: forged",
        "",
        None,
    ]
    htmls = [doc.get("text") for doc in docs] + ["\r\n\r\nWARC/1.1\r\n\r\n"]
    ids = [doc.get("doc_id") for doc in docs + docs]
    pages = [
        {"page_id": page_id, "url": rng.choice(urls), "html": html}
        for page_id, html in zip(ids, htmls)
    ]
    return {
        "documents": docs,
        "benchmark": benchmark + benchmark[:1],
        "labels": labels,
        "pages": pages,
    }
