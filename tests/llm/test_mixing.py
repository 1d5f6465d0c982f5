import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from dosetally.llm.mixing import apportion, mix_sources, named_weights, word_count
from dosetally.llm.queries import source_mix
from dosetally.statements import sql_statements
from tests.comparison import assert_matches_sql, assert_same_rows, executed_plans
from tests.llm.corpus import generate_prose


def reference_shard_quotas(targets: dict, blocks: int, per_shard: int) -> list[tuple]:
    assigned, quotas = Counter(), {}
    for block in range(blocks):
        source = min(
            targets,
            key=lambda name: (
                -Fraction(targets[name]) / (2 * assigned[name] + 1),
                name is None,
                name,
            ),
        )
        quotas.setdefault((block // per_shard, source), [assigned[source], 0])[1] += 1
        assigned[source] += 1
    return [(*key, *quota) for key, quota in quotas.items()]


@pytest.mark.parametrize(
    ("targets", "blocks", "per_shard"),
    [
        ({"a": 53.0, "b": 24.0, "c": 23.0}, 7, 7),
        ({None: 3.0, "b": 3.0, "a": 1.0, "none": 0.0}, 41, 1),
        ({f"s{i}": random.Random(i).paretovariate(0.7) for i in range(30)}, 2000, 150),
    ],
)
def test_quotas_match_sequential_allocation(spark, targets, blocks, per_shard):
    sources = spark.createDataFrame(
        pa.table({"source": list(targets), "target": list(targets.values())})
    )
    assert_same_rows(
        apportion(sources, blocks, per_shard),
        reference_shard_quotas(targets, blocks, per_shard),
    )


def test_source_mix_approximates_targets_without_python_udfs(spark, corpus_dir):
    with executed_plans(spark) as plans:
        mix = source_mix(spark, corpus_dir)
        rows = mix.collect()
    assert not re.search("Python|Pandas|Arrow", "".join(plans))
    assert_matches_sql(
        mix.drop("taken", "source"), corpus_dir, sql_statements()["source_targets"]
    )
    sampled_by_source = Counter()
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_by_source[row.source] += row.taken
    assert all(abs(sampled_by_source[row.source] - row.target) <= 64 for row in rows)


@pytest.fixture
def sized(spark):
    sources = ["big"] * 40 + ["small"] * 3 + [None] * 10 + ["unwanted"] * 5
    texts = [generate_prose(i, 1 + 7 * i % 90) for i in range(len(sources))]
    table = pa.table({"doc_id": range(len(texts)), "source": sources, "text": texts})
    return spark.createDataFrame(table).withColumn("size", word_count())


def run_mix_sources(docs, seed=0):
    weights = named_weights({"big": 1, "small": 5, None: 1})
    return mix_sources(
        docs, weights, budget_share=0.9, block_words=10, blocks_per_shard=25, seed=seed
    )


def test_chunks_fill_shard_quotas_and_preserve_document_words(
    spark, sized, without_broadcasts
):
    mixture = run_mix_sources(sized)
    docs = {row.doc_id: row for row in mixture.documents.collect()}
    word_counts = Counter()
    words_by_doc = defaultdict(list)
    for chunk in sorted(
        mixture.pieces().collect(), key=lambda chunk: (chunk.repeat, chunk.first_word)
    ):
        assert len(chunk.text.split()) == chunk.taken > 0
        word_counts[chunk.shard, chunk.source] += chunk.taken
        words_by_doc[chunk.doc_id] += chunk.text.split()
    assert all(
        words_by_doc[doc_id] == (doc.text.split() * 3)[: doc.taken]
        for doc_id, doc in docs.items()
    )

    max_words = {doc.source: 3 * doc.source_size for doc in docs.values()}
    quotas = mixture.quotas.collect()
    assert word_counts == {
        (q.shard, q.source): min(
            10 * q.blocks, max_words[q.source] - 10 * q.first_block
        )
        for q in quotas
    }
    assert {doc.taken / doc.size for doc in docs.values() if doc.source == "small"} >= {
        3
    }
    assert {doc.taken for doc in docs.values() if doc.source == "unwanted"} == {0}


def test_sampling_depends_on_seed_but_not_partitioning(spark, set_conf, sized):
    def get_sampled_counts(docs, seed):
        return dict(
            run_mix_sources(docs, seed).documents.select("doc_id", "taken").collect()
        )

    baseline = get_sampled_counts(sized, 0)
    set_conf("spark.sql.shuffle.partitions", 5)
    assert (
        get_sampled_counts(sized.repartition(7), 0)
        == baseline
        != get_sampled_counts(sized, 1)
    )
