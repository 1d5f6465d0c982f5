import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dosetally.llm.lsh_forest import LshForest
from dosetally.llm.queries import similar_documents
from dosetally.llm.similarity_join import JaccardJoin, drop_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, replace_random_words, generate_prose, read_table


def brute_force_similar_pairs(texts: list) -> dict[tuple[int, int], float]:
    """Compare all pairs of texts that share a shingle and return the Jaccard similarities of at least 0.8."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for doc_index, text in enumerate(texts):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(doc_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in itertools.combinations(postings, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - count
        for (a, b), count in overlaps.items()
    }
    return {
        pair: overlaps[pair] / union
        for pair, union in union_sizes.items()
        if 5 * overlaps[pair] >= 4 * union
    }


def brute_force_clusters(ids: list, texts: list) -> list[tuple]:
    edges = brute_force_similar_pairs(texts)
    clusters = [{i} for i in range(len(texts))]
    for a, b in edges:
        if clusters[a] is not clusters[b]:
            clusters[a] |= clusters[b]
            for i in clusters[a]:
                clusters[i] = clusters[a]
    degree = Counter(itertools.chain.from_iterable(edges))
    min_ids = [
        min({ids[i] for i in members} - {None}, default=None) for members in clusters
    ]
    return [(ids[i], min_ids[i], degree[i]) for i in range(len(texts))]


def test_clusters_and_degrees_match_brute_force(spark, corpus_dir):
    docs = read_table(corpus_dir, "documents")
    expected = brute_force_clusters(
        [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs]
    )
    assert_same_rows(similar_documents(spark, corpus_dir), expected)


def test_handles_dense_clusters_chains_and_borderline_pairs_across_tiles(
    spark, set_conf, without_broadcasts
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    words = [f"w{i}" for i in range(700)]
    texts = [
        replace_random_words(generate_prose("crowd", 150), seed, seed % 4)
        for seed in range(200)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [
        f"{generate_prose('shared', 60)} {generate_prose(seed, 5 + seed % 20)}"
        for seed in range(80)
    ]
    texts += [" ".join(words[600:end]) for end in (654, 644, 635)] + [
        "Two words",
        "two\nWORDS",
        "two",
        None,
        "",
        " ",
    ]
    join = JaccardJoin(documents(spark, texts), block_leaves=30)
    assert_same_rows(
        join.classes(), brute_force_clusters(list(range(len(texts))), texts)
    )

    canonical_ids = dict(join.copies().collect())
    expected_pairs = {
        (*sorted(map(canonical_ids.get, pair)), jaccard)
        for pair, jaccard in brute_force_similar_pairs(texts).items()
        if jaccard < 1
    }
    assert (330, 331, 0.8) in expected_pairs
    assert_same_rows(join.pairs(), expected_pairs)


def test_dense_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    page = generate_prose("page", 200)
    texts = [replace_random_words(page, seed, 1) for seed in range(3_000)] + [
        f"{page} {generate_prose('tail', 25)}"
    ]
    join = JaccardJoin(documents(spark, texts))
    assert_same_rows(join.classes(), [(doc_id, 0, 3_000) for doc_id in range(3_001)])
    assert join._tiling.tiles(within_cores=False).count() < 2 * len(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    base = generate_prose("base", 200)
    rows = [
        (5, base),
        (5, base),
        (None, base),
        (7, replace_random_words(base, 1, 1)),
        (7, generate_prose(1, 50)),
        (8, None),
        (9, ""),
    ]
    docs_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), ["doc_id", "text"])
    )
    deduplicated_df = drop_near_duplicates(docs_df.withColumn("_surplus", F.lit(1)))
    assert_same_rows(deduplicated_df, [(*rows[i], 1) for i in (0, 4, 5)])


def test_label_collision_rate_matches_recall_bound_assumption():
    """Measure prefix collision rates on 1,000 pairs with a Jaccard similarity of exactly 0.8."""
    forest = LshForest()
    texts = [
        " ".join(f"{pair}.{i}" for i in range(start, start + 94))
        for pair in range(1000)
        for start in (0, 10)
    ]
    labels = b"".join(forest._sign(pa.array(texts)).field("labels").to_pylist())
    symbols = np.frombuffer(labels, "<u2").reshape(1000, 2, forest.trees, forest.depth)
    prefix_matches = np.logical_and.accumulate(symbols[:, 0] == symbols[:, 1], axis=2)
    assert prefix_matches.mean(axis=(0, 1)) == pytest.approx(
        0.8 ** np.arange(1, forest.depth + 1), abs=0.01
    )
    assert prefix_matches[:, :, 5].any(axis=1).all() and forest.recall(0.8, 6) > 0.9999


def test_prefixes_shorten_to_target_recall_and_further_only_where_trie_is_sparse(spark):
    def get_candidate_groups(target_recall: float) -> list[list[int]]:
        nodes_df = (
            forest.matches(leaves_df, 0.9, target_recall)
            .groupBy("node")
            .agg(F.sort_array(F.collect_list("leaf")))
        )
        return sorted(members for _, members in nodes_df.collect() if len(members) > 1)

    forest = LshForest(trees=1, depth=6)
    words = [
        "aaaaaa",
        "bbbbxa",
        "bbbbyb",
        "ccccxa",
        "ccccxa",
        "ccccxb",
        "ccccxc",
        "ccccxd",
        "ccccya",
        "zzzzzz",
    ]
    labels = [word.encode("utf-16-le") for word in words]
    leaves_df = spark.createDataFrame(
        pa.table({"leaf": range(len(labels)), "labels": labels})
    )
    assert get_candidate_groups(0.53) == [[1, 2], [3, 4]]
    assert get_candidate_groups(0.59) == [[1, 2], [3, 4, 5, 6, 7]]
    assert get_candidate_groups(0.65) == [[1, 2], [3, 4, 5, 6, 7, 8]]
    with pytest.raises(ValueError, match="cannot reach"):
        get_candidate_groups(0.95)
