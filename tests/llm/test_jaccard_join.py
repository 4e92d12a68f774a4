import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from shortlist.llm import jaccard_join, minhash
from shortlist.llm.components import connected_components
from shortlist.llm.jaccard_join import (
    choose_band_width,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shortlist.sources.inputs import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    sort_rows,
    with_doc_ids,
    generate_text,
)
from tests.support import stored


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force(rows):
    texts = {doc_id: text or "" for doc_id, text in rows if doc_id is not None}
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    degrees = dict.fromkeys(texts, 0)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if texts[a] == texts[b] or (
            overlap
            and 5 * overlap
            >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            degrees[a] += 1
            degrees[b] += 1
            if clusters[a] is not clusters[b]:
                clusters.update(
                    dict.fromkeys(merged := clusters[a] | clusters[b], merged)
                )
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts]


def assert_equals_brute_force(spark, rows):
    actual_df = cluster_near_duplicates(documents(spark, rows)).select(
        "doc_id", "class_id", "n_links"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(brute_force(rows))


def test_edge_cases_match_brute_force(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 60_000)
    threshold_texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        *threshold_texts,
        long_text,
        mutate_text(long_text, 1, 500),
        "a " * 9,
        "a " * 90,
    ]
    rows = (
        with_doc_ids(texts)
        + [(40, generate_text(3, 30))] * 2
        + [(None, generate_text(3, 30)), (-(2**62), generate_text(3, 30).upper())]
    )
    assert_equals_brute_force(spark, rows)


def test_tiling_large_groups_preserves_all_edges(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 16)
    words = generate_text(5, 400).split()
    near_duplicates = [
        mutate_text(generate_text(4, 150), seed, 1 + seed % 3) for seed in range(120)
    ]
    overlapping_texts = [" ".join(words[i : i + 100]) for i in range(0, 300, 8)]
    texts = near_duplicates + near_duplicates[:1] * 200 + overlapping_texts
    random.Random(1).shuffle(texts)
    assert_equals_brute_force(spark, with_doc_ids(texts))


def test_dense_cores_and_edges_between_them_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 8)
    base_text = generate_text(6, 300)
    originals = [base_text, mutate_text(base_text, 0, 5), mutate_text(base_text, 1, 14)]
    texts = [
        mutate_text(text, seed, seed % 7) for text in originals for seed in range(70)
    ]
    assert_equals_brute_force(spark, with_doc_ids(texts + texts[::9]))


def test_dense_cluster_is_counted_without_tiling(spark, monkeypatch):
    tile_dfs, original_tiles = [], jaccard_join._tiles

    def spy_tiles(members_df):
        tile_dfs.append(original_tiles(members_df))
        return tile_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    base_text = generate_text(7, 300)
    clusters_df = cluster_near_duplicates(
        documents(
            spark, with_doc_ids(mutate_text(base_text, seed, 1) for seed in range(3000))
        )
    )
    assert sort_rows(clusters_df.groupBy("class_id", "n_links").count().collect()) == [
        (0, 2999, 3000)
    ]
    assert tile_dfs[0].isEmpty()


def test_sample_documents_match_brute_force(spark, tiny):
    assert_equals_brute_force(
        spark, with_doc_ids(stored(tiny, "documents")["text"].to_pylist())
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (3, generate_text(1, 99)),
        (3, generate_text(1, 99)),
        (5, mutate_text(generate_text(1, 99), 1, 1)),
        (7, generate_text(2, 9)),
        (7, generate_text(3, 9)),
    ]
    docs_df = documents(spark, [*rows, (None, "x")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [3, 7]


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    texts = [
        " ".join(generate_text(seed, 104).split()[:size])
        for seed in range(500)
        for size in (104, 84, 44)
    ]
    _, signatures = minhash.compute_signatures(pa.array(texts), 5, 128)
    required_matches = minhash.compute_required_matches(128, 0.8, 1e-7)
    full_text_indices = np.arange(0, 1500, 3)
    assert (
        len(
            minhash.prune_pairs(
                signatures, full_text_indices, full_text_indices + 1, required_matches
            )[0]
        )
        == 500
    )
    assert (
        len(
            minhash.prune_pairs(
                signatures, full_text_indices, full_text_indices + 2, required_matches
            )[0]
        )
        == 0
    )
    estimated_jaccard = (
        signatures[full_text_indices] == signatures[full_text_indices + 1]
    ).mean(axis=1)
    assert estimated_jaccard.mean() == pytest.approx(0.8, abs=0.01)
    assert estimated_jaccard.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.15)


def test_band_width_depends_on_threshold():
    assert (
        choose_band_width(128, 0.8, 1e-7),
        choose_band_width(128, 0.5, 1e-7),
        choose_band_width(128, 1.0, 1e-7),
    ) == (4, 2, 128)
    with pytest.raises(ValueError, match="need 315 hashes"):
        choose_band_width(128, 0.05, 1e-7)


def test_connected_components_on_long_path(spark):
    nodes = random.Random(2).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in pairwise(nodes)] + [(101, 100)]
    components_df = connected_components(
        create_small_df(spark, edges, "node long, root long")
    )
    assert dict(components_df.collect()) == {**dict.fromkeys(range(1, 60), 0), 101: 100}


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
