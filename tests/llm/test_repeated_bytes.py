import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm import repeated_bytes
from shortlist.llm.repeated_bytes import remove_repeated_bytes
from shortlist.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    with_doc_ids,
    generate_text,
    find_contiguous_ranges,
)
from tests.support import stored


def brute_force(rows, length):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        start_ranges = find_contiguous_ranges(
            i
            for i in range(len(data) - length + 1)
            if window_counts[data[i : i + length]] > 1
        )
        removed = {
            i for start, end in start_ranges for i in range(start, end + length - 1)
        }
        yield doc_id, len(data), find_contiguous_ranges(removed), len(removed), bytes(
            byte for i, byte in enumerate(data) if i not in removed
        )


def assert_equals_brute_force(spark, rows, length):
    result_rows = remove_repeated_bytes(documents(spark, rows), length).collect()
    actual = (
        (
            r.document.doc_id,
            r.n_bytes,
            list(map(tuple, r.spans)),
            r.n_removed,
            bytes(r.kept),
        )
        for r in result_rows
    )
    assert sort_rows(actual) == sort_rows(brute_force(rows, length))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=80).map(bytes),
    st.integers(1, 90),
)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(text, depth):
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[i : i + depth] for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        max(n for n in range(min(len(a), len(b)) + 1) if a[:n] == b[:n])
        for a, b in zip([b"", *prefixes], prefixes)
    ]
    assert (
        build_lcp_array(np.frombuffer(text, np.uint8), suffix_array, depth).tolist()
        == expected_lcp
    )


def test_edge_cases_match_brute_force(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=200))
    texts = [
        *EDGE_CASE_TEXTS,
        f"é{passage}è",
        f"ü{passage}ê",
        "<" + passage[::-1][:199] + ">",
        passage[::-1][:199],
    ]
    texts += [
        generate_text(2, 60),
        generate_text(2, 60),
        f"{generate_text(3, 50)} / {generate_text(3, 50)}",
        "x" * 200,
        "y" * 201,
        "ab" * 2000,
    ]
    texts += [
        generate_text(4, 100)[:350],
        generate_text(4, 100)[350:],
        generate_text(4, 100)[250:450],
        f"{generate_text(5, 30_000)} {generate_text(2, 45)}",
    ]
    rows = (
        with_doc_ids(texts)
        + [(50, generate_text(6, 40))] * 2
        + [(50, generate_text(7, 40)), (None, generate_text(8, 40)), (None, passage)]
    )
    assert_equals_brute_force(spark, rows, 200)


@pytest.mark.parametrize("length", [1, 12])
def test_splitting_skewed_anchors_preserves_all_matches(
    spark, as_on_a_cluster, monkeypatch, length
):
    monkeypatch.setattr(repeated_bytes, "MAX_SEGMENTS_PER_ANCHOR", 4)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab\x00", [5, 5, 1], k=rng.randint(0, 90)))
        for _ in range(40)
    ]
    assert_equals_brute_force(
        spark, with_doc_ids(texts + texts[:1] * 300 + ["z"]), length
    )


def test_sample_documents_match_brute_force(spark, tiny):
    assert_equals_brute_force(
        spark, with_doc_ids(stored(tiny, "documents")["text"].to_pylist()), 200
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
