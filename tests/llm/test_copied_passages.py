import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm import copied_passages
from shortlist.llm.copied_passages import remove_copied_passages
from shortlist.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    with_doc_ids,
    generate_text,
    find_contiguous_ranges,
)
from tests.support import stored


def brute_force(rows, ngram_size):
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in tokenized if doc[0] is not None):
        for i in range(len(words) - ngram_size + 1):
            first_doc_ids.setdefault(tuple(words[i : i + ngram_size]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - ngram_size + 1 if doc_id is not None else 0)
        removed = {
            i + j
            for i in starts
            if first_doc_ids[tuple(words[i : i + ngram_size])] < doc_id
            for j in range(ngram_size)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), find_contiguous_ranges(removed), len(
            removed
        ), remaining_text


def assert_equals_brute_force(spark, rows, ngram_size):
    result = remove_copied_passages(documents(spark, rows), ngram_size).collect()
    actual = (
        (r.document.doc_id, r.n_words, list(map(tuple, r.spans)), r.n_removed, r.kept)
        for r in result
    )
    assert sort_rows(actual) == sort_rows(brute_force(rows, ngram_size))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("abc", max_size=14), max_size=6),
    st.text("abc", max_size=25),
    st.integers(0, 6),
)
def test_matching_statistics_only_use_earlier_documents(passages, query, query_doc_id):
    automaton = SuffixAutomaton()
    for doc_id, passage in enumerate(passages):
        automaton.add(passage, doc_id)
    earlier_passages = ["", *passages[:query_doc_id]]
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(query[end - n : end] in text for text in earlier_passages)
        )
        for end in range(1, len(query) + 1)
    ]
    assert automaton.matching_statistics(query, query_doc_id) == expected


def test_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 13)
    short_passage = generate_text(2, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {passage} b {short_passage}",
        f"c {short_passage} d\n" + passage.replace(" ", "\t\n"),
    ]
    texts += [passage.upper()]
    texts += [
        f"{generate_text(3, 20)} {generate_text(3, 20)}",
        "la " * 2000,
        "la " * 13,
        "la " * 12,
        f"{generate_text(4, 80_000)} {passage}",
    ]
    rows = (
        with_doc_ids(texts)
        + [(50, generate_text(6, 40))] * 2
        + [(51, generate_text(6, 40))] * 2
        + [(51, generate_text(7, 20))]
    )
    assert_equals_brute_force(
        spark, [*rows, (None, passage), (-(2**62), generate_text(7, 20))], 13
    )


@pytest.mark.parametrize("budget", [0, 2000])
def test_skewed_anchors_and_shards_over_broadcast_limit_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, budget
):
    monkeypatch.setattr(copied_passages, "MAX_BROADCAST_BYTES", budget)
    monkeypatch.setattr(copied_passages, "MAX_SEGMENTS_PER_ANCHOR", 30)
    monkeypatch.setattr(copied_passages, "SEGMENTS_PER_LANE", 20)
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 70))) for _ in range(50)]
    assert_equals_brute_force(
        spark, with_doc_ids(texts + [generate_text(1, 20)] * 200), 8
    )


def test_sample_documents_match_brute_force(spark, small):
    assert_equals_brute_force(
        spark, with_doc_ids(stored(small, "documents")["text"].to_pylist()), 13
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_copied_passages(documents(spark, [])).count() == 0
