"""The benchmark items in this file are synthetic test data."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm.decontamination import WindowMatcher, find_contamination
from shortlist.sources.inputs import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    with_doc_ids,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"
PHRASES = st.lists(st.sampled_from(["a", "aa", "é"]), max_size=25).map(" ".join)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force(text, items, window=10):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_automaton_bytes", [10**6, 300])
def test_contamination_matches_brute_force(spark, max_automaton_bytes):
    rng = random.Random(4)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(i, random_text(rng.randint(7, 16))) for i in range(14)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "One"),
        (100, items[0][1]),
        (None, "ownerless words"),
        items[1],
    ]
    texts = [random_text(rng.randint(0, 120)) for _ in range(60)]
    rows = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *texts,
            "Ownerless-words",
            "someone",
            generate_text(1, 50_000) + " " + items[2][1],
        ]
    )
    rows += [rows[12], (12, texts[0]), (None, texts[1])]
    contamination_df = find_contamination(
        documents(spark, rows),
        create_small_df(spark, items, ITEM_SCHEMA),
        max_automaton_bytes=max_automaton_bytes,
    )
    actual = contamination_df.select(
        "document.doc_id", "n_words", "n_hit", "item_ids"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force(text, items)) for doc_id, text in rows
    )


def run_matcher(matcher, text):
    n_words, word_ranges, _, item_ids = matcher.scan(text.encode())
    return (
        n_words,
        len({i for word_range in word_ranges for i in range(*word_range)}),
        sorted(item_ids),
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(PHRASES, max_size=4), PHRASES, st.integers(1, 8))
def test_matcher_agrees_with_brute_force_for_any_window_size(phrases, text, window):
    items = [(str(i), phrase) for i, phrase in enumerate(phrases)]
    assert run_matcher(WindowMatcher(items, window), text) == brute_force(
        text, items, window
    )


@pytest.mark.parametrize("length", range(10, 24))
def test_matches_every_full_window_but_not_shorter_passages(length):
    words = generate_text(length, length).split()
    matcher = WindowMatcher([("1", " ".join(words))], 10)
    for i in range(length - 9):
        assert run_matcher(matcher, " ".join(words[i : i + 10])) == (10, 10, ["1"])
        assert run_matcher(matcher, " ".join(["0", *words[i : i + 9], "0"])) == (
            11,
            0,
            [],
        )


def test_spans_are_offsets_into_original_text(spark):
    benchmark_df = create_small_df(
        spark,
        [(7, "Où est la gare", "far away")],
        "item_id long, question string, answer string",
    )
    text = "😀 Hm:  Où   EST -- la\ngare? It is FAR, away."
    row = find_contamination(
        documents(spark, [(1, text)]), benchmark_df, fields=["question", "answer"]
    ).first()
    assert [text[start:end] for start, end in row.spans] == [
        "Où   EST -- la\ngare",
        "FAR, away",
    ]
    assert (row.n_hit, row.item_ids) == (6, ["7"])


def test_handles_empty_inputs(spark):
    row = find_contamination(
        documents(spark, [(1, "two words")]), create_small_df(spark, [], ITEM_SCHEMA)
    ).first()
    assert row[1:] == (2, 0, [], [])
    assert (
        find_contamination(
            documents(spark, []), create_small_df(spark, [(1, "x")], ITEM_SCHEMA)
        ).count()
        == 0
    )
