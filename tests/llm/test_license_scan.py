import random
import re

import pytest

from shortlist.llm.license_scan import scan_licenses
from shortlist.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from shortlist.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    sort_rows,
    with_doc_ids,
    generate_text,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def brute_force(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_name_detection_matches_brute_force(spark, tmp_path, as_on_a_cluster):
    rng = random.Random(3)
    words = [
        "GNU General",
        "public",
        "Public License",
        "license",
        "MIT",
        "apache",
        "cc",
        "BY",
        "é",
        "licenseé",
        "7",
    ]
    separators = [" ", "-", "\n", "_", "\x00", "\u00a0", ". ", "\\"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 700))
        )
        for _ in range(40)
    ]
    boundary_texts = [
        "x " * offset + "gnu general public license" for offset in range(251, 258)
    ]
    rows = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *texts,
            *boundary_texts,
            "cc by cc by",
            generate_text(1, 100_000) + " MIT License",
        ]
    )
    rows += [rows[10], (10, texts[0]), (None, texts[1])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = license_report(spark, str(tmp_path)).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= set(row.labels.split(","))
        and 0 <= row.score <= 1
        for row in actual
    )


def test_matches_edited_notice_as_one_span_and_ignores_scattered_phrases(spark):
    words = LICENSE_NOTICES[0].text.split()
    edited_notice = mutate_text(
        " ".join([*words[:20], "three", "more", "words", *words[20:40], *words[42:]]),
        1,
        2,
    )
    scattered_phrases = " ".join(
        " ".join(words[i : i + 6]) + " " + generate_text(i, 30)
        for i in range(0, len(words), 6)
    )
    repeated_notice = f"{LICENSE_NOTICES[0].text} {LICENSE_NOTICES[0].text}"
    rows = with_doc_ids(
        [
            f"{generate_text(1, 10)} {edited_notice} {generate_text(2, 10)}",
            scattered_phrases,
            repeated_notice,
        ]
    )
    licenses_by_doc = {
        row.document.doc_id: row.licenses
        for row in scan_licenses(documents(spark, rows)).collect()
    }
    [match] = licenses_by_doc[0]
    assert (match.label, match.start) == ("mit", 10) and 0.8 < match.score < 1
    assert licenses_by_doc[1] == []
    assert [match.score for match in licenses_by_doc[2]] == [1.0, 1.0]


def test_custom_templates(spark):
    docs_df = documents(spark, [(1, "Under the WTFPL, or house rules apply.")])
    row = scan_licenses(
        docs_df,
        [LicenseTemplate("a", "wtfpl"), LicenseTemplate("b", "House rules apply")],
    ).first()
    assert [(match.label, match.start, match.end) for match in row.licenses] == [
        ("a", 2, 3),
        ("b", 4, 7),
    ]
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(docs_df, [LicenseTemplate("c", "--")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
