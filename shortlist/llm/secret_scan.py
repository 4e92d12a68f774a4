"""Secret scanning by corpus-wide ownership, in built-in functions only.

Patterns find candidates. Their values are hashed, and the hashes counted by distinct repositories and owners: a value
that many owners hold was copied from an example, and a random-looking one that few hold is probably a live credential.
The ownership counts and the staged tables hold only hashes, never a value in the clear.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.llm.expressions import slice_bytes, complement_spans, span
from shortlist.llm.frames import ALL_COLUMNS, row_key, text_or_empty, join_findings
from shortlist.operators.joins import salted_join
from shortlist.session import stage

EXAMPLE, LIVE, WEAK = "example", "live", "weak"


class SecretRule(NamedTuple):
    """A pattern whose ``group`` is the value. That group ends the match; a match with a shorter value is dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Java tests a spelled-out class with one table lookup, and a class of several ranges many times slower.
_ALNUM = ascii_letters + digits

_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)

GENERIC_RULES = (
    SecretRule("assign", rf"{_ASSIGNMENT_PATTERN}([{_ALNUM}+/_.=-]+)", 2, 12),
    SecretRule("access", rf"AKIA[{ascii_uppercase}{digits}]{{14,}}"),
    SecretRule("hex", rf"[{digits}abcdef]{{16,}}"),
)

# The published formats of some widely used credentials.
FORMAT_RULES = (
    SecretRule("github", rf"gh[pousr]_[{_ALNUM}]{{36,}}"),
    SecretRule("slack", rf"xox[abprs]-[{_ALNUM}-]{{20,}}"),
    SecretRule("stripe", rf"sk_live_[{_ALNUM}]{{16,}}"),
    SecretRule(
        "jwt",
        rf"eyJ(?<![{_ALNUM}_-]eyJ)[{_ALNUM}_-]++\.eyJ[{_ALNUM}_-]++\.[{_ALNUM}_-]{{16,}}",
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 6),
    SecretRule(
        "private_key",
        rf"-----BEGIN [A-Z ]*PRIVATE KEY-----([{_ALNUM}+/=\s]++)(?=-----END)",
        1,
        40,
    ),
)

_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|change_?me|placeholder|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARS = 8


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    example_owners: int = 5,
    example_repositories: int = 10,
    keep: Sequence[str] = ALL_COLUMNS,
) -> DataFrame:
    """Find and classify the secrets in the ``text`` of every row.

    Gives one row per input row: ``document``, its columns in ``keep``, and its ``secrets`` by start and then by rule.
    Each rule's matches are leftmost and don't overlap each other. A secret has

    - ``kind``, and ``start`` and ``end`` of the match in code points; ``value_bytes``, the span of its value in bytes;
    - ``fingerprint``, the SHA-256 of the value, and the ``n_owners`` and ``n_repositories`` that hold it;
    - ``verdict``: ``example`` from ``example_owners`` owners and ``example_repositories`` repositories on; otherwise
      ``live`` if the value looks random, and ``weak`` if not.

    A null text has no secrets. A null owner or repository isn't counted, and repeated rows count once.
    """
    keyed = docs.select(
        row_key().alias("key"),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        text_or_empty().alias("text"),
    )
    every_match = F.concat(
        *(
            _extract_matches(F.col("text"), rule, order)
            for order, rule in enumerate(rules)
        )
    )
    matches = stage(keyed.select("key", "owner", "repository", F.inline(every_match)))
    ownership = stage(
        matches.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("owner").alias("n_owners"),
            F.count_distinct("repository").alias("n_repositories"),
        )
    )
    copied = (F.col("n_owners") >= example_owners) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = (
        F.when(copied, EXAMPLE)
        .when(F.col("looks_random"), LIVE)
        .otherwise(WEAK)
        .alias("verdict")
    )
    counts = "n_owners", "n_repositories"
    secret = F.struct(
        "start", "rule", "kind", "end", "value_bytes", "fingerprint", *counts, verdict
    )
    judged = salted_join(
        _locate_matches(matches), ownership, "fingerprint", sizes=ownership
    )
    found = stage(
        judged.groupBy("key").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    )
    return join_findings(docs, found, keep).select(
        "document", F.coalesce("secrets", F.array()).alias("secrets")
    )


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with ``mask`` in place of every value of its ``secrets`` that isn't a widely copied example."""
    hidden = F.filter(secrets, lambda secret: secret["verdict"] != EXAMPLE)[
        "value_bytes"
    ]
    masked = F.array_join(
        slice_bytes(text, complement_spans(hidden, F.octet_length(text))), mask
    )
    return F.when(F.size(secrets) > 0, masked).otherwise(text)


def _extract_matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Every match of a rule, with how far it moves on from the one before. Too short a value has no fingerprint."""

    def describe(found: Column, number: Column) -> Column:
        skipped = found["skipped"]
        match = found["match"]
        value = found["value"]
        return F.struct(
            F.lit(order).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            number.alias("number"),
            (F.length(skipped) + F.length(match)).alias("chars_on"),
            (F.octet_length(skipped) + F.octet_length(match)).alias("bytes_on"),
            F.length(match).alias("match_chars"),
            F.octet_length(value).alias("value_length"),
            F.when(F.length(value) >= rule.min_length, F.sha2(value, 256)).alias(
                "fingerprint"
            ),
            _looks_random(value).alias("looks_random"),
        )

    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("skipped"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    described = F.transform(
        F.filter(parts, lambda found: found["match"].isNotNull()), describe
    )
    return F.when(text.rlike(rule.pattern), described).otherwise(F.array())


def _looks_random(value: Column) -> Column:
    classes = sum(
        value.rlike(pattern).cast("int") for pattern in ("[a-z]", "[A-Z]", "[0-9]")
    )
    varied = F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARS
    return (classes >= 2) & varied & ~value.rlike(_PLACEHOLDER_PATTERN)


def _locate_matches(matches: DataFrame) -> DataFrame:
    """The matches that count, placed by running sums within their own text."""
    so_far = (
        Window.partitionBy("key", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ends = {
        "end": F.sum("chars_on").over(so_far).cast("int"),
        "end_byte": F.sum("bytes_on").over(so_far),
    }
    starts = {
        "start": F.col("end") - F.col("match_chars"),
        "value_bytes": span(
            F.col("end_byte") - F.col("value_length"), F.col("end_byte")
        ),
    }
    placed = (
        matches.drop("owner", "repository")
        .distinct()
        .withColumns(ends)
        .withColumns(starts)
    )
    return placed.filter(F.col("fingerprint").isNotNull())
