"""License detection by diagonal voting, using only built-in Spark functions.

Each word n-gram is joined by hash to its positions in the templates. A match votes for the diagonal
``text position - template position``, so an exact copy of a template puts all its votes on one diagonal, and an edited
copy on a few nearby ones. Nearby diagonals are merged into spans, and each span is verified against its template.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortlist.llm import folding
from shortlist.llm.expressions import let
from shortlist.llm.frames import ALL_COLUMNS, row_key, text_or_empty, join_findings
from shortlist.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from shortlist.operators.joins import BROADCAST_ROWS
from shortlist.session import stage
from shortlist.sources.inputs import create_small_df

# Each template uses the largest n-gram size that does not exceed its word count.
NGRAM_SIZES = (1, 2, 4)

# Texts are split into chunks of this many words before exploding, so that n-gram rows do not carry the full text.
_CHUNK_SIZE = 256

_NGRAM_SCHEMA = """gram_words array<string>, template int, template_place int,
    label string, template_words int, min_score double, drift int"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    keep: Sequence[str] = ALL_COLUMNS,
) -> DataFrame:
    """Find the ``templates`` in the ``text`` of each row, ignoring ASCII case and punctuation.

    Returns one row per input row: ``document``, a struct of the ``keep`` columns; ``n_words``; and ``licenses``, the
    matches in text order. Each match has ``start`` and ``end`` word offsets, the ``template`` index, the ``label``, and
    a ``score``: the number of matched words divided by the template or span length, whichever is greater. Null texts
    have no words. Duplicate rows each get the same result as a single row would.
    """
    keyed_docs = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    spans = _verify_spans(_merge_diagonals(_match_ngrams(keyed_docs, templates)))
    match = F.struct("start", "end", "template", "label", "score")
    findings = stage(
        spans.groupBy("key").agg(F.sort_array(F.collect_list(match)).alias("licenses"))
    )
    results = join_findings(
        docs,
        findings,
        keep,
        n_words=F.size(folding.split_normalized_words(text_or_empty())).cast("long"),
    )
    return results.withColumn("licenses", F.coalesce("licenses", F.array()))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, list[int]]:
    """Return all template n-grams with their positions, and the n-gram sizes in use."""
    rows, ngram_sizes = [], set()
    for template_index, template in enumerate(templates):
        words = [word.decode() for word in folding.words(template.text.encode())]
        if not words:
            raise ValueError(f"The template for {template.label} has no words.")
        size = max(size for size in NGRAM_SIZES if size <= len(words))
        ngram_sizes.add(size)
        metadata = (template.label, len(words), template.min_score, template.drift)
        rows += [
            (words[start : start + size], template_index, start, *metadata)
            for start in range(len(words) - size + 1)
        ]
    ngrams = create_small_df(spark, rows, _NGRAM_SCHEMA).withColumn(
        "gram", F.xxhash64(F.size("gram_words"), "gram_words")
    )
    return F.broadcast(ngrams) if len(rows) <= BROADCAST_ROWS else ngrams, sorted(
        ngram_sizes
    ) or [1]


def _match_ngrams(
    keyed_docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per n-gram match between a text and a template, comparing words to rule out hash collisions."""
    template_ngrams, ngram_sizes = _build_template_ngrams(
        keyed_docs.sparkSession, templates
    )

    def split_into_chunks(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words), F.lit(_CHUNK_SIZE))
        return F.transform(
            starts,
            lambda start: F.slice(words, start + 1, _CHUNK_SIZE + ngram_sizes[-1] - 1),
        )

    chunks = let(folding.split_normalized_words(F.col("text")), split_into_chunks)
    exploded_chunks = keyed_docs.select(
        "key", F.posexplode(chunks).alias("stretch", "words")
    ).filter(F.size("words") > 0)
    positions = exploded_chunks.withColumn(
        "at",
        F.explode(
            F.sequence(F.lit(0), F.least(F.size("words"), F.lit(_CHUNK_SIZE)) - 1)
        ),
    )
    ngram_words = [
        F.get("words", F.col("at") + offset) for offset in range(ngram_sizes[-1])
    ]
    doc_ngrams = positions.withColumn(
        "gram",
        F.explode(
            F.array(*(F.xxhash64(F.lit(n), *ngram_words[:n]) for n in ngram_sizes))
        ),
    )
    matches = doc_ngrams.join(template_ngrams, "gram").withColumn(
        "size", F.size("gram_words")
    )
    diagonal = F.col("stretch") * _CHUNK_SIZE + F.col("at") - F.col("template_place")
    is_exact_match = F.slice(F.array(*ngram_words), 1, F.col("size")) == F.col(
        "gram_words"
    )
    return matches.filter(is_exact_match).withColumn("diagonal", diagonal)


def _merge_diagonals(matches: DataFrame) -> DataFrame:
    """Merge matches into candidate spans, grouping consecutive diagonals at most the template's ``drift`` apart."""
    group_keys = [
        "key",
        "template",
        "label",
        "template_words",
        "size",
        "min_score",
        "drift",
    ]
    diagonals = matches.groupBy(*group_keys, "diagonal").agg(
        F.collect_set("template_place").alias("places")
    )
    window_spec = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_new_band = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(window_spec) > F.col("drift"),
        F.lit(True),
    )
    bands = diagonals.withColumn("apart", is_new_band.cast("int")).withColumn(
        "band", F.sum("apart").over(window_spec)
    )
    return bands.groupBy(*group_keys, "band").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("places") + F.col("size")).alias("end"),
        F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"),
    )


def _verify_spans(candidates: DataFrame) -> DataFrame:
    """Keep the spans that reach ``min_score``. Both missing template words and extra words lower the score."""
    covered_positions = F.flatten(
        F.transform(
            "places", lambda start: F.sequence(start, start + F.col("size") - 1)
        )
    )
    score = F.size(F.array_distinct(covered_positions)) / F.greatest(
        "template_words", F.col("end") - F.col("start")
    )
    return candidates.withColumn("score", score).filter(
        F.col("score") >= F.col("min_score")
    )
