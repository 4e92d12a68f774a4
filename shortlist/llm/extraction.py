"""Main-text extraction by site template removal.

The first pass hashes the element subtrees of every page. Spark counts them per host, and subtrees that recur on many of
a host's pages form that site's template. The second pass removes those subtrees and renders the rest. Boilerplate that
is identifiable from its markup is removed regardless of frequency, which also handles rotating ads, comments, and hosts
with a single page.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shortlist.llm.arrays import iter_batch_slices
from shortlist.llm.frames import row_key, text_or_empty
from shortlist.llm.main_text import Article
from shortlist.operators.joins import salted_join
from shortlist.session import stage

MAX_BROADCAST_SUBTREES = 500_000

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


class TemplateThreshold(NamedTuple):
    """The minimum number and fraction of a host's distinct pages that must contain a subtree for it to be template."""

    pages: int
    share: float

    def reached(self) -> Column:
        return F.col("pages") >= F.greatest(
            F.lit(self.pages), self.share * F.col("site_pages")
        )


def extract_main_text(
    pages: DataFrame,
    unmarked_threshold: TemplateThreshold = TemplateThreshold(3, 0.5),
    article_threshold: TemplateThreshold = TemplateThreshold(5, 0.8),
) -> DataFrame:
    """Extract the main text from each page's ``html``, with character references decoded and one trimmed block per line.

    Inside an element that the page marks as its article, a subtree is removed only if it meets ``article_threshold``,
    since articles can legitimately repeat sentences. Other pages use ``unmarked_threshold``. Pages with the same text
    are counted once, so duplicates of an article are not mistaken for a template.

    Returns ``page_id``, ``url`` and ``text`` for every input row, including duplicates. Null html yields an empty text.
    A page whose url is null or has no host belongs to no site and has no template.
    """
    html = F.make_valid_utf8(text_or_empty("html")).alias("html")
    keyed_pages = pages.select(
        row_key("page_id", "html").alias("key"), F.col("url").cast("string"), html
    )
    keyed_pages = keyed_pages.withColumn(
        "host", F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1)
    )
    hashed_pages = stage(
        _hash_subtrees(keyed_pages.filter(F.col("host") != "").drop("url"))
    )
    templates = _find_template_subtrees(
        hashed_pages, unmarked_threshold, article_threshold
    )

    # Templates scale with hosts rather than pages, so they can usually be broadcast to avoid shuffling the pages.
    templates_by_site = defaultdict(set)
    if templates.count() <= MAX_BROADCAST_SUBTREES:
        for site, subtree in templates.select("site", "subtree").collect():
            templates_by_site[site].add(subtree)
        keyed_pages = keyed_pages.withColumn("own", F.array().cast("array<long>"))
    else:
        template_matches = salted_join(
            _explode_subtrees(hashed_pages),
            templates.select("site_subtree"),
            "site_subtree",
            sizes=templates,
        )
        templates_by_page = stage(
            template_matches.groupBy("key", "host").agg(
                F.collect_set("subtree").alias("own")
            )
        )
        keyed_pages = keyed_pages.join(
            templates_by_page.hint("shuffle_hash"), ["key", "host"], "left"
        )
    broadcast_templates = pages.sparkSession.sparkContext.broadcast(
        dict(templates_by_site)
    )

    def render(html: str, host: str, page_templates: list[int] | None) -> str:
        article = Article(html)
        return article.text(
            set(page_templates)
            if page_templates
            else broadcast_templates.value.get(_compute_site_key(host, article), ())
        )

    def render_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_batch_slices(batch, "html")
        ):
            texts = map(
                render, *(chunk[name].to_pylist() for name in ("html", "host", "own"))
            )
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    render_input = keyed_pages.select(
        F.col("key.id").alias("page_id"), "url", "html", "host", "own"
    )
    return render_input.mapInArrow(
        render_pages, "page_id long, url string, text string"
    )


def _compute_site_key(host: str, article: Article) -> int:
    """Hash the host and whether the page marks its article, since marked and unmarked pages have different layouts."""
    return xxh3_64_intdigest(f"{host} {article.is_marked}".encode()) >> 1


def _explode_subtrees(hashed_pages: DataFrame) -> DataFrame:
    exploded = hashed_pages.withColumn("subtree", F.explode("subtrees")).drop(
        "subtrees"
    )
    return exploded.withColumn("site_subtree", F.xxhash64("site", "subtree"))


def _find_template_subtrees(
    hashed_pages: DataFrame,
    unmarked_threshold: TemplateThreshold,
    article_threshold: TemplateThreshold,
) -> DataFrame:
    """Return each template ``subtree`` per ``site``, with the number of rows ``n`` that contain it."""
    distinct_page_count = F.count_distinct("content")
    site_counts = hashed_pages.groupBy("site").agg(
        distinct_page_count.alias("site_pages")
    )
    by_subtree = _explode_subtrees(hashed_pages).groupBy(
        "site_subtree", "site", "subtree", "is_marked"
    )
    subtree_counts = by_subtree.agg(
        F.count("*").alias("n"), distinct_page_count.alias("pages")
    )
    frequent_subtrees = stage(
        subtree_counts.filter(
            F.col("pages") >= min(unmarked_threshold.pages, article_threshold.pages)
        )
    )
    is_template = F.when(F.col("is_marked"), article_threshold.reached()).otherwise(
        unmarked_threshold.reached()
    )
    return stage(
        salted_join(frequent_subtrees, site_counts, "site").filter(is_template)
    )


def _hash_subtrees(keyed_pages: DataFrame) -> DataFrame:
    def hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_batch_slices(batch, "html")
        ):
            articles = [Article(html) for html in chunk["html"].to_pylist()]
            subtrees = [sorted(article.subtrees()) for article in articles]
            features = {
                "site": pa.array(
                    map(_compute_site_key, chunk["host"].to_pylist(), articles),
                    pa.int64(),
                ),
                "is_marked": pa.array([article.is_marked for article in articles]),
                "content": pa.array(
                    [
                        xxh3_64_intdigest(repr(hashes).encode()) >> 1
                        for hashes in subtrees
                    ],
                    pa.int64(),
                ),
                "subtrees": pa.array(subtrees, pa.list_(pa.int64())),
            }
            yield pa.record_batch(
                {"key": chunk["key"], "host": chunk["host"], **features}
            )

    feature_schema = "site long, is_marked boolean, content long, subtrees array<long>"
    return keyed_pages.mapInArrow(
        hash_pages,
        f"{keyed_pages.select('key', 'host').schema.toDDL()}, {feature_schema}",
    )
