"""Line-first quality rules, in built-in functions and without a shuffle.

Every line is judged on its own. Failing lines are removed, and a document that loses too much of its text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.expressions import split_on_whitespace, let
from shortlist.llm.frames import text_or_empty

REPEAT_WINDOW = 5
LINE_RULES = ("boilerplate", "navigation", "punctuation")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NOISE_PATTERN = "[#*$%&|<>!?~^]"
_MENU_SEPARATOR_PATTERN = " [|»>·•›] "
_SENTENCE_END_PATTERN = r"[.!?…][\"'”’»)\]]*(\s|$)|[。！？।؟]|[:;]\s*$"

# Lines that are nothing but the label of a link or button.
_MENU_LABELS = (
    "home",
    "menu",
    "search",
    "log ?in",
    "sign (in|up)",
    "register",
    "next",
    "previous",
    "back to top",
    "read more",
    "about us",
    "contact us",
    "share this",
    "skip to (main )?content",
)

# Phrases that mark a short line as a site's own notice.
_NOTICE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses? (of )?cookies",
    "terms of (use|service)",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "tous droits réservés",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "todos os direitos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """The limits for a document, and then those for a line."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5

    max_notice_chars: int = 200
    max_menu_entry_chars: int = 30
    min_noise_marks: int = 4
    max_noise_share: float = 0.1


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean and judge the ``text`` of every row.

    Gives one row per input row, whatever its other columns hold; a null text counts as empty and is rejected.

    - ``document``: the input row, untouched.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one) and
      ``n_repeat_words`` (words in a five-word window that the text has twice) describe the text as given.
    - ``base_failed``: it has too few words, or too many repeated ones.
    - ``clean_text``: it without the failing lines. Blank lines stay.
    - ``n_boilerplate_lines``, ``n_navigation_lines``, ``n_punctuation_lines``: lines by the first rule they fail.
    - ``lost_share``: the share of its characters in those lines.
    - ``kept``: it didn't fail as a whole, and didn't lose too much.
    """
    text = F.col("text")
    rows = docs.select(F.struct("*").alias("document"), text_or_empty().alias("text"))
    # Unlike a projection, a generator is not copied into the filters that callers put on its columns.
    rows = rows.select(
        "*", F.inline(F.array(let(split_on_whitespace(text), _compute_word_stats)))
    )
    judged = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("rule")
        ),
    )
    rows = rows.select("*", F.inline(F.array(let(judged, _compute_line_stats))))
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    rows = rows.withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long"),
            "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
            "lost_share": F.col("lost_chars") / F.greatest(F.length(text), F.lit(1)),
        }
    )
    kept = ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share)
    return rows.withColumn("kept", kept).drop("text", "lost_chars")


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """The name of the first rule that a line fails, or null."""

    def judge(chars: Column) -> Column:
        notice = (chars <= rules.max_notice_chars) & F.lower(line).rlike(
            "|".join(_NOTICE_PHRASES)
        )
        label = (chars <= rules.max_menu_entry_chars) & F.lower(line).rlike(
            rf"^\s*({'|'.join(_MENU_LABELS)})\s*$"
        )
        entries = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)) + 1
        menu = entries >= F.greatest(chars / rules.max_menu_entry_chars, F.lit(3))
        marks = F.regexp_count(line, F.lit(_NOISE_PATTERN))
        noisy = marks >= F.greatest(
            chars * rules.max_noise_share, F.lit(rules.min_noise_marks)
        )
        return (
            F.when(notice, "boilerplate")
            .when(label | menu, "navigation")
            .when(noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
        )

    return F.when(line.rlike(r"\S"), let(F.length(line), judge))


def _compute_line_stats(judged: Column) -> Column:
    passed = F.filter(judged, lambda each: each["rule"].isNull())
    failed = F.filter(judged, lambda each: each["rule"].isNotNull())
    worded = F.filter(judged["line"], lambda line: line.rlike(r"\S"))

    def failing(rule: str) -> Column:
        return (
            F.size(F.filter(judged, lambda each: each["rule"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    return F.struct(
        let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
        .cast("long")
        .alias("n_dup_lines"),
        F.array_join(passed["line"], "\n").alias("clean_text"),
        *map(failing, LINE_RULES),
        F.length(F.array_join(failed["line"], "")).alias("lost_chars"),
    )


def _compute_word_stats(words: Column) -> Column:
    firsts = F.slice(words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0)))
    windows = F.transform(
        firsts, lambda _, at: F.array_join(F.slice(words, at + 1, REPEAT_WINDOW), " ")
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        let(windows, _count_repeated_words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Sorting brings equal windows together. Most texts have none, and are spared the sort."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(each: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)
            after = F.get(ordered, at + 1)
            return (each["window"] == before["window"]) | (
                each["window"] == after["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, words: total + words)

    placed = F.transform(
        windows, lambda window, at: F.struct(window.alias("window"), at.alias("start"))
    )
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, 0).otherwise(
        let(let(F.sort_array(placed), repeated_starts), covered)
    )
