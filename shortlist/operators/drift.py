"""Profiles of features, and tests of whether production has moved away from them.

All features are handled in one job, as *observations*: rows of ``feature``, its ``value`` as text, its ``number`` if
it is one, and a count ``n``. A value that one feature cannot use therefore never costs another feature its row.
``keys`` repeat a test for each job, day or other part of the data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.functions.distributions import (
    chi_square_tail,
    kolmogorov_tail,
    normal_cdf,
)
from shortlist.functions.parsing import is_finite, to_number
from shortlist.functions.text import category
from shortlist.operators.joins import join_summary
from shortlist.operators.ordering import add_running_totals
from shortlist.session import materialize

log = logging.getLogger(__name__)

NUMERICAL = "numerical"
CATEGORICAL = "categorical"
DRIFT_P, SEVERE_P, LOWEST_P = 0.05, 0.01, 1e-9

# The grid on which numbers are coarsened, in standard deviations. Its two outer cells take the tails.
_CELLS_PER_STD, _GRID_STDS = 256, 6


class ProfileMismatchError(ValueError):
    """The profile describes none of the features at hand, so every check would pass without testing anything."""


def unpivot_features(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """One observation per row and text feature, nulls included. Only plain decimals count as numbers."""
    if features:
        values = rows.unpivot(list(keys), list(features), "feature", "value")
    else:
        values = rows.selectExpr(*keys, "'' AS feature", "'' AS value").limit(0)
    return values.withColumns(
        {"number": to_number("value"), "n": F.lit(1).cast("bigint")}
    )


def aggregate_observations(observed: DataFrame) -> DataFrame:
    """Observations with equal values as one."""
    return observed.groupBy("feature", "value", "number").agg(F.sum("n").alias("n"))


def get_profiled_features(
    profile: DataFrame, features: Sequence[str]
) -> dict[str, list[str]]:
    """Those of ``features`` that the profile lists, by kind. An empty profile warns; one that fits nothing raises."""
    kinds = dict(
        profile.filter(F.col("feature").isin(*features))
        .select("feature", "kind")
        .collect()
    )
    if not kinds:
        if not profile.isEmpty():
            raise ProfileMismatchError(
                f"The profile lists none of the features {', '.join(features)}"
            )
        log.warning("There is no baseline profile yet; skipping the drift check.")
    return {
        kind: [name for name in features if kinds.get(name) == kind]
        for kind in (NUMERICAL, CATEGORICAL)
    }


def _filter_numeric(observed: DataFrame) -> DataFrame:
    return observed.filter("number IS NOT NULL")


def _get_normal_params(profile: DataFrame) -> DataFrame:
    usable = (
        (F.col("kind") == NUMERICAL)
        & is_finite("mean")
        & is_finite("std")
        & (F.col("std") > 0)
    )
    return profile.filter(usable).select("feature", "mean", "std")


def add_drift_status(tests: DataFrame, tail: Column) -> DataFrame:
    status = f"CASE WHEN p_value < {SEVERE_P} THEN 'severe' WHEN p_value < {DRIFT_P} THEN 'drift' ELSE 'ok' END"
    return tests.withColumn("p_value", F.greatest(tail, F.lit(LOWEST_P))).withColumn(
        "status", F.expr(status)
    )


def build_profile(observed: DataFrame) -> DataFrame:
    """Mean and sample deviation of each feature with more than two distinct numbers; category shares of the others."""
    counts = materialize(aggregate_observations(observed.filter("value IS NOT NULL")))
    centres = counts.groupBy("feature").agg(
        F.expr("min(number) AS lo"),
        F.expr("max(number) AS hi"),
        F.expr("sum(n * number) / sum(n) FILTER (WHERE number IS NOT NULL) AS mean"),
    )
    numerical = materialize(
        join_summary(counts.filter("number IS NOT NULL"), centres, ["feature"])
        .groupBy("feature", "mean")
        .agg(
            F.expr("bool_or(lo < number AND number < hi) AS has_third_value"),
            F.expr(
                "sqrt(try_divide(sum(n * pow(number - mean, 2)), sum(n) - 1)) AS std"
            ),
        )
        .filter("has_third_value")
        .selectExpr("feature", f"'{NUMERICAL}' AS kind", "mean", "std")
    )
    categorical = (
        join_summary(counts, numerical.select("feature"), ["feature"], "left_anti")
        .groupBy("feature", category("value").alias("category"))
        .agg(F.sum("n").alias("n"))
        .groupBy("feature")
        .agg(
            F.expr("sort_array(collect_list(struct(category, n))) AS counts"),
            F.expr("sum(n) AS total"),
        )
        .selectExpr(
            "feature",
            f"'{CATEGORICAL}' AS kind",
            "transform(counts, one -> struct(one.category, one.n / total AS proportion)) AS shares",
        )
    )
    return numerical.unionByName(categorical, allowMissingColumns=True)


def ks_against_profile(
    observed: DataFrame, profile: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Kolmogorov-Smirnov test of each numerical feature against the normal distribution that its profile describes."""
    tested = [*keys, "feature"]
    steps = (
        _filter_numeric(observed).groupBy(*tested, "number").agg(F.sum("n").alias("n"))
    )
    gaps = (
        add_running_totals(steps, tested, ["number"], {"seen": "n"})
        .join(_get_normal_params(profile), "feature")
        .withColumn("z", F.expr("(number - mean) / std"))
        .withColumn("expected", normal_cdf("z"))
        .groupBy(*tested)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(
                "max(greatest(seen / seen_total - expected, expected - (seen - n) / seen_total)) AS ks_statistic"
            ),
        )
    )
    return add_drift_status(gaps, kolmogorov_tail("(ks_statistic * sqrt(n))"))


def bin_for_ks_test(observed: DataFrame, profile: DataFrame) -> DataFrame:
    """Numbers for which ``ks_against_profile`` gives exactly the same, with far fewer distinct ones to sort.

    The counts in the cells of a fixed grid bound the gap to the normal curve within each cell. Where it cannot reach a
    gap that is certain elsewhere, the cell's smallest number stands in for all. ``observed`` is scanned twice.
    """
    steps = f"greatest(-{_GRID_STDS}, least((number - mean) / std, {_GRID_STDS})) * {_CELLS_PER_STD}"
    placed = (
        _filter_numeric(observed)
        .join(_get_normal_params(profile), "feature")
        .withColumn("cell", F.floor(F.expr(steps)))
    )
    of_feature = Window.partitionBy("feature")
    seen = F.sum("n").over(of_feature.orderBy("cell"))
    total = F.sum("n").over(of_feature)
    settled = (
        placed.groupBy("feature", "mean", "std", "cell")
        .agg(
            F.min("number").alias("lo"),
            F.max("number").alias("hi"),
            F.sum("n").alias("n"),
        )
        .selectExpr("*", "(lo - mean) / std AS z_lo", "(hi - mean) / std AS z_hi")
        .withColumns({"below": (seen - F.col("n")) / total, "through": seen / total})
        .withColumns({"due_lo": normal_cdf("z_lo"), "due_hi": normal_cdf("z_hi")})
        .withColumn(
            "certain",
            F.max(F.expr("greatest(through - due_hi, due_lo - below)")).over(
                of_feature
            ),
        )
        .filter("lo < hi AND greatest(through - due_lo, due_hi - below) < certain")
    )
    marked = join_summary(
        placed, settled.select("feature", "cell", "lo"), ["feature", "cell"], "left"
    )
    return marked.selectExpr("feature", "coalesce(lo, number) AS number", "n")


def chi_square_against_profile(
    observed: DataFrame, profile: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Pearson's test of each categorical feature, with Yates's correction at one degree of freedom.

    The table has a row per category with a positive share, and two columns: the observed count, and the share of all
    rows, those with null and unlisted values included.
    """
    listed = (
        profile.filter(F.col("kind") == CATEGORICAL)
        .selectExpr(
            "feature", "filter(shares, share -> share.proportion > 0) AS shares"
        )
        .filter("array_size(shares) > 1")
    )
    tested = [*keys, "feature"]
    places = listed.select(
        "feature", F.posexplode("shares.category").alias("place", "category")
    )
    tallies = (
        observed.withColumn("category", category("value"))
        .join(places, ["feature", "category"], "left")
        .groupBy(*tested, F.expr("coalesce(place, -1) AS place"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*tested)
        .agg(
            F.expr("map_from_entries(collect_list(struct(place, n))) AS counts"),
            F.expr("sum(n) AS total"),
            F.expr("sum(n) FILTER (WHERE place >= 0) AS n_matched"),
        )
        .filter("n_matched > 0")
    )
    cell = "struct(coalesce(counts[place], 0) AS seen, share.proportion * total AS due)"
    tables = (
        tallies.join(listed, "feature")
        .selectExpr(
            "*",
            "size(shares) - 1 AS dof",
            f"transform(shares, (share, place) -> {cell}) AS cells",
        )
        .withColumn(
            "part",
            F.expr(
                "n_matched / aggregate(cells, 0D, (so_far, cell) -> so_far + cell.seen + cell.due)"
            ),
        )
    )
    # Both cells of a row lie equally far from what the margins expect, so the row contributes a single term.
    deviation = "greatest(abs(cell.seen - (cell.seen + cell.due) * part) - IF(dof = 1, 0.5D, 0), 0)"
    term = f"pow({deviation}, 2) / ((cell.seen + cell.due) * part * (1 - part))"
    statistics = tables.selectExpr(
        *tested,
        "n_matched",
        "dof",
        f"aggregate(cells, 0D, (so_far, cell) -> so_far + {term}) AS chi_square",
    )
    return add_drift_status(statistics, chi_square_tail("chi_square", "dof"))


def run_profile_tests(
    numerical: DataFrame,
    categorical: DataFrame,
    profile: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """The results of both profile tests in common columns, from the observations meant for each."""
    ks = ks_against_profile(numerical, profile, keys).selectExpr(
        *keys,
        "feature",
        "'ks' AS test_type",
        "n",
        "ks_statistic AS statistic",
        "p_value",
        "status",
    )
    chi_square = chi_square_against_profile(categorical, profile, keys).selectExpr(
        *keys,
        "feature",
        "'chi2' AS test_type",
        "n_matched AS n",
        "chi_square AS statistic",
        "p_value",
        "status",
    )
    return ks.unionByName(chi_square)


def check_against_profile(
    rows: DataFrame,
    features: Sequence[str],
    profile: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Run on each of ``features`` the test that its kind in the profile calls for."""
    listed = get_profiled_features(profile, features)
    numerical, categorical = (
        unpivot_features(rows, listed[kind], keys) for kind in (NUMERICAL, CATEGORICAL)
    )
    return run_profile_tests(numerical, categorical, profile, keys)


def ks_two_sample(observed: DataFrame, side: str, first: str, second: str) -> DataFrame:
    """Exact two-sample Kolmogorov-Smirnov test of each feature, between two values of the column ``side``."""
    steps = (
        _filter_numeric(observed)
        .groupBy("feature", "number")
        .agg(
            *[
                F.expr(f"sum(IF({side} = '{name}', n, 0)) AS in_{name}")
                for name in (first, second)
            ]
        )
    )
    gaps = (
        add_running_totals(
            steps, ["feature"], ["number"], {"a": f"in_{first}", "b": f"in_{second}"}
        )
        .filter("a_total > 0 AND b_total > 0")
        .groupBy(
            "feature",
            F.col("a_total").alias(f"n_{first}"),
            F.col("b_total").alias(f"n_{second}"),
        )
        .agg(F.expr("max(abs(a / a_total - b / b_total)) AS ks_statistic"))
    )
    return add_drift_status(
        gaps, kolmogorov_tail(f"(ks_statistic / sqrt(1 / n_{first} + 1 / n_{second}))")
    )


def approx_ks_two_sample(
    observed: DataFrame, side: str, first: str, second: str, points: int = 1000
) -> DataFrame:
    """The two-sample statistic to within 2 / ``points``, in one pass that shuffles only sketches.

    Each sample is stood in for by ``points`` evenly spaced quantiles. Observations must not be counted up beforehand.
    """
    shares = (
        f"array({', '.join(f'{(point + 0.5) / points}D' for point in range(points))})"
    )
    sketches = (
        _filter_numeric(observed.filter(F.col(side).isin(first, second)))
        .groupBy("feature", side)
        .agg(
            F.count("*").alias("n"),
            F.expr(f"percentile_approx(number, {shares}, {4 * points}) AS grid"),
        )
    )
    lead = F.sum(F.when(F.col(side) == first, 1).otherwise(-1)).over(
        Window.partitionBy("feature").orderBy("point")
    )
    return (
        sketches.select("feature", side, "n", F.explode("grid").alias("point"))
        .withColumn("lead", lead)
        .groupBy("feature")
        .agg(
            *[
                F.expr(f"max(n) FILTER (WHERE {side} = '{name}') AS n_{name}")
                for name in (first, second)
            ],
            F.expr(f"max(abs(lead)) / {points} AS ks_estimate"),
        )
        .dropna()
    )


def build_coercion_report(observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each feature: how many values are numbers, null, or neither, and the range of the numbers."""
    return observed.groupBy(*keys, "feature").agg(
        F.expr("sum(IF(number IS NULL, 0, n)) AS numeric_values"),
        F.expr("sum(IF(value IS NULL, n, 0)) AS null_values"),
        F.expr("sum(IF(value IS NOT NULL AND number IS NULL, n, 0)) AS failed_values"),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
    )


def summarize_drift_by_group(
    rows: DataFrame, tests: DataFrame, group: str
) -> DataFrame:
    """For each group of ``rows``: its size, how many of ``tests`` it has, and the features that drift in it."""
    found = tests.groupBy(group).agg(
        F.expr("int(count(*)) AS tests"),
        F.expr(
            f"sort_array(collect_list(feature) FILTER (WHERE p_value < {DRIFT_P})) AS drifted_features"
        ),
        F.expr("min(p_value) AS min_p_value"),
    )
    sizes = rows.groupBy(group).agg(F.count("*").alias("row_count"))
    return sizes.join(found, group, "left").selectExpr(
        group,
        "row_count",
        "coalesce(tests, 0) AS tests",
        "coalesce(drifted_features, array()) AS drifted_features",
        "min_p_value",
    )
