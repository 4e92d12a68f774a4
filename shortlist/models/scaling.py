"""Standard scaling of scalar numeric columns using training set statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ScalerStats = Mapping[str, Mapping[str, float | None]]


def fit_scaler(train_df: DataFrame, columns: Sequence[str]) -> ScalerStats:
    """Compute each column's ``mean`` and population standard deviation ``std``. Both are null for empty input."""
    stats_df = train_df.selectExpr(
        *[
            f"struct(avg({name}) AS mean, stddev_pop({name}) AS std) AS {name}"
            for name in columns
        ]
    )
    return stats_df.first().asDict(recursive=True)


def standardise(df: DataFrame, scaler_stats: ScalerStats) -> DataFrame:
    """Subtract the mean and divide by the standard deviation. Columns that were constant in training are only centred."""
    return df.withColumns(
        {
            name: (F.col(name) - F.lit(stats["mean"]).cast("double"))
            / (stats["std"] or 1.0)
            for name, stats in scaler_stats.items()
        }
    )
