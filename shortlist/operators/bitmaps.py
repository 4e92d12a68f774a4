"""Membership checks using broadcast bitmaps, so that only the keys are shuffled and not the wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_membership_flag(
    df: DataFrame,
    members_df: DataFrame,
    id_col: str,
    flag_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true where ``members_df`` has a row matching on ``id_col`` and ``group_cols``.

    The broadcast bitmaps use one bit per possible id, so the ids should be densely distributed.
    """
    bucket = F.bitmap_bucket_number(id_col)
    bit_position = f"int(bitmap_bit_position({id_col}))"
    bitmaps_df = members_df.groupBy(*group_cols, bucket.alias("_bucket")).agg(
        F.expr(f"bitmap_construct_agg({bit_position}) AS _bits")
    )
    byte_expr = (
        f"int(conv(hex(substring(_bits, int({bit_position} div 8) + 1, 1)), 16, 10))"
    )
    joined_df = df.withColumn("_bucket", bucket).join(
        F.broadcast(bitmaps_df), [*group_cols, "_bucket"], "left"
    )
    return joined_df.select(
        *df.columns,
        F.expr(f"bit_get({byte_expr}, {bit_position} % 8) <=> 1").alias(flag_col),
    )
