"""Distributed row numbering for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, group_col: str, group_size: Column, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``rank``, a consecutive zero-based row number within each non-null ``group_col`` value.

    A group of roughly ``group_size`` rows is salted into ``sqrt(group_size)`` buckets by a hash of
    ``order_cols``. Each bucket is numbered independently and offset by the row count of the
    preceding buckets, so the order is pseudorandom but deterministic. ``df`` is scanned twice and
    should be materialized.
    """
    num_buckets = F.greatest(F.ceil(F.sqrt(group_size)), F.lit(1))
    salted_df = df.withColumn("hand", F.pmod(F.xxhash64(*order_cols), num_buckets))
    offset_window = Window.partitionBy(group_col).orderBy("hand")
    offsets_df = (
        salted_df.groupBy(group_col, "hand")
        .count()
        .select(
            group_col,
            "hand",
            (F.sum("count").over(offset_window) - F.col("count")).alias("hand_start"),
        )
    )
    bucket_rank = F.row_number().over(
        Window.partitionBy(group_col, "hand").orderBy(*order_cols)
    )
    return salted_df.join(offsets_df, [group_col, "hand"]).select(
        *df.columns, (F.col("hand_start") + bucket_rank - 1).alias("rank")
    )
