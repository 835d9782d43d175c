"""What text columns hold: missing, blank, distinct and variant values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import conform
from ledgerloom.plans.workspace import stored


def text_column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per text column: its nulls, blanks, distinct values, variants and most frequent value.

    Variants are values that differ from another one only in case, outer white space or
    letter form.  Among equally frequent values the first in code-point order is on top.
    """
    forms = stored(conform.counted_forms(df, columns), "text-forms")
    groups = forms.groupBy("name", "folded").agg(
        F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows"), F.sum(F.when(F.col("clean") == "", F.col("rows"))).alias("blank"),
        F.max(F.char_length("value")).alias("length"), F.min(F.struct((-F.col("rows")).alias("order"), "value")).alias("top"),
    )
    found = groups.groupBy("name").agg(
        F.sum("blank").alias("blank"), F.sum("values").alias("distinct"), F.sum(F.when(F.col("values") > 1, F.col("values"))).alias("variants"),
        F.max("length").alias("max_length"), F.min("top").alias("top"),
    )
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    each = nulls.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("nulls")) for c in columns])).alias("c")).select("c.*")

    def filled(column):
        return F.coalesce(column, F.lit(0)).cast("long")

    return each.join(found, "name", "left").select(
        F.col("name").alias("column_name"), F.col("nulls").alias("null_count"), filled(F.col("blank")).alias("blank_count"),
        filled(F.col("distinct")).alias("distinct_count"), filled(F.col("variants")).alias("variant_count"), "max_length",
        F.col("top.value").alias("top_value"), filled(-F.col("top.order")).alias("top_count"),
    )
