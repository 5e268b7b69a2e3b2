"""Running sums and maxima per key, without ordering a whole key in one task.

Rows are ordered within one key and one short time slot.  What came before the
slot is carried in from a running total over one summary row per slot.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions import slot_start


def up_to_now(rows: DataFrame, key: str, at: str, totals: Mapping[str, str],
              slot_seconds: int = 60) -> DataFrame:
    """``rows`` with each column of ``totals`` replaced by its ``sum`` or ``max``
    over all rows of the same key whose time ``at`` (epoch microseconds) is not later.

    Rows without a key are left out.
    """
    how = {"sum": F.sum, "max": F.max}
    rows = rows.where(F.col(key).isNotNull()).withColumn(
        "_slot", slot_start(F.col(at), slot_seconds * 1_000_000))
    within = Window.partitionBy(key, "_slot").orderBy(at).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    # Carried totals join their slot as rows at its start: adding them as
    # columns would cost large decimals a digit of their scale.
    carried = rows.groupBy(key, "_slot").agg(*(how[h](c).alias(c) for c, h in totals.items())).select(
        key, "_slot", F.col("_slot").alias(at), F.lit(True).alias("_carried"),
        *(how[h](c).over(earlier).alias(c) for c, h in totals.items()))
    return (
        rows.unionByName(carried, allowMissingColumns=True)
        .withColumns({c: how[h](c).over(within) for c, h in totals.items()})
        .where("_carried IS NULL").drop("_slot", "_carried")
    )
