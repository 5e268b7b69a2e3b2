"""Sudden changes in the money that accounts send per day, by cumulative sums."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions import field0_instant, utc_date

ALERT_SCHEMA = "srcacct string, day date, direction string, volume decimal(38,9), usual_volume double"


def volume_alerts(volumes: dict[date, Decimal], latest: date, learning: int = 28, slack: float = 0.5,
                  limit: float = 5.0) -> Iterator[tuple[date, str, Decimal, float]]:
    """(day, direction, volume, usual volume) of each change in a row of daily volumes.

    The first ``learning`` days tell what is usual.  Deviations beyond ``slack`` standard
    deviations then add up, rises and falls apart, until one sum passes ``limit``.  After
    an alert, or a first change of volumes that never changed, everything starts afresh.
    """
    known: list[Decimal] = []
    usual = spread = up = down = 0.0
    moved = sorted(d.toordinal() for d in volumes)
    day, last = moved[0], latest.toordinal()
    while day <= last:
        volume = volumes.get(date.fromordinal(day), Decimal(0))
        alert, before = None, (len(known), up, down)
        if len(known) < learning:
            known.append(volume)
            if len(known) == learning:
                usual = float(sum(known) / learning)
                spread = math.sqrt(math.fsum((float(v) - usual) ** 2 for v in known) / learning)
                up = down = 0.0
        elif len(set(known)) == 1:
            if volume != known[0]:
                alert = "up" if volume > known[0] else "down"
        else:
            z = (float(volume) - usual) / spread
            up, down = max(0.0, up + z - slack), max(0.0, down - z - slack)
            alert = "up" if up > limit else "down" if down > limit else None
        if alert:
            yield date.fromordinal(day), alert, volume, usual
            known = []
        elif not volume and before == (len(known), up, down):
            # Further days without transfers change nothing.
            later = bisect_right(moved, day)
            day = (moved[later] if later < len(moved) else last + 1) - 1
        day += 1


def volume_changes(transfers: DataFrame) -> DataFrame:
    """``srcacct, day, direction, volume, usual_volume``: days on which the amount that an
    account sends is suddenly higher (``up``) or lower (``down``) than before.

    Distinct transfers with a valid time count.  Only daily sums reach the accounts' tasks.
    """
    days = transfers.distinct().select("srcacct", utc_date(field0_instant(F.col("timestamp"))).alias("day"), "amount") \
        .where("day IS NOT NULL").groupBy("srcacct", "day").agg(F.sum("amount").cast("decimal(38,9)").alias("volume"))
    by_account = days.groupBy("srcacct").agg(F.collect_list(F.struct("day", "volume")).alias("days"))

    def alerts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("srcacct", pa.string()), ("day", pa.date32()), ("direction", pa.string()),
                            ("volume", pa.decimal128(38, 9)), ("usual_volume", pa.float64())])
        for batch in batches:
            rows = [(account, *alert) for account, some, latest in zip(*(c.to_pylist() for c in batch.columns))
                    for alert in volume_alerts({d["day"]: d["volume"] for d in some}, latest)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    return by_account.crossJoin(F.broadcast(days.agg(F.max("day").alias("latest")))).mapInArrow(alerts, ALERT_SCHEMA)
