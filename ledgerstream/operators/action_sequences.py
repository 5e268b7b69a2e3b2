"""How unusual the order of actions in a session is.

Actions are ordered within an account's one-minute slots; slots are linked by their first
and last action.  So no task orders all actions of a busy account or of an endless session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions import ascii_upper_trim, field0_instant, slot_start
from ledgerstream.session import stored

_SLOT = 60_000_000


def session_steps(actions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``accountnumber, session_start, step, then, n``: how often one action follows another
    directly in each session.  Actions of the same time are ordered by name."""
    at = F.unix_micros(field0_instant(F.col("id")))
    rows = stored(actions.distinct().select("accountnumber", at.alias("at"), ascii_upper_trim(F.col("action")).alias("action"))
                  .where("at IS NOT NULL").withColumn("slot", slot_start(F.col("at"), _SLOT)), "timed-actions")
    key = F.struct("at", "action")
    by_account = Window.partitionBy("accountnumber").orderBy("slot")
    slots = rows.groupBy("accountnumber", "slot").agg(F.min(key).alias("first"), F.max(key).alias("last")) \
        .withColumn("before", F.lag("last").over(by_account))
    new = F.col("before").isNull() | (F.col("first.at") - F.col("before.at") > gap_seconds * 1_000_000)
    slots = stored(slots.withColumn("new", new).withColumn(
        "session", F.max(F.when(F.col("new"), F.col("first.at"))).over(by_account)), "action-slots")
    # Equal actions of one time are interchangeable, so their order does not matter.
    within = rows.withColumn("step", F.lag("action").over(Window.partitionBy("accountnumber", "slot").orderBy("at", "action"))) \
        .where("step IS NOT NULL").groupBy("accountnumber", "slot", "step", F.col("action").alias("then")) \
        .agg(F.count(F.lit(1)).alias("n")) \
        .join(slots.select("accountnumber", "slot", "session"), ["accountnumber", "slot"])
    between = slots.where(~F.col("new")).select("accountnumber", "session", F.col("before.action").alias("step"),
                                                F.col("first.action").alias("then"), F.lit(1).alias("n"))
    return within.drop("slot").unionByName(between).groupBy(
        "accountnumber", F.timestamp_micros("session").alias("session_start"), "step", "then").agg(F.sum("n").alias("n"))


def unlikely_sequences(actions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``accountnumber, session_start, actions, surprise`` of each session of at least two actions;
    ``surprise`` is the mean of -ln(p) over its steps, p being how often the first action of a
    step is followed by the second one in all sessions."""
    steps = stored(session_steps(actions, gap_seconds), "action-steps")
    pairs = steps.groupBy("step", "then").agg(F.sum("n").alias("pair"))
    odds = stored(pairs.join(pairs.groupBy("step").agg(F.sum("pair").alias("all")), "step")
                  .select("step", "then", F.log(F.col("all") / F.col("pair")).alias("surprise")), "step-odds")
    return steps.join(odds, ["step", "then"]).groupBy("accountnumber", "session_start").agg(
        (F.sum("n") + 1).alias("actions"), (F.sum(F.col("surprise") * F.col("n")) / F.sum("n")).alias("surprise"))
