"""Mixing document sources to target weights by Poisson replication.

Every source gets a mean repetition rate, target rows over present rows.  Each
document draws its number of copies from a Poisson distribution with that mean
by inverting the distribution at a hash of its key, so that a rerun or a retried
task draws the same, and no source is ever brought together: a hot source is
processed wherever its rows lie.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.columns import let
from ledgerstream.session import stored

#: Larger rates are drawn as sums of draws with at most this mean, which keeps
#: exp(-mean) and the table of cumulative probabilities small.
_LARGEST_MEAN = 32.0


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _cumulative(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until the rest is below double precision."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("table"))
    terms = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int"))

    def add(done: Column, k: Column) -> Column:
        p = done["p"] * mean / k
        return F.struct(p.alias("p"), (done["sum"] + p).alias("sum"),
                        F.concat(done["table"], F.array(done["sum"] + p)).alias("table"))

    return F.aggregate(terms, start, add, lambda done: done["table"])


def repetition_rates(docs: DataFrame, source: str = "source",
                     weights: Mapping[str, float] | None = None,
                     flatten: float = 0.5, rows: float | None = None) -> DataFrame:
    """(source, n_rows, rate): the mean copies of each source's documents.

    ``weights`` are the sources' shares of the result, in any unit; a source
    that is not named gets none.  Without weights, shares are proportional to
    the source's rows to the power ``flatten``, which lifts small sources.
    The result has ``rows`` rows on average, by default as many as ``docs``.
    Null is a source of its own, named by the key null in ``weights``.
    """
    counts = docs.groupBy(F.col(f"`{source}`").alias("source")).agg(F.count(F.lit(1)).alias("n_rows"))
    counts = stored(counts, "source-counts")
    if weights is None:
        shares = counts.withColumn("weight", F.pow(F.col("n_rows").cast("double"), F.lit(flatten)))
    else:
        named = docs.sparkSession.createDataFrame(
            [(k, float(w)) for k, w in weights.items()] or [(None, 0.0)], "name string, weight double")
        shares = counts.join(named, F.col("source").cast("string").eqNullSafe(F.col("name")), "left").select(
            "source", "n_rows", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = shares.agg(F.sum("weight").alias("all_weight"), F.sum("n_rows").alias("all_rows"))
    wanted = F.lit(float(rows)) if rows is not None else F.col("all_rows")
    return shares.join(F.broadcast(total)).select("source", "n_rows", F.when(
        F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * wanted / F.col("n_rows"))
        .otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, source: str = "source", key: str = "doc_id",
                weights: Mapping[str, float] | None = None, flatten: float = 0.5,
                rows: float | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated by its draw, in random order.

    Columns are unchanged.  Rows that share a key draw the same number.  The
    order is random across and within the partitions of the result.  An empty
    table stays empty.
    """
    rates = repetition_rates(docs, source, weights, flatten, rows)
    draws = F.greatest(F.ceil(F.col("rate") / _LARGEST_MEAN).cast("int"), F.lit(1))
    tables = stored(rates.select(
        F.col("source").alias("__source"), draws.alias("__draws"),
        _cumulative(F.col("rate") / draws).alias("__table")), "repetition-tables")

    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("__draws")), F.lit(0),
        lambda n, draw: n + let(_uniform(F.col("__key"), draw, F.lit(seed)), lambda u: F.size(
            F.filter("__table", lambda c: c <= u))))
    whole = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("__document"),
        F.col(f"`{source}`").alias("__from"), F.col(f"`{key}`").alias("__key"))
    repeated = (whole.join(tables, F.col("__from").eqNullSafe(F.col("__source")))
                .withColumn("__copies", copies).filter("__copies > 0")
                .select("__document", "__key", F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy"))
                .withColumn("__order", F.xxhash64("__key", "__copy", F.lit(seed), F.lit("order"))))
    return repeated.repartition("__order").sortWithinPartitions("__order").select("__document.*")
