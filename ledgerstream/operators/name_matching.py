"""Names that are probably one customer under several spellings.

Two names match if they share enough of their trigrams.  Comparing all pairs is avoided by
prefix filtering: with the trigrams of each name in one order, rarest first, names
that match must share one of their first few.  Names that do are compared where they meet, by
bits that stand for their trigrams, so pairs that differ too much are never stored or
shuffled.  The few that are left are checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.session import stored

#: Trigrams are counted by this many hashes to order them.
_HASHES = 4096


def folded_name(name: Column) -> Column:
    """Lower case; all but letters, marks and digits as single spaces."""
    return F.btrim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]+", " "))


def _trigrams(name: str) -> Column:
    """The distinct trigrams of a name with a space at each end."""
    signs = F.split(F.concat(F.lit(" "), name, F.lit(" ")), "")
    from_place = lambda k: F.slice(signs, k, F.char_length(name))
    join = lambda x, y: F.concat(x, y)
    return F.array_distinct(F.zip_with(F.zip_with(from_place(1), from_place(2), join), from_place(3), join))


def _hash(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(_HASHES)).cast("int")


def _trigram_sets(names: DataFrame) -> DataFrame:
    """(id, name, size, grams, even, odd): the trigrams of each name, rarest first, their
    number, and 128 bits of which each trigram sets one."""
    counts = names.select(F.explode(_trigrams("name")).alias("gram")).groupBy(_hash(F.col("gram")).alias("hash")) \
        .agg(F.count(F.lit(1)).alias("n"))
    rarity = stored(names.sparkSession.range(_HASHES).select(F.col("id").cast("int").alias("hash")).join(counts, "hash", "left")
                    .agg(F.sort_array(F.collect_list(F.struct("hash", F.coalesce("n", F.lit(0)).alias("n")))).alias("c"))
                    .select(F.col("c.n").alias("counts")), "trigram-counts")  # one row
    ordered = F.sort_array(F.transform(_trigrams("name"), lambda g: F.struct(F.get("counts", _hash(g)).alias("n"), g.alias("gram"))))
    bits = lambda half: F.aggregate("grams", F.lit(0).cast("long"), lambda found, g: F.when(
        _hash(g) % 2 == half, found.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), (_hash(g) / 2).cast("int") % 64)))
        .otherwise(found))
    return names.crossJoin(F.broadcast(rarity)).select("id", "name", ordered.getField("gram").alias("grams")) \
        .select("id", "name", F.size("grams").alias("size"), "grams", bits(0).alias("even"), bits(1).alias("odd"))


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): ids of names that may match, each pair once."""
    # The smaller of two sets shares more of its trigrams, so fewer of its first ones are looked at.
    first = lambda share: F.slice("grams", F.lit(1), F.col("size") - F.ceil(F.col("size") * share[0] / share[1]).cast("int") + 1)
    keys = lambda share: sets.select("id", "size", "even", "odd", F.explode(first(share)).alias("gram")) \
        .select("id", "size", "even", "odd", F.xxhash64("gram").alias("key"))
    a, b = keys((2 * percent, 100 + percent)).alias("a"), keys((percent, 100)).alias("b")
    ordered = (F.col("a.size") < F.col("b.size")) | (F.col("a.size") == F.col("b.size")) & (F.col("a.id") < F.col("b.id"))
    # A trigram that only one of both has changes one bit at most.
    differ = F.bit_count(F.col("a.even").bitwiseXOR(F.col("b.even"))) + F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd")))
    alike = (differ * (100 + percent) <= (F.col("a.size") + F.col("b.size")) * (100 - percent)) \
        & (F.col("a.size") * 100 >= F.col("b.size") * percent)
    return a.join(b, (F.col("a.key") == F.col("b.key")) & alike & ordered) \
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def matching_names(uses: DataFrame, percent: int = 60) -> DataFrame:
    """``name_a, name_b, similarity, shared_accounts`` from rows of (account, name): all pairs
    of different folded names of which at least ``percent`` of the trigrams that either has are
    in both.  Accounts count once; null and empty names are left out."""
    uses = stored(uses.select("account", folded_name(F.col("name")).alias("name")).where("name <> ''").distinct(), "name-uses")
    names = stored(uses.select("name").distinct().withColumn("id", F.monotonically_increasing_id()), "names")
    sets = stored(_trigram_sets(names), "name-trigrams")
    side = lambda c: sets.select(F.col("id").alias(c), F.col("grams").alias(f"grams_{c}"), F.col("name").alias(f"name_{c}"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    matches = stored(
        stored(_candidates(sets, percent), "name-candidates").join(side("a"), "a").join(side("b"), "b")
        .withColumn("both", both).withColumn("either", F.size("grams_a") + F.size("grams_b") - F.col("both"))
        .where(F.col("both") * 100 >= F.col("either") * percent)
        .select(F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"),
                (F.col("both") / F.col("either")).alias("similarity")), "name-matches")
    accounts = uses.where("account IS NOT NULL")
    shared = matches.join(accounts.withColumnRenamed("name", "name_a"), "name_a") \
        .join(accounts.withColumnRenamed("name", "name_b"), ["name_b", "account"]) \
        .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("shared_accounts"))
    return matches.join(shared, ["name_a", "name_b"], "left") \
        .select("name_a", "name_b", "similarity", F.coalesce("shared_accounts", F.lit(0)).alias("shared_accounts"))
