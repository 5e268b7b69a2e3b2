"""Finding phrases whose words occur together more often than apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.llm.phrase_counts import merged_counts, pair_filter, phrase_runs
from ledgerstream.session import stored

LONGEST = 4


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) of all phrases of up to four words that occur at
    least ``least`` times, and (lang, n) with the number of all words.

    A long phrase is never more frequent than the pairs in it, so the second pass over
    the texts counts only phrases made of frequent pairs.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short = phrase_runs(texts, 1, 2)
    frequent = stored(merged_counts(short).where(F.col("n") >= least), "short-phrases")
    pairs = docs.sparkSession.sparkContext.broadcast(pair_filter(frequent.where("size = 2")))
    long = merged_counts(phrase_runs(texts, 3, LONGEST, pairs)).where(F.col("n") >= least)
    return (stored(frequent.unionByName(long), "phrases"),
            short.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n")))


def _part(start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _lowest_cuts(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of each candidate, cut where it scores lowest."""
    k = F.col("k")
    sides = candidates.select("lang", "phrase", "size", "words", F.col("n").alias("a"),
                              F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", _part(1, k).alias("first"), _part(k + 1, F.col("size") - k).alias("rest"))
    for side, count in (("first", "l"), ("rest", "r")):
        sides = sides.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Decimals, as the product may exceed 64 bits; DIV takes the floor.
    score = F.expr("2000000BD * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    return sides.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _most_frequent_around(candidates: DataFrame) -> DataFrame:
    """(lang, phrase, around): how frequent the most frequent longer candidate is that
    holds a phrase."""
    inner = [(start, length) for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)]
    parts = F.array(*(F.when(F.col("size") > F.lit(length), F.when(F.col("size") >= start + length - 1, _part(start, length)))
                      for start, length in inner))
    return candidates.where("size > 2").select("lang", "n", F.explode(parts).alias("phrase")) \
        .where("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def collocations(docs: DataFrame, least: int = 30, first: int = 2000) -> DataFrame:
    """The ``first`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are split into words and, at punctuation and line ends, into pieces; A-Z count as
    a-z.  A phrase of two to four words within a piece that occurs ``a`` >= ``least`` times
    scores 2,000,000 a / (l + r), where l and r count the parts of its weakest cut.  It
    is left out if a longer one that holds it is at least 80% as frequent.  n counts the
    words of the language.  A null language is ``und``; null texts have no words.
    """
    phrases, totals = frequent_phrases(docs, least)
    candidates = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    own = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    covered = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * 80
    return _lowest_cuts(candidates, phrases) \
        .join(_most_frequent_around(candidates), ["lang", "phrase"], "left") \
        .where(~F.coalesce(covered, F.lit(False))) \
        .withColumn("rank", own).where(F.col("rank") <= first).join(totals, "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
