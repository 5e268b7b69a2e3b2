"""Rule-based quality filter for documents.

A table of thresholds is compiled into one projection: every ratio is a
built-in column expression of the text alone, so a filter costs one scan and
no shuffle, and a new rule is a new row of the table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.columns import let, whole_text, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = (
    "the of and to a in is that it for was on with be as by this are from at or an "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un du une que est pour qui dans par pas au sur avec "
    "el y los se del las por con no una su para es al lo "
    "il di che non per si della sono come o os das do da em um uma não mais "
    "het een van dat niet te zijn op voor met").split()


@dataclass(frozen=True)
class Rule:
    """A document passes while ``measure`` lies within the bounds.

    The rule applies to documents of at least ``from_words`` words: ratios of
    a handful of words say little.  One for ``latin`` script applies where at least half of
    the characters in words are basic Latin letters: other scripts have other function
    words, and some do not part words by spaces.
    """
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    latin: bool = False


RULES = (
    Rule("mean_word_length", least=2.5, most=12.0, latin=True),
    Rule("symbol_ratio", most=0.1),
    Rule("mark_ratio", most=0.3),
    Rule("stop_word_ratio", least=0.02, from_words=50, latin=True),
    Rule("duplicate_line_ratio", most=0.5),
)


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or
    more in the text, its first occurrence included."""

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda x, k: F.when(k == 0, F.lit(width)).otherwise(
                F.least(F.lit(width), x - F.get(starts, k - 1)))),
            F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(pairs: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        return F.sort_array(F.array_compact(F.transform(pairs, lambda p, k: F.when(
            same(p, F.get(pairs, k - 1)) | same(p, F.get(pairs, k + 1)), p["i"]))))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
                lambda pairs: let(repeated(pairs), covered)))

    return let(words, lambda w: F.when(F.size(w) <= width, F.lit(0).cast("long")).otherwise(let(
        F.transform(F.sequence(F.lit(0), F.size(w) - width),
                    lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width)))),
        count)))


def _measures(text: Column, words: Column) -> Column:
    """Counts of one document, as a struct."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \t-\r]"))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[!?]{2}|\.{3}")).cast("long").alias("n_marks"),
        F.length(F.regexp_replace(text, "[^A-Za-z]++", "")).cast("long").alias("n_latin"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
        repeated_window_words(words).alias("n_repeat_words"))


def _verdict(rules: tuple[Rule, ...]) -> Column:
    """True if every rule holds; a ratio without a base passes."""
    def holds(rule: Rule) -> Column:
        value = F.col(rule.measure)
        inside = F.lit(True)
        if rule.least is not None:
            inside &= value >= rule.least
        if rule.most is not None:
            inside &= value <= rule.most
        other = (F.col("latin_ratio") < 0.5) if rule.latin else F.lit(False)
        return F.coalesce(inside, F.lit(True)) | (F.col("n_words") < rule.from_words) | F.coalesce(other, F.lit(False))
    return reduce(lambda a, b: a & b, map(holds, rules), F.lit(True))


def quality_measures(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                     rules: tuple[Rule, ...] = RULES, min_words: int = 20,
                     max_repeated_percent: int = 30) -> DataFrame:
    """Measures and verdict of every row of ``docs``, beside ``keep`` columns.

    A document fails the base rule with fewer than ``min_words`` words or
    more than ``max_repeated_percent`` percent of its words in repeated
    windows; ``kept`` also asks for every rule of the table.  A null text
    counts as empty and is not kept.  Repeated rows are judged one by one.
    """
    counted = docs.select(
        *(F.col(f"`{c}`") for c in keep),
        let(whole_text(text), lambda t: let(words_of(t), lambda w: _measures(t, w))).alias("__m"))
    n_words, n_lines = F.col("__m.n_words"), F.col("__m.lines.n")
    ratio = lambda part, whole: F.when(whole > 0, part / whole)
    measured = counted.select(
        *(F.col(f"`{c}`") for c in keep),
        n_words.alias("n_words"), "__m.word_chars", "__m.n_symbols",
        F.col("__m.lines.dup").alias("n_dup_lines"), "__m.n_repeat_words",
        ratio(F.col("__m.word_chars"), n_words).alias("mean_word_length"),
        ratio(F.col("__m.n_symbols"), n_words).alias("symbol_ratio"),
        ratio(F.col("__m.n_marks"), n_words).alias("mark_ratio"),
        ratio(F.col("__m.n_latin"), F.col("__m.word_chars")).alias("latin_ratio"),
        ratio(F.col("__m.n_stop_words"), n_words).alias("stop_word_ratio"),
        ratio(F.col("__m.lines.dup"), n_lines).alias("duplicate_line_ratio"))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "kept": ~failed & _verdict(rules)})


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with unchanged columns."""
    whole = "__document"
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias(whole),
                         F.col(f"`{text}`").alias("__text"))
    judged = quality_measures(packed, "__text", keep=(whole,))
    return judged.filter("kept").select(f"{whole}.*")
