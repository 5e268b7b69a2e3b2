"""Personal data in documents: formats that are known, and ones that are not.

E-mail addresses, network addresses, payment cards and phone numbers follow
fixed formats.  They serve as seeds for a bootstrap that finds identifiers of
other formats: the two words before a seed form a pattern; patterns and the
values found behind them form a graph that is scored in rounds.  A pattern is
as good as the share of its values that are believed to be identifiers, a value
as good as the patterns that introduce it.  What follows a pattern of high
confidence is reported as an identifier of kind ``id``.

Everything runs as built-in column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.columns import let, matches, whole_text
from ledgerstream.session import stored

KINDS = ("email", "ip", "card", "phone", "id")

# Possessive repeats keep matching linear.  An address starts where a run of
# its characters starts, or right behind the address before it (\G).
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
          r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A word with five digits or more.
_NUMBERED = r"(?<![^ \t-\r])(?:[^ \t-\r0-9]*+[0-9]){5}[^ \t-\r]*+"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card_number(value: Column) -> Column:
    return let(_digits(value), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))


_FORMATS = (
    (_EMAIL, "@", None),
    (_IP, ".", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    (_CARD, None, _card_number),
    (_PHONE, "+", lambda v: F.length(_digits(v)).between(9, 15)),
)


def _seeds(text: Column) -> Column:
    """Spans of every known format: (start, kind, end, value, before)."""
    def spans(kind: int, pattern: str, sign: str | None, valid) -> Column:
        found = matches(text, pattern)
        if valid is not None:
            found = F.filter(found, lambda m: valid(m["value"]))
        found = F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"),
            m["value"].alias("value"), m["before"].alias("before")))
        likely = F.contains(text, F.lit(sign)) if sign else text.rlike("[0-9]")
        return F.when(likely, found).otherwise(
            F.array().cast("array<struct<start:int,kind:int,end:int,value:string,before:string>>"))

    found = [spans(kind, *known) for kind, known in enumerate(_FORMATS)]
    return F.sort_array(F.concat(*found))


def _candidates(text: Column, seeds: Column) -> Column:
    """Words with many digits that no seed touches, without the punctuation
    around them: (start, end, value, before)."""
    core = lambda v: F.regexp_extract(v, r"^[^A-Za-z0-9]*+(.*?)[^A-Za-z0-9]*$", 1)
    lead = lambda v: F.length(F.regexp_extract(v, r"^[^A-Za-z0-9]*+", 0))
    free = F.filter(matches(text, _NUMBERED), lambda m: ~F.exists(
        seeds, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])))
    return F.when(text.rlike("[0-9]"), F.transform(free, lambda m: F.struct(
        (m["start"] + lead(m["value"])).alias("start"),
        (m["start"] + lead(m["value"]) + F.length(core(m["value"]))).alias("end"),
        core(m["value"]).alias("value"), m["before"].alias("before"))))


def _context(before: Column) -> Column:
    """The pattern before a value: its last two words, digits made alike."""
    return F.regexp_replace(F.lower(F.regexp_extract(
        before, r"(?<![^ \t-\r])([^ \t-\r]++[ \t-\r]++[^ \t-\r]++)[ \t-\r]*$", 1)), "[0-9]", "9")


def _scored_patterns(links: DataFrame, rounds: int, confidence: float,
                     support: float = 3.0) -> DataFrame:
    """Patterns whose values are mostly identifiers.

    ``links`` has distinct (pattern, value, seed).  A value's belief is 1 for
    a seed, else 1 - prod(1 - score of its patterns); a pattern's score is the
    sum of its values' beliefs over their number plus one.  A pattern needs
    ``support``, that sum, of at least three.
    """
    believed = links.select("pattern", F.col("seed").cast("double").alias("belief"))
    patterns = None
    for round_ in range(rounds):
        patterns = stored(believed.groupBy("pattern").agg(
            F.sum("belief").alias("support"), F.count(F.lit(1)).alias("n_values"))
            .withColumn("score", F.col("support") / (F.col("n_values") + 1))
            .filter((F.col("score") >= confidence) & (F.col("support") >= support))
            .select("pattern", "score"), "identifier-patterns")
        if round_ + 1 == rounds or patterns.isEmpty():
            break
        doubts = (links.filter("not seed").join(patterns, "pattern")
                  .groupBy("value").agg(F.sum(F.log1p(-F.least("score", F.lit(0.999)))).alias("doubt")))
        values = stored(doubts, "identifier-values")
        believed = links.join(values, "value", "left").select(
            "pattern", F.when(F.col("seed"), F.lit(1.0)).otherwise(
                F.coalesce(1 - F.exp("doubt"), F.lit(0.0))).alias("belief"))
    return patterns


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                       rounds: int = 3, confidence: float = 0.4) -> DataFrame:
    """The identifiers of every row of ``docs``, beside the ``keep`` columns.

    ``base_spans`` holds the spans of known formats and ``spans`` all spans,
    each an array of (start, kind, end) in order of start: code point offsets,
    end exclusive, kind an index into ``KINDS``.  Spans of different kinds may
    overlap.  A null text counts as empty; repeated rows each get a result.
    """
    spans_type = "array<struct<start:int,kind:int,end:int>>"
    kept = [F.col(f"`{c}`") for c in keep]
    read = docs.select(
        F.struct(*kept).alias("__keep"), F.monotonically_increasing_id().alias("__row"),
        let(whole_text(text), lambda t: let(_seeds(t), lambda s: F.struct(
            s.alias("seeds"), _candidates(t, s).alias("candidates")))).alias("__found"))
    scanned = stored(read.select("__keep", "__row", "__found.seeds", "__found.candidates"),
                     "identifier-scan")

    unknown = scanned.filter(F.size("candidates") > 0).select(
        "__row", F.explode("candidates").alias("c")).select(
        "__row", _context(F.col("c.before")).alias("pattern"),
        F.lower("c.value").alias("value"), "c.start", "c.end").filter("pattern != ''")
    known = scanned.filter(F.size("seeds") > 0).select(F.explode("seeds").alias("s")).select(
        _context(F.col("s.before")).alias("pattern"), F.lower("s.value").alias("value")).filter("pattern != ''")
    links = stored(known.withColumn("seed", F.lit(True)).unionByName(
        unknown.select("pattern", "value", F.lit(False).alias("seed"))).distinct(), "identifier-links")
    patterns = _scored_patterns(links, rounds, confidence)

    added = stored(unknown.join(patterns, "pattern").groupBy("__row").agg(F.collect_list(F.struct(
        "start", F.lit(KINDS.index("id")).alias("kind"), "end")).cast(spans_type).alias("added")),
        "identifiers-found")
    base = F.transform("seeds", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).cast(spans_type)
    return scanned.join(added, "__row", "left").select(
        "__keep.*", base.alias("base_spans"),
        F.sort_array(F.concat(base, F.coalesce("added", F.array().cast(spans_type)))).alias("spans"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every identifier replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one, named for the first.  Other columns, rows
    and null texts stay as they are.
    """
    whole = "__document"
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias(whole),
                         F.col(f"`{text}`").alias("__text"))
    found = find_personal_data(packed, "__text", keep=(whole,))
    body = F.col(f"{whole}.`{text}`")
    labels = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def masked(t: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

        def step(done: Column, s: Column) -> Column:
            fresh = s["start"] >= done["at"]
            return F.struct(
                F.greatest(done["at"], s["end"]).alias("at"),
                F.when(fresh, F.concat(done["out"], F.substring(t, done["at"] + 1, s["start"] - done["at"]),
                                       F.get(labels, s["kind"]))).otherwise(done["out"]).alias("out"))

        return F.aggregate(F.col("spans"), start, step, lambda done: F.concat(
            done["out"], F.substring(t, done["at"] + 1, F.length(t))))

    return found.select(F.col(whole).withField(f"`{text}`", F.when(
        F.size("spans") > 0, let(body, masked)).otherwise(body)).alias(whole)).select(f"{whole}.*")
