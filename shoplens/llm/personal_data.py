"""Personal data: fixed forms first, then identifiers that stand where those stand.

E-mail and IP addresses, payment cards and phone numbers are found by form.
They seed a bootstrap over the corpus: the word before an entity is a pattern,
and patterns and the identifiers that follow them score each other over a few
rounds.  A pattern is trusted if most of what follows it anywhere, ordinary
words included, is known personal data, and an identifier if trusted patterns
lead to it.  Those that no form
describes, such as account names and customer numbers, are found this way.

All of it is Spark SQL expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import saved

#: Written so that a match can only begin where the plain form would begin to match: no text takes quadratic time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this character has no match.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: What may be an identifier: a word of 6 to 64 characters with a digit.
IDENTIFIER = r"(?<!\S)(?=[^\s0-9]{0,64}[0-9])\S{6,64}(?!\S)"
KINDS = [*FORMS, "identifier"]
ROUNDS = 3
TRUSTED = 0.6
#: Different entities that must follow a pattern before it counts.
SUPPORT = 3

#: Most patterns that all tasks get at once to count the words after them.
SENT_PATTERNS = 100_000

_FOUND = "array<struct<start: int, kind: int, end: int, value: string, before: string, word: string>>"
_SPAN = "array<struct<start: int, kind: int, end: int>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(numbers: Column, combine: Callable[[Column, Column], Column], first: int = 0) -> Column:
    """What ``combine`` makes of ``first`` and all numbers before each one, and at the end of all of them.

    A list can only grow by copying it.  So this goes by stretches of about the
    root of the list's length, and a text with very many matches takes no quadratic time.
    """

    def grow(done: Column, number: Column) -> Column:
        return F.concat(done, F.array(combine(F.element_at(done, -1), number)))

    def by_stretch(numbers: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
        starts = F.sequence(F.lit(1), F.size(numbers), width)
        own = F.transform(starts, lambda s: F.aggregate(F.slice(numbers, s, width), F.array(F.lit(first)), grow))
        return _bound(own, joined)

    def joined(own: Column) -> Column:
        before = F.aggregate(own, F.array(F.lit(first)), lambda done, o: grow(done, F.element_at(o, -1)))
        rest = _bound(before, lambda b: F.flatten(F.transform(own, lambda o, i: F.transform(F.slice(o, 2, F.size(o)), lambda x: combine(F.get(b, i), x)))))
        return F.concat(F.array(F.lit(first)), rest)

    return F.when(F.size(numbers) == 0, F.array(F.lit(first))).otherwise(_bound(numbers, by_stretch))


def _spans(text: Column, form: str, kind: int) -> Column:
    """All matches with their place in characters, the word before them and the whole word that they begin in."""

    def span(pair: Column, at: Column) -> Column:
        start = at + F.length(pair["gap"])
        before = F.lower(F.regexp_extract(F.right(pair["gap"], F.lit(80)), r"(\S+)\s+$", 1))
        word = F.regexp_extract(F.concat(pair["value"], F.left(pair["rest"], F.lit(80))), r"^\S+", 0)
        end = start + F.length(pair["value"])
        return F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"), before.alias("before"), word.alias("word")
        )

    def placed(pairs: Column) -> Column:
        sizes = F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"]))
        return _bound(_running(sizes, lambda a, b: a + b), lambda at: F.transform(pairs, lambda p, i: span(p, F.get(at, i))))

    def between(gaps: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
        pairs = F.arrays_zip(gaps.alias("gap"), found.alias("value"), F.slice(gaps, 2, F.size(gaps)).alias("rest"))
        return _bound(F.filter(pairs, lambda p: p["value"].isNotNull()), placed)

    return _bound(F.split(text, form, -1), between)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    doubled = F.transform(F.split(digits, ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.floor(d / 10).cast("int") + d % 10) % 10 == 0


def _real(kind: str, value: Column) -> Column:
    """Whether a match of the form is what it looks like."""
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (p.try_cast("int") <= 255))
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _checked(kind: str) -> Callable[[Column], Column]:
    return lambda span: _real(kind, span["value"])


def _apart(base: Column, maybe: Column) -> Column:
    """Spans of ``maybe`` that touch none of ``base``: in the order of all, no earlier one ends, and no later one starts, inside."""

    def apart(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(s["kind"] < len(FORMS), s["end"]).otherwise(0))
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["kind"] < len(FORMS), -s["start"]).otherwise(-(2**31) + 1))
        return _bound(_running(ends, F.greatest), lambda e: _bound(_running(starts, F.greatest, -(2**31) + 1), lambda s: free(spans, e, s)))

    def free(spans: Column, ended: Column, starting: Column) -> Column:
        last = F.size(spans) - 1
        return F.filter(
            spans, lambda s, i: (s["kind"] == len(FORMS)) & (F.get(ended, i) <= s["start"]) & (-F.get(starting, last - i) >= s["end"])
        )

    return _bound(F.array_sort(F.concat(base, maybe)), apart)


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span by place, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _ordinary_words(texts: DataFrame, patterns: DataFrame, ends: DataFrame, share: int) -> DataFrame:
    """How many different words, of one in ``share``, follow each of ``patterns`` in ``texts`` without beginning one of ``ends``.

    The patterns are sent to all tasks, ``SENT_PATTERNS`` at a time.
    """
    words = texts.select(F.split("text", r"\s+").alias("words"))
    following = F.slice("words", 2, F.size("words"))
    pairs = words.select(F.inline(F.arrays_zip(F.col("words").alias("before"), following.alias("word")))).where(f"word <> '' and xxhash64(word) % {share} = 0")
    pairs = pairs.select(F.lower("before").alias("before"), "word")
    parts = -(-patterns.count() // SENT_PATTERNS) or 1
    asked = [patterns.where(f"pmod(xxhash64(before), {parts}) = {part}").select("before") for part in range(parts)]
    after = reduce(DataFrame.union, [pairs.join(F.broadcast(some), "before", "left_semi") for some in asked])
    return after.distinct().join(ends.select("s.before", "s.word").distinct(), ["before", "word"], "left_anti").groupBy("before").agg(F.count("*").alias("counted"))


def _trusted_patterns(edges: DataFrame) -> DataFrame:
    """Patterns (the words before) that mostly lead to personal data.

    ``edges`` are distinct and say which ends are seeds and how many
    ``ordinary`` words follow the pattern besides.
    """
    scores = edges.where("seed").select("value", F.lit(1.0).alias("score")).distinct()
    for _ in range(ROUNDS):
        scored = edges.join(scores, "value", "left").groupBy("before")
        known = F.sum(F.coalesce("score", F.lit(0.0)))
        patterns = scored.agg((known / (F.count("*") + F.max("ordinary") + 1)).alias("trust"), F.count("score").alias("support"))
        patterns = saved(patterns.where((F.col("trust") >= TRUSTED) & (F.col("support") >= SUPPORT)).select("before", "trust"))
        led = edges.join(patterns, "before").groupBy("value").agg(
            (1 - F.exp(F.sum(F.log(1 - F.least("trust", F.lit(0.999)))))).alias("score")
        )
        seeds = edges.where("seed").select("value", F.lit(1.0).alias("score"))
        scores = led.where(F.col("score") >= TRUSTED).union(seeds).groupBy("value").agg(F.max("score").alias("score"))
    return patterns


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``base`` (spans found by form) and ``spans`` (these and those found by context).

    Spans have ``start``, ``kind`` (a place in ``KINDS``) and ``end`` (places
    count characters, the end is exclusive), and are sorted by place.  A null text is empty and has none.  ``text_hash`` tells rows apart
    that share a ``doc_id``; equal rows give equal rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    none = F.array().cast(_FOUND)
    forms = {k: F.when(F.contains("text", F.lit(_NEEDS[k])), _spans(F.col("text"), f, i)).otherwise(none) for i, (k, f) in enumerate(FORMS.items())}
    rows = rows.withColumns(forms | {"maybe": _spans(F.col("text"), IDENTIFIER, len(FORMS))})
    base = F.concat(*[F.filter(k, _checked(k)) for k in FORMS])
    rows = rows.select("doc_id", "text_hash", F.array_sort(base).alias("base"), "maybe")
    found = saved(rows.withColumn("maybe", _apart(F.col("base"), F.col("maybe"))))

    ends = found.select(F.explode(F.concat("base", "maybe")).alias("s")).where("s.before <> ''")
    edges = saved(ends.groupBy("s.before", "s.value").agg(F.min("s.kind").alias("kind")).select("before", "value", (F.col("kind") < len(FORMS)).alias("seed")))
    edges = edges.withColumn("ordinary", F.lit(0).cast("long"))
    patterns = _trusted_patterns(edges)
    # Ordinary words only lower the trust: what fails with none or a few of them counted fails with all, and needs no full count.
    for share in (32, 1):
        ordinary = _ordinary_words(docs.select("text"), patterns, ends, share)
        edges = edges.join(ordinary, "before", "left").withColumn("ordinary", F.greatest("ordinary", "counted")).drop("counted")
        edges = saved(edges)
        patterns = _trusted_patterns(edges)
    more = found.select("doc_id", "text_hash", F.explode("maybe").alias("s")).distinct()
    more = more.join(patterns.select(F.col("before").alias("led_by")), F.expr("s.before = led_by"))
    more = more.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("s.start", "s.kind", "s.end")).alias("more"))
    more = more.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"), "more")
    placed = found.select("doc_id", "text_hash", F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("base"))
    joined = placed.join(more, F.expr("doc_id <=> of and text_hash = of_hash"), "left")
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(_SPAN))))
    return joined.select("doc_id", "text_hash", "base", spans.alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span written as its kind in angle brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def piece(wide: Column, start: Column, size: Column) -> Column:
        """Characters of the text by place: four bytes each, as finding one in UTF-8 means to count from the start."""
        return F.decode(F.substring(wide, 4 * start + 1, 4 * size), "UTF-32")

    def written_out(wide: Column, done: Column) -> Column:
        def one(span: Column, i: Column) -> Column:
            gap = piece(wide, F.get(done, i), span["start"] - F.get(done, i))
            return F.when(span["start"] >= F.get(done, i), F.concat(gap, F.get(names, span["kind"]))).otherwise("")

        end = F.element_at(done, -1)
        return F.concat(F.array_join(F.transform(spans, one), ""), piece(wide, end, F.length(text) - end))

    ends = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return _bound(F.encode(text, "UTF-32"), lambda wide: _bound(ends, lambda done: written_out(wide, done)))
