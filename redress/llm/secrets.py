"""Secrets in texts: known forms, and strings too random to be words.

Known forms are found by pattern. Beyond them, every long run of key-like
characters is a candidate: a window slides over it, and where the Shannon
entropy of the window's characters reaches the bound of its character class,
the run holds a secret. Counts are updated by the character that enters and
the one that leaves. Runs on the allow-list are left alone.

Everything is built from Spark's own functions, and the work grows in
proportion to the text, however long its runs and however many its secrets.
Positions count characters from 0, the end is exclusive.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTE = "[\"']?"
ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))" + _QUOTE + r"\x20*[:=]\x20*" + _QUOTE
          + r"([A-Za-z0-9+/_.=-]+)")
#: ``at`` and ``to`` are the same places counted in bytes, by which Spark reaches a part of a text without reading it all.
SPAN = "struct<start:int,rank:int,end:int,kind:string,at:int,to:int>"
STEPS = 256  # of a running total that are taken one by one


@dataclasses.dataclass(frozen=True)
class CharacterClass:
    """Runs of ``characters`` holding a window of at least ``bits`` of entropy are secrets."""

    name: str
    characters: str
    pattern: str
    bits: float


_UPPER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
_KEY = _UPPER + _UPPER.lower() + _DIGITS + "+/_-"
_BEGIN, _END = "(?<![A-Za-z0-9+/_-])", "(?![A-Za-z0-9+/_-])"

#: The fewer characters a class has, the more of them repeat in a random key, and the lower is its bound. Runs without
#: a digit may be long words or names, so theirs is higher than their characters alone would ask for.
CLASSES = (
    CharacterClass("random_hex", "0123456789ABCDEF", r"(?<![A-Za-z0-9])(?=[A-F]*[0-9])[0-9A-F]{20,}(?![A-Za-z0-9])", 3.0),
    CharacterClass("random_key", _KEY, _BEGIN + "(?!(?:[a-z0-9]+|[A-Z2-7]+|[0-9A-F]+)" + _END
                   + ")(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}", 3.7),
    CharacterClass("random_lower", _UPPER.lower() + _DIGITS,
                   _BEGIN + "(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}" + _END, 3.4),
    CharacterClass("random_base32", _UPPER + "234567",
                   _BEGIN + "(?![0-9A-F]+" + _END + ")(?=[A-Z]*[2-7])[A-Z2-7]{20,}" + _END, 3.3),
    CharacterClass("random_letters", _UPPER + _UPPER.lower() + "+/_-", _BEGIN + "[A-Za-z+/_-]{20,}" + _END, 3.9),
)
#: Strings that look random but are public: ids in UUID form, dates with times, paths of plain words.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-]?[0-9_-]*$",
    r"^(?:[A-Za-z]++[0-9]{0,4}+[/_-])++[A-Za-z]*[0-9]{0,4}$",
)


def once(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine) -> Column:
    """For each number of an array, all before it combined (0 before the first); ``combine`` adds or takes the greater.

    Appending to an array copies it. So the array is taken in blocks: first
    their totals, then the steps within each.
    """
    def steps(block: Column, start: Column) -> Column:
        state = F.struct(start.alias("now"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(block, state, lambda s, x: F.struct(
            combine(s["now"], x).alias("now"), F.concat(s["seen"], F.array(s["now"])).alias("seen")), lambda s: s["seen"])

    def of(values: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(values), F.lit(STEPS))
        totals = F.transform(first, lambda k: F.aggregate(F.slice(values, k, STEPS), F.lit(0), combine))
        blocks = F.zip_with(first, steps(totals, F.lit(0)), lambda k, before: steps(F.slice(values, k, STEPS), before))
        return F.when(F.size(values) > 0, F.flatten(blocks)).otherwise(F.array().cast("array<int>"))

    return once(values, of)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places: array of (start, at, hit), counted in characters and bytes."""
    def placed(found: Column) -> Column:
        # A match begins after all matches before it and all gaps up to its own.
        starts = [F.zip_with(running(F.zip_with(found["hits"], found["gaps"], lambda hit, gap: size(hit) + size(gap)),
                                     lambda a, b: a + b),
                             found["gaps"], lambda before, gap: before + size(gap)) for size in (F.length, F.octet_length)]
        return F.arrays_zip(starts[0].alias("start"), starts[1].alias("at"), found["hits"].alias("hit"))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = once(F.struct(hits.alias("hits"), F.split(text, pattern, -1).alias("gaps")), lambda f: F.struct(
        f["hits"].alias("hits"), F.slice(f["gaps"], F.lit(1), F.size(f["hits"])).alias("gaps")))
    return once(found, placed)


def _spans(text: Column, needed: str, pattern: str, kind: str, rank: int, keep=None) -> Column:
    """Spans of one kind; texts without ``needed`` skip the search for places."""
    found = matches(text, pattern)
    if keep is not None:
        found = F.filter(found, keep)
    spans = F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), (m["start"] + F.length(m["hit"])).alias("end"),
        F.lit(kind).alias("kind"), m["at"].alias("at"), (m["at"] + F.octet_length(m["hit"])).alias("to")))
    return F.when(text.rlike(needed), spans).otherwise(F.array()).cast(f"array<{SPAN}>")


def part(data: Column, start: Column, end: Column) -> Column:
    """The text from byte ``start`` to byte ``end`` of ``data``."""
    return F.substring(data, start + 1, end - start).cast("string")


def known_spans(text: Column) -> dict[str, Column]:
    """Spans of assigned credentials, access keys and long hexadecimal strings."""
    return {
        "assign": _spans(text, ASSIGN, ASSIGN, "assign", 0,
                         lambda m: F.length(F.regexp_extract(m["hit"], ASSIGN, 2)) >= 12),
        "access": _spans(text, "AKIA[A-Z0-9]{14}", "AKIA[A-Z0-9]{14,}", "access", 1),
        "hex": _spans(text, "[0-9a-f]{16}", "[0-9a-f]{16,}", "hex", 2),
    }


def window_entropy(run: Column, characters: str, window: int, enough: float = 99.0) -> Column:
    """Greatest entropy, in bits a character, of any ``window`` consecutive characters of ``run``.

    The search ends with the first window that has ``enough``.
    """
    weight = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))
    places = F.transform(F.regexp_extract_all(run, F.lit("."), F.lit(0)), lambda c: F.instr(F.lit(characters), c) - 1)
    # Each step has the character that enters the window and the one that leaves it, -1 while it fills.
    steps = once(places, lambda p: F.zip_with(
        p, F.slice(F.concat(F.array_repeat(F.lit(-1), window), p), F.lit(1), F.size(p)),
        lambda new, old: F.struct(new.alias("new"), old.alias("old"))))
    state = F.struct(F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0).alias("length"),
                     F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def step(s, x):
        n_new, n_old = F.get(s["counts"], x["new"]), F.when(x["old"] >= 0, F.get(s["counts"], x["old"]))
        total = s["sum"] + F.when(x["old"] == x["new"], 0.0).otherwise(
            weight(n_new + 1) - weight(n_new) + F.coalesce(weight(n_old - 1) - weight(n_old), F.lit(0.0)))
        counts = F.when(x["old"] == x["new"], s["counts"]).otherwise(F.transform(
            s["counts"], lambda n, k: n + (k == x["new"]).cast("int") - (k == x["old"]).cast("int")))
        bits = F.when(s["length"] + 1 >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.when(s["best"] >= enough, s).otherwise(F.struct(
            counts.alias("counts"), (s["length"] + 1).alias("length"), total.alias("sum"), F.greatest(s["best"], bits).alias("best")))

    return F.aggregate(steps, state, step, lambda s: s["best"])


def candidate_spans(text: Column, classes: tuple[CharacterClass, ...] = CLASSES) -> Column:
    """Spans of all runs that could be random strings of one of the ``classes``."""
    return F.concat(*[_spans(text, c.pattern, c.pattern, c.name, 3 + k) for k, c in enumerate(classes)])


def apart_from(spans: Column, known: Column) -> Column:
    """The ``spans`` that share no character with any of the ``known`` ones, which have lower ranks."""
    last = 2**31 - 1
    is_known = lambda s: s["rank"] < 3
    greater = lambda a, b: F.greatest(a, b)

    def free(both: Column) -> Column:
        before = running(F.transform(both, lambda s: F.when(is_known(s), s["end"]).otherwise(0)), greater)
        after = F.reverse(running(F.reverse(F.transform(
            both, lambda s: F.when(is_known(s), last - s["start"]).otherwise(0))), greater))
        marked = F.arrays_zip(both.alias("span"), before.alias("before"), after.alias("after"))
        return F.transform(F.filter(marked, lambda m: ~is_known(m["span"]) & (m["before"] <= m["span"]["start"])
                                    & (last - m["after"] >= m["span"]["end"])), lambda m: m["span"])

    return once(F.array_sort(F.concat(known, spans)), free)


def is_random(run: Column, kind: Column, window: int = 20, classes: tuple[CharacterClass, ...] = CLASSES,
              allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a run has a window of high entropy for its kind and no ``allowed`` pattern matches it."""
    listed = F.lit(False)
    for pattern in allowed:
        listed = listed | run.rlike(pattern)
    enough = F.lit(False)
    for c in classes:
        enough = F.when(kind == c.name, window_entropy(run, c.characters, window, c.bits) >= c.bits).otherwise(enough)
    return ~listed & enough


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``known`` and ``secrets``: arrays of spans by start, then kind.

    ``known`` has the spans of known forms, ``secrets`` those and the random
    strings outside them. A null or empty text has none. Columns of these two
    names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("known", F.array_sort(F.concat(*known_spans(content).values())))
    found = found.withColumn("secrets", apart_from(candidate_spans(content), F.col("known")))
    added = once(content.cast("binary"), lambda data: F.filter(
        "secrets", lambda s: is_random(part(data, s["at"], s["to"]), s["kind"])))
    return found.withColumn("secrets", F.array_sort(F.concat("known", added)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch covered by ``spans`` (sorted by start) replaced by ``mark``."""
    ends = F.transform(spans, lambda s: s["to"])

    def joined(data: Column) -> Column:
        pieces = F.zip_with(spans, running(ends, lambda a, b: F.greatest(a, b)), lambda s, to: F.when(
            s["at"] >= to, F.concat(part(data, to, s["at"]), F.lit(mark))).otherwise(F.lit("")))
        return F.concat(F.array_join(pieces, ""), part(data, F.array_max(ends), F.octet_length(data)))

    return F.when(F.size(spans) > 0, once(text.cast("binary"), joined)).otherwise(text)
