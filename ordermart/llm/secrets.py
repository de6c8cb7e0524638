"""Secrets in texts: known patterns, and strings that look random.

Long strings that no pattern explains are judged by two character Markov
models, one of random strings and one of ordinary identifiers: where the first
explains the string much better, it is reported too.  Everything is DataFrame
expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets in reporting order, with their patterns.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
#: Strings of at least 20 characters are judged by the models.
LONG = r"[A-Za-z0-9+/_=-]{20,}"
#: Documents whose ordinary words the models are trained on at most (about).
FIT_ROWS = 8_000
#: How many times likelier (natural logarithm) a string must be as a random one.
LEAST_RATIO = 12.0

#: Whole runs of string characters, and what no run of plain words holds: digits and
#: signs, capitals within a word, parts of one letter, and joins that join nothing.
RUN = r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=-]{6,}"
NOT_WORDS = r"[^A-Za-z_-]|[A-Z](?![a-z])|(?<![A-Za-z])[a-z](?![a-z])|[_-](?![A-Za-z])|^[_-]"

_SPANS = "array<struct<start:int,rank:int,end:int>>"
_CODES = 128


def _found(text: Column, matches: Column, pattern: str, rank: int, keep=lambda m: F.lit(True)) -> Column:
    """Spans of ``matches`` in code points: the texts between matches tell where each begins."""
    parts = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m")))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + x["gap"]
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.when(x["m"].isNull(), a).otherwise(F.struct(end.alias("at"), F.when(keep(x["m"]), F.array_append(a["out"], span)).otherwise(a["out"]).alias("out")))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))
    return F.when(F.size(matches) > 0, F.aggregate(parts, first, step, lambda a: a["out"])).otherwise(F.array().cast(_SPANS))


def _value(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGN, 2)


def labelled_strings(docs: DataFrame, ordinary: Column, text_col: str = "text") -> DataFrame:
    """Strings to train on, as ``string`` and ``random``: values that the patterns find, and long plain words.

    The values may be rare and come from all documents, the plentiful words from those where ``ordinary`` holds.
    """
    text = F.col(f"`{text_col}`").cast("string")
    secret = F.concat(F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(0)), _value), F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)), F.regexp_extract_all(text, F.lit(HEX), F.lit(0)))
    plain = F.filter(F.regexp_extract_all(text, F.lit(RUN), F.lit(0)), lambda s: ~s.rlike(NOT_WORDS))
    random = docs.select(F.explode(secret).alias("string"), F.lit(True).alias("random")).where("length(string) >= 16")
    return random.union(docs.where(ordinary).select(F.explode(plain).alias("string"), F.lit(False)).where("length(string) >= 6"))


def train(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of ASCII characters, from ``string`` and ``random``.

    Pairs never seen count as seen half a time; without samples every ratio is zero.
    """
    places = F.sequence(F.lit(1), F.length("string") - 1)
    pairs = strings.where("length(string) > 1").select("random", F.explode(F.transform(places, lambda i: F.col("string").substr(i, F.lit(2)))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.where(r"pair rlike '^[\\x21-\\x7e]{2}$'").groupBy("random", "pair").count().collect()}  # at most 2 * 94 * 94 rows
    kinds = (True, False)
    begun = {(k, chr(c)): 0 for k in kinds for c in range(_CODES)}
    for (kind, pair), n in counts.items():
        begun[kind, pair[0]] += n
    if not all(any(begun[k, chr(c)] for c in range(_CODES)) for k in kinds):
        return [0.0] * _CODES**2
    chance = lambda kind, a, b: (counts.get((kind, a + b), 0) + 0.5) / (begun[kind, a] + 0.5 * 64)
    return [round(log(chance(True, a, b) / chance(False, a, b)), 3) for a in map(chr, range(_CODES)) for b in map(chr, range(_CODES))]


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """Add ``secrets``: the spans found in the whole text, ordered by start and kind.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``rank``
    (the place of its kind in :data:`KINDS`).  Matches of one pattern do not
    overlap; a random-looking string is reported where no pattern matched.  A
    NULL text counts as empty and has no spans.  ``secrets`` replaces a column
    of that name.
    """
    names = [c for c in docs.columns if c != "secrets"]
    row = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row") if names else F.struct(F.lit(0)).alias("row")
    text = F.col("text")
    texts = docs.select(row, F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    every = texts.select("row", "text", *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in zip(KINDS, (ASSIGN, ACCESS, HEX, LONG), strict=True)))
    base = F.concat(_found(text, F.col("assign"), ASSIGN, 0, lambda m: F.length(_value(m)) >= 8), _found(text, F.col("access"), ACCESS, 1), _found(text, F.col("hex"), HEX, 2))
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def looks_random(m: Column) -> Column:
        codes = F.transform(F.split(m, ""), F.ascii)
        step = lambda a, c: F.struct((a["sum"] + F.when(a["last"] < 0, 0.0).otherwise(F.get(table, a["last"] * _CODES + c))).alias("sum"), c.alias("last"))
        return F.aggregate(codes, F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last")), step, lambda a: a["sum"]) >= LEAST_RATIO

    found = every.select("row", base.alias("base"), _found(text, F.col("random"), LONG, 3, looks_random).alias("more"))
    free = F.filter("more", lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    return found.select(*(F.col("row").getField(c).alias(c) for c in names), F.array_sort(F.concat("base", free)).alias("secrets"))


def count_of_kind(kind: str) -> Column:
    """How many of the found ``secrets`` are of one of the :data:`KINDS`."""
    rank = KINDS.index(kind)
    return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, ratios: list[float], text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every secret in ``text_col``; spans that overlap get one mark.  A NULL text stays NULL."""
    text = F.col(f"`{text_col}`").cast("string")

    def step(a: Column, s: Column) -> Column:
        between = F.concat(a["out"], text.substr(a["at"] + 1, s["start"] - a["at"]), F.lit(mark))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] < a["at"], a["out"]).otherwise(between).alias("out"))

    rest = lambda a: F.concat(a["out"], text.substr(a["at"] + 1, F.length(text)))
    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)
    return find_secrets(docs, ratios, text_col).withColumn(text_col, F.when(F.size("secrets") > 0, clean).otherwise(text)).drop("secrets")
