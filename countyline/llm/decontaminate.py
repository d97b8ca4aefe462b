"""Find benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: numbers, units behind numbers, and capitalised words inside a sentence
turn into typed placeholders.  Windows of template words are joined by hash between benchmark and
documents.  Where windows hold placeholders, the values behind them must agree: one value of the
question stands for itself or for the value it most often has in the document.  Windows with
another value don't count; the rest of the question does.

Capitals say nothing about names in a text that is written in them, so windows are also joined with
all names in lower case.

Only built-in column functions and joins; no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyline.llm.line_quality import words_of
from countyline.session import materialize

PUNCTUATION = "".join(map(chr, [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)])) + "¡¿«»“”„‘’…–—"
SENTENCE_ENDS = [".", "!", "?", ":", "…"]
# Units of measure that may follow a number.
UNITS = [
    "mm", "cm", "m", "km", "in", "ft", "mi", "mile", "miles", "meters", "metres", "inches", "feet", "yards",
    "mg", "g", "kg", "t", "oz", "lb", "lbs", "pounds", "grams", "kilograms", "tons", "ml", "l", "liters", "litres", "gallons",
    "s", "sec", "seconds", "min", "minutes", "h", "hours", "days", "weeks", "months", "years",
    "percent", "degrees", "dollars", "cents", "euros", "usd", "eur", "mph", "km/h", "w", "kw", "v", "hz",
]
SENTENCE_GAP = r"(?<=[.!?:…])[ \t\x0B\f\r]+|\n"
NUMBER, UNIT, NAME = "\u0001", "\u0002", "\u0003"
# A benchmark of up to this many windows, about 100 bytes each, is sent whole to every executor.
BROADCAST_WINDOWS = 500_000


def _is_number(core: Column) -> Column:
    return (core >= "0") & (core < ":")


def templates(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per text: ``id``, ``cores`` (words without punctuation around them), ``lowered`` and ``template``.

    ``lowered`` has placeholders for numbers and units only, ``template`` also for names; ``names``
    are their places.
    """
    out = texts.select(F.col(id_column).alias("id"), words_of(F.coalesce(F.col(text_column), F.lit(""))).alias("words"))
    out = out.select("*", F.transform("words", lambda w: F.trim(w, F.lit(PUNCTUATION))).alias("cores"))

    def typed(core: Column, i: Column) -> Column:
        lower = F.lower(core)
        unit = (i > 0) & _is_number(F.get("cores", i - 1)) & lower.isin(UNITS)
        return F.when(_is_number(core), F.lit(NUMBER)).when(unit, F.lit(UNIT)).otherwise(lower)

    def named(word: Column, i: Column) -> Column:
        name = (word != F.get("cores", i)) & (i > 0) & ~word.isin(NUMBER, UNIT) & ~F.substring(F.get("words", i - 1), -1, 1).isin(SENTENCE_ENDS)
        return F.when(name, F.lit(NAME)).otherwise(word)

    out = out.select("*", F.transform("cores", typed).alias("lowered"))
    out = out.select("id", "cores", "lowered", F.transform("lowered", named).alias("template"))
    return out.select("*", F.filter(F.transform("template", lambda t, i: F.when(t == NAME, i)), lambda i: i.isNotNull()).alias("names"))


def _windows(size: int) -> Column:
    """Place and hash of every window of ``template``, and of ``lowered`` where that differs."""
    last = F.size("template") - size

    def hashed(words: str, places: Column) -> Column:
        return F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(*[F.get(words, i + k) for k in range(size)]).alias("hash")))

    # A window is taken for the first name in it.
    around = F.flatten(F.transform("names", lambda p, n: _range(F.greatest(p - size + 1, F.coalesce(F.get("names", n - 1) + 1, F.lit(0))), F.least(p, last))))
    return F.when(last >= 0, F.concat(hashed("template", F.sequence(F.lit(0), last)), hashed("lowered", around)))


def _range(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _few_slots(size: int, words: str, kinds: list[str]) -> Column:
    """Places of the windows in which placeholders are no more than half of the words."""
    slots = F.filter(F.transform(words, lambda t, i: F.when(t.isin(kinds), i)), lambda i: i.isNotNull())
    return F.filter(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.size(F.filter(slots, lambda p: (p >= i) & (p < i + size))) * 2 <= size)


def _conflicts() -> Column:
    """Places in ``pairs`` whose value is neither the question's own nor its most frequent counterpart."""

    def usual(asked: Column) -> Column:
        same = F.filter("pairs", lambda q: q["asked"] == asked)
        times = F.transform(same, lambda q: F.struct(F.size(F.filter(same, lambda r: r["given"] == q["given"])), q["given"] == asked, q["given"].alias("given")))
        return F.array_max(times)["given"]

    one_value_each = F.size(F.array_distinct(F.col("pairs.asked"))) == F.size(F.array_distinct(F.transform("pairs", lambda q: F.struct(q["asked"], q["given"]))))
    conflicts = F.filter("pairs", lambda q: (q["given"] != q["asked"]) & (q["given"] != usual(q["asked"])))["place"]
    return F.when(one_value_each, F.array().cast("array<int>")).otherwise(conflicts)


def _sentences(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per text its ``id`` and its distinct ``sentences``, in lower case and without punctuation around words."""

    def plain(sentence: Column) -> Column:
        return F.array_join(F.filter(F.transform(words_of(sentence), lambda w: F.lower(F.trim(w, F.lit(PUNCTUATION)))), lambda w: w != ""), " ")

    found = F.transform(F.split(F.coalesce(F.col(text_column), F.lit("")), SENTENCE_GAP), plain)
    return texts.filter(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.array_distinct(F.filter(found, lambda s: s != "")).alias("sentences"))


def _short_items(benchmark: DataFrame, window_words: int, item_id: str, item_text: str) -> DataFrame:
    """Sentences of items with two words or more, but too few for a window: item, text, n, sentence."""
    out = _sentences(benchmark, item_id, item_text).withColumn("n_words", F.size(F.split(F.array_join("sentences", " "), " ")))
    out = out.filter((F.size("sentences") > 0) & F.col("n_words").between(2, window_words - 1))
    return out.select(F.col("id").alias("item"), F.xxhash64("sentences").alias("text"), F.size("sentences").alias("n"), F.explode("sentences").alias("sentence")).distinct()


def _with_short_items(leaks: DataFrame, short: DataFrame, docs: DataFrame, id_column: str, text_column: str, item_id: str) -> DataFrame:
    """Add the documents that hold every sentence of a short item as a sentence of their own."""
    said = _sentences(docs, id_column, text_column).select("id", F.explode("sentences").alias("sentence"))
    found = said.join(short, "sentence").groupBy("id", "item", "text", "n").agg(F.countDistinct("sentence").alias("n_windows")).filter("n_windows = n")
    found = found.select(F.col("id").alias(id_column), F.col("item").alias(item_id), "n_windows", F.lit(1.0).alias("share"))
    best = leaks.unionByName(found).groupBy(id_column, item_id).agg(F.max(F.struct("share", "n_windows")).alias("best"))
    return best.select(id_column, item_id, "best.n_windows", "best.share")


def find_leaks(docs: DataFrame, benchmark: DataFrame, window_words: int = 5, min_share: float = 0.5, id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: ``id_column``, ``item_id``, n_windows, share.

    ``share`` is the part of the item's windows found with consistent values, ``min_share`` at
    least.  Windows of mostly placeholders say little and don't count, so an item needs some windows
    of plain words to be found.  The share is taken once with names as placeholders and once with
    names as words, and the greater one counts.  An item with fewer than ``window_words`` words is
    found where each of its sentences stands word for word as a sentence or line; ``n_windows`` is
    then their number.  An item of one word is never found.

    Null and empty texts hold nothing; rows that repeat an id are judged as one; rows without an id
    and other columns are ignored; empty tables give no rows.
    """
    items = templates(benchmark.filter(F.col(item_id).isNotNull()), item_id, item_text).dropDuplicates(["id", "template"])
    items = items.filter(F.size("template") >= window_words)
    # An id with several texts is found with any of them.
    items = items.withColumn("id", F.struct("id", F.xxhash64("template").alias("text"))).select("*", _few_slots(window_words, "template", [NUMBER, UNIT, NAME]).alias("few"), _few_slots(window_words, "lowered", [NUMBER, UNIT]).alias("few_lowered"))
    plain = items.select(F.col("id").alias("item"), "few", "few_lowered", F.size("template").alias("n_words"), F.posexplode(_windows(window_words)).alias("n", "window"))
    # The windows of ``lowered`` follow those of ``template``.
    counted = F.when(F.col("n") <= F.col("n_words") - window_words, F.array_contains("few", F.col("window.place"))).otherwise(F.array_contains("few_lowered", F.col("window.place")))
    plain = plain.filter(counted).select("item", F.col("window.place").alias("item_place"), "window.hash").cache()
    try:
        n_windows = plain.count()
        wanted = F.broadcast(plain) if n_windows <= BROADCAST_WINDOWS else plain
        leaks = _join_windows(docs, items, wanted, n_windows <= BROADCAST_WINDOWS, window_words, min_share, id_column, text_column, item_id)
    finally:
        plain.unpersist()
    short = _short_items(benchmark, window_words, item_id, item_text)
    return leaks if short.isEmpty() else _with_short_items(leaks, short, docs, id_column, text_column, item_id)


def _join_windows(docs: DataFrame, items: DataFrame, wanted: DataFrame, few_items: bool, window_words: int, min_share: float, id_column: str, text_column: str, item_id: str) -> DataFrame:
    found = templates(docs.filter(F.col(id_column).isNotNull()), id_column, text_column)
    found = found.select("id", F.explode(_windows(window_words)).alias("window"))
    found = found.select("id", F.col("window.place").alias("doc_place"), "window.hash").join(wanted, "hash")
    # One row for each document, item and shift between them; few, and read by several branches below.
    runs = found.groupBy("id", "item", (F.col("doc_place") - F.col("item_place")).alias("shift")).agg(F.collect_set("item_place").alias("places"))
    runs = materialize(runs, "benchmark-runs")

    asked = items.select(F.col("id").alias("item"), F.col("cores").alias("item_cores"), "template", "few", "few_lowered")
    runs = runs.join(F.broadcast(asked) if few_items else asked, "item")
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + window_words - 1))))
    slots = F.filter(covered, lambda p: F.get("template", p).isin(NUMBER, UNIT, NAME))
    runs = runs.select("id", "item", "shift", "places", "item_cores", slots.alias("slots"))
    pairs = F.transform("slots", lambda p: F.struct(p.alias("place"), F.lower(F.get("item_cores", p)).alias("asked"), F.lower(F.get("doc_cores", p + F.col("shift"))).alias("given")))
    with_slots = runs.filter(F.size("slots") > 0)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(with_slots.select("id"), "id", "left_semi")
    words = templates(texts, "id", "text").select("id", F.col("cores").alias("doc_cores"))
    typed = with_slots.join(words, "id").select("id", "item", "places", pairs.alias("pairs"))
    typed = typed.select("id", "item", "places", _conflicts().alias("conflicts"))
    agreeing = F.filter("places", lambda p: ~F.exists("conflicts", lambda c: (c >= p) & (c < p + window_words)))
    typed = typed.select("id", "item", F.when(F.size("conflicts") == 0, F.col("places")).otherwise(agreeing).alias("places"))

    good = runs.filter(F.size("slots") == 0).select("id", "item", "places").unionByName(typed)
    found = good.select("id", "item", F.explode("places").alias("place")).groupBy("id", "item").agg(F.collect_set("place").alias("found"))
    sizes = asked.select("item", "few", "few_lowered")
    found = found.join(F.broadcast(sizes) if few_items else sizes, "item")
    share = F.greatest(*[F.size(F.array_intersect("found", c)) / F.nullif(F.size(c), F.lit(0)) for c in ("few", "few_lowered")])
    found = found.select("id", F.col("item.id").alias("item"), F.struct(share.alias("share"), F.size("found").cast("long").alias("n_windows")).alias("best"))
    out = found.groupBy("id", "item").agg(F.max("best").alias("best"))
    return out.select(F.col("id").alias(id_column), F.col("item").alias(item_id), "best.n_windows", "best.share").filter(F.col("share") >= min_share)
