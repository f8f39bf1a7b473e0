"""Benchmark decontamination by templates.

Numbers, names and units of a text are replaced by typed placeholders, so a
question whose figures or people were exchanged keeps its template.  Windows
of ``window`` template words are hashed and joined with those of the
benchmark.  For each copy of an item in a document the exchanged values are
then checked: one benchmark value must always stand for the same document
value, and windows that break this do not count.  An item is reported if at
least ``similarity`` of its windows remain in one copy, or in the whole document
where its parts lie far from each other.

A number is a run of digits, also with separators inside; a unit follows a
number; a name is a capitalised word after a word in lower case.  As names also
begin sentences, a second template takes every capitalised word for a name.
Windows without any other word do not count, so a table of numbers matches no
item.  Case and punctuation do not count either, so text in capitals matches as
well, by the item's words without names.  Null and empty texts match nothing, nor
do items shorter than a window or without any window that counts; repeated items
count once.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takedown.session import staged

# Unit words that may follow a number.
UNITS = (
    "mm cm m km inches inch feet foot ft yards miles mile mg g kg tons pounds lb ounces oz ml l litres liters gallons "
    "s seconds second minutes minute min hours hour h days day weeks week months month years year cents cent dollars "
    "dollar euros euro usd eur gbp percent degrees kmh mph watts volts amps hz kb mb gb"
).split()
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
IN_NUMBER = r"(?<=\p{N})[.,'’](?=\p{N})"
# Capitalised words after a word in lower case, and all but those after a word in capitals.
NAMES, ALL_NAMES = r"\p{Lu}(?<=[\p{Ll}0][,;]? \p{Lu})\p{Ll}+", r"\p{Lu}(?<![\p{L}\p{N}]\p{Lu})(?<!\p{Lu} \p{Lu})\p{Ll}+"
NUMBER, NAME, UNIT = "0", "1", "2"
ANYWHERE = 1 << 40  # stands for the whole document among the numbers of copies


def template(text: Column, names: str | None = NAMES) -> Column:
    """The text with placeholders; words stay at their places."""
    text = F.regexp_replace(text, r"\p{N}+(?:[.,'’]\p{N}+)*", NUMBER)
    if names:
        text = F.regexp_replace(text, names, NAME)
    return F.regexp_replace(F.lower(text), rf"(?<=\b0 ?)(?:{'|'.join(UNITS)})\b", UNIT)


def words(text: Column) -> Column:
    """The words between punctuation and white space."""
    return F.filter(F.split(text, BETWEEN_WORDS), lambda w: w != "")


def raw_words(text: Column) -> Column:
    """The words of a text without placeholders, each number as one word."""
    return F.filter(F.split(text, rf"(?:(?!{IN_NUMBER})[^\p{{L}}\p{{N}}])+"), lambda w: w != "")


def window_hashes(tokens: Column, window: int) -> Column:
    """A hash for every run of ``window`` words."""
    starts = F.when(F.size(tokens) >= window, F.sequence(F.lit(1), F.size(tokens) - (window - 1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, F.lit(window))))


def find_leaks(
    docs: DataFrame, items: DataFrame, doc_id: str, doc_text: str, item_id: str, item_text: str,
    window: int = 5, similarity: float = 0.8,
) -> DataFrame:
    """``(id, item, similarity, changed)`` for every document that holds an
    item; ``changed`` tells whether values were exchanged."""
    items = items.select(F.col(item_id).alias("item"), F.col(item_text).cast("string").alias("text")).where(
        "item is not null and text is not null")
    forms = F.array_distinct(F.array(
        F.struct(template("text"), F.lit(1)), F.struct(template("text", None), F.lit(0)), F.struct(template("text", ALL_NAMES), F.lit(2))))
    items = items.select("item", raw_words(F.col("text")).alias("raw"), F.explode(forms).alias("form"))
    items = items.select("item", "raw", F.col("form.col2").alias("form"), words(F.col("form.col1")).alias("tokens"))
    items = items.select("item", "form", "raw", "tokens", F.posexplode(window_hashes(F.col("tokens"), window)).alias("item_at", "hash"))
    part = lambda c, at: F.slice(c, F.col(at) + 1, window)
    items = items.select("item", "form", "item_at", "hash", part("raw", "item_at").alias("item_raw"), part("tokens", "item_at").alias("item_tokens"))
    telling = F.exists("item_tokens", lambda w: ~w.isin(NUMBER, NAME, UNIT))
    items = staged(items.withColumn("telling", telling), "benchmark-windows")
    sizes = items.groupBy("item", "form").agg(
        F.countDistinct(F.when(F.col("telling"), F.col("item_at"))).alias("windows"), (F.max("item_at") + window).alias("length"))
    items = items.where("telling").drop("telling").join(sizes, ["item", "form"])

    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(doc_text).cast("string").alias("text")).where("id is not null")
    # First the documents that share any window; only they are looked at closely.
    # One template is enough for that: it differs from the other only where a sentence begins.
    hashes = docs.select("id", words(template(F.col("text"), ALL_NAMES)).alias("tokens"))
    hashes = hashes.select("id", F.explode(window_hashes(F.col("tokens"), window)).alias("hash"))
    near = staged(hashes.join(items.select("hash").distinct(), "hash", "left_semi").select("id").distinct(), "leak-candidates")
    close = docs.join(near, "id", "left_semi")
    forms = F.explode(F.array_distinct(F.array(template("text"), template("text", ALL_NAMES)))).alias("form")
    close = close.select("id", raw_words(F.col("text")).alias("raw"), forms).select("id", "raw", words(F.col("form")).alias("tokens"))
    place = F.posexplode(window_hashes(F.col("tokens"), window)).alias("at", "hash")
    close = close.select("id", "raw", place).select("id", "at", "hash", part("raw", "at").alias("raw"))
    hits = close.join(items, "hash")
    # Copies begin at least an item's length apart.  Ranges of that length, each half over the next, hold a
    # copy with some words more or less, but never two copies.
    half = F.floor(2 * (F.col("at") - F.col("item_at")) / F.col("length"))
    copies = F.explode(F.array(half, half + 1, F.lit(ANYWHERE))).alias("copy")

    # The document's values for every placeholder of a matched window.
    slot = F.filter(
        F.arrays_zip("item_tokens", "item_raw", "raw"), lambda s: s["item_tokens"].isin(NUMBER, NAME, UNIT))
    slots = F.transform(slot, lambda s: F.struct(F.lower(s["item_raw"]).alias("from"), F.lower(s["raw"]).alias("to")))
    hits = staged(hits.select("id", "item", "form", "windows", "item_at", slots.alias("slots"), copies).distinct(), "leak-windows")
    one = ["id", "item", "form", "copy"]
    seen = hits.select(*one, F.explode("slots").alias("s")).groupBy(*one, "s.from", "s.to").count()
    usual = seen.groupBy(*one, "from").agg(F.max_by("to", F.struct("count", "to")).alias("to"))
    usual = usual.groupBy(*one).agg(F.map_from_entries(F.collect_list(F.struct("from", "to"))).alias("usual"))
    hits = hits.join(usual, one, "left")
    steady = F.forall("slots", lambda s: F.element_at("usual", s["from"]) == s["to"])
    changed = F.exists("slots", lambda s: s["from"] != s["to"])
    found = hits.where(steady).groupBy(*one, "windows").agg(
        F.countDistinct("item_at").alias("found"), F.max(changed).alias("changed"))
    found = found.withColumn("similarity", F.col("found") / F.col("windows"))
    found = found.where(F.col("similarity") >= similarity).groupBy("id", "item")
    # The closest copy tells whether values were exchanged; among equals, one without changes.
    best = found.agg(F.max(F.struct("similarity", (~F.col("changed")).alias("same"))).alias("best"))
    return best.select("id", "item", "best.similarity", (~F.col("best.same")).alias("changed"))
