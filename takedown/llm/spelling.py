"""Grouping spelling variants by an index of variable-length grams.

Words that differ by one inserted, deleted or replaced character are near; a
word's form is its most frequent near word, if that is clearly more frequent.

Every word is decomposed into grams that are as long as they must be to be
rare: from each place a gram grows while more words than a threshold hold it, up
to a largest length.  For each word follows how many of its grams a single edit
can affect at most.  A near word shares all others, so one of the rarest grams,
one more than that bound, must be shared, at a place and word length that one
edit can explain.  Only the lists of those grams are merged, and every pair found
is verified.

The threshold grows with the vocabulary so that the table of frequent grams,
which all tasks hold, has at most ``GRAMS_HELD`` rows for each gram length.

Null and empty texts have no words; letters are those of Latin-1.  Of equally
frequent near words the first in code-point order is the form.  Empty tables give
empty results.
"""

from __future__ import annotations

from collections import Counter
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.llm.batches import groups
from takedown.session import staged

SHORTEST, LONGEST = 2, 4
# Marks before and after a word.  With two on each side, one edit leaves at least
# one gram of a word of four or more characters alone (see affected_grams).
PAD = "  "
LEAST_LIST = 32
GRAMS_HELD = 200_000
# Latin-1 letters, A-Z in lower case; everything else separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """The runs of letters in a text, as Latin-1 bytes with a-z for A-Z."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``(word, n)`` over all texts, summed in the tasks before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in seen], pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return batch

        for batch in batches:
            for texts in groups(batch.column(0)):
                for text in texts:
                    seen.update(words_of(text or ""))
                if len(seen) > 500_000:
                    yield flush()
        yield flush()

    counts = docs.select(text_col).mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, places: int) -> dict[str, int]:
    """The grams that more than the threshold of words hold, with how many.

    ``places`` is the number of characters of all words, so at most
    ``GRAMS_HELD`` grams of each length can pass.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for word in batch.column(0).to_pylist():
                text = PAD + word + PAD
                seen.update({text[p : p + q] for q in range(SHORTEST, LONGEST + 1) for p in range(len(text) - q + 1)})
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], ["gram", "n"])

    counts = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row.gram: row.n for row in counts.where(F.col("n") > LEAST_LIST + places // GRAMS_HELD).collect()}


def decompose(text: str, frequent: dict[str, int]) -> list[tuple[int, int]]:
    """``(start, end)`` of the grams of a padded word: from each place the
    shortest that is not frequent, without those inside an earlier one."""
    found, covered = [], 0
    for start in range(len(text) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(text) and end - start < LONGEST and text[start:end] in frequent:
            end += 1
        if end > covered:
            found.append((start, end))
            covered = end
    return found


def affected_grams(text: str, grams: list[tuple[int, int]], tails: set[str]) -> int:
    """The most grams of a padded word that one edit can change or hide.

    An edit at a character changes the grams that hold it.  Grams to its left
    stay, as they depend on no later character.  A gram to its right may be
    hidden by a longer one that now begins at or before the edit; such a gram
    continues a frequent one, whose end after the edit is then in ``tails``.
    """
    most = 0
    for at in range(len(PAD) - 1, len(text) - len(PAD)):
        hit = 0
        for start, end in grams:
            hit += start <= at < end or (start > at and end <= at + LONGEST and text[at + 1 : end - 1] in tails)
        most = max(most, hit)
    return most


def rarest_grams(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """``(word, n, chars, gram, at)``: of each word the grams of which a near
    word must share one."""
    held = words.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = held.value
        tails = {gram[i:] for gram in count if len(gram) < LONGEST for i in range(1, len(gram))}
        for batch in batches:
            rows, grams, places = [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                text = PAD + word + PAD
                found = decompose(text, count)
                needed = affected_grams(text, found, tails) + 1
                for _, gram, start in sorted((count.get(text[s:e], 0), text[s:e], s) for s, e in found)[:needed]:
                    rows.append(row)
                    grams.append(gram)
                    places.append(start)
            part = batch.take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(grams, pa.string()), pa.array(places, pa.int32())], ["word", "n", "chars", "gram", "at"])

    words = words.select("word", "n", F.length("word").alias("chars"))
    return words.mapInArrow(run, "word string, n long, chars int, gram string, at int")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for all words of ``words(word, n)`` that
    one edit turns into each other, in both directions."""
    places = words.agg(F.sum(F.length("word") + 2 * len(PAD))).first()[0] or 0
    grams = staged(rarest_grams(words, frequent_grams(words, places)), "grams")
    key = lambda chars, at: F.xxhash64("gram", F.col("chars") + chars, F.col("at") + at)
    # A word of the same length shares a gram at its place; in a word with one
    # more character it stands there or one place later.
    asked = grams.select("word", "n", "chars", F.explode(F.array(key(0, 0), key(1, 0), key(1, 1))).alias("key"))
    lists = grams.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("chars").alias("other_chars"), key(0, 0).alias("key"))
    one_edit = (F.col("other_chars") > F.col("chars")) | (F.col("word") < F.col("other"))
    pairs = asked.join(lists, "key").where(one_edit & (F.levenshtein("word", "other", 1) == 1))
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )).alias("p")).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """Append ``root``: the word at the end of the chain of forms.

    Each round doubles the distance looked ahead.  A form is at least twice as
    frequent as its word, so chains are short and end.
    """
    found = staged(forms.withColumn("root", F.coalesce("form", "word")), "forms")
    while True:
        ahead = found.where("form is not null").select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(found.where("form is not null").select("root").distinct(), "root", "left_semi").isEmpty():
            return found
        found = staged(found.join(ahead, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next"), "forms")


def group_variants(counts: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The form and root of every word of ``counts(word, n)``.

    Words of at least ``min_chars`` (four or more) characters and ``min_count``
    occurrences take part.  ``form`` is the near word with the largest ``n``,
    if that is at least ``ratio`` (two or more) times the word's own; ``root``
    follows forms to the last.  ``n_near`` counts near words.
    """
    if min_chars < 4 or ratio < 2:
        raise ValueError("min_chars must be 4 or more, ratio 2 or more")
    words = staged(counts.where((F.length("word") >= min_chars) & (F.col("n") >= min_count)).select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    taken = -F.col("best.n") >= ratio * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best.other")).alias("form"), F.when(taken, -F.col("best.n")).alias("form_n"))
    return follow_forms(forms).select("word", "form", "root", "n", "n_near", "form_n")
