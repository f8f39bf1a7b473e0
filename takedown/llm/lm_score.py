"""Scoring whole documents with a recurrent language model.

Words are counted over all training documents.  A gated recurrent network
learns from all of them as well: each task trains a copy on its own texts, and
the copies are averaged.  The network then reads every document from its first
word to its end.  Frequent words are looked up in each task; the counts of all
others come from a join, so the vocabulary may grow with the corpus.

A word is a run of characters other than spaces, tabs and line ends, with A-Z
in lower case; every text ends with one more token.  A null or blank text has
only that.  Without training documents every text has the base score 0.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import repeat
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.llm import gru
from takedown.session import staged

END = ""


def count_words(texts: DataFrame, text_col: str, keep: int = 500_000) -> DataFrame:
    """``(word, n)`` over all texts; the end of a text counts as a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                counts.update((text.as_py() or b"").lower().split())
                counts[b""] += 1
                if len(counts) > keep:
                    yield pack()
                    counts.clear()
        yield pack()

    rows = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest frequency that leaves at most ``most``.
    Only how many words share a frequency is looked at to find it."""
    cut, left = None, most
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(most).collect():
        left -= r.words
        if left < 0:
            break
        cut = r.n
    return counts.where(F.col("n") >= cut if cut is not None else F.lit(False))


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % gru.ENDINGS


class Lookup:
    """Token numbers and log counts of the frequent words."""

    def __init__(self, words: list[bytes], counts: np.ndarray, shortlist: int):
        self.place = {word: i for i, word in enumerate(words)}
        self.token = np.array([i if i < shortlist else shortlist + _ending(w) for i, w in enumerate(words)])
        self.log_count = np.log10(counts + 1.0)
        self.known, self.shortlist = counts > 0, shortlist

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Tokens, places in the word list (-1: none) and the other words."""
        words = text.lower().split()
        words.append(b"")
        at = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        tokens, rare = self.token[at], np.flatnonzero(at < 0)
        other = [words[i] for i in rare.tolist()]
        tokens[rare] = [self.shortlist + _ending(w) for w in other]
        return tokens, at, other


def shortlist_size(vocabulary: int) -> int:
    """How many words the network tells apart: twice the root of the number of
    distinct words, so that its cost a token grows far slower than they do."""
    return max(1024, 2 * math.isqrt(vocabulary))


def fit_network(
    training: DataFrame, id_col: str, text_col: str, look: tuple, model: gru.Weights, tokens: int,
    rounds: int = 4, passes: int = 1, task_tokens: int = 250_000,
) -> gru.Weights:
    """Train ``model`` on every row of ``training``, which has ``tokens`` tokens.

    The rows are dealt to ``rounds`` by their ids.  In each round every task
    starts from the same weights and learns from its own rows, and the results
    are averaged by their numbers of tokens in a tree, of which at most 16 reach
    the driver at once.  Every text is read ``passes`` times, however many there
    are.
    """
    context = training.sparkSession.sparkContext
    shared, tasks = context.broadcast(look), max(1, tokens // task_tokens)
    rows = training.select(F.pmod(F.xxhash64(id_col), F.lit(rounds)).alias("round"), F.col(text_col).cast("string").alias("text"))
    rows, levels = rows.coalesce(tasks), max(2, math.ceil(math.log(tasks, 16)))
    add = lambda a, b: (a[0] + b[0], a[1] + b[1])
    for i in range(rounds):
        given, rate = context.broadcast(tuple(model)), 0.01 * (1 - i / rounds)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lookup = Lookup(*shared.value)
            texts = (lookup.read(t.as_py() or b"")[0] for batch in batches for t in batch.column(0).cast(pa.large_binary()))
            learned, n = gru.train(gru.Weights(*given.value), texts, 0, passes, rate)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([b"".join(x.tobytes() for x in learned)])], ["n", "weights"])

        learned = rows.where(F.col("round") == i).select("text").mapInArrow(run, "n long, weights binary").rdd
        n, total = learned.map(lambda r: (r.n, r.n * np.frombuffer(r.weights, np.float32).astype(float))).treeAggregate((0, 0.0), add, add, levels)
        if n:
            parts = np.split((total / n).astype(np.float32), np.cumsum([x.size for x in model])[:-1])
            model = gru.Weights(*(part.reshape(x.shape) for part, x in zip(parts, model)))
    return model


def score_documents(
    docs: DataFrame, id_col: str, text_col: str, training: DataFrame,
    frequent: int = 65_536, passes: int = 1, task_tokens: int = 250_000,
) -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for every
    row, learning from all rows of ``training``, which has the same columns.

    Scores are log10 probabilities: the base score of smoothed word
    frequencies, the score of the network.  ``frequent`` words are looked up in
    memory; the network reads every training text ``passes`` times; a training
    task gets about ``task_tokens`` tokens or more.
    """
    counts = staged(count_words(training, text_col), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = sorted(_most_frequent(counts.where(F.col("word") != END), frequent - 1).collect(), key=lambda r: (-r.n, r.word))
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words, seen = [b"", *(r.word.encode() for r in top)], np.array([ends, *(r.n for r in top)], float)
    shortlist = min(shortlist_size(total.v), len(words))
    class_words = math.isqrt(shortlist - 1) + 1
    shortlist = -(-shortlist // class_words) * class_words

    # What the words of each ending weigh together, with one place for a word never seen.
    raw = F.col("word").cast("binary")
    ending = (F.crc32(F.substring(raw, -2, 2)) % gru.ENDINGS).cast("int")
    weight = np.ones(gru.ENDINGS)
    for r in counts.groupBy(ending.alias("k")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        weight[r.k] += r.n
    for word, n in zip(words[:shortlist], seen):
        weight[_ending(word)] -= n + 1 if n or word else 0
    look = (words, seen, shortlist)

    begin = np.zeros(shortlist + gru.ENDINGS)
    begin[: min(len(seen), shortlist)], begin[shortlist:] = seen[:shortlist], weight
    model = fit_network(training, id_col, text_col, look, gru.start_weights(begin, class_words), total.n, passes=passes, task_tokens=task_tokens)
    shared = docs.sparkSession.sparkContext.broadcast((look, np.log10(weight), tuple(model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look, log_weight, weights = shared.value
        lookup, model = Lookup(*look), gru.Weights(*weights)
        for batch in batches:
            tokens, sizes, known, base, extra, others = [], [], [], [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                found, at, other = lookup.read(text.as_py() or b"")
                log_count = np.where(at < 0, 0.0, lookup.log_count[at])
                rare = found >= lookup.shortlist
                tokens.append(found.astype(np.int32))
                sizes.append(len(found))
                known.append(int((lookup.known[at] & (at >= 0)).sum()))
                base.append(log_count.sum())
                extra.append(log_count[rare].sum() - log_weight[found[rare] - lookup.shortlist].sum())
                others.append(b" ".join(other))
            score = gru.score(model, tokens, 0) / math.log(10) + np.array(extra)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (sizes, known, base, score)), pa.array(others, pa.string())],
                ["id", "n_tokens", "n_known", "base_score", "score", "rare"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    read = rows.mapInArrow(run, "id long, n_tokens long, n_known long, base_score double, score double, rare string")
    read = staged(read.withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    rare = read.where("rare <> ''").select("row", F.explode(F.split("rare", " ")).alias("word"))
    rare = rare.join(counts.where(F.col("word") != END), "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found"))
    more = F.coalesce("more", F.lit(0.0))
    return read.join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("base_score") + more - F.col("n_tokens") * math.log10(total.n + total.v + 1)).alias("base_score"),
        (F.col("score") + more).alias("score"))
