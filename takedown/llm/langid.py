"""Language identification of whole texts as mixtures of languages.

``train`` counts letter trigrams per language in labelled rows.  ``identify``
lets expectation-maximisation estimate in which proportions the languages
explain a document's trigrams, for one language, then two and so on.  The
language that joins a set is the one that explains most beside it; the search
ends where it does not raise the penalised likelihood.  The prediction is the
largest share.

Case, digits and punctuation do not count.  A text that is null or has no
letter is ``und`` with the score 0, and so is every text if no labelled row
was found.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.llm.batches import append_column, groups

BUCKETS = 1 << 16
UNDETERMINED = "und"


class Model(NamedTuple):
    """``likelihood[bucket, language]`` of a trigram; ``letters`` tells which
    characters are letters."""

    languages: list[str]
    likelihood: np.ndarray
    letters: np.ndarray


def letter_table() -> np.ndarray:
    """Whether each character is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, bucket)`` of every trigram; a word counts with a blank at
    both ends."""
    joined = "".join(f" {t.lower()} " for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t.lower()) + 2 for t in texts), np.int64, len(texts))
    text = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
    codes = np.where(letters[codes], codes, np.uint32(0x20))
    keep = codes != 0x20
    keep[1:] |= keep[:-1]
    keep[:-1] |= codes[1:] != 0x20
    codes, text = codes[keep].astype(np.uint64), text[keep]
    mixed = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:] * np.uint64(0x165667B19E3779F9)
    inside = (text[:-2] == text[2:]) & (codes[1:-1] != 0x20)
    return text[:-2][inside], (mixed[inside] >> np.uint64(48)).astype(np.int64)


def train(labelled: DataFrame, text_col: str, lang_col: str, rows_per_language: int = 5000, seed: int = 7) -> Model:
    """Learn from about ``rows_per_language`` rows of each language, picked by
    a hash of the text; smaller languages are read in full."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    share = F.least(F.lit(1.0), rows_per_language / F.count("*"))
    shares = {r.lang: r.share for r in rows.groupBy("lang").agg(share.alias("share")).collect()}
    languages = sorted(shares)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), letter_table())
    letters = letter_table()
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    rows = rows.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < limit * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            lang = np.array([languages.index(x) for x in batch.column(1).to_pylist()], int)
            at = 0
            for group in groups(batch.column(0)):
                text, bucket = trigrams(group, letters)
                key = lang[at:][text] * BUCKETS + bucket
                total += np.bincount(key, minlength=total.size).reshape(total.shape)
                at += len(group)
        lang, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(total[lang, bucket])],
            ["lang", "bucket", "n"])

    counts = np.full((BUCKETS, len(languages)), 0.5)
    for r in rows.mapInArrow(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r.bucket, r.lang] += r.n
    return Model(languages, (counts / counts.sum(0)).astype(np.float32), letters)


def mixtures(model: Model, texts: list[str], rounds: int = 6) -> np.ndarray:
    """The share of each language in each text; zeros where it is unknown."""
    n, shares = len(texts), np.zeros((len(texts), len(model.languages)))
    text, bucket = trigrams(texts, model.letters)
    if not len(text) or not model.languages:
        return shares
    key, count = np.unique(text * BUCKETS + bucket, return_counts=True)
    text, likelihood = key // BUCKETS, model.likelihood[key % BUCKETS]
    likelihood = likelihood / likelihood.max(1, keepdims=True)
    count = count.astype(np.float32)
    known, first = np.unique(text, return_index=True)
    size = np.add.reduceat(count, first)
    row = np.searchsorted(known, text)
    single = np.add.reduceat(np.log(likelihood) * count[:, None], first)
    shares[known, single.argmax(1)] = 1
    best = single.max(1)
    live, chosen, mix = np.arange(len(known)), single.argmax(1)[:, None], np.ones((len(known), 1), np.float32)
    for members in range(2, len(model.languages) + 1):
        place = np.full(len(known), -1)
        place[live] = np.arange(len(live))
        use = np.flatnonzero(place[row] >= 0)
        if not len(use):
            break
        at, weight, every = place[row[use]], count[use], likelihood[use]
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        part = np.take_along_axis(every, chosen[at], 1)
        # Each language not yet in the set is tried beside it with an equal share; the best one joins.
        trial = np.log(every + (members - 1) * (part * mix[at]).sum(1)[:, None])
        gain = np.add.reduceat(trial * weight[:, None], starts)
        np.put_along_axis(gain, chosen, -np.inf, 1)
        chosen = np.concatenate([chosen, gain.argmax(1)[:, None]], 1)
        part = np.take_along_axis(every, chosen[at], 1)
        mix = np.concatenate([mix * (1 - 1 / members), np.full((len(live), 1), 1 / members)], 1, dtype=np.float32)
        for _ in range(rounds):
            joint = part * mix[at]
            joint *= (weight / joint.sum(1))[:, None]
            mix = np.add.reduceat(joint, starts) / size[live][:, None]
        fit = np.add.reduceat(np.log((part * mix[at]).sum(1)) * weight, starts)
        # Every letter is in three trigrams, so a third of them counts as independent evidence.
        better = (fit - best[live]) / 3 > np.log(np.maximum(size[live], 2)) / 2 + 1
        live, chosen, mix = live[better], chosen[better], mix[better]
        best[live] = fit[better]
        rows = np.zeros((len(live), len(model.languages)))
        np.put_along_axis(rows, chosen, mix, 1)
        shares[known[live]] = rows
    return shares


def tag(docs: DataFrame, text_col: str, model: Model, lang_col: str) -> DataFrame:
    """Append the predicted language of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make():
        own = Model(*shared.value)
        names = np.array([*own.languages, UNDETERMINED])

        def convert(texts: list) -> list[str]:
            shares = mixtures(own, [t or "" for t in texts])
            best = np.where(shares.any(1), shares.argmax(1), -1) if own.languages else np.full(len(texts), -1)
            return names[best].tolist()

        return convert

    return append_column(docs, text_col, lang_col, "string", make)


def identify(docs: DataFrame, id_col: str, text_col: str, model: Model) -> DataFrame:
    """``(id, lang_pred, score, languages, shares)``: the languages found,
    largest share first; the score is the share of the first."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        names = model.languages
        for batch in batches:
            out = []
            for group in groups(batch.column(1)):
                for shares in mixtures(model, [t or "" for t in group]):
                    found = [(round(float(shares[i]), 6), names[i]) for i in np.argsort(-shares, kind="stable") if shares[i] > 0]
                    best = found[0] if found else (0.0, UNDETERMINED)
                    out.append((best[1], min(best[0], 1.0), [x for _, x in found], [s for s, _ in found]))
            columns = zip(*out) if out else [[]] * 4
            types = [pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "lang_pred", "score", "languages", "shares"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, lang_pred string, score double, languages array<string>, shares array<double>")
