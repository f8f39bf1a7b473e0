"""License scans by an exact set-similarity join of text blocks with templates.

A template is a license notice or statement, taken as the set of its words.
A block is any run of words a quarter longer than the template; it matches if it
holds at least the share ``threshold`` of the template's distinct words.  Every
such block is found:

* the words of the templates are ordered by how often the corpus holds them,
  rarest first; a matching block must hold one of the first few of them (prefix
  filter);
* a text with fewer words than needed is skipped (length filter), and so are
  places that cannot hold the rest: the block must lie around a prefix word, and
  a later prefix word leaves fewer words to share (positional filter);
* the distinct words of every remaining block are counted exactly.

Words are runs of digits, letters and characters beyond ASCII, with a-z for A-Z.
Besides, phrases that name a license are looked up word by word.

Null and empty texts have no words and no findings; a text of any length is
scanned as a whole.  Repeated rows give repeated results.  Input columns are kept;
those with the name of an appended column are replaced.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.llm.batches import append_columns, groups

# Phrases that name a license wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wordings of common license notices and statements, each with its label.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
]

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 0x80 else 32 for c in range(256))


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text, about a million bytes at a time."""
    data, start = text.encode().translate(_WORDS), 0
    while start < len(data):
        end = data.find(b" ", start + 1_000_000)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _split(text: str) -> list[bytes]:
    return [word for part in words_of(text) for word in part]


class Template(NamedTuple):
    """A license wording: its distinct word ids, rarest first, how many of them
    a block needs, and how many words a block has."""

    label: str
    words: np.ndarray
    needed: int
    span: int


def word_counts(docs: DataFrame, text_col: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often the texts hold each word of the templates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for texts in groups(batch.column(0)):
                for text in texts:
                    for words in words_of(text or ""):
                        seen.update(filter(vocabulary.__contains__, words))
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = docs.select(text_col).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counts.collect()}


def matching_blocks(ids: np.ndarray, template: Template) -> list[tuple[int, int, float]]:
    """``(at, until, share)`` of the matching blocks in a text's word ids.

    A block is cut to the template's words that it holds.  Of overlapping blocks
    the one with the largest share is returned, or the first of them.
    """
    size, needed, span = len(template.words), template.needed, template.span
    rank = np.full(max(int(ids.max(initial=-1)), int(template.words[-1])) + 2, size)
    rank[template.words] = np.arange(size)
    at = np.flatnonzero(rank[ids] < size)
    ranks = rank[ids[at]]
    # A block whose rarest word has rank r shares at most size - r words, so it
    # holds an anchor, and all its words lie near that.
    anchors = at[ranks <= size - needed]
    near = np.searchsorted(anchors, at - span, "right") < np.searchsorted(anchors, at + span, "left")
    at, ranks = at[near], ranks[near]
    if len(at) < needed:
        return []
    # A word counts once for each block, by its first occurrence in it: for the
    # blocks that begin at or before that, but after the occurrence before.
    order = np.lexsort((at, ranks))
    before = np.full(len(at), -span)
    again = ranks[order][1:] == ranks[order][:-1]
    before[order[1:][again]] = at[order[:-1][again]]
    edges = np.concatenate([np.maximum(before, at - span) + 1, at + 1])
    begins, place = np.unique(edges, return_inverse=True)
    shared = np.cumsum(np.bincount(place[: len(at)], minlength=len(begins)) - np.bincount(place[len(at) :], minlength=len(begins)))
    found: list[tuple[int, int, float]] = []
    for begin, count in zip(begins[shared >= needed].tolist(), shared[shared >= needed].tolist()):
        inside = at[np.searchsorted(at, begin) : np.searchsorted(at, begin + span)]
        block = (int(inside[0]), int(inside[-1]) + 1, count / size)
        if not found or block[0] >= found[-1][1]:
            found.append(block)
        elif block[2] > found[-1][2]:
            found[-1] = block
    return found


def phrase_places(ids: np.ndarray, phrase: np.ndarray) -> list[int]:
    """Where the words of a phrase stand one after another."""
    starts = np.flatnonzero(ids[: max(len(ids) - len(phrase) + 1, 0)] == phrase[0])
    for i, word in enumerate(phrase[1:], 1):
        starts = starts[ids[starts + i] == word]
    return starts.tolist()


def scan(
    docs: DataFrame, text_col: str, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES, threshold: float = 0.8
) -> DataFrame:
    """Append ``n_words``, ``named`` and ``blocks`` to every document.

    ``named`` lists where the phrases stand (``label``, ``at``), ``blocks`` the
    matching text blocks (``label``, ``at``, ``until``, ``share``, ``best``);
    places count words from 0.  Wordings of related licenses match the same text;
    ``best`` marks the blocks that no overlapping one beats by its share or, with
    equal shares, by the length of its template.
    """
    wordings = [(label, _split(text)) for label, text in templates]
    vocabulary = {word for _, words in wordings for word in words}
    counts = word_counts(docs, text_col, vocabulary)
    known = vocabulary | {word for phrase in phrases for word in _split(phrase)}
    # Word ids follow the global order: rarest first.
    lookup = {word: i for i, word in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}
    patterns = [(label, np.array([lookup[w] for w in _split(phrase)])) for phrase, label in phrases.items()]
    sets = []
    for label, words in wordings:
        distinct = np.unique([lookup[w] for w in words])
        sets.append(Template(label, distinct, math.ceil(threshold * len(distinct) - 1e-9), math.ceil(len(words) * 1.25)))
    prefixes = np.zeros((len(sets), len(lookup)), bool)
    for row, t in zip(prefixes, sets):
        row[t.words[: len(t.words) - t.needed + 1]] = True

    def convert(text: str | None) -> dict:
        parts = [np.fromiter((lookup.get(w, -1) for w in words), np.int32, len(words)) for words in words_of(text or "")]
        ids = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        present = np.bincount(ids + 1, minlength=len(lookup) + 1)[1:] > 0
        named = sorted((at, label) for label, phrase in patterns for at in phrase_places(ids, phrase))
        found = []
        for i in np.flatnonzero((prefixes & present).any(axis=1)):
            if len(ids) >= sets[i].needed:
                found += [(at, until, share, len(sets[i].words), sets[i].label) for at, until, share in matching_blocks(ids, sets[i])]
        beaten = lambda b: any(o[0] < b[1] and b[0] < o[1] and o[2:4] > b[2:4] for o in found)
        return {
            "n_words": len(ids),
            "named": [{"label": label, "at": at} for at, label in named],
            "blocks": [{"label": b[4], "at": b[0], "until": b[1], "share": b[2], "best": not beaten(b)} for b in sorted(found)],
        }

    added = ("n_words long, named array<struct<label: string, at: long>>, "
             "blocks array<struct<label: string, at: long, until: long, share: double, best: boolean>>")
    return append_columns(docs, [text_col], added, convert)
