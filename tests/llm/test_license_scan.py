"""License scans against a direct comparison of every text block.  The texts
are made up for the test."""

import math
import random
import re

from takedown.llm import license_scan

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def blocks(text, template, threshold=0.8):
    """Start and number of shared words of every matching run of words."""
    found, wanted = words(text), words(template)
    span, need = math.ceil(len(wanted) * 1.25), math.ceil(threshold * len(set(wanted)) - 1e-9)
    shared = {i: len(set(found[i : i + span]) & set(wanted)) for i in range(len(found))}
    return {i: n for i, n in shared.items() if n >= need}, span, len(set(wanted))


def test_blocks_equal_all_runs_of_words(spark):
    rng = random.Random(5)
    templates = [("x", "a b c d e f g h"), ("y", "h g f e a a b b"), ("z", "p q r s t")]
    texts = [" ".join(rng.choices("abcdefghpqrstuvwxyz"[: rng.choice([8, 12, 19])], k=rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", "a", "A b, c-d\n\ne F g", "w " * 30_000 + "p q r s t " + "w " * 30_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    matched = 0
    for row in license_scan.scan(df, "text", templates, {}).collect():
        assert row.n_words == len(words(row.text))
        for label, template in templates:
            want, span, size = blocks(row.text, template)
            got = [b for b in row.blocks if b.label == label]
            assert all(a.until <= b.at for a, b in zip(got, got[1:]))
            for b in got:  # each is a matching run with exactly that share
                inside = set(words(row.text)[b.at : b.until])
                assert b.until - b.at <= span and len(inside & set(words(template))) / size == b.share >= 0.8
            for start, n in want.items():  # each run is found, or overlaps one at least as good
                assert any(b.at < start + span and start < b.until and b.share >= n / size or b.at >= start and b.until <= start + span for b in got)
            assert bool(want) == bool(got)
            matched += len(got)
    assert matched > 50


def test_named_and_quoted_licenses(spark):
    notice = dict(license_scan.TEMPLATES[::-1])
    texts = {
        "named twice": ("The MIT-License.\nSee MIT license, or the mit  licenses", [("mit", 1), ("mit", 4)], set()),
        "quoted with changes": ("Intro. " + notice["bsd"].replace("modification", "changes") + " ok", [], {"bsd"}),
        "related wordings": ("Licensed under CC BY-NC 4.0.", [], {"cc-by-nc"}),
        "the other one": ("Licensed under CC BY 4.0.", [], {"cc-by"}),
        "named and quoted": ("GNU General Public License: " + notice["gpl"], [("gpl", 1), ("gpl", 23)], {"gpl"}),
        "clean": ("the license of the house is under the table, free of charge", [], set()),
        "none": (None, [], set()),
    }
    df = spark.createDataFrame([(k, v[0], "replaced") for k, v in texts.items()] * 2, "name string, text string, blocks string")
    found = license_scan.scan(df, "text").collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        _, named, quoted = texts[row.name]
        assert [(n.label, n.at) for n in row.named] == named, row.name
        assert {b.label for b in row.blocks if b.best} == quoted, row.name
    assert license_scan.scan(df.limit(0), "text").count() == 0
