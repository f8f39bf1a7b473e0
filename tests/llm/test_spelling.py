"""Spelling variants against a comparison of all pairs of words.  The words are
made up for the test."""

import random
import re
from collections import Counter

import pytest

from takedown.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def all_pairs(counts, min_chars=5, min_count=3):
    words = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {w: min(near[w], key=lambda o: (-words[o], o), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}
    found = {}
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, n, len(near[word]), words.get(form[word]))
    return found


def grouped(counts_df, **options):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(counts_df, **options).collect()}


@pytest.mark.parametrize("seed, letters, least_list", [(1, "ab", 32), (2, "abç", 0), (3, "aeilmnrst", 2), (4, "aeiou", 8)])
def test_groups_equal_all_pairs(spark, monkeypatch, seed, letters, least_list):
    monkeypatch.setattr(spelling, "LEAST_LIST", least_list)  # few and many frequent grams
    rng, counts = random.Random(seed), {}
    for _ in range(250):
        word = "".join(rng.choices(letters, k=rng.randint(3, 11)))
        for _ in range(4):
            counts[word] = rng.choice([1, 2, 3, 3, 6, 7, 12, 30, 70])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", letters[0], letters[1] + word[at]]) + word[at + 1 :] or letters
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = all_pairs(counts)
    assert grouped(df) == want
    assert any(root not in (word, form) for word, (form, root, *_) in want.items())  # chains of forms


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße STRASSE strasse", "naïve naïve×naïve, NAÏVE", None, "", "αβγ word1word ½ a-b ñ\x00ñ", "long " * 50_000]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)))
    assert {r.word: r.n for r in spelling.count_words(df, "text").collect()} == want
    assert spelling.group_variants(spelling.count_words(df.limit(0), "text")).count() == 0
    assert grouped(spelling.count_words(df, "text"), min_chars=4, min_count=50_001) == {}
    with pytest.raises(ValueError):
        spelling.group_variants(df.selectExpr("text as word", "n"), min_chars=3)
