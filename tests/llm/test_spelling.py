"""Spelling groups against plain comparison of all words."""

from collections import Counter, defaultdict

import numpy as np

from tests.conftest import data_dir
from tracelake.llm import spelling
from tracelake.llm.tables import read_corpus


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(b) != len(a) + 1:
        return False
    at = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return b[at + 1 :] == a[at:]


def parts_left(w):
    if len(set(w)) == 1:
        return {w, w[1:]}
    return {w} | {w[:i] + w[i + 1 :] for i in range(len(w))}


def plain_groups(words, min_chars, min_count, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= min_chars).items() if n >= min_count}
    forms, near, sharing = {}, {}, defaultdict(set)
    for w in counts:  # near words share what is left of them without at most one character
        for left in parts_left(w):
            sharing[left].add(w)
    for w, n in counts.items():
        lefts = parts_left(w)
        near[w] = [x for x in set().union(*(sharing[left] for left in lefts if left in sharing)) if is_near(w, x)]
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {(w, n, len(near[w]), forms[w], counts.get(forms[w]), root(w)) for w, n in counts.items()}


def check(spark, words, **options):
    rows = spelling.group_spellings(spark.createDataFrame([(w,) for w in words], "word string"), **options).collect()
    got = [(r["word"], r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows]
    want = plain_groups(words, **options)
    assert set(got) == want and len(got) == len(want)
    return want


def test_groups_match_plain_comparison(spark, monkeypatch):
    documents = read_corpus(spark, data_dir("sf0.001"), "documents")
    runs = documents.select(spelling.F.explode(spelling.word_runs(spelling.F.col("text"), 5)).alias("word"))
    words = [r["word"] for r in runs.collect()]
    want = check(spark, words, min_chars=5, min_count=2, ratio=3)
    assert any(form for _, _, _, form, _, _ in want)
    monkeypatch.setattr(spelling, "FILTER_WORDS", len(want) // 2 + 1)  # several passes find the same
    check(spark, words, min_chars=5, min_count=2, ratio=3)


def test_chains_ties_and_odd_words(spark):
    # Made-up words: a chain of forms, ties, runs of equal letters, one very long word, other scripts, null.
    words = ["aaaa"] * 400 + ["aaab"] * 40 + ["aacb"] * 4 + ["adcb"] + ["aaa", "aa", "aaaaa"] + ["éaab"] * 40
    words += ["x" * 30_000, "x" * 29_999, "日本語だ", "日本語", None, "", "b"]
    want = check(spark, words, min_chars=1, min_count=1, ratio=10)
    assert ("adcb", 1, 1, None, None, "adcb") in want and ("aacb", 4, 2, "aaab", 40, "aaaa") in want
    assert check(spark, [None, ""], min_chars=1, min_count=1, ratio=2) == set()


def test_every_edit_has_the_hash_of_its_text():
    word = "straße"
    chars, power = spelling.characters([word]), spelling.powers(len(word))
    whole = spelling.hash_words(chars)
    for at in range(len(word)):
        for letter in "azß":
            changed = spelling.hash_words(spelling.characters([word[:at] + letter + word[at + 1 :]]))
            assert (whole + (np.uint64(ord(letter)) - chars[:, at]) * power[at] == changed).all()
