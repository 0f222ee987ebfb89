"""Spelling variants of made-up words, against a plain comparison of all pairs."""

import random

import pytest

from darna.llm import spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:n] + long[n + 1:] == short for n in range(len(long)))


def plain_variants(words: dict[str, int]) -> set[tuple]:
    """word, n, n_near, form, form_n, root of every word."""
    forms, out = {}, []
    for word, n in words.items():
        others = [o for o in words if near(word, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        out.append((word, n, len(others)))
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {(w, n, m, forms[w], words.get(forms[w]), root(w)) for w, n, m in out}


@pytest.mark.parametrize("frequent", [20, 300, 20_000])
def test_variants_match_a_plain_comparison(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling_variants, "FREQUENT", frequent)
    pick = random.Random(5)
    words = {start + "".join(pick.choices("abé", k=pick.randrange(3, 6))): pick.choice([5, 6, 30, 200, 1500]) for start in ("", "abc", "nation") for _ in range(250)}
    words |= {"x" * 40: 9, "x" * 41: 50, "aaaaaa": 7, "aaaaaaa": 40}
    words = {w: n for w, n in words.items() if len(w) >= 6}
    rows = [(w, n - 2, "old") for w, n in words.items()] + [(w, 2, "old") for w in words] + [("abc", 90, ""), ("abcabcx", 4, ""), (None, 9, "")]
    found = spelling_variants.group_variants(spark.createDataFrame(rows, "word string, n long, root string"))
    assert set(map(tuple, found.select("word", "n", "n_near", "form", "form_n", "root").collect())) == plain_variants(words)


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([("Éa ÉA x1y\ny", 1), (None, 2), ("", 3)], "text string, word int")
    assert dict(map(tuple, spelling_variants.count_words(docs).collect())) == {"Éa": 2, "x": 1, "y": 2}
    empty = spelling_variants.count_words(docs.where("false"))
    assert empty.count() == 0 and spelling_variants.group_variants(empty).count() == 0
