"""Spelling variants against comparing every two words; all words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hydrolens.llm import spelling
from hydrolens.llm.batches import ready


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(count: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 10 * count[w] else None
    out = []
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, count[w], len(near[w]), count[form[w]] if form[w] else None))
    return sorted(out)


def made_up_words(letters: str, n: int) -> dict[str, int]:
    pick = random.Random(len(letters))
    words = ["".join(pick.choices(letters, k=pick.choice([7, 7, 8, 9, 12]))) for _ in range(n)]
    for w in words[:n // 2]:
        at = pick.randrange(len(w))
        words += [w[:at] + w[at + 1:], w[:at] + pick.choice(letters) + w[at:], w[:at] + "é" + w[at + 1:], w + w[-1]]
    return {w: pick.choice([2, 3, 40, 500, 7000, 10**6]) for w in words if len(w) >= 7}


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "aàñz"])
def test_variants_match_comparing_all_words(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling, "SHARED", 3)
    monkeypatch.setattr(spelling, "SLICE", 20)
    words = made_up_words(letters, 120) | {"waterhouse" * 9: 3, "waterhouse" * 9 + "s": 80}
    rows = ready(spark).createDataFrame(list(words.items()), "word string, n long").withColumn("near", F.lit(1))
    assert sorted(map(tuple, spelling.variants(rows).collect())) == expected(words)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Reading WATERHOUSE reading-Waterhouse", None, "", "ÉCOLIERS écoliers Écoliers", "short x1y2z3 " * 900 + "hydrants×hydrants", "once-only"]
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]{7,}", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    docs = ready(spark).createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert dict(map(tuple, spelling.count_words(docs).collect())) == {w: n for w, n in want.items() if n > 1}


def test_no_words(spark):
    words = spelling.count_words(ready(spark).createDataFrame([(None,)], "text string"))
    assert spelling.variants(words).collect() == []
