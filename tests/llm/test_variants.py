"""Spelling variants against plain comparison of all pairs, on small vocabularies."""

from __future__ import annotations

import random

from tallyflow.llm import variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words() -> dict[str, int]:
    """Random words over few letters, so that many are near, and some very long ones."""
    pick = random.Random(4)
    words = {"".join(pick.choice("abé") for _ in range(pick.randint(1, 9))): pick.choice([1, 2, 2, 9, 30, 500]) for _ in range(900)}
    long = "ab" * 900
    return words | {long: 3, long[1:]: 40, long[:700] + "c" + long[700:]: 2, long[:-1] + "c": 40, "😀lonely": 5}


def test_links_are_the_same_in_pieces_of_any_size(spark, monkeypatch):
    words = made_up_words()
    lists = variants.sorted_lists(spark.createDataFrame(list(words.items()), "word string, n long")).toArrow()
    expected = sorted((w, v, words[v]) for w in words for v in words if abs(len(v) - len(w)) < 2 and one_edit(v, w))
    for few, looked_up, gathered in ((4, 10_000, 100_000), (1, 7, 50)):
        for name, value in (("FEW", few), ("LOOKED_UP", looked_up), ("GATHERED", gathered)):
            monkeypatch.setattr(variants, name, value)
        links = [link for found in variants._links(iter(lists.to_batches(max_chunksize=30))) for link in zip(*(c.to_pylist() for c in found.columns))]
        assert sorted(links) == expected


def test_variants_match_brute_force(spark):
    words = made_up_words()
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[word]:
            form[word] = best
    expected = {}
    for word in words:
        root = word
        while root in form:
            root = form[root]
        expected[word] = (form.get(word), root, words[word], len(near[word]), words.get(form.get(word)))
    rows = spark.createDataFrame([(n, w, "clash") for w, n in words.items()], "n long, word string, near string")
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in variants.spelling_variants(spark, rows).collect()} == expected
    assert any(form.get(f) for f in form.values())


def test_vocabulary_of_odd_texts(spark):
    texts = [None, "", "Kitchen kitchen, KITCHEN2kitchen", "Éclairs éclairs éclairs short", "x" * 100_000, "garden_gardens\x00gardens"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {r.word: r.n for r in variants.vocabulary(docs).collect()} == {"kitchen": 4, "éclairs": 2, "gardens": 2}
    assert variants.spelling_variants(spark, variants.vocabulary(docs.limit(0))).count() == 0
