"""Benchmark passages in documents against a plain search, on small rows."""

from __future__ import annotations

import random
import re

from tallyflow.llm import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_contamination_matches_a_plain_search(spark):
    pick = random.Random(8)
    few = ["the", "Of", "Élan", "7", "été"]
    line = lambda n, pool: " ".join(pick.choice(pool) for _ in range(n))
    many = [f"word{i}" for i in range(500)]
    items = [None, "", "...", "unique-Phrase", "Of the", line(10, few), line(9, many), line(40, many), line(30, few + many), line(12, few)]
    items += [items[7], f"{items[7]} more"]
    docs = [None, "", "!", "the", "of the unique, phrase", line(3000, few), " ".join(words(items[7])[3:13]), " ".join(words(items[7])[3:12])]
    for i in range(40):
        passage = pick.choice(items[5:])
        cut = pick.randint(0, 8)
        docs.append(f"{line(pick.randint(0, 90), many)}\n{'; '.join(passage.split()[cut:]).upper()}. {line(pick.randint(0, 9), few + many)}")
    docs += [docs[-1], items[8] * 2]

    windows: dict[tuple, set] = {}
    for i, item in enumerate(items):
        own = words(item)
        for start in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[start : start + 10]), set()).add(str(i))
    expected = {}
    for i, doc in enumerate(docs):
        own, hit, ids = words(doc), set(), set()
        for size in range(1, 11):
            for start in range(len(own) - size + 1):
                if found := windows.get(tuple(own[start : start + size])):
                    hit.update(range(start, start + size))
                    ids |= found
        expected[i] = (len(own), len(hit), sorted(ids))

    documents = spark.createDataFrame([(t, i, "clash", 1) for i, t in enumerate(docs)], "text string, doc_id long, window string, code int").repartition(5)
    benchmark = spark.createDataFrame([(t, i, "clash") for i, t in enumerate(items)], "text string, item_id int, words string")
    found = contamination.contamination(spark, documents, benchmark)
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == expected
    assert expected[6][1] == 10 and expected[4][1] >= 2
    assert [tuple(r) for r in contamination.contamination(spark, documents.filter("doc_id = 5"), benchmark.limit(0)).collect()] == [(5, 3000, 0, [])]
    assert contamination.contamination(spark, documents.limit(0), benchmark).count() == 0
