"""Text operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import lines, mixing, neardup, quality, repeats, tokens, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, n_words int, key string, copies string"


def made_up_texts() -> list[str | None]:
    """Random texts over few words, so that passages and lines repeat by chance and by copy."""
    pick = random.Random(5)
    words = [f"wörd{i}" for i in range(12)] + ["$$$", "the"]
    line = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage, common = line(45), line(9)
    texts: list[str | None] = [None, "", " \n\t", "one", "a\x0bb\x1cc", line(6000)]
    for i in range(60):
        parts = [line(pick.randint(1, 60)) for _ in range(pick.randint(1, 4))]
        if i % 3 == 0:
            parts.insert(1, passage[i:])
        if i % 4 == 0:
            parts.append(f" {common.upper() if i % 8 else common}\t")
        texts.append("\n".join(parts))
    near = [w for w in texts[-1].split()] + [str(i) for i in range(200)]
    texts += [texts[10], texts[10], " ".join(near), " ".join(near[:-3]), " ".join(near).replace("77", "seventy")]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, 0, "clash", "clash") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_repeats_match_brute_force(spark, docs, empty):
    seen, expected = set(), {}
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if window in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(spark, docs).collect()}
    assert found == expected
    assert any(removed for _, removed, _ in expected.values())
    assert repeats.without_repeats(spark, empty).count() == 0


def test_common_phrase_is_dealt_in_small_groups(spark, monkeypatch):
    # one phrase in all texts, with other words around it; it is too short to be a repeat
    phrase = " ".join(f"common{i}" for i in range(19))
    texts = [" ".join([*(f"a{i}x{j}" for j in range(30)), phrase, *(f"b{i // 2}x{j}" for j in range(30))]) for i in range(60)]
    subtrees = repeats._subtrees

    def watched(batches):
        batches = list(batches)
        keys = Counter(key for batch in batches for key in batch.column(0).to_pylist())
        assert max(keys.values(), default=0) <= 10
        yield from subtrees(iter(batches))

    monkeypatch.setattr(repeats, "GROUP", 10)
    monkeypatch.setattr(repeats, "_subtrees", watched)
    rows = repeats.without_repeats(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    # every second text repeats the phrase and what follows it
    assert {r.doc_id: r.n_removed for r in rows} == {i: 49 * (i % 2) for i in range(60)}


def test_repeats_match_brute_force_by_whole_windows(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", 2)
    test_repeats_match_brute_force(spark, docs, empty)


def test_lines_match_brute_force(spark, docs, empty):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in enumerate(made_up_texts()):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    keeper = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    expected = {i: [x for x in (t or "").split("\n") if keeper.get(key(x), i) == i] for i, t in enumerate(made_up_texts())}
    kept = lines.without_common_lines(spark, docs)
    assert {r.doc_id: r.kept_lines for r in kept.collect()} == expected
    assert keeper and set(docs.columns) < set(kept.columns)
    assert lines.without_common_lines(spark, empty).count() == 0


def test_quality_counts_match_brute_force(docs, empty):
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        covered = {j + k for j in range(len(words) - 7) if windows[tuple(words[j : j + 8])] > 1 for k in range(8)}
        filled = [line for line in text.split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(filled) - len(set(filled)))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality.judge(empty).count() == 0


def test_groups_match_brute_force(spark, docs, empty):
    shingles = []
    for text in made_up_texts():
        words = WORD.findall(text or "")
        shingles.append({tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))})
    group = list(range(len(shingles)))
    for i, a in enumerate(shingles):
        for j in range(i):
            if len(a & shingles[j]) >= 0.8 * len(a | shingles[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.class_id for r in neardup.near_duplicates(spark, docs).collect()}
    assert found == dict(enumerate(group))
    assert len(set(group)) < len(group) - 3
    assert neardup.near_duplicates(spark, empty).count() == 0


@pytest.mark.parametrize("room", [1, 2_000, 50_000_000])
def test_chain_of_similar_texts_stays_linked_in_a_bucket_of_any_size(monkeypatch, room):
    monkeypatch.setattr(neardup, "BUCKET_BYTES", room)
    # each text is similar to the next one only
    texts = pa.array([" ".join(f"w{j}" for j in range(30 * i, 30 * i + 300)) for i in range(12)])
    ids = pa.array(range(12), pa.int64())
    (signed,) = neardup._signed(iter([pa.RecordBatch.from_arrays([ids, texts], ["doc_id", "text"])]))
    bucket = pa.array([7] * 12, pa.int64())
    for columns in ([bucket, ids, signed.column("sketch")], [bucket, ids, signed.column("sketch"), texts]):
        batch = pa.RecordBatch.from_arrays(columns, ["bucket", "doc_id", "sketch", "text"][: len(columns)])
        links = [link for found in neardup._links(iter([batch])) for link in zip(*(c.to_pylist() for c in found.columns))]
        assert sorted(links) == [(i, 0) for i in range(1, 12)]


def test_mix_meets_targets_and_repeats(spark, docs, empty):
    rows = mixing.mix(spark, docs).collect()
    sizes = {i: len(WORD.findall(text or "")) for i, text in enumerate(made_up_texts())}
    assert {r.doc_id: r.size for r in rows} == sizes
    assert all(0 <= r.copies <= 2 and r.taken == r.copies * r.size for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for group in by_source.values():
        assert group[0].target <= 2 * group[0].source_size + 1e-6
        assert abs(sum(r.taken for r in group) - group[0].target) < 0.05 * group[0].target
    again = {r.doc_id: r.copies for r in mixing.mix(spark, docs.repartition(2)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}
    assert mixing.mix(spark, empty).count() == 0


def test_balance_with_unequal_priors(spark):
    priors = spark.createDataFrame([("a", 0.5, 100), ("a", 1.5, 100), ("b", 1.0, 10)], "source string, prior double, size long")
    targets = spark.createDataFrame([("a", 320.0), ("b", 5.0)], "source string, target double")
    tilts = {r.source: r.tilt for r in mixing.balance(spark, priors, targets).collect()}
    rate = lambda source, prior: min(2.0, prior * 2.718281828459045 ** tilts[source])
    assert 100 * rate("a", 0.5) + 100 * rate("a", 1.5) == pytest.approx(320, rel=1e-4)
    assert 10 * rate("b", 1.0) == pytest.approx(5, rel=1e-4)


def test_tokens_equal_the_tokenizers_library(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    reference = Tokenizer.from_file(path)
    odd = ["Hello, World's <|endoftext|>x", "ΣΑΣ ΟΔΟΣ", "İstanbul ǅ ß ﬁ é", "ab" * 3001 + " 'LL don'T", "漢字 한국어 😀 १२३ Ⅷ ²", "\x00\x1c\x85 x", "a\u1c89b \u088fc \U000323b0d"]
    rows = spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id long, text string").union(docs.select("doc_id", "text"))
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    for row in tokens.encode_texts(spark, rows, path).collect():
        ids = reference.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
    assert tokens.encode_texts(spark, empty, path).count() == 0


def test_accented_text_is_encoded_about_as_fast_as_plain_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY), encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())

    def seconds(text: str) -> float:
        encoder.encode(text[:100])
        start = time.process_time()
        encoder.encode(text)
        return time.process_time() - start

    plain, accented = seconds("a cafe by the river " * 20_000), seconds("a café by the river " * 20_000)
    assert accented < 10 * plain


def test_words_are_merged_alike_with_and_without_a_tree(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    pick = random.Random(5)
    words = ["".join(pick.choices("aaabeinrst", k=pick.randint(1, 70))) for _ in range(300)]
    encoder = tokens.WordEncoder(definition)
    scanned = [encoder.encode(word) for word in words]
    monkeypatch.setattr(tokens, "SHORT", 1)
    encoder.known.clear()
    assert scanned == [encoder.encode(word) for word in words]


def test_toxicity_on_held_out_texts(spark, empty):
    # made up for the test: "grumbolt" stands for an insult
    pick = random.Random(3)
    words = ["river", "stone", "garden", "letter", "window", "copper", "orange", "summer"]
    rows = []
    for i in range(400):
        text = [pick.choice(words) for _ in range(pick.randint(3, 80))]
        if i % 5 == 0:
            text.insert(pick.randrange(len(text)), f"grumbolt{pick.choice(['', 's', 'ish'])}")
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(toxicity.labelled_sample(labelled, labelled.select("doc_id", "toxic")))
    scored = labelled.filter(toxicity.held_out(F.col("doc_id"))).withColumn("score", toxicity.toxicity_score(spark, model, F.col("text"))).collect()
    assert len(scored) > 80 and all((r.score >= 0.7) == bool(r.toxic) for r in scored)
    nothing = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.toxicity_score(spark, model, F.col("text")).alias("s"))
    assert all(r.s < 0.5 for r in nothing.collect())
    untrained = toxicity.train_toxicity(empty.select("text", F.lit(None).cast("int").alias("toxic")))
    assert labelled.limit(3).select(toxicity.toxicity_score(spark, untrained, F.col("text")).alias("s")).filter("s > 0.1").isEmpty()
