"""Byte-pair encoding and decoding of whole texts.

The text is normalised and split into words as the vocabulary file says.
Short words are merged by scanning the ranks of their adjacent pairs. For
long ones a segment tree over these ranks finds each merge. The
tree's root names the leftmost pair of the lowest rank; a merge changes at
most three leaves, each repaired in logarithmic time, until no pair is left
that the vocabulary can merge. Long words therefore stay cheap.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase
from tokenizers.pre_tokenizers import Split

from tallyflow.llm.common import slices, whole_text
from tallyflow.sources.tables import load

VOCABULARY = "word_bpe_49k.json"
# Words of so many bytes or fewer are merged without a tree.
SHORT = 64


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def newer_characters() -> tuple[frozenset[str], dict[int, str]]:
    """Letters and digits that are newer than Python's Unicode version.

    The pattern module, the tokenizers library and Python follow different
    versions. The second value, a table for ``str.translate``, replaces the
    characters that the library takes for neither letter nor digit yet by
    U+FFFF, which is neither in any version.
    """
    newer = "".join(c for c in regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x80, 0x110000)))) if unicodedata.category(c) == "Cn")
    unknown = Split(Regex(r"[\p{L}\p{N}]"), "removed").pre_tokenize_str(newer)
    return frozenset(newer), {ord(c): "\uffff" for part, _ in unknown for c in part}


class WordEncoder:
    """Encodes and decodes text by one vocabulary (a tokenizer's JSON file).

    Covers word-level BPE: Unicode NFC, lower case, a split pattern, bytes as
    letters and a mark at the end of each word.
    """

    def __init__(self, definition: str, remembered: int = 200_000):
        spec = json.loads(definition)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.tokens = {i: token for token, i in vocab.items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: content for content, i in special.items()})
        self.special = {content: (i,) for content, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.vocab, self.end = vocab, model["end_of_word_suffix"] or ""
        self.letters = byte_letters()
        self.merges = {}
        self.merged = []
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.known: dict[str, tuple[int, ...]] = {}
        self.remembered = remembered

    def merge_short(self, symbols: list[int]) -> list[int]:
        """What :meth:`merge` does, faster for few symbols: each merge scans all pairs."""
        rank_of, none = self.merges.get, len(self.merged)
        ranks = [rank_of(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            symbols[at] = self.merged[rank]
            del symbols[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((symbols[at - 1], symbols[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((symbols[at], symbols[at + 1]), none)
        return symbols

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols, always the leftmost pair of lowest rank."""
        count = len(symbols)
        if count <= SHORT:
            return self.merge_short(symbols)
        width = 1 << (count - 1).bit_length()
        none = len(self.merged) * width
        merges, merged = self.merges, self.merged
        # a leaf holds rank * width + position, so the least leaf is the next merge
        tree = [none] * (2 * width)
        for i in range(count - 1):
            if (rank := merges.get((symbols[i], symbols[i + 1]))) is not None:
                tree[width + i] = rank * width + i
        for node in range(width - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            symbols[at], symbols[gone] = merged[rank], -1
            after[at] = following = after[gone]
            if following < count:
                before[following] = at
            for place in (gone, at, before[at]):
                if place < 0:
                    continue
                value = none
                if place != gone and after[place] < count:
                    rank = merges.get((symbols[place], symbols[after[place]]))
                    if rank is not None:
                        value = rank * width + place
                node = width + place
                if tree[node] == value:
                    continue
                tree[node] = value
                while node > 1:
                    left, right = tree[node], tree[node ^ 1]
                    node >>= 1
                    value = left if left < right else right
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [s for s in symbols if s >= 0]

    def encode_word(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            letters = [self.letters[b] for b in word.encode("utf-8", "surrogatepass")]
            letters[-1] += self.end
            ids = [self.vocab[x] for x in letters]
            found = tuple(self.merge(ids) if len(ids) > 1 else ids)
            if len(self.known) < self.remembered and len(word) < 100:
                self.known[word] = found
        return found

    def words(self, text: str) -> list[str]:
        if not text.isascii():
            newer, unknown = newer_characters()
            if not newer.isdisjoint(text):
                text = Lowercase().normalize_str(NFC().normalize_str(text))
                return [text[word.start() : word.end()] for word in self.word_pattern.finditer(text.translate(unknown))]
            # lower case goes letter by letter, so sigma has one form only
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.word_pattern.findall(text.lower())

    def encode_plain(self, text: str) -> list[int]:
        """Token ids of a text without special tokens."""
        known, encode_word = self.known.get, self.encode_word
        return list(chain.from_iterable([known(word) or encode_word(word) for word in self.words(text)]))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; names of special tokens count as those tokens."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return self.encode_plain(text)
        parts = (self.special[part] if part in self.special else self.encode_plain(part) for part in self.special_pattern.split(text))
        return list(chain.from_iterable(parts))

    def decode(self, ids: list[int]) -> str:
        """The tokens' own text, joined by spaces; unknown ids are left out."""
        return " ".join([self.tokens[i] for i in ids if i in self.tokens])


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    ``vocabulary`` is the path of a tokenizer's JSON file, read once by the
    driver and sent to the tasks (its size is fixed). Returns ``key``,
    ``token_ids`` (array of int) and ``decoded``. Null texts count as empty;
    an empty text has no tokens and decodes to empty text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in slices(batches, 1):
            ids = [encoder.encode(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array([encoder.decode(x) for x in ids], pa.string())],
                [key, "token_ids", "decoded"],
            )

    rows = docs.select(F.col(key), whole_text(text).alias("text"))
    return rows.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, token_ids array<int>, decoded string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document: their number and digests of ids and decoded text.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    return token_digests(encode_texts(spark, load(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


def token_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of encoded documents."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
