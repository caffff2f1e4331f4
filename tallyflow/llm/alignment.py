"""Aligning the tokens of two tokenizers, with corpus-wide counts of linked ids.

Two tokens are linked where their bytes in a text end together. The shorter
of two linked tokens is then an ending of the longer, so the vocabularies
alone tell which pairs of ids can ever be linked: a few hundred thousand,
however large the corpus. A minimal perfect hash gives each of them a place.

1. The texts are encoded once. Each task counts its links in one dense
   vector, indexed by the hash, and the vectors are summed in a tree.
2. A second pass aligns the documents again and looks its links up.

Every lookup is verified against the key stored at its place.
"""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from tallyflow.llm.common import slices, whole_text, written
from tallyflow.llm.tokens import byte_letters
from tallyflow.llm.words import scramble
from tallyflow.sources.tables import load

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Most vectors that are added up in one place.
BRANCHES = 16
SLICE = 1_000_000
# Ids are kept in two bytes each, which both vocabularies fit.
ID = np.dtype("<u2")
# How byte-level BPE splits a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PairHash:
    """A minimal perfect hash of distinct 64-bit keys.

    Each level has twice as many places as keys are left. A key that is alone
    in its place stays there; the others go on to the next level. Places in
    use are numbered through, so n keys get the numbers 0 to n - 1.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros(len(keys), np.uint64)
        used = 0
        while len(keys):
            place = self._place(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            number = np.where(alone, used + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append(number)
            settled = alone[place]
            self.keys[number[place[settled]]] = keys[settled]
            used += int(settled.sum())
            keys = keys[~settled]

    @staticmethod
    def _place(keys: np.ndarray, level: int, places: int) -> np.ndarray:
        return (scramble(keys, level) % np.uint64(places)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. Raises KeyError if the hash doesn't hold them all."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            number = numbers[self._place(keys[left], level, len(numbers))]
            found[left] = number
            left = left[number < 0]
        if len(left) or not np.array_equal(self.keys[found], keys):
            raise KeyError("pairs that the hash was not built for")
        return found


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), with the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.b = SentencePieceProcessor(model_proto=pieces)
        spec = json.loads(byte_level)
        vocab, special = spec["model"]["vocab"], {token["id"] for token in spec["added_tokens"]}
        values = {letter: value for value, letter in enumerate(byte_letters())}
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.a_bytes[i] = bytes(map(values.__getitem__, token))
        # ids of this vocabulary follow the order of its merges; names of special tokens in a text are ordinary text
        ranks = {token: i for i, token in enumerate(self.a_bytes) if i not in special}
        self.a = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        if max(len(self.a_sizes), len(self.b_sizes)) > np.iinfo(ID).max + 1:
            raise ValueError("vocabularies may have 65,536 tokens at most")

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: bytes) -> tuple[list[int], list[int]]:
        """Ids of a text by both, or none if B changes the text. A reads a space in front, which B adds."""
        if not text:
            return [], []
        plain = text.decode("utf-8", "replace")
        b = self.b.encode(plain)
        if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text:
            return [], []
        return self.a.encode_ordinary(" " + plain), b

    def possible_links(self) -> np.ndarray:
        """Keys of all pairs of ids of which one token is an ending of the other."""
        ids = [defaultdict(list), defaultdict(list)]
        for own, tokens in zip(ids, (self.a_bytes, self.b_bytes)):
            for i, token in enumerate(tokens):
                own[token].append(i)
        pairs = set()
        for token, a in ids[0].items():
            pairs.update((i, j) for start in range(len(token)) for j in ids[1].get(token[start:], ()) for i in a)
        for token, b in ids[1].items():
            pairs.update((i, j) for start in range(len(token)) for i in ids[0].get(token[start:], ()) for j in b)
        a, b = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        return link_keys(a, b)


def link_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


@lru_cache(maxsize=1)
def tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


class Aligned:
    """Tokens of a batch of documents, cut where an A and a B token end together.

    ``a`` and ``b`` hold all ids; ``a_last`` and ``b_last`` the places of the
    tokens that end each group, which are linked.
    """

    def __init__(self, batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.b = (np.frombuffer(b"".join(batch.column(name).to_pylist()), ID).astype(np.int64) for name in ("a", "b"))
        # all documents end together in both, so one running sum serves the batch
        ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        at = np.searchsorted(ends[1], ends[0])
        self.a_last = np.flatnonzero(ends[1][at] == ends[0])
        self.b_last = at[self.a_last]
        self.links = link_keys(self.a[self.a_last], self.b[self.b_last])
        self.a_counts, self.b_counts = (pc.binary_length(batch.column(name)).to_numpy() // ID.itemsize for name in ("a", "b"))
        # where each document's groups begin
        self.firsts = np.searchsorted(self.a_last, np.concatenate([[0], np.cumsum(self.a_counts)]))

    def texts(self, labels: np.ndarray) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``. ``labels`` has every id with a comma, a bar and a semicolon."""
        kind = len(labels) // 3
        a_group, b_group = np.searchsorted(self.a_last, np.arange(len(self.a))), np.searchsorted(self.b_last, np.arange(len(self.b)))
        merged = np.empty(len(self.a) + len(self.b), np.int64)
        a_at = np.arange(len(self.a)) + np.concatenate([[0], self.b_last + 1])[a_group]
        b_at = np.arange(len(self.b)) + self.a_last[b_group] + 1
        merged[a_at], merged[b_at] = self.a, self.b
        merged[a_at[self.a_last]] += kind
        merged[b_at[self.b_last]] += 2 * kind
        parts = labels[merged].tolist()
        bounds = np.concatenate([[0], np.cumsum(self.a_counts + self.b_counts)]).tolist()
        return ["".join(parts[start:end])[:-1] for start, end in zip(bounds, bounds[1:])]


def align(spark: SparkSession, docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Tokens of every whole text by two tokenizers, cut into groups that end together.

    ``byte_vocabulary`` and ``piece_model`` are paths of a byte-level BPE
    tokenizer (A) and a SentencePiece model (B), read once by the driver.

    Returns doc_id, n_a and n_b (tokens), n_links (each group ends with one
    link), n_best (links whose ids are linked as often in the corpus as the B
    id ever is with any A id), count_sum (how often the ids of its links are
    linked in the corpus, added up) and ``groups``, such as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that a tokenizer
    changes, have no tokens: zeros and empty ``groups``.
    """
    with open(byte_vocabulary, encoding="utf-8") as names, open(piece_model, "rb") as pieces:
        files = names.read(), pieces.read()
    shared = spark.sparkContext.broadcast(files)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*shared.value)
        for batch in slices(batches, 1, SLICE):
            ids = [both.encode(text) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            packed = [pa.array([np.array(x, ID).tobytes() for x in column], pa.binary()) for column in zip(*ids)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed], ["doc_id", "a", "b"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", whole_text().alias("text")).mapInArrow(encode, f"doc_id {id_type}, a binary, b binary")
    encoded = written(spark, encoded, "alignment-tokens")

    both = tokenizers(*files)
    a_sizes, b_sizes = both.a_sizes, both.b_sizes
    places = PairHash(both.possible_links())
    hashed = spark.sparkContext.broadcast((places, a_sizes, b_sizes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, *sizes = hashed.value
        total = np.zeros(len(places.keys), np.int64)
        for batch in slices(batches, 1, SLICE):
            total += np.bincount(places.find(Aligned(batch, *sizes).links), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    vectors = encoded.mapInArrow(count, "counts binary").rdd.map(lambda row: np.frombuffer(row.counts, np.int64))
    depth = max(2, math.ceil(math.log(max(1, vectors.getNumPartitions()), BRANCHES)))
    counts = vectors.treeAggregate(np.zeros(len(places.keys), np.int64), np.add, np.add, depth)
    highest = np.zeros(len(b_sizes), np.int64)
    b_ids = (places.keys & np.uint64(2**32 - 1)).astype(np.int64)
    np.maximum.at(highest, b_ids, counts)
    summed = spark.sparkContext.broadcast((counts, counts == highest[b_ids]))

    columns = ["doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, *sizes = hashed.value
        counts, best = summed.value
        labels = np.array([f"{i}{end}" for end in ",|;" for i in range(max(map(len, sizes)))], object)
        for batch in slices(batches, 1, SLICE):
            aligned = Aligned(batch, *sizes)
            place = places.find(aligned.links)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[place], dtype=np.int64)])[aligned.firsts]) for x in (best, counts)]
            numbers = [aligned.a_counts, aligned.b_counts, np.diff(aligned.firsts), *sums]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in numbers), pa.array(aligned.texts(labels), pa.string())], columns)

    return encoded.mapInArrow(look_up, f"doc_id {id_type}, n_a long, n_b long, n_links long, n_best long, count_sum long, groups string")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every document by two tokenizers line up, with a digest of the groups.

    The vocabularies lie in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align(spark, load(spark, data_dir, "documents"), os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
