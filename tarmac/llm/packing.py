"""Packing documents into fixed-length token sequences by lexical retrieval.

Documents are dealt into shards by content: a tree of two-way splits, learned on a
sample of the documents, keeps those that share rare tokens together. Only a
group of documents that no split tells apart, such as copies, is dealt at random
when it is too large for a shard. Each shard holds a BM25 inverted index over the
token ids of its documents, with the rarity of tokens counted over all documents.
A seed document opens a sequence and queries the index; its nearest unused
neighbours fill the window in order of score. The one that no longer fits is cut, and its rest opens the next sequence,
so only the last sequence of a shard is short. Documents longer than a window
first fill windows of their own.

Every id of every document lies in exactly one piece. Null and empty texts are
one end token. Repeated rows are packed like others, each on its own.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import words as W
from tarmac.llm.tables import stored

LENGTH = 4096
END = 2
BYTES_PER_SHARD = 12 << 20
K1, B = 1.2, 0.75
DIMENSIONS = 128            # of the vectors that place a document by its content
SAMPLES_PER_SHARD = 128     # documents that the splits are learned on
MOST_SAMPLES = 200_000      # as many as the driver holds in 100 MB

PIECES = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class WordTokenizer:
    """Token ids of texts, encoding each distinct word once.

    Exact for tokenizers whose tokens never span white space. Words of plain
    Latin letters go straight to the tokenizer's model, with the same lower-casing
    and byte letters as its own normaliser gives; any other word is encoded whole.
    """

    CACHE = 600_000
    _LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"
    _MARKS = r"!-&(-/:;=-@\[-^`{-~"     # ASCII punctuation that starts neither a contraction nor a special token

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.simple = re.compile(f"([{self._LETTERS}]+)([{self._MARKS}]*)").fullmatch
        letters = [c for c in map(chr, range(256)) if re.match(f"[{self._LETTERS}]", c) and c == c.lower()]
        marks = [chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "_"]
        self.bytes = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters + marks}
        self.cache: dict[str, bytes] = {}
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.code = "H" if self.kind is np.uint16 else "I"

    def _part(self, text: str) -> bytes:
        found = self.cache.get(text)
        if found is None:
            found = array(self.code, [t.id for t in self.tokenizer.model.tokenize(text.translate(self.bytes))]).tobytes()
            if len(self.cache) >= self.CACHE:
                self.cache.clear()
            self.cache[text] = found
        return found

    def _word(self, word: str) -> bytes:
        match = self.simple(word)
        if match:
            ids = self._part(match[1].lower())
            return ids + self._part(match[2]) if match[2] else ids
        return array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        codes, vocabulary, starts = W.split(texts)
        known = self.cache.get  # a part that stands alone is a word
        ids = [known(w) or self._word(w) for w in vocabulary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // np.dtype(self.kind).itemsize
        flat = np.frombuffer(b"".join(ids), self.kind)
        begins = np.cumsum(sizes) - sizes
        taken = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(taken)])
        every = flat[np.repeat(begins[codes] - ends[:-1], taken) + np.arange(ends[-1])]
        return [every[ends[a] : ends[b]] for a, b in zip(starts[:-1], starts[1:])]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, with the words it has met, for all tasks of a worker process."""
    return WordTokenizer(path)


def _rarity(held: np.ndarray, docs: int) -> np.ndarray:
    """Weight of tokens that ``held`` of all documents have."""
    return np.log1p((docs - held + 0.5) / (held + 0.5))


class _Index:
    """BM25 inverted lists over the token ids of one shard's documents.

    ``rarity`` has the weight of every token id; by default it is counted over these documents.
    """

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray | None = None):
        sizes = np.array([len(d) for d in docs], dtype=np.int64)
        doc = np.repeat(np.arange(len(docs)), sizes)
        pairs, counts = np.unique((np.concatenate(docs).astype(np.int64) << 32) | doc, return_counts=True)
        term, self.doc = pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int64)
        self.terms, first, held = np.unique(term, return_index=True, return_counts=True)
        rare = _rarity(held, len(docs)) if rarity is None else rarity[self.terms]
        usual = counts + K1 * (1 - B + B * sizes[self.doc] / max(1.0, sizes.mean()))
        self.weight = np.repeat(rare, held) * counts * (K1 + 1) / usual
        self.first, self.last, self.n = first, first + held, len(docs)
        # Lists that hold a good part of the shard are kept as rows of a matrix, which add up faster.
        common = np.flatnonzero(held * 8 > len(docs))
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), len(docs)), dtype=np.float32)
        own = np.repeat(self.row, held)
        self.matrix[own[own >= 0], self.doc[own >= 0]] = self.weight[own >= 0]

    def scores(self, ids: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.terms, np.unique(ids))
        row = self.row[at]
        total = self.matrix[row[row >= 0]].sum(axis=0, dtype=np.float64)
        spans = [slice(a, b) for a, b in zip(self.first[at[row < 0]], self.last[at[row < 0]])]
        if spans:
            total += np.bincount(np.concatenate([self.doc[s] for s in spans]),
                                 np.concatenate([self.weight[s] for s in spans]), self.n)
        return total


def _pack_shard(docs: list[np.ndarray], length: int, rarity: np.ndarray | None = None):
    """Pieces ``(document, start, length, sequence, offset)`` of all documents of a shard."""
    sequence = 0
    left = np.array([len(d) for d in docs], dtype=np.int64)  # ids not yet placed, from the end
    for i in np.flatnonzero(left >= length):
        while left[i] >= length:
            yield i, len(docs[i]) - left[i], length, sequence, 0
            left[i] -= length
            sequence += 1
    index = _Index(docs, rarity)
    order, at, seed = np.argsort(-left, kind="stable"), 0, None
    while True:
        if seed is None:
            while at < len(order) and not left[order[at]]:
                at += 1
            if at == len(order):
                return
            seed = order[at]
        yield seed, len(docs[seed]) - left[seed], left[seed], sequence, 0
        filled, left[seed] = left[seed], 0
        unused = np.flatnonzero(left)
        score = index.scores(docs[seed])[unused]
        seed = None
        # Documents taken from the best on; only as many as can fit are put in order.
        near = unused[np.lexsort((unused, -score))]
        for i in near:
            if filled == length:
                break
            size = min(left[i], length - filled)
            yield i, len(docs[i]) - left[i], size, sequence, filled
            filled += size
            left[i] -= size
            if left[i]:
                seed = i
        sequence += 1


class _Places:
    """Vectors of documents such that those which share rare tokens point the same way."""

    def __init__(self, rarity: np.ndarray):
        random = np.random.default_rng(7)
        self.axes = random.standard_normal((len(rarity), DIMENSIONS), dtype=np.float32) * rarity[:, None].astype(np.float32)

    def __call__(self, docs: list[np.ndarray]) -> np.ndarray:
        found = np.zeros((len(docs), DIMENSIONS), dtype=np.float32)
        for i, ids in enumerate(docs):
            terms, counts = np.unique(ids, return_counts=True)
            found[i] = (counts / (counts + K1)).astype(np.float32) @ self.axes[terms]
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def _split(vectors: np.ndarray) -> tuple[np.ndarray, float] | None:
    """A direction and threshold that part the vectors into two groups; None if they are all alike."""
    centred = vectors - vectors.mean(axis=0)
    if np.abs(centred).max() < 1e-4:
        return None
    axis = centred[np.argmax(np.abs(centred).sum(axis=1))]
    for _ in range(10):  # towards the direction of the largest spread
        axis = centred.T @ (centred @ axis)
        axis /= max(np.linalg.norm(axis), 1e-30)
    along = vectors @ axis
    best = axis, float(np.median(along))
    if not 0 < (along > best[1]).sum() < len(along):
        best = axis, float(along.mean())
    upper = along > best[1]
    for _ in range(10):  # two means, as long as neither group gets tiny
        if not len(upper) // 20 < upper.sum() < len(upper) - len(upper) // 20:
            break
        one, two = vectors[~upper].mean(axis=0), vectors[upper].mean(axis=0)
        best = two - one, float((two @ two - one @ one) / 2)
        upper = vectors @ best[0] > best[1]
    upper = vectors @ best[0] > best[1]
    return best if 0 < upper.sum() < len(upper) else None


class _Tree:
    """Splits that lead each vector to a leaf, and the shards of each leaf.

    Neighbouring leaves share a shard while they fit; a leaf that is larger than ``room`` has several.
    """

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, room: float):
        axes, cuts, after, first, parts = [], [], [], [], []
        self.shards, used = 0, room
        waiting = [(np.arange(len(sizes)), None)]
        while waiting:
            own, came = waiting.pop()
            size = sizes[own].sum()
            split = _split(vectors[own]) if size > room and len(own) > 1 else None
            if split:
                at = len(axes)
                axes.append(split[0])
                cuts.append(split[1])
                after.append([0, 0])
                upper = vectors[own] @ split[0] > split[1]
                waiting += [(own[upper], (at, 1)), (own[~upper], (at, 0))]
            else:
                at, n = ~len(first), max(1, round(size / room))
                if used + size > room:
                    self.shards, used = self.shards + n, 0
                first.append(self.shards - n)
                parts.append(n)
                used += size
            if came:
                after[came[0]][came[1]] = at
        self.axes, self.cuts = np.array(axes, dtype=np.float32).reshape(-1, DIMENSIONS), np.array(cuts, dtype=np.float32)
        self.after, self.first, self.parts = np.array(after).reshape(-1, 2), np.array(first), np.array(parts)

    def shard(self, vectors: np.ndarray, random: np.random.Generator) -> np.ndarray:
        at = np.full(len(vectors), 0 if len(self.axes) else -1)
        while (on := np.flatnonzero(at >= 0)).size:
            node = at[on]
            upper = np.einsum("ij,ij->i", vectors[on], self.axes[node]) > self.cuts[node]
            at[on] = self.after[node, upper.astype(int)]
        return self.first[~at] + random.integers(0, self.parts[~at])


def _settled(ids: list[np.ndarray], rows: pa.Array) -> list[int]:
    """An order of documents that follows their content alone; rows are compared only where ids are equal."""
    sums = [zlib.crc32(x) for x in ids]
    copies = Counter(sums)
    return sorted(range(len(ids)), key=lambda i: (sums[i], repr(rows[i].as_py()) if copies[sums[i]] > 1 else ""))


def _ids(batch: pa.RecordBatch, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in batch.column("ids").to_pylist()]


def _count_rarity(encoded: DataFrame, kind: type, vocabulary: int, docs: int) -> np.ndarray:
    """The rarity of every token id over all documents."""
    def count(batches):
        held = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for ids in _ids(batch, kind):
                held[np.unique(ids)] += 1
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "held"])

    held = np.zeros(vocabulary, dtype=np.int64)
    for row in encoded.select("ids").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect():
        held[row.term] = row.held
    return _rarity(held, docs)


def _learn_tree(encoded: DataFrame, kind: type, rarity: np.ndarray, docs: int, shards: int) -> _Tree:
    """Splits of the documents into about ``shards`` groups of equal size."""
    def place(batches):
        places = _Places(rarity)
        for batch in batches:
            ids = _ids(batch, kind)
            yield pa.RecordBatch.from_arrays([pa.array([len(x) for x in ids], pa.int64()),
                                              pa.array([v.tobytes() for v in places(ids)], pa.binary())], ["size", "vector"])

    share = min(SAMPLES_PER_SHARD * shards, MOST_SAMPLES) / docs
    found = encoded.where(F.rand(7) < share).select("ids").mapInArrow(place, "size long, vector binary").toArrow()
    sizes = found.column("size").to_numpy()
    vectors = np.frombuffer(b"".join(found.column("vector").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    return _Tree(vectors, sizes, sizes.sum() / shards)


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, text: str = "text",
         carry: list[str] | None = None) -> DataFrame:
    """``row`` and one piece of it per output row: where it lies in the document and in its sequence.

    ``tokenizer`` is the path of a tokenizer file that executors can read, and
    ``carry`` names the input columns that ``row`` holds (all by default).
    """
    rows = docs.select(F.struct(*(carry or ["*"])).alias("row"), F.col(text).cast("string").alias("text"))
    size, count = rows.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    shards = (size or 0) // BYTES_PER_SHARD + 1
    own = WordTokenizer(tokenizer)
    kind, vocabulary = own.kind, max(own.tokenizer.get_vocab_size(), END + 1)

    def tokens(batches):
        encode = word_tokenizer(tokenizer)
        for part in W.slices(batches):
            ids = [np.append(x, END).astype(kind).tobytes() for x in encode(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(ids, pa.binary())], ["row", "ids"])

    encoded, rarity = rows.mapInArrow(tokens, rows.select("row", F.lit(b"").alias("ids")).schema), None
    if shards == 1:
        placed = encoded.repartition(1)
    else:
        encoded = stored(encoded, "token_ids")
        rarity = _count_rarity(encoded, kind, vocabulary, count)
        tree = _learn_tree(encoded, kind, rarity, count, shards)

        def place(batches):
            places, random = _Places(rarity), np.random.default_rng(TaskContext.get().partitionId())
            for batch in batches:
                shard = tree.shard(places(_ids(batch, kind)), random)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int32())], ["row", "ids", "shard"])

        placed = encoded.mapInArrow(place, encoded.withColumn("shard", F.lit(0)).schema).repartitionById(
            tree.shards, F.col("shard")).select("row", "ids")

    def run(batches):
        ids, held = [], []
        for part in batches:
            held.append(part.column("row"))
            ids += _ids(part, kind)
        if not ids:
            return
        kept = pa.concat_arrays(held)
        # Rows come in any order. A task that is repeated after a lost executor must cut the same pieces.
        order = _settled(ids, kept)
        ids, kept = [ids[i] for i in order], kept.take(pa.array(order))
        pieces = np.array(list(_pack_shard(ids, length, rarity)), dtype=np.int64)
        first = TaskContext.get().partitionId() << 32
        for at in range(0, len(pieces), 10_000):
            doc, start, size, sequence, offset = pieces[at : at + 10_000].T
            sums = [zlib.crc32(ids[d][s : s + n].astype("<u4").tobytes()) for d, s, n in zip(doc, start, size)]
            yield pa.RecordBatch.from_arrays(
                [kept.take(pa.array(doc)), pa.array(start), pa.array(size), pa.array(sums, pa.int64()),
                 pa.array([len(ids[d]) for d in doc], pa.int64()), pa.array(sequence + first), pa.array(offset)],
                ["row", *PIECES])

    return placed.mapInArrow(run, rows.select("row", *(F.lit(0).cast("long").alias(c) for c in PIECES)).schema)
