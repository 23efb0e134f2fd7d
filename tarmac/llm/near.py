"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

A document is the set of its runs of ``size`` consecutive lower-cased words. Its
signature has COORDINATES values, each made of several minwise hashes.
Documents with equal sets are one node. Nodes are posted under each of their
coordinate-value pairs; nodes that meet there are candidates, and pairs of at
least MIN_MATCHES equal coordinates are compared on their full sets.

Groups of near copies can be large, so pairs inside a group are not all formed.
Every node is first compared with one hub per posting list; after that only
nodes in different components can still add anything. Long lists are then cut
into blocks and compared a pair of blocks at a time.

A text with fewer words than ``size`` has its whole word sequence as its only
run. Texts without words, and nulls, are linked with nothing. Rows are told by
their id and text together, so rows with a null id and rows that share an id take
part like others. Repeated rows share a component.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import words as W
from tarmac.llm.graph import components
from tarmac.llm.tables import by_part, stored

COORDINATES = 40
HASHES_EACH = 5
# At similarity 0.8 a pair misses three or more coordinates' matches about once in 20,000 pairs.
MIN_MATCHES = 3
# A pair with that many equal coordinates has one among the first of these.
PREFIX = COORDINATES - MIN_MATCHES + 1
BLOCK = 512

_MULTIPLIERS = W.mix(np.arange(1, COORDINATES * HASHES_EACH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct run hashes of each text."""
    codes, vocabulary, starts = W.split(texts, lower=True)
    words = W.hashes(vocabulary)[codes]
    return [np.unique(W.grams(words[a:b], min(size, b - a))) if b > a else np.zeros(0, dtype=np.uint64)
            for a, b in zip(starts[:-1], starts[1:])]


def _node(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[None, at : at + 2048] * _MULTIPLIERS[:, None]).min(axis=1), out=least)
    folded = np.arange(COORDINATES, dtype=np.uint64)
    for i in range(HASHES_EACH):
        folded = W.mix(folded ^ least[i::HASHES_EACH])
    return folded.view(np.int64)


def _sketch(size: int):
    def run(batches):
        for part in W.slices(batches):
            sets = shingle_sets(part.column("text"), size)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("text_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_node(s) for s in sets], pa.int64()),
                pa.array([_signature(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "text_id", "n_shingles", "node", "signature"])
    return run


def _node_texts(size: int):
    def run(batches):
        for part in W.slices(batches):
            nodes = [_node(s) for s in shingle_sets(part.column("text"), size)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), part.column("text")], ["node", "text"])
    return run


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are alike enough."""
    def run(batches):
        for part in W.slices(batches, "text_a"):
            one, two = (shingle_sets(part.column(c), size) for c in ("text_a", "text_b"))
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, two)]
            fine = [100 * c >= percent * (len(x) + len(y) - c) for c, x, y in zip(common, one, two)]
            yield part.select(["a", "b"]).filter(pa.array(fine, pa.bool_()))

    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(run, "a long, b long"))


class _Block:
    """The rows of one posting list, or of two blocks of a long one (sides -1 and 1)."""

    def __init__(self, rows: pa.Table, percent: int):
        self.side, self.node, self.component, self.size = (
            rows.column(c).to_numpy().copy() for c in ("side", "node", "component", "n_shingles"))
        self.key, self.percent = rows.column("key")[0].as_py(), percent
        self.signature = rows.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)

    def partners(self, i: int) -> np.ndarray:
        """Rows in other components that may be alike and first meet row ``i`` in this list."""
        if self.side[i] > 0:
            return np.zeros(0, dtype=np.int64)
        other = np.flatnonzero((self.side > 0) if self.side[i] < 0 else np.arange(len(self.node)) > i)
        small, large = np.minimum(self.size[other], self.size[i]), np.maximum(self.size[other], self.size[i])
        other = other[(self.component[other] != self.component[i]) & (100 * small >= self.percent * large)]
        equal = self.signature[other] == self.signature[i]
        meets = self.signature[i][equal.argmax(axis=1)] == self.key if len(other) else np.zeros(0, dtype=bool)
        return other[meets & (equal.sum(axis=1) >= MIN_MATCHES)]


def _with_partner(percent: int):
    """Keep the rows that have a possible partner in their part."""
    def run(batches):
        for rows in by_part(batches):
            block, some = _Block(rows, percent), np.zeros(len(rows), dtype=bool)
            for i in range(len(rows)):
                found = block.partners(i)
                some[found] = True
                some[i] |= len(found) > 0
            if some.any():
                yield from rows.filter(pa.array(some)).combine_chunks().to_batches()
    return run


def _linked(size: int, percent: int):
    """Links between components, confirmed on full sets; one link joins two components within a part."""
    def run(batches):
        for rows in by_part(batches):
            block, found = _Block(rows, percent), []
            sets = shingle_sets(rows.column("text").combine_chunks(), size)
            ends = np.cumsum([len(s) for s in sets])
            known, ids = np.unique(np.concatenate(sets), return_inverse=True)
            ids = np.split(ids, ends[:-1])
            for i in range(len(rows)):
                partners = block.partners(i)
                if not len(partners):
                    continue
                held = np.zeros(len(known), dtype=np.int64)
                held[ids[i]] = 1
                for j in partners:
                    common = held[ids[j]].sum()
                    if (block.component[j] != block.component[i]
                            and 100 * common >= percent * (len(ids[i]) + len(ids[j]) - common)):
                        found.append((block.node[i], block.node[j]))
                        block.component[block.component == block.component[j]] = block.component[i]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])
    return run


def _links_across(postings: DataFrame, nodes: DataFrame, labels: DataFrame, texts: DataFrame,
                  size: int, percent: int) -> DataFrame:
    """Confirmed links between components, found in the posting lists that more than one of them shares."""
    member = postings.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lists = member.groupBy("key").agg(F.count("*").alias("rows"), F.min("component").alias("low"),
                                      F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("rows") / BLOCK).cast("int")
    dealt = (member.join(lists.select("key", blocks.alias("blocks")), "key")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("side", F.signum(F.col("block") - F.col("other")).cast("int"))
             .withColumn("part", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))
             .join(nodes.select("node", "n_shingles", "signature"), "node")
             .select("part", "key", "side", "node", "component", "n_shingles", "signature"))
    possible = (dealt.repartition("part").sortWithinPartitions("part")
                .mapInArrow(_with_partner(percent), dealt.schema))
    return (possible.join(texts, "node").repartition("part").sortWithinPartitions("part")
            .mapInArrow(_linked(size, percent), "a long, b long").distinct())


def _by_row(key: str, text: str) -> list[F.Column]:
    """The columns that tell rows apart: the id, and a hash of the text."""
    return [F.col(key).cast("long").alias("doc_id"), F.xxhash64(F.col(text).cast("string")).alias("text_id")]


def _same_row(one: DataFrame, two: DataFrame) -> F.Column:
    return one["doc_id"].eqNullSafe(two["doc_id"]) & (one["text_id"] == two["text_id"])


def _grouped(docs: DataFrame, size: int, percent: int, key: str, text: str) -> DataFrame:
    """``doc_id``, ``text_id``, ``n_shingles``, ``component`` and its smallest id, ``component_id``, for every row."""
    docs = docs.select(*_by_row(key, text), F.col(text).cast("string").alias("text"))
    rows = stored(docs.mapInArrow(_sketch(size), "doc_id long, text_id long, n_shingles long, node long, signature array<long>"),
                  "signatures")
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_id")).alias("holder"),
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    nodes = stored(nodes.withColumn("holder", F.struct("holder.doc_id", "holder.text_id")), "signature_nodes")
    posted = nodes.select("node", F.explode(F.slice("signature", 1, PREFIX)).alias("key"))
    hubs = posted.groupBy("key").agg(F.count("*").alias("rows"), F.min(F.struct(
        F.xxhash64("key", "node").alias("order"), F.col("node").alias("hub"))).alias("first")).where("rows > 1")
    postings = stored(posted.join(hubs.select("key", "first.hub"), "key"), "postings")

    # One row per node brings its text, whatever other rows have the same id or text.
    met = postings.select("node").distinct().join(nodes.select("node", "holder"), "node").select("holder.*")
    texts = docs.join(met, _same_row(docs, met), "left_semi").select("text")
    texts = stored(texts.mapInArrow(_node_texts(size), "node long, text string").where("node IS NOT NULL")
                   .dropDuplicates(["node"]), "candidate_texts")

    starred = postings.where("node <> hub").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = stored(confirmed(starred, texts, size, percent), "confirmed_pairs")
    labels = components(links)
    more = stored(_links_across(postings.select("key", "node"), nodes, labels, texts, size, percent), "confirmed_pairs")
    labels = components(links.union(more))

    named = nodes.select("node", "doc_id").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(least, "component").select("node", "component", "component_id")
    return rows.select("doc_id", "text_id", "n_shingles", "node").join(found, "node", "left").drop("node")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest id that can be reached over links of at
    least ``percent`` similarity (in hundredths), the row's own included.
    """
    return _grouped(docs, size, percent, key, text).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with the input's columns.

    The row with the smallest id stays, one without an id only where no other has
    one; of different texts under that id, one stays, and of repeated rows, one.
    Documents without words all stay.
    """
    rows = stored(_grouped(docs, size, percent, key, text).where("component IS NOT NULL").select("doc_id", "text_id", "component"),
                  "grouped_rows")
    order = F.struct(F.isnull("doc_id"), "doc_id", "text_id")
    kept = rows.groupBy("component").agg(F.min(order).alias("first"))
    gone = rows.join(kept, "component").where(order != F.col("first")).select("doc_id", "text_id").distinct()
    packed = docs.select(F.struct("*").alias("row"), *_by_row(key, text), F.col(text).cast("string").alias("_text"))
    left = packed.join(gone, _same_row(packed, gone), "left_anti")
    once = F.when(F.coalesce(F.col("_text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"), F.lit(-1)).otherwise(F.monotonically_increasing_id())
    return left.withColumn("_once", once).dropDuplicates(["doc_id", "text_id", "_once"]).select("row.*")
