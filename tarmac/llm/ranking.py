"""The best documents for each query, by the Best Position Algorithm.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in
lower case. A document's score for a query adds up, over the query's terms, the
term's weight (how few documents hold it) times the document's impact (how often it
holds the term for its length). All of it is whole-number arithmetic, so scores are
the same wherever they are computed.

The documents are read once into rows that hold only the queries' terms. Blocks of
these rows then form an index of their own: one list per term, by falling impact. A
query reads its lists in step from the top. Each document met is looked up in all the
lists at once, which also tells its positions there. A list's best position is the end
of the unbroken run of positions seen, from the first on; no unseen document can have
more than the impact that follows it. The query stops as soon as those impacts add
up to less than its k-th best score. A tie goes to the smaller id, so equal is not enough.

Queries are taken in blocks of QUERIES. Documents without an id, a text or a term
take no part, nor do queries without a term. Rows that share an id are ranked each on
its own, and queries given twice are answered once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.llm import words as W
from tarmac.llm.tables import stored

QUERIES = 2000              # answered in one pass over the documents
POSTINGS = 2_000_000        # of one index, where a document counts as DOCUMENT more
DOCUMENT = 100
DEPTH = 64                  # positions read at first from each list, doubled from then on
SATURATION = 1000           # an impact is at most a million
LENGTH_SHARE = 75           # percent of an impact's damping that follows the document's length

_FORWARD = "id long, n long, terms binary, counts binary"


def terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Term codes of all texts in a row, the terms they index, and where each text starts."""
    return W.split(pc.replace_substring_regex(texts, r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+", " "), lower=True)


def _forward(wanted: pa.Array):
    """Each document's length and its wanted terms with their counts."""
    def run(batches):
        for part in W.slices(batches):
            codes, vocabulary, starts = terms(part.column("text"))
            own = pc.fill_null(pc.index_in(vocabulary, wanted), -1).to_numpy(False).astype(np.int64)[codes]
            doc = np.repeat(np.arange(len(part)), np.diff(starts))[own >= 0]
            pairs, counts = np.unique(doc * len(wanted) + own[own >= 0], return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(len(part) + 1) * len(wanted))
            found, counts = (pairs % len(wanted)).astype(np.uint32), counts.astype(np.uint32)
            packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(starts)), *packed], ["id", "n", "terms", "counts"])
    return run


def _holders(n_terms: int):
    """How many documents hold each term."""
    def run(batches):
        held = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint32)
            held += np.bincount(found, minlength=n_terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "held"])
    return run


class ImpactLists:
    """Documents by falling impact for every term, and their best ones for a query."""

    def __init__(self, ids: np.ndarray, damping: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray, n_terms: int):
        order = np.argsort(ids, kind="stable")  # so that smaller places mean smaller ids
        self.ids, place = ids[order], np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        impact = 10**6 * SATURATION * count // (SATURATION * count + 8 * damping[doc])
        order = np.argsort((term << 20) - impact, kind="stable")
        self.doc, self.impact = place[doc[order]], impact[order]
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))

    def best(self, query: np.ndarray, weights: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, those that score below ``floor`` perhaps left out."""
        first, size = self.first[query], self.first[query + 1] - self.first[query]
        query, weights, first, size = (x[size > 0] for x in (query, weights, first, size))
        # The query's lists in a row. Each ends with a place of impact 0 for documents that it does not hold.
        start = np.concatenate([[0], np.cumsum(size + 1)])
        docs, values = np.full(start[-1], -1), np.zeros(start[-1], dtype=np.int64)
        position = np.repeat((start[1:] - 1).astype(np.int32)[:, None], len(self.ids), axis=1)
        for i, (at, a, n) in enumerate(zip(start, first, size)):
            docs[at : at + n] = self.doc[a : a + n]
            values[at : at + n] = self.impact[a : a + n] * weights[i]
            position[i, docs[at : at + n]] = np.arange(at, at + n)
        seen, met = np.zeros(start[-1], dtype=bool), np.zeros(len(self.ids), dtype=bool)
        seen[start[1:] - 1] = True
        unseen = start[:-1].copy()  # the place after each list's best position
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        read, depth = 0, DEPTH
        while True:
            rows = start[:-1, None] + np.arange(read, depth)
            new = docs[rows[rows < start[1:, None] - 1]]
            new = np.unique(new[~met[new]])
            met[new] = True
            places = position[:, new]
            seen[places] = True
            found, scores = np.concatenate([found, new]), np.concatenate([scores, values[places].sum(axis=0)])
            top = np.lexsort((found, -scores))[:k]
            found, scores = found[top], scores[top]
            for i, end in enumerate(start[1:]):
                ahead = seen[unseen[i] : end]
                unseen[i] += len(ahead) - 1 if ahead.all() else ahead.argmin()
            if values[unseen].sum() < max(floor, scores[-1] if len(scores) == k else 0, 1):
                return self.ids[found[scores > 0]], scores[scores > 0]
            read, depth = depth, 2 * depth


def _search(queries: list[tuple[np.ndarray, np.ndarray]], n_terms: int, docs: int, length: int, k: int):
    """The ``k`` best documents of a task for every query."""
    def indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[ImpactLists]:
        held, size = [], 0

        def index() -> ImpactLists:
            ids, n, found, counts = (pa.concat_arrays([b.column(c) for b in held]) for c in ("id", "n", "terms", "counts"))
            sizes = pc.binary_length(found).to_numpy(False) // 4
            found, counts = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).astype(np.int64) for x in (found, counts))
            damping = 100 - LENGTH_SHARE + LENGTH_SHARE * n.to_numpy(False) * docs // length
            return ImpactLists(ids.to_numpy(False), damping, np.repeat(np.arange(len(sizes)), sizes), found, counts, n_terms)

        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("terms")).to_numpy(False).astype(np.int64) // 4 + DOCUMENT)
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + POSTINGS - size, "right")))
                held.append(batch.slice(at, end - at))
                size += int(sizes[end - 1] - (sizes[at - 1] if at else 0))
                at = end
                if size >= POSTINGS or at < len(batch):
                    yield index()
                    held, size = [], 0
        if held:
            yield index()

    def run(batches):
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in queries]
        for lists in indexes(batches):
            for i, (query, weights) in enumerate(queries):
                ids, scores = best[i]
                new = lists.best(query, weights, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.concatenate([ids, new[0]]), np.concatenate([scores, new[1]])
                top = np.lexsort((ids, -scores))[:k]
                best[i] = ids[top], scores[top]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])),
             *(pa.array(np.concatenate([b[j] for b in best])) for j in (0, 1))], ["query", "id", "score"])
    return run


def _answer(rows: DataFrame, queries: list, k: int) -> DataFrame | None:
    """``place`` (of the query in ``queries``), ``id``, ``score`` and ``rank`` of each query's best documents."""
    codes, vocabulary, starts = terms(pa.array([q["text"] for q in queries], pa.string()))
    if not len(vocabulary):
        return None
    forward = stored(rows.mapInArrow(_forward(vocabulary), _FORWARD).where("n > 0"), "query_terms")
    docs, length = forward.agg(F.count("*"), F.sum("n")).first()
    if not docs:
        return None
    held = np.zeros(len(vocabulary), dtype=np.int64)
    for row in forward.select("terms").mapInArrow(_holders(len(held)), "term long, held long").groupBy("term").agg(
            F.sum("held").alias("held")).collect():  # one row per term of the queries
        held[row.term] = row.held
    weight = np.array([floor(1000 * log((2 * docs + 2) / (2 * n + 1))) for n in held.tolist()])
    asked = []
    for a, b in zip(starts[:-1], starts[1:]):
        own = Counter(codes[a:b].tolist())
        asked.append((np.array(list(own), dtype=np.int64), np.array([n * weight[t] for t, n in own.items()], dtype=np.int64)))
    found = forward.where(F.octet_length("terms") > 0).mapInArrow(
        _search(asked, len(held), docs, length, k), "place long, id long, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   query_text: str = "text") -> DataFrame:
    """``query`` (the query's row as a struct), ``rank``, ``id`` and ``score`` of each query's ``k`` best documents.

    Only documents that score above 0 are ranked; ``doc_id`` names a column of whole numbers.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).dropna()
    asked = queries.select(F.struct("*").alias("query"), F.col(query_text).cast("string").alias("text")).dropna(subset=["text"]).distinct()
    named = StructType([StructField("place", LongType()), asked.schema["query"]])
    waiting, answers = asked.toLocalIterator(), []
    while block := list(islice(waiting, QUERIES)):
        found = _answer(rows, block, k)
        if found is not None:
            names = spark.createDataFrame([(i, q["query"]) for i, q in enumerate(block)], named)
            answers.append(found.join(F.broadcast(names), "place"))
    none = spark.createDataFrame([], StructType([*named, *(StructField(c, LongType()) for c in ("id", "score", "rank"))]))
    return reduce(DataFrame.unionByName, answers or [none]).select("query", F.col("rank").cast("int").alias("rank"), "id", "score")
