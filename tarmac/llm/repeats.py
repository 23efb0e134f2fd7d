"""Passages that repeat across documents, found by seed and extend.

A passage is a repeat where at least WINDOW consecutive words also stand in a
document with a smaller id; the first holder keeps it. The work goes in steps:

1. Seeds. Of the ANCHOR-word runs inside each window, the one with the least
   hash is its anchor, so two equal windows have equal anchors. Documents are
   joined on anchors, by hash range.
2. Extension. Around each anchor that another document shares, the run is
   extended both ways to full windows, which are matched in the same manner.
3. Windows found earlier elsewhere are merged into maximal repeats and cut out.

Exact copies of a whole text are settled beforehand, so that large groups of
them never meet in step 1. Repeats are judged on the input, not on what is left.

Null texts have no words. Rows without an id neither lose nor claim passages.
Rows that share an id do not take passages from each other.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import words as W
from tarmac.llm.tables import by_part, stored

WINDOW = 13
ANCHOR = 6
# Text that gives one hash range about a million anchors.
BYTES_PER_PART = 24 << 20

_POSTED = "part int, hashes binary, places binary, slots binary, ids array<long>, digests array<long>"
_FOUND = "part int, ids array<long>, digests array<long>, found array<binary>"


def _windows(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Of every window: its anchor, the anchor's place, its text, where it starts; then all word hashes and texts' starts."""
    codes, vocabulary, starts = W.split(texts)
    words = W.hashes(vocabulary)[codes] if len(codes) else np.zeros(0, dtype=np.uint64)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    if len(words) < WINDOW:
        return *(np.zeros(0, dtype=t) for t in (np.uint64, np.int64, np.int64, np.int64)), words, starts
    runs = W.grams(words, ANCHOR)
    reach = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1)
    at = np.flatnonzero(text[: len(reach)] == text[WINDOW - 1 :])
    place = at + reach.argmin(axis=1)[at]
    return runs[place], place, text[at], at, words, starts


def _post(parts: int, anchors: np.ndarray, hashes: np.ndarray, places: np.ndarray, texts: np.ndarray,
          ids: np.ndarray, digests: np.ndarray) -> pa.RecordBatch:
    """One row per hash range with the packed entries that fall in it."""
    part = (anchors % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    names, first = np.unique(part[order], return_index=True)
    rows = []
    for name, own in zip(names, np.split(order, first[1:])):
        docs, slots = np.unique(texts[own], return_inverse=True)
        rows.append((int(name), hashes[own].tobytes(), places[own].astype(np.uint32).tobytes(),
                     slots.astype(np.uint32).tobytes(), ids[docs], digests[docs]))
    columns = list(zip(*rows)) or [[]] * 6
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["part", "hashes", "places", "slots", "ids", "digests"])


def _seeds(parts: int):
    def run(batches):
        for batch in W.slices(batches):
            anchors, place, text, _, _, _ = _windows(batch.column("text"))
            new = np.ones(len(place), dtype=bool)
            new[1:] = place[1:] != place[:-1]
            yield _post(parts, anchors[new], anchors[new], place[new] * 0, text[new],
                        batch.column("doc_id").to_numpy(False), batch.column("digest").to_numpy(False))
    return run


def _matches(parts: int, earlier: bool):
    """Entries whose hash another document has too (``earlier``: one with a smaller id), packed by document."""
    def run(batches):
        for rows in by_part(batches):
            unpack = lambda name, kind: [np.frombuffer(x, kind) for x in rows.column(name).to_pylist()]
            hashes, places, slots = unpack("hashes", np.uint64), unpack("places", np.uint32), unpack("slots", np.uint32)
            shift = np.concatenate([[0], np.cumsum([len(x) for x in rows.column("ids").to_pylist()])])
            doc = np.concatenate([s.astype(np.int64) + at for s, at in zip(slots, shift)])
            hashes, places = np.concatenate(hashes), np.concatenate(places)
            ids, digests = (rows.column(c).combine_chunks().flatten().to_numpy(False) for c in ("ids", "digests"))
            order = np.argsort(hashes, kind="stable")
            starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
            own = ids[doc[order]]
            sizes = np.diff(np.append(starts, len(order)))
            least = np.repeat(np.minimum.reduceat(own, starts), sizes)
            found = own > least if earlier else least < np.repeat(np.maximum.reduceat(own, starts), sizes)
            found = order[found]
            found = found[np.argsort(doc[found], kind="stable")]
            names, first = np.unique(doc[found], return_index=True)
            if not len(names):
                continue
            values = places if earlier else hashes
            packed = np.array([values[x].tobytes() for x in np.split(found, first[1:])], dtype=object)
            home = digests[names] % parts
            order = np.argsort(home, kind="stable")
            homes, starts = np.unique(home[order], return_index=True)
            bounds = pa.array(np.append(starts, len(order)).astype(np.int32))
            own = names[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(homes.astype(np.int32)), *(pa.ListArray.from_arrays(bounds, x) for x in (
                    pa.array(ids[own]), pa.array(digests[own]), pa.array(packed[order], pa.binary())))],
                ["part", "ids", "digests", "found"])
    return run


def _by_document(batches):
    """One row per document with all that was found for it."""
    for rows in by_part(batches):
        ids, digests, found = (rows.column(c).combine_chunks().flatten() for c in ("ids", "digests", "found"))
        ids, digests = ids.to_numpy(False), digests.to_numpy(False)
        order = np.lexsort((digests, ids))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(ids[order]) != 0) | (np.diff(digests[order]) != 0)
        starts = np.flatnonzero(new)
        found = found.take(pa.array(order)).to_pylist()
        joined = [b"".join(found[a:b]) for a, b in zip(starts, np.append(starts[1:], len(order)))]
        yield pa.RecordBatch.from_arrays([pa.array(ids[order[starts]]), pa.array(digests[order[starts]]), pa.array(joined, pa.binary())],
                                         ["doc_id", "digest", "found"])


def _extensions(parts: int):
    def run(batches):
        for batch in W.slices(batches):
            anchors, _, text, at, words, starts = _windows(batch.column("text"))
            shared = [np.frombuffer(x, np.uint64) for x in batch.column("found").to_pylist()]
            bounds = np.searchsorted(text, np.arange(len(batch) + 1))
            keep = np.concatenate([np.isin(anchors[a:b], s) for a, b, s in zip(bounds[:-1], bounds[1:], shared)])
            anchors, text, at = anchors[keep], text[keep], at[keep]
            whole = W.grams(words, WINDOW)[at]
            yield _post(parts, anchors, whole, at - starts[text], text,
                        batch.column("doc_id").to_numpy(False), batch.column("digest").to_numpy(False))
    return run


def _cut(layout: bool):
    def run(batches):
        for batch in W.slices(batches):
            counts, removed, kept = [], [], []
            for text, found, copy in zip(*(batch.column(c).to_pylist() for c in ("text", "found", "copy"))):
                words = (text or "").encode().split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if copy and len(words) >= WINDOW:
                    gone[:] = 1
                elif found:
                    starts = np.unique(np.frombuffer(found, np.uint32))
                    gone[starts] += 1
                    np.subtract.at(gone, starts + WINDOW, 1)
                    gone = np.cumsum(gone)
                gone = gone[:-1] > 0
                counts.append(len(words))
                removed.append(int(gone.sum()))
                if layout and not removed[-1]:
                    kept.append(text)
                elif layout:
                    kept.append(_remaining(text, gone))
                else:
                    kept.append(b" ".join(compress(words, ~gone) if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["row", "n_words", "n_removed", "kept_text"])
    return run


def _remaining(text: str, gone: np.ndarray) -> str:
    """The text without the words that are gone; each stretch leaves the white space before it."""
    lines, at = [], 0
    for line in text.split("\n"):
        words = line.encode().split()
        own = gone[at : at + len(words)]
        at += len(words)
        if not own.any():
            lines.append(line)
        elif not own.all():
            lines.append(b" ".join(compress(words, ~own)).decode())
    return "\n".join(lines)


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", layout: bool = False,
                carry: list[str] | None = None) -> DataFrame:
    """``row``, ``n_words``, ``n_removed`` and ``kept_text`` for every document.

    ``kept_text`` joins the kept words by single spaces, or keeps the lines of
    the text where ``layout`` is set. ``carry`` names the columns in ``row``.
    """
    digest = F.xxhash64(F.md5(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")))
    rows = docs.select(F.struct(*(carry or ["*"])).alias("row"), F.col(key).cast("long").alias("doc_id"),
                       F.col(text).cast("string").alias("text"), digest.alias("digest"))
    size = rows.agg(F.count("doc_id").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    parts = max(1, (size["bytes"] or 0) // BYTES_PER_PART + 1)
    first = stored(rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "first_copies")
    held = rows.select("doc_id", "digest", "text").join(first, ["doc_id", "digest"], "left_semi")

    def matched(posted: DataFrame, earlier: bool, name: str) -> DataFrame:
        return stored(posted.repartition(parts, "part").sortWithinPartitions("part")
                      .mapInArrow(_matches(parts, earlier), _FOUND)
                      .repartition(parts, "part").sortWithinPartitions("part")
                      .mapInArrow(_by_document, "doc_id long, digest long, found binary"), name)

    seeds = matched(held.mapInArrow(_seeds(parts), _POSTED), False, "shared_anchors")
    repeats = matched(held.join(seeds, ["doc_id", "digest"]).select("doc_id", "digest", "text", "found")
                      .mapInArrow(_extensions(parts), _POSTED), True, "repeated_windows")
    copies = (rows.select("doc_id", "digest").join(first.withColumnRenamed("doc_id", "_first"), "digest")
              .where("doc_id > _first").select("doc_id", "digest").distinct())
    verdicts = repeats.select("doc_id", "digest", "found", F.lit(False).alias("copy")).unionByName(
        copies.select("doc_id", "digest", F.lit(None).cast("binary").alias("found"), F.lit(True).alias("copy")))
    joined = rows.join(verdicts, ["doc_id", "digest"], "left").select(
        "row", "text", "found", F.coalesce("copy", F.lit(False)).alias("copy"))
    kind = joined.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                         F.lit("").alias("kept_text")).schema
    return joined.mapInArrow(_cut(layout), kind)
