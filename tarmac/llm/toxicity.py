"""Toxicity by a subsequence string-kernel support vector machine.

Two words are alike by the three-letter subsequences they share, each weighted
down by the letters it skips. An insult with letters put in, left out or
inflected stays close to its plain form. A document is described by its
likeness to landmark words (the nearest word counts), whitened by the
landmarks' own kernel matrix (Nyström), and judged by a linear support vector
machine whose margin a logistic curve turns into a score.

Landmarks and machine are learned from at most ``max_rows`` labelled documents;
every document is scored over its whole text. Null and empty texts get the
score of a text without any landmark. Repeated rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import words as W
from tarmac.llm.tables import stored

MAX_ROWS = 20_000       # labelled documents used to fit
LANDMARKS = 64
MIN_DOCS = 3            # toxic documents a landmark must occur in
ALIKE = 0.45            # likeness below this counts as none
DECAY = 0.6             # weight of each letter a subsequence spans
SPAN = 5                # letters a subsequence may span
LETTERS = 97            # letters are told apart modulo this prime
THRESHOLD = 0.3

_SHAPES = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def _plain(vocabulary: pa.Array) -> pa.Array:
    """Lower-case words without punctuation."""
    return pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pN]+", "")


def _letters(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters in a row, with SPAN spare ones behind, and the length of each word."""
    letters = np.frombuffer(("".join(vocabulary.to_pylist()) + "\0" * SPAN).encode("utf-32-le"), dtype="<u4")
    return (letters % LETTERS).astype(np.int32), pc.utf8_length(vocabulary).to_numpy(False).astype(np.int64)


def _norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's vector of subsequence weights, which its number of letters sets."""
    total = sum(DECAY ** (2 * (b - 2)) * np.maximum(0, sizes - b) for _, b in _SHAPES)
    return np.sqrt(total).clip(1e-9)


def _subsequences(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence number and weight of all subsequences."""
    letters, sizes = _letters(vocabulary)
    word = np.repeat(np.arange(len(vocabulary)), sizes)
    found = []
    for a, b in _SHAPES:
        n = max(0, len(word) - b)
        inside = np.flatnonzero(word[:n] == word[b : b + n])
        number = (letters[inside] * LETTERS + letters[inside + a]) * LETTERS + letters[inside + b]
        found.append((word[inside], number, np.full(len(inside), DECAY ** (b - 2), dtype=np.float32)))
    return tuple(np.concatenate(x) for x in zip(*found))


class Kernel:
    """Likeness of words to the landmarks."""

    def __init__(self, landmarks: list[str]):
        vocabulary, n = pa.array(landmarks, pa.string()), len(landmarks)
        word, number, weight = _subsequences(vocabulary)
        known, row = np.unique(number, return_inverse=True)
        self.rows = np.full(LETTERS**3, -1, dtype=np.int32)
        self.rows[known] = np.arange(len(known))
        self.table = np.zeros((len(known), n), dtype=np.float32)
        np.add.at(self.table, (row, word), weight)
        self.table /= _norms(_letters(vocabulary)[1]).astype(np.float32)
        self.most = np.zeros(LETTERS**3, dtype=np.float32)
        self.most[known] = self.table.max(axis=1)

    def _near(self, vocabulary: pa.Array) -> np.ndarray:
        """Numbers of the words that would be near a landmark if each subsequence met its best one."""
        letters, sizes = _letters(vocabulary)
        n = len(letters) - SPAN
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)  # letters up to the word's end
        best = np.zeros(n + 1, dtype=np.float32)
        for a, b in _SHAPES:
            number = (letters[:n] * LETTERS + letters[a : n + a]) * LETTERS + letters[b : n + b]
            best[:n] += np.float32(DECAY ** (b - 2)) * self.most[number] * (left > b)
        ends = np.cumsum(best, dtype=np.float64)
        ends = np.concatenate([[0.0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        return np.flatnonzero(np.diff(ends) >= (ALIKE - 1e-6) * _norms(sizes))

    def likeness(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words near any landmark, and their likeness to each."""
        near = np.concatenate([np.zeros(0, dtype=np.int64), *(
            at + self._near(vocabulary.slice(at, 50_000)) for at in range(0, len(vocabulary), 50_000))])
        vocabulary = vocabulary.take(pa.array(near))
        norm = _norms(_letters(vocabulary)[1])
        word, number, weight = _subsequences(vocabulary)
        row = self.rows[number]
        hit = row >= 0
        word, row, weight = word[hit], row[hit], weight[hit]
        order = np.argsort(word, kind="stable")
        word, row, weight = word[order], row[order], weight[order]
        names, starts = np.unique(word, return_index=True)
        out = np.zeros((len(names), self.table.shape[1]), dtype=np.float32)
        for at in range(0, len(names), 20_000):
            a, b = starts[at], starts[at + 20_000] if at + 20_000 < len(names) else len(word)
            out[at : at + 20_000] = np.add.reduceat(
                self.table[row[a:b]] * weight[a:b, None], starts[at : at + 20_000] - a, axis=0)
        out = np.minimum(out / norm[names, None], 1)
        out[out < ALIKE] = 0
        some = out.any(axis=1)
        return near[names[some]], out[some]

    def documents(self, texts: pa.Array) -> np.ndarray:
        """Largest likeness of any word of each text to each landmark."""
        codes, vocabulary, starts = W.split(texts)
        names, alike = self.likeness(_plain(vocabulary))
        out = np.zeros((len(texts), self.table.shape[1]), dtype=np.float32)
        place = np.full(len(vocabulary) + 1, -1)
        place[names] = np.arange(len(names))
        at = np.flatnonzero(place[codes] >= 0)
        if len(at):
            doc = np.searchsorted(starts, at, "right") - 1
            pairs = np.unique(np.stack([doc, place[codes[at]]]), axis=1)
            docs, first = np.unique(pairs[0], return_index=True)
            out[docs] = np.maximum.reduceat(alike[pairs[1]], first, axis=0)
        return out


@dataclass
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = features @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _word_votes(batches):
    """Per slice: each plain word with the toxic and other documents that hold it."""
    for part in W.slices(batches):
        codes, vocabulary, starts = W.split(part.column("text"))
        coded = _plain(vocabulary).dictionary_encode()
        codes = coded.indices.to_numpy(False).astype(np.int64)[codes]
        doc = np.repeat(np.arange(len(part)), np.diff(starts))
        size = max(1, len(coded.dictionary))
        seen = np.unique(doc * size + codes)
        toxic = part.column("toxic").to_numpy(False)[seen // size] == 1
        hits, others = (np.bincount(seen[x] % size, minlength=size)[: len(coded.dictionary)] for x in (toxic, ~toxic))
        yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(hits), pa.array(others)], ["word", "toxic", "other"])


def _sketch(batches):
    """Add one min-hash of each text's three-word runs, which near copies mostly share."""
    for part in W.slices(batches):
        codes, vocabulary, starts = W.split(part.column("text"))
        code = W.hashes(vocabulary)[codes]
        least = [int(W.grams(code[a:b], min(3, b - a)).min().view(np.int64)) if b > a else 0
                 for a, b in zip(starts[:-1], starts[1:])]
        yield pa.RecordBatch.from_arrays([part.column("text"), part.column("toxic"), pa.array(least, pa.int64())],
                                         ["text", "toxic", "sketch"])


def _pick_landmarks(votes: list, count: int) -> list[str]:
    """The most telling words, leaving out those much like one already taken."""
    taken: list[str] = []
    for start in range(0, len(votes), 400):
        words = [v["word"] for v in votes[start : start + 400]]
        alike = np.zeros((len(words), len(words)), dtype=np.float32)
        names, values = Kernel(words).likeness(pa.array(words, pa.string()))
        alike[names] = values
        old = np.zeros((len(words), max(1, len(taken))), dtype=np.float32)
        if taken:
            names, values = Kernel(taken).likeness(pa.array(words, pa.string()))
            old[names] = values
        fresh: list[int] = []
        for i, word in enumerate(words):
            if len(taken) >= count:
                return taken
            if old[i].max() < 0.7 and (not fresh or alike[i, fresh].max() < 0.7):
                fresh.append(i)
                taken.append(word)
    return taken


def _fit_machine(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Squared-hinge support vector machine by Newton steps; classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign, cost = np.where(y == 1, 1.0, -1.0), np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y != 1).sum())) * len(y)
    w, keep = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        active = sign * (x @ w) < 1
        z = x[active] * cost[active, None]
        new = np.linalg.solve(keep + z.T @ x[active], z.T @ sign[active])
        step = new - w
        w = w + step * (1.0 if np.abs(step).max() < 10 else 0.5)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def _fit_curve(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic curve from margins to the share of toxic documents."""
    x, w = np.stack([margin, np.ones_like(margin)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - 1e-3 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient).clip(-5, 5)
    return float(w[0]), float(w[1])


def learn_toxicity(labelled: DataFrame, max_rows: int = MAX_ROWS, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Learn from ``labelled`` (``key``, ``text``, ``toxic`` 0 or 1), of which at most ``max_rows`` are used.

    Rows are taken by the hash of their key, and one of each group of near
    copies counts, so that copied texts do not outvote others. Without any
    toxic row every text scores 0.
    """
    share = min(1.0, max_rows / max(1, labelled.count()))
    rows = labelled.where("toxic IS NOT NULL").where(
        F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = stored(rows.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
                  .mapInArrow(_sketch, "text string, toxic int, sketch long")
                  .dropDuplicates(["sketch", "toxic"]), "toxicity_rows")
    votes = (rows.mapInArrow(_word_votes, "word string, toxic long, other long").where("word <> ''")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where(F.col("toxic") >= MIN_DOCS)
             .withColumn("weight", F.col("toxic") * F.log((F.col("toxic") + 0.5) / (F.col("other") + 0.5) + 1e-9))
             .where(F.col("toxic") > F.col("other"))
             .orderBy(F.desc("weight"), "word").limit(20 * landmarks).collect())
    picked = _pick_landmarks(votes, landmarks)
    if not picked:
        return ToxicityModel([], np.zeros(0), 0.0, 0.0, -30.0)

    def features(batches):
        kernel = Kernel(picked)
        for part in W.slices(batches):
            rows = [r.tobytes() for r in kernel.documents(part.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column("toxic")], ["features", "toxic"])

    found = rows.mapInArrow(features, "features binary, toxic int").toPandas()
    x = np.stack([np.frombuffer(f, dtype=np.float32) for f in found["features"]]).astype(np.float64)
    y = found["toxic"].to_numpy()
    names, alike = Kernel(picked).likeness(pa.array(picked, pa.string()))
    gram = np.eye(len(picked))
    gram[names] = alike
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    whiten = vectors @ np.diag(1 / np.sqrt(values.clip(0.05))) @ vectors.T
    weights, bias = _fit_machine(x @ whiten, y)
    slope, shift = _fit_curve(x @ whiten @ weights + bias, y)
    return ToxicityModel(picked, whiten @ weights, bias, slope, shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``row`` (the input row as a struct) and ``score`` from 0 to 1 for every document."""
    def make():
        kernel = Kernel(model.landmarks) if model.landmarks else None
        return lambda texts: pa.array(model.score(
            kernel.documents(texts) if kernel else np.zeros((len(texts), 0))), pa.float64())

    return docs.select(F.struct("*").alias("row"),
                       W.column_function(make, "double")(F.col(text).cast("string")).alias("score"))
