"""A hidden Markov language model over words, trained by Baum-Welch.

Latent states emit word classes, and a class emits its words by their share of
the corpus. Frequent words are classes of their own; other words share a class
with words of the same ending. Word and class counts cover every training text.
Each Baum-Welch round sums expected counts over all partitions; the first
states come from rounds over a bounded sample of texts.

A text's likelihood is exact: the scaled forward recursion runs over its whole
word sequence and the end token. Words that no training text holds count as the
one unseen word of their class. Since the share of a word within its class does
not depend on the state, the counts of rare words are joined in afterwards, and
no task holds the vocabulary.

Null texts are empty: only the end token is scored. Repeated rows score alike.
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

STATES = 8
COMMON = 150_000        # most frequent words, whose counts every task holds
OWN_CLASS = 1_500       # of those, words that are classes of their own
ENDINGS = 1_024         # classes of the other words, by their last letters
CLASSES = 1 + OWN_CLASS + ENDINGS   # class 0 is the end token
FIRST_TEXTS = 2_000     # texts of which a part sets the first states
FIRST_TOKENS = 128      # tokens of such a part
FIRST_ROUNDS = 15
ROUNDS = 3
STRETCH = 128           # tokens of a sequence that are trained on at once


@dataclass
class Machine:
    start: np.ndarray       # states
    steps: np.ndarray       # states x states
    emits: np.ndarray       # classes x states


@dataclass
class Expected:
    start: np.ndarray
    steps: np.ndarray
    emits: np.ndarray

    @staticmethod
    def none() -> Expected:
        return Expected(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES)))


def _classes(vocabulary: pa.Array, common: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Class of each word, and its place among the common words (-1: rare)."""
    place = pc.fill_null(pc.index_in(vocabulary, value_set=common), -1).to_numpy(False).astype(np.int64)
    own = (place >= 0) & (place < OWN_CLASS)
    ending = W.hashes(pc.utf8_slice_codeunits(vocabulary, -3)) % np.uint64(ENDINGS) if len(vocabulary) else place
    return np.where(own, 1 + place, 1 + OWN_CLASS + ending.astype(np.int64)), place


def _sequences(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class sequences with the end token after each text."""
    out = np.insert(classes, starts[1:], 0)
    return out, starts + np.arange(len(starts))


def log_likelihood(machine: Machine, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Natural-log probability of each class sequence, by the scaled forward recursion."""
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = starts[:-1][order], sizes[order]
    total = np.zeros(len(sizes))
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "left")
    state = np.broadcast_to(machine.start, (len(sizes), STATES))
    for t, n in enumerate(active):
        state = (state[:n] if t == 0 else state[:n] @ machine.steps) * machine.emits[classes[begins[:n] + t]]
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty_like(total)
    out[order] = total
    return out


def expected_counts(machine: Machine, classes: np.ndarray, starts: np.ndarray, into: Expected) -> None:
    """Add the expected starts, steps and emissions of the sequences (forward and backward pass).

    Long sequences are taken in stretches. Each later stretch starts from the last
    token of the one before, so the step between them counts, and that token once.
    """
    begins = np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(starts[:-1], starts[1:])] or [starts[:0]])
    ends = np.concatenate([np.append(np.arange(a + STRETCH, b, STRETCH), b) for a, b in zip(starts[:-1], starts[1:])] or [starts[:0]])
    later = ~np.isin(begins, starts[:-1])
    begins = begins - later
    order = np.argsort(begins - ends, kind="stable")
    steps, emits, first = (x.astype(np.float32) for x in (machine.steps, machine.emits, machine.start))
    anywhere = np.linalg.matrix_power(machine.steps, 1024)[0].astype(np.float32)  # states far from a start
    for own in np.split(order, range(4096, len(order), 4096)):
        inside = later[own, None]
        at, size = begins[own], (ends - begins)[own]
        active = len(size) - np.searchsorted(size[::-1], np.arange(1, size[0] + 1), "left") if len(size) else []
        forward, scales, seen = [], [], []
        for t, n in enumerate(active):
            seen.append(classes[at[:n] + t])
            state = (np.where(inside, anywhere, first) if t == 0 else forward[-1][:n] @ steps) * emits[seen[-1]]
            scales.append(state.sum(axis=1, keepdims=True))
            forward.append(state / scales[-1])
        back = np.ones((0, STATES), dtype=np.float32)
        shares = []
        for t in range(len(active) - 1, -1, -1):
            if t < len(active) - 1:
                ahead = emits[seen[t + 1]] * back / scales[t + 1]
                into.steps += machine.steps * (forward[t][: active[t + 1]].T @ ahead)
                back = ahead @ steps.T
            back = np.concatenate([back, np.ones((active[t] - len(back), STATES), dtype=np.float32)])
            shares.append(forward[t] * back)
        if shares:
            shares[-1] = shares[-1] * ~inside
            into.start += shares[-1].sum(axis=0)
            share, seen = np.concatenate(shares[::-1]), np.concatenate(seen)
            for k in range(STATES):
                into.emits[:, k] += np.bincount(seen, share[:, k], CLASSES)


def _machine(found: Expected, share: np.ndarray) -> Machine:
    """The machine that fits the expected counts, each state leaning a little on the corpus' class shares."""
    emits = found.emits + share[:, None]
    steps = found.steps + 0.1
    start = found.start + 0.1
    return Machine(start / start.sum(), steps / steps.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _first_machine(sample: list[np.ndarray], share: np.ndarray) -> Machine:
    random = np.random.default_rng(0)
    emits = share[:, None] * random.uniform(0.5, 1.5, (CLASSES, STATES))
    machine = Machine(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / (STATES - 1)), emits / emits.sum(axis=0))
    np.fill_diagonal(machine.steps, 0.9)
    if sample:
        classes, starts = np.concatenate(sample), np.concatenate([[0], np.cumsum([len(s) for s in sample])])
        for _ in range(FIRST_ROUNDS):
            found = Expected.none()
            expected_counts(machine, classes, starts, found)
            machine = _machine(found, share)
    return machine


@dataclass
class LanguageModel:
    machine: Machine
    common: pa.Array        # most frequent words
    counts: np.ndarray      # their counts
    class_room: np.ndarray  # per class: tokens + distinct words + 1
    texts: int              # training texts, so end tokens
    tokens: int
    words: int              # distinct tokens
    table: DataFrame        # word, n: counts of all training words


def _word_counts(batches):
    for part in W.slices(batches):
        codes, vocabulary, _ = W.split(part.column("text"), lower=True)
        yield pa.RecordBatch.from_arrays([vocabulary, pa.array(np.bincount(codes, minlength=len(vocabulary)))], ["word", "n"])


def learn_language(texts: DataFrame) -> LanguageModel:
    """Learn from the column ``text`` of every row."""
    table = stored(texts.select("text").mapInArrow(_word_counts, "word string, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    # The counts that leave at most COMMON words above them, from the sizes of count ranges.
    level, room, cut = F.floor(F.log2("n") * 16), COMMON, float("inf")
    for r in sorted(table.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        cut = r["level"]
    top = table.where(level >= F.lit(float(cut))).toPandas().sort_values(["n", "word"], ascending=[False, True])
    common, counts = pa.array(top["word"], pa.string()), top["n"].to_numpy(np.int64)

    def by_class(batches):
        for part in batches:
            kinds, _ = _classes(part.column("word"), common)
            n = part.column("n").to_numpy(False)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(np.bincount(kinds, n, CLASSES).astype(np.int64)),
                                              pa.array(np.bincount(kinds, minlength=CLASSES))], ["class", "n", "words"])

    def sequences(batches):
        for part in W.slices(batches):
            codes, vocabulary, starts = W.split(part.column("text"), lower=True)
            seen, starts = _sequences(_classes(vocabulary, common)[0][codes], starts)
            seen = seen.astype(np.uint16)
            yield pa.RecordBatch.from_arrays([pa.array([seen[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())], ["classes"])

    rows = stored(texts.select("text").mapInArrow(sequences, "classes binary"), "class_sequences")
    texts_seen = rows.count()
    sums = table.mapInArrow(by_class, "class long, n long, words long").groupBy("class").agg(
        F.sum("n").alias("n"), F.sum("words").alias("words")).toPandas()
    n, words = np.zeros(CLASSES, dtype=np.int64), np.zeros(CLASSES, dtype=np.int64)
    n[sums["class"]], words[sums["class"]] = sums["n"], sums["words"]
    n[0], words[0] = texts_seen, min(1, texts_seen)
    share = (n + 1) / (n + 1).sum()

    # A part of each of the FIRST_TEXTS different texts with the smallest hashes.
    mark, size = F.xxhash64("classes"), 2 * FIRST_TOKENS
    last = rows.select(mark.alias("mark")).distinct().orderBy("mark").limit(FIRST_TEXTS).agg(F.max("mark")).first()[0]
    part = F.pmod(mark, F.greatest(F.lit(1), F.ceil(F.octet_length("classes") / size)))
    sample = [np.frombuffer(r["part"], np.uint16).astype(np.int64) for r in rows.where(mark <= F.lit(last)).select(
        mark.alias("mark"), F.substring("classes", (part * size + 1).cast("int"), size).alias("part"))
        .dropDuplicates(["mark"]).orderBy("mark").collect()]
    machine = _first_machine(sample, share)

    for _ in range(ROUNDS):
        def count(batches, machine=machine):
            found = Expected.none()
            for part in batches:
                own = [np.frombuffer(x, np.uint16) for x in part.column("classes").to_pylist()]
                if own:
                    expected_counts(machine, np.concatenate(own).astype(np.int64),
                                    np.concatenate([[0], np.cumsum([len(x) for x in own])]), found)
            flat = np.concatenate([found.start, found.steps.ravel(), found.emits.ravel()])
            some = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(flat[some])], ["place", "amount"])

        sums = rows.mapInArrow(count, "place long, amount double").groupBy("place").agg(F.sum("amount").alias("amount")).toPandas()
        flat = np.zeros(STATES * (1 + STATES + CLASSES))
        flat[sums["place"]] = sums["amount"]
        start, steps, emits = np.split(flat, [STATES, STATES * (1 + STATES)])
        machine = _machine(Expected(start, steps.reshape(STATES, STATES), emits.reshape(CLASSES, STATES)), share)
    return LanguageModel(machine, common, counts, n + words + 1, texts_seen, int(n.sum()), int(words.sum()), table)


def score_language(docs: DataFrame, model: LanguageModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every document.

    Scores are log10 probabilities: ``base_score`` by smoothed word counts
    alone, ``score`` by the model. ``carry`` names the columns in ``row``.
    """
    machine, common, texts = model.machine, model.common, model.texts
    room, weight = np.log10(model.class_room), np.log10(model.counts + 1.0)

    def read(batches):
        for part in W.slices(batches):
            codes, vocabulary, starts = W.split(part.column("text"), lower=True)
            kinds, place = _classes(vocabulary, common)
            seen, ends = _sequences(kinds[codes], starts)
            known = np.append(place >= 0, False)
            worth = np.where(known[:-1], weight[np.maximum(place, 0)], 0.0) if len(weight) else np.zeros(len(place))
            total = lambda values, at: np.diff(np.concatenate([[0], np.cumsum(values)])[at])
            rare = np.flatnonzero(~known[codes])
            words = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, starts).astype(np.int32)),
                                             vocabulary.take(pa.array(codes[rare])))
            yield pa.RecordBatch.from_arrays([
                part.column("row"), pa.array(np.diff(ends)), pa.array(total(known[codes], starts) + int(texts > 0)),
                pa.array(total(worth[codes], starts) + np.log10(texts + 1)),
                pa.array(log_likelihood(machine, seen, ends) / np.log(10) - total(room[seen], ends)), words],
                ["row", "n_tokens", "n_known", "counted", "shape", "rare"])

    rows = docs.select(F.struct(*(carry or ["*"])).alias("row"), F.col(text).cast("string").alias("text"))
    zero = F.lit(0.0)
    kind = rows.select("row", F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                       zero.alias("counted"), zero.alias("shape"), F.array(F.lit("")).alias("rare")).schema
    read_rows = stored(rows.mapInArrow(read, kind).withColumn("place", F.monotonically_increasing_id()), "read_texts")
    rare = (read_rows.select("place", F.explode("rare").alias("word")).join(model.table, "word")
            .groupBy("place").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("worth")))
    counted = F.col("counted") + F.coalesce("worth", zero)
    return read_rows.drop("rare").join(rare, "place", "left").select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (counted - F.col("n_tokens") * float(np.log10(model.tokens + model.words + 1))).alias("base_score"),
        (counted + F.col("shape")).alias("score"))
