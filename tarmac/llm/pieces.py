"""Sampled SentencePiece segmentations that decode to the very same text.

All ways to cut a word into vocabulary pieces form a lattice. A forward pass
sums their probabilities, and each occurrence of a word draws one path backwards
from its end, piece by piece, in proportion to those sums. The draws depend on
the row's key and the word's place alone, so a row is always cut the same way.
Words of any length are one lattice; the sums of long ones are kept as logarithms.

A piece's probability falls with its rank in the vocabulary. Characters without
a piece, and the vocabulary's own space mark where a text holds it, are written
as bytes, so nothing is lost. Null gives null; an empty text has no pieces.
Repeated rows are cut alike; a null key counts as a key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import words as W

SPACE = "▁"
LONG = 48               # letters beyond which a word's sums could leave the range of a double
NEVER = 0x110000        # stands where no piece may match
SLICE = 1 << 20         # bytes of text cut at once
DECODED = 1 << 20       # piece ids spelled at once
UNKNOWN = 1e-6          # probability of a character written as bytes
FLATNESS = 0.3          # power on each path's probability; smaller draws more varied paths

_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, np.uint64(base))
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Pieces:
    """A SentencePiece vocabulary."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        spelling = [b""] * self.size
        self.of_byte = np.zeros(256, dtype=np.int32)
        texts, ids = [], []
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                spelling[i] = bytes([int(piece[3:-1], 16)])
                self.of_byte[int(piece[3:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                spelling[i] = piece.replace(SPACE, " ").encode()
                texts.append(piece)
                ids.append(i)
        self.spelling = pa.array(spelling, pa.binary())
        self.longest = max(map(len, texts))
        chance = np.array([1.0 / (1.0 - min(0.0, model.get_score(i))) for i in ids])
        self.chance = np.zeros(self.size + 1)  # the last one stands for "no piece"
        self.chance[ids] = (chance / chance.sum()) ** FLATNESS
        codes = [np.frombuffer(t.encode("utf-32-le"), "<u4").astype(np.uint64) for t in texts]
        power = _powers(_P, self.longest)
        keys = np.array([((c + np.uint64(1)) * power[: len(c)]).sum(dtype=np.uint64) for c in codes], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(ids, dtype=np.int32)[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[W.mix(keys) >> np.uint64(44)] = True

    def _lattice(self, units: pa.Array):
        """Letters of all units (a stop after each), where units start, and the piece of each start and length."""
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(units)], pa.int32()), units), "\x00")[0].as_py()
        letters = np.frombuffer((joined + "\x00" * (len(units) > 0)).encode("utf-32-le"), "<u4").astype(np.uint64)
        sizes = pc.utf8_length(units).to_numpy(False).astype(np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        marks = np.zeros(len(letters), dtype=bool)
        marks[starts] = True
        plain = letters.copy()
        letters[(letters == ord(SPACE)) & ~marks] = NEVER
        letters[starts + sizes] = NEVER
        sums = np.concatenate([[np.uint64(0)], np.cumsum((letters + np.uint64(1)) * _powers(_P, len(letters))[:-1], dtype=np.uint64)])
        back = _powers(_P_INVERSE, len(letters))
        found = np.full((self.longest, len(letters)), -1, dtype=np.int32)
        begins = np.arange(len(letters))
        room = np.repeat(starts + sizes, sizes + 1) - begins  # letters up to the unit's end
        for n in range(1, self.longest + 1):
            begins = begins[room[begins] >= n]
            keys = (sums[begins + n] - sums[begins]) * back[begins]
            some = self.maybe[W.mix(keys) >> np.uint64(44)]
            keys, where = keys[some], begins[some]
            at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
            right = self.keys[at] == keys
            found[n - 1, where[right]] = self.ids[at[right]]
        return plain, starts, sizes, found

    def sample(self, texts: pa.Array, keys: np.ndarray) -> pa.Array:
        """Piece ids of each text, drawn by its key."""
        lists = pc.split_pattern(pc.fill_null(texts, ""), " ")
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(False))]).astype(np.int64)
        units = pc.binary_join_element_wise(pa.scalar(SPACE), lists.flatten(), "")
        coded = units.dictionary_encode()
        unit = coded.indices.to_numpy(False).astype(np.int64)
        letters, starts, sizes, found = self._lattice(coded.dictionary)
        long = sizes > LONG

        # Characters without a piece get numbers beyond the vocabulary.
        bare = np.flatnonzero(found[0] < 0)
        odd, number = np.unique(letters[bare], return_inverse=True)
        found[0, bare] = self.size + 1 + number
        chance = np.concatenate([self.chance, np.full(len(odd), UNKNOWN)])

        # Every piece adds its start's sum to its end, in order of the letters before its end.
        inside = found >= 0
        inside[:, starts + sizes] = False
        inside[:, np.repeat(long, sizes + 1)] = False
        length, begin = np.nonzero(inside)
        end = begin + length + 1
        depth = (end - np.repeat(starts, sizes + 1)[begin]).astype(np.int16)
        order = np.argsort(depth, kind="stable")
        begin, end, weight = begin[order], end[order], chance[found[length, begin]][order]
        ahead = np.zeros(len(letters))
        ahead[starts] = 1
        bounds = np.cumsum(np.bincount(depth, minlength=1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            np.add.at(ahead, end[a:b], ahead[begin[a:b]] * weight[a:b])
        found[found < 0] = self.size

        doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
        seed = W.mix(keys[doc] + np.arange(len(unit), dtype=np.uint64) - offsets[:-1].astype(np.uint64)[doc])
        who = np.flatnonzero(~long[unit])
        node, low = (starts + sizes)[unit[who]], starts[unit[who]]
        drawn, step = self._sample_long(unit, long, starts, sizes, found, chance, seed), 0
        while len(who):
            step += 1
            dice = (W.mix(seed[who] + np.uint64(step)) >> np.uint64(11)) / float(1 << 53)
            rest = dice * ahead[node]
            took, taken = np.zeros(len(who), dtype=np.int64), np.zeros(len(who), dtype=np.int64)
            open_ = np.arange(len(who))
            for k in range(1, self.longest + 1):
                open_ = open_[node[open_] - k >= low[open_]]
                begin = node[open_] - k
                piece = found[k - 1, begin]
                weight = ahead[begin] * chance[piece]
                some = weight > 0
                took[open_[some]], taken[open_[some]] = k, piece[some]
                rest[open_] -= weight
                open_ = open_[rest[open_] >= 0]
                if not len(open_):
                    break
            node = node - took
            drawn.append((who, node, taken))
            left = node > low
            node, low, who = node[left], low[left], who[left]
        who, node, piece = (np.concatenate(x) for x in zip(*drawn)) if drawn else (np.zeros(0, np.int64),) * 3
        order = np.argsort((who << 32) | (node - starts[unit[who]]), kind="stable")
        who, piece = who[order], piece[order]
        if len(odd) and (piece > self.size).any():
            spelled = [self.of_byte[list(chr(int(c)).encode())] for c in odd]
            width = np.concatenate([np.ones(self.size + 1, dtype=np.int64), [len(s) for s in spelled]])[piece]
            at = np.cumsum(width) - width
            flat = np.repeat(piece, width)
            for i in np.flatnonzero(piece > self.size):
                flat[at[i] : at[i] + width[i]] = spelled[piece[i] - self.size - 1]
            who, piece = np.repeat(who, width), flat
        ends = np.searchsorted(who, offsets)
        empty = pc.equal(pc.binary_length(pc.fill_null(texts, "")), 0).to_numpy(False)
        if empty.any():
            keep = ~np.repeat(empty, np.diff(ends))
            piece, ends = piece[keep], np.concatenate([[0], np.cumsum(np.where(empty, 0, np.diff(ends)))])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(piece.astype(np.int32)),
                                        mask=pc.is_null(texts) if texts.null_count else None)

    def _sample_long(self, unit, long, starts, sizes, found, chance, seed) -> list[tuple[np.ndarray, ...]]:
        """Word number, start and piece of the paths drawn for long words."""
        drawn, lengths = [], np.arange(self.longest)
        with np.errstate(divide="ignore"):
            logs = np.log(chance)
        own = np.flatnonzero(long[unit])
        own = own[np.argsort(unit[own], kind="stable")]
        last = -1
        for who in own:
            start, size = starts[unit[who]], sizes[unit[who]]

            def ways(end: int) -> tuple[np.ndarray, np.ndarray]:
                """The pieces that end there, and the logarithm of all paths through each."""
                back = lengths[:end]
                pieces = found[back, start + end - 1 - back]
                return pieces, ahead[end - 1 - back] + logs[pieces]

            if unit[who] != last:
                last, ahead = unit[who], np.zeros(size + 1)
                for end in range(1, size + 1):
                    _, sums = ways(end)
                    top = sums.max()
                    ahead[end] = top + np.log(np.exp(sums - top).sum())
            dice = (W.mix(seed[who] + np.arange(1, size + 1, dtype=np.uint64)) >> np.uint64(11)) / float(1 << 53)
            end, begins, taken = int(size), [], []
            while end:
                pieces, sums = ways(end)
                parts = np.cumsum(np.exp(sums - ahead[end]))
                pick = int(np.searchsorted(parts, dice[len(taken)] * parts[-1], "right"))
                end -= pick + 1
                begins.append(start + end)
                taken.append(pieces[pick])
            drawn.append((np.full(len(taken), who), np.array(begins), np.array(taken)))
        return drawn

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of piece ids."""
        ends, texts, start = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(False).astype(np.int64)), [], 0
        while start < len(ids):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + DECODED, "right")))
            part = ids.slice(start, end - start)
            offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(False))])
            spelled = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), self.spelling.take(part.flatten()))
            joined = pc.utf8_slice_codeunits(pc.binary_join(spelled, b"").cast(pa.string()), 1)
            texts.append(pc.if_else(part.is_valid(), joined, pa.scalar(None, pa.string())))
            start = end
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())


def sample_pieces(docs: DataFrame, vocabulary: str, key: Column | str = "doc_id", text: str = "text",
                  carry: list[str] | None = None) -> DataFrame:
    """``row``, the ids of its ``pieces``, and whether they decode to the same text (``lossless``).

    ``vocabulary`` is the path of a SentencePiece model, and ``carry`` names the
    input columns that ``row`` holds (all by default).
    """
    rows = docs.select(F.struct(*(carry or ["*"])).alias("row"), F.xxhash64(key).alias("key"),
                       F.col(text).cast("string").alias("text"))

    def run(batches):
        model = Pieces(vocabulary)
        for batch in batches:
            texts, start = batch.column("text"), 0
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(False).astype(np.int64))
            while start < len(batch):
                end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE, "right")))
                part = batch.slice(start, end - start)
                ids = model.sample(part.column("text"), part.column("key").to_numpy(False).view(np.uint64))
                same = pc.fill_null(pc.equal(model.decode(ids), part.column("text")), True)
                yield pa.RecordBatch.from_arrays([part.column("row"), ids, same], ["row", "pieces", "lossless"])
                start = end

    return rows.mapInArrow(run, rows.select("row", F.lit(None).cast("array<int>").alias("pieces"),
                                            F.lit(None).cast("boolean").alias("lossless")).schema)


def decode_pieces(vocabulary: str):
    """A column function from piece ids to their text."""
    from collections.abc import Iterator

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Pieces(vocabulary)
        for ids in batches:
            yield model.decode(ids)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")
