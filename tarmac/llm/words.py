"""Words of Arrow text columns as integer codes over a vocabulary.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

# Text handled at once inside a task; longer batches are cut between rows.
SLICE_BYTES = 8 << 20


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of at most SLICE_BYTES of text each, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield start, end
        start = end


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most SLICE_BYTES of text, or one row."""
    for batch in batches:
        for start, end in text_slices(batch.column(column)):
            yield batch.slice(start, end - start)


def column_function(make: Callable[[], Callable[[pa.Array], pa.Array]], kind: str):
    """A column function over texts from a function of one Arrow slice.

    ``make`` runs once per task, so tables it needs are built once.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_slice = make()
        for texts in batches:
            parts = [of_slice(texts.slice(a, b - a)) for a, b in text_slices(texts)]
            yield pa.concat_arrays(parts) if parts else of_slice(texts)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)


def split(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Word codes of all texts in a row, the vocabulary they index, and where each text starts.

    The offsets have one entry more than there are texts. Null reads as empty;
    ``lower`` folds A-Z only.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(False))]).astype(np.int64)
    flat = lists.flatten()
    real = pc.not_equal(flat, "").to_numpy(False)
    if not real.all():
        offsets = np.concatenate([[0], np.cumsum(real)]).astype(np.int64)[offsets]
        flat = flat.filter(pa.array(real))
    coded = flat.dictionary_encode()
    return coded.indices.to_numpy(False).astype(np.int64), coded.dictionary, offsets


def hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every task."""
    return pd.util.hash_array(vocabulary.to_numpy(False).astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of a 64-bit hash)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive word hashes."""
    total = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        total = mix(total + words[i : i + len(total)] + np.uint64(i + 1))
    return total
