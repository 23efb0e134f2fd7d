"""Quality rules judged per document and per host.

Each document is measured over its whole text. A document that breaks a base
rule (too short, or mostly repeated phrases) or a hard limit is rejected. The
share of documents that break any soft limit is taken per host and shrunk
towards all hosts by a beta prior fitted to the hosts' own rates, so that a
host with three pages is not judged on three pages. Documents between a soft
and a hard limit are kept, unless their host is in ill repute.

A null text has no words, so it fails. Null hosts form one host. Repeated rows
are judged alike and each comes back. The input's own columns are untouched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import words as W
from tarmac.llm.tables import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of its words (or lines) a document may spend on each fault.
SOFT_LIMITS = {"n_symbols": 0.1, "n_repeat_words": 0.2, "n_dup_lines": 0.2}
HARD_LIMITS = {"n_symbols": 0.3, "n_repeat_words": 0.5, "n_dup_lines": 0.35}
# A host whose shrunken share of faulty documents is above this loses the benefit of the doubt.
HOST_LIMIT = 0.4

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _repeated_words(codes: np.ndarray, size: int) -> int:
    """Words inside three-word windows that occur at least twice; codes are below ``size``."""
    if len(codes) < 4:
        return 0
    if size >= 1 << 21:  # else three codes fit one integer
        pairs = np.unique(codes[:-1] * size + codes[1:], return_inverse=True)[1]
        windows = pairs[:-1] * size + codes[2:]
    else:
        windows = (codes[:-2] * size + codes[1:-1]) * size + codes[2:]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    twice = np.isin(windows, repeated)
    inside = np.zeros(len(codes), dtype=bool)
    for i in range(3):
        inside[i : i + len(twice)] |= twice
    return int(inside.sum())


def _line_counts(text: str | None) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def _measure(texts: pa.Array) -> pa.Array:
    codes, vocabulary, starts = W.split(texts)
    lengths = pc.utf8_length(vocabulary).to_numpy(False).astype(np.int64)
    chars = np.concatenate([[0], np.cumsum(lengths[codes])])
    lines = [_line_counts(t) for t in texts.to_pylist()]
    found = {
        "n_words": np.diff(starts),
        "word_chars": chars[starts[1:]] - chars[starts[:-1]],
        "n_symbols": pc.fill_null(pc.count_substring_regex(texts, "[#*$%&|<>]"), 0).to_numpy(False),
        "n_dup_lines": [d for _, d in lines],
        "n_repeat_words": [_repeated_words(codes[a:b], len(vocabulary)) for a, b in zip(starts[:-1], starts[1:])],
        "n_lines": [n for n, _ in lines],
    }
    return pa.StructArray.from_arrays([pa.array(found[m], pa.int64()) for m in MEASURES], list(MEASURES))


def measure_documents(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row`` (the input row's columns in ``carry``, or all, as a struct) and the measures of its text."""
    measure = W.column_function(lambda: _measure, "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">")
    return (docs.select(F.struct(*(carry or ["*"])).alias("row"), measure(F.col(text).cast("string")).alias("found"))
            .select("row", "found.*"))


def _beyond(limits: dict[str, float]) -> Column:
    base = {"n_symbols": "n_words", "n_repeat_words": "n_words", "n_dup_lines": "n_lines"}
    hit = F.lit(False)
    for measure, limit in limits.items():
        hit = hit | (F.col(measure) > limit * F.col(base[measure]))
    return hit


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """``host``, ``host_docs`` and ``host_rate``: the shrunken share of faulty documents per host.

    The beta prior comes from the mean and variance of the hosts' rates, less
    the variance that counting alone would cause (method of moments).
    """
    hosts = stored(measured.groupBy(F.col(f"row.`{host}`").cast("string").alias("host")).agg(
        F.count("*").alias("host_docs"),
        F.sum((base_failed() | _beyond(SOFT_LIMITS)).cast("long")).alias("faulty")), "host_rates")
    rate = F.col("faulty") / F.col("host_docs")
    seen = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"),
                     F.avg(1 / F.col("host_docs")).alias("noise")).first()
    mean = min(max(seen["mean"] or 0.0, 1e-6), 1 - 1e-6)
    spread = max((seen["var"] or 0.0) - mean * (1 - mean) * (seen["noise"] or 0.0), 1e-6)
    weight = max(mean * (1 - mean) / spread - 1, 1.0)
    return hosts.select("host", "host_docs",
                        ((F.col("faulty") + mean * weight) / (F.col("host_docs") + weight)).alias("host_rate"))


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text",
                    carry: list[str] | None = None) -> DataFrame:
    """``row``, its measures, ``base_failed``, ``host_rate`` and ``kept`` for every document.

    ``carry`` names the input columns that ``row`` holds (the host's among
    them), all by default. Each text is measured once.
    """
    measured = stored(measure_documents(docs, text, carry), "measured_documents")
    hosts = host_rates(measured, host).withColumnRenamed("host", "_host")
    judged = measured.join(hosts, F.col(f"row.`{host}`").cast("string").eqNullSafe(F.col("_host")), "left")
    ill_reputed = F.coalesce(F.col("host_rate"), F.lit(0.0)) > HOST_LIMIT
    fine = ~base_failed() & ~_beyond(HARD_LIMITS) & ~(ill_reputed & _beyond(SOFT_LIMITS))
    return judged.select("row", *MEASURES, base_failed().alias("base_failed"), "host_rate", fine.alias("kept"))


def keep_good_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The documents that pass, with the input's columns."""
    return judge_documents(docs, host, text).where("kept").select("row.*")
