"""Token counts of whole texts without tokenising most of their words.

Before the job, every string of the vocabulary that the tokenizer's merges turn
back into one token is proven and kept. A text's words are then counted through
their pre-tokens, the strings that the tokenizer merges one by one: a pre-token
among the proven strings is one token, and only the others are merged. Counts equal
those of encoding the whole text without added special tokens. Strings that are
special tokens count as such where they stand in a text.

This holds for tokenizers that drop white space; any other is refused. Null reads
as an empty text, which has no tokens. Repeated rows are counted like others.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import words as W

LIMIT = 2048
CACHED_STRINGS = 400_000    # of at most CACHED_LETTERS characters each, per task
CACHED_LETTERS = 40
_LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"
_MARKS = r"!-/:-@\[-^`{-~"    # ASCII punctuation


def whole_tokens(path: str) -> frozenset[str]:
    """Pre-tokens that are one token by themselves, in the letters that the vocabulary is written in."""
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.encode(" \n ", add_special_tokens=False).ids:
        raise ValueError(f"{path} has tokens for white space, so words cannot be counted one by one")
    model = tokenizer.model
    end = model.end_of_word_suffix or ""
    strings = (t.removesuffix(end) for t in tokenizer.get_vocab(with_added_tokens=False) if t.endswith(end))
    return frozenset(s for s in strings if s and len(model.tokenize(s)) == 1)


def word_counter(path: str, whole: frozenset[str]) -> Callable[[str], int]:
    """A function that counts the tokens of one word (a string without white space around it).

    Most words are Latin letters with punctuation after them. Where the tokenizer
    lower-cases and parts the two, which is tried out first, their pre-tokens are
    read off directly; those of other words come from the tokenizer's own steps.
    """
    tokenizer = Tokenizer.from_file(path)
    normalise, split, merge = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
    specials = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    special = re.compile("|".join(specials) or r"(?!)").search
    letters = {ord(c): split(c)[0][0] for c in map(chr, range(128, 256)) if re.match(f"[{_LETTERS}]", c)}
    plain = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)").fullmatch
    if [p for p, _ in split(normalise("Éa,.;"))] != ["éa".translate(letters), ",.;"]:
        plain = re.compile(r"(?!)").fullmatch
    known: dict[str, int] = {}

    def pre_token(found: str) -> int:
        if found in whole:
            return 1
        n = known.get(found)
        if n is None:
            n = len(merge(found))
            if len(found) <= CACHED_LETTERS:
                if len(known) >= CACHED_STRINGS:
                    known.clear()
                known[found] = n
        return n

    def count(word: str) -> int:
        if special(word):
            return len(tokenizer.encode(word, add_special_tokens=False).ids)
        simple = plain(word)
        if simple:
            found = simple[1].lower()
            return pre_token(found if found.isascii() else found.translate(letters)) + (pre_token(simple[2]) if simple[2] else 0)
        return sum(pre_token(p) for p, _ in split(normalise(word)))

    return count


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT, text: str = "text",
                 carry: list[str] | None = None) -> DataFrame:
    """``row``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for every document.

    ``tokenizer`` is the path of a tokenizer file that executors can read, and
    ``carry`` names the input columns that ``row`` holds (all by default). The
    proven strings are part of the vocabulary, so they are sent to every task.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))

    def counter() -> Callable[[pa.Array], pa.Array]:
        count = word_counter(tokenizer, whole.value)

        def run(texts: pa.Array) -> pa.Array:
            codes, vocabulary, starts = W.split(texts)
            sizes = np.fromiter(map(count, vocabulary.to_pylist()), np.int64, len(vocabulary))
            ends = np.concatenate([[0], np.cumsum(sizes[codes])])
            return pa.array(ends[starts[1:]] - ends[starts[:-1]], pa.int64())
        return run

    value = F.col(text).cast("string")
    found = docs.select(F.struct(*(carry or ["*"])).alias("row"),
                        F.coalesce(F.octet_length(value), F.lit(0)).cast("long").alias("n_bytes"),
                        W.column_function(counter, "bigint")(value).alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
