"""Spelling variants of words, found in a permuterm index.

Two words are near if one inserted, deleted or replaced character parts them. Each
word is closed with a mark and stands in the index under all its rotations, such as
``house$``, ``ouse$h``, ``use$ho``. A rotation without its last letter is the word
without that letter, so an edit there becomes an equal prefix: words that differ by a
replaced letter share it, and a word that lacks the letter has it as a whole rotation.
A group of equal prefixes holds at most one word per letter of the alphabet and one
whole rotation, so it stays small however many words there are.

A word's form is its commonest near word, where that is so much commoner that the word
looks like a misspelling of it. Its root is the last of the forms of forms.

Words are runs of Latin letters (``A-Z``, ``a-z``, ``À-ÿ``) with A-Z in lower case.
Null texts have none, and repeated rows count again. The index grows with the square of a
word's length, which matters only for runs of tens of thousands of letters.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil, log

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import words as W
from tarmac.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
COMMONER = 5                # times as often as a word is its form at least
LONG_KEY = 64               # prefixes beyond this length are compared by digest


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``min_letters`` or more."""
    def run(batches):
        find = re.compile(f"[{LETTERS}]{{{min_letters},}}").findall
        for part in W.slices(batches):
            found = Counter()
            for value in pc.ascii_lower(part.column("text").drop_null()).to_pylist():
                found.update(find(value))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    texts = docs.select(F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` (how many of ``words`` are near it) and ``best`` (``n`` and ``word`` of the commonest, or null).

    ``words`` has distinct ``word`` values and their ``n``.
    """
    turned = words.select("word", "n", F.explode(F.expr("sequence(0, length(word))")).alias("i")).withColumn(
        "rotation", F.expr("concat(substr(word, i + 1), '$', substr(word, 1, i))"))
    # Leaving out any letter of a double one gives the same word: only the first of them counts as left out.
    first = F.expr("i = 1 OR substr(word, i, 1) <> substr(word, i - 1, 1)")

    def entry(prefix: Column, whole: bool, drops: Column) -> Column:
        return F.struct(prefix.alias("prefix"), F.struct(
            (-F.col("n")).alias("less"), "word", F.lit(whole).alias("whole"), drops.alias("drops")).alias("entry"))

    entries = turned.select(F.inline(F.array(
        entry(F.col("rotation"), True, F.lit(False)),
        entry(F.expr("if(i > 0, substr(rotation, 1, length(rotation) - 1), null)"), False, first)))).where("prefix IS NOT NULL")
    key = F.when(F.length("prefix") > LONG_KEY, F.md5(F.col("prefix").cast("binary"))).otherwise(F.col("prefix"))
    groups = entries.groupBy(key.alias("prefix")).agg(F.sort_array(F.collect_list("entry")).alias("group")).where(F.size("group") > 1)
    partners = F.expr("""transform(group, a -> struct(a.word, a.less, filter(group, b -> a.word <> b.word AND
        if(a.whole, b.drops, if(b.whole, a.drops, true))) AS near))""")
    found = groups.select(F.inline(partners)).where(F.size("near") > 0).select(
        "word", (-F.col("less")).alias("n"), F.size("near").cast("long").alias("n_near"),
        F.struct(F.col("near")[0]["less"].alias("less"), F.col("near")[0]["word"].alias("word")).alias("best"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    return found.unionByName(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n", "n_near", F.when(F.col("best").isNotNull(), F.struct((-F.col("best.less")).alias("n"), "best.word")).alias("best"))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root`` for the links ``word``, ``form``; no word occurs more than ``most`` times.

    Each round doubles the length of every step. Forms are commoner than their
    words by a factor, so a chain of them has few links.
    """
    links = max(1, ceil(log(max(most, 1), COMMONER)))
    jumps = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(links, 2))):
        ahead = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumps = stored(jumps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")
    return jumps


def group_spellings(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every word that occurs MIN_COUNT times or more."""
    words = stored(count_words(docs, text=text).where(F.col("n") >= MIN_COUNT), "words")
    is_form = F.col("best.n") >= COMMONER * F.col("n")
    found = stored(near_words(words).select("word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"),
                                            F.when(is_form, F.col("best.n")).alias("form_n")), "near_words")
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(found.where("form IS NOT NULL"), most)
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
