"""Spelling variants, token counts and ranked search on small made-up rows, against plain brute-force versions."""

import math
import os
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import ranking, spelling, token_counts

WORDS = ["signal", "signals", "sinal", "signet", "Harbour", "harbor", "hárbour", "letter", "leter", "lettter", "étagère", "x" * 90, "of", "in"]


def text(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, empty, odd characters, very long, ties, and a repeated row."""
    special = "<|endoftext|>x don't 12345 ½ ﬁne İs\xa0日本語… ÉTÉ,.; <|ENDOFTEXT|> \x00\x1f '' a_b é"
    return [(1, text(1, 60)), (2, text(2, 60)), (3, None), (4, ""), (5, " \n\t "), (6, special), (7, text(3, 30_000)), (8, "of in"),
            (9, "IN of"), (9, "IN of"), (None, text(4, 9)), (10, "lonely étagère"), (11, "letter" * 400 + ", ...")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The columns ``row``, ``n`` and ``word`` clash with names the operators use inside."""
    return spark.createDataFrame([(*r, 1, 2, "a") for r in rows], "doc_id long, text string, row int, n int, word string").repartition(3)


def test_token_counts_equal_whole_encodings(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    want = []
    for doc, value in rows:
        n = len(encode(value or "", add_special_tokens=False).ids)
        want.append((doc or 0, len((value or "").encode()), n, n > 20))
    found = token_counts.count_tokens(docs, path, limit=20).collect()
    assert sorted((r["row"]["doc_id"] or 0, r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in found) == sorted(want)
    with pytest.raises(ValueError, match="white space"):
        token_counts.whole_tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spellings_match_brute_force(spark, docs, rows):
    # Made-up counts: chains of forms, ties between near words, double letters, and words too rare or short.
    extra = {"grammar": 700, "grammer": 130, "gramer": 20, "gramar": 30, "grramar": 5, "ggrammar": 4, "bottle": 40, "battle": 40, "bettle": 8}
    more = spark.createDataFrame([(" ".join([w] * n),) for w, n in extra.items()], "text string")
    counts = Counter(extra)
    for _, value in rows:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}
    found = [tuple(r) for r in spelling.group_spellings(docs.select("text").union(more)).select(
        "word", "n", "n_near", "form", "form_n", "root").collect()]
    assert len(found) == len(want) and set(found) == want
    assert root("grramar") == "grammar" and form["bettle"] == "battle"


def brute_force_ranking(rows, queries, k):
    def split(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))

    found = [(doc, Counter(split(value))) for doc, value in rows if doc is not None and split(value)]
    total, held = sum(sum(c.values()) for _, c in found), Counter(t for _, c in found for t in c)
    want = []
    for item, value in queries:
        scored = []
        for doc, own in found:
            m = 25 + 75 * sum(own.values()) * len(found) // total
            score = sum(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in split(value) if own[t])
            if score > 0:
                scored.append((-score, doc))
        want += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scored)[:k])]
    return want


@pytest.mark.parametrize("small", [False, True])
def test_ranking_matches_brute_force(spark, docs, rows, small, monkeypatch):
    """Also with tiny indexes and query blocks, so that thresholds carry over from one to the next."""
    if small:
        monkeypatch.setattr(ranking, "POSTINGS", 250)
        monkeypatch.setattr(ranking, "DEPTH", 1)
        monkeypatch.setattr(ranking, "QUERIES", 2)
    many = [(100 + i, text(50 + i, 3 + i % 40)) for i in range(150)]
    queries = [("a", "signal of harbor signal"), ("b", None), ("c", "..."), ("d", "unheard words"), ("e", text(9, 40)), ("f", "Of IN"),
               ("a", "signal of harbor signal"), (None, "étagère ½")]
    documents = docs.select("doc_id", "text").union(spark.createDataFrame(many, "doc_id long, text string"))
    found = ranking.rank_documents(documents, spark.createDataFrame(queries, "item string, text string"), k=7)
    got = [(r["query"]["item"] or "", r["rank"], r["id"], r["score"]) for r in found.collect()]
    want = brute_force_ranking(rows + many, [(i or "", q) for i, q in dict.fromkeys(queries)], 7)
    assert sorted(got) == sorted(want) and len(want) > 20


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.where("false")
    assert spelling.group_spellings(none).count() == 0
    assert token_counts.count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    query = spark.createDataFrame([("a", "signal")], "item string, text string")
    for found, asked in product((none, docs), (query.where("false"), query)):
        assert (ranking.rank_documents(found, asked).count() > 0) == (found is docs and asked is query)
