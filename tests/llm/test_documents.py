"""Corpus operators on small made-up documents, against plain brute-force versions."""

from pathlib import Path

import numpy as np
import pytest

from tarmac.llm import licenses, markov, near, quality, repeats, toxicity

WORDS = [f"w{i}" for i in range(400)]


def text(seed, n, lines=12):
    picked = np.random.default_rng(seed).choice(WORDS, n)
    return "\n".join(" ".join(picked[i : i + lines]) for i in range(0, n, lines))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, a shared passage, nulls, empty, odd white space, repeated rows."""
    base, passage = text(1, 300), text(2, 40)
    edited = base.split(" ")
    edited[50] = "changed"
    return [
        (1, base, "a", 7), (2, base, "a", 7), (3, " ".join(edited), "a", 7), (4, text(3, 120) + "\n" + passage, "b", None),
        (5, text(4, 90) + " " + passage + " tail", None, 1), (6, None, "b", 1), (7, "", "b", 1), (8, " \t\v\n ", "b", 1),
        (9, "one two", "b", 1), (10, "One  two", "b", 1), (11, text(5, 60) + "\xa0x▁ \x1fy", "c", 1),
        (5, text(4, 90) + " " + passage + " tail", None, 1), (None, base, "c", 1), (12, "same again now " * 40, "c", 1),
        (13, text(6, 25_000), "c", 1),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The columns ``row``, ``kept`` and ``text_a`` clash with names the operators use inside."""
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, kept int, row int").repartition(3)


def split(value, lower=False):
    found = (value or "").encode()
    return (found.lower() if lower else found).split()


def test_repeats_match_brute_force(docs, rows):
    first = {}
    for doc, value, *_ in rows:
        if doc is not None:
            words = split(value)
            for i in range(len(words) - 12):
                key = tuple(words[i : i + 13])
                first[key] = min(doc, first.get(key, doc))
    want = []
    for doc, value, *_ in rows:
        words = split(value)
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if doc is not None and first[tuple(words[i : i + 13])] < doc:
                gone[i : i + 13] = [True] * 13
        want.append((doc or 0, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    found = [(r["row"]["doc_id"] or 0, r["n_words"], r["n_removed"], r["kept_text"]) for r in repeats.cut_repeats(docs).collect()]
    assert sorted(found) == sorted(want)
    assert sum(r[2] for r in want) > 300


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, rows, size, percent):
    sets = []
    for doc, value, *_ in rows:
        words = split(value, lower=True)
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and 100 * len(one & two) >= percent * len(one | two):
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for i, (doc, *_) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        want.append((doc or 0, len(sets[i]), min(ids) if sets[i] else doc))
    found = [(r.doc_id or 0, r.n_shingles, r.component_id) for r in near.near_duplicates(docs, size, percent).collect()]
    assert sorted(found) == sorted(want)


def test_one_document_of_each_group_stays_with_its_columns(docs):
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 2 not in ids and 3 not in ids and ids.count(1) == 1 and ids.count(5) == 1 and {6, 7, 8} <= set(ids)


def test_rows_that_share_or_lack_an_id_are_judged_by_their_text(spark):
    """Made-up rows: an unrelated text under the id of a copy, and a chain whose middle has no id."""
    schema, one, two = "doc_id long, text string", text(30, 200), text(31, 200)
    kept = near.drop_near_duplicates(spark.createDataFrame([(1, one), (5, one), (5, two), (7, two), (7, two), (None, one)], schema))
    assert sorted(map(tuple, kept.collect())) == [(1, one), (5, two)]
    words = np.random.default_rng(32).choice(WORDS, 460)
    chain = [(i, " ".join(words[at : at + 400])) for i, at in ((1, 0), (None, 30), (3, 60))]
    found = near.near_duplicates(spark.createDataFrame(chain, schema))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(1, 1), (None, 1), (3, 1)}
    apart = near.near_duplicates(spark.createDataFrame([chain[0], chain[2]], schema))
    assert {r.component_id for r in apart.collect()} == {1, 3}


def test_large_groups_link_through_any_member(spark):
    """A made-up chain: each text shares most runs with the next, the ends share little."""
    words = np.random.default_rng(9).choice(WORDS, 2000)
    rows = [(i, " ".join(words[i * 12 : i * 12 + 400])) for i in range(60)]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_quality_measures_and_verdicts(docs, rows):
    found = {r["row"]["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    assert (found[12]["n_words"], found[12]["n_repeat_words"], found[12]["base_failed"]) == (120, 120, True)
    assert found[6]["n_words"] == found[8]["n_words"] == 0 and not found[6]["kept"]
    assert found[1]["kept"] and found[4]["kept"]
    assert found[1]["word_chars"] == sum(map(len, rows[0][1].split()))
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_ill_reputed_hosts_lose_the_benefit_of_the_doubt(spark):
    """Made-up pages: a borderline page passes at a good host and fails at a bad one."""
    border = text(20, 200) + " #" * 40
    rows = [("good", text(i, 100)) for i in range(40)] + [("bad", "# " * 200) for _ in range(40)] + [("good", border), ("bad", border)]
    found = quality.judge_documents(spark.createDataFrame(rows, "source string, text string")).where("n_words = 240").collect()
    assert {r["row"]["source"]: r["kept"] for r in found} == {"good": True, "bad": False}


def test_toxicity_tolerates_changed_insults(spark):
    """Made-up sentences: the insult is an invented word, seen in training in its plain form only."""
    insult = "grobnackel"
    rows = [(i, text(100 + i, 30) + (f" {insult} " if i % 3 == 0 else " "), int(i % 3 == 0)) for i in range(240)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "key long, text string, toxic int"))
    tests = [text(900, 30) + " gro-bnackel", text(901, 30) + " grobxnackels", text(902, 500) + " GROBNACKEL!", text(903, 500), "", None]
    found = toxicity.score_toxicity(spark.createDataFrame([(i, t) for i, t in enumerate(tests)], "i int, text string"), model)
    scores = {r["row"]["i"]: r["score"] for r in found.collect()}
    assert min(scores[i] for i in (0, 1, 2)) >= 0.3 > max(scores[i] for i in (3, 4, 5))


def test_language_model_counts_and_forward_recursion(spark, docs, rows):
    train = docs.where("doc_id < 12")
    model = markov.learn_language(train)
    found = {r["row"]["doc_id"]: r for r in markov.score_language(docs, model).collect()}
    counts = {}
    for doc, value, *_ in rows:
        if doc is not None and doc < 12:
            for word in [*split(value, lower=True), None]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values()) + len(counts) + 1
    for doc, value, *_ in rows:
        words = [*split(value, lower=True), None]
        assert found[doc]["base_score"] == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / total) for w in words))
        assert (found[doc]["n_tokens"], found[doc]["n_known"]) == (len(words), sum(w in counts for w in words))
    # The likelihood sums over all state paths.
    classes, machine = np.array([3, 5, 0]), model.machine
    paths = 0.0
    for path in np.ndindex(*[markov.STATES] * 3):
        chance = machine.start[path[0]] * machine.emits[classes[0], path[0]]
        for t in (1, 2):
            chance *= machine.steps[path[t - 1], path[t]] * machine.emits[classes[t], path[t]]
        paths += chance
    assert markov.log_likelihood(machine, classes, np.array([0, 3]))[0] == pytest.approx(np.log(paths))


def test_expected_counts_equal_the_sum_over_all_paths(monkeypatch):
    """A random machine on made-up sequences, whole and in stretches of two tokens."""
    random = np.random.default_rng(5)
    draw = lambda *shape: random.uniform(0.1, 1, shape)
    start, steps, emits = draw(markov.STATES), draw(markov.STATES, markov.STATES), draw(markov.CLASSES, markov.STATES)
    machine = markov.Machine(start / start.sum(), steps / steps.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    classes = np.array([5, 9, 5])
    want, total = markov.Expected.none(), 0.0
    for path in np.ndindex(*[markov.STATES] * 3):
        chance = machine.start[path[0]] * np.prod([machine.steps[a, b] for a, b in zip(path, path[1:])]) * np.prod(
            machine.emits[classes, path])
        total += chance
        want.start[path[0]] += chance
        for a, b in zip(path, path[1:]):
            want.steps[a, b] += chance
        for c, state in zip(classes, path):
            want.emits[c, state] += chance
    found = markov.Expected.none()
    markov.expected_counts(machine, classes, np.array([0, 3]), found)
    for name in ("start", "steps", "emits"):
        assert np.allclose(getattr(found, name), getattr(want, name) / total, atol=1e-4)

    monkeypatch.setattr(markov, "STRETCH", 2)
    found = markov.Expected.none()
    markov.expected_counts(machine, np.array([5, 9, 5, 7, 0, 3, 0]), np.array([0, 5, 7]), found)
    assert [round(float(x.sum()), 3) for x in (found.start, found.steps, found.emits)] == [2, 5, 7]


def test_licenses_match_whatever_the_layout(spark):
    mit = licenses.KNOWN["MIT"]
    rows = [(1, "Copyright (c) 2020 Someone Invented\n\n" + mit.upper()), (2, mit.replace(" ", "\n  ").replace(",", "")),
            (3, mit + " And more."), (4, None), (5, "?!"), (6, "released under the MIT licence")]
    found = licenses.match_licenses(spark.createDataFrame(rows, "id int, text string"))
    assert {r["row"]["id"]: r["license"] for r in found.collect()} == {1: "MIT", 2: "MIT", 3: None, 4: None, 5: None, 6: "MIT-notice"}


def test_very_long_texts_and_lists_of_holders_are_digested(spark):
    """A made-up list of 100,000 copyright holders, one a line, and a long line without an end."""
    holders = "Copyright 2020 Someone,\n" + "Another Invented,\n" * 100_000 + "The Last Invented\n\n" + licenses.KNOWN["MIT"]
    rows = [(1, holders), (2, "Copyright 2020 " + "a, " * 1_000_000), (3, "word, \n" * 300_000)]
    found = {r["row"]["id"]: r for r in licenses.match_licenses(spark.createDataFrame(rows, "id int, text string")).collect()}
    assert found[1]["license"] == "MIT" and found[2]["digest"] is None and found[3]["license"] is None


def test_whole_licenses_match_with_any_title_and_holder(spark):
    """Made-up holders on top of real licence texts."""
    texts = dict(zip(*licenses.known_texts().select(["license", "text"]).to_pydict().values()))
    folder = Path(licenses.__file__).with_name("license_texts")
    whole = {f.stem: f.read_text(encoding="utf-8") for f in folder.glob("*.txt")}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= set(whole) <= set(texts)
    rows = [*whole.items()]
    for line in ("Copyright The Authors 2020", "Copyright Someone Invented", "Copyright (c) 2020 One Invented,\nTwo Invented, \nThree Invented",
                 "(c) Copyright 2020 Someone", "Portions Copyright 2020 Someone\nAll rights reserved."):
        rows.append(("MIT", f"MIT License\n\n{line}\n\n{licenses.KNOWN['MIT']}"))
    rows.append(("Apache-2.0", whole["Apache-2.0"][whole["Apache-2.0"].index("TERMS AND"):].split("APPENDIX")[0]))
    rows.append(("BSD-3-Clause", "Copyright 2020, Invented Ltd\n" + whole["BSD-3-Clause"].replace("the copyright holder nor", "Invented Ltd nor")
                 .replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")))
    rows.append((None, whole["GPL-2.0"].replace("WITHOUT WARRANTY", "WITH WARRANTY")))
    found = licenses.match_licenses(spark.createDataFrame(rows, "want string, text string")).collect()
    assert [(r["row"]["want"], r["license"]) for r in found if r["row"]["want"] != r["license"]] == []


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert repeats.cut_repeats(none).count() == near.near_duplicates(none).count() == quality.judge_documents(none).count() == 0
    assert licenses.match_licenses(none).count() == 0
    model = toxicity.learn_toxicity(none.selectExpr("doc_id key", "text", "kept toxic"))
    assert [r.score < 0.3 for r in toxicity.score_toxicity(docs.limit(2), model).collect()] == [True, True]
    assert markov.score_language(docs, markov.learn_language(none)).count() == docs.count()
