"""Tokens, packing, pages and vectors on small made-up inputs, by round trip or brute force."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import neighbours, packing, pages, pieces

WORDS = ["alpha", "beta,", "Gamma's", "délta", "don't", "x1", "naïve.", "<|endoftext|>", "日本", "éa…", "--", "Straße", "Σας"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(0)
    rows = [(i, " ".join(random.choice(WORDS, n))) for i, n in enumerate([3000, 40, 40, 700, 1, 90, 2500, 12])]
    rows += [(8, None), (9, ""), (10, "  two  spaces\n▁mark \t"), (10, "  two  spaces\n▁mark \t"), (None, "no id " + "y" * 300)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(2)


def test_every_token_lies_in_one_piece(docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    found = [r.asDict(recursive=True) for r in packing.pack(docs, path, length=512).collect()]
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), {}, {}
    for piece in found:
        by_doc.setdefault((piece["row"]["doc_id"], piece["row"]["text"]), []).append(piece)
        by_sequence.setdefault(piece["sequence_id"], []).append(piece)
    for (_, text), own in by_doc.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END], dtype="<u4")
        copies = sum(p["length"] for p in own) // len(ids)
        assert sorted(i for p in own for i in range(p["start"], p["start"] + p["length"])) == sorted(list(range(len(ids))) * copies)
        for p in own:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) and p["doc_tokens"] == len(ids)
    sizes = []
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(p["length"] for p in own[:i]) for i in range(len(own))]
        sizes.append(sum(p["length"] for p in own))
    assert max(sizes) == 512 and sum(s < 512 for s in sizes) <= 1


def test_windows_fill_with_related_documents():
    """Made-up token ids of two topics: a window keeps to its seed's topic while that lasts."""
    random = np.random.default_rng(1)
    docs = [random.integers(1000 * (i % 2), 1000 * (i % 2) + 60, 100) for i in range(20)]
    windows = {}
    for doc, _, _, sequence, _ in packing._pack_shard(docs, 500):
        windows.setdefault(sequence, set()).add(doc % 2)
    assert [len(w) for w in windows.values()] == [1, 1, 1, 1]


def test_related_documents_meet_however_large_the_table(spark, tokenizers, monkeypatch):
    """Made-up texts of 20 topics, far more than one shard holds: windows keep to one topic."""
    random = np.random.default_rng(4)
    topics = [["".join(random.choice(list("abcdefghijklmnop"), 7)) for _ in range(40)] for _ in range(20)]
    rows = [(i, " ".join(random.choice(topics[i % 20], 60))) for i in range(800)]
    monkeypatch.setattr(packing, "BYTES_PER_SHARD", sum(len(t) for _, t in rows) // 20)
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(3),
                         os.path.join(tokenizers, "word_bpe_49k.json"), length=1024, carry=["doc_id"]).collect()
    assert sum(r.length for r in found) == sum({r["row"]["doc_id"]: r.doc_tokens for r in found}.values())
    windows = {}
    for r in found:
        windows.setdefault(r.sequence_id, []).append(r["row"]["doc_id"] % 20)
    alike = sum(max(map(w.count, w)) for w in windows.values())
    assert alike > 0.8 * len(found)


def test_copies_are_dealt_over_several_shards():
    """Vectors that no split tells apart: 900 copies of one, and 100 others."""
    vectors = np.random.default_rng(5).normal(size=(1000, packing.DIMENSIONS)).astype(np.float32)
    vectors[:900] = vectors[0]
    tree = packing._Tree(vectors, np.ones(1000), 100)
    counts = np.bincount(tree.shard(vectors, np.random.default_rng(6)), minlength=tree.shards)
    assert counts.sum() == 1000 and counts.max() < 200 and counts.min() > 0


def test_sampled_pieces_are_reproducible_and_lossless(docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    found = pieces.sample_pieces(docs, path)
    back = found.select("row.text", pieces.decode_pieces(path)("pieces").alias("back"), "pieces").collect()
    assert all(r.text == r.back for r in back)
    again = pieces.sample_pieces(docs.coalesce(1), path).collect()
    assert all(r["lossless"] for r in again)
    assert sorted(str(r["pieces"]) for r in again) == sorted(str(r["pieces"]) for r in back)
    assert len({tuple(r["pieces"]) for r in pieces.sample_pieces(
        docs.sparkSession.range(50).selectExpr("id doc_id", "'unbelievable segmentation' text"), path).collect()}) > 5


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(1500, 16))
    vectors[200:700] = vectors[200]  # one very common vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2050, [1.0, 2.0]), (2051, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.vec_id % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert found[2050] == {1: (2051, pytest.approx(0.8))} and 2000 not in found
    assert [found[250][k][0] for k in range(1, 6)] == [200, 201, 202, 203, 204]
    unit, hits, queries = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0, range(0, 1500, 50)
    for q in queries:
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -score))[:5]) & {v for v, _ in found[q].values()})
    assert hits >= 0.9 * 5 * len(queries)


@pytest.mark.parametrize("long", [48, 0])
def test_sampled_pieces_follow_the_lattice(tokenizers, monkeypatch, long):
    """All cuts of a short word come up as often as their pieces' chances say, with sums kept either way."""
    monkeypatch.setattr(pieces, "LONG", long)
    model = pieces.Pieces(f"{tokenizers}/piece_bpe_32k.model")
    chance = {bytes(s): c for s, c in zip(model.spelling.to_pylist(), model.chance) if c}

    def cuts(word):
        if not word:
            yield (), 1.0
        for n in range(1, len(word) + 1):
            if word[:n] in chance:
                yield from (((word[:n], *rest), chance[word[:n]] * p) for rest, p in cuts(word[n:]))

    want = dict(cuts(b" then"))
    drawn = model.sample(pa.array(["then"] * 20_000), np.arange(20_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    spelled = [tuple(model.spelling[i].as_py() for i in ids) for ids in drawn.to_pylist()]
    for cut, weight in want.items():
        assert abs(spelled.count(cut) / len(spelled) - weight / sum(want.values())) < 0.02
    assert set(spelled) <= set(want)


def test_long_words_are_one_lattice(tokenizers):
    """Made-up text without spaces, with letters that have no piece."""
    model = pieces.Pieces(f"{tokenizers}/piece_bpe_32k.model")
    texts = pa.array(["information" * 900 + "▁\U0001f9ff", "a " + "日本" * 40, "x" * 49, None, ""])
    ids = model.sample(texts, np.arange(5, dtype=np.uint64))
    assert model.decode(ids).to_pylist() == texts.to_pylist()
    ends = np.cumsum([len(model.spelling[i].as_py()) for i in ids[0].as_py()])
    assert not set(range(48, 9000, 48)) <= set(ends.tolist())


def page(title, body, extra=""):
    return (f"<html><head><title>{title}</title><script>if (a < b) '</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            f"<div class='ad banner'>Buy {title}</div>{body}{extra}<footer>&copy; us</footer></body></html>")


def test_main_text_without_page_furniture(spark):
    """Made-up pages of three hosts: with an article element, with plain boxes, and a single odd page."""
    rows = [(i, f"https://one.example/{i}", page(i, f"<article><h1>T{i}</h1><p>a&amp;b <b>bo</b>ld{i}<br>next<p>end</article>",
                                              "<section class=comments><p>First!</p></section>")) for i in range(5)]
    rows += [(10 + i, f"https://two.example/{i}", page(i, f"<div class=side>See also</div><div id=text><p>Long story number {i}.</p>"
                                                        "<form>mail</form></div>")) for i in range(5)]
    rows += [(20, "https://three.example/", "plain <i>text</i> &lt;here"), (21, None, None), (22, "x", "")]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    texts = {r["row"]["page_id"]: r["text"] for r in found.collect()}
    assert texts[3] == "T3 a&b bold3 next end"
    assert texts[12] == "Long story number 2."
    assert (texts[20], texts[21], texts[22]) == ("plain text <here", "", "")


def test_main_text_keeps_every_slot(spark):
    """Made-up pages: an article in several boxes, the same without an article element, and copies of one page."""
    boxes = "<h1>T{0}</h1><div class=lead>Lead {0}.</div><div class=body>A long body number {0}.</div>"
    plain = "<div class=x><a href=/a>Menu {0}</a> | <a href=/b>More</a></div><div class=y>Same on all pages</div>"
    rows = [(i, f"https://one.example/{i}", page(i, f"<article>{boxes.format(i)}</article>")) for i in range(4)]
    rows += [(10 + i, f"https://two.example/{i}", page(i, plain.format(i) + f"<div id=text>{boxes.format(i)}</div>")) for i in range(4)]
    rows += [(20 + i, f"https://three.example/{i}", page(i, f"<div id=text>{boxes.format(7)}</div>")) for i in range(4)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    texts = {r["row"]["page_id"]: r["text"] for r in found.collect()}
    for i, number in ((2, 2), (12, 2), (22, 7)):
        assert texts[i] == f"T{number} Lead {number}. A long body number {number}."


@pytest.mark.parametrize("body, text", [
    ("<div class='content-sidebar-wrap'><main><article>A <div class=market-share>share of</div> it</article></main></div>", "A share of it"),
    ("<article class=teaser>Short bit</article><div id=x>A long story in a plain box</div>", "A long story in a plain box"),
    ("<article><p class=\"a\"\">One<p title=it's>Two</p><p>It's three</p></article>", "One Two It's three"),
    ("<article>Story<section class=comments><article>A comment, longer than it</article></section></article>", "Story"),
    ("<form id=all><div>Page inside a form</div></form>", "Page inside a form"),
    ("<main><h1>Title</h1><article>Body</article></main>", "Title Body"),
    ("<div>" * 50_000 + "deep", "deep"),
])
def test_main_text_of_single_pages(body, text):
    """Made-up layouts, without a template to lean on."""
    assert pages.main_text(f"<html><body class=has-sidebar><nav><a href=/>Home</a></nav>{body}") == text


def test_templates_are_classes_of_equal_occurrence(spark):
    """Made-up pages of one host in two layouts, whose shared box says one thing in each."""
    rows = [(i, "https://one.example/", f"<div class=top>{'News desk' if i % 2 else 'Sports desk'}</div>"
             + (f"<div class=news>Report {i}</div>" if i % 2 else f"<div class=score>Match {i}</div><div class=odds>Bet now</div>"))
            for i in range(12)]
    rows += [(20 + i, "https://two.example/", f"<article>Story {i}<h2>Sources</h2><div class=tail>Tell your friends</div></article>")
             for i in range(4)]
    found = pages.extract_text(spark.createDataFrame(rows * 2, "page_id int, url string, html string"))
    texts = {r["row"]["page_id"]: r["text"] for r in found.collect()}
    assert (texts[3], texts[4], texts[21]) == ("Report 3", "Match 4", "Story 1 Sources")
    empty = pages.extract_text(spark.createDataFrame([], "page_id int, url string, html string, text string, frame int, host int"))
    assert empty.count() == 0


def test_rare_layouts_of_large_hosts_have_a_template(spark):
    """Made-up pages: four of one layout at a host with two hundred of another."""
    rows = [(i, f"https://one.example/{i}", page(i, f"<div id=text>Story {i}</div>")) for i in range(200)]
    rows += [(200 + i, f"https://one.example/r/{i}", page(i, f"<div class=x>Same on all</div><div id=rare>Report {i} in full</div>"))
             for i in range(4)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    texts = {r["row"]["page_id"]: r["text"] for r in found.collect()}
    assert (texts[7], texts[202]) == ("Story 7", "Report 2 in full")


def test_shards_are_packed_alike_in_any_order():
    """Made-up documents, some with equal ids but different rows."""
    random = np.random.default_rng(3)
    ids = [random.integers(0, 9, n).astype(np.uint16) for n in (5, 9, 4)] * 3
    rows = pa.array([{"doc_id": i} for i in range(9)])
    want = [rows[i].as_py() for i in packing._settled(ids, rows)]
    shuffled = random.permutation(9)
    moved = rows.take(pa.array(shuffled))
    assert [moved[i].as_py() for i in packing._settled([ids[i] for i in shuffled], moved)] == want
