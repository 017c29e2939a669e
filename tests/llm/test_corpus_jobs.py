"""Each corpus job against a brute-force version, an exact round trip or held-out labels, on
test tables and on odd rows: NULLs, empty texts, ties, repeated rows and clashing columns."""

from __future__ import annotations

import html
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from conftest import data_dir
from duelboard.llm import codec, columns, language, neighbours, packing, pages, passages, quality, sharding, similarity, spans, token_files, tokens

SCHEMA = "doc_id long, text string, doc string, a int, own string, _bucket int"
# Made-up texts for the tests.
ODD = [None, "", " \n\t", "...", "a", "A a A a", "é ñ", "日本語 テキスト", "x " * 3000, "same text here", "same text here", "<|endoftext|> it's 'S"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "d", 1, "o", 2) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_tokenizer(f"{columns.tokenizer_folder()}/word_bpe_49k.json")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


# ---- sharding

def test_a_new_shard_takes_rows_only_into_itself(spark, odd, empty):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    tree = sharding.even_tree(40)
    rows = sharding.assign_shards(docs, tree, sharding.with_shard(tree, "region1", "rack2")).collect()
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    for shard in range(40):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own))) and 60 < len(own) < 200
    assert sharding.assign_shards(odd, tree).count() == len(ODD)
    assert sharding.assign_shards(empty, tree).count() == 0


def test_a_weight_moves_rows_only_within_and_into_its_region(spark):
    tree = sharding.even_tree(40)
    heavier = sharding.with_weight(tree, 7, 3.0)
    moved = spark.range(5000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
    assert all(r.b < 10 for r in moved.filter("a <> b").collect())


# ---- language

def test_held_out_languages(spark, odd, empty):
    folder = data_dir("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").filter("lang is not null")
    got = language.document_languages(spark, folder).filter("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    model = language.learn_languages(truth.join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), "doc_id"))
    by_id = {r.doc_id: r for r in language.predict_language(odd, model).collect()}
    assert [by_id[i].lang_pred == "und" for i in range(7)] == [True] * 4 + [False] * 3
    assert all(0 <= r.score <= 1 for r in by_id.values())
    nothing = language.learn_languages(empty.select("text", F.lit("en").alias("lang")))
    assert {r.lang_pred for r in language.predict_language(odd, nothing).collect()} == {"und"}


def test_language_filter_grows_with_the_sequences(spark):
    rng = np.random.default_rng(5)
    letters = lambda first, n: "".join(map(chr, first + rng.integers(0, 8000, n)))
    rows = [(letters(0x4E00, 20_000), "a") for _ in range(20)] + [(letters(0x7000, 500), "b")]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.masks.shape[1] >= 16 * 390_000
    assert model.false.max() < 0.01


# ---- quality

def test_held_out_quality(spark, odd, empty):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    got = quality.document_quality(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.95
    model = quality.fit_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    assert quality.score_quality(odd, model).filter("score between 0 and 1").count() == len(ODD)
    assert {r.score for r in quality.score_quality(odd, quality.fit_quality(empty, labels)).collect()} == {0.5}


# ---- near-duplicates

def groups(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", lower(text))
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[key] = set(runs)
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {key: low if g == high else g for key, g in group.items()}
    return {key: (len(own), group[key]) for key, own in sets.items()}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (1, 80)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    pick = random.Random(size)
    rows = [(i, text) for i, text in enumerate(ODD)]
    for _ in range(30):
        words = [f"w{pick.randrange(300)}" for _ in range(pick.choice([3, 8, 20, 60, 200]))]
        for _ in range(pick.choice([1, 2, 9])):
            own = list(words)
            for _ in range(pick.randint(0, len(words) // 25 + 1)):
                own[pick.randrange(len(own))] = f"w{pick.randrange(300)}"
            rows.append((len(rows), " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs, size, percent).collect()}
    assert got == groups(rows, size, percent)


def test_near_duplicates_among_texts_that_share_a_notice(spark):
    # made up: every text ends with the same notice, so very many share some of their entries
    pick = random.Random(11)
    notice = [f"n{i}" for i in range(40)]
    rows = []
    for _ in range(80):
        words = [f"w{pick.randrange(9000)}" for _ in range(pick.choice([30, 90, 300]))]
        rows.append((len(rows), " ".join(words + notice)))
        if pick.random() < 0.3:
            for place in pick.sample(range(len(words)), len(words) // 60 + 1):
                words[place] = "changed"
            rows.append((len(rows), " ".join(words + notice)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == groups(rows, 5, 80)


def test_texts_that_only_share_an_entry_make_no_pairs(spark):
    # made-up sketches: all short ones are equal, but the full one of 3 is far from the others
    full = {2: [0] * 16, 3: [-1] * 16, 4: [1] + [0] * 15}
    sketches = spark.createDataFrame([(i, 1000, [0] * 8, x) for i, x in full.items()], "id long, n long, short array<long>, full array<long>")
    members = spark.createDataFrame([(7, 1, i) for i in full], "entry long, a long, b long")
    groups = spark.createDataFrame([], "node long, component long")
    assert [tuple(x) for x in similarity._cross_pairs(members, groups, sketches, 80).collect()] == [(2, 4)]


def test_near_duplicates_of_nothing(empty):
    assert similarity.similar_groups(empty).count() == 0


# ---- repeated passages

def test_no_chain_is_drawn_out_further_than_foretold():
    draw = np.random.default_rng(4)
    for share in (0.0, 0.3, 0.6, 0.7, 0.9, 1.0):
        for size in (0, 1, 2, 30, 64, 90):
            one = draw.integers(0, 200, size).astype(np.uint8)
            two = np.where(draw.random(size) < share, one, one + 1).astype(np.uint8)
            worth = np.cumsum(np.where(one == two, 1, -2)[: passages.REACH])
            expected = max((i + 1 for i, x in enumerate(worth) if x > 0), default=0)
            assert passages.most_drawn_out(one, two) == expected >= passages.drawn_out(one, two)


def test_a_copied_text_is_one_passage(spark):
    pick = random.Random(8)
    words = lambda n: " ".join(f"w{pick.randrange(5000)}" for _ in range(n))
    long, short, passage = words(70), words(49), words(55)
    rows = [(1, long), (2, short), (3, short), (5, f"{words(9)} {passage}"), (6, long), (7, long), (8, f"{passage} {words(20)}"), (9, f"{passage} {words(20)}")]
    rows += [(10, rows[-1][1])]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = sorted((r.doc_id, r.start, r.end, r.source_id) for r in found)
    assert [x for x in spans if x[0] in (6, 7, 10)] == [(6, 0, 70, 1), (7, 0, 70, 1), (10, 0, 75, 9)]
    assert {x[0] for x in spans} == {6, 7, 8, 9, 10} and (8, 0, 55, 5) in spans


def test_planted_passages_are_found_to_the_word(spark, odd, empty):
    pick = random.Random(5)
    words = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    passage, rows, planted = words(60), [], {}
    for i in range(60):
        own = words(pick.choice([20, 200, 600]))
        if i % 6 == 1:
            copy = list(passage)
            if i % 12 == 7:
                copy[30] = "changed"
            own[10:10] = copy
            planted[i] = (10, 70)
        rows.append((i, " ".join(own)))
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} | {r.source_id for r in got} == set(planted)
    assert all((r.start, r.end) == planted[r.doc_id] for r in got)
    assert passages.repeated_passages(odd).count() == 0
    assert passages.repeated_passages(empty).count() == 0


@pytest.mark.parametrize("percent", [10, 15, 20, 25])
def test_edited_passages_are_found(spark, percent):
    pick = random.Random(percent)
    words = lambda n: [f"w{pick.randrange(50_000)}" for _ in range(n)]
    rows, edited = [], set()
    for i in range(0, 400, 2):
        passage = words(100)
        copy = list(passage)
        for at in pick.sample(range(100), percent):
            copy[at] = f"changed{at}"
        rows += [(i, " ".join(words(30) + passage + words(30))), (i + 1, " ".join(words(50) + copy + words(10)))]
        edited.add((i + 1, i))
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r.doc_id, r.source_id) for r in got}
    assert found <= edited and len(found) >= 0.97 * len(edited)


def test_exact_passages_find_a_source(spark):
    pick = random.Random(9)
    words = lambda n: [f"w{pick.randrange(50_000)}" for _ in range(n)]
    one, two, far = words(30), words(30), words(55)
    texts = [
        one,
        two,
        one + two,  # both sentences stand alone in earlier documents
        words(7) + one + two,
        far + words(120) + one + two,  # two passages in the next document at the same distance
    ]
    texts.append(far + words(120) + one + two)
    docs = spark.createDataFrame([(i, " ".join(words(9) + x + words(9))) for i, x in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.start, r.end, r.source_id) for r in passages.repeated_passages(docs).collect()}
    assert got == {(3, 16, 76, 2), (4, 184, 244, 2), (5, 184, 244, 2), (5, 9, 64, 4)}


def test_best_chain_of_seeds():
    # three seeds in line, one far off it
    x, y = np.array([0, 10, 12, 20]), np.array([5, 15, 900, 25])
    assert (0, 3) in passages.chains(x, y)
    assert passages.chains(np.array([0, 500]), np.array([0, 500])) == [(0, 0), (1, 1)]


def test_cut_words(spark):
    # id, text, spans, what is left between marks and between spaces
    cases = [
        (0, "a b c d e", [(1, 3)], "a\nd e", "a\nd e"),
        (1, "a b", [(0, 2), (1, 2)], None, None),
        (2, " a  b ", [], " a  b ", " a  b "),
        (3, "(a, b) é-c. d!", [(1, 2), (2, 3)], "(a,\nc. d!", "(a,\nd!"),
        (4, "...a b c", [(0, 1), (2, 3)], "...\nb", "b"),
        (5, None, [(0, 1)], None, None),
        (6, "a b c d e f", [(3, 5), (1, 2), (1, 4)], "a\nf", "a\nf"),
        (7, "日本 x 語 y", [(2, 4)], "日本 x", "日本 x"),
    ]
    docs = spark.createDataFrame([(x[0], x[1], 99) for x in cases], "doc_id long, text string, n_chars int")
    cuts = spark.createDataFrame([(x[0], *y) for x in cases for y in x[2]], "doc_id long, start long, end long")
    for breaks, column in ((spans.MARKS, 3), (spans.SPACES, 4)):
        got = {r.doc_id: (r.text, r.n_chars) for r in spans.cut_words(docs, cuts, breaks).collect()}
        want = {x[0]: (x[column], len(x[column]) if x[2] else 99) for x in cases if x[column] is not None}
        assert got == want | {5: (None, 99)}


# ---- benchmark passages


# ---- tokens, files and packing

def test_token_files_hold_the_tokenizers_ids(spark, odd, empty, vocabulary, tmp_path):
    token_files.write_token_files(odd, str(tmp_path / "odd"), vocabulary)
    rows = token_files.read_token_files(spark, str(tmp_path / "odd")).orderBy("doc_id").collect()
    whole, start = Tokenizer.from_str(vocabulary), 0
    for row, text in zip(rows, ODD, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert row.start == start
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "empty"), vocabulary)
    assert token_files.read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_blocks_round_trip_and_show_damage():
    rng = np.random.default_rng(3)
    for size in (0, 1, 513, 40_000):
        for ids in (rng.integers(0, 49_408, size), np.minimum(rng.geometric(0.01, size), 9000), np.full(size, 2)):
            block = codec.encode_block(ids.astype(np.uint32))
            assert (codec.decode_block(block) == ids).all()
    with pytest.raises(ValueError, match="damaged"):
        codec.decode_block(block[:-1] + bytes([block[-1] ^ 1]))


def test_packed_pieces_cover_every_id_once(odd, empty, vocabulary):
    rows = packing.pack(odd, vocabulary, length=256).collect()
    whole = Tokenizer.from_str(vocabulary)
    for key, text in enumerate(ODD):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert packing.pack(empty, vocabulary).count() == 0


def test_first_fit_decreasing():
    places, offsets = packing.first_fit_decreasing(np.array([7, 6, 4, 3, 2]), 10)
    assert places.tolist() == [0, 1, 1, 0, 2]
    assert offsets.tolist() == [0, 0, 6, 7, 0]


# ---- nearest vectors

def test_nearest_vectors_find_most_true_neighbours(spark):
    folder = data_dir("sf0.01")
    found = neighbours.nearest_vectors(spark, folder).collect()
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toArrow()
    ids, vectors = table["vec_id"].to_numpy(), neighbours.unit(neighbours.valid_vectors(table["embedding"].combine_chunks())[1])
    hits = 0
    for query in ids[ids % 50 == 0]:
        near = vectors @ vectors[ids == query][0]
        near[ids == query] = -2
        hits += len(set(ids[np.argsort(-near)[:5]]) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 5 * (ids % 50 == 0).sum()


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0]), (8, [0.0, 1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert [(r.rank, r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(1, 1, 1.0), (2, 2, 1.0), (3, 8, 0.0)]
    assert neighbours.nearest(spark.createDataFrame(rows[3:5], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


# ---- pages

PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">Accept?</div>{open}<h1>One &amp; two</h1><p>First<br>line <b>bold</b>&nbsp;x<p>Second</p>
<div class="comments"><p>Me too</p></div>{close}<footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("container", ["article", "div"])
def test_main_text(spark, container):
    page = PAGE.format(open=f"<{container}>", close=f"</{container}>")
    rows = [(i, "http://Site.example/a", page) for i in range(4)] + [(8, None, None), (9, "x", "")]
    got = {r.page_id: r for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i].text for i in range(4)} == {"One & two\n\nFirst line bold x\n\nSecond"}
    assert (got[8].text, got[8].n_chars, got[9].text) == ("", 0, "")


def test_short_headings_beside_long_paragraphs(spark):
    page = "<body><div id=x><h1>Title {0}</h1><p>{1}</p><h2><a href=/>Part</a></h2><blockquote>Said</blockquote></div><div><a href=/>More</a></div></body>"
    rows = [(i, "http://a.example/", page.format(i, f"word{i} " * 500)) for i in range(4)]
    for row in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert row.text.split("\n\n") == [f"Title {row.page_id}", " ".join([f"word{row.page_id}"] * 500), "Part", "Said"]


def test_the_template_outweighs_element_names(spark):
    text = lambda i: f"word{i} " * 99 + "end"
    teasers = "<article><p>Read {0}</p></article><article><p>And {0}</p></article>"
    sites = {
        "cards": "<body><div><h1>Title {0}</h1><p>{1}</p></div>" + teasers + "</body>",
        "inside": "<body><article><h1>Title {0}</h1><p>{1}</p><div class=x><p>We are the best site.</p></div></article></body>",
        "menu": "<body><div><a href=/>" + "All our pages " * 99 + "</a></div><h1>Title {0}</h1><p>{1}</p></body>",
        "form": "<body><form><h1>Title {0}</h1><p>{1}</p><div><p>All rights reserved</p></div></form></body>",
    }
    rows = [(i, f"http://{site}.example/", page.format(i, text(i))) for site, page in sites.items() for i in range(4)]
    for row in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert row.text == f"Title {row.page_id}\n\n{text(row.page_id)}", row.url


def test_main_text_whatever_its_length_classes_and_quotes(spark):
    text = lambda i: f"word{i} " * 999 + "end"
    lead = "<div><p>Lead {0}</p></div><div><h1>Title {0}</h1><p>{1}</p></div>"
    sites = {
        "lead": f"<body>{lead}<div>About us</div></body>",
        "open": "<body><div>We sell {0} things</div><article class='post comments-open'><p>Lead {0}</p><h1>Title {0}</h1><p>{1}</p></article></body>",
        "div": "<body><div class='post-{0} comments-open'><p>Lead {0}</p><h1>Title {0}</h1><p>{1}</p></div><div class=comments><p>Me {0}</p></div></body>",
        "quote": "<body>" + lead.replace("Lead", "<a title=\"5\" tall\">Lead</a>") + "</body>",
    }
    rows = [(i, f"http://{site}.example/", page.format(i, text(i))) for site, page in sites.items() for i in range(4)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    clashing = frame.selectExpr("*", "'x' as site", "1 as part", "2 as template", "3 as of", "4 as tasks", "5 as text")
    for row in pages.extract_text(clashing).collect():
        assert row.text == f"Lead {row.page_id}\n\nTitle {row.page_id}\n\n{text(row.page_id)}", row.url
    assert pages.extract_text(frame.limit(0)).count() == 0


@pytest.mark.parametrize("broken", ["<a ", "<div>", "<script ", "</x", "<!", "<p a='", '<p a="', "<!--", "</p>", "<a =", "<svg/>", "<li><b>x"])
def test_broken_tags_take_linear_time(broken):
    page = "<p>First</p>" + broken * (1_000_000 // len(broken))
    start = time.monotonic()
    blocks, _ = pages.blocks_of(page)
    assert blocks[0][1] == "First"
    assert time.monotonic() - start < 20


def test_articles_of_the_test_pages(spark):
    folder = data_dir("sf0.001")
    sources = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in pages.page_texts(spark, folder).collect():
        article = re.search("<article>(.*?)</article>", sources[row.page_id], re.DOTALL)[1]
        plain = re.sub("</?b>", "", article.replace("<br>", " "))
        blocks = [" ".join(html.unescape(x).split()) for x in re.split("<[^>]*>", plain)]
        assert row.text == "\n\n".join(x for x in blocks if x)


def test_word_hashes_follow_the_words():
    from duelboard.llm.words import hashed_words

    texts = ["The the  THE\x0bcat", None, "", "é É", "x" * 2_000_000 + " y" * 600_000]
    seen = {}
    for row, hashes in hashed_words(pa.array(texts)):
        found = re.findall("[^\x20\x09-\x0d]+", lower(texts[row]))
        assert len(found) == len(hashes)
        assert all(seen.setdefault(word, value) == value for word, value in zip(found, hashes, strict=True))
    assert len(set(seen.values())) == len(seen)
