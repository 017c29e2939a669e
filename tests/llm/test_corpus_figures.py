"""Filter audit, ranked search and text likelihoods against brute-force versions, on test tables
and on odd rows: NULLs, empty texts, ties, repeated rows, empty tables and clashing columns."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from duelboard.llm import context_tree, filter_audit, lexical_search, likelihood

SCHEMA = "doc_id long, text string, source string, n int, part string, fails int, block int, query long"
# Made-up texts for the tests.
ODD = [None, "", " \n\t", "...", "a", "A a A a", "é ñ ß", "日本語 テキスト", "x y " * 3000, "Same text here", "Same text here", "SOME CAPS & marks", "ab\x0bcd  ef "]
WORD = re.compile("[^\x20\x09-\x0d]+")
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def rows_of(table):
    return [(r["doc_id"], r["text"], r["source"]) for r in table.collect()]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "s" if i % 3 else None, 1, "p", 3, 2, 4) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{data_dir('odd')}/documents.parquet")


# ---- filter audit

def failed(text, repeated):
    words = WORD.findall(text)
    fails = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": repeated,
    }
    return {x for x, fail in fails.items() if fail}


def replayed_audit(rows, labels):
    """Applies the filters one after another to the documents of every part, order by order."""
    parts = defaultdict(list)
    for i, text, source in rows:
        repeated = any(j is not None and i is not None and j < i and (other or "") == (text or "") for j, other, _ in rows)
        parts[source or ""].append((failed(text or "", repeated), labels.get(i, (0, 0))))
    out = {}
    for part, docs in parts.items():
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            left, gone = docs, []
            for step, name in enumerate(order, 1):
                lost = [x for x in left if name in x[0]]
                redundant = sum(name in x[0] for x in gone)
                left, gone = [x for x in left if name not in x[0]], gone + lost
                total[name] += len(lost)
                alone = sum(x[0] == {name} for x in docs)
                out[part, "".join(order), step] = [len(left), len(lost), redundant, alone, *(sum(x[1][k] == 1 for x in lost) for k in (0, 1))]
        for (own, order, step), figures in out.items():
            if own == part:
                figures.append(total[order[step - 1]])
    return out


def audited(docs, labels):
    got = filter_audit.audit_filters(docs, labels).collect()
    figures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert len({(r.part, r.filter_order, r.step) for r in got}) == len(got)
    return {(r.part, r.filter_order, r.step): [r[x] for x in figures] for r in got}


def test_every_filter_order_equals_a_replay(spark, documents, odd):
    labels = spark.read.parquet(f"{data_dir('odd')}/labels.parquet")
    known = {r.doc_id: (r.quality, r.toxic) for r in labels.collect()}
    assert audited(documents, labels) == replayed_audit(rows_of(documents), known)
    made = spark.createDataFrame([(3, 1, None), (4, 0, 1), (10, 1, 1), (10, 1, 1)], "doc_id long, quality int, toxic int")
    doubled = odd.union(odd.filter("doc_id in (3, 9, 10)")).union(odd.filter("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long")))
    assert audited(doubled, made) == replayed_audit(rows_of(doubled), {3: (1, 0), 4: (0, 1), 10: (1, 1)})
    assert not audited(odd.limit(0), made)


def test_shares_by_least_squares_are_mean_contributions():
    for players in (2, 3, 5):
        values = [Fraction(random.Random(x + players).randrange(1000)) for x in range(1 << players)]
        values[0] = Fraction(0)
        orders = list(itertools.permutations(range(players)))
        mean = [Fraction(0)] * players
        for order in orders:
            held = 0
            for i in order:
                mean[i] += (values[held | 1 << i] - values[held]) / len(orders)
                held |= 1 << i
        own = filter_audit.shapley_coefficients(players)
        assert [sum(a * b for a, b in zip(row, values, strict=True)) for row in own] == mean


# ---- ranked search

def ranked(rows, items):
    """Scores every document for every item."""
    words = [(i, Counter(TERM.findall(lower(text)))) for i, text, _ in rows]
    count, total = sum(1 for _, x in words if x), sum(sum(x.values()) for _, x in words)
    holders = Counter(x for _, own in words for x in own)
    out = {}
    for item, text in items:
        scored = []
        for i, own in words:
            m = 75 + 25 * sum(own.values()) * count // max(total, 1)
            score = 0
            for x in TERM.findall(lower(text)):
                if x in own:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[x] + 1)))
                    score += weight * (10**9 * own[x] // (1000 * own[x] + 12 * m))
            if score:
                scored.append((-score, i))
        out |= {(item, k): (i, -score) for k, (score, i) in enumerate(sorted(scored)[:20], 1)}
    return out


def searched(docs, items):
    got = lexical_search.best_documents(docs, items).collect()
    assert len({(r.item_id, r.rank) for r in got}) == len(got)
    return {(r.item_id, r.rank): (r.doc_id, r.score) for r in got}


def test_search_equals_scoring_every_document(spark, documents, odd, monkeypatch):
    items = spark.read.parquet(f"{data_dir('odd')}/benchmark.parquet")
    asked = [(r.item_id, r.text) for r in items.collect()]
    rows = rows_of(documents)
    expected = ranked(rows, asked)
    assert searched(documents, items) == expected
    # several indexes in a task, several rounds of splits and several turns of queries
    monkeypatch.setattr(lexical_search, "HELD_BYTES", 3000)
    assert searched(documents, items) == expected
    made = [(1, "a A x same"), (2, None), (3, "..."), (4, "nowhere"), (5, "é text TEXT テキスト")]
    many = odd.union(odd.filter("doc_id = 9")).union(odd.filter("doc_id = 4").withColumn("doc_id", F.explode(F.sequence(F.lit(100), F.lit(150)))))
    table = spark.createDataFrame([(*x, 7) for x in made], "item_id long, text string, query long")
    assert searched(many, table) == ranked(rows_of(many), made)
    assert not searched(odd.limit(0), table)
    assert not searched(odd, table.limit(0))


def test_an_index_finds_all_ties_and_skips_the_rest():
    draw = np.random.default_rng(3)
    rows, terms = (x.ravel() for x in np.meshgrid(np.arange(4000), np.arange(30)))
    kept = draw.random(len(rows)) < 0.2
    rows, terms = rows[kept], terms[kept]
    impacts = draw.integers(1, 50, len(rows))
    index = lexical_search.Index(4000, rows, terms, impacts, 30)
    wanted, times = np.array([1, 5, 6, 20]), np.array([1, 3, 1, 2])
    scores = np.zeros(4000, np.int64)
    for term, n in zip(wanted, times, strict=True):
        np.add.at(scores, rows[terms == term], n * impacts[terms == term])
    limit = np.sort(scores)[-20]
    found, own = index.search(wanted, times, 1, 20)
    assert sorted(found) == np.flatnonzero(scores >= limit).tolist()
    assert (own == scores[found]).all()


# ---- likelihood

def walked_chances(learned, text):
    """Context-tree weighting node by node: the log10 probability of the text's bytes."""
    depth, counts = context_tree.DEPTH, defaultdict(lambda: [0, 0])

    def bits(data, at):
        byte, node = data[at], 1
        for k in range(7, -1, -1):
            yield node, byte >> k & 1
            node = node * 2 + (byte >> k & 1)

    def closed(own):
        return b"\n" * depth + " ".join(WORD.findall(lower(own))).encode() + b"\n"

    for own in map(closed, learned):
        for at in range(depth, len(own)):
            for node, bit in bits(own, at):
                for d in range(depth + 1):
                    counts[own[at - d : at], node][bit] += 1
    longer = defaultdict(set)
    for context, node in counts:
        if context:
            longer[context[1:], node].add((context, node))

    def own_log(a, b):
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    whole = {}
    for key in sorted(counts, key=lambda x: -len(x[0])):
        own = own_log(*counts[key])
        below = sum(whole[x] for x in longer[key])
        whole[key] = own if len(key[0]) == depth else np.logaddexp(own, below) - math.log(2)
    total, own = 0.0, closed(text)
    for at in range(depth, len(own)):
        for node, bit in bits(own, at):
            chance = 0.5
            for d in range(depth, -1, -1):
                key = own[at - d : at], node
                if key in whole:
                    pair = counts[key]
                    share = 1.0 if d == depth else math.exp(own_log(*pair) - math.log(2) - whole[key])
                    chance = share * (pair[bit] + 0.5) / (sum(pair) + 1) + (1 - share) * chance
            total += math.log10(chance)
    return total


def test_scores_equal_a_walk_through_the_tree(spark, odd):
    rows = [*enumerate(ODD), (20, "the cat sat on the mat"), (21, "the cat ate the rat"), (22, "a rat sat")]
    docs = odd.union(odd.limit(1).withColumn("r", F.explode(F.lit([20, 21, 22]))).select("r", F.get(F.array(*(F.lit(x[1]) for x in rows[-3:])), F.col("r") - 20), *odd.columns[2:]))
    docs = docs.filter("doc_id <> 8")
    rows = [x for x in rows if x[0] != 8]
    got = {r.doc_id: r for r in likelihood.score_likelihood(docs, F.col("doc_id") % 3 != 1).collect()}
    learned = [text for i, text in rows if i % 3 != 1]
    assert len(got) == len(rows)
    for i, text in rows:
        assert got[i].score == pytest.approx(walked_chances(learned, text), rel=1e-5)
    assert likelihood.score_likelihood(docs.limit(0), F.lit(True)).count() == 0
    unlearned = likelihood.score_likelihood(docs, F.lit(None).cast("boolean")).collect()
    assert {(r.train_tokens, r.n_known, r.base_score) for r in unlearned} == {(0, 0, 0.0)}


def test_word_scores_and_held_out_texts(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: WORD.findall(lower(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = likelihood.document_likelihoods(spark, folder).collect()
    counts = Counter(x for i, own in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1 for x in [*own, None])
    total, distinct = sum(counts.values()), len(counts)
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        own = [*texts[r.doc_id], None]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[x] > 0 for x in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in own))
    size = sum(len(" ".join(texts[r.doc_id]).encode()) + 1 for r in got if r.held_out)
    # bits a byte; eight is what an unlearned model needs
    assert -sum(r.score for r in got if r.held_out) / size / math.log10(2) < 2.7


def test_long_texts_are_scored_in_passes(spark):
    # made up: one text longer than a pass, with white space at a pass's end
    text = "one two  three " * 120_000 + "  "
    docs = spark.createDataFrame([(1, text), (2, "one two three"), (3, " ".join(text.split()))], "doc_id long, text string")
    got = {r.doc_id: r for r in likelihood.score_likelihood(docs, F.lit(True)).collect()}
    assert got[1].n_tokens == got[3].n_tokens == 360_001
    assert got[1].score == pytest.approx(got[3].score, rel=1e-12)
