"""Filter audits, vector search and ranked text search against brute-force versions, on small tables with odd rows.

All texts and vectors are made up for the tests.
"""

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtline.llm import filter_audit, ranked_search, vector_search

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fails(text):
    """The filters that a text fails by itself."""
    text = text or ""
    words = WORDS.findall(text)
    return {f for f, bad in zip(range(4), (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                                           100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text))) if bad}


def test_audit_matches_running_every_order(spark):
    pick = random.Random(3)
    long = [" ".join(f"w{pick.randrange(n)}" for _ in range(120)) for n in (9000, 9000, 30, 30)]
    made = [None, "", "A few WORDS", "odd # text", long[0], long[1] + " #", long[2], long[3].upper(), long[0].upper(), "ÉÉ x"]
    rows = [(i, pick.choice(made), pick.choice(["en", "de", None, ""])) for i in range(150)]
    labels = [(i, pick.choice([True, False, None]), i % 7 == 0) for i in range(0, 150, 2)] + [(4, True, False), (999, True, True)]
    docs = spark.createDataFrame([(*r, "mine", 1) for r in rows], "doc_id long, text string, lang string, part string, n long").repartition(3)
    marked = spark.createDataFrame(labels, "doc_id long, good boolean, toxic boolean")
    found = filter_audit.audit(docs, filter_audit.text_filters(F.col("text")), marked, F.coalesce("lang", F.lit(""))).collect()

    first, good, toxic = {}, {i for i, g, _ in labels if g}, {i for i, _, t in labels if t}
    for i, text, _ in rows:
        first.setdefault(text or "", i)
    bad = {i: fails(text) | ({4} if first[text or ""] != i else set()) for i, text, _ in rows}
    want, shapley = {}, Counter()
    for part in {lang or "" for *_, lang in rows}:
        own = [i for i, _, lang in rows if (lang or "") == part]
        for order in permutations(range(5)):
            left = own
            for step, f in enumerate(order, 1):
                out = [i for i in left if f in bad[i]]
                left = [i for i in left if f not in bad[i]]
                gone = sum(f in bad[i] for i in own) - len([i for i in own if f in bad[i] and not bad[i] & set(order[:step - 1])])
                want[part, order, step] = (len(left), len(out), gone, sum(bad[i] == {f} for i in own), len(good & set(out)), len(toxic & set(out)))
                shapley[part, f] += len(out)
    assert len(found) == len(want) == 120 * 5 * 3
    for r in found:
        key = (r.part, tuple(r.order), r.step)
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == want[key]
        assert r.shapley == shapley[r.part, r.order[r.step - 1]]
    assert filter_audit.audit(docs.limit(0), filter_audit.text_filters(F.col("text")), marked, F.lit("")).count() == 0


def test_paths_through_the_lattice():
    edges = filter_audit.lattice(4)
    assert len(edges) == 32 and all(sum(e.orders for e in edges if e.filter == f) == 24 for f in range(4))


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(5)
    rows = pick.normal(size=(1500, 24)).astype(np.float32)
    rows[100:400] = rows[0]  # a crowd of copies
    rows[400:420] = rows[1] * 4
    return rows


def test_neighbours_match_brute_force(spark, vectors):
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(5000 + i, v, "x") for i, v in enumerate(odd)] + [(None, vectors[3].tolist(), "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, query string").repartition(4)
    found = vector_search.nearest_vectors(table, table.where("vec_id % 10 = 0"), block=60).collect()
    exact, length = vectors.astype(float), np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    got = {}
    for r in found:
        assert r.score == pytest.approx(exact[r.query] @ exact[r.found] / length[r.query] / length[r.found], abs=1e-14)
        got.setdefault(r.query, []).append((r.rank, -r.score, r.found))
    assert set(got) == set(range(0, 1500, 10))
    hits = 0
    for q, own in got.items():
        own.sort()
        assert [rank for rank, *_ in own] == [1, 2, 3, 4, 5] and [x[1:] for x in own] == sorted(x[1:] for x in own)
        scores = exact @ exact[q] / length / length[q]
        scores[q] = -2
        hits += sum(-s >= np.sort(scores)[-5] - 1e-12 for _, s, _ in own)
        assert q not in [f for *_, f in own]
    assert hits >= 0.95 * 5 * len(got)
    assert sorted(f for *_, f in got[0]) == [100, 101, 102, 103, 104], "equal scores go by ascending id"


def test_searches_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id = 0")).collect()
    assert [(r.rank, r.found) for r in sorted(found, key=lambda r: r.rank)] == [(1, 1), (2, 2)] and found[0].score == pytest.approx(math.sqrt(0.5))
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0
    assert vector_search.nearest_vectors(table, table.where("vec_id > 5")).count() == 0


def test_share_of_a_length_in_some_dimensions():
    turned = np.random.default_rng(1).normal(size=(20000, 64))
    share = (turned[:, :16] ** 2).sum(axis=1) / (turned ** 2).sum(axis=1)
    assert (share > vector_search.beta_limit(16, 64, 0.05)).mean() == pytest.approx(0.05, abs=0.01)
    assert vector_search.beta_limit(64, 64, 0.05) == 1


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, best=10):
    """Scores of all documents for all items, by the formula."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            length = 25 + 75 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                        for t in terms(text) if c[t])
            scores += [(-score, i)] * (score > 0 and i is not None)
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found)


def test_ranking_matches_scoring_every_document(spark, monkeypatch):
    pick = random.Random(8)
    word = lambda: f"w{min(int(pick.expovariate(0.004)), 3000)}"
    texts = [" ".join(word() for _ in range(pick.choice([1, 5, 40, 200]))) for _ in range(600)]
    texts += [texts[3]] * 30 + [None, "", " . ", "W1 w1-w1_W2 É é 漢字漢字 ½", " ".join(word() for _ in range(30000)), "w7 " * 5000]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[5]), (12, texts[9])]
    items = [(i, " ".join(word() for _ in range(pick.choice([1, 30])))) for i in range(25)] + [
        (50, None), (51, ""), (52, "unheard"), (53, texts[3]), (54, "é É 漢字漢字 w2 w2 w2"), (55, " ".join(texts[:20]))]
    table = spark.createDataFrame([(*d, "mine", 1) for d in docs], "doc_id long, text string, item string, score long").repartition(4)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    want = ranking(docs, items)
    for block_chars in (1 << 21, 2000):
        assert sorted(map(tuple, ranked_search.search(table, asked, block_chars=block_chars).collect())) == want
    monkeypatch.setattr(ranked_search, "MOST_SENT", 0)
    assert sorted(map(tuple, ranked_search.search(table, asked, best=3).collect())) == ranking(docs, items, 3)
    assert ranked_search.search(table.limit(0), asked).count() == 0 == ranked_search.search(table, asked.limit(0)).count()


def test_bounds_are_never_below_the_scores():
    pick = random.Random(2)
    texts = [" ".join(f"t{int(pick.expovariate(0.05))}" for _ in range(pick.randint(1, 300))) for _ in range(80)]
    rows = [r for part in ranked_search.index_part([pd.DataFrame({"id": range(80), "text": texts})]) for r in part.itertuples()]
    known = sorted({t for text in texts for t in ranked_search.terms_of(text)})
    weights, at = np.arange(len(known)) * 50, np.arange(len(known))
    question = ranked_search.Question([0, 1], {t: i for i, t in enumerate(known)}, weights, 80, sum(len(t.split()) for t in texts),
                                      at, np.array([0, len(at) // 2]), weights[at])
    codes = np.array([ranked_search.Hashes()[t] for t in known], np.uint64)
    seen, loose = 0, []
    for block in rows:
        if block.ids is not None:
            for i, bounds in zip(block.ids, question.bounds(block, codes).T):
                scores = question.scores(texts[i])
                assert (bounds >= scores).all()
                loose += [b / s for b, s in zip(bounds, scores) if s]
                seen += 1
    assert seen == 80 and np.median(loose) < 1.6
