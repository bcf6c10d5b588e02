import math
import re
from collections import Counter

import pytest

from tillroll.llm import ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERMS.findall((text or "").encode().lower().decode())


def _brute(docs, items, best=10):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            score = 0
            for term in set(_terms(text)) & set(c):
                length = 10 + 90 * c.total() * n_docs // n_terms
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * length))
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def _ranked(spark, docs, items, **kwargs):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "doc_id AS score", "text AS item_id")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, ranked_search.ranked_documents(docs, items, **kwargs).collect()))


@pytest.mark.parametrize("shard", [1 << 16, 7])
def test_ranks_like_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    words = ["The", "tea", "pot", "été", "ÉTÉ", "x1", "jar", "lid"]
    docs = [(i, " ".join(words[(i * j + j * j) % (3 + i % 6)] for j in range(1 + i * 7 % 40))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "...!"), (303, docs[5][1]), (304, docs[5][1]), (305, "tea " * 5000)]
    items = [(0, "tea-pot, the TEA"), (1, "été"), (2, None), (3, "unknown"), (4, " ".join(words))]
    assert _ranked(spark, docs, items) == _brute(docs, items)


def test_queries_run_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 10)
    docs = [(i, f"tea{i % 5} pot{i % 7} jar") for i in range(60)]
    items = [(i, f"tea{i} pot{i} jar") for i in range(6)]
    assert _ranked(spark, docs, items, best=3) == _brute(docs, items, best=3)


def test_empty_tables_and_missing_ids(spark):
    assert _ranked(spark, [], [(1, "tea")]) == []
    assert _ranked(spark, [(1, "tea")], []) == []
    found = ranked_search.ranked_documents(spark.createDataFrame([(2, "tea"), (None, "tea"), (3, "jar")], "doc_id long, text string"),
                                           spark.createDataFrame([(1, "tea")], "item_id long, text string")).orderBy("rank")
    assert [row.doc_id for row in found.collect()] == [None, 2]


def test_long_texts_are_read_whole(monkeypatch):
    monkeypatch.setattr(ranked_search, "PART_BYTES", 5)
    text = "alpha Beta, gammaDelta é1 " * 9
    assert [t.decode() for part in ranked_search.terms_of(text.encode()) for t in part] == _terms(text)
