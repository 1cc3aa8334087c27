import math
import os
import re

import numpy as np
import pytest

from pricebars.llm import lexical_search
from pricebars.llm.lexical_search import benchmark_matches, build_index, ranked_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {code: code + 32 for code in range(65, 91)}


def _words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def _brute_force(docs, items, top=10):
    """Score every document for every item, word by word."""
    counted = []
    for doc_id, text in docs:
        counts = {}
        for word in _words(text):
            counts[word] = counts.get(word, 0) + 1
        counted.append((doc_id, counts, sum(counts.values())))
    n, total = sum(bool(length) for _, _, length in counted), sum(length for _, _, length in counted)
    holders = {}
    for _, counts, _ in counted:
        for word in counts:
            holders[word] = holders.get(word, 0) + 1
    result = []
    for item_id, text in items:
        found = []
        for doc_id, counts, length in counted:
            score = 0
            for word in set(_words(text)) & counts.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[word] + 1)))
                score += weight * (1_000_000_000 * counts[word] // (1000 * counts[word] + 8 * (10 + 90 * length * n // total)))
            if score > 0:
                found.append((-score, doc_id is not None, doc_id or 0, doc_id))
        found.sort(key=lambda each: each[:3])
        result += [(item_id, rank, each[3], -each[0]) for rank, each in enumerate(found[:top], 1)]
    return sorted(result, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    read = lambda name, *columns: [tuple(row) for row in spark.read.parquet(f"{path}/{name}.parquet").select(*columns).collect()]
    items = set(read("benchmark", "item_id", "text"))
    expected = _brute_force(read("documents", "doc_id", "text"), items)
    assert sorted(map(tuple, benchmark_matches(spark, path).collect()), key=str) == expected


def test_odd_rows(spark, odd_documents):
    items = [(1, "Alpha beta, gamma!"), (1, "Alpha beta, gamma!"), (None, "ñandú TAIL w5x5"), (2, None), (3, " .. "), (4, "unheard of"), (5, "words W5X5 İK")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_documents(odd_documents, build_index(odd_documents), frame, top=3)
    docs = [(row.doc_id, row.text) for row in odd_documents.collect()]
    assert sorted(map(tuple, found.collect()), key=str) == _brute_force(docs, set(items), top=3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    filled = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    for each, wanted in ((docs, items), (docs.limit(0), items), (filled, items.limit(0))):
        found = ranked_documents(each, build_index(each), wanted)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.collect() == []


def test_bounds_are_never_below_the_scores(monkeypatch):
    monkeypatch.setattr(lexical_search, "GROUP_WORDS", 4)
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{k}" for k in rng.zipf(1.4, rng.integers(1, 200)) if k < 500).encode() or b"w1" for _ in range(60)]
    words, counts, cuts, lengths = lexical_search.word_counts(texts)
    docs = [(i, 0, lengths[i], words[cuts[i] : cuts[i + 1]], counts[cuts[i] : cuts[i + 1]]) for i in range(len(texts))]
    sets = [lexical_search.word_counts([f"w1 w{k} w{k + 1} none".encode()])[0] for k in range(1, 9)]
    every = np.unique(np.concatenate(sets))
    queries = lexical_search.Queries(sets, every, np.arange(1, len(every) + 1) * 100, len(texts), int(lengths.sum()))
    for height in (8, 256, 1 << 14):
        block = lexical_search._block(height, docs)
        found = dict(queries.bounds(block))
        assert len(found) == len(sets)
        exact = np.array([queries.scores(text, list(range(len(sets)))) for text in texts])
        bounds = np.stack([found[i] for i in range(len(sets))], 1)
        assert (bounds >= exact).all()
    assert ((exact == 0) == (bounds == 0)).mean() > 0.99  # long signatures rule nearly all others out
