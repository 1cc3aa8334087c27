"""Near duplicates, connected components and benchmark leaks against brute force."""

import random
import re

from pricebars.llm import decontamination, near_duplicates
from pricebars.llm.components import components


def shingle_set(text, width=5):
    words = re.sub(r"[.,;:!?]", "", text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def made_up_texts(seed=1):
    """Random sentences, most of them with a few changed copies."""
    draw = random.Random(seed)
    texts = []
    for _ in range(25):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(20, 150))]
        texts.append(" ".join(words))
        for _ in range(draw.randrange(5)):
            copy = list(words)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(len(copy))] = f"v{draw.randrange(99)}"
            texts.append(" ".join(copy))
    return [text for text in texts for _ in range(draw.choice([1, 1, 1, 3]))]


def brute_force(texts):
    sets = [shingle_set(text) for text in texts]
    head = list(range(len(texts)))

    def top(i):
        while head[i] != i:
            i = head[i]
        return i

    links = [set() for _ in texts]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                head[y] = x
                if texts[i] != texts[j]:
                    links[i].add(texts[j])
                    links[j].add(texts[i])
    return [top(i) for i in range(len(texts))], [len(each) for each in links]


def test_classes_and_links_match_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes, links = brute_force(texts)
    for block in (1_000_000, 150):  # the second one splits clusters into blocks
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        rows = {row.doc_id: row for row in near_duplicates.duplicate_classes(docs).collect()}
        assert [rows[i].class_id for i in range(len(texts))] == classes
        assert [rows[i].n_links for i in range(len(texts))] == links
        assert [rows[i].n_copies for i in range(len(texts))] == [texts.count(text) for text in texts]


def test_one_document_of_each_class_stays(spark):
    texts = made_up_texts(2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = sorted(row.doc_id for row in near_duplicates.one_per_class(docs).collect())
    assert kept == sorted(set(brute_force(texts)[0]))


def test_odd_documents(spark, odd_documents):
    rows = near_duplicates.duplicate_classes(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_id = {row.doc_id: row for row in rows}
    assert (by_id[1].n_copies, by_id[1].class_id) == (2, 1)
    assert (by_id[6].class_id, by_id[6].n_links) == (5, 1)
    assert [by_id[i].class_id for i in (2, 3, 4)] == [2, 3, 4]
    kept = near_duplicates.one_per_class(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["1", "2", "3", "4", "5", "7", "8", "None"]
    assert near_duplicates.duplicate_classes(odd_documents.limit(0)).count() == 0


def test_band_shape_reaches_the_target_recall():
    for recall in (0.99, near_duplicates.TARGET_RECALL):
        bands, rows = near_duplicates.choose_bands(0.8, recall)
        assert bands * rows <= near_duplicates.MOST_HASHES
        assert 1 - (1 - 0.8**rows) ** bands >= recall


def test_components_of_random_graphs(spark):
    draw = random.Random(5)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1100)] + [(7, 7)]
    head = {node: node for edge in edges for node in edge}

    def top(node):
        while head[node] != node:
            node = head[node]
        return node

    for a, b in edges:
        x, y = sorted((top(a), top(b)))
        head[y] = x
    expected = {node: top(node) for edge in edges if edge[0] != edge[1] for node in edge}
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row.node: row.root for row in found} == expected
    assert len(found) == len(expected)


def test_leaks_match_brute_force(spark, odd_documents, monkeypatch):
    draw = random.Random(3)
    sentence = lambda n: [f"w{draw.randrange(500)}" for _ in range(n)]
    items = [sentence(draw.randrange(1, 60)) for _ in range(40)] + [["w1"], ["w2", "w3"], ["w2", "w3"], ["w4"] * 3]
    docs = []
    for _ in range(60):
        item = list(draw.choice(items))
        if draw.random() < 0.5:
            item[len(item) // 2] = "changed"
        docs.append(" ".join(sentence(draw.randrange(400)) + item + sentence(draw.randrange(400))))
    docs += [" ".join(items[0]), None, "", "W2, w3.", "w3 w2 w3 w2", "w4 w4", "w4 w4 w4 w4"]
    share = lambda doc, item, width: len(shingle_set(item, width) & shingle_set(doc, width)) / len(shingle_set(item, width))
    expected = {
        (i, k) for i, doc in enumerate(docs) for k, item in enumerate(items) if share(doc, " ".join(item), min(5, len(item))) >= 0.8
    }
    leaked = {i for i, k in expected if len(items[k]) >= 5 or shingle_set(docs[i]) == {tuple(items[k])}}
    table = spark.createDataFrame([(i, doc) for i, doc in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    for block in (1_000_000, 300):
        monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", block)
        found = decontamination.contained_items(table, benchmark).collect()
        assert {(row.doc_id, row.item_id) for row in found} == expected
    clean = {row.doc_id for row in decontamination.without_items(table, benchmark).collect()}
    assert clean == set(range(len(docs))) - leaked
    assert decontamination.contained_items(odd_documents, benchmark).count() == 0
    assert decontamination.contained_items(table, benchmark.limit(0)).count() == 0
    assert decontamination.without_items(odd_documents, benchmark).count() == odd_documents.count()
