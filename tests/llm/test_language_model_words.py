"""The language model's use of word order, against a plain version of its class probabilities."""

import random

import numpy as np

from pricebars.llm import language_model as lm


def test_shuffling_rare_words_lowers_the_score(spark):
    draw = random.Random(3)
    # Made-up phrases of rare words with different endings; nothing but their order tells the next word's ending.
    endings = ["ab", "ec", "id", "of", "ug", "yh", "ek", "il"]
    phrases = [[f"{draw.randrange(10**6)}{ending}" for ending in draw.sample(endings, len(endings))] for _ in range(150)]
    learning = [(i, " ".join(" ".join(draw.choice(phrases)) for _ in range(6))) for i in range(1500)]
    whole = [(i, " ".join(phrase)) for i, phrase in enumerate(phrases)]
    mixed = [(i + 1000, " ".join(draw.sample(phrase, len(phrase)))) for i, phrase in enumerate(phrases)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    scores = {row.doc_id: (row.score, row.base_score) for row in lm.scored(frame(whole + mixed), frame(learning)).collect()}
    assert all(abs(scores[i][1] - scores[i + 1000][1]) < 1e-9 for i in range(150))
    assert np.mean([scores[i][0] - scores[i + 1000][0] for i in range(150)]) > 0.5


def test_class_shares_equal_a_plain_softmax():
    rng = np.random.default_rng(2)
    table, active = rng.normal(0, 1, (64, lm.CLASSES)), rng.integers(0, 64, (9, 2))
    kinds = np.log(rng.dirichlet(np.ones(lm.CLASSES), 9))
    found = lm.class_shares(kinds, table, active)
    for k in range(9):
        powers = np.exp(kinds[k] + sum(table[row] for row in active[k]))
        assert np.allclose(found[k], powers / powers.sum())


def test_word_rows_start_anew_with_each_text():
    words, bounds = lm._tokens([b"one two three", b"", b"two three"])
    rows = lm._word_rows(words, bounds, 1 << 15)
    first = [0, 4, 5]
    assert len({tuple(rows[at]) for at in first}) == 1
    assert rows[3][0] == rows[7][0] and rows[2][0] == rows[6][0] != rows[3][0]
