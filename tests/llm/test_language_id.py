import os

import numpy as np
from pyspark.sql import functions as F

from pricebars.llm.language_id import (
    FILTERS, WIDTHS, WINDOW, ByteNetwork, document_languages, fit_network, learned_network, softmax, windows, with_language,
)

ENGLISH = "the weather in the north was cold and the people stayed at home with their books "
GERMAN = "das wetter im norden war kalt und die leute blieben zu hause bei ihren büchern "


def _plain_probabilities(network, row):
    """The same network, one position and one filter at a time."""
    features = []
    for each in network.filters:
        answers = [sum(each[k, row[at + k]] for k in range(len(each))) for at in range(WINDOW - len(each) + 1)]
        features.append(np.max(answers, axis=0))
    return softmax(np.maximum(np.concatenate(features), 0)[None] @ network.layer + network.bias)[0]


def test_network_equals_a_plain_version():
    network = ByteNetwork(["a", "b", "c"])
    assert network.layer.shape == (len(WIDTHS) * FILTERS, 3)
    rows, owners = windows([ENGLISH.encode() * 9, b"", GERMAN.encode()])
    assert owners.tolist() == [0, 0, 0, 2] and rows.shape == (4, WINDOW)
    for row, found in zip(rows, network.probabilities(rows), strict=True):
        assert np.allclose(found, _plain_probabilities(network, row), atol=1e-5)


def test_slopes_are_those_of_the_loss():
    network = ByteNetwork(["a", "b"])
    rows, labels = windows([ENGLISH.encode(), GERMAN.encode()])[0], np.array([0, 1])
    loss = lambda: -np.log(np.array([_plain_probabilities(network, row)[label] for row, label in zip(rows, labels, strict=True)])).mean()
    for weight, slope in zip(network.weights, network.slopes(rows, labels), strict=True):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept, low = weight[place], None
        weight[place] = kept - 1e-2
        low = loss()
        weight[place] = kept + 1e-2
        assert abs((loss() - low) / 2e-2 - slope[place]) < 0.05 * abs(slope[place]) + 1e-4
        weight[place] = kept


def test_training_tells_languages_apart_even_in_short_texts():
    rows, owners = windows([ENGLISH.encode() * 20, GERMAN.encode() * 20])
    network = fit_network(rows, owners, ["de", "en"][::-1], steps=150)
    found = network.probabilities(windows([b"the people", "die leute".encode()])[0])
    assert found.argmax(1).tolist() == [0, 1]


def test_odd_documents(spark, odd_documents):
    rows = [(i, (ENGLISH if i % 2 else GERMAN) * 5, "en" if i % 2 else "de") for i in range(60)]
    network = learned_network(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    found = with_language(odd_documents, network)
    assert found.columns == [*[c for c in odd_documents.columns if c != "score"], "lang_pred", "score"]
    result = {row.doc_id: row for row in found.collect()}
    assert found.count() == odd_documents.count()
    assert all(result[i].lang_pred == "und" and result[i].score == 0 for i in (2, 3, 4))
    assert all(result[i].lang_pred in ("de", "en") and 0 < result[i].score <= 1 for i in (1, 5, 6, 7, 8))


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([(1, "words", None), (2, "1 2 3", "en"), (3, None, "de")], "doc_id long, text string, lang string")
    for docs in (empty, empty.limit(0)):
        network = learned_network(docs, F.lit(True))
        assert network is None
        assert {row.lang_pred for row in with_language(docs, network).collect()} <= {"und"}


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, n = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right >= 0.98
