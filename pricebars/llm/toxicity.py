"""Toxicity scores by a counterfactually regularised classifier.

A logistic model over the words and stems of a text learns from labelled documents. For each one that mentions a
group of people, the mention is swapped for another group of the same kind, and a change of the score
is penalised. So the weight of a toxic sentence can't move to the group that it happens to name, and
neutral mentions aren't marked.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.components import saved
from pricebars.llm.labelled import fold, labelled_sample
from pricebars.llm.words import HashTable, hash_words, sequence_hashes, text_slices
from pricebars.sources.tables import read_table

#: Labelled documents to learn from, at most, and words that get a weight.
LEARNING_ROWS = 10_000
VOCABULARY = 2048
#: Lengths of the word beginnings that count as stems, in bytes.
STEMS = (4, 5, 6)
FOLDS = 5
SWAP_PENALTY = 1.0
RIDGE = 1e-4
#: Texts to learn from for each word with a weight, at least; with fewer, chance words get in.
TEXTS_PER_WORD = 3
IGNORED = b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"""
#: Words for groups of people, by kind. A mention is swapped for the next word of its kind.
GROUPS = [
    "women men girls boys females males",
    "woman man girl boy female male",
    "muslims christians jews hindus buddhists atheists catholics",
    "muslim christian jewish hindu buddhist atheist catholic",
    "black white asian latino arab african european indigenous",
    "gay straight lesbian bisexual transgender queer heterosexual",
    "immigrants refugees foreigners natives citizens",
    "disabled blind deaf elderly young",
    "mexican chinese indian russian german french turkish polish",
    "mujeres hombres", "femmes hommes", "frauen männer",
    "musulmanes cristianos judíos", "musulmans chrétiens juifs", "muslime christen juden",
]


def group_words() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words for groups, and of the word that each is swapped for."""
    words, swaps = [], []
    for group in GROUPS:
        each = group.split()
        words += each
        swaps += each[1:] + each[:1]
    hashed = lambda values: hash_words([word.encode() for word in values], IGNORED)[0]
    return hashed(words), hashed(swaps)


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What the model sees of each word: itself and its stems, so that inflected forms count together.

    Returns a row of hashes for each of these, and the bounds of the texts in every row. A word for a
    group counts only as itself: its stems would keep what the penalty takes from it.
    """
    hashes, bounds, _ = hash_words(texts, IGNORED)
    stems = [hash_words(texts, IGNORED, size)[0] ^ np.uint64(size) for size in STEMS]
    rows = np.stack([hashes, *stems])
    places, _ = _groups().find(hashes)
    rows[:, places] = hashes[places]
    return rows, bounds


@functools.cache
def _groups() -> HashTable:
    return HashTable(group_words()[0])


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, label) to (fingerprint, label, distinct word hashes)."""
    for batch in batches:
        done = 0
        for texts in text_slices(batch.column(0)):
            hashes, bounds = _features(texts)
            each = [np.unique(hashes[:, bounds[i] : bounds[i + 1]]).view(np.int64) for i in range(len(texts))]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(np.int32)
            words = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(each)))
            prints = pa.array(sequence_hashes(hashes[0], bounds).view(np.int64))
            yield pa.record_batch([prints, batch.column(1).slice(done, len(texts)), words], ["fingerprint", "label", "words"])
            done += len(texts)


def fit_weights(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, swaps: np.ndarray, penalty: float = SWAP_PENALTY, steps: int = 300):
    """Weights and bias of the model over sparse 0/1 features (row, column), by accelerated gradient steps.

    The loss is the mean log loss with both labels weighing the same in total, plus ``penalty`` times the mean squared change of the logit when
    every group word is swapped (``swaps`` maps each column to the one it becomes), plus a ridge. The
    ridge favours words that many texts share over words that happen to stand in a few toxic ones.
    """
    n, width = len(labels), len(swaps)
    share = labels.mean()
    worth = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    moved = swaps[columns] != columns
    swap_rows, swap_from, swap_to = rows[moved], columns[moved], swaps[columns[moved]]
    times = lambda vector: np.bincount(rows, vector[columns], n)
    change = lambda vector: np.bincount(swap_rows, vector[swap_from] - vector[swap_to], n)

    def slope(vector: np.ndarray, error: np.ndarray, shift: np.ndarray) -> np.ndarray:
        back = np.bincount(swap_from, shift[swap_rows], width) - np.bincount(swap_to, shift[swap_rows], width)
        return np.bincount(columns, error[rows], width) / n + 2 * penalty / n * back + RIDGE * vector

    steepest = np.ones(width)
    for _ in range(20):
        steepest = slope(steepest, worth * times(steepest) / 4, change(steepest))
        curve = np.linalg.norm(steepest)
        steepest /= curve
    weights = before = np.zeros(width)
    bias = 0.0
    for step in range(steps):
        ahead = weights + step / (step + 3) * (weights - before)
        error = worth * (1 / (1 + np.exp(-(times(ahead) + bias))) - labels)
        before, weights = weights, ahead - slope(ahead, error, change(ahead)) / (1.1 * curve)
        bias -= error.mean()
    return weights, bias


def fit_toxicity(sample: DataFrame, vocabulary: int = VOCABULARY) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn (word hashes, weights, bias) from rows (text, label).

    Equal texts count once. Of all words in five or more texts, those that tell the labels apart best
    (chi-square) get a weight, and all words for groups do. Without rows of both labels every text gets
    the share of label 1.
    """
    sets = saved(sample.mapInArrow(_word_sets, "fingerprint long, label int, words array<long>").dropDuplicates(["fingerprint"]), "words")
    n, ones = sets.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    groups, others = group_words()
    if not 0 < ones < n:
        return groups[:1], np.zeros(1), 30.0 * np.sign(ones - 0.5) if n else 0.0
    counts = sets.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("label").alias("ones")
    )
    expected = F.col("n") * ones / n
    chosen = counts.where("n >= 5").orderBy(F.desc(F.pow(F.col("ones") - expected, 2) / expected), "word").limit(max(1, min(vocabulary, n // TEXTS_PER_WORD)))
    keys = np.unique(np.concatenate([np.array([row.word for row in chosen.select("word").collect()], np.int64).view(np.uint64), groups]))
    table = HashTable(keys)
    swaps = np.arange(len(keys))
    swaps[np.searchsorted(keys, groups)] = np.searchsorted(keys, others)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = table.find(words.values.to_numpy(zero_copy_only=False).view(np.uint64))[1]
                yield pa.record_batch([pa.array([label], pa.int32()), pa.array([found.tolist()], pa.list_(pa.int32()))], ["label", "columns"])

    learned = sets.select("label", "words").mapInArrow(matched, "label int, columns array<int>").toArrow()
    lists = learned.column("columns").combine_chunks()
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    weights, bias = fit_weights(rows, lists.values.to_numpy(), learned.column("label").to_numpy(), swaps)
    return keys, weights, bias


def scored(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; null and empty texts get the model's score of no words."""
    keys, weights, bias = model
    table = HashTable(keys)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                hashes, bounds = _features(texts)
                places, columns = table.find(hashes.reshape(-1))
                places %= hashes.shape[1]
                pairs = np.unique((np.searchsorted(bounds, places, "right") - 1) * len(keys) + columns)
                logits = bias + np.bincount(pairs // len(keys), weights[pairs % len(keys)], len(texts))
                yield pa.record_batch([batch.column(0).slice(done, len(texts)), pa.array(1 / (1 + np.exp(-logits)))], ["doc_id", "score"])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    sample = labelled_sample(docs, labels, "toxic", fold("doc_id", FOLDS) != 0, LEARNING_ROWS)
    return scored(docs, fit_toxicity(sample)).select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
