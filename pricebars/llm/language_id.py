"""Telling the language of texts with a small convolutional network over their bytes.

Filters of several widths slide over windows of fixed length; the strongest answer of each filter in a
window goes to a softmax over the languages. The network is trained with numpy on windows from labelled
texts, and a text's language follows from all of its windows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebars.llm.labelled import fold
from pricebars.llm.words import text_slices
from pricebars.sources.tables import read_table

FOLDS = 4
#: Bytes in a window, widths of the filters and filters of each width.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled texts to learn from: about so many of each language, and of all languages together.
LANGUAGE_TEXTS = 1000
LEARNING_TEXTS = 40_000
#: Windows taken from each of these texts, at equal distances.
TEXT_WINDOWS = 4
STEPS = 500
BATCH = 64
#: The language of texts without a letter.
UNDETERMINED = "und"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of WINDOW bytes, the last of each filled with spaces, and each row's text."""
    counts = [-(-len(text) // WINDOW) for text in texts]
    joined = b"".join(text.lower().ljust(count * WINDOW) for text, count in zip(texts, counts, strict=True))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


class ByteNetwork:
    """The weights of the network: ``filters`` by width (offset, byte, filter), then a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.layer = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    @functools.cached_property
    def tables(self) -> list[list[np.ndarray]]:
        """The filters' answers to every pair of bytes, so that two bytes cost one lookup; a last odd byte has its own."""
        return [
            [(each[k][:, None] + each[k + 1]).reshape(-1, FILTERS) if k + 1 < len(each) else each[k] for k in range(0, len(each), 2)]
            for each in self.filters
        ]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The probability of every language for every window. All batches share two buffers."""
        strongest = np.empty((len(rows), len(WIDTHS), FILTERS), np.float32)
        sums, more = np.empty((2, BATCH * WINDOW * FILTERS), np.float32)
        for start in range(0, len(rows), BATCH):
            part = rows[start : start + BATCH].astype(np.intp)
            pairs = part[:, :-1] * 256 + part[:, 1:]
            for i, (width, tables) in enumerate(zip(WIDTHS, self.tables, strict=True)):
                length = WINDOW - width + 1
                shape = (len(part), length, FILTERS)
                answers, other = (buffer[: np.prod(shape)].reshape(shape) for buffer in (sums, more))
                answers[:] = 0
                for k, table in enumerate(tables):
                    source = pairs if len(table) > 256 else part
                    answers += table.take(source[:, 2 * k : 2 * k + length], axis=0, mode="clip", out=other)
                while length > 1:  # halves meet until one answer is left
                    half = (length + 1) // 2
                    np.maximum(answers[:, :half], answers[:, length - half : length], out=answers[:, :half])
                    length = half
                strongest[start : start + BATCH, i] = answers[:, 0]
        return softmax(np.maximum(strongest.reshape(len(rows), -1), 0) @ self.layer + self.bias)

    def slopes(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """The gradient of the mean log loss, in the order of ``weights``."""
        places, strongest = [], []
        for each in self.filters:
            length = WINDOW - len(each) + 1
            answers = sum(each[k].take(rows[:, k : k + length], axis=0) for k in range(len(each)))
            places.append(answers.argmax(1))
            strongest.append(np.take_along_axis(answers, places[-1][:, None], 1)[:, 0])
        features = np.maximum(np.hstack(strongest), 0)
        error = softmax(features @ self.layer + self.bias)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = (error @ self.layer.T) * (features > 0)
        result = []
        for i, (each, place) in enumerate(zip(self.filters, places, strict=True)):
            own = back[:, i * FILTERS : (i + 1) * FILTERS]
            slope = np.zeros_like(each)
            for k in range(len(each)):
                at = np.take_along_axis(rows, place + k, 1).astype(np.int64) * FILTERS + np.arange(FILTERS)
                slope[k] = np.bincount(at.ravel(), own.ravel(), 256 * FILTERS).reshape(256, FILTERS)
            result.append(slope)
        return [*result, features.T @ error, error.sum(0)]

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.filters, self.layer, self.bias]


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def fit_network(rows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = STEPS) -> ByteNetwork:
    """Train on windows and the numbers of their languages, with Adam.

    Every language is drawn equally often. Half of the windows drawn are cut to a random length, so that
    short texts are learned as well.
    """
    network, rng = ByteNetwork(languages), np.random.default_rng(12)
    order = np.argsort(labels, kind="stable")
    starts, counts = np.searchsorted(labels[order], np.arange(len(languages))), np.bincount(labels, minlength=len(languages))
    first, second = ([np.zeros_like(each) for each in network.weights] for _ in range(2))
    for step in range(1, steps + 1):
        drawn = rng.integers(len(languages), size=BATCH)
        part = rows[order[starts[drawn] + rng.integers(counts[drawn])]].copy()
        ends = np.where(rng.random(BATCH) < 0.5, rng.integers(8, WINDOW, BATCH), WINDOW)
        part[np.arange(WINDOW) >= ends[:, None]] = ord(" ")
        rate = 0.02 * (1 - step / (steps + 1))
        for weight, slope, mean, square in zip(network.weights, network.slopes(part, drawn), first, second, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def _learning_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, language) to (window, language): TEXT_WINDOWS windows of each text, at equal distances."""
    for batch in batches:
        for text, language in zip(batch.column(0).cast(pa.large_binary()), batch.column(1).to_pylist(), strict=True):
            rows, _ = windows([text.as_py()])
            chosen = rows[np.unique(np.linspace(0, len(rows) - 1, TEXT_WINDOWS).astype(int))] if len(rows) else rows
            values = pa.array([row.tobytes() for row in chosen], pa.binary())
            yield pa.record_batch([values, pa.array([language] * len(chosen), pa.string())], ["window", "language"])


def learned_network(docs: DataFrame, learning: Column) -> ByteNetwork | None:
    """The network that the texts of ``docs`` (doc_id, text, lang) teach, of the rows that ``learning`` admits.

    About LANGUAGE_TEXTS texts of each language are drawn by a hash of doc_id; fewer where languages are so
    many that LEARNING_TEXTS would be passed. Rows without a language or a letter teach nothing; without any others there is no network.
    """
    usable = docs.where(learning & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = docs.where(learning & F.col("lang").isNotNull()).groupBy("lang").count().collect()
    if not counts:
        return None
    each = min(LANGUAGE_TEXTS, LEARNING_TEXTS // len(counts))
    shares = F.create_map(*[F.lit(part) for row in counts for part in (row.lang, min(1.0, each / row["count"]))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(shares, F.col("lang")) * (1 << 20)
    sample = usable.where(drawn).select("text", "lang").mapInArrow(_learning_windows, "window binary, language string").toArrow()
    languages, labels = np.unique(np.array(sample.column("language").to_pylist(), str), return_inverse=True)
    if not len(languages):
        return None
    rows = np.frombuffer(b"".join(sample.column("window").to_pylist()), np.uint8).reshape(-1, WINDOW)
    order = np.lexsort((*rows.T, labels))  # whatever order the rows came in, training goes the same way
    return fit_network(rows[order], labels[order], languages.tolist())


def with_language(docs: DataFrame, network: ByteNetwork | None, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` (text and more) with the language of each text and its probability, in place of columns of these names.

    A text's probabilities are the mean of its windows', weighted by their bytes other than spaces. Null
    texts and those without a letter are UNDETERMINED with score 0, as is every text without a network.
    """
    docs = docs.drop(language, score)
    at, fields = docs.columns.index("text"), docs.schema.fields
    flag = next(name for name in (f"letters{'_' * k}" for k in range(len(fields) + 1)) if name not in docs.columns)
    docs = docs.withColumn(flag, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(network is not None))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(at)):
                part = batch.slice(done, len(texts))
                letters = np.array(part.column(len(fields)).to_pylist(), bool)
                names = np.full(len(texts), UNDETERMINED, object)
                scores = np.zeros(len(texts))
                if letters.any():
                    rows, owners = windows([text if has else b"" for text, has in zip(texts, letters, strict=True)])
                    weight = (rows != ord(" ")).sum(1)
                    shares = network.probabilities(rows) * weight[:, None]
                    total = np.stack([np.bincount(owners, column, len(texts)) for column in shares.T], 1)[letters]
                    names[letters] = np.array(network.languages, object)[total.argmax(1)]
                    scores[letters] = (total.max(1) / np.bincount(owners, weight, len(texts))[letters]).clip(0, 1)
                columns = [*part.columns[:-1], pa.array(names, pa.string()), pa.array(scores)]
                yield pa.record_batch(columns, [*batch.schema.names[:-1], language, score])
                done += len(texts)

    added = [T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())]
    return docs.mapInArrow(predict, T.StructType([*fields, *added]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the column lang outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    network = learned_network(docs, fold("doc_id", FOLDS) != 2)
    return with_language(docs.select("doc_id", "text"), network).select(
        "doc_id", (fold("doc_id", FOLDS) == 2).alias("held_out"), "lang_pred", "score"
    )
