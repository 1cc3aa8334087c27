"""Document quality by nearest-neighbour voting over latent-semantic vectors.

Texts are described by their character trigrams and a few counts of their structure, weighted by rarity
and reduced to a few dozen latent dimensions. The labelled vectors are broadcast; each document's
cosine similarity to all of them is computed exactly, in blocks, and the nearest ones vote with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebars.llm.labelled import fold, labelled_sample
from pricebars.llm.words import hash_words, sequence_hashes, shingles, text_slices
from pricebars.sources.tables import read_table

#: Labelled documents that vote, at most. Their vectors (LATENT numbers each) are broadcast.
LEARNING_ROWS = 4_000
TRIGRAMS = 2048
STRUCTURE = 8
LATENT = 64
NEIGHBOURS = 15
FOLDS = 3


def _described(texts: list[bytes]) -> np.ndarray:
    """A row per text: square roots of the shares of its hashed trigrams, then its structure."""
    raw = np.frombuffer(b"\n\n".join(texts) + b"\n\n", np.uint8).astype(np.uint32)
    sizes = np.array([len(text) for text in texts])
    codes = ((raw[:-2] * 65536 + raw[1:-1] * 256 + raw[2:]) * np.uint32(2654435761)) >> np.uint32(21)
    owner = np.repeat(np.arange(len(texts)), sizes + 2)[:-2]
    counts = np.bincount(owner * TRIGRAMS + codes, minlength=len(texts) * TRIGRAMS).reshape(len(texts), TRIGRAMS)
    hashes, bounds, _ = hash_words(texts)
    windows, cuts = shingles(hashes, bounds, 3)
    n_words = np.maximum(np.diff(bounds), 1)
    seen = lambda low, high: np.bincount(owner, (raw[:-2] >= low) & (raw[:-2] <= high), len(texts))
    distinct = lambda values, ends: np.array([len(np.unique(values[ends[i] : ends[i + 1]])) for i in range(len(texts))])
    letters = np.maximum(seen(65, 90) + seen(97, 122), 1)
    structure = np.stack(
        [
            1 - distinct(windows, cuts) / np.maximum(np.diff(cuts), 1),
            np.maximum(0, 0.5 - distinct(hashes, bounds) / n_words),
            seen(65, 90) / letters,
            np.minimum(1, (seen(33, 43) + seen(58, 64) + seen(91, 96) + seen(123, 126)) / n_words),
            np.minimum(1, seen(48, 57) / n_words),
            np.minimum(1, np.maximum(0, sizes / n_words - 10) / 20),
            np.minimum(1, seen(10, 10) / n_words),
            np.full(len(texts), 0.1),
        ],
        axis=1,
    )
    return np.hstack([np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)), structure]).astype(np.float32)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, label) to (fingerprint, label, description)."""
    for batch in batches:
        done = 0
        for texts in text_slices(batch.column(0)):
            hashes, bounds, _ = hash_words(texts)
            rows = _described(texts)
            ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * rows.shape[1])
            yield pa.record_batch(
                [
                    pa.array(sequence_hashes(hashes, bounds).view(np.int64)),
                    batch.column(1).slice(done, len(texts)),
                    pa.ListArray.from_arrays(ends, pa.array(rows.reshape(-1))),
                ],
                ["fingerprint", "label", "described"],
            )
            done += len(texts)


def latent_axes(rows: np.ndarray, count: int) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by randomised subspace iteration."""
    basis = np.random.default_rng(3).standard_normal((rows.shape[1], min(count + 16, *rows.shape)))
    for _ in range(6):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
    return (basis @ turned.T)[:, :count].astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_quality(sample: DataFrame) -> dict[str, np.ndarray]:
    """Learn from rows (text, label): term weights, latent axes, and the labelled vectors. Equal texts count once."""
    table = sample.mapInArrow(_sampled, "fingerprint long, label int, described array<float>").toArrow()
    width = TRIGRAMS + STRUCTURE
    rows = table.column("described").combine_chunks().values.to_numpy(zero_copy_only=False).reshape(-1, width)
    order = np.unique(table.column("fingerprint").to_numpy(), return_index=True)[1]
    rows, labels = rows[order], table.column("label").to_numpy()[order].astype(np.float32)
    if not len(rows):
        return {"weights": np.ones(width, np.float32), "axes": np.eye(width, 1, dtype=np.float32), "vectors": np.zeros((1, 1), np.float32), "labels": np.full(1, 0.5, np.float32)}
    weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 0.1
    weights[TRIGRAMS:] = 2.0
    weighted = rows * weights
    axes = latent_axes(weighted, LATENT)
    return {"weights": weights, "axes": axes, "vectors": _unit(weighted @ axes), "labels": labels}


def votes(vectors: np.ndarray, model: dict[str, np.ndarray], neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The similarity-weighted share of label 1 among each vector's nearest labelled ones."""
    near = vectors @ model["vectors"].T
    k = min(neighbours, near.shape[1])
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, top, axis=1), 0) ** 8 + 1e-9
    return ((weight * model["labels"][top]).sum(axis=1) / weight.sum(axis=1)).clip(0, 1)


def scored(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` (doc_id, text and more) with a column score, 0 to 1, in place of any of that name. Null counts as empty."""
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(at)):
                values = votes(_unit((_described(texts) * model["weights"]) @ model["axes"]), model)
                part = batch.slice(done, len(texts))
                yield pa.record_batch([*part.columns, pa.array(values.astype(np.float64))], [*batch.schema.names, "score"])
                done += len(texts)

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def learned_model(docs: DataFrame, labels: DataFrame, learning: Column) -> dict[str, np.ndarray]:
    """The model that the labelled rows of ``docs`` teach."""
    return fit_quality(labelled_sample(docs, labels, "quality", learning, LEARNING_ROWS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learned_model(docs, labels, fold("doc_id", FOLDS) != 1)
    return scored(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", FOLDS) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
