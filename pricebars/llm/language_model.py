"""Scoring texts with a hashed maximum-entropy language model.

The model predicts each word from the two before it. The most frequent words are outcomes of their own,
in classes; all others fall into classes by their endings, within which they share the probability by
their counts. A softmax chooses the class and, for frequent words, a second one the word. Features are
the last word, the one before it (a skip) and both together, by what kind of words they are; then the last
word and the last two as the very words, hashed into a large table. Gradients are summed on the executors, first over the context
counts of all learning texts, then for the table over a part of the texts at each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.components import saved
from pricebars.llm.labelled import fold
from pricebars.llm.sums import summed
from pricebars.llm.words import HashTable, hash_words, mixed, text_slices
from pricebars.sources.tables import read_table

FOLDS = 5
#: Classes of frequent words, words in each, and classes of the other words.
GROUPS, GROUP_SIZE, ENDINGS = 16, 16, 16
FREQUENT = GROUPS * GROUP_SIZE
CLASSES = GROUPS + ENDINGS
#: What a context word can be: a frequent word, an ending, or the start of the text.
SYMBOLS = FREQUENT + ENDINGS + 1
PAIRS = 1024
STEPS = 12
#: Tasks that sum gradients over the context counts, which are bounded (SYMBOLS^3), and over texts.
PARTS = 4
TEXT_PARTS = 8
#: The table for preceding words has a row for so many different words of the learning texts, up to 2^15 rows, which
#: are broadcast. Each of its training steps learns from its own share of the texts.
WORDS_PER_ROW = 128
WORD_BITS = 15
WORD_STEPS = 4
#: Tokens scored at once.
BLOCK = 1 << 9
#: Words whose counts are broadcast. The counts of all others are joined.
COMMON = 300_000
#: The end of a text; its low bits name no ending's class, as it is always a frequent word.
END = np.uint64(0xE0F0E0F0E0F0E0F0)
#: Bytes of text counted at once.
SLICE = 2 << 20


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every text's words and an end, as hashes whose low bits hold the class of the word's ending; and their bounds."""
    hashes, bounds, last = hash_words(texts)
    ending = (last.astype(np.uint32) * np.uint32(40503) >> np.uint32(9)) % ENDINGS
    words = (hashes & ~np.uint64(15)) | ending.astype(np.uint64)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (word, n)."""
    for batch in batches:
        for texts in text_slices(batch.column(0), SLICE):
            words, n = np.unique(_tokens(texts)[0], return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _symbols(words: np.ndarray, bounds: np.ndarray, frequent: HashTable) -> tuple[np.ndarray, np.ndarray]:
    """Each token as a symbol, and its context: the two symbols before it as one number."""
    symbols = FREQUENT + (words & np.uint64(15)).astype(np.int64)
    places, numbers = frequent.find(words)
    symbols[places] = numbers
    first, second = np.roll(symbols, 1), np.roll(symbols, 2)
    starts = bounds[:-1]
    first[starts] = SYMBOLS - 1
    second[starts] = SYMBOLS - 1
    second[np.minimum(starts + 1, len(words) - 1)] = SYMBOLS - 1
    return symbols, second * SYMBOLS + first


def _class_of(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < FREQUENT, symbols // GROUP_SIZE, symbols - FREQUENT + GROUPS)


def _features(contexts: np.ndarray) -> np.ndarray:
    """The rows of the weights that are active in each context: (contexts, 4)."""
    first, second = contexts % SYMBOLS, contexts // SYMBOLS
    pair = (contexts * 2654435761 >> 7) % PAIRS
    return np.stack([first, SYMBOLS + second, 2 * SYMBOLS + pair, np.full(len(contexts), 2 * SYMBOLS + PAIRS)], axis=1)


def log_probabilities(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural log of each class's, then of each frequent word's probability within its class: (contexts, CLASSES + FREQUENT).

    With the weights of the classes alone, only theirs.
    """
    active = _features(contexts)
    logits = sum(weights[active[:, k]] for k in range(active.shape[1]))
    out = np.empty_like(logits)
    for part, width in ((slice(0, CLASSES), CLASSES), (slice(CLASSES, None), GROUP_SIZE))[: 1 + (weights.shape[1] > CLASSES)]:
        each = logits[:, part].reshape(len(contexts), -1, width)
        each = each - each.max(axis=2, keepdims=True)
        out[:, part] = (each - np.log(np.exp(each).sum(axis=2, keepdims=True))).reshape(len(contexts), -1)
    return out


def _add_rows(total: np.ndarray, rows: np.ndarray, active: np.ndarray) -> None:
    """Add a row per context to the rows of its active features, which are fewer than 2^16."""
    for column in active.T.astype(np.uint16):
        order = np.argsort(column, kind="stable")
        keys = column[order]
        starts = np.flatnonzero(np.diff(keys, prepend=np.uint16(keys[0] + np.uint16(1))))
        total[keys[starts]] += np.add.reduceat(rows[order], starts, axis=0)


def _moved(weights: np.ndarray, seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Move each weight by its gradient over its expected count, so that rare and common features learn at the same pace."""
    return weights + 0.5 * (seen - expected) / (0.5 * (seen + expected) + 2)


def fit_model(contexts: DataFrame, steps: int = STEPS) -> np.ndarray:
    """Train the weights on (context, symbol, n), by gradient steps summed over all partitions."""
    shape = (2 * SYMBOLS + PAIRS + 1, CLASSES + FREQUENT)
    weights = np.zeros(shape, np.float32)

    def gradient(weights: np.ndarray):
        def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            seen, expected = total = np.zeros((2, *shape), np.float32)
            for batch in batches:
                context, symbol, n = (batch.column(k).to_numpy() for k in range(3))
                each, row = np.unique(context, return_inverse=True)
                for start in range(0, len(each), 8192):
                    part = (row >= start) & (row < start + 8192)
                    size = min(8192, len(each) - start)
                    counts = np.zeros((size, shape[1]), np.float32)
                    np.add.at(counts, (row[part] - start, _class_of(symbol[part])), n[part])
                    named = part & (symbol < FREQUENT)
                    np.add.at(counts, (row[named] - start, CLASSES + symbol[named]), n[named])
                    share = np.exp(log_probabilities(weights, each[start : start + size]))
                    share[:, :CLASSES] *= counts[:, :CLASSES].sum(axis=1, keepdims=True)
                    share[:, CLASSES:] *= np.repeat(counts[:, :GROUPS], GROUP_SIZE, axis=1)
                    active = _features(each[start : start + size])
                    _add_rows(seen, counts, active)
                    _add_rows(expected, share, active)
            return total

        return part

    for _ in range(steps):
        weights = _moved(weights, *summed(contexts.coalesce(PARTS), gradient(weights), (2, *shape)))
    return weights


def _word_rows(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """The rows of a word table of ``size`` (a power of two) that are active at each token: the last word, and the last two together. (tokens, 2)"""
    first, second, starts = np.roll(words, 1), np.roll(words, 2), bounds[:-1]
    first[starts] = second[starts] = second[np.minimum(starts + 1, len(words) - 1)] = 0
    rows = np.stack([first, mixed(second) + mixed(first ^ np.uint64(2))], axis=1)
    return (mixed(rows) >> np.uint64(40)).astype(np.int64) & (size - 1)


def class_shares(kinds: np.ndarray, table: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Each class's probability, from its log by the kinds of the last words and the table for the words themselves."""
    shares = kinds + table[active[:, 0]]
    shares += table[active[:, 1]]
    np.exp(shares, out=shares)
    shares /= shares.sum(axis=1, keepdims=True)
    return shares


def fit_words(texts: DataFrame, weights: np.ndarray, frequent: HashTable, distinct: int, steps: int = WORD_STEPS) -> np.ndarray:
    """Train the table for preceding words on top of ``weights``; it grows with the number of ``distinct`` words. Every text counts in one step."""
    weights = np.ascontiguousarray(weights[:, :CLASSES])
    shape = (1 << min(WORD_BITS, (distinct // WORDS_PER_ROW).bit_length()), CLASSES)
    table = np.zeros(shape, np.float32)

    def gradient(table: np.ndarray):
        def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            seen, expected = total = np.zeros((2, *shape), np.float32)
            for batch in batches:
                for texts in text_slices(batch.column(0), SLICE):
                    words, bounds = _tokens(texts)
                    symbols, contexts = _symbols(words, bounds, frequent)
                    each, row = np.unique(contexts, return_inverse=True)
                    kinds, active, classes = log_probabilities(weights, each), _word_rows(words, bounds, len(table)), _class_of(symbols)
                    for start in range(0, len(words), BLOCK):
                        block = slice(start, start + BLOCK)
                        shares = class_shares(kinds[row[block]], table, active[block]).ravel()
                        for rows in active[block].T:
                            np.add.at(expected.reshape(-1), (rows[:, None] * CLASSES + np.arange(CLASSES)).ravel(), shares)
                    np.add.at(seen.reshape(-1), (active * CLASSES + classes[:, None]).ravel(), np.float32(1))
            return total

        return part

    for step in range(steps):
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(steps)) == step).select("text")
        table = _moved(table, *summed(own.coalesce(TEXT_PARTS), gradient(table), (2, *shape)))
    return table


def scored(docs: DataFrame, learning: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model of the texts in ``learning``.

    Returns one row per input row: doc_id, n_tokens (words and one end), n_known (tokens that occur in
    the learning texts), train_tokens, base_score (log10 probability by word counts alone, half a count
    added to each) and score (log10 probability by the model). Null texts count as empty: only an end.
    """
    counts = saved(learning.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    common_words = common.column("word").to_numpy().view(np.uint64)
    table = HashTable(common_words)
    logs = np.zeros(max(1, len(table.keys)))
    logs[np.searchsorted(table.keys, common_words)] = np.log10(common.column("n").to_numpy() + 0.5)
    ranked = common_words[np.argsort(-common.column("n").to_numpy(), kind="stable")]
    frequent = HashTable(np.concatenate([ranked[ranked != END][: FREQUENT - 1], [END]]))
    named = [int(word) for word in frequent.keys.view(np.int64)]
    endings = counts.where(~F.col("word").isin(named)).groupBy(F.expr("cast(word & 15 AS int)").alias("ending")).agg(F.sum(F.col("n") + 0.5).alias("mass"))
    masses = np.full(ENDINGS, 0.5)
    for row in endings.collect():
        masses[row.ending] += row.mass

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0), SLICE):
                symbols, contexts = _symbols(*_tokens(texts), frequent)
                codes, n = np.unique(contexts * SYMBOLS + symbols, return_counts=True)
                yield pa.record_batch([pa.array(codes // SYMBOLS), pa.array(codes % SYMBOLS), pa.array(n)], ["context", "symbol", "n"])

    pairs = learning.select("text").mapInArrow(paired, "context long, symbol long, n long")
    contexts = pairs.groupBy("context", "symbol").agg(F.sum("n").alias("n")).repartition(PARTS, "context").sortWithinPartitions("context")
    weights = fit_model(saved(contexts, "contexts"))
    word_table = fit_words(learning, weights, frequent, distinct)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                words, bounds = _tokens(texts)
                symbols, contexts = _symbols(words, bounds, frequent)
                each, row = np.unique(contexts, return_inverse=True)
                chances, active, classes = log_probabilities(weights, each), _word_rows(words, bounds, len(word_table)), _class_of(symbols)
                kinds, model = np.ascontiguousarray(chances[:, :CLASSES]), np.zeros(len(words))
                for start in range(0, len(words), BLOCK):
                    block = slice(start, start + BLOCK)
                    found = class_shares(kinds[row[block]], word_table, active[block])
                    model[block] = np.log(found[np.arange(len(found)), classes[block]])
                named = symbols < FREQUENT
                model[named] += chances[row[named], CLASSES + symbols[named]]
                model *= np.log10(np.e)
                model[~named] -= np.log10(masses)[symbols[~named] - FREQUENT]
                places, numbers = table.find(words)
                count = np.zeros(len(words))
                count[places] = logs[numbers]
                rest = np.ones(len(words), bool)
                rest[places] = False
                model += np.where(named, 0, count)
                add = lambda values: np.add.reduceat(values, bounds[:-1])
                ends = np.concatenate([[0], np.cumsum(add(rest.astype(np.int64)))]).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(done, len(texts)),
                        pa.array(np.diff(bounds)),
                        pa.array(add(1 - rest.astype(np.int64))),
                        pa.array(add(count)),
                        pa.array(add(model)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(words[rest].view(np.int64))),
                    ],
                    ["doc_id", "n_tokens", "n_known", "base", "model", "rare"],
                )
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base double, model double, rare array<long>"
    )
    parts = saved(parts.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest")
    )
    known, rest = F.coalesce("known", F.lit(0)), F.coalesce("rest", F.lit(0.0))
    size = float(np.log10(total + 0.5 * (distinct + 1)))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + rest - F.col("n_tokens") * size).alias("base_score"), (F.col("model") + rest).alias("score"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", FOLDS) == 1
    scores = scored(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
