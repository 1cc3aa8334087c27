"""Ranked search for the words of short texts, over bit-sliced Bloom signatures of all documents.

``build_index`` packs documents of similar size into blocks. Each document sets some bits for every word
it holds, and again where the word occurs more often; the bits are stored by position across the block, so
that a few bitwise ANDs tell which of its documents may hold a word. That overestimates, never underestimates.
Adding up the weights of the words that a document may hold gives an upper bound of its score. The
documents with the highest bounds are scored from their texts, which sets a mark for each query; then
every document whose bound reaches the mark is scored exactly. All others are proven to score lower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.llm.components import saved
from pricebars.llm.words import hash_words, mixed, text_slices
from pricebars.sources.tables import read_table

TOP = 10
#: A word that occurs at least so often in a document is entered once for each of these numbers.
LEVELS = np.array([1, 2, 3, 5, 9])
#: Bits set for each entry, and bits of signature for each entry, at least.
HASHES = 8
ENTRY_BITS = 16
#: Documents in a block at most, bits in a block before packing, and the longest signature. Larger documents fill theirs more.
BLOCK_DOCS = 1024
BLOCK_BITS = 1 << 25
LONGEST = 1 << 22
#: Query words sent to the tasks at once, and looked up at once in a block.
QUERY_WORDS = 1_000_000
GROUP_WORDS = 8_000
#: A-Z count as a-z; every other ASCII character than a letter or digit parts words.
_WORD_BYTES = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))


def word_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of each text as sorted hashes, how often each occurs, the bounds of the texts in these, and each text's length in words."""
    hashes, bounds, _ = hash_words([text.translate(_WORD_BYTES) for text in texts])
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    places = np.flatnonzero(new)
    return hashes[places], np.diff(np.append(places, len(hashes))), np.searchsorted(places, bounds), np.diff(bounds)


def _positions(words: np.ndarray, level: int, height: int) -> np.ndarray:
    """The HASHES bits (rows) of words at a level, in signatures of ``height`` bits."""
    start = mixed(words + np.uint64(LEVELS[level] * 2 + 1))
    step = mixed(start) | np.uint64(1)
    return ((start + np.arange(HASHES, dtype=np.uint64)[:, None] * step) >> np.uint64(20)).astype(np.int64) & (height - 1)


def _block(height: int, docs: list[tuple]) -> dict:
    """One index row from documents (doc_id, fingerprint, length, words, counts)."""
    bits = np.zeros((height, -(-len(docs) // 8) * 8), bool)
    sizes = [len(doc[3]) for doc in docs]
    words, counts, columns = np.concatenate([doc[3] for doc in docs]), np.concatenate([doc[4] for doc in docs]), np.repeat(np.arange(len(docs)), sizes)
    for level, least in enumerate(LEVELS):
        often = counts >= least
        bits[_positions(words[often], level, height), columns[often]] = True
    words, holders = np.unique(words, return_counts=True)
    return {
        "doc_ids": [doc[0] for doc in docs],
        "fingerprints": [doc[1] for doc in docs],
        "lengths": [int(doc[2]) for doc in docs],
        "height": height,
        "bits": np.packbits(bits, axis=1).tobytes(),
        "words": words.tobytes(),
        "holders": holders.astype(np.int32).tobytes(),
    }


def build_index(docs: DataFrame) -> DataFrame:
    """Index ``docs`` (doc_id, text) into a table in the shared folder, one row per block of documents.

    Beside the signatures, a block keeps its distinct words and how many of its documents hold each.
    Documents without a word aren't in it. No row is shuffled.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{kind}>, fingerprints array<long>, lengths array<long>, height int, bits binary, words binary, holders binary"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}
        row_type = None

        def row(height: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_block(height, waiting.pop(height))], row_type)

        for batch in batches:
            ids, prints, done = batch.column(0).to_pylist(), batch.column(2).to_pylist(), 0
            lists = [("doc_ids", batch.column(0).type), ("fingerprints", pa.int64()), ("lengths", pa.int64())]
            row_type = pa.schema([*[(name, pa.list_(each)) for name, each in lists], ("height", pa.int32()), *[(name, pa.binary()) for name in ("bits", "words", "holders")]])
            for texts in text_slices(batch.column(1)):
                words, counts, cuts, lengths = word_counts(texts)
                for i, length in enumerate(lengths):
                    if length:
                        own, often = words[cuts[i] : cuts[i + 1]], counts[cuts[i] : cuts[i + 1]]
                        entries = int((often[:, None] >= LEVELS).sum())
                        height = min(LONGEST, 1 << (entries * ENTRY_BITS - 1).bit_length())
                        docs_here = waiting.setdefault(height, [])
                        docs_here.append((ids[done + i], prints[done + i], length, own.copy(), often.copy()))
                        if len(docs_here) >= min(BLOCK_DOCS, max(8, BLOCK_BITS // height)):
                            yield row(height)
                done += len(texts)
        for height in list(waiting):
            yield row(height)

    return saved(docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(blocks, schema), "signatures")


@dataclass
class Queries:
    """Queries by number: their distinct words, all sorted ``words`` among them and the ``weights`` of these."""

    sets: list[np.ndarray]
    words: np.ndarray
    weights: np.ndarray
    documents: int
    tokens: int

    def parts(self, lengths: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What a word that occurs ``times`` in a document of so many words adds to its score, for each unit of weight."""
        length = 10 + 90 * lengths * self.documents // self.tokens
        return 1_000_000_000 * times // (1000 * times + 8 * length)

    def groups(self) -> Iterator[tuple[int, int]]:
        """The queries in runs of about GROUP_WORDS words."""
        start = size = 0
        for i, each in enumerate(self.sets):
            if size and size + len(each) > GROUP_WORDS:
                yield start, i
                start, size = i, 0
            size += len(each)
        if size:
            yield start, len(self.sets)

    def bounds(self, block: dict) -> Iterator[tuple[int, np.ndarray]]:
        """For each query that has a word in the block: an upper bound of the score of each of its documents."""
        lengths, height = np.array(block["lengths"]), block["height"]
        here = np.frombuffer(block["words"], np.uint64)
        bits = np.frombuffer(block["bits"], np.uint8).reshape(height, -1)
        most = np.append(LEVELS[1:] - 1, 0)
        gains = np.diff([self.parts(lengths, np.maximum(lengths, 1) if not times else np.full(len(lengths), times)) for times in most], axis=0, prepend=0)
        gains = np.maximum(gains, 0)
        for start, end in self.groups():
            wanted = np.unique(np.concatenate(self.sets[start:end]))
            found = wanted[_member(here, wanted)]
            if not len(found):
                continue
            holds = np.full((len(found), bits.shape[1]), 255, np.uint8)
            slices = []
            for level in range(len(LEVELS)):
                for rows in _positions(found, level, height):
                    holds &= bits[rows]
                slices.append(np.unpackbits(holds, axis=1, count=len(lengths)))
            weights = self.weights[np.searchsorted(self.words, found)]
            for query in range(start, end):
                own = np.flatnonzero(_member(self.sets[query], found))
                if len(own):
                    sums = [weights[own] @ each[own] for each in slices]
                    yield query, sum(gain * each for gain, each in zip(gains, sums, strict=True))

    def scores(self, text: bytes, queries: list[int]) -> list[int]:
        """The exact scores of a text for some queries."""
        words, counts, _, lengths = word_counts([text])
        parts = self.parts(lengths[0], counts)
        result = []
        for query in queries:
            own = self.sets[query][_member(words, self.sets[query])]
            result.append(int((self.weights[np.searchsorted(self.words, own)] * parts[np.searchsorted(words, own)]).sum()))
        return result


def _member(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the values stand in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, distinct words), without texts that have no word."""
    for batch in batches:
        for item, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary()).to_pylist(), strict=True):
            words = word_counts([text or b""])[0].view(np.int64)
            if len(words):
                yield pa.record_batch([pa.array([item.as_py()], item.type), pa.array([words.tolist()], pa.list_(pa.int64()))], ["item_id", "words"])


def _holders(index: DataFrame, words: np.ndarray) -> np.ndarray:
    """How many documents of the index hold each of the sorted words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                here = np.frombuffer(row["words"], np.uint64)
                found = np.flatnonzero(_member(here, words))
                total[found] += np.frombuffer(row["holders"], np.int32)[np.searchsorted(here, words[found])]
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["word", "n"])

    result = np.zeros(len(words), np.int64)
    counts = index.select("words", "holders").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    result[counts.column("word").to_numpy()] = counts.column("n").to_numpy()
    return result


def _reaching(index: DataFrame, queries: Queries, marks: np.ndarray | None, top: int) -> DataFrame:
    """(query, bound, doc_id, fingerprint) of documents whose bound is above zero and reaches the query's mark.

    Without marks, each task keeps raising its own: those among its ``top`` highest bounds so far.
    """
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries.sets), top), np.int64)
        for batch in batches:
            for i in range(len(batch)):
                part = batch.slice(i, 1)
                block = part.select(["lengths", "height", "bits", "words"]).to_pylist()[0]
                found = []
                for query, bounds in queries.bounds(block):
                    mark = best[query, 0] + 1 if marks is None else marks[query]
                    chosen = np.flatnonzero(bounds >= max(mark, 1))
                    if marks is None and len(chosen):
                        chosen = chosen[np.argsort(-bounds[chosen], kind="stable")[:top]]
                        best[query] = np.sort(np.concatenate([best[query], bounds[chosen]]))[-top:]
                    found.append((np.full(len(chosen), query), bounds[chosen], chosen))
                if found:
                    numbers, bounds, docs = (pa.array(np.concatenate(each).astype(np.int64)) for each in zip(*found, strict=True))
                    ids, prints = (part.column(name).flatten().take(docs) for name in ("doc_ids", "fingerprints"))
                    yield pa.record_batch([numbers, bounds, ids, prints], ["query", "bound", "doc_id", "fingerprint"])

    columns = ("doc_ids", "fingerprints", "lengths", "height", "bits", "words")
    return index.select(*columns).mapInArrow(rows, f"query long, bound long, doc_id {kind}, fingerprint long")


def _scored(docs: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """(query, doc_id, score) of the candidates, from their texts. Documents equal in doc_id and text have a row each.

    The candidates are stored first: Spark then knows how few they are and leaves the texts where they lie.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = candidates.groupBy(F.col("doc_id").alias("wanted_id"), "fingerprint").agg(F.collect_set("query").alias("queries"))
    wanted = saved(wanted, "candidates")
    same = (F.xxhash64("text") == F.col("fingerprint")) & F.col("doc_id").eqNullSafe(F.col("wanted_id"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, each) in enumerate(zip(batch.column(1).cast(pa.large_binary()), batch.column(2).to_pylist(), strict=True)):
                ids = batch.column(0).take(pa.array([i] * len(each), pa.int64()))
                yield pa.record_batch([pa.array(each), ids, pa.array(queries.scores(text.as_py(), each))], ["query", "doc_id", "score"])

    return docs.select("doc_id", "text").join(wanted, same).select("doc_id", "text", "queries").mapInArrow(rows, f"query long, doc_id {kind}, score long")


def _highest(frame: DataFrame, by: str, top: int) -> DataFrame:
    """Each query's ``top`` rows by falling ``by``, then rising doc_id, numbered as rank."""
    order = Window.partitionBy("query").orderBy(F.desc(by), "doc_id")
    return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def ranked_documents(docs: DataFrame, index: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents for each item (item_id, text): item_id, rank, doc_id, score.

    ``index`` must be that of ``docs`` (doc_id, text). Each distinct word of an item that a document holds adds to its
    score: more if few documents hold the word, if it occurs often, and if the document is short.
    Equal scores go by doc_id, null first. Items equal in id and words count once; an id with several texts has
    a ranking for each. Items without a word, and documents that share none, have no rows.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    documents, tokens = index.select(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    if not documents:
        return result
    sets = items.select("item_id", "text").mapInArrow(_query_words, f"item_id {kind}, words array<long>").distinct()
    sets = saved(sets, "queries")
    blocks = math.ceil((sets.selectExpr("sum(size(words))").first()[0] or 0) / QUERY_WORDS)
    for block in range(blocks):
        rows = sets.where(F.pmod(F.hash("words"), F.lit(blocks)) == block).orderBy("item_id", "words").toArrow()
        if not len(rows):
            continue
        each = [np.sort(np.array(words, np.int64).view(np.uint64)) for words in rows.column("words").to_pylist()]
        words = np.unique(np.concatenate(each))
        holders = _holders(index, words)
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
        queries = Queries(each, words, np.array(weights, np.int64), documents, tokens)

        first = _scored(docs, _highest(_reaching(index, queries, None, top), "bound", top), queries)
        marks = np.ones(len(each), np.int64)
        lowest = _highest(first, "score", top).where((F.col("rank") == top) & (F.col("score") > 0))
        for row in lowest.select("query", "score").collect():
            marks[row["query"]] = row.score
        final = _highest(_scored(docs, _reaching(index, queries, marks, top), queries).where("score > 0"), "score", top)
        numbers = pa.table({"number": pa.array(range(len(each)), pa.int64()), "item_id": rows.column("item_id")})
        named = final.join(spark.createDataFrame(numbers), F.col("query") == F.col("number"))
        result = result.union(named.select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    docs = read_table(spark, data_dir, "documents")
    return ranked_documents(docs, build_index(docs), read_table(spark, data_dir, "benchmark"))
