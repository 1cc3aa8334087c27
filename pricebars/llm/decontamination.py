"""Finding short benchmark items inside long documents: MinHash containment search, verified exactly.

The least shingle of an item under a random order lies in a document with a probability equal to the
share of the item's shingles that the document contains. So each item is looked up by a few such least
shingles; how many depends on its size class, and an item with no more shingles than that is looked up
by all of them. Documents that hold one of them are compared with the item's whole shingle set. The
items are the small side: they are broadcast in blocks of bounded size, and no document is shuffled.
An item too short for a shingle is looked up as a run of its own number of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricebars.llm.components import saved
from pricebars.llm.words import HashTable, hash_words, mixed, shingles, text_slices
from pricebars.sources.tables import read_table

WIDTH = 5
THRESHOLD = 0.8
#: An item at the threshold is missed with this probability at most, by size class (shingles up to).
MISSED = {32: 1e-9, 256: 1e-7, 1 << 62: 1e-6}
#: Item shingles broadcast at once.
BLOCK_SHINGLES = 1_000_000
IGNORED = b".,;:!?"


def lookups(size: int, threshold: float) -> int:
    """How many least shingles find an item of so many shingles."""
    missed = next(missed for most, missed in MISSED.items() if size <= most)
    return min(size, math.ceil(math.log(missed) / math.log(1 - threshold)) if threshold < 1 else 1)


class Items:
    """A block of benchmark items with their shingle sets and the least shingles that find them."""

    def __init__(self, ids: list, sets: list[np.ndarray], words: list[int], threshold: float):
        self.ids, self.sets, self.threshold = ids, sets, threshold
        lengths = np.array(words)
        self.short = {width: self._lookup(np.flatnonzero(lengths == width)) for width in range(1, WIDTH) if width in words}
        keys, owners = [], []
        for i, each in enumerate(sets):
            if words[i] < WIDTH:
                continue
            for k in range(lookups(len(each), threshold)):
                order = mixed(each * np.uint64(2 * k + 1) + np.uint64(k)) if len(each) > lookups(len(each), threshold) else np.roll(each, k)
                keys.append(each[np.argmin(order)] if len(each) > lookups(len(each), threshold) else each[k])
                owners.append(i)
        order = np.argsort(np.array(keys, np.uint64), kind="stable")
        self.table = HashTable(np.array(keys, np.uint64))
        self.starts = np.searchsorted(np.array(keys, np.uint64)[order], self.table.keys)
        self.owners = np.array(owners, np.int64)[order]

    def _lookup(self, items: np.ndarray) -> tuple[HashTable, list[np.ndarray]]:
        """The hashes of short items, and the items that have each."""
        keys = np.array([self.sets[i][0] for i in items], np.uint64)
        table = HashTable(keys)
        return table, [items[keys == key] for key in table.keys]

    def _short_found(self, hashes: np.ndarray, bounds: np.ndarray, whole: bool) -> Iterator[tuple[int, int, int]]:
        """(text, item, 1) for every text that holds an item's words in a row, or with ``whole`` nothing else."""
        for width, (table, items) in self.short.items():
            runs, cuts = shingles(hashes, bounds, width)
            places, numbers = table.find(runs)
            owners = np.searchsorted(cuts, places, "right") - 1
            fits = np.diff(bounds)[owners] == width if whole else np.diff(bounds)[owners] >= width
            for text, key in np.unique(np.stack([owners[fits], numbers[fits]], axis=1), axis=0).tolist():
                yield from ((text, item, 1) for item in items[key].tolist())

    def found(self, texts: list[bytes], short_whole: bool = False) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) for every text that contains enough of an item.

        With ``short_whole`` an item too short for a shingle must be the whole text.
        """
        hashes, bounds, _ = hash_words(texts, IGNORED)
        yield from self._short_found(hashes, bounds, short_whole)
        each, cuts = shingles(hashes, bounds, WIDTH)
        places, numbers = self.table.find(each)
        pairs = np.unique((np.searchsorted(cuts, places, "right") - 1) * len(self.table.keys) + numbers)
        ends = np.append(self.starts[1:], len(self.owners))
        candidates: dict[int, set[int]] = {}
        for text, key in zip(*divmod(pairs, len(self.table.keys)), strict=True):
            candidates.setdefault(int(text), set()).update(self.owners[self.starts[key] : ends[key]].tolist())
        for text, items in candidates.items():
            own = np.unique(each[cuts[text] : cuts[text + 1]])
            for item in sorted(items):
                shared = int(np.isin(self.sets[item], own, assume_unique=True).sum())
                if shared >= self.threshold * len(self.sets[item]) - 1e-9:
                    yield text, item, shared


def _item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, text) to (item_id, words, shingles), without items that have no word."""
    for batch in batches:
        for item, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary()).to_pylist(), strict=True):
            hashes, bounds, _ = hash_words([text or b""], IGNORED)
            each = np.unique(shingles(hashes, bounds, WIDTH)[0]).view(np.int64)
            if len(each):
                columns = [pa.array([item.as_py()], item.type), pa.array([len(hashes)]), pa.array([each.tolist()], pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["item_id", "words", "shingles"])


def item_blocks(items: DataFrame, threshold: float = THRESHOLD) -> Iterator[Items]:
    """The items (item_id, text) in blocks of about BLOCK_SHINGLES shingles, one in memory at a time."""
    kind = items.schema["item_id"].dataType.simpleString()
    sets = saved(items.select("item_id", "text").mapInArrow(_item_sets, f"item_id {kind}, words long, shingles array<long>"), "items")
    blocks = math.ceil((sets.selectExpr("sum(size(shingles))").first()[0] or 0) / BLOCK_SHINGLES)
    for block in range(blocks):
        rows = sets.where(f"pmod(hash(shingles), {blocks}) = {block}").toArrow()
        if len(rows):
            values = [np.array(each, np.int64).view(np.uint64) for each in rows.column("shingles").to_pylist()]
            yield Items(rows.column("item_id").to_pylist(), values, rows.column("words").to_pylist(), threshold)


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Which documents (doc_id, text) contain which items (item_id, text).

    Returns (doc_id, item_id, n_shared, n_shingles, containment) where a document holds at least
    ``threshold`` of an item's distinct five-word shingles. Case (A-Z) and sentence marks don't matter.
    An item with fewer words is found wherever these words stand in a row, and counts as one shingle.
    Null and word-free texts contain nothing and aren't found. Repeated rows give repeated results.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("item_id", items.schema["item_id"].dataType),
            T.StructField("n_shared", T.LongType()),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("containment", T.DoubleType()),
        ]
    )

    def search(block: Items):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                done = 0
                for texts in text_slices(batch.column(1)):
                    hits = list(block.found(texts))
                    if hits:
                        sizes = [len(block.sets[item]) for _, item, _ in hits]
                        yield pa.record_batch(
                            [
                                batch.column(0).take(pa.array([done + text for text, _, _ in hits])),
                                pa.array([block.ids[item] for _, item, _ in hits]),
                                pa.array([shared for _, _, shared in hits]),
                                pa.array(sizes),
                                pa.array([shared / size for (_, _, shared), size in zip(hits, sizes, strict=True)]),
                            ],
                            schema.names,
                        )
                    done += len(texts)

        return rows

    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, threshold):
        result = result.union(docs.select("doc_id", "text").mapInArrow(search(block), schema))
    return result


def without_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text contains any of the items; columns stay as they are.

    An item of one to four words is often a common phrase: it removes only texts that consist of it.
    """
    at = docs.columns.index("text")

    def clean(block: Items):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep, done = np.ones(batch.num_rows, bool), 0
                for texts in text_slices(batch.column(at)):
                    keep[[done + text for text, _, _ in block.found(texts, short_whole=True)]] = False
                    done += len(texts)
                yield batch.filter(pa.array(keep))

        return rows

    schema = docs.schema
    for block in item_blocks(items, threshold):
        docs = docs.mapInArrow(clean(block), schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
