"""Near-duplicate documents by n-gram Jaccard similarity: a MinHash-banded join, verified exactly.

1. Every text becomes a set of five-word shingles, a MinHash signature cut into bands, and a
   fingerprint of its word sequence. Texts with equal fingerprints are copies and go on as one.
2. Texts are shuffled on their band hashes. Only buckets with two or more texts matter; their texts
   are tied to the bucket's least text, and the connected candidates form clusters.
3. Each cluster's full shingle sets meet once, in blocks of bounded size, where every pair's exact
   Jaccard similarity is computed. Tasks return one count per text and a spanning set of links,
   never a row per pair.
4. Classes are the connected components of the verified links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebars.llm.components import components, saved
from pricebars.llm.words import hash_words, mixed, sequence_hashes, shingles, text_slices
from pricebars.sources.tables import read_table

WIDTH = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.999
MOST_HASHES = 256
#: Shingles that one task compares at once.
BLOCK_SHINGLES = 1_000_000
#: Sentence marks don't tell two texts apart.
IGNORED = b".,;:!?"


def choose_bands(threshold: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """The number of bands and of rows per band for a MinHash join.

    A pair of similarity s shares a band with probability 1 - (1 - s^rows)^bands. Of all shapes within
    the hash budget that find a pair at the threshold with the target recall, this takes the one with
    the most rows, which has the fewest false candidates.
    """
    for rows in range(most_hashes, 1, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))) if threshold < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    return most_hashes, 1


def _band_hashes(sets: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text with words and band: (texts, bands)."""
    filled = np.flatnonzero(np.diff(bounds))
    starts = bounds[:-1][filled]
    random = np.random.default_rng(7)
    factors = random.integers(1 << 31, 1 << 32, bands * rows, np.uint32) | np.uint32(1)
    masks = random.integers(0, 1 << 32, bands * rows, np.uint32)
    short = (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(filled), bands), np.uint64)
    for band in range(bands):
        value = np.full(len(filled), band + 1, np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat((short ^ masks[k]) * factors[k], starts))
        out[:, band] = value
    return out


def _signed(bands: int, rows: int, width: int):
    """A function for mapInArrow: (doc_id, text) to (doc_id, fingerprint, n_shingles, bands)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                hashes, bounds, _ = hash_words(texts, IGNORED)
                sets, cuts = shingles(hashes, bounds, width)
                prints, sizes = sequence_hashes(hashes, bounds), np.diff(cuts)
                found = _band_hashes(sets, cuts, bands, rows) if len(sets) else np.empty((0, bands), np.uint64)
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(done, len(texts)),
                        pa.array(prints.view(np.int64), mask=sizes == 0),
                        pa.array(sizes.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(found.reshape(-1).view(np.int64))),
                    ],
                    ["doc_id", "fingerprint", "n_shingles", "bands"],
                )
                done += len(texts)

    return sign


def _shingled(width: int):
    """A function for mapInArrow: (text, fingerprint, ...) to the sorted shingle sets of the texts that match."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(0)):
                hashes, bounds, _ = hash_words(texts, IGNORED)
                sets, cuts = shingles(hashes, bounds, width)
                part = batch.slice(done, len(texts))
                same = np.flatnonzero(sequence_hashes(hashes, bounds).view(np.int64) == part.column(1).to_numpy(zero_copy_only=False))
                each = [np.unique(sets[cuts[i] : cuts[i + 1]]).view(np.int64) for i in same]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(np.int32)
                values = np.concatenate(each) if each else np.empty(0, np.int64)
                yield pa.record_batch(
                    [*part.take(pa.array(same)).columns[1:], pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                    ["fingerprint", "root", "blocks", "shingles"],
                )
                done += len(texts)

    return cut


def _compared(threshold: float):
    """A function for applyInArrow: the links among the texts of one group.

    Rows are (group, first, second, fingerprint, root, block, shingles): texts of one root are compared,
    and in a group of two blocks only across them. Returns (a, b, n_links): each text's number of links
    here, and the least text that it hangs together with here.
    """

    def compare(table: pa.Table) -> pa.Table:
        prints, roots, blocks = (table.column(name).to_numpy() for name in ("fingerprint", "root", "block"))
        across = table.column("first")[0].as_py() != table.column("second")[0].as_py()
        order = np.lexsort((prints, blocks, roots))
        new = np.ones(len(order), bool)
        new[1:] = prints[order][1:] != prints[order][:-1]
        order = order[new]
        sets = table.column("shingles").combine_chunks()
        ends, values = sets.offsets.to_numpy().astype(np.int64), sets.values.to_numpy()
        _, codes = np.unique(values, return_inverse=True)
        each = [codes[ends[i] : ends[i + 1]] for i in order]
        sizes = np.array([len(x) for x in each])
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.concatenate(each)
        prints, roots, blocks = prints[order], roots[order], blocks[order]
        marks = np.zeros(codes.max() + 1, np.int32)
        links, head = np.zeros(len(order), np.int64), np.arange(len(order))

        def top(i: int) -> int:
            while head[i] != i:
                head[i] = head[head[i]]
                i = head[i]
            return i

        last = np.searchsorted(roots, roots, "right")
        begin = np.arange(1, len(order) + 1)
        if across:
            begin = np.where(blocks == blocks[0], np.searchsorted(blocks, blocks[0], "right"), last)
        for i in range(len(order)):
            start, end = begin[i], last[i]
            if start >= end:
                continue
            marks[each[i]] = 1
            shared = np.add.reduceat(marks[flat[cuts[start] : cuts[end]]], cuts[start:end] - cuts[start])
            marks[each[i]] = 0
            near = start + np.flatnonzero(shared >= threshold * (sizes[i] + sizes[start:end] - shared) - 1e-9)
            links[i] += len(near)
            links[near] += 1
            for j in near:
                a, b = top(i), top(j)
                head[max(a, b)] = min(a, b)
        least = np.array([top(i) for i in range(len(order))])
        linked = links > 0
        return pa.table({"a": prints[linked], "b": prints[least[linked]], "n_links": links[linked]})

    return compare


def signed_documents(docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH) -> DataFrame:
    """(doc_id, fingerprint, n_shingles, bands) of every row of ``docs`` (doc_id, text)."""
    bands, rows = choose_bands(threshold, TARGET_RECALL)
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("fingerprint", T.LongType()),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(_signed(bands, rows, width), schema)


def duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH) -> DataFrame:
    """Near-duplicate class of every row of ``docs`` (doc_id, text; more columns are ignored).

    Returns one row per input row: doc_id, class_id (the least doc_id of its class), n_links (how many
    different texts are at least ``threshold`` similar to this one), n_copies (rows with this very word
    sequence), fingerprint (of that sequence) and root (the least fingerprint of the class). Words are compared without case (A-Z) and sentence
    marks. A text with fewer words than a shingle is one shingle. Null and word-free texts resemble
    nothing: no fingerprint, no links, a class of their own. Rows with a null doc_id take part, and
    only a class without any doc_id has a null class_id.
    """
    signed = saved(signed_documents(docs, threshold, width), "signed")
    texts = signed.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"), F.max("n_shingles").alias("n_shingles")
    )
    banded = signed.where("fingerprint IS NOT NULL").select("fingerprint", F.explode("bands").alias("bucket"))
    least = banded.groupBy("bucket").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
    hubs = least.where("least <> most").select("bucket", "least")
    clusters = saved(
        components(banded.join(hubs, "bucket").select(F.col("fingerprint").alias("a"), F.col("least").alias("b"))), "clusters"
    )

    members = clusters.withColumnRenamed("node", "fingerprint").join(texts, "fingerprint")
    sized = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    wanted = members.join(sized, "root").select(F.col("doc_id").alias("wanted_id"), "fingerprint", "root", "blocks")
    sets = (
        docs.select("doc_id", "text")
        .join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")))
        .select("text", "fingerprint", "root", "blocks")
        .mapInArrow(_shingled(width), "fingerprint long, root long, blocks int, shingles array<long>")
    )
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    bins = max(1, math.ceil(total / (BLOCK_SHINGLES // 4)))
    block = F.expr("CASE WHEN blocks > 1 THEN pmod(hash(fingerprint), blocks) ELSE 0 END")
    blocked = sets.withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    grouped = blocked.select(
        F.expr(f"CASE WHEN blocks > 1 THEN root ELSE pmod(hash(root), {bins}) END").alias("group"),
        F.when(F.col("blocks") > 1, F.least("block", "other")).otherwise(-1).alias("first"),
        F.when(F.col("blocks") > 1, F.greatest("block", "other")).otherwise(-1).alias("second"),
        "fingerprint", "root", "block", "shingles",
    )
    linked = saved(
        grouped.groupBy("group", "first", "second").applyInArrow(_compared(threshold), "a long, b long, n_links long"), "links"
    )

    classes = components(linked.select("a", "b")).withColumnRenamed("node", "fingerprint")
    counts = linked.groupBy(F.col("a").alias("fingerprint")).agg(F.sum("n_links").alias("n_links"))
    known = texts.join(classes, "fingerprint", "left").join(counts, "fingerprint", "left")
    known = known.withColumn("root", F.coalesce("root", "fingerprint"))
    ids = known.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    verdicts = known.join(ids, "root").select("fingerprint", "root", "class_id", "n_links", "n_copies")
    return signed.select("doc_id", "fingerprint").join(verdicts, "fingerprint", "left").select(
        "doc_id",
        F.when(F.col("fingerprint").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("n_copies", F.lit(1).cast("long")).alias("n_copies"),
        "fingerprint",
        "root",
    )


def _fingerprinted(docs: DataFrame) -> DataFrame:
    """``docs`` with the fingerprint of each text, null without words."""
    at = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.concatenate([np.empty(0, np.uint64), *(sequence_hashes(*hash_words(texts, IGNORED)[:2]) for texts in text_slices(batch.column(at)))])
            yield pa.record_batch([*batch.columns, pa.array(prints.view(np.int64), mask=prints == 0)], [*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField("fingerprint", T.LongType())]))


def one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and more) with one row of each near-duplicate class, the one with the least doc_id.

    Texts without words are no duplicates of each other: all of them stay. Columns stay as they are.
    """
    classes = duplicate_classes(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")).alias("first")
    chosen = classes.where("root IS NOT NULL").groupBy("root").agg(first).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.fingerprint").alias("kept_print")
    )
    rows = _fingerprinted(docs.drop("fingerprint"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("fingerprint") == F.col("kept_print"))
    repeats = classes.groupBy("doc_id", "fingerprint").count().where("count > 1 AND fingerprint IS NOT NULL")
    repeated = saved(repeats.select(F.col("fingerprint").alias("kept_print")).distinct(), "repeats")
    single = rows.join(chosen.join(repeated, "kept_print", "left_anti"), same, "left_semi")
    double = rows.join(chosen.join(repeated, "kept_print", "left_semi"), same, "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    kept = rows.where("fingerprint IS NULL").union(single)
    return (kept if repeated.isEmpty() else kept.union(double)).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return duplicate_classes(read_table(spark, data_dir, "documents")).drop("fingerprint", "root")
