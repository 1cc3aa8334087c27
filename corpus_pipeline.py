"""From raw documents to a training mix: quality, near duplicates, benchmark leaks, personal data, mixing.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the same columns; the
last one adds how many words the mix takes from each. ``run`` writes every stage's result as Parquet
and starts the next one from there, so that a lost executor or a failed stage costs one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm import decontamination, mixing, near_duplicates, personal_data, quality_classifier
from pricebars.llm.components import saved
from pricebars.llm.labelled import fold
from pricebars.sources.tables import read_table

#: The session setting with the key for surrogates of personal data.
KEY_SETTING = "spark.pricebars.surrogateKey"


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns that no stage reads under names that none uses, and the columns that undo it."""
    names = {name: f"kept_{at}" for at, name in enumerate(docs.columns) if name not in ("doc_id", "text", "source")}
    return docs.withColumnsRenamed(names), [F.col(names.get(name, name)).alias(name) for name in docs.columns]


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. It learns from the table ``labels``."""
    model = quality_classifier.learned_model(docs, read_table(spark, data_dir, "labels"), fold("doc_id", quality_classifier.FOLDS) != 1)
    rows, columns = _set_aside(docs)
    return quality_classifier.scored(rows, model).where("score >= 0.5").select(*columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows, columns = _set_aside(docs)
    return near_duplicates.one_per_class(rows).select(*columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the table ``benchmark``."""
    return decontamination.without_items(docs, read_table(spark, data_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates; n_chars follows the new text."""
    key = spark.conf.get(KEY_SETTING, "change-this-key")
    rows, columns = _set_aside(docs)
    masked = personal_data.masked(rows, key).select(*columns)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with size (words), and taken: the words to train on, repeats counted.

    Where the documents have columns of these names already, the new ones are called mix_size and mix_taken.
    """
    rows, columns = _set_aside(docs)
    mix = mixing.mixed_documents(rows).where("taken > 0")
    mix = mix.select(F.col("doc_id").alias("mixed_id"), "fingerprint", "size", "taken")
    same = F.col("doc_id").eqNullSafe(F.col("mixed_id")) & (F.xxhash64("text") == F.col("fingerprint"))
    added = [F.col(name).alias(f"mix_{name}" if name in docs.columns else name) for name in ("size", "taken")]
    return rows.join(mix, same).select(*columns, *added)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("personal data", masked_documents),
    ("mixing", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "stage")
    return docs
