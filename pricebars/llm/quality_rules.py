"""Text-quality rules judged per document and per host, with built-in functions only.

Each text is measured once. Hosts (the ``source`` column) whose documents fail the rules far too often
are blocked; a host's failure share is shrunk towards the share of all hosts by a beta prior fitted to
them, so that a few bad documents don't condemn a small host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.components import saved
from pricebars.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_SYMBOLS_PER_WORD = 0.3
MOST_REPEATED_LINES = 0.5
#: A host is blocked when its shrunken failure share is above this.
BLOCKED_SHARE = 0.8
SPACE = r"[\\x20\\x09-\\x0D]+"

#: Words that lie in a three-word window found twice or more in the text. Most texts repeat no window and
#: end there. Else the windows' hashes are sorted with their places, those equal to a neighbour are kept,
#: and overlapping windows count their words once. A one-element array binds an intermediate array to a
#: name, so that it is computed once.
REPEATED_WORDS = """
CASE WHEN size(hashes) < 4 THEN 0 ELSE
  transform(array(transform(slice(hashes, 1, size(hashes) - 2), (h, i) -> xxhash64(h, hashes[i + 1], hashes[i + 2]))), windows ->
    CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0 ELSE
      transform(array(sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i)))), sorted ->
        transform(array(sort_array(filter(transform(sorted, (x, k) ->
            CASE WHEN x.h = try_element_at(sorted, k + 2).h OR (k > 0 AND x.h = sorted[greatest(k - 1, 0)].h) THEN x.i END),
            i -> i IS NOT NULL))), places ->
          aggregate(transform(places, (p, k) -> least(3, coalesce(try_element_at(places, k + 2) - p, 3))), 0, (a, x) -> a + x)
        )[0])[0]
    END)[0]
END"""


def measured(docs: DataFrame) -> DataFrame:
    """Measures of every text: doc_id, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    Words are runs without ASCII white space; a null text has none. Rows stay as they are, repeats included.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.expr(f"split(coalesce(text, ''), '{SPACE}')"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", "source", text.alias("text"), words.alias("words"), lines.alias("lines"))
    repeated = f"transform(array(transform(words, w -> xxhash64(w))), hashes -> {REPEATED_WORDS})[0]"
    return split.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(repeated).cast("long").alias("n_repeat_words"),
    )


def base_failure() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def rule_failure() -> Column:
    """Any rule: the base ones, symbols in place of prose, or mostly repeated lines."""
    return (
        base_failure()
        | (F.col("n_symbols") > MOST_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("n_dup_lines") > MOST_REPEATED_LINES * F.col("n_lines"))
    )


def host_shares(measures: DataFrame) -> DataFrame:
    """(source, n_docs, failure_share) of every host, shrunk by an empirical beta prior.

    The prior is fitted by moments: its mean is the share of all documents that fail, and its strength
    follows from how far the hosts differ beyond what chance gives hosts of their sizes. With one host,
    or hosts that hardly differ, the prior is as strong as an average host.
    """
    hosts = measures.where("source IS NOT NULL").groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(rule_failure().cast("long")).alias("n_failed")
    )
    docs, failed = F.col("n_docs").cast("double"), F.col("n_failed").cast("double")
    n_hosts, total, n_failed, squares, ratios = hosts.agg(
        F.count("*"), F.sum(docs), F.sum(failed), F.sum(docs * docs), F.sum(failed * failed / docs)
    ).first()
    total = total or 1.0
    mean, size = (n_failed or 0.0) / total, total / max(1, n_hosts)
    chance, between = mean * (1 - mean), (ratios or 0.0) - total * mean**2
    scale = chance * (total - (squares or 0.0) / total - (n_hosts - 1))
    alike = (between - chance * (n_hosts - 1)) / scale if scale > 0 else 0.0
    strength = min(size, max(2.0, 1 / alike - 1)) if alike > 0 else size
    return hosts.select(
        "source", "n_docs", ((F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)).alias("failure_share")
    )


def judged(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text, source; more columns are ignored).

    base_failed marks texts under 50 words or with over half of their words in repeated three-word
    windows. kept is false for texts that fail any rule and for all texts of a blocked host. A null
    source is no host: only the text counts. Empty and null texts fail. failure_share is that of
    the text's host where it is blocked, else null: only the blocked hosts, which are few, are joined.
    """
    measures = saved(measured(docs), "measures")
    blocked = saved(host_shares(measures).where(F.col("failure_share") > BLOCKED_SHARE).drop("n_docs"), "blocked")
    return measures.join(blocked, "source", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failure().alias("base_failed"),
        (~rule_failure() & F.col("failure_share").isNull()).alias("kept"),
        "failure_share",
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdicts of every document."""
    return judged(read_table(spark, data_dir, "documents"))
