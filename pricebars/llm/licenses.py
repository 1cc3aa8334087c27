"""License scans: ordered signature rules over the words of a text, with built-in functions only.

A text is reduced to its lower-case words; only texts with a keyword go on. There, three base phrases
are counted, and the method's rules, a few hundred patterns over words, run where their keyword occurs: names
of licenses in notices and SPDX expressions, and the licenses' own wording. Overlapping detections
are resolved by extent and priority: one that lies inside another is dropped, and of two over the same
words the rule with the lower priority number stays.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricebars.llm.components import saved
from pricebars.sources.tables import read_table

#: Phrases that count as license notices by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: License families: label, keyword that gates its rules, pattern of its name in words, versions ('' is any or none).
FAMILIES = [
    ("apache", "apache", "apache(?: software)?", ["1 0", "1 1", "2 0", ""]),
    ("mit", "mit", "(?:mit|expat|x11)", [""]),
    ("bsd", "bsd", "(?:berkeley|(?:new |modified |simplified |original )?bsd)", ["0 clause", "1 clause", "2 clause", "3 clause", "4 clause", ""]),
    ("agpl", "affero", "(?:gnu )?affero general public", ["1", "3", ""]),
    ("agpl", "agpl", "(?:gnu )?agpl", ["1", "3", ""]),
    ("lgpl", "lesser", "(?:gnu )?lesser general public", ["2 1", "3", ""]),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ["2", "2 1", "3", ""]),
    ("gpl", "general", "(?:gnu )?general public", ["1", "2", "3", ""]),
    ("gpl", "gpl", "(?:gnu )?gpl", ["1", "2", "3", ""]),
    ("gfdl", "documentation", "(?:gnu )?free documentation", ["1 1", "1 2", "1 3", ""]),
    ("mpl", "mozilla", "mozilla public", ["1 0", "1 1", "2 0", ""]),
    ("epl", "eclipse", "eclipse public", ["1 0", "2 0", ""]),
    ("eupl", "european", "european union public", ["1 0", "1 1", "1 2", ""]),
    ("cddl", "development", "common development and distribution", ["1 0", "1 1", ""]),
    ("cpl", "common", "common public", ["1 0", ""]),
    ("artistic", "artistic", "(?:perl )?artistic", ["1 0", "2 0", ""]),
    ("ofl", "font", "(?:sil )?open font", ["1 0", "1 1", ""]),
    ("bsl", "boost", "boost software", ["1 0", ""]),
    ("python", "python", "python(?: software foundation)?", ["2 0", ""]),
    ("isc", "isc", "isc", [""]),
    ("zlib", "zlib", "zlib(?: libpng)?", [""]),
    ("postgresql", "postgresql", "postgresql", [""]),
    ("odbl", "database", "open database", ["1 0", ""]),
    ("unlicense", "unlicense", "(?:the )?unlicense", [""]),
    ("cc0", "cc0", "(?:creative commons )?cc0", ["1 0", ""]),
    ("bsd-0-clause", "0bsd", "0bsd", [""]),
    ("gfdl", "gfdl", "(?:gnu )?gfdl", ["1 1", "1 2", "1 3", ""]),
    ("mpl", "mpl", "mpl", ["1 0", "1 1", "2 0", ""]),
    ("epl", "epl", "epl", ["1 0", "2 0", ""]),
    ("eupl", "eupl", "eupl", ["1 0", "1 1", "1 2", ""]),
    ("cddl", "cddl", "cddl", ["1 0", "1 1", ""]),
    ("cpl", "cpl", "cpl", ["1 0", ""]),
    ("ofl", "ofl", "(?:sil )?ofl", ["1 0", "1 1", ""]),
    ("bsl", "bsl", "bsl", ["1 0", ""]),
    ("python", "psf", "psf", ["2 0", ""]),
    ("odbl", "odbl", "odbl", ["1 0", ""]),
] + [
    (f"cc-{parts.replace(' ', '-')}", keyword, f"{name} {pattern}", ["1 0", "2 0", "2 5", "3 0", "4 0", ""])
    for keyword, name in (("cc", "cc"), ("creative", "creative commons"))
    for parts, pattern in (
        ("by", "(?:by|attribution)"),
        ("by sa", "(?:by|attribution) (?:sa|share ?alike)"),
        ("by nd", "(?:by|attribution) (?:nd|no ?deriv(?:ative)?s)"),
        ("by nc", "(?:by|attribution) (?:nc|non ?commercial)"),
        ("by nc sa", "(?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)"),
        ("by nc nd", "(?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s)"),
    )
]
#: Other words that can stand for a keyword in its rules.
SYNONYMS = {"mit": ["expat", "x11"], "bsd": ["berkeley"]}
#: Forms in which a family's name makes a notice: priority, certainty, pattern around the name and its version.
FORMS = [
    (1, 1.0, "(?:released|licensed|distributed|available|provided|published) under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?{version}"),
    (2, 0.9, "spdx license identifier {name}{version}"),
    (3, 0.8, "{name}(?: licen[sc]e{version}|{version} licen[sc]e)"),
]
#: Notices without a family name: label, keyword, priority, certainty, pattern.
GENERIC = [
    ("reserved", "reserved", 4, 0.8, "all rights reserved"),
    ("copyright", "copyright", 5, 0.5, "copyright (?:c )?(?:[0-9]{4} )+[^ ]+"),
    ("public-domain", "domain", 5, 0.7, "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "proprietary", 6, 0.6, "proprietary and confidential"),
    ("permission", "permission", 6, 0.6, "permission is hereby granted free of charge"),
    ("redistribution", "redistribution", 6, 0.6, "redistribution and use in source and binary forms"),
]
#: Wording that only one license has: label, keyword, pattern.
WORDING = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsl-1.0", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "permission", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3-clause", "endorse", "neither the names? of (?:[^ ]+ ){1,30}?may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-2.0", "perpetual", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("gpl-2", "freedom", "the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gpl-3", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "copyleft", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("mpl-2.0", "contributor", "each contributor hereby grants you a world wide royalty free non exclusive license"),
    ("zlib", "damages", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
]
#: A name in an SPDX expression, as words, with the joining word that leads to the next name.
SPDX = "spdx license identifier"
SPDX_STEP = rf"( {SPDX}|\G(?!^))( [^ ]+(?: (?:[0-9]+|clause|only|or later|by|sa|nc|nd|exception|syscall note))*) (?:or|and|with)(?= )"


def signature_rules() -> list[tuple[str, str, int, float, str]]:
    """All rules as (label, keyword, priority, certainty, pattern over single-spaced words)."""
    rules = []
    for label, keyword, name, versions in FAMILIES:
        for version in versions:
            publisher = "(?: as published by the free software foundation(?: inc)?(?: either)?)?"
            number = f"(?: licen[sc]e)?{publisher}(?: version| ?v)? ?{version}" if version else ""
            named = f"{label}-{version.replace(' clause', '-clause').replace(' ', '.')}" if version else label
            rules += [
                (named, keyword, 2 * priority - bool(version), certainty, form.format(name=name, version=number))
                for priority, certainty, form in FORMS
            ]
    rules += [(label, keyword, 2, 1.0, pattern) for label, keyword, pattern in WORDING]
    return rules + [(label, keyword, 2 * priority, certainty, pattern) for label, keyword, priority, certainty, pattern in GENERIC]


def gates() -> dict[str, list[str]]:
    """Each rule keyword with all words of which one is in any text that its rules match.

    A version can be joined to a name, as in 'gplv3', which makes another word.
    """
    words = {rule[1]: {rule[1], *SYNONYMS.get(rule[1], [])} for rule in signature_rules()}
    for _, keyword, name, versions in FAMILIES:
        numbers = {version.split()[0] for version in versions if version}
        names = [word for word in (keyword, *SYNONYMS.get(keyword, [])) if re.fullmatch(name, word)]
        words[keyword] |= {f"{word}{v}{number}" for word in names for v in ("", "v") for number in numbers}
    return {keyword: sorted(each) for keyword, each in sorted(words.items())}


def _words() -> Column:
    """The text's words in lower case. Only A-Z change case.

    The Kelvin sign and the dotted capital I, whose lower case is an ASCII letter, are kept from it.
    """
    text = F.lower(F.replace(F.replace(F.coalesce("text", F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı")))
    return F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _count(words: Column) -> Column:
    """Number of words in a string of spaced words."""
    return F.floor((F.char_length(words) - F.char_length(F.replace(words, F.lit(" "), F.lit("")))) / 2).cast("long")


def _detections(texts: DataFrame) -> DataFrame:
    """(row, label, certainty) of the detections that stay, over texts (row, words)."""
    rules = texts.sparkSession.createDataFrame(
        [(i, *rule) for i, rule in enumerate(signature_rules())],
        "rule int, label string, keyword string, priority int, certainty double, pattern string",
    )
    opened = F.array(*[F.struct(F.lit(keyword).alias("keyword"), F.array(*map(F.lit, words)).alias("words")) for keyword, words in gates().items()])
    single = texts.select("row", F.replace("words", F.lit("  "), F.lit(" ")).alias("words"))
    # Each name of an SPDX expression gets the introduction of the first one, so that the rules find all of them.
    spread = F.regexp_replace("words", SPDX_STEP, f"$1$2 {SPDX}")
    single = single.withColumn("words", F.when(F.contains("words", F.lit(f" {SPDX} ")), spread).otherwise(F.col("words")))
    has = lambda word: F.contains(F.col("words"), F.concat(F.lit(" "), word, F.lit(" ")))
    present = F.transform(F.filter(opened, lambda gate: F.exists(gate["words"], has)), lambda gate: gate["keyword"])
    gated = single.withColumn("keyword", F.explode(present)).join(rules, "keyword")
    pattern = F.concat(F.lit(" "), F.col("pattern"), F.lit("(?= )"))
    cut = gated.select(
        "row", "rule", "label", "priority", "certainty",
        F.split("words", pattern, -1).alias("gap"), F.regexp_extract_all("words", pattern, 0).alias("hit"),
    ).where(F.size("hit") > 0)
    lengths = F.arrays_zip(*[F.transform(name, F.char_length).alias(name) for name in ("gap", "hit")])
    cut = cut.select("row", "rule", "label", "priority", "certainty", F.posexplode(lengths).alias("at", "piece"))
    along = Window.partitionBy("row", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    length = F.col("piece.gap") + F.coalesce("piece.hit", F.lit(0))
    spans = cut.withColumn("end", F.sum(length).over(along)).where("piece.hit IS NOT NULL")
    spans = spans.withColumn("start", F.col("end") - F.col("piece.hit"))
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "priority", "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max("end").over(before), F.lit(-1))
    return spans.withColumn("reach", reach).where("end > reach").select("row", "label", "certainty")


def scanned(docs: DataFrame) -> DataFrame:
    """License notices in every row of ``docs`` (doc_id, text; more columns are ignored).

    Returns one row per input row: doc_id, n_words, n_base (places of the base phrases), first_word and
    last_word (the least and greatest start of such a place, in words from 0; null without one),
    base_labels and labels (distinct, sorted, joined by commas; labels also holds the rules' findings)
    and score: the certainty of the surest finding, 1 for a base phrase, 0 for none. Null texts are empty.
    """
    keywords = F.array(*[F.lit(word) for word in sorted({word for words in gates().values() for word in words})])
    split = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words().alias("each"))
    spaced = F.concat(F.lit(" "), F.array_join("each", "  "), F.lit(" "))
    texts = saved(
        split.select(
            "row", "doc_id", F.size("each").cast("long").alias("n_words"),
            F.when(F.arrays_overlap("each", keywords), spaced).alias("words"),
        ),
        "words",
    )

    places, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        needle = " " + phrase.replace(" ", "  ") + " "
        found = F.contains("words", F.lit(needle))
        without = F.char_length(F.replace("words", F.lit(needle), F.lit("")))
        places.append(F.coalesce(((F.char_length("words") - without) / len(needle)).cast("long"), F.lit(0).cast("long")))
        firsts.append(F.when(found, _count(F.substring_index("words", needle, 1))))
        lasts.append(F.when(found, F.col("n_words") - _count(F.substring_index("words", needle, -1)) - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    base = texts.select(
        "row", "doc_id", "n_words", sum(places[1:], places[0]).alias("n_base"),
        F.least(*firsts).alias("first_word"), F.greatest(*lasts).alias("last_word"), F.array_compact(F.array(*labels)).alias("base"),
    )
    found = _detections(texts.where("words IS NOT NULL").select("row", "words")).groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("certainty").alias("certainty")
    )
    joined = base.join(found, "row", "left")
    every = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("certainty", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return scanned(read_table(spark, data_dir, "documents"))
