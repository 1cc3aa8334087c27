"""Replacing personal data by surrogates, with built-in functions only.

Detected entities get keyed replacements of the same type and form: digits for digits, letters for
letters of the same case, names of the same script and gender. The same entity always gets the same
surrogate, in every document, and two entities never share one: the surrogates of all distinct entities
are compared, and colliding ones are drawn again. A name is detected by a title, a field or a closing
formula before it; from there each of its words is replaced wherever it stands in the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.components import saved
from pricebars.sources.tables import read_table

_TITLES = "Mrs?|Ms|Miss|Mister|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Господин|Госпожа|Г-н|Г-жа|Drs?|Doctor|Prof|Professor|Доктор|Профессор"
#: A word of a name, without a genitive's 's, and up to three of them with initials between.
_NAME_WORD = r"\p{Lu}(?:\p{L}|['’-](?!s(?!\p{L}))(?=\p{L}))+"
_NAME = rf"(?:\p{{Lu}}\. )*{_NAME_WORD}(?: (?:\p{{Lu}}\. )*{_NAME_WORD}){{0,2}}"
#: What stands before a name without a title: a field for it, or the formula that closes a letter.
_FIELD = r"""(?<![\p{L}\p{N}_"'.-])(?:[Nn]ame|NAME|Nom|Nombre|Имя|Фамилия)\s?:\s?"""
_CLOSING = r"(?:[Rr]egards|[Ss]incerely|[Yy]ours|[Ff]aithfully|Cheers|Signed|Grüßen|Grüsse|Grüße|Cordialement|Atentamente|Saludos|уважением)(?:,\s{1,3}|\s?\n\s?)"
#: Phone numbers: international ones, then national ones by their grouping.
_PHONES = [
    r"\+\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ .-]?\d{2,5}){1,4}(?!\d)",
    r"00[1-9]\d{0,2}[ .-](?:\(\d{1,5}\)|\d{1,5})(?:[ .-]?\d{2,5}){2,4}(?!\d)",
    # 555 123 4567, (555) 123-4567, 1-800-555-0199
    r"(?<!\d[.-])(?:[18](?:[ .-]|(?=\()))?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])",
    r"\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)",
    # 8 (495) 123-45-67
    r"8[ -]?(?:\(\d{3,5}\)|\d{3})[ -]?\d{1,3}[ -]\d\d[ -]\d\d(?![ -]?\d)",
    # 01 23 45 67 89
    r"(?<!\d[.,/-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})(?![.-]?\d)",
    # 030 1234567, (030) 123 45 67, 0171/2345678; no date such as 010-2020
    r"(?<!\d[.,/-])(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))\d{2,4}(?:[ -]?\d{2,5}){1,3}(?![.-]?\d)",
    # 06 12345678, 02 1234 5678, 03012345678
    r"(?<!\d[.,/-])0[1-9](?:[ -]\d{4} ?\d{4}|\d{9})(?![.-]?\d)",
]
#: Kinds of entities in the order in which they are tried at a place of the text.
PATTERNS = {
    "email": r"[\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "secret": r"""(?:password|passwd|secret|token|api_key|apikey|pwd) ?[=:] ?["']?[A-Za-z0-9+/_-]{8,}""",
    "key": r"(?:AKIA|ASIA)[A-Z0-9]{16}\b|(?:ghp|sk|pk)_[A-Za-z0-9]{20,}\b",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "address": r"(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\d)",
    "identity": r"(?<!\d-)\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": "|".join(_PHONES),
    "name": rf"(?:(?:{_TITLES})\.? )+{_NAME}|(?=\p{{Lu}})(?<={_FIELD}|{_CLOSING}){_NAME}(?![\p{{L}}\p{{N}}_(/\\]|\.\p{{L}})",
}
#: All kinds in one pattern, tried only where no letter or digit precedes; the card's back-reference keeps its number, as no other kind has a group.
ANY = r"(?<![\p{L}\p{N}_])(?:" + "|".join(PATTERNS.values()) + ")"
#: Words of which one is in any text with a name or a secret; entities of other kinds have a digit or an @.
STEMS = "Mr Ms Miss Mister Herr Frau Monsieur Madame Mme Señor Sr Господин Госпожа Г-н Г-жа Dr Doctor Prof Доктор Профессор name Name NAME Nom Имя Фамилия egards incerely ours aithfully Cheers Signed Grü Cordialement Atentamente Saludos уважением password passwd secret token api_key apikey pwd ghp_ sk_ pk_ AKIA ASIA".split()
#: Beginnings that say what an entity is, and stay: country codes of accounts, key prefixes, names of secrets.
KEPT_START = r"""^(?:AKIA|ASIA|(?:ghp|sk|pk)_|[A-Z]{2}(?=\d\d)|[a-z_]+ ?[=:] ?["']?)"""
#: The same for phone numbers: country codes and trunk digits.
PHONE_START = r"^(?:\+\d{1,3}|00\d{1,3}(?=[ .-])|\(?0|[18](?=[ .(-]))"
FEMALE = "^(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Г-жа)$"
MALE = "^(?:Mr|Mister|Herrn?|Monsieur|Señor|Sr|Господин|Г-н)$"
#: Roles of a name's words; a given name is of either gender where nothing says which.
NAMES = ("female", "male", "given", "surname")
#: Kinds that stay as they are: titles, and long numbers without the check digit of a card, such as ISBNs or times.
KEPT = ("title", "number")
SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe ga ge go ha he ja jo ka ke ki ko la le li lo ma me mi mo na ne ni no pa pe ra re ri ro sa se si so ta te ti to va ve vi wa we".split(),
    "cyrillic": "ба бе би бо ва ве ви во га го да де ди до за зе зи ка ке ки ко ла ле ли ло ма ме ми мо на не ни но па пе пи по ра ре ри ро са се си со та те ти то фе фи ха хо".split(),
}


def _found(text: str) -> Column:
    """Every entity of a text, in order. Cheap tests come first; most texts end there."""
    hint = F.col(text).rlike("[0-9@]")
    for stem in STEMS:
        hint = hint | F.contains(text, F.lit(stem))
    return F.coalesce(F.when(hint, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))), F.array().cast("array<string>"))


def _kind(entity: Column) -> Column:
    """The kind of an entity: the first whose pattern it matches as a whole. Only names can need the text before them."""
    kind = F.when(F.lit(False), "")
    for name, pattern in PATTERNS.items():
        kind = kind.when(entity.rlike(f"^(?:{pattern})$"), name)
    kind = kind.otherwise("name")
    return F.when((kind == "card") & (_digit_sum(entity, 1) % 10 != 0), "number").otherwise(kind)


def _units(entities: DataFrame) -> DataFrame:
    """(entity, at, unit, kind): a name's words are units of their own, so that they keep their surrogates in any mention."""
    title = F.regexp_replace(F.split("entity", " ")[0], r"\.$", "")
    given = F.when(title.rlike(FEMALE), "female").when(title.rlike(MALE), "male").otherwise("given")
    parts = F.when(F.col("kind") == "name", F.split("entity", " ")).otherwise(F.array("entity"))
    units = entities.select("entity", "kind", F.posexplode(parts).alias("at", "unit"), F.size(parts).alias("n"), given.alias("given"))
    role = (
        F.when(F.col("kind") != "name", F.col("kind"))
        .when(F.col("at") == F.col("n") - 1, "surname")
        .when(F.col("unit").rlike(rf"^(?:(?:{_TITLES})\.?|\p{{Lu}}\.)$"), "title")
        .otherwise(F.col("given"))
    )
    units = units.select("entity", "at", "unit", role.alias("kind"))
    genders = units.where(F.col("kind").isin("female", "male")).groupBy("unit").agg(F.min("kind").alias("gender"))
    known = F.when(F.col("kind") == "given", F.coalesce("gender", "kind")).otherwise(F.col("kind"))
    return units.join(genders, "unit", "left").select("entity", "at", "unit", known.alias("kind"))


def _drawn(key: str) -> Column:
    """The surrogate of (unit, kind) at a number of attempts: the same form, other characters."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "unit", F.col("attempt").cast("string")), 256)
    number = lambda at, below: F.pmod(F.xxhash64(seed, at), F.lit(below)).cast("int")
    letters = lambda alphabet, at: F.substring(F.lit(alphabet), number(at, len(alphabet)) + 1, F.lit(1))

    def other(char: Column, at: Column) -> Column:
        return (
            F.when(char.rlike(r"\d"), letters("0123456789", at))
            .when(char.rlike("[a-f]") & (F.col("kind") == "secret"), letters("abcdef", at))
            .when(char.rlike("[a-z]"), letters("abcdefghijklmnopqrstuvwxyz", at))
            .when(char.rlike("[A-Z]"), letters("ABCDEFGHIJKLMNOPQRSTUVWXYZ", at))
            .when(char.rlike(r"[\p{IsCyrillic}&&\p{Ll}]"), letters("абвгдежзиклмнопрстуфхцчшэюя", at))
            .when(char.rlike(r"[\p{IsCyrillic}&&\p{Lu}]"), letters("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", at))
            .when(char.rlike(r"\p{Ll}"), letters("abcdefghijklmnopqrstuvwxyz", at))
            .when(char.rlike(r"\p{L}"), letters("ABCDEFGHIJKLMNOPQRSTUVWXYZ", at))
            .otherwise(char)
        )

    characters = lambda text: F.array_join(F.transform(F.split(text, ""), other), "")
    # After a few attempts the form is nearly used up, so it grows by a character with each further one.
    alphabet = F.when(F.col("kind").isin("email", "secret", "key"), "abcdefghij").otherwise("0123456789")
    longer = F.transform(F.sequence(F.lit(1), F.greatest(F.col("attempt") - 2, F.lit(1))), lambda at: F.substring(alphabet, number(at + 1000, 10) + 1, F.lit(1)))
    more = F.when(F.col("attempt") > 2, F.array_join(longer, "")).otherwise("")
    unit = F.col("unit")
    start = F.when(F.col("kind") == "phone", F.regexp_extract(unit, PHONE_START, 0)).otherwise(F.regexp_extract(unit, KEPT_START, 0))
    rest = F.substring(unit, F.char_length(start) + 1, F.char_length(unit))
    ending = F.regexp_extract(unit, r"\.\p{L}{2,}$", 0)
    address = F.substring(unit, F.lit(1), F.char_length(unit) - F.char_length(ending))
    octets = F.concat_ws(".", *[(number(F.lit(at), 254) + 1).cast("string") for at in range(4)])
    names = {
        script: F.initcap(F.array_join(F.transform(
            F.sequence(F.lit(0), F.lit(2) + F.floor(F.col("attempt") / 2).cast("int")),
            lambda at: F.element_at(F.array(*[F.lit(x) for x in syllables]), number(at, len(syllables)) + 1)), ""))
        for script, syllables in SYLLABLES.items()
    }
    name = F.when(unit.rlike(r"\p{IsCyrillic}"), F.concat(names["cyrillic"], F.when(F.col("kind") == "female", "на").when(F.col("kind").isin("male", "given"), "н").otherwise("ров")))
    name = name.otherwise(F.concat(names["latin"], F.when(F.col("kind") == "female", "na").when(F.col("kind").isin("male", "given"), "n").otherwise("ler")))
    return (
        F.when(F.col("kind").isin(*KEPT), unit)
        .when(F.col("kind").isin(*NAMES), name)
        .when(F.col("kind") == "email", F.concat(more, characters(address), ending))
        .when(F.col("kind") == "card", _with_check_digit(F.concat(characters(unit), more)))
        .when(F.col("kind") == "address", octets)
        .otherwise(F.concat(start, characters(rest), more))
    )


def _digit_sum(number: Column, doubled: int) -> Column:
    """The sum that check digits of cards are made for: from the right, every second digit counts twice, less 9 above 9."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    twice = lambda digit: 2 * digit - F.when(digit > 4, 9).otherwise(0)
    values = F.transform(digits, lambda digit, at: F.when(at % 2 == doubled, twice(digit.try_cast("int"))).otherwise(digit.try_cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, value: total + F.coalesce(value, F.lit(0)))


def _with_check_digit(number: Column) -> Column:
    """A number with its last digit set so that it is a valid card number."""
    front = F.substring(number, F.lit(1), F.char_length(number) - 1)
    return F.concat(front, F.pmod(-_digit_sum(front, 0), F.lit(10)).cast("string"))


def surrogates(units: DataFrame, key: str) -> DataFrame:
    """(unit, kind, surrogate) for distinct (unit, kind): no two share a surrogate, and none is a unit of the input.

    Each round draws for the units that are left, keeps one winner per free surrogate and leaves the
    others to the next round. Rounds end when none is left: mostly after one or two, and where more entities
    share a form than it has surrogates, soon after the form begins to grow.
    """
    pending = saved(units.select("unit", "kind").distinct().withColumn("attempt", F.lit(0)), "units")
    real, done, attempt = pending.select(F.col("unit").alias("surrogate")).distinct(), None, 0
    while True:
        drawn = saved(pending.withColumn("surrogate", _drawn(key)), "drawn")
        winners = drawn.where(~F.col("kind").isin(*KEPT)).groupBy("surrogate").agg(F.min(F.struct("unit", "kind")).alias("first")).join(real, "surrogate", "left_anti")
        if done is not None:
            winners = winners.join(done.select("surrogate"), "surrogate", "left_anti")
        kept = winners.select("first.unit", "first.kind", "surrogate").union(drawn.where(F.col("kind").isin(*KEPT)).select("unit", "kind", "surrogate"))
        done = saved(kept if done is None else done.union(kept), "surrogates")
        attempt += 1
        pending = pending.join(done, ["unit", "kind"], "left_anti").withColumn("attempt", F.lit(attempt))
        if pending.isEmpty():
            return done


def masked(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and n_replaced, the number of places.

    Other columns stay as they are, but for an input column n_replaced. ``key`` decides the surrogates:
    whoever lacks it can't recompute them. Null texts stay null. Texts without any entity never leave
    their task; the others are joined with the surrogates of their entities, which are few per text.
    """
    docs = docs.drop("n_replaced")
    marked = docs.withColumn("_found", _found("text"))
    lists = saved(marked.where(F.size("_found") > 0).select(F.array_distinct("_found").alias("list")).distinct(), "entities")
    entities = lists.select(F.explode("list").alias("entity")).distinct().withColumn("kind", _kind(F.col("entity")))
    units = saved(_units(entities), "units")
    named = F.when(F.col("kind").isin(*NAMES), F.struct("unit", "surrogate"))
    pieces = units.join(surrogates(units, key), ["unit", "kind"]).groupBy("entity").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "surrogate"))), lambda x: x["surrogate"]), " ").alias("surrogate"),
        F.collect_list(named).alias("names"),
    )
    maps = lists.select("list", F.explode("list").alias("entity")).join(pieces, "entity").groupBy("list").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_map"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("_names"),
    )
    words = F.array_distinct(F.transform("_names", lambda x: x["unit"]))
    longest_first = F.reverse(F.array_sort(F.transform(words, lambda word: F.struct(F.char_length(word).alias("size"), word.alias("word")))))
    mention = F.concat(
        F.lit(ANY + r"|(?<![\p{L}\p{N}_])(?=\p{Lu})(?:"), F.array_join(F.transform(longest_first, lambda x: x["word"]), "|"), F.lit(r")(?![\p{L}\p{N}_])")
    )
    maps = maps.select(
        F.col("list").alias("_list"), "_map", F.when(F.size(words) > 0, mention).otherwise(F.lit(ANY)).alias("_pattern"),
        F.map_from_arrays(words, F.transform(words, lambda word: F.filter("_names", lambda x: x["unit"] == word)[0]["surrogate"])).alias("_words"),
    )
    plain = marked.where(F.size("_found") == 0).withColumn("n_replaced", F.lit(0).cast("long")).drop("_found")
    dirty = marked.where(F.size("_found") > 0).withColumn("_list", F.array_distinct("_found")).join(maps, "_list")
    dirty = dirty.withColumn("_found", F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)))
    gaps = F.split("text", F.col("_pattern"), -1)
    surrogate = lambda entity: F.coalesce(F.element_at("_map", entity), F.element_at("_words", entity), F.lit(""))
    put = F.zip_with(gaps, "_found", lambda gap, entity: F.concat(gap, surrogate(entity)))
    changed = F.size(F.filter("_found", lambda entity: surrogate(entity) != entity)).cast("long")
    dirty = dirty.withColumn("n_replaced", changed).withColumn("text", F.array_join(put, ""))
    return plain.unionByName(dirty.select(*plain.columns))


def document_masking(spark: SparkSession, data_dir: str, key: str = "change-this-key") -> DataFrame:
    """Every document's text with surrogates in place of personal data."""
    return masked(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
