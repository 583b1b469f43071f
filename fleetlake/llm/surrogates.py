"""Replacing personal data by surrogates that keep its type and form.

E-mail and IP addresses, phone and card numbers, and names after a title are
found by patterns.  Each part of such a name is also replaced wherever else it
stands in the same text.  An entity's canonical form (digits alone for numbers, lower
case for the rest) gets one keyed surrogate everywhere, so mentions written
differently still agree.  Letters give way to letters of the same script, case
and kind (vowel or consonant), digits to digits.  A name keeps its title and
its last letter, which carry its gender; an e-mail address keeps its top-level
domain, a phone number its country code.  Surrogates that meet another one or a
real entity are drawn again, and after every ``ATTEMPTS`` draws one character longer, so
that each entity gets one of its own however few its form allows.

Only the distinct entities are compared, with map-side sums, so an entity that
a third of all rows hold costs one row per task.

Defined results: a null text stays null; a text without entities stays as it
is; repeated rows get equal results; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.shared import landed, text_key

TITLES = (r"(?:Mr|Mrs|Ms|Miss|Mx|Dr|Doctor|Doktor|Prof|Professor|Herrn?|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle"
          r"|Señor|Señora|Señorita|Sr|Sra|Srta|Signora?|господин|госпожа|доктор|профессор)")
_TITLED = rf"(?:{TITLES}\.? )+"
_HEX = "[0-9A-Fa-f]{1,4}"
PATTERNS = {
    # Tried once for each run of its characters, so that a very long word takes no longer than others.
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    # Eight groups, or fewer around a double colon with a digit somewhere; the end may be written as IPv4.
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:.])(?=[0-9A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{6}}(?=\d+\.)\d{{1,3}}"
            rf"|(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:{_HEX}(?::{_HEX}){{0,6}})?)(?:(?:\.\d{{1,3}}){{3}})?(?![\p{{L}}\p{{N}}:])",
    "card": r"(?<!\d)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?!\d)",
    # With a separator before each of the last groups, in pairs, or international in any grouping.
    "phone": r"(?<![\w+.])(?:(?:\+\d{1,3}[ .-]?)?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}|0\d(?:[ .-]?\d\d){4}"
             r"|\+\d(?:[ .()-]{0,2}\d){7,14})(?!\w)",
    "name": rf"(?<!\p{{L}}){_TITLED}\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(PATTERNS.values())
#: Also every capitalized word, which may be part of a name found elsewhere in the text.
ANY_OR_WORD = ANY + r"|(?<!\p{L})\p{Lu}\p{L}+"
#: Letters that stand in for each other: vowels and consonants by script and case.
CLASSES = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
           "àáâãäåèéêëìíîïòóôõöùúûü", "çćčďğłńñňřśşšťźżž", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ", "ÇĆČĎĞŁŃÑŇŘŚŞŠŤŹŻŽ",
           "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
           "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "0123456789")
#: Letters of one script where vowels and consonants aren't told apart: what matches, the first one, how many.
RANGES = ((r"\p{IsHan}", 0x4E00, 5000), (r"\p{IsHangul}", 0xAC00, 5000), (r"\p{IsHiragana}", 0x3042, 67),
          (r"\p{IsKatakana}", 0x30A2, 67), (r"\p{IsArabic}", 0x0641, 10), (r"\p{IsHebrew}", 0x05D0, 27),
          (r"\p{IsDevanagari}", 0x0915, 37), (r"\p{IsThai}", 0x0E01, 46))
#: For all other letters and digits, by what matches.
OTHERS = ((r"\p{IsCyrillic}&&\p{Lu}", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"), (r"\p{IsCyrillic}", "бвгджзклмнпрстфхцчшщ"),
          (r"\p{IsGreek}&&\p{Lu}", "ΑΕΗΙΟΥΩ"), (r"\p{IsGreek}", "αεηιουω"),
          (r"\p{Lu}", "BCDFGHJKLMNPQRSTVWXYZ"), (r"\p{L}", "bcdfghjklmnpqrstvwxyz"), (r"\p{N}", "0123456789"))
#: Draws of one length before a surrogate gets longer.
ATTEMPTS = 8
#: A country code, or the zero that stands for it within the country.
_COUNTRY = (r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?(?:\(0\)[ .-]?)?"
            r"|\(?0(?!0))")


def kind_of(entity: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def canonical(kind: Column, entity: Column) -> Column:
    return (F.when(kind == "phone", F.regexp_replace(F.regexp_replace(entity, _COUNTRY, ""), r"\D", ""))
            .when(kind == "card", F.regexp_replace(entity, r"\D", ""))
            .when(kind == "name", entity).otherwise(F.lower(entity)))


def _number(key: str, *parts: Column) -> Column:
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 12), 16, 10).cast("long")


def _scrambled(key: str, kind: Column, text: Column, attempt: Column) -> Column:
    """``text`` with every letter and digit drawn anew from its own class, and longer after many attempts."""
    kept_end = F.when(kind == "email", F.length(F.substring_index(text, ".", -1)) + 1).when(
        kind == "name", 1).otherwise(0)

    def one_of(letters, number):
        return F.substring(F.lit(letters), (F.pmod(number, F.lit(len(letters))) + 1).cast("int"), F.lit(1))

    def drawn(char, i):
        number = _number(key, kind, text, attempt, i)
        new = char
        for pattern, letters in reversed(OTHERS):
            new = F.when(char.rlike(f"[{pattern}]"), one_of(letters, number)).otherwise(new)
        for pattern, first, size in RANGES:
            # UTF-16 holds each of these letters in two bytes.
            code = F.lpad(F.hex(F.pmod(number, F.lit(size)) + first), 4, "0")
            new = F.when(char.rlike(pattern), F.decode(F.unhex(code), "UTF-16BE")).otherwise(new)
        for letters in CLASSES:
            new = F.when(F.instr(F.lit(letters), char) > 0, one_of(letters, number)).otherwise(new)
        return F.when(i >= F.length(text) - kept_end, char).otherwise(new)

    chars = F.transform(F.split(text, ""), drawn)
    more = F.concat_ws("", F.transform(F.sequence(F.lit(0), F.floor(attempt / ATTEMPTS).cast("int")), lambda i: F.when(
        i == 0, "").when(kind.isin("card", "phone"), one_of("0123456789", _number(key, kind, text, attempt, F.lit("+"), i)))
        .otherwise(one_of("aeioubcdfghjklmnprstvz", _number(key, kind, text, attempt, F.lit("+"), i)))))
    # A name grows before its last letter, an address at its start and a number at its end.
    inner = F.when(kind == "name", F.length(text) - 1).when(kind == "email", 0).otherwise(F.length(text)).cast("int")
    letters = F.concat(F.concat_ws("", F.slice(chars, F.lit(1), inner)), more,
                       F.concat_ws("", F.slice(chars, inner + 1, F.length(text))))
    octets = F.concat_ws(".", F.transform(F.split(text, r"\."), lambda _, i: F.pmod(
        _number(key, text, attempt, i), F.lit(254)) + 1))
    groups = F.regexp_replace(F.substring(F.sha2(F.concat_ws("|", F.lit(key), text, attempt), 256), 1, 32),
                              "(.{4})(?!$)", "$1:")
    return F.when(kind == "ip", octets).when(kind == "ipv6", groups).otherwise(letters)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``canonical`` and ``surrogate``, distinct, for the distinct canonical entities."""
    todo = landed(entities.select("kind", "canonical").distinct().withColumn("attempt", F.lit(0)))
    while True:
        drawn = landed(todo.withColumn("surrogate", _scrambled(key, F.col("kind"), F.col("canonical"),
                                                              F.col("attempt"))))
        # Of those that share a surrogate the smallest keeps it; no real entity is one.
        first = drawn.groupBy("kind", "surrogate").agg(F.min("canonical").alias("owner"))
        real = drawn.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("real"))
        judged = drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        clash = (F.col("owner") != F.col("canonical")) | F.col("real").isNotNull()
        if judged.where(clash).isEmpty():
            return drawn.select("kind", "canonical", "surrogate")
        todo = landed(judged.select("kind", "canonical",
                                    (F.col("attempt") + clash.cast("int")).alias("attempt")))


def _in_form_of(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate written the way this mention was."""
    country = F.when(kind == "phone", F.regexp_extract(entity, _COUNTRY, 0)).otherwise("")
    chars = F.split(F.substring(entity, F.length(country) + 1, F.length(entity)), "")
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    digits = F.aggregate(chars, start, lambda a, c: F.when(c.rlike(r"\d"), F.struct(
        F.concat(a.text, F.substring(surrogate, a.next, F.lit(1))).alias("text"), (a.next + 1).alias("next")))
        .otherwise(F.struct(F.concat(a.text, c).alias("text"), a.next.alias("next"))),
        lambda a: F.concat(a.text, F.substring(surrogate, a.next, F.length(surrogate))))
    return (F.when(kind.isin("card", "phone"), F.concat(country, digits))
            .when(kind == "name", surrogate).when(entity == F.upper(entity), F.upper(surrogate)).otherwise(surrogate))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``."""
    found = landed(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("at", "entity"))
        .select("doc_id", "text_key", "entity", kind_of(F.col("entity")).alias("kind"))
        # Each part of a name is an entity, so that it agrees with later mentions of that part alone.
        .withColumn("entity", F.explode(F.when(F.col("kind") == "name", F.split(F.regexp_replace(
            "entity", f"^{_TITLED}", ""), " ")).otherwise(F.array("entity"))))
        .withColumn("canonical", canonical(F.col("kind"), F.col("entity"))))
    table = surrogate_table(found.where("kind IS NOT NULL"), key)
    new = _in_form_of(F.col("kind"), F.col("entity"), F.col("surrogate"))
    per_doc = (found.join(table, ["kind", "canonical"]).groupBy("doc_id", "text_key")
               .agg(F.map_from_entries(F.collect_set(F.struct("entity", new.alias("new")))).alias("names"))).alias("r")
    both = docs.withColumn("_key", text_key(F.col("text"))).alias("l").join(
        per_doc, F.expr("l.doc_id <=> r.doc_id AND l._key = r.text_key"), "left")
    names, gaps = F.col("r.names"), F.split(F.col("l.text"), ANY_OR_WORD)
    spans = F.regexp_extract_all("l.text", F.lit(ANY_OR_WORD), F.lit(0))
    # A title isn't in the map and stays, as does a word that is no part of a name.
    renewed = F.transform(spans, lambda span: F.coalesce(names[span], F.concat_ws(" ", F.transform(
        F.split(span, " "), lambda word: F.coalesce(names[word], word)))))
    both = both.withColumn("_new", F.when(names.isNotNull(), F.struct(
        F.concat_ws("", F.zip_with(gaps, renewed, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))).alias("text"),
        F.size(F.filter(F.arrays_zip(spans.alias("old"), renewed.alias("new")), lambda x: x.old != x.new)).alias("n"))))
    return both.select(*[F.coalesce("_new.text", "l.text").alias(c) if c == "text" else F.col(f"l.`{c}`")
                         for c in docs.columns if c.lower() != "n_replaced"],
                       F.coalesce("_new.n", F.lit(0)).cast("long").alias("n_replaced"))
