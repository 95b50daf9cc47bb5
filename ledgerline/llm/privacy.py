"""Replace personal data by stand-ins that look alike.

E-mail and network addresses, phone, card, account and social security
numbers, access tokens and names after a title are found by pattern; the words
of such a name are then found in the rest of the document, too.  Each entity
gets a stand-in drawn from a keyed hash: digits stay digits, letters stay
letters of their script and case, separators stay in place, and a name keeps
the ending of its gender.  The same entity has the same stand-in in every
document, however it is written.  All stand-ins of the corpus are checked
against each other and against the real entities, and drawn again on a clash,
so different entities stay different and nobody real is named by accident.

Only DataFrame functions are used.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table, stored

TITLES_F = "Mrs|Ms|Miss|Madame|Mme|Frau|Señora|Sra"
TITLES_M = "Mr|Monsieur|Herrn?|Señor|Sr"
TITLES = f"{TITLES_F}|{TITLES_M}|Dr|Doctor|Doktor|Professor|Prof"
#: In capitals, short titles need their full stop: MS and DR alone mean other things.
CAPITAL_TITLES = r"MRS\.?|MISS|MADAME|MME\.?|FRAU|SEÑORA|SRA\.?|MONSIEUR|HERRN?|SEÑOR|DOCTOR|DOKTOR|PROFESSOR|PROF\.?|(?:MS|MR|SR|DR)\."
# Repeated groups are possessive: they never give back what they took, so no text, however long, makes them nest.
TITLE_RUN = rf"(?:(?:{TITLES})\.? )++"
CAPITAL_RUN = rf"(?:(?:{CAPITAL_TITLES}) )++"
#: A word of a name, without the ending of a genitive.
NAME_WORD = r"\p{Lu}['’]?\p{L}++(?:-\p{L}{2,}+|['’]\p{Lu}\p{L}++)*+"
CAPITAL_WORD = r"\p{Lu}['’]?\p{Lu}++(?:['’-]\p{Lu}{2,}+)*+(?!\p{Ll})"
INITIALS = r"(?:\p{Lu}\. ?)*+"
MENTION = rf"(?<![\p{{L}}\p{{N}}]){NAME_WORD}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

#: Patterns by kind; where two could begin at one place, the earlier one counts.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_%+-])[\p{L}\p{N}_%+-][\p{L}\p{N}._%+-]{0,250}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "token": r"(?<=[\"' =:])(?=[A-Za-z0-9_/+-]{12})(?<=(?i:token|secret|password|passwd|api[_-]?key)[\"' ]{0,2}[=:][\"' ]{0,2})[A-Za-z0-9_/+-]++|\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}\b",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "name": rf"\b{TITLE_RUN}{INITIALS}{NAME_WORD}(?: {INITIALS}{NAME_WORD})?|\b{CAPITAL_RUN}{INITIALS}{CAPITAL_WORD}(?: {INITIALS}{CAPITAL_WORD})?",
}
_NUMBERS = "|".join(f"(?:{PATTERNS[k]})" for k in ("ip", "phone", "ssn", "card"))
#: All patterns in one; a look at the next character spares most places the long ones.
ANY = rf"(?:{PATTERNS['email']})|(?:{PATTERNS['token']})|(?=[\d+(])(?:{_NUMBERS})|(?=[A-Z])(?:{PATTERNS['iban']}|{PATTERNS['name']})"

#: Consonants and vowels that made-up names of a script are built from.
SYLLABLES = {"latin": ("bdfglmnprstv", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу"), "greek": ("βγδκλμνπρστ", "αεηιο")}


def entity_kind(value: Column) -> Column:
    """Which pattern a found entity matches; tokens match by exclusion."""
    kinds = [F.when(value.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items() if k != "token"]
    return F.coalesce(*kinds, F.lit("token"))


def titles_of(value: Column) -> Column:
    """The titles that a found name begins with, up to the name itself."""
    return F.regexp_extract(value, f"^(?:{TITLE_RUN}|{CAPITAL_RUN})", 0)


def entity_parts(kind: Column, value: Column) -> Column:
    """What identifies an entity, without its writing: array of (sort, canon).

    A name has a part for each of its words, so that a later mention by family
    name alone gets the same family name.  Initials are left out.
    """
    titles = titles_of(value)
    words = F.regexp_extract_all(F.substring(value, F.length(titles) + 1, F.length(value)), F.lit(NAME_WORD), F.lit(0))
    women, men = (rf"\b(?:{t}|{t.upper()})\b" for t in (TITLES_F, TITLES_M))
    given = F.when(titles.rlike(women), "given name, f").when(titles.rlike(men), "given name, m").otherwise("given name")
    names = F.transform(
        words,
        lambda w, i: F.struct(F.when(i < F.size(words) - 1, given).otherwise(F.lit("family name")).alias("sort"), F.lower(w).alias("canon")),
    )
    digits = F.regexp_replace(value, r"\D", "")
    canon = F.when(kind.isin("phone", "card", "ssn"), digits).when(kind == "email", F.lower(value)).when(kind == "iban", F.replace(value, F.lit(" "), F.lit("")))
    one = F.array(F.struct(kind.alias("sort"), canon.otherwise(value).alias("canon")))
    return F.when(kind == "name", names).otherwise(one)


def stand_in(sort: Column, canon: Column, attempt: Column, key: str) -> Column:
    """A replacement for ``canon`` of the same shape, drawn from a keyed hash.

    Short names and addresses have few stand-ins of their length, so later
    attempts make longer ones.
    """
    seed = F.concat_ws("\x1f", F.lit(key), sort, canon, attempt.cast("string"))

    def draw(i: Column) -> Column:
        return F.pmod(F.xxhash64(seed, F.sha2(seed, 256), i), F.lit(1_000_003)).cast("int")

    def pick(letters: str, i: Column) -> Column:
        return F.substring(F.lit(letters), draw(i) % len(letters) + 1, F.lit(1))

    def character(c: Column, i: Column) -> Column:
        small, large = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        cyrillic, greek = ("".join(SYLLABLES[s]) for s in ("cyrillic", "greek"))
        return (
            F.when(c.rlike(r"\d"), pick("0123456789", i))
            .when(c.rlike("[A-Z]"), pick(large, i))
            .when(c.rlike(r"\p{IsCyrillic}"), pick(cyrillic, i))
            .when(c.rlike(r"\p{IsGreek}"), pick(greek, i))
            .when(c.rlike(r"\p{L}"), pick(small, i))
            .otherwise(c)
        )

    def name(script: str) -> Column:
        consonants, vowels = SYLLABLES[script]
        letters = F.transform(F.sequence(F.lit(1), F.greatest(F.length(canon), F.lit(4)) + attempt), lambda i: F.when(i % 2 == 1, pick(consonants, i)).otherwise(pick(vowels, i)))
        ending = F.when(sort == "given name, f", consonants[5] + vowels[0]).when(sort == "given name, m", vowels[-1] + consonants[6]).otherwise("")
        return F.concat(F.array_join(letters, ""), ending)

    kept = F.when(sort == "email", F.regexp_extract(canon, r"(\.[^.@]*)$", 1)).otherwise("")
    shaped = F.substring(canon, F.lit(1), F.length(canon) - F.length(kept))
    longer = F.array_join(F.transform(F.sequence(F.lit(0), F.floor(attempt / 4).cast("int")), lambda i: F.when(i > 0, pick("0123456789", -i)).otherwise("")), "")
    same_shape = F.concat(F.array_join(F.transform(F.split(shaped, ""), character), ""), F.when(sort == "email", longer).otherwise(""), kept)
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (draw(i) % 254 + 1).cast("string")), ".")
    names = F.when(canon.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(canon.rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin"))
    return F.when(sort == "ip", octets).when(sort.contains("name"), names).otherwise(same_shape)


def written_like(kind: Column, value: Column, parts: Column) -> Column:
    """Stand-ins ``parts`` in the writing of ``value``: its separators, its title, its case."""
    first = parts[0]

    def before(i: Column) -> Column:
        return F.length(F.regexp_replace(F.substring(value, F.lit(1), i), "[^A-Za-z0-9]", ""))

    filled = F.array_join(
        F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[A-Za-z0-9]"), F.substring(first, before(i) + 1, F.lit(1))).otherwise(c)), ""
    )
    names = F.concat(titles_of(value), F.array_join(F.transform(parts, F.initcap), " "))
    names = F.when(value == F.upper(value), F.upper(names)).otherwise(names)
    return (
        F.when(kind == "name", names)
        .when(kind.isin("phone", "card", "ssn", "iban"), filled)
        .when((kind == "email") & (value == F.upper(value)), F.upper(first))
        .otherwise(first)
    )


def with_known_gender(parts: DataFrame) -> DataFrame:
    """``parts`` where a given name after a title such as Dr. has the gender it has after other titles."""
    known = parts.where(F.col("sort").startswith("given name, ")).groupBy("canon").agg(F.min("sort").alias("_known"))
    sort = F.when(F.col("sort") == "given name", F.coalesce("_known", "sort")).otherwise(F.col("sort"))
    return parts.join(known, "canon", "left").withColumn("sort", sort).drop("_known")


def without_mentions(text: Column, names: Column) -> Column:
    """``text`` with every word that is a key of ``names`` in lower case replaced by its value."""

    def shown(word: Column) -> Column:
        name = F.initcap(names[F.lower(word)])
        return F.coalesce(F.when(word == F.upper(word), F.upper(name)).otherwise(name), word)

    words = F.regexp_extract_all(text, F.lit(MENTION), F.lit(0))
    return F.array_join(F.zip_with(F.split(text, MENTION, -1), words, lambda a, w: F.concat(a, F.coalesce(shown(w), F.lit("")))), "")


def distinct_stand_ins(parts: DataFrame, key: str) -> DataFrame:
    """One stand-in for each (sort, canon); no two alike, none equal to a real one."""
    open_ = parts.select("sort", "canon").distinct().withColumn("attempt", F.lit(0))
    real = parts.select("sort", F.col("canon").alias("drawn")).distinct()
    while True:
        drawn = stored(open_.withColumn("drawn", stand_in(F.col("sort"), F.col("canon"), F.col("attempt"), key)), "stand-ins")
        holder = drawn.groupBy("sort", "drawn").agg(F.min("canon").alias("holder"))
        taken = holder.join(real.withColumn("real", F.lit(True)), ["sort", "drawn"], "left")
        judged = drawn.join(taken, ["sort", "drawn"]).withColumn("clash", F.col("real").isNotNull() | (F.col("holder") != F.col("canon")))
        if not judged.where("clash").limit(1).count():
            return drawn.select("sort", "canon", "drawn")
        open_ = judged.select("sort", "canon", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def session_key(spark: SparkSession) -> str:
    """The key that the session names in ``spark.ledgerline.privacy.key``, or else one drawn for this call alone."""
    return spark.conf.get("spark.ledgerline.privacy.key", None) or secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and columns stay.

    ``docs`` has doc_id and text.  ``key`` decides the stand-ins: keep it
    secret, for who knows it can test guesses, and use one key where stand-ins
    should agree.  NULL and empty texts stay
    as they are.  Rows that share an id are treated alike, and so are rows
    without an id that share their text.
    """
    key_of_row = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("_key")
    docs_by_key = docs.select(key_of_row, "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))
    found = docs_by_key.select("_key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("value"))
    found = stored(found.distinct(), "entities")
    kinds = found.select("value").distinct().withColumn("kind", entity_kind(F.col("value")))
    parts = kinds.select("value", "kind", F.posexplode(entity_parts(F.col("kind"), F.col("value"))).alias("n", "part")).select("value", "kind", "n", "part.*")
    parts = with_known_gender(stored(parts, "parts"))
    drawn = stored(parts.join(distinct_stand_ins(parts, key), ["sort", "canon"]), "drawn")
    ordered = drawn.groupBy("value", "kind").agg(F.array_sort(F.collect_list(F.struct("n", "drawn"))).alias("p"))
    written = ordered.select("value", written_like(F.col("kind"), F.col("value"), F.col("p.drawn")).alias("shown"))
    names = found.join(drawn.where("kind = 'name'"), "value").groupBy("_key", "canon").agg(F.max(F.struct("sort", "drawn"))["drawn"].alias("shown"))
    entries = found.join(written, "value").select("_key", "value", "shown", F.lit(False).alias("word"))
    entries = entries.unionByName(names.select("_key", F.col("canon").alias("value"), "shown", F.lit(True).alias("word")))
    entry = F.struct("value", "shown")
    maps = entries.groupBy("_key").agg(
        F.map_from_entries(F.collect_list(F.when(~F.col("word"), entry))).alias("_shown"),
        F.map_from_entries(F.collect_list(F.when(F.col("word"), entry))).alias("_names"),
    )
    values = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    between = F.split("text", ANY, -1)
    between = F.when(F.size("_names") > 0, F.transform(between, lambda a: without_mentions(a, F.col("_names")))).otherwise(between)
    rebuilt = F.array_join(F.zip_with(between, values, lambda a, v: F.concat(a, F.coalesce(F.col("_shown")[v], F.lit("")))), "")
    text = F.when(F.col("_shown").isNotNull() & (F.size(values) > 0), rebuilt).otherwise(F.col("text"))
    shown = [text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns]
    return docs_by_key.join(maps, "_key", "left").select(*shown)


def replaced_personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by stand-ins."""
    return replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), session_key(spark))
