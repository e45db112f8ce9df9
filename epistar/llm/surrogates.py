"""Replace personal data in documents by invented data of the same kind.

Each distinct entity gets one surrogate, derived from a secret key: the same entity reads the same
in all documents, and different ones stay different. Surrogates keep an entity's format: digits for
digits, letters for letters of the same script and case, signs in their places. Names after a title
get a name of the title's gender and of their script: one family name stays one family name, with or
without a first name, and a full name is also found without its title in the same document. Surrogates
that equal another one or any entity found are drawn again, and grow longer once a format has none left.
Everything is done by Spark expressions and joins.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.batches import unused
from epistar.workspace import materialize, read_table

#: What counts as an entity, by kind; an earlier kind wins where two begin at one place.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "account": r"(?<![\w-])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "phone": r"(?<![\w.])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w)|(?<![\w.])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    "identity": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "woman": r"(?<!\w)(?:Mrs|Ms|Miss|Frau|Mme|Madame|Mlle|Sra|Señora|Doña|Г-жа|Госпожа)\.? \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+){0,2}",
    "man": r"(?<!\w)(?:Mr|Herr|Herrn|Monsieur|Sr|Señor|Don|Г-н|Господин)\.? \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+){0,2}",
}
ENTITY = "|".join(PATTERNS.values())

#: First names by gender and script, and syllables that family names are built from.
FIRST_NAMES = {
    ("woman", "latin"): ["Anna", "Clara", "Diana", "Elena", "Julia", "Laura", "Maria", "Nora", "Olivia", "Paula", "Sofia", "Vera"],
    ("man", "latin"): ["Adam", "Daniel", "David", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Paul", "Simon", "Thomas", "Victor"],
    ("woman", "cyrillic"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("man", "cyrillic"): ["Антон", "Борис", "Иван", "Максим", "Олег", "Павел", "Роман", "Фёдор"],
}
SYLLABLES = {"latin": ["ba", "do", "fer", "gal", "lin", "mar", "nel", "ro", "sen", "tor", "va", "win"], "cyrillic": ["ба", "во", "гор", "да", "лин", "мар", "не", "ров", "сен", "тор"]}

#: Draws in an entity's own format, before surrogates grow longer.
SAME_LENGTH_DRAWS = 3


def _kind(entity: Column) -> Column:
    kind = F.lit("man")
    for name, pattern in reversed([p for p in PATTERNS.items() if p[0] != "man"]):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(number, F.lit(len(values))) + 1).cast("int"))


def _in_format(text: Column, seed: Column) -> Column:
    """Other digits and letters in the same places. Letters keep case and, for Latin and Cyrillic, script."""

    def other(char: Column, place: Column) -> Column:
        number = F.xxhash64(seed, place)
        letters = [("[0-9]", "0", 10), ("[a-z]", "a", 26), ("[A-Z]", "A", 26), ("[а-я]", "а", 32), ("[А-Я]", "А", 32)]
        out = char
        for pattern, first, size in letters:
            code = F.lit(ord(first)) + F.pmod(number, F.lit(size))
            drawn = F.chr(code) if ord(first) < 128 else F.element_at(F.array(*(F.lit(chr(ord(first) + i)) for i in range(size))), (F.pmod(number, F.lit(size)) + 1).cast("int"))
            out = F.when(char.rlike(pattern), drawn).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _surrogate(part: Column, kind: Column, key: str, attempt: int) -> Column:
    """The surrogate for an attempt; a later attempt gives another one."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, F.lower(part), F.lit(str(attempt))), 256)
    longer = max(0, attempt - SAME_LENGTH_DRAWS + 1)

    def number(name: str) -> Column:
        return F.xxhash64(seed, F.lit(name))

    def more(sign: str) -> Column:
        return _in_format(F.lit(sign * longer), F.sha2(F.concat(seed, F.lit("more")), 256))

    user, domain = F.substring_index(part, "@", 1), F.substring_index(part, "@", -1)
    # one domain stays one domain, under a top level that no one can own
    company = _in_format(F.regexp_replace(domain, r"\.[A-Za-z]+$", ""), F.sha2(F.concat(F.lit(key), F.lower(domain)), 256))
    email = F.concat(_in_format(user, seed), more("a"), F.lit("@"), company, F.lit(".example"))
    address = F.concat_ws(".", (F.pmod(number("0"), F.lit(16)) + 240).cast("string"), *(F.pmod(number(str(i)), F.lit(256)).cast("string") for i in (1, 2, 3)))
    country = F.regexp_extract(part, r"^(\+\d{1,3}(?=[ .(-])|[A-Z]{2}(?=\d))?", 0)
    numbers = F.concat(country, _in_format(F.substr(part, F.length(country) + 1), seed), more("0"))

    def by_script(names: dict[str, Column]) -> Column:
        return F.when(part.rlike(r"\p{IsCyrillic}$"), names["cyrillic"]).otherwise(names["latin"])

    def built(syllables: int) -> Column:
        return by_script({script: F.initcap(F.concat(*(_pick(known, number(str(i))) for i in range(syllables)))) for script, known in SYLLABLES.items()})

    def first(gender: str) -> Column:
        return built(2 + longer) if longer else by_script({script: _pick(FIRST_NAMES[gender, script], number("first")) for script in SYLLABLES})

    return (
        F.when(kind == "email", email).when(kind == "address", F.concat(address, more("0"))).when(kind == "family", built(3 + attempt))
        .when(kind == "woman", first("woman")).when(kind == "man", first("man")).otherwise(numbers)
    )


def _draw(parts: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to distinct (kind, part) rows. First names may repeat, but not in one family."""
    is_first = F.col("kind").isin("woman", "man")
    real = parts.where(~is_first).select(F.when(F.col("kind") == "family", F.initcap("part")).otherwise(F.col("part")).alias("claim"))
    waiting, given, attempt = parts, None, 0
    while True:
        drawn = waiting.withColumn("surrogate", _surrogate(F.col("part"), F.col("kind"), key, attempt))
        claim = F.when(is_first, F.concat("surrogate", F.lit(" "), F.substring_index("part", " ", -1))).otherwise(F.col("surrogate"))
        drawn = materialize(drawn.withColumn("claim", claim), "drawn")
        free = drawn.groupBy("claim").agg(F.min(F.struct("kind", "part", "surrogate")).alias("first")).join(real, "claim", "left_anti")
        if given is not None:
            free = free.join(given.select("claim"), "claim", "left_anti")
        free = materialize(free.select("first.*", "claim"), "surrogates")
        given = free if given is None else given.unionByName(free)
        waiting = drawn.select("kind", "part").join(free, ["kind", "part"], "left_anti")
        if waiting.isEmpty():
            return given.drop("claim")
        attempt += 1


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return entity and surrogate, one row for each distinct ``entity``.

    No two entities share a surrogate, but for names that differ only in case or title, and no surrogate
    is itself an entity. Null entities are dropped.
    """
    entities = entities.where("entity IS NOT NULL").select("entity").distinct().withColumn("kind", _kind(F.col("entity")))
    is_name = F.col("kind").isin("woman", "man")
    name = F.lower(F.regexp_replace("entity", r"^\S+ ", ""))
    entities = materialize(entities.withColumn("name", F.when(is_name, name)), "entities")
    family = F.substring_index("name", " ", -1)
    whole = F.struct("kind", F.when(is_name, F.col("name")).otherwise(F.col("entity")).alias("part"))
    last = F.when(is_name, F.struct(F.lit("family").alias("kind"), family.alias("part")))
    wanted = F.when(is_name & (family == F.col("name")), F.array(last)).otherwise(F.array_compact(F.array(whole, last)))
    drawn = _draw(materialize(entities.select(F.inline(wanted)).distinct(), "parts"), key)
    families = drawn.where("kind = 'family'").select(F.col("part").alias("family"), F.col("surrogate").alias("new_family"))
    own = drawn.where("kind <> 'family'").select("kind", F.col("part").alias("own"), F.col("surrogate").alias("new_own"))
    found = entities.withColumns({"own": F.coalesce("name", "entity"), "family": family}).join(own, ["kind", "own"], "left").join(families, "family", "left")
    title = F.when(is_name, F.regexp_extract("entity", r"^\S+ ", 0)).otherwise("")
    return found.select("entity", F.concat(title, F.concat_ws(" ", "new_own", "new_family")).alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace every entity in ``text`` by its surrogate; all rows and other columns stay.

    ``n_chars``, if there, counts the characters of the new text. Null and empty texts stay as they
    are. Repeated rows are handled like any other. Only documents with entities are shuffled.
    """
    entities, row, place, said, names = unused(docs.columns, "entities", "row", "place", "said", "names")
    found = docs.withColumn(entities, F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    touched = materialize(found.where(F.size(entities) > 0).withColumn(row, F.monotonically_increasing_id()), "touched")
    mentions = touched.select(row, F.posexplode(entities).alias(place, "entity"))
    # Full names, to be found without their title too.
    full = F.when(_kind(F.col("entity")).isin("woman", "man") & (F.size(F.split("entity", " ")) > 2), F.struct(*(F.regexp_replace(c, r"^\S+ ", "").alias(n) for c, n in (("entity", "old"), ("surrogate", "new")))))
    given = mentions.join(assign_surrogates(mentions, key), "entity").groupBy(row).agg(
        F.sort_array(F.collect_list(F.struct(place, "surrogate"))).alias(said), F.sort_array(F.collect_set(full), asc=False).alias(names)
    )

    def without_titles(text: Column) -> Column:
        return F.aggregate(names, text, lambda t, name: F.regexp_replace(t, F.concat(F.lit(r"(?<![\p{L}'-])\Q"), name["old"], F.lit(r"\E(?![\p{L}'-])")), name["new"]))

    between = F.transform(F.split("text", ENTITY, -1), without_titles)
    text = F.array_join(F.flatten(F.zip_with(between, said, lambda a, b: F.array(a, F.coalesce(b["surrogate"], F.lit(""))))), "")
    replaced = touched.join(given, row).withColumn("text", text)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    untouched = docs.where(F.coalesce(~F.col("text").rlike(ENTITY), F.lit(True)))
    return untouched.unionByName(replaced.select(*docs.columns))


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data.

    The key is the session's ``spark.epistar.surrogateKey``; without one, each run draws its own.
    """
    key = spark.conf.get("spark.epistar.surrogateKey", None) or secrets.token_hex(32)
    return replace_personal_data(read_table(spark, data_dir, "documents"), key)
