"""Replacing personal data with keyed surrogates of the same kind and format.

Detected are e-mail and IP addresses, phone and card numbers, and names after a title. Such a name
is then replaced throughout its text, with or without a title. A surrogate
keeps the length, the punctuation, the script and case of each letter, and a name's last letter,
which carries its gender in most languages. It depends on a secret key and the entity alone, so
the same entity reads the same everywhere. A check over all distinct entities draws again where
two share a surrogate or a surrogate is itself an entity of the corpus, so different people stay
different. Without the key, surrogates can't be traced back.

NULL text stays NULL. Texts without personal data stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.llm.text import packed
from qualitas.session import shared_dir

TITLES = "Mr|Mrs|Ms|Miss|Dr|Doctor|Prof|Professor|Sir|Sr|Sra|Mme|Mlle|Herr|Frau|Monsieur|Madame|Señor|Señora|господин|госпожа"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?![\w]|\.\d)",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w]|-\d)|(?<!\w)\+\d{8,15}(?!\w)",
    "card": r"(?<!\w)(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{13,19})(?!\w)",
    "name": rf"\p{{Lu}}(?<=(?<!\p{{L}})(?:{TITLES})\.?\x20(?:\p{{Lu}}\p{{Ll}}{{1,20}}\x20)?\p{{Lu}})\p{{Ll}}+",
}
#: Cards before phones: a card number in groups of four could pass for a phone number.
ORDER = ("email", "ip", "card", "phone", "name")
ANY = "|".join(f"(?:{PATTERNS[k]})" for k in ORDER)
#: A character is replaced by one of its own class. All others stay.
LOWER = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áàâãäåéèêëíìîïóòôõöøúùûüý", "çćčñńňšśşžźżřłğ",
         "аеиоу", "бвгджзклмнпрстфхцчшщй", "ыэюяёіїє", "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ")
CLASSES = ("0123456789", *LOWER, *map(str.upper, LOWER))


def _kind(entity: Column) -> Column:
    """The first kind whose pattern the entity fits; names have no digits or at signs."""
    return (F.when(entity.contains("@"), "email").when(entity.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), "ip")
            .when(entity.rlike(r"^\p{L}"), "name").when(entity.rlike(r"^(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})$"), "card").otherwise("phone"))


def _byte(digest: Column, i: Column) -> Column:
    return F.conv(F.substring(digest, F.pmod(i * 2, F.lit(62)) + 1, F.lit(2)), 16, 10).cast("int")


def _redrawn(text: Column, digest: Column) -> Column:
    """Each letter and digit replaced within its class by the keyed digest."""
    def one(c: Column, i: Column) -> Column:
        out = F.when(c == "", c)  # every text contains the empty one, which splitting an empty text gives
        for letters in CLASSES:
            pick = F.substring(F.lit(letters), _byte(digest, i) % len(letters) + 1, F.lit(1))
            out = out.when(F.lit(letters).contains(c), pick)
        return out.otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The entity's surrogate at this attempt. Later attempts also add characters, so one is always free."""
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), attempt.cast("string"), entity), 256)
    more = F.greatest(attempt - 3, F.lit(0)).cast("int")
    user, domain = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
    email = F.concat(_redrawn(F.concat(user, F.repeat(F.lit("x"), more)), digest), F.lit("@"),
                     _redrawn(F.substring_index(domain, ".", 1), F.reverse(digest)), F.lit(".example."), F.substring_index(domain, ".", -1))
    ip = F.concat_ws(".", *[(_byte(digest, F.lit(i)) % (223 if i == 0 else 256) + int(i == 0)).cast("string") for i in range(4)])
    name = F.concat(_redrawn(F.expr("substring(entity, 1, length(entity) - 1)"), digest), _redrawn(F.repeat(F.lit("a"), more), digest), F.right(entity, F.lit(1)))
    prefix = F.regexp_extract(entity, r"^(\+\d{1,3}(?=[ .(-])|\d)?", 1)
    number = F.concat(prefix, _redrawn(F.concat(F.expr("substring(entity, length(regexp_extract(entity, '^(\\\\+[0-9]{1,3}(?=[ .(-])|[0-9])?', 1)) + 1)"), F.repeat(F.lit("0"), more)), digest))
    kind = _kind(entity)
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "name", name).otherwise(number)


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Distinct surrogates for a table of distinct ``entity`` values, by drawing again on collisions."""
    shared_dir(entities.sparkSession)
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.withColumn("surrogate", surrogate(F.col("entity"), key, F.col("attempt"))).checkpoint()
        # The smallest entity of a colliding group keeps its surrogate; the others draw again.
        holders = drawn.groupBy("surrogate").agg(F.min("entity").alias("holder"), F.count("*").alias("claims"))
        real = entities.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        taken = holders.join(real, "surrogate", "left").filter("claims > 1 or real").select(
            "surrogate", F.when(F.col("real").isNull(), F.col("holder")).alias("holder"))
        if taken.isEmpty():
            return drawn.select("entity", "surrogate")
        again = F.col("taken").isNotNull() & ~F.col("entity").eqNullSafe(F.col("holder"))
        drawn = drawn.join(taken.withColumn("taken", F.lit(True)), "surrogate", "left").select(
            "entity", (F.col("attempt") + again.cast("int")).alias("attempt"))


def _everywhere(text: Column) -> Column:
    """The pattern of all entities of a text: :data:`ANY`, and every mention of a name that has a title once."""
    names = F.array_distinct(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)))
    mentions = F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) > 0, mentions).otherwise(ANY)


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` with surrogates in ``text``, plus ``n_entities``.

    Only texts with personal data are written and shuffled, and by content, so equal texts are worked once. A column
    that is already called ``n_entities`` gives way.
    """
    docs, text = docs.drop("n_entities"), F.col("document.text")
    rows, has = packed(docs), F.coalesce(text.rlike(ANY), F.lit(False))
    shared_dir(docs.sparkSession)
    found = rows.filter(has).withColumns({"blob": F.sha2(text, 256), "pattern": _everywhere(text)}).checkpoint()
    listed = found.select("blob", F.posexplode(F.regexp_extract_all(text, F.col("pattern"), F.lit(0))).alias("place", "entity")).distinct().checkpoint()
    known = entity_surrogates(listed.select("entity").distinct(), key)
    replaced = listed.join(known, "entity").groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    filled = F.array_join(F.flatten(F.zip_with(
        F.split(text, F.col("pattern")), F.col("new.surrogate"), lambda gap, new: F.array(gap, F.coalesce(new, F.lit("")))
    )), "")
    changed = found.join(replaced, "blob").select(F.col("document").withField("text", filled).alias("document"), F.size("new").cast("long").alias("n_entities"))
    clean = rows.filter(~has).select("document", F.lit(0).cast("long").alias("n_entities"))
    return changed.unionByName(clean).select("document.*", "n_entities")
