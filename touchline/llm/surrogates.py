"""Replace personal data by made-up values of the same kind.

E-mail addresses, phone numbers, card numbers, IP addresses and names after a
title are found by pattern. Each different entity gets one surrogate for the
whole corpus, derived from a secret key, so that mentions still refer to the
same person or account, however they are written. Surrogates keep the kind,
the length and layout, the letters' case, and for names the gender and script.
A surrogate that another entity has taken, or that really occurs, is drawn anew.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import free_name
from touchline.session import shared_dir

DIGITS = "0123456789"
LATIN, CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"
EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+)+"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)"
#: Numbers without a country code, such as (555) 010-1234 or 020 7946 0958.
NATIONAL = r"(?<![\d.+-])(?:\(0?\d{2,4}\)\x20?|0\d{2,4}[ -])\d{3,4}[ -]\d{3,4}(?![\d-])"
CARD = r"(?<!\d)(?:\d{4}[ -]?){3}\d{4}(?!\d)"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
#: Titles that tell the gender of the name after them.
MALE, FEMALE = "Mr|Herr|Monsieur|Señor|господин", "Mrs|Ms|Miss|Frau|Madame|Señora|госпожа"
NAME = rf"(?<!\p{{L}})(?:{MALE}|{FEMALE})\.?\x20\p{{Lu}}\p{{L}}+(?:\x20\p{{Lu}}\p{{L}}+)?"
TITLE = r"^\p{L}+\.?\x20"
ANY = "|".join((EMAIL, PHONE, CARD, IP, NATIONAL, NAME))
#: Given names by script and gender, and syllables of family names by script.
GIVEN = {
    "latin male": ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Leo", "Martin", "Oscar", "Paul"),
    "latin female": ("Anna", "Bianca", "Clara", "Diana", "Elena", "Flora", "Helen", "Irene", "Laura", "Maria", "Nora", "Paula"),
    "cyrillic male": ("Алексей", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Максим", "Олег", "Павел", "Юрий"),
    "cyrillic female": ("Алла", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Лариса", "Мария", "Нина", "Ольга", "Полина", "Юлия"),
}
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ha", "ke", "li", "mo", "na", "pe", "ri", "so", "ta", "ve", "wi", "zo"),
    "cyrillic": ("ба", "де", "фи", "го", "ха", "ке", "ли", "мо", "на", "пе", "ри", "со", "та", "ве", "ви", "зо"),
}


def _kind(mention: Column) -> Column:
    female = mention.rlike(rf"^(?:{FEMALE})\.?\x20")
    title = F.when(female, "female").when(mention.rlike(rf"^(?:{MALE})\.?\x20"), "male")
    name = F.concat_ws(" ", F.when(mention.rlike(r"\p{IsCyrillic}$"), "cyrillic").otherwise("latin"), title)
    return F.when(mention.contains("@"), "email").when(title.isNotNull(), name).when(mention.startswith("+") | mention.rlike(f"^{NATIONAL}$"), "phone").when(mention.rlike(f"^{IP}$"), "ip").otherwise("card")


def _normal(kind: Column, mention: Column) -> Column:
    """What all ways to write an entity have in common."""
    return F.when(kind == "email", F.lower(mention)).when(kind.isin("phone", "card"), F.regexp_replace(mention, r"\D+", "")).otherwise(mention)


def _parts(mention: Column) -> Column:
    """The entities in a mention: given and family name each count as one, so that relatives and short forms keep their name."""
    kind = _kind(mention)
    words = F.split(F.regexp_replace(mention, TITLE, ""), " ")
    family = F.concat(F.substring_index(kind, " ", 1), F.lit(" family"))

    def name(word: Column, i: Column) -> Column:
        part_kind = F.when(i + 1 == F.size(words), family).otherwise(kind)
        return F.struct(word.alias("written"), part_kind.alias("kind"), F.initcap(F.lower(word)).alias("normal"))

    other = F.struct(mention.alias("written"), kind.alias("kind"), _normal(kind, mention).alias("normal"))
    return F.when(kind.isin(*GIVEN), F.transform(words, name)).otherwise(F.array(other))


def _byte(digest: Column, i: Column | int) -> Column:
    """Byte i of a hexadecimal digest of 64 bytes, which repeats."""
    return F.conv(F.substring(digest, (F.lit(i) % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _pick(values: tuple[str, ...] | str, at: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), at % len(values))


def _surrogate(kind: Column, normal: Column, key: str, attempt: int) -> Column:
    """The made-up normal form of an entity."""

    def from_digest(digest: Column) -> Column:
        def letter(c: Column, i: Column) -> Column:
            drawn = _byte(digest, i)
            latin = F.when(c.rlike("^[a-z]$"), _pick(LATIN, drawn)).when(c.rlike(r"^\p{L}$"), _pick(CYRILLIC, drawn))
            return F.when(c.rlike("^[0-9]$"), _pick(DIGITS, drawn)).otherwise(F.coalesce(latin, c))

        drawn = F.array_join(F.transform(F.split(normal, ""), letter), "")
        # The last label of an address's domain, a country code and a card's first digit tell the kind.
        domain = F.regexp_extract(normal, r"\.[^.]*$", 0)
        email = F.concat(F.substring(drawn, F.lit(1), F.length(normal) - F.length(domain)), domain)
        number = F.concat(F.substring(normal, 1, 1), F.substring(drawn, F.lit(2), F.length(normal)))
        # Where short values run out of free surrogates, later attempts are longer.
        more = max(0, attempt - 7)
        email = F.concat(*[_pick(LATIN, _byte(digest, 63 - i)) for i in range(more)], email)
        number = F.concat(number, *[_pick(DIGITS, _byte(digest, 63 - i)) for i in range(more)])
        ip = F.concat_ws(".", *[_byte(digest, i) for i in range(4)])
        names = F.lit(None).cast("string")
        for script, syllables in SYLLABLES.items():
            drawn_syllables = lambda n: F.concat(F.lit(""), *[_pick(syllables, _byte(digest, i + 1)) for i in range(n)])
            names = F.when(kind == f"{script} family", F.initcap(drawn_syllables(3 + attempt))).otherwise(names)
            for group in (f"{script} male", f"{script} female"):
                # There are few given names, so later attempts lengthen them.
                given = F.concat(_pick(GIVEN[group], _byte(digest, 0)), drawn_syllables(attempt + 1 if attempt else 0))
                names = F.when(kind == group, given).otherwise(names)
        return F.when(kind == "email", email).when(kind.isin("phone", "card"), number).when(kind == "ip", ip).otherwise(names)

    return F.transform(F.array(F.sha2(F.concat_ws("\x00", F.lit(key), F.lit(str(attempt)), kind, normal), 512)), from_digest)[0]


def _written_like(mention: Column, kind: Column, surrogate: Column) -> Column:
    """A surrogate in the layout of the mention."""
    chars = F.split(mention, "")

    def digit(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(mention, F.lit(1), i + 1), r"\D+", ""))
        return F.when(c.rlike("^[0-9]$"), F.substring(surrogate, before, F.lit(1))).otherwise(c)

    def cased(new: Column, i: Column) -> Column:
        old = F.coalesce(F.get(chars, i), F.lit(""))
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    digits = F.length(F.regexp_replace(mention, r"\D+", ""))
    number = F.concat(F.array_join(F.transform(chars, digit), ""), F.substring(surrogate, digits + 1, F.length(surrogate)))
    email = F.array_join(F.transform(F.split(surrogate, ""), cased), "")
    name = F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(surrogate)
    return F.when(kind == "email", email).when(kind.isin("phone", "card"), number).when(kind == "ip", surrogate).otherwise(name)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, normal, surrogate) of each different entity; no two of a kind share one, and none is a real entity."""
    shared_dir(entities.sparkSession)
    real = entities.select("kind", "normal").distinct().checkpoint()
    left, done, attempt = real, [], 0
    while True:
        drawn = left.withColumn("surrogate", _surrogate(F.col("kind"), F.col("normal"), key, attempt))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("normal").alias("normal"))
        taken = [real.select("kind", F.col("normal").alias("surrogate")), *[d.select("kind", "surrogate") for d in done]]
        new = reduce(lambda rows, t: rows.join(t, ["kind", "surrogate"], "left_anti"), taken, first).checkpoint()
        done.append(new.select("kind", "normal", "surrogate"))
        left = left.join(new, ["kind", "normal"], "left_anti").checkpoint()
        if left.isEmpty():
            return reduce(DataFrame.union, done)
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str, *, text: str = "text") -> DataFrame:
    """Replace all personal data in the texts by surrogates; the columns stay as they are.

    A name that follows a title somewhere in a text is replaced wherever the text
    has it. Given and family names have surrogates of their own, so 'Mr John
    Smith', 'Mr Smith' and 'John' still belong together.

    Texts without any, null and empty ones stay unchanged, rows without id
    and repeated rows are treated like all others, and an empty table gives no
    rows. The same key gives the same surrogates for the same corpus.
    """
    value, own, new_name = F.col(text).cast("string"), free_name("_text", docs), free_name("_new", docs)
    digest = F.md5(value.cast("binary"))
    found = docs.select(digest.alias(own), F.explode(F.array_distinct(F.regexp_extract_all(value, F.lit(ANY), F.lit(0)))).alias("mention"))
    shared_dir(docs.sparkSession)
    found = found.distinct().select(own, "mention", F.posexplode(_parts(F.col("mention"))).alias("at", "part")).select(own, "mention", "at", "part.*")
    found = found.checkpoint()
    named = found.join(assign_surrogates(found, key), ["kind", "normal"])
    named = named.withColumn("new", _written_like(F.col("written"), F.col("kind"), F.col("surrogate")))
    is_name = F.col("kind").rlike("male$|family$")
    # A mention has two parts at most.
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "new"))), lambda part: part["new"])
    whole = named.groupBy(own, "mention").agg(F.array_join(in_order, " ").alias("new"), F.max(is_name).alias("titled"))
    title = F.when(F.col("titled"), F.regexp_extract("mention", TITLE, 0)).otherwise("")
    whole = whole.select(own, "mention", F.concat(title, "new").alias("new"), F.lit(None).cast("string").alias("name"))
    # The names also stand for the same persons where the text leaves out the title.
    bare = named.where(is_name).groupBy(own, F.col("written").alias("mention")).agg(F.min("new").alias("new")).withColumn("name", F.col("mention"))
    entries = F.map_from_entries(F.collect_list(F.struct("mention", "new"))).alias("new")
    by_text = whole.union(bare).groupBy(own).agg(entries, F.array_join(F.collect_list("name"), "|").alias("names"))
    joined = docs.withColumn(own, digest).join(by_text.select(own, F.struct("new", "names").alias(new_name)), own, "left")
    names = F.col(new_name)["names"]
    pattern = F.when(names != "", F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})"))).otherwise(F.lit(ANY))
    between = F.split(value, pattern, -1)
    new = F.transform(F.regexp_extract_all(value, pattern, F.lit(0)), lambda m: F.try_element_at(F.col(new_name)["new"], m))
    rebuilt = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return joined.withColumn(text, F.when(F.col(new_name).isNotNull(), rebuilt).otherwise(F.col(text))).select(*docs.columns)
