"""Quality rules: repetition counts, and how far a text's make-up is from its language's.

Two histograms describe a text: its characters by class, and the most common
words of its language against all other words. Each is compared with the mean
histogram of all sound texts in that language by the Jensen-Shannon distance,
which runs from 0 to 1. Short texts have unsteady histograms, so each comparison
needs a least length.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: The most common words of some languages.
COMMON_WORDS = {
    "da": ("og", "i", "at", "det", "er", "en", "til", "af", "på", "for", "med", "der"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    "it": ("di", "e", "il", "la", "che", "in", "a", "per", "un", "del", "è", "una"),
    "nl": ("de", "van", "het", "een", "en", "in", "is", "dat", "op", "te", "met", "voor"),
    "pl": ("w", "i", "na", "z", "się", "do", "nie", "to", "jest", "że", "o", "a"),
    "pt": ("de", "a", "o", "que", "e", "do", "da", "em", "um", "para", "com", "não"),
    "ru": ("и", "в", "не", "на", "что", "с", "он", "как", "по", "это", "а", "из"),
    "sv": ("och", "i", "att", "det", "som", "en", "på", "är", "av", "för", "med", "till"),
}
#: Character classes by the pattern that they match; spaces and the rest come last.
CLASSES = (r"\p{Lu}", r"\p{Ll}", r"\p{N}", r".,;:!?'\"()\-")
#: The largest distances that texts may have, and the least characters and words for a comparison.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.265
MIN_CHARS, MIN_WORDS = 200, 60
#: Fewer sound texts would judge themselves, so such a language is compared with the share of common words in all languages.
MIN_TEXTS = 20


def _without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside windows that the text has twice or more; windows are compared by a 64-bit hash."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    hashes = F.transform(starts, lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def count(h: Column) -> Column:
        places = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

        def repeated(s: Column) -> Column:
            same = lambda x, i, step: F.coalesce(F.get(s, i + step)["hash"] == x["hash"], F.lit(False))
            return F.array_sort(F.transform(F.filter(s, lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["at"]))

        def cover(done: Column, at: Column) -> Column:
            end = at + WINDOW
            return F.struct(end.alias("end"), (done["n"] + end - F.greatest(done["end"], at)).alias("n"))

        found = F.transform(F.array(places), repeated)[0]
        total = F.aggregate(found, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), cover, lambda done: done["n"])
        return F.when(F.size(F.array_distinct(h)) < F.size(h), total).otherwise(0)

    return F.transform(F.array(hashes), count)[0]


def _shares(counts: Column, total: Column) -> Column:
    """Counts, and what they leave of the total, as shares; all 0 for an empty text."""
    rest = F.aggregate(counts, total.cast("double"), lambda left, x: left - x)
    return F.transform(F.concat(counts, F.array(rest)), lambda x: x / F.greatest(total, F.lit(1)))


def text_profile(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts and histograms of every text: the input of the rules, in one pass over the texts.

    Null texts are empty. A language without a list of common words, or null,
    has no word histogram.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(lang), F.lit("")).alias("lang"), value.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    listed = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    rows = rows.select("*", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"))
    every = sorted({word for words in COMMON_WORDS.values() for word in words})
    frequent = F.filter(F.transform("words", F.lower), lambda w: w.isin(every))
    chars = F.length("text")
    classes = F.array(*[(chars - _without(F.col("text"), f"[{c}]+")).cast("double") for c in CLASSES], (chars - F.length(F.array_join("words", ""))).cast("double"))
    counted = lambda found: F.transform(F.try_element_at(listed, F.col("lang")), lambda w: (F.size(found) - F.size(F.array_remove(found, w))).cast("double"))
    n_words = F.size("words")
    return rows.select(
        "doc_id",
        "lang",
        n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _without(F.col("text"), f"[^{SYMBOLS}]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        chars.alias("n_chars"),
        _shares(classes, chars).alias("classes"),
        _shares(F.transform(F.array(frequent), counted)[0], n_words).alias("common"),
    )


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms with shares that add up to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _mean(column: str, size: int) -> Column:
    return F.array(*[F.avg(F.get(F.col(column), F.lit(i))) for i in range(size)])


def judge(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Apply the rules to every text.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word, equal to an earlier line), n_repeat_words (words in five-word windows
    that occur twice or more), base_failed (fewer than 10 words, or more than
    a fifth repeated), class_distance and word_distance (null where the text is
    too short or there is no reference) and kept.

    A language's reference is the mean over all its texts that don't fail and
    are long enough. A language with few such texts takes the mean share of
    common words over all languages instead of a histogram of its own words. Null and empty texts fail. Repeated rows come back each,
    and an empty table gives no rows. Other columns are left out.
    """
    shared_dir(docs.sparkSession)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    profile = text_profile(docs, id_col=id_col, text=text, lang=lang).withColumn("base_failed", failed).checkpoint()
    sound = profile.where(~F.col("base_failed") & (F.col("n_chars") >= MIN_CHARS) & (F.col("n_words") >= MIN_WORDS))
    sizes = len(CLASSES) + 2, max(map(len, COMMON_WORDS.values())) + 1
    means = sound.groupBy("lang").agg(
        F.count("common").alias("texts"), _mean("classes", sizes[0]).alias("usual_classes"), _mean("common", sizes[1]).alias("own_common")
    )
    everywhere = Window.partitionBy()
    other_words = F.sum(F.element_at("own_common", -1) * F.col("texts")).over(everywhere) / F.nullif(F.sum("texts").over(everywhere), F.lit(0))
    means = means.withColumn("other_words", other_words)
    class_distance = F.when(F.col("n_chars") >= MIN_CHARS, js_distance(F.col("classes"), F.col("usual_classes")))
    two = lambda rest: F.array(1 - rest, rest)
    in_general = js_distance(two(F.element_at("common", -1)), two(F.col("other_words")))
    from_usual = F.when(F.col("texts") >= MIN_TEXTS, js_distance(F.col("common"), F.col("own_common"))).otherwise(in_general)
    word_distance = F.when(F.col("n_words") >= MIN_WORDS, from_usual)
    found = profile.join(means, "lang", "left").withColumns({"class_distance": class_distance, "word_distance": word_distance})
    near = lambda name, most: F.coalesce(F.col(name) <= most, F.lit(True))
    kept = ~F.col("base_failed") & near("class_distance", MAX_CLASS_DISTANCE) & near("word_distance", MAX_WORD_DISTANCE)
    counts = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return found.select(*counts, "class_distance", "word_distance", kept.alias("kept"))
