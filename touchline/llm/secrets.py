"""Find credentials in text: known forms, and strings too random to be words.

Known forms are assignments to names like password or token, cloud access
keys, and long hexadecimal numbers. Other long strings are put to a battery of
tests. For the encoding that its characters suggest, a string must be
consistent with random data in how evenly it uses the alphabet (chi-squared),
in its changes between upper case, lower case and digits (runs), and in how
neighbours depend on each other (serial correlation). What passes is compared
with ordinary words, which repeat letters more and change class less; the
resulting p-values go through false-discovery control within each band of
lengths, since short strings look random more easily.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group whose length counts, least length, and texts of which a match has one; in the order in
#: which kinds are listed. A look-behind saves trying again at each character of a run that is too short.
KNOWN_FORMS = (
    ("assign", ASSIGN, 2, 12, "=:"),
    ("access", "AKIA[A-Z0-9]+", 0, 18, ["AKIA"]),
    ("hex", "(?<![0-9a-f])[0-9a-f]{16,}", 0, 16, ""),
)
OTHER = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Encodings by pattern, with their numbers of lower-case letters, upper-case letters, digits and other signs.
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", (6, 0, 10, 0)),
    ("^[A-Z2-7]+=*$", (0, 26, 6, 0)),
    ("^[a-z0-9]+$", (26, 0, 10, 0)),
    ("^[A-Za-z0-9]+$", (26, 26, 10, 0)),
    ("", (26, 26, 10, 2)),
)
#: Of ordinary words: the chance that two letters are equal, that three are, and that the class changes between neighbours.
SAME_TWO, SAME_THREE, CHANGE = 0.07, 0.0058, 0.1
#: Deviations from random data, in standard deviations, that a test lets pass.
TOLERANCE = 3.0
#: Matches of a text that are handled together.
CHUNK = 256
#: -10 log10(p) is kept as a whole number up to this one.
MAX_LEVEL = 300


def _match_row(gap: Column, match: Column) -> Column:
    """The length of the text before a match, the match, and the length that counts; the last row has no match."""
    return F.struct(F.length(gap).alias("gap"), match["whole"].alias("value"), F.length(match["measured"]).alias("measured"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    """An array cut into arrays of CHUNK items, the last one shorter."""
    return _let(items, lambda all_: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(CHUNK)), lambda at: F.slice(all_, at, CHUNK)))


def _matches(text: Column, pattern: str, group: int, least: int, signs: Iterable[str] = ()) -> Column:
    """(start, end, value) of the leftmost non-overlapping matches whose `group` has `least` characters.

    A text without any of the `signs`, if there are some, isn't searched.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    measured = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    lengths = F.zip_with(between, F.arrays_zip(whole.alias("whole"), measured.alias("measured")), _match_row)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(done: Column, row: Column) -> Column:
        start = done["at"] + row["gap"]
        end = start + F.length(row["value"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"), row["value"].alias("value")))
        kept = F.when(row["measured"] >= least, F.concat(done["found"], found)).otherwise(done["found"])
        return F.struct(F.coalesce(end, start).alias("at"), kept.alias("found"))

    def placed(parts: Column) -> Column:
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda done, part: F.concat(done, F.array(F.element_at(done, -1) + part["at"])))
        moved = lambda by: lambda m: F.struct((m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["value"].alias("value"))
        return F.flatten(F.zip_with(parts, F.slice(starts, 1, F.size(parts)), lambda part, by: F.transform(part["found"], moved(by))))

    # Each chunk is measured from its own start, then moved to its place: appending to one long list would copy it every time.
    parts = F.transform(_chunks(lengths), lambda chunk: F.aggregate(chunk, F.struct(F.lit(0).alias("at"), none.alias("found")), step))
    spans = _let(parts, placed)
    hints = [F.contains(text, F.lit(sign)) for sign in signs]
    likely = reduce(Column.__or__, hints) & text.rlike(pattern) if hints else text.rlike(pattern)
    return F.when(likely, spans).otherwise(none)


def _log_tail(z: Column) -> Column:
    """-10 log10 of the chance that a normal variable exceeds z, as a whole number; 0 for negative z."""
    exponent = 0.717 * z + 0.416 * z * z + 0.6931
    return F.when(z > 0, F.least(F.floor(10 * exponent / 2.302585), F.lit(MAX_LEVEL))).otherwise(0).cast("int")


def randomness(token: Column) -> Column:
    """How unlike ordinary words a random-looking string is, as -10 log10(p); 0 if a test finds it not random."""
    n = F.length(token).cast("double")
    chars = F.split(token, "")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda sum_, c: sum_ + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    classes = reduce(lambda t, c: F.regexp_replace(t, c[0], c[1]), (("[A-Z]+", "A"), ("[0-9]+", "0"), ("[a-z]+", "a"), ("[^A0a]+", "+")), token)
    changes = F.length(classes) - 1.0
    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))

    def tests(v: Column) -> Column:
        squares, changes, codes = v["squares"], v["changes"], v["codes"]
        mean = F.aggregate(codes, F.lit(0.0), lambda a, x: a + x) / n
        spread = F.aggregate(codes, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
        pairs = F.zip_with(codes, F.slice(codes, 2, F.length(token)), lambda x, y: F.coalesce((x - mean) * (y - mean), F.lit(0.0)))
        serial = F.aggregate(pairs, F.lit(0.0), lambda a, x: a + x) / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)
        passed = None
        for pattern, sizes in reversed(ENCODINGS):
            letters = sum(sizes)
            uneven = (letters * squares / n - n - (letters - 1)) / (2 * (letters - 1)) ** 0.5
            change = 1 - sum(size * size for size in sizes) / letters**2
            runs = (changes - change * (n - 1)) / F.sqrt(change * (1 - change) * (n - 1))
            good = (uneven < TOLERANCE) & (F.abs(runs) < TOLERANCE)
            passed = good if passed is None else F.when(token.rlike(pattern), good).otherwise(passed)
        passed = passed & (F.abs(serial) < TOLERANCE) & ~token.rlike("^[0-9=+/_-]+$")
        equal = (squares - n) / 2
        expected = SAME_TWO * n * (n - 1) / 2
        deviation = F.sqrt(expected * (1 - SAME_TWO) + n * n * n * (SAME_THREE - SAME_TWO**2))
        changed = (changes - CHANGE * (n - 1)) / F.sqrt(CHANGE * (1 - CHANGE) * (n - 1))
        return F.when(passed, _log_tail(((expected - equal) / deviation + changed) / 2**0.5)).otherwise(0)

    return _let(F.struct(squares.alias("squares"), changes.alias("changes"), codes.alias("codes")), tests)


def _band(length: Column) -> Column:
    """Lengths from a power of two up to the next make a band."""
    return F.floor(F.log2(length)).cast("int")


def discovery_levels(docs: DataFrame, *, text: str = "text", rate: float = 0.01) -> dict[int, int]:
    """For each band of lengths the least level of `randomness` at which about `rate` of the findings are words.

    This is the Benjamini-Hochberg rule over all long strings of all documents,
    on counts by band and level. Bands in which nothing qualifies are left out.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(OTHER), F.lit(0))).alias("token"))
    counts = tokens.groupBy(_band(F.length("token")).alias("band"), randomness(F.col("token")).alias("level")).count()
    by_band: dict[int, dict[int, int]] = {}
    for row in counts.collect():  # at most 31 bands of 301 levels
        by_band.setdefault(row.band, {})[row.level] = row["count"]
    levels = {}
    for band, found in by_band.items():
        total, above = sum(found.values()), 0
        for level in sorted(found, reverse=True):
            above += found[level]
            if level > 0 and 10 ** (-level / 10) <= rate * above / total:
                levels[band] = level
    return levels


def _as_kind(rank: int, kind: str) -> Callable[[Column], Column]:
    """A function that turns a match into a span of that kind."""
    return lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))


def secret_spans(text: Column, levels: dict[int, int]) -> Column:
    """All spans in a text as (start, end, rank, kind), by start and then as the kinds are listed.

    Positions are in characters, end exclusive. `levels` is the result of
    `discovery_levels`; strings that it lets pass have kind "random", unless they
    overlap a known form. Null and empty texts have no spans.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    named = []
    for rank, (kind, pattern, group, least, signs) in enumerate(KNOWN_FORMS):
        named.append(F.transform(_matches(text, pattern, group, least, signs), _as_kind(rank, kind)))
    known = F.concat(*named)
    if not levels:
        return F.array_sort(known)
    needed = F.lit(MAX_LEVEL + 1)
    band = lambda m: _band(m["end"] - m["start"])

    def is_random(m: Column, others: Column) -> Column:
        level = reduce(lambda rest, item: F.when(band(m) == item[0], item[1]).otherwise(rest), levels.items(), needed)
        free = ~F.exists(others, lambda o: (o["start"] < m["end"]) & (m["start"] < o["end"]))
        return free & (randomness(m["value"]) >= level)

    as_random = _as_kind(len(KNOWN_FORMS), "random")

    def random_ones(chunk: Column, others: Column) -> Column:
        """Those of a chunk of matches; only the known forms around it are compared with each."""
        start, end = F.get(chunk, 0)["start"], F.element_at(chunk, -1)["end"]
        near = F.filter(others, lambda o: (o["start"] < end) & (start < o["end"]))
        return _let(near, lambda some: F.transform(F.filter(chunk, lambda m: is_random(m, some)), as_random))

    def more(others: Column) -> Column:
        some = F.filter(_chunks(_matches(text, OTHER, 0, 20)), lambda chunk: F.size(chunk) > 0)
        return F.flatten(F.transform(some, lambda chunk: random_ones(chunk, others)))

    return _let(known, lambda others: F.array_sort(F.concat(others, more(others))))


def redact_secrets(docs: DataFrame, *, text: str = "text", mask: str = "<secret>", rate: float = 0.01) -> DataFrame:
    """Replace every secret in the texts by `mask`; overlapping ones get a single mask. Columns stay as they are."""
    value = F.col(text)
    spans = secret_spans(value, discovery_levels(docs, text=text, rate=rate))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(value, done["at"] + 1, span["start"] - done["at"])
        joined = F.concat(done["text"], gap, F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] < done["at"], done["text"]).otherwise(joined).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    finish = lambda done: F.concat(done["text"], F.substring(value, done["at"] + 1, F.length(value)))
    masked = _let(spans, lambda s: F.when(F.size(s) > 0, F.aggregate(s, start, step, finish)).otherwise(value))
    return docs.withColumn(text, masked)
