import re

from pyspark.sql import functions as F

from touchline.llm import surrogates
from touchline.llm.surrogates import assign_surrogates, replace_personal_data

# All persons, addresses and numbers here are made up for the tests.
TEXTS = [
    (1, "Write to Ann.Lee7@mail3.example.com, or ann.lee7@MAIL3.example.com."),
    (2, "Call +1 (017) 555-7713 or +1 017 555 7713! From 161.17.88.162."),
    (3, "Card 4845168114407329, again 4845-1681-1440-7329; not 12345678901234567890."),
    (4, "Mrs. Clara Smith met Mr. Brown and госпожа Вера Петрова. Mrs. Clara Smith left."),
    (5, "Nothing private at 10:30 on 1.2.2024, version 1.2.3."),
    (6, None), (7, ""), (7, ""), (None, "mail bob@example.org"), (8, "x bob@example.org y"),
]


def test_surrogates_keep_layout_kind_and_reference(spark):
    docs = spark.createDataFrame([(i, t, "e") for i, t in TEXTS], "doc_id long, text string, mention string")
    result = replace_personal_data(docs, "key")
    assert result.columns == docs.columns
    rows = result.collect()
    assert len(rows) == len(TEXTS)
    new = {r.doc_id: r.text for r in rows}
    assert new[5] == TEXTS[4][1] and new[6] is None and new[7] == ""
    a, b = re.fullmatch(r"Write to ([A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@[a-z]{4}\d\.[a-z]{7}\.com), or (\S+)\.", new[1]).groups()
    assert a.lower() == b.lower() != "ann.lee7@mail3.example.com"
    a, b, ip = re.fullmatch(r"Call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1 \d{3} \d{3} \d{4})! From ([\d.]+)\.", new[2]).groups()
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b) != "10175557713"
    assert ip != "161.17.88.162" and all(int(x) < 256 for x in ip.split("."))
    a, b = re.fullmatch(r"Card (4\d{15}), again (4\d{3}-\d{4}-\d{4}-\d{4}); not 12345678901234567890\.", new[3]).groups()
    assert a == b.replace("-", "") != "4845168114407329"
    a, m, c, b = re.fullmatch(r"Mrs\. (\w+ \w+) met Mr\. (\w+) and госпожа ([а-яА-Я]+ [а-яА-Я]+)\. Mrs\. (\w+ \w+) left\.", new[4]).groups()
    assert a == b != "Clara Smith" and a.split()[0] in surrogates.GIVEN["latin female"] and m != "Brown"
    assert c.split()[0] in surrogates.GIVEN["cyrillic female"]
    assert new[None][5:] == new[8][2:-2]
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_numbers_without_country_code(spark):
    texts = ["Ring (555) 010-1234 or 020 7946 0958.", "On 2020-01-02, 10 200 300, 0.5 100 200 and (12) items."]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("_new", F.lit(1)).withColumn("_text", F.lit("x"))
    new = {r.text for r in replace_personal_data(docs, "key").collect()}
    assert texts[1] in new
    [ring] = new - {texts[1]}
    a, b = re.fullmatch(r"Ring (\(\d{3}\) \d{3}-\d{4}) or (\d{3} \d{4} \d{4})\.", ring).groups()
    assert a != "(555) 010-1234" and b != "020 7946 0958"


def test_names_belong_together(spark):
    texts = ["Mr John Smith came. Later John Smith and Smithson left; Mr Smith, MR. Mr SMITH.", "Mrs Ann Smith met Mr Brown.", "John and Smith, without a title."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    given, family = re.fullmatch(r"Mr (\w+) (\w+) came\. Later \1 \2 and Smithson left; Mr \2, MR\. Mr [A-Z]+\.", new[0]).groups()
    assert given in surrogates.GIVEN["latin male"] and family != "Smith" and new[0].endswith(f"Mr {family.upper()}.")
    wife, same, other = re.fullmatch(r"Mrs (\w+) (\w+) met Mr (\w+)\.", new[1]).groups()
    assert wife in surrogates.GIVEN["latin female"] and same == family != other
    assert new[2] == texts[2]


def test_long_unbroken_text(spark):
    docs = spark.createDataFrame([(1, "x" * 1_000_000), (2, "1" * 1_000_000)], "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    assert new == {1: "x" * 1_000_000, 2: "1" * 1_000_000}


def test_no_two_entities_share_a_surrogate(spark):
    # Single family names of three syllables, and of 1,000 numbers of four digits, run into each other.
    names = spark.range(900).select(F.lit("latin male").alias("kind"), F.concat(F.lit("N"), "id").alias("normal"))
    numbers = spark.range(60).select(F.lit("phone").alias("kind"), F.concat(F.lit("1"), F.lpad("id", 3, "0")).alias("normal"))
    found = assign_surrogates(names.union(numbers).union(names), "key")
    assert found.count() == 960 == found.select("kind", "surrogate").distinct().count()
    assert found.join(found.select("kind", F.col("normal").alias("surrogate")), ["kind", "surrogate"]).count() == 0
