import random
import re
from collections import Counter
from itertools import product

import pytest

from touchline.llm import source_audit
from touchline.llm.source_audit import audit_sources
from touchline.llm.transducer import Transducer

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(rows, least=3, top=200, scale=10**9):
    rows = [(text or "", lang or "", source or "") for text, lang, source in rows]
    documents = Counter((lang, term) for text, lang, _ in rows for term in set(terms(text)))
    kept = {lang: sorted(t for (x, t), n in documents.items() if x == lang and n >= least) for _, lang, _ in rows}
    counts = {(lang, source): Counter() for _, lang, source in rows}
    for text, lang, source in rows:
        counts[lang, source].update(t for t in terms(text) if t in kept[lang])

    def shares(found, lang):
        total = sum(found.values()) + len(kept[lang])
        return {t: 1 + scale * (found[t] + 1) // total for t in kept[lang]}

    apart = lambda p, q: (p - q) * (p - q) // q
    out = []
    for lang, source in counts:
        p = shares(counts[lang, source], lang)
        others = {b: shares(counts[a, b], lang) for a, b in counts if a == lang and b != source}
        pairs = [(-sum(apart(p[t], q[t]) for t in p), other) for other, q in others.items()]
        q = shares(sum((found for (a, _), found in counts.items() if a == lang), Counter()), lang)
        best = [(-apart(p[t], q[t]), t) for t in p if counts[lang, source][t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:top])):
            out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_transducer_gives_places_and_terms_back():
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abcé", k=rng.randint(0, 7))).encode() for _ in range(3000)})
    kept = [word for word in words if rng.random() < 0.6]
    built = Transducer.loads(Transducer.build(kept).dumps())
    assert list(built.terms()) == kept
    assert built.places(words).tolist() == [kept.index(word) if word in kept else -1 for word in words]
    assert len(built.ends) < len(kept)  # endings are shared
    assert list(Transducer.build([]).terms()) == [] and Transducer.build([]).places([b"", b"a"]).tolist() == [-1, -1]


@pytest.mark.parametrize("limits", [{}, {"MAX_TERMS": 3, "MAX_COUNTED": 4, "MAX_WORDS": 9, "SLICE": 10, "BROADCAST_BYTES": 1500}])
def test_equals_a_plain_count(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(source_audit, name, value)
    rng = random.Random(5)
    words = ["Tor", "tor", "ÄRA", "äRA", "x1y", "naïve", "日本", "it's", "", "\n", "a_b", "zz", "TEN", "élan", "goal"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 25))), rng.choice("de en".split()), rng.choice("abc")) for _ in range(60)]
    rows += [(None, None, None), ("goal", None, "a"), ("only here", "xx", "a"), ("", "xx", "b"), (rows[0])]
    rows += [("goal " * 500 + "tor", "de", "a")]
    table = spark.createDataFrame([(*row, "clash") for row in rows], "text string, lang string, source string, ordinal string")
    assert sorted(map(tuple, audit_sources(table).collect())) == expected(rows)


def test_top_terms_and_ties(spark):
    rows = [("alpha beta gamma delta", "en", "a")] * 3 + [("omega", "en", "b")] * 3
    table = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, audit_sources(table, top=2).collect())) == expected(rows, top=2)


def test_every_source_and_language_pair_appears(spark):
    rows = [("one", lang, source) for lang, source in product("xy", "abc")]
    found = audit_sources(spark.createDataFrame(rows, "text string, lang string, source string")).collect()
    assert len(found) == 12 and {row.value for row in found} == {0}


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
