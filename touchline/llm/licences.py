"""Tell the licence of each file of a source tree.

Passages in the wording of licences are compared with the full texts and the
standard headers of known licences, and single lines that speak of rights with
short notices, by the cosine of their sparse TF-IDF vectors. Passages are
compared by pairs of words, as licences share most of their words. A file
without a notice of its own inherits from the licence file in the nearest
directory above it; an unknown licence there leaves it without one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from touchline.llm.text import utf8
from touchline.session import shared_dir

#: Short notices by licence, as they stand in file headers and licence files.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-1.0": "This work is licensed under the GNU General Public License, version 1",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "LGPL-2.0": "Licensed under the GNU Library General Public License, version 2",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "MPL-1.1": "Subject to the terms of the Mozilla Public License, version 1.1",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0 Creative Commons Attribution",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}
GNU_HEADER = """This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License
as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.
This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details.
You should have received a copy of the GNU {name} Public License along with this {what}"""
#: Standard headers of source files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-1.0": GNU_HEADER.format(what="program", name="General", version="1"),
    "GPL-2.0": GNU_HEADER.format(what="program", name="General", version="2"),
    "GPL-3.0": GNU_HEADER.format(what="program", name="General", version="3"),
    "AGPL-3.0": GNU_HEADER.format(what="program", name="Affero General", version="3"),
    "LGPL-2.0": GNU_HEADER.format(what="library", name="Library General", version="2"),
    "LGPL-2.1": GNU_HEADER.format(what="library", name="Lesser General", version="2.1"),
    "LGPL-3.0": GNU_HEADER.format(what="library", name="Lesser General", version="3"),
}
#: What the Affero GPL has in its section 13; but for this and its name it reads like GPL version 3.
REMOTE_USE = """Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer
all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive
the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software."""
TERM = re.compile(rb"[a-z]+|\d+(?:\.\d+)*")
RIGHTS = re.compile(rb"licen[cs]e|copyright|public domain")
#: The least share of a line's word pairs that licences have, if it is to count as their wording, and how many other lines may lie between.
WORDING, GAP = 0.75, 2
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"


def _terms(text: bytes) -> list[bytes]:
    """Words and numbers; version 2.0 is version 2."""
    return [term.removesuffix(b".0") for term in TERM.findall(text)]


def _pairs(terms: list[bytes]) -> list[tuple[bytes, bytes]]:
    return list(zip(terms, terms[1:]))


class Wording:
    """TF-IDF vectors of templates, each with the name of its licence."""

    def __init__(self, templates: list[tuple[str, list]]) -> None:
        counts = [(name, Counter(terms)) for name, terms in templates]
        spread = Counter(term for _, terms in counts for term in terms)
        self.idf = {term: math.log((1 + len(counts)) / (1 + n)) + 1 for term, n in spread.items()}
        self.rare = math.log(1 + len(counts)) + 1  # of a term that no template has
        self.vectors = [(name, self.unit(terms)) for name, terms in counts]

    def unit(self, counts: Counter) -> dict:
        vector = {term: n * self.idf.get(term, self.rare) for term, n in counts.items()}
        norm = math.sqrt(sum(x * x for x in vector.values())) or 1.0
        return {term: x / norm for term, x in vector.items()}

    def cosines(self, terms: list) -> list[tuple[str, float]]:
        vector = self.unit(Counter(terms))
        return [(name, sum(x * template.get(term, 0.0) for term, x in vector.items())) for name, template in self.vectors]


@lru_cache(maxsize=1)
def _wordings() -> tuple[Wording, Wording, dict[str, tuple[set[bytes], set[bytes]]]]:
    """Short notices by words, full texts and headers by word pairs, and the versions and GNU licences that notices name."""
    notices = {name: _terms(text.lower().encode()) for name, text in TEMPLATES.items()}
    texts = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in package_files(__package__).joinpath("licence_texts").iterdir()]
    general = dict(texts)["GPL-3.0"].replace("GENERAL PUBLIC", "AFFERO GENERAL PUBLIC").replace("GNU General", "GNU Affero General")
    passages = sorted([*texts, *HEADERS.items(), ("AGPL-3.0", general + REMOTE_USE)])
    long = Wording([(name, _pairs(_terms(text.lower().encode()))) for name, text in passages])
    return Wording(list(notices.items())), long, {name: (_versions(terms), _general(terms)) for name, terms in notices.items()}


def _versions(terms: list[bytes]) -> set[bytes]:
    return {term for term in terms if term[:1].isdigit() and len(term) < 4}


def _general(terms: list[bytes]) -> set[bytes]:
    """What stands before "General": GNU, Lesser, Library or Affero tell which General Public License it is."""
    return {term for term, after in _pairs(terms) if after == b"general"}


def _passages(text: bytes, known: dict) -> list[list[bytes]]:
    """The terms of each run of lines in the wording of licences, and of all runs together."""
    runs, apart = [], GAP + 1
    for line in text.split(b"\n"):
        if not (terms := _terms(line)):
            continue
        pairs = _pairs(terms)
        if pairs and sum(pair in known for pair in pairs) >= WORDING * len(pairs):
            if apart > GAP:
                runs.append([])
            runs[-1] += terms
            apart = 0
        else:
            apart += 1
    return runs if len(runs) < 2 else [*runs, [term for run in runs for term in run]]


def best_licence(text: bytes, least: float) -> tuple[str | None, float]:
    """The licence whose text, header or notice is most like a passage or line of the text, and the cosine.

    A passage in the wording of a licence goes before single lines.
    """
    text = text.lower()
    if not RIGHTS.search(text):
        return None, 0.0
    short, long, named = _wordings()
    found = [match for terms in _passages(text, long.idf) for match in long.cosines(_pairs(terms))]
    best = max(found, key=lambda match: match[1], default=(None, 0.0))
    if best[1] >= least:
        return best
    found = []
    for line in filter(RIGHTS.search, set(text.split(b"\n"))):
        terms = _terms(line)
        versions, general = _versions(terms), _general(terms)
        for name, cosine in short.cosines(terms):
            if named[name][1] <= general and (not versions or not named[name][0] or versions & named[name][0]):
                found.append((name, cosine))
    best = max(found, key=lambda match: match[1], default=(None, 0.0))
    return best if best[1] >= least else (None, 0.0)


def file_licences(files: DataFrame, *, id_col: str = "doc_id", path: str = "path", text: str = "text", least: float = 0.7) -> DataFrame:
    """(doc_id, path, licence, similarity, inherited_from) of every file, over whole texts.

    Licence files are those named LICENSE or COPYING, with any ending. If a
    directory has several, the first path with a known licence counts. If none
    is known, files below have no licence, and `inherited_from` names the first.
    Licence files don't inherit. `similarity` is that of the notice;
    `inherited_from` is null for a file's own notice. A null path inherits
    nothing, null texts have no notice. Repeated rows come back each.
    """

    @arrow_udf("struct<licence:string,similarity:double>")
    def classify(texts: pa.Array) -> pa.Array:
        rows = [dict(zip(("licence", "similarity"), best_licence(value, least))) for value in utf8(texts)]
        return pa.array(rows, pa.struct([("licence", pa.string()), ("similarity", pa.float64())]))

    own = files.select(F.col(id_col).alias("doc_id"), F.col(path).alias("path"), classify.asNondeterministic()(F.col(text).cast("string")).alias("own"))
    shared_dir(files.sparkSession)
    own = own.select("doc_id", "path", "own.*").checkpoint()
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    is_file = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)
    roots = own.where(is_file).groupBy(folder.alias("folder")).agg(F.min(F.struct(F.col("licence").isNull(), "path", "licence", "similarity")).alias("root"))
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = own.where("licence IS NULL AND path IS NOT NULL").select(folder.alias("of"), F.explode(F.array_distinct(above)).alias("folder")).distinct()
    nearest = folders.join(roots, "folder").groupBy("of").agg(F.max_by("root", F.length("folder")).alias("root"))
    joined = own.join(nearest, (folder == F.col("of")) & F.col("licence").isNull() & ~is_file, "left")
    return joined.select(
        "doc_id",
        "path",
        F.coalesce("licence", "root.licence").alias("licence"),
        F.when(F.col("licence").isNotNull(), F.col("similarity")).otherwise(F.col("root.similarity")).alias("similarity"),
        F.col("root.path").alias("inherited_from"),
    )
