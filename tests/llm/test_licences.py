from importlib.resources import files as package_files

from touchline.llm.licences import HEADERS, TEMPLATES, best_licence, file_licences


def test_notices_are_told_apart():
    for name, notice in TEMPLATES.items():
        assert best_licence(f"code\n# {notice}.\nmore code".encode(), 0.7)[0] == name
    assert best_licence("A license to do things is not a notice of any kind at all".encode(), 0.7) == (None, 0.0)


def test_files_inherit_from_the_nearest_folder(spark):
    rows = [
        (1, "LICENSE", TEMPLATES["MIT"]), (2, "a/b/COPYING.txt", TEMPLATES["GPL-3.0"]), (3, "a/b/c/x.py", "x"), (4, "a/y.py", None),
        (5, "a/b/z.py", "# " + TEMPLATES["Apache-2.0"]), (6, None, ""), (7, "top.py", "x"), (7, "top.py", "x"), (None, "a/b/COPYING.z", TEMPLATES["MIT"]),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, path string, text string, licence string")
    got = sorted((str(r.doc_id), r.licence, r.inherited_from) for r in file_licences(files).collect())
    assert got == [
        ("1", "MIT", None), ("2", "GPL-3.0", None), ("3", "GPL-3.0", "a/b/COPYING.txt"), ("4", "MIT", "LICENSE"), ("5", "Apache-2.0", None),
        ("6", None, None), ("7", "MIT", "LICENSE"), ("7", "MIT", "LICENSE"), ("None", "MIT", None),
    ]
    assert file_licences(files.limit(0)).count() == 0


def test_whole_licences_and_headers_are_told_apart():
    for file in package_files("touchline.llm").joinpath("licence_texts").iterdir():
        text = f"A License\n\nCopyright (c) 2020 A. Writer\n\n{file.read_text('utf-8')}"
        assert best_licence(text.encode(), 0.7)[0] == file.name.removesuffix(".txt")
    for name, header in HEADERS.items():
        lines = "\n".join(f" * {line}" for line in header.split("\n"))
        assert best_licence(f"/* Copyright 2020 A. Writer\n *\n{lines}\n */\nint main() {{ return 0; }}\n".encode(), 0.7)[0] == name
    assert best_licence(b"Licensed under the GNU General Public License, version 2", 0.7)[0] == "GPL-2.0"
    assert best_licence(b"Licensed under the Apache License, Version 1.1", 0.7) == (None, 0.0)


def test_an_unknown_licence_file_stops_inheritance(spark):
    rows = [(1, "LICENSE", TEMPLATES["MIT"]), (2, "a/LICENSE", "All rights stay with the house; ask for a license."), (3, "a/b/x.py", "x"), (4, "y.py", "x")]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    got = {r.doc_id: (r.licence, r.inherited_from) for r in file_licences(files).collect()}
    assert got == {1: ("MIT", None), 2: (None, None), 3: (None, "a/LICENSE"), 4: ("MIT", "LICENSE")}
