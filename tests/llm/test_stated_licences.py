"""Licences of source files against a plain search.  The small trees are made up."""

import os
import re
from collections import defaultdict

import pytest

from callboard.llm.stated_licences import licences_of_files
from callboard.sources.tables import read_table


def _words(text):
    return re.findall("[a-z0-9]+", "".join(c.lower() if c.isascii() else " " for c in text or ""))


def _places(words, part):
    text, sought = f" {' '.join(words)} ", f" {' '.join(part)} "
    at = text.find(sought)
    while at >= 0:
        yield text.count(" ", 0, at + 1) - 1
        at = text.find(sought, at + 1)


def searched(files, licences):
    templates = [(name, _words(t)) for name, *texts in licences for t in texts]
    stated = {}
    for file_id, _, _, content in files:
        words = _words(content)
        found = [(name, i, i + len(t)) for name, t in templates if t for i in _places(words, t)]
        stated[file_id] = {
            name for name, a, b in found if not any(n != name and c <= a and b <= d and d - c > b - a for n, c, d in found)
        }
        for line in re.findall(r"(?i)SPDX-License-Identifier:([^\r\n]*)", content or ""):
            parts = {p.lower() for p in re.split(r"[\s()]+", line)}
            stated[file_id] |= {name for name, *_ in licences if name.lower() in parts}
    folders = defaultdict(set)
    split = lambda path: path.rpartition("/")[::2]
    for file_id, repo, path, _ in files:
        folder, name = split(path)
        if re.fullmatch(r"(?i)(LICENSE|LICENCE|COPYING)(-[A-Z]+)?(\.txt|\.md)?", name):
            folders[repo, folder] |= stated[file_id]
    rows = []
    for file_id, repo, path, _ in files:
        folder, source = split(path)[0], None
        licences_here = stated[file_id]
        if not licences_here:
            while (repo, folder) not in folders and folder:
                folder = split(folder)[0]
            licences_here = folders.get((repo, folder), set())
            source = folder if licences_here else None
        rows += [(file_id, repo, path, name, source) for name in licences_here or [None]]
    return sorted(rows, key=repr)


LICENCES = [
    ("Open-1.0", "Under Open 1.0.", "Do what you like. No warranty."),
    ("Open-2.0", "Under Open 1.0. Or later!", "Do what you like. No warranty. Name us."),
    ("Shut", "All rights reserved", "Under Open 1.0. Or later! All rights reserved, always."),
]
FILES = [
    (1, 1, "LICENSE", "Copyright 2001\r\nDO WHAT you\r\n like. No   warranty.\r\n"),
    (2, 1, "a/b.py", "# nothing"),
    (3, 1, "a/COPYING-ONE.txt", "Terms of our own"),
    (4, 1, "A/b.py", None),
    (5, 1, "a/x/c.py", "# under open-1.0 or later\n"),
    (6, 1, "x.py", "Under Open 1.0. Or later! Under Open 1.0."),
    (7, 1, "license_tool.py", ""),
    (8, 2, "d/x.py", "// SPDX-License-Identifier: (open-1.0 OR shut) AND Else\nfoo"),
    (9, 2, "d/licence.md", "Under Open 1.0. Or later! All rights reserved, always. Do what you like. No warranty. Name us"),
    (10, 2, "d/e/f/y.py", "What you like. No warranty."),
    (11, 2, "z.py", "No licence file above"),
]


def _run(spark, files, licences):
    return licences_of_files(
        spark.createDataFrame(files, "file_id bigint, repo_id bigint, path string, content string"),
        spark.createDataFrame(licences, "licence string, notice string, text string"),
    )


def test_small_trees(spark):
    found = sorted(map(tuple, _run(spark, FILES, LICENCES).collect()), key=repr)
    assert found == searched(FILES, LICENCES)
    assert (2, 1, "a/b.py", None, None) in found  # the nearest licence file states none
    assert (4, 1, "A/b.py", "Open-1.0", "") in found


def test_empty_tables(spark):
    assert _run(spark, [], LICENCES).count() == 0
    assert [r.licence for r in _run(spark, FILES[:2], []).collect()] == [None, None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_trees(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    files, licences = read_table(spark, base, "source_files"), read_table(spark, base, "licences")
    rows = [tuple(r) for r in files.select("file_id", "repo_id", "path", "content").collect()]
    known = [tuple(r) for r in licences.select("licence", "notice", "text").collect()]
    assert sorted(map(tuple, licences_of_files(files, licences).collect()), key=repr) == searched(rows, known)
