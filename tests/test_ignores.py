"""Ignore rules against git itself. The first corpus is made up for the test."""

from __future__ import annotations

import shutil
import subprocess

import pytest

from rivulet.operators.ignores import ignored_files
from rivulet.plans import site

RULES = {
    ".gitignore": "# none\n\n*.tmp\n!keep.tmp\n/top.md\nbuild/\na/**/deep.md\n**/any.md\nx/**\n\\#hash.md\ntrail.md  \nsp\\ \n[a-c]?.txt\n[!x].log\n[[:digit:]]*.num\nbad[\nñandú.md\n",
    "sub/.gitignore": "!a.tmp\nonly/here.md\n/r.md\n*.md\n!*.md\n", "build/.gitignore": "!*\n", "x/y/.gitignore": "!back.md\n",
}
PATHS = ["a.tmp", "keep.tmp", "top.md", "sub/top.md", "build/f.md", "sub/build/g.md", "sub/build2", "a/deep.md", "a/b/c/deep.md", "z/a/deep.md", "q/any.md", "any.md",
         "x/f.md", "x/y/back.md", "#hash.md", "trail.md", "sp ", "sp", "b1.txt", "d1.txt", "y.log", "x.log", "5a.num", "a5.num", "bad[", "ñandú.md", "sub/a.tmp",
         "sub/only/here.md", "sub/d/only/here.md", "sub/r.md", "sub/b.tmp", "line.md", "build.md"]


def by_git(folder, paths, rules):
    subprocess.run(["git", "init", "-q", folder], check=True)
    for path, raw in [*((p, "") for p in paths), *rules.items()]:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(raw)
    asked = subprocess.run(["git", "-C", folder, "check-ignore", "--no-index", "-v", "-z", "--stdin"], input="\0".join(paths).encode(), capture_output=True, check=False)
    parts = asked.stdout.decode().split("\0")[:-1]
    found = zip(parts[3::4], parts[::4], map(int, parts[1::4]), parts[2::4], strict=True)
    return {(path, file, line) for path, file, line, rule in found if not rule.startswith("!")}


@pytest.mark.skipif(not shutil.which("git"), reason="needs git")
def test_rules_work_as_in_git(spark, sf_small, tmp_path):
    files = spark.createDataFrame([(p,) for p in PATHS], "path string")
    rules = spark.createDataFrame(list(RULES.items()), "path string, raw string")
    got = {tuple(r)[:3] for r in ignored_files(files, rules).collect()}
    assert got == by_git(tmp_path / "made", PATHS, RULES)

    paths = [r["path"] for r in site.files(spark, sf_small).collect()]
    stored = {r["path"]: r["raw"] for r in spark.read.parquet(f"{sf_small}/ignore_files.parquet").collect()}
    assert {tuple(r)[:3] for r in site.ignored_files(spark, sf_small).collect()} == by_git(tmp_path / "table", paths, stored)
