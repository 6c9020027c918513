"""Old and new versions of landed files (made-up files, one broken on purpose)."""

import gzip

from civiclake.plans import datasets, revisions
from tests.test_datasets import raw


def test_lines_and_columns_that_changed(spark):
    old = {
        "d/same.csv": "a;b\r\n1;é\r\n2;x;\r\n2;x\r\n".encode("latin-1"),
        "d/moved.csv": b"a;b\n1;2\n1;2\n1;2\n3;\n",
        "d/emptied.csv": b"a\n1\n",
        "d/broken.csv": b"a\n1\n",
        "d/filled.csv": b"",
    }
    new = {
        "d/same.csv": gzip.compress('b;a\n"é";1\nx;2\nx;2\n'.encode()),
        "d/moved.csv": b"c;B;a;b\n;;1;2\n9;;3;\n;;;\n",
        "d/emptied.csv": b"",
        "d/broken.csv": b"\x1f\x8bnot gzip",
        "d/filled.csv": b"z;y\n1;2\n",
    }
    old, new = (datasets.repaired_files(raw(spark, files)) for files in (old, new))
    lines = revisions.revised_lines(old, new)
    found = {r.path: tuple(r)[1:] for r in revisions.file_revisions(old, new, lines).collect()}
    assert found == {
        "d/same.csv": (3, 3, 3, 0, 0, [], []),
        "d/moved.csv": (4, 3, 1, 2, 3, ["B", "c"], []),
        "d/emptied.csv": (1, 0, 0, 0, 1, [], ["a"]),
        "d/filled.csv": (0, 1, 0, 1, 0, ["y", "z"], []),
    }
    moved = revisions.changed_lines(lines).where("path = 'd/moved.csv'").collect()
    assert {(tuple(map(tuple, r["values"])), r.added, r.removed) for r in moved} == {
        ((("a", "1"), ("b", "2")), 0, 2), ((("a", "3"),), 0, 1), ((("a", "3"), ("c", "9")), 1, 0), ((), 1, 0)
    }
