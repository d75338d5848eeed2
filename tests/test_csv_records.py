"""CSV files read in several blocks against Python's own CSV reader, on files made up for the test."""

import csv
import os
import random

import pytest

from jobledger.sources.exports import read_csv_exports, read_export_columns

CELLS = ["", "plain", "a, b", 'said "no"', "two\nlines", "\n\n", '"', "été\r\nend", " padded ", '",\n"']


def write(path, header, rows, blank=False):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\r\n" if "crlf" in path else "\n")
        out.writerow(header)
        for row in rows:
            out.writerow(row)
            if blank:
                f.write("\n")


@pytest.fixture
def small_blocks(spark):
    """Blocks of a few hundred bytes, so that cells cross their borders."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_cells_stay_whole_across_blocks(spark, scratch, small_blocks):
    draw = random.Random(4)
    files = {name: [[str(i), *(draw.choice(kinds) for _ in range(3))] for i in range(n)] for name, n, kinds in (
        ("breaks.csv", 150, CELLS), ("crlf (1).CSV", 120, CELLS), ("simple+x.csv", 200, CELLS[1:2]), ("blanks.csv", 40, CELLS[1:6]),
        ("header only.csv", 0, CELLS))}
    for name, rows in files.items():
        write(os.path.join(scratch, name), ["No", "First\nName", "Other", "Last"], rows, blank=name == "blanks.csv")
    open(os.path.join(scratch, "empty.csv"), "w").close()
    open(os.path.join(scratch, "notes.txt"), "w").write("No,Other\n1,2\n")
    lines = read_csv_exports(spark, scratch)
    assert spark.read.text(scratch).rdd.getNumPartitions() > 20
    got = {}
    for r in lines.orderBy("source_file", "line_no").collect():
        got.setdefault(r.source_file, []).append((r.line_no, [r.no, r.first_name, r.other, r.last]))
    # An empty cell reads as a missing one.
    want = {name: [(i + 1, [c or None for c in row]) for i, row in enumerate(rows)] for name, rows in files.items() if rows}
    assert got == want


def test_wide_exports_keep_every_column(spark, scratch):
    names = [f"Extra {i}" for i in range(250)] + ["Engineer"]
    write(os.path.join(scratch, "wide.csv"), names, [[*map(str, range(250)), "Ann Example"], ["short"], [str(i) for i in range(300)]])
    rows = read_csv_exports(spark, scratch).orderBy("line_no").collect()
    assert len(rows[0]) == 2 + 251 and [r.engineer for r in rows] == ["Ann Example", None, "250"]
    assert [r.extra_0 for r in rows] == ["0", "short", "0"] and rows[0].extra_249 == "249"
    files, lines = read_export_columns(spark, [os.path.join(scratch, "wide.csv")], {"Engineer": "engineer", "Status": "status"})
    assert files.collect()[0].missing_columns == ["status"] and lines.count() == 3


def test_no_files(spark, scratch):
    assert read_csv_exports(spark, scratch).collect() == []
