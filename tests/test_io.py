"""Sources, sinks, file-by-file tables and streaming jobs, through new folders."""

import datetime as dt
import os
from jobledger.plans import exports, shifts
from jobledger.sources import read_csv_exports


def test_csv_exports_are_read_by_their_own_headers(spark, scratch):
    """Made-up exports with reordered, missing, padded and unknown columns."""
    files = {"A (1).csv": "Job Number,Engineer,Priority\nM1,Ann,high\nM2,\"Bo\nB\",\n", "b.CSV": "Engineer , Job Number\nCy,M3\n",
             "c.csv": "Engineer\nDi\n", "empty.csv": "Engineer,Job Number\n", "note.txt": "Engineer\nno\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    rows = read_csv_exports(spark, scratch).select("source_file", "line_no", "job_number", "engineer", "priority").collect()
    assert sorted(map(tuple, rows)) == [
        ("A (1).csv", 1, "M1", "Ann", "high"), ("A (1).csv", 2, "M2", "Bo\nB", None),
        ("b.CSV", 1, "M3", "Cy", None), ("c.csv", 1, None, "Di", None)]


def test_empty_inbox_folder_reads_as_no_rows(spark, scratch):
    assert read_csv_exports(spark, scratch).count() == 0
