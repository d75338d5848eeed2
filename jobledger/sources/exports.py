"""The export inbox: which files are exports, of which kind, and reading
CSV exports from a folder into the same shape as the export tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions.exprs import ColumnOrName, _col, strip
from jobledger.sources.csv_records import csv_records, widest, with_cells


def is_export(name: ColumnOrName) -> Column:
    """A file is an export when its name ends in '.csv' in any letter case."""
    return F.coalesce(F.lower(_col(name)).endswith(".csv"), F.lit(False))


def is_parts_export(name: ColumnOrName) -> Column:
    """An export whose lower-cased name contains 'required' is a parts export."""
    return is_export(name) & F.lower(_col(name)).contains("required")


def is_jobs_export(name: ColumnOrName) -> Column:
    return is_export(name) & ~F.lower(_col(name)).contains("required")


def export_kind(name: ColumnOrName) -> Column:
    """'parts', 'jobs', or null for a file that is not an export."""
    return F.when(is_parts_export(name), "parts").when(is_export(name), "jobs")


def route_exports(files: DataFrame) -> DataFrame:
    """Classify every inbox file as a jobs export, a parts export or neither."""
    return files.select("file_name", export_kind("file_name").alias("kind"))


def snake_header(name: str) -> str:
    """Export header to column name: 'Time on Site' -> 'time_on_site',
    'VisitStartDate' -> 'visit_start_date', 'JobID' -> 'job_id'."""
    s = name.strip()
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_")
    return s.lower()


def _csv_files(spark: SparkSession, *paths: str) -> tuple[DataFrame, DataFrame]:
    """CSV files as text: one row per file with its header cells, and the data
    rows (``source_file``, 1-based ``line_no``) with header and cells."""
    files, records = csv_records(spark, *paths)
    width = widest(files)
    headers = with_cells(files, "header", width).withColumnRenamed("cells", "_header")
    return headers, with_cells(records, "value", width).withColumnRenamed("cells", "_cells").join(headers, "source_file")


def _cell(name: str) -> Column:
    """The cell under header ``name``; of a repeated one the first counts."""
    return F.get("_cells", F.nullif(F.array_position("_header", name), F.lit(0)).cast("int") - 1)


def read_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file of ``folder`` as text, each by its own header.

    Each row gets ``source_file`` (the file name) and ``line_no`` (1-based
    data line within its file). Header names, in whatever order, become
    snake_case columns; one that a file lacks is null there, and of a repeated
    one the first counts. A folder without CSV files gives an empty frame.
    """
    headers, rows = _csv_files(spark, folder)
    names = [r[0] for r in headers.select(F.explode("_header").alias("name")).filter("name is not null").distinct()
             .orderBy("name").collect()]
    columns: dict[str, list[str]] = {}
    for name in names:
        if snake_header(name):
            columns.setdefault(snake_header(name), []).append(name)
    return rows.select("source_file", "line_no", *(
        F.coalesce(*map(_cell, spellings)).alias(c) for c, spellings in columns.items()
        if c not in ("source_file", "line_no")))


LINE_NUMBER = "Line No"
"""Header of the column that numbers an export's lines, if it has one."""


def read_export_columns(spark: SparkSession, paths: str | Sequence[str], columns: dict[str, str],
                        trim: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read the columns that a report knows from CSV files: those of a folder, or
    the files named in a list, and no others.

    ``columns`` maps headers, exact in case, to column names; ``trim`` ignores
    white space around a file's headers. Returns the files (``source_file``,
    ``missing_columns``) and their lines as text. A column that a file lacks is
    null there and named in ``missing_columns``, which each line carries too;
    unknown columns are left out. Lines are numbered by the export's own line
    numbers, else by position.
    """
    headers, rows = _csv_files(spark, *([paths] if isinstance(paths, str) else paths))
    if trim:
        headers, rows = (df.withColumn("_header", F.transform("_header", strip)) for df in (headers, rows))
    known = F.array(*(F.struct(F.lit(h).alias("header"), F.lit(c).alias("name")) for h, c in columns.items()))
    missing = F.filter(known, lambda k: ~F.array_contains(F.array_compact("_header"), k["header"]))["name"]
    lines = rows.select(
        "source_file", F.coalesce(_cell(LINE_NUMBER).try_cast("long"), "line_no").alias("line_no"),
        *(_cell(h).alias(c) for h, c in columns.items()), missing.alias("missing_columns"))
    return headers.select("source_file", missing.alias("missing_columns")), lines
