"""Access to the export tables held as Parquet, one table per name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``{folder}/{name}.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The inputs of the reports, read lazily from one folder.

    ``job_visits`` and ``part_lines`` hold the lines of the jobs and parts
    exports (``source_file``, ``line_no`` and the raw text columns),
    ``export_files`` lists the inbox, ``roster`` and ``rate_changes`` are the
    worker dimensions.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def job_visits(self) -> DataFrame:
        return self.table("job_visits")

    @property
    def part_lines(self) -> DataFrame:
        return self.table("part_lines")

    @property
    def export_files(self) -> DataFrame:
        return self.table("export_files")

    @property
    def roster(self) -> DataFrame:
        return self.table("roster")

    @property
    def rate_changes(self) -> DataFrame:
        return self.table("rate_changes")
