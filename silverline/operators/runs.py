"""Tables that grow by runs, with a commit log and compaction but without a table format.

A store is one folder with several tables that change together:

* ``<table>/run=<first>-<last>``  what runs ``first`` to ``last`` add to a table
* ``commits/run=<first>-<last>``  written last, so a run counts whole or not at all

A run that stopped before its commit record is simply done again.  Each table
has a fold, which turns the rows of several runs into one table: the latest
version of every key, say, or the sum of figures.  Folds must not depend on how
the rows are grouped, so neighbouring runs can be folded into one.  That happens
whenever a run is not at least twice as large as the next one: few
runs are left to read, and a row is rewritten only as often as the table doubles.

Folders that compaction has replaced stay until the storage's own clean-up.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from silverline.sources.zones import path_exists, write_counted

COMMIT_COLUMNS = "first long, last long, n_rows long"


@dataclasses.dataclass(frozen=True)
class Table:
    """The columns of a table, and the fold that turns the rows of several runs into one table."""

    schema: StructType
    fold: Callable[[DataFrame], DataFrame]


@dataclasses.dataclass(frozen=True)
class Run:
    """Committed runs ``first`` to ``last``, stored together."""

    first: int
    last: int
    n_rows: int = 0

    @property
    def folder(self) -> str:
        return f"run={self.first:08d}-{self.last:08d}"


def _size(runs: list[Run]) -> int:
    return sum(run.n_rows for run in runs)


class RunStore:
    """The tables of one folder that change together, run by run."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, Table]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables = tables

    def runs(self) -> list[Run]:
        """What is committed, in order, without runs that a later compaction holds."""
        if not path_exists(self.spark, f"{self.path}/commits"):
            return []
        found = self.spark.read.schema(COMMIT_COLUMNS).parquet(f"{self.path}/commits").collect()
        kept: list[Run] = []
        for run in sorted((Run(*row[:3]) for row in found), key=lambda run: (run.first, -run.last)):
            if not kept or run.last > kept[-1].last:
                kept.append(run)
        return kept

    def rows(self, name: str, runs: list[Run] | None = None) -> DataFrame:
        """The rows of all committed runs, or of ``runs``, as they were written."""
        runs = self.runs() if runs is None else runs
        schema = self.tables[name].schema
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{name}/{run.folder}" for run in runs))

    def read(self, name: str) -> DataFrame:
        """A table as it is now."""
        return self.tables[name].fold(self.rows(name))

    def next_run(self) -> Run:
        """The run that follows what is committed."""
        runs = self.runs()
        seq = runs[-1].last + 1 if runs else 0
        return Run(seq, seq)

    def write(self, run: Run, name: str, df: DataFrame) -> int:
        """Write what a run adds to a table, replacing an earlier attempt; returns the rows written."""
        return write_counted(df.select(*self.tables[name].schema.fieldNames()), f"{self.path}/{name}/{run.folder}")

    def commit(self, run: Run, n_rows: int) -> None:
        """Make a run count; all tables must be written."""
        record = self.spark.createDataFrame([(run.first, run.last, n_rows)], COMMIT_COLUMNS)
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/commits/{run.folder}")

    def compact(self) -> None:
        """Fold neighbouring runs until each is at least twice as large as the next."""
        groups: list[list[Run]] = []
        for run in self.runs():
            groups.append([run])
            while len(groups) > 1 and _size(groups[-2]) < 2 * _size(groups[-1]):
                groups[-2:] = [groups[-2] + groups[-1]]
        several = [runs for runs in groups if len(runs) > 1]
        for runs in several:
            folded = Run(runs[0].first, runs[-1].last)
            self.commit(folded, sum(self.write(folded, name, table.fold(self.rows(name, runs))) for name, table in self.tables.items()))
        if several:
            self.compact()  # folding may have made a run smaller than twice the next
