"""Tables that a streaming job replaces or extends with every micro-batch.

:class:`Versions` holds tables of which each micro-batch writes a new version,
such as elements that wait for a window to close.

:class:`MergedTable` holds a table that grows with every micro-batch.  A
manifest lists its folders; small ones are merged into larger ones, so the
number of files stays bounded however many batches run.  Readers follow the
newest manifest, which appears at once, so they see every row once at any time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.paths import folder_names, remove_folder, write_at_once
from keyloom.streaming.common import BATCH_COLUMN, write_batch


class Versions:
    """Named tables with one version per micro-batch; ``schemas`` gives their columns."""

    def __init__(self, root: str, **schemas: str) -> None:
        self.root, self.schemas = root, schemas
        self.written: list[int] = []

    def latest(self, spark: SparkSession, before: int | None = None) -> dict[str, DataFrame]:
        """The newest version, or the newest before a batch; empty tables if there is none."""
        last = self.last(spark, before)
        if last is None:
            return {name: spark.createDataFrame([], schema) for name, schema in self.schemas.items()}
        return {name: spark.read.schema(schema).parquet(self._path(name, last)) for name, schema in self.schemas.items()}

    def last(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The number of that version."""
        numbers = [int(n) for n in folder_names(spark, os.path.join(self.root, "written")) if n.isdigit()]
        return max((n for n in numbers if before is None or n < before), default=None)

    def write(self, spark: SparkSession, batch_id: int, **tables: DataFrame) -> None:
        """Write a version of all tables; it counts once they are all there.

        A repeated batch replaces its version.  Older versions of this run are
        removed, but for the one before, which a restart may ask for.
        """
        for name, table in tables.items():
            write_batch(table, os.path.join(self.root, name), batch_id)
        if str(batch_id) not in folder_names(spark, os.path.join(self.root, "written")):
            write_at_once(spark, os.path.join(self.root, "written", str(batch_id)), "")
        self.written.append(batch_id)
        while len(self.written) > 2:
            old = self.written.pop(0)
            remove_folder(spark, os.path.join(self.root, "written", str(old)))
            for name in self.schemas:
                remove_folder(spark, self._path(name, old))

    def _path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.root, name, f"{BATCH_COLUMN}={batch_id}")


class MergedTable:
    """A table that micro-batches extend, kept in few folders.

    The folders of ``fan_in`` batches are merged into one, as many of those
    into a larger one, and so on: a row is rewritten a few times only, and a
    table of n batches has at most ``fan_in`` folders per power of ``fan_in``.
    Replaced folders stay for ``grace`` batches, for readers that have begun;
    then those of the same run are removed.
    """

    def __init__(self, root: str, schema: str, fan_in: int = 10, grace: int = 10) -> None:
        self.root, self.schema, self.fan_in, self.grace = root, schema, fan_in, grace
        self.made: set[str] = set()
        self.replaced: list[tuple[int, str]] = []

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows that have landed, each once."""
        return self._rows(spark, self._folders(spark))

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch; a repeated one takes the place of its first try."""
        spark = batch.sparkSession
        folders = [*self._folders(spark, batch_id), self._write(batch, 0)]
        level = 0
        while len(same := [f for f in folders if f.startswith(f"{level}-")]) >= self.fan_in:
            merged = self._write(self._rows(spark, same).hint("rebalance"), level + 1)
            folders = [*(f for f in folders if f not in same), merged]
            self.replaced += [(batch_id, os.path.join("data", f)) for f in same]
            level += 1
        # Names of manifests sort by batch; two of one batch list the same rows.
        manifest = os.path.join("manifests", f"{batch_id:012d}-{uuid.uuid4().hex}")
        write_at_once(spark, os.path.join(self.root, manifest), "\n".join(folders))
        self.made.add(manifest)
        self.replaced.append((batch_id, manifest))
        self._remove_replaced(spark, batch_id)

    def _folders(self, spark: SparkSession, before: int | None = None) -> list[str]:
        manifests = os.path.join(self.root, "manifests")
        names = [n for n in folder_names(spark, manifests) if n[:1].isdigit() and (before is None or int(n.split("-")[0]) < before)]
        return [r.value for r in spark.read.text(os.path.join(manifests, max(names))).collect()] if names else []

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[os.path.join(self.root, "data", f) for f in folders])

    def _write(self, rows: DataFrame, level: int) -> str:
        name = f"{level}-{uuid.uuid4().hex}"
        rows.write.parquet(os.path.join(self.root, "data", name))
        self.made.add(os.path.join("data", name))
        return name

    def _remove_replaced(self, spark: SparkSession, batch_id: int) -> None:
        due = [x for x in self.replaced if x[0] < batch_id - self.grace]
        self.replaced = [x for x in self.replaced if x not in due]
        for _, name in due:
            if name in self.made:
                remove_folder(spark, os.path.join(self.root, name))
                self.made.remove(name)
