"""Tables that grow, are replaced and are compacted while others read them.

A table is a folder of parts, written once and never changed, and a log. Every
entry of the log names the parts that make up the table from then on, and holds
what its writer wants to remember about it. Readers take the newest entry, so
they see a write whole or not at all, and a job that dies leaves the table as it
was. Of two writers that start from the same entry, the later one starts again.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Texts take about ten times as much memory as disk, and a task holds a file's rows to sort them.
FILE_BYTES = 128 << 20


class State(NamedTuple):
    version: int
    parts: list[str]
    about: dict


class StoredTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, partition_by: list[str] = ()):
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), list(partition_by)
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self._written: set[str] = set()
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    def state(self) -> State:
        """The newest log entry; version 0 without parts before the first write."""
        log = self._at("log")
        fs = log.getFileSystem(self._conf)
        names = [f.getPath().getName() for f in fs.listStatus(log)] if fs.exists(log) else []
        newest = max((n for n in names if n.endswith(".json")), default=None)
        if newest is None:
            return State(0, [], {})
        stream = fs.open(self._at(f"log/{newest}"))
        try:
            entry = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return State(int(newest[:-5]), entry["parts"], entry["about"])

    def _commit(self, before: State, parts: list[str], about: dict) -> bool:
        """Add a log entry after ``before``; false if another writer was first."""
        draft, entry = self._at(f"log/{uuid.uuid4().hex}.draft"), self._at(f"log/{before.version + 1:012d}.json")
        out = draft.getFileSystem(self._conf).create(draft)
        out.write(json.dumps({"parts": parts, "about": about}).encode())
        out.close()
        rename = getattr(self._hadoop, "Options$Rename")
        never_replace = self.spark.sparkContext._gateway.new_array(rename, 1)
        never_replace[0] = rename.NONE
        files = self._hadoop.FileContext.getFileContext(entry.getFileSystem(self._conf).getUri(), self._conf)
        try:
            files.rename(draft, entry, never_replace)
        except Exception:
            if self.state().version > before.version:
                return False
            raise
        return True

    def _write(self, rows: DataFrame) -> str:
        part = f"part=p{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.partitionBy(*self.partition_by).parquet(f"{self.path}/{part}")
        self._written.add(part)
        return part

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """All rows, or those of some parts."""
        parts = self.state().parts if parts is None else parts
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        rows = reader.parquet(*(f"{self.path}/{part}" for part in parts))
        return rows.select(*self.schema.fieldNames())

    def append(self, rows: DataFrame, **about) -> DataFrame:
        """Add rows; returns them as written."""
        part = self._write(rows)
        while True:
            before = self.state()
            if self._commit(before, [*before.parts, part], before.about | about):
                return self.read([part])

    def replace(self, rows: DataFrame, before: State | None = None, **about) -> DataFrame:
        """Put rows in place of all that the table holds; returns them as written.

        ``rows`` may be made from the table itself. With ``before``, the state
        that they were made from, a write by someone else meanwhile is an error.
        """
        given = before
        before = before or self.state()
        part = self._write(rows)
        while not self._commit(before, [part], before.about | about):
            if given:
                raise RuntimeError(f"{self.path} changed while it was rewritten")
            before = self.state()
        return self.read([part])

    def files(self) -> int:
        """Number of data files that a full read opens."""
        parts = self.state().parts
        return len(self.read(parts).inputFiles()) if parts else 0

    def _bytes(self, part: str) -> int:
        path = self._at(part)
        return path.getFileSystem(self._conf).getContentSummary(path).getLength()

    def compact(self, rows: DataFrame | None = None, file_bytes: int = FILE_BYTES) -> bool:
        """Write all rows into files of about ``file_bytes``; false if the table has few files already.

        ``rows`` can stand for the table's rows where some of them are out of
        date. The table must not change meanwhile.
        """
        before = self.state()
        if before.about.get("compacted") == before.version:  # nothing was written since
            return False
        files = max(1, round(sum(map(self._bytes, before.parts)) / file_bytes))
        found = [path.partition("/part=")[2].split("/") for path in self.read(before.parts).inputFiles()] if before.parts else []
        values = {tuple(path[1:-1]) for path in found}
        if len(found) < files + max(1, len(values)):  # as few as a compaction leaves
            return False
        rows = self.read(before.parts) if rows is None else rows
        if self.partition_by:  # one value may have most rows, so it is cut into as many ranges as it needs
            rows = rows.repartitionByRange(files, *self.partition_by, F.xxhash64(*rows.columns))
        else:
            rows = rows.repartition(files)
        self.replace(rows, before, compacted=before.version + 1)
        return True

    def remove_replaced(self) -> int:
        """Delete parts that this object wrote and that the table no longer has; for when no reader uses them."""
        replaced = self._written - set(self.state().parts)
        for part in replaced:
            path = self._at(part)
            path.getFileSystem(self._conf).delete(path, True)
        self._written -= replaced
        return len(replaced)
