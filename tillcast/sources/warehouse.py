"""Named tables in numbered versions, each published by one small file.

A table's rows lie in parts, which are Parquet folders with names of their own.
A version is a record that names its part and says whether it replaces the
table or is appended to it.  Parts are written first, and the record is put in
place by a rename, so readers see a version whole or not at all; a publication
that stops midway leaves the version before it as the current one, and its
half-written part is never read.  Nothing is deleted, so earlier versions stay
readable.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPLACE, APPEND = "replace", "append"


@dataclass(frozen=True)
class Version:
    """One publication: its number, how it came about, its part, and what it was published for."""

    number: int
    action: str
    part: str
    label: str | None = None


class WarehouseTable:
    """The table ``name`` of the warehouse folder ``root``.

    A table can have several kinds of rows, published together: ``publish``
    takes a DataFrame for each kind, and ``read`` returns one kind.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.where = spark, f"{root.rstrip('/')}/{name}"
        self._fs = spark._jvm.org.apache.hadoop.fs

    def _path(self, path: str):
        return self._fs.Path(path)

    def versions(self) -> list[Version]:
        """All published versions in order."""
        folder = self._path(f"{self.where}/versions")
        store = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(folder):
            return []
        rows = self.spark.read.text(f"{self.where}/versions").collect()
        return sorted((Version(**json.loads(r.value)) for r in rows), key=lambda v: v.number)

    def _commit(self, version: Version) -> None:
        """Write the record beside its place, then rename it; fails if another publication was first."""
        staged = self._path(f"{self.where}/staged/{uuid.uuid4().hex}")
        conf = self.spark._jsc.hadoopConfiguration()
        out = staged.getFileSystem(conf).create(staged, False)
        out.write(bytearray(json.dumps(version.__dict__).encode()))
        out.close()
        final = self._path(f"{self.where}/versions/{version.number:010d}")
        final.getFileSystem(conf).mkdirs(final.getParent())
        plain = self.spark.sparkContext._gateway.new_array(self._fs.Options.Rename, 0)
        try:
            self._fs.FileContext.getFileContext(final.toUri(), conf).rename(staged, final, plain)
        except Py4JJavaError as e:
            raise RuntimeError(f"version {version.number} of {self.where} was published by someone else") from e

    def publish(self, rows: DataFrame | dict[str, DataFrame], action: str = REPLACE, label: str | None = None,
                partition_by: dict[str, list[str]] | None = None) -> Version:
        """Replace the table with ``rows`` or append them, as a new version."""
        if action not in (REPLACE, APPEND):
            raise ValueError(f"{action!r} is neither {REPLACE!r} nor {APPEND!r}")
        past, part = self.versions(), uuid.uuid4().hex
        for kind, df in (rows if isinstance(rows, dict) else {"rows": rows}).items():
            df.write.partitionBy(*(partition_by or {}).get(kind, [])).parquet(f"{self.where}/{kind}/part={part}")
        version = Version(past[-1].number + 1 if past else 1, action, part, label)
        self._commit(version)
        return version

    def read(self, schema: T.StructType, version: int | None = None, kind: str = "rows") -> DataFrame:
        """The table as of a version, the current one by default, with ``part`` as its last column."""
        past = [v for v in self.versions() if version is None or v.number <= version]
        if version is not None and (not past or past[-1].number != version):
            raise LookupError(f"{self.where} has no version {version}")
        since = max((i for i, v in enumerate(past) if v.action == REPLACE), default=0)
        return self.read_parts(schema, [v.part for v in past[since:]], kind)

    def read_parts(self, schema: T.StructType, parts: list[str], kind: str = "rows") -> DataFrame:
        """The rows of some parts, with ``part`` as the last column."""
        full = T.StructType([*schema, T.StructField("part", T.StringType())])
        if not parts:
            return self.spark.createDataFrame([], full)
        return (self.spark.read.schema(full).option("basePath", f"{self.where}/{kind}")
                .parquet(*(f"{self.where}/{kind}/part={p}" for p in parts)).select(full.names))
