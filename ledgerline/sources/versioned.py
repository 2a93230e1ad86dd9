"""Tables kept as numbered versions that readers see whole or not at all.

Layout under one root folder (any Hadoop file system: local, HDFS, object
stores)::

    root/data/<version>-<token>/table/...   Parquet files of the version
    root/data/<version>-<token>/done/...    optional ledger of finished inputs
    root/_commits/<version>-<token>         empty marker: the version is current

A version is written to its own data folder first. It becomes visible only
when its commit marker is created, which is a single atomic file creation.
A failure while writing leaves an unreferenced folder and the previous
version current. Readers take the highest committed version. Nothing is ever
overwritten, so a reader never sees a partial version. One writer per root is
assumed.

``KeyedTable`` also takes versions that hold only changed rows, so that a small
load writes little however large the table is. Its ``compact`` folds them into
a complete version and removes what that supersedes.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


class _Fs:
    """Thin access to the Hadoop FileSystem of a path through the JVM."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = self._jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self._root.getFileSystem(conf)

    def path(self, *parts: str):
        p = self._root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def list_names(self, *parts: str) -> list[str]:
        p = self.path(*parts)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def create_new(self, *parts: str, text: str = "") -> None:
        # overwrite=False: fails if the marker exists, so a version is
        # committed at most once.
        out = self.fs.create(self.path(*parts), False)
        if text:
            out.write(bytearray(text.encode()))
        out.close()

    def read_text(self, *parts: str) -> str:
        source = self.fs.open(self.path(*parts))
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()

    def delete(self, *parts: str) -> None:
        self.fs.delete(self.path(*parts), True)

    def qualified(self, *parts: str) -> str:
        return self.fs.makeQualified(self.path(*parts)).toString()


class VersionedTable:
    """A table published as atomic versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._fs = _Fs(spark, root)

    def _commits(self) -> list[tuple[int, str]]:
        out = []
        for name in self._fs.list_names("_commits"):
            version, _, token = name.partition("-")
            if version.isdigit() and token:
                out.append((int(version), name))
        return sorted(out)

    def current_version(self) -> int | None:
        commits = self._commits()
        return commits[-1][0] if commits else None

    def _current_folder(self) -> str | None:
        commits = self._commits()
        return commits[-1][1] if commits else None

    def exists(self) -> bool:
        return self._current_folder() is not None

    def current_path(self) -> str | None:
        """Folder of the newest committed version's table, or None."""
        folder = self._current_folder()
        return None if folder is None else self._fs.qualified("data", folder, "table")

    def read(self, reader: Callable[[str], DataFrame] | None = None) -> DataFrame | None:
        """The newest committed version, or None when nothing is published.
        ``reader`` reads a table folder; Parquet by default."""
        path = self.current_path()
        if path is None:
            return None
        return (reader or self.spark.read.parquet)(path)

    def read_done(self) -> DataFrame | None:
        """The ledger of finished inputs stored with the current version."""
        folder = self._current_folder()
        if folder is None or "done" not in self._fs.list_names("data", folder):
            return None
        return self.spark.read.parquet(self._fs.qualified("data", folder, "done"))

    def publish(
        self,
        df: DataFrame,
        done: DataFrame | None = None,
        writer: Callable[[DataFrame, str], None] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Write ``df`` (and an optional ledger) as the next version, then
        make it current in one step. ``writer`` writes a DataFrame to a new
        folder; Parquet by default. ``check`` gets what was written; if it
        raises, nothing is published. Returns the new version number."""
        version = (self.current_version() or 0) + 1
        return self._write_version(version, self._new_folder(version), df, done, writer, check)

    def _new_folder(self, version: int) -> str:
        return f"{version:010d}-{uuid.uuid4().hex}"

    def _write_version(self, version: int, folder: str, df: DataFrame, done: DataFrame | None, writer=None, check=None) -> int:
        table_path = self._fs.qualified("data", folder, "table")
        if writer is None:
            df.write.mode("errorifexists").parquet(table_path)
        else:
            writer(df, table_path)
        if done is not None:
            done.write.mode("errorifexists").parquet(self._fs.qualified("data", folder, "done"))
        if check is not None:
            check(self.spark.read.parquet(table_path))
        self._fs.create_new("_commits", folder)
        log.info("published version %d of %s", version, self.root)
        return version


# Version folders that this process wrote. Only these are ever removed.
_written: set[str] = set()


class KeyedTable(VersionedTable):
    """A table that is kept as a complete version and the rows changed since.

    Rows replace those with the same ``key``, a column or several, and are
    otherwise new. Reading
    joins the changes to the complete version: while they are few, Spark sends
    them to where the table's rows are instead of moving the table. Rows of the
    complete version may repeat a key; changed rows may not. Columns are given
    the names, order and types of ``schema``.

    ``notes`` are further columns that changed rows may bring along, such as where
    they come from. They are stored and compacted with the rows, read only on
    request, and null where nobody gave them."""

    _CHANGES, _ADOPTED = "-changes", "-adopted"

    def __init__(self, spark: SparkSession, root: str, key: str | list[str], schema: T.StructType, notes: T.StructType | None = None):
        super().__init__(spark, root)
        self.key = [key] if isinstance(key, str) else key
        self.schema = schema
        self.notes = notes or T.StructType([])

    def _conform(self, df: DataFrame) -> DataFrame:
        """The table's columns, then the notes."""
        value = lambda f: F.col(f.name) if f.name in df.columns or f.name not in self.notes.names else F.lit(None)
        return df.select(*[value(f).cast(f.dataType).alias(f.name) for f in [*self.schema.fields, *self.notes.fields]])

    def _state(self, version: int | None = None) -> list[str]:
        """The last complete version up to ``version`` and the changes since."""
        names = [name for number, name in self._commits() if version is None or number <= version]
        complete = [i for i, name in enumerate(names) if not name.endswith(self._CHANGES)]
        return names[complete[-1] :] if complete else []

    def _write_version(self, version: int, folder: str, df: DataFrame, done: DataFrame | None, writer=None, check=None) -> int:
        _written.add(self._fs.qualified("data", folder))
        return super()._write_version(version, folder, df, done, writer, check)

    def adopt(self, path: str) -> int:
        """Take a Parquet table over as the complete version, where it is. It is
        never changed, and must not be changed by others either."""
        version = (self.current_version() or 0) + 1
        self._fs.create_new("_commits", self._new_folder(version) + self._ADOPTED, text=path)
        return version

    def publish_changes(self, rows: DataFrame, done: DataFrame | None = None) -> int:
        """Publish rows that replace those with the same key, and the inputs
        they finish. Earlier versions' files stay as they are."""
        version = (self.current_version() or 0) + 1
        folder = self._new_folder(version) + self._CHANGES
        return self._write_version(version, folder, self._conform(rows).withColumn("_version", F.lit(version)), done)

    def read(self, reader: Callable[[str], DataFrame] | None = None, version: int | None = None, notes: bool = False) -> DataFrame | None:
        """The table as of ``version``, by default the newest one, with its
        ``notes`` if wanted."""
        names = self._state(version)
        if not names:
            return None
        first = self._fs.read_text("_commits", names[0]) if names[0].endswith(self._ADOPTED) else self._fs.qualified("data", names[0], "table")
        complete = self._conform((reader or self.spark.read.parquet)(first))
        columns = [*self.schema.names, *(self.notes.names if notes else [])]
        if len(names) == 1:
            return complete.select(*columns)
        changes = self.spark.read.parquet(*[self._fs.qualified("data", name, "table") for name in names[1:]])
        newest = changes
        if len(names) > 2:
            last = changes.groupBy(*self.key).agg(F.max("_version").alias("_version"))
            newest = changes.join(last, [*self.key, "_version"], "left_semi")
        return complete.join(changes.select(*self.key), self.key, "left_anti").select(*columns).unionByName(newest.select(*columns))

    def read_done(self) -> DataFrame | None:
        """The finished inputs of the complete version and all changes since."""
        names = [name for name in self._state() if "done" in self._fs.list_names("data", name)]
        return self.spark.read.parquet(*[self._fs.qualified("data", name, "done") for name in names]).distinct() if names else None

    def compact(self, keep: int = 0) -> list[str]:
        """Fold all changes into one complete version, then remove what neither
        it nor the ``keep`` versions before it need. If that stops midway, the
        table reads the same, and the next call goes on.

        Only folders that this process wrote are removed. Returns the others that
        are superseded, written by earlier runs, for their owner to remove."""
        if len(self._state()) > 1:
            self.publish(self.read(notes=True), done=self.read_done())
        versions = [number for number, _ in self._commits()]
        needed = set(self._state(versions[-1 - keep] if len(versions) > keep else versions[0])) if versions else set()
        oldest = min(needed, default="")
        markers = self._fs.list_names("_commits")
        left = []
        for name in sorted({*markers, *self._fs.list_names("data")}):
            if name >= oldest and name in markers:
                continue
            if self._fs.qualified("data", name) in _written:
                # Without its marker a version is invisible before its files go.
                self._fs.delete("_commits", name)
                self._fs.delete("data", name)
            elif not name.endswith(self._ADOPTED):
                left.append(name)
        return left


def is_folder(spark: SparkSession, path: str) -> bool:
    """Is the path a folder, such as a table of several files?"""
    at = _Fs(spark, path)
    return at.fs.getFileStatus(at.path()).isDirectory()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a saved Parquet table; a missing or unreadable one reads as an
    empty table of ``schema`` with a logged warning instead of failing."""
    try:
        df = spark.read.parquet(path)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    except Exception as exc:  # absent path, unreadable footer, wrong columns
        log.warning("saved table %s could not be read (%s); using an empty one", path, type(exc).__name__)
        return spark.createDataFrame([], schema)
