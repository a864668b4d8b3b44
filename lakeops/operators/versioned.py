"""Versioned tables on plain Parquet: create-or-replace, conditional update, merge
commits, history, time travel and rollback.

Layout of a table at ``location``::

    <location>/data/v<snapshot_id>-<token>/   immutable Parquet data written by one commit
    <location>/history/                       one small Parquet file per commit

A version is the list of data folders it consists of. Most commits write one new
folder holding the whole content; an append commit reuses its parent's folders and
adds one holding only the new rows, so inserting a batch costs the batch, not the
table. A commit first writes its data and only then appends its history entry, so
readers, who resolve versions through the history, never see a half-written
version; a failed write leaves the previous current version as it was. Snapshot ids
are 1, 2, 3, ... in commit order and ``made_current_at`` is the commit's wall-clock
time.

Updates and merges are copy-on-write at file level: only files holding rows that
may change are rewritten, and the new version lists the untouched files with the
rewritten ones. A rollback publishes the old version's files again without copying.

Versions can expire: the commit that expires them names them in its history entry, and
reading them is an error from then on. Data that only expired versions list is deleted if
the same ``VersionedTable`` object wrote it; :meth:`VersionedTable.unneeded` names the rest
for the owner of the storage.

Limits: one writer at a time per table; a version lists its files in its own
history entry (no separate manifest files), read only when that version is used.
All reads and writes go through Spark, so any Hadoop-compatible file system works.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HISTORY_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType(), False),
        StructField("parent_id", LongType(), True),
        StructField("operation", StringType(), False),
        StructField("made_current_at", TimestampType(), False),
        StructField("path", StringType(), False),
        StructField("paths", ArrayType(StringType(), False), False),
        StructField("schema", StringType(), True),
        StructField("expired", ArrayType(LongType(), False), True),
    ]
)

OPERATIONS = ("create_or_replace", "update", "merge", "rollback", "erase", "compact")


class UnknownSnapshotError(KeyError):
    """The table never had a version with the requested id."""


class ExpiredSnapshotError(UnknownSnapshotError):
    """The requested version has expired and cannot be read any more."""


class VersionedTable:
    """A named sequence of committed table versions stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str, options: Mapping[str, str] | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.history_path = f"{self.location}/history"
        self.options = dict(options or {})
        self._written: set[str] = set()

    def _reader(self):
        return self.spark.read.options(**self.options)

    # -- reading -----------------------------------------------------------------
    def history(self) -> DataFrame:
        """One row per commit: snapshot_id, parent_id, operation, made_current_at, path."""
        try:
            return self._reader().schema(HISTORY_SCHEMA).parquet(self.history_path)
        except AnalysisException:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)

    def _find(self, snapshot_id: int | None = None) -> tuple[Row | None, set[int]]:
        """The history entry of a version (default: the newest) and the ids of all expired
        versions, in one scan. The history is read anew each time, so that commits made
        through other handles are seen."""
        wanted = F.lit(True) if snapshot_id is None else F.col("snapshot_id") == snapshot_id
        newest = F.struct("made_current_at", "snapshot_id")
        entry = F.max_by(F.struct(*HISTORY_SCHEMA.fieldNames()), F.when(wanted, newest)).alias("entry")
        found = self.history().agg(entry, F.flatten(F.collect_list("expired")).alias("expired")).first()
        return found["entry"], set(found["expired"])

    def current_snapshot_id(self) -> int | None:
        """Id of the newest version: latest ``made_current_at``, ties to the larger id."""
        entry, _ = self._find()
        return None if entry is None else int(entry["snapshot_id"])

    def _entry(self, snapshot_id: int | None = None) -> Row:
        entry, expired = self._find(snapshot_id)
        if entry is None:
            wanted = "versions" if snapshot_id is None else f"snapshot {snapshot_id}"
            raise UnknownSnapshotError(f"table at {self.location} has no {wanted}")
        if entry["snapshot_id"] in expired:
            raise ExpiredSnapshotError(f"snapshot {snapshot_id} of the table at {self.location} has expired")
        return entry

    def readable_snapshot_ids(self) -> list[int]:
        """Ids of the versions that have not expired, oldest first."""
        rows = self.history().select("snapshot_id", "expired").collect()
        expired = {i for r in rows for i in r["expired"] or ()}
        return sorted(r["snapshot_id"] for r in rows if r["snapshot_id"] not in expired)

    def snapshot_paths(self, snapshot_id: int | None = None) -> list[str]:
        """Data files and folders making up the current version or version ``snapshot_id``."""
        return list(self._entry(snapshot_id)["paths"])

    def read(self, snapshot_id: int | None = None, schema=None) -> DataFrame:
        """The current version, or the version with ``snapshot_id`` (error if unknown).

        Pass ``schema`` to read a version that may hold no data files (an empty
        partitioned write keeps no schema of its own).
        """
        entry = self._entry(snapshot_id)
        paths = entry["paths"]
        if schema is None and entry["schema"]:
            schema = StructType.fromJson(json.loads(entry["schema"]))
        if schema is None:
            schema = self._reader().parquet(paths[0]).schema
        return self._reader().schema(schema).parquet(*paths)

    def files(self, snapshot_id: int | None = None) -> list[str]:
        """Data files of a version, as plain paths."""
        return [unquote(f) for f in self.read(snapshot_id).inputFiles()]

    def read_differing(self, a: int, b: int) -> tuple[DataFrame, DataFrame]:
        """Rows of the files only version ``a`` has and of those only ``b`` has.

        Versions made by appends and copy-on-write changes share their untouched
        files; shared files hold the same rows in both, so comparing the differing
        files alone gives the same multiset difference as comparing the versions.
        """
        fa, fb = set(self.files(a)), set(self.files(b))
        schema_a, schema_b = self.read(a).schema, self.read(b).schema
        only_a, only_b = sorted(fa - fb), sorted(fb - fa)
        rows_a = self._reader().schema(schema_a).parquet(*only_a) if only_a else self.spark.createDataFrame([], schema_a)
        rows_b = self._reader().schema(schema_b).parquet(*only_b) if only_b else self.spark.createDataFrame([], schema_b)
        return rows_a, rows_b

    def exists(self) -> bool:
        return self.current_snapshot_id() is not None

    # -- committing --------------------------------------------------------------
    def _commit(
        self,
        df: DataFrame | None,
        operation: str,
        append: bool = False,
        sort_by: Sequence[str] = (),
        keep: Sequence[str] | None = None,
        keep_schema: str | None = None,
        folder: str | None = None,
        expire: Sequence[int] = (),
    ) -> int:
        """Write ``df`` (if any) to a new folder (named ``folder``, if given) and publish a
        version made of the kept files or folders plus that folder. The versions in
        ``expire`` become unreadable with the same history entry."""
        if operation not in OPERATIONS:
            raise ValueError(f"unknown operation {operation!r}")
        parent, _ = self._find()
        snapshot_id = parent["snapshot_id"] + 1 if parent else 1
        paths: list[str] = []
        schema = None
        if append:
            if parent is None:
                raise ValueError("cannot append to a table without versions")
            paths = list(parent["paths"])
        if keep is not None:
            paths = list(keep)
            schema = keep_schema
        path = ""
        if df is not None:
            name = folder or f"v{snapshot_id}-{uuid.uuid4().hex[:12]}"
            path = f"{self.location}/data/{name}"
            rows = df.sortWithinPartitions(*sort_by) if sort_by else df
            rows.write.mode("errorifexists").options(**self.options).parquet(path)
            self._written.add(name)
            paths.append(path)
            schema = df.schema.json()
        if not paths:
            raise ValueError("a version needs at least one data location")
        made_current_at = dt.datetime.now(dt.timezone.utc)
        if parent:
            last = parent["made_current_at"].astimezone()
            made_current_at = max(made_current_at, last + dt.timedelta(microseconds=1))
        row = (snapshot_id, parent and parent["snapshot_id"], operation, made_current_at, path, paths, schema, list(expire))
        entry = self.spark.createDataFrame([row], HISTORY_SCHEMA)
        entry.coalesce(1).write.mode("append").options(**self.options).parquet(self.history_path)
        return snapshot_id

    def create_or_replace(self, df: DataFrame, sort_by: Sequence[str] = ()) -> int:
        """Make ``df`` the table's whole content and schema, as a new version.

        Rows are sorted by ``sort_by`` within each file, so that filters on these columns
        skip row groups. Files hold all columns, so each can be rewritten by itself.
        """
        return self._commit(df, "create_or_replace", sort_by=sort_by)

    def commit(self, df: DataFrame, operation: str = "merge") -> int:
        """Publish ``df`` as a new version recorded with ``operation``."""
        return self._commit(df, operation)

    def append(self, rows: DataFrame, operation: str = "merge") -> int:
        """A new version holding the current rows plus ``rows``, writing only ``rows``."""
        return self._commit(rows, operation, append=True)

    def rewrite(
        self,
        touched_rows: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        operation: str,
        folder: str | None = None,
        expire: Sequence[int] = (),
    ) -> int:
        """Copy-on-write change of the current version, file by file.

        ``touched_rows`` selects the rows that may change (it receives the current
        rows with their file in ``_file`` and must keep that column); only the files
        holding such rows are read, passed through ``transform`` (which may change or
        drop these rows only) and written again. The new version is the untouched files plus
        the rewritten ones, so a change costs the files it touches, not the table.
        """
        current = self.read()
        files = [unquote(f) for f in current.inputFiles()]
        if not files:
            return self._commit(transform(current), operation, folder=folder, expire=expire)
        marked = current.withColumn("_file", F.input_file_name())
        touched = sorted(
            {unquote(r["_file"]) for r in touched_rows(marked).select("_file").distinct().collect()}
        )
        kept = [f for f in files if f not in set(touched)]
        if not touched:
            return self._commit(None, operation, keep=kept, keep_schema=current.schema.json(), expire=expire)
        changed = transform(self._reader().schema(current.schema).parquet(*touched))
        return self._commit(changed.select(*current.columns), operation, keep=kept, folder=folder, expire=expire)

    def update(self, assignments: Mapping[str, str], where: str) -> int:
        """``UPDATE t SET col = expr, ... WHERE predicate`` as one new version.

        ``assignments`` and ``where`` are SQL text. Every expression sees the old row;
        a row whose predicate is NULL is left alone; results are cast back to the
        column's type. Assigning to an unknown column is an error. Only data files
        holding matching rows are rewritten (see :meth:`rewrite`).
        """
        apply_update(self.read().limit(0), assignments, where)
        predicate = F.coalesce(F.expr(where), F.lit(False))
        return self.rewrite(
            lambda rows: rows.where(predicate),
            lambda rows: apply_update(rows, assignments, where),
            "update",
        )

    def rollback(self, snapshot_id: int) -> int:
        """Make version ``snapshot_id`` current again as a new commit (no data is copied)."""
        target = self._entry(snapshot_id)
        return self._commit(None, "rollback", keep=target["paths"], keep_schema=target["schema"])

    # -- expiring ----------------------------------------------------------------
    def erase(self, keys: DataFrame, key: Column) -> int:
        """Remove the rows whose ``key`` is in the one-column table ``keys`` for good.

        Returns how many rows the current version lost. Earlier versions that hold such
        rows expire with the commit that removes them, so no readable version keeps a copy;
        versions without them stay. If no version holds such rows, nothing is committed.
        Each data file is searched once, however many versions share it.
        """
        keys = keys.toDF("_erased").where("_erased IS NOT NULL").distinct()

        def matching(rows: DataFrame, how: str) -> DataFrame:
            return rows.withColumn("_erased", key).join(keys, on="_erased", how=how).drop("_erased")

        holding, clean = [], set()
        for snapshot_id in self.readable_snapshot_ids():
            entry = self._entry(snapshot_id)
            unseen = [p for p in entry["paths"] if p not in clean]
            if unseen and not matching(self._files_of(entry, unseen), "left_semi").isEmpty():
                holding.append(snapshot_id)
            else:
                clean.update(unseen)
        if not holding:
            return 0
        erased = matching(self.read(), "left_semi").count()
        self.rewrite(lambda rows: matching(rows, "left_semi"), lambda rows: matching(rows, "left_anti"), "erase", expire=holding)
        self._delete_unneeded()
        return erased

    def compact(self, keep: int) -> int:
        """Commit the current rows in few large files and expire all but the newest ``keep``
        versions, the new one included. Spark sizes the files (``advisoryPartitionSizeInBytes``)."""
        if keep < 1:
            raise ValueError("at least the new version must be kept")
        readable = self.readable_snapshot_ids()
        expire = readable[: max(len(readable) + 1 - keep, 0)]
        snapshot_id = self._commit(self.read().hint("rebalance"), "compact", expire=expire)
        self._delete_unneeded()
        return snapshot_id

    def _files_of(self, entry: Row, paths: Sequence[str]) -> DataFrame:
        reader = self._reader()
        if entry["schema"]:
            reader = reader.schema(StructType.fromJson(json.loads(entry["schema"])))
        return reader.parquet(*paths)

    def _storage(self, path: str):
        """``path`` and its file system, as Hadoop objects."""
        jvm = self.spark.sparkContext._jvm
        conf = jvm.org.apache.hadoop.conf.Configuration(self.spark.sparkContext._jsc.hadoopConfiguration())
        for name, value in self.options.items():
            conf.set(name, str(value))
        place = jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(conf)

    def unneeded(self) -> list[str]:
        """Existing data folders and files that expired versions list and no readable one does."""
        rows = self.history().select("snapshot_id", "paths", "expired").collect()
        expired = {i for r in rows for i in r["expired"] or ()}
        needed: dict[str, set[str]] = {}
        listed = set()
        for row in rows:
            for path in row["paths"]:
                folder, _, file = path.rpartition("/data/")[2].partition("/")
                if row["snapshot_id"] in expired:
                    listed.add(folder)
                else:
                    needed.setdefault(folder, set()).add(file)
        out = []
        for folder in sorted(listed):
            files = needed.get(folder, set())
            place, storage = self._storage(f"{self.location}/data/{folder}")
            if "" in files or not storage.exists(place):
                continue
            if not files:
                out.append(f"{self.location}/data/{folder}")
                continue
            names = (status.getPath().getName() for status in storage.listStatus(place))
            out += [f"{self.location}/data/{folder}/{n}" for n in names if n not in files and not n.startswith(("_", "."))]
        return out

    def _delete_unneeded(self) -> None:
        """Delete unneeded data, but only what this object has written itself."""
        for path in self.unneeded():
            if path.removeprefix(f"{self.location}/data/").partition("/")[0] in self._written:
                place, storage = self._storage(path)
                storage.delete(place, True)


def apply_update(df: DataFrame, assignments: Mapping[str, str], where: str) -> DataFrame:
    """One projection that applies ``SET`` expressions to the rows matching ``where``."""
    columns = {c.lower(): c for c in df.columns}
    resolved = {}
    for name, expr in assignments.items():
        if name.lower() not in columns:
            raise ValueError(f"cannot assign to unknown column {name!r}")
        resolved[columns[name.lower()]] = expr
    if not resolved:
        raise ValueError("an update needs at least one assignment")
    predicate = F.expr(where)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = []
    for name in df.columns:
        if name in resolved:
            new_value = F.expr(resolved[name]).cast(types[name])
            out.append(F.when(predicate, new_value).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
