"""Keyed tables with upsert semantics on plain files (or an external keyed store).

A keyed table behaves like a table with a primary key: writing a row replaces the
row with the same key and leaves rows under other keys alone.  Files cannot be
updated in place, and Spark cannot overwrite a table it is reading in the same
job, so every write produces a new immutable *version* directory:

    <path>/version-00000001/   parquet files of a complete snapshot
    <path>/version-00000002/   ...

Each write attempt goes to a folder of its own (``version-<n>-<attempt>``) and
counts only once its write job has committed (the committer's ``_SUCCESS``
marker).  A job that dies mid-write leaves the previous version current and its
partial folder is simply ignored; nothing is ever overwritten.  A
retried write of the same version produces the same rows, so when two attempts
committed, either can be read.  This assumes one writer per table at a time.
Older versions stay readable for audits and time travel, unless ``keep`` limits
how many of its own versions a writer leaves behind.

With ``by_changes``, an upsert doesn't rewrite the table: its folder holds only the
new rows (``version-<n>-<attempt>-since-<n>``), and readers put them over the
version before.  Changes are folded together once the older ones are no more than
twice as large as the newer ones, so that a row is rewritten a few times at most
while the table grows, and readers meet few folders however many upserts there were.

For a keyed store with native upserts (for example a wide-column database through
its Spark connector), pass ``fmt`` and ``options``: reads become
``spark.read.format(fmt).options(...)`` and upserts ``mode("append")`` writes,
which such stores apply as replace-by-key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.operators.latest import latest_per_key

_VERSION_PREFIX = "version-"
_SINCE = "-since-"


def _first_change(path: str) -> int:
    """The first version whose changes a version folder holds; 0 for a complete snapshot."""
    return int(path.rpartition("/")[2].partition(_SINCE)[2] or 0)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote earlier in this run."""
    fs, folder = filesystem(spark, path)
    fs.delete(folder, True)


class KeyedTable:
    """A table with a key: read, replace rows by key, or replace everything.

    ``path`` is the table folder (Parquet) or ``None`` for an external store
    addressed by ``fmt`` and ``options``; ``schema`` declares the column types
    every version is written and read with.  With ``keep``, only the last ``keep``
    versions written through this object stay; those of other writers or earlier
    runs are never touched.  ``by_changes`` makes the cost of an upsert follow the
    number of new rows; it can't be combined with ``keep``.
    """

    def __init__(self, spark: SparkSession, path: str | None, key: Sequence[str],
                 schema: T.StructType | None = None, fmt: str = "parquet",
                 options: dict[str, str] | None = None, keep: int | None = None, by_changes: bool = False):
        if keep and by_changes:
            raise ValueError("changes need the versions before them: leave out keep or by_changes")
        self.spark = spark
        self.path = path.rstrip("/") if path else path
        self.key = list(key)
        self.schema = schema
        self.fmt = fmt
        self.options = dict(options or {})
        self.keep = keep
        self.by_changes = by_changes
        self._version: int | None = None
        self._written: dict[int, list[str]] = {}

    @property
    def external(self) -> bool:
        return self.fmt != "parquet"

    # --- versions -----------------------------------------------------------------

    def _new_attempt_path(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:08d}-{uuid.uuid4().hex[:8]}"

    def _layers(self, version: int) -> list[tuple[str, int]]:
        """Folders that make up ``version``, newest first, each with the first version whose changes it holds.

        The last one is a complete snapshot (0).
        """
        if version in self._written:  # no need to list the folder
            return [(self._written[version][-1], 0)]
        committed, layers = self._committed(), []
        while not layers or layers[-1][1]:
            path = committed[version]
            since = _first_change(path)
            layers.append((path, since))
            version = max([v for v in committed if v < since], default=0)
        return layers

    def current_version(self) -> int:
        """Number of the last committed version; 0 when the table has none.

        Found by listing the table folder once and then tracked by this object's
        own commits (one writer per table); :meth:`refresh` forgets it.
        """
        if self._version is None:
            self._version = self._logged_version()
        return self._version

    def refresh(self) -> None:
        self._version = None

    def _logged_version(self) -> int:
        return max(self.committed_versions(), default=0)

    def _committed(self) -> dict[int, str]:
        """Committed version number -> its folder (one directory listing, no Spark job)."""
        fs, root = filesystem(self.spark, self.path)
        if not fs.exists(root):
            return {}
        found: dict[int, str] = {}
        for status in sorted(fs.listStatus(root), key=lambda st: st.getPath().getName()):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_VERSION_PREFIX):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    number = int(name[len(_VERSION_PREFIX):].split("-")[0])
                    path = status.getPath().toString()
                    if number not in found or _first_change(path) < _first_change(found[number]):
                        found[number] = path
        return found

    def committed_versions(self) -> list[int]:
        """All committed version numbers, ascending."""
        return sorted(self._committed())

    def latest_version_up_to(self, limit: int) -> int:
        """The newest committed version not above ``limit`` (0 when none)."""
        return max([v for v in self.committed_versions() if v <= limit], default=0)

    def exists(self) -> bool:
        if self.external:
            return True
        return self.current_version() > 0

    def read_version(self, version: int) -> DataFrame:
        if version <= 0:
            if self.schema is None:
                raise ValueError(f"table {self.path} has no committed version")
            return self.spark.createDataFrame([], self.schema)
        return self._combined([path for path, _ in self._layers(version)])

    def _combined(self, paths: Sequence[str]) -> DataFrame:
        """Rows of the folders ``paths``, newest first; of each key the newest folder's rows count."""
        reader = self.spark.read
        if self.schema is not None:
            # Declared tables are read with their schema: no footer sampling per read.
            reader = reader.schema(self.schema)
        rows = reader.parquet(paths[-1])
        for path in reversed(paths[:-1]):
            rows = self.merged(reader.parquet(path), rows)
        return rows

    def read_changed(self, version: int, changes: Sequence[int]) -> DataFrame:
        """Rows of ``version`` with those of later versions, which hold changed rows only, put over them by key.

        One scan reads all changes, so the plan stays small however many there are.
        """
        if not changes:
            return self.read_version(version)
        folders = self._committed()
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        rows = reader.parquet(*[folders[v] for v in changes])
        number = F.regexp_extract("_metadata.file_path", rf"/{_VERSION_PREFIX}(\d+)-[^/]*/[^/]*$", 1)
        return self.merged(latest_per_key(rows.select("*", number.alias("_number")), self.key, ["_number"]), self.read_version(version))

    def read(self) -> DataFrame:
        """The current contents (an empty frame of the declared schema if none)."""
        if self.external:
            return self.spark.read.format(self.fmt).options(**self.options).load()
        return self.read_version(self.current_version())

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a complete new version and commit it; returns the version."""
        if self.external:
            df.write.format(self.fmt).options(**self.options).mode("append").save()
            return 0
        if version is None:
            version = self.current_version() + 1
        path = self._write(df, version)
        self._version = max(version, self._version or 0)
        self._written.setdefault(version, []).append(path)
        while self.keep and len(self._written) > self.keep:
            for old in self._written.pop(min(self._written)):
                remove_folder(self.spark, old)
        return version

    def _write(self, df: DataFrame, version: int, since: int = 0) -> str:
        """Write complete contents, or changes from version ``since`` on, as an attempt at ``version``."""
        if self.schema is not None:
            df = df.selectExpr(*[f"cast(`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`" for f in self.schema.fields])
        path = self._new_attempt_path(version) + (f"{_SINCE}{since:08d}" if since else "")
        df.write.parquet(path)
        return path

    # --- keyed writes -------------------------------------------------------------

    def create_if_absent(self) -> None:
        """Commit an empty first version unless the table already has one.

        Writes create a missing table on their own; this is for callers that need
        the empty table to exist before anything is written.
        """
        if not self.external and self.current_version() == 0:
            if self.schema is None:
                raise ValueError("a schema is needed to create a table")
            self.commit(self.spark.createDataFrame([], self.schema))

    def merged(self, new_rows: DataFrame, base: DataFrame | None = None) -> DataFrame:
        """Rows of ``base`` (default: current) whose key has no new row, plus all new rows.

        The anti-join shuffles both sides on the key; adaptive execution turns it into
        a broadcast join at run time when the new rows turn out small.
        """
        old = self.read() if base is None else base
        # An anti-join never multiplies rows, so the new keys need no de-duplication.
        kept = old.join(new_rows.select(*self.key), on=self.key, how="left_anti")
        return kept.unionByName(new_rows.select(*old.columns))

    def upsert(self, new_rows: DataFrame, version: int | None = None) -> int:
        """Replace rows by key with ``new_rows`` (one row per key); keep all others."""
        if self.external:
            return self.commit(new_rows)
        if version is None:
            if self.current_version() == 0:
                return self.commit(new_rows)
            if self.by_changes:
                return self._commit_changes(new_rows)
            return self.commit(self.merged(new_rows))
        return self.commit(self.merged(new_rows, self.read_version(version - 1)), version)

    def _commit_changes(self, new_rows: DataFrame) -> int:
        """Write only ``new_rows``, then fold them with older changes that aren't much larger."""
        version = self.current_version() + 1
        self._write(new_rows, version, since=version)
        self._version = version
        layers, folded, size = self._layers(version), 0, 0
        for path, _ in layers:
            fs, folder = filesystem(self.spark, path)
            layer = fs.getContentSummary(folder).getLength()
            if folded and layer > 2 * size:
                break
            folded, size = folded + 1, size + layer
        if folded > 1:
            # Another attempt at the same version: both give readers the same rows.
            self._write(self._combined([path for path, _ in layers[:folded]]), version, since=layers[folded - 1][1])
        return version

    def overwrite(self, rows: DataFrame) -> int:
        """Replace the whole contents with ``rows`` (a clean snapshot)."""
        if self.external:
            (rows.write.format(self.fmt).options(**self.options)
             .option("confirm.truncate", "true").mode("overwrite").save())
            return 0
        return self.commit(rows)
