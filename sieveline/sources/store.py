"""Run-directory table storage: every run writes new directories, readers pin a run.

Layout: ``<root>/<layer>/<run_id>/<table>`` holds one table of one run, written
with ``errorifexists`` so nothing is ever overwritten in place, and
``<root>/_runs`` is an append-only log of finished runs.  A run becomes
visible only when its SUCCESS row, which names its tables, is appended after all of
them are written, so a failed, stopped or refused run leaves the previous tables
readable and whole.  Readers name a run id, or take the latest successful
run that wrote the table, so replacing one table hides no other.  A run may keep parts of
earlier runs: its row then lists the folders that make up such a table.  The format is
a parameter; Parquet is the default.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
FAILED = "FAILED"
RUN_LOG = "_runs"
RUN_LOG_SCHEMA = ("layer string, run_id string, status string, finished_at timestamp, "
                  "detail string, tables array<string>, parts map<string, array<string>>")
LAYERS = ("bronze", "silver", "gold", "quarantine")


class OverlappingFolders(ValueError):
    """Two folders of a run are equal or one lies inside the other."""


def new_run_id() -> str:
    """A fresh run identifier."""
    return uuid.uuid4().hex


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and lineage cuts: the session's ``spark.checkpoint.dir``.

    Only on a local master with no such setting is a private folder created
    (and registered as the checkpoint folder); a cluster without the setting
    is refused, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stages")
    folder = tempfile.mkdtemp(prefix="sieveline-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the work root."""
    return f"{work_root(spark)}/{purpose}/{new_run_id()}"


def stored(spark: SparkSession, purpose: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a frame to a fresh folder and reads it back.

    What several jobs use is then computed once and survives lost executors.
    """
    def keep(frame: DataFrame) -> DataFrame:
        path = scratch_dir(spark, purpose)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    return keep


def require_apart(spark: SparkSession, folders: Mapping[str, str]) -> None:
    """Raise ``OverlappingFolders`` if any two folders are equal or nested.

    '.', '..' and trailing slashes are resolved first; nothing is read or written.
    """
    resolved = {name: _resolved(spark, path) for name, path in folders.items()}
    for (one, a), (other, b) in itertools.combinations(resolved.items(), 2):
        if f"{a}/".startswith(f"{b}/") or f"{b}/".startswith(f"{a}/"):
            raise OverlappingFolders(f"{one} ({a}) and {other} ({b}) overlap")


def _resolved(spark: SparkSession, path: str) -> str:
    """The path with its file system's name in front and without '.', '..' or a last slash."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    full = fs.makeQualified(hpath).toUri()
    return f"{full.getScheme()}://{full.getAuthority() or ''}{posixpath.normpath(full.getPath())}".rstrip("/")


@dataclass
class WriteOutcome:
    table: str
    path: str
    rows: int


class LayerStore:
    """Tables of one storage root, by layer, run and table name.

    ``folders`` may place layers elsewhere than in ``<root>/<layer>``; the run log stays in the root.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 folders: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.folders = dict(folders or {})
        self._entries: dict[tuple[str, str], Row] = {}  # finished runs, whose rows never change

    def folder(self, layer: str) -> str:
        """Folder of all runs of a layer."""
        return self.folders.get(layer, f"{self.root}/{layer}").rstrip("/")

    def path(self, layer: str, run_id: str, table: str) -> str:
        """Folder of one table of one run."""
        return f"{self.folder(layer)}/{run_id}/{table}"

    def write(self, frame: DataFrame, layer: str, run_id: str, table: str,
              partition_by: Sequence[str] = ()) -> WriteOutcome:
        """Write one table of one run; the row count is observed during the write itself."""
        dest = self.path(layer, run_id, table)
        return write_table(frame, dest, table, self.fmt, partition_by)

    def read(self, layer: str, table: str, run_id: str | None = None) -> DataFrame:
        """One table of a pinned run, or of the latest successful run that wrote it."""
        run = run_id or self.latest_run(layer, [table])
        if run is None:
            raise FileNotFoundError(f"no successful run wrote {table!r} in layer {layer!r}")
        return self.spark.read.format(self.fmt).load(self.parts(layer, run).get(table) or self.path(layer, run, table))

    def parts(self, layer: str, run_id: str) -> dict[str, list[str]]:
        """The folders that make up each table of a run which does not lie whole in the run's own folder."""
        entry = self._entry(layer, run_id)
        return dict(entry["parts"] or {}) if entry else {}

    def tables(self, layer: str, run_id: str) -> list[str]:
        """Names of the tables that a finished run wrote."""
        entry = self._entry(layer, run_id)
        return list(entry["tables"] or []) if entry else []

    def _entry(self, layer: str, run_id: str) -> Row | None:
        if (layer, run_id) not in self._entries:
            rows = self.runs().where((F.col("layer") == layer) & (F.col("run_id") == run_id) & (F.col("status") == SUCCESS)) \
                .limit(1).collect()
            if not rows:
                return None
            self._entries[layer, run_id] = rows[0]
        return self._entries[layer, run_id]

    def record_run(self, layer: str, run_id: str, status: str, detail: str = "",
                   tables: Sequence[str] = (), parts: Mapping[str, Sequence[str]] | None = None) -> None:
        """Append one row to the run log; SUCCESS makes the ``tables`` of the run the latest.

        ``parts`` lists the folders of tables that are made of parts, of this run or earlier ones.
        """
        row = [(layer, run_id, status, _dt.datetime.now(_dt.timezone.utc), detail, list(tables),
                {t: list(folders) for t, folders in (parts or {}).items()})]
        self.spark.createDataFrame(row, RUN_LOG_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(f"{self.root}/{RUN_LOG}")

    def runs(self) -> DataFrame:
        """The run log (empty when no run finished yet)."""
        log = f"{self.root}/{RUN_LOG}"
        if not _exists(self.spark, log):
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(log)

    def latest_run(self, layer: str, tables: Sequence[str] = ()) -> str | None:
        """Run id of a layer's last successful run that wrote all ``tables`` (reads the run log only)."""
        wrote = F.lit(True)
        for table in tables:
            wrote = wrote & F.array_contains("tables", table)
        top = self.runs().where((F.col("layer") == layer) & (F.col("status") == SUCCESS) & wrote) \
            .orderBy(F.col("finished_at").desc(), F.col("run_id").desc()).limit(1).collect()
        if not top:
            return None
        self._entries[layer, top[0]["run_id"]] = top[0]
        return top[0]["run_id"]


def read_layer(store: LayerStore, layer: str, tables: Sequence[str],
               run_id: str | None = None) -> dict[str, DataFrame]:
    """All tables of one run of a layer (unless pinned, the latest successful run that wrote them all).

    The run is resolved once, so every table comes from the same run.
    """
    run = run_id or store.latest_run(layer, tables)
    if run is None:
        raise FileNotFoundError(f"no successful run wrote {list(tables)} in layer {layer!r}")
    return {t: store.read(layer, t, run) for t in tables}


def write_table(frame: DataFrame, dest: str, table: str, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> WriteOutcome:
    """Write a new table directory (never over an existing one), counting rows as it writes."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    frame.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt) \
        .partitionBy(*partition_by).mode("errorifexists").save(dest)
    return WriteOutcome(table, dest, int(obs.get.get("rows", 0)))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Full paths of the folders in ``path`` whose name matches a glob pattern; none if it is missing."""
    glob = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{pattern}")
    found = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(glob) or []
    return [f"{path}/{status.getPath().getName()}" for status in found]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system the path names (local, HDFS, object store)."""
    return _exists(spark, path)


COMPLETED = "COMPLETED"
UNKNOWN = "UNKNOWN"
NOT_ATTEMPTED = "NOT_ATTEMPTED"


def publish_layer(spark: SparkSession,
                  outputs: Sequence[tuple[str, DataFrame, str]],
                  fmt: str = "parquet", partition_by: Mapping[str, Sequence[str]] | None = None
                  ) -> tuple[DataFrame, list[WriteOutcome], Exception | None]:
    """Write tables in order and stop at the first failure.

    Returns a report (position, table_name, state, recovery_required), the
    outcomes of completed writes and the error that stopped the layer, if any.
    The failed table's destination may or may not hold new data: UNKNOWN.
    """
    states: list[tuple[int, str, str]] = []
    done: list[WriteOutcome] = []
    error: Exception | None = None
    for position, (table, frame, dest) in enumerate(outputs, start=1):
        if error is not None:
            states.append((position, table, NOT_ATTEMPTED))
            continue
        try:
            done.append(write_table(frame, dest, table, fmt, (partition_by or {}).get(table, ())))
            states.append((position, table, COMPLETED))
        except Exception as exc:  # any write failure stops the layer
            error = exc
            states.append((position, table, UNKNOWN))
    recovery = error is not None
    report = spark.createDataFrame(
        [(p, t, s, recovery) for p, t, s in states],
        "position int, table_name string, state string, recovery_required boolean")
    return report, done, error
