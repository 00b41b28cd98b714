"""File manifests (size and SHA-256 of every file under a folder) and their comparison.

Listing uses the Hadoop file system of the path, for local paths the one that
shows checksum files too, so hidden names (``_SUCCESS``, ``.crc`` files) and empty
files are included, which a ``binaryFile`` scan would skip.  Hashing is spread over tasks, one file per row, streaming each
file in chunks; only the file list (metadata) passes through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "file_name string, size_bytes bigint, sha256 string"
CHUNK = 8 << 20


def list_files(spark: SparkSession, directory: str) -> list[tuple[str, str, int]]:
    """(relative name, full path, size) of every file under ``directory``, recursively."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(directory)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = root.getFileSystem(conf)
    if fs.getUri().getScheme() == "file":
        fs = jvm.org.apache.hadoop.fs.FileSystem.getLocal(conf).getRawFileSystem()
    if not fs.exists(root):
        return []
    base = fs.makeQualified(root).toString().rstrip("/")
    out = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        full = status.getPath().toString()
        out.append((full[len(base) + 1:], full, int(status.getLen())))
    return sorted(out)


def _open(path: str):
    if path.startswith("file:"):
        return open("/" + path[5:].lstrip("/"), "rb")
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(quote(path, safe=":/@"))
    return fs.open_input_stream(inner)


def _hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        digests = []
        for path in batch["path"]:
            h = hashlib.sha256()
            with _open(path) as f:
                while True:
                    chunk = f.read(CHUNK)
                    if not chunk:
                        break
                    h.update(chunk)
            digests.append(h.hexdigest())
        yield pd.DataFrame({"file_name": batch["file_name"], "size_bytes": batch["size_bytes"],
                            "sha256": digests})


def file_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """One row per file: file_name (relative), size_bytes, sha256 (lower-case hex)."""
    files = list_files(spark, directory)
    listing = spark.createDataFrame(files, "file_name string, path string, size_bytes bigint")
    parts = max(1, min(len(files), spark.sparkContext.defaultParallelism))
    return listing.repartition(parts).mapInPandas(_hash_files, MANIFEST_SCHEMA)


def compare_manifests(before: DataFrame, after: DataFrame) -> DataFrame:
    """UNCHANGED, ADDED, REMOVED or CHANGED per file; values after the run, or before for removed."""
    b = before.select("file_name", F.col("size_bytes").alias("_bs"), F.col("sha256").alias("_bh"))
    a = after.select("file_name", F.col("size_bytes").alias("_as"), F.col("sha256").alias("_ah"))
    j = b.join(a, "file_name", "full")
    change = (F.when(F.col("_bh").isNull(), "ADDED").when(F.col("_ah").isNull(), "REMOVED")
              .when((F.col("_bs") != F.col("_as")) | (F.col("_bh") != F.col("_ah")), "CHANGED")
              .otherwise("UNCHANGED"))
    return j.select("file_name", F.coalesce("_as", "_bs").alias("size_bytes"),
                    F.coalesce("_ah", "_bh").alias("sha256"), change.alias("change"))
