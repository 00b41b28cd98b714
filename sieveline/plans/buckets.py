"""Gold facts and the user aggregate in buckets by user, so that new baskets rewrite few files.

All rows of a user lie in the same bucket of all three tables.  A bucket is a folder whose name tells how many
there are, such as ``bucket_of_64=7``; the run log lists the folders that make up each table of a run.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.plans.star import FACT_ORDER_ITEMS, FACT_ORDERS, USER_BEHAVIOR
from sieveline.sources.store import LayerStore, subfolders

BUCKETED = (FACT_ORDER_ITEMS, FACT_ORDERS, USER_BEHAVIOR)
_FOLDER = re.compile(r"/bucket_of_(\d+)=(\d+)$")


def bucket_column(buckets: int) -> str:
    return f"bucket_of_{buckets}"


def bucket_of(user_id: str | Column, buckets: int) -> Column:
    """The bucket of a user, whatever integer type the id has."""
    user = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.pmod(F.xxhash64(user.cast("bigint")), F.lit(buckets)).cast("int")


def in_buckets(frame: DataFrame, buckets: int) -> DataFrame:
    """The frame with its bucket column, dealt out for writing: few files per bucket, large buckets split."""
    name = bucket_column(buckets)
    return frame.withColumn(name, bucket_of("user_id", buckets)).hint("rebalance", name)


def bucket_folders(store: LayerStore, run_id: str, buckets: int) -> dict[str, list[str]]:
    """Folders of the buckets that a gold run wrote itself, by table."""
    return {t: subfolders(store.spark, store.path("gold", run_id, t), f"{bucket_column(buckets)}=*") for t in BUCKETED}


def number_of_buckets(parts: Mapping[str, list[str]]) -> int:
    """How many buckets the tables of a run have; 0 if they are stored whole."""
    found = [_FOLDER.search(folder) for folders in parts.values() for folder in folders]
    return max((int(match[1]) for match in found if match), default=0)


def divide(folders: Collection[str], buckets: Collection[int]) -> tuple[list[str], list[str]]:
    """The folders of the given buckets, and the others."""
    inside = [f for f in folders if (match := _FOLDER.search(f)) and int(match[2]) in buckets]
    return inside, [f for f in folders if f not in set(inside)]


def read_buckets(store: LayerStore, run_id: str, buckets: Collection[int]) -> dict[str, DataFrame]:
    """The rows of the bucketed tables that lie in the given buckets; no file of another bucket is read."""
    frames = {}
    for table, folders in store.parts("gold", run_id).items():
        if table in BUCKETED:
            inside, _ = divide(folders, buckets)
            frames[table] = store.spark.read.format(store.fmt).load(inside or folders[:1])
            if not inside:
                frames[table] = frames[table].where(F.lit(False))
    return frames


def users_by_bucket(store: LayerStore, run_id: str) -> DataFrame:
    """Each user's bucket, orders and items in a gold run, and whether that run wrote the bucket (``rewritten``)."""
    folders = store.parts("gold", run_id)[FACT_ORDERS]
    buckets = number_of_buckets({FACT_ORDERS: folders})
    own = [int(_FOLDER.search(f)[2]) for f in folders if f.startswith(store.path("gold", run_id, FACT_ORDERS))]
    return store.read("gold", FACT_ORDERS, run_id).groupBy("user_id").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("item_count"), F.lit(0)).alias("total_items")) \
        .withColumn("bucket", bucket_of("user_id", buckets)).withColumn("rewritten", F.col("bucket").isin(own))
