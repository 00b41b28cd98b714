"""The order in which users take up products, mined by growing frequent sequences at their end."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveline.operators.frames import union_all

CELLS = 4_000_000  # users times products that a task looks at in one go


def purchase_sequences(items: DataFrame, share: float = 0.01, least_users: int = 5) -> DataFrame:
    """``sequence`` (two or more product ids), ``users`` and ``support`` of all that enough users follow.

    A user follows a sequence if the first purchase of each product is in a later order than that of the one before.
    ``items`` are rows of the item fact.  What is stored is one row per user with the first purchases.  Each step reads
    these rows, follows the frequent sequences of the step before through them and passes on counts only; the
    driver holds the frequent sequences of one length, whose number does not grow with the users.
    """
    firsts = items.groupBy("user_id", "product_id").agg(F.min("order_number").alias("at")).checkpoint()
    everyone = firsts.select("user_id").distinct().count()

    def enough(users: str) -> str:
        # Enough is at least the share exactly: 1% of 250 users are 3.
        return f"{users} >= {least_users} AND {users} >= {share * everyone - 1e-9!r}D"

    often = firsts.groupBy("product_id").agg(F.count("*").alias("users")).where(enough("users")).select("product_id")
    baskets = firsts.where("user_id IS NOT NULL AND at IS NOT NULL").join(often, "product_id", "left_semi") \
        .groupBy("user_id").agg(F.collect_list(F.struct("product_id", F.col("at").cast("long").alias("at"))).alias("firsts")) \
        .select("firsts").checkpoint()
    frequent = sorted((r[0],) for r in often.where("product_id IS NOT NULL").collect())
    products = np.array([p for p, in frequent], dtype="int64")
    found = []
    while frequent:
        counts = baskets.mapInArrow(_followers(frequent, products), "sequence array<bigint>, users bigint") \
            .groupBy("sequence").agg(F.sum("users").alias("users")).where(enough("users")).checkpoint()
        found.append(counts)
        frequent = [tuple(r[0]) for r in counts.select("sequence").collect()]
    if not found:
        return items.sparkSession.createDataFrame([], "sequence array<bigint>, users bigint, support double")
    return union_all(found).withColumn("support", F.col("users") / everyone)


def _followers(frequent: Sequence[tuple[int, ...]], products: np.ndarray
               ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the users of a task who follow a ``frequent`` sequence, all of one length, and then one product more.

    Only products are tried that follow the sequence without its first product in another frequent one.
    """
    length = len(frequent[0])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = {int(p): i for i, p in enumerate(products)}
        after: dict[tuple[int, ...], list[int]] = {}
        for sequence in frequent:
            for i, product in enumerate(sequence):
                after.setdefault(sequence[:i], []).append(product)
        after = {start: sorted(set(ends)) for start, ends in after.items()}
        columns = {start: np.array([column[p] for p in ends]) for start, ends in after.items()}
        totals: dict[tuple[int, ...], np.ndarray] = {}
        never = np.iinfo("int64").min

        def follow(sequence: tuple[int, ...], at: np.ndarray, users: np.ndarray, came: np.ndarray) -> None:
            if len(sequence) == length:
                if sequence[1:] in columns:
                    later = (at[np.ix_(users, columns[sequence[1:]])] > came[:, None]).sum(axis=0)
                    totals[sequence] = totals.get(sequence, 0) + later
                return
            for product in after[sequence]:
                then = at[users, column[product]]
                on = then > came
                if on.any():
                    follow((*sequence, product), at, users[on], then[on])

        for batch in batches:
            size = max(1, CELLS // len(products))
            for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
                lists = part.column(0)
                rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                firsts = lists.flatten()
                at = np.full((len(lists), len(products)), never)
                at[rows, np.searchsorted(products, firsts.field("product_id").to_numpy())] = firsts.field("at").to_numpy()
                follow((), at, np.arange(len(lists)), np.full(len(lists), never))
        grown, counts = [], []
        for sequence, users in totals.items():
            some = np.flatnonzero(users)
            ends = products[columns[sequence[1:]][some]]
            grown.append(np.column_stack([np.broadcast_to(sequence, (len(ends), length)), ends]))
            counts.append(users[some])
        if grown:
            longer = np.concatenate(grown).astype("int64")
            starts = np.arange(0, longer.size + 1, length + 1, dtype="int32")
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(starts, longer.ravel()),
                                              pa.array(np.concatenate(counts).astype("int64"))], ["sequence", "users"])

    return count
