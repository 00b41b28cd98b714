"""Frame helpers: bag union of many frames and one-row frames put side by side."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name of one or more frames."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames into one row, without a join.

    Each frame is widened to the common columns with NULLs, the rows are
    unioned and folded by a global aggregate that keeps the non-NULL value.
    """
    fields = []
    seen = set()
    for frame in frames:
        for f in frame.schema.fields:
            if f.name in seen:
                raise ValueError(f"column {f.name!r} appears in more than one frame")
            seen.add(f.name)
            fields.append(f)
    widened = []
    for frame in frames:
        own = set(frame.columns)
        widened.append(frame.select(*[F.col(f.name) if f.name in own
                                      else F.lit(None).cast(f.dataType).alias(f.name)
                                      for f in fields]))
    return union_all(widened).agg(*[F.first(f.name, ignorenulls=True).alias(f.name)
                                    for f in fields])
