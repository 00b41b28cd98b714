"""Tag-and-union of several frames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(frames: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Bag union by column name, each row tagged with the name of its input."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("nothing to union")
    return out
