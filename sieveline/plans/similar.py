"""Products whose names share most of their words: double entries and pack variants of the catalog.

Names with the same words are one set of words.  Two sets that share four fifths of the larger one's words also share
one of the few rarest words of each, so only sets that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = (4, 5)  # words that both names have, of those of the longer name


def similar_products(products: DataFrame) -> DataFrame:
    """All pairs of products whose names share at least four fifths of their words, the smaller id first.

    Words are in lower case and lie between Unicode white space; each counts once.  Names without words are in no pair.
    """
    some, of = SHARE
    words = F.array_distinct(F.array_remove(F.split(F.lower("product_name"), r"(?U)\s+"), ""))
    named = products.select("product_id", F.sort_array(words).alias("words")).where(F.size("words") > 0) \
        .withColumn("name", F.sha2(F.array_join("words", " "), 256)).checkpoint()
    sets = named.groupBy("name").agg(F.first("words").alias("words"))
    each = sets.select("name", F.size("words").alias("size"), F.explode("words").alias("word"))
    common = each.groupBy("word").agg(F.count("*").alias("sets"))
    # Of n words ceil(0.8 n) are shared at least, so one of the n - ceil(0.8 n) + 1 rarest is.
    rare = each.join(common, "word").groupBy("name", "size").agg(F.sort_array(F.collect_list(F.struct("sets", "word"))).alias("ordered"))
    few = F.col("size") - F.ceil(F.col("size") * some / of).cast("int") + 1
    keys = rare.select("name", "size", F.explode(F.slice("ordered", F.lit(1), few)["word"]).alias("word"))
    other = keys.select("word", F.col("name").alias("other"), F.col("size").alias("other_size"))
    near = (F.col("name") < F.col("other")) & (F.least("size", "other_size") * of >= F.greatest("size", "other_size") * some)
    met = keys.join(other, "word").where(near).select("name", "other").distinct()
    texts = sets.select(F.col("name").alias("other"), F.col("words").alias("other_words"))
    longer = F.greatest(F.size("words"), F.size("other_words"))
    pairs = met.join(sets, "name").join(texts, "other") \
        .select("name", "other", F.size(F.array_intersect("words", "other_words")).alias("shared_words"), longer.alias("longer")) \
        .where(F.col("shared_words") * of >= F.col("longer") * some)
    size = F.size("words")
    pairs = pairs.unionByName(sets.select("name", F.col("name").alias("other"), size.alias("shared_words"), size.alias("longer")))
    one, two = named.select("name", F.col("product_id").alias("a")), named.select(F.col("name").alias("other"), F.col("product_id").alias("b"))
    return pairs.join(one, "name").join(two, "other").where((F.col("name") != F.col("other")) | (F.col("a") < F.col("b"))) \
        .select(F.least("a", "b").alias("product_id"), F.greatest("a", "b").alias("other_product_id"), "shared_words",
                (F.col("shared_words") / F.col("longer")).alias("similarity"))
