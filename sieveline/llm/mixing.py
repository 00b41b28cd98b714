"""Mix sources to target weights with whole copies of documents.

Every document of a source starts with the same expected number of copies.
Its fraction is settled by pivotal rounding: two documents trade words at random,
so that their sum stays, until one of them has a whole number of copies.  Documents
settle in small groups, and what each group leaves open meets in the next level
of a reduction tree, until one document per source is open; that one is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
GROUP = 32  # documents that settle together


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` per source of ``sizes`` (source, size).

    Sources in code point order, NULL last, take the ``weights`` in turn and share
    ``total_share`` of all words by them; none gets more than ``most`` times its own, and what that
    leaves over is shared again by weight.  One row per source passes through one task.
    """
    order = Window.orderBy(F.isnull("source"), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")) \
        .withColumn("weight", weight)
    # Sources fill up in the order of their room per weight.  ``level`` is what a weight of 1 gets if
    # all before a source are full; the first source that this does not fill sets it for the rest.
    room = F.col("source_size") * most
    full_first = Window.orderBy(room / F.col("weight"), F.isnull("source"), "source")
    whole = Window.partitionBy()
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(whole) * total_share - F.coalesce(F.sum(room).over(before), F.lit(0.0))) \
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = sources.withColumn("level", level) \
        .withColumn("open_level", F.max(F.when(F.col("level") * F.col("weight") <= room, F.col("level"))).over(whole))
    return levelled.select("source", "source_size", "documents",
                           F.least(room, F.coalesce(F.col("open_level") * F.col("weight"), room)).alias("target"))


def _chance(seed: int, *of: Column) -> Column:
    """A number from 0 to 1 that is the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*of, F.lit(seed)), 11) / float(1 << 53)


def _settle(members: Column, seed: int) -> Column:
    """Pivotal rounding of an array of (id, size, part): all members, the last one perhaps still open.

    ``part`` times ``size`` is a member's mass of words.  Of the open member and the next, one takes as
    much from the other as it can, with chances that keep both expectations.
    """
    def made(one: Column, part: Column) -> Column:
        return F.struct(one["id"].alias("id"), one["size"].alias("size"), part.alias("part"))

    def step(state: Column, new: Column) -> Column:
        old = state["open"]
        up = F.least(old["size"] - old["mass"], new["size"] * new["part"])  # old takes from new
        down = F.least(old["mass"], new["size"] * (1 - new["part"]))  # new takes from old
        takes = _chance(seed, old["id"], new["id"]) * (up + down) < down
        moved = F.when(takes, up).otherwise(-down)
        old_mass, new_mass = old["mass"] + moved, new["size"] * new["part"] - moved
        # The trade ends when a member is at an end of its range: that one is settled exactly.
        old_ends = F.when(takes, up == old["size"] - old["mass"]).otherwise(down == old["mass"])
        old_whole = F.when(takes, 1.0).otherwise(0.0)
        settled = F.when(old_ends, made(old, old_whole)).otherwise(made(new, 1 - old_whole))
        kept = F.when(old_ends, F.struct(new["id"].alias("id"), new["size"].alias("size"), new_mass.alias("mass"))) \
            .otherwise(F.struct(old["id"].alias("id"), old["size"].alias("size"), old_mass.alias("mass")))
        return F.struct(F.concat(state["done"], F.array(settled)).alias("done"), kept.alias("open"))

    first = members[0]
    start = F.struct(F.slice(members, 1, 0).alias("done"), F.struct(
        first["id"].alias("id"), first["size"].alias("size"), (first["size"] * first["part"]).alias("mass")).alias("open"))
    return F.aggregate(F.slice(members, 2, F.size(members)), start, step,
                       lambda s: F.concat(s["done"], F.array(made(s["open"], s["open"]["mass"] / s["open"]["size"]))))


def mix(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` (a double) and ``source`` of every document.

    ``copies`` is whole except for at most one document per source, of which the mix takes
    a part, so that each source's words meet its target.  Documents without words get 0 copies.  Chances
    come from hashes of the ids, so a rerun gives the same mix.  Rows that repeat an id, size and source
    settle as one document with the words of all, and each gets its copies.
    """
    sized = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                        word_count(F.col(text_column)).alias("size")).checkpoint()
    targets = source_targets(sized, weights, total_share, most).checkpoint()
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = F.expr("sized.source <=> targets.source")
    placed = sized.alias("sized").join(targets.alias("targets"), same) \
        .select("doc_id", "sized.source", "size", "source_size", "target", "documents", expected.alias("expected")) \
        .withColumn("least", F.floor("expected")).withColumn("part", F.col("expected") - F.col("least"))
    placed = placed.withColumn("key", F.xxhash64("doc_id", "size", "source"))
    open_ = placed.where("part > 0").groupBy("source", "documents", "key", "part") \
        .agg(F.sum("size").cast("double").alias("size")) \
        .select("source", "documents", F.struct(F.col("key").alias("id"), "size", "part").alias("member"))
    rounded = _reduce(open_, int(targets.agg(F.coalesce(F.max("documents"), F.lit(0))).first()[0]), seed)
    return placed.join(rounded, F.col("key") == F.col("id"), "left") \
        .select("doc_id", "size", "source_size", "target",
                (F.col("least") + F.coalesce("settled", F.lit(0.0))).alias("copies"), "source")


def _reduce(members: DataFrame, largest: int, seed: int) -> DataFrame:
    """``id`` and settled part of all members: groups settle, and their open members meet again.

    A source with n documents takes about log(n) / log(GROUP) levels, however large its share.
    """
    done = None
    level = 0
    while True:
        level += 1
        last = largest <= GROUP
        groups = F.lit(1) if last else F.greatest(F.ceil(F.col("documents") / GROUP), F.lit(1))
        group = F.pmod(F.xxhash64("member.id", F.lit(seed + level)), groups)
        settled = members.groupBy("source", "documents", group.alias("group")) \
            .agg(F.array_sort(F.collect_list("member")).alias("members")) \
            .select("source", F.ceil(F.col("documents") / GROUP).alias("documents"),
                    _settle(F.col("members"), seed + level).alias("members")).checkpoint()
        closed = settled.select(F.explode("members" if last else F.expr("slice(members, 1, size(members) - 1)"))
                                .alias("m")).select("m.id", F.col("m.part").alias("settled"))
        done = closed if done is None else done.unionByName(closed)
        if last:
            return done
        members = settled.select("source", "documents", F.element_at("members", -1).alias("member"))
        largest = -(-largest // GROUP)


def take(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
         **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, all columns kept.

    Of a document that is taken in part, the last copy ends after its share of the words.
    """
    mixed = mix(docs, id_column=id_column, text_column=text_column, source_column=source_column, **options)
    name = "_copies"
    while name in docs.columns:
        name += "_"
    copies = mixed.select(F.col("doc_id").alias("mixed_id"), F.col("size").alias("mixed_size"),
                          F.col("source").alias("mixed_source"), F.col("copies").alias(name)).where(F.col(name) > 0) \
        .dropDuplicates(["mixed_id", "mixed_size", "mixed_source"])
    size = word_count(F.col(text_column))
    same = F.col(id_column).eqNullSafe(F.col("mixed_id")) & (size == F.col("mixed_size")) \
        & F.col(source_column).eqNullSafe(F.col("mixed_source"))
    each = F.explode(F.transform(F.sequence(F.lit(0), F.ceil(name).cast("int") - 1),
                                 lambda i: F.least(F.lit(1.0), F.col(name) - i)))
    words = F.round(F.col("mixed_size") * F.col(f"{name}part")).cast("int")
    text = F.when(F.col(f"{name}part") == 1, F.col(text_column)).otherwise(
        F.array_join(F.slice(F.regexp_extract_all(text_column, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"),
                                                  F.lit(0)), F.lit(1), words), ""))
    return docs.join(copies, same).withColumn(f"{name}part", each) \
        .where(words > 0).withColumn(text_column, text).select(*docs.columns)
