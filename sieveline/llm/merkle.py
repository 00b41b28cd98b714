"""Merkle-tree fingerprints of documents: equal roots mean equal texts, differing branches show edits.

A text has paragraphs (lines).  A section ends after each paragraph whose hash is a multiple of
``PARAGRAPHS``, so an edit moves no other section's bounds.  A paragraph has pieces: up to
``WORDS`` words that end early at the end of a sentence.  Short hashes of the pieces are the leaves;
paragraphs have full hashes, and the hash of a section or the root is that of the nodes below.  All of
it is built from column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPHS = 4  # in a section, on average
WORDS = 5
PIECE = (r"\s*+(?:\S++(?<![.!?])\s++){0,%d}\S++|\s++" % (WORDS - 1))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """A struct of the ``root`` and the ``sections``: their hashes and ``paragraphs``, each a hash and its leaves.

    NULL counts as empty; an empty text has one empty paragraph.
    """

    def node(paragraph: Column) -> Column:
        pieces = F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0))
        return F.struct(F.xxhash64(paragraph).alias("hash"), F.transform(
            pieces, lambda piece: F.shiftright(F.xxhash64(piece), 32).cast("int")).alias("leaves"))

    def sections(paragraphs: Column) -> Column:
        last = F.size(paragraphs)
        ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | (
            F.get(paragraphs["hash"], i - 1) % PARAGRAPHS == 0))

        def section(own: Column) -> Column:
            return F.struct(F.xxhash64(own["hash"]).alias("hash"), own.alias("paragraphs"))

        def cut(ends: Column) -> Column:
            def one(end: Column, k: Column) -> Column:
                start = F.coalesce(F.get(ends, k - 1), F.lit(0))
                return _let(F.slice(paragraphs, start + 1, end - start), section)

            return F.transform(ends, one)

        return _let(ends, cut)

    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), node)
    return _let(_let(paragraphs, sections), lambda found: F.struct(
        F.xxhash64(found["hash"]).alias("root"), found.alias("sections")))


def as_text(tree: Column) -> Column:
    """The fingerprint as hexadecimal numbers: root|section:leaf.leaf,leaf|section:leaf ..., with a comma between paragraphs."""
    def leaves(paragraph: Column) -> Column:
        return F.array_join(F.transform(paragraph["leaves"], lambda x: F.hex(x.bitwiseAND(0xFFFFFFFF))), ".")

    sections = F.transform(tree["sections"], lambda s: F.concat(
        F.hex(s["hash"]), F.lit(":"), F.array_join(F.transform(s["paragraphs"], leaves), ",")))
    return F.lower(F.concat(F.hex(tree["root"]), F.lit("|"), F.array_join(sections, "|")))


def likeness(one: Column, other: Column) -> Column:
    """From 1 for equal texts to 0: the share of distinct leaves that both trees have (Dice).

    Texts that differ in white space between paragraphs only may share all leaves; they stay below 1.
    """
    def leaves(tree: Column) -> Column:
        return F.array_distinct(F.flatten(F.flatten(tree["sections"]["paragraphs"])["leaves"]))

    def shared(a: Column, b: Column) -> Column:
        both, total = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
        return F.when(total == 0, 0.0).otherwise(F.least(2.0 * both / total, F.lit(0.999)))

    return F.when(one["root"] == other["root"], 1.0).otherwise(
        _let(leaves(one), lambda a: _let(leaves(other), lambda b: shared(a, b))))


def edited_paragraphs(one: Column, other: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``one`` that ``other`` lacks; none if the roots are equal.

    Only sections that ``other`` has not are looked into.  Called the other way round it gives what was added.
    """
    def numbered(section: Column) -> Column:
        return F.struct(section["hash"].alias("hash"), F.size(section["paragraphs"]).alias("n"),
                        section["paragraphs"]["hash"].alias("own"))

    def missing(known_sections: Column, known: Column) -> Column:
        # A section that both have adds only its number of paragraphs to the count of those before.
        state = F.struct(F.lit(0).alias("before"), F.array().cast("array<int>").alias("found"))

        def step(at: Column, section: Column) -> Column:
            new = F.filter(F.transform(section["own"], lambda h, i: F.when(~F.array_contains(known, h), at["before"] + i)),
                           lambda i: i.isNotNull())
            return F.struct((at["before"] + section["n"]).alias("before"), F.when(
                F.array_contains(known_sections, section["hash"]), at["found"])
                .otherwise(F.concat(at["found"], new)).alias("found"))

        return F.aggregate(F.transform(one["sections"], numbered), state, step, lambda at: at["found"])

    return F.when(one["root"] == other["root"], F.array().cast("array<int>")).otherwise(_let(
        other["sections"]["hash"], lambda sections: _let(
            F.array_distinct(F.flatten(other["sections"]["paragraphs"])["hash"]), lambda known: missing(sections, known))))
