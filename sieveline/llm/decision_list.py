"""Learned decision lists: ordered, readable rules that say which texts to leave out.

Every text gets a few counts and shares.  Labelled texts say which thresholds tell bad texts from
good ones: a rule is grown condition by condition on two thirds of them, cut back to the part that
does best on the other third, and what it covers is set aside before the next rule is grown.  All of
it is built from column functions; only counts per threshold reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"\x20\x09-\x0D"  # white space, inside brackets of a pattern
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words
CUTS = 64
LEAST_COVER = 10  # bad texts that a rule has to find in each part of the labels
LEAST_PRECISION = 0.9
LONGEST_RULE = 4
MOST_RULES = 16
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
SHARES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "mean_word_chars": "try_divide(word_chars, n_words)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "repeated_line_share": "try_divide(n_dup_lines, n_lines)",
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many of the words lie in a run of ``WINDOW`` words that occurs at least twice."""

    def covered(ordered: Column) -> Column:
        # Equal runs are neighbours now; their places, in order, cover WINDOW words each.
        twice = F.filter(ordered, lambda x, i: (x["run"] == F.get(ordered, i - 1)["run"])
                         | (x["run"] == F.get(ordered, i + 1)["run"]))
        return F.aggregate(
            F.array_sort(twice["at"]), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda seen, at: F.struct((at + WINDOW).alias("end"),
                                      (seen["words"] + at + WINDOW - F.greatest(at, seen["end"])).alias("words")))["words"]

    def count(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _let(F.sort_array(placed), covered)).otherwise(0)

    def runs(hashes: Column) -> Column:
        every = F.transform(hashes, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return F.slice(every, F.lit(1), F.size(hashes) - (WINDOW - 1))

    return F.when(F.size(words) > WINDOW, _let(_let(F.transform(words, lambda w: F.xxhash64(w)), runs), count)).otherwise(0)


def with_statistics(docs: DataFrame, text_column: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and the ``COUNTS`` of every whole text.  A NULL text counts as empty.

    ``n_words`` words between white space have ``word_chars`` characters.  ``n_dup_lines`` of the ``n_lines``
    lines with a word equal an earlier one; ``n_repeat_words`` words lie in runs of five that the text repeats.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(text, f"[{BLANK}]++"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    parts = docs.select(
        *keep, _let(words, lambda x: F.struct(
            F.size(x).alias("n_words"), F.length(F.array_join(x, "")).alias("word_chars"),
            _repeated_words(x).alias("n_repeat_words"))).alias("_words"),
        _let(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("_lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]++", "")).alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}++", "")).alias("n_capitals"))
    return parts.select(*keep, "_words.*", "_lines.*", "n_symbols", "n_capitals") \
        .select(*keep, *[F.col(c).cast("long").alias(c) for c in COUNTS])


@dataclass(frozen=True)
class Condition:
    """A share that has to reach ``cut``, or to stay below it."""

    share: str
    at_least: bool
    cut: float

    def sql(self, shares: Mapping[str, str]) -> str:
        return f"{shares[self.share]} {'>=' if self.at_least else '<'} {self.cut!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Rules in the order in which they are asked; a text that meets all conditions of one is bad."""

    rules: tuple[tuple[Condition, ...], ...]
    shares: Mapping[str, str]

    def column(self) -> Column:
        """The number (from 1) of the first rule that a row meets; NULL if it meets none."""
        return F.expr(str(self)).cast("int")

    def __str__(self) -> str:
        """The list as one SQL expression."""
        lines = [f"WHEN {' AND '.join(c.sql(self.shares) for c in rule)} THEN {i}" for i, rule in enumerate(self.rules, 1)]
        return "\n".join(["CASE", *lines, "END"]) if lines else "NULL"


def learn_rules(rows: DataFrame, bad: Column, fold: Column, shares: Mapping[str, str] = SHARES) -> DecisionList:
    """A decision list from labelled ``rows``: ``bad`` is the label, ``fold`` 0 to 2 deals rows out.

    Rows of fold 2 judge a rule that the others grew.  Rows whose label is NULL take no part; without
    enough bad ones the list is empty.  ``shares`` names SQL expressions over the columns of ``rows``.
    """
    values = rows.where(bad.isNotNull()).select(
        bad.alias("bad"), (fold == 2).alias("judge"), *[F.expr(e).alias(name) for name, e in shares.items()])
    # Cuts come from bad and good texts apart, so that few bad ones still have cuts among them.
    steps = [i / CUTS for i in range(1, CUTS)]
    found = values.groupBy("bad").agg(*[F.percentile_approx(name, steps, 10_000).alias(name) for name in shares]).collect()
    cuts = {name: sorted({cut for row in found for cut in row[name] or []}) for name in shares}
    # From here on a share is the number of cuts at or below it.
    table = values.select("bad", "judge", *[_cell(F.col(name), cuts[name]).alias(name) for name in shares]).checkpoint()
    rules = []
    while len(rules) < MOST_RULES and (rule := _grow(table, cuts)):
        rules.append(rule)
        table = table.where(~F.coalesce(_all(_cell_test(c, cuts) for c in rule), F.lit(False)))
    return DecisionList(tuple(rules), dict(shares))


def _cell(value: Column, cuts: Sequence[float]) -> Column:
    below = F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut <= value)
    return F.when(value.isNotNull(), F.size(below))


def _all(tests: Iterable[Column]) -> Column:
    return reduce(Column.__and__, tests, F.lit(True))


def _cell_test(c: Condition, cuts: Mapping[str, list[float]]) -> Column:
    place = cuts[c.share].index(c.cut)
    return F.col(c.share) > place if c.at_least else F.col(c.share) <= place


def _grow(table: DataFrame, cuts: Mapping[str, list[float]]) -> tuple[Condition, ...]:
    """The next rule: conditions that find bad texts, as many of the first as do best on the judging rows."""
    rule: list[Condition] = []
    best, length = LEAST_PRECISION, 0
    while True:
        table = table.where(_cell_test(rule[-1], cuts)) if rule else table
        splits, (bad, good), (judged_bad, judged_good) = _counted(table, cuts)
        if min(bad, judged_bad) < LEAST_COVER:
            break
        precision = judged_bad / (judged_bad + judged_good)
        if rule and (precision > best or not length and precision == best):
            best, length = precision, len(rule)
        # What a condition gains: the bad texts that stay, times the bits by which they get purer.
        gains = [(p * (log2(p / (p + n)) - log2(bad / (bad + good))), c) for c, p, n in splits if p >= LEAST_COVER]
        gain, condition = max(gains, key=lambda g: g[0], default=(0, None))
        if gain <= 0 or len(rule) == LONGEST_RULE:
            break
        rule.append(condition)
    return tuple(rule[:length])


def _counted(table: DataFrame, cuts: Mapping[str, list[float]]):
    """Each possible condition with the bad and good growing rows that meet it, and the totals of both parts."""
    cells = F.array(*[F.struct(F.lit(name).alias("share"), F.coalesce(name, F.lit(-1)).alias("cell")) for name in cuts])
    rows = table.select("bad", "judge", F.inline(cells)).groupBy("share", "cell", "judge") \
        .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()

    def total(judge: bool, share: str, cells: range) -> tuple[int, int]:
        own = [r for r in rows if r["judge"] == judge and r["share"] == share and r["cell"] in cells]
        return sum(r["bad"] for r in own), sum(r["good"] for r in own)

    splits = [(Condition(name, at_least, cut), *total(False, name, range(i + 1, len(own) + 1) if at_least else range(i + 1)))
              for name, own in cuts.items() for i, cut in enumerate(own) for at_least in (True, False)]
    any_share = next(iter(cuts))
    whole = range(-1, len(cuts[any_share]) + 1)
    return splits, total(False, any_share, whole), total(True, any_share, whole)
