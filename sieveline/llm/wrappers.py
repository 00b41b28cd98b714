"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of text blocks, menus and notices included, each named by the path of elements
around it.  Streams of one host are aligned one after the other: runs that repeat become
repeated groups, what only some pages have becomes optional, and texts become slots.  The
result is a regular expression without unions, the host's wrapper.  It knows how much text each slot holds
over all pages, which slots always hold the same text, and which texts most pages have, wherever they stand.

From that each kind of slot is judged once per host (``Wrapper.kind``): the slots that hold the bulk of the host's
text, and those beside them, are article text.  Names of elements and classes are one more sign: they
tell furniture apart, unless a host has hardly any text elsewhere.  Text that a host repeats is its own and never the
page's.  Copies of a page count once.
"""

from __future__ import annotations

import collections
import difflib
import functools
import hashlib
import html as html_
import json
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveline.sources.store import scratch_dir, stored

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|</?[a-zA-Z!?][^>]*(?:>|\Z)""", re.S)
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    option p pre section summary table tbody td tfoot th thead tr ul""".split())
RAW = frozenset("script style textarea title iframe noframes noembed xmp".split())  # no markup inside
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_ITSELF = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
               "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Elements whose text is never shown, or not as text.
UNSEEN = frozenset("head title script style noscript template iframe select svg object canvas textarea".split())
# Elements, and words in their class, id or role, that mark what is not part of an article.
FURNITURE = frozenset("""nav footer aside form script style noscript template iframe button select svg dialog
    menu head title object canvas textarea""".split())
FURNITURE_WORDS = frozenset("""ad ads adslot advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr
    hidden menu modal nav navbar navigation newsletter notice notices notification pagination popup promo
    promoted promotion recommended related replies reply respond search share sharing sidebar signup skip
    social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
CONTAINERS = frozenset("div section center dialog details address fieldset".split())
READER_WORDS = frozenset("comment comments reply replies ad ads advert advertisement promo sponsored related".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())
WORDS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|\b(hidden)\b""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
SALTS = 32
NAMING_WORDS = FURNITURE_WORDS | READER_WORDS | ARTICLE_WORDS | {"header"}
TEXT, TITLE, UNSURE, TEMPLATE = 2, 1, 0, -1  # what a slot holds
BULK = 0.2  # slots with this share of a host's text are article text
MIN_PAGES = 5  # a text is the host's own only if so many pages have it
# Shares of a host's pages: those that have a text of the host's own, and those that have an optional slot
# or an item of a menu, which may differ between the parts of a site.
MOST, SOME = 0.8, 0.1


@functools.lru_cache(100_000)
def _label(name: str, attributes: str) -> str:
    """An element by its name and the telling words of its class, id and role; made-up names leave no trace."""
    words = {w.lower() for found in WORDS.findall(attributes) for value in found for w in WORD.findall(value)}
    return ".".join([name, *sorted(words & NAMING_WORDS)])


def text_blocks(page: str) -> list[tuple[str, str]]:
    """The blocks of text of a page in order: the path of the elements around each, and its text."""
    out: list[tuple[str, str]] = []
    path: list[tuple[str, str]] = []  # name and label of the open elements, without plain inline ones
    parts: list[str] = []
    linked = True  # all text of the block so far is inside links
    links = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html_.unescape("".join(parts)).split())
        if text and not any(name in UNSEEN for name, _ in path):
            out.append(("/".join(label for _, label in path) + ("/a" if linked else ""), text))
        parts.clear()
        linked = True

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked = linked and (links > 0 or text.isspace())

    while True:
        found = TOKEN.search(page, at)
        add(page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        name, ends = found[2].lower(), bool(found[1])
        if name in RAW and not ends:
            stop = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
            at = stop.start() if stop else len(page)
            continue
        if name == "a":
            links = max(0, links + (-1 if ends else 1))
        elif name == "br":
            parts.append(" ")
        if name not in BLOCKS and name not in FURNITURE:
            continue
        close()
        if ends:
            if any(name == opened for opened, _ in path):
                while path.pop()[0] != name:
                    pass
            links = 0
            continue
        while path and name in ENDS_ITSELF.get(path[-1][0], ()):
            path.pop()
        if name not in VOID and not found[3].endswith("/"):
            path.append((name, _label(name, found[3])))
    close()
    return out


@functools.lru_cache(100_000)
def _standing(path: str) -> int:
    """-1 for page furniture, 1 inside an article or the main part of a page, else 0."""
    standing = 0
    for label in path.split("/"):
        name, *words = label.split(".")
        if name in FURNITURE or (name == "header" and standing == 0):
            return -1
        if name in ("html", "body"):
            continue
        if name in ("article", "main"):
            if READER_WORDS.intersection(words):
                return -1
            standing = 1
        elif FURNITURE_WORDS.intersection(words) or (standing == 0 and "header" in words):
            return -1
        elif ARTICLE_WORDS.intersection(words):
            standing = 1
    return standing


def fold(paths: list[str]) -> tuple[list[tuple[str, ...]], list[int]]:
    """Fold runs of up to three paths that repeat into one group; also the group of each path."""
    groups: list[tuple[str, ...]] = []
    group_of: list[int] = []
    at = 0
    while at < len(paths):
        size, times = 1, 1
        for n in (1, 2, 3):
            k = 1
            while paths[at + k * n:at + (k + 1) * n] == paths[at:at + n]:
                k += 1
            if k > 1 and k * n > size * times:
                size, times = n, k
        groups.append(tuple(paths[at:at + size]))
        group_of += [len(groups) - 1] * (size * times)
        at += size * times
    return groups, group_of


class Wrapper:
    """Groups of paths in page order.  Of each: the number of pages that have it, the checksums of the texts that
    it holds in all of them, and how many characters each of its paths holds in all pages together.

    ``common`` has the number of pages for texts that many pages have, by ``_checksum`` of path and text.
    """

    def __init__(self, groups: Iterable = (), pages: int = 0, common: dict[int, int] | None = None):
        self.groups = [(tuple(g), n, frozenset(same), tuple(chars)) for g, n, same, chars in groups]
        self.pages = pages
        self.common = common or {}
        self._kinds: dict[str, int] = {}

    @classmethod
    def of_page(cls, blocks: list[tuple[str, str]]) -> Wrapper:
        groups, group_of = fold([path for path, _ in blocks])
        texts: list[set[int]] = [set() for _ in groups]
        chars = [dict.fromkeys(g, 0) for g in groups]
        for group, (path, text) in zip(group_of, blocks, strict=True):
            texts[group].add(_checksum(path, text))
            chars[group][path] += len(text)
        # A path that a group has twice is counted at its first place.
        return cls([(g, 1, same, [size.pop(path, 0) for path in g])
                    for g, same, size in zip(groups, texts, chars, strict=True)], 1)

    def matches(self, groups: list[tuple[str, ...]]) -> list[tuple[int, int, int]]:
        return difflib.SequenceMatcher(None, [g[0] for g in self.groups], groups, autojunk=False) \
            .get_matching_blocks()

    def merge(self, other: Wrapper) -> Wrapper:
        """Align two wrappers; groups that only one has stay as optional groups."""
        if [g[0] for g in self.groups] == [g[0] for g in other.groups]:
            blocks = [(0, 0, len(self.groups))]
        else:
            blocks = self.matches([g[0] for g in other.groups])
        out, i, j = [], 0, 0
        for a, b, size in [*blocks, (len(self.groups), len(other.groups), 0)]:
            out += self.groups[i:a] + other.groups[j:b]
            for (group, n, one, here), (_, m, two, there) in zip(
                    self.groups[a:a + size], other.groups[b:b + size], strict=True):
                out.append((group, n + m, one & two, [x + y for x, y in zip(here, there, strict=True)]))
            i, j = a + size, b + size
        return Wrapper(out, self.pages + other.pages)

    def pattern(self) -> str:
        """The wrapper as a regular expression over paths: ``?`` marks optional groups."""
        return " ".join(f"({' '.join(g)})+" + ("?" if n < self.pages else "") for g, n, _, _ in self.groups)

    def to_json(self) -> str:
        return json.dumps([self.pages, [(g, n, sorted(same), chars) for g, n, same, chars in self.groups]])

    @classmethod
    def from_json(cls, text: str | None, common: str | None = None) -> Wrapper:
        pages, groups = json.loads(text) if text else (0, [])
        return cls(groups, pages, {int(text): n for text, n in json.loads(common or "{}").items()})

    @functools.cached_property
    def _bulk(self) -> tuple[bool, bool, set[str], set[str]]:
        """What the amounts of text in all slots say of the host.

        Whether names of furniture can be believed; whether elements named as the main part hold most text; the
        paths that hold much of it; and the elements around those.
        """
        chars: collections.Counter[str] = collections.Counter()
        for group, _, _, sizes in self.groups:
            for path, size in zip(group, sizes, strict=True):
                if not path.endswith("/a"):
                    chars[path] += size
        shown = {path: n for path, n in chars.items() if _standing(path) >= 0}
        believed = self.pages < MIN_PAGES or 100 * sum(shown.values()) >= chars.total()
        if not believed:
            shown = {path: n for path, n in chars.items() if _standing(_plain(path)) >= 0}
        total = sum(shown.values())
        named = 2 * sum(n for path, n in shown.items() if _standing(path) > 0) >= total > 0
        heavy = {path for path, n in shown.items() if n >= BULK * total}
        return believed, named, heavy, {path.rpartition("/")[0] for path in heavy}

    def kind(self, path: str) -> int:
        """What the host's slots of this path hold: ``TEXT``, ``TITLE``, ``TEMPLATE``, or ``UNSURE``."""
        if path not in self._kinds:
            self._kinds[path] = self._judge(path)
        return self._kinds[path]

    def _judge(self, path: str) -> int:
        if not self.groups:
            return UNSURE
        believed, named, heavy, around = self._bulk
        standing = _standing(path if believed else _plain(path))
        if standing < 0:
            return TEMPLATE
        block = path.removesuffix("/a")
        parent, _, name = block.rpartition("/")
        if named:
            text = standing > 0
        elif _is_page(parent):  # all of the page is around it, so bare containers may hold anything
            text = path in heavy or (parent in around and name.partition(".")[0] not in CONTAINERS)
        else:
            text = path in heavy or any(f"{block}/".startswith(f"{one}/") and block != one
                                        for one in around if not _is_page(one))
        return TEXT if text else TITLE if name.startswith("h1") else UNSURE

    def constant_texts(self, groups: list[tuple[str, ...]]) -> list[frozenset[int]]:
        """For each group of a page: the texts that its slot holds on all pages of the host that have it."""
        constant: list[frozenset[int]] = [frozenset()] * len(groups)
        for a, b, size in self.matches(groups):
            for k in range(size):
                _, pages, same, _ = self.groups[a + k]
                if pages >= max(MIN_PAGES, SOME * self.pages):
                    constant[b + k] = same
        return constant

    def is_common(self, path: str, checksum: int) -> bool:
        """Whether so many pages have a text that it is the host's own, or an item of a menu if it is a link."""
        share = SOME if path.endswith("/a") else MOST
        return self.common.get(checksum, 0) >= max(MIN_PAGES, share * self.pages)


def _checksum(path: str, text: str) -> int:
    return zlib.crc32(f"{path} {text}".encode(errors="replace"))


def _plain(path: str) -> str:
    """The path without words of classes."""
    return "/".join(label.partition(".")[0] for label in path.split("/"))


def _is_page(path: str) -> bool:
    """Whether a path names no element inside the body."""
    return _plain(path) in ("", "html", "body", "html/body")


def extract(page: str, wrapper: Wrapper, known: dict) -> str:
    """The main text of a page; ``known`` remembers what the wrapper says of pages built alike.

    Text of the host's own is left out first.  The main text then goes from the first slot that holds a title or
    article text to the last one that holds article text.  A page without any such slot is built unlike the rest of
    its host, and keeps all that is not furniture.
    """
    blocks = text_blocks(page)
    groups, group_of = fold([path for path, _ in blocks])
    key = tuple(groups)
    if key not in known:
        known[key] = wrapper.constant_texts(groups)
    rest = []
    for group, (path, text) in zip(group_of, blocks, strict=True):
        kind = wrapper.kind(path)
        if kind != TEMPLATE:
            checksum = _checksum(path, text)
            if checksum not in known[key][group] and not wrapper.is_common(path, checksum):
                rest.append((kind, text))
    kinds = [kind for kind, _ in rest]
    if TEXT in kinds:
        first = next(i for i, kind in enumerate(kinds) if kind in (TEXT, TITLE))
        rest = rest[first:len(kinds) - kinds[::-1].index(TEXT)]
    return "\n".join(text for _, text in rest)


def _distinct_pages(pages: DataFrame) -> DataFrame:
    """``host``, ``page`` (a hash of its text), ``wrapper`` of that page alone (JSON) and checksums of its ``texts``.

    Pages of a host with the same text, named furniture aside, are one row; pages without text have none.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(*batch.columns, strict=True):
                blocks = text_blocks(page.as_py())
                if blocks:
                    own = [text for path, text in blocks if _standing(path) >= 0] or [text for _, text in blocks]
                    text = "\n".join(own).encode(errors="replace")
                    new = Wrapper.of_page(blocks)
                    rows.append((host.as_py(), hashlib.blake2b(text, digest_size=16).digest(), new.to_json(),
                                 list(frozenset().union(*(same for _, _, same, _ in new.groups)))))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            types = [pa.string(), pa.binary(), pa.string(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["host", "page", "wrapper", "texts"])

    return pages.select("host", "html") \
        .mapInArrow(read, "host string, page binary, wrapper string, texts array<long>") \
        .groupBy("host", "page").agg(F.min(F.struct("wrapper", "texts")).alias("one")) \
        .select("host", "page", "one.*")


def _common_texts(distinct: DataFrame) -> DataFrame:
    """``host`` and ``common`` (JSON): texts that at least the share ``SOME`` of its pages have, with the number of pages.

    At most as many texts for a host as ``1 / SOME`` pages hold.
    """
    total = distinct.groupBy("host").agg(F.count("*").alias("total")) \
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))  # texts of a large host are spread
    return distinct.select("host", F.explode("texts").alias("text")).groupBy("host", "text") \
        .agg(F.count("*").alias("n")).where(F.col("n") >= MIN_PAGES) \
        .withColumn("salt", (F.col("text") % SALTS).cast("int")).join(total, ["host", "salt"]).where(F.col("n") >= SOME * F.col("total")) \
        .groupBy("host").agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("text", "n")))).alias("common"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` and its ``common`` texts (JSON) from all ``host`` and ``html``.

    A task aligns its own pages and hands on one wrapper per host; those are aligned in two steps, so
    that a host with a large part of all pages is spread over many tasks.
    """
    schema = "host string, salt int, wrapper string"

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for host, text in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist(), strict=True):
                new = Wrapper.from_json(text)
                found[host] = found[host].merge(new) if host in found else new
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), pa.array([TaskContext.get().partitionId() % SALTS] * len(found), pa.int32()),
             pa.array([w.to_json() for w in found.values()], pa.string())], names=["host", "salt", "wrapper"])

    # Stored, as both the alignment and the counts read it.
    distinct = stored(pages.sparkSession, "distinct-pages")(_distinct_pages(pages))
    return distinct.select("host", "wrapper").mapInArrow(merged, schema) \
        .repartition("host", "salt").mapInArrow(merged, schema) \
        .repartition("host").mapInArrow(merged, schema).select("host", "wrapper") \
        .join(_common_texts(distinct), "host", "left")


def main_text(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url",
              html_column: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; NULL or empty html gives an empty text.

    Blocks are joined by line feeds; inside them, white space is one space.  Repeated rows are kept.  Pages
    without a URL are taken for one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^[a-zA-Z]*:?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), host.alias("host"),
                        F.coalesce(html_column, F.lit("")).alias("html"))
    # Stored as a table so that its size is known: seldom is it too large to go to every task.
    path = scratch_dir(pages.sparkSession, "wrappers")
    infer_wrappers(rows).write.parquet(path)
    wrappers = pages.sparkSession.read.schema("host string, wrapper string, common string").parquet(path)

    @F.arrow_udf("string")
    def text(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known: dict[tuple[str, str], tuple[Wrapper, dict]] = {}
        for html, wrapper, common in batches:
            out = []
            for page, own in zip(html, zip(wrapper.to_pylist(), common.to_pylist(), strict=True), strict=True):
                if own not in known:
                    if len(known) >= 1000:
                        known.clear()
                    known[own] = Wrapper.from_json(*own), {}
                out.append(extract(page.as_py(), *known[own]))
            yield pa.array(out, pa.string())

    return rows.join(wrappers, "host", "left") \
        .select("page_id", "url", text("html", "wrapper", "common").alias("text"))
