"""Main text of web pages, by deducing the template that pages of a host share.

A page is read once into tokens: the elements that lay it out, such as ``div``
and ``section``, each with its place in the page, and the texts in them. Tokens
that occur equally often in each page of a host have the same occurrence vector
and form an equivalence class. A class belongs to the template if it is found in most
pages, has two tokens or more, keeps its order in every page and nests: it
always lies in the same gap of the class that spans the whole page. Texts of such
classes are fixed; the other texts fill the template's slots.

The main text is what the smallest element around most of the free text holds.

Occurrence vectors are never gathered: a combined hash of (page, count) stands
for each, so a host may have any number of pages.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources.workspace import ensure_checkpoint_dir, workspace

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold text of the element around them rather than lay out a page.
TEXT = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th pre blockquote figure figcaption address hgroup details summary".split())
#: Text elements that introduce what follows them.
LABELS = set("h1 h2 h3 h4 h5 h6 dt th caption summary".split())
#: Elements whose text is never part of an article. An article's own header is.
ASIDE = set("script style head title noscript template nav header footer aside form button select textarea iframe svg object menu dialog".split())
#: Words that name such parts in a class, id or role.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup modal "
    "newsletter subscribe signup login comment comments reply replies disqus discussion nav navbar navigation menu sidebar footer header masthead "
    "breadcrumb breadcrumbs related recommended share sharing social widget toolbar pagination complementary contentinfo search".split()
)
#: Words that may stand beside them in one name.
LAYOUT_NAMES = set("area bar block bottom box buttons container form global inner item items left links list section site slot top right unit wrap wrapper".split())
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
MAIN = {"article", "main"}
_SPACE = re.compile(r"\s+")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: Kinds of tokens.
_FREE_TEXT, _LABEL, _ELEMENT, _MAIN_ELEMENT = range(4)
#: Share of the free text around it that an element needs to be taken for the main one.
_MOST, _MOST_IF_NAMED = 0.8, 0.5

_PARSED = "host string, page bigint, keys array<bigint>, counts array<int>, parents array<int>, kinds array<int>, twins array<boolean>, chars array<int>, texts array<string>, places array<int>"


def _key(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) - (1 << 63)


PAGE_KEY = _key("page")


def names_aside(value: str, within_article: bool) -> bool:
    """Whether one of these names says that an element is no part of an article: ``site-footer`` does, ``search-methods`` doesn't."""
    for name in value.split():
        words = {w.lower() for w in _WORDS.findall(name)}
        telling = words & ASIDE_NAMES - ({"header"} if within_article else set())
        if telling and words <= telling | LAYOUT_NAMES:
            return True
    return False


class PageTokens(HTMLParser):
    """A page's distinct tokens in order, and its blocks of text with the token of each.

    Token 0 is the page itself. ``parents`` has the element around each token
    and ``twins`` tells of elements beside others of the same name.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.keys, self.counts, self.parents, self.kinds, self.twins, self.chars = [PAGE_KEY], [1], [-1], [_ELEMENT], [False], [0]
        self.texts: list[str] = []
        self.places: list[int] = []
        self.open: list[tuple[str, int, bool]] = []  # element, the token that lays out its text, whether it is aside
        self.paths = [""]
        self.known: dict[int, int] = {}
        self.siblings: dict[tuple[int, str], list[int]] = {}
        self.held: list[str] = []
        self.feed(html or "")
        self.close()
        self._flush()

    def _around(self) -> tuple[int, bool]:
        return self.open[-1][1:] if self.open else (0, False)

    def _token(self, key: int, parent: int, kind: int) -> int:
        for column, value in ((self.keys, key), (self.counts, 0), (self.parents, parent), (self.kinds, kind), (self.twins, False), (self.chars, 0)):
            column.append(value)
        return len(self.keys) - 1

    def _flush(self) -> None:
        if not self.held:
            return
        text = _SPACE.sub(" ", "".join(self.held)).strip()
        self.held = []
        element, aside = self._around()
        if not text or aside:
            return
        tag = self.open[-1][0] if self.open else ""
        key = _key("text", self.paths[element], tag if tag in TEXT else "", text)
        if key not in self.known:
            self.known[key] = self._token(key, element, _LABEL if tag in LABELS else _FREE_TEXT)
        token = self.known[key]
        self.counts[token] += 1
        self.chars[token] += len(text)
        self.texts.append(text)
        self.places.append(token)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.held.append(" ")
        names = {k: v for k, v in attrs if v and k in ("class", "id", "role")} if attrs else {}
        within_article = bool(names or tag == "header") and any(x[0] == "article" for x in self.open)
        marked = any(names_aside(v, within_article) for v in names.values())
        if tag in INLINE and not marked:
            return
        self._flush()
        if tag in VOID:
            return
        ended = ENDS.get(tag, set()) | ({"p"} if tag not in INLINE else set())
        if self.open and self.open[-1][0] in ended:
            self.open.pop()
        element, aside = self._around()
        aside = aside or marked and tag not in MAIN | {"html", "body"} or tag in ASIDE and not (tag == "header" and within_article)
        if not aside and tag not in TEXT and tag not in INLINE:
            element = self._element(tag, names.get("class", ""), element)
        self.open.append((tag, element, aside))

    def _element(self, tag: str, classes: str, parent: int) -> int:
        """A new element, named by its classes without digits, as those with digits often differ by page."""
        name = ".".join([tag, *[c for c in classes.split() if not any(map(str.isdigit, c))][:2]])
        twins = self.siblings.setdefault((parent, name), [])
        path = f"{self.paths[parent]}/{name}[{len(twins)}]"
        token = self._token(_key("element", path), parent, _MAIN_ELEMENT if tag in MAIN else _ELEMENT)
        self.counts[token] = 1
        self.paths += [""] * (token + 1 - len(self.paths))
        self.paths[token] = path
        twins.append(token)
        if len(twins) > 1:
            self.twins[twins[0]] = self.twins[token] = True
        return token

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self._flush()
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.held.append(data)


def read_pages(pages: DataFrame) -> DataFrame:
    """Tokens and texts of (id, url, host, html): every page is parsed here, and only here."""
    lists = [pa.list_(t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int32(), pa.string(), pa.int32())]
    names = ["id", "url", "host", "page", "keys", "counts", "parents", "kinds", "twins", "chars", "texts", "places"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows = [], []
            for html in batch.column(3):
                html = html.as_py()
                page = PageTokens(html)
                hashes.append(_key(html or ""))
                rows.append([getattr(page, name) for name in names[4:]])
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), lists)] if rows else [pa.array([], t) for t in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(hashes, pa.int64()), *columns], names)

    return pages.select("id", "url", "host", "html").mapInArrow(read, f"id {pages.schema['id'].dataType.simpleString()}, url string, {_PARSED}")


def join_hosts(rows: DataFrame, by_host: DataFrame) -> DataFrame:
    """``rows`` with what ``by_host`` has for their host, null where it has nothing.

    A host with a hundredth of all rows or more would overload one task. There are a hundred
    of them at most, so their part of ``by_host`` is broadcast.
    """
    sizes = rows.groupBy("host").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    large = F.col("host").isin([r.host for r in sizes.where(F.col("n") * 100 >= total).collect()])
    spread = rows.where(large).join(F.broadcast(by_host.where(large)), "host", "left")
    return spread.unionByName(rows.where(~large).join(by_host.where(~large), "host", "left"))


def candidate_classes(distinct_pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """One row per host: ``tokens`` (key, vector) found in ``min_share`` of its pages, so twice as many at most as a page has on average."""
    found = distinct_pages.select("host", "page", F.explode(F.arrays_zip("keys", "counts")).alias("t"))
    vectors = found.groupBy("host", F.col("t.keys").alias("key")).agg(F.bit_xor(F.xxhash64("page", "t.counts")).alias("vector"), F.count("*").alias("pages"))
    sizes = distinct_pages.groupBy("host").agg(F.count("*").alias("all")).where(F.col("all") >= min_pages)
    frequent = vectors.where(F.col("pages") >= min_share * min_pages).join(sizes, "host").where(F.col("pages") >= min_share * F.col("all"))
    return frequent.groupBy("host").agg(F.collect_list(F.struct("key", "vector")).alias("tokens"))


def _free_chars(page: dict, fixed) -> list[int]:
    """Characters of free text within each element of a page."""
    chars = [0 if key in fixed else n for key, n in zip(page["keys"], page["chars"])]
    for k in range(len(chars) - 1, 0, -1):  # what is inside comes later
        chars[page["parents"][k]] += chars[k]
    return chars


def deduce_templates(distinct_pages: DataFrame, min_pages: int = 5, min_share: float = 0.5) -> DataFrame:
    """One row per host with a template: ``template`` (key, chars), the tokens of its valid classes.

    ``chars`` is the free text that an element holds over all pages.
    """
    classes = candidate_classes(distinct_pages, min_pages, min_share)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where tokens lie among the elements of their own class and of the class that spans the page."""
        for batch in batches:
            seen: dict[tuple[str, int, int], list[int]] = {}
            for page in batch.to_pylist():
                vectors = {t["key"]: t["vector"] for t in page["tokens"]}
                spanning, before = vectors.get(PAGE_KEY), Counter()
                free = _free_chars(page, vectors)
                for k, key in enumerate(page["keys"]):
                    if (vector := vectors.get(key)) is None:
                        continue
                    own, outer, element = before[vector], before[spanning], page["kinds"][k] >= _ELEMENT
                    chars = free[k] if element else 0
                    if old := seen.get((page["host"], vector, key)):
                        old[:] = min(old[0], own), max(old[1], own), min(old[2], outer), max(old[3], outer), old[4] + chars
                    else:
                        seen[page["host"], vector, key] = [own, own, outer, outer, chars]
                    before[vector] += element
            rows = [(*key, *value) for key, value in seen.items()]
            columns = zip(*rows) if rows else [[]] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), *[pa.int64()] * 7])], ["host", "vector", "key", "a", "b", "c", "d", "chars"])

    joined = join_hosts(distinct_pages, classes).where("tokens IS NOT NULL").select("host", "keys", "parents", "kinds", "chars", "tokens")
    placed = joined.mapInArrow(place, "host string, vector bigint, key bigint, a bigint, b bigint, c bigint, d bigint, chars bigint")
    tokens = placed.groupBy("host", "vector", "key").agg(*[f(c).alias(c) for f, c in ((F.min, "a"), (F.max, "b"), (F.min, "c"), (F.max, "d"), (F.sum, "chars"))])
    valid = tokens.where("a = b AND c = d").groupBy("host", "vector").agg(F.collect_list(F.struct("key", "chars")).alias("tokens")).where(F.size("tokens") > 1)
    return valid.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def main_element(page: dict, template: dict[int, int]) -> int:
    """The smallest element that holds most of the free text, by this page and by its host's template.

    An element is left for one inside it only if the rest isn't text of its own
    or of like elements beside that one. The whole page and its body hold all kinds of parts, so there only the share counts.
    """
    free, keys, kinds = _free_chars(page, template), page["keys"], page["kinds"]
    inside: dict[int, list[int]] = {}
    for k in range(1, len(keys)):
        if free[k]:
            inside.setdefault(page["parents"][k], []).append(k)
    at, depth = 0, 0
    while True:
        parts = [k for k in inside.get(at, ()) if kinds[k] >= _ELEMENT]
        if not parts or depth > 2 and len(parts) < len(inside[at]):
            return at
        best = max(parts, key=lambda k: free[k] + template.get(keys[k], 0))
        alike = page["twins"][best] and any(page["twins"][k] for k in parts if k != best)
        known = keys[best] in template and keys[at] in template
        held, around = (free[k] + (template[keys[k]] if known else 0) for k in (best, at))
        most = _MOST_IF_NAMED if kinds[best] == _MAIN_ELEMENT and not alike else _MOST
        if depth > 2 and alike or held < most * around:
            return at
        at, depth = best, depth + 1
        if kinds[at] == _MAIN_ELEMENT:
            depth = 3  # from here on, text beside an element belongs to the article


def main_text(page: dict, template: dict[int, int]) -> str:
    """Blocks of the page's main element, one a line, without fixed texts other than headings of free text."""
    main, keys, parents = main_element(page, template), page["keys"], page["parents"]
    within = [k == main for k in range(len(keys))]
    for k in range(main + 1, len(keys)):
        within[k] = within[parents[k]]
    kept, free_follows = [], False
    for text, k in zip(reversed(page["texts"]), reversed(page["places"])):
        if within[k]:
            free = keys[k] not in template
            if free or free_follows and page["kinds"][k] == _LABEL:
                kept.append(text)
            free_follows = free or free_follows and page["kinds"][k] == _LABEL
    return "\n".join(reversed(kept))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: ``id_column``, ``url_column`` and text, its main text.

    Blocks are in page order, one a line, with character references decoded and
    white space within a block made one space. Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and comments are left out. A
    null page has an empty text. Pages without a host in their URL share one
    template. Repeated rows each give a row; equal pages count once for the template.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    host = F.lower(F.coalesce(F.regexp_extract(url_column, r"://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"), host.alias("host"))
    folder = workspace(spark, "page_templates", uuid.uuid4().hex)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    parsed = stored(read_pages(rows), "pages")
    columns = ["keys", "counts", "parents", "kinds", "chars"]
    once = parsed.groupBy("host", "page").agg(F.first(F.struct(*columns)).alias("p")).select("host", "page", "p.*")
    templates = stored(deduce_templates(stored(once, "distinct")), "templates")
    joined = join_hosts(parsed, templates).select("id", "url", "keys", "parents", "kinds", "twins", "chars", "texts", "places", "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, {t["key"]: t["chars"] for t in page["template"] or ()}) for page in batch.drop_columns(["id", "url"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    out = joined.mapInArrow(extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string")
    return out.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text")
