"""The main text of web pages.

Pages that mark their article (``article`` or ``main``) give the blocks inside it. On the others the blocks
left after removing menus, headers, footers and the like may still hold a host's boilerplate: there hashes of all runs of
words, also across blocks, are counted over all pages of a host, runs that come back on different pages go, and only the rest is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.chunks import bound_batches
from strata.operators.materialize import materialize

#: Words that a run has at least to count as repeated.
RUN = 8
_PIECE = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|noscript|template|svg|iframe|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"""
                    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|(?P<text>[^<]+|<)""", re.I | re.S)
_UNWANTED = {"nav", "header", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp",
           "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names of classes, ids and roles that mark what isn't part of the article. Words that also have other meanings (market-share) count only at the start of a name.
#: A layout that only has such a part (has-sidebar) isn't one.
_SIDE = re.compile(r"(?:^|\s)(?:ads?|banner|header|menu|notice|popup|promo\w*|related|share|sharing|social|sponsor\w*|subscribe)(?:$|[\s_-])"
                   r"|(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:advert\w*|breadcrumbs?|comments?|cookies?|disqus|footer|nav\w*|newsletter|sidebar)(?:$|[\s_-])", re.I)
#: Elements that hold a piece of running text. Their names say how it looks, not that it is boilerplate.
_PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "td"}
ARTICLE = r"(?i)<(article|main)[\s>/]"
#: Parts of a page in which a tag is only text.
_HIDDEN = r"(?is)<!--.*?(-->|\z)|<(script|style|textarea|noscript|template|svg|iframe|title)(?=[\s/>]).*?(</\2\s*>|\z)"


def marks_article(html: str) -> bool:
    """Whether a page has an ``article`` or ``main`` tag that isn't part of a comment, a script or the like."""
    tag = re.compile(ARTICLE)
    found = tag.search(html)
    for piece in _PIECE.finditer(html) if found else ():
        if found.start() < piece.end():
            if piece["tag"] and piece.start() == found.start():
                return True
            found = tag.search(html, piece.end())
            if not found:
                break
    return False


def blocks(html: str) -> list[str]:
    """The text blocks of a page's article, or of the whole page if it marks none.

    Unwanted elements inside an article are left out; those around it don't matter, unless another article stands in fewer
    of them: then this one is a teaser or a comment. A form around an article never counts, and on
    pages that mark none only a form's controls and their labels are left out.
    """
    marked = marks_article(html)
    outside = (False, not marked, 0)
    found: dict[int, list[str]] = {}  # by the number of unwanted elements around the article
    words: list[str] = []
    # Tag, whether what it holds is unwanted, whether it is in an article, and the unwanted elements around that or, outside, around the tag's content.
    open_tags: list[tuple[str, bool, bool, int]] = []
    unwanted, inside, around = outside

    def end_block() -> None:
        if text := " ".join(unescape("".join(words)).split()):
            found.setdefault(around, []).append(text)
        words.clear()

    for piece in _PIECE.finditer(html):
        if (text := piece["text"]) is not None:
            if inside and not unwanted:
                words.append(text)
            continue
        if piece["tag"] is None:
            continue
        tag = piece["tag"].lower()
        if tag == "br":
            words.append(" ")
        if tag not in _INLINE:
            end_block()
        if tag in _VOID:
            continue
        if piece["close"]:
            if any(t[0] == tag for t in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
        else:
            if tag in ("p", "li") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()  # these end where the next one starts
            side = any(_SIDE.search(a or b or c) for a, b, c in _NAMED.findall(piece["more"])) if piece["more"] and tag not in _PARAGRAPHS else False
            _, above, within, depth = open_tags[-1] if open_tags else ("", *outside)
            if tag in ("article", "main"):
                open_tags.append((tag, False, True, depth))
            else:
                form = tag == "form"
                label = not marked and tag in ("label", "datalist") and any(t[0] == "form" for t in open_tags)
                drop = side and tag not in ("html", "body") or label or tag in _UNWANTED and not (form and not marked)
                open_tags.append((tag, above or drop, within, depth + (marked and drop and (side or not form))))
        unwanted, inside, around = open_tags[-1][1:] if open_tags else outside
    end_block()
    return found[min(found)] if found else []


def _runs(words: list[str]) -> list[int]:
    """Hashes of the runs of ``RUN`` words, by their first word."""
    return [xxh64_intdigest(" ".join(words[at:at + RUN])) - (1 << 63) for at in range(len(words) - RUN + 1)]


def without_runs(page: list[str], shared: set[int]) -> list[str]:
    """The blocks of a page without the words that runs in ``shared`` cover. A run that goes beyond a block only removes blocks that such runs
    cover as a whole: a menu's entries go, but not the first word of the text behind it."""
    split = [block.split() for block in page]
    words = [w for block in split for w in block]
    block_of = [number for number, block in enumerate(split) for _ in block]
    within, across = bytearray(len(words)), bytearray(len(words))
    for at, run in enumerate(_runs(words)):
        if run in shared:
            across[at:at + RUN] = b"\1" * RUN
            if block_of[at] == block_of[at + RUN - 1]:
                within[at:at + RUN] = b"\1" * RUN
    left, at = [], 0
    for block in split:
        end = at + len(block)
        if not all(across[at:end]):
            left.append(" ".join([w for w, gone in zip(block, within[at:end], strict=True) if not gone]))
        at = end
    return [b for b in left if b]


def extract(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """For each page its ``key``, ``url`` and text: the blocks of its article, white space in each made one space, joined by an empty line.

    Null and empty pages have an empty text. Keys and addresses may be null or repeated. Pages of a host with
    equal blocks, such as one page under two addresses, count as one when repeated runs are sought.
    """
    bound_batches(pages.sparkSession)
    page = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))

    @F.arrow_udf("array<string>")
    def parsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((blocks(t.as_py()) for t in texts), pa.list_(pa.string()))

    @F.arrow_udf("array<long>")
    def runs_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(([*set(_runs(" ".join(t.as_py()).split()))] for t in texts), pa.list_(pa.int64()))

    @F.arrow_udf("string")
    def rest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, shared in batches:
            yield pa.array(("\n\n".join(without_runs(t.as_py(), set(s.as_py() or ()))) for t, s in zip(texts, shared, strict=True)), pa.string())

    has_article = F.col("html").rlike(ARTICLE) & F.regexp_replace("html", _HIDDEN, "").rlike(ARTICLE)
    marked = page.where(has_article).select("key", "url", F.array_join(parsed("html"), "\n\n").alias("text"))
    # Pages without an address have no host in common with any other.
    host = F.coalesce(F.lower(F.nullif(F.regexp_extract("url", "://([^/?#]*)", 1), F.lit(""))), F.concat(F.lit("/"), F.xxhash64("html").cast("string")))
    others = page.where(~has_article).select("key", "url", host.alias("host"), parsed("html").alias("blocks"))
    others = materialize(others.withColumn("page", F.xxhash64("blocks")), "page-blocks")
    runs = others.select("host", "page", F.explode(runs_of("blocks")).alias("run"))
    shared = materialize(runs.groupBy("host", "run").agg(F.min("page").alias("one"), F.max("page").alias("other"))
                         .where("one <> other").select("host", "run"), "shared-runs")
    on_page = runs.join(shared, ["host", "run"], "left_semi").groupBy("host", "page").agg(F.collect_set("run").alias("shared"))
    found = marked.union(others.join(on_page, ["host", "page"], "left").select("key", "url", rest("blocks", "shared").alias("text")))
    return found.select(F.col("key").alias(key), F.col("url").alias(url), "text")
