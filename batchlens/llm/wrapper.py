"""Main text of web pages by wrapper induction: all pages of a host are aligned to tell template from content.

Repeated siblings are one place in a page's tree, so places of two pages match when the elements above them
do, from the root down.  A place can then be named by a hash, and what stands in it counted over any
number of pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.stored import stored

#: A block is template when it stands in the same place on this share of a host's different pages, two at least.
TEMPLATE_SHARE = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CLASS = re.compile(r"(?<![\w-])class\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where another of them begins inside the same parent.
_SIBLINGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}
_ARTICLE = frozenset(("article", "main"))
_BESIDE = frozenset("head title nav footer aside form button select menu dialog".split())
_BESIDE_NAME = re.compile(
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|menu|nav\w*|breadcrumbs?|footer|cookies?|consent|notices?|alert|pop-?up|modal"
    r"|newsletter|subscribe|comments?|respond|disqus|replies|share|sharing|social|related|widget|search|login|complementary|contentinfo)"
    r"(?:[-_].*)?",
    re.I,
)


def _digest(place: bytes, what: str) -> bytes:
    return blake2b(place + what.encode(), digest_size=8).digest()


def _inside(place: bytes, tag: str, attributes: str) -> bytes:
    """The place of elements of one name and class under ``place``."""
    found = _CLASS.search(attributes)
    return _digest(place, f"{tag} {' '.join((found[1] or found[2] or found[3] or '').split())}" if found else tag)


def _is_beside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is navigation, advertising, a notice, a form or the like."""
    if tag in _BESIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body") or tag in _ARTICLE and "comment" not in attributes:
        return False
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).split()
    return any(_BESIDE_NAME.fullmatch(name) or name.lower() == "header" and not in_article for name in names)


def parse(html: str) -> list[tuple[bytes | None, str]]:
    """The page's text blocks in page order, each with the place in the tree that holds it.

    Only the article is kept where the page marks one, and what stands beside the text never is.  A marked
    article is all content, so its blocks have no place.
    """
    open_tags: list[tuple[str, bytes, bool, bool]] = [("", b"", False, False)]
    blocks: list[tuple[bytes, str, bool]] = []
    pieces: list[str] = []

    def end_block() -> None:
        if pieces:
            text = " ".join("".join(pieces).split())
            pieces.clear()
            if text:
                holder = next(entry for entry in reversed(open_tags) if entry[0] not in _INLINE)
                blocks.append((holder[1], text, holder[3]))

    def close(down_to: int) -> None:
        if any(entry[0] not in _INLINE for entry in open_tags[down_to:]):
            end_block()
        del open_tags[down_to:]

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at and not open_tags[-1][2]:
            pieces.append(unescape(html[at : token.start()]))
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if token[2]:
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] == tag:
                    close(depth)
                    break
            continue
        if tag == "br" and not open_tags[-1][2]:
            pieces.append(" ")
        if tag not in _INLINE:
            end_block()
            ends = _SIBLINGS.get(tag, ())
            for depth in range(len(open_tags) - 1, 0, -1):
                name = open_tags[depth][0]
                if name == "p" or name in ends or name == "head" and tag == "body":
                    close(depth)
                    break
                if name not in _INLINE:
                    break
        if tag in _VOID:
            continue
        _, place, beside, in_article = open_tags[-1]
        beside = beside or _is_beside(tag, token[4], in_article)
        if tag not in _INLINE and not beside:
            place = _inside(place, tag, token[4])
        open_tags.append((tag, place, beside, in_article or tag in _ARTICLE))
    if at < len(html) and not open_tags[-1][2]:
        pieces.append(unescape(html[at:]))
    end_block()
    marked = any(inside for _, _, inside in blocks)
    return [(None if marked else place, text) for place, text, inside in blocks if inside or not marked]


def _add_blocks(pages: DataFrame, html: str) -> DataFrame:
    """Replace ``html`` by its text blocks, and beside them a hash of each block's place and text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = [], []
            for page in batch[html]:
                blocks = parse(page.as_py() or "")
                keys.append([None if place is None else int.from_bytes(_digest(place, text), "little", signed=True) for place, text in blocks])
                texts.append([text for _, text in blocks])
            kept = batch.drop_columns([html]).append_column("_keys", pa.array(keys, pa.list_(pa.int64())))
            yield kept.append_column("_texts", pa.array(texts, pa.list_(pa.string())))

    none = F.array().cast("array<bigint>"), F.array().cast("array<string>")
    schema = pages.drop(html).withColumn("_keys", none[0]).withColumn("_texts", none[1]).schema
    return pages.mapInArrow(extract, schema)


def _templates(blocks: DataFrame) -> DataFrame:
    """The keys of each host's template blocks, one row per host that has any.

    A null key stands for the page itself, so that one count gives a host's different pages as well.
    """
    page = F.array(F.lit(None).cast("bigint"))
    counts = (
        blocks.where(F.size("_texts") > 0)
        .select("_host", F.xxhash64("_texts").alias("page"), F.explode(F.concat(page, F.array_distinct("_keys"))).alias("key"))
        .groupBy("_host", "key")
        .agg(F.count_distinct("page").alias("pages"))
    )
    shared = stored(counts.where("pages > 1"), "shared_blocks")
    hosts = shared.where("key IS NULL").select("_host", F.col("pages").alias("all_pages"))
    constant = shared.where("key IS NOT NULL").join(hosts, "_host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    # Stored before they are gathered, so that Spark may split a large host's share of the join.
    return stored(constant.select("_host", "key"), "template_blocks").groupBy("_host").agg(F.collect_list("key").alias("_template"))


def add_main_text(pages: DataFrame, html: str = "html", url: str = "url", column: str = "text") -> DataFrame:
    """Add each page's main text: its content blocks, joined by an empty line.

    A block that stays the same in its place from page to page of a host is template; what varies is
    content.  Copies of a page count once, so that they cannot make their own text look like a template, and
    what a page marks as its article is content even where another page shares it.
    The count runs over all pages of the host, so the result depends neither on partitions nor on batches.
    Where a host has nothing but slightly different versions of one page without a marked article, what they
    share counts as template.

    ``pages`` is read twice, for the counts and for the texts.  Character references are decoded, and
    white space inside a block becomes one space.  Pages without a host name count as one host.  A null or
    empty page has an empty text.  An existing column named ``column`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.drop(column).withColumn("_host", host)
    templates = _templates(_add_blocks(rows.select("_host", html), html))
    found = _add_blocks(rows, html).join(templates, "_host", "left")
    content = F.filter("_texts", lambda text, i: F.coalesce(~F.array_contains("_template", F.col("_keys")[i]), F.lit(True)))
    return found.withColumn(column, F.array_join(content, "\n\n")).drop("_host", "_keys", "_texts", "_template")
