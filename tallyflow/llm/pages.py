"""Main text of web pages, by deducing the template that a host's pages share.

Pages of one host are filled-in copies of a template. Tokens are the pages'
elements, told apart by their path, and the pieces of text below them. Tokens
on the same pages form an equivalence class. A class is part of the template
if an element in it encloses its text together with a slot, a place that holds
varying text. Classes nest as their elements do: the outermost has what all
pages share, inner ones the sections that only some pages have. Other text
that pages repeat, such as a copied article, is content. The slots of the
article are extracted from every page.

The pages of a token are never gathered. They are the exclusive or of one hash
per page, which merges like a sum, so that a host with a third of all pages
costs no task more than its share.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import slices, written
from tallyflow.sources.tables import load

# Share of a host's pages that must have the tokens of a class.
SUPPORT = 0.5
# Pages that a host, and each class, needs before repeated text counts as part of a template.
MIN_PAGES = 4

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|</([a-zA-Z][^\s/>]*)[^>]*>|<([a-zA-Z][^\s/>]*)((?>"[^"]*"|'[^']*'|[^'"<>])*)>|([^<]+|<)""", re.S
)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe xmp template".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that an opening tag of the same kind closes.
SINGLE = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
ASIDE = frozenset("nav footer aside form script style noscript template button select textarea iframe svg dialog menu head title object audio video canvas".split())
MAIN = frozenset("article main".split())
# Words in a class, id or role that mark what is not the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar aside complementary footer contentinfo header masthead comment comments reply replies respond discussion notice notices cookie cookies "
    "consent gdpr alert popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended recommendations "
    "widget search pagination pager toolbar skip disqus".split()
)
# Of these, the ones that also hold for articles inside the marked element.
OUTER_NAMES = frozenset("comment comments reply replies respond discussion related recommended recommendations footer disqus".split())


def _label(tag: str, attributes: str) -> str:
    """An element's step in a path: its tag, then its classes, id and role without digits."""
    if not attributes or tag in ("html", "body"):
        return tag
    names = [a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role")]
    return ".".join([tag, *re.sub(r"[0-9/.]+", "", " ".join(names)).lower().split()])


def text_blocks(page: str) -> list[tuple[str, str]]:
    """The blocks of text on a page, in order, each with the path of its element.

    Character references are decoded and white space becomes one space.
    Comments, scripts, styles and the like leave nothing. Elements may lack
    end tags; a page cut off in the middle gives what it has.
    """
    found: list[tuple[str, str]] = []
    stack: list[tuple[str, str | None]] = []
    parts: list[str] = []

    def flush() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            found.append(("/".join(label for _, label in stack if label), text))
        parts.clear()

    at = 0
    while match := _TOKEN.search(page, at):
        at = match.end()
        closing, opening, attributes, text = match.groups()
        if text is not None:
            parts.append(text)
        elif opening:
            tag = opening.lower()
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif tag in VOID:
                parts.append(" ")
                if tag == "hr":
                    flush()
            else:
                label = _label(tag, attributes)
                if tag in INLINE and not _names(label) & ASIDE_NAMES:
                    stack.append((tag, None))
                    continue
                flush()
                while stack and (stack[-1][1] is None or stack[-1][0] == "p"):
                    stack.pop()
                if stack and stack[-1][0] in SINGLE.get(tag, ()):
                    stack.pop()
                    if tag == "tr" and stack and stack[-1][0] == "tr":
                        stack.pop()
                stack.append((tag, label))
        elif closing:
            tag = closing.lower()
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    if any(label for _, label in stack[depth:]):
                        flush()
                    del stack[depth:]
                    break
                if tag in INLINE and stack[depth][1]:
                    break
    flush()
    return found


def _names(label: str) -> set[str]:
    return {part for name in label.split(".")[1:] for part in re.split(r"[^a-z]+", name)}


@lru_cache(maxsize=100_000)
def is_aside(path: str) -> bool:
    """Whether a path leads outside the article: to menus, adverts, comments and so on."""
    steps = path.split("/")
    main = max((i for i, step in enumerate(steps) if step.split(".")[0] in MAIN), default=-1)
    for i, step in enumerate(steps):
        tag, *whole = step.split(".")
        names = _names(step)
        if tag in ASIDE or names & OUTER_NAMES:
            return True
        if tag == "header" and main < 0:
            return True
        if i < main and ASIDE_NAMES & set(whole):
            return True
        if i >= main and names & ASIDE_NAMES - ({"header"} if main >= 0 else set()):
            return True
    return False


def article_roots(slots: dict[str, int]) -> list[str]:
    """The elements that hold the article, given the varying characters of each slot.

    Elements marked as articles win. Otherwise it is the innermost element
    that holds most of the text outside menus, adverts and the like.
    """
    slots = {path: chars for path, chars in slots.items() if chars > 0 and not is_aside(path)}
    marked = set()
    for path in slots:
        steps = path.split("/")
        inner = [i for i, step in enumerate(steps) if step.split(".")[0] in MAIN]
        if inner:
            marked.add("/".join(steps[: inner[-1] + 1]))
    if marked:
        articles = {m for m in marked if m.rsplit("/", 1)[-1].startswith("article")}
        return sorted(articles or marked)
    inside: dict[str, int] = {}
    for path, chars in slots.items():
        steps = path.split("/")
        for depth in range(1, len(steps)):
            prefix = "/".join(steps[:depth])
            inside[prefix] = inside.get(prefix, 0) + chars
    most = [path for path, chars in inside.items() if chars > 0.7 * sum(slots.values())]
    return [max(most, key=lambda path: path.count("/"))] if most else sorted(slots)


def _around(path: str) -> list[str]:
    """The paths of an element and of all elements around it, from the outermost."""
    steps = path.split("/")
    return ["/".join(steps[:depth]) for depth in range(1, len(steps) + 1)]


def _host_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every page's tokens outside menus, adverts and the like; an element has no text.

    ``chars`` counts the text directly in an element, ``below`` all text in it.
    """
    for batch in slices(batches, 2):
        rows: list[tuple] = []
        for host, digest, page in zip(*(c.to_pylist() for c in batch.columns)):
            tokens: dict[tuple[str, str], list[int]] = {}
            for path, text in text_blocks(page):
                if is_aside(path):
                    continue
                for token in ((path, ""), (path, text)):
                    entry = tokens.setdefault(token, [0, 0, 0])
                    entry[0] += 1
                    entry[1] += len(text)
                for element in _around(path):
                    tokens.setdefault((element, ""), [0, 0, 0])[2] += len(text)
            rows += [(host, digest, path, xxhash.xxh3_64_intdigest(text) >> 1 if text else 0, *counts) for (path, text), counts in tokens.items()]
        columns = zip(*rows) if rows else [[]] * 7
        types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "page", "path", "text", "n", "chars", "below"])


def _nest(tokens: pd.DataFrame) -> pd.DataFrame:
    """The template of one host from the tokens that most of its pages share."""
    elements, texts = tokens[tokens["text"] == 0], tokens[(tokens["text"] != 0) & tokens["steady"] & (tokens["pages"] >= MIN_PAGES)]
    slots = dict(zip(elements["path"], elements["chars"]))
    varying = dict(zip(elements["path"], elements["below"]))
    vectors = dict(zip(elements["path"], elements["vector"]))
    # the elements around each text that are on the same pages
    classes = [[e for e in _around(path) if vectors.get(e) == vector] for path, vector in zip(texts["path"], texts["vector"])]
    for around, chars in zip(classes, texts["chars"]):
        for element in around:
            varying[element] -= chars
    fixed: list[int] = []
    for around, path, text, chars in zip(classes, texts["path"], texts["text"], texts["chars"]):
        if any(varying[element] > 0 for element in around):
            fixed.append(text)
            slots[path] -= chars
    roots = article_roots(slots)
    # an article that most pages of a host copy is still an article
    inside = tokens["path"].map(lambda path: any(step.split(".")[0] in MAIN for step in path.split("/")))
    fixed = sorted(set(fixed) - set(tokens.loc[inside, "text"]))
    return pd.DataFrame({"host": [tokens["host"].iloc[0]], "roots": [roots], "fixed": [fixed]})


def host_templates(pages: DataFrame) -> DataFrame:
    """The template of every host with enough different pages: host, roots and fixed.

    ``roots`` are the paths of the elements around the article, ``fixed`` the
    hashes of text that belongs to the template. Copies of a page count once.
    """
    tokens = pages.select("host", "page", "html").mapInArrow(_host_tokens, "host string, page long, path string, text long, n long, chars long, below long")
    once = tokens.groupBy("host", "path", "text", "page").agg(F.max("n").alias("n"), F.max("chars").alias("chars"), F.max("below").alias("below"))
    vectors = once.groupBy("host", "path", "text").agg(
        F.bit_xor(F.xxhash64("page")).alias("vector"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("chars").alias("chars"),
        F.sum("below").alias("below"),
        (F.min("n") == F.max("n")).alias("steady"),
    )
    sizes = pages.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("of")).filter(F.col("of") >= MIN_PAGES)
    shared = vectors.join(sizes, "host").filter(F.col("pages") >= SUPPORT * F.col("of"))
    return shared.select("host", "path", "text", "vector", "pages", "chars", "below", "steady").groupBy("host").applyInPandas(_nest, "host string, roots array<string>, fixed array<long>")


def article_text(page: str, roots: list[str] | None, fixed: list[int] | None) -> str:
    """The article of a page, one line per block, by its host's template.

    A page that has nothing where the template has the article, and a page
    of a host without a template, is judged by its own blocks alone.
    """
    blocks = text_blocks(page)
    dropped = set(fixed or ())

    def under(tops: list[str]) -> list[str]:
        inner = tuple(top + "/" for top in tops)
        return [
            text
            for path, text in blocks
            if (path in tops or path.startswith(inner)) and not is_aside(path) and not (dropped and xxhash.xxh3_64_intdigest(text) >> 1 in dropped)
        ]

    found = under(roots) if roots else []
    if not found:
        own: dict[str, int] = {}
        for path, text in blocks:
            own[path] = own.get(path, 0) + len(text)
        found = under(article_roots(own))
    return "\n".join(found)


def _articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2):
        ids, urls, pages, roots, fixed = batch.columns
        texts = [article_text(*row) for row in zip(pages.to_pylist(), roots.to_pylist(), fixed.to_pylist())]
        yield pa.RecordBatch.from_arrays([ids, urls, pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text.

    Takes page_id, url and html. Null html counts as empty, and a page
    without an article has empty text. Pages without a host in their url
    share one template, if they have one.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    whole = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = written(spark, host_templates(whole.withColumn("page", F.xxhash64("html"))), "page-templates")
    joined = whole.join(templates, "host", "left").select("page_id", "url", "html", "roots", "fixed")
    return joined.mapInArrow(_articles, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    return main_text(spark, load(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
