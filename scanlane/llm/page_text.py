"""Main text of web pages, without the parts that a site repeats on every page.

Each page is read into a tree of elements.  Subtrees are hashed by tag and
text, and Spark counts on how many different pages of each host a hash occurs.  Subtrees that
recur on a large share of a host's pages are its template and are deleted.
Elements that HTML itself marks as page furniture (menus, headers, footers,
sidebars, forms, scripts, and boxes named as adverts, notices or comments) go as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from scanlane.llm.url_rules import url_host
from scanlane.sources.lake import materialize

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template xmp".split())
#: Elements whose text stands in a block of its own.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold running text.
_TEXT = frozenset("a b blockquote code em h1 h2 h3 h4 h5 h6 i p pre q span strong u".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Parts of lists and tables.
_PIECES = frozenset("dd dt li td th tr".split())
_TABLE = frozenset("caption tbody tfoot thead".split())
#: Elements that never belong to the main text.
_FURNITURE = frozenset(
    "aside audio button canvas datalist dialog footer form head header iframe input menu nav noscript object script search select style svg"
    " template textarea title video".split()
)
#: Words in an element's class, id or role that mark it as page furniture.
_MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " disqus footer masthead menu nav navbar navigation newsletter notice pager pagination popup promo promoted promotion related replies search share sharing"
    " sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing about what a box holds.
_BOXES = frozenset("area block box container content inner list section wrap wrapper".split())
#: A start tag of the first kind ends an open element of the second.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|</([a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"
    r"|<([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
    re.DOTALL,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)


def _is_mark(name: str) -> bool:
    """Whether a class, id or role names furniture: as a whole ('sidebar'), or as what a compound is ('site-sidebar', 'commentList').

    What only has or lacks furniture is none: 'with-sidebar', 'comments-closed'.
    """
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    while len(words) > 1 and words[-1] in _BOXES:
        words.pop()
    return bool(words) and words[-1] in _MARKS and words[0] not in ("with", "has", "no", "without")


@dataclass
class Element:
    tag: str
    furniture: bool = False
    parts: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """The tree of a page's elements.  Open elements are closed where HTML implies it; nothing is rejected."""
    root = Element("html")
    stack, at = [root], 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            stack[-1].parts.append(unescape(text))
        if not found:
            break
        at = found.end()
        closed, opened = (found[1] or "").lower(), (found[2] or "").lower()
        if closed:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == closed), 0)
            if depth:
                del stack[depth:]
        elif opened in _RAW:
            end = re.compile(rf"</{re.escape(opened)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif opened in _VOID:
            stack[-1].parts.append(Element(opened))
        elif opened:
            ends = _CLOSES.get(opened, set()) | ({"p"} if opened in _BLOCKS else set())
            while len(stack) > 1 and stack[-1].tag not in _BLOCKS - ends and any(x.tag in ends for x in stack[-3:]):
                stack.pop()
            names = [name for m in _NAMED.findall(found[3]) for name in "".join(m).split()]
            furniture = opened in _FURNITURE or any(map(_is_mark, names)) or bool(_HIDDEN.search(found[3]))
            element = Element(opened, furniture and opened not in ("html", "body", "article", "main"))
            stack[-1].parts.append(element)
            stack.append(element)
    return root


def _walk(root: Element, furniture: bool = True) -> Iterator[tuple[Element, bool]]:
    """Every element, before its parts and, marked True, after them.  Depth is not limited by the call stack."""
    todo = [(root, False)]
    while todo:
        element, after = todo.pop()
        yield element, after
        if not after:
            todo.append((element, True))
            todo += [(x, False) for x in reversed(element.parts) if isinstance(x, Element) and (furniture or not x.furniture)]


def main_part(root: Element) -> tuple[list[Element], bool]:
    """The outermost articles or main elements, and True; else the whole page and False."""
    found, inside = [], 0
    for element, after in _walk(root):
        if element.tag in ("article", "main"):
            if not inside and not after:
                found.append(element)
            inside += -1 if after else 1
    return (found, True) if found else ([root], False)


def _digest(*parts: object) -> int:
    own = blake2b("\0".join(map(str, parts)).encode("utf-8", "surrogatepass"), digest_size=8)
    return int.from_bytes(own.digest(), "little", signed=True)


def _wrap_loose_text(root: Element) -> set[int]:
    """Put text that stands beside blocks into elements without a tag; return the id() of all elements that are or hold blocks."""
    found = set()
    for element, after in _walk(root, furniture=False):
        if not after:
            continue
        beside = [isinstance(x, Element) and (id(x) in found or x.tag in _BLOCKS) for x in element.parts]
        if any(beside):
            parts: list[Element | str] = []
            for block, run in groupby(zip(beside, element.parts, strict=True), key=lambda x: x[0]):
                own = [x for _, x in run]
                if not block and any(isinstance(x, Element) or x.strip() for x in own):
                    own = [Element("", parts=own)]
                    found.add(id(own[0]))
                parts += own
            element.parts = parts
        if element.tag in _BLOCKS or any(beside):
            found.add(id(element))
    return found


def _is_data(table: Element) -> bool:
    """Whether a table lists values: two rows or more with several cells, and one line of text at most in each cell."""
    rows, lines = [0], 0
    for element, after in _walk(table, furniture=False):
        if element is table or after:
            continue
        if element.tag == "table":
            return False
        if element.tag == "tr":
            rows.append(0)
        elif element.tag in ("td", "th"):
            rows[-1] += 1
            lines = 0
        elif element.tag == "br":
            return False
        elif not element.tag or element.tag in _BLOCKS - _TABLE:
            lines += 1
            if lines > 1:
                return False
    return sum(n > 1 for n in rows) > 1


def subtree_hashes(roots: list[Element], marked: bool, notices: bool = False) -> tuple[int, dict[int, tuple[int, ...]]]:
    """A hash of the whole content, and by id() the hashes of each subtree that may be a template.

    Words inside a sentence, headings and values in a table of data are never templates of their own.  Items and
    cells are common by chance, so their hashes hold their place, counted from the start and from the end; in a marked
    article they are its text.  So are its paragraphs: they have no hash, or with ``notices`` those of their place.
    """
    whole: list[int] = []
    found: list[tuple[Element, bool, int, int, int]] = []
    count = 0
    for root in roots:
        standing = _wrap_loose_text(root)
        hashes: dict[int, int] = {}
        titles: set[int] = set()
        opened: list[int] = []
        data = 0
        for element, after in _walk(root, furniture=False):
            if not after:
                opened.append(count)
                count += id(element) in standing
                data += bool(data) or (element.tag == "table" and _is_data(element))
                continue
            first = opened.pop()
            data -= bool(data)
            inner = [hashes.get(id(x), 0) if isinstance(x, Element) else " ".join(x.split()) for x in element.parts]
            if any(inner):
                hashes[id(element)] = _digest(element.tag, *inner)
                if element.tag in _HEADINGS or all(id(x) in titles for x, own in zip(element.parts, inner, strict=True) if own):
                    titles.add(id(element))
                text = marked and (element.tag in _TEXT or not element.tag)
                own = id(element) in titles or (marked and element.tag in _PIECES) or (text and not notices)
                if element is not root and id(element) in standing and not data and not own:
                    found.append((element, text or element.tag in _PIECES, hashes[id(element)], first, count))
        whole.append(hashes.get(id(root), 0))
    return _digest(*whole), {
        id(x): (_digest(own, "from start", first), _digest(own, "from end", count - last)) if placed else (own,)
        for x, placed, own, first, last in found
    }


def blocks(roots: list[Element], deleted: set[int]) -> Iterator[str]:
    """Texts between block boundaries in page order, with white space folded."""
    words: list[str] = []
    for root in roots:
        todo: list[Element | str | None] = [root]
        while todo:
            part = todo.pop()
            if isinstance(part, str):
                words.append(part)
                continue
            if part is not None and part.tag == "br":
                words.append(" ")
                continue
            if part is None or part.tag in _BLOCKS:
                if text := " ".join("".join(words).split()):
                    yield text
                words = []
            if part is not None and not part.furniture and id(part) not in deleted:
                if part.tag in _BLOCKS:
                    todo.append(None)
                todo += reversed(part.parts)
    if text := " ".join("".join(words).split()):
        yield text


def _parsed(html: pa.Array, notices: pa.Array) -> Iterator[tuple[list[Element], int, dict[int, tuple[int, ...]]]]:
    for value, also in zip(html, notices, strict=True):
        roots, marked = main_part(parse(value.as_py() or ""))
        yield roots, *subtree_hashes(roots, marked, also.as_py())


@F.arrow_udf(StructType().add("content", LongType()).add("subtrees", ArrayType(LongType())))
def _subtrees(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for html, notices in batches:
        rows = [(content, sorted({x for own in hashes.values() for x in own})) for _, content, hashes in _parsed(html, notices)]
        columns = [pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], pa.list_(pa.int64()))]
        yield pa.StructArray.from_arrays(columns, ["content", "subtrees"])


@F.arrow_udf(StringType())
def _text_without(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for html, notices, templates in batches:
        texts = []
        for (roots, _, hashes), known in zip(_parsed(html, notices), templates, strict=True):
            template = set(known.as_py() or ())
            texts.append("\n\n".join(blocks(roots, {at for at, own in hashes.items() if not template.isdisjoint(own)})))
        yield pa.array(texts, pa.string())


def site_templates(pages: DataFrame, share: float = 0.1, least_pages: int = 10, notices: bool = False) -> DataFrame:
    """host and templates: hashes of the subtrees that occur on at least ``share`` of a host's pages.

    Pages of a host with the same content count as one, so that a page isn't taken for a template because it
    has copies.  A host has at most (subtrees of a page) / ``share`` templates, however many pages it has.
    """
    hosts = pages.select(url_host(F.col("url")).alias("host"), _subtrees("html", F.lit(notices)).alias("page"))
    contents = hosts.groupBy("host", "page.content").agg(F.first("page.subtrees").alias("subtrees"))
    # A null subtree on every page counts the pages.
    subtrees = contents.select("host", F.explode(F.array_append("subtrees", F.lit(None).cast("bigint"))).alias("subtree"))
    seen = materialize(subtrees.groupBy("host", "subtree").agg(F.count("*").alias("seen")).where(F.col("seen") >= least_pages))
    sizes = seen.where("subtree IS NULL").select("host", F.col("seen").alias("pages"))
    common = seen.where("subtree IS NOT NULL").join(sizes, "host").where(F.col("seen") >= share * F.col("pages"))
    return common.groupBy("host").agg(F.collect_list("subtree").alias("templates"))


def extract_text(pages: DataFrame, share: float = 0.1, least_pages: int = 10, notices: bool = False) -> DataFrame:
    """page_id, url and text of every page.

    ``pages`` has page_id, url and html; other columns are left out.  The text is
    that of the page's articles or main elements, or of the whole page if it has none.  Blocks
    are joined by an empty line.  With ``notices``, paragraphs inside articles also go if they recur
    at the same place, counted from the article's start or end: adverts and notices without a mark of their own.  A null or empty page has an empty text.  Pages without a host are counted as one site.
    """
    templates = materialize(site_templates(pages, share, least_pages, notices)).withColumnRenamed("host", "of_host")
    joined = pages.select("page_id", "url", "html").join(templates, url_host(F.col("url")) == F.col("of_host"), "left")
    return joined.select("page_id", "url", _text_without("html", F.lit(notices), "templates").alias("text"))
