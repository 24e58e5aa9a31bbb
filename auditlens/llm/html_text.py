"""Main text of web pages, without what a site's pages share.

A page's elements are hashed with all they contain.  Spark counts on how many
pages of a host each such subtree stands, pages with the same article counting
once, and subtrees that recur on many pages are the site's template: they are
removed, and what is left is the text.

The text of menus, adverts and footers differs from page to page, but not the
way they are built.  So outside the article a subtree is known by its shape:
names, classes and the shapes of its parts, without texts, links and repeats.
Inside, where every paragraph has the same shape, it is known by its words, and
counters in boxes of their own don't matter.  Paragraphs of the article stay even when other pages repeat them.

A site with too few pages has no known template.  There, the text is what the
page names as its article, without elements whose name or class says that they
are something else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text
from auditlens.session import cut_lineage

SALTS = 64

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption caption summary".split())
BLOCKS = PROSE | frozenset(
    "address article aside body details dialog div dl fieldset figure footer form header hr html main menu nav ol"
    " section table tbody tfoot thead tr ul".split()
)
CONTENTS = frozenset(("article", "main"))
BOXES = BLOCKS - PROSE - CONTENTS
NEVER = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas"
    " audio video dialog menu".split()
)
# Words that mark what isn't the article.
_MARKS = (
    r"(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe"
    r"|nav\w*|menu|breadcrumbs?|footer|masthead|sidebar|aside|widget|related|recommended|share|sharing|social|comments?"
    r"|replies|disqus|login|signup|search|skip|complementary|contentinfo)"
)
# One is enough in a class or role; "has-sidebar" and the like only describe a page.
MARKED = re.compile(rf"(?:^|\s)(?!(?:no|has|with|without)[_-])(?:\S*[_-])?{_MARKS}(?=$|[\s_-])", re.IGNORECASE)
# An id is often made from a heading ("related-work"), so all its other words must be ones that name parts of a layout.
_LAYOUT = (
    r"(?:site|page|main|global|top|bottom|left|right|header|primary|secondary|area|bar|block|box|buttons?|container|content|form|icons?"
    r"|inner|items?|links?|list|outer|panel|section|thread|wrap|wrapper|articles|posts|stories|div|gpt|google|[0-9]+)"
)
MARKED_ID = re.compile(rf"(?:{_LAYOUT}-)*{_MARKS}(?:-(?:{_LAYOUT}|{_MARKS}))*", re.IGNORECASE)
NAMED_BY_ID = frozenset("div section header ul ol table td".split())
CONTAINERS = NAMED_BY_ID | {"article"}
CLOSES_P = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "html", "body", "summary"}
# An opening tag on the left ends an open element on the right, as browsers do.
SIBLINGS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"tr", "td", "th", "thead", "tbody"}, "option": {"option"},
}
LISTS = {"ul", "ol", "dl", "table", "menu"}


class Node:
    """An element: its name and classes, whether these rule it out, and its parts (texts and elements) in order."""

    __slots__ = ("name", "marks", "never", "ruled_out", "parts", "digest", "shape")

    def __init__(self, name: str, marks: str = "", never: bool = False, marked: bool = False):
        self.name, self.marks, self.never, self.ruled_out, self.parts = name, marks, never, never or marked, []
        self.digest = self.shape = 0


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def _close(self, names: set[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name in names:
                del self.open[depth:]
                return
            if self.open[depth].name in within:
                return

    def _marked_by_id(self, tag: str, attrs: list[tuple[str, str | None]], marks: str) -> bool:
        name = next((v for k, v in attrs if k == "id" and v), "") if tag in NAMED_BY_ID else ""
        if not MARKED_ID.fullmatch(name.strip().replace("_", "-")):
            return False
        # Inside an article, sections and cells are its own, whatever their id.
        own = tag in ("section", "td") or "section" in marks.split()
        return not (own and any(node.name == "article" for node in self.open))

    def _marked_by_class(self, tag: str, marks: str) -> bool:
        if not any(node.name in CONTENTS for node in self.open):
            return bool(MARKED.search(marks))
        # An article's own parts have classes of all kinds, so only a container with nothing but a layout's name is ruled out.
        return tag in CONTAINERS and any(MARKED_ID.fullmatch(mark.replace("_", "-")) for mark in marks.split())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in CLOSES_P:
            self._close({"p"}, LISTS | {"td", "th", "button"})
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], LISTS)
        marks = " ".join(v for k, v in attrs if k in ("class", "role") and v)
        hidden = any(k == "hidden" for k, _ in attrs)
        marked = bool(marks) and self._marked_by_class(tag, marks) or self._marked_by_id(tag, attrs, marks)
        node = Node(tag, marks, tag in NEVER or hidden, marked)
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        # Inline tags don't close the blocks around them.
        self._close({tag}, set() if tag in BLOCKS else set(BLOCKS))

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    """The page's tree; open elements end where browsers end them."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _walk(root: Node, ruled_out: bool = True) -> Iterator[Node]:
    stack = [root]
    while stack:
        node = stack.pop()
        if ruled_out or not node.ruled_out:
            yield node
            stack += [part for part in reversed(node.parts) if isinstance(part, Node)]


_NUMBERS = re.compile("[0-9]+")


def _digest(node: Node) -> int:
    whole = blake2b(node.name.encode(), digest_size=8)
    # Counters ("12 shares") stand in boxes of their own, not in paragraphs.
    box = node.name in BOXES and not any(part.name in BLOCKS for part in node.parts if isinstance(part, Node))
    for part in node.parts:
        if isinstance(part, str):
            whole.update(b"\0" + (_NUMBERS.sub("0", part) if box else part).strip().encode("utf-8", "replace"))
        else:
            whole.update(b"\1" + part.digest.to_bytes(8, "little", signed=True))
    return int.from_bytes(whole.digest(), "little", signed=True)


def _shape(node: Node) -> int:
    parts = sorted({part.shape for part in node.parts if isinstance(part, Node)})
    return hash((_name_hash(f"{node.name} {node.marks}"), *parts))


@lru_cache(maxsize=100_000)
def _name_hash(name: str) -> int:
    # Python's own hash of a text differs from process to process; that of numbers doesn't.
    return int.from_bytes(blake2b(name.encode("utf-8", "replace"), digest_size=7).digest(), "little")


def hash_subtrees(root: Node) -> None:
    """Give every element the hash of its words and that of its shape."""
    for node in reversed(list(_walk(root))):
        node.digest, node.shape = _digest(node), _shape(node)


def _length(node: Node, besides: str = "") -> int:
    """How much text an element has, without white space, ruled out elements and those named ``besides``."""
    length, stack = 0, [node]
    while stack:
        for part in stack.pop().parts:
            if isinstance(part, str):
                length += sum(map(len, part.split()))
            elif not part.ruled_out and part.name != besides:
                stack.append(part)
    return length


def _outermost(root: Node, names: tuple[str, ...], within: frozenset[str]) -> list[Node]:
    """Elements of these names that lie in no other such one; of ruled out elements, only those named ``within`` are seen."""
    found, stack = [], root.parts[::-1]
    while stack:
        part = stack.pop()
        if isinstance(part, str) or part.ruled_out and part.name not in within:
            continue
        if part.name in names:
            found.append(part)
        else:
            stack += reversed(part.parts)
    return found


def contents(root: Node) -> list[Node]:
    """The elements that hold the page's main text, in page order; none if the page names none.

    They are all articles, but <main> as a whole where most of its text
    stands outside articles.  Articles beside such a <main> are left out
    unless one is longer than it.  Ruled out elements count only if there are
    no others and they hold more text than the rest of the page.
    """
    for within in (frozenset(), CONTENTS, CONTENTS | BLOCKS):
        found, mains = [], []
        for top in _outermost(root, ("article", "main"), within):
            inner = _outermost(top, ("article",), within) if top.name == "main" else []
            if top.name == "main" and (not inner or _length(top, "article") > sum(map(_length, inner))):
                mains.append(top)
                inner = []
            found += inner or [top]
        beside = [_length(node) for node in found if node.name == "article"]
        if mains and beside and sum(map(_length, mains)) >= max(beside):
            found = mains
        if found and (not within or sum(map(_length, found)) > _length(root)):
            return found
    return []


def _around(root: Node, chosen: list[Node]) -> set[Node]:
    """The elements that hold a chosen one."""
    inside, around = set(chosen), set()
    for node in reversed(list(_walk(root))):
        if any(part in inside or part in around for part in node.parts if isinstance(part, Node)):
            around.add(node)
    return around


def template_candidates(root: Node) -> tuple[int, set[int]]:
    """The hash of the page's content, and the hashes of blocks that may belong to the site's template."""
    hash_subtrees(root)
    found = contents(root)
    own = {node.digest for content in found for node in _walk(content) if node.name in PROSE}
    blocks = {node.digest for node in _walk(root) if node.name in BLOCKS and node is not root and node.parts} - own
    if found:
        inside = {node for content in found for node in _walk(content)}
        blocks |= {node.shape for node in set(_walk(root)) - inside - _around(root, found) if node.name in BLOCKS}
    if len(found) == 1:
        return found[0].digest, blocks - {found[0].digest}
    if found:
        root = Node("html")
        root.parts = found
        root.digest = _digest(root)
    return root.digest, blocks


def main_text(root: Node, template: frozenset[int] | set[int]) -> str:
    """Text blocks of the page in order, without the site's template; of its contents alone if no template is known.

    An article that stands on many pages is template too, unless the page has no other.
    """
    found = contents(root)
    kept = [node for node in found if node.digest not in template] or found or [root]
    chosen = frozenset(kept)
    around = _around(root, kept) if found and template else frozenset()
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(line).split())
        if text:
            blocks.append(text)
        line.clear()

    def left_out(part: Node, inside: bool) -> bool:
        if part in chosen or part in around:
            return False
        if inside:
            return part.ruled_out or part.digest in template or (not found and part.name == "header")
        return part.never or part.shape in template or part.digest in template or part in found

    # Each part comes with whether it lies inside the contents.
    stack: list = [(root, False)] if around else [(node, True) for node in reversed(kept)]
    while stack:
        part, inside = stack.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part is not root and left_out(part, inside):
            continue
        elif part.name == "br":
            line.append(" ")
        else:
            if part.name in BLOCKS:
                end_block()
                stack.append((None, inside))
            stack += [(below, inside or part in chosen) for below in reversed(part.parts)]
    end_block()
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.2) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    A subtree belongs to a host's template when it stands on at least
    ``min_pages`` of its pages with different content, and on ``min_share``
    of them; a host without any such subtree has no known template.  White space inside a block becomes one space and blocks are
    joined by a line break.  A null or empty page has an empty text; a null
    url is a host of its own; rows that repeat a page are answered one by
    one; an empty table gives no rows; other columns are ignored.
    """
    rows = pages.select("page_id", "url", whole_text("html").alias("html"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [template_candidates(parse(html.as_py())) for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.int64()), pa.array([list(f[1]) for f in found], pa.list_(pa.int64()))],
                ["host", "content", "blocks"],
            )

    # Pages with equal content are one page of the site, however often they were copied.
    hashed = cut_lineage(
        rows.select(host.alias("host"), "html").mapInArrow(hash_blocks, "host string, content long, blocks array<long>")
        .dropDuplicates(["host", "content"])
    )
    sizes = hashed.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    recurring = (
        hashed.select("host", F.explode("blocks").alias("block")).groupBy("host", "block").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_pages)
        .join(sizes, "host").where(F.col("n") >= min_share * F.col("pages"))
    )
    # At min_share of a site's pages, a page's blocks bound how many a host can have.
    templates = recurring.groupBy("host").agg(F.collect_list("block").alias("template"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, template in zip(batch.column(2), batch.column(3)):
                root, known = parse(html.as_py()), frozenset(template.as_py() or ())
                if known:
                    hash_subtrees(root)
                texts.append(main_text(root, known))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # One host may hold a third of all pages, so its pages are dealt to SALTS tasks and its template to each.
    salted = templates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumns({"host": host, "salt": F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")})
    joined = dealt.join(salted, ["host", "salt"], "left").select("page_id", "url", "html", "template")
    texts = joined.mapInArrow(extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
