"""Main text of HTML pages by tag-path ratios.

All text nodes with the same path of tags from the root are taken together. A path with long text
per node, much punctuation and few links is content. The ratios are smoothed over paths that follow
each other on the page, fused into one score, and added up for each container (the part of a path
above paragraphs, headings, lists and tables). Containers that reach a share of the best one give
the text, with short ones of running text beside them and the headline above. Parts that a page itself names as navigation, notice, advert, form or comment are left out,
but not a wrapper that only bears such a name and holds the page's text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.words import pieces

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that run on inside a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that make up running text; a container is what stands above them.
_FLOW = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th caption figure figcaption address center details summary".split())
#: What a new element of a list or table ends if its end tag is missing; every block ends a paragraph.
_ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
#: Elements that never hold main text.
_ASIDE = frozenset("head nav footer aside form script style template noscript iframe object svg math select option button textarea dialog menu header title canvas audio video".split())
#: Words in class, id or role that name such a part.
_NAMES = frozenset("ad ads advert advertisement advertising adverts banner billboard breadcrumb breadcrumbs comment comments commentlist complementary consent contentinfo cookie "
                   "cookies dialog discussion disqus dropdown footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup "
                   "promo promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored sponsors subscribe toolbar widget".split())
#: Those of them for readers' replies, which may well be longer than the text they are about.
_REPLIES = frozenset("comment comments commentlist discussion disqus replies reply respond".split())
#: Running text, which bears such a name only as a whole word; a header is a caption there.
_TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 th thead tfoot caption figcaption blockquote pre dt dd".split())
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: What may stand in a head; anything else ends it.
_HEAD = frozenset("title style script noscript noframes template head html".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*(?:>|\Z)|[^<]++|<""", re.S)
_NAMED = re.compile(r"""(?:\s|^)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:[^"']|"[^"]*"|'[^']*')*?\s(?:hidden(?=[\s=/]|$)|style\s*=\s*(?:"[^"]*?|'[^']*?|[^\s"'>]*?)display\s*:\s*none)""", re.I)
_MARKS = re.compile(r"[.,;:!?…。、，！？]")


class Node(NamedTuple):
    """A run of text: its path, whether it stands in a link, whether a new block starts before it, and its named part."""

    path: tuple[str, ...]
    text: str
    linked: bool
    fresh: bool
    part: int


class Part(NamedTuple):
    """A form or an element named as no main text: the part around it, its depth, and whether it is for replies."""

    above: int
    depth: int
    replies: bool


def _is_hidden(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that hides it; other values may hold these words."""
    lower = attributes.lower()
    return ("hidden" in lower or "none" in lower) and bool(_HIDDEN.match(attributes))


def _part_names(name: str, attributes: str) -> frozenset[str]:
    """Words that name an element as no main text."""
    value = " ".join(filter(None, sum(_NAMED.findall(attributes), ()))).lower()
    return _NAMES.intersection(value.split()) - {"header"} if name in _TEXTS else _NAMES.intersection(re.split(r"[^a-z]+", value))


def _all_nodes(page: str, parts: list[Part]) -> Iterator[Node]:
    """Text nodes outside the elements that never hold main text; unclosed elements end with their parent.

    Named parts are added to ``parts``, whose first entry is the page.
    """
    path: list[str] = []
    within = [0]
    aside, fresh, links, at = 0, True, 0, 0
    lower = None

    def end() -> int:
        within.pop()
        return path.pop().endswith("!")

    while found := _TOKEN.match(page, at):
        at = found.end()
        closing, name = found[1], found[2]
        if name is None:
            if found[0][0] != "<" or found[0] == "<":
                if path and path[-1] == "head!" and not found[0].isspace():
                    aside -= end()
                if not aside:
                    yield Node(tuple(path), html.unescape(found[0]), links > 0, fresh, within[-1])
                    fresh = False
            continue
        name = name.lower()
        if name in _INLINE and name not in _VOID and (path and path[-1][:-1] in _INLINE or not closing and _is_hidden(found[3])):
            # A hidden inline element is on the path, and so are those in it.
            if not closing:
                aside += 1
                path.append(name + "!")
                within.append(within[-1])
            elif path[-1] == f"{name}!":
                aside -= end()
            continue
        if name in _INLINE:
            links = max(0, links + (-1 if closing else 1)) if name == "a" else links
            continue
        fresh = True
        if name in _VOID:
            continue
        if closing:
            if name in path or f"{name}!" in path:
                while path[-1].rstrip("!") != name:
                    aside -= end()
                aside -= end()
                links = 0
            continue
        if name in _RAW:
            lower = page.lower() if lower is None else lower
            stop = lower.find(f"</{name}", at) if len(lower) == len(page) else page.find(f"</{name}", at)
            at = len(page) if stop < 0 else stop
        while path and (path[-1].rstrip("!") == "p" or name in _ITEMS and path[-1].rstrip("!") in _ITEMS[name] or path[-1] == "head!" and name not in _HEAD or name == "body" and "head!" in path):
            aside -= end()
        off, part = False, within[-1]
        if name not in ("html", "body"):
            off = name in _ASIDE and name != "form" or _is_hidden(found[3])
            names = _part_names(name, found[3])
            if name == "form" or names and name not in ("main", "article"):
                parts.append(Part(part, len(path) + 1, parts[part].replies or not _REPLIES.isdisjoint(names)))
                part = len(parts) - 1
        aside += off
        path.append(name + "!" * off)
        within.append(part)


def text_nodes(page: str) -> list[Node]:
    """Text nodes that may be main text.

    If one named part alone holds more text than all that stands outside such parts, it is a wrapper
    and stays, with the parts around it. If there is running text besides, replies are no wrapper, and
    text counts only inside further elements: an advert may be longer than a short article.
    """
    parts = [Part(0, 0, False)]
    nodes = list(_all_nodes(page, parts))
    texts = [(node, size) for node in nodes if not node.linked and (size := len(node.text.strip()))]
    running = any(not node.part and not {"p", "article", "main"}.isdisjoint(node.path) for node, _ in texts)
    sizes = [0] * len(parts)
    for node, size in texts:
        own = parts[node.part]
        if not (node.part and running and (own.replies or len(node.path) == own.depth)):
            sizes[node.part] += size
    part = sizes.index(max(sizes))
    shown = {0}
    while part:
        shown.add(part)
        part = parts[part].above
    return [node for node in nodes if node.part in shown]


def main_text(page: str, share: float = 0.2) -> str:
    """The main text of one page; blocks are joined by a space and white space is one space."""
    nodes = text_nodes(page)
    paths: dict[tuple[str, ...], list[float]] = {}
    for node in nodes:
        size = len(node.text.strip())
        if size:
            count = paths.setdefault(node.path, [0.0, 0.0, 0.0, 0.0])
            count[0] += 1
            count[1] += size
            count[2] += len(_MARKS.findall(node.text))
            count[3] += size * node.linked
    order = list(paths)
    scores: dict[tuple[str, ...], float] = {}
    running: dict[tuple[str, ...], list[float]] = {}
    for i, path in enumerate(order):
        near = [paths[p] for p in order[max(0, i - 1) : i + 2]]
        ratio = sum(size / count for count, size, _, _ in near) / len(near)
        marks = sum(marks / count for count, _, marks, _ in near) / len(near)
        _, size, own_marks, linked = paths[path]
        container = _container(path)
        if "p" in path[len(container) :]:
            plain = running.setdefault(container, [0.0, 0.0])
            plain[0] += size - 2 * linked
            plain[1] += own_marks
        scores[container] = scores.get(container, 0.0) + (size - linked) * math.log1p(ratio) * math.log1p(1 + marks)
    if not scores:
        return ""
    least = share * max(scores.values())
    kept = {container for container, score in scores.items() if score >= least}
    # Sections of running text beside the text's own are part of it, however short, and so are further articles.
    beside = {k[:-1] for k in kept if k and k[-1] not in ("article", "main")}
    articles = any(k[-1:] == ("article",) for k in kept)
    kept |= {c for c, (plain, marks) in running.items() if c and plain > 0 and marks and (c[:-1] in beside or articles and c[-1] == "article")}
    parts = []
    for node, shown in zip(nodes, _shown(nodes, kept), strict=True):
        if shown:
            parts.append(" " * node.fresh + node.text)
        elif node.fresh:
            parts.append(" ")
    return " ".join("".join(parts).split())


def _shown(nodes: list[Node], kept: set[tuple[str, ...]]) -> list[bool]:
    """Which nodes stand in a kept container, or are a headline right above its text and of a higher rank."""
    inside = {path: any(container[: len(k)] == k for k in kept) for path in {node.path for node in nodes} for container in [_container(path)]}
    shown = [inside[node.path] for node in nodes]
    below = 0
    for i in range(len(nodes) - 1, -1, -1):
        rank = next((r for r, h in enumerate(_HEADINGS) if h in nodes[i].path), len(_HEADINGS))
        alone = not shown[i] and not nodes[i].linked and rank < below
        shown[i] = shown[i] or alone
        if nodes[i].text.strip() and not alone:
            below = rank if shown[i] else 0
    return shown


def _container(path: tuple[str, ...]) -> tuple[str, ...]:
    """An article or main part as a whole, else what stands above running text."""
    for whole in ("article", "main"):
        if whole in path:
            return path[: path.index(whole) + 1]
    end = len(path)
    while end and path[end - 1] in _FLOW:
        end -= 1
    return path[:end]


def extract_text(pages: DataFrame, *, keys: tuple[str, ...] = ("page_id", "url"), page: str = "html", share: float = 0.2) -> DataFrame:
    """Return ``keys`` and ``text`` for every row; a null or empty page has an empty text.

    ``share`` is the part of the best container's score that another one needs.
    """
    chosen = pages.select(*keys, F.col(page).alias("_page"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_page"):
            texts = [main_text(x or "", share) for x in batch.column("_page").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*keys, "text"])

    kinds = dict(chosen.dtypes)
    return chosen.mapInArrow(run, ", ".join(f"`{k}` {kinds[k]}" for k in keys) + ", text string")
