"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table

#: Elements that start or end a block of text; all others are part of the running text.
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address hr nav header footer aside form fieldset details summary dialog menu".split()
)
#: Elements whose parts count as one, as items and cells are short.
WHOLE = frozenset("ul ol dl table".split())
#: Headings have no score of their own: they go with the text beside them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 caption figcaption summary".split())
#: How many levels of the tree a path's text counts for, and its share at each further one.
LEVELS, SHARE = 4, 0.5
#: The text around a path weighs as much as so many blocks of its own.
PRIOR = 2
#: Elements without an end tag.
VOID = frozenset("br hr img input meta link source wbr col area base embed track param".split())
#: Elements that never hold the article.
OUTSIDE = frozenset("head nav footer aside form menu dialog button select textarea fieldset".split())
#: Classes, ids and roles that name what surrounds an article.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar footer header masthead comment comments reply replies disqus related share sharing social "
    "newsletter subscribe login search".split()
)
#: Words that may stand before or after such a name without changing what it names.
_BEFORE = frozenset("site top bottom global".split())
_AFTER = frozenset("area list box bar buttons links widget".split())
_SKIPPED = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|title)\b.*?(?:</\1\s*>|$)|<[!?][^>]*>", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|$)")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_MARKS = re.compile(r"[.,;:!?…。，、！？]")
#: An open element of the first kind ends where one of the second kind starts.
_IMPLIED_END = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


def _names_outside(attributes: str) -> bool:
    """Whether a class, id or role as a whole names the element as no part of an article.

    ``sidebar``, ``site-header`` and ``cookie-notice`` do; ``has-sidebar`` and ``entry-header`` do not.
    """
    for name in " ".join(m.strip("\"'") for m in _NAMED.findall(attributes)).lower().split():
        words = re.split("[_-]+", name.strip("_-"))
        words = words[words[0] in _BEFORE :]
        words = words[: len(words) - (len(words) > 1 and words[-1] in _AFTER)]
        if words and OUTSIDE_NAMES.issuperset(words):
            return True
    return False


class Paths:
    """The tag paths of a page as a tree, each with a number; 0 is the page itself."""

    def __init__(self):
        self.parent, self.name, self._known = [0], [""], {}

    def below(self, path: int, name: str) -> int:
        if (path, name) not in self._known:
            self._known[path, name] = len(self.parent)
            self.parent.append(path)
            self.name.append(name)
        return self._known[path, name]

    def upwards(self, path: int) -> list[int]:
        """The path and those above it, as far as its text counts."""
        out = [path]
        while path and len(out) <= LEVELS:
            path = self.parent[path]
            out.append(path)
        return out


def text_blocks(page: str, outside_names: frozenset[str] = OUTSIDE) -> tuple[Paths, list[tuple[int, str, bool, int, bool]]]:
    """The page's tag paths, and its blocks in page order: path, text, whether it lies outside any
    article, linked characters, and whether it lies in an ``article`` element.

    A list or table and all in it have the same path.  Elements around an ``article`` or ``main``
    element do not put it outside, unless another one or more text stands free of such elements.
    """
    paths, blocks, parts, linked, in_link = Paths(), [], [], 0, False
    # Open elements: name, path, outside within the innermost article, outside around it, in main or article, in article.
    stack = [("", 0, False, False, False, False)]
    opened: dict[str, int] = defaultdict(int)
    page = _SKIPPED.sub("", page)

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((*stack[-1][1:], text, linked))
        parts.clear()
        linked = 0

    def leave() -> str:
        name = stack.pop()[0]
        opened[name] -= 1
        return name

    at = 0
    for tag in _TAG.finditer(page):
        between = page[at : tag.start()]
        parts.append(between)
        linked += len(between) * in_link
        at, name = tag.end(), tag[2].lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not tag[1]
        if name not in BLOCKS:
            continue
        close()
        in_link = False
        if tag[1]:
            while opened[name] and leave() != name:
                pass
            continue
        if name in _IMPLIED_END.get(stack[-1][0], ()):
            leave()
        if name not in VOID:
            _, path, within, around, inside, in_article = stack[-1]
            out = name in outside_names or name == "header" and not inside or name not in ("html", "body") and _names_outside(tag[3])
            path = path if paths.name[path] in WHOLE else paths.below(path, name)
            if name in ("article", "main"):
                entry = (name, path, False, within or around or out, True, in_article or name == "article")
            else:
                entry = (name, path, within or out, around, inside, in_article)
            stack.append(entry)
            opened[name] += 1
    parts.append(page[at:])
    close()
    free = any(inside and not (within or around) for _, within, around, inside, *_ in blocks)
    free |= sum((len(text) - links) * (-1 if around else 1) for _, within, around, _, _, text, links in blocks if not within) > 0
    return paths, [(path, text, within or around and free, links, in_article)
                   for path, within, around, _, in_article, text, links in blocks]


def path_scores(paths: Paths, blocks: list[tuple[int, str, int]]) -> dict[int, float]:
    """Score of every path from its blocks (path, text, linked characters).

    The lengths and the punctuation of the blocks of a path are divided by the number of blocks.
    Both ratios are smoothed by those of other paths near in the tree, whose text counts half as much
    at each further step, and fused by their geometric mean.  So a single short block is judged
    by the text around it, and a path with many blocks by its own.  Neighbouring blocks of a list
    or table count as one.
    """
    totals: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    last = -1
    for path, text, linked in blocks:
        total = totals[path]
        total[0] += max(0, len(text) - linked)
        total[1] += len(_MARKS.findall(text)) * (linked < len(text) / 2)
        total[2] += path != last or paths.name[path] not in WHOLE
        last = path
    around: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for path, total in totals.items():
        for level, above in enumerate(paths.upwards(path)):
            around[above] = [a + t * SHARE**level for a, t in zip(around[above], total, strict=True)]
    scores = {}
    for path, own in totals.items():
        above = paths.upwards(path)
        near = [sum((around[a][i] - own[i] * SHARE**level) * SHARE**level for level, a in enumerate(above)) for i in range(3)]
        prior = PRIOR if near[2] > 1e-9 else 0
        length, marks = ((own[i] + prior * near[i] / (near[2] or 1)) / (own[2] + prior) for i in range(2))
        scores[path] = (length * (1 + marks)) ** 0.5
    return scores


def main_text(page: str | None, threshold: float = 0.5) -> str:
    """The article of a page, one line per block; empty if there is none.

    Every path is scored by ``path_scores``, inside an ``article`` element too, and its blocks are
    taken if it reaches ``threshold`` times the best score.  Headings go with the text beside or
    below them.  Where a page has ``article`` elements, only these are searched.  Left out are
    lists of links and whatever lies in elements that are not part of an article.  A form is such
    an element, unless it holds all text of the page.
    """
    paths, found = text_blocks(page or "")
    if all(outside for _, _, outside, _, _ in found):
        paths, found = text_blocks(page or "", OUTSIDE - {"form"})
    in_article = any(inside and not outside for _, _, outside, _, inside in found)
    blocks = [(path, text, linked) for path, text, outside, linked, inside in found if not outside and inside >= in_article]
    beside: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for path, text, linked in blocks:
        beside[path][0] += len(text)
        beside[path][1] += linked

    def link_list(path: int, text: str, linked: int) -> bool:
        return linked * 2 > len(text) and beside[path][1] * 2 > beside[path][0]

    blocks = [block for block in blocks if not link_list(*block)]
    bodies = [block for block in blocks if paths.name[block[0]] not in HEADINGS]
    scores = path_scores(paths, bodies or blocks)
    least = threshold * max(scores.values(), default=0)
    taken = {path for path, score in scores.items() if score >= least}
    near = {above for path in taken for above in paths.upwards(path)[1:]}
    taken |= {path for path, _, _ in blocks if paths.name[path] in HEADINGS and not near.isdisjoint(paths.upwards(path)[1:3])}
    return "\n".join(text for path, text, _ in blocks if path in taken)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of (page_id, url, html).

    Null and empty pages have an empty text; repeated rows stay.
    """

    @F.pandas_udf("string")
    def main_texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    found = pages.select("page_id", "url", main_texts(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
