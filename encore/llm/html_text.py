"""Main text of web pages by two passes of rules over their blocks."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from encore.llm.frames import map_texts

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this
to was were which will with you
als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für ich im ist mit nach nicht sich sie
sind und von war wie zu zum zur
au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous ou par pas pour que qui sa se ses son
sont sur un une vous
al como con del el era ella ellos eran esta este las lo los más no para pero por se su sus también una y
""".split())

# Comments and elements whose text is no prose, with everything inside them.  Only comments, scripts and styles run to
# the page's end if nothing closes them.
UNREAD = re.compile(r"""
    <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<flat>noscript|iframe|select|textarea|button)\b[^>]*>[^<]*+(?:<(?!/?(?P=flat)\b)[^<]*+)*+</(?P=flat)\s*>
    | <![^<>]*> | <\?[^<>]*>""", re.I | re.S | re.X)
# A head that nothing closes ends before the first element that cannot stand in it.
HEAD = re.compile(r"""<head\b[^<>]*>(?:
    (?:[^<]++|<(?!/head\b|body\b))*+</head\s*>
    | (?:\s++|<title\b[^<>]*>[^<]*+</title\s*>|<(?:base|link|meta)\b[^<>]*>)*+)""", re.I | re.X)
DRAWINGS = re.compile(r"<(/?)(template|svg|math|object)\b[^<>]*>", re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)[^<>]*>")
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span
strike strong sub sup time tt u var wbr""".split())
CONTAINERS = frozenset("""article aside body details dialog div dl fieldset figure footer form header main menu nav ol
section table ul""".split())
SIDE_ELEMENTS = frozenset("aside dialog footer form menu nav".split())
SIDE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices notification pagination
popup promo promoted recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe
toolbar widget complementary contentinfo search""".split())

# Of these, the names of places that hold articles of their own.
OTHER_ARTICLES = frozenset("comment comments disqus promoted recommended related replies sponsored".split())
# Words that make a class name speak of the page, as in has-sidebar or comments-open, and not of the element.
STATE_WORDS = frozenset("has with without no is not open closed enabled disabled page layout".split())

CERTAIN = 2

SHORT_CHARS = 70
LINKS_HIGH = 0.5
STOP_WORDS_HIGH = 0.2
STOP_WORDS_LOW = 0.08

TEXT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])


@dataclass
class Block:
    """Text between two block boundaries, and where it stands."""

    text: str
    link_chars: int
    main: bool  # inside an article or main element
    region: int  # number of that element, 0 outside


def without_drawings(page: str) -> str:
    """The page without templates, drawings, formulas and embedded objects, each up to its next closing tag.

    Where nothing closes one, only its tag is no text.
    """
    tags = list(DRAWINGS.finditer(page))
    if not tags:
        return page
    closed: dict[str, int] = {}
    ends = []
    for tag in reversed(tags):
        if tag[1]:
            closed[tag[2].lower()] = tag.end()
        ends.append(0 if tag[1] else closed.get(tag[2].lower(), 0))
    kept, at = [], 0
    for tag, end in zip(tags, reversed(ends), strict=True):
        if end and tag.start() >= at:
            kept.append(page[at:tag.start()])
            at = end
    return " ".join([*kept, page[at:]])


def page_forms(page: str) -> set[int]:
    """Where the forms begin that hold the page itself: an article or main element, or more than half of the page."""
    found, held = set(), None
    for tag in re.finditer(r"<(/?)(form|article|main)\b", page, re.I):
        if tag[2].lower() != "form":
            if held is not None:
                found.add(held)
        elif tag[1]:
            if held is not None and 2 * (tag.start() - held) > len(page):
                found.add(held)
            held = None
        elif held is None:  # forms do not nest
            held = tag.start()
    if held is not None and 2 * (len(page) - held) > len(page):
        found.add(held)
    return found


def blocks(page: str) -> list[Block]:
    """Blocks of a page in order, without those in elements beside the main text, such as menus and comments."""
    page = without_drawings(HEAD.sub(" ", UNREAD.sub(" ", page), count=1))
    own_forms = page_forms(page)
    found: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    stack: list[tuple[str, int, int]] = []  # open containers: name, whether beside the main text, region
    in_link = False
    regions = at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        side, region = (stack[-1][1], stack[-1][2]) if stack else (False, 0)
        if text and not side:
            found.append(Block(text, len(" ".join(html.unescape("".join(links)).split())), region > 0, region))
        parts.clear()
        links.clear()

    for tag in TAG.finditer(page):
        parts.append(page[at:tag.start()])
        if in_link:
            links.append(parts[-1])
        at = tag.end()
        ends, name, attributes = tag[1] or tag[4], (tag[2] or tag[5]).lower(), tag[3] or ""
        if name == "a":
            in_link = not ends
        elif name == "br":
            parts.append(" ")
        elif name not in INLINE:
            close()
            if name in CONTAINERS and ends:
                names = [s[0] for s in stack]
                if name in names:
                    del stack[len(names) - 1 - names[::-1].index(name):]
                in_link = False
            elif name in CONTAINERS and not attributes.endswith("/"):
                side, region = (stack[-1][1], stack[-1][2]) if stack else (False, 0)
                if name in ("article", "main"):
                    # The page's first is its main text, whatever the classes around it say.
                    side = side if regions or side == CERTAIN else False
                    regions += 1
                    region = regions
                beside = False if tag.start() in own_forms else _beside(name, attributes, region)
                stack.append((name, max(side, beside), region))
    parts.append(page[at:])
    close()
    return found


def _beside(name: str, attributes: str, region: int) -> int:
    """Whether a container holds text beside the main one, by its element, names or visibility; ``CERTAIN`` if no article in it counts."""
    if name in SIDE_ELEMENTS or name == "header" and not region or HIDDEN.search(attributes):
        return CERTAIN
    if name in ("article", "main", "body"):
        return False
    names = [n for m in ATTRIBUTE.finditer(attributes) for n in (m[2] or m[3] or m[4] or "").lower().split()]
    return max((_names_side_text(re.split(r"[^a-z]+", n)) for n in names), default=False)


def _names_side_text(words: list[str]) -> int:
    """Whether a class name such as comments, site-footer or cookie-notice names text beside the main one."""
    ends = {words[0], words[-1]}
    if ends.isdisjoint(SIDE_NAMES) or not STATE_WORDS.isdisjoint(words):
        return False
    return True if ends.isdisjoint(OTHER_ARTICLES) else CERTAIN


def stop_word_density(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)


def in_known_language(found: list[Block]) -> bool:
    """Whether the long blocks of a page, links aside, have stop words to judge them by."""
    long = [b.text for b in found if len(b.text) >= SHORT_CHARS and b.link_chars <= LINKS_HIGH * len(b.text)]
    return not long or any(stop_word_density(t) >= STOP_WORDS_HIGH for t in long) or stop_word_density(" ".join(long)) >= STOP_WORDS_LOW


def first_pass(block: Block, known_language: bool = True) -> bool | None:
    """Whether a block is main text by its own measures; None where they do not decide.

    Many links decide against a block.  A long block is main text if it has many stop
    words, and not if it has few, unless it stands in an article: lists of names or
    numbers occur there too.  Short blocks stay open.  On a page in a language without
    known stop words, every long block without many links is main text.
    """
    if block.link_chars > LINKS_HIGH * len(block.text):
        return False
    if len(block.text) < SHORT_CHARS:
        return None
    if not known_language:
        return True
    density = stop_word_density(block.text)
    if density >= STOP_WORDS_HIGH:
        return True
    return False if density < STOP_WORDS_LOW and not block.main else None


def main_text(page: str) -> str:
    """The main text of a page, one line per block; empty if there is none.

    After the first pass, each open block takes the label of the nearest decided block
    of the same article, or of the same page outside articles; the earlier one counts
    if two are equally near and differ.  Without any decided block there, text in an
    article is kept and other text is not.
    """
    found = blocks(page)
    known = in_known_language(found)
    labels = [first_pass(b, known) for b in found]
    nearest: list[tuple[float, bool]] = [(float("inf"), b.main) for b in found]
    for order in (range(len(found)), reversed(range(len(found)))):
        last: dict[int, int] = {}
        for i in order:
            region = found[i].region
            if labels[i] is not None:
                last[region] = i
            elif region in last and abs(i - last[region]) < nearest[i][0]:
                nearest[i] = (abs(i - last[region]), labels[last[region]])
    keep = [near[1] if label is None else label for label, near in zip(labels, nearest, strict=True)]
    return "\n".join(b.text for b, kept in zip(found, keep, strict=True) if kept)


def extract_text(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its code points.

    A null or empty page has an empty text.  ``keep`` names the columns to carry, by
    default all but the page; those that have the name of an added one are replaced.
    """

    def compute(texts: list[str]) -> list[list]:
        made = [main_text(t) for t in texts]
        return [made, [len(t) for t in made]]

    return map_texts(pages, html_col, TEXT, lambda: compute, [c for c in pages.columns if c != html_col] if keep is None else keep)
