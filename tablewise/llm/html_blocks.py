"""Text blocks of a web page with the style path of the element that holds them."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>""",
    re.S)
NAMES = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Inside a line of text; their tags neither end a word nor start a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split())
# Their content is not text of the page.
RAW = frozenset("script style template noscript iframe object svg math canvas audio video title textarea xmp".split())
# Never part of an article, unless they are wrapped around one that is marked.
APART = frozenset("nav aside footer button select dialog menu head label legend datalist".split())
# An article inside these is a teaser or a comment, not the page's own.
OTHERS = frozenset("nav aside footer disqus_thread related".split())
# A class, role or id is judged as a whole: one of these words, with nothing but words for a box
# around it ("ad-banner", but not "has-sidebar").  Other names are judged by how their texts recur.
COMMENTS = frozenset("comment comments commentlist disqus respond replies".split())
ASIDES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent popup modal newsletter subscribe sidebar "
    "menu navbar navigation nav breadcrumb breadcrumbs footer share sharing related login search complementary contentinfo".split())
BOXES = frozenset(
    "area banner bar block body bottom box container form inner item left list notice panel reader right section site slot thread "
    "top unit user widget wrap wrapper".split())
# An id also names the target of a link, such as a section, so these words do not count there alone.
TOPICS = frozenset("search related menu share sharing navigation login cookies sponsor subscribe consent".split())
HEADER_NAMES = frozenset("header masthead topbar site-header".split())
MAIN_NAMES = frozenset("main articlebody".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag ends open elements of the named kinds, as their end tags are often left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "thead": {"tr", "td", "th"}, "tbody": {"tr", "td", "th", "thead"}}
SCOPES = frozenset("ul ol dl table".split())
FORM_END = re.compile(r"</?form\b", re.I)
# A form with one of these is wrapped around the page; others only ask for something.
PAGE_PARTS = re.compile(r"<(?:article|main|h1|p)\b", re.I)


def names_of(attributes: str) -> tuple[list[str], set[str], set[str]]:
    """All names in the attributes of a tag as written, its classes and roles, and its ids."""
    found, kinds, ids = [], set(), set()
    for attribute, *values in NAMES.findall(attributes):
        names = "".join(values).lower().split()
        found += names
        (ids if attribute.lower() == "id" else kinds).update(names)
    return found, kinds, ids


@lru_cache(maxsize=4096)
def subject_of(name: str) -> str:
    """What a class, role or id says its element is, of ``COMMENTS`` and ``ASIDES``; else empty."""
    words = [w for w in re.split(r"[-_\d]+", name) if w]
    subjects = [w for w in words if w in COMMENTS or w in ASIDES]
    return subjects[0] if subjects and all(w in BOXES or w in subjects for w in words) else ""


def wraps_page(page: str, at: int) -> bool:
    """Whether the form whose content starts at ``at`` holds the page's text."""
    end = FORM_END.search(page, at)
    return bool(PAGE_PARTS.search(page, at, end.start() if end else len(page)))


def blocks_of(page: str) -> list[tuple[str, int, str]]:
    """Style path, length of the path of the article around it (0: none), and text of every block.

    Blocks are in page order.  Parts that are never article text (scripts, menus, adverts,
    comments ...) are left out, but not an article that they are wrapped around.
    Character references are decoded and white space in a block becomes one space.
    """
    # Open elements: name, style path, length of the article's path, apart from it, among other articles.
    stack = [("", "", 0, False, False)]
    found, parts, at, length = [], [], 0, len(page)

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((stack[-1][1], stack[-1][2], text))

    while at < length:
        tag = TAG.search(page, at)
        _, _, main, apart, others = stack[-1]
        if not apart:
            parts.append(page[at:tag.start() if tag else length])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if not name:
            continue
        if name in VOID:
            if name in ("br", "hr"):
                parts.append(" ")
            continue
        if closing:
            level = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if level:
                if name not in INLINE:
                    end_block()
                del stack[level:]
            continue
        if name in RAW:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else length
            continue
        named, kinds, ids = names_of(attributes) if attributes else ([], set(), set())
        if name in INLINE:
            # Highlighted program code has comments of its own.
            if any(subject_of(kind) in ASIDES for kind in kinds):
                stack.append((name, stack[-1][1], main, True, others))
            continue
        end_block()
        if stack[-1][0] == "p":
            stack.pop()
        if name in ENDS:
            for level in range(len(stack) - 1, 0, -1):
                if stack[level][0] in SCOPES:
                    break
                if stack[level][0] in ENDS[name]:
                    del stack[level:]
                    break
        _, path, main, apart, others = stack[-1]
        if name in ("html", "body"):
            named, kinds, ids = [], set(), set()
        style = re.sub(r"\d+", "", ".".join(named[:2]))
        path = f"{path}/{name}{'.' if style else ''}{style}"
        subjects = {subject_of(kind) for kind in kinds} | {subject_of(i) for i in ids if i not in TOPICS}
        comment = not subjects.isdisjoint(COMMENTS)
        if name == "main" or not (others or comment) and (name == "article" or not MAIN_NAMES.isdisjoint(kinds | ids)):
            main, apart, others = len(path), False, False
        elif name not in HEADINGS:
            others = others or comment or not OTHERS.isdisjoint({name} | kinds | ids)
            apart = (apart or name in APART or any(subjects)
                     or name == "form" and (main > 0 or not wraps_page(page, at))
                     or not main and (name == "header" or not (kinds | ids).isdisjoint(HEADER_NAMES)))
        stack.append((name, path, main, apart, others))
    end_block()
    return found
