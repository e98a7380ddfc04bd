"""Parse an HTML page into a single-page wrapper, and find the wrapper slots that contain the article."""

import re
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

from gavelcast.llm.markup import (
    BLOCK_TAGS,
    VOID_TAGS,
    parse_attributes,
    normalise_block_text,
    tokenize_html,
)
from gavelcast.llm.wrappers import TEXT, Term, fold_repeats

# Tags, and words in a class, id or role attribute, that mark boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer hidden masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies search share sidebar social sponsor sponsored subscribe widget""".split()
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that are parts of an article, never its container.
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre ul".split())

# The open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements nested deeper than this still separate text blocks but do not get their own terms.
MAX_DEPTH = 48

# Text is part of the template if it is identical on at least this many pages and at least half of the site's pages.
TEMPLATE_PAGES = 4

# A slot is a menu if more than this fraction of its characters is link text.
MENU_LINK_DENSITY = 0.7

# Minimum fraction of its parent's text that an element needs to count as containing the article.
# The lower threshold applies if it is or contains an <article> or <main> element.
DOMINANT_SHARE, DECLARED_SHARE = 0.7, 0.2


def parse_page_pattern(html: str) -> tuple[Term, list[str]]:
    """Return the page's block element tree, with missing end tags inferred and repeats folded, and its text blocks."""
    root, blocks = Term("page"), []
    stack, overflow_depth = [("page", root)], 0
    fragments, link_chars, in_link = [], 0, False
    # The inline boilerplate element being skipped: its tag, its nesting count, and the stack depth where it opened.
    skip_tag, skip_nesting, skip_start_depth = "", 0, 0

    def flush_block() -> None:
        nonlocal link_chars
        if text := normalise_block_text(fragments):
            stats = len(text), min(link_chars, len(text)), crc32(text.encode())
            stack[-1][1].children.append(
                Term(TEXT, [], False, False, 1, *stats, [len(blocks)])
            )
            blocks.append(text)
        fragments.clear()
        link_chars = 0

    def close_to_depth(depth: int) -> None:
        while len(stack) > depth:
            term = stack.pop()[1]
            if len(term.children) > 1:
                term.children = fold_repeats(term.children)

    for name, attributes, _, text in tokenize_html(html):
        if name.lstrip("/") in BLOCK_TAGS:
            if fragments:
                flush_block()
            if name[0] != "/":
                while (
                    stack[-1][0] == "p"
                    or stack[-1][0] in HEADING_TAGS
                    or stack[-1][0] in IMPLIED_END_TAGS.get(name, ())
                ):
                    close_to_depth(len(stack) - 1)
                    in_link = False
            elif overflow_depth:
                overflow_depth -= 1
            else:
                close_to_depth(
                    next(
                        (
                            depth
                            for depth in range(len(stack) - 1, 0, -1)
                            if stack[depth][0] == name[1:]
                        ),
                        len(stack),
                    )
                )
            if len(stack) < skip_start_depth:
                skip_nesting = 0
            if name[0] != "/" and name not in VOID_TAGS:
                if len(stack) < MAX_DEPTH:
                    stack[-1][1].children.append(
                        term := Term(_element_label(name, attributes))
                    )
                    stack.append((name, term))
                else:
                    overflow_depth += 1
        elif skip_nesting:
            skip_nesting += (name == skip_tag) - (name == f"/{skip_tag}")
        elif name in BOILERPLATE_TAGS or (
            name == "span"
            and attributes
            and _is_boilerplate(_element_label(name, attributes))
        ):
            skip_tag, skip_nesting, skip_start_depth = (
                name,
                int(not attributes.endswith("/")),
                len(stack),
            )
        elif name in ("a", "/a"):
            in_link = "href" in attributes
        elif name == "br":
            fragments.append(" ")
        if text and not skip_nesting:
            fragments.append(text)
            link_chars += in_link * len(text)
    flush_block()
    close_to_depth(0)
    return root, blocks


class _Region(NamedTuple):
    """A term's blocks and characters per page after removing boilerplate, menus and template text."""

    tag: str
    parts: list["_Region"]
    blocks: list[int]
    weight: float
    has_title: bool = False
    is_declared: bool = False


def find_article_blocks(page: Term) -> list[int]:
    """Return the sorted indices of the text blocks that make up a matched page's article."""
    region = _build_region(page, "", False, None)
    # If all of a site's pages are identical, no text varies and the template cannot be told apart from the content.
    non_template_region = _build_region(
        page, "", False, max(TEMPLATE_PAGES, page.pages / 2)
    )
    if non_template_region.weight >= DECLARED_SHARE * region.weight:
        region = non_template_region

    while region.parts and region.tag != "article":
        declared_parts = [
            part
            for part in region.parts
            if part.is_declared and part.weight >= DECLARED_SHARE * region.weight
        ]
        candidate = max(declared_parts or region.parts, key=lambda part: part.weight)
        is_container = candidate.parts and candidate.tag not in PROSE_TAGS
        is_dominant = (
            candidate.weight >= DOMINANT_SHARE * region.weight
            and candidate.has_title == region.has_title
        )
        if not (declared_parts or (is_container and is_dominant)):
            break
        region = candidate
    return sorted(region.blocks)


def _build_region(
    term: Term, parent_tag: str, in_article: bool, min_template_pages: float | None
) -> _Region:
    if term.label == TEXT:
        is_menu = term.link_chars > MENU_LINK_DENSITY * term.chars and not (
            in_article and parent_tag in HEADING_TAGS
        )
        is_template = (
            min_template_pages
            and term.constant is not None
            and term.pages >= min_template_pages
        )
        if is_menu or (is_template and not (in_article and parent_tag == "h1")):
            return _Region(TEXT, [], [], 0)
        return _Region(
            TEXT, [], term.blocks, term.chars / term.pages, parent_tag == "h1"
        )

    tag, *words = term.label.split(".")
    has_article_context = in_article or {"article", "entry", "post"} & {*words}
    is_site_header = "header" in (tag, *words) and not has_article_context
    if (is_site_header or _is_boilerplate(term.label)) and not _wraps_article(term):
        return _Region(tag, [], [], 0)
    declares_article = tag in ("article", "main")
    parts = [
        _build_region(child, tag, in_article or declares_article, min_template_pages)
        for child in term.children
    ]
    parts = [part for part in parts if part.blocks]
    return _Region(
        tag,
        parts,
        [block for part in parts for block in part.blocks],
        sum(part.weight for part in parts),
        any(part.has_title for part in parts),
        declares_article or any(part.is_declared for part in parts),
    )


def _wraps_article(term: Term) -> bool:
    """Return whether a form or div that looks like boilerplate, such as ``with-sidebar``, contains the article."""
    if not term.label.startswith(("article", "div", "form", "main")):
        return False
    terms_by_tag = {node.label.partition(".")[0]: node for node in term.walk()}
    return "main" in terms_by_tag or (
        "h1" in terms_by_tag
        and (
            "article" in terms_by_tag
            or ("p" in terms_by_tag and terms_by_tag["p"].repeated)
        )
    )


@lru_cache(maxsize=4096)
def _element_label(name: str, attributes: str) -> str:
    """Build a label from the element's tag and the words in its class, id and role, ignoring digits."""
    attrs = parse_attributes(attributes)
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", identifiers)
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        words.add("hidden")
    return ".".join([name, *sorted(words)])


@lru_cache(maxsize=4096)
def _is_boilerplate(label: str) -> bool:
    tag, *words = label.split(".")
    return tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)
