"""An HTML tokenizer that runs in linear time, even on malformed input."""

import re
from collections.abc import Iterable, Iterator
from html import unescape

# Block-level elements, which delimit blocks of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)

# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        (script|style|title|textarea|iframe|noscript)(?=[\s/>])({_ATTRIBUTES_PATTERN})(?<!/)>(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def tokenize_html(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield the name, attributes, raw content and trailing text of each tag.

    Names are lowercased, prefixed with a slash for end tags, and empty for comments and the start of the page.
    Raw text elements, such as scripts and the title, are emitted as a single token that includes their content.
    """
    parts = iter([None] * _MARKUP_RE.groups + _MARKUP_RE.split(html))
    for raw_tag, raw_tag_attributes, raw_content, name, attributes, text in zip(
        *[parts] * (_MARKUP_RE.groups + 1)
    ):
        yield (
            name or raw_tag or ""
        ).lower(), attributes or raw_tag_attributes or "", raw_content or "", text


def parse_attributes(attributes: str) -> dict[str, str]:
    """Return decoded attribute values by name, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): _unescape_html("".join(value))
        for name, *value in reversed(_ATTRIBUTE_RE.findall(attributes))
    }


def normalise_block_text(fragments: Iterable[str]) -> str:
    """Decode character references, collapse whitespace and trim."""
    return " ".join("".join(map(_unescape_html, fragments)).split())


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integer strings with thousands of digits, which are not valid code points anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", text))
