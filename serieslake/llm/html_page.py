"""Extract visible text, title, meta tags and links from HTML, tolerating malformed markup."""

import re
from html import unescape
from typing import NamedTuple

# Elements that begin a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
# The attribute that holds the URL for each linking element.
_URL_ATTRIBUTE_BY_TAG = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "script": "src",
    "source": "src",
}

# Unterminated markup matches to the end of the page, so no match is ever retried.
_TAG_TAIL_PATTERN = r"""((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|(script|style|template|title)(?=[\s/>]){_TAG_TAIL_PATTERN}(.*?)(?:</\1[^>]*>?|\Z)"
    rf"|(/?[a-z][^\s/>]*){_TAG_TAIL_PATTERN})",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)


class ParsedPage(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(html: str) -> ParsedPage:
    """Parse a page in a single pass, producing one line of text per block in the body."""
    lines: list[list[str]] = [[]]
    title, metas, links = None, [], []
    anchor_parts_by_link: dict[int, list[str]] = {}
    anchor_parts, position = [], 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if text := html[position : markup.start()]:
            lines[-1].append(text)
            anchor_parts.append(text)
        position = markup.end()
        hidden_tag, hidden_attributes, content, tag, attributes = markup.groups("")
        tag = (hidden_tag or tag).lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        elif tag == "/a":
            anchor_parts = []
        elif tag == "title" and title is None:
            title = _normalize_text([content])
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif url_attribute := _URL_ATTRIBUTE_BY_TAG.get(tag):
            if url := _parse_attributes(hidden_attributes or attributes).get(
                url_attribute
            ):
                if tag == "a":
                    anchor_parts = anchor_parts_by_link[len(links)] = []
                links.append({"path": f"{tag.upper()}@/{url_attribute}", "url": url})
    lines[-1].append(html[position:])
    anchor_parts.append(html[position:])
    for link_index, parts in anchor_parts_by_link.items():
        links[link_index]["text"] = _normalize_text(parts)
    return ParsedPage(
        "\n".join(filter(None, map(_normalize_text, filter(None, lines)))),
        title,
        metas,
        links,
    )


def _normalize_text(parts: list[str]) -> str:
    return " ".join(unescape("".join(parts)).split())


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {name.lower(): unescape("".join(values)) for name, *values in matches}
