"""Split possibly malformed HTML into the text blocks that a browser would render separately."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

# Content and boilerplate zones. Any other zone is the id of a suspected boilerplate element, such as a form.
CONTENT, FURNITURE = 0, -1

# HTML tags grouped by their effect on text extraction, and class, id and role keywords that indicate boilerplate.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice notification pager
    pagination popup promo recommended related replies reply respond share sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Names such as "has-sidebar" or "tag-cookies" are modifiers and do not identify the element's role.
_DESCRIPTIVE_WORDS = frozenset("category has no tag with".split())
# Names such as "post-header" refer to the article header, not the site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
        |(?P<end>/)?(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        |[!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WHITE_SPACE = re.compile(r"\s{2,}|[^\S ]")
# Eight significant digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block with its link character count, tag, parent element id and location in the page.

    ``in_article`` is True inside any article or main element; ``article`` is the innermost article's id, or 0.
    """

    text: str
    link_chars: int
    tag: str
    parent: int
    zone: int
    in_article: bool
    article: int


class _Element(NamedTuple):
    """An open element and the properties inherited by the text inside it."""

    tag: str = ""
    block_tag: str = ""
    block: int = 0
    parent: int = 0
    zone: int = CONTENT
    in_article: bool = False
    article: int = 0
    is_link: bool = False
    is_unseen: bool = False


def split_blocks(html: str) -> list[Block]:
    """Return visible text blocks in document order, with character references decoded and whitespace collapsed."""
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    parser, position = _ParserState(), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.end_tag(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"], position)
    parser.add_text(html[position:])
    parser.end_block()
    return list(_mark_comments(parser.blocks))


def _mark_comments(blocks: Iterable[Block]) -> Iterator[Block]:
    """Mark blocks as boilerplate from a subheading like "3 comments" until the next heading of equal or higher rank."""
    section_tag = ""
    for block in blocks:
        if block.tag in HEADING_TAGS and block.tag <= (section_tag or "h6"):
            starts_comments = (
                block.zone == CONTENT
                and block.tag != "h1"
                and _COMMENTS_HEADING.fullmatch(block.text)
            )
            section_tag = block.tag if starts_comments else ""
        yield block._replace(zone=FURNITURE) if section_tag else block


class _ParserState:
    """Tracks the stack of open elements and the current block's text while parsing a page."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_unseen:
            self._pieces.append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text)))
            if self._open[-1].is_link:
                self._link_chars += len(" ".join(self._pieces[-1].split()))

    def end_block(self) -> None:
        if text := _WHITE_SPACE.sub(" ", "".join(self._pieces)).strip():
            current = self._open[-1]
            location = current.zone, current.in_article, current.article
            self.blocks.append(
                Block(
                    text, self._link_chars, current.block_tag, current.parent, *location
                )
            )
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, raw_attributes: str, element_id: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].block_tag,
        ):
            self.close(tag)
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag in _NON_TEXT_TAGS
        ):
            self.add_text(" " if tag == "br" else "")
            return

        parent = self._open[-1]
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        zone = _resolve_boilerplate_zone(tag, attributes, element_id, parent)
        tag_and_role = tag, attributes.get("role")
        in_article = (
            parent.in_article or "article" in tag_and_role or "main" in tag_and_role
        )
        article_id = element_id if "article" in tag_and_role else parent.article
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        skip_text = parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS
        if tag in _BLOCK_TAGS:
            element = _Element(
                tag,
                tag,
                element_id,
                parent.block,
                zone,
                in_article,
                article_id,
                is_link,
                skip_text,
            )
        else:
            element = parent._replace(
                tag=tag, is_link=is_link, is_unseen=skip_text or zone != parent.zone
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        """Handle an end tag, tolerating ``</br>``, an unmatched ``</p>`` and misnested formatting as browsers do."""
        current = self._open[-1]
        overlaps_block = (
            tag in _FORMATTING_TAGS
            and current.tag in _BLOCK_TAGS
            and not current.is_unseen
        )
        if tag == "br":
            self.add_text(" ")
        elif tag == "p" and not self._open_tags[tag]:
            self.end_block()
        elif not overlaps_block:
            self.close(tag)

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. Unmatched end tags are ignored."""
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _resolve_boilerplate_zone(
    tag: str, attributes: dict[str, str], element_id: int, parent: _Element
) -> int:
    # A header inside an article contains its title, so it is not boilerplate.
    exempt = {"header"} if parent.in_article else set()
    if parent.zone == FURNITURE or tag in _BOILERPLATE_TAGS - exempt:
        return FURNITURE
    words = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = set(
            re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
        )
        if _DESCRIPTIVE_WORDS.isdisjoint(parts):
            words |= parts - {"header"} if parts & _ARTICLE_WORDS else parts
    is_likely_boilerplate = tag == "form" or (
        tag not in ("html", "body") and (words & _BOILERPLATE_WORDS) - exempt
    )
    return element_id if is_likely_boilerplate else parent.zone
