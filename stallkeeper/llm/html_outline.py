"""Parse a web page into text blocks and hashes of the element subtrees that contain them."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash

# HTML tags grouped by their role in a page.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside caption center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr legend li main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
_LISTS = frozenset("dl ol table ul".split())
_ITEMS = frozenset("dd dt li tbody td tfoot th thead tr".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
# Elements with optional end tags, mapped to (open tags they implicitly close, ancestor tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in a class, id or role that indicate notices, ads, teasers and user comments.
_NON_CONTENT_NAMES = frozenset(
    """ad ads advert advertisement adverts comment comments consent cookie cookies newsletter notice popup promo related
    share social sponsor sponsored subscribe""".split()
)
# Keywords that indicate navigation and page layout. These elements, including forms, may also wrap the article itself.
_LAYOUT_NAMES = frozenset(
    """banner breadcrumb breadcrumbs complementary contentinfo footer form header masthead menu nav navbar navigation
    sidebar""".split()
)
# Position and shape qualifiers, ignored when matching. Any other extra word, as in "market-share", prevents a match.
_NAME_QUALIFIERS = frozenset(
    """area bar block bottom box buttons container left links list main page posts primary right section site slot top
    widget wrapper""".split()
)
# An element is a link list if it has at least this many links and no words outside its links and subheadings.
_MIN_LIST_LINKS = 3
_SUBHEADING_TAGS = _HEADING_TAGS - {"h1"}
# A slot is an element outside the main content with no prose and at most this many characters, such as an ad or footer.
_MAX_SLOT_LENGTH = 300

_BLOCK_TYPE = pa.struct(
    [("text", pa.string()), ("in_article", pa.bool_()), ("is_furniture", pa.bool_())]
)
# A subtree spans the blocks in [`first`, `end`). `may_be_content` is true if it is prose, is inside or contains an
# article, or is identified only by its DOM path. `part` is one of these constants for authored content, otherwise null.
TEXT, SUBHEADING = 0, 1
_SUBTREE_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "first": pa.int32(),
        "end": pa.int32(),
        "may_be_content": pa.bool_(),
        "part": pa.int8(),
    }
)
# `content` hashes the text left after markup-based boilerplate removal. `marked` is true if that text is in an article.
OUTLINE_TYPE = pa.struct(
    {
        "blocks": pa.list_(_BLOCK_TYPE),
        "subtrees": pa.list_(_SUBTREE_TYPE),
        "content": pa.int64(),
        "marked": pa.bool_(),
    }
)


def outline(html: str) -> dict:
    """Parse a page into an `OUTLINE_TYPE` record: its visible text blocks in order and the block elements containing them.

    A subtree's hash covers its tags and text but excludes attributes, which often vary between pages.
    Link lists outside an article, and slots outside the main content (the element containing the title and its
    paragraphs), are emitted again with a hash of their DOM path of tags and class names. The path repeats across
    pages even when the text does not, as with "latest posts". List and table items are only hashed as part of the
    enclosing list or table. Unclosed and unmatched tags are tolerated, and parsing is linear at any nesting depth.
    """
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks_with_furniture()
    article_texts = [
        text
        for text, in_article, is_boilerplate in blocks
        if in_article and not is_boilerplate
    ]
    content = "\n".join(
        article_texts
        or (text for text, _, is_boilerplate in blocks if not is_boilerplate)
    )
    return {
        "blocks": blocks,
        "subtrees": parser.subtrees + parser.slots_beside_story(),
        "content": xxhash.xxh64_intdigest(content) - 2**63,
        "marked": bool(article_texts),
    }


@dataclass(slots=True)
class _Element:
    tag: str
    digest: xxhash.xxh64
    place: int = 0
    links_before: int = 0
    first_block: int = 0
    in_article: bool = False
    marks: frozenset[str] = frozenset()
    in_title_area: bool = False
    in_link: bool = False
    in_subheading: bool = False
    block_depth: int = 0
    is_unseen: bool = False


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[tuple] = []
        self.subtrees: list[tuple] = []
        self._open = [_Element("", xxhash.xxh64())]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._last_article_block = -1
        self._last_worded_block = -1
        self._last_prose_block = -1
        self._last_block_of = {"h1": -1, "p": -1}
        self._links = 0
        self._characters_before = [0]
        self._marked: list[tuple[int, int, bool]] = []
        self._slots: list[tuple] = []
        self._story: tuple[int, int] | None = None

    def blocks_with_furniture(self) -> list[tuple]:
        """Return each block with a flag for whether the markup identifies it as boilerplate.

        A layout element that contains an article and most of the page's remaining text is a wrapper, not boilerplate.
        """

        def build_mask(ranges: list[tuple[int, int]]) -> list[bool]:
            deltas = [0] * (len(self.blocks) + 1)
            for start, end in ranges:
                deltas[start] += 1
                deltas[end] -= 1
            return [depth > 0 for depth in accumulate(deltas[:-1])]

        definite = [
            (start, end) for start, end, may_wrap in self._marked if not may_wrap
        ]
        sizes = (
            len(text) * (not masked)
            for (text, _), masked in zip(self.blocks, build_mask(definite), strict=True)
        )
        offsets = [0, *accumulate(sizes)]
        small = [
            (start, end)
            for start, end, _ in self._marked
            if 2 * (offsets[end] - offsets[start]) <= offsets[-1]
        ]
        return [
            (*block, masked)
            for block, masked in zip(
                self.blocks, build_mask(definite + small), strict=True
            )
        ]

    def slots_beside_story(self) -> list[tuple]:
        start, end = self._story or (0, len(self.blocks))
        return [slot for slot in self._slots if slot[2] <= start or slot[1] >= end]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self._end_block()
            self._end_implied(tag)
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element := self._describe(tag, dict(attrs)))
            self._links += tag == "a" and element.in_link and not element.is_unseen

    def handle_endtag(self, tag: str) -> None:
        # A misnested inline end tag, as in <b><p>one</b> two</p>, does not close the block.
        depth = self._innermost(tag)
        if depth and (
            tag in _BLOCK_TAGS
            or tag in _HIDDEN_TAGS
            or depth > self._open[-1].block_depth
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            if not (element.in_link or element.in_subheading) and any(
                map(str.isalnum, data)
            ):
                self._last_worded_block = len(self.blocks)

    def close(self) -> None:
        super().close()
        self._close_from(1)
        self._end_block()

    def _describe(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        names = _extract_element_names(attributes)
        is_article = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        markers = (
            frozenset()
            if is_article
            else (_BOILERPLATE_TAGS & {tag}).union(
                *map(_match_boilerplate_words, names)
            )
        )
        # A header inside an article contains the title as well as bylines and buttons.
        is_title_area = parent.in_article and markers == {"header"}
        return _Element(
            tag,
            digest=xxhash.xxh64(tag) if is_block else parent.digest,
            place=(
                xxhash.xxh64_intdigest(" ".join([tag, *names]), parent.place)
                if is_block
                else parent.place
            ),
            links_before=self._links,
            first_block=len(self.blocks),
            in_article=parent.in_article or is_article,
            marks=frozenset() if is_title_area else markers,
            in_title_area=(parent.in_title_area or is_title_area)
            and tag not in _HEADING_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_subheading=parent.in_subheading or tag in _SUBHEADING_TAGS,
            block_depth=len(self._open) if is_block else parent.block_depth,
            is_unseen=parent.is_unseen
            or tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or (bool(markers) and not is_block),
        )

    def _innermost(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        return depths[-1] if (depths := self._depths.get(tag)) else 0

    def _end_implied(self, tag: str) -> None:
        if depth := self._innermost("p"):
            self._close_from(depth)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._innermost, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            is_block = (
                self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].is_unseen
            )
            if is_block:
                self._end_block()
            element = self._open.pop()
            self._depths[element.tag].pop()
            if is_block and element.first_block < len(self.blocks):
                self._add_subtree(element)

    def _add_subtree(self, element: _Element) -> None:
        digest = element.digest.digest()
        span = (element.first_block, len(self.blocks))
        self._open[-1].digest.update(digest)
        overlaps_article = self._last_article_block >= element.first_block
        has_body_text = self._last_worded_block >= element.first_block
        tag = element.tag
        if tag not in _ITEMS:
            is_text = tag in _PROSE_TAGS or (tag in _LISTS and has_body_text)
            part = SUBHEADING if tag in _SUBHEADING_TAGS else TEXT if is_text else None
            self.subtrees.append(
                (
                    int.from_bytes(digest, signed=True),
                    *span,
                    overlaps_article or tag in _PROSE_TAGS,
                    part,
                )
            )
        if element.marks:
            may_wrap = (
                overlaps_article
                and element.marks <= _LAYOUT_NAMES
                and (tag == "form" or tag not in _BOILERPLATE_TAGS)
            )
            self._marked.append((*span, may_wrap and not element.in_article))

        if tag in _PROSE_TAGS:
            self._last_prose_block = self._last_block_of[tag] = len(self.blocks) - 1
        has_prose = self._last_prose_block >= element.first_block
        if (
            self._story is None
            and min(self._last_block_of["h1"], self._last_block_of["p"])
            >= element.first_block
        ):
            self._story = span
        if self._story is None or element.first_block > self._story[0]:
            # Drop nested slots: a slot must be a whole element next to the main content, not a fragment of a longer text.
            while self._slots and self._slots[-1][1] >= element.first_block:
                self._slots.pop()

        path_subtree = (element.place - 2**63, *span, True, None)
        num_chars = (
            self._characters_before[-1] - self._characters_before[element.first_block]
        )
        if self._links - element.links_before >= _MIN_LIST_LINKS and not (
            has_body_text or overlaps_article
        ):
            self.subtrees.append(path_subtree)
        elif num_chars <= _MAX_SLOT_LENGTH and not (has_prose or overlaps_article):
            self._slots.append(path_subtree)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text, self._pieces = " ".join("".join(self._pieces).split()), []
        if not text:
            return
        element = next(
            element for element in reversed(self._open) if not element.is_unseen
        )
        element.digest.update(f"{text}\n")
        if element.in_article:
            self._last_article_block = len(self.blocks)
        if element.in_title_area:
            self._marked.append((len(self.blocks), len(self.blocks) + 1, False))
        self.blocks.append((text, element.in_article))
        self._characters_before.append(self._characters_before[-1] + len(text))


def _extract_element_names(attributes: dict[str, str | None]) -> list[str]:
    """Return an element's classes, id and role, with trailing digits stripped."""
    if not attributes:
        return []
    names = (
        " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        .lower()
        .split()
    )
    return sorted({name.rstrip("0123456789") for name in names})


def _match_boilerplate_words(name: str) -> set[str]:
    """Return the boilerplate keywords in `name`, or an empty set if it has any word other than keywords and qualifiers."""
    words = set(re.findall("[^-_]+", name)) - _NAME_QUALIFIERS
    return words if words <= _NON_CONTENT_NAMES | _LAYOUT_NAMES else set()
