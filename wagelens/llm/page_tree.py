"""Parse HTML into a tree of block elements with text runs as leaves. Unclosed tags are closed as in browsers."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser


class NodeKind(IntEnum):
    """The structural type of a node, derived from its tag."""

    TEXT, CONTAINER, PARAGRAPH, TITLE, HEADING, LIST, ITEM = range(7)


class SemanticHint(IntEnum):
    """An element's purpose, inferred from its tag, role, class or id. ``FURNITURE`` marks boilerplate."""

    NONE, ARTICLE, MAIN, FURNITURE = range(4)


_TAGS_BY_KIND = {
    NodeKind.CONTAINER: "address article aside center details dialog div fieldset figure footer form header hgroup main "
    "menu nav section",
    NodeKind.PARAGRAPH: "blockquote caption figcaption legend p pre summary",
    NodeKind.TITLE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6",
    NodeKind.LIST: "dl ol table tbody tfoot thead tr ul",
    NodeKind.ITEM: "dd dt li td th",
}
_KIND_BY_BLOCK_TAG = {
    tag: kind for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}

# Elements whose content is not rendered as page text.
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Elements represented by the root node, and void elements.
_NON_NODE_TAGS = frozenset(
    "html head body area base col embed img input link meta source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and role, class or id keywords that commonly mark boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Inside an article, a header holds the title and a nested article is treated as a user comment.
_BOILERPLATE_TAGS_IN_ARTICLE = _BOILERPLATE_TAGS - {"header"} | {"article"}

_ARTICLE_NAME_PATTERN = re.compile(
    r"\b(article|entry|post|story)[-_]*(body|content|text)\b", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class PageTree(HTMLParser):
    """A parsed HTML page, stored as a flat list of nodes.

    ``nodes`` holds (parent, depth, kind, hint, character count, link character count) in document order, root first.
    ``texts`` holds the text of each leaf, with character references decoded and whitespace collapsed.
    """

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [(0, 0, NodeKind.CONTAINER, SemanticHint.NONE, 0, 0)]
        self.texts: list[str] = []
        self._open, self._open_tags = [("", 0)], Counter()
        self._run = []
        self._linked = 0
        self._link_depth = 0
        self._unseen: list[str] = []
        # Treat marked sections as comments, as browsers do, because HTMLParser may raise an error on them.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!_["))
        self.close()
        self._end_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen or tag in _NON_TEXT_TAGS:
            if not self._unseen or tag == self._unseen[0]:
                self._unseen.append(tag)
        elif tag in ("br", "hr"):
            self._end_run()
        elif tag not in _NON_NODE_TAGS:
            hint = self._hint(tag, dict(attrs))
            # An inline element becomes a node only if it has a hint (e.g. boilerplate), or is needed to match the end
            # tag of one that does.
            if tag in _KIND_BY_BLOCK_TAG or hint or self._open_tags[tag]:
                self._start_element(tag, hint)
            if tag == "a":
                self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.pop()
        elif self._open_tags[tag]:
            while self._end_element() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag in _KIND_BY_BLOCK_TAG:
            self._end_run()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._run.append(data)
            self._linked += len(data) if self._link_depth else 0

    def _hint(self, tag: str, attributes: dict[str, str | None]) -> SemanticHint:
        if tag in (
            _BOILERPLATE_TAGS_IN_ARTICLE
            if self._open_tags["article"]
            else _BOILERPLATE_TAGS
        ):
            return SemanticHint.FURNITURE
        tag_hint = (
            SemanticHint.MAIN
            if tag == "main"
            else SemanticHint.ARTICLE if tag == "article" else SemanticHint.NONE
        )
        if not attributes:
            return tag_hint
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            return SemanticHint.FURNITURE
        if tag_hint == SemanticHint.MAIN or attributes.get("role") == "main":
            return SemanticHint.MAIN
        attr_values = " ".join(
            attributes.get(name) or "" for name in ("role", "class", "id", "itemprop")
        )
        # Skip the keyword check inside <pre>: syntax-highlighted code uses classes like "comment" but is still content.
        if not self._open_tags["pre"] and not _BOILERPLATE_WORDS.isdisjoint(
            map(str.lower, _NAME_TOKEN_PATTERN.findall(attr_values))
        ):
            return SemanticHint.FURNITURE
        return (
            SemanticHint.ARTICLE
            if _ARTICLE_NAME_PATTERN.search(attr_values)
            else tag_hint
        )

    def _start_element(self, tag: str, hint: SemanticHint) -> None:
        self._end_run()
        while tag in _KIND_BY_BLOCK_TAG and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end_element()
        self.nodes.append(
            (
                self._open[-1][1],
                len(self._open),
                _KIND_BY_BLOCK_TAG.get(tag, NodeKind.CONTAINER),
                hint,
                0,
                0,
            )
        )
        self._open.append((tag, len(self.nodes) - 1))
        self._open_tags[tag] += 1

    def _end_element(self) -> str:
        self._end_run()
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            link_chars = min(self._linked, len(text))
            self.nodes.append(
                (
                    self._open[-1][1],
                    len(self._open),
                    NodeKind.TEXT,
                    SemanticHint.NONE,
                    len(text),
                    link_chars,
                )
            )
            self.texts.append(text)
        self._run, self._linked = [], 0
