"""Parse HTML into a tree of block elements and text. Inline markup is flattened into the text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

ROOT, TEXT, LINKS = "#page", "#text", "#links"
FURNITURE, CONTENT = "furniture", "content"
# Elements nested deeper than this still separate blocks, but do not add a tree level.
MAX_DEPTH = 64
# A block with more than this fraction of its characters in links is treated as navigation.
LINK_DENSITY_THRESHOLD = 0.6

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div main section table td tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (HEADINGS | CONTAINER_TAGS | BOILERPLATE_TAGS).union(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre"
    " summary th ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Inline elements whose content is never prose.
NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that identify ads and other boilerplate.
AD_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS.union(
    "banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie"
    " cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup related replies share sidebar social subscribe toolbar widget".split()
)

TOKEN = re.compile(
    r"""(?P<text>[^<]+)
    | <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    | (?P<stray><)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes such as "has-sidebar" or "tag-social" describe an article, not a page region.
DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
NUMERIC_SUFFIX = re.compile(r"[-_][0-9]+$")


@dataclass(eq=False)
class Node:
    """A text block, or an element with its first CSS class as ``name`` and its declared ``role``."""

    tag: str
    name: str = ""
    role: str = ""
    children: list = field(default_factory=list)
    text: str = ""

    @cached_property
    def outline(self) -> frozenset[str]:
        """The distinct tag and role combinations among this node's descendants."""
        child_outlines = (child.outline for child in self.children if child.children)
        return frozenset(child.tag + child.role for child in self.children).union(
            *child_outlines
        )


def parse(html: str) -> Node:
    """Parse HTML into a block tree, tolerating malformed markup and decoding entities."""
    builder = _PageBuilder()
    for text, _, is_end_tag, tag, attributes, literal_bracket in TOKEN.findall(html):
        if text or literal_bracket:
            builder.add_text(text or literal_bracket)
        elif is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.end_block()
    return builder.root


class _PageBuilder:
    """A tree builder that tracks the open element stack and buffers the current block's text."""

    def __init__(self) -> None:
        self.root = Node(ROOT)
        self.open = [(ROOT, self.root)]
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.silencers: list[str] = []
        self.silenced_depth = 0

    def add_text(self, text: str) -> None:
        if not self.silencers:
            self.parts.append(unescape(text))
            if self.in_link:
                self.link_chars += len(self.parts[-1].strip()) + 1

    def start(self, tag: str, attributes: str) -> None:
        if self.silencers:
            if tag == self.silencers[0]:
                self.silencers.append(tag)
            elif tag in BLOCK_TAGS:
                self._push(tag, self.open[-1][1])
        elif tag in BLOCK_TAGS:
            self._start_block(
                tag, *_parse_name_and_role(tag, attributes, BOILERPLATE_KEYWORDS)
            )
        elif tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag not in ("html", "head", "body") and not attributes.endswith("/"):
            if (
                tag in NON_TEXT_TAGS
                or _parse_name_and_role(tag, attributes, AD_KEYWORDS)[1] == FURNITURE
            ):
                self.silencers, self.silenced_depth = [tag], len(self.open)

    def end(self, tag: str) -> None:
        if self.silencers and tag == self.silencers[0]:
            self.silencers.pop()
            while not self.silencers and len(self.open) > self.silenced_depth:
                self._pop()
        elif tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            parent = self.open[-1][1]
            while self._pop() != tag:
                pass
            if not self.silencers or len(self.open) < self.silenced_depth:
                self.end_block(parent)
                self.silencers, self.in_link = [], False

    def end_block(self, parent: Node | None = None) -> None:
        if not self.parts:
            return
        if text := " ".join("".join(self.parts).split()):
            node_type = (
                LINKS if self.link_chars > LINK_DENSITY_THRESHOLD * len(text) else TEXT
            )
            (parent or self.open[-1][1]).children.append(Node(node_type, text=text))
        self.parts, self.link_chars = [], 0

    def _start_block(self, tag: str, name: str, role: str) -> None:
        self.end_block()
        while self.open[-1][0] == "p" or self.open[-1][0] in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        if tag in ("main", "article", "h1"):
            # Some sites wrap the whole page in a form, or in a container named after its sidebar.
            for open_tag, ancestor in self.open[:MAX_DEPTH]:
                if ancestor.role == FURNITURE and (tag == "main" or open_tag == "form"):
                    ancestor.role = ""
        node = self.open[-1][1]
        if len(self.open) < MAX_DEPTH or (role == FURNITURE and node.role != FURNITURE):
            node.children.append(Node(tag, name, role))
            node = node.children[-1]
        self._push(tag, node)

    def _push(self, tag: str, node: Node) -> None:
        self.open.append((tag, node))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        return tag


def _parse_name_and_role(
    tag: str, raw_attrs: str, boilerplate_keywords: frozenset[str]
) -> tuple[str, str]:
    role = (
        FURNITURE
        if tag in BOILERPLATE_TAGS
        else CONTENT if tag in ("article", "main") else ""
    )
    if not raw_attrs:
        return "", role
    attrs = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(raw_attrs)
    }
    classes = attrs.get("class", "")
    # Ignore heading ids, which are usually generated from the heading text.
    element_id = "" if tag in HEADINGS else attrs.get("id", "")
    labels = (
        f"{DESCRIPTIVE_CLASS.sub('', classes)} {element_id} {attrs.get('role', '')}"
    )
    is_hidden = "hidden" in attrs or HIDDEN_STYLE.search(attrs.get("style", ""))
    if is_hidden or not boilerplate_keywords.isdisjoint(
        map(str.lower, WORD.findall(labels))
    ):
        role = FURNITURE
    elif (
        attrs.get("role") in ("main", "article")
        or attrs.get("itemprop") == "articleBody"
    ):
        role = CONTENT
    names = classes.split() or [element_id if tag in CONTAINER_TAGS else ""]
    return NUMERIC_SUFFIX.sub("", names[0]), role
