"""Select the wrapper slots that contain a page's article.

The article container is the one whose slots hold the most non-template, non-link text on an average
page of the host. This finds a short article even next to a long ad, and ignores template text.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from eventlens.llm.html.markup import (
    CONTAINER_TAGS,
    CONTENT,
    FURNITURE,
    HEADINGS,
    LINKS,
    ROOT,
    Node,
)
from eventlens.llm.html.wrappers import Pattern, match

# Score multipliers for containers that are marked up as content or that contain the title.
CONTENT_ROLE_WEIGHT = 8
TITLED_WEIGHT = 3


class TextBlock(NamedTuple):
    """A text block with the paths from the root to its parent (``path``) and container (``box``)."""

    text: str
    path: tuple[Node, ...]
    box: tuple[Node, ...]
    slot: Pattern | None
    is_links: bool
    is_template: bool

    @property
    def is_title(self) -> bool:
        return self.path[-1].tag == "h1" and not self.is_template


def extract_article_text(page: Node, wrapper: Pattern) -> str:
    """Return the page's article text, one block per line, or an empty string if there is none."""
    blocks = list(_iter_blocks((page,), (page,), match(wrapper, page)))
    container = _find_article_container(blocks)
    if container is None:
        return ""
    article = next(
        (node for node in reversed(container) if node.tag == "article"), None
    )
    if article:
        selected = [block for block in blocks if article in block.path]
    else:
        indices = [
            i for i, block in enumerate(blocks) if _is_in_text_flow(container, block)
        ]
        selected = (
            _get_lead_blocks(blocks[: indices[0] + 1])
            + blocks[indices[0] : indices[-1] + 1]
        )
    return "\n".join(block.text for block in selected if _is_prose(block))


def _iter_blocks(
    path: tuple[Node, ...], container: tuple[Node, ...], matches: dict[Node, Pattern]
) -> Iterator[TextBlock]:
    for node in path[-1].children:
        pattern = matches.get(node)
        if node.text:
            is_template = pattern is not None and pattern.is_template(node.text)
            yield TextBlock(
                node.text, path, container, pattern, node.tag == LINKS, is_template
            )
        elif node.role != FURNITURE:
            child_path = (*path, node)
            # Containers that repeat in the wrapper are paragraphs or sections of their parent.
            is_section = (pattern and pattern.is_repeated) or (
                node.tag == "section" and not node.name
            )
            is_container = node.tag == "article" or (
                node.tag in CONTAINER_TAGS and not is_section
            )
            yield from _iter_blocks(
                child_path, child_path if is_container else container, matches
            )
        elif "header" in node.tag + node.name and _has_content_role(path):
            header_blocks = _iter_blocks((*path, node), container, matches)
            yield from (
                block for block in header_blocks if block.path[-1].tag in HEADINGS
            )


def _has_content_role(path: tuple[Node, ...]) -> bool:
    return any(node.role == CONTENT for node in path)


def _find_article_container(blocks: list[TextBlock]) -> tuple[Node, ...] | None:
    candidates = [
        block for block in blocks if not block.is_links and not block.is_template
    ]
    candidates = candidates or [
        block for block in blocks if _has_content_role(block.path)
    ]
    page_chars_by_slot, weights = Counter(), Counter()
    for block in candidates:
        page_chars_by_slot[block.slot] += len(block.text)
    for text, _, container, slot, *_ in candidates:
        scale_to_mean = (
            slot.chars / slot.pages / page_chars_by_slot[slot] if slot else 1
        )
        weights[container] += len(text) * scale_to_mean

    title_ancestors = {
        node for block in blocks if block.is_title for node in block.box[1:][-2:]
    }

    def score_container(path: tuple[Node, ...]) -> float:
        role_weight = CONTENT_ROLE_WEIGHT if _has_content_role(path) else 1
        return (
            weights[path]
            * role_weight
            * TITLED_WEIGHT ** len(title_ancestors.intersection(path))
        )

    return max(weights, key=score_container, default=None)


def _is_in_text_flow(container: tuple[Node, ...], block: TextBlock) -> bool:
    """Return whether a block is in the container's own text flow, including nested tables."""
    nested = block.box[len(container) :]
    return block.box[: len(container)] == container and all(
        n.tag in ("table", "tr", "td") for n in nested
    )


def _get_lead_blocks(blocks: list[TextBlock]) -> list[TextBlock]:
    """Return the last title and its paragraphs before the first body block, ``blocks[-1]``."""
    title_indices = [i for i, block in enumerate(blocks) if block.is_title]
    lead_blocks = blocks[title_indices[-1] : -1] if title_indices else []
    candidates = (block for block in lead_blocks if not block.is_template)
    return [block for block in candidates if block.path[-1].tag in ("h1", "p")]


def _is_prose(block: TextBlock) -> bool:
    """Return False for link and template blocks, unless they are plain paragraphs or headings."""
    parent = block.path[-1]
    is_plain = not parent.name and block.box[-1].tag != ROOT
    if block.is_links:
        return parent.tag in HEADINGS or (
            parent.tag == "p" and is_plain and not block.is_template
        )
    return not block.is_template or (
        is_plain and parent.tag not in ("div", "center", "section")
    )
