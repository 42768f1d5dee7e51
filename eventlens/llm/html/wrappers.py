"""Wrappers: union-free regular expressions over the tags and text of a host's pages.

Each page starts as its own wrapper. Two wrappers are merged by aligning them level by level, and
each mismatch generalises the result (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001):

* Text that differs becomes a slot. Text at the same position on every page is template text.
* An item present on only one side becomes optional.
* An item that repeats a nearby sibling forms a tandem repeat ("square") and becomes a repeat group.

Because wrappers are mergeable, inference for a single host can be distributed across tasks.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import xxhash

from eventlens.llm.html.markup import CONTAINER_TAGS, FURNITURE, Node

GROUP = "#group"
WILDCARD_NAME = "*"
MAX_TANDEM_REPEAT_LENGTH = 4
# Up to this many similar sibling containers are treated as a fixed layout until a page differs.
MAX_FIXED_CONTAINERS = 12
# Above this limit, siblings are grouped by tag to bound wrapper width and alignment cost.
MAX_SIBLINGS = 64
# Minimum number of distinct pages that must share a text for it to count as template text.
MIN_SUPPORT = 3
MAX_MATCH_SCORE = 2.0
REPEAT_MATCH_THRESHOLD = 1.7


@dataclass(eq=False)
class Pattern(Node):
    """A wrapper node: an element, a slot, or a repeat group ``(a? b? ...)+`` of its children.

    For a slot, ``pages`` and ``chars`` are its total page and character counts. ``constants`` holds
    hashes of the texts common to all those pages, and ``witnesses`` a few distinct page hashes.
    """

    is_optional: bool = False
    is_repeated: bool = False
    pages: int = 1
    chars: int = 0
    constants: set[int] = field(default_factory=set)
    witnesses: Sequence[int] = ()

    def is_template(self, text: str) -> bool:
        """Return whether this slot meets ``MIN_SUPPORT`` and holds ``text`` on every page."""
        return len(self.witnesses) >= MIN_SUPPORT and _hash_text(text) in self.constants

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.tag == GROUP:
            return f"({inner}){'*' if self.is_optional else '+'}"
        start_tag = f"{self.tag}.{self.name}" if self.name else self.tag
        item = (
            inner or self.tag
            if self.tag[0] == "#"
            else f"<{start_tag}>{inner}</{self.tag}>"
        )
        return f"({item})?" if self.is_optional else item


def build_wrapper(page: Node) -> Pattern:
    """Build a wrapper from a single page."""

    def get_content_text(node: Node) -> str:
        return (
            ""
            if node.role == FURNITURE
            else node.text or "".join(map(get_content_text, node.children))
        )

    def build_pattern(node: Node) -> Pattern:
        if node.text:
            char_count = len(node.text)
            text_hashes = {_hash_text(node.text)}
            return Pattern(
                node.tag, chars=char_count, constants=text_hashes, witnesses=page_hashes
            )
        children = _collapse_tandem_repeats(
            [build_pattern(child) for child in node.children]
        )
        return Pattern(node.tag, node.name, node.role, children)

    # Exclude boilerplate from the hash so duplicate articles count once towards MIN_SUPPORT.
    page_hashes = [_hash_text(get_content_text(page))]
    return build_pattern(page)


def merge(wrapper: Pattern, sample: Pattern, same_pages: bool = False) -> Pattern:
    """Merge two wrappers into one that matches both. Inputs are mutated and must not be reused.

    Set ``same_pages`` when merging repeats within the same pages rather than across pages.
    """
    if GROUP in (wrapper.tag, sample.tag):
        return _build_repeat_group([wrapper, sample], same_pages)
    if wrapper.name != sample.name:
        wrapper.name = WILDCARD_NAME
    if not same_pages:
        wrapper.constants &= sample.constants
        wrapper.pages += sample.pages
    elif sample.pages == wrapper.pages:
        wrapper.constants |= sample.constants
    elif sample.pages > wrapper.pages:
        wrapper.constants, wrapper.pages = sample.constants, sample.pages
    wrapper.chars += sample.chars
    wrapper.is_optional |= sample.is_optional
    wrapper.is_repeated |= sample.is_repeated
    if wrapper.witnesses != sample.witnesses:
        wrapper.witnesses = sorted({*wrapper.witnesses, *sample.witnesses})[
            :MIN_SUPPORT
        ]
    if wrapper.children or sample.children:
        wrapper.children = _generalise(wrapper.children, sample.children, same_pages)
        vars(wrapper).pop("outline", None)
    return wrapper


def match(wrapper: Pattern, page: Node) -> dict[Node, Pattern]:
    """Map each page node to its matching wrapper pattern, omitting unmatched nodes."""
    matches, stack = {}, [(wrapper, page)]
    while stack:
        pattern, node = stack.pop()
        if pattern.tag == GROUP:
            pattern = _find_best_member(pattern, node)
        matches[node] = pattern
        if node.children:
            stack.extend(
                pair for pair in _align(pattern.children, node.children) if all(pair)
            )
    return matches


def to_json(wrapper: Pattern) -> str:
    """Serialize a wrapper to JSON for storage or shuffling."""

    def to_fields(p: Pattern) -> list:
        metadata = (
            p.is_optional,
            p.is_repeated,
            p.pages,
            p.chars,
            sorted(p.constants),
            p.witnesses,
        )
        return [p.tag, p.name, p.role, p.children, *metadata]

    return json.dumps(wrapper, default=to_fields, separators=(",", ":"))


def from_json(text: str) -> Pattern:
    """Deserialize a wrapper written by :func:`to_json`."""

    def from_fields(fields: list) -> Pattern:
        tag, name, role, children, *metadata, text_hashes, page_hashes = fields
        children = [from_fields(child) for child in children]
        return Pattern(
            tag, name, role, children, "", *metadata, set(text_hashes), page_hashes
        )

    return from_fields(json.loads(text))


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())


def _get_members(item: Node) -> Sequence[Node]:
    return item.children if item.tag == GROUP else (item,)


def _find_best_member(group: Pattern, item: Node) -> Pattern:
    return max(group.children, key=lambda member: _match_score(member, item))


def _match_score(a: Node, b: Node) -> float:
    """Score the similarity of two nodes, from 0 (no match) to ``MAX_MATCH_SCORE``."""
    if GROUP in (a.tag, b.tag):
        return max(
            [_match_score(x, y) for x in _get_members(a) for y in _get_members(b)]
        )
    if a.tag != b.tag or a.role != b.role:
        return 0.0
    same_name = a.name == b.name or WILDCARD_NAME in (a.name, b.name)
    if same_name and a.tag not in CONTAINER_TAGS:
        return MAX_MATCH_SCORE
    union = (a.outline | b.outline) - {GROUP}
    jaccard = len(union & a.outline & b.outline) / len(union) if union else 1.0
    if same_name:
        return 1 + jaccard
    # Names that vary between pages are uninformative, so fall back to structural similarity.
    return jaccard / 2 if a.name and b.name and jaccard >= 0.5 else 0.0


def _align(
    patterns: list[Pattern], items: list
) -> Iterator[tuple[Pattern | None, Node | None]]:
    """Yield the optimal sequence alignment. None marks a gap; a group matches a run of items."""
    if len(patterns) == 1 == len(items) and _match_score(patterns[0], items[0]):
        yield patterns[0], items[0]
        return
    scores = [[_match_score(pattern, item) for item in items] for pattern in patterns]
    next_p = [
        p if pattern.tag == GROUP else p + 1 for p, pattern in enumerate(patterns)
    ]
    dp = [[0.0] * (len(items) + 1) for _ in range(len(patterns) + 1)]
    for p in reversed(range(len(patterns))):
        row = dp[p]
        skip_row = dp[p + 1]
        match_row = dp[next_p[p]]
        for i in reversed(range(len(items))):
            row[i] = max(scores[p][i] + match_row[i + 1], skip_row[i], row[i + 1])

    p, i, last_matched = 0, 0, None
    while p < len(patterns):
        if (
            i < len(items)
            and scores[p][i]
            and dp[p][i] == scores[p][i] + dp[next_p[p]][i + 1]
        ):
            yield patterns[p], items[i]
            p, i, last_matched = next_p[p], i + 1, p
        elif dp[p][i] == dp[p + 1][i]:
            if last_matched != p:
                yield patterns[p], None
            p += 1
        else:
            yield None, items[i]
            i += 1
    for item in items[i:]:
        yield None, item


def _generalise(
    patterns: list[Pattern], samples: list[Pattern], same_pages: bool
) -> list[Pattern]:
    merged = []
    for pattern, sample in list(_align(patterns, samples)):
        if pattern and sample:
            item = merge(pattern, sample, same_pages)
        else:
            item = pattern or sample
            item.is_optional = True
        if not merged or merged[-1] is not item:
            merged.append(item)
    return _collapse_tandem_repeats(merged)


def _collapse_tandem_repeats(items: list[Pattern]) -> list[Pattern]:
    if len(items) < 2:
        return items

    def is_tandem_repeat(a: Pattern, b: Pattern) -> bool:
        is_fixed_layout = not (
            a.is_optional or b.is_optional or len(items) > MAX_FIXED_CONTAINERS
        )
        if (
            a.tag == b.tag
            and a.tag in CONTAINER_TAGS
            and not a.name
            and is_fixed_layout
        ):
            return False
        return _match_score(a, b) >= REPEAT_MATCH_THRESHOLD

    collapsed = []
    for item in items:
        for period in range(1, min(MAX_TANDEM_REPEAT_LENGTH, len(collapsed)) + 1):
            if is_tandem_repeat(collapsed[-period], item):
                collapsed[-period:] = [
                    _build_repeat_group([*collapsed[-period:], item], same_pages=True)
                ]
                break
        else:
            collapsed.append(item)
    members = [member for item in collapsed for member in _get_members(item)]
    if len(members) <= MAX_SIBLINGS:
        return collapsed
    for member in members:
        member.name = WILDCARD_NAME
    return [_build_repeat_group(members, same_pages=True)]


def _build_repeat_group(items: list[Pattern], same_pages: bool) -> Pattern:
    """Combine ``items`` into a single repeat group, merging similar members."""
    first = items[0]
    group = first if first.tag == GROUP else Pattern(GROUP, children=[first])
    group.is_optional = (all if same_pages else any)(item.is_optional for item in items)
    for member in (member for item in items[1:] for member in _get_members(item)):
        best_match = _find_best_member(group, member)
        score = _match_score(best_match, member)
        if score >= REPEAT_MATCH_THRESHOLD or (
            score and (not same_pages or best_match.name == WILDCARD_NAME)
        ):
            merge(best_match, member, same_pages)
            best_match.is_repeated |= same_pages
        else:
            group.children.append(member)
    for member in group.children:
        member.is_optional = len(group.children) > 1
    vars(group).pop("outline", None)
    return group
