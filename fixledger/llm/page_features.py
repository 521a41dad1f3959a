"""Per-node features for the main-text model, derived from markup and the distribution of text across the page."""

import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

from fixledger.llm.dom import HEADING_TAGS, LIST_TAGS, PAGE, PARAGRAPH_TAGS, TEXT, Node

# Tags and class, id or role keywords that commonly indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager skip
    header masthead banner logo footer contentinfo colophon copyright legal
    aside sidebar side rail complementary widget widgets related recommended popular trending more teaser
    notice notification alert cookie cookies consent gdpr popup modal dialog overlay disclaimer paywall
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion
    form label search login signup subscribe subscription newsletter share sharing social tags byline meta
    comment comments reply replies respond responses discussion feedback hidden""".split()
)
ARTICLE_WORDS = frozenset(
    "article main content post entry story body text prose".split()
)
# Ambiguous boilerplate keywords: in an id, they are just as likely to name the topic of a section.
SUBJECT_WORDS = frozenset(
    """search discussion related legal feedback responses social more side meta tags form login popular recommended
    sharing copyright advertising promotion consent cookies navigation disclaimer subscription hidden""".split()
)
# Keywords that only describe an element's position or container.
LAYOUT_WORDS = frozenset(
    "site page top bottom left right bar box slot list links posts section area wrap wrapper container thread".split()
)
# Boilerplate keywords strong enough to justify splitting an inline element out of its sentence.
INLINE_WORDS = frozenset(
    """ad ads advert advertisement adsbygoogle sponsor sponsored promo cookie consent notice popup newsletter share
    comment comments label""".split()
)

_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true|\shidden(?![\w-])""",
    re.IGNORECASE,
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Weight applied to text inside elements with a boilerplate hint when locating the bulk of the prose.
_BOILERPLATE_WEIGHT = 0.002
_LABEL_CHARS = 32


class NodeFeatures(NamedTuple):
    """Bucketed features of a node. Nodes with equal features have equal potentials."""

    tag: str
    words: frozenset[str]
    hint: str
    # The hint of the nearest ancestor that has one, and whether that ancestor contains most of the prose.
    context: tuple[str, bool]
    place: str
    length: int
    links: int
    share: int
    parent_share: int
    # The share of the parent's prose in its largest child, and whether that child has multiple blocks.
    leader: tuple[int, bool]
    paragraphs: int
    sibling_paragraphs: int
    opening: str
    entries: int
    is_among_entries: bool
    has_title: bool
    has_article: bool

    def features(self) -> list[str]:
        """Return the names of the features whose weights sum to the node's log-potentials."""
        tag_groups = {
            "paragraph": PARAGRAPH_TAGS,
            "list": LIST_TAGS,
            PAGE: [PAGE],
            TEXT: [TEXT],
        }
        tag_group = next(
            (name for name, tags in tag_groups.items() if self.tag in tags), "box"
        )
        base_features = [
            f"{tag_group} {name}={value}"
            for name, value in self._asdict().items()
            if name != "words"
        ]
        return [
            "bias",
            *base_features,
            *(f"word={word}" for word in sorted(self.words)),
            f"hint={self.hint} bulk={self.share > 2} title={self.has_title}",
            f"{tag_group} hint={self.hint} share={self.share} article={self.has_article}",
            f"{tag_group} hint={self.hint} place={self.place} siblings={self.sibling_paragraphs > 0}",
            f"{tag_group} hint={self.hint} context={self.context}",
            f"{tag_group} place={self.place} opening={self.opening} leader={self.leader} title={self.has_title}",
            f"tag={self.tag} title={self.has_title} context={self.context}",
            f"hint={self.hint} entries={self.entries} links={self.links > 1} opening={self.opening}",
            f"tag={self.tag} hint={self.hint} bulk={self.share > 2}",
            f"{tag_group} hint={self.hint} leader={self.leader} siblings={self.sibling_paragraphs > 0}",
        ]


class _SubtreeStats:
    """Text statistics for a subtree. ``opening`` is its first block's type; ``leader`` is the child with most prose."""

    def __init__(self, node: Node, weight: float, is_heading: bool):
        self.chars = len(node.text)
        self.links = node.link_chars
        self.blocks = int(bool(node.text))
        self.prose = weight * (self.chars - self.links)
        self.opening = (
            "heading"
            if is_heading
            else "label" if self.chars < _LABEL_CHARS or not self.prose else "prose"
        )
        self.has_title = node.tag == "h1"
        self.has_article = False
        self.paragraphs = self.entries = self.leader = 0

    def is_entry(self) -> bool:
        """Return whether the subtree looks like a comment or teaser: a label followed by text."""
        return (
            self.opening == "label"
            and 1 < self.blocks < 6
            and self.chars > 2 * _LABEL_CHARS
        )


class PageFeatureExtractor:
    """Extracts node features from pages. The markup cache is unbounded, so use one instance per bounded batch."""

    def __init__(self):
        self.naming = cache(_extract_name_hints)

    def stands_apart(self, tag: str, attributes: str) -> bool:
        """Return whether a non-block element has a strong enough hint to be classified as a separate node."""
        words, hint = self.naming(tag, attributes)
        if "-" in tag:
            return bool(hint)
        return (
            tag not in ("html", "body")
            and "furniture" in hint
            and not INLINE_WORDS.isdisjoint({tag, *words})
        )

    def traits(self, nodes: list[Node]) -> Iterator[NodeFeatures]:
        """Yield the features of each node."""
        words, hints = zip(*(self.naming(node.tag, node.attributes) for node in nodes))
        stats = _compute_subtree_stats(nodes, hints)
        shares = [
            bisect((0.02, 0.2, 0.5, 0.9), subtree.prose / (stats[0].prose or 1))
            for subtree in stats
        ]
        contexts = [("", False)] * len(nodes)
        for i, (node, subtree) in enumerate(zip(nodes, stats)):
            parent = stats[p := max(node.parent, 0)]
            in_boilerplate = "furniture" in contexts[p][0] and not contexts[p][1]
            contexts[i] = (
                (hints[p], shares[p] > 2)
                if hints[p] and not in_boilerplate
                else contexts[p]
            )
            yield NodeFeatures(
                node.tag,
                words[i],
                hints[i],
                contexts[i],
                (
                    "before"
                    if i < parent.leader
                    else "after" if i > parent.leader else "leader"
                ),
                min(subtree.chars.bit_length() // 2, 6),
                bisect((0.01, 0.3, 0.6, 0.9), subtree.links / (subtree.chars or 1)),
                shares[i],
                shares[p],
                (
                    bisect(
                        (0.4, 0.7), stats[parent.leader].prose / (parent.prose or 1)
                    ),
                    stats[parent.leader].blocks > 1,
                ),
                min(subtree.paragraphs, 3),
                min(parent.paragraphs, 3),
                subtree.opening if subtree.blocks > 1 else "single",
                min(subtree.entries, 3),
                subtree.is_entry() and parent.entries > 1,
                subtree.has_title,
                subtree.has_article,
            )


def _compute_subtree_stats(
    nodes: list[Node], hints: Sequence[str]
) -> list[_SubtreeStats]:
    weights = [1.0] * len(nodes)
    for i in range(1, len(nodes)):
        weights[i] = weights[nodes[i].parent] * (
            _BOILERPLATE_WEIGHT if "furniture" in hints[i] else 1
        )
    stats = [
        _SubtreeStats(node, weight, nodes[node.parent].tag in HEADING_TAGS)
        for node, weight in zip(nodes, weights)
    ]
    for i in range(len(nodes) - 1, 0, -1):
        child, parent = stats[i], stats[nodes[i].parent]
        parent.chars += child.chars
        parent.links += child.links
        parent.prose += child.prose
        parent.blocks += child.blocks
        parent.paragraphs += nodes[i].tag in ("p", "h1")
        parent.entries += child.is_entry()
        parent.has_title |= child.has_title
        parent.has_article |= hints[i] == "article" or (
            child.has_article and "furniture" not in hints[i]
        )
        if child.blocks:
            parent.opening = child.opening
        if not parent.leader or child.prose >= stats[parent.leader].prose:
            parent.leader = i
    return stats


def _extract_name_hints(tag: str, attributes: str) -> tuple[frozenset[str], str]:
    """Return the keywords in an element's markup, and the content hint implied by those keywords and its tag.

    An id is often an anchor generated from a heading, so it indicates boilerplate only if none of its words suggests a
    topic. Otherwise its words are prefixed with '#' and it gives at most the weaker 'topic' hint.
    """
    words = set(tag.split("-") if "-" in tag else ())
    may_be_topic = False
    for attribute, value in _NAMING_ATTRIBUTE.findall(attributes):
        terms = {word.lower() for word in _WORD.findall(value)}
        topic_terms = (
            terms - (BOILERPLATE_WORDS - SUBJECT_WORDS) - ARTICLE_WORDS - LAYOUT_WORDS
        )
        if attribute.lower() == "id" and (topic_terms or tag in HEADING_TAGS):
            may_be_topic, terms = bool(
                terms & BOILERPLATE_WORDS
            ) and tag not in HEADING_TAGS, {f"#{t}" for t in terms}
        words |= terms
    if _HIDDEN_ATTRIBUTE.search(attributes):
        words.add("hidden")
    keywords = words | {tag}
    hint = "furniture" * bool(keywords & BOILERPLATE_WORDS) + "article" * bool(
        keywords & ARTICLE_WORDS
    )
    return frozenset(words), hint or "topic" * may_be_topic
