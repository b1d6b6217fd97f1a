"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Articles have many characters per tag and few links, while boilerplate has the opposite. A density is computed for each
node, and the container with the highest sum of child densities is the main content. The minimum density on the path
from the body to that container is the threshold for including additional content.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.html_tree import CONTAINER_TAGS, Node, parse_page
from kerbside.llm.tasks import make_text_udf
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Additional containers must reach this fraction of the main container's density sum, which excludes isolated fine print.
_MIN_CONTENT_RATIO = 0.25
# Minimum link count and link text ratio for a container inside the content to be treated as a menu.
_MENU_LINKS, _MENU_SHARE = 3, 0.8


def _compute_subtree_sums(nodes: list[Node], values: list[int]) -> list[int]:
    sums = list(values)
    for idx in range(len(nodes) - 1, 0, -1):
        sums[nodes[idx].parent] += sums[idx]
    return sums


def _propagate_to_descendants(nodes: list[Node], flags: list[bool]) -> list[bool]:
    flags = list(flags)
    for idx, node in enumerate(nodes):
        flags[idx] = flags[idx] or flags[node.parent]
    return flags


def _flag_excluded_nodes(nodes: list[Node], text_lengths: list[int]) -> list[bool]:
    """Flag hidden and boilerplate nodes. Page-level wrappers, such as a form or a "sidebar-layout", are kept."""
    hidden = _propagate_to_descendants(nodes, [node.is_unseen for node in nodes])
    plain_chars = _compute_subtree_sums(
        nodes,
        [
            0 if is_hidden or node.in_link else length
            for node, length, is_hidden in zip(nodes, text_lengths, hidden)
        ],
    )
    main_counts = _compute_subtree_sums(
        nodes,
        [node.is_main and not is_hidden for node, is_hidden in zip(nodes, hidden)],
    )
    main_or_h1_counts = _compute_subtree_sums(
        nodes, [node.tag in ("main", "h1") for node in nodes]
    )
    h1_counts = _compute_subtree_sums(nodes, [node.tag == "h1" for node in nodes])
    content_counts = _compute_subtree_sums(
        nodes, [node.tag in ("main", "article", "p") for node in nodes]
    )

    def is_wrapper(idx: int) -> bool:
        # A pop-up may have its own "main" element, but it will not also contain the page's headline.
        contains_main = main_counts[idx] == main_counts[0] > 0 and (
            h1_counts[idx] > 0 or not h1_counts[0]
        )
        has_most_content = (
            2 * plain_chars[idx] > plain_chars[0]
            and 2 * content_counts[idx] > content_counts[0]
        )
        return contains_main or main_or_h1_counts[idx] > 0 and has_most_content

    flags = [
        node.is_unseen or node.is_furniture and not is_wrapper(idx)
        for idx, node in enumerate(nodes)
    ]
    return _propagate_to_descendants(nodes, flags)


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, penalised by the ratios of link text and link tags. Zero counts are treated as 1."""
    if not chars:
        return 0.0
    plain_chars, tags, link_chars, links = (
        max(count, 1) for count in (chars - link_chars, tags, link_chars, links)
    )
    log_base = math.log(
        chars / plain_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(max(chars / link_chars * tags / links, 1), log_base)


class _PageStats:
    """Per-node character and link counts, densities and density sums for a page."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        text_lengths = [len(" ".join(node.text.split())) for node in nodes]
        self.left_out = _flag_excluded_nodes(nodes, text_lengths)
        included = [not is_excluded for is_excluded in self.left_out]
        text_lengths = [length * keep for length, keep in zip(text_lengths, included)]
        self.chars = _compute_subtree_sums(nodes, text_lengths)
        self.link_chars = _compute_subtree_sums(
            nodes, [length * node.in_link for node, length in zip(nodes, text_lengths)]
        )
        self.links = _compute_subtree_sums(
            nodes, [keep and node.tag == "a" for node, keep in zip(nodes, included)]
        )
        tag_counts = _compute_subtree_sums(
            nodes, [keep and node.tag != "" for node, keep in zip(nodes, included)]
        )
        link_ratio = self.link_chars[0] / max(self.chars[0], 1)
        self.densities = [
            composite_density(chars, subtree_tags - 1, link_chars, links, link_ratio)
            for chars, subtree_tags, link_chars, links in zip(
                self.chars, tag_counts, self.link_chars, self.links
            )
        ]
        self.sums = [0.0] * len(nodes)
        for node, density in zip(nodes[1:], self.densities[1:]):
            self.sums[node.parent] += density

    def _best_containers(self) -> list[int | None]:
        """Return the container with the highest density sum in each node's subtree. Ties go to the first one."""
        best = [
            idx if node.tag in CONTAINER_TAGS else None
            for idx, node in enumerate(self.nodes)
        ]
        for idx in range(len(best) - 1, 0, -1):
            parent = self.nodes[idx].parent
            candidates = [
                candidate
                for candidate in (best[parent], best[idx])
                if candidate is not None
            ]
            best[parent] = max(
                candidates,
                key=lambda candidate: (self.sums[candidate], -candidate),
                default=None,
            )
        return best

    def _path_to_body(self, idx: int) -> Iterator[int]:
        while idx:
            yield idx
            idx = self.nodes[idx].parent
        yield 0

    def _content_roots(self) -> set[int]:
        nodes, best = self.nodes, self._best_containers()
        # Prefer articles containing the page's headline, so that a long comment thread cannot outscore them.
        h1_counts = _compute_subtree_sums(
            nodes,
            [node.tag == "h1" and chars > 0 for node, chars in zip(nodes, self.chars)],
        )
        titled_articles = [
            idx
            for idx, node in enumerate(nodes)
            if node.tag == "article" and h1_counts[idx]
        ]
        main = max(
            (best[idx] for idx in titled_articles or [0]), key=self.sums.__getitem__
        )
        path = list(self._path_to_body(main))
        threshold = min(self.densities[idx] for idx in path)
        below_threshold = _propagate_to_descendants(
            nodes, [density < threshold for density in self.densities]
        )
        roots = {
            root
            for root, is_below in zip(best, below_threshold)
            if root is not None and not is_below
        }
        roots = {
            root
            for root in roots
            if self.sums[root] >= _MIN_CONTENT_RATIO * self.sums[main]
        }
        # Use the enclosing <article> as the boundary if there is one; otherwise add the nearest preceding title.
        article = next((idx for idx in path if nodes[idx].tag == "article"), None)
        if article is not None:
            siblings = (
                root for root in roots if nodes[root].parent == nodes[article].parent
            )
            return {
                article,
                *(root for root in siblings if nodes[root].tag == "article"),
            }
        titles = [
            idx
            for idx in range(min(roots))
            if nodes[idx].tag == "h1" and not self.links[idx]
        ]
        return roots.union(titles[-1:])

    def _is_menu(self, idx: int) -> bool:
        mostly_links = self.link_chars[idx] >= _MENU_SHARE * self.chars[idx]
        return (
            self.nodes[idx].tag in CONTAINER_TAGS
            and self.links[idx] >= _MENU_LINKS
            and mostly_links
        )

    def content(self) -> Iterator[Node]:
        nodes, roots = self.nodes, self._content_roots()
        selected = _propagate_to_descendants(
            nodes, [idx in roots for idx in range(len(nodes))]
        )
        menu_flags = _propagate_to_descendants(
            nodes,
            [
                is_selected and self._is_menu(idx)
                for idx, is_selected in enumerate(selected)
            ],
        )
        for node, is_selected, is_excluded, in_menu in zip(
            nodes, selected, self.left_out, menu_flags
        ):
            if node.text and is_selected and not is_excluded and not in_menu:
                yield node


def html_to_main_text(html: str) -> str:
    """Return the main text, one line per block in document order, with whitespace collapsed. ``<br>`` ends a block."""
    blocks = groupby(
        _PageStats(parse_page(html)).content(), key=lambda node: node.block
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join("".join(node.text for node in block).split())
                for _, block in blocks
            ),
        )
    )


def extract_main_text(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's main text (see :func:`html_to_main_text`) as ``text`` and its length as ``n_chars``.

    Existing columns with those names are replaced. Null, empty and contentless pages produce an empty string. Pages
    are processed whole and one at a time, without a shuffle. There is no limit on page size or nesting depth.
    """
    extract_udf = make_text_udf(
        lambda batch: [
            html_to_main_text(page.decode(errors="replace")) for page in batch
        ],
        pa.string(),
    )
    return pages_df.withColumn("text", extract_udf(html_col)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
