"""Compute per-line text-to-tag ratios and group the lines of a page into regions.

A line's ratio is its character count divided by its start tag count. Link-only lines get zero
length and a tag penalty. Text is down-weighted when attributes or captions suggest boilerplate, and
has zero weight in semantic menu, header, footer, aside and form elements. The headline is boosted.
A region consists of the lines in one container element, excluding nested containers.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

from podium.llm.html_lines import HEADINGS, NAMED, TEXT_BLOCKS, Block, Line

# Tag penalties for a link-only line, and for a line alone in a container without a paragraph.
LINK_TAGS, BARE_TAGS = 40, 20

HEADLINE_RATIO = 10_000.0

# Weights for text under an ad caption and for text outside the article block.
_ADVERTISED, _FAR = 0.06, 0.25

# A line is considered link-only if more than this fraction of its text is inside links.
_LINK_DENSITY_THRESHOLD = 0.7
_SENTENCE_ENDS = (".", "!", "?", "。")

# An ancestor of the headline qualifies as the article block if it has this many paragraphs, or all
# of them. Without paragraphs or a headline, it must contain this fraction of the page's text.
_STORY_PARAGRAPHS, _STORY_SHARE = 3, 2 / 3


class PageFeatures(NamedTuple):
    """Per-line features: text-to-tag ratio, tag count, region ID and article proximity weight."""

    ratios: np.ndarray
    tags: np.ndarray
    regions: np.ndarray
    nearness: np.ndarray


def compute_page_features(lines: list[Line], blocks: list[Block]) -> PageFeatures:
    headline = _find_headline(lines, blocks)
    containers = _find_containers(blocks)
    is_link = _link_only_mask(lines)
    caption_weights = _caption_weights(lines, headline)
    lengths = np.array([len(line.text) for line in lines]) * ~is_link
    weights = _line_weights(lines, blocks, headline) * caption_weights
    anchor = headline
    if headline is None and (lengths * weights).any():
        anchor = int((lengths * weights).argmax())
        weights = _line_weights(lines, blocks, anchor) * caption_weights
    weighted_lengths = lengths * weights
    line_blocks = [line.block for line in lines]
    is_bare = np.array(
        [block.line_count == 1 and block is containers[block] for block in line_blocks]
    )
    tag_counts = (
        np.array([line.tags for line in lines])
        + LINK_TAGS * is_link
        + BARE_TAGS * is_bare
    )
    ratios = weighted_lengths / tag_counts
    proximity = np.full(len(lines), _FAR)
    article = _find_article_block(
        lines, weighted_lengths, anchor or 0, headline is not None
    )
    proximity[article.first : article.end] = 1
    if headline is not None:
        ratios[headline] = HEADLINE_RATIO

    # When the only container is `<html>` or `<body>`, each run of links starts a new region.
    run_ids = np.cumsum(is_link & ~np.append(False, is_link[:-1]))
    region_by_key = {}
    regions = []
    for line, run_id, *weight_key in zip(
        lines, run_ids.tolist(), weights > NAMED, proximity.tolist()
    ):
        container = containers[line.block]
        key = container, run_id if container.tag in ("html", "body") else 0, *weight_key
        regions.append(region_by_key.setdefault(key, len(region_by_key)))
    return PageFeatures(ratios, tag_counts, np.array(regions), proximity)


def _find_headline(lines: list[Line], blocks: list[Block]) -> int | None:
    """Return the index of the most likely headline, ignoring boilerplate such as the site header."""
    in_article = {None: False}
    in_boilerplate = {None: False}
    for block in blocks:
        in_article[block] = in_article[block.parent] or block.tag in ("article", "main")
        is_exempt = block.tag == "form" or (block.tag == "header" and in_article[block])
        in_boilerplate[block] = in_boilerplate[block.parent] or not (
            block.worth or is_exempt
        )
    scores = {
        i: (in_article[line.block], line.titular, line.block.tag == "h1")
        for i, line in enumerate(lines)
        if (line.titular or line.block.tag == "h1") and not in_boilerplate[line.block]
    }
    return max(scores, key=scores.get, default=None)


def _find_containers(blocks: list[Block]) -> dict[Block, Block]:
    """Map each block to its nearest container, skipping containers that act as paragraphs."""
    single_line_counts = Counter(
        (block.parent, block.tag) for block in blocks if block.line_count == 1
    )
    paragraph_parents = {block.parent for block in blocks if block.tag == "p"}
    containers = {}
    for block in blocks:
        in_series = block.tag == "td" or single_line_counts[block.parent, block.tag] > 1
        is_paragraph_like = (
            in_series
            and block.line_count == 1
            and block.parent not in paragraph_parents
        )
        containers[block] = (
            containers[block.parent]
            if block.tag in TEXT_BLOCKS or is_paragraph_like
            else block
        )
    return containers


def _link_only_mask(lines: list[Line]) -> np.ndarray:
    """Flag link-only lines, excluding headings, sentences and links in lists of mostly plain text."""
    is_link = np.array(
        [line.linked > _LINK_DENSITY_THRESHOLD * len(line.text) for line in lines]
    )
    prefix_sums = np.append(0, np.cumsum(is_link))
    for i in np.flatnonzero(is_link):
        line, parent = lines[i], lines[i].block.parent
        if line.block.tag in ("li", "dd", "td"):
            is_link[i] = prefix_sums[parent.end] - prefix_sums[parent.first] > max(
                1, parent.line_count / 2
            )
        elif line.block.tag == "p":
            is_link[i] = line.linked == len(line.text) and not line.text.endswith(
                _SENTENCE_ENDS
            )
        else:
            is_link[i] = line.block.tag not in HEADINGS
    return is_link


def _line_weights(
    lines: list[Line], blocks: list[Block], anchor: int | None
) -> np.ndarray:
    """Return the minimum weight of each line's enclosing blocks, ignoring page or anchor wrappers."""
    min_weights = {None: 1}
    for block in blocks:
        wraps_page = block.tag == "form" and 2 * block.line_count > len(lines)
        is_wrapper = wraps_page or (anchor in block and block.tag != "header")
        min_weights[block] = min(
            min_weights[block.parent], 1 if is_wrapper else block.worth
        )
    return np.array([min_weights[line.block] for line in lines], float)


def _caption_weights(lines: list[Line], headline: int | None) -> np.ndarray:
    """Return per-line weights that penalize text captioned as an ad or a comment section.

    An ad spans the container that starts with its caption. A comment thread is a run of containers
    after its caption, so a "Comments" section made of paragraphs or a plain list is not penalized.
    """
    weights = np.ones(len(lines))
    for i, line in enumerate(lines):
        if weights[i] < 1 or not (line.heads_advert or line.heads_comments):
            continue
        container = line.block
        while container.line_count == 1 and container.parent:
            container = container.parent
        if line.heads_advert:
            weights[
                i : (
                    container.end
                    if container.first == i and headline not in container
                    else i
                )
            ] = _ADVERTISED
            weights[i] = 0
            continue
        non_comment_indices = (
            j
            for j in range(i + 1, container.end)
            if not _has_container(lines[j].block, container)
        )
        if (end := next(non_comment_indices, container.end)) > i + 1:
            weights[i], weights[i + 1 : end] = 0, NAMED
    return weights


def _has_container(block: Block, ancestor: Block) -> bool:
    """Check whether `block` is, or is in, a container or multi-line list item below `ancestor`."""
    while block is not ancestor:
        if block.tag not in TEXT_BLOCKS or (block.tag == "li" and block.line_count > 1):
            return True
        block = block.parent
    return False


def _find_article_block(
    lines: list[Line], weighted_lengths: np.ndarray, anchor: int, is_headline: bool
) -> Block:
    """Find the article block enclosing the anchor line (the headline or longest line).

    Prefer the outermost `<article>` with content, then the smallest container with enough content.
    """
    is_paragraph = (weighted_lengths > 0) & [line.block.tag == "p" for line in lines]
    if is_headline and is_paragraph.any():
        scores, threshold = is_paragraph, min(_STORY_PARAGRAPHS, is_paragraph.sum())
    else:
        scores, threshold = weighted_lengths, _STORY_SHARE * weighted_lengths.sum()
    prefix_sums = np.append(0, np.cumsum(scores))
    ancestors = lines[anchor].block.lineage()
    totals = {
        b: prefix_sums[b.end] - prefix_sums[b.first]
        for b in ancestors
        if b.tag not in TEXT_BLOCKS
    }
    articles = [block for block in totals if block.tag == "article" and totals[block]]
    candidates = (
        block for block in totals if totals[block] >= threshold and block.line_count > 1
    )
    return articles[-1] if articles else next(candidates, ancestors[-1])
