"""Extract the main content of web pages using text-to-tag ratios.

Prose has a high text-to-tag ratio, while menus and link lists have a low one (Weninger, Hsu and Han, "CETR: content
extraction via tag ratios", 2010). Per-line ratios are smoothed with a Gaussian kernel so that short lines are scored
in context, then clustered into dense and sparse lines. The dense regions identify the element that contains the
article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.llm.batches import as_strings, split_batches, map_batches
from fleetsignals.llm.html_lines import HEADINGS, Element, Line, read_lines

SMOOTHING_LINES = 1.0

_MAX_LINK_DENSITY = 0.7
# Minimum fraction of the top container's dense-text score needed to include another container in the article.
_MIN_CONTAINER_SCORE_RATIO = 0.75
# Score multiplier, applied once for an article element and again for a container with the main heading.
_MARKUP_HINT_WEIGHT = 4
_ROOT_TAGS = ("", "body")


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_LINES
) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. ``smoothing`` is the standard deviation of the Gaussian kernel, in lines.

    Null or empty pages and pages with no article produce an empty string. Long and malformed pages are parsed in full.
    Each input row produces one output row, including duplicates and rows with a null id or URL. Regions tied on density
    are all kept. Extra columns are ignored, and empty input produces an empty result.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in split_batches(batches, "html"):
            texts = [main_text(html, smoothing) for html in as_strings(chunk["html"])]
            yield chunk["page_id"], chunk["url"], texts, list(map(len, texts))

    typed_pages = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html"
    )
    return map_batches(
        typed_pages, extract, "page_id long, url string, text string, n_chars long"
    )


def main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the article text from a single page."""
    lines, blocks = read_lines(html)
    boilerplate = _find_boilerplate_blocks(blocks)
    content_chars = np.array(
        [
            0 if line.block in boilerplate else len(line.text) - line.link_chars
            for line in lines
        ]
    )
    if not content_chars.any():
        return ""
    ratios = np.log1p(content_chars / np.array([max(line.tags, 1) for line in lines]))
    # Take the maximum so that smoothing does not penalize a dense line with sparse neighbours.
    density = np.maximum(ratios, _gaussian_smooth(ratios, smoothing))
    is_dense = (density >= _density_threshold(density)) & (content_chars > 0)

    article = _article_blocks(list(compress(lines, is_dense)), blocks) - boilerplate
    return "\n".join(
        _filter_prose_lines(
            [
                (line, dense)
                for line, dense in zip(lines, is_dense)
                if line.block in article
            ]
        )
    )


def _gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def _density_threshold(density: np.ndarray) -> float:
    """Find the dense/sparse threshold using 2-means clustering with the sparse centroid fixed at 0.

    Fixing the centroid prevents an all-prose page from being split into two clusters.
    """
    threshold = density.max() / 2
    while (new_threshold := density[density >= threshold].mean() / 2) < threshold:
        threshold = new_threshold
    return threshold


def _find_boilerplate_blocks(blocks: Sequence[Element]) -> set[Element]:
    """Return blocks marked up as boilerplate (menus, notices, ads, comments, etc.) and their descendants.

    A marked element containing the main heading and most of the text is treated as a layout wrapper instead. Headings
    in an article's own header are also exempt.
    """
    root = blocks[0]
    boilerplate = set()
    article_headers = set()
    for block in blocks[1:]:
        has_main_text = block.tag in ("article", "main") or (
            2 * block.chars > root.chars and block.tag != "header"
        )
        is_wrapper = block.has_lead and has_main_text
        is_title = block.tag in HEADINGS and block.parent in article_headers
        if (block.parent in boilerplate and not is_title) or (
            block.is_marked and not is_wrapper
        ):
            boilerplate.add(block)
        if (
            block.article
            and block.parent not in boilerplate
            and (block.tag == "header" or block.has_lead)
        ):
            article_headers.add(block)
    return boilerplate


def _densest_containers(dense_lines: Sequence[Line]) -> set[Element]:
    """Return the containers or enclosing article elements with the highest dense-text scores."""
    scores: Counter[Element] = Counter()
    for line in dense_lines:
        container = line.block.article or line.block.container
        n_hints = (container.tag == "article") + (
            container.has_lead and container.tag not in _ROOT_TAGS
        )
        scores[container] += (
            len(line.text) - line.link_chars
        ) * _MARKUP_HINT_WEIGHT**n_hints
    min_score = _MIN_CONTAINER_SCORE_RATIO * max(scores.values(), default=0)
    return {container for container, score in scores.items() if score >= min_score}


def _article_blocks(
    dense_lines: Sequence[Line], blocks: Sequence[Element]
) -> set[Element]:
    """Return all blocks in the densest containers and siblings with the same tag and names, plus any sibling ``h1``."""
    densest = _densest_containers(dense_lines)
    sibling_keys = {
        (elem.parent, elem.tag, elem.names)
        for elem in densest
        if elem.names or elem.tag == "section"
    }
    # If each paragraph is wrapped in its own anonymous container, treat their parent as the article.
    paragraph_counts = Counter(line.block.container for line in dense_lines)
    anonymous = (
        elem
        for elem in densest
        if elem.parent and not (elem.has_lead or elem.article or elem.names)
    )
    selected = densest | {
        elem.parent for elem in anonymous if paragraph_counts[elem] == 1
    }
    parents_of_untitled = {elem.parent for elem in selected if not elem.has_lead}
    for block in blocks[1:]:
        is_sibling = (
            block.tag != "article"
            and (block.parent, block.tag, block.names) in sibling_keys
        )
        is_title = block.tag == "h1" and block.parent in parents_of_untitled
        is_nested_article = block.tag == "article" and block.parent.article
        if (
            is_sibling
            or is_title
            or (block.parent in selected and not is_nested_article)
        ):
            selected.add(block)
    return selected


def _filter_prose_lines(lines: Sequence[tuple[Line, bool]]) -> list[str]:
    """Return the text of the article's ``(line, is_dense)`` pairs, excluding link lists.

    Link-heavy paragraphs and sparse lines directly under the page root are kept only between other prose lines.
    """
    prose_indices = [
        i
        for i, (line, is_dense) in enumerate(lines)
        if not _is_link_heavy(line) and (is_dense or line.block.tag not in _ROOT_TAGS)
    ]
    trimmed_lines = (
        lines[prose_indices[0] : prose_indices[-1] + 1] if prose_indices else []
    )
    return [
        line.text
        for line, _ in trimmed_lines
        if line.block.tag == "p" or not _is_link_heavy(line)
    ]


def _is_link_heavy(line: Line) -> bool:
    return (
        line.link_chars > _MAX_LINK_DENSITY * len(line.text)
        and line.block.tag not in HEADINGS
    )
