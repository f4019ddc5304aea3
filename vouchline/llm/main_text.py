"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

With markup stripped, an article is a run of long lines, while boilerplate consists of short lines and
links separated by many blank lines. Text density (the text length in a sliding window of lines) rises
sharply where the article starts and drops to zero where it ends. The text between those points is kept.

Images and boxes can split an article into several dense regions, and user comments can be dense too.
The body is therefore formed from the highest-weight regions and those that share their style, and
every dense region from the title to the end of the body is kept.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from vouchline.llm.batches import map_text_batches
from vouchline.llm.html_lines import Line, extract_lines


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size and thresholds for line-block extraction."""

    window_lines: int = 3

    surge_chars: int = 120
    """Minimum characters in a window for a region to count as dense, capped at the page's peak density."""

    min_region_share: float = 0.5
    """Minimum weight, relative to the top region, for a dense region in another style to join the body."""

    title_bonus: float = 4.0
    """Weight multiplier for regions with a top-level heading when selecting the primary region."""

    max_link_share: float = 0.6
    """Link density above which a line gets zero weight."""


class Region(NamedTuple):
    """A run of lines between zero-density windows. ``surges`` is true if it reaches the density threshold."""

    lines: slice
    surges: bool


def extract_main_text(
    pages: DataFrame, settings: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated
    by a blank line. A null or empty page, or one without an article, produces empty text. Rows are
    independent, so IDs and URLs may be null or duplicated. Other columns are ignored, and empty input
    returns no rows. Requires no shuffle and runs in time linear in the page length.
    """
    return map_text_batches(
        pages,
        ["page_id", "url"],
        "text string",
        lambda texts: [(main_text(html, settings),) for html in texts],
        text="html",
    )


def main_text(html: str, settings: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text of a single HTML page."""
    for trust_wrappers in (False, True):
        lines, weights = _compute_line_weights(
            extract_lines(html, trust_wrappers), settings
        )
        if weights.any():
            regions = _select_article_regions(
                find_text_regions(weights, settings), lines, weights, settings
            )
            return "\n\n".join(
                line.text
                for region in regions
                for line in lines[region.lines]
                if line.text
            )
    return ""


def find_text_regions(weights: np.ndarray, settings: LineBlockConfig) -> list[Region]:
    """Return each run of nonzero text density, trimmed to start at its first line with positive weight."""
    window = settings.window_lines
    density = np.convolve(weights, np.ones(window, np.int64))[window - 1 :]
    threshold = min(settings.surge_chars, density.max())
    return [
        Region(
            slice(start + (weights[start:end] > 0).argmax(), end),
            density[start:end].max() >= threshold,
        )
        for start, end in np.flatnonzero(
            np.diff(density > 0, prepend=False, append=False)
        ).reshape(-1, 2)
    ]


def _select_article_regions(
    regions: list[Region],
    lines: list[Line],
    line_weights: np.ndarray,
    settings: LineBlockConfig,
) -> list[Region]:
    """Select the body, its title, and all dense regions from the title to the body's end, regardless of weight."""
    indices = range(len(regions))
    has_title = [
        any(line.heading == "h1" for line in lines[region.lines]) for region in regions
    ]
    region_weights = [
        region.surges * line_weights[region.lines].sum() for region in regions
    ]
    styles = [
        lines[region.lines.start + line_weights[region.lines].argmax()].style
        for region in regions
    ]
    paragraph_counts = [
        (line_weights[region.lines] >= settings.surge_chars).sum() for region in regions
    ]

    scores = [
        region_weights[i] * (settings.title_bonus if has_title[i] else 1)
        for i in indices
    ]
    primary = max(indices, key=scores.__getitem__)
    body = {
        i
        for i in indices
        if scores[i] >= settings.min_region_share * scores[primary]
        or styles[i] == styles[primary]
    }

    # Regions that repeat a style after a titled primary region, each with fewer paragraphs than it, are comments.
    following = indices[primary + 1 :]
    repeated_styles = {
        style
        for style, n in Counter(styles[i] for i in following).items()
        if n > 1 and has_title[primary]
    }
    comment_styles = repeated_styles - {
        styles[i] for i in following if paragraph_counts[i] >= paragraph_counts[primary]
    }
    candidates = [i for i in following if styles[i] not in comment_styles]
    largest = max([primary, *candidates], key=region_weights.__getitem__)
    min_weight = settings.min_region_share * region_weights[largest]
    body |= {
        i
        for i in candidates
        if region_weights[i] >= min_weight or styles[i] == styles[largest]
    }

    first, last = min(body), max(body)
    if not any(has_title[i] for i in body):
        first = _find_article_start(regions, has_title, first)
    return [
        regions[i]
        for i in range(first, last + 1)
        if i == first or i in body or regions[i].surges
    ]


def _find_article_start(
    regions: list[Region], has_title: list[bool], body_start: int
) -> int:
    """Return the index of the article's first region, given an untitled body starting at ``body_start``.

    A title is treated as the site name unless it is dense or directly precedes a dense region or the body.
    """
    for i in reversed(range(body_start)):
        if has_title[i] and (
            i + 1 == body_start or regions[i].surges or regions[i + 1].surges
        ):
            return i
    return next((i for i in range(body_start) if regions[i].surges), body_start)


def _compute_line_weights(
    page_lines: list[Line], settings: LineBlockConfig
) -> tuple[list[Line], np.ndarray]:
    """Return the candidate content lines and their weights, based on text length.

    If the page marks up its articles or main content, text outside them is treated as blank, and each
    article boundary becomes a full window of blank lines. Inside an article, nested containers add no
    blank lines and links count as text, so the density never drops to zero mid-article.
    """
    max_priority = max(
        (line.standing for line in page_lines if len(line.text) > line.link_chars),
        default=0,
    )
    lines = []
    for line in page_lines:
        if line.is_article_edge:
            lines += [Line()] * settings.window_lines
        elif line.text or line.standing < 2:
            lines.append(line if line.standing == max_priority else Line())

    def compute_weight(line: Line) -> int:
        is_link_dense = line.link_chars > settings.max_link_share * len(line.text)
        return (
            0
            if is_link_dense and not line.heading and line.standing < 2
            else len(line.text)
        )

    return lines, np.fromiter(map(compute_weight, lines), np.int64)
