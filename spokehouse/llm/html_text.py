"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per text block, with blank lines at container boundaries and in
place of boilerplate such as menus and forms. Line lengths are summed over a sliding window. This
density rises sharply at the start of an article and drops to zero at its end, and the text in
between is extracted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.frames import sanitize_text
from spokehouse.llm.html_lines import (
    HEADING_TAGS,
    Element,
    Line,
    find_common_container,
    strip_markup,
    total_weight,
)

_HEADLINE_FACTOR = 5


@dataclass(frozen=True)
class LineBlocks:
    """Sliding window size and text density threshold.

    A block of ``window`` lines is dense if its weight reaches ``surge_chars``, or the page's
    highest window sum if that is lower.
    """

    window: int = 3
    surge_chars: int = 120


def extract_main_text(pages: DataFrame, blocks: LineBlocks = LineBlocks()) -> DataFrame:
    """Add a ``text`` column with the article blocks from ``html``, joined by single spaces.

    Null HTML and boilerplate-only pages yield an empty string. Malformed or truncated markup is
    tolerated. Rows are processed independently, so there is no shuffle and no deduplication.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py(), blocks) for page in pages), pa.string()
        )

    # Mark the UDF nondeterministic so a filter on the result doesn't parse each page twice.
    return pages.withColumn("text", extract.asNondeterministic()(sanitize_text("html")))


def main_text(html: str, blocks: LineBlocks = LineBlocks()) -> str:
    """Return the text of the top-scoring dense run of lines and other runs of the same article.

    Runs are scored by total weight, with a multiplier for those in which text follows a headline.
    """
    lines = strip_markup(html)
    if not lines:
        return ""
    runs = _split_into_runs(lines, blocks)
    main_run = max((run for run, is_dense in runs if is_dense), key=_score_run)
    article_body = find_common_container(main_run)
    article_runs = (
        run
        for run, is_dense in runs
        if run is main_run or _is_article_continuation(article_body, run, is_dense)
    )
    article_lines = [line for run in article_runs for line in run]
    return " ".join(
        line.text for line in _find_headline(lines, article_lines[0]) + article_lines
    )


def _split_into_runs(
    lines: list[Line], blocks: LineBlocks
) -> list[tuple[list[Line], bool]]:
    """Split lines where text density drops to zero, returning ``(run, is_dense)`` pairs."""
    line_numbers = np.cumsum([line.blanks_before + 1 for line in lines])
    weights = np.zeros(line_numbers[-1] + 2, np.int64)
    weights[line_numbers] = [line.weight for line in lines]
    density = np.convolve(weights, np.ones(blocks.window, np.int64))
    starts, ends = np.flatnonzero(np.diff(density > 0)).reshape(-1, 2).T + 1
    dense_mask = np.maximum.reduceat(density, starts) >= min(
        blocks.surge_chars, density.max()
    )
    spans = zip(
        line_numbers.searchsorted(starts), line_numbers.searchsorted(ends), dense_mask
    )
    return [(lines[start:end], is_dense) for start, end, is_dense in spans]


def _score_run(run: list[Line]) -> int:
    has_headline = any(line.block.tag == "h1" for line in run[:-2])
    return total_weight(run) * (_HEADLINE_FACTOR if has_headline else 1)


def _is_article_continuation(
    article_body: Element, run: list[Line], is_dense: bool
) -> bool:
    """Return whether a run belongs to the article in ``article_body``, e.g. after an inline ad."""
    container = find_common_container(run)
    if article_body.article:
        return container.article is article_body.article
    if article_body.parent is None:
        return is_dense and container is article_body
    if article_body.tag == "section" and any(
        line.block.container.is_like(article_body) for line in run
    ):
        return True
    return container.lies_in(article_body) or (
        is_dense and article_body.names != "" and container.names == article_body.names
    )


def _find_headline(lines: list[Line], first_line: Line) -> list[Line]:
    """Return the ``h1`` line just before an article with no heading, if they share a container."""
    preceding = lines[: lines.index(first_line)][-1:]
    if (
        first_line.block.tag in HEADING_TAGS
        or not preceding
        or preceding[0].block.tag != "h1"
    ):
        return []
    return preceding if find_common_container([*preceding, first_line]).parent else []
