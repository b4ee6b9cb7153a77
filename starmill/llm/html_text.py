"""Extract the main text of web pages using tag path ratios.

The method follows Wu et al., "Web News Extraction via Path Ratios" (2013). Content paths have nodes
with long, punctuated text; boilerplate such as menus and notices has little text or punctuation.
Each page is processed in its input partition, so there is no shuffle and no skew from large sites.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmill.llm.html_blocks import HEADINGS, Block, TagPath, parse_blocks
from starmill.llm.workers import make_text_udf

# Sentence punctuation of Latin, CJK, Arabic and Indic scripts.
_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؛؟।]")

# Weight of the region mean in a path's smoothed ratio.
SMOOTHING = 0.75
# Score multipliers for regions marked as content, and for prose regions with a headline.
MARKED_WEIGHT, HEADLINE_WEIGHT = 4, 16
PROSE_CHARS = 80
# Cap the ratios at a full paragraph, since longer nodes are no more likely to be content.
PARAGRAPH_CHARS, PARAGRAPH_MARKS = 400, 10


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    *,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add the main text of each full HTML page, without menus, ads, comments, scripts or markup.

    A path is content if it scores at least `threshold` times the page's top score, so ties are all
    kept. Character references are decoded, whitespace in a block is collapsed, and blocks are
    joined with newlines in document order; `<br>` ends a block. A null page or one with no article
    gives an empty string. Rows are independent, so duplicates and null ids need no handling.
    """
    text_udf = make_text_udf(
        pages.sparkSession, partial(main_text, threshold=threshold), "string"
    )
    return pages.withColumn(text_col, text_udf(col(html_col)))


@dataclass
class _PathStats:
    nodes: int = 0
    chars: int = 0
    marks: int = 0

    @property
    def text_ratio(self) -> float:
        return min(self.chars / self.nodes, PARAGRAPH_CHARS)

    @property
    def punctuation_ratio(self) -> float:
        """Punctuation marks per node, counting the end of each block as one mark."""
        return min(1 + self.marks / self.nodes, PARAGRAPH_MARKS)


def main_text(html: str, threshold: float = 0.5) -> str:
    blocks = parse_blocks(html.removeprefix("\ufeff"))
    scores = dict(_score_paths(_aggregate_path_stats(blocks)))
    min_score = threshold * max(scores.values(), default=0)
    content_paths = {path for path, score in scores.items() if score >= min_score}

    def is_content_heading(block: Block, next_block: Block) -> bool:
        """Check whether `block` is a heading just outside the element containing its body text."""
        return (
            block.path.tag in HEADINGS
            and next_block.path in content_paths
            and not next_block.path.in_article
            and next_block.path.region.outer_region is block.path.region
        )

    return "\n".join(
        block.text
        for block, next_block in zip(blocks, blocks[1:] + blocks[-1:])
        if block.path in content_paths or is_content_heading(block, next_block)
    )


def _aggregate_path_stats(
    blocks: list[Block],
) -> dict[TagPath, dict[TagPath, _PathStats]]:
    """Aggregate path stats by region, skipping link paths (menus) unless they are article prose."""
    path_stats: dict[TagPath, _PathStats] = defaultdict(_PathStats)
    for path, text in blocks:
        stats = path_stats[path]
        stats.nodes += 1
        stats.chars += len(text)
        stats.marks += len(_PUNCTUATION.findall(text))

    regions: dict[TagPath, dict[TagPath, _PathStats]] = defaultdict(dict)
    for path, stats in path_stats.items():
        is_prose = path.in_article and (path.tag == "p" or path.tag in HEADINGS)
        if is_prose or not path.is_link:
            regions[path.region][path] = stats
    return regions


def _score_paths(
    regions: dict[TagPath, dict[TagPath, _PathStats]],
) -> Iterator[tuple[TagPath, float]]:
    """Score each path from its region's text length and its ratios, smoothed to the region mean.

    Smoothing lets an article's headings, lists and captions pass the threshold with its paragraphs.
    """
    for region, path_stats in regions.items():
        chars = sum(stats.chars for stats in path_stats.values())
        text_mean = sum(s.chars * s.text_ratio for s in path_stats.values()) / chars
        punct_mean = (
            sum(s.chars * s.punctuation_ratio for s in path_stats.values()) / chars
        )

        is_prose = region.in_article or text_mean >= PROSE_CHARS
        weight = MARKED_WEIGHT if region.in_article or region.in_main else 1
        if any(path.tag == "h1" for path in path_stats) and is_prose:
            weight *= HEADLINE_WEIGHT
        for path, stats in path_stats.items():
            text_ratio = SMOOTHING * text_mean + (1 - SMOOTHING) * stats.text_ratio
            punct_ratio = (
                SMOOTHING * punct_mean + (1 - SMOOTHING) * stats.punctuation_ratio
            )
            raw_score = (
                min(text_ratio, text_mean) * min(punct_ratio, punct_mean) * chars
            )
            yield path, weight * raw_score ** (1 / 3)
