"""Extract the main content of a web page using per-line text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010).
Per-line ratios are smoothed with a Gaussian kernel and split into two clusters by a threshold.
Every region with a line in the upper cluster is treated as main content. Hints from markup and
captions only scale a line's ratio; see `podium.llm.html_ratios`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from podium.llm.frames import sanitize_utf8, with_computed_columns
from podium.llm.html_lines import parse_lines
from podium.llm.html_ratios import compute_page_features

# Cap on characters per tag. Higher ratios are no stronger evidence of prose and skew the clusters.
PROSE_RATIO = 12.0


def with_main_text(
    pages: DataFrame, html_column: str = "html", sigma: float = 2.0
) -> DataFrame:
    """Add a `text` column with each page's main content, excluding boilerplate and user comments.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined with a space in document order. `sigma` is the Gaussian standard deviation, in lines.

    Null or empty HTML and pages without main content produce an empty string. Malformed markup is
    parsed leniently. Each row is processed independently and in full, so duplicates get the same
    result. Ties between regions go to the first. Other columns are preserved, but an existing
    `text` column is replaced. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [[main_text(html or "", sigma) for html in batch.to_pylist()]]

    return with_computed_columns(
        pages, sanitize_utf8(html_column), extract_batch, "text string"
    )


def main_text(html: str, sigma: float = 2.0) -> str:
    lines, blocks = parse_lines(html)
    if not lines:
        return ""
    features = compute_page_features(lines, blocks)
    smoothed = gaussian_smoothing(
        features.ratios, features.tags, features.regions, sigma
    )
    is_content = upper_cluster(np.minimum(smoothed, PROSE_RATIO) * features.nearness)
    in_content_region = np.bincount(features.regions, is_content)[features.regions] > 0
    return " ".join(
        lines[i].text for i in np.flatnonzero(in_content_region & (features.ratios > 0))
    )


def gaussian_smoothing(
    ratios: np.ndarray, tag_counts: np.ndarray, regions: np.ndarray, sigma: float
) -> np.ndarray:
    """Smooth the ratios within each region using a Gaussian kernel, weighted by tag count.

    Smoothing stops at region boundaries so an article cannot inflate an adjacent footer's ratios.
    """
    radius = int(3 * sigma)
    kernel = (
        np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
        if radius
        else np.ones(1)
    )
    padded_indices = np.argsort(np.argsort(regions, kind="stable")) + radius * regions

    def convolve(values: np.ndarray) -> np.ndarray:
        return np.convolve(np.bincount(padded_indices, values), kernel)[
            padded_indices + radius
        ]

    return convolve(ratios * tag_counts) / convolve(tag_counts)


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values in the upper cluster of an exact 2-means split.

    Values of at least half the upper mean are always included, since a page may be all content.
    """
    if len(values) < 2:
        return values > 0
    sorted_values = np.sort(values)
    sums = sorted_values.cumsum()
    n_below = np.arange(1, len(sorted_values))
    n_above = n_below[::-1]
    separation = (
        n_below
        * n_above
        * ((sums[-1] - sums[:-1]) / n_above - sums[:-1] / n_below) ** 2
    )
    upper = sorted_values[separation.argmax() + 1 :]
    return values >= min(upper[0], upper.mean() / 2)
