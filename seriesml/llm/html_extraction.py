"""Extract the main text of web pages using the line-block distribution (Chen, 2010).

After the markup is stripped, line lengths are summed over a sliding window. The main text starts where this sum rises
sharply and ends where it drops to zero. The threshold is relative to each page's peak, so one-line articles are
detected as reliably as long ones. Pages are processed independently, without a shuffle.

Null and boilerplate-only pages produce empty text. Duplicate rows each produce their own result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.llm.html_lines import extract_visible_lines
from seriesml.llm.rows import make_arrow_udf, encode_utf8

WINDOW_LINES = 5
SURGE_RATIO = 0.6


def find_dense_line_ranges(
    lengths: Sequence[int], window: int, surge_share: float
) -> Iterator[range]:
    """Yield the ranges of lines with high text density.

    ``window_sums[i]`` covers the window ending at line ``i``. A run of positive sums is dense if it reaches
    ``surge_share`` of the peak. The run ends when the sum returns to zero, which requires a full window without text.
    """
    window_sums = [
        sum(lengths[max(0, end - window) : end])
        for end in range(1, len(lengths) + window)
    ]
    threshold = surge_share * max(window_sums, default=0)
    for has_text, run in groupby(
        range(len(window_sums)), key=lambda i: window_sums[i] > 0
    ):
        window_ends = list(run)
        if has_text and max(window_sums[i] for i in window_ends) >= threshold:
            yield range(window_ends[0], window_ends[-1] - window + 2)


def main_text(
    page: bytes, window: int = WINDOW_LINES, surge_share: float = SURGE_RATIO
) -> str:
    """Return a UTF-8 page's main text blocks, one per line, with HTML entities decoded and whitespace collapsed."""
    lines = extract_visible_lines(
        page.decode("utf-8-sig", errors="replace"), gap=window
    )
    line_ranges = find_dense_line_ranges(
        [line.weight for line in lines], window, surge_share
    )
    return "\n".join(lines[i].text for line_range in line_ranges for i in line_range)


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, surge_share: float = SURGE_RATIO
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``n_chars`` (text length in code points)."""
    extract_udf = make_arrow_udf(
        partial(main_text, window=window, surge_share=surge_share), "string"
    )
    texts_df = pages.select(
        "page_id", "url", extract_udf(encode_utf8("html")).alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))
