"""Main text extraction from web pages using the line-block distribution.

Once markup is stripped, an article is a dense run of long lines, while the rest of the page is mostly
short lines separated by blank ones. The amount of text in a sliding window of lines therefore rises
sharply where an article starts and drops to zero where it ends.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, make_valid_utf8

from tradegrid.llm.arrays import MEGABYTE
from tradegrid.llm.columns import map_blocks
from tradegrid.llm.markup import parse_page_lines


@dataclass(frozen=True)
class LineBlockConfig:
    """Parameters for locating the main text in the line-block distribution.

    A window of ``window`` lines is dense (a "surge") if it has at least ``surge_chars`` characters and at least
    ``surge_share`` of the page's peak window. The peak window always qualifies, so a one-line article is still
    extracted. Each line's length is multiplied by the entry of ``weights`` for its ``ContentSignal``.
    """

    window: int = 3
    surge_chars: int = 120
    surge_share: float = 0.2
    weights: tuple[int, int, int] = (1, 5, 50)

    def distribution(self, lengths: Sequence[int]) -> list[int]:
        """Return the sum of ``lengths`` over the window starting at each line."""
        prefix_sums = [0, *accumulate(lengths)]
        return [
            prefix_sums[min(i + self.window, len(lengths))] - prefix_sums[i]
            for i in range(len(lengths))
        ]

    def region(self, window_sums: Sequence[int]) -> slice:
        """Return the line range covering all dense windows, extended on each side up to the nearest empty window."""
        peak = max(window_sums, default=0)
        if not peak:
            return slice(0, 0)
        threshold = min(peak, max(self.surge_chars, self.surge_share * peak))
        dense_windows = [i for i, total in enumerate(window_sums) if total >= threshold]
        start = next(
            (i + 1 for i in range(dense_windows[0], -1, -1) if not window_sums[i]), 0
        )
        end = next(
            (
                i
                for i in range(dense_windows[-1], len(window_sums))
                if not window_sums[i]
            ),
            len(window_sums),
        )
        return slice(start, end)

    def main_text(self, html: str) -> str:
        """Return the text blocks in a page's main region, in document order and separated by blank lines."""
        lines = parse_page_lines(html)
        window_sums = self.distribution(
            [len(line.text) * self.weights[line.marking] for line in lines]
        )
        return "\n\n".join(
            line.text for line in lines[self.region(window_sums)] if line.text
        )


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add the main ``text`` of each page's ``html`` and its length in code points, ``n_chars``, to ``pages``.

    Pages are processed independently, without a shuffle. The text is empty if the page is null, empty or all
    boilerplate. Long pages are not truncated; memory use is proportional to page length. Duplicate rows are
    preserved, and empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [config.main_text(html or "") for html in html_batch.to_pylist()],
            pa.string(),
        )

    text = map_blocks(
        make_valid_utf8(col("html").cast("string")), extract_batch, "string", MEGABYTE
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )
