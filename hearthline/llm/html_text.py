"""Extract the main text of web pages using line-based text density."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.html_lines import TextBlock, parse_text_blocks
from hearthline.llm.text import text_or_empty
from hearthline.operators.layout import repartition_small_input

WINDOW_SIZE = 3
DENSITY_THRESHOLD_RATIO = 0.5


def extract_main_text(
    pages: DataFrame,
    window: int = WINDOW_SIZE,
    surge_share: float = DENSITY_THRESHOLD_RATIO,
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``, one block per line.

    Other columns are passed through, except an existing ``text`` column. Null or empty HTML and
    pages without prose produce an empty string. Malformed markup is parsed on a best-effort
    basis. Rows are processed independently, so duplicates are preserved.
    """
    if window < 1 or not 0 < surge_share <= 1:
        raise ValueError(
            "window must be positive, and surge_share above 0 and at most 1"
        )
    html_df = repartition_small_input(
        pages.drop("text").withColumn("html", F.make_valid_utf8(text_or_empty("html")))
    )
    schema = html_df.withColumnRenamed("html", "text").schema
    return html_df.mapInArrow(
        partial(_extract_text_batches, window, surge_share), schema
    )


def extract_page_text(
    html: str, window: int = WINDOW_SIZE, surge_share: float = DENSITY_THRESHOLD_RATIO
) -> str:
    """Extract the main text of a single page based on text density.

    Density is the prose length summed over a sliding ``window`` of lines. A segment ends where
    density drops to zero, and is dense if it reaches ``surge_share`` times the page's peak. The
    article is the dense segment with the most prose, the earliest on ties. It extends across gaps
    to other segments in the same container, such as text after a figure or a list of links.
    Outside any container, it extends only to other dense segments. A heading-only segment directly
    before the article is also included.
    """
    lines = parse_text_blocks(html, gap=window)
    prose_lengths = _prose_lengths(lines)
    prefix_sums = [0] * window + list(accumulate(prose_lengths))
    densities = [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[window:])
    ]
    segments = [
        [i for i in indices if prose_lengths[i]]
        for has_text, indices in groupby(range(len(lines)), lambda i: densities[i] > 0)
        if has_text
    ]
    if not segments:
        return ""
    threshold = surge_share * max(densities)
    dense_segments = [
        segment
        for segment in segments
        if any(densities[i] >= threshold for i in segment)
    ]
    article = max(
        dense_segments, key=lambda segment: sum(prose_lengths[i] for i in segment)
    )
    containers = {lines[i].box for i in article}
    candidates = dense_segments if None in containers else segments
    selected = [
        segment
        for segment in candidates
        if any(lines[i].box in containers for i in segment)
    ]
    start, end = selected[0][0], selected[-1][-1] + 1
    preceding = [segment for segment in segments if segment[0] < start]
    if preceding and all(lines[i].heading for i in preceding[-1]):
        start = preceding[-1][0]
    return "\n".join(line.text for line in lines[start:end] if line.text)


def _prose_lengths(lines: list[TextBlock]) -> list[int]:
    """Return each line's prose length, counting only prose marked as article text if any exists."""
    article_lengths = [line.prose * line.in_article for line in lines]
    return article_lengths if any(article_lengths) else [line.prose for line in lines]


def _extract_text_batches(
    window: int, surge_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            extract_page_text(html.as_py(), window, surge_share)
            for html in batch["html"]
        ]
        column_index = batch.schema.get_field_index("html")
        yield batch.set_column(
            column_index, "text", pa.array(texts, batch["html"].type)
        )
