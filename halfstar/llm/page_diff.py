"""Extract the main text of web pages by diffing each page against its nearest neighbours on the same host.

Pages with adjacent URL paths in sort order usually share a template. Their lines are aligned by longest common
subsequence, and shared lines are removed as boilerplate. The remaining lines locate the article. Diffing alone has two
failure modes, and the markup is used to guard against both:

- Comments, teasers and rotating adverts differ from page to page. They are removed if the markup identifies them or
  they lie outside the article.
- Neighbours may quote the same passage or be duplicates. Within the article's own paragraphs, a shared line is
  therefore removed only if it is *sitewide*, meaning that it appears on nearly all pages of the host.

An element name that only hints at boilerplate, such as "related-work", never removes page-specific article text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    lit,
    lower,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from halfstar.llm.alignment import lcs_indices
from halfstar.llm.arrays import split_batches_by_bytes
from halfstar.llm.documents import ROW_KEY, with_row_key, sanitize_text
from halfstar.llm.html_lines import Element, Line, extract_visible_lines
from halfstar.llm.staging import bloom_prefilter, stage, stage_with_cleanup
from halfstar.operators.lookup import lookup_join
from halfstar.operators.ranking import with_position
from halfstar.operators.sizing import repartition_if_small

_BATCH_BYTES = 2 * 1024**2
# A line is sitewide if it appears on at least this number and this fraction of a host's distinct pages. It must also
# be rare enough on other hosts that the probability of it doing so by chance is below the last threshold.
_SITEWIDE_PAGES = 3
_SITEWIDE_SHARE = 0.9
_SITEWIDE_BY_CHANCE = 1e-6
# Group 1 captures the host without user info or port. Group 2 captures the path and query string.
_URL_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^#]*)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_shared`` (lines shared with a neighbour) for each row of ``pages``.

    Extracted lines are joined with a single space, and null ``html`` yields empty text. Pages with identical lines on
    the same host are not treated as neighbours. A page with no host, or the only page on its host, has no shared lines
    and is cleaned using its markup alone. Pages are never truncated, and ids and URLs may be null or duplicated. Empty
    input returns no rows. Extra columns are ignored, regardless of name.
    """
    keyed_pages = with_row_key(
        repartition_if_small(pages.select("page_id", "url", "html")), "page_id"
    )
    rows = keyed_pages.select(
        *ROW_KEY, "row.page_id", "row.url", sanitize_text("row.html").alias("html")
    )
    # Only line hashes are paired and aligned. The full pages are shuffled once, to join them with the result.
    outlines = rows.mapInArrow(
        _build_page_outlines,
        "sort_id bigint, row_id bigint, url string, lines array<bigint>",
    )
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    host_outlines = outlines.select(
        *ROW_KEY, "lines", lower(host).alias("host"), path.alias("path")
    )
    template_lines = stage_with_cleanup(
        pages.sparkSession, lambda: _collect_template_lines(host_outlines)
    )
    # A shuffle hash join streams the pages without sorting them.
    joined = rows.join(template_lines.hint("shuffle_hash"), ROW_KEY, "left").drop(
        *ROW_KEY
    )
    schema = (
        joined.select("page_id", "url")
        .schema.add("text", "string")
        .add("n_shared", "integer")
    )
    return joined.mapInArrow(_extract_pages, schema)


def _collect_template_lines(host_outlines: DataFrame) -> DataFrame:
    """Return the ``shared`` line numbers and their ``sitewide`` subset for each row that has shared lines."""
    outlines = stage(host_outlines.withColumn("outline_id", xxhash64("host", "lines")))
    valid_outlines = outlines.filter((col("host") != "") & (size("lines") > 0))
    unique_outlines = valid_outlines.groupBy("outline_id", "host", "lines").agg(
        F.min("path").alias("path")
    )
    sorted_outlines = with_position(
        unique_outlines, "host", "path", "outline_id"
    ).withColumn("host_id", xxhash64("host"))
    shared = stage(_find_shared_lines(sorted_outlines))
    line_numbers = (
        lookup_join(
            shared, line_id=stage(_flag_sitewide_lines(shared, sorted_outlines))
        )
        .groupBy("outline_id")
        .agg(
            collect_list("number"),
            collect_list(when(col("is_sitewide"), col("number"))),
        )
        .toDF("outline_id", "shared", "sitewide")
    )
    matched = lookup_join(
        outlines.select(*ROW_KEY, "outline_id"), "inner", outline_id=stage(line_numbers)
    )
    return matched.dropDuplicates(ROW_KEY).drop("outline_id")


def _find_shared_lines(sorted_outlines: DataFrame) -> DataFrame:
    """Return one row per outline line that aligns with the previous or next outline on the same host.

    Positions come from a range-partitioned sort, so even a very large host is spread across many tasks.
    """
    adjacent_position = explode(array(col("position") - 1, col("position") + 1))
    neighbours = sorted_outlines.select(
        "host_id",
        adjacent_position.alias("position"),
        col("lines").alias("other_lines"),
    )
    aligned = sorted_outlines.join(neighbours, ["host_id", "position"]).withColumn(
        "number",
        explode(
            arrow_udf(_align_with_neighbours, "array<int>")("lines", "other_lines")
        ),
    )
    lines = aligned.select(
        "outline_id", "host_id", "number", get("lines", "number").alias("text_id")
    ).distinct()
    return lines.withColumn("line_id", xxhash64("host_id", "text_id"))


def _flag_sitewide_lines(shared: DataFrame, sorted_outlines: DataFrame) -> DataFrame:
    n_pages = col("pages")
    n_host_pages = col("host_pages")
    line_counts = shared.groupBy("line_id", "host_id", "text_id").agg(
        count_distinct("outline_id").alias("pages")
    )
    host_counts = stage(
        sorted_outlines.groupBy("host_id").agg(count("*").alias("host_pages"))
    )
    frequent_lines = lookup_join(
        stage(line_counts.filter(n_pages >= _SITEWIDE_PAGES)),
        "inner",
        host_id=host_counts,
    )
    candidates = stage(frequent_lines.filter(n_pages >= _SITEWIDE_SHARE * n_host_pages))

    text_ids = bloom_prefilter(
        sorted_outlines.select(explode(array_distinct("lines")).alias("text_id")),
        candidates,
        "text_id",
    )
    candidate_stats = lookup_join(
        candidates,
        "inner",
        text_id=stage(text_ids.groupBy("text_id").agg(count("*").alias("all_pages"))),
    )
    background_rate = (col("all_pages") - n_pages) / (
        sorted_outlines.count() - n_host_pages + 1
    )
    return candidate_stats.select(
        "line_id",
        (F.pow(background_rate, n_pages) < _SITEWIDE_BY_CHANCE).alias("is_sitewide"),
    )


def _build_page_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES, "html"):
        pages = map(extract_visible_lines, batch["html"].to_pylist())
        hashes = [list(map(_hash_line, lines)) for lines in pages]
        yield batch.select([*ROW_KEY, "url"]).append_column(
            "lines", pa.array(hashes, pa.list_(pa.int64()))
        )


def _hash_line(line: Line) -> int:
    """Hash a line, seeded by its boilerplate flag so that a paragraph does not match an identical menu entry."""
    return xxhash.xxh3_64_intdigest(line.text.encode(), seed=line.is_furniture) >> 1


def _align_with_neighbours(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
    pairs = (
        [lines.values.to_numpy().tolist() for lines in pair]
        for pair in zip(pages, neighbours, strict=True)
    )
    return pa.array([lcs_indices(*pair) for pair in pairs], pa.list_(pa.int32()))


def _extract_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES, "html"):
        shared, sitewide = (
            [set(line_numbers or ()) for line_numbers in batch[name].to_pylist()]
            for name in ("shared", "sitewide")
        )
        texts = pa.array(
            map(
                extract_article_text,
                map(extract_visible_lines, batch["html"].to_pylist()),
                shared,
                sitewide,
            ),
            pa.string(),
        )
        shared_counts = pa.array(map(len, shared), pa.int32())
        yield batch.select(["page_id", "url"]).append_column(
            "text", texts
        ).append_column("n_shared", shared_counts)


def extract_article_text(
    lines: list[Line], shared: Collection[int], sitewide: Collection[int] = ()
) -> str:
    """Extract a page's article text, given the numbers of the lines that are shared with a neighbour or sitewide."""
    non_boilerplate = [line for line in lines if not line.is_furniture]
    content_lines = [
        line for line in non_boilerplate if not line.element.is_suspect
    ] or non_boilerplate
    unique_lines = [
        line
        for line in content_lines
        if line.number not in shared and not line.is_links
    ]
    if articles := _find_article_elements(content_lines, unique_lines):
        article_lines = [
            line
            for article in articles
            for line in _select_article_lines(lines, article, shared, True)
        ]
    elif unique_lines:
        article, body = _infer_article_container(unique_lines)
        # End the article where the template resumes after the body, to exclude any unmarked comments that follow.
        end = min(
            (number for number in shared if number >= body.stop), default=len(lines)
        )
        paragraphs = _select_article_lines(
            lines, article, shared, article.stop - article.start < len(lines)
        )
        article_lines = [
            line for line in paragraphs if line.number < end or not article.parent
        ]
    else:
        article_lines = []
    filtered_lines = [
        line
        for line in article_lines
        if line.number not in sitewide or line.element.tag == "h1"
    ]
    # If most of the article is sitewide, the host's pages are duplicates of it, so do not strip it as boilerplate.
    return " ".join(
        line.text
        for line in (
            filtered_lines
            if 2 * _total_text_length(filtered_lines)
            > _total_text_length(article_lines)
            else article_lines
        )
    )


def _total_text_length(lines: Iterable[Line]) -> int:
    return sum(len(line.text) for line in lines)


def _find_article_elements(
    content_lines: list[Line], unique_lines: list[Line]
) -> list[Element]:
    """Return the ``article`` elements with a headline, falling back to all of them unless they look like teasers."""
    articles = {
        line.element.article: None
        for line in content_lines
        if line.element.article and line.element.tag == "h1"
    }
    article_length = _total_text_length(
        line for line in content_lines if line.element.article and not line.is_links
    )
    outside_lines = [line for line in unique_lines if not line.element.article]
    if not articles and article_length >= _total_text_length(outside_lines) / 2:
        articles = {
            line.element.article: None for line in content_lines if line.element.article
        }
        articles |= {
            line.element: None
            for line in outside_lines
            if line.element.tag == "h1" and articles
        }
    return sorted(articles, key=lambda element: element.start)


def _infer_article_container(unique_lines: list[Line]) -> tuple[Element, Element]:
    """Return the smallest container enclosing the headline and body, and the body's last container.

    The body consists of the containers whose style accounts for the most page-specific text.
    """
    length_by_style: Counter[int] = Counter()
    for line in unique_lines:
        length_by_style[line.element.box.style] += len(line.text)
    body_style = max(length_by_style, key=length_by_style.get)
    body_start = next(
        line.number for line in unique_lines if line.element.box.style == body_style
    )
    fallback_headline = next(
        (
            line
            for line in unique_lines
            if line.element.tag == "h2" and line.number <= body_start
        ),
        None,
    )
    headline = next(
        (line for line in unique_lines if line.element.tag == "h1"), fallback_headline
    )
    # Unmarked comments can outweigh a short article, so text in the headline's container style gets extra weight.
    if (
        headline
        and 4 * (length_by_style[headline.element.box.style] - len(headline.text))
        >= length_by_style[body_style]
    ):
        body_style = headline.element.box.style
    core_lines = [
        line
        for line in unique_lines
        if line.element.box.style == body_style or line is headline
    ]
    ancestors = (
        container
        for container in core_lines[0].element.box.ancestry()
        if container.stop > core_lines[-1].number
    )
    return (
        next(
            container
            for container in ancestors
            if headline or container.tag == "main" or not container.parent
        ),
        core_lines[-1].element.box,
    )


def _select_article_lines(
    lines: list[Line], article: Element, shared: Collection[int], is_isolated: bool
) -> list[Line]:
    """Select the article's page-specific lines, plus shared lines and links in containers of the same style.

    If the article is not isolated from the template, shared lines and links are kept only if they are in the same
    container as a page-specific line, and that container does not span the whole page.
    """
    candidates = [
        line for line in lines[article.start : article.stop] if not line.is_furniture
    ]
    unique_lines = {
        line for line in candidates if line.number not in shared and not line.is_links
    }
    candidates = [
        line
        for line in candidates
        if line in unique_lines or not line.element.is_suspect
    ]
    containers = {line.element.box for line in unique_lines}
    if not is_isolated:
        containers = {
            container
            for container in containers
            if container.stop - container.start < len(lines)
        }
        return [
            line
            for line in candidates
            if line in unique_lines or line.element.box in containers
        ]
    is_duplicate = _total_text_length(unique_lines) < _total_text_length(candidates) / 2
    if is_duplicate and article.tag == "article":
        containers.add(max(candidates, key=lambda line: len(line.text)).element.box)
    styles = {container.style for container in containers} | (
        {article.style} if article.tag == "article" else set()
    )
    return [
        line
        for line in candidates
        if line.element.box.style in styles or line.element.tag == "h1"
    ]
