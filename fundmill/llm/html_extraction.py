"""Extract the main text of web pages by diffing each page against its nearest neighbour.

Pages that are close in a site's URL tree share a template. Each host's pages are therefore sorted
by path, each page is aligned with its nearest neighbour using the longest common subsequence of
their lines, and the shared lines are deleted. Only line hashes are sorted and shuffled, and range
partitioning spreads even the largest host across many tasks.

If a neighbour shares nearly all of a page, it is either a near-duplicate or the page's article is very short.
The lines shared by the host's other pages distinguish the two cases, and near-duplicates are skipped in favour
of the nearest distinct page.

Diffing has two limitations, both handled with markup where available. First, adverts and comments vary
between pages, so anything clearly marked as such is removed before diffing, and anything outside a marked
article is removed afterwards. Second, two articles may share text, so paragraphs in an article element are
kept, and diffing never deletes more than half of the marked text.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import compress
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize
from fundmill.files.segment import Segment
from fundmill.llm.batches import map_rows
from fundmill.llm.corpus import read_table
from fundmill.llm.html_lines import Line, Zone, flag_article_lines, extract_text_lines
from fundmill.llm.url_filter import URL_PARTS
from fundmill.operators.joins import skew_join

_LENGTH_BITS = 31
# If less than this fraction of a page's text is unique, the neighbour may be a duplicate and cannot reveal the template.
_MIN_UNIQUE_TEXT_RATIO = 0.03
_LAYOUT_TYPE = "struct<high: long, low: int>"
_PAGE_TYPE = (
    f"struct<host: string, path: string, layout: {_LAYOUT_TYPE}, keys: array<long>>"
)
_SHARED_DDL = f"layout {_LAYOUT_TYPE}, shared array<int>"
_PAGE_SORT_COLUMNS = ("page.host", "page.path", "page.layout")


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value)), out=lengths[1:]
        )
    return lengths


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return (
        (left[:min_length] != right[:min_length]).nonzero()[0].min(initial=min_length)
    )


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the positions in ``left`` of a longest common subsequence, using Hirschberg's linear-space algorithm.

    Values unique to one side and the common prefix and suffix are handled first, which is usually sufficient.
    """
    common = set(left.tolist()).intersection(right.tolist())
    left_positions, right_positions = (
        np.flatnonzero([value in common for value in side.tolist()])
        for side in (left, right)
    )
    left, right = left[left_positions], right[right_positions]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    if len(left) < 2 or not len(right):
        middle = np.flatnonzero([value in right for value in left])
    else:
        half = len(left) // 2
        forward = _lcs_lengths(left[:half], right)
        backward = _lcs_lengths(left[half:][::-1], right[::-1])
        split = (forward + backward[::-1]).argmax()
        halves = longest_common_subsequence(
            left[:half], right[:split]
        ), half + longest_common_subsequence(left[half:], right[split:])
        middle = np.concatenate(halves)
    return np.concatenate(
        [
            left_positions[:prefix_len],
            left_positions[prefix_len + middle],
            left_positions[len(left_positions) - suffix_len :],
        ]
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into parallel arrays of its lines, excluding definite boilerplate.

    Each entry of ``keys`` packs a line's hash and length. Pages on the same host with the same remaining lines
    have the same ``layout`` fingerprint.
    """

    def parse_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for *page, html in rows:
            lines = [
                line
                for line in extract_text_lines(html or "")
                if line.zone is not Zone.CHROME
            ]
            keys = [
                zlib.crc32(line.text.encode()) << _LENGTH_BITS | len(line.text)
                for line in lines
            ]
            yield *page, *(
                [line[field] for line in lines] for field in range(len(Line._fields))
            ), keys

    line_fields = "texts array<string>, zones array<byte>, prose array<boolean>, links array<boolean>, keys array<long>"
    input_df = pages.selectExpr("bigint(page_id)", "url", *URL_PARTS, "html")
    parsed_df = map_rows(
        input_df,
        parse_rows,
        f"page_id long, url string, host string, path string, {line_fields}",
    )
    return parsed_df.selectExpr(
        "*", "struct(xxhash64(host, keys) AS high, hash(host, keys) AS low) AS layout"
    )


def _with_neighbours(parsed_df: DataFrame) -> DataFrame:
    """Return each distinct layout as ``page``, with the pages ``before`` and ``after`` it in host and path order."""
    layouts_df = (
        parsed_df.where("host <> '' AND size(keys) > 0")
        .groupBy("layout")
        .agg(expr("min(struct(host, path, layout, keys)) AS page"))
        .select("page")
    )
    partitioned = materialize(
        layouts_df.repartitionByRange(*_PAGE_SORT_COLUMNS).selectExpr(
            "page", "spark_partition_id() AS home"
        ),
        "urls",
    )
    # Replicate each partition's first and last page to the adjacent partition, so boundaries do not affect the result.
    boundary_df = (
        partitioned.read()
        .groupBy("home")
        .agg(expr("min(page) AS first_page"), expr("max(page) AS last_page"))
        .selectExpr(
            "home", "stack(2, first_page, home - 1, last_page, home + 1) AS (page, at)"
        )
    )
    over_clause = f"OVER (PARTITION BY at ORDER BY {', '.join(_PAGE_SORT_COLUMNS)})"
    return (
        partitioned.read()
        .selectExpr("*", "home AS at")
        .unionByName(boundary_df)
        .selectExpr(
            "*",
            f"lag(page) {over_clause} AS before",
            f"lead(page) {over_clause} AS after",
        )
        .where("at = home")
        .select("home", "page", "before", "after")
    )


def _line_lengths(page: dict) -> np.ndarray:
    return np.array(page["keys"]) & ((1 << _LENGTH_BITS) - 1)


def _align_with_neighbours(
    page: dict, candidates: Iterable[dict | None]
) -> Iterator[np.ndarray]:
    """Yield the positions of the lines that a page shares with each candidate on the same host, nearest first."""
    neighbours = [
        other for other in candidates if other and other["host"] == page["host"]
    ]
    for neighbour in sorted(
        neighbours, key=lambda other: -len(commonprefix([page["path"], other["path"]]))
    ):
        yield longest_common_subsequence(
            np.array(page["keys"]), np.array(neighbour["keys"])
        ).astype(np.int32)


def _has_unique_text(lengths: np.ndarray, shared_length: int) -> bool:
    return bool(shared_length <= (1 - _MIN_UNIQUE_TEXT_RATIO) * lengths.sum())


def _find_shared_with_nearest(
    page: dict, adjacent: list[dict | None]
) -> np.ndarray | None:
    """Return the positions of the lines shared with the nearest adjacent page, or None if it may be a duplicate."""
    lengths = _line_lengths(page)
    shared = next(_align_with_neighbours(page, adjacent), np.empty(0, np.int32))
    return shared if _has_unique_text(lengths, lengths[shared].sum()) else None


def _find_shared_lines(rows: Iterable[tuple]) -> Iterator[tuple]:
    for page, *adjacent in rows:
        shared = _find_shared_with_nearest(page, adjacent)
        if shared is None or len(shared):
            yield page["layout"], shared, page["host"]


def _find_run_boundaries(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Find the boundaries of runs of near-duplicates, and each layout's confirmed template lines.

    A layout is flagged ``in_doubt`` if its nearest neighbour may be a duplicate, and ``opens`` or ``closes`` if it
    starts or ends a run. A template line is confirmed when two adjacent pages share it and both have unique text.
    """
    for partition_id, page, *adjacent in rows:
        lengths, is_boundary, is_confirmed = (
            _line_lengths(page),
            [True, True],
            np.zeros(len(page["keys"]), bool),
        )
        for side, neighbour in enumerate(adjacent):
            for shared in _align_with_neighbours(page, [neighbour]):
                has_unique = [
                    _has_unique_text(page_lengths, lengths[shared].sum())
                    for page_lengths in (lengths, _line_lengths(neighbour))
                ]
                is_boundary[side] = any(has_unique)
                is_confirmed[shared] |= all(has_unique)
        yield partition_id, page, _find_shared_with_nearest(
            page, adjacent
        ) is None, *is_boundary, np.array(page["keys"])[is_confirmed]


def _find_template_lines(runs_df: DataFrame) -> DataFrame:
    """Return the ``template`` of each ambiguous ``layout``: the keys of its lines confirmed anywhere on its host."""
    lines_df = runs_df.where("in_doubt").selectExpr(
        "page.host", "page.layout", "explode(array_distinct(page.keys)) AS key"
    )
    return (
        skew_join(
            lines_df,
            runs_df.selectExpr("page.host", "explode(proven) AS key").distinct(),
            ["host", "key"],
        )
        .repartition("layout")
        .groupBy("layout")
        .agg(expr("collect_list(key) AS template"))
    )


def _with_outer_neighbours(runs_df: DataFrame) -> DataFrame:
    """Return each ambiguous ``page`` with its ``adjacent`` layouts and the nearest ``beyond`` its run of duplicates."""
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    runs_df = runs_df.selectExpr("home", "page", "in_doubt", "opens", "closes")
    run_end_expr = "if(closes, page, NULL)"
    run_start_expr = "if(opens, page, NULL)"
    # A run may span many partitions, so propagate the boundary pages using one summary row per partition.
    partition_bounds_df = (
        runs_df.groupBy("home")
        .agg(
            expr(f"max({run_end_expr}) AS closer"),
            expr(f"min({run_start_expr}) AS opener"),
        )
        .selectExpr(
            "home",
            f"last(closer, true) OVER (ORDER BY home {preceding_frame}) AS before",
            f"last(opener, true) OVER (ORDER BY home DESC {preceding_frame}) AS after",
        )
    )
    adjacent_exprs, beyond_exprs = [], []
    for side, boundary_expr, direction in (
        ("before", run_end_expr, "ASC"),
        ("after", run_start_expr, "DESC"),
    ):
        window_spec = f"PARTITION BY home ORDER BY {', '.join(f'{column} {direction}' for column in _PAGE_SORT_COLUMNS)}"
        adjacent_exprs.append(f"lag(page) OVER ({window_spec})")
        beyond_exprs.append(
            f"coalesce(last({boundary_expr}, true) OVER ({window_spec} {preceding_frame}), {side})"
        )
    neighbour_exprs = (
        f"array({', '.join(adjacent_exprs)}) AS adjacent",
        f"array({', '.join(beyond_exprs)}) AS beyond",
    )
    return (
        runs_df.join(partition_bounds_df, "home")
        .selectExpr("page.layout", "page", "in_doubt", *neighbour_exprs)
        .where("in_doubt")
    )


def _find_shared_skipping_copies(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the lines each layout shares with its nearest non-duplicate page, falling back to the host's template."""
    for page, adjacent, beyond, template in rows:
        lengths = _line_lengths(page)
        is_template = np.isin(page["keys"], [] if template is None else template)
        # Two distant pages may quote the same article, so the line must also occur in a page bordering the run.
        if outer_keys := [
            key
            for other in beyond
            if other and other["host"] == page["host"]
            for key in other["keys"]
        ]:
            is_template &= np.isin(page["keys"], outer_keys)
        article_lengths = np.where(is_template, 0, lengths)
        for shared in _align_with_neighbours(page, adjacent + beyond):
            # A duplicate shares most of the non-template text, whereas the neighbour of a short article does not.
            if (
                _has_unique_text(lengths, lengths[shared].sum())
                or 2 * article_lengths[shared].sum() < article_lengths.sum()
            ):
                break
        else:
            shared = is_template.nonzero()[0].astype(np.int32)
        if len(shared):
            yield page["layout"], shared


def _compute_shared_line_positions(parsed_df: DataFrame) -> Segment:
    """Compute the positions of each ``layout``'s ``shared`` lines, omitting layouts that have none."""
    neighbours_df = _with_neighbours(parsed_df)
    metrics = {"lines": "avg(size(shared))", "in_doubt": "count_if(isnull(shared))"}
    first_pass = map_rows(
        neighbours_df.drop("home"), _find_shared_lines, f"{_SHARED_DDL}, host string"
    )
    first_pass = materialize(first_pass, "shared-lines", **metrics)
    shared_lines = first_pass.only(["layout", "shared"])
    if not first_pass.metrics["in_doubt"]:
        return shared_lines

    ambiguous_hosts_df = (
        first_pass.read().where("isnull(shared)").select("host").distinct()
    )
    neighbours_df = skew_join(
        neighbours_df.selectExpr("*", "page.host"), ambiguous_hosts_df, "host"
    ).drop("host")
    schema = f"home int, page {_PAGE_TYPE}, in_doubt boolean, opens boolean, closes boolean, proven array<long>"
    runs_df = materialize(
        map_rows(neighbours_df, _find_run_boundaries, schema), "copy-runs"
    ).read()
    ambiguous_df = skew_join(
        _with_outer_neighbours(runs_df), _find_template_lines(runs_df), "layout", "left"
    )
    second_pass = map_rows(
        ambiguous_df.select("page", "adjacent", "beyond", "template"),
        _find_shared_skipping_copies,
        _SHARED_DDL,
    )
    return materialize(
        shared_lines.read().where("isnotnull(shared)").union(second_pass),
        "shared-lines",
        **metrics,
    )


def _select_lines_to_delete(
    lines: list[Line], shared: Iterable[int], trust_articles: bool
) -> set[int]:
    """Return the positions of the shared lines that should be deleted."""
    if not trust_articles:
        return set(shared)
    candidates = {
        pos
        for pos in shared
        if not (lines[pos].zone is Zone.ARTICLE and lines[pos].prose)
    }
    marked_lengths = [len(line.text) * (line.zone > Zone.PLAIN) for line in lines]
    is_duplicate = 2 * sum(marked_lengths[pos] for pos in candidates) > sum(
        marked_lengths
    )
    return {pos for pos in candidates if not (is_duplicate and marked_lengths[pos])}


def _assemble_main_text(rows: Iterable[tuple], trust_articles: bool) -> Iterator[tuple]:
    for page_id, url, texts, zones, prose, links, shared in rows:
        lines = list(map(Line, texts, map(Zone, zones.tolist()), prose, links))
        deleted = _select_lines_to_delete(
            lines, () if shared is None else shared.tolist(), trust_articles
        )
        remaining = [line for pos, line in enumerate(lines) if pos not in deleted]
        text = " ".join(
            line.text for line in compress(remaining, flag_article_lines(remaining))
        )
        yield page_id, url, text, len(text), (
            sum(map(flag_article_lines(lines).__getitem__, deleted)) if deleted else 0
        )


def extract_main_text(pages: DataFrame, trust_articles: bool = True) -> DataFrame:
    """Extract each row's main text from ``html``.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_shared_lines``. Blocks are joined with a single
    space, and ``n_shared_lines`` counts the blocks deleted by diffing that markup alone would have kept.
    If ``trust_articles`` is false, shared lines are deleted even when they are marked as article text.

    Null or empty HTML yields empty text, and long HTML is not truncated. Ties between neighbours go to
    the earlier one. Duplicate pages and rows are not diffed against each other. A page with no host, or whose
    host has only near-duplicates of it, however many, is extracted from its markup alone. Null ids
    are passed through, other columns are ignored, and an empty input yields an empty result.
    """
    parsed_df = materialize(_parse_pages(pages), "lines").read()
    shared_lines = _compute_shared_line_positions(parsed_df)
    joined_df = skew_join(
        parsed_df,
        shared_lines.join_side(row_bytes=64 + 4 * (shared_lines.metrics["lines"] or 0)),
        "layout",
        "left",
    )
    schema = "page_id long, url string, text string, n_chars long, n_shared_lines long"
    lines_df = joined_df.select(
        "page_id", "url", "texts", "zones", "prose", "links", "shared"
    )
    return map_rows(
        lines_df, lambda rows: _assemble_main_text(rows, trust_articles), schema
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page in the ``pages`` table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
