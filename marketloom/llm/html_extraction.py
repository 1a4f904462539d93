"""Extract the main text of web pages using per-host majority voting.

Scoring a page in isolation is unreliable, for example when its comments are longer than its article. Since pages on
the same host share templates, each page votes for the path of its highest-scoring container, and the content paths
selected for a host are then used to extract text from all of its pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketloom.functions.expressions import aliased_columns
from marketloom.llm.frames import unique_column_name, with_struct_fields
from marketloom.llm.html_blocks import Element, Page
from marketloom.llm.url_filter import url_host
from marketloom.operators.combining import join_skewed
from marketloom.operators.ranking import first_per_group, list_by_place, top_per_group
from marketloom.runtime import materialize, register_module_by_value

_PATH_VOTES_TYPE = pa.list_(pa.struct({"path": pa.string(), "is_best": pa.bool_()}))
_VOTE_ORDER = ("votes DESC", "path")


def select_content_paths(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return each content ``path`` per ``host`` in ``url``, with its ``votes`` and the ``n_pages`` with text at it.

    A path is selected if it has at least ``min_votes`` and scores highest on more than half of those pages, so a host's
    less common templates are covered too. An extra row per host, with a null path, holds its total page count. Pages
    without a host share no template, so no path is selected for them. Only counts per host and path are shuffled,
    after map-side aggregation.
    """
    votes = pages.select(
        *aliased_columns(host=url_host("url")), F.inline(_path_votes_column())
    )
    vote_counts = votes.groupBy("host", "path").agg(
        *aliased_columns(votes="count_if(is_best)", n_pages="count(*)")
    )
    return vote_counts.where(
        f"path IS NULL OR (host != '' AND votes >= {min_votes} AND 2 * votes > n_pages)"
    )


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None, max_inline_paths: int = 8
) -> DataFrame:
    """Add ``text``: the main content of each full ``html``, with character references decoded and one block per line.

    ``content_paths`` is the output of :func:`select_content_paths`, computed from ``pages`` by default. Each page uses
    the most-voted content path at which it has text, falling back to its own highest-scoring container (the first on
    ties). Null, empty and boilerplate-only pages produce an empty string. Duplicate rows are kept and each one votes.

    Up to ``max_inline_paths`` content paths are attached to each page of their host. Hosts with more are resolved with
    an additional join, so this setting affects the query plan but never the result.
    """

    def extract_texts(htmls: pa.Array, path_lists: pa.Array) -> pa.Array:
        texts = (
            _extract_page_text(html.as_py(), paths.as_py() or ())
            for html, paths in zip(htmls, path_lists)
        )
        return pa.array(texts, pa.string())

    host_col, n_pages_col, paths_col = (
        unique_column_name(pages, prefix) for prefix in ("host", "n_pages", "paths")
    )
    content_paths = materialize(
        select_content_paths(pages) if content_paths is None else content_paths
    )
    hosts = materialize(
        _top_paths_per_host(content_paths, max_inline_paths + 1).toDF(
            host_col, n_pages_col, paths_col
        )
    )
    pages_with_paths = join_skewed(
        pages.withColumn(host_col, F.expr(url_host("url"))),
        hosts,
        host_col,
        n_pages_col,
    )
    exceeds_limit = f"(size({paths_col}) > {max_inline_paths})"
    if not hosts.where(exceeds_limit).isEmpty():
        joined = _with_page_content_path(
            pages_with_paths.where(exceeds_limit), content_paths, host_col, paths_col
        )
        pages_with_paths = pages_with_paths.where(
            f"{exceeds_limit} IS NOT TRUE"
        ).unionByName(joined)
    text = F.arrow_udf(extract_texts, "string")(
        F.make_valid_utf8("html"), paths_col
    ).alias("text")
    return with_struct_fields(pages_with_paths, F.struct(text)).drop(
        host_col, n_pages_col, paths_col
    )


def _top_paths_per_host(content_paths: DataFrame, limit: int) -> DataFrame:
    """Return one row per ``host`` with its ``n_pages`` and its top ``limit`` content ``paths`` by votes."""
    ranked = top_per_group(
        content_paths, ["host"], ["path IS NOT NULL", *_VOTE_ORDER], limit + 1
    )
    return ranked.groupBy("host").agg(
        *aliased_columns(
            n_pages="max(n_pages)", paths=list_by_place("path", "path IS NOT NULL")
        )
    )


def _with_page_content_path(
    pages: DataFrame, content_paths: DataFrame, host_col: str, paths_col: str
) -> DataFrame:
    """Set ``paths_col`` to the single content path to extract from each page, or to null if none matches.

    Pages of a host that have text at the same paths share a layout. Layouts are deduplicated before the join with
    ``content_paths``.
    """
    layout_col, count_col = (
        unique_column_name(pages, prefix) for prefix in ("layout", "copies")
    )
    annotated = materialize(
        pages.withColumn(paths_col, F.sort_array(_path_votes_column()["path"]))
    )
    annotated = annotated.withColumn(
        layout_col, F.sha2(F.to_json(F.struct(host_col, paths_col)), 256)
    )
    layouts = (
        annotated.groupBy(layout_col, host_col, paths_col)
        .count()
        .toDF("layout", "host", "paths", "copies")
    )
    candidates = layouts.selectExpr(
        "layout", "copies", "host", "explode(paths) AS path"
    ).join(content_paths, ["host", "path"])
    best_paths = first_per_group(candidates, ["layout"], _VOTE_ORDER).selectExpr(
        "layout", "copies", "array(path)"
    )
    best_paths = materialize(best_paths.toDF(layout_col, count_col, paths_col))
    return join_skewed(
        annotated.drop(paths_col), best_paths, layout_col, count_col
    ).drop(layout_col, count_col)


def _path_votes_column() -> Column:
    """Return a column that applies :func:`_compute_path_votes` to each row's ``html``."""

    def compute_votes(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_path_votes(html.as_py()) for html in htmls], _PATH_VOTES_TYPE
        )

    return F.arrow_udf(compute_votes, from_arrow_type(_PATH_VOTES_TYPE))(
        F.make_valid_utf8("html")
    )


def _compute_path_votes(html: str | None) -> list[tuple[str | None, bool]]:
    """Return ``(path, is_best)`` for each path with text, preceded by a null-path entry used to count pages."""
    candidates = [
        container for container in Page(html or "").containers if container.score
    ]
    best_path = _best_container(candidates).path if candidates else None
    return [
        (None, False),
        *(
            (path, path == best_path)
            for path in {container.path for container in candidates}
        ),
    ]


def _extract_page_text(html: str | None, content_paths: Sequence[str]) -> str:
    page = Page(html or "")
    for path in content_paths:
        matches = [
            container
            for container in page.containers
            if container.score and container.path == path
        ]
        if matches:
            # Containers that share a class are parts of one article. Classless tags at the same depth may be unrelated.
            return page.text(
                matches if matches[0].classes else [_best_container(matches)]
            )
    return page.text([_best_container(page.containers)])


def _best_container(containers: Sequence[Element]) -> Element:
    return max(containers, key=attrgetter("score"))


register_module_by_value(__name__)
