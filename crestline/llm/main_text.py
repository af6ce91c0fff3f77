"""Main text extraction for web pages, using consensus among pages from the same host.

Scoring a page in isolation is unreliable: its article may be shorter than an author bio or a list
of teasers. Because pages on a site share templates, each page votes for the DOM path of its
highest-scoring container, and text is then extracted using the host's consensus paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)

from crestline.functions.columns import evaluate_once
from crestline.llm.frames import make_text_udf
from crestline.llm.html_blocks import Container, Outline
from crestline.operators.skew import broadcast_or_salted_join, salted_join
from crestline.storage.scratch import materialize

_OUTLINE_SCHEMA = (
    "vote long, vote_spelled string, blocks array<struct<text: string, floor: int>>, "
    "containers array<struct<path: long, depth: int, first: int, size: int>>"
)
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``by_consensus`` for each page.

    Blocks are joined with a blank line, with their whitespace collapsed. A page uses its own
    highest-scoring path if that is one of its host's consensus paths, and otherwise the top-ranked
    consensus path it contains. If there is none, such as when ``url`` is null or has no host, the
    page falls back to its own path and ``by_consensus`` is false.

    Null or empty ``html`` yields empty text. Every input row produces one output row and has one
    vote, including duplicates and rows without an id. Score ties go to the first container.
    """
    outlines_df = materialize(outline_pages(pages))
    consensus_df = materialize(
        select_consensus_paths(outlines_df, min_votes, min_share).select(
            "host", "paths"
        )
    )
    candidate_paths = array_intersect("paths", "containers.path")
    override_path = when(~_is_consensus_path("vote"), get(candidate_paths, 0))
    joined_df = broadcast_or_salted_join(
        outlines_df, consensus_df, ["host"], how="left"
    )
    resolved_df = joined_df.withColumn(
        "path", evaluate_once(coalesce(override_path, "vote"))
    )
    return resolved_df.select(
        "page_id",
        "url",
        _extract_text_at_path(col("path")).alias("text"),
        _is_consensus_path("path").alias("by_consensus"),
    )


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once into blocks and containers, with its ``host`` and its ``vote``."""
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")).alias("host")
    outline = make_text_udf(_parse_outlines, _OUTLINE_SCHEMA)("html")
    return pages.select("page_id", "url", host, inline(array(outline)))


def select_consensus_paths(
    outlines_df: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return each ``host``'s ``paths`` that meet both vote thresholds, most votes first.

    ``spelled`` holds the human-readable paths. A host has at most ``1 / min_share`` consensus
    paths. Ties go to the path that sorts first.
    """
    votes_df = outlines_df.filter(isnotnull("host") & isnotnull("vote"))
    counts_df = materialize(votes_df.groupBy("host", "vote", "vote_spelled").count())
    totals_df = counts_df.groupBy("host").agg(F.sum("count").alias("turnout"))
    threshold = greatest(lit(min_votes), min_share * col("turnout"))
    consensus_df = salted_join(counts_df, totals_df, ["host"]).filter(
        col("count") >= threshold
    )
    ranked = sort_array(collect_list(struct(-col("count"), "vote_spelled", "vote")))
    return consensus_df.groupBy("host").agg(
        ranked.vote.alias("paths"), ranked.vote_spelled.alias("spelled")
    )


def _parse_outlines(pages: pa.Array) -> dict:
    outlines = [Outline(html or "") for html in pages.to_pylist()]
    best_containers = [
        max(outline.containers, key=Container.score) for outline in outlines
    ]
    return {
        "vote": [c.path if c.chars else None for c in best_containers],
        "vote_spelled": [c.spelled_path() for c in best_containers],
        "blocks": [outline.blocks for outline in outlines],
        "containers": [
            [(c.path, c.depth, c.first, c.end - c.first) for c in outline.containers]
            for outline in outlines
        ],
    }


def _is_consensus_path(path_col: str) -> Column:
    return coalesce(array_contains("paths", col(path_col)), lit(False))


def _extract_text_at_path(path: Column) -> Column:
    def get_block_texts(container: Column) -> Column:
        blocks = F.slice("blocks", container.first + 1, container.size)
        return F.filter(blocks, lambda block: block.floor <= container.depth).text

    matching_containers = F.filter(
        "containers", lambda container: container.path == path
    )
    return array_join(flatten(transform(matching_containers, get_block_texts)), "\n\n")
