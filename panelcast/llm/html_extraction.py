"""Main-text extraction using content paths learned per host.

Single-page heuristics can fail, for example when an article is shorter than its comments. However, a host renders
its pages from a few templates. Each page therefore votes for the tag-and-class path of its best container, the votes
are aggregated by host, and each page is then extracted using the top-ranked paths. A nested container whose text
repeats across many distinct articles is treated as boilerplate, regardless of its name.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from panelcast.llm.frames import checkpoint, map_chunks, sanitize_text
from panelcast.llm.html_blocks import Block, Path, checksum, parse_blocks
from panelcast.operators.joins import broadcast_if_small

# Weight of a block's score in its own container, the parent and the grandparent.
_ANCESTOR_WEIGHTS = (1.0, 0.6, 0.3)
_CONTENT_BONUS = 2.0
_BOILERPLATE_WEIGHT = 0.05
_AMBIGUOUS_WEIGHT = 0.3
# Minimum ratio of distinct articles to distinct container texts, per host, for a container to count as boilerplate.
_ARTICLES_PER_TEXT = 4


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if the URL is null or has no host."""
    host = regexp_extract(
        lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(host, lit("")).alias("host")


def find_best_path(blocks: Sequence[Block]) -> Path | None:
    """Return the path with the most prose in it and its nearest descendants, or None if there is no prose.

    The result is expanded to the enclosing article, or to a parent that has the headline or a content-like name.
    """
    scores = Counter()
    for element, text, link_chars, _ in blocks:
        score = (len(text) - 2 * link_chars) * (
            _AMBIGUOUS_WEIGHT if element.doubt_depth > element.content_depth else 1
        )
        if element.content_depth > element.furniture_depth:
            score *= _BOILERPLATE_WEIGHT if element.furniture_depth else _CONTENT_BONUS
        elif element.furniture_depth:
            continue
        for path, weight in zip(element.path.outwards(), _ANCESTOR_WEIGHTS):
            if path.depth > element.furniture_depth or not element.furniture_depth:
                scores[path] += weight * (
                    score if path is element.path else max(score, 0)
                )
    best = max(scores, key=scores.get, default=None)
    if best is None or scores[best] <= 0:
        return None
    if best.in_article:
        return next(path for path in best.outwards() if path.tag == "article")
    h1_paths = {
        element.path
        for element, *_ in blocks
        if element.tag == "h1" and not element.furniture_depth
    }
    candidates = [path for path in islice(best.outwards(), 2) if path.parent]
    return [
        *(path for path in candidates if path in h1_paths),
        *(path for path in candidates if path.names_content),
        best,
    ][0]


def get_content_blocks(blocks: Sequence[Block], path: Path) -> list[Block]:
    """Return the blocks under ``path``, excluding nested boilerplate, forms and menus.

    A menu is a nested container, other than a table or table cell, that contains only links. If its name hints at
    boilerplate, it counts as a menu when at least half of its text is links.
    """
    subtree_paths = path.subtree()
    prose_scores = Counter()
    subtree_blocks = [block for block in blocks if block.element.path in subtree_paths]
    candidates = [
        b
        for b in subtree_blocks
        if max(b.element.furniture_depth, b.element.form_depth) <= path.depth
    ]
    for element, text, link_chars, has_non_link_text in candidates:
        if element.doubt_depth > path.depth:
            prose_scores[element.path] += len(text) - 2 * link_chars
        else:
            prose_scores[element.path] += has_non_link_text or element.path.tag in (
                "table",
                "td",
            )
    return [
        block
        for block in candidates
        if block.element.path is path or prose_scores[block.element.path] > 0
    ]


def extract_page_text(
    html: str,
    ranked_paths: Sequence[Sequence[str]] = (),
    boilerplate: Sequence[int] = (),
) -> str:
    """Extract the text under the first of ``ranked_paths`` found in the page, falling back to its own best path.

    Ties between containers go to the first one. ``boilerplate`` holds the checksums of paths to exclude.
    """
    blocks, root = parse_blocks(html)
    path = next(filter(None, map(root.find, ranked_paths)), None) or find_best_path(
        blocks
    )
    content = get_content_blocks(blocks, path) if path else []
    return "\n\n".join(
        b.text
        for b in content
        if b.element.path is path or b.element.path.checksum not in boilerplate
    )


def learn_host_paths(pages: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Learn the content paths and boilerplate containers of each ``host``.

    ``paths`` lists the paths with at least ``min_share`` of the host's votes, by descending vote count, with ties
    broken by path. ``furniture`` lists the checksums of boilerplate containers found in at least as many articles.

    Pages don't vote if they have no host, no prose, or only prose outside any container. Votes are partially
    aggregated before the shuffle, so large hosts don't cause skew.
    """

    def compute_votes(chunk: pa.RecordBatch) -> list:
        return [
            chunk["host"],
            *zip(*map(_compute_page_vote, chunk["html"].to_pylist())),
        ]

    pages_with_host = pages.select(
        extract_host(col("url")), sanitize_text("html")
    ).filter("host IS NOT NULL")
    schema = "host string, path array<string>, article long, parts array<struct<part: long, text: long>>"
    page_votes = checkpoint(
        map_chunks(pages_with_host, compute_votes, schema, column="html").filter(
            "path IS NOT NULL"
        )
    )
    vote_counts = checkpoint(
        page_votes.groupBy("host", "path").agg(count("*").alias("votes"))
    )
    min_votes = checkpoint(
        vote_counts.groupBy("host").agg((F.sum("votes") * min_share).alias("quorum"))
    )
    ranked_paths = sort_array(collect_list(struct(-col("votes"), "path")))["path"]
    top_paths = (
        vote_counts.join(min_votes, "host")
        .filter("votes >= quorum")
        .groupBy("host")
        .agg(ranked_paths.alias("paths"))
    )

    grouped_parts = page_votes.select("host", "article", inline("parts")).groupBy(
        "host", "part"
    )
    part_stats = grouped_parts.agg(
        count_distinct("article").alias("articles"),
        count_distinct("text").alias("texts"),
    )
    repeated_parts = part_stats.join(min_votes, "host").filter(
        f"articles >= greatest(quorum, {_ARTICLES_PER_TEXT} * texts)"
    )
    boilerplate = repeated_parts.groupBy("host").agg(
        sort_array(collect_list("part")).alias("furniture")
    )
    return top_paths.join(boilerplate, "host", "left")


def _compute_page_vote(html: str) -> tuple:
    """Return a page's best path, the checksum of its text, and (path, text) checksums of its secondary containers."""
    blocks, _ = parse_blocks(html)
    best = find_best_path(blocks)
    if not best or not best.parent:
        return None, None, None
    block_texts = defaultdict(list)
    for element, text, *_ in get_content_blocks(blocks, best):
        block_texts[element.path].append(text)
    text_by_path = {path: "\n".join(texts) for path, texts in block_texts.items()}
    largest = max(text_by_path, key=lambda path: len(text_by_path[path]), default=best)
    parts = [
        (path.checksum, checksum(text))
        for path, text in text_by_path.items()
        if path not in (best, largest)
    ]
    return best.steps(), checksum("".join(text_by_path.values())), parts


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page's ``html``, with blank lines between blocks.

    ``host_paths`` may be a saved result of :func:`learn_host_paths`; by default it is learned from ``pages``.
    Each input row produces one output row, regardless of its id. Null or empty HTML and boilerplate-only pages
    produce empty text. Pages without a host use single-page heuristics. There is no limit on page length or
    nesting depth. Other columns are ignored, and empty input produces empty output.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> list:
        records = zip(
            *chunk.select(["html", "paths", "furniture"]).to_pydict().values()
        )
        texts = [
            extract_page_text(html, paths or (), boilerplate or ())
            for html, paths, boilerplate in records
        ]
        return [chunk["page_id"], chunk["url"], texts]

    learned_paths = learn_host_paths(pages) if host_paths is None else host_paths
    host_lookup = checkpoint(learned_paths.select("host", "paths", "furniture"))
    page_id = col("page_id").cast("long")
    url = col("url").cast("string")
    prepared_pages = pages.select(
        page_id.alias("page_id"),
        url.alias("url"),
        extract_host(url),
        sanitize_text("html"),
    )
    pages_with_paths = prepared_pages.join(
        broadcast_if_small(host_lookup), "host", "left"
    )
    return map_chunks(
        pages_with_paths,
        extract_chunk,
        "page_id long, url string, text string",
        column="html",
    )
