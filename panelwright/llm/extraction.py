"""Extract the main text of web pages using tag-path ratios (after Wu, Li, Hu and Wu, 2013).

An article's blocks share a few root-to-leaf tag paths that are rich in text and punctuation, while
menus and teasers spread little of either over many nodes. Each path's totals and per-node ratios are
fused into a score. Scores are smoothed along the tree, so that headings, lists and short paragraphs
inherit from the surrounding text, and paths close to the page's best score are classified as content.

Markup is only a hint: a tag or class that suggests boilerplate lowers a score, but nothing is removed without scoring.
"""

import re
from collections import defaultdict
from collections.abc import Container, Iterable
from itertools import dropwhile, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from panelwright.llm.discussions import find_comment_blocks
from panelwright.llm.frames import batched_text_udf, with_struct_fields
from panelwright.llm.html_blocks import (
    ADVERT_NAMES,
    HEADING_TAGS,
    Block,
    TagPath,
    parse_blocks,
)

# Tags, and words in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookiebar cookies copyright dialog disclaimer discussion disqus foot footer gdpr legal login mainmenu mainnav "
    "masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored submenu subnav "
    "subscribe teaser toolbar topbar topnav widget".split()
)
# Names of containers in which a header belongs to the article rather than the page.
ARTICLE_NAMES = frozenset("article entry post story".split())
# Names and tags that structure body text without starting a new region.
TEXT_NAMES = frozenset(
    "caption header intro lead lede quote standfirst subtitle".split()
)
TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol p pre table tbody td tfoot th thead "
    "tr ul".split()
)
# Score multipliers for each step through the tree, and for text that is marked up as the article.
SCORE_DECAY = 0.4
ARTICLE_BOOST = 8.0
# Score multipliers for boilerplate containers and for reader comments.
FURNITURE_WEIGHT, COMMENT_WEIGHT = 0.1, 0.01
# Minimum length for a path to count as prose. It also needs at least two sentences or clauses.
MIN_PROSE_CHARS = 200
# Lower bound on the best score (that of a single short word), so that a boilerplate-only page has no content.
MIN_BEST_SCORE = 2.0
# A cell with more text than this indicates a layout table rather than a data table.
DATA_CELL_CHARS = 200

_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")


def extract_main_text(
    pages_df: DataFrame, *, threshold: float = 0.5, max_link_share: float = 0.7
) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, along with ``n_blocks`` and ``n_content_blocks``.

    A path is content if its smoothed score is at least ``threshold`` times the page's best (inclusive), unless more
    than ``max_link_share`` of its text is links. Character references are decoded, whitespace within a block is
    collapsed to one space, and blocks are joined by one space in document order. A page that is null, empty or
    all boilerplate yields an empty string. Malformed markup is parsed on a best-effort basis. Duplicate rows get
    the same result, and empty input produces empty output.
    """

    def extract_batch(htmls: pa.Array) -> dict:
        result = {"text": [], "n_blocks": [], "n_content_blocks": []}
        for html in htmls.to_pylist():
            blocks, paths = parse_blocks(html or "")
            content_blocks = _select_content_blocks(
                blocks, paths, threshold, max_link_share
            )
            result["text"].append(" ".join(block.text for block in content_blocks))
            result["n_blocks"].append(len(blocks))
            result["n_content_blocks"].append(len(content_blocks))
        return result

    return with_struct_fields(
        pages_df,
        batched_text_udf(
            extract_batch, "text string, n_blocks long, n_content_blocks long"
        )("html"),
    )


def _select_content_blocks(
    blocks: list[Block], paths: list[TagPath], threshold: float, max_link_share: float
) -> list[Block]:
    blocks_by_path = _group_by_path(blocks)
    scores = _score_paths(blocks_by_path, max_link_share)
    penalties = _compute_step_penalties(paths, blocks_by_path, scores)
    weights = _compute_cumulative_weights(paths, penalties)
    if comments := find_comment_blocks(
        [block for block in blocks if weights[block.path] > FURNITURE_WEIGHT], paths
    ):
        # Comments may share a tag path with the article, so move them to a synthetic child path with its own penalty.
        comment_paths = {
            block.path: TagPath("", "", (), block.path) for block in comments
        }
        for block in comments:
            block.path = comment_paths[block.path]
        paths = [*paths, *comment_paths.values()]
        penalties = penalties | dict.fromkeys(comment_paths.values(), COMMENT_WEIGHT)
        scores = _score_paths(_group_by_path(blocks), max_link_share)
    smoothed_scores, best_score = _smooth_scores(
        scores, _assign_regions(paths, blocks_by_path, penalties), penalties
    )
    cutoff = threshold * max(best_score, MIN_BEST_SCORE)

    # A heading often has its own container, so use a lower cutoff when content directly follows it.
    content_blocks, content_follows = [], False
    for block in reversed([block for block in blocks if block.path in scores]):
        is_title = content_follows and block.path.tag in HEADING_TAGS
        content_follows = smoothed_scores[block.path] >= (
            cutoff * SCORE_DECAY**2 if is_title else cutoff
        )
        if content_follows:
            content_blocks.append(block)
    return content_blocks[::-1]


def _group_by_path(blocks: list[Block]) -> dict[TagPath, list[Block]]:
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    return blocks_by_path


def _score_paths(
    blocks_by_path: dict[TagPath, list[Block]], max_link_share: float
) -> dict[TagPath, float]:
    return {
        path: score
        for path, blocks in blocks_by_path.items()
        if (score := _fused_score(blocks, max_link_share))
    }


def _fused_score(blocks: list[Block], max_link_share: float) -> float:
    """Return the geometric mean of a path's non-link text length and punctuation count, in total and per node."""
    total_chars = sum(len(block.text) for block in blocks)
    link_chars = sum(block.link_chars for block in blocks)
    if blocks[0].path.tag == "h1":
        link_chars = 0
    if link_chars > max_link_share * total_chars:
        return 0.0
    text_chars = total_chars - link_chars
    # Smooth the count so that long text without punctuation, such as verse or code, still scores.
    punctuation = (
        1
        + text_chars / 200
        + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    )
    return (
        text_chars
        * (text_chars / len(blocks))
        * punctuation
        * (punctuation / len(blocks))
    ) ** 0.25


def _compute_step_penalties(
    paths: list[TagPath],
    blocks_by_path: dict[TagPath, list[Block]],
    scores: dict[TagPath, float],
) -> dict[TagPath, float]:
    """Return score multipliers for the subtrees of boilerplate containers and of standalone notes within an article.

    Text takes precedence over markup. No penalty applies to an ancestor of the page's main prose, such as a
    page-wide form, or to a part of the article that itself contains prose.
    """
    root, *descendants = paths
    in_article = set()
    in_article_like = set()
    penalties = {}
    for path in descendants:
        if path.tag == "article" or path.parent in in_article:
            in_article.add(path)
        if (
            path.tag in ("article", "main")
            or not ARTICLE_NAMES.isdisjoint(path.names)
            or path.parent in in_article_like
        ):
            in_article_like.add(path)
        is_page_header = (
            path.tag == "header" or "header" in path.names
        ) and path not in in_article_like
        has_boilerplate_name = (
            path.tag not in HEADING_TAGS
            and not BOILERPLATE_NAMES.isdisjoint(path.names)
        )
        if path.tag in BOILERPLATE_TAGS or has_boilerplate_name or is_page_header:
            penalties[path] = FURNITURE_WEIGHT

    prose_paths = {path for path, blocks in blocks_by_path.items() if _is_prose(blocks)}
    contains_prose = _with_ancestors(prose_paths)
    structured_paths = _with_ancestors(
        path for path in blocks_by_path if path.tag in TEXT_TAGS and path.tag != "p"
    )
    for path in descendants:
        if (
            path.parent in in_article
            and path.n_elements == 1
            and path.tag in ("div", "section")
        ):
            is_plain_section = path.tag == "section" and not path.style_class
            if path in contains_prose or is_plain_section:
                penalties.pop(path, None)
            elif (
                (path.style_class or path.names)
                and path not in structured_paths
                and TEXT_NAMES.isdisjoint(path.names)
            ):
                penalties.setdefault(path, SCORE_DECAY)

    weights = _compute_cumulative_weights(paths, penalties)
    headline = next((path for path in blocks_by_path if path.tag == "h1"), None)
    candidates = [
        path
        for path in scores
        if path in prose_paths or (path in in_article and path.tag not in HEADING_TAGS)
    ]
    prose_after_headline = next(
        filter(
            prose_paths.__contains__,
            dropwhile(lambda path: path is not headline, scores),
        ),
        None,
    )

    def score_candidate(path: TagPath) -> float:
        return (
            scores[path]
            * weights[path]
            * ARTICLE_BOOST
            ** ((path in in_article) + (path is prose_after_headline) / 1.5)
        )

    exempt_paths = _with_ancestors([max(candidates, key=score_candidate, default=root)])
    return {
        path: weight for path, weight in penalties.items() if path not in exempt_paths
    }


def _is_prose(blocks: list[Block]) -> bool:
    punctuation = (
        match for block in blocks for match in _PUNCTUATION.finditer(block.text)
    )
    return (
        sum(block.plain_chars for block in blocks) >= MIN_PROSE_CHARS
        and len(list(islice(punctuation, 2))) == 2
    )


def _with_ancestors(paths: Iterable[TagPath]) -> set[TagPath]:
    visited = set()
    for path in paths:
        while path and path not in visited:
            visited.add(path)
            path = path.parent
    return visited


def _compute_cumulative_weights(
    paths: Iterable[TagPath], penalties: dict[TagPath, float]
) -> dict[TagPath | None, float]:
    """Return the product of all penalties from the root down to each path."""
    weights = {None: 1.0}
    for path in paths:
        weights[path] = weights[path.parent] * penalties.get(path, 1.0)
    return weights


def _assign_regions(
    paths: list[TagPath],
    blocks_by_path: dict[TagPath, list[Block]],
    boundary_paths: Container[TagPath],
) -> dict[TagPath, TagPath]:
    """Map each path to its region: a container with its text elements, or an ``article`` with its descendants.

    Paths in ``boundary_paths`` always start a new region.
    """
    root = paths[0]
    table_by_path, layout_tables = {root: None}, set()
    for path in paths[1:]:
        table_by_path[path] = (
            path if path.tag == "table" else table_by_path[path.parent]
        )
        is_long_cell = (
            path.tag == "td"
            and sum(len(block.text) for block in blocks_by_path.get(path, ()))
            > DATA_CELL_CHARS
        )
        if is_long_cell or path.parent.tag == "td":
            layout_tables.add(table_by_path[path.parent])

    region_by_path = {root: root}
    headline_parents = {path.parent for path in blocks_by_path if path.tag == "h1"}
    for path in paths[1:]:
        parent_region = region_by_path[path.parent]
        if parent_region.tag == "article":
            inherits_region = path.tag != "article"
        elif path.tag == "td":
            inherits_region = table_by_path[path] not in layout_tables
        else:
            is_paragraph = (
                path.tag == "div"
                and path in blocks_by_path
                and path.parent in headline_parents
            )
            is_plain = not path.names and (path.tag == "section" or is_paragraph)
            is_text_container = is_plain or not TEXT_NAMES.isdisjoint(path.names)
            inherits_region = path.tag in TEXT_TAGS or (
                is_text_container and parent_region is not root
            )
        region_by_path[path] = (
            parent_region if inherits_region and path not in boundary_paths else path
        )
    return region_by_path


def _smooth_scores(
    scores: dict[TagPath, float],
    region_by_path: dict[TagPath, TagPath],
    penalties: dict[TagPath, float],
) -> tuple[dict[TagPath, float], float]:
    """Sum the weighted scores per region, boost the article, and propagate scores between regions with decay.

    Also returns the best score. Penalised regions may reach it, but do not set it or propagate to their parents.
    """
    weights = _compute_cumulative_weights(region_by_path, penalties)
    region_scores = dict.fromkeys(region_by_path.values(), 0.0)
    for path, score in scores.items():
        region_scores[region_by_path[path]] += score * weights[path]
    root, *subregions = region_scores
    unpenalised = [region for region in region_scores if weights[region] == 1]

    # A headline only boosts a region with substantial text, which rules out a masthead with a slogan.
    min_body_score = max(region_scores[region] for region in unpenalised) / 3
    headline_regions = {
        region_by_path[path]
        for path in scores
        if path.tag == "h1" and weights[path] == 1
    }
    boosted_regions = headline_regions & {
        region_by_path[path]
        for path, score in scores.items()
        if path.tag not in HEADING_TAGS and score > min_body_score
    }
    boosts = {root: 1.0}
    for region in subregions:
        n_signals = (
            (region.tag in ("article", "main") or "main" in region.names)
            and weights[region] == 1
        ) + (region in boosted_regions)
        boosts[region] = max(
            boosts[region_by_path[region.parent]], ARTICLE_BOOST**n_signals
        )
        region_scores[region] *= boosts[region]

    for region in reversed(unpenalised[1:]):
        parent_region = region_by_path[region.parent]
        region_scores[parent_region] = max(
            region_scores[parent_region],
            region_scores[region]
            * (
                1.0
                if parent_region in headline_regions and parent_region is not root
                else SCORE_DECAY
            ),
        )
    for region in subregions:
        region_scores[region] = max(
            region_scores[region],
            SCORE_DECAY
            * penalties.get(region, 1.0)
            * region_scores[region_by_path[region.parent]],
        )
    return {path: region_scores[region_by_path[path]] for path in scores}, max(
        region_scores[region] for region in unpenalised
    )
