"""Detect reader comments from page structure when the markup does not label them.

A long comment thread has as much text and punctuation as an article, so tag-path ratios alone would prefer it.
It is detected instead by following the article, either under a comment heading or as a series of posts with bylines.
"""

import re
from collections import Counter, defaultdict

from panelwright.llm.html_blocks import HEADING_TAGS, Block, TagPath

# Maximum length of a byline (name and date), and minimum length of an article that can have comments.
MAX_BYLINE_CHARS = 60
MIN_ARTICLE_CHARS = 150

# Comment section headings in English, German, Spanish and French.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?['’]? |user )?(comments?|kommentare?|comentarios?|commentaires?)( ?\(\d+\))?:?"
    r"|\d+ (responses?|repl(y|ies))( to .*)?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)


def find_comment_blocks(blocks: list[Block], paths: list[TagPath]) -> list[Block]:
    """The comments after the story, and their heading. A page that is only a discussion has none."""
    non_comment_ids = set(map(id, _strip_comment_section(blocks, paths)))
    return [block for block in blocks if id(block) not in non_comment_ids]


def _strip_comment_section(blocks: list[Block], paths: list[TagPath]) -> list[Block]:
    blocks = _truncate_at_comment_heading(blocks)
    post_by_path = _map_paths_to_posts(blocks, paths)
    chars_by_path = Counter()
    for block in blocks:
        if block.path not in post_by_path:
            chars_by_path[block.path] += block.plain_chars
    article_path = max(chars_by_path, key=chars_by_path.get, default=None)
    if chars_by_path[article_path] < MIN_ARTICLE_CHARS:
        return blocks

    article_end = 1 + max(
        idx for idx, block in enumerate(blocks) if block.path is article_path
    )
    if any(block.path.tag == "h1" for block in blocks[article_end:]):
        return blocks
    trailing_blocks, is_comment = [], False
    for block in reversed(blocks[article_end:]):
        post = post_by_path.get(block.path)
        is_article_list = (
            post and post.tag == "li" and post.parent.parent is article_path.parent
        )
        is_comment = (post and not is_article_list) or (
            is_comment and block.path.tag in HEADING_TAGS
        )
        if not is_comment:
            trailing_blocks.append(block)
    return blocks[:article_end] + trailing_blocks[::-1]


def _truncate_at_comment_heading(blocks: list[Block]) -> list[Block]:
    """Truncate at a heading such as "3 comments". If later headings share its path, it is an article section."""
    last_block_by_path = {block.path: block for block in blocks}
    n_chars = 0
    for idx, block in enumerate(blocks):
        is_last_heading = (
            block.path.tag in HEADING_TAGS - {"h1"}
            and last_block_by_path[block.path] is block
        )
        if (
            is_last_heading
            and n_chars >= MIN_ARTICLE_CHARS
            and _COMMENT_HEADING_PATTERN.fullmatch(block.text)
        ):
            return (
                blocks
                if any(later_block.path.tag == "h1" for later_block in blocks[idx:])
                else blocks[:idx]
            )
        n_chars += block.plain_chars
    return blocks


def _map_paths_to_posts(
    blocks: list[Block], paths: list[TagPath]
) -> dict[TagPath, TagPath]:
    """Map paths to their enclosing post: a nested ``article``, or a repeated container with a byline and body text."""
    root, *descendants = paths
    texts_by_path = defaultdict(list)
    for block in blocks:
        texts_by_path[block.path].append(block.text)
    long_text_paths = {
        block.path for block in blocks if len(block.text) > MAX_BYLINE_CHARS
    }
    contains_long_text = set(long_text_paths)
    for path in reversed(descendants):
        if path in contains_long_text:
            contains_long_text.add(path.parent)

    container_by_path = {root: root}
    in_article = set()
    post_roots = set()
    for path in descendants:
        container = container_by_path[path] = (
            container_by_path[path.parent]
            if path.parent.n_elements == path.n_elements
            else path
        )
        is_byline = (
            path not in long_text_paths
            and path.tag not in HEADING_TAGS
            and len(texts_by_path[path]) == container.n_elements > 1
        )
        if (
            is_byline
            and container in contains_long_text
            and container.tag in ("article", "div", "li")
            and not _is_numbered_sequence(texts_by_path[path])
        ):
            post_roots.add(container)
        if path.tag == "article" and path.parent in in_article:
            post_roots.add(path)
        if path.tag == "article" or path.parent in in_article:
            in_article.add(path)

    post_by_path = {}
    for path in descendants:
        if path in post_roots or path.parent in post_by_path:
            post_by_path[path] = post_by_path.get(path.parent, path)
    return post_by_path


def _is_numbered_sequence(labels: list[str]) -> bool:
    """Check whether labels differ only by a trailing sequence number ("Step 1", "Step 2"), which bylines do not."""
    return labels == [
        f"{labels[0][:-1]}{number}" for number in range(1, len(labels) + 1)
    ]
