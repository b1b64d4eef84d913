"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

Article blocks share a few tag paths with high text and punctuation density per node. Both metrics
are aggregated per path and combined into one score. Scores are smoothed over the path tree so that
headings, lists and quotations benefit from adjacent paragraphs. The main content consists of the
blocks on all paths that reach a given fraction of the page's highest score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.cluster import distribute_library
from moodmill.llm.frames import valid_text
from moodmill.llm.html_blocks import HEADING_TAGS, Block, TagPath, parse_blocks

# Tags and class, id or role tokens that mark an element as boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
BOILERPLATE_NAMES = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies
    reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Boilerplate markers that also appear on full-page wrappers, such as "content-sidebar-wrap".
LAYOUT_NAMES = {"form", "sidebar"}
# A header with one of these names belongs to the article.
ARTICLE_NAMES = {"article", "entry", "post", "story"}
# Structural elements used within an article.
STRUCTURE_TAGS = set(
    "blockquote dd dl figure li ol section table tbody tfoot thead tr ul".split()
)
ARTICLE_BONUS = 10
# Length threshold for article text, set above the length of a site name and tagline.
STORY_CHARS = 200

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")


def extract_main_text(
    df: DataFrame,
    html_column: str = "html",
    output_column: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """Add or replace ``output_column`` with each page's main text, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by
    a blank line in document order. Null, empty and boilerplate-only pages produce an empty string.
    Each page is parsed independently and in full, tied paths are all kept, and other columns are preserved.
    """
    distribute_library(df.sparkSession)

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), threshold) for html in html_batch), pa.string()
        )

    return df.withColumn(output_column, extract_text_udf(valid_text(html_column)))


def main_text(html: str, threshold: float = 0.8) -> str:
    blocks, paths = parse_blocks(html)
    path_metrics: dict[TagPath, _PathMetrics] = defaultdict(_PathMetrics)
    for block in blocks:
        path_metrics[block.path].add(block)
    articles = _find_enclosing_articles(paths)
    boilerplate = _find_boilerplate_paths(paths, path_metrics, articles)
    candidates = {
        path: metrics
        for path, metrics in path_metrics.items()
        if path not in boilerplate and not metrics.is_menu(path)
    }
    preferred = _find_preferred_paths(candidates, articles)
    raw_scores = {
        path: metrics.fused(path) * (ARTICLE_BONUS if path in preferred else 1)
        for path, metrics in candidates.items()
    }
    scores = _smooth_scores(raw_scores, paths, articles)
    min_score = threshold * max(scores.values(), default=0)
    eligible = [block for block in blocks if block.path in scores]
    selected_idx = [
        i for i, block in enumerate(eligible) if scores[block.path] >= min_score
    ]
    if not selected_idx:
        return ""
    content = [
        *_find_intro_blocks(eligible[: selected_idx[0]], eligible[selected_idx[0]]),
        *(eligible[i] for i in selected_idx),
    ]
    return "\n\n".join(block.text for block in content)


def _find_intro_blocks(preceding: list[Block], first_block: Block) -> list[Block]:
    """Return the content container's sibling ``h1`` and lead text, or else the immediately preceding headings."""
    grandparent = first_block.path.parent and first_block.path.parent.parent
    for i in reversed(range(len(preceding))):
        if (
            preceding[i].path.tag == "h1"
            and preceding[i].path.parent is grandparent
            and grandparent.parent
        ):
            return preceding[i:]
    if first_block.path.tag == "h1":
        return []
    return list(
        takewhile(lambda block: block.path.tag in HEADING_TAGS, reversed(preceding))
    )[::-1]


@dataclass
class _PathMetrics:
    nodes: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    def add(self, block: Block) -> None:
        self.nodes += 1
        self.chars += len(block.text)
        self.link_chars += block.link_chars
        self.marks += len(_PUNCTUATION.findall(block.text))

    def is_menu(self, path: TagPath) -> bool:
        """Check whether link density exceeds 50%. Headings outside list items are exempt, as they often self-link."""
        return 2 * self.link_chars > self.chars and (
            path.tag not in HEADING_TAGS or path.parent.tag == "li"
        )

    def fused(self, path: TagPath) -> float:
        """Score a path by characters per container, weighted by text and punctuation density per node.

        Article paragraphs share one container, while each teaser or comment has its own.
        """
        num_containers = min((path.parent or path).elements, self.nodes)
        density_weight = math.log2(2 + self.chars / self.nodes) * math.log2(
            2 + self.marks / self.nodes
        )
        return self.chars / num_containers * density_weight


def _find_enclosing_articles(
    paths: list[TagPath],
) -> dict[TagPath | None, TagPath | None]:
    """Map each path to its outermost enclosing ``article``, falling back to its ``main`` element."""
    articles: dict[TagPath | None, TagPath | None] = {None: None}
    for path in paths:
        enclosing = articles[path.parent]
        is_article_root = path.tag in ("article", "main") and not (
            enclosing and enclosing.tag == "article"
        )
        articles[path] = path if is_article_root else enclosing
    return articles


def _find_preferred_paths(
    candidates: dict[TagPath, _PathMetrics], articles: dict
) -> set[TagPath]:
    """Return the candidate paths inside articles.

    If no article contains the headline, they may all be teasers, so also include the headline's
    sibling paths that have enough text.
    """
    preferred = {path for path in candidates if articles[path]}
    h1_parents = {path.parent for path in candidates if path.tag == "h1"}
    if preferred and not any(map(articles.get, h1_parents)):
        preferred |= {
            path
            for path, metrics in candidates.items()
            if path.parent in h1_parents and metrics.chars > STORY_CHARS
        }
    return preferred


def _find_boilerplate_paths(
    paths: list[TagPath], path_metrics: dict[TagPath, _PathMetrics], articles: dict
) -> set[TagPath]:
    """Return the paths marked as boilerplate, along with their descendants.

    Nested articles are treated as comments. An element flagged only by name, as a form or as a
    nested article is exempt if it wraps the main content.
    """
    flagged_by_tag: set[TagPath] = set()
    flagged_by_name: dict[TagPath, set[str]] = {}
    for path in paths:
        exemptions = (
            {"header"} if articles[path] or path.names & ARTICLE_NAMES else set()
        )
        markers = (
            set()
            if path.tag in HEADING_TAGS
            else (BOILERPLATE_NAMES & path.names) - exemptions
        )
        if path.tag == "form" or (path.tag == "article" and articles[path] is not path):
            markers.add(path.tag)
        if path.tag in BOILERPLATE_TAGS - exemptions:
            flagged_by_tag.add(path)
        elif markers:
            flagged_by_name[path] = markers

    boilerplate = flagged_by_tag | (
        flagged_by_name.keys()
        - _find_content_wrappers(paths, path_metrics, flagged_by_tag, flagged_by_name)
    )
    for path in paths:
        if path.parent in boilerplate:
            boilerplate.add(path)
    return boilerplate


def _find_content_wrappers(
    paths: list[TagPath],
    path_metrics: dict[TagPath, _PathMetrics],
    flagged_by_tag: set[TagPath],
    flagged_by_name: dict[TagPath, set[str]],
) -> set[TagPath]:
    """The elements that are named like a frame, but hold the story.

    With the headline, it takes most of all text, or most of what lies in no other frame. Without it,
    only a layout will do that has frames of its own and leaves no text outside.
    """
    total_chars = Counter(
        {path: metrics.chars for path, metrics in path_metrics.items()}
    )
    content_chars = Counter(
        {
            path: metrics.chars - metrics.link_chars
            for path, metrics in path_metrics.items()
        }
    )
    contains_headline = {path for path in paths if path.tag in ("h1", "main")}
    contains_boilerplate = set(flagged_by_tag)
    for path in reversed(paths):
        total_chars[path.parent] += total_chars[path]
        if path in contains_headline:
            contains_headline.add(path.parent)
        if path in contains_boilerplate:
            contains_boilerplate.add(path.parent)
        may_wrap = (
            path not in flagged_by_name
            or path in contains_headline
            or (path in contains_boilerplate and flagged_by_name[path] <= LAYOUT_NAMES)
        )
        if path in flagged_by_tag or not may_wrap:
            content_chars[path] = 0
        content_chars[path.parent] += content_chars[path]

    def is_content_wrapper(path: TagPath) -> bool:
        if path in contains_headline:
            return 2 * total_chars[path] > total_chars[None] or content_chars[
                path
            ] > max(STORY_CHARS, content_chars[None] / 2)
        return content_chars[path] >= content_chars[None] > STORY_CHARS

    return set(filter(is_content_wrapper, flagged_by_name))


def _smooth_scores(
    raw_scores: dict[TagPath, float], paths: list[TagPath], articles: dict
) -> dict[TagPath, float]:
    """Sum scores per container, then assign each path the highest score among its enclosing containers.

    Sibling containers under the same headline also gain half of the top sibling score, capped at that score.
    """
    containers: dict[TagPath | None, TagPath] = {None: paths[0]}
    for path in paths:
        in_article = articles[path] and articles[path].tag == "article"
        if in_article:
            containers[path] = articles[path]
        elif path.tag in STRUCTURE_TAGS and (
            path.tag != "section" or path.elements > 1
        ):
            containers[path] = containers[path.parent]
        else:
            containers[path] = path

    scores: dict[TagPath | None, float] = defaultdict(float)
    for path, score in raw_scores.items():
        is_region = (
            path.tag in ("article", "div", "main", "section", "td")
            and path.elements == 1
        )
        scores[containers[path if is_region else path.parent]] += score

    h1_parents = {path.parent for path in raw_scores if path.tag == "h1"} - {paths[0]}
    siblings = [path for path in scores if path.parent in h1_parents]
    max_by_parent: dict[TagPath, float] = defaultdict(float)
    for sibling in siblings:
        max_by_parent[sibling.parent] = max(
            max_by_parent[sibling.parent], scores[sibling]
        )
    for sibling in siblings:
        scores[sibling] = min(
            scores[sibling] + max_by_parent[sibling.parent] / 2,
            max_by_parent[sibling.parent],
        )

    for path in paths:
        scores[path] = max(scores[path], scores[path.parent])
    return {path: scores[path] for path in raw_scores}
