"""Extract the main text of web pages by wrapper induction.

Pages from one site usually share a template. They are grouped, and their DOM trees are aligned with a representative
seed tree so that corresponding nodes share a slot. Text that repeats in the same slot across pages is boilerplate. The
slot with the most non-repeating prose across the group is the article, even on a page where an advert is longer.

Each page contributes to the wrapper used to extract its text, and its HTML is shuffled and parsed only once.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from newsrisk.functions.text import strip
from newsrisk.functions.urls import url_host
from newsrisk.llm.corpus import extend_schema, slices, sanitize_text
from newsrisk.llm.page_trees import (
    HEADING_TAGS,
    PROSE_TAGS,
    Node,
    TreeMatcher,
    parse_page,
)
from newsrisk.operators.groups import get_shuffle_partitions

PAGES_PER_GROUP = 32
# A site is sharded only if it has more than 1 / MAX_SPLIT_SITES of all pages, which bounds the number of sharded sites.
MAX_SPLIT_SITES = 2**16

# Two pages share a layout if their tree match covers at least this fraction of the smaller tree.
MIN_SIMILARITY = 0.6
# Minimum count and fraction of distinct pages that must contain a text inside the article for it to be boilerplate.
MIN_WITNESSES, MIN_TEMPLATE_SHARE = 4, 0.9


def extract_main_text(
    pages: DataFrame, group_pages: int = PAGES_PER_GROUP
) -> DataFrame:
    """Return the article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text has one line per block, with character references decoded and whitespace collapsed to single spaces.
    ``aligned_pages`` is the number of pages its wrapper was induced from. Each site's pages are hashed into groups of
    about ``group_pages`` to ``2 * group_pages``, so results do not depend on the input partitioning.

    Null, empty and article-less pages yield empty text, and long pages are not truncated. A page with a unique layout
    is extracted from its own markup and text density. Pages without a host are treated as one site. Duplicate pages
    count once in boilerplate detection, and ties between slots go to the first. Duplicate rows are preserved, ids may
    be null, other columns are ignored, and empty input yields empty output.
    """
    site = F.xxhash64(url_host(strip(F.col("url").cast("string")))).alias("site")
    pages_per_shard = max(2 * group_pages, math.ceil(pages.count() / MAX_SPLIT_SITES))
    shard_counts = pages.groupBy(site).agg(
        F.ceil(F.count("*") / pages_per_shard).alias("shards")
    )
    sharded_pages = (
        pages.select("page_id", "url", site, sanitize_text("html").alias("text"))
        .withColumn("key", F.xxhash64("page_id", "url", "text"))
        .join(F.broadcast(shard_counts.where(F.col("shards") > 1)), "site", "left")
        .withColumn("shard", F.pmod("key", F.coalesce("shards", F.lit(1))))
        .repartition(get_shuffle_partitions(pages), "site", "shard")
        .sortWithinPartitions("site", "shard", "key")
    )
    schema = extend_schema(
        pages.select("page_id", "url"), "text string, aligned_pages int"
    )
    row_type = to_arrow_type(schema)

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in slices(batches) for row in zip(*batch.to_pydict().values())
        )
        for _, shard in groupby(rows, lambda row: row[:2]):
            for group in _iter_batches(
                ((row[2:4], parse_page(row[4])) for row in shard), group_pages
            ):
                results = strip_site_templates([tree for _, tree in group])
                yield pa.RecordBatch.from_struct_array(
                    pa.array([page + results[tree] for page, tree in group], row_type)
                )

    return sharded_pages.select("site", "shard", "page_id", "url", "text").mapInArrow(
        extract_partition, schema
    )


def strip_site_templates(trees: list[Node]) -> dict[Node, tuple[str, int]]:
    """Map each page of one site to its main text and the number of pages it was aligned with, including itself.

    Each iteration induces a wrapper from the pages similar to the most representative remaining page. Pages that the
    wrapper does not fit are retried in the next iteration.
    """
    matcher, results = TreeMatcher(), {}
    while pending := [tree for tree in trees if tree not in results]:
        shape_counts = Counter(tree.shape for tree in pending)
        seed = max(pending, key=lambda tree: (shape_counts[tree.shape], tree.weight))
        min_scores = {
            tree: MIN_SIMILARITY * min(tree.weight, seed.weight) for tree in pending
        }
        cluster = [
            tree
            for tree in pending
            if tree is seed or matcher.match(tree, seed)[0] >= min_scores[tree]
        ]
        for tree in cluster:
            _assign_slots(tree, seed, matcher)
        results |= {
            tree: (text, len(cluster))
            for tree, text in Wrapper(cluster).texts().items()
        }
    return results


class Wrapper:
    """Extraction rules induced from aligned pages: their constant texts and the slot that contains the article."""

    def __init__(self, trees: list[Node]):
        self._blocks = {
            tree: [node for node in tree.walk() if node.text] for tree in trees
        }
        self._pages, self._holders = _count_slot_texts(self._blocks.values())
        votes: Counter[int] = Counter()
        for blocks in self._blocks.values():
            votes.update(self._prose_shares(blocks))
        self._main_slot = max(votes, key=votes.get, default=trees[0].slot)

    def texts(self) -> dict[Node, str]:
        """Return the main text of each page that has the article slot.

        On the other pages, constant blocks are marked as boilerplate in place for the next iteration.
        """
        articles = {}
        for tree, blocks in self._blocks.items():
            if slot_nodes := [
                node for node in tree.walk() if node.slot == self._main_slot
            ]:
                articles[tree] = self._article(blocks, slot_nodes)
                continue
            for block in filter(self._is_constant, blocks):
                block.is_furniture = True
        boilerplate = _find_boilerplate_blocks(list(articles.values()))
        page_lines = {
            tree: [block.text for block in blocks if block not in boilerplate]
            for tree, blocks in articles.items()
        }
        return {tree: "\n".join(lines) for tree, lines in page_lines.items()}

    def _is_constant(self, block: Node) -> bool:
        return self._holders[block.slot, block.text] > max(1, self._pages / 2)

    def _prose_shares(self, blocks: list[Node]) -> dict[int, float]:
        """Return a page's vote: the fraction of its non-constant, non-link text in each enclosing region's slot."""
        char_counts: Counter[int] = Counter()
        parent_counts = Counter(
            parent.slot for parent in {block.parent for block in blocks}
        )
        for block in blocks:
            # Treat repeated elements that directly contain text as paragraphs, regardless of their tag.
            region = (
                block.parent.parent
                if parent_counts[block.parent.slot] > 1
                else block.parent
            )
            while region.tag in PROSE_TAGS:
                region = region.parent
            char_counts[region.slot] += (
                0 if self._is_constant(block) else block.chars - block.link_chars
            )
        total = char_counts.total()
        return {slot: count / total for slot, count in char_counts.items() if count}

    def _article(self, blocks: list[Node], slot_nodes: list[Node]) -> list[Node]:
        """Return the blocks in and around the article slot, starting at the headline if one precedes them."""
        one_per_parent = {node.parent: node for node in slot_nodes}.values()
        article_nodes = {
            node
            for region in {*slot_nodes, *map(_expand_to_article, one_per_parent)}
            for node in region.walk()
        }
        body = [block for block in blocks if block in article_nodes]
        if not body or any(block.parent.tag == "h1" for block in body):
            return body
        lead = [
            block
            for block in blocks[: blocks.index(body[0])]
            if block.parent.tag in {"p", *HEADING_TAGS}
        ]
        lead = [block for block in lead if not self._is_constant(block)]
        headline_indices = [
            index for index, block in enumerate(lead) if block.parent.tag == "h1"
        ]
        return [*lead[headline_indices[-1] :], *body] if headline_indices else body


def _count_slot_texts(pages: Iterable[list[Node]]) -> tuple[int, Counter]:
    """Return the number of distinct non-empty pages and how many of them contain each (slot, text) pair."""
    distinct_pages = {
        frozenset((block.slot, block.text) for block in blocks)
        for blocks in pages
        if blocks
    }
    return len(distinct_pages), Counter(chain.from_iterable(distinct_pages))


def _find_boilerplate_blocks(articles: list[list[Node]]) -> set[Node]:
    """Return the blocks repeated in nearly every article.

    If they make up most of the text, the pages are near-duplicates of one article and the result is empty.
    """
    num_pages, page_counts = _count_slot_texts(articles)
    blocks = list(chain.from_iterable(articles))
    min_pages = max(MIN_WITNESSES, MIN_TEMPLATE_SHARE * num_pages)
    repeated = {
        block for block in blocks if page_counts[block.slot, block.text] >= min_pages
    }
    return (
        repeated
        if 2 * sum(block.chars for block in repeated)
        <= sum(block.chars for block in blocks)
        else set()
    )


def _expand_to_article(region: Node) -> Node:
    """Expand a region to its enclosing ``article``, or else to its parent if it is one of several sibling sections."""
    ancestor = region
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor or not region.parent or not (region.name or region.tag == "section"):
        return ancestor or region
    matching_runs = (
        run
        for run in region.parent.runs
        if (run[0].tag, run[0].name) == (region.tag, region.name)
    )
    return region.parent if sum(map(len, matching_runs)) > 1 else region


def _assign_slots(node: Node, seed_node: Node | None, matcher: TreeMatcher) -> None:
    """Assign slots to a node's descendants by their matching position in the seed, or by tag and name if unmatched."""
    alignment = matcher.match(node, seed_node)[1] if seed_node else {}
    for run_index, run in enumerate(node.runs):
        seed_index = alignment.get(run_index)
        slot = hash(
            (
                node.slot,
                (run[0].tag, run[0].name) if seed_index is None else seed_index + 1,
            )
        )
        for child in run:
            child.slot = slot
            if child.runs and not child.is_furniture:
                _assign_slots(
                    child,
                    None if seed_index is None else seed_node.runs[seed_index][0],
                    matcher,
                )


def _iter_batches(items: Iterable, size: int) -> Iterator[list]:
    """Yield batches of ``size`` items. The last one includes the remainder, to avoid a small trailing batch."""
    buffer = []
    for item in items:
        buffer.append(item)
        if len(buffer) == 2 * size:
            yield buffer[:size]
            buffer = buffer[size:]
    yield buffer
