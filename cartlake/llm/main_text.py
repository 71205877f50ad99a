"""Extract the main text of each web page, using a wrapper (page template) inferred from all pages of its host."""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cartlake.llm.html_tree import HEADINGS, PROSE_TAGS, TEXT, Element, parse
from cartlake.llm.tables import materialize
from cartlake.llm.tasks import map_batches, map_groups, map_runs
from cartlake.llm.wrappers import Wrapper
from cartlake.operators.joins import lookup_join

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]*)"
# Larger wrappers are sent once per shard of the host's pages instead of being joined onto every row.
_INLINE_WRAPPER_BYTES = 32_768
_PAGES_PER_SHARD = 2000
_MERGE_FAN_IN = 64
_CONTENT_TAG_BOOST = 10
_CONTAINER_TAGS = ("article", "div")
_ARTICLE_SCHEMA = "page_id long, url string, text string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from pages ``(url, html)``, along with its readable ``expression``.

    Each task aligns its own pages, and the partial wrappers are then merged in two stages, which avoids shuffling
    pages and limits skew from large hosts. A wrapper keeps every node of every template, however rare.
    Partial wrappers are repartitioned by source partition id, so a task retry can't double-count pages.
    """
    schema = "host string, wrapper string, expression string"
    wrappers = map_batches(_with_hosts(pages), _align_pages, schema).drop("expression")
    salted = wrappers.repartition("host", spark_partition_id() % _MERGE_FAN_IN)
    wrappers = map_batches(
        salted.sortWithinPartitions("host", "wrapper"), _merge_wrappers, schema
    )
    keyed = wrappers.select("host", "wrapper", xxhash64("host").alias("key"))
    return materialize(
        map_groups(
            keyed,
            ["key"],
            lambda batch, _: _merge_wrappers(batch),
            schema,
            order=["wrapper"],
        )
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract ``(page_id, url, text)`` from each ``(page_id, url, html)`` row, with one article block per line.

    The wrapper locates the prose that varies between a host's pages, and identifies constant text, link lists and
    repeated records such as comments. Tags and class names that indicate boilerplate are also used, and are the only
    signal for a single-page host. A page that doesn't match its wrapper is aligned with it first, so no text is lost.

    Null or empty HTML produces empty text. Pages without a host are treated as one site. Every row is read in full
    and produces an output row, including duplicates and rows with a null id. Other columns are ignored.

    Args:
        wrappers: Precomputed output of ``infer_wrappers``.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    is_large = octet_length("wrapper") > _INLINE_WRAPPER_BYTES
    page_count = get_json_object("wrapper", "$[1]").cast("long")
    num_shards = when(
        is_large, floor(coalesce(page_count, lit(0)) / _PAGES_PER_SHARD) + 1
    )
    host_lookup = wrappers.select(
        "host",
        when(~is_large, col("wrapper")).alias("wrapper"),
        num_shards.alias("shares"),
    )
    joined = lookup_join(
        _with_hosts(pages, "page_id", "url"), host_lookup, ["host"], "left"
    )
    articles = map_batches(
        joined.filter(isnull("shares")), _extract_batch, _ARTICLE_SCHEMA
    )
    large_wrappers = wrappers.filter(is_large).select(
        "host", "wrapper", explode(sequence(lit(0), num_shards - 1)).alias("share")
    )
    if large_wrappers.isEmpty():
        return articles
    shard = pmod(xxhash64("page_id", "url", "html"), "shares")
    sharded = (
        joined.filter(isnotnull("shares"))
        .withColumn("share", shard)
        .unionByName(large_wrappers, allowMissingColumns=True)
    )
    sharded = sharded.repartition("host", "share").sortWithinPartitions(
        "host", "share", isnull("wrapper")
    )
    return articles.union(
        map_runs(sharded, ["host", "share"], _extract_shard, _ARTICLE_SCHEMA)
    )


class _Block(NamedTuple):
    """A text block with its ancestor elements, outermost first, and their matching wrapper nodes."""

    text: str
    slot: Wrapper
    elements: tuple[Element, ...]
    parts: tuple[Wrapper, ...]

    @property
    def is_prose(self) -> bool:
        return not self.slot.constant and 2 * self.slot.linked <= self.slot.chars

    @property
    def is_headline(self) -> bool:
        return self.elements[-1].tag.name == "h1" and not self.slot.constant

    @property
    def holder_depth(self) -> int:
        """The depth of the ancestor that contains this text as one of its paragraphs."""
        depth = len(self.elements) - 1
        while depth and (
            self.elements[depth].tag.name in PROSE_TAGS
            or self.parts[depth].children.keys() == {TEXT}
        ):
            if self.elements[depth].tag.name in ("article", "main"):
                break
            depth -= 1
        return depth

    def is_paragraph_of(self, body: Element) -> bool:
        """Return whether this is a paragraph or heading with no class, directly under a non-root ``body``."""
        return (
            len(self.elements) > 2
            and self.elements[-2] is body
            and self.elements[-1].label in PROSE_TAGS
        )

    def is_title_within(self, path: tuple[Element, ...]) -> bool:
        """Return whether this is a non-constant heading of any level inside the last, non-root element of ``path``."""
        is_heading = self.elements[-1].tag.name in HEADINGS
        return (
            is_heading and self.is_prose and len(path) > 1 and path[-1] in self.elements
        )

    def in_record(self, base_depth: int, body_path: tuple[Element, ...]) -> bool:
        """Return whether the text is inside a repeated record that is structured like a user comment.

        That is a container with several fields, a container whose parent is off the body path, or a list item that
        starts with a container.
        """
        for depth in range(base_depth + 1, len(self.parts)):
            node = self.parts[depth]
            tag_name = self.elements[depth].tag.name
            if node.label not in self.parts[depth - 1].repeated:
                continue
            if tag_name in _CONTAINER_TAGS and (
                len(node.children) > 1 or self.elements[depth - 1] not in body_path
            ):
                return True
            if tag_name == "li" and next(iter(node.children), "").startswith(
                _CONTAINER_TAGS
            ):
                return True
        return False


def extract_article(page: Element, wrapper: Wrapper) -> str:
    """Return the main text of a page. Raises ``KeyError`` if the page has a node that is missing from the wrapper."""
    blocks = list(_iter_content_blocks((page,), (wrapper,)))
    elements, nodes = _find_body_path(blocks)
    if not elements:
        return ""
    depth, body = len(elements) - 1, elements[-1]
    articles = [element for element in elements if element.tag.name == "article"]
    if articles:
        content_idx = [
            i for i, block in enumerate(blocks) if articles[-1] in block.elements
        ]
    else:
        content_idx = [i for i, block in enumerate(blocks) if nodes[-1] in block.parts]
    headline_idx = [
        i for i, block in enumerate(blocks[: content_idx[-1] + 1]) if block.is_headline
    ]
    start = min([content_idx[0], *headline_idx[-1:]])
    if (
        start
        and not headline_idx
        and not articles
        and blocks[start - 1].is_title_within(elements[:-1])
    ):
        start -= 1
    body_idx = [
        i for i in content_idx if blocks[i].parts[blocks[i].holder_depth] is nodes[-1]
    ]
    last_body_idx = next(
        (i for i in reversed(body_idx) if not blocks[i].in_record(depth, elements)),
        body_idx[-1],
    )
    return "\n".join(
        block.text
        for i, block in enumerate(blocks[start : content_idx[-1] + 1], start)
        if block.is_prose or block.is_headline or block.is_paragraph_of(body)
        if i <= last_body_idx
        or not block.in_record(
            elements.index(articles[-1]) if articles else depth, elements
        )
    )


def _iter_content_blocks(
    elements: tuple[Element, ...],
    nodes: tuple[Wrapper, ...],
    in_boilerplate: bool = False,
) -> Iterator[_Block]:
    """Yield text blocks not marked as boilerplate. An ``h1`` is always kept if it varies or is inside a content tag."""
    for child in elements[-1].children:
        node = nodes[-1].children[child.label]
        if child.label != TEXT:
            yield from _iter_content_blocks(
                (*elements, child), (*nodes, node), in_boilerplate or child.furniture
            )
        elif not in_boilerplate or (
            elements[-1].tag.name == "h1"
            and (node.text is None or _has_content_tag(elements))
        ):
            yield _Block(child.text, node, elements, nodes)


def _has_content_tag(elements: tuple[Element, ...]) -> bool:
    return any(element.tag.name in ("article", "main") for element in elements)


def _find_body_path(
    blocks: list[_Block],
) -> tuple[tuple[Element, ...], tuple[Wrapper, ...]]:
    """Return the path to the element whose own paragraphs contain the most prose, averaged over the host's pages.

    An element's score is boosted if it is tagged as content, and again if it is the first one after a headline.
    """
    slots = defaultdict(set)
    paths_after_headline = set()
    after_headline = False
    for block in blocks:
        if block.is_prose:
            depth = block.holder_depth + 1
            path = block.elements[:depth], block.parts[:depth]
            slots[path].add(block.slot)
            if after_headline:
                paths_after_headline.add(path)
        after_headline = block.is_headline or (after_headline and len(block.text) < 80)

    def score_path(path: tuple) -> float:
        avg_prose_chars = (
            sum(slot.chars - slot.linked for slot in slots[path]) / path[1][-1].count
        )
        return avg_prose_chars * _CONTENT_TAG_BOOST ** (
            _has_content_tag(path[0]) + (path in paths_after_headline)
        )

    return max(slots, key=score_path, default=((), ()))


def _with_hosts(pages: DataFrame, *extra_cols: str) -> DataFrame:
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST, 1))
    return pages.select(
        *extra_cols,
        host.alias("host"),
        make_valid_utf8(coalesce("html", lit(""))).alias("html"),
    )


def _align_pages(batch: pa.RecordBatch) -> list:
    wrappers = defaultdict(Wrapper)
    for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
        wrappers[host].add_page(parse(html))
    return _serialize_wrappers(wrappers)


def _merge_wrappers(batch: pa.RecordBatch) -> list:
    wrappers = defaultdict(Wrapper)
    for host, wrapper in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist()):
        wrappers[host].merge(Wrapper.from_json(wrapper))
    return _serialize_wrappers(wrappers)


def _serialize_wrappers(wrappers: dict[str, Wrapper]) -> list:
    return [
        list(wrappers),
        list(map(Wrapper.to_json, wrappers.values())),
        list(map(str, wrappers.values())),
    ]


def _extract_batch(batch: pa.RecordBatch) -> list:
    load = lru_cache(Wrapper.from_json)
    wrappers = batch["wrapper"].fill_null(Wrapper().to_json()).to_pylist()
    texts = [
        _extract_page_text(html, load(wrapper))
        for html, wrapper in zip(batch["html"].to_pylist(), wrappers)
    ]
    return [batch["page_id"], batch["url"], texts]


def _extract_shard(rows: Iterator[dict]) -> Iterator[list]:
    """Extract the articles in one shard. The first row holds the wrapper, and the remaining rows hold the pages."""
    wrapper = Wrapper.from_json(next(rows)["wrapper"])
    articles = (
        (row["page_id"], row["url"], _extract_page_text(row["html"], wrapper))
        for row in rows
    )
    for chunk in batched(articles, 64):
        yield list(zip(*chunk))


def _extract_page_text(html: str, wrapper: Wrapper) -> str:
    page = parse(html)
    try:
        return extract_article(page, wrapper)
    except KeyError:
        extended_wrapper = Wrapper.from_json(wrapper.to_json())
        extended_wrapper.add_page(page)
        return extract_article(page, extended_wrapper)
