"""Infer a wrapper for each host and use it to extract the main text of each page."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.llm.frames import (
    broadcast_if_small,
    get_shuffle_partitions,
    sanitize_text,
)
from profitloom.llm.html.article import find_article_blocks
from profitloom.llm.html.tokens import TEXT, tokenize
from profitloom.llm.html.wrapper import (
    SlotStats,
    Term,
    block_key,
    match,
    build_page_wrapper,
)
from profitloom.llm.tasks import Batches, rows_to_columns, map_batches, iter_rows
from profitloom.operators.keyed import join_dimension
from profitloom.sinks.scratch import materialize

# Partitions per host at each level of the tree reduction that aligns its layouts into one wrapper.
HOST_PARTITION_COUNTS = (4096, 64, 1)
BROADCAST_BYTES = 16 << 20
PAGES_PER_SHARE = 8192

_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_WRAPPER_SCHEMA = "host string, part long, wrapper string, seen string"
_ARTICLE_SCHEMA = "page_id long, url string, text string, n_chars long"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one `wrapper` per `host` from the `url` and `html` of all its pages.

    Pages with the same layout are pre-aggregated before the shuffle, and layouts are aligned in a
    fixed order. This avoids skew from large hosts and makes the result independent of partitioning.
    """
    wrappers = map_batches(
        _with_host(pages).select("host", "html"), _extract_layouts, _WRAPPER_SCHEMA
    )
    for num_partitions in HOST_PARTITION_COUNTS:
        wrappers = _merge_wrappers(
            wrappers.withColumn("part", F.col("part") % num_partitions)
        )
    return wrappers.select("host", "wrapper")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's `page_id`, `url`, article `text` (one block per line) and `n_chars`.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Wrappers are inferred from `pages` unless materialized ones are provided. A page with no matching
    wrapper is analyzed using only its own text and markup. Wrappers are broadcast if small enough;
    otherwise they are shuffled with the pages, replicated once per salt bucket of each host.

    Null or empty HTML yields empty text. Malformed, deeply nested or very long HTML is parsed in
    full. Ties between alignments or articles resolve to the earliest. Pages without a host share
    one wrapper. Null IDs and duplicate rows pass through, extra columns are ignored regardless of
    their names, and empty input returns no rows.
    """
    wrappers = materialize(infer_wrappers(pages)) if wrappers is None else wrappers
    size_bytes = wrappers.selectExpr(
        "sum(octet_length(host) + octet_length(wrapper))"
    ).first()[0]
    can_broadcast = (size_bytes or 0) <= BROADCAST_BYTES
    rows = _with_host(pages).withColumn("wrapper", F.lit(None).cast("string"))
    wrappers_by_host = dict(
        wrappers.select("host", "wrapper").collect() if can_broadcast else ()
    )
    broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(wrappers_by_host)
    return map_batches(
        rows if can_broadcast else _colocate_pages_with_wrappers(rows, wrappers),
        lambda batches: rows_to_columns(
            _extract_articles(batches, broadcast_wrappers.value), 256
        ),
        _ARTICLE_SCHEMA,
    )


def _colocate_pages_with_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Partition pages by host and salt (`share`), with a wrapper-only row preceding each group."""
    salt_count = F.ceil(F.count("*") / PAGES_PER_SHARE).alias("shares")
    skewed_hosts = broadcast_if_small(
        materialize(pages.groupBy("host").agg(salt_count).filter("shares > 1"))
    )
    page_salt = F.expr("pmod(xxhash64(page_id, url), coalesce(shares, 1))")
    all_salts = F.expr("explode(sequence(0L, coalesce(shares, 1) - 1))")
    combined = (
        join_dimension(pages, skewed_hosts, "host")
        .withColumn("share", page_salt)
        .unionByName(
            join_dimension(wrappers, skewed_hosts, "host").withColumn(
                "share", all_salts
            ),
            allowMissingColumns=True,
        )
    )
    partitioned = combined.repartition(
        get_shuffle_partitions(pages.sparkSession), "host", "share"
    )
    return partitioned.sortWithinPartitions(
        "host", "share", F.isnull("wrapper")
    ).select(pages.columns)


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitize_text("html").alias("html"),
        F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias("host"),
    )


def _extract_layouts(batches: Batches) -> Iterator[list]:
    """Yield each batch's distinct layouts per host, with their aggregated slot statistics."""
    for batch in batches:
        stats_by_layout: dict[tuple[str, str], list[SlotStats]] = {}
        for host, html in iter_rows([batch]):
            page = tokenize(html)
            layout, slots = _layout(page.tokens)
            keys = list(map(block_key, page.blocks, page.unlinked_chars))
            checksum = sum(keys)
            stats = [
                SlotStats(
                    1,
                    sum(page.unlinked_chars[block] for block in blocks),
                    sorted({keys[block] for block in blocks}),
                    checksum,
                    checksum,
                )
                for blocks in slots
            ]
            existing = stats_by_layout.get((host, layout))
            stats_by_layout[host, layout] = (
                list(map(SlotStats.joined, existing, stats)) if existing else stats
            )
        yield from rows_to_columns(
            (host, zlib.crc32(layout.encode()), layout, json.dumps(stats))
            for (host, layout), stats in stats_by_layout.items()
        )


@lru_cache(maxsize=1024)
def _layout(tokens: tuple[str, ...]) -> tuple[str, list[list[int]]]:
    wrapper = build_page_wrapper(tokens)
    token_to_block = list(accumulate((token == TEXT for token in tokens), initial=0))
    return wrapper.to_json(), [
        [token_to_block[i] for i in slot.places] for slot in wrapper.slots()
    ]


def _merge_wrappers(rows: DataFrame) -> DataFrame:
    """Merge the wrappers in each (`host`, `part`) group into one."""

    def merge_partition(batches: Batches) -> Iterator[tuple]:
        for (host, part), group in groupby(iter_rows(batches), itemgetter(0, 1)):
            wrappers = (
                _build_layout_wrapper(*layout_group)
                for layout_group in groupby(group, itemgetter(2))
            )
            wrapper = next(wrappers)
            for other in wrappers:
                wrapper.absorb(other)
            yield host, part, wrapper.to_json(), "[]"

    sorted_rows = rows.repartition("host", "part").sortWithinPartitions(
        "host", "part", "wrapper"
    )
    return map_batches(
        sorted_rows,
        lambda batches: rows_to_columns(merge_partition(batches), 256),
        _WRAPPER_SCHEMA,
    )


def _build_layout_wrapper(layout: str, rows: Iterator[tuple]) -> Term:
    wrapper = Term.from_json(layout)
    for *_, stats_json in rows:
        for slot, fields in zip(wrapper.slots(), json.loads(stats_json)):
            slot.seen = (
                slot.seen.joined(SlotStats(*fields))
                if slot.seen
                else SlotStats(*fields)
            )
    return wrapper


def _extract_articles(batches: Batches, wrappers: dict[str, str]) -> Iterator[tuple]:
    parse_wrapper = lru_cache(maxsize=256)(Term.from_json)
    match_terms = lru_cache(maxsize=1024)(match)
    for page_id, url, html, host, wrapper in iter_rows(batches):
        if wrapper:
            wrappers = {host: wrapper}
            continue
        page = tokenize(html)
        terms = match_terms(
            page.tokens, parse_wrapper(wrappers[host]) if host in wrappers else None
        )
        text = "\n".join(
            [page.blocks[block] for block in find_article_blocks(page, terms)]
        )
        yield page_id, url, text, len(text)
