"""Infer one wrapper per host from all its pages, and use the wrappers to extract main text."""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from eventlens.llm.batches import Batches, map_batches, to_object_array
from eventlens.llm.columns import sanitize_text
from eventlens.llm.html.articles import extract_article_text
from eventlens.llm.html.markup import parse
from eventlens.llm.html.wrappers import (
    Pattern,
    from_json,
    merge,
    to_json,
    build_wrapper,
)
from eventlens.llm.lookups import join_lookup

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
WRAPPER_SCHEMA = "host string, row_count bigint, wrapper string"
MAX_HOSTS_IN_MEMORY = 256
# Caps the number of wrappers in a host's final merge, however many tasks processed that host.
MERGE_PARTITIONS = 64


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` in ``url``, with its ``row_count`` and JSON ``wrapper``.

    Each task first infers partial wrappers from its own pages, so only wrappers are shuffled and a
    skewed host is spread across all tasks. Two more stages merge the partial wrappers. When pages
    can be aligned in several ways, the result depends on input order.
    """
    host_pages_df = (
        _with_host(pages).filter(col("host").isNotNull()).select("host", "html")
    )
    wrappers = map_batches(host_pages_df, _learn_wrappers, WRAPPER_SCHEMA)
    for keys in (["host", pmod(xxhash64("wrapper"), lit(MERGE_PARTITIONS))], ["host"]):
        sorted_df = wrappers.repartition(*keys).sortWithinPartitions("host", "wrapper")
        wrappers = map_batches(sorted_df, _merge_by_host, WRAPPER_SCHEMA)
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, one block per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are
    removed. Character references are decoded, and whitespace within a block is collapsed.
    The text is empty if ``html`` is null or empty, or the page has no article. Duplicate pages do
    not cause their article to be classified as template text.

    Pass ``wrappers`` to reuse those from an earlier crawl; by default they are inferred from
    ``pages``. If a page's host is null or has no wrapper, one is built from that page alone.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    row_bytes = 64 + octet_length("host") + octet_length("wrapper")
    joined_df = join_lookup(
        _with_host(pages), wrappers, "host", row_bytes, xxhash64("page_id", "url")
    )
    return map_batches(
        joined_df, _extract_text_batches, "page_id bigint, url string, text string"
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(regexp_extract(lower(sanitize_text("url")), HOST_PATTERN, 1), lit(""))
    page_id = col("page_id").cast("long")
    return pages.select(
        page_id, "url", host.alias("host"), sanitize_text("html").alias("html")
    )


def _iter_rows(batches: Batches, *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(to_object_array(batch[column]) for column in columns), strict=True
        )


def _serialize_wrappers(wrappers: Iterable[tuple[str, Pattern]]) -> Batches:
    rows = ((host, wrapper.pages, to_json(wrapper)) for host, wrapper in wrappers)
    while chunk := list(islice(rows, MAX_HOSTS_IN_MEMORY)):
        yield pa.record_batch(
            list(zip(*chunk, strict=True)), ["host", "row_count", "wrapper"]
        )


def _learn_wrappers(batches: Batches) -> Batches:
    def iter_partial_wrappers() -> Iterator[tuple[str, Pattern]]:
        wrappers: dict[str, Pattern] = {}
        for host, html in _iter_rows(batches, "host", "html"):
            cached = wrappers.pop(host, None)
            sample = build_wrapper(parse(html))
            wrappers[host] = merge(cached, sample) if cached else sample
            if len(wrappers) > MAX_HOSTS_IN_MEMORY:
                lru_host = next(iter(wrappers))
                yield lru_host, wrappers.pop(lru_host)
        yield from wrappers.items()

    return _serialize_wrappers(iter_partial_wrappers())


def _merge_by_host(batches: Batches) -> Batches:
    hosts = groupby(_iter_rows(batches, "host", "wrapper"), itemgetter(0))
    return _serialize_wrappers(
        (host, reduce(merge, (from_json(wrapper) for _, wrapper in rows)))
        for host, rows in hosts
    )


def _extract_text_batches(batches: Batches) -> Batches:
    load_wrapper = lru_cache(MAX_HOSTS_IN_MEMORY)(from_json)
    for batch in batches:
        texts = []
        for html, wrapper in _iter_rows([batch], "html", "wrapper"):
            page = parse(html)
            texts.append(
                extract_article_text(
                    page, load_wrapper(wrapper) if wrapper else build_wrapper(page)
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
