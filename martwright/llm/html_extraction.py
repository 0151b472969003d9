"""Extract the main text of web pages using wrappers (extraction templates) inferred per site."""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    xxhash64,
)

from martwright.llm.articles import SiteExtractor, build_page_wrapper
from martwright.llm.expressions import (
    pack_passthrough_columns,
    text_or_empty,
    unpack_passthrough_columns,
)
from martwright.llm.html_blocks import parse_blocks, parse_element_names
from martwright.llm.workers import ship_library, text_slices, with_computed_columns
from martwright.llm.wrappers import Term
from martwright.sources.scratch import materialize

_WRAPPER_SCHEMA = "host string, wrapper string"
_MAX_CACHED_HOSTS = 256
_NAME_BATCH_SIZE = 2**16


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def infer_wrappers(pages: DataFrame, num_salt_buckets: int = 64) -> DataFrame:
    """Infer one ``wrapper`` (see ``Term.from_json``) per ``host`` from all its pages' ``html``.

    A first pass counts how many of a host's pages contain each element name. Every name found on
    multiple pages gets its own term and the rest are aggregated, so page-specific names do not
    grow the wrapper. Each task then reduces its pages to partial wrappers; pages are not shuffled
    if the shared names are small enough to broadcast. A host's partial wrappers are merged
    pairwise, first within each of ``num_salt_buckets`` buckets and then across buckets. Pages
    without a host are skipped.
    """
    ship_library(pages.sparkSession)
    pages_with_host = pages.select(extract_host("url").alias("host"), "html").dropna()
    pages_with_names = pages_with_host.join(
        _find_shared_names(pages_with_host), "host", "left"
    )
    wrappers = pages_with_names.mapInArrow(
        lambda batches: _to_record_batches(_build_partial_wrappers(batches)),
        _WRAPPER_SCHEMA,
    )
    for partition_keys in (
        ["host", pmod(xxhash64("wrapper"), lit(num_salt_buckets))],
        ["host"],
    ):
        sorted_wrappers = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = sorted_wrappers.mapInArrow(
            lambda batches: _to_record_batches(_merge_wrappers(batches)),
            _WRAPPER_SCHEMA,
        )
    return materialize(wrappers.hint("rebalance"))


def extract_main_text(
    pages: DataFrame, wrappers: DataFrame, keep: Iterable[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus the article's ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. The text is empty if ``html`` is null or contains no article. A page or section
    that matches no wrapper falls back to a wrapper inferred from its own content.
    Pages are never truncated, duplicate rows are preserved, and empty input returns no rows.

    Spark broadcasts ``wrappers`` if it is small enough, and otherwise splits the partitions of
    skewed hosts.
    """
    pages_with_host = pages.select(
        pack_passthrough_columns(pages, keep), extract_host("url").alias("host"), "html"
    )
    joined = pages_with_host.join(wrappers, "host", "left")
    inputs = [text_or_empty("html"), "wrapper"]
    extracted = with_computed_columns(
        joined, _extract_batch, inputs, "text string, n_chars long"
    )
    return unpack_passthrough_columns(extracted, "text", "n_chars")


def _find_shared_names(pages: DataFrame) -> DataFrame:
    """Return, per ``host``, the space-separated element ``names`` found on more than one page."""
    counts = pages.mapInArrow(_count_names, "host string, name string, pages long")
    shared_names = (
        counts.groupBy("host", "name")
        .agg(F.sum("pages").alias("pages"))
        .filter("pages > 1")
    )
    names = concat_ws(" ", collect_list("name")).alias("names")
    return materialize(shared_names.groupBy("host").agg(names))


def _count_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = (
        (host, name)
        for host, html in _iter_rows(batches)
        for name in parse_element_names(html)
    )
    while counts := Counter(islice(names, _NAME_BATCH_SIZE)):
        rows = [
            {"host": host, "name": name, "pages": n}
            for (host, name), n in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows)


@lru_cache(maxsize=_MAX_CACHED_HOSTS)
def _parse_name_set(names: str | None) -> frozenset[str]:
    return frozenset((names or "").split())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in text_slices(batch[1]):
            yield from zip(*batch[row_slice].to_pydict().values(), strict=True)


def _to_record_batches(
    wrappers: Iterator[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    rows = ({"host": host, "wrapper": wrapper.to_json()} for host, wrapper in wrappers)
    while batch_rows := list(islice(rows, _MAX_CACHED_HOSTS)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def _build_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Term]]:
    """Merge page wrappers per host in an LRU cache, yielding each on eviction or end of input."""
    partials: dict[str, Term] = {}
    for host, html, names in _iter_rows(batches):
        wrapper = build_page_wrapper(parse_blocks(html), _parse_name_set(names))
        partials[host] = (
            partials.pop(host).absorb(wrapper) if host in partials else wrapper
        )
        if len(partials) > _MAX_CACHED_HOSTS:
            lru_host = next(iter(partials))
            yield lru_host, partials.pop(lru_host)
    yield from partials.items()


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Term]]:
    for host, rows in groupby(_iter_rows(batches), itemgetter(0)):
        partials = (Term.from_json(wrapper_json) for _, wrapper_json in rows)
        wrapper = next(partials)
        for partial in partials:
            wrapper.absorb(partial)
        yield host, wrapper


@lru_cache(maxsize=_MAX_CACHED_HOSTS)
def _load_site_extractor(wrapper: str) -> SiteExtractor:
    return SiteExtractor(Term.from_json(wrapper))


def _extract_batch(pages: pa.Array, wrappers: pa.Array) -> tuple[list[str], list[int]]:
    texts = []
    for html, wrapper in zip(pages.to_pylist(), wrappers.to_pylist(), strict=True):
        page = parse_blocks(html)
        extractor = (
            _load_site_extractor(wrapper)
            if wrapper
            else SiteExtractor(Term.of_site(page))
        )
        texts.append("\n".join(extractor.read(page)))
    return texts, list(map(len, texts))
