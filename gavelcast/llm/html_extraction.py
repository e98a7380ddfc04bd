"""Main-text extraction from web pages, using a wrapper (page template) induced from all pages of each host."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    xxhash64,
)

from gavelcast.llm.page_patterns import find_article_blocks, parse_page_pattern
from gavelcast.llm.tasks import map_rows
from gavelcast.llm.wrappers import Term, generalise, match_wrapper
from gavelcast.sources.workspace import materialize_lookup

# Number of buckets per host at each level of the tree aggregation that aligns page patterns.
PARTS = (1024, 32, 1)

# Batch size for pre-aggregating pages with the same structure before the shuffle.
PAGES_AT_ONCE = 2048

# Wrappers of up to CARRIED_CHARS characters are joined to every page of their host. Longer ones are sent once
# per salted group of about GROUP_PAGES pages. Neither setting affects the result.
CARRIED_CHARS, GROUP_PAGES = 64 * 1024, 2048

ARTICLES = "page_id long, url string, text string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Materialize one row per ``host`` in ``url``, with the JSON ``wrapper`` induced from its pages' ``html``.

    Pages with the same structure are combined map-side. All of a host's distinct patterns are then aligned by
    tree aggregation, with no limit on wrapper size. The alignment order depends only on page structure, so the
    result is deterministic.
    """
    schema = "host string, part long, wrapper string"
    wrappers = map_rows(pages.select(_url_host(), "html"), _count_page_patterns, schema)
    for n_buckets in PARTS:
        bucketed = wrappers.select(
            "host", pmod("part", lit(n_buckets)).alias("next"), "part", "wrapper"
        )
        sorted_patterns = bucketed.repartition("host", "next").sortWithinPartitions(
            "host", "next", "part"
        )
        wrappers = map_rows(sorted_patterns, _align_patterns, schema)
    return materialize_lookup(wrappers.drop("part"), "wrappers")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` for each page, inferring ``wrappers`` if none are given.

    Each page is parsed with its host's wrapper. The article is the smallest region that contains most of the
    host's variable text. Slots that are constant across the host, mostly links, or marked as menus, adverts, forms
    or comments are excluded. Blocks are decoded, trimmed and separated by a blank line.

    Null or empty HTML yields empty text, and pages are never truncated. Pages without a parseable URL are grouped
    under an empty host name. If a host has no wrapper, each page uses its own pattern. There is one output row per
    input row, including duplicates and null ids. Other columns are ignored, and empty input yields empty output.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    pages = pages.select(col("page_id").cast("long"), "url", "html", _url_host())
    is_large = length("wrapper") > CARRIED_CHARS
    joined = pages.join(wrappers.where(~is_large), "host", "left")
    large_wrappers = wrappers.where(is_large)
    if large_wrappers.isEmpty():
        return map_rows(joined.drop("host"), _extract_pages, ARTICLES)

    n_groups = ceil(count("*") / GROUP_PAGES).alias("n_groups")
    hosts = materialize_lookup(
        pages.groupBy("host").agg(n_groups).join(large_wrappers, "host", "left_semi"),
        "hosts",
    )
    unsalted = map_rows(
        joined.join(hosts, "host", "left_anti").drop("host"), _extract_pages, ARTICLES
    )
    return unsalted.union(
        map_rows(
            _salt_pages_by_host(pages, large_wrappers, hosts),
            _extract_salted_groups,
            ARTICLES,
        )
    )


def _salt_pages_by_host(
    pages: DataFrame, wrappers: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Salt the pages of ``hosts`` into ``n_groups`` groups per host, with a wrapper row sorted first in each group."""
    salt = pmod(xxhash64("page_id", "url", "html"), "n_groups")
    salted_pages = pages.join(hosts, "host").withColumn("group", salt)
    headers = wrappers.join(hosts, "host").withColumn(
        "group", explode(sequence(lit(0), col("n_groups") - 1))
    )
    rows = salted_pages.unionByName(headers, allowMissingColumns=True).repartition(
        "host", "group"
    )
    return rows.sortWithinPartitions("host", "group", isnull("wrapper")).select(
        "page_id", "url", "html", "wrapper"
    )


def _url_host() -> Column:
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return coalesce(lower(host), lit("")).alias("host")


def _count_page_patterns(pages: Iterator[tuple]) -> Iterator[tuple]:
    while True:
        patterns: dict[tuple[str, int], Term] = {}
        for host, html in islice(pages, PAGES_AT_ONCE):
            pattern, _ = parse_page_pattern(html or "")
            structure = []
            for term in pattern.walk():
                term.blocks.clear()
                structure += term.label, str(len(term.children))
            existing = patterns.setdefault(
                (host, crc32(" ".join(structure).encode())), pattern
            )
            if existing is not pattern:
                generalise(existing, pattern)
        if not patterns:
            return
        yield from (
            (host, structure_hash, pattern.to_json())
            for (host, structure_hash), pattern in patterns.items()
        )


def _align_patterns(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (host, bucket), bucket_rows in groupby(rows, itemgetter(0, 1)):
        patterns = (
            _merge_pattern_counts(pattern_rows)
            for _, pattern_rows in groupby(bucket_rows, itemgetter(2))
        )
        wrapper = next(patterns)
        for pattern in patterns:
            generalise(wrapper, pattern)
        yield host, bucket, wrapper.to_json()


def _merge_pattern_counts(rows: Iterator[tuple]) -> Term:
    patterns = (Term.from_json(row[-1]) for row in rows)
    merged = next(patterns)
    for pattern in patterns:
        generalise(merged, pattern)
    return merged


def _extract_pages(pages: Iterator[tuple]) -> Iterator[tuple]:
    parse_wrapper = lru_cache(maxsize=128)(Term.from_json)
    for page_id, url, html, wrapper_json in pages:
        yield page_id, url, _extract_article(
            html, parse_wrapper(wrapper_json) if wrapper_json else None
        )


def _extract_salted_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
    current_wrapper = None
    for page_id, url, html, wrapper_json in rows:
        if wrapper_json:
            current_wrapper = Term.from_json(wrapper_json)
        else:
            yield page_id, url, _extract_article(html, current_wrapper)


def _extract_article(html: str | None, wrapper: Term | None) -> str:
    pattern, blocks = parse_page_pattern(html or "")
    if wrapper:
        match_wrapper(pattern, wrapper)
    return "\n\n".join(blocks[index] for index in find_article_blocks(pattern))
