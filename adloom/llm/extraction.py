"""Extract the main text of web pages by removing boilerplate repeated within each host.

The visible blocks of a host's pages are concatenated into one sequence of word and layout tokens.
A suffix array finds long substrings shared by distinct pages. Blocks covered by these substrings
are removed as the host's template, and the remaining blocks form the main text.

Hosts too large for one task are partitioned into groups, and substring counts are aggregated by
hash across the groups. The result matches that of a single suffix array over the whole host.

Repetition alone cannot detect a menu on a single-page host or an ad that changes on every page,
so semantic markup is also used where available. Elements marked as navigation, ads or comments
are removed, and article content counts as template only if it repeats on nearly all pages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adloom.llm.corpus import text_or_empty
from adloom.llm.html_blocks import Block, Zone, parse_blocks
from adloom.llm.suffix_array import compute_repeat_support
from adloom.llm.tasks import map_rows
from adloom.operators.joins import join_broadcast_or_salted
from adloom.sources.scratch import materialize_to_parquet

Page = tuple[Block, ...]
# Substring hash -> number of a host's distinct pages containing it. The None key holds the total.
SubstringCounts = Mapping[int | None, int]

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Duplicate rows within a batch of this size are parsed and shuffled only once.
_COMBINED_ROWS = 512
_BLOCK_COLUMNS = ("texts", "zones", "layouts", "links")
_DIGEST_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ExtractionSettings:
    """Thresholds for detecting a host's template blocks."""

    # Minimum repeat length in tokens, and the fraction of a block that repeats must cover.
    min_repeat_tokens: int = 6
    min_covered_share: float = 0.75
    # Minimum count and fraction of distinct pages with the repeat, outside and inside articles.
    min_pages: int = 2
    min_page_share: float = 0.1
    min_article_pages: int = 5
    min_article_page_share: float = 0.8
    # Outside articles, blocks above this link density are treated as navigation.
    max_link_share: float = 0.5
    # Target pages and bytes per group when partitioning large hosts. Does not affect results.
    group_pages: int = 100
    group_bytes: int = 4 * 2**20

    def template_pages(self, zone: int, n_pages: int) -> int:
        """Return the page count at which a repeated block in ``zone`` counts as template."""
        if zone == Zone.ARTICLE:
            return max(
                self.min_article_pages, math.ceil(self.min_article_page_share * n_pages)
            )
        return max(self.min_pages, math.ceil(self.min_page_share * n_pages))


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` (newline-separated blocks) for each row.

    ``n_blocks`` counts the page's visible blocks and ``n_repeated`` counts its template blocks.
    Null or empty ``html`` yields empty text, and malformed HTML is parsed as a browser would.
    Pages without a host are treated as one host. Duplicate rows are preserved in the output, but
    all copies of a page count once, so duplicates never cause an article to be flagged as template.
    """

    def parse_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        while row_counts := Counter(islice(rows, _COMBINED_ROWS)):
            for (*fields, html), copies in row_counts.items():
                columns = list(zip(*parse_blocks(html), strict=True)) or [()] * len(
                    Block._fields
                )
                yield *fields, copies, *columns

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, _, counts, group in _iter_groups(rows):
            # With host-level counts, pages are independent and can be processed in batches.
            while batch := list(islice(group, _COMBINED_ROWS if counts else None)):
                rows_by_page: dict[Page, list[tuple]] = {}
                for _, page_id, url, copies, *columns in batch:
                    page = tuple(map(Block, *columns))
                    rows_by_page.setdefault(page, []).append((page_id, url, copies))
                results = extract_host_texts(list(rows_by_page), settings, counts)
                for page, result in zip(rows_by_page, results, strict=True):
                    for page_id, url, copies in rows_by_page[page]:
                        yield from [(page_id, url, *result)] * copies

    id_ddl = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string"
    block_ddl = "texts array<string>, zones array<tinyint>, layouts array<bigint>, links array<int>"
    schema = f"host bigint, groups bigint, {id_ddl}, copies int, {block_ddl}"
    # Partition by content hash so duplicate pages land in the same group and are counted once.
    parsed_df = (
        map_rows(_with_host_group_count(pages, settings), parse_partition, schema)
        .withColumn("digest", F.xxhash64(*_BLOCK_COLUMNS))
        .withColumn("group", _group_key(F.pmod("digest", "groups")))
        .repartition("group")
    )
    rows = _build_group_rows(parsed_df, _count_host_substrings(parsed_df, settings))
    return map_rows(
        rows, extract_partition, f"{id_ddl}, text string, n_blocks int, n_repeated int"
    )


def extract_host_texts(
    pages: Sequence[Page],
    settings: ExtractionSettings,
    counts: SubstringCounts | None = None,
) -> Iterator[tuple[str, int, int]]:
    """Yield the main text, block count and template block count for each distinct page of a host.

    If ``pages`` is a subset of the host's pages, ``counts`` must hold its frequent substrings.
    """
    supports = iter(_compute_block_support(pages, settings, counts))
    n_pages = counts[None] if counts else len(pages)
    cutoffs = [settings.template_pages(zone, n_pages) for zone in Zone]
    for page in pages:
        blocks = list(zip(page, islice(supports, len(page)), strict=True))
        zone = max((block.zone for block in page), default=Zone.UNMARKED)
        candidates = [
            pair for pair in blocks if _is_content_candidate(pair[0], zone, settings)
        ]
        # A page with no unique content is a near-duplicate; keep its least repeated blocks.
        cutoff = max(
            cutoffs[zone], min((support for _, support in candidates), default=0) + 1
        )
        text = "\n".join(
            block.text for block, support in candidates if support < cutoff
        )
        yield text, len(page), sum(
            support >= cutoffs[block.zone] for block, support in blocks
        )


def _is_content_candidate(
    block: Block, best_zone: int, settings: ExtractionSettings
) -> bool:
    if block.zone != best_zone or block.zone == Zone.FURNITURE:
        return False
    is_link_dense = block.link_chars > settings.max_link_share * len(block.text)
    return block.zone == Zone.ARTICLE or not is_link_dense


def _compute_block_support(
    pages: Sequence[Page], settings: ExtractionSettings, counts: SubstringCounts | None
) -> list[int]:
    """Return, in block order, the highest page count at which repeats still cover each block."""
    tokens, page_ids, offsets = _tokenize_pages(pages)
    if counts:
        support = _lookup_support(tokens, page_ids, settings.min_repeat_tokens, counts)
    else:
        support = compute_repeat_support(
            tokens.indices.to_numpy(), page_ids, settings.min_repeat_tokens
        )
    lengths = np.diff(offsets)
    radix = support.max(initial=0) + 1
    sorted_support = (
        np.sort(np.repeat(np.arange(len(lengths)), lengths) * radix + support) % radix
    )
    max_uncovered = (lengths * (1 - settings.min_covered_share)).astype(np.int64)
    return sorted_support[
        offsets[:-1] + np.minimum(max_uncovered, lengths - 1)
    ].tolist()


def _tokenize_pages(
    pages: Sequence[Page],
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the word and layout tokens, each token's page index, and the block offsets."""
    tagged = [
        f"<{block.layout} {block.text} {block.layout}>"
        for page in pages
        for block in page
    ]
    tokens = pc.ascii_split_whitespace(pa.array(tagged, pa.large_string()))
    offsets = tokens.offsets.to_numpy()
    block_page_ids = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    return (
        tokens.values.dictionary_encode(),
        np.repeat(block_page_ids, np.diff(offsets)),
        offsets,
    )


def _hash_substrings(
    tokens: pa.DictionaryArray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and 64-bit hash of every ``length``-token substring within a page."""
    vocabulary = tokens.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)[
        tokens.indices.to_numpy()
    ]
    end_page_ids = page_ids[length - 1 :]
    starts = np.flatnonzero(page_ids[: len(end_page_ids)] == end_page_ids)
    digests = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        digests = digests * _DIGEST_FACTOR + hashes[starts + offset]
    return starts, digests.view(np.int64)


def _lookup_support(
    tokens: pa.DictionaryArray,
    page_ids: np.ndarray,
    length: int,
    counts: SubstringCounts,
) -> np.ndarray:
    """Like ``compute_repeat_support``, but from host counts. Rare, unlisted substrings get 1."""
    starts, digests = _hash_substrings(tokens, page_ids, length)
    indices = pc.index_in(digests, pa.array(list(counts), pa.int64()))
    page_counts = pa.array(list(counts.values())).take(indices).fill_null(1).to_numpy()
    support = np.ones(len(tokens), np.int64)
    for offset in range(length):
        support[starts + offset] = np.maximum(support[starts + offset], page_counts)
    return support


def _count_pages_per_substring(
    pages: Sequence[Page], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct substring hashes and the number of pages containing each."""
    tokens, page_ids, _ = _tokenize_pages(pages)
    starts, digests = _hash_substrings(tokens, page_ids, length)
    order = np.argsort(digests, kind="stable")
    digests = digests[order]
    page_ids = page_ids[starts[order]]
    is_first_in_page = np.ones(len(digests), bool)
    is_first_in_page[1:] = (digests[1:] != digests[:-1]) | (
        page_ids[1:] != page_ids[:-1]
    )
    return np.unique(digests[is_first_in_page], return_counts=True)


def _count_host_substrings(
    parsed_df: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Compute exact page counts of candidate template substrings for hosts with multiple groups.

    The first pass collects candidates that reach half the template page fraction within a group,
    and the second counts them across all groups. Groups below that fraction contribute under half
    the pages a template needs, so no template is missed and rare substrings are not shuffled.
    """
    min_candidate_share = (
        min(settings.min_page_share, settings.min_article_page_share) / 2
    )

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, n_groups, candidates, group in _iter_groups(rows):
            if n_groups == 1:
                continue
            columns_by_digest = {digest: columns for digest, _, _, _, *columns in group}
            pages = [
                tuple(map(Block, *columns)) for columns in columns_by_digest.values()
            ]
            digests, page_counts = _count_pages_per_substring(
                pages, settings.min_repeat_tokens
            )
            if candidates:
                mask = np.isin(
                    digests, [digest for digest in candidates if digest is not None]
                )
            else:
                mask = page_counts >= min_candidate_share * len(pages)
            yield host, n_groups, None, len(pages)
            for pair in zip(
                digests[mask].tolist(), page_counts[mask].tolist(), strict=True
            ):
                yield host, n_groups, *pair

    def aggregate_counts(candidates_df: DataFrame | None) -> DataFrame:
        schema = "host bigint, groups bigint, substring bigint, pages bigint"
        return (
            map_rows(
                _build_group_rows(parsed_df, candidates_df), count_partition, schema
            )
            .groupBy("host", "groups", "substring")
            .agg(
                F.sum("pages").alias("pages"),
                (F.count("substring") == 0).alias("is_total"),
            )
        )

    first_pass_df = aggregate_counts(None)
    totals_df = first_pass_df.filter("is_total").select(
        "host", F.col("pages").alias("total")
    )
    should_count = F.col("is_total") | (
        F.col("pages") >= min_candidate_share * F.col("total")
    )
    return aggregate_counts(first_pass_df.join(totals_df, "host").filter(should_count))


def _build_group_rows(parsed_df: DataFrame, counts_df: DataFrame | None) -> DataFrame:
    """Sort rows for ``_iter_groups``, attaching the host's counts to each group's first row."""
    position = F.row_number().over(Window.partitionBy("group").orderBy("digest"))
    rows = parsed_df.withColumn("position", position)
    if counts_df is None:
        rows = rows.withColumn("counts", F.lit(None).cast("array<array<bigint>>"))
    else:
        group_counts_df = (
            counts_df.groupBy("host", "groups")
            .agg(F.collect_list(F.array("substring", "pages")).alias("counts"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
            .select(_group_key(F.col("part")).alias("to"), "counts")
        )
        join_condition = (F.col("group") == F.col("to")) & (F.col("position") == 1)
        rows = rows.join(group_counts_df.hint("merge"), join_condition, "left")
    return rows.sortWithinPartitions("group", "position").select(
        "group",
        "host",
        "groups",
        "counts",
        "digest",
        "page_id",
        "url",
        "copies",
        *_BLOCK_COLUMNS,
    )


def _iter_groups(
    rows: Iterator[tuple],
) -> Iterator[tuple[int, int, SubstringCounts, Iterator[tuple]]]:
    """Yield ``(host, n_groups, counts, rows)`` per group. Rows start at the ``digest`` column."""
    for _, group in groupby(rows, itemgetter(0)):
        _, host, n_groups, counts, *first_row = next(group)
        yield host, n_groups, dict(counts or ()), chain(
            [first_row], (row[4:] for row in group)
        )


def _group_key(group_index: Column) -> Column:
    return F.xxhash64("host", group_index.cast("bigint"))


def _with_host_group_count(pages: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Add each page's hashed ``host`` and the number of ``groups`` that host is split into."""
    host = F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1).alias(
        "host"
    )
    rows = pages.select(
        host,
        "page_id",
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    page_ratio = F.count("*") / settings.group_pages
    byte_ratio = F.sum(F.octet_length("html")) / settings.group_bytes
    sizes_df = rows.groupBy("host").agg(
        F.ceil(F.greatest(page_ratio, byte_ratio)).alias("groups")
    )
    large_hosts_df = materialize_to_parquet(sizes_df.filter(F.col("groups") > 1))
    n_groups = F.coalesce("groups", F.lit(1)).alias("groups")
    return join_broadcast_or_salted(rows, large_hosts_df, ["host"], "left").select(
        F.xxhash64("host").alias("host"), n_groups, "page_id", "url", "html"
    )
