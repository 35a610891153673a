"""Extract the main text of web pages using per-host suffix arrays.

A host's pages are concatenated into one token stream: words, plus a token for each block's DOM path.
Occurrences of a long substring are adjacent in the stream's suffix array, so counting their distinct
pages identifies the site template. Blocks covered by such substrings are removed and unique text is kept.
Boilerplate that repetition cannot reveal, such as reader comments or the menu of a single-page host,
is then filtered using the markup.

Large hosts are partitioned into shards of bounded size, each with its own suffix array. Page counts are summed
by substring hash range and sent back to the shards, so every count is host-wide and the result does not
depend on the sharding. Most substrings occur in only one shard and need no aggregation. To skip them, the shards
first compare their occupied hash slots. Equal substrings map to the same slot, so no repeat is missed, and
different substrings that collide in a slot are still summed separately.
"""

import hashlib
import pickle
import zlib
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from boxtally.llm.arrays import counts_to_offsets, get_run_lengths, find_run_starts
from boxtally.llm.markup import ARTICLE, MAIN, PLAIN, Block, parse_blocks
from boxtally.llm.steps import (
    Batch,
    checkpoint,
    map_batches,
    map_cogroups,
    map_groups,
    sanitize_text,
    spread,
)
from boxtally.llm.suffix_arrays import build_token_stream
from boxtally.operators.frames import stack
from boxtally.operators.joins import lookup_join

HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
RESULT_SCHEMA = "page_id bigint, url string, text string, n_blocks int, n_repeated int, n_marked int"
SHARD_KEY = ["host", "shard"]
# A shard identifies a substring by its first stream position. A repeat's positions are consecutive and compress well.
COUNTS_SCHEMA = "host string, shard bigint, places binary, pages binary"
SLOTS_SCHEMA = "host string, shard bigint, slots binary"
# Each hash range holds roughly this many shards' worth of counts.
RANGE_SHARDS = 8
# Hash slots allocated to a host per shard. Higher occupancy means more collisions and more counts shuffled needlessly.
SHARD_SLOTS = 1 << 22
# Sentinel key and position for the count of non-empty pages, treated as a final substring present on all of them.
ANY_TEXT = -1


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for detecting a site's template.

    A block is boilerplate if half of it is covered by substrings of ``min_tokens`` that occur on two or more
    distinct pages: either on ``min_share`` of the host's pages or, like a rotating ad, on more pages than most
    of its own page's text. Articles quote and copy each other, so inside an article or ``<main>`` a block must
    occur on more pages than most of the prose there, and either be mostly links or use a different element or
    class. A repeated paragraph styled like the prose is treated as a quotation, unless it is outside
    ``<article>``, occurs on ``min_share`` of the pages, and is either at the start or end of the text or on
    ``sitewide_pages`` pages. Any block, even a headline or an explicit quotation, is removed if it occurs on
    ``sitewide_share`` of the pages and on at least ``sitewide_pages``, provided such blocks make up at most
    half of the article.
    ``shard_pages`` and ``shard_bytes`` roughly cap a shard's page count and HTML size; they only affect performance.
    """

    min_tokens: int = 8
    min_share: float = 0.3
    sitewide_share: float = 0.8
    sitewide_pages: int = 10
    shard_pages: int = 256
    shard_bytes: int = 8 << 20

    def fill_slots(self, shard: pa.Table) -> dict:
        """Return a shard's occupied hash slots, one row per ``range``. Single-shard hosts produce no rows."""
        num_shards = shard["shards"][0].as_py()
        pages = (
            list(map(_deserialize_blocks, _deduplicate_pages(shard)))
            if num_shards > 1
            else []
        )
        keys, _ = build_token_stream(pages, self.min_tokens).occurrences()
        slots = np.sort(keys % (num_shards * SHARD_SLOTS))
        slots = slots[find_run_starts(slots)]
        ranges, columns = _delta_encode_runs(
            slots // (RANGE_SHARDS * SHARD_SLOTS), slots=slots
        )
        return {
            **{name: pa.repeat(shard[name][0], len(ranges)) for name in SHARD_KEY},
            **columns,
            "range": ranges,
        }

    def tally(self, shard: pa.Table, overlaps: pa.Table) -> dict:
        """Count a shard's pages per substring in the ``slots`` shared with other shards, one row per hash ``range``.

        Pages whose ``digest`` is in ``overlaps`` are skipped because another shard counts them.
        """
        num_shards = shard["shards"][0].as_py()
        keys = positions = counts = np.zeros(0, np.int64)
        if num_shards > 1:
            serialized = _deduplicate_pages(shard)
            skipped = set(overlaps["digest"].to_pylist())
            pages = list(map(_deserialize_blocks, serialized))
            is_counted = np.array(
                [_hash_page(page) not in skipped for page in serialized]
            )
            stream = build_token_stream(pages, self.min_tokens)
            keys, positions = stream.occurrences()
            _, slots = _delta_decode_runs(overlaps["slots"].drop_null())
            is_shared = pc.is_in(
                keys % (num_shards * SHARD_SLOTS), pa.array(slots)
            ).to_numpy(zero_copy_only=False)
            keys, first_idx, key_ids = np.unique(
                keys[is_shared], return_index=True, return_inverse=True
            )
            pairs = np.sort(key_ids * len(pages) + stream.page_of[positions[is_shared]])
            key_ids, page_idx = np.divmod(pairs[find_run_starts(pairs)], len(pages))
            counts = np.bincount(key_ids[is_counted[page_idx]], minlength=len(keys))
            keys = np.append(keys, ANY_TEXT)
            positions = np.append(positions[is_shared][first_idx], ANY_TEXT)
            counts = np.append(counts, sum(map(bool, compress(pages, is_counted))))
        ranges = keys % -(-num_shards // RANGE_SHARDS)
        order = np.lexsort((positions, ranges))
        ranges, columns = _delta_encode_runs(
            ranges[order],
            keys=keys[order],
            places=positions[order],
            pages=counts[order],
        )
        return {
            **{name: pa.repeat(shard[name][0], len(ranges)) for name in SHARD_KEY},
            **columns,
            "range": ranges,
        }

    def extract(self, shard: pa.Table, host_counts: pa.Table) -> dict:
        """Extract the main text of each page in a shard. Substrings without a host count occur only in this shard."""
        page_to_idx = {page: idx for idx, page in enumerate(_deduplicate_pages(shard))}
        page_indices = [page_to_idx[page] for page in shard["blocks"].to_pylist()]
        pages = list(map(_deserialize_blocks, page_to_idx))
        stream = build_token_stream(pages, self.min_tokens)
        substrings = stream.substrings()

        counts = np.append(substrings.page_counts(), sum(map(bool, pages)))
        substring_ids = np.full(len(stream.tokens) + 1, ANY_TEXT)
        substring_ids[substrings.suffixes] = substrings.numbers
        counts[substring_ids[_delta_decode_runs(host_counts["places"])[1]]] = (
            _delta_decode_runs(host_counts["pages"])[1]
        )

        block_freqs = np.stack(stream.block_spreads(substrings.spreads(counts[:-1])))
        freqs_by_page = np.split(
            block_freqs, counts_to_offsets([len(page) for page in pages])[1:-1], axis=1
        )
        results = [
            self._main_text(page, *freqs, counts[-1])
            for page, freqs in zip(pages, freqs_by_page, strict=True)
        ]
        columns = zip(*(results[idx] for idx in page_indices), strict=True)
        extracted = dict(
            zip(
                ("text", "n_blocks", "n_repeated", "n_marked"),
                map(list, columns),
                strict=True,
            )
        )
        return {"page_id": shard["page_id"], "url": shard["url"], **extracted}

    def _main_text(
        self,
        blocks: list[Block],
        freqs: np.ndarray,
        full_freqs: np.ndarray,
        host_pages: int,
    ) -> tuple:
        """Remove template blocks, then blocks excluded by their markup. Return the text and the block counts."""
        common_threshold = max(2, self.min_share * host_pages)
        is_common = freqs >= common_threshold
        is_sitewide = full_freqs >= max(
            self.sitewide_pages, self.sitewide_share * host_pages
        )
        lengths = np.array([len(block.text) for block in blocks], int)
        content_freqs = np.repeat(freqs, lengths * ~is_common)
        is_repeated = freqs > (np.median(content_freqs) if len(content_freqs) else 1)
        in_article = np.array([block.zone in (MAIN, ARTICLE) for block in blocks], bool)
        if not in_article.any():
            in_article = _infer_article_blocks(
                blocks, is_repeated, is_common, is_sitewide
            )

        is_template = is_repeated & ~in_article
        article_blocks = list(compress(blocks, in_article))
        is_template[in_article] = self._inserts(
            article_blocks, freqs[in_article], full_freqs[in_article], common_threshold
        )
        remaining = in_article & ~is_template
        is_copy = 2 * lengths[remaining & is_sitewide].sum() > lengths[remaining].sum()
        is_template |= remaining & is_sitewide & ~is_copy
        is_marked = ~is_template & ~in_article
        text = "\n\n".join(
            block.text for block in compress(blocks, ~is_template & ~is_marked)
        )
        return text, len(blocks), int(is_template.sum()), int(is_marked.sum())

    def _inserts(
        self,
        blocks: list[Block],
        freqs: np.ndarray,
        full_freqs: np.ndarray,
        common_threshold: float,
    ) -> np.ndarray:
        """Return a mask of the template blocks embedded in an article."""
        if freqs.max(initial=0) < 2:
            return np.zeros(len(blocks), bool)
        texts, _, *fields = zip(*blocks, strict=True)
        zones, is_links, styles, is_cited = map(np.array, fields)
        styles = np.unique(styles, return_inverse=True)[1]
        lengths = np.array(list(map(len, texts)))
        prose_lengths = lengths * ~is_links * ~is_cited
        if not prose_lengths.any():
            prose_lengths = lengths * ~is_links if not is_links.all() else lengths
        # A repeat extending from an adjacent block can cover half of a short block, so require full coverage.
        is_short = (
            np.array([text.count(" ") + 1 < self.min_tokens for text in texts])
            & ~is_links
        )
        freqs = np.where(is_short, full_freqs, freqs)

        # Prose counts as duplicated only if it repeats overall, in its dominant style, and within <article>.
        weightings = (
            prose_lengths,
            prose_lengths * (styles == np.bincount(styles, prose_lengths).argmax()),
            prose_lengths * (zones == ARTICLE),
        )
        is_repeated = freqs > min(
            np.median(np.repeat(freqs, weights))
            for weights in weightings
            if weights.any()
        )
        unique_lengths = np.bincount(styles, prose_lengths * ~is_repeated)
        has_prose_style = (2 * unique_lengths > np.bincount(styles, prose_lengths))[
            styles
        ] | (styles == unique_lengths.argmax())

        first, last = np.flatnonzero(prose_lengths * ~is_repeated)[[0, -1]]
        is_boilerplate = (zones != ARTICLE) & (full_freqs >= common_threshold)
        is_boilerplate[first:last] &= full_freqs[first:last] >= self.sitewide_pages
        return is_repeated & (is_links | ~has_prose_style | is_boilerplate) & ~is_cited


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Extract the article from each page (``page_id``, ``url``, ``html``), joining its blocks with blank lines.

    Returns ``page_id``, ``url``, ``text``, the number of visible blocks, and how many of them were removed as
    repeats (``n_repeated``) or based on their markup (``n_marked``).

    Null or empty HTML yields empty text; malformed and very long HTML is parsed in full. Pages whose URL has no
    host are grouped as one host. Every input row produces an output row, even with a null id, and duplicate pages
    keep their text. Other columns are ignored, and empty input yields an empty result.
    """
    host = F.regexp_extract(F.lower(sanitize_text("url")), HOST_PATTERN, 1).alias(
        "host"
    )
    with_host = pages.select(
        F.col("page_id").cast("long"), "url", host, sanitize_text("html").alias("text")
    )
    page_cost = F.greatest(
        F.octet_length("text").cast("long") * config.shard_pages,
        F.lit(config.shard_bytes),
    )
    num_shards = F.ceil(
        F.sum(page_cost) / (config.shard_bytes * config.shard_pages)
    ).alias("shards")
    large_hosts = checkpoint(
        with_host.groupBy("host").agg(num_shards).filter("shards > 1")
    )

    parsed = map_batches(
        with_host,
        _parse_pages,
        "page_id bigint, url string, host string, blocks binary",
    )
    with_num_shards = parsed.join(large_hosts, "host", "left").fillna({"shards": 1})
    # All four consumers reuse this shuffle, so the HTML is parsed only once.
    sharded = spread(
        with_num_shards.withColumn(
            "shard", F.expr("pmod(xxhash64(page_id, url), shards)")
        ),
        SHARD_KEY,
    )
    occupied_slots = map_groups(
        sharded, SHARD_KEY, config.fill_slots, f"{SLOTS_SCHEMA}, range bigint"
    )
    overlaps = stack(
        [
            map_groups(
                occupied_slots, ["host", "range"], _find_shared_slots, SLOTS_SCHEMA
            ),
            _find_cross_shard_duplicates(sharded),
        ]
    )
    shard_counts = map_cogroups(
        sharded,
        overlaps,
        SHARD_KEY,
        config.tally,
        f"{COUNTS_SCHEMA}, keys binary, range bigint",
    )
    host_counts = map_groups(
        shard_counts, ["host", "range"], _sum_counts, COUNTS_SCHEMA
    )
    return map_cogroups(sharded, host_counts, SHARD_KEY, config.extract, RESULT_SCHEMA)


def _parse_pages(batch: Batch) -> dict:
    """Parse each page into its visible blocks and compress them to reduce shuffle size."""
    pages = (
        [tuple(block) for block in parse_blocks(html)]
        for html in batch["text"].to_pylist()
    )
    serialized = [zlib.compress(pickle.dumps(page)) for page in pages]
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "host": batch["host"],
        "blocks": serialized,
    }


def _deserialize_blocks(page: bytes) -> list[Block]:
    return [Block(*fields) for fields in pickle.loads(zlib.decompress(page))]


def _deduplicate_pages(shard: pa.Table) -> list[bytes]:
    """Drop duplicate pages so their content is not counted as repeated. Sort for a stable order across passes."""
    return sorted(set(shard["blocks"].to_pylist()))


def _hash_page(page: bytes) -> bytes:
    return hashlib.blake2b(page, digest_size=16).digest()


def _find_cross_shard_duplicates(sharded: DataFrame) -> DataFrame:
    """For each shard, return the ``digest`` of every page also found in an earlier shard of the same host."""

    def compute_digests(batch: Batch) -> dict:
        return {
            "host": batch["host"],
            "shard": batch["shard"],
            "digest": [*map(_hash_page, batch["blocks"].to_pylist())],
        }

    pages = map_batches(
        sharded, compute_digests, "host string, shard bigint, digest binary"
    ).distinct()
    first_shards = pages.groupBy("host", "digest").agg(
        F.min("shard").alias("first"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        pages, first_shards.filter("copies > 1"), ["host", "digest"]
    )
    return duplicates.filter("shard > first").select(*SHARD_KEY, "digest")


def _find_shared_slots(filled: pa.Table) -> dict:
    """Within one slot range, return each shard's slots that are also occupied by another shard."""
    row_idx, slots = _delta_decode_runs(filled["slots"])
    sorted_slots = np.sort(slots)
    duplicate_slots = pa.array(sorted_slots[1:][np.diff(sorted_slots) == 0])
    is_shared = pc.is_in(slots, duplicate_slots).to_numpy(zero_copy_only=False)
    shards, columns = _delta_encode_runs(
        filled["shard"].to_numpy()[row_idx[is_shared]], slots=slots[is_shared]
    )
    return {
        "host": pa.repeat(filled["host"][0], len(shards)),
        "shard": shards,
        **columns,
    }


def _sum_counts(counts: pa.Table) -> dict:
    """Sum the page counts in one hash range and return, per shard, the totals for its cross-shard substrings."""
    (row_idx, keys), (_, positions), (_, page_counts) = (
        _delta_decode_runs(counts[name]) for name in ("keys", "places", "pages")
    )
    order = np.argsort(keys)
    keys = keys[order]
    positions = positions[order]
    page_counts = page_counts[order]
    shards = counts["shard"].to_numpy()[row_idx[order]]
    starts = find_run_starts(keys)
    shards_per_key = get_run_lengths(starts, len(keys))
    is_shared = np.repeat(shards_per_key > 1, shards_per_key)
    totals = np.repeat(np.add.reduceat(page_counts, starts), shards_per_key)
    shared_idx = np.flatnonzero(is_shared)[
        np.lexsort((positions[is_shared], shards[is_shared]))
    ]
    shards, columns = _delta_encode_runs(
        shards[shared_idx], places=positions[shared_idx], pages=totals[shared_idx]
    )
    return {
        "host": pa.repeat(counts["host"][0], len(shards)),
        "shard": shards,
        **columns,
    }


def _delta_encode_runs(
    group_keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Return the key of each run of equal keys and, per column, each run's delta-encoded, compressed values."""

    def encode_run(run: np.ndarray) -> bytes:
        # Byte shuffle: grouping bytes by significance turns small deltas into long runs of zeros.
        byte_planes = (
            np.diff(run, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T
        )
        compressor = zlib.compressobj(strategy=zlib.Z_RLE)
        return compressor.compress(byte_planes.tobytes()) + compressor.flush()

    starts = find_run_starts(group_keys)
    return group_keys[starts], {
        name: [*map(encode_run, np.split(values, starts)[1:])]
        for name, values in columns.items()
    }


def _delta_decode_runs(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of delta-encoded runs into parallel arrays of source row indices and values."""
    byte_planes = (
        np.frombuffer(zlib.decompress(blob), np.uint8).reshape(8, -1)
        for blob in encoded.to_pylist()
    )
    runs = [np.cumsum(planes.T.copy().view("<i8")) for planes in byte_planes]
    return np.repeat(np.arange(len(runs)), list(map(len, runs))), np.concatenate(
        [np.zeros(0, np.int64), *runs]
    )


def _infer_article_blocks(
    blocks: list[Block],
    is_repeated: np.ndarray,
    is_common: np.ndarray,
    is_sitewide: np.ndarray,
) -> np.ndarray:
    """Infer the article mask for a page without article markup: plain blocks from the first to last unique prose.

    Repeated prose with the same DOM path, such as a quoted final paragraph, extends the span unless it is common.
    """
    is_plain = np.array([block.zone == PLAIN for block in blocks], bool)
    is_prose = is_plain & ~np.array([block.is_links for block in blocks], bool)
    unique_idx = np.flatnonzero(
        is_prose & ~is_repeated
        if (is_prose & ~is_repeated).any()
        else is_prose & ~is_sitewide
    )
    if not len(unique_idx):
        return np.zeros(len(blocks), bool)
    paths = np.array([block.path for block in blocks])
    body_idx = np.union1d(
        unique_idx,
        np.flatnonzero(is_prose & np.isin(paths, paths[unique_idx]) & ~is_common),
    )
    is_plain[: body_idx[0]] = is_plain[body_idx[-1] + 1 :] = False
    return is_plain
