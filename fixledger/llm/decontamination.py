"""Benchmark contamination detection, using built-in Spark functions only.

Texts are tokenized into lowercase alphanumeric words, then into shingles (word n-grams). A *window* is a contiguous
slice of a document's shingles with the same length as some benchmark item, or the whole document if that is shorter.

1. Compute a 64-bit SimHash per window. A window is pruned only if it shares too few shingles with the union of all
   items of its size, or no more than an adjacent window does. Neither rule affects the result.
2. Generate candidate pairs with multi-index hashing (Norouzi, Punjani and Fleet, 2012). Each window is paired with
   every item of its size within the Hamming radius: such fingerprints are nearly equal in at least one bit block.
3. Verify candidates with the exact weighted Jaccard similarity, weighting each shingle by its frequency.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    arrays_overlap,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collate,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fixledger.errors import InputError
from fixledger.functions.expressions import (
    ColumnOrName,
    as_column,
    collection_literal,
    let,
    make_struct,
)
from fixledger.llm.frames import (
    with_lookup_fields,
    bloom_filter,
    digest,
    unused_column_name,
    split_by_keys,
    stage,
)
from fixledger.operators.keys import join_lookup

# Lookup tables with at most this many hashes are broadcast; larger ones are shuffled.
BROADCAST_VALUES = 1_000_000
_SHAPE_COLUMNS = ["width", "size"]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Similarity settings for matching a window to a benchmark item, independent of item length.

    At similarity 0.8 the fingerprints differ in about 10 bits, and in more than 23 for about 1 in 100,000 pairs.
    A lower threshold needs a larger Hamming radius. ``blocks`` does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 23
    blocks: int = 6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.radius < 0
            or not 1 <= self.blocks <= 64
        ):
            raise InputError(f"{self} is out of range")

    def block_bits(self) -> list[list[int]]:
        """Return the single-bit masks of each fingerprint block, as signed 64-bit values."""
        bits = [1 << pos for pos in range(63)] + [-(1 << 63)]
        return [bits[block :: self.blocks] for block in range(self.blocks)]


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the number of matched items (``n_items``), and the best match.

    The best match consists of ``item_id``, ``similarity`` and ``first_word`` (the 0-based word offset of the first
    shared shingle), all null for a clean document. Ties are broken by smallest item id, then earliest word. The result
    depends only on the text, which is never truncated, so ids may be null or duplicated. Null and empty texts are
    clean, as is every text if the benchmark is empty.
    """
    best_match = F.min(
        make_struct(loss=-col("similarity"), item_id="item_id", first_word="first_word")
    )
    leaks = (
        find_leaks(docs, benchmark, text, search)
        .groupBy("key")
        .agg(F.count("*").alias("n"), best_match.alias("best"))
    )

    def build_result_fields(match: Column) -> Column:
        return make_struct(
            contaminated=match.isNotNull(),
            n_items=coalesce(match["n"], lit(0)),
            item_id=match["best"]["item_id"],
            similarity=-match["best"]["loss"],
            first_word=match["best"]["first_word"],
        )

    return with_lookup_fields(docs, digest(text), leaks, build_result_fields)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
    cuts: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` considers clean, unchanged.

    ``cuts`` maps each ``text`` shortened by an earlier step to its ``uncut`` original. A shortened text is also dropped
    if it still shares a shingle with an item found in its original, since too little may remain to match directly.
    """
    texts = docs.select(col(text).alias("text"))
    texts = texts if cuts is None else texts.union(cuts.select("uncut"))
    leaks = stage(find_leaks(texts, benchmark, "text", search), "leaks")
    leak_keys = leaks.select("key")
    if cuts is not None:
        original_leaks = split_by_keys(cuts, "key", digest("uncut"), leak_keys)[0].join(
            leaks, "key"
        )
        items = benchmark.selectExpr("item_id AS item", "text AS item_text").distinct()
        doc_hashes, item_hashes = (
            _text_shingle_hashes(column, search.shingle_words)
            for column in ("text", "item_text")
        )
        partial_leaks = join_lookup(
            original_leaks, items, {"item": "item_id"}, "inner"
        ).filter(arrays_overlap(doc_hashes, item_hashes))
        leak_keys = stage(
            leak_keys.union(partial_leaks.select(digest("text"))), "leaks"
        )
    key_col = unused_column_name(docs, "_key")
    candidates, clean_docs = split_by_keys(docs, key_col, digest(text), leak_keys)
    return clean_docs.unionByName(
        candidates.join(leak_keys.toDF(key_col), key_col, "left_anti")
    ).drop(key_col)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the best-matching window per distinct text (``key`` is its digest) and matched ``item_id``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than a shingle is treated as a
    single shingle, an item without words never matches, and duplicate items count once.
    """
    items = stage(_shingle_benchmark_items(benchmark, search), "benchmark")
    n_items, n_shingles, widths = items.agg(
        F.count("*"), F.sum("size"), collect_set("width")
    ).first()
    texts = docs.select(col(text).alias("text"))
    widths = sorted(widths) or [search.shingle_words]
    windows = stage(
        _candidate_windows(texts, items, n_shingles, widths, search.threshold),
        "windows",
    )

    # Deduplicate windows so that a repeated passage is fingerprinted, looked up and compared only once.
    unique_windows = windows.select("window", *_SHAPE_COLUMNS, "shingles").distinct()
    unique_windows = stage(
        unique_windows.withColumn("fingerprint", simhash("shingles")), "fingerprints"
    )
    index = _broadcast_if_small(
        _build_hamming_index(items, search), n_items * search.blocks
    )
    pairs = _match_within_radius(unique_windows, index, search).join(
        unique_windows, "window"
    )
    pairs = pairs.join(
        _broadcast_if_small(
            items.select("item", "item_id", "item_shingles", "repeats"), n_shingles
        ),
        "item",
    )
    first_shared_pos = (
        array_position("shingles", get(array_intersect("shingles", "item_shingles"), 0))
        - 1
    )
    matches = pairs.select(
        "window",
        "item_id",
        _weighted_jaccard().alias("similarity"),
        first_shared_pos.alias("offset"),
    )

    leaks = join_lookup(
        windows,
        matches.filter(col("similarity") >= search.threshold),
        ["window"],
        "inner",
    )
    first_word = (col("start") + col("offset")).cast("int")
    return leaks.groupBy("key", "item_id").agg(
        F.max("similarity").alias("similarity"),
        min_by(first_word, struct(-col("similarity"), first_word)).alias("first_word"),
    )


def simhash(shingles: ColumnOrName) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in more than half of the shingle hashes.

    Each pass over the hashes counts two bit positions, using two 32-bit counters packed into one long.
    """
    lanes, zero = (0, 32), lit(0).cast("long")

    def to_majority_bits(packed_counts: Column) -> Column:
        counts = {
            lane: shiftright(packed_counts, lane).bitwiseAND(0xFFFFFFFF)
            for lane in lanes
        }
        return sum(
            shiftleft((2 * count > size(shingles)).cast("long"), lane)
            for lane, count in counts.items()
        )

    def add_bits(fingerprint: Column, bit: Column) -> Column:
        def update_counts(acc: Column, shingle: Column) -> Column:
            return acc + call_function("shiftright", shingle, bit).bitwiseAND(
                sum(1 << lane for lane in lanes)
            )

        return shiftleft(fingerprint, 1).bitwiseOR(
            aggregate(shingles, zero, update_counts, to_majority_bits)
        )

    return aggregate(sequence(lit(31), lit(0)), zero, add_bits)


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens, independent of the JVM locale."""
    lowercased = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def shingle_hashes(words: ColumnOrName, width: int) -> Column:
    """Hash each shingle of ``width`` consecutive words, or return null if there are too few words."""
    words = as_column(words)
    starts = sequence(lit(0), size(words) - width)
    hashes = transform(
        starts,
        lambda start: xxhash64(*(words[start + offset] for offset in range(width))),
    )
    return when(size(words) >= width, hashes)


def _text_shingle_hashes(text: str, width: int) -> Column:
    return let(tokenize_words(text), lambda words: shingle_hashes(words, width))


def _broadcast_if_small(df: DataFrame, n_values: int | None) -> DataFrame:
    return broadcast(df) if (n_values or 0) <= BROADCAST_VALUES else df


def _shingle_benchmark_items(
    benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Compute each item's shingles, their ``width`` in words, their count (``size``), and duplicate frequencies."""

    def count_duplicates(sorted_shingles: Column) -> Column:
        duplicates = array_distinct(
            F.filter(
                sorted_shingles,
                lambda shingle, i: shingle == get(sorted_shingles, i - 1),
            )
        )
        return transform(
            duplicates,
            lambda shingle: make_struct(
                shingle=shingle, weight=_count_occurrences(sorted_shingles, shingle)
            ),
        )

    tokenized = (
        benchmark.select("item_id", tokenize_words("text").alias("words"))
        .filter(size("words") > 0)
        .distinct()
    )
    widest_shingles = coalesce(
        *(
            shingle_hashes("words", width)
            for width in range(search.shingle_words, 0, -1)
        )
    )
    return tokenized.withColumn("item_shingles", widest_shingles).select(
        digest("item_id", array_join("words", " ")).alias("item"),
        "item_id",
        "item_shingles",
        least(size("words"), lit(search.shingle_words)).alias("width"),
        size("item_shingles").alias("size"),
        let(sort_array("item_shingles"), count_duplicates).alias("repeats"),
        simhash("item_shingles").alias("item_fingerprint"),
    )


def _candidate_windows(
    texts: DataFrame,
    items: DataFrame,
    n_shingles: int,
    widths: list[int],
    threshold: float,
) -> DataFrame:
    """Return the ``start``, ``shingles`` and content digest (``window``) of each window that may be a best match.

    Shingles are prefiltered with a Bloom filter before the join, so the full corpus is not shuffled even when the
    benchmark is too large to broadcast.
    """
    item_shingles = stage(
        items.select(
            *_SHAPE_COLUMNS, explode("item_shingles").alias("shingle")
        ).distinct(),
        "known-shingles",
    )
    might_contain = bloom_filter(item_shingles.select("shingle"))

    def get_candidate_shingles(width: int) -> DataFrame:
        df = texts.select(
            digest("text").alias("key"),
            _text_shingle_hashes("text", width).alias("all"),
        )
        # posexplode_outer stops the optimizer from recomputing the shingles just to check that the array is non-empty.
        exploded = posexplode_outer("all").alias("at", "shingle")
        df = df.withColumn("total", size("all")).select(
            "key", "total", lit(width).alias("width"), exploded
        )
        return df.filter(might_contain(col("shingle")))

    hits = reduce(DataFrame.union, map(get_candidate_shingles, widths)).join(
        _broadcast_if_small(item_shingles, n_shingles), ["width", "shingle"]
    )
    grouped_hits = hits.groupBy("key", "total", *_SHAPE_COLUMNS).agg(
        sort_array(collect_set("at")).alias("hits")
    )
    starts = grouped_hits.select(
        "key",
        *_SHAPE_COLUMNS,
        explode_outer(_candidate_starts(threshold)).alias("start"),
    ).dropna()
    spans = stage(
        starts.groupBy("key", "width").agg(
            collect_list(struct("size", "start")).alias("spans")
        ),
        "spans",
    )

    candidates = (
        split_by_keys(texts, "key", digest("text"), spans.select("key"))[0]
        .distinct()
        .join(spans, "key")
    )
    doc_shingles = coalesce(
        *(
            when(col("width") == width, _text_shingle_hashes("text", width))
            for width in widths
        )
    )
    windows = candidates.withColumn("all", doc_shingles).select(
        "key", "width", "all", inline("spans")
    )
    windows = windows.withColumn("shingles", expr("slice(all, start + 1, size)")).drop(
        "all"
    )
    return windows.withColumn("window", digest(*_SHAPE_COLUMNS, "shingles"))


def _candidate_starts(threshold: float) -> Column:
    """Return the start offsets of windows with enough hits to match an item of ``size`` shingles.

    ``hits`` holds the sorted match positions in a text of ``total`` shingles. Only windows that start at a hit need
    checking. If the previous shingle is also a hit, its window is at least as good unless this one also ends at a hit.
    """
    hits = col("hits")
    length = least("size", "total")
    # Multisets of n and k shingles with m in common have Jaccard similarity m / (n + k - m).
    min_hits = greatest(
        ceil((length + col("size")) * (threshold / (1 + threshold)) - 1e-9).cast("int"),
        lit(1),
    )

    def has_min_hits(hit: Column, index: Column) -> Column:
        return get(hits, index + min_hits - 1) < hit + length

    after_gap = F.filter(
        hits,
        lambda hit, index: has_min_hits(hit, index)
        & ~get(hits, index - 1).eqNullSafe(hit - 1),
    )
    ending_at_hit = array_intersect(
        F.filter(hits, has_min_hits), transform(hits, lambda hit: hit - length + 1)
    )
    starts = transform(
        concat(after_gap, ending_at_hit),
        lambda start: least(start, col("total") - length),
    )
    return array_distinct(starts)


def _build_hamming_index(items: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Index each item by the masked ``value`` of each block of its fingerprint."""
    entries = items.select(
        *_SHAPE_COLUMNS,
        "item",
        "item_fingerprint",
        explode(_block_masks(search)).alias("mask"),
    )
    return entries.withColumn("value", expr("item_fingerprint & mask"))


def _match_within_radius(
    windows: DataFrame, index: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return each (``window``, ``item``) pair within the Hamming radius once, from its first matching block."""
    max_flips = search.radius // search.blocks
    probes = [
        {"mask": sum(bits), "flips": sum(flipped)}
        for bits in search.block_bits()
        for n_flips in range(max_flips + 1)
        for flipped in combinations(bits, n_flips)
    ]
    probe = inline(collection_literal(probes, "array<struct<mask:long,flips:long>>"))
    window_probes = windows.select("window", *_SHAPE_COLUMNS, "fingerprint", probe)
    pairs = window_probes.withColumn(
        "value", expr("(fingerprint & mask) ^ flips")
    ).join(index, [*_SHAPE_COLUMNS, "mask", "value"])
    diff_bits = expr("fingerprint ^ item_fingerprint")
    matching_masks = F.filter(
        _block_masks(search),
        lambda mask: bit_count(diff_bits.bitwiseAND(mask)) <= max_flips,
    )
    matches = pairs.filter(
        (bit_count(diff_bits) <= search.radius)
        & (get(matching_masks, 0) == col("mask"))
    )
    return matches.select("window", "item")


def _block_masks(search: LeakSearchConfig) -> Column:
    return collection_literal(
        [sum(bits) for bits in search.block_bits()], "array<long>"
    )


def _weighted_jaccard() -> Column:
    """Compute the weighted Jaccard similarity of a window and an item: sum(min weights) / sum(max weights)."""

    def add_duplicate_overlap(acc: Column, duplicate: Column) -> Column:
        min_weight = least(
            duplicate["weight"],
            _count_occurrences(col("shingles"), duplicate["shingle"]),
        )
        return acc + greatest(min_weight - 1, lit(0))

    overlap = aggregate(
        "repeats",
        size(array_intersect("shingles", "item_shingles")),
        add_duplicate_overlap,
    )
    return let(
        overlap, lambda n_shared: n_shared / (size("shingles") + col("size") - n_shared)
    )


def _count_occurrences(shingles: Column, shingle: Column) -> Column:
    return size(shingles) - size(array_remove(shingles, shingle))
