"""Detect benchmark contamination in documents using MinHash containment search.

The Jaccard similarity of a short benchmark item and a long document is near 0 even if the document
quotes the item, so their signatures would not match. Instead, only the items are sketched, each by
its smallest shingle hashes. The fraction of a sketch found among a document's shingles estimates
the item's containment, regardless of document length (Koslicki and Zabeti, 2019).

Items are partitioned by size, and each partition uses the shortest sketch that meets the miss rate
for all its sizes. A document with enough sketch hits is a candidate, and is verified against the
item's full shingle set. Documents are scanned and never shuffled.

Words are lowercased runs of letters and digits, so whitespace, case and punctuation don't hide a
leak. Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import Columns, map_texts
from plumeline.llm.ragged import concat_ranges
from plumeline.llm.words import Words, distinct
from plumeline.operators.relational import broadcast_if_small, union_all
from plumeline.scratch import materialize
from plumeline.settings import ConfigurableLimit

# Approximate number of shingles per broadcast index shard. Each shard costs one document scan.
MAX_INDEX_SHINGLES = ConfigurableLimit(
    "spark.plumeline.llm.maxIndexShingles", 4_000_000
)

# Sketch hits required of a candidate, so that a single common phrase is not enough to qualify.
MIN_HITS = 2

LEAKS_SCHEMA = "doc_id long, item_id long, n_shared long, n_shingles long"

Index = dict[str, np.ndarray | pa.Array]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    containment: float = 0.5,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Find documents with at least the fraction `containment` of an item's `width`-word shingles.

    `items` has `item_id` and `text`. Returns one row per row of `docs` and distinct item found in
    it, with `doc_id`, `item_id`, `n_shared`, the item's `n_shingles`, and their ratio
    `containment`. Null ids are preserved. Items with fewer than `width` words never match, as they
    are too short to distinguish a leak from chance. There are no false positives, and a document
    at the threshold is missed with probability at most `miss_rate`.
    """
    if not 0 < containment <= 1:
        raise ValueError(
            f"the containment must be above 0 and at most 1, got {containment}"
        )
    spark = docs.sparkSession
    threshold = Fraction(containment).limit_denominator(1_000_000)
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    item_sets = map_texts(
        items, partial(_item_shingle_sets, width), "item_id long, shingles array<long>"
    )
    item_sets = materialize(item_sets)
    total_shingles = item_sets.agg(F.sum(F.size("shingles"))).first()[0] or 1
    num_shards = math.ceil(total_shingles / MAX_INDEX_SHINGLES.get(spark))

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    shard_leaks = []
    for shard in range(num_shards):
        shard_items = item_sets.filter(
            F.pmod(F.xxhash64("item_id", "shingles"), F.lit(num_shards)) == shard
        )
        index = spark.sparkContext.broadcast(
            _build_index(shard_items.toArrow(), threshold, miss_rate)
        )
        shard_leaks.append(
            materialize(
                map_texts(texts, partial(_search_index, index, width), LEAKS_SCHEMA)
            )
        )
        index.unpersist()
    return union_all(shard_leaks).withColumn(
        "containment", F.col("n_shared") / F.col("n_shingles")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.5
) -> DataFrame:
    """Drop the documents flagged by `find_leaks` and return the remaining rows unchanged.

    Rows with a null id are keyed by a hash of their text instead.
    """
    join_key = F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id")
    keyed_docs = docs.select(join_key, "text", F.struct("*").alias("row"))
    leaked_ids = find_leaks(keyed_docs, items, width, containment).select("doc_id")
    return keyed_docs.join(
        broadcast_if_small(leaked_ids, leaked_ids.count()), "doc_id", "anti"
    ).select("row.*")


def sketch_length(size: int, min_overlap: int, miss_rate: float) -> int:
    """Return the shortest sketch length that meets `miss_rate` if `min_overlap` of `size` hashes match."""
    for length in count(1):
        miss_combinations = sum(
            math.comb(min_overlap, hits) * math.comb(size - min_overlap, length - hits)
            for hits in range(min(MIN_HITS, min_overlap, length + 1))
        )
        if miss_combinations / math.comb(size, length) <= miss_rate:
            return length


def _normalised_words(texts: pa.Array) -> Words:
    def normalise(words: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", " ")

    return Words.of(texts).rewritten(normalise)


def _item_shingle_sets(width: int, items: pa.RecordBatch) -> Columns:
    words = _normalised_words(items["text"])
    shingle_sets = words.shingle_sets(width)
    eligible_rows = np.flatnonzero(words.counts >= width)
    return {
        "item_id": items["item_id"].take(eligible_rows),
        "shingles": [shingle_sets[row].view(np.int64) for row in eligible_rows],
    }


def _build_index(items: pa.Table, threshold: Fraction, miss_rate: float) -> Index:
    """Build an inverted index from sketch hashes to items, along with the full shingle sets."""
    item_sets = items["shingles"].combine_chunks()
    shingles = item_sets.flatten().to_numpy().view(np.uint64)
    sizes = item_sets.value_lengths().to_numpy()
    sizes = sizes.astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)

    partitions = np.ceil(np.log2(sizes))
    sketch_lengths = sizes.copy()
    for partition in np.unique(partitions):
        in_partition = partitions == partition
        size_overlap_pairs = set(
            zip(sizes[in_partition].tolist(), min_overlaps[in_partition].tolist())
        )
        required_length = max(
            sketch_length(*pair, miss_rate) for pair in size_overlap_pairs
        )
        sketch_lengths[in_partition] = np.minimum(sizes[in_partition], required_length)

    sketches = shingles[concat_ranges(starts, sketch_lengths)]
    order = np.argsort(sketches)
    # This single-hash Bloom filter rejects most document shingles before the binary search.
    bloom_filter = np.zeros(1 << (8 * len(sketches)).bit_length(), bool)
    bloom_filter[sketches & np.uint64(len(bloom_filter) - 1)] = True
    return {
        "item_id": items["item_id"].combine_chunks(),
        "shingles": shingles,
        "starts": starts,
        "sizes": sizes,
        "needed": min_overlaps,
        "screen": bloom_filter,
        "hashes": sketches[order],
        "items": np.repeat(np.arange(len(sizes), dtype=np.int32), sketch_lengths)[
            order
        ],
    }


def _search_index(shared: Broadcast, width: int, docs: pa.RecordBatch) -> Columns:
    index = shared.value
    shingles, offsets = _normalised_words(docs["text"]).shingles(width)
    leaks = []
    for row, pairs in groupby(
        _candidate_pairs(index, shingles, offsets), itemgetter(0)
    ):
        doc_hashes = np.sort(shingles[offsets[row] : offsets[row + 1]])
        for _, item in pairs:
            item_hashes = index["shingles"][index["starts"][item] :][
                : index["sizes"][item]
            ]
            overlap = (
                doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
                == item_hashes
            ).sum()
            if overlap >= index["needed"][item]:
                leaks.append((row, item, overlap))
    rows, items, overlap = np.array(leaks, np.int64).reshape(-1, 3).T
    return {
        "doc_id": docs["doc_id"].take(rows),
        "item_id": index["item_id"].take(items),
        "n_shared": overlap,
        "n_shingles": index["sizes"][items],
    }


def _candidate_pairs(
    index: Index, shingles: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple]:
    """Yield the (document row, item index) pairs with enough sketch hits, ordered by row."""
    positions = np.flatnonzero(
        index["screen"][shingles & np.uint64(len(index["screen"]) - 1)]
    )
    starts = np.searchsorted(index["hashes"], shingles[positions])
    is_hit = np.searchsorted(index["hashes"], shingles[positions], "right") > starts
    rows = np.searchsorted(offsets, positions[is_hit], "right") - 1
    rows, starts = np.divmod(distinct(rows << 32 | starts[is_hit]), 1 << 32)
    lengths = (
        np.searchsorted(index["hashes"], index["hashes"][starts], "right") - starts
    )
    for row in distinct(rows):
        row_slice = slice(*np.searchsorted(rows, [row, row + 1]))
        postings = index["items"][concat_ranges(starts[row_slice], lengths[row_slice])]
        items, hits = np.unique(postings, return_counts=True)
        for item in items[hits >= np.minimum(index["needed"][items], MIN_HITS)]:
            yield row, item
