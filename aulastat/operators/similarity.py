"""Set similarity self-join using MinHash LSH with exact verification of candidate pairs."""

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.operators.sizes import with_join_hint, repartition_by_row_count
from aulastat.operators.skew import skew_aware_join
from aulastat.session import shuffle_partitions
from aulastat.sinks import materialize

# Each extra hash per band reduces random collisions by about this factor, but requires more bands
# for the same miss rate. Hashes per band grow with the number of sets, up to a cap: each band
# shuffles one row per set, whereas a collision costs only a bitmap comparison within a task.
CHANCE_FACTOR = 5
HASHES_PER_BAND = range(5, 7)
# False negative rate for pairs exactly at the threshold; it is far lower for more similar pairs.
MISS_RATE = 0.02
# Larger buckets and groups of identical sets are split into tiles of about this size, one per task.
TILE_SIZE = 500
_SAMPLES_PER_TILE = 10
_BITMAP_COLUMNS = ("low_bits", "high_bits")


def find_similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return id pairs `a` < `b` whose `items` have a Jaccard `similarity` of at least `threshold`.

    `sets` has an `id` and a sorted, non-empty array `items`; `shared` is the intersection size.
    There are no false positives and the metrics are exact. Identical sets are deduplicated before
    comparison, with their lowest id (`shape`) as the representative.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    sets = materialize(sets.withColumn("digest", F.sha2(F.to_json("items"), 256)))
    unique_sets = materialize(
        sets.groupBy("digest", "items").agg(
            F.min("id").alias("shape"), F.count("*").alias("ids")
        )
    )
    self_pairs = (
        unique_sets.where(F.col("ids") > 1)
        .select("shape", "shape")
        .toDF("shape_a", "shape_b")
    )
    pairs = candidates = materialize(
        _candidate_pairs(unique_sets, threshold).unionByName(self_pairs)
    )
    lookup_df = unique_sets.select("shape", "items", "ids")
    for side in "ab":
        side_lookup_df = lookup_df.toDF(
            *(f"{name}_{side}" for name in lookup_df.columns)
        )
        pairs = skew_aware_join(
            pairs, side_lookup_df, f"shape_{side}", sample=candidates
        )
    pairs = pairs.withColumn(
        "shared", F.size(F.array_intersect("items_a", "items_b")).cast("long")
    )
    union_size = F.size("items_a") + F.size("items_b") - F.col("shared")
    pairs = pairs.withColumn("similarity", F.col("shared") / union_size)
    pairs = materialize(
        pairs.where(F.col("similarity") >= threshold).drop("items_a", "items_b")
    )
    # For a set without duplicates, `shape` is its only id, so most pairs need no expansion.
    is_singleton_pair = (F.col("ids_a") == 1) & (F.col("ids_b") == 1)
    singleton_pairs = pairs.where(is_singleton_pair).select(
        "shape_a", "shape_b", "shared", "similarity"
    )
    members = skew_aware_join(sets.drop("items"), unique_sets.drop("items"), "digest")
    return _expand_to_member_pairs(pairs.where(~is_singleton_pair), members).union(
        singleton_pairs
    )


def _candidate_pairs(unique_sets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of distinct sets that share an LSH bucket and pass the bitmap filter."""
    set_count = unique_sets.count()
    hashes_per_band, bands = _choose_lsh_parameters(set_count, threshold)
    skewed_buckets = _find_skewed_buckets(unique_sets, hashes_per_band, bands)
    entries = _band_entries(unique_sets, hashes_per_band, bands).join(
        skewed_buckets, "bucket", "left"
    )
    # Each pair of tiles in a bucket gets its own join key, `cell`. Most buckets have only one.
    tile_pair = F.least("own", "tile"), F.greatest("own", "tile")
    cells = (
        entries.fillna(1, "tiles")
        .withColumn("own", _assign_tile("shape", F.col("tiles")))
        .select("*", _explode_tiles("tiles"))
        .select(
            F.xxhash64("bucket", *tile_pair).alias("cell"),
            F.signum(F.col("own") - F.col("tile")).cast("int").alias("side"),
            *("shape", "size", *_BITMAP_COLUMNS),
        )
    )
    # Both sides of the self-join reuse this shuffle.
    cells = repartition_by_row_count(cells, set_count * bands, "cell")
    # Bitmap Hamming distance and size difference are both lower bounds on the symmetric difference.
    min_difference = F.greatest(
        sum(
            F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")))
            for name in _BITMAP_COLUMNS
        ),
        F.abs(F.col("a.size") - F.col("b.size")),
    )
    allowed_difference = (F.col("a.size") + F.col("b.size")) * (
        (1 - threshold) / (1 + threshold)
    )
    return (
        cells.alias("a")
        .join(cells.alias("b").hint("merge"), "cell")
        .where(
            (F.col("a.shape") < F.col("b.shape"))
            & (F.col("a.side") + F.col("b.side") == 0)
        )
        .where(min_difference <= allowed_difference + 1e-6)
        .select(F.col("a.shape").alias("shape_a"), F.col("b.shape").alias("shape_b"))
        .distinct()
    )


def _choose_lsh_parameters(count: int, threshold: float) -> tuple[int, int]:
    """Return the hashes per band for `count` sets and the band count needed to meet `MISS_RATE`."""
    target_hashes = 1 + ceil(log(1 + count, CHANCE_FACTOR))
    hashes_per_band = min(max(target_hashes, HASHES_PER_BAND[0]), HASHES_PER_BAND[-1])
    return hashes_per_band, ceil(log(MISS_RATE) / log(1 - threshold**hashes_per_band))


def _find_skewed_buckets(
    unique_sets: DataFrame, hashes_per_band: int, bands: int
) -> DataFrame:
    """Estimate which buckets need multiple `tiles`. Sampling error never affects the results."""
    fraction = min(1.0, _SAMPLES_PER_TILE / TILE_SIZE)
    bucket_sizes = (
        _band_entries(unique_sets.sample(fraction, seed=1), hashes_per_band, bands)
        .groupBy("bucket")
        .agg((F.count("*") / fraction).alias("entries"))
    )
    tile_counts = bucket_sizes.select("bucket", _tile_count("entries").alias("tiles"))
    return with_join_hint(materialize(tile_counts.where(F.col("tiles") > 1)))


def _band_entries(
    unique_sets: DataFrame, hashes_per_band: int, bands: int
) -> DataFrame:
    """Return one row per set and band, with the band's MinHash values hashed into `bucket`."""
    bitmaps = [
        _bitmap_word(word).alias(name) for word, name in enumerate(_BITMAP_COLUMNS)
    ]
    minhashes = [F.min(F.xxhash64("seeded", F.lit(i))) for i in range(hashes_per_band)]
    # Repartition before exploding, so the aggregation needs no further shuffle.
    partitioned = unique_sets.select(
        "shape", "items", F.size("items").alias("size"), *bitmaps
    ).repartition(shuffle_partitions(unique_sets.sparkSession), "shape")
    return (
        repartition_by_row_count(partitioned, unique_sets.count() * bands, "shape")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(bands))))
        .withColumn("item", F.explode("items"))
        .withColumn("seeded", F.xxhash64("band", "item"))
        .groupBy("shape", "size", *_BITMAP_COLUMNS, "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _bitmap_word(word: int) -> Column:
    """Build one 64-bit word of a bitmap in which each element of `items` sets a single bit."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def set_item_bit(acc: Column, item: Column) -> Column:
        is_in_word = F.pmod(F.xxhash64(item), F.lit(len(_BITMAP_COLUMNS))) == word
        bit = F.call_function("shiftleft", one, F.hash(item))
        return acc.bitwiseOR(F.when(is_in_word, bit).otherwise(zero))

    return F.aggregate("items", zero, set_item_bit)


def _expand_to_member_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand matching pairs of deduplicated sets into pairs of their member ids, tile by tile."""
    members = members.select("shape", "id", _assign_tile("id", _tile_count("ids")))
    tiles = members.groupBy(F.concat_ws("/", "shape", "tile")).agg(F.collect_list("id"))
    tiles = materialize(tiles.toDF("tile", "ids"))
    pairs = set_pairs
    for side in "ab":
        join_key = F.concat_ws("/", f"shape_{side}", "tile").alias(f"tile_{side}")
        with_tile_count = pairs.withColumn("tiles", _tile_count(f"ids_{side}"))
        pairs = with_tile_count.select("*", _explode_tiles("tiles")).select(
            *pairs.columns, join_key
        )
    pairs = materialized = materialize(pairs)
    for side in "ab":
        pairs = skew_aware_join(
            pairs, tiles.toDF(f"tile_{side}", side), f"tile_{side}", sample=materialized
        )
    pairs = (
        pairs.repartition(shuffle_partitions(pairs.sparkSession), "tile_a", "tile_b")
        .withColumn("a", F.explode("a"))
        .withColumn("b", F.explode("b"))
        .where((F.col("shape_a") != F.col("shape_b")) | (F.col("a") < F.col("b")))
    )
    return pairs.select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        "shared",
        "similarity",
    )


def _tile_count(size: str) -> Column:
    return F.ceil(F.col(size) / TILE_SIZE)


def _assign_tile(id_col: str, tile_count: Column) -> Column:
    return F.pmod(F.xxhash64(id_col), tile_count).alias("tile")


def _explode_tiles(tile_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(tile_count_col) - 1)).alias("tile")
