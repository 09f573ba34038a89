"""Near-duplicate detection with MinHash LSH, verified by exact Jaccard similarity of shingle sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.llm import minhash
from aulastat.llm.arrays import parent_row_indices
from aulastat.llm.corpus import (
    semi_join_documents,
    prepare_join_keys,
    anti_join_documents,
)
from aulastat.llm.tasks import map_text_batches, sanitize_text
from aulastat.operators.components import connected_components
from aulastat.operators.skew import skew_aware_join
from aulastat.sinks import materialize

# Centres and members are compared in separately keyed tiles of about this many shingles per side.
_TILE_SHINGLES = 60_000
# Comparing a text with up to this many centres is cheaper than shuffling its shingles.
_FEW_CENTRES_THRESHOLD = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `shingle_words`-grams have a Jaccard similarity of at least `percent`.

    With the default `bands` and `band_rows`, a pair at exactly 75% shares no LSH bucket with a
    probability of about 1 in 50,000, and a pair at 80% about 1 in 8 million.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5

    def is_reached(self, common: Column | np.ndarray, size_sum: Column | np.ndarray):
        """Return whether two sets that share `common` shingles meet the similarity threshold."""
        return (100 + self.percent) * common >= self.percent * size_sum


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the lowest id in its component),
    `kept` and `n_rows`.

    Identical shingle sets are deduplicated first. The members of each bucket are then compared with
    a single centre, so a bucket of n documents gives n - 1 candidate pairs. Edges that these star
    graphs leave unresolved are covered by `_build_remaining_stars`, so bucket size is not capped.

    A text that is null or has no words matches nothing. Rows that share an id count as one
    document, with the edges of all its texts, the size of the largest, and the row count in
    `n_rows`. Rows with a null id are dropped, other columns are ignored, and empty input gives
    empty output.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    sketches = materialize(_compute_sketches(documents, config))
    duplicate_edges, members = _find_copies_and_bucket_members(sketches)
    texts = materialize(semi_join_documents(documents, members).distinct())
    edges = _confirmed(_central_stars(members), texts, config)
    components = connected_components(duplicate_edges.union(edges))

    unresolved = materialize(_filter_multi_component_buckets(members, components))
    if not unresolved.isEmpty():
        stars = _build_remaining_stars(unresolved, texts, config)
        edges = materialize(_confirmed(stars, texts, config))
        if not edges.isEmpty():
            components = connected_components(edges.union(components))

    size_aggs = F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    groups = _with_component(sketches.groupBy("doc_id").agg(*size_aggs), components)
    is_canonical = (F.col("doc_id") == F.col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", is_canonical, "n_rows")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the lowest id in each near-duplicate group, plus all rows with a null id."""
    duplicates = materialize(
        group_near_duplicates(documents, config).where("!kept OR n_rows > 1")
    )
    unique_docs = anti_join_documents(documents, duplicates)
    repeated_ids = duplicates.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(documents, repeated_ids).dropDuplicates(["doc_id"])
    )


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array, doc_ids: pa.Array) -> dict:
        shingles, offsets = minhash.shingle_sets(texts, config.shingle_words)
        signature = minhash.signatures(
            shingles, offsets, config.bands * config.band_rows
        )
        keys = minhash.band_keys(signature, config.bands)
        return {
            "doc_id": doc_ids,
            "n_shingles": np.diff(offsets),
            "fingerprint": minhash.fingerprints(shingles, offsets),
            "buckets": pa.ListArray.from_arrays(
                range(0, keys.size + 1, len(keys.T)), keys.ravel()
            ),
        }

    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    return map_text_batches(documents, sketch_batch, schema, "doc_id")


def _find_copies_and_bucket_members(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical shingle sets, using the lowest id as the canonical document.

    Returns the edges from duplicates to their canonical document, and the members of every bucket
    that holds more than one canonical document.
    """
    canonical = sketches.where(F.col("n_shingles") > 0).groupBy("fingerprint")
    id_range = F.min("doc_id").alias("low"), F.max("doc_id").alias("last")
    sketch_aggs = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
    canonical = materialize(canonical.agg(*id_range, *sketch_aggs))
    duplicated = canonical.where(F.col("low") < F.col("last")).select(
        "fingerprint", "low"
    )
    edges = skew_aware_join(
        sketches.select("fingerprint", "doc_id"), duplicated, "fingerprint"
    )
    edges = edges.select(F.col("doc_id").alias("high"), "low").where("high > low")

    members = canonical.select("low", "n_shingles", F.explode("buckets"))
    members = members.toDF("doc_id", "size", "bucket")
    shared_buckets = prepare_join_keys(
        members.groupBy("bucket").count().where("count > 1")
    )
    return edges, materialize(skew_aware_join(members, shared_buckets, "bucket"))


def _central_stars(members: DataFrame) -> DataFrame:
    """Build a star graph per bucket, centred on the member with the most collisions across buckets.

    This favours the text that the others were copied from, which is the most likely to match them.
    """
    collision_counts = members.groupBy("doc_id").agg(F.sum("count").alias("company"))
    centre = F.max_by("doc_id", F.struct("company", "doc_id")).alias("centre")
    buckets = members.join(collision_counts, "doc_id").groupBy("bucket")
    # Use small tiles: a centre may serve many buckets and is the only row replicated across its tiles.
    centres = prepare_join_keys(
        buckets.agg(centre, _num_slices(8 * F.sum("size")).alias("slices"))
    )
    edges = skew_aware_join(members, centres, "bucket").where(
        F.col("doc_id") != F.col("centre")
    )
    edges = edges.groupBy("centre", "doc_id").agg(F.max("slices").alias("slices"))
    roles = F.create_map(F.lit(True), "centre", F.lit(False), "doc_id")
    stars = edges.select(
        F.xxhash64("centre", _hash_to_slice("slices")), F.explode(roles)
    ).distinct()
    return stars.toDF("tile", "is_centre", "doc_id").withColumn(
        "component_id", F.col("doc_id")
    )


def _filter_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    labelled = _with_component(members, components)
    return skew_aware_join(
        labelled,
        _find_cross_component_keys(labelled, "bucket"),
        "bucket",
        "left_semi",
        sample=members,
    )


def _build_remaining_stars(
    unresolved: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build star graphs covering every edge that could still merge two components within a bucket.

    Each document outside its bucket's largest component becomes a centre. A tile has one row per
    document, listing the `buckets` that assigned it to that tile.
    """
    candidates = materialize(_prune_candidates(unresolved, texts, config))
    size = F.col("size")
    min_doc_id = F.min("doc_id").alias("first")
    component_sizes = candidates.groupBy("bucket", "component_id").agg(
        F.sum(size).alias("size"), min_doc_id
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.min("first").alias("first"),
        F.max_by("component_id", F.struct(size, "component_id")).alias("main"),
        _num_slices(F.sum(size)).alias("slices"),
        _num_slices(F.sum(size) - F.max(size)).alias("centre_slices"),
    )
    candidates = skew_aware_join(
        candidates, prepare_join_keys(buckets.where("centre_slices > 0")), "bucket"
    )
    is_centre = F.col("component_id") != F.col("main")
    candidates = _bundle_buckets(
        materialize(candidates.withColumn("is_centre", is_centre).drop("main"))
    )
    centres = candidates.where("is_centre").withColumns(
        {"row": _hash_to_slice("centre_slices"), "column": _explode_slices("slices")}
    )
    members = candidates.withColumns(
        {
            "is_centre": F.lit(False),
            "row": _explode_slices("centre_slices"),
            "column": _hash_to_slice("slices"),
        }
    )
    tile_key = F.xxhash64("bundle", "row", "column").alias("tile")
    tile_assignments = centres.union(members).groupBy(
        tile_key, "doc_id", "component_id"
    )
    return tile_assignments.agg(
        F.max("is_centre").alias("is_centre"), F.collect_set("bucket").alias("buckets")
    )


def _bundle_buckets(members: DataFrame) -> DataFrame:
    """Add a `bundle` key for buckets that are tiled together, and use the bundle's slice counts.

    Similar documents collide in many bands, and each bucket would shuffle their texts again. So
    buckets with the same `first` document share tiles, as long as that reduces the shuffle volume.
    """
    size = F.col("size")
    is_centre = F.col("is_centre")
    replication_factor = F.col("centre_slices") + F.when(
        is_centre, F.col("slices")
    ).otherwise(0)
    documents = members.groupBy("first", "doc_id", "size").agg(
        F.max(is_centre).alias("is_centre"), F.sum(replication_factor).alias("copies")
    )
    total_size = F.sum(size)
    centre_size = F.sum(F.when(is_centre, size))
    bundled_shuffle_size = total_size * _num_slices(
        centre_size
    ) + centre_size * _num_slices(total_size)
    bundles = documents.groupBy("first").agg(
        _num_slices(total_size).alias("joint_slices"),
        _num_slices(centre_size).alias("joint_centre_slices"),
        (bundled_shuffle_size < F.sum(size * F.col("copies"))).alias("saves"),
    )
    members = skew_aware_join(
        members, prepare_join_keys(bundles.where("saves")), "first", "left"
    )
    return members.withColumns(
        {
            "bundle": F.when(F.col("saves"), F.col("first")).otherwise(F.col("bucket")),
            "slices": F.coalesce("joint_slices", "slices"),
            "centre_slices": F.coalesce("joint_centre_slices", "centre_slices"),
        }
    )


def _prune_candidates(
    unresolved: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop documents that share only boilerplate from buckets that would have many centres.

    A document's overlap with all other components combined is an upper bound on its overlap with
    any one document in them. That bound takes linear time to compute, unlike pairwise comparison.
    """
    large_buckets = unresolved.where(F.col("count") > _FEW_CENTRES_THRESHOLD)
    component_counts = large_buckets.groupBy("bucket", "component_id").count()
    is_hot = (F.sum("count") - F.max("count") > _FEW_CENTRES_THRESHOLD).alias(
        "is_crowded"
    )
    hot_buckets = prepare_join_keys(
        component_counts.groupBy("bucket").agg(is_hot).where("is_crowded")
    )
    hot_members = skew_aware_join(large_buckets, hot_buckets, "bucket", "left_semi")
    candidates = hot_members.join(_shared_counts(hot_members, texts, config), "doc_id")
    shared, size = F.col("shared"), F.col("size")
    candidates = candidates.where(config.is_reached(shared, size + shared)).drop(
        "shared"
    )
    return (
        skew_aware_join(unresolved, hot_buckets, "bucket", "left_anti")
        .unionByName(candidates)
        .drop("count")
    )


def _shared_counts(
    unresolved: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Count the shingles of each `doc_id` that are `shared` with other components."""

    def explode_shingles(
        texts: pa.Array, doc_ids: pa.Array, component_ids: pa.Array
    ) -> dict:
        shingles, offsets = minhash.shingle_sets(texts, config.shingle_words)
        row_indices = parent_row_indices(np.diff(offsets))
        keys = {
            "doc_id": doc_ids.take(row_indices),
            "component_id": component_ids.take(row_indices),
        }
        return {**keys, "shingle": shingles.view(np.int64)}

    key_cols = ["doc_id", "component_id"]
    schema = "doc_id long, component_id long, shingle long"
    candidates = texts.join(
        prepare_join_keys(unresolved.select(key_cols).distinct()), "doc_id"
    )
    shingles = map_text_batches(candidates, explode_shingles, schema, *key_cols)
    shared = skew_aware_join(
        shingles,
        _find_cross_component_keys(shingles, "shingle"),
        "shingle",
        "left_semi",
    )
    return shared.groupBy("doc_id").agg(F.count("*").alias("shared"))


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in more than one component."""
    spans_components = (F.min("component_id") < F.max("component_id")).alias("crosses")
    return prepare_join_keys(
        df.groupBy(key).agg(spans_components).where("crosses").select(key)
    )


def _confirmed(
    stars: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify each tile's candidates on full shingle sets and return `high`-to-`low` component edges."""
    candidates = texts.join(prepare_join_keys(stars), "doc_id")
    tiles = candidates.withColumn("text", sanitize_text()).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _find_links_in_tile(tile, config), "high long, low long"
    )


def _find_links_in_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Find a tile's edges, merging components incrementally so there are fewer edges than rows."""
    shingles, offsets = minhash.shingle_sets(
        tile["text"].combine_chunks(), config.shingle_words
    )
    # Joining on a duplicate id pulls in all of its texts, including those with no words.
    if not (has_words := np.diff(offsets) > 0).all():
        tile = tile.filter(has_words)
        offsets = np.unique(offsets)
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    component_ids = tile["component_id"].to_numpy().copy()
    edges = []
    for centre in np.flatnonzero(tile["is_centre"]):
        centre_mask = np.zeros(len(unique_shingles), np.int64)
        centre_mask[shingle_ids[offsets[centre] : offsets[centre + 1]]] = 1
        intersection_sizes = np.add.reduceat(centre_mask[shingle_ids], offsets[:-1])
        is_similar = config.is_reached(intersection_sizes, sizes + sizes[centre])
        matches = np.flatnonzero(is_similar & (component_ids != component_ids[centre]))
        if len(matches):
            low, *higher_ids = np.unique(
                component_ids[[centre, *_filter_same_bucket(tile, centre, matches)]]
            )
            edges += [(high, low) for high in higher_ids]
            component_ids[np.isin(component_ids, higher_ids)] = low
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["high", "low"])


def _filter_same_bucket(tile: pa.Table, centre: int, matches: np.ndarray) -> np.ndarray:
    """Keep the `matches` that share a bucket with `centre`, so bundling does not change the groups.

    A tile without a `buckets` column is a single central star, where every row already shares one.
    """
    if "buckets" not in tile.column_names:
        return matches
    centre_buckets, *match_buckets = map(
        set, tile["buckets"].take([centre, *matches]).to_pylist()
    )
    return matches[
        [not centre_buckets.isdisjoint(buckets) for buckets in match_buckets]
    ]


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _num_slices(num_shingles: Column) -> Column:
    return F.ceil(num_shingles / _TILE_SHINGLES)


def _hash_to_slice(slices: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), slices)


def _explode_slices(slices: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(slices) - 1))
