"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidate graphs.

1. Compute a sketch of each text and collapse documents with identical shingle sets into one node.
2. Connect the nodes in each LSH bucket to its smallest node, the centre. This generates at most one candidate edge per
   member and band instead of one per pair.
3. Verify each star against the full shingle sets in bounded-size blocks. A member that does not match the centre becomes
   the next centre of its block, so edges that do not involve the original centre are also found.
4. If a multi-block star still spans several components, compare its outliers (members outside its largest component)
   with its other blocks. An exact similarity bound first prunes those that cannot match, such as documents that only
   share a passage.

Two similar documents that share a bucket therefore end up in the same component, regardless of bucket size. Bucket,
star and component statistics are aggregated before the shuffle and joined back to the members with a salted join, or a
broadcast join if their measured size is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    first,
    format_string,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from tomescope.llm import bloom
from tomescope.llm.arrays import (
    to_list_array,
    get_bytes_and_offsets,
    run_start_mask,
    slice_batches,
)
from tomescope.llm.columns import (
    join_stats,
    with_row_id,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from tomescope.llm.components import connected_components, relabel
from tomescope.llm.minhash import (
    SetIndex,
    band_keys,
    merge_linked,
    shingle_sets,
    compute_signatures,
)
from tomescope.operators.ordering import first_per_key
from tomescope.operators.relational import materialize_and_join_lookup, join_salted
from tomescope.sources.scratch import materialize

_SKETCH_SCHEMA = "doc_id long, row_hash long, row_digest binary, fingerprint binary, n_shingles long, buckets array<long>"
_TILE_KEYS = ("centre", "block", "probe_block")
# Fixed per-member overhead, in shingles, that limits how many small sets are assigned to one block.
_MEMBER_WEIGHT = 256


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash and LSH parameters.

    With 40 bands of 5 bins, a pair with similarity 0.75 has a 2 in 100,000 chance of sharing no bucket.
    `block_shingles` limits the work and memory per block comparison and does not affect the results.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    bins_per_band: int = 5
    block_shingles: int = 1 << 18


def mark_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Label near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Each document is represented by its set of word shingles, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle. Documents are connected if the Jaccard similarity of their full sets is at least `percent`.
    `component_id` is the smallest id in the connected component, and `kept` is true when it equals the row's `doc_id`.

    Null, empty and blank texts have empty sets and match nothing. `component_id` is null only if the component has no
    non-null id. Duplicate rows get identical results, and rows that only share an id are evaluated by their own text.
    Other columns are ignored. Empty input produces empty output.
    """
    sketches = _compute_sketches(docs, settings)
    rows = sketches.select("row", "doc_id", "n_shingles", "fingerprint")
    marked = join_stats(
        rows,
        _find_duplicate_groups(docs, sketches, settings),
        "fingerprint",
        spread_by="row",
        how="left",
    )
    component_id = coalesce("component_id", "doc_id")
    is_representative = component_id.eqNullSafe(col("doc_id"))
    return marked.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `mark_near_duplicates` component, with columns unchanged.

    Rows without words are always kept. Rows with no near duplicate pass through without a shuffle.
    """
    sketches = _compute_sketches(docs, settings)
    row_keys = sketches.select("row", "doc_id", "row_hash", "row_digest", "fingerprint")
    grouped = materialize(
        join_stats(
            row_keys,
            _find_duplicate_groups(docs, sketches, settings),
            "fingerprint",
            spread_by="row",
        )
    )
    representatives = first_per_key(
        grouped, ["component"], [col("doc_id").asc_nulls_last(), col("row_digest")]
    )
    digests_to_drop = (
        grouped.select("row_digest")
        .distinct()
        .join(representatives, "row_digest", "left_anti")
    )

    rows = docs.select(pack_columns(docs.columns), _row_hash(), _row_digest())
    candidates, unique_rows = bloom.build_membership_filter(
        grouped, col("row_hash")
    ).split(rows, col("row_hash"))
    candidates = with_row_id(candidates)
    first_rows = candidates.groupBy("row_digest").agg(F.min("row").alias("kept_row"))
    keep_lookup = first_rows.join(
        representatives, "row_digest", "left_semi"
    ).unionByName(digests_to_drop.withColumn("kept_row", lit(-1)))
    joined = join_salted(
        candidates, keep_lookup, ["row_digest"], spread_by="row", how="left"
    )
    deduplicated = joined.filter(
        col("kept_row").isNull() | (col("kept_row") == col("row"))
    )
    return (
        unique_rows.select("carried")
        .unionByName(deduplicated.select("carried"))
        .select(unpack_columns(docs.columns))
    )


def _row_hash() -> Column:
    return xxhash64("doc_id", text_or_empty()).alias("row_hash")


def _row_digest() -> Column:
    return unhex(
        sha2(concat(format_string("%s:", "doc_id"), text_or_empty()), 256)
    ).alias("row_digest")


def _compute_sketches(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    rows = docs.select(
        col("doc_id").cast("long"),
        _row_hash(),
        _row_digest(),
        text_or_empty().alias("text"),
    )
    return with_row_id(
        rows.mapInArrow(partial(_sketch_batches, settings), _SKETCH_SCHEMA)
    )


def _find_duplicate_groups(
    docs: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return `component` and `component_id` for each `fingerprint` with multiple rows or a verified edge."""
    by_fingerprint = sketches.filter(col("n_shingles") > 0).groupBy("fingerprint")
    node_sketches = materialize(
        by_fingerprint.agg(
            F.min("row").alias("node"),
            min_by("row_hash", "row").alias("row_hash"),
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_rows"),
            first("n_shingles").alias("n_shingles"),
            first("buckets").alias("buckets"),
        )
    )
    stars = _build_candidate_stars(node_sketches)
    nodes = node_sketches.drop("n_shingles", "buckets")
    sets = _compute_shingle_sets(
        docs,
        materialize(nodes.join(stars.select("node"), "node", "left_semi")),
        settings,
    )

    components = connected_components(
        _compute_verified_edges(_partition_stars(stars, settings), sets, settings)
    )
    labelled = _with_component(nodes, components)
    tiles = _build_outlier_tiles(stars, components, sets, settings)
    if tiles is not None:
        edges = _compute_verified_edges(tiles, _prefilter_sets(tiles, sets), settings)
        labelled = relabel(labelled, connected_components(edges), "component")

    labelled = materialize(labelled)
    component_stats = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.sum("n_rows").alias("size")
    )
    duplicate_groups = materialize(component_stats.filter(col("size") > 1))
    members = join_stats(labelled, duplicate_groups, "component", spread_by="node")
    return materialize(members.select("fingerprint", "component", "component_id"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's `component`. A node has at most one row per band, so the join key is not skewed."""
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _join_star_stats(members: DataFrame, stats: DataFrame) -> DataFrame:
    """Inner-join per-star `stats` to `members` on `centre`."""
    return join_stats(members, stats, "centre", spread_by="node")


def _build_candidate_stars(nodes: DataFrame) -> DataFrame:
    """Return distinct (`centre`, `node`, `n_shingles`) rows for all multi-node buckets, including the centres."""
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), count("*").alias("size")
    )
    centres = materialize(buckets.filter(col("size") > 1).drop("size"))
    members = bloom.build_membership_filter(centres, col("bucket")).possible(
        members, col("bucket")
    )
    edges = join_stats(members, centres, "bucket", spread_by="node")
    return materialize(edges.select("centre", "node", "n_shingles").distinct())


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Recompute `shingles` for the given nodes only, without shuffling any text."""
    rows = docs.select(_row_hash(), text_or_empty().alias("text"))
    texts = bloom.build_membership_filter(nodes, col("row_hash")).possible(
        rows, col("row_hash")
    )
    sets = texts.select("text").mapInArrow(
        partial(_shingle_set_batches, settings), "fingerprint binary, shingles binary"
    )
    sets = first_per_key(sets, ["fingerprint"], [col("fingerprint")])
    return materialize(sets.join(nodes, "fingerprint").select("node", "shingles"))


def _prefilter_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Filter `sets` to these members to reduce the shuffle in a later join. A few false positives may remain."""
    return bloom.build_membership_filter(members, xxhash64("node")).possible(
        sets, xxhash64("node")
    )


def _block_counts(
    members: DataFrame, settings: MinHashSettings, count_col: str
) -> DataFrame:
    required_blocks = ceil(
        F.sum(col("n_shingles") + _MEMBER_WEIGHT) / settings.block_shingles
    )
    return members.groupBy("centre").agg(
        least(required_blocks, count("*")).alias(count_col)
    )


def _assign_block(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _explode_blocks(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _partition_stars(stars: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Hash-partition each star's members into blocks and replicate the centre to every block."""
    members = stars.filter(col("node") != col("centre"))
    counts = materialize(_block_counts(members, settings, "n_blocks"))
    partitioned = _join_star_stats(members, counts).select(
        "centre", "node", _assign_block("n_blocks").alias("block")
    )
    centres = counts.select(
        "centre",
        col("centre").alias("node"),
        _explode_blocks("n_blocks").alias("block"),
    )
    role_columns = {
        "component": col("node"),
        "probe": lit(True),
        "anchor": col("node") == col("centre"),
    }
    return partitioned.unionByName(centres).withColumns(
        {"probe_block": lit(0), **role_columns}
    )


def _build_outlier_tiles(
    stars: DataFrame, components: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame | None:
    """Pair each block of outliers (members outside the largest component) with every block of their multi-block star."""
    counts = _block_counts(
        stars.filter(col("node") != col("centre")), settings, "n_blocks"
    )
    large_stars = materialize(counts.filter(col("n_blocks") > 1))
    if large_stars.isEmpty():
        return None
    members = materialize(
        _with_component(
            _join_star_stats(stars, large_stars.select("centre")), components
        )
    )
    members = _prune_candidates(
        members, _prefilter_sets(members, sets), settings.percent
    )
    if members.isEmpty():
        return None

    component_sizes = members.groupBy("centre", "component").count()
    largest_components = materialize(
        component_sizes.groupBy("centre").agg(
            max_by("component", "count").alias("main")
        )
    )
    members = materialize(
        _join_star_stats(members, largest_components).withColumn(
            "anchor", col("component") == col("main")
        )
    )
    outliers = members.filter(~col("anchor"))
    counts = materialize(
        _block_counts(members, settings, "n_blocks").join(
            _block_counts(outliers, settings, "n_probes"), "centre"
        )
    )
    targets = _join_star_stats(members, counts).withColumn(
        "probe_block", _explode_blocks("n_probes")
    )
    probes = _join_star_stats(outliers, counts).withColumn(
        "block", _explode_blocks("n_blocks")
    )
    targets = targets.withColumns(
        {"block": _assign_block("n_blocks"), "probe": lit(False)}
    )
    probes = probes.withColumns(
        {"probe_block": _assign_block("n_probes"), "probe": lit(True)}
    )
    return materialize(targets.unionByName(probes))


def _prune_candidates(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop members that cannot reach the similarity threshold with any member of another component.

    The intersection of such a pair contains only shingles that occur in multiple components. The union contains one
    full set plus the other's component-exclusive shingles, whose count is at least the minimum for the star. Together
    these give an upper bound on Jaccard similarity.
    """
    member_sets = members.select("node", "component").distinct().join(sets, "node")
    shingles = materialize(
        member_sets.mapInArrow(
            _shingle_list_batches, "node long, component long, shingles array<long>"
        )
    )
    shingles = shingles.select(
        "node", "component", explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crossing")
    )
    shared_shingles = materialize_and_join_lookup(
        shingles,
        shingle_stats.filter("crossing").select("shingle"),
        ["shingle"],
        spread_by="node",
    )
    members = materialize(
        members.join(
            shared_shingles.groupBy("node").agg(count("*").alias("n_crossing")), "node"
        )
    )
    n_exclusive = col("n_shingles") - col("n_crossing")
    min_exclusive = materialize(
        members.groupBy("centre").agg(F.min(n_exclusive).alias("fewest"))
    )
    can_match = 100 * col("n_crossing") >= percent * (col("n_shingles") + col("fewest"))
    return materialize(
        _join_star_stats(members, min_exclusive)
        .filter(can_match)
        .drop("n_crossing", "fewest")
    )


def _compute_verified_edges(
    tiles: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return verified edges between components. Each tile emits fewer edges than it has members.

    Centres and outliers are replicated to every block of their star, so the join is salted to spread the copying of
    their shingle sets across tasks.
    """
    members = join_salted(
        tiles.withColumn("tile", xxhash64(*_TILE_KEYS)),
        sets,
        ["node"],
        spread_by="tile",
    )
    members = members.select(
        *_TILE_KEYS, "node", "component", "probe", "anchor", "shingles"
    )
    ordered = members.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, desc("anchor"), "node", "probe"
    )
    return materialize(
        ordered.mapInArrow(
            partial(_edge_batches, settings.percent), "left long, right long"
        )
    )


def _serialize_sets(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    return [part.tobytes() for part in np.split(shingles, np.cumsum(sizes)[:-1])]


def _fingerprints(sets: list[bytes]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )


def _sketch_batches(
    settings: MinHashSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, sizes = shingle_sets(batch["text"], settings.shingle_words)
        signatures = compute_signatures(
            shingles, sizes, settings.bands * settings.bins_per_band
        )
        keys = band_keys(signatures, settings.bands)[sizes > 0]
        sketch = {
            "fingerprint": _fingerprints(_serialize_sets(shingles, sizes)),
            "n_shingles": sizes,
            "buckets": to_list_array(keys.ravel(), (sizes > 0) * settings.bands),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "row_hash", "row_digest")}
            | sketch
        )


def _shingle_set_batches(
    settings: MinHashSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = _serialize_sets(*shingle_sets(batch["text"], settings.shingle_words))
        yield pa.record_batch(
            {
                "fingerprint": _fingerprints(sets),
                "shingles": pa.array(sets, pa.binary()),
            }
        )


def _deserialize_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(sets)
    return data.view(np.int64), np.diff(offsets) // 8


def _shingle_list_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "shingles"):
        shingles = to_list_array(*_deserialize_sets(batch["shingles"]))
        yield pa.record_batch(
            {
                "node": batch["node"],
                "component": batch["component"],
                "shingles": shingles,
            }
        )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile. The input batches must be sorted by tile."""

    def iter_tile_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in _TILE_KEYS]
            starts = np.flatnonzero(
                np.logical_or.reduce([run_start_mask(key) for key in keys])
            ).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                yield tuple(key[start] for key in keys), batch.slice(start, end - start)

    for _, tile in groupby(iter_tile_slices(), key=lambda tile_slice: tile_slice[0]):
        yield pa.concat_batches([rows for _, rows in tile])


def _edge_batches(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_edges(tile: pa.RecordBatch) -> np.ndarray:
        labels = tile["component"].to_numpy()
        probes = np.flatnonzero(tile["probe"].to_numpy(zero_copy_only=False))
        anchor = 0 if tile["anchor"][0].as_py() else None
        merged = merge_linked(
            SetIndex(*_deserialize_sets(tile["shingles"])),
            labels,
            probes,
            anchor,
            percent,
        )
        return np.stack([merged, labels])[:, merged != labels]

    tile_edges = map(compute_edges, _iter_tiles(batches))
    while chunk := list(islice(tile_edges, 1000)):
        left, right = np.hstack(chunk)
        yield pa.record_batch({"left": left, "right": right})
