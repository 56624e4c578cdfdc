"""Near-duplicate detection using bottom-k sketches with a single hash function.

1. Each text is sketched by its lowest shingle hashes. Texts with identical shingle sets are
   deduplicated to one representative.
2. Near-duplicates share most of their sketches, so they appear together in the posting list of one
   of their rarest sketch values. Only those values are indexed (prefix filtering), which keeps
   common passages out of the inverted index.
3. Posting lists are never expanded into pairs. Lists with the same most typical text, their
   *anchor*, are merged into a *candidate group*, which tasks process in tiles of bounded size.
   Within a tile, pairs are filtered by the sketch of their union and verified against the full
   sets, and only a spanning forest of the matches is emitted.
4. A group too large for one tile is first compared with its anchor, block by block. This resolves
   any number of close duplicates in linear time. Only texts still disconnected from the anchor are
   then compared with the other blocks, so no match is lost.
5. The spanning forests are merged into connected components.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from stayspark.llm.batches import (
    Batches,
    lengths_to_offsets,
    slice_batches,
    iter_sorted_groups,
)
from stayspark.llm.frames import (
    ROW_KEY,
    attach,
    broadcast_if_small,
    select_keyed_texts,
    materialize,
)
from stayspark.llm.hashing import RollingHasher
from stayspark.llm.sketches import SimilarityConfig, Tile, iter_shingle_sets
from stayspark.operators.graphs import connected_components
from stayspark.operators.joins import lookup

BLOCK_BYTES = 2 * 2**20

# Fixed overhead added to each text's byte size, which limits the number of short texts per block.
_TEXT_WEIGHT = 2048
_TILE_KEY = ("anchor", "low_block", "high_block")
_TILES_PER_BATCH = 256


def find_near_duplicate_groups(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in a connected component of near-duplicates, and that document
    is kept. Texts are processed in full, split on ASCII whitespace, with only A to Z lowercased.
    Rows with no words or a null id never match and are kept. Rows that share an id are treated as
    one document with the matches of all their texts. Other columns are ignored.

    ``block_bytes`` limits memory use per task and does not affect the result.
    """
    texts = select_keyed_texts(documents).withColumn("text", col("text").cast("binary"))
    sketches = materialize(_compute_sketches(texts, likeness, likeness.sketch_size))
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates = materialize(_find_identical_sets(eligible))
    postings = materialize(
        _select_rarest_values(
            attach(eligible, duplicates, ROW_KEY, "left_anti"), likeness
        )
    )

    candidates = materialize(
        attach(texts, postings.select(*ROW_KEY), ROW_KEY, "left_semi").distinct()
    )
    postings = attach(
        postings,
        materialize(_find_unmatchable_texts(candidates, likeness)),
        ROW_KEY,
        "left_anti",
    )
    forests = _link_candidates(
        materialize(_build_candidate_groups(postings)),
        candidates,
        likeness,
        block_bytes,
    )

    edges = forests.unionByName(duplicates.select("doc_id", "root")).toDF("high", "low")
    components = materialize(connected_components(edges).toDF("doc_id", "root"))
    component_id = coalesce("root", "doc_id")
    return attach(
        sketches.select("doc_id", "n_shingles"), components, ("doc_id",)
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns, breaking id ties by lowest hash."""
    groups = find_near_duplicate_groups(documents, likeness).filter(
        "doc_id IS NOT NULL"
    )
    affected_ids = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    affected_ids = materialize(
        affected_ids.select(col("doc_id").alias("_affected_id"), "kept")
    )
    duplicate_ids = affected_ids.filter("kept")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("_affected_id"))
        return documents.join(ids, col("doc_id") == ids["_affected_id"], how)

    unaffected = filter_by_ids(affected_ids, "left_anti")
    if duplicate_ids.isEmpty():
        return unaffected
    row = struct("*")
    canonical_row = min_by(row, xxhash64(to_json(row))).alias("row")
    return unaffected.union(
        filter_by_ids(duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(canonical_row)
        .select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, likeness: SimilarityConfig, size: int | None
) -> DataFrame:
    """Return each text's ``size`` lowest shingle hashes (all if None) and a full-set fingerprint."""

    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = RollingHasher()
        for batch in slice_batches(batches, "text"):
            shingle_sets = list(
                iter_shingle_sets(
                    batch["text"].to_pylist(), likeness.shingle_words, hasher
                )
            )
            sketches = [shingles[:size] for shingles in shingle_sets]
            offsets = lengths_to_offsets([len(sketch) for sketch in sketches]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "n_shingles": pa.array(
                        [len(shingles) for shingles in shingle_sets], pa.int64()
                    ),
                    "fingerprint": [
                        sha256(shingles).digest()[:16] for shingles in shingle_sets
                    ],
                    "sketch": pa.ListArray.from_arrays(
                        offsets, np.concatenate(sketches)
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, variant int, n_shingles long, fingerprint binary, sketch array<long>",
    )


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Find texts with the same shingle set as a lower id, with the lowest such id as ``root``."""
    roots = (
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("root"), F.max("doc_id").alias("last"))
        .filter("root < last")
    )
    duplicates = lookup(sketches, roots, ["fingerprint"], "inner").filter(
        "doc_id > root"
    )
    return duplicates.select(*ROW_KEY, "root")


def _select_rarest_values(sketches: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the texts that may have a near-duplicate, with the sketch ``values`` to index.

    Uses prefix filtering: a near-duplicate shares at least ``needed`` values of a sketch. With
    values sorted by document frequency, the first shared one is never in the last ``needed - 1``.
    """
    size = col("n_shingles")
    max_unshared = floor(size * (100 - likeness.percent) / likeness.percent)
    min_overlap = F.size("sketch") - least(max_unshared, lit(likeness.tolerance()))
    sketch_values = sketches.select(
        *ROW_KEY, greatest(min_overlap, lit(1)).cast("int").alias("needed"), "sketch"
    ).select(*ROW_KEY, "needed", explode("sketch").alias("value"))
    shared_values = (
        sketch_values.groupBy("value")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        lookup(sketch_values, shared_values, ["value"], "inner")
        .groupBy(*ROW_KEY, "needed")
        .agg(sort_array(collect_set(struct("holders", "value"))).alias("shared"))
        .filter("size(shared) >= needed")
        .selectExpr(
            *ROW_KEY,
            "aggregate(shared, 0D, (total, entry) -> total + ln(entry.holders)) AS typicality",
            "slice(shared.value, 1, size(shared) - needed + 1) AS values",
        )
    )


def _find_unmatchable_texts(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Find texts with too many unshared shingles to reach the similarity threshold.

    Sketches are too coarse to rule out texts that are, for example, two thirds boilerplate. This
    exact count prunes them before they can inflate a candidate group.
    """
    doc_cols = (*ROW_KEY, "n_shingles")
    return (
        _compute_sketches(texts, likeness, None)
        .select(*doc_cols, explode("sketch").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"), *(F.min(name).alias(name) for name in doc_cols)
        )
        .filter("holders = 1")
        .groupBy(*doc_cols)
        .count()
        .filter(100 * col("count") > (100 - likeness.percent) * col("n_shingles"))
        .select(*ROW_KEY)
    )


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Merge posting lists by anchor into (``anchor``, ``doc_id``) rows, including the anchor itself."""
    entries = postings.select("doc_id", "typicality", explode("values").alias("value"))
    anchors = (
        entries.groupBy("value")
        .agg(
            expr("max_by(doc_id, struct(typicality, doc_id)) AS anchor"),
            expr("min(doc_id) < max(doc_id) AS overlaps"),
        )
        .filter(col("overlaps"))
    )
    return (
        lookup(entries, anchors, ["value"], "inner")
        .select("anchor", "doc_id")
        .distinct()
    )


def _link_candidates(
    candidate_groups: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges that span all matches within the candidate groups."""
    texts = texts.select(
        "doc_id", "text", (octet_length("text") + _TEXT_WEIGHT).alias("weight")
    )
    members = candidate_groups.join(texts, "doc_id")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_bytes)

    def assign_block(num_blocks_col: str) -> Column:
        return pmod(xxhash64("doc_id"), col(num_blocks_col))

    block_counts = members.groupBy("anchor").agg(
        count_blocks(lit(True)).alias("blocks")
    )
    oversized_groups = materialize(block_counts.filter("blocks > 1"))
    anchor_blocks = when(expr("doc_id = anchor"), expr("sequence(0L, blocks - 1)"))
    blocks = (
        attach(members, oversized_groups, ("anchor",))
        .fillna({"blocks": 1})
        .withColumn(
            "block", explode(anchor_blocks.otherwise(array(assign_block("blocks"))))
        )
    )
    intra_block_edges = materialize(
        _link_tiles(blocks.withColumn("other_block", col("block")), likeness)
    )
    if oversized_groups.isEmpty():
        return intra_block_edges.select("doc_id", "root")

    # Blocks of texts not connected to the anchor are numbered first and compared with every block.
    oversized_members = (
        attach(intra_block_edges, oversized_groups, ("anchor",), "left_semi")
        .drop("root")
        .distinct()
    )
    oversized_members = oversized_members.join(texts, "doc_id")
    block_counts = oversized_members.groupBy("anchor").agg(
        count_blocks(~col("anchored")).alias("apart"),
        count_blocks(col("anchored")).alias("joined"),
    )
    block = when(col("anchored"), col("apart") + assign_block("joined"))
    other_blocks = expr("sequence(0L, apart + IF(anchored, 0, joined) - 1)")
    tiles = (
        attach(
            oversized_members,
            materialize(block_counts.filter("apart > 0")),
            ("anchor",),
            "inner",
        )
        .withColumn("block", block.otherwise(assign_block("apart")))
        .withColumn("other_block", explode(other_blocks))
    )
    return intra_block_edges.union(_link_tiles(tiles, likeness)).select(
        "doc_id", "root"
    )


def _link_tiles(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compare each ``block`` of a candidate group with ``other_block``, which may be the same block.

    Returns each text's lowest connected id within the tile as ``root``, and an ``anchored`` flag
    for whether it is connected to the anchor.
    """

    def link_tile(
        tile: pa.Table, hasher: RollingHasher, tolerance: int
    ) -> tuple[np.ndarray, ...]:
        ids = tile["doc_id"].to_numpy()
        anchors = tile["anchor"].to_numpy()
        low = tile["low_block"][0].as_py()
        high = tile["high_block"][0].as_py()
        num_probes = int((tile["block"].to_numpy() == low).sum())
        shingle_sets = list(
            iter_shingle_sets(tile["text"].to_pylist(), likeness.shingle_words, hasher)
        )
        labels = Tile(shingle_sets, likeness, tolerance).groups(
            num_probes, 0 if low == high else num_probes
        )
        roots = np.full(len(ids), ids.max())
        np.minimum.at(roots, labels, ids)
        return anchors, ids, roots[labels], np.isin(labels, labels[ids == anchors])

    def link_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = RollingHasher()
        tolerance = likeness.tolerance()
        results = (
            link_tile(tile, hasher, tolerance)
            for tile in iter_sorted_groups(batches, _TILE_KEY)
        )
        for chunk in batched(results, _TILES_PER_BATCH):
            columns = [np.concatenate(parts) for parts in zip(*chunk)]
            yield pa.record_batch(
                columns, names=["anchor", "doc_id", "root", "anchored"]
            )

    return (
        members.selectExpr(
            "anchor",
            "least(block, other_block) AS low_block",
            "greatest(block, other_block) AS high_block",
            "block",
            "doc_id",
            "text",
        )
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", "doc_id")
        .mapInArrow(
            link_partition, "anchor long, doc_id long, root long, anchored boolean"
        )
    )
