"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. Compute a fast similarity sketch of each text and split it into bands. Identical texts become one *node*.
2. Treat nodes that share a band as candidates. Buckets with the same minimum node are merged into one *group*,
   so near duplicates, which share most bands, are compared once rather than once per band.
3. Compare the texts of each group in *tiles* of bounded size. A tile compares full shingle sets and emits only
   enough edges to connect its matches; the full list of pairs is never materialized.
4. Compute the connected components of these edges to get the near-duplicate clusters.

A group that does not fit in one tile is *oversized*, but is never truncated. Random tiles first connect most of
a large duplicate cluster in linear time. An exact filter then counts the shingles unique to each text in these
groups to prune members that only share a passage. Members that could still form a new edge are compared in tiles
of two blocks each. Only this last step is quadratic, when many texts fall just below the similarity threshold.

Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than the shingle size forms a
single shingle. Texts without words never match anything, including each other.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftleft,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from meterline.llm import packed
from meterline.llm.components import connected_components
from meterline.llm.frames import (
    ROW_KEY_TYPE,
    broadcast_if_small,
    fits_broadcast,
    join_salted,
    select_kept_documents,
    join_lookup,
    row_key,
    store,
    stored,
    exclusive_running_sum,
    text_or_empty,
)
from meterline.llm.shingles import (
    SimilarityConfig,
    band_keys,
    build_adjacency_matrix,
    hash_shingle_sets,
    sketch_sets,
)
from meterline.llm.tasks import Columns, map_groups, map_texts
from meterline.llm.words import bounds_to_run_ids

BLOCK_TEXTS = 256

# Long texts occupy multiple slots in a block, which bounds both the word count and the text count of a tile.
_SHINGLES_PER_PLACE = 1024
# Number of levels used to quantize the share of exclusive shingles of each text in an oversized group.
_UNIQUENESS_GRADES = 4
# Sketching stores several 64-bit values per word, using many times more memory than the text itself.
_SKETCH_CHUNK_BYTES = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept, row_key`` for each row.

    ``component_id`` is the smallest ID in the connected component, and the row with that ID is marked ``kept``.
    If different texts share that ID, only one is kept. A tile holds about two blocks of ``block_texts`` texts.
    """
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    schema = (
        f"row_key {ROW_KEY_TYPE}, digest binary, n_shingles long, bands array<long>"
    )
    sketches = stored(
        map_texts(
            hashed_texts,
            partial(_compute_sketches, similarity),
            schema,
            _SKETCH_CHUNK_BYTES,
        ),
        "sketches",
    )
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row_key").alias("row_key"),
            first("n_shingles").alias("n_shingles"),
            first("bands").alias("bands"),
        )
    )
    # Number nodes in document ID order so that each component's root is the document to keep.
    nodes = stored(
        nodes.orderBy("row_key").withColumn("node", monotonically_increasing_id()),
        "distinct-texts",
    )

    candidates = store(
        _find_candidates(nodes, texts, sketches, block_texts), "candidates"
    )
    roots = _link_candidates(candidates.rows, similarity)
    candidates.release()

    root_key = coalesce("keeper", "row_key")
    representatives = nodes.join(
        _component_representatives(nodes, roots), "node", "left"
    ).select("digest", root_key.alias("keeper"))
    return join_salted(sketches, representatives, ["digest"]).select(
        "row_key.doc_id",
        "n_shingles",
        root_key["doc_id"].alias("component_id"),
        (root_key == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each near-duplicate cluster."""
    return select_kept_documents(docs, find_near_duplicates(docs, similarity))


def _component_representatives(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Build a lookup table from each linked ``node`` to its root's row key (``keeper``).

    Most nodes may share one root, so the join is broadcast or salted to handle skew.
    """
    root_keys = nodes.select(col("node").alias("root"), col("row_key").alias("keeper"))
    if fits_broadcast(roots.count(), 128):
        return broadcast(root_keys.join(broadcast(roots), "root"))
    return join_salted(roots, root_keys, ["root"], "inner")


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, sketches: DataFrame, block_texts: int
) -> DataFrame:
    """Return each ``node`` that shares a band, with its ``groups``, ``text`` and ``load`` (fraction of a block used)."""
    bands = nodes.select(
        "node", "row_key", "n_shingles", explode("bands").alias("band")
    )
    buckets = bands.groupBy("band").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    shared_buckets = stored(buckets.filter("size > 1").drop("size"), "buckets")
    members = join_lookup(bands, shared_buckets, ["band"], 16, "inner").groupBy(
        "node", "row_key", "n_shingles"
    )
    members = stored(members.agg(collect_set("group").alias("groups")), "memberships")
    key_counts = sketches.select("row_key", lit(1).alias("count"))
    with_text = join_lookup(
        texts, members, ["row_key"], 128 + 8 * size("groups"), "inner", key_counts
    ).drop("row_key")
    slots = least(ceil(col("n_shingles") / _SHINGLES_PER_PLACE), lit(block_texts))
    return with_text.dropDuplicates(["node"]).withColumn("load", slots / block_texts)


def _link_candidates(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted."""
    group_sizes = (
        _explode_groups(candidates)
        .groupBy("group")
        .agg(ceil(F.sum("load")).alias("blocks"))
    )
    oversized = stored(group_sizes.filter("blocks > 2"), "crowded-groups")

    # Assign each member of an oversized group to two random tiles so that components merge across tiles.
    tile_ids = (
        pmod(xxhash64("group", "node", lit(seed)), coalesce("blocks", lit(1)))
        for seed in (1, 2)
    )
    tiled = join_lookup(
        _explode_groups(candidates), oversized, ["group"], 16
    ).withColumn("tiles", array_distinct(array(*tile_ids)))
    roots = connected_components(
        _verify_candidates(tiled.withColumn("label", col("node")), similarity)
    )
    if oversized.isEmpty():
        return roots

    labelled = candidates.join(broadcast_if_small(roots, 16), "node", "left")
    members = _explode_groups(labelled.withColumn("label", coalesce("root", "node")))
    oversized_members = join_lookup(members, oversized, ["group"], 16, "left_semi")
    unresolved = join_lookup(
        members, _find_unresolved_groups(oversized_members), ["group"], 24, "inner"
    )
    grades = _compute_uniqueness_grades(
        unresolved.select("node", "n_shingles", "text"), similarity
    )
    graded = unresolved.join(grades, "node").withColumn(
        "in_main", col("label") == col("main")
    )
    return connected_components(
        roots.unionByName(_verify_candidates(_with_remaining_tiles(graded), similarity))
    )


def _explode_groups(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("group", explode("groups"))


def _verify_candidates(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    tiles = members.select("group", explode("tiles").alias("tile"), "label", "text")
    return map_groups(
        tiles,
        ["group", "tile"],
        partial(_connect_tile, similarity),
        "node long, root long",
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return each ``group`` that still spans multiple components, with the label of the largest as ``main``."""
    component_sizes = members.groupBy("group", "label").count()
    groups = component_sizes.groupBy("group").agg(
        max_by("label", "count").alias("main"), count("*").alias("parts")
    )
    return stored(groups.filter("parts > 1"), "unsettled-groups")


def _compute_uniqueness_grades(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each node's uniqueness ``grade``, pruning nodes with too many exclusive shingles to match any member.

    An exclusive (``private``) shingle occurs in only one text. It adds to a pair's union but never its intersection,
    so the exclusive-to-shared shingle ratios of two matching texts sum to at most ``(100 - percent) / percent``.
    Their grades therefore sum to less than ``_UNIQUENESS_GRADES``.
    """
    texts = store(members.dropDuplicates(["node"]), "crowded-texts")
    routing = packed.Routing(
        packed.required_shard_count(texts.rows.agg(F.sum("n_shingles")).first()[0] or 0)
    )
    partial_counts = map_texts(
        texts.rows,
        partial(_partition_shingles, similarity, routing),
        packed.BLOCK_SCHEMA,
    )
    counts = packed.sum_by_key(
        partial_counts, routing, _count_exclusive_shingles, "node long, private long"
    )
    counts = counts.unionByName(
        texts.rows.select("node", "n_shingles", lit(0).alias("private")), True
    )
    totals = counts.groupBy("node").agg(
        F.sum("private").alias("private"), F.max("n_shingles").alias("n_shingles")
    )
    scaled_exclusive = col("private") * similarity.percent
    exclusive_limit = (col("n_shingles") - col("private")) * (100 - similarity.percent)
    grade = call_function(
        "div", scaled_exclusive * _UNIQUENESS_GRADES, exclusive_limit + 1
    )
    grades = stored(
        totals.filter(scaled_exclusive <= exclusive_limit).select(
            "node", grade.alias("grade")
        ),
        "grades",
    )
    texts.release()
    return broadcast_if_small(grades, 16)


def _with_remaining_tiles(members: DataFrame) -> DataFrame:
    """Add a ``tiles`` column that pairs each member's block with every block that could contain a new match."""
    stratum_cols = ["in_main", "grade"]
    strata = members.groupBy("group", *stratum_cols).agg(
        ceil(F.sum("load")).alias("blocks")
    )
    with_offsets = strata.withColumn(
        "first", exclusive_running_sum("blocks", ["group"], stratum_cols)
    )
    layouts = with_offsets.groupBy("group").agg(
        collect_list(struct(*stratum_cols, "first", "blocks")).alias("kinds")
    )
    with_layout = join_lookup(
        members, stored(layouts, "blocks"), ["group"], 48 * size("kinds"), "inner"
    )

    def is_same_stratum(stratum: Column) -> Column:
        return (stratum["in_main"] == col("in_main")) & (
            stratum["grade"] == col("grade")
        )

    def can_form_new_edge(stratum: Column) -> Column:
        return ~(stratum["in_main"] & col("in_main")) & (
            stratum["grade"] + col("grade") < _UNIQUENESS_GRADES
        )

    def build_tile_ids(stratum: Column) -> Column:
        blocks = sequence(stratum["first"], stratum["first"] + stratum["blocks"] - 1)
        return transform(
            blocks,
            lambda block: shiftleft(least("block", block), 32)
            + greatest("block", block),
        )

    own_stratum = F.filter("kinds", is_same_stratum)[0]
    with_block = with_layout.withColumn(
        "block", own_stratum["first"] + pmod(xxhash64("node"), own_stratum["blocks"])
    )
    return with_block.withColumn(
        "tiles",
        flatten(transform(F.filter("kinds", can_form_new_edge), build_tile_ids)),
    )


def _compute_sketches(similarity: SimilarityConfig, chunk: pa.Table) -> Columns:
    shingles, bounds = hash_shingle_sets(chunk["text"], similarity.shingle_words)
    keys = band_keys(
        sketch_sets(shingles, bounds, similarity.bands * similarity.band_rows),
        similarity.bands,
    )
    bands = pa.FixedSizeListArray.from_arrays(keys.ravel(), similarity.bands)
    return [chunk["row_key"], chunk["digest"], np.diff(bounds), bands]


def _connect_tile(similarity: SimilarityConfig, tile: pa.Table) -> Columns:
    """Run label propagation within a tile and return edges from each label to the smallest in its component."""
    labels = tile["label"].to_numpy()
    adjacency = build_adjacency_matrix(tile["text"], similarity) | (
        labels[:, None] == labels
    )
    min_labels = labels
    while not np.array_equal(
        min_labels,
        propagated := np.where(adjacency, min_labels, min_labels[:, None]).min(axis=1),
    ):
        min_labels = propagated
    _, first_indices = np.unique(labels, return_index=True)
    changed_indices = first_indices[labels[first_indices] != min_labels[first_indices]]
    return [labels[changed_indices], min_labels[changed_indices]]


def _partition_shingles(
    similarity: SimilarityConfig, routing: packed.Routing, chunk: pa.Table
) -> Columns:
    """Partition a chunk's shingles, each with its document frequency and, if it occurs in only one text, its node."""
    shingles, bounds = hash_shingle_sets(chunk["text"], similarity.shingle_words)
    unique_shingles, first_indices, doc_freqs = np.unique(
        shingles, return_index=True, return_counts=True
    )
    nodes = chunk["node"].to_numpy()[bounds_to_run_ids(bounds)[first_indices]]
    return packed.partition_entries(
        [unique_shingles, doc_freqs, np.where(doc_freqs == 1, nodes, 0)], routing
    )


def _count_exclusive_shingles(_shard: int, sums: packed.Block) -> Columns:
    _, doc_freqs, nodes = sums
    return np.unique(nodes[doc_freqs == 1], return_counts=True)
