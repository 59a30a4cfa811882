"""Cluster near-duplicate documents using ProbMinHash sketches, LSH banding and exact verification.

Identical texts collapse into one *node*, and nodes whose sketches match in a band share a *bucket*. Buckets are
split into blocks of bounded size, and tasks compare pairs of blocks (see :mod:`tillstar.llm.near_links`). Tasks
emit only enough edges to connect similar nodes, so a cluster's full set of pairs is never materialised.

Multi-block buckets take two passes. The first compares each block with a single node, the bucket's *hub*, which
connects a large cluster of near duplicates in linear time. The second compares nodes outside the bucket's largest
component with all of its blocks. Buckets are not capped: every pair that shares a band is connected or compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import (
    fetch_documents,
    select_with_identifiers,
    valid_utf8_text,
)
from tillstar.llm.near_links import LINK_SCHEMA, CANDIDATE_SCHEMA, TILE_KEYS, LshConfig
from tillstar.llm.steps import map_groups, map_texts, store
from tillstar.operators.components import connected_components
from tillstar.operators.joins import Lookup, look_up

# Longer texts occupy multiple slots in a block, which bounds both its size in bytes and its row count.
_BYTES_PER_SLOT = 4096
_SKETCH_SLICE_BYTES = 1 << 19
_HUB_BLOCK = -1


def cluster_near_duplicates(
    docs: DataFrame, config: LshConfig = LshConfig(), block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``digest`` for every input row.

    A cluster is a connected component of the near-duplicate graph. Its largest ``doc_id`` is kept and used as
    the ``class_id``; null ids sort lowest, and only one copy of a duplicated row is kept. Case and whitespace are
    normalised, so null, empty and blank texts form one cluster. Texts are compared without truncation. Empty
    input gives an empty result.
    """
    text = valid_utf8_text()
    sketch = map_texts(text, config.sketches, "binary", _SKETCH_SLICE_BYTES)
    slots = F.greatest(F.octet_length(text) / _BYTES_PER_SLOT, F.lit(1)).cast("float")
    sketched = store(
        select_with_identifiers(docs, sketch.alias("sketch"), slots.alias("places"))
    )
    nodes = store(
        sketched.groupBy("digest")
        .agg(
            F.max(F.struct("doc_id", "row", "sketch", "places")).alias("best"),
            F.count("*").alias("rows"),
        )
        .selectExpr(
            "digest",
            "rows",
            "best.doc_id",
            "best.row AS node",
            "best.sketch",
            "best.places",
        )
    )
    components = _find_duplicate_components(docs, nodes, config, block_size)

    # Most clusters are singletons, so build the lookup only for documents that have duplicates.
    members = nodes.join(components, "node", "left").filter(
        "rows > 1 OR leader IS NOT NULL"
    )
    members = store(
        members.selectExpr(
            "digest", "rows", "doc_id", "node", "coalesce(leader, node) AS leader"
        )
    )
    clusters = members.groupBy("leader").agg(
        F.expr("max(struct(doc_id, node)) AS best"), F.sum("rows").alias("size")
    )
    assignments = look_up(
        members.select("digest", "leader"),
        Lookup(store(clusters), ["leader"]),
        spread_by="digest",
    )
    return look_up(
        sketched, Lookup(store(assignments), ["digest"], "left"), spread_by="row"
    ).selectExpr(
        "doc_id",
        "if(best IS NULL, doc_id, best.doc_id) AS class_id",
        "coalesce(size, 1) AS class_size",
        "coalesce(best.node = row, true) AS kept",
        "digest",
    )


def drop_near_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Return one row, with all its columns, per cluster found by :func:`cluster_near_duplicates`."""
    representatives = (
        cluster_near_duplicates(docs, config).filter("kept").select("doc_id", "digest")
    )
    return fetch_documents(docs, representatives).select("document.*")


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, config: LshConfig, block_size: int
) -> DataFrame:
    """Return ``node`` and its component id, ``leader``, for each node that has a near duplicate."""
    members = store(_get_bucket_members(nodes, config, block_size))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "node", "doc_id", "digest"
    )
    candidate_docs = fetch_documents(docs.select("doc_id", "text"), candidates)
    texts = store(
        candidate_docs.select("node", valid_utf8_text("document.text").alias("text"))
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        sketched = tiles.join(nodes.select("node", "sketch"), "node").withColumn(
            "other", F.explode("meets")
        )
        tile_rows = sketched.withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        ).drop("meets", "other")
        prefiltered = map_groups(
            tile_rows, TILE_KEYS, config.screen, CANDIDATE_SCHEMA, ["block", "node"]
        )
        return store(
            map_groups(
                prefiltered.join(texts, "node"),
                TILE_KEYS,
                config.verify,
                LINK_SCHEMA,
                ["slot"],
            )
        )

    edges = find_edges(_plan_initial_tiles(members))
    components = connected_components(edges)
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    extra_edges = find_edges(
        _plan_remaining_tiles(multi_block_members, components, block_size)
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _get_bucket_members(
    nodes: DataFrame, config: LshConfig, block_size: int
) -> DataFrame:
    """Return the members of each multi-node bucket, with the bucket's ``hub`` and number of ``blocks``."""
    width = config.band_registers
    banded = nodes.withColumn(
        "band", F.explode(F.lit(list(range(config.bands))))
    ).selectExpr(
        "node",
        "places",
        "band",
        f"xxhash64(band, substring(sketch, band * {width} + 1, {width})) AS bucket",
    )
    buckets = (
        banded.groupBy("bucket")
        .agg(
            F.min("node").alias("hub"),
            F.sum("places").alias("all_places"),
            F.count("*").alias("nodes"),
        )
        .filter("nodes > 1")
        .select(
            "bucket", "hub", F.ceil(F.col("all_places") / block_size).alias("blocks")
        )
    )
    # Joining directly to the aggregate would send a skewed bucket to a single task, which AQE cannot split.
    return look_up(banded, Lookup(store(buckets), ["bucket"]), spread_by="node")


def _hash_to_block(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _plan_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and the blocks to compare it with (``meets``) in the first pass.

    A single-block bucket is compared with itself. In larger buckets, each block is compared with the hub.
    """
    is_hub = F.expr("blocks > 1 AND node = hub")
    all_blocks = F.expr("sequence(0, blocks - 1)")
    return members.select(
        "bucket",
        "band",
        "node",
        F.col("node").alias("group"),
        F.when(is_hub, _HUB_BLOCK).otherwise(_hash_to_block("blocks")).alias("block"),
        F.when(is_hub | (F.col("blocks") == 1), all_blocks)
        .otherwise(F.lit([_HUB_BLOCK]))
        .alias("meets"),
    )


def _plan_remaining_tiles(
    members: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Plan the second pass, which covers *loose* nodes: those outside their bucket's largest component.

    Loose blocks are compared with all blocks; the remaining blocks are compared only with loose blocks.
    """
    members = store(
        members.join(components, "node", "left").withColumn(
            "group", F.coalesce("leader", "node")
        )
    )
    buckets = (
        members.groupBy("bucket", "group")
        .agg(F.sum("places").alias("places"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("places", "group"))["group"].alias("largest"),
            F.ceil(F.max("places") / block_size).alias("settled_blocks"),
            F.ceil((F.sum("places") - F.max("places")) / block_size).alias(
                "loose_blocks"
            ),
        )
        .filter("loose_blocks > 0")
    )
    is_loose = F.col("group") != F.col("largest")
    loose_blocks = F.col("loose_blocks")
    block = F.when(is_loose, _hash_to_block(loose_blocks)).otherwise(
        loose_blocks + _hash_to_block("settled_blocks")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        loose_blocks + F.when(is_loose, F.col("settled_blocks")).otherwise(0) - 1,
    )
    joined = look_up(members, Lookup(store(buckets), ["bucket"]), spread_by="node")
    return joined.select(
        "bucket",
        "band",
        "node",
        "group",
        block.alias("block"),
        paired_blocks.alias("meets"),
    )
