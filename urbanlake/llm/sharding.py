"""Even shards by a k-d tree over document metadata."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlake.llm.common import numbered, written

#: Positions along a dimension.
BINS = 1024
METADATA = ("lang", "source", "length")


def _placed(value: Column) -> Column:
    return F.pmod(F.crc32(value.cast("binary")), F.lit(BINS)).cast("int")


def text_groups(docs: DataFrame) -> DataFrame:
    """Each distinct text with the bytes of all its copies and its place in every dimension.

    Copies stay together, so a group takes the least language and source among them. ``text``
    itself is the last dimension: it parts groups whose metadata are all equal.
    """
    sized = F.sum("size").alias("bytes")
    groups = docs.groupBy("text_hash", "text_crc32", "size").agg(sized, F.min("lang").alias("lang"), F.min("source").alias("source"))
    return groups.select(
        "text_hash", "text_crc32", "size", "bytes",
        F.array(
            _placed(F.coalesce("lang", F.lit(""))),
            _placed(F.coalesce("source", F.lit(""))),
            F.least(F.lit(BINS - 1), (F.log2("size") * 40).cast("int")),
            F.pmod("text_hash", F.lit(BINS)).cast("int"),
        ).alias("place"),
    )


def _split(bins: list[dict[int, int]]) -> tuple[int, int] | None:
    """The widest metadata dimension that has an extent, and its weighted median."""
    widths = [max(b) - min(b) for b in bins]
    widest = max(range(len(METADATA)), key=lambda d: widths[d])
    dimension = widest if widths[widest] else len(METADATA)
    if not widths[dimension]:
        return None
    values, total, below = sorted(bins[dimension]), sum(bins[dimension].values()), 0
    best = None
    for value in values[:-1]:
        below += bins[dimension][value]
        if best is None or abs(2 * below - total) < best[0]:
            best = (abs(2 * below - total), value)
    return dimension, best[1]


def tree_leaves(groups: DataFrame, target: float, max_depth: int = 12) -> tuple[DataFrame, dict[int, int]]:
    """``groups`` with the column ``leaf``, and the bytes of every leaf.

    Each round sums bytes by node, dimension and position; these sums, not the groups, reach the
    driver, at most ``BINS`` for each dimension of a node. Nodes above ``target`` bytes are split at
    the weighted median of their widest dimension until none is left or one text fills the node.
    """
    routed = groups.withColumns({"leaf": F.lit(1), "_open": F.lit(True)})
    leaves: dict[int, int] = {}
    for depth in range(max_depth + 1):
        parts = routed.where("_open").select("leaf", "bytes", F.posexplode("place").alias("dimension", "position"))
        nodes: dict[int, list[dict[int, int]]] = {}
        for r in parts.groupBy("leaf", "dimension", "position").agg(F.sum("bytes").alias("bytes")).collect():
            nodes.setdefault(r["leaf"], [{} for _ in range(len(METADATA) + 1)])[r["dimension"]][r["position"]] = r["bytes"]
        splits = []
        for node, bins in nodes.items():
            weight = sum(bins[0].values())
            split = _split(bins) if weight > target and depth < max_depth else None
            if split:
                splits.append((node, *split))
            else:
                leaves[node] = weight
        if not splits:
            break
        table = groups.sparkSession.createDataFrame(splits, "leaf int, _dimension int, _median int")
        right = (F.get("place", F.col("_dimension")) > F.col("_median")).cast("int")
        deeper = routed.join(F.broadcast(table), "leaf", "left").select(
            *groups.columns, F.coalesce(2 * F.col("leaf") + right, F.col("leaf")).alias("leaf"), F.col("_median").isNotNull().alias("_open")
        )
        routed = written(groups.sparkSession, deeper, "shard_tree")
    return routed, leaves


def deal_leaves(leaves: dict[int, int], shards: int) -> dict[int, int]:
    """A shard for each leaf: the largest first, to the shard with the fewest bytes."""
    filled = [(0, shard) for shard in range(shards)]
    dealt = {}
    for leaf in sorted(leaves, key=lambda n: (-leaves[n], n)):
        size, shard = heapq.heappop(filled)
        dealt[leaf] = shard
        heapq.heappush(filled, (size + leaves[leaf], shard))
    return dealt


def shard_documents(docs: DataFrame, shards: int = 8, leaves_per_shard: int = 64) -> DataFrame:
    """All ``docs`` in ``shards`` shards of nearly equal bytes, equal texts together.

    A document's size is its UTF-8 bytes plus 1; null texts count as empty. Returns ``doc_id``,
    ``size``, ``text_crc32``, ``law`` (``bytes``: sizes are even), ``shard``, ``slot`` (gapless
    from 0 in each shard) and ``grown_shard`` (null: adding a shard deals anew). Shards can
    differ by the largest leaf, or by one text with all its copies where that is larger. Repeated
    rows take a slot each; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", "lang", "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sized = written(docs.sparkSession, sized, "shard_sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = written(docs.sparkSession, text_groups(sized), "shard_groups")
    routed, leaves = tree_leaves(groups, total / (shards * leaves_per_shard))
    dealt = docs.sparkSession.createDataFrame(list(deal_leaves(leaves, shards).items()), "leaf int, shard int")
    keys = ["text_hash", "text_crc32", "size"]
    homes = routed.join(F.broadcast(dealt), "leaf").select(*keys, "shard")
    placed = sized.select("doc_id", *keys).join(homes, keys)
    numbered_rows = numbered(written(docs.sparkSession, placed, "shard_rows"), ["shard"], ["doc_id", "text_hash"], "slot")
    return numbered_rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
