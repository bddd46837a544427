"""Count co-occurrences of item pairs across owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.joins import lookup
from chartmill.scratch import materialize


def find_frequent_pairs(
    owner_items: DataFrame, min_support: int, tile_size: int = 64
) -> DataFrame:
    """Return all item pairs that co-occur for at least `min_support` owners, with exact counts.

    `owner_items(owner, item)` must be deduplicated and is scanned several times. The result has
    columns `item_a`, `item_b`, `owners_both`, `owners_a` and `owners_b`, with `item_a < item_b`.

    Three optimisations limit skew from owners with many items. Items below the minimum support
    are pruned first. The `min_support - 1` largest owners are excluded from candidate generation,
    since every frequent pair must also occur for another owner; they only add to the counts of
    existing candidates. Each remaining owner's items are split into tiles of about `tile_size`
    items, so that pair generation is spread across tasks.
    """
    item_support = owner_items.groupBy("item").agg(F.count("*").alias("owners"))
    frequent_items = item_support.filter(F.col("owners") >= min_support)
    owner_sizes = owner_items.groupBy("owner").agg(F.count("*").alias("size"))
    top_owners = [
        row.owner
        for row in owner_sizes.orderBy(F.desc("size"), "owner").take(min_support - 1)
    ]
    is_top_owner = F.col("owner").isin(top_owners)

    candidate_items = lookup(
        owner_items.filter(~is_top_owner), frequent_items, ["item"], "left_semi"
    )
    pairs = _count_by_tiles(
        lookup(candidate_items, owner_sizes, ["owner"], "inner"), tile_size
    )
    item_stats = owner_items.groupBy("item").agg(
        F.count("*"), F.collect_set(F.when(is_top_owner, F.col("owner")))
    )
    for side in ("a", "b"):
        side_stats = item_stats.toDF(
            f"item_{side}", f"owners_{side}", f"largest_{side}"
        )
        pairs = lookup(pairs, side_stats, [f"item_{side}"], "inner")
    pair_support = F.col("proposers") + F.size(
        F.array_intersect("largest_a", "largest_b")
    )
    pair_counts = pairs.select(
        "item_a", "item_b", pair_support.alias("owners_both"), "owners_a", "owners_b"
    )
    return pair_counts.filter(F.col("owners_both") >= min_support)


def _count_by_tiles(owner_items: DataFrame, tile_size: int) -> DataFrame:
    """Count the owners of each item pair in `owner_items(owner, item, size)` as `proposers`."""
    tile_id = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / tile_size))
    tiles = owner_items.groupBy("owner", tile_id.alias("tile")).agg(
        F.collect_list("item").alias("items")
    )
    tiles = materialize(tiles, "tiles")
    replicated_tiles = tiles.filter("tile > 0").selectExpr(
        "owner", "explode(sequence(0, tile - 1)) AS tile", "items AS others"
    )
    cross_tile = replicated_tiles.join(tiles, ["owner", "tile"]).selectExpr(
        "explode(items) AS item", "others"
    )
    within_tile = tiles.selectExpr("items", "posexplode(items) AS (at, item)")
    within_tile = within_tile.selectExpr("item", "slice(items, 1, at) AS others")
    return (
        within_tile.union(cross_tile)
        .selectExpr("item", "explode(others) AS other")
        .groupBy(
            F.least("item", "other").alias("item_a"),
            F.greatest("item", "other").alias("item_b"),
        )
        .agg(F.count("*").alias("proposers"))
    )
