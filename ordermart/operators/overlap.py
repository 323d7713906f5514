"""An exact set-similarity join that finds item pairs with several owners in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup_join
from ordermart.operators.keyed import top_per_key
from ordermart.session import stage_as_parquet


def overlapping_pairs(
    owner_items: DataFrame, min_overlap: int, tile_size: int = 512
) -> DataFrame:
    """Find item pairs with at least `min_overlap` (2 or more) common owners in distinct (`owner`, `item`) rows.

    Returns `item_a` < `item_b`, `common_owners`, and the owner counts `owners_a` and `owners_b`.
    `owner_items` is read several times, so pass a stored or checkpointed table.

    A self-join on owner is quadratic in the largest owner's item count. This uses the prefix filter of
    Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006) instead:
    an item's `min_overlap - 1` largest owners form its suffix and the rest its prefix. A qualifying pair
    must share a prefix owner, so candidates are generated from prefixes only and then verified
    against the suffix owners. The largest owners overall never generate candidates.
    """
    if min_overlap < 2:
        raise ValueError(
            "at_least must be 2 or more: with 1, the answer is every pair of every owner"
        )
    owner_sizes = owner_items.groupBy("owner").agg(F.expr("count(*) AS size"))
    with_size = lookup_join(owner_items, owner_sizes, ["owner"], "inner")

    largest_owners = top_per_key(
        with_size, ["item"], [F.desc("size"), F.desc("owner")], min_overlap - 1
    )
    suffixes = largest_owners.groupBy("item").agg(
        F.expr("collect_list(owner) AS set_aside"),
        F.expr("min(struct(size, owner)) AS cut"),
    )
    frequent_items = (
        owner_items.groupBy("item")
        .agg(F.expr("count(*) AS owners"))
        .filter(f"owners >= {min_overlap:d}")
    )
    items = stage_as_parquet(frequent_items.join(suffixes, "item"), "items")

    prefixes = lookup_join(
        with_size, items.select("item", "cut"), ["item"], "inner"
    ).filter("struct(size, owner) < cut")
    candidates = _count_candidate_pairs(prefixes, tile_size)
    for side in "ab":
        aliased_items = items.toDF(*(f"{name}_{side}" for name in items.columns))
        candidates = lookup_join(candidates, aliased_items, [f"item_{side}"], "inner")

    # Common owners in both prefixes are already counted in `proposals`. All others are in the suffix
    # of the item with the lower cutoff.
    probes = candidates.selectExpr(
        "*",
        "if(cut_a <= cut_b, item_b, item_a) AS item",
        "explode(if(cut_a <= cut_b, set_aside_a, set_aside_b)) owner",
    )
    return (
        lookup_join(
            probes, owner_items.withColumn("held", F.lit(True)), ["owner", "item"]
        )
        .groupBy("item_a", "item_b", "owners_a", "owners_b")
        .agg(F.expr("max(proposals) + count(held) AS common_owners"))
        .filter(f"common_owners >= {min_overlap:d}")
    )


def _count_candidate_pairs(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Count the shared prefix owners per item pair, salting the join key with `tile` to split large owners."""
    with_salt_count = prefixes.selectExpr(
        "owner", "item", f"(size + {tile_size - 1:d}) DIV {tile_size:d} AS tiles"
    )
    salted = with_salt_count.selectExpr(
        "owner", "item AS item_a", "pmod(xxhash64(item), tiles) AS tile"
    )
    replicated = with_salt_count.selectExpr(
        "owner", "item AS item_b", "explode(sequence(0L, tiles - 1)) AS tile"
    )
    return (
        replicated.hint("merge")
        .join(salted, ["owner", "tile"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.expr("count(*) AS proposals"))
    )
