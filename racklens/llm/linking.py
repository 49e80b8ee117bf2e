"""Shared near-duplicate helpers: size-bounded candidate tiles and connected-component IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    pmod,
    when,
    xxhash64,
)

from racklens.operators.bounded import broadcast_if_small
from racklens.operators.graphs import connected_components
from racklens.operators.joins import salted_join
from racklens.scratch import materialize


def build_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Group each bucket's members and probes into tiles: rows with two size-bounded arrays.

    Each entry has a `bucket`, an `item` and the flags `is_member` and `is_probe`, which may both be
    true. The result has the `bucket` and the arrays `members` and `probes`. Every member-probe pair
    in a bucket appears in exactly one row. A side with more than `tile_rows` items is
    hash-partitioned into slices of about that size. Each pair of member and probe slices forms a
    tile, which spreads a skewed bucket across many tasks.
    """

    def count_slices(flag_col: str):
        return ceil(count_if(flag_col) / tile_rows)

    def assign_slice(n_slices_col: str):
        return pmod(xxhash64("item"), col(n_slices_col))

    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(
            count_slices("is_member").alias("n_down"),
            count_slices("is_probe").alias("n_across"),
        )
        .filter("n_down > 1 OR n_across > 1")
    )
    sliced_entries = (
        entries.join(broadcast_if_small(materialize(skewed_buckets)), "bucket", "left")
        .fillna(1, ["n_down", "n_across"])
        .filter("n_down > 0 AND n_across > 0")
        .withColumn("down", when(col("is_member"), assign_slice("n_down")))
        .withColumn("across", when(col("is_probe"), assign_slice("n_across")))
    )
    # Replicate each member to every tile in its grid row, and each probe to every tile in its column.
    member_tiles = expr("sequence(down * n_across, down * n_across + n_across - 1)")
    probe_tiles = expr("sequence(across, n_down * n_across - 1, n_across)")
    tile_ids = array_union(
        coalesce(member_tiles, array()), coalesce(probe_tiles, array())
    )
    return (
        sliced_entries.withColumn("tile", explode(tile_ids))
        .repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(
            expr(
                "collect_list(item) FILTER (WHERE down = tile DIV n_across) AS members"
            ),
            expr(
                "collect_list(item) FILTER (WHERE across = tile % n_across) AS probes"
            ),
        )
        .filter("size(members) > 0 AND size(probes) > 0")
        .select("bucket", "members", "probes")
    )


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `id` in each `node`'s connected component.

    `edges` (`a`, `b`) must already be materialized. The added `component` column identifies the
    component even if all of its IDs are null.
    """
    labels = connected_components(edges)
    min_ids = (
        nodes.join(labels, "node").groupBy("component").agg(F.min("id").alias("leader"))
    )
    assignments = salted_join(labels, min_ids, ["component"])
    return nodes.join(assignments, "node", "left").select(
        *nodes.columns,
        coalesce("component", "node").alias("component"),
        coalesce("leader", "id").alias("component_id"),
    )
