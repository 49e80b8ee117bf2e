"""Check the generic operators against brute-force results, using many small partitions."""

import random
from collections import Counter, defaultdict
from itertools import count, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from racklens.operators import blocks, graphs
from racklens.operators.bounded import semi_join, broadcast_if_small
from racklens.operators.joins import ROWS_PER_SALT_SETTING, salted_join
from racklens.operators.numbering import number_rows
from racklens.operators.quantiles import exact_quantiles
from racklens.operators.rows import keep_first, top_n_per_group, zip_lists
from racklens.operators.similarity import candidate_pairs, approx_similarity_join
from tests.support.builders import table
from tests.support.compare import (
    assert_same_rows,
    get_final_plan,
    count_scanned_rows,
    to_sorted_tuples,
)


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_keep_first_treats_null_keys_as_equal(spark):
    df = table(
        spark, "key string, n int", [(None, 1), (None, 2), ("a", 3), ("a", 3), ("b", 0)]
    )
    deduplicated = keep_first(df, ["key"], [desc("n")])
    assert_same_rows(deduplicated, [(None, 2), ("a", 3), ("b", 0)])


def test_top_n_per_group_ranks_within_each_group(spark):
    df = table(spark, "key string, n int", [("a", 5), ("a", 1), ("a", 3), ("b", 9)])
    ranked = top_n_per_group(df, ["key"], ["n"], 2, "rank")
    assert_same_rows(ranked, [("a", 1, 1), ("a", 3, 2), ("b", 9, 1)])


@pytest.mark.parametrize(("fill_forward", "padding"), [(False, None), (True, "x")])
def test_zip_lists_pads_within_a_row_only(spark, fill_forward, padding):
    df = table(
        spark,
        "id int, a array<string>, b array<string>",
        [(1, ["p", "q"], ["x"]), (2, ["r"], None), (3, [], None)],
    )
    zipped = zip_lists(df, ["id"], {"a": col("a"), "b": col("b")}, "pos", fill_forward)
    assert_same_rows(
        zipped, [(1, 0, "p", "x"), (1, 1, "q", padding), (2, 0, "r", None)]
    )


@pytest.mark.parametrize("n_values", [0, 1, 3, 1_100_000])
def test_semi_join_handles_any_number_of_keys(spark, n_values):
    keys = spark.range(0, 2 * n_values, 2).union(table(spark, "id long", [(None,)]))
    count_df = semi_join(spark.range(2_500_000), keys, "id").groupBy().count()
    assert ("BroadcastHashJoin" in get_final_plan(count_df)) == (n_values == 3)
    assert count_df.collect() == [(n_values,)]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, limit, is_broadcast):
    joined = spark.range(100).join(broadcast_if_small(spark.range(10), limit), "id")
    assert ("BroadcastHashJoin" in get_final_plan(joined)) == is_broadcast


def test_broadcast_if_small_does_not_broadcast_wide_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    wide_df = spark.range(10).selectExpr(
        "id", "struct(repeat('x', 4000000 + int(id))) AS `a.b`"
    )
    joined = spark.range(100).join(broadcast_if_small(wide_df), "id").select("id")
    assert "BroadcastHashJoin" not in get_final_plan(joined)


@pytest.fixture
def skewed_rows(spark, configure):
    configure(ROWS_PER_SALT_SETTING, 50)
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 = 0 THEN NULL ELSE id % 500 END"
    return spark.range(6000).selectExpr("id", f"{key_expr} AS key")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, how):
    values = [(0, -1), (None, -2), *((n, n) for n in range(400))]
    lookup = table(spark, "key int, value int", values)
    salted = salted_join(skewed_rows, lookup, ["key"], how)
    assert_same_rows(salted, skewed_rows.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed_rows):
    lookup = spark.range(500).toDF("key")
    joined = salted_join(skewed_rows, lookup, ["key"], "left")
    partition_sizes = Counter(to_sorted_tuples(joined.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 1.5 * 6000 / 8


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(skewed_rows):
    with pytest.raises(ValueError, match="'inner' or 'left'"):
        salted_join(skewed_rows, skewed_rows, ["key"], "full")


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randrange(-3, 9) for _ in range(500)],
        "one band": [30 + rng.random() / 1000 for _ in range(200)],
        "ties": [rng.choice([0.0, -0.0, 19.99, 29.99, None]) for _ in range(101)],
        "extremes": [-1e308, 1e308],
        "unpriced": [None, None],
        None: [7.0],
    }
    rows = [(key, value, rng.randint(1, 3)) for key in groups for value in groups[key]]
    probs = [0, 0.1, 0.25, 0.5, 0.75, 1]
    expected = []
    for group in groups:
        values = [
            value for key, value, weight in rows if key == group for _ in range(weight)
        ]
        non_null = [value / 4 for value in values if value is not None]
        quantiles = (
            (np.quantile(non_null, probs) * 4).tolist()
            if non_null
            else [None] * len(probs)
        )
        expected.append((group, len(values), len(non_null), *quantiles))
    weighted = table(spark, "key string, price double, weight int", rows)
    probs_by_name = {f"q{i}": prob for i, prob in enumerate(probs)}
    assert_same_rows(
        exact_quantiles(weighted, ["key"], "price", probs_by_name, "weight"), expected
    )


def test_number_rows_is_consecutive_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), rng.random()) for _ in range(900)
    ]
    by_key = defaultdict(list)
    for key, value in rows:
        by_key[key].append(value)
    expected = [
        (key, value, number)
        for key, values in by_key.items()
        for number, value in enumerate(sorted(values, reverse=True))
    ]
    numbered = number_rows(
        table(spark, "key string, x double", rows), ["key"], [desc("x")], "n"
    )
    assert_same_rows(numbered, expected)


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


@pytest.fixture(params=[20, 10_000])
def block_size(request, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    monkeypatch.setattr(graphs, "MIN_BLOCK_ROWS", request.param)
    monkeypatch.setattr(graphs, "MAX_BLOCK_BATCHES", 1)
    monkeypatch.setattr(graphs, "NEIGHBOURHOOD_NODES", 5 * request.param)


def test_connected_components_on_chains_hubs_and_random_edges(spark, block_size):
    rng = random.Random(3)
    nodes = [str(number) for number in rng.sample(range(10_000), 1000)]
    edges = [
        *pairwise(nodes[:400]),
        *((nodes[400], leaf) for leaf in nodes[400:700]),
        *(tuple(rng.choices(nodes[700:], k=2)) for _ in range(160)),
        ("alone", "alone"),
    ]
    actual = defaultdict(list)
    labels = graphs.connected_components(table(spark, "a string, b string", edges))
    for node, label in to_sorted_tuples(labels):
        actual[label].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def reference_hops(links, sources):
    hops = dict.fromkeys(sources, 0)
    for node in (queue := list(hops)):
        for target in links.get(node, []):
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops.items()


def spark_hops(spark, links, sources):
    nodes = table(spark, "node int, links array<int>", list(links.items()))
    return graphs.hop_counts(
        nodes, table(spark, "node int", [(node,) for node in sources])
    )


def test_hop_counts_finds_shortest_paths_with_cycles_and_dead_ends(spark, block_size):
    rng = random.Random(6)
    links = {
        node: [node + 1, *rng.choices(range(330), k=node % 3)] for node in range(300)
    }
    links |= {7: [], 8: [8, 8], 400: [0]}
    sources = [0, 0, 150, 999]
    assert_same_rows(spark_hops(spark, links, sources), reference_hops(links, sources))


def test_long_chain_does_not_need_one_iteration_per_hop(spark, monkeypatch):
    monkeypatch.setattr(graphs, "NEIGHBOURHOOD_NODES", 1024)
    links = {node: [node + 1, 0] for node in range(5000)}
    hops = spark_hops(spark, links, [0])
    assert_same_rows(hops, reference_hops(links, [0]))
    assert len({file.rpartition("/")[0] for file in hops.inputFiles()}) < 50


def test_each_iteration_writes_only_newly_reached_nodes(spark):
    chain = [17, 9000, 3000, 19_000, 6000, 12_000]
    links = dict.fromkeys(range(20_000), []) | {
        a: [b, chain[0]] for a, b in pairwise(chain)
    }
    hops = spark_hops(spark, links, chain[:1])
    written = spark.read.parquet(*hops.inputFiles()).select("node", "hops")
    assert_same_rows(written, reference_hops(links, chain[:1]))


def make_scattered_chain(
    n_nodes: int, n_hops: int, feeds_chain: bool
) -> tuple[dict, list[int]]:
    """Return the adjacency lists and sources for a chain of widely spaced node IDs.

    If `feeds_chain` is set, every unreachable node links to the head of the chain.
    """
    chain = [
        hop * 7 % (n_hops + 1) * (n_nodes // (n_hops + 1)) for hop in range(n_hops + 1)
    ]
    default_links = dict.fromkeys(range(n_nodes), chain[:1] if feeds_chain else [])
    return default_links | {a: [b] for a, b in pairwise(chain)}, chain[:1]


@pytest.fixture
def block_reads(monkeypatch) -> list:
    """Record the rows scanned in each BFS iteration: first for reached nodes, then for links."""
    scan_counts = []

    def recording_selector(block_ids):
        select = blocks.block_selector(block_ids)

        def record_scan(df):
            scan_counts.append(count_scanned_rows(select(df)))
            return select(df)

        return record_scan

    monkeypatch.setattr(graphs, "block_selector", recording_selector)
    return scan_counts


def test_linked_nodes_share_a_block_regardless_of_id_distance(spark, block_reads):
    links, sources = make_scattered_chain(100_000, 30, feeds_chain=False)
    assert_same_rows(spark_hops(spark, links, sources), reference_hops(links, sources))
    assert len(block_reads) == 2


def test_rows_scanned_per_iteration_do_not_grow_with_unreachable_nodes(
    spark, block_reads, monkeypatch
):
    monkeypatch.setattr(graphs, "NEIGHBOURHOOD_NODES", 500)
    # When every node is a hub, blocks are assigned by node ID, so each hop enters another block.
    monkeypatch.setattr(graphs, "HUB_LINKS", 1)
    for n_nodes in (5000, 100_000):
        links, sources = make_scattered_chain(n_nodes, 4, feeds_chain=True)
        assert_same_rows(
            spark_hops(spark, links, sources), reference_hops(links, sources)
        )
    assert len(block_reads) >= 20 and 0 < max(block_reads) <= 1000


@pytest.mark.parametrize("hubs", [[], [-1]])
def test_random_chain_across_many_blocks_needs_few_iterations(spark, monkeypatch, hubs):
    monkeypatch.setattr(graphs, "NEIGHBOURHOOD_NODES", 5000)
    iterations = count(1)

    def selector_with_limit(block_ids):
        assert next(iterations) <= 30
        return blocks.block_selector(block_ids)

    monkeypatch.setattr(graphs, "block_selector", selector_with_limit)
    chain = random.Random(8).sample(range(10**6), 12_000)
    links = {node: [target, *hubs] for node, target in pairwise(chain)}
    assert_same_rows(
        spark_hops(spark, links, chain[:1]), reference_hops(links, chain[:1])
    )


def test_hop_counts_is_exact_on_random_graph_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(graphs, "NEIGHBOURHOOD_NODES", 100)
    monkeypatch.setattr(graphs, "HUB_LINKS", 9)
    rng = random.Random(9)
    links = {
        node: rng.choices(range(500), k=rng.randrange(1, 7)) for node in range(450)
    }
    assert_same_rows(spark_hops(spark, links, [0, 1]), reference_hops(links, [0, 1]))


@pytest.mark.parametrize("n_wanted", [0, 3, 100, 1000])
def test_block_selector_handles_any_number_of_blocks(
    spark, tmp_path, monkeypatch, n_wanted
):
    monkeypatch.setattr(blocks, "MAX_RANGES", 4)
    df = spark.range(6000).selectExpr("id", "id DIV 2 - 1000 AS block")
    blocks.append_blocks(df, str(tmp_path), page_rows=100)
    select = blocks.block_selector(
        spark.range(n_wanted).selectExpr("id * 3 - 1000 AS block")
    )
    selected = select(spark.read.parquet(str(tmp_path))).select("id")
    assert_same_rows(
        selected, [(6 * n + offset,) for n in range(n_wanted) for offset in (0, 1)]
    )
    assert n_wanted == 1000 or count_scanned_rows(selected) < 1000


def test_candidate_pairs_prunes_most_pairs_of_long_unrelated_sets(spark):
    rng = random.Random(5)
    words = [f"w{number}" for number in range(200)]
    sides = ([(sorted(rng.sample(words, 14)),) for _ in range(1000)] for _ in range(2))
    left, right = (table(spark, "words array<string>", sets) for sets in sides)
    assert candidate_pairs(left, right, 0.7).count() < 0.001 * 1000 * 1000


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_approx_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(4)
    words = [f"w{number}" for number in range(60)]
    base_sets = [rng.sample(words, size) for size in [*range(1, 20), 40]]

    def make_variants():
        mutated = (
            base[rng.randrange(4) :] + rng.sample(words, rng.randrange(3))
            for base in base_sets * 5
        )
        return {frozenset(tokens) for tokens in [*mutated, *base_sets, []]}

    left, right = make_variants(), make_variants()
    expected = [
        (sorted(a), sorted(b), len(a & b) / len(a | b))
        for a, b in product(left, right)
        if a and len(a & b) / len(a | b) >= threshold
    ]
    dfs = [
        table(
            spark,
            "words array<string>",
            [(sorted(tokens),) for tokens in side] + [(None,)],
        )
        for side in (left, right)
    ]
    assert threshold in {similarity for _, _, similarity in expected}
    assert_same_rows(approx_similarity_join(*dfs, threshold), expected)


def test_approx_similarity_join_does_not_truncate_long_sets(spark):
    words = sorted(f"w{number}" for number in range(20_000))
    left = table(spark, "words array<string>", [(words,)])
    right = table(spark, "words array<string>", [(words[:14_000],), (words[:13_999],)])
    assert to_sorted_tuples(
        approx_similarity_join(left, right, 0.7).select("similarity")
    ) == [(0.7,)]
