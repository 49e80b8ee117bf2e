import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from racklens.llm import jobs
from racklens.llm.hamming import (
    allocate_thresholds,
    choose_partition_count,
    group_bits,
    link_fingerprints,
    plan_partitions,
)
from racklens.llm.linking import build_tiles
from racklens.llm.simhash import drop_near_duplicates, find_near_duplicates, fingerprint
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    generate_text,
    reference_connected_components,
    read_sample_rows,
    table,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_links(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    )


def make_nodes_df(spark, fingerprints: list[int]):
    return table(
        spark,
        "node long",
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "one Two", "a b c d", "a a a a b", generate_text(1, 500)],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_job_matches_brute_force(spark, data_root):
    docs = read_sample_rows(data_root / "sf0.01", "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    components = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in brute_force_links(fingerprints, 3)]
    )
    expected = {
        n: (n, f"{value:016x}", components[n]) for n, value in zip(ids, fingerprints)
    }
    assert (
        index_by_id(jobs.find_near_duplicates(spark, str(data_root / "sf0.01")))
        == expected
    )


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_components_match_brute_force_on_skewed_fingerprints(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(40) for _ in range(3000)]
    for _ in range(1500):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    edges = link_fingerprints(
        make_nodes_df(spark, fingerprints), max_distance, tile_rows=200
    ).collect()
    actual = reference_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    reference_edges = [
        (fingerprints[a], fingerprints[b])
        for a, b in brute_force_links(fingerprints, max_distance)
    ]
    assert actual == reference_connected_components(fingerprints, reference_edges)


def test_threshold_allocation_skips_skewed_bit_partition(spark):
    rng = random.Random(0)
    fingerprints = [
        rng.getrandbits(48) | rng.choice([0, 0xFFFF << 48]) for _ in range(8000)
    ]
    partitions = plan_partitions(make_nodes_df(spark, fingerprints), 3)
    values = np.array(fingerprints, np.uint64)
    thresholds = allocate_thresholds(
        [partition.costs(values) for partition in partitions]
    )
    assert sorted(partitions[0].bits) == list(range(48, 64))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    allocations = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    for column, thresholds in enumerate(allocate_thresholds(list(costs)).T):
        optimal = min(
            allocations, key=lambda units: costs[range(3), units, column].sum()
        )
        assert tuple(thresholds + 1) == optimal


def test_partitions_cover_all_bits_and_widen_with_corpus_size():
    assert sorted(sum(group_bits(np.zeros((64, 64)), 0, 3), [])) == list(range(64))
    assert [choose_partition_count(n, 3) for n in (10**5, 10**8, 10**11)] == [4, 3, 2]


def test_tiles_split_skewed_bucket_and_cover_each_pair_once(spark):
    entries = spark.range(600).selectExpr(
        "if(id < 500, 0, id % 7) AS bucket",
        "id AS item",
        "id % 3 > 0 AS is_member",
        "id % 2 = 0 AS is_probe",
    )
    tiles = build_tiles(entries, 50).collect()
    rows = entries.collect()
    pairs = [(a, b) for a, b in product(rows, rows) if a.bucket == b.bucket]
    expected = [
        (a.item, b.item, a.bucket) for a, b in pairs if a.is_member and b.is_probe
    ]
    actual = [
        pair
        for tile in tiles
        for pair in product(tile.members, tile.probes, [tile.bucket])
    ]
    assert sorted(actual) == expected
    assert (
        max(len(side) for tile in tiles for side in (tile.members, tile.probes)) <= 100
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    a, b, c, d = (generate_text(seed, 3000, 10**6) for seed in range(4))
    rows = [
        (5, a),
        (2, a + " more"),
        (7, a),
        (3, b),
        (3, b),
        (None, c),
        (None, a),
        (7, d),
    ]
    rows += [(8, None), (9, ""), (10, generate_text(9, 300_000, 10**6))]
    docs = table(spark, "doc_id long, text string", rows)
    docs = docs.withColumns({name: lit(name) for name in ("id", "fingerprint", "doc")})
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [rows[1], rows[3], rows[5], rows[7], rows[8], rows[10]]
    assert sorted(
        (tuple(row[:2]) for row in deduplicated.collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0
