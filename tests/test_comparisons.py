"""Price comparison and fabric change tracking across snapshots. All rows are synthetic."""

import random
from itertools import product

import pytest

from racklens.analytics.comparables import compare_prices
from racklens.operators.similarity import exact_similarity_join
from racklens.plans import streams
from racklens.schemas import CATALOG, RAW_DETAILS
from racklens.streaming.fabrics import FabricChangeTracker
from tests.support.builders import article, make_detail, make_df, table, week
from tests.support.compare import assert_matches_sql, assert_same_rows, to_sorted_tuples


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_exact_similarity_join_finds_all_pairs_for_short_and_long_sets(
    spark, threshold
):
    rng = random.Random(7)
    words = [f"w{number}" for number in range(70)]
    base_sets = [rng.sample(words, size) for size in [*range(16), 60]] * 8
    left, right = (
        {
            frozenset(base[rng.randrange(4) :] + words[: rng.randrange(4)])
            for base in base_sets
        }
        for _ in range(2)
    )
    expected = [
        (sorted(a), sorted(b), len(a & b) / len(a | b))
        for a, b in product(left, right)
        if a and len(a & b) / len(a | b) >= threshold
    ]
    dfs = (
        table(spark, "words array<string>", [(sorted(s),) for s in x])
        for x in (left, right)
    )
    assert threshold in {similarity for _, _, similarity in expected}
    assert_same_rows(exact_similarity_join(*dfs, threshold), expected)


def test_compare_prices_uses_lowest_price_of_each_best_match_in_same_snapshot(spark):
    offers = [(1, 0, 10.0, "a_b_c_x"), (1, 0, 8.0, "a_b_c_y"), (2, 0, 20.0, "a_b_c_y")]
    offers += [(3, 0, 0.0, "a_b_c"), (3, 1, 30.0, "c_b_a"), (2, 1, 1.0, "a_b_c_y")]
    offers += [(4, 0, 5.0, "_")]
    main = make_df(
        spark, CATALOG, [article(*row, product_name=name) for *row, name in offers] * 2
    )
    products = [
        (0, "r", "a_b_c", 7.0),
        (1, "r", "a_b_c", 60.0),
        (0, "free", "a_b_c", 0.0),
    ]
    products += [
        (0, "nameless", None, 1.0),
        (0, "wordless", "_", 1.0),
        (0, "far", "a_b", 1.0),
    ]
    columns = "scrapy_datetime timestamp_ntz, product_id string, product_name string"
    rival = table(
        spark, f"{columns}, product_price double", [(week(n), *r) for n, *r in products]
    )
    expected = [
        (week(0), "r", 7.0, 0.75, 2, 14.0, 0.5),
        (week(1), "r", 60.0, 1.0, 1, 30.0, 2.0),
    ]
    expected += [
        (week(0), key, 1.0, None, 0, None, None) for _, key, *_ in products[3:]
    ]
    assert_same_rows(compare_prices(main, rival), expected)


def test_late_rows_update_retract_and_restore_fabric_changes(spark, tmp_path):
    def process_batch(*records: tuple) -> list[tuple]:
        rows = [
            make_detail(row_no, snapshot=n, composition=text)
            for row_no, n, text in records
        ]
        tracker = FabricChangeTracker(spark, str(tmp_path))
        tracker.update(make_df(spark, RAW_DETAILS, rows).coalesce(1), batch_id=0)
        changes = tracker.read().select(
            "previous_datetime", "scrapy_datetime", "new_cotton"
        )
        return to_sorted_tuples(changes)

    initial = (
        (1, 0, "Cotton 100%"),
        (2, 1, "Wool 100%"),
        (3, 3, "Cotton 90%, Elastane 10%"),
    )
    assert process_batch(*initial) == [(week(0), week(3), 0.9)]
    assert process_batch((4, 2, "ELASTANE 10%, cotton 90%")) == [
        (week(0), week(2), 0.9)
    ]
    assert process_batch((5, 2, "Cotton 100%"), *initial) == [(week(2), week(3), 0.9)]


def test_stream_clean_details_supports_shares_by_name(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result = streams.stream_clean_details(spark, data_dir, shares_by_name=True)
    assert_matches_sql(result, "clean_catalog_by_material_name", data_dir)
