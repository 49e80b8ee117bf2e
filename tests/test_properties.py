"""Property-based tests that check invariants against generated rows."""

from hypothesis import given, settings
from hypothesis import strategies as st

from racklens.analytics.trends import compute_assortment_churn
from racklens.catalog.cleaning import clean_catalog, count_cleaning_outcomes
from racklens.catalog.periods import build_price_periods
from racklens.schemas import CATALOG, CATALOG_KEY, RAW_DETAILS, SNAPSHOT
from tests.support.awkward_shop import COMPOSITIONS
from tests.support.builders import article, make_detail, make_df
from tests.support.compare import assert_same_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

detail_columns = st.fixed_dictionaries(
    {
        "code": st.sampled_from(["0000001001", "1001", "0000001002", "12", "pending"]),
        "composition": st.sampled_from(COMPOSITIONS),
        "product_name": st.sampled_from(["Jeans", " JEANS"]) | st.text(max_size=3),
        "product_price": st.sampled_from([None, "20", "$20.0"])
        | st.text("012.$ ", max_size=4),
    }
)
histories = st.lists(
    st.builds(
        article,
        st.integers(1, 4),
        st.integers(0, 5),
        st.sampled_from([None, 10.0, 20.0]),
    ),
    min_size=8,
    max_size=30,
)


@few_examples
@given(
    st.lists(detail_columns, min_size=5, max_size=30), st.randoms(), st.integers(1, 5)
)
def test_cleaning_is_invariant_to_order_duplicates_and_partitioning(
    spark, details, rng, n_partitions
):
    rows = [make_detail(row_no, **values) for row_no, values in enumerate(details)]
    catalog = clean_catalog(make_df(spark, RAW_DETAILS, rows)).collect()
    shuffled_df = make_df(spark, RAW_DETAILS, rng.sample(rows * 2, 2 * len(rows)))
    assert_same_rows(clean_catalog(shuffled_df.repartition(n_partitions)), catalog)
    assert len({tuple(row[name] for name in CATALOG_KEY) for row in catalog}) == len(
        catalog
    )
    assert all(row.product_id == row.style_id * 1000 + row.color_id for row in catalog)
    n_details, *outcome_counts = count_cleaning_outcomes(shuffled_df).first()
    assert n_details == sum(outcome_counts) == 2 * len(rows) and outcome_counts[
        -1
    ] == len(catalog)


@few_examples
@given(histories)
def test_churn_accounts_for_all_articles_in_consecutive_snapshots(spark, rows):
    previous, seen = set(), set()
    for churn in (
        compute_assortment_churn(make_df(spark, CATALOG, rows))
        .orderBy(SNAPSHOT)
        .collect()
    ):
        current = {
            row["product_id"] for row in rows if row[SNAPSHOT] == churn[SNAPSHOT]
        }
        groups = (
            current,
            current - seen,
            current & previous,
            current & seen - previous,
            previous - current,
        )
        assert churn[1:] == tuple(map(len, groups))
        previous, seen = current, seen | current


@few_examples
@given(histories)
def test_each_observed_price_lies_in_exactly_one_period(spark, rows):
    periods = build_price_periods(make_df(spark, CATALOG, rows)).collect()
    priced_rows = [row for row in rows if row["product_price"]]
    priced_rows.sort(key=lambda row: row["product_price"], reverse=True)
    min_prices = {
        (row["product_id"], row[SNAPSHOT]): row["product_price"] for row in priced_rows
    }
    for (product_id, snapshot_ts), price in min_prices.items():
        matching_prices = [
            period.price
            for period in periods
            if period.product_id == product_id and period.valid_from <= snapshot_ts
            if period.valid_to is None or snapshot_ts < period.valid_to
        ]
        assert matching_prices == [price]
    assert sum(period.n_snapshots for period in periods) == len(min_prices)
