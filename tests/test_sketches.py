"""Tests that compare sketch-based estimates with exact results."""

import pandas as pd
import pytest

from racklens.analytics import sketches
from racklens.plans import reports
from racklens.schemas import SNAPSHOT
from racklens.sources.inputs import table_path
from tests.support import awkward_shop
from tests.support.builders import article, write_tables
from tests.support.compare import to_sorted_tuples

NO_FIT = "(none)"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path):
    return (
        str(data_root / "sf0.1")
        if request.param == "sample"
        else awkward_shop.write(tmp_path)
    )


def split_by_group(pdf: pd.DataFrame) -> dict:
    return dict(list(pdf.fillna({"fit": NO_FIT}).groupby([SNAPSHOT, "fit"])))


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    history = pd.read_parquet(table_path(data_dir, "catalog_history"))
    groups = split_by_group(history.dropna(subset="product_price"))
    estimates = split_by_group(
        reports.approx_price_quantiles(spark, data_dir).toPandas()
    )
    assert estimates.keys() == groups.keys()
    for group_key, quantiles in estimates.items():
        prices = groups[group_key].product_price
        quantiles = quantiles.sort_values("pct")
        assert (
            list(quantiles.pct) == [10, 25, 50, 75, 90]
            and quantiles.price.is_monotonic_increasing
        )
        for row in quantiles.itertuples():
            assert row.n_priced == len(prices) and row.price in prices.values
            assert (prices < row.price).mean() * 100 <= row.pct + 1
            assert (prices <= row.price).mean() * 100 >= row.pct - 1


def test_approx_distinct_article_counts_are_within_five_percent(spark, data_dir):
    groups = split_by_group(pd.read_parquet(table_path(data_dir, "catalog_history")))
    estimates = split_by_group(
        reports.approx_distinct_articles(spark, data_dir).toPandas()
    )
    assert estimates.keys() == groups.keys()
    seen_by_fit = {}
    for (snapshot_ts, fit), rows in groups.items():
        seen_by_fit[fit] = seen_by_fit.get(fit, set()) | set(rows.product_id)
        (estimate,) = estimates[snapshot_ts, fit][
            ["n_articles", "n_articles_so_far"]
        ].values.tolist()
        assert estimate == pytest.approx(
            [rows.product_id.nunique(), len(seen_by_fit[fit])], 0.05, 2
        )


def test_stored_sketches_keep_removed_snapshots_in_cumulative_count(spark, tmp_path):
    target = str(tmp_path / "sketches")
    for snapshot, product_ids in enumerate([range(50_000), range(49_990, 50_010)]):
        rows = [article(product_id, snapshot) for product_id in product_ids]
        data_dir = write_tables(tmp_path / str(snapshot), catalog_history=rows)
        estimates = reports.approx_distinct_articles(spark, data_dir, target=target)
    assert list(max(to_sorted_tuples(estimates))[2:]) == pytest.approx(
        [20, 50_010], 0.05
    )
    stored_sketches = sketches.open_article_sketches(spark, target).read().collect()
    assert max(len(row.sketch) for row in stored_sketches) < 17_000
