import pytest
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from racklens.llm.sampling import bounded_sample
from tests.support.compare import assert_same_rows


def test_samples_distinct_rows_with_smallest_hashes_per_stratum(spark):
    # Each stratum has 20,000 rows. Four have 5, 90, 150 and 20,000 distinct rows; one has a null label.
    text_expr = "id DIV 5 % get(array(5, 90, 150, 20000), int(id % 5)) AS text"
    df = spark.range(100_000).selectExpr(text_expr, "nullif(id % 5, 4) AS label")
    sorted_rows = (
        df.distinct().orderBy(shiftrightunsigned(xxhash64(*df.columns), 1)).collect()
    )
    strata = [
        [row for row in sorted_rows if row.label == label][:100] for label in range(4)
    ]
    assert list(map(len, strata)) == [5, 90, 100, 100]
    for input_df in (df, df.repartition(3)):
        assert_same_rows(bounded_sample(input_df, 100, "label"), sum(strata, []))


def test_unstratified_sample_size_is_exact(spark):
    sizes = [
        bounded_sample(spark.range(n_rows), 20).count() for n_rows in (0, 19, 5000)
    ]
    assert sizes == [0, 19, 20]


def test_max_strata_is_enforced_and_configurable(spark):
    df = spark.range(1200).selectExpr("id", "id % 600 AS label")
    with pytest.raises(ValueError, match="more than 500"):
        bounded_sample(df, 1, "label")
    assert bounded_sample(df, 1, "label", max_strata=600).count() == 600
