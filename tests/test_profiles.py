import pytest
from tablewright.plans import churn_profile, crash, retail
from compare import assert_same, duck


@pytest.mark.parametrize("job,sql,ordered", [
    (retail.retail_top_stock_revenue, retail.RETAIL_TOP_STOCK_REVENUE_SQL, True),
    (retail.retail_cancellation_by_country, retail.RETAIL_CANCELLATION_BY_COUNTRY_SQL, False),
    (retail.retail_column_summary, retail.RETAIL_COLUMN_SUMMARY_SQL, False),
    (crash.crash_borough_zip_counts, crash.CRASH_BOROUGH_ZIP_COUNTS_SQL, False),
    (crash.crash_casualty_totals, crash.CRASH_CASUALTY_TOTALS_SQL, False),
    (churn_profile.churn_null_profile, churn_profile.CHURN_NULL_PROFILE_SQL, False),
    (churn_profile.churn_cardinality_profile, churn_profile.CHURN_CARDINALITY_PROFILE_SQL, False),
    (churn_profile.churn_value_counts, churn_profile.CHURN_VALUE_COUNTS_SQL, True),
    (churn_profile.churn_column_moments, churn_profile.CHURN_COLUMN_MOMENTS_SQL, False),
    (churn_profile.churn_column_covariance, churn_profile.CHURN_COLUMN_COVARIANCE_SQL, False),
])
def test_report_matches_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sql, sf001, ordered=ordered)


def test_approx_customers_within_five_percent(spark, sf001):
    got = {r.country: r.customers_approx
           for r in retail.retail_country_customers_approx(spark, sf001).collect()}
    want = duck(retail.RETAIL_COUNTRY_CUSTOMERS_EXACT_SQL, sf001)
    assert set(got) == set(want.country)
    for country, exact in zip(want.country, want.customers_exact):
        assert abs(got[country] - exact) <= 0.05 * exact


def test_casualty_totals_drop_null_borough_and_keep_all_null_sums(spark):
    df = spark.createDataFrame([("X", 1, None), ("X", 2, None), (None, 5, 5), ("Y", None, 1)],
                               "borough string, persons_injured int, persons_killed int")
    got = sorted(tuple(r) for r in crash.casualty_totals(df).collect())
    assert got == [("X", 3, None), ("Y", None, 1)]
