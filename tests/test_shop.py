from pyspark.sql import functions as F

from tablewright.plans import shop
from compare import assert_same


def test_cancelled_top_products_matches_sql(spark, sf001):
    assert_same(shop.cancelled_top_products(spark, sf001), shop.CANCELLED_TOP_PRODUCTS_SQL, sf001,
                ordered=True)


def test_status_totals_matches_sql(spark, sf001):
    assert_same(shop.order_status_totals(spark, sf001), shop.ORDER_STATUS_TOTALS_SQL, sf001)


def test_enrichment_matches_sql(spark, sf001):
    assert_same(shop.order_line_enrichment(spark, sf001), shop.ORDER_LINE_ENRICHMENT_SQL, sf001)


def test_date_features_match_sql(spark, sf001):
    assert_same(shop.order_date_features_job(spark, sf001), shop.ORDER_DATE_FEATURES_SQL, sf001)


def test_daily_sales_match_sql(spark, sf001):
    assert_same(shop.daily_sales_features(spark, sf001), shop.DAILY_SALES_FEATURES_SQL, sf001)


def test_top_products_edge_rules(spark):
    orders = spark.createDataFrame(
        [(1, "CANCELED"), (2, " CANCELED "), (3, "canceled"), (4, None), (5, "XCANCELEDX")],
        "order_id long, order_status string")
    products = spark.createDataFrame([(10, "b"), (11, "a"), (12, "b"), (13, "z")],
                                     "product_id long, product_name string")
    lines = spark.createDataFrame(
        [(1, 10, 1.10), (1, 10, 1.10), (2, 12, 2.00), (3, 11, 99.0), (4, 11, 99.0),
         (5, 13, None), (1, 99, 50.0)],
        "order_id long, product_id long, subtotal double")
    got = [tuple(r) for r in shop.top_products(orders, lines, products).collect()]
    # b: 1.10 + 1.10 + 2.00 (repeated line counted twice); z has only NULL subtotals
    assert got == [("b", 4.2), ("z", None)]


def test_date_features_stage_roundtrip(spark, sf001, scratch):
    from tablewright.models.stages import DateFeatures

    stage = DateFeatures(inputCol="d", country="tr", calendarPath=f"{sf001}/public_holidays.parquet")
    path = f"{scratch}/stage"
    stage.write().overwrite().save(path)
    loaded = DateFeatures.load(path)
    df = spark.createDataFrame([("2024-01-01 10:00:00",), (None,), ("2024-01-02 00:00:00",)], "d string") \
        .select(F.col("d").cast("timestamp").alias("d"))
    a = sorted(map(tuple, stage.transform(df).drop("d").collect()), key=str)
    b = sorted(map(tuple, loaded.transform(df).drop("d").collect()), key=str)
    assert a == b
    by_day = {r[0]: r for r in a}
    assert by_day[None][1:] == (None, None, None, None)


def test_part_top_names_matches_sql(spark, sf001):
    assert_same(shop.part_top_names(spark, sf001), shop.PART_TOP_NAMES_SQL, sf001, ordered=True)


def test_basket_pairs_match_sql(spark, sf001):
    from tablewright.plans import retail
    assert_same(retail.retail_basket_pairs(spark, sf001), retail.RETAIL_BASKET_PAIRS_SQL, sf001)


def test_key_reconciliation_matches_sql(spark, sf001):
    found = shop.shop_key_reconciliation(spark, sf001)
    assert_same(found, shop.SHOP_KEY_RECONCILIATION_SQL, sf001)
    assert {r.found_in for r in found.select("found_in").distinct().collect()} == {"both", "lines only", "parent only"}
