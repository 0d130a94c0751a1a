import numpy as np

from compare import assert_same
from tablewright.plans import retail


def test_habits_match_sql(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/retail_lines.parquet")
    assert_same(retail.customer_habits(lines), retail.CUSTOMER_HABITS_SQL, sf001, digits=4)


def test_every_customer_is_in_the_nearest_segment(spark, sf001):
    rows = retail.retail_customer_segments(spark, sf001).toPandas()
    assert rows["customer_id"].is_unique and set(rows["segment"]) == {0, 1, 2}
    x = rows[["recency_days", "invoices", "spend"]].to_numpy(float)
    x = x / x.std(axis=0, ddof=1)
    centres = np.stack([x[rows["segment"] == s].mean(axis=0) for s in range(3)])
    far = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (far[np.arange(len(x)), rows["segment"]] <= far.min(axis=1) + 1e-2).all()
