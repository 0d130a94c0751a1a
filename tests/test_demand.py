"""The demand forecast on made-up sales."""

import datetime
import random

import numpy as np
import pytest

from tablewright.plans.demand import daily_product_sales, forecast_demand
from compare import assert_same


def made_up_sales(later: int):
    """Product 1 sells on Saturdays, product 2 a little every day, product 3 only from the cutoff on."""
    rng, lines = random.Random(1), ["sales_day,product_id,units", "no date,1,99"]
    for n in range(420):
        day = datetime.date(2023, 9, 1) + datetime.timedelta(days=n)
        known = day < datetime.date(2024, 10, 1)
        lines += [f"{day},1,{10 if known else later}"] * (day.weekday() == 5) + [f"{day},2,{rng.randrange(1, 3) if known else later}"]
        lines += [] if known else [f"{day},3,{later}"]
    return "\n".join(lines)


def test_later_sales_change_no_forecast(spark, scratch, sf001):
    holidays = spark.read.parquet(f"{sf001}/public_holidays.parquet")
    found = []
    for later in (1, 50):
        with open(f"{scratch}/sales-{later}.csv", "w") as out:
            out.write(made_up_sales(later))
        rows = forecast_demand(spark, f"{scratch}/sales-{later}.csv", holidays).toPandas().sort_values(["product_id", "sales_day"])
        assert set(rows["product_id"]) == {1, 2} and len(rows) == 2 * 24 and rows["sales_day"].min() == datetime.date(2024, 10, 1)
        saturdays = rows[(rows["product_id"] == 1) & (rows["units"] > 0)]
        assert len(saturdays) == 3 and set(saturdays["units"]) == {later}
        assert saturdays["prediction"].mean() > rows[(rows["product_id"] == 1) & (rows["units"] == 0)]["prediction"].mean()
        found.append(rows["prediction"].to_numpy())
    assert np.allclose(*found)


def test_no_sales_before_the_cutoff(spark, scratch, sf001):
    with open(f"{scratch}/sales.csv", "w") as out:
        out.write("sales_day,product_id,units\n2024-11-01,1,2\n")
    holidays = spark.read.parquet(f"{sf001}/public_holidays.parquet")
    assert forecast_demand(spark, f"{scratch}/sales.csv", holidays).count() == 0


@pytest.mark.parametrize("statuses", [("COMPLETE", "CLOSED"), ("CANCELED",)])
def test_daily_sales_match_sql(spark, sf001, statuses):
    tables = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("shop_orders", "order_lines"))
    names = ", ".join(f"'{s}'" for s in statuses)
    assert_same(daily_product_sales(*tables, statuses), f"""
SELECT strftime(timezone('UTC', order_date), '%Y-%m-%d') AS sales_day, product_id, CAST(SUM(quantity) AS BIGINT) AS units
FROM order_lines JOIN shop_orders USING (order_id) WHERE order_status IN ({names}) GROUP BY ALL""", sf001)
