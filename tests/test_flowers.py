import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators.parse import feed_records
from compare import duck


def test_parse_rules_on_odd_lines(spark):
    # made-up feed lines covering each rule
    lines = spark.createDataFrame([
        (1, "6.6,2.1,3.3,0.9,Flora-alba,2024-03-01 00:00:07"),
        (2, " 6.6 , 2.1,3.3,0.9, Flora-alba ,2024-03-01 00:00:07,extra"),
        (3, "sepal_length,sepal_width,petal_length,petal_width,species,ts"),
        (4, ""), (5, "6.6,2.1,3.3,0.9,Flora-alba"), (6, "n/a,2.1,3.3,0.9,Flora-alba,2024-03-01 00:00:07"),
        (7, "6.6,2.1,3.3,0.9,,2024-03-01 00:00:07"), (8, "6.6,2.1,3.3,0.9,Flora-alba,2024-03-01"),
    ], "line_id long, value string")
    good, bad = feed_records(lines)
    rows = {r.line_id: r for r in good.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[2].species == "Flora-alba" and rows[2].sepal_length == 6.6
    assert str(rows[1].event_time) == "2024-03-01 00:00:07"
    assert sorted(r.line_id for r in bad.collect()) == [3, 4, 5, 6, 7, 8]
