import random

from pyspark.sql import functions as F

from sensorcast.operators.ranking import numbered


def test_places_equal_a_sorted_list(spark):
    rows = [(random.Random(i).choice([None, 1.5, 2.5, -1.0]), i, "x") for i in range(1000)]
    df = spark.createDataFrame(rows, "value double, id long, part string").repartition(7)
    found = numbered(df, F.desc_nulls_last("value"), F.asc("id"), name="place").collect()
    wanted = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [tuple(r)[:3] for r in sorted(found, key=lambda r: r["place"])] == wanted
    assert sorted(r["place"] for r in found) == list(range(1, 1001))
    assert numbered(df.limit(0), F.col("id")).count() == 0
