"""The JDBC round trip changes no value."""

import datetime as dt
import math

from pyspark.sql import types as T

from farebox.sources import jdbc


def test_jdbc_round_trip_is_exact(spark):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("d", T.DoubleType()),
                           T.StructField("t", T.TimestampNTZType()), T.StructField("s", T.StringType())])
    rows = [(1, float("nan"), dt.datetime(2021, 3, 14, 2, 30), " N"),
            (None, 0.1 + 0.2, None, None), (3, -0.0, dt.datetime(2021, 1, 1), "Y"),
            (4, 1e-300, dt.datetime(2021, 1, 1, 0, 0, 0, 500000), "")]
    df = spark.createDataFrame(rows, schema)
    url = jdbc.private_database_url()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        jdbc.jdbc_append(df, url, "t", batch_size=2, writers=2, driver=jdbc.DERBY_DRIVER, exact_doubles=True)
        back = jdbc.jdbc_read(spark, url, "t", schema, driver=jdbc.DERBY_DRIVER).orderBy("t").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    by_s = {r.s: r for r in back}
    assert math.isnan(by_s[" N"].d) and by_s[" N"].t == dt.datetime(2021, 3, 14, 2, 30)
    assert by_s[None].d == 0.1 + 0.2 and by_s[None].i is None
    assert math.copysign(1, by_s["Y"].d) == -1
    assert by_s[""].d == 1e-300 and by_s[""].t.microsecond == 500000
