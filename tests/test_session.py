from pyspark.sql import functions as F

from brushwork.functions.joins import bounded_broadcast, with_dimension_name
from brushwork.session import cut_lineage


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_row_limit(spark):
    facts = spark.range(0, 100).select((F.col("id") % 7).cast("int").alias("k"))
    small = spark.range(0, 7).select(F.col("id").cast("int").alias("k"))
    assert "BroadcastHashJoin" in _plan(facts.join(bounded_broadcast(small, max_rows=10), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(facts.join(bounded_broadcast(small, max_rows=5), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dimension_names_keep_rows_and_label_missing_keys(spark):
    facts = spark.createDataFrame([(1,), (None,), (9,), (1,)], "sales_person_id int")
    dim = spark.createDataFrame([(1, "Sam"), (2, None)], "id int, name string")
    out = sorted((r.sales_person_id or 0, r.sales_person) for r in with_dimension_name(facts, "sales_person_id", dim, "sales_person").collect())
    assert out == [(0, "Unattributed"), (1, "Sam"), (1, "Sam"), (9, "Unknown")]


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(0, 50).withColumn("x", F.col("id") * 2)
    assert sorted(tuple(r) for r in cut_lineage(df).collect()) == sorted(tuple(r) for r in df.collect())
