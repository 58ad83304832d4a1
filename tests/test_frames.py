from collections import Counter

import pytest

from holdfast.operators.frames import (
    aggregate,
    collect_bounded,
    first_per_key,
    last_per_key,
    lookup_join,
    melt,
    repeat,
    create_small_df,
)


def test_null_safe_lookup_join_is_opt_in(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (2, NULL), (3, 'b'), (4, 'a') AS t(id, k)"
    )
    lookup_df = spark.sql("SELECT * FROM VALUES ('a', 10), (NULL, 20) AS t(k, v)")
    assert [row.v for row in sorted(lookup_join(df, lookup_df, ["k"]).collect())] == [
        10,
        None,
        None,
        10,
    ]
    assert [
        row.v
        for row in sorted(lookup_join(df, lookup_df, ["k"], match_nulls=True).collect())
    ] == [10, 20, None, 10]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_against_aggregate_uses_skew_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS noise", "if(id % 3 = 0, 0, id) AS k"
    )
    joined_df = lookup_join(df, aggregate(df, ["k"], size="count(*)"), ["k"], how)
    assert Counter(row.size for row in joined_df.collect()) == {
        20_000: 20_000,
        1: 40_000,
    }
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_join_partitioned_by_year_matches_exact_dates(
    spark, configure, match_nulls
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    days = "array(DATE'2020-01-01', DATE'2020-01-02', DATE'2020-02-01', DATE'2021-01-01', NULL)"
    df = spark.sql("SELECT explode(array('a', NULL)) AS k").selectExpr(
        "k", f"posexplode({days}) AS (n, day)"
    )
    lookup_df = df.where("n != 1").withColumnRenamed("n", "v")
    joined_df = lookup_join(
        df, lookup_df, ["k", "day"], match_nulls=match_nulls, by_year="day"
    )
    assert Counter(joined_df.collect()) == Counter(
        lookup_join(df, lookup_df, ["k", "day"], match_nulls=match_nulls).collect()
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert {
        "year(day" in line or "year(_key" in line
        for line in plan.splitlines()
        if "Exchange" in line
    } == {True}


def test_first_and_last_per_key_return_entire_rows(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('a', 2, 'x'), ('a', 1, NULL), (NULL, 3, 'y') AS t(k, n, v)"
    )
    first_df = first_per_key(df, ["k"], ["n"], size="count(*)")
    assert set(map(tuple, first_df.collect())) == {("a", 1, None, 2), (None, 3, "y", 1)}
    assert set(map(tuple, last_per_key(df, ["k"], ["n"]).collect())) == {
        ("a", 2, "x"),
        (None, 3, "y"),
    }


def test_melt_keeps_nulls(spark):
    df = spark.sql("SELECT 7 AS id, 1.5D AS a, double(NULL) AS b")
    long_df = melt(
        df,
        ["id + 1 AS next"],
        [{"name": "'a'", "value": "a"}, {"name": "'b'", "value": "b"}],
    )
    assert long_df.columns == ["next", "name", "value"]
    assert list(map(tuple, long_df.collect())) == [(8, "a", 1.5), (8, "b", None)]


def test_repeat_distributes_high_count_rows_across_partitions(spark):
    counts_df = spark.sql(
        "SELECT * FROM VALUES ('rare', 1L), ('even', 100000L), ('hot', 2000001L) AS t(k, n)"
    )
    repeated_df = repeat(counts_df, "n").selectExpr("*", "spark_partition_id() AS task")
    stats_by_key = {
        row.k: row
        for row in aggregate(
            repeated_df, ["k", "n"], made="count(*)", tasks="count(DISTINCT task)"
        ).collect()
    }
    assert len(stats_by_key) == 3 and all(
        row.made == row.n for row in stats_by_key.values()
    )
    assert stats_by_key["hot"].tasks > 3


def test_collect_bounded_raises_when_limit_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_create_small_df_preserves_schema_when_empty(spark):
    empty_df = create_small_df(spark, [], "a int, b array<string>")
    assert (
        empty_df.dtypes == [("a", "int"), ("b", "array<string>")]
        and empty_df.count() == 0
    )
