"""Routing laws: nothing is lost or duplicated, and routes are stable."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import routing


def events(spark, n=2000):
    return spark.range(n).select(
        F.concat(F.lit("agent-"), (F.col("id") % 7).cast("string")).alias("agent"),
        F.create_map(F.lit("host"), (F.col("id") % 3).cast("string"),
                     F.lit("state"), F.when(F.col("id") % 4 == 0, F.lit("ORDER"))
                     .when(F.col("id") % 4 == 1, F.lit("user")).otherwise(F.lit("USER"))).alias("headers"),
        F.concat(F.lit("body "), (F.col("id") % 500).cast("string")).alias("body"))


def test_balanced_split_is_stable_and_even(spark):
    ev = events(spark)
    by = [F.col("agent"), routing.sorted_entries("headers"), F.col("body")]
    first = routing.route_balanced(ev, ["k1", "k2"], by)
    again = routing.route_balanced(ev.repartition(5), ["k1", "k2"], by)
    a = sorted(tuple(r) for r in first.select("agent", "body", "route").collect())
    b = sorted(tuple(r) for r in again.select("agent", "body", "route").collect())
    assert a == b
    counts = {r.route: r["count"] for r in first.groupBy("route").count().collect()}
    assert sum(counts.values()) == 2000
    assert all(0.4 * 2000 <= c <= 0.6 * 2000 for c in counts.values())
    # Equal events always share a route.
    assert first.groupBy("agent", "body").agg(F.countDistinct("route").alias("r")) \
        .where("r > 1").count() == 0


def test_replicate_and_multiplex(spark):
    ev = events(spark, 100)
    assert routing.route_replicate(ev, ["k1", "k2"]).groupBy("route").count().count() == 2
    assert routing.route_replicate(ev, ["k1", "k2"]).count() == 200
    state = routing.header("headers", "state")
    got = {r.s: r.c for r in ev.select(state.alias("s"), routing.route_multiplex(
        state, {"USER": "c1", "ORDER": "c2"}, "c1").alias("c")).distinct().collect()}
    assert got == {"ORDER": "c2", "user": "c1", "USER": "c1"}
    nodefault = ev.select(routing.route_multiplex(state, {"ORDER": "c2"}).alias("c")).distinct()
    assert {r.c for r in nodefault.collect()} == {"c2", None}


def test_set_headers_overwrite_or_keep(spark):
    df = spark.createDataFrame([({"type": "old", "host": "h"},)], "headers map<string,string>")
    over = df.select(routing.set_headers("headers", {"type": F.lit("Test")})).first()[0]
    keep = df.select(routing.set_headers("headers", {"type": F.lit("Test"), "hn": F.lit("c")},
                                         overwrite=False)).first()[0]
    assert over == {"host": "h", "type": "Test"}
    assert keep == {"type": "old", "host": "h", "hn": "c"}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(st.text(max_size=12), min_size=1, max_size=30))
def test_tagging_conserves_rows(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    tagged = df.select(routing.tag_by_content("body").alias("t")).collect()
    assert len(tagged) == len(bodies)
    assert [r.t for r in tagged] == ["Test" if "hello" in b else "TMP" for b in bodies]
