"""Rankings: distributed global rank and top-k per group equal their one-partition forms."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.ranking import rank_rows, top_k, top_k_per_group

words = st.lists(st.tuples(st.text(alphabet="abcé😀 ", min_size=1, max_size=4), st.integers(1, 5)),
                 min_size=1, max_size=50, unique_by=lambda r: r[0])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=words, parts=st.integers(1, 6))
def test_rank_rows_matches_global_window(spark, rows, parts):
    df = spark.createDataFrame(rows, "word string, n bigint").repartition(parts)
    order = [F.desc("n"), F.asc("word")]
    got = {(r.word, r.rank) for r in rank_rows(df, order, partitions=parts).collect()}
    want = {(r.word, r.rank) for r in df.select("word", F.row_number().over(Window.orderBy(*order))
                                                .alias("rank")).collect()}
    assert got == want


def test_top_k_and_per_group(spark):
    rows = [(g, f"s{i:02d}", (i * 7) % 5) for g in ("hot", "cold") for i in range(30 if g == "hot" else 4)]
    df = spark.createDataFrame(rows, "g string, item string, clicks bigint")
    order = [F.desc("clicks"), F.asc("item")]
    got = {(r.g, r.rank, r.item) for r in top_k_per_group(df, ["g"], order, 3, "item", spread=4).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.g, r.rank, r.item) for r in df.select("g", "item", F.row_number().over(w).alias("rank"))
            .where("rank <= 3").collect()}
    assert got == want
    best = top_k(df, order, 2).collect()
    assert [r.rank for r in best] == [1, 2] and best[0].clicks == 4
