"""Aggregates and tokenizers that a caller supplies and calls by name in SQL."""

import pytest

from eventide.operators.user_aggregate import TRUNCATED_AVERAGE, Aggregate, register_aggregate
from eventide.plans import lines, users


def test_supplied_average_equals_the_built_in_one(spark, small_dir):
    """However a group is divided; the most frequent name never sits in one call as a whole."""
    register_aggregate(spark, "whole_average", TRUNCATED_AVERAGE)
    people = users.parsed_users(spark, small_dir).where("username is not null")
    expected = {(row.username, row.avg_age) for row in users.average_age_by_username(spark, small_dir).collect()}
    for parts in (1, 7):
        found = spark.sql("""
            SELECT username, whole_average(part) FROM (
                SELECT username, whole_average_part(age) AS part FROM {people}
                GROUP BY username, pmod(xxhash64(age, username), {parts})
            ) GROUP BY username""", people=people, parts=parts)
        assert {tuple(row) for row in found.collect()} == expected


def test_averages_of_negative_and_missing_numbers(spark):
    register_aggregate(spark, "whole_average", TRUNCATED_AVERAGE)
    rows = spark.createDataFrame([("a", -3), ("a", -4), ("b", None), ("c", 7), ("c", None)], "k string, v bigint")
    found = spark.sql("""SELECT k, whole_average(part) FROM (
        SELECT k, whole_average_part(v) AS part FROM {rows} GROUP BY k, v) GROUP BY k""", rows=rows)
    assert sorted(map(tuple, found.collect())) == [("a", -3), ("b", None), ("c", 7)]


def test_aggregate_over_several_columns(spark):
    """The caller's own: the widest range between two columns."""
    widest = Aggregate(zero=0, reduce=lambda most, low, high: max(most, int((high - low).max())), merge=max,
                       finish=lambda most: most, returns="bigint")
    register_aggregate(spark, "widest", widest)
    rows = spark.range(1000).selectExpr("id % 3 AS k", "id AS low", "id + id % 100 AS high")
    found = spark.sql("""SELECT k, widest(part) FROM (
        SELECT k, widest_part(low, high) AS part FROM {rows} GROUP BY k, low % 5) GROUP BY k""", rows=rows)
    assert {row[1] for row in found.collect()} == {99}


@pytest.mark.parametrize("tokenizer, term", [(lambda text: text.split(","), "a b"), (lambda text: list(text), "a")])
def test_index_with_another_tokenizer(spark, tmp_path, tokenizer, term):
    spark.createDataFrame([(1, "a b,c"), (2, "a b,a b"), (2, "a b,a b"), (3, "")], "seq bigint, value string") \
        .write.parquet(f"{tmp_path}/line_stream.parquet")
    found = lines.line_search_index(spark, str(tmp_path), tokenizer).where(f"term = '{term}'").collect()
    assert sorted((row.seq, row.times) for row in found) == [(1, 1), (2, 2)]
