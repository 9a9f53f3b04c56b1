"""Jobs over JSON-lines user files (``user_json_lines``): typing with a declared
schema, SQL over a view, a SQL scalar function and truncated averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import parse_user_json
from eventide.operators.aggregate import truncated_average
from eventide.session import run_folder
from eventide.sources.tables import read_table

USER_COLUMNS = ["file_name", "line_no", "username", "age"]

NAME_PREFIX_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION name_prefix(name STRING)
RETURNS STRING
RETURN concat('Name: ', coalesce(name, 'null'))
"""


def parsed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user lines (non-empty lines that are JSON objects)."""
    typed = parse_user_json(read_table(spark, data_dir, "user_json_lines"))
    return typed.where(~F.col("skip") & F.col("valid")).select(*USER_COLUMNS)


def load_user_json(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed user lines; lines that are not JSON objects go to a quarantine with file and line.

    Both are written to ``out`` (a fresh folder by default); read the
    quarantine with :func:`user_quarantine`.
    """
    out = out or run_folder(spark, "load_user_json")
    typed = parse_user_json(read_table(spark, data_dir, "user_json_lines")).where(~F.col("skip"))
    (typed.withColumn("status", F.when(F.col("valid"), "valid").otherwise("quarantine"))
     .select(*USER_COLUMNS, "value", "status")
     .write.mode("overwrite").partitionBy("status").parquet(out))
    return spark.read.parquet(out).where(F.col("status") == "valid").select(*USER_COLUMNS)


def user_sql_age_plus_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed user with age plus one, selected in SQL over the users view."""
    return spark.sql("SELECT file_name, line_no, username, age + 1 AS age_next FROM {users}",
                     users=parsed_users(spark, data_dir))


def user_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean age over all parsed lines, with the number of ages used."""
    users = parsed_users(spark, data_dir)
    return users.agg(truncated_average("age").alias("avg_age"), F.count("age").alias("n_ages"))


def average_age_by_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per username, the truncated mean age, computed by a grouped SQL aggregate."""
    return spark.sql("""
        SELECT username, count(age) AS n_ages, sum(age) div nullif(count(age), 0) AS avg_age
        FROM {users} WHERE username IS NOT NULL GROUP BY username""",
                     users=parsed_users(spark, data_dir))


def user_name_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Name: <username>`` for each parsed line, through a SQL scalar function."""
    spark.sql(NAME_PREFIX_FUNCTION)
    return spark.sql("SELECT file_name, line_no, name_prefix(username) AS label FROM {users}",
                     users=parsed_users(spark, data_dir))


def user_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Lines that were not JSON objects, written by :func:`load_user_json` under ``path``."""
    return spark.read.parquet(path).where(F.col("status") == "quarantine").select(
        "file_name", "line_no", "value")
