"""Posted JSON envelopes: arrays of ``{"headers": {...}, "body": "..."}`` events.

Payloads are parsed once into Spark's semi-structured VARIANT type, so the
JSON type of every member can be checked per row without inferring a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import col_of, parse_one_json


def parse_envelopes(posts: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``valid`` (the payload is a JSON array) and ``_doc`` (the parsed payload)."""
    doc = parse_one_json(col_of(payload))
    is_array = F.coalesce(F.schema_of_variant(doc).startswith("ARRAY"), F.lit(False))
    return posts.withColumn("_doc", doc).withColumn("valid", is_array)


def envelope_events(posts: DataFrame, keep: list[str], payload: str = "payload") -> DataFrame:
    """One row per object element of each valid post: ``keep`` columns, ``idx``,
    ``headers`` (the string-valued members of ``headers``) and ``body``."""
    parsed = parse_envelopes(posts, payload).where("valid")
    items = parsed.select(*keep, F.posexplode(F.variant_get("_doc", "$", "array<variant>"))
                          .alias("idx", "_item"))
    items = items.where(F.schema_of_variant("_item").startswith("OBJECT"))
    raw_headers = F.try_variant_get("_item", "$.headers", "map<string,variant>")
    strings = F.map_filter(raw_headers, lambda _, v: F.schema_of_variant(v) == "STRING")
    headers = F.transform_values(strings, lambda _, v: F.variant_get(v, "$", "string"))
    body_v = F.variant_get("_item", "$.body", "variant")
    body = F.when(F.schema_of_variant(body_v) == "STRING", F.variant_get(body_v, "$", "string"))
    return items.select(*keep, F.col("idx").cast("int").alias("idx"),
                        F.coalesce(headers, F.create_map().cast("map<string,string>")).alias("headers"),
                        body.alias("body"))


def quarantined_posts(posts: DataFrame, payload: str = "payload") -> DataFrame:
    """Posts whose payload is not a JSON array."""
    return parse_envelopes(posts, payload).where(~F.col("valid")).drop("_doc", "valid")
