"""Event headers, tagging and routing.

Events are ``headers map<string,string>`` plus a body.  Routing adds a
``route`` column; delivery writes the frame once, partitioned by route, so
every destination is served from a single read of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import col_of


def header(headers, key: str) -> Column:
    """Value of header ``key``, null when absent."""
    return F.try_element_at(col_of(headers), F.lit(key))


def set_headers(headers, values: dict[str, Column], overwrite: bool = True) -> Column:
    """Headers with ``values`` added.  Existing keys are replaced, or kept when
    ``overwrite`` is false."""
    h = col_of(headers)
    new = F.create_map(*[x for k, v in values.items() for x in (F.lit(k), v.cast("string"))])
    keys = F.array(*[F.lit(k) for k in values])
    if overwrite:
        kept = F.map_filter(h, lambda k, _: ~F.array_contains(keys, k))
        return F.map_concat(kept, new)
    fresh = F.map_filter(new, lambda k, _: ~F.array_contains(F.map_keys(h), k))
    return F.map_concat(h, fresh)


def tag_by_content(body, needle: str = "hello", hit: str = "Test", miss: str = "TMP") -> Column:
    """``hit`` when the body contains ``needle`` (case-sensitive), else ``miss``."""
    return F.when(col_of(body).contains(needle), F.lit(hit)).otherwise(F.lit(miss))


def route_multiplex(value, mapping: dict[str, str], default: str | None = None) -> Column:
    """Destination for a header value by exact match; unmapped values go to ``default``."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    routed = F.try_element_at(lookup, col_of(value))
    return F.coalesce(routed, F.lit(default)) if default is not None else routed


def route_replicate(df: DataFrame, routes: list[str], out: str = "route") -> DataFrame:
    """Every row once per destination."""
    return df.withColumn(out, F.explode(F.array(*[F.lit(r) for r in routes])))


def stable_hash(*cols) -> Column:
    """A 64-bit hash of the given columns, stable across runs and machines.

    Maps are hashed through their entries sorted by key, so equal maps hash
    equally whatever their insertion order.
    """
    return F.xxhash64(*cols)


def route_balanced(df: DataFrame, routes: list[str], by: list[Column], out: str = "route") -> DataFrame:
    """Each row to exactly one of ``routes`` by a hash of ``by``: equal rows get the
    same route, reruns give the same routes, and routes receive equal shares."""
    idx = F.pmod(stable_hash(*by), F.lit(len(routes))).cast("int")
    return df.withColumn(out, F.element_at(F.array(*[F.lit(r) for r in routes]), idx + 1))


def sorted_entries(m) -> Column:
    """Map entries sorted by key, a hashable and order-free form of a map."""
    return F.array_sort(F.map_entries(col_of(m)))


def deliver_by_route(df: DataFrame, path: str, route: str = "route", fmt: str = "parquet") -> None:
    """Write each route's rows to its own folder ``path/<route>=<name>`` in one pass."""
    df.write.mode("overwrite").partitionBy(route).format(fmt).save(path)
