"""Typing delimited and JSON lines by position, with validity flags.

Each parser adds typed columns plus a boolean ``valid`` (and, where callers
keep a reject table, a ``reason``), so one pass both types good lines and
routes bad ones to a quarantine.  Nothing here throws on bad input: casts use
``try_`` forms and bounds-safe array access.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import col_of, drop_final_cr, parse_one_json

DIGITS = "^[0-9]+\\z"                       # ASCII digits, no sign or space
SIGNED_DIGITS = "^-?[0-9]+\\z"              # optional leading minus

ACTION_FIELDS = 13

# A whole valid action line in one pattern: fields 0, 2 and 5 are free text
# without `_`; 1, 3 and 12 are digits; 4 is the action time; 6 and 7 are ids
# or -1; 8 to 11 are id lists or the word null; extra fields may follow.
_ID = "(?:-1|[0-9]+)"
_LIST = "(?:null|[0-9]+(?:,[0-9]+)*)"
ACTION_LINE = ("(?s)^[^_]*_[0-9]+_[^_]*_[0-9]+_"
               "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}_[^_]*_"
               f"{_ID}_{_ID}_{_LIST}_{_LIST}_{_LIST}_{_LIST}_[0-9]+(?:_.*)?\\z")


def _digits_long(c: Column) -> Column:
    """The value of an all-digit field, null unless it is digits and fits a long."""
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def _id_list(c: Column) -> Column:
    return F.when(c != "null", F.transform(F.split(c, ",", -1), lambda x: x.try_cast("bigint")))


# ---------------------------------------------------------------------------
# e-commerce action lines: 13 `_`-separated fields
# ---------------------------------------------------------------------------

def parse_action_line(df: DataFrame, value: str = "value") -> DataFrame:
    """Type `_`-separated action lines.

    Fields: 0 date, 1 user id, 2 session id, 3 page id, 4 action time
    ``yyyy-MM-dd HH:mm:ss``, 5 search keyword, 6 clicked category, 7 clicked
    product, 8 ordered categories, 9 ordered products, 10 paid categories,
    11 paid products, 12 city id.  One trailing CR is dropped first; extra
    fields are ignored.  ``valid`` is true when every field has its shape.
    """
    line = drop_final_cr(col_of(value))
    f = F.split(line, "_", -1)
    g = [F.get(f, i) for i in range(ACTION_FIELDS)]
    event_time = F.try_to_timestamp(g[4], F.lit("yyyy-MM-dd HH:mm:ss"))
    lists = [_id_list(g[i]) for i in (8, 9, 10, 11)]
    # One pattern match checks every field's shape; the calendar check catches
    # well-formed but impossible times such as February 30.
    valid = line.rlike(ACTION_LINE) & event_time.isNotNull()
    return df.select(
        "*",
        event_time.alias("event_time"),
        _digits_long(g[1]).alias("user_id"),
        g[2].alias("session_id"),
        _digits_long(g[3]).alias("page_id"),
        F.when(g[5] != "null", g[5]).alias("keyword"),
        F.when(g[6] != "-1", g[6].try_cast("bigint")).alias("click_category"),
        F.when(g[7] != "-1", g[7].try_cast("bigint")).alias("click_product"),
        lists[0].alias("order_categories"),
        lists[1].alias("order_products"),
        lists[2].alias("pay_categories"),
        lists[3].alias("pay_products"),
        _digits_long(g[12]).alias("city_id"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def action_category_field(value: str = "value") -> Column:
    """Field 6 (the clicked category) as written, or null when the line is shorter."""
    f = F.split(col_of(value), "_", -1)
    return F.when(F.size(f) >= 7, F.get(f, 6))


# ---------------------------------------------------------------------------
# sensor readings: `key,reading,payload`
# ---------------------------------------------------------------------------

def parse_measure(df: DataFrame, value: str = "value") -> DataFrame:
    """Type `key,reading,payload` lines by position.

    Valid when there are at least three fields and the reading is ASCII digits
    with an optional leading minus.  ``reason`` is ``short`` or ``bad_value``
    for invalid lines.
    """
    f = F.split(col_of(value), ",", -1)
    reading = F.get(f, 1)
    short = F.size(f) < 3
    number = F.when(~short & reading.rlike(SIGNED_DIGITS), reading.try_cast("bigint"))
    reason = F.when(short, F.lit("short")).when(number.isNull(), F.lit("bad_value"))
    return df.select(
        "*",
        F.get(f, 0).alias("key"),
        number.alias("reading"),
        F.get(f, 2).alias("payload"),
        reason.alias("reason"),
    ).withColumn("valid", F.col("reason").isNull())


# ---------------------------------------------------------------------------
# person records `id,name,code,city` and dimension lines `code,label`
# ---------------------------------------------------------------------------

def parse_profile(df: DataFrame, value: str = "value") -> DataFrame:
    """Type `id,name,code,city` lines; id and code must be plain ASCII digits."""
    f = F.split(col_of(value), ",", -1)
    pid, code = _digits_long(F.get(f, 0)), _digits_long(F.get(f, 2))
    valid = (F.size(f) >= 4) & pid.isNotNull() & code.isNotNull()
    return df.select(
        "*",
        pid.alias("id"), F.get(f, 1).alias("name"), code.alias("code"),
        F.get(f, 3).alias("city"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def parse_code_label(df: DataFrame, value: str = "value") -> DataFrame:
    """Type `code,label` lines: both fields trimmed of spaces, code digits, label non-empty."""
    f = F.split(col_of(value), ",", -1)
    code = _digits_long(F.trim(F.get(f, 0)))
    label = F.trim(F.get(f, 1))
    valid = (F.size(f) >= 2) & code.isNotNull() & (F.length(label) > 0)
    return df.select(
        "*", code.alias("code"), label.alias("label"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


# ---------------------------------------------------------------------------
# JSON user lines `{"username": ..., "age": ...}`
# ---------------------------------------------------------------------------

INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_user_json(df: DataFrame, value: str = "value") -> DataFrame:
    """Type JSON-object lines against the declared schema ``username string, age bigint``.

    The value is trimmed of spaces; empty lines get ``skip``.  A line that is
    not exactly one JSON object is ``valid = false``.  ``username`` is kept
    only when it is a JSON string and ``age`` only when it is a JSON integer
    (no fraction or exponent); other members are ignored.  No schema is
    inferred: each member's JSON type is checked per row.
    """
    text = F.trim(col_of(value))
    # Parse once into its own column; the member checks below read it.
    parsed = df.withColumn("_text", text).withColumn("_doc", parse_one_json(F.col("_text")))
    doc = F.col("_doc")
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    name_v = F.variant_get(doc, "$.username", "variant")
    age_v = F.variant_get(doc, "$.age", "variant")
    username = F.when(F.schema_of_variant(name_v) == "STRING",
                      F.try_variant_get(name_v, "$", "string"))
    age = F.when(F.schema_of_variant(age_v).isin(*INTEGER_VARIANTS),
                 F.try_variant_get(age_v, "$", "bigint"))
    return parsed.select(
        *[F.col(c) for c in df.columns],
        (F.length("_text") == 0).alias("skip"),
        F.coalesce(is_object, F.lit(False)).alias("valid"),
        username.alias("username"),
        age.alias("age"),
    )


def typed_records(df: DataFrame, schema) -> DataFrame:
    """Name and type positional columns to a declared schema.

    Columns are renamed by position and cast to the declared types; under
    ANSI mode a value that does not convert fails the job rather than
    silently becoming null.
    """
    from pyspark.sql.types import StructType

    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    named = df.toDF(*target.fieldNames()[: len(df.columns)])
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
