"""Typed reads from JSON documents held as VARIANT values.

A field is read only when its JSON type matches: a number where text is
expected, or text where an integer is expected, reads as null. Documents are
parsed once with ``try_parse_json``, so invalid JSON becomes null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


_END = "end of document"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Lets Spark read objects that name a key twice, which JSON allows; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column) -> Column:
    """The document in ``text``; null unless the text is one JSON document and nothing else.

    The parser stops after the first value, so the text is parsed as the first of two
    array elements: anything that follows the document breaks the array or moves the second.
    """
    pair = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    ended = F.call_function("try_variant_get", pair, F.lit("$[1]"), F.lit("string")) == _END
    return F.when(ended, F.call_function("variant_get", pair, F.lit("$[0]")))


def with_parsed(df: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``: the document in column ``text``, parsed once per row.

    A filter over a projected column is pushed below the projection with the
    expression inlined, so each type check in the filter would parse the
    document again. Producing the document from a one-element generator keeps
    it a single evaluation: filters on a generator's output stay above it.
    """
    allow_repeated_keys(df.sparkSession)
    return df.select("*", F.explode(F.array(parse(F.col(text)))).alias(out))


def field(v: Column, path: str) -> Column:
    """The raw VARIANT at ``path``; SQL null when absent, a variant null for JSON null."""
    return F.call_function("variant_get", v, F.lit(path))


def kind(v: Column, path: str) -> Column:
    """JSON type name of the value at path (STRING, BIGINT, VOID for null, OBJECT<..>, ...)."""
    return F.call_function("schema_of_variant", field(v, path))


def text(v: Column, path: str) -> Column:
    """String value at path, null when absent, null or not a string."""
    return F.when(kind(v, path) == "STRING", F.call_function("variant_get", v, F.lit(path), F.lit("string")))


def integer(v: Column, path: str) -> Column:
    """32-bit integer at path, null when absent, null, not an integer or out of range."""
    return F.when(kind(v, path).isin(INTEGER_TYPES),
                  F.call_function("try_variant_get", v, F.lit(path), F.lit("int")))


def is_text_or_null(v: Column, path: str) -> Column:
    k = kind(v, path)
    return k.isNull() | k.isin("STRING", "VOID")


def is_int_or_null(v: Column, path: str) -> Column:
    k = kind(v, path)
    return k.isNull() | (k == "VOID") | (k.isin(INTEGER_TYPES) & integer(v, path).isNotNull())


def as_map(v: Column) -> Column:
    """The object at the root as map<string, variant>; null when the root is not an object."""
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit("map<string,variant>"))


def as_array(v: Column, path: str) -> Column:
    """The array at path as array<variant>; null when absent or not an array."""
    return F.call_function("try_variant_get", v, F.lit(path), F.lit("array<variant>"))


def to_variant(c: Column) -> Column:
    return c.cast("variant")


def json_null() -> Column:
    return F.call_function("parse_json", F.lit("null"))


def object_json(fields: Column, replace: dict[str, Column]) -> Column:
    """JSON text of an object: ``fields`` (map<string,variant>) with ``replace`` keys set.

    Keys being replaced are removed first, so the merge never sees duplicates.
    """
    names = list(replace)
    extra = F.create_map(*[x for name in names for x in (F.lit(name), replace[name])])
    if fields is None:
        return F.to_json(F.call_function("to_variant_object", extra))
    kept = F.map_filter(fields, lambda k, _: ~k.isin(names))
    return F.to_json(F.call_function("to_variant_object", F.map_concat(kept, extra)))


def normalized(v: Column) -> Column:
    """Canonical JSON text of a variant (object keys sorted), for comparing documents."""
    return F.to_json(v)
