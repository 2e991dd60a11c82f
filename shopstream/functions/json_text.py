"""Column expressions for reading JSON message text.

Payload fields are read as text with ``from_json``; a JSON number becomes its
text and an extra field is ignored. ``from_json`` stops after the first value,
so a text is parsed as the only item between two marks that hold its hash:
text after the object, a second object, a cut-off end or brackets that close
the list from inside then part the text from one of the marks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: single quotes are not string delimiters, and NaN is no number.
PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_text(text: Column, fields: T.StructType) -> Column:
    """JSON text parsed as ``fields``, for ``only_object`` and ``fits``."""
    item = T.StructType([*fields.fields, T.StructField("_mark", T.StringType())])
    whole = T.StructType([T.StructField("items", T.ArrayType(item)), T.StructField("_corrupt", T.StringType())])
    mark = F.concat(F.lit('{"_mark":"'), _mark(text), F.lit('"}'))
    return F.from_json(F.concat(F.lit('{"items":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}")), whole, PARSE_OPTIONS)


def only_object(parsed: Column, text: Column) -> Column:
    """The parsed object, or null unless ``text`` is one JSON object and nothing else."""
    items = parsed["items"]
    whole = (F.size(items) == 3) & (F.get(items, 0)["_mark"] == _mark(text)) & (F.get(items, 2)["_mark"] == _mark(text))
    return F.when(whole, F.get(items, 1))


def fits(parsed: Column) -> Column:
    """False when the text is no JSON or a field has another type than asked for (it is null then)."""
    return parsed["_corrupt"].isNull()


def has_type(value: Column, name: str) -> Column:
    """Whether a variant holds a JSON value of type ``name`` (``ARRAY``, ``OBJECT``, ``VOID`` for null)."""
    return F.coalesce(F.startswith(F.schema_of_variant(value), F.lit(name)), F.lit(False))
