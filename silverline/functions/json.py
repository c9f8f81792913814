"""Reading named top-level fields from JSON text without failing on bad lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no NaN/Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def is_json_object(line: Column) -> Column:
    """True when the whole ``line`` is one JSON object; False for other JSON values, junk and NULL.

    The JSON functions stop reading after the first value, so the line is read
    as the only element of an array and the only member of an object: text after
    the object, a second object or an extra brace breaks one of them.
    """
    alone = (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1) & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), line, F.lit("}")))) == 1)
    return F.coalesce(line.rlike(r"\A[\x20\t\r\n]*\{") & alone, F.lit(False))


def json_text_fields(line: Column, names: list[str]) -> Column:
    """Struct of the named top-level fields as text, without checking that the line is an object."""
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_json(line, schema, STRICT_JSON)


def json_fields(line: Column, names: list[str]) -> Column:
    """Struct of the named top-level fields as text, NULL fields for non-objects.

    A string field gives its decoded content; any other value gives its JSON
    text; a missing field or JSON null gives NULL.
    """
    return F.when(is_json_object(line), json_text_fields(line, names))
