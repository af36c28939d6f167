"""Strict typing of JSON values held in Spark ``VariantType`` columns.

Each function maps a variant column (usually one field of a parsed record) to a
typed column.  The rules are strict per value and all-or-nothing per collection:

* an int field accepts only an integral JSON number within 32 bits
  (``20``, ``20.0`` and ``2e1`` are 20; ``20.5``, ``"20"`` and ``3000000000`` are not);
* a string field accepts only a JSON string;
* the GPA accepts any JSON number, narrowed to a 32-bit float;
* a map or set accepts only a JSON object/array whose every value has the right
  type; one bad value makes the whole collection empty.

Everything is a built-in column expression, so typing runs inside the JVM and
never ships rows to Python.  Missing values (SQL NULL variant) and JSON ``null``
fall through every guard to the default.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusflow.schema import GPA_DEFAULT, INT_DEFAULT, STRING_DEFAULT

_INTEGRAL_DECIMAL = r"^DECIMAL\(\d+,0\)$"


def _get(v: Column, type_name: str, path: str = "$") -> Column:
    return F.try_variant_get(v, path, type_name)


def json_path(key: str) -> str:
    """JSON path selecting ``key`` of an object; works for keys with spaces."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def field(record: Column, key: str) -> Column:
    """The value under ``key`` as a variant; NULL when absent or not an object."""
    return F.try_variant_get(record, json_path(key), "variant")


def fields(record: Column, keys: Sequence[str]) -> list[Column]:
    """:func:`field` for many ``keys``: the object is walked through once for all of them."""
    named = ", ".join(f"`{key.replace('`', '``')}`: variant" for key in keys)
    found = F.try_variant_get(record, "$", f"struct<{named}>")
    return [found.getField(key) for key in keys]


def kind_of(v: Column) -> Column:
    """Type name of a JSON value: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (F.when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .when(s.isNotNull(), F.lit("number")))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return F.coalesce(
        (s == "BIGINT") | s.startswith("DECIMAL") | (s == "DOUBLE"), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def json_int(v: Column) -> Column:
    """A 32-bit int when ``v`` is an integral JSON number in range, else NULL."""
    s = F.schema_of_variant(v)
    as_int = _get(v, "int")
    # Nearly all numbers are of the first kind.  Read as the type that they are held in, they need no conversion of their own.
    return (F.when(s == "BIGINT", _get(v, "bigint").try_cast("int"))
            .when(s.rlike(_INTEGRAL_DECIMAL) | ((s == "DOUBLE") & (as_int.cast("double") == _get(v, "double"))), as_int))


def is_int(v: Column) -> Column:
    return json_int(v).isNotNull()


def int_or_default(v: Column) -> Column:
    return F.coalesce(json_int(v), F.lit(INT_DEFAULT))


def string_or_default(v: Column) -> Column:
    return F.coalesce(F.when(is_string(v), _get(v, "string")), F.lit(STRING_DEFAULT))


def float_or_default(v: Column) -> Column:
    return F.coalesce(F.when(is_number(v), _get(v, "float")),
                      F.lit(GPA_DEFAULT).cast("float"))


def _object_entries(v: Column) -> Column:
    return _get(v, "map<string,variant>")


def _array_items(v: Column) -> Column:
    return _get(v, "array<variant>")


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``use`` may refer to its argument any number of times at no further cost."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _json_string(v: Column) -> Column:
    """The text of a JSON string, else NULL."""
    return F.when(is_string(v), _get(v, "string"))


def _unless_any_null(collection: Column, values: Callable[[Column], Column] = lambda c: c) -> Column:
    return computed_once(collection, lambda c: F.when(F.forall(values(c), lambda x: x.isNotNull()), c))


def _entries_of(v: Column, layout: str, held: str, target: str, checked: Callable[[Column], Column]) -> Column:
    """Object ``v`` as a map to ``target``; NULL unless ``checked`` accepts all its values.

    If all are of the type that Spark names ``layout``, they are read at once as ``held``.
    """
    # A name with other signs than letters, digits and _ stands between backticks; one with backticks is left to the general way.
    uniform = rf"^OBJECT<(?:(?:\w+|`[^`]+`): {layout}(?:, |>$))+$"

    def read(obj: Column) -> Column:
        return (F.when(F.schema_of_variant(obj).rlike(uniform), _get(obj, f"map<string,{held}>").try_cast(f"map<string,{target}>"))
                .otherwise(F.transform_values(_object_entries(obj), lambda _k, x: checked(x))))

    return _unless_any_null(computed_once(v, read), F.map_values)


def string_map_checked(v: Column) -> Column:
    """Object of only strings as a map; NULL when the value is not such an object."""
    return _entries_of(v, "STRING", "string", "string", _json_string)


def int_map_checked(v: Column) -> Column:
    """Object of only integral 32-bit numbers as a map; NULL otherwise."""
    return _entries_of(v, "BIGINT", "bigint", "int", json_int)


def string_set_checked(v: Column) -> Column:
    """Array of only strings as a distinct, code-point-sorted array; NULL otherwise."""
    # One name of a type stands for all elements, whatever nulls are among them; an array of no type is empty or has nulls only.
    strings = computed_once(v, lambda a: F.when(F.schema_of_variant(a).isin("ARRAY<STRING>", "ARRAY<VOID>"), _get(a, "array<string>")))
    return F.sort_array(F.array_distinct(_unless_any_null(strings)))


def string_map_or_empty(v: Column) -> Column:
    return F.coalesce(string_map_checked(v), F.create_map().cast("map<string,string>"))


def int_map_or_empty(v: Column) -> Column:
    return F.coalesce(int_map_checked(v), F.create_map().cast("map<string,int>"))


def string_set_or_empty(v: Column) -> Column:
    return F.coalesce(string_set_checked(v), F.array().cast("array<string>"))
