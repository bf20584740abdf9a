"""Typed access to VARIANT documents.

Documents are kept as Spark ``VARIANT`` values from the moment they are parsed, so every
path lookup below is a JVM expression over the binary encoding (no re-parsing of JSON text,
whole-stage codegen friendly).  All getters use ``try_variant_get``: a value of the wrong
kind becomes NULL instead of failing the job, which is what a bulk load of dirty files needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the landing format treats as missing: the empty string, the word null and
# a backslash followed by the letter n.
NULL_TOKENS = ("", "null", "\\n")


def get(col: Column | str, path: str, type_: str = "variant") -> Column:
    """Value at ``path`` (``$.a.b[0]`` syntax) cast to ``type_``; NULL when missing or unfit."""
    return F.try_variant_get(_c(col), path, type_)


def text(col: Column | str, path: str = "$") -> Column:
    """Value at ``path`` as text, with the landing format's null tokens turned into NULL."""
    return null_if_tokens(get(col, path, "string"))


def null_if_tokens(c: Column) -> Column:
    """NULL for the null tokens, the value otherwise."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def kind(col: Column | str, path: str = "$") -> Column:
    """JSON kind of the value at ``path``: OBJECT, ARRAY, STRING, BIGINT, ... or VOID for null."""
    return F.schema_of_variant(get(col, path))


def is_string(col: Column | str, path: str = "$") -> Column:
    return F.coalesce(kind(col, path) == F.lit("STRING"), F.lit(False))


def whole_number(col: Column | str, path: str) -> Column:
    """Integral number (or numeric text) at ``path`` as bigint; NULL when missing or fractional."""
    as_long = get(col, path, "bigint")
    as_double = get(col, path, "double")
    return F.when(as_long.cast("double") == as_double, as_long)


def array(col: Column | str, path: str = "$") -> Column:
    """Array at ``path`` as ``array<variant>``; NULL when missing or not an array."""
    return get(col, path, "array<variant>")


def obj(col: Column | str, path: str = "$") -> Column:
    """Object at ``path`` as ``map<string,variant>`` (members in name order); NULL otherwise."""
    return get(col, path, "map<string,variant>")


def is_object(col: Column | str, path: str = "$") -> Column:
    return get(col, path, "map<string,boolean>").isNotNull()  # members that aren't boolean become NULL, so none is copied


def is_array(col: Column | str, path: str = "$") -> Column:
    return get(col, path, "array<boolean>").isNotNull()


def json_text(col: Column | str) -> Column:
    """Serialise a VARIANT back to JSON text (for results handed to non-Spark readers)."""
    return F.to_json(_c(col))


def set_member(col: Column | str, name: str, value: Column) -> Column:
    """A copy of an object document with member ``name`` replaced by ``value``."""
    members = obj(col)
    kept = F.map_filter(members, lambda k, _v: k != F.lit(name))
    return F.to_variant_object(F.map_concat(kept, F.create_map(F.lit(name), value.cast("variant"))))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
