"""Column helpers for reading JSON booking records as Spark variants.

A record is parsed once with ``try_parse_json``. Unlike ``from_json`` with a
struct schema, a variant keeps the difference between an absent field and a
JSON null, and remembers whether a value was sent as a string, a number, a
boolean or an object. ``try_parse_json`` also refuses an object that repeats a
key at any depth, so such a record is caught as one that is not a usable object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(body: Column) -> Column:
    """The body as a variant, or null when it is not valid JSON or repeats a key."""
    return F.try_parse_json(body)


def starts_as_object(body: Column) -> Column:
    """True when the text opens a JSON object (cheaper than asking the variant).

    Trimming and ``startswith`` work on the UTF-8 bytes; a regular expression
    would first decode the whole record into a Java string.
    """
    return F.ltrim(body, F.lit(" \t\r\n")).startswith("{")


def field(value: Column, path: str) -> Column:
    """The variant at ``path`` (such as ``payment.amount_paid``); SQL null when absent."""
    return F.variant_get(value, f"$.{path}", "variant")


def fields(value: Column, shape: str) -> Column:
    """All fields of an object at once, as a struct of type ``shape``; null unless it is an object."""
    return F.try_variant_get(value, "$", shape)


def kind(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID for JSON null, OBJECT<...> or ARRAY<...>; SQL null when absent."""
    return F.schema_of_variant(value)


def rendered(value: Column) -> Column:
    """A scalar variant as text: strings unquoted, numbers as Spark prints them."""
    return F.try_variant_get(value, "$", "string")


def as_type(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def with_quoted_numbers(body: Column, names: tuple[str, ...]) -> Column:
    """The body with the numbers of these fields as strings, so that they can be read as sent.

    Quotes inside a string are escaped, so the pattern meets a field's name only where it is a name.
    """
    space = "[ \\t\\r\\n]*"
    return F.regexp_replace(
        body, f'("(?:{"|".join(names)})"{space}:{space})(-?[0-9][0-9.eE+-]*+)', '$1"$2"')
