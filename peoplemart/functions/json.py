"""JSON document helpers: strict validity, top-level kind and nested lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false",
               "allowNonNumericNumbers": "false"}
_END_MARK = "end of text 5f0c1b7e9d3a4286"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_json_value(body: Column | str) -> Column:
    """True when the text is exactly one RFC 8259 JSON value.

    Spark's JSON reader stops after the first value and ignores what follows.
    So the text is read as the first of two elements of an array.  More values in
    it would move the second one, a mark that no text holds, and a closing
    bracket of its own would cut it off.  Single quotes, raw control
    characters and NaN are turned off.
    """
    elements = F.from_json(F.concat(F.lit("["), _col(body), F.lit(f',"{_END_MARK}"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(elements) == 2) & (F.get(elements, 1) == _END_MARK), F.lit(False))


def quote_numbers(body: Column | str) -> Column:
    """A valid JSON text with every number turned into a string of the same characters.

    Spark's JSON reader writes numbers anew when it reads them as text, so
    1.50 would become 1.5.  Raw control characters cannot occur in valid
    JSON, which leaves them free as markers: two stand for escapes, so that a
    string ends at the next quote, and one encloses each number.
    """
    slashes, quote, mark = (F.lit(chr(n)) for n in (2, 3, 1))
    plain = F.replace(F.replace(_col(body), F.lit("\\\\"), slashes), F.lit('\\"'), quote)
    # Each match is a whole string, which leaves an empty pair of marks, or a number between them.
    marked = F.regexp_replace(plain, '("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', "$1\x01$2\x01")
    quoted = F.replace(F.replace(marked, F.lit("\x01\x01"), F.lit("")), mark, F.lit('"'))
    return F.replace(F.replace(quoted, quote, F.lit('\\"')), slashes, F.lit("\\\\"))


def json_kind(body: Column | str) -> Column:
    """'object', 'array' or 'scalar' for a valid document, from its first token."""
    first = F.regexp_extract(_col(body), r"^[ \t\r\n]*(.)", 1)
    return (F.when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array"))
            .otherwise(F.lit("scalar")))


def is_json_object(body: Column | str) -> Column:
    """Valid JSON whose top-level value is an object."""
    return is_single_json_value(body) & (json_kind(body) == "object")


def is_json_array(body: Column | str) -> Column:
    """Valid JSON whose top-level value is an array."""
    return is_single_json_value(body) & (json_kind(body) == "array")


def first_element(arr: Column | str) -> Column:
    """First element of an array; NULL when the array is empty or NULL."""
    return F.get(_col(arr), 0)


def array_length_or_zero(arr: Column | str) -> Column:
    """Number of elements, 0 when the array is missing or NULL."""
    return F.coalesce(F.array_size(_col(arr)), F.lit(0)).cast("bigint")


def first_map_value(m: Column | str) -> Column:
    """Value of the map's first entry in document order; NULL when empty or NULL."""
    return F.get(F.map_values(_col(m)), 0)
