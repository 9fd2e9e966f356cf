"""JSON parsing of message payloads into VARIANT objects.

A payload parses when, after leading JSON white space, it starts with one
complete RFC 8259 object; text after that object is ignored and a repeated key
keeps its last value (the session must allow duplicate keys, see
``sluice.session``).  Arrays, scalars, ``null``, single quotes, trailing commas,
``NaN``, raw control characters in strings and empty or blank text all fail.

``try_parse_json`` implements exactly this grammar in the JVM, so parsing never
leaves whole-stage code generation and never raises.

VARIANT keeps a number's value, not its characters: ``1.50`` becomes 1.5, and
more than 38 digits become a double.  Payloads with such numbers are parsed with
each number as an object whose one key is ``NUMBER_KEY`` and whose value is the
number as written.  ``json_kind``, ``variant_text`` and ``object_text`` see through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix of the error text of a payload that is not a JSON object.
PARSE_ERROR_PREFIX = "Failed to serialize json to table row: "

VARIANT_OBJECT = "map<string,variant>"
VARIANT_ARRAY = "array<variant>"


# The key of an object that stands for a number; a real key like it gets one more such character.
NUMBER_KEY = "\0"
NUMBER_OBJECT_TYPE = f"OBJECT<`{NUMBER_KEY}`: STRING>"
NUMBER_OBJECT_START = '{"\\u0000":"'
# Numbers that VARIANT would write differently, in an object: -0, a last decimal 0, exponents, very many digits.
ALTERED_NUMBER = (
    r"[:\[,]\s*+-?(?:0(?<=-0)|[0-9]++[.][0-9]*0|[0-9]++(?:[.][0-9]++)?[eE][+-]?[0-9]++|(?=[0-9.]{39})[0-9]++(?:[.][0-9]++)?)\s*+[,\]}]"
)
NUMBER = r"(?<![\w.+-])-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?(?:[eE][+-]?[0-9]++)?(?![\w.+-])"

# JSON kinds, as the leading word of ``schema_of_variant``.
NULL, INTEGER, DECIMAL, DOUBLE, STRING, BOOLEAN, OBJECT, ARRAY = (
    "VOID", "BIGINT", "DECIMAL", "DOUBLE", "STRING", "BOOLEAN", "OBJECT", "ARRAY",
)
NUMBER_KINDS = (INTEGER, DECIMAL, DOUBLE)


def keep_numbers(text: Column) -> Column:
    """An object's JSON text with each number as a ``NUMBER_KEY`` object, if one would not keep its characters.

    Cut at its quotes, the text alternates between what is outside strings and what is inside.  Escaped quotes
    are hidden first, behind control characters that no valid JSON text holds.
    """
    hidden = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    renamed = F.regexp_replace(hidden, r'"((?:\\u0000)++)"(\s*+:)', r'"$1\\u0000"$2')
    wrapped = r'{"\\u0000":"$0"}'
    parts = F.transform(F.split(renamed, '"'), lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, NUMBER, wrapped)).otherwise(part))
    shown = F.replace(F.replace(F.array_join(parts, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    needed = text.rlike(ALTERED_NUMBER) | text.contains(r'"\u0000"')
    return F.when(needed & text.rlike(r"^\s*+\{") & ~text.rlike("[\x01\x02]"), shown).otherwise(text)


def parse_object(text: Column) -> Column:
    """VARIANT of the leading JSON object in ``text``, or null if there is none.

    The text is parsed twice by this expression (test, then value); on a
    DataFrame prefer ``with_parsed_object``, which parses once.
    """
    parsed = F.try_parse_json(keep_numbers(text))
    return F.when(F.try_variant_get(parsed, "$", VARIANT_OBJECT).isNotNull(), parsed)


def with_parsed_object(df: DataFrame, text: Column, output: str) -> DataFrame:
    """Add ``output``: the leading JSON object of ``text`` (or null), parsing each row once.

    The parse is staged in its own column; Catalyst keeps it apart because the
    next step reads it twice.
    """
    staged = df.withColumn(f"__{output}_json", F.try_parse_json(keep_numbers(text)))
    value = F.col(f"__{output}_json")
    return staged.withColumn(
        output, F.when(F.try_variant_get(value, "$", VARIANT_OBJECT).isNotNull(), value)
    ).drop(f"__{output}_json")


def object_entries(record: Column) -> Column:
    """The top-level fields of a VARIANT object as ``map<string,variant>``."""
    return F.try_variant_get(record, "$", VARIANT_OBJECT)


def parse_error_text(text: Column) -> Column:
    """Error text of a payload that failed to parse; ``null`` payloads read 'null'."""
    return F.concat(F.lit(PARSE_ERROR_PREFIX), F.coalesce(text, F.lit("null")))


def _number(value: Column) -> Column:
    """The characters of a number that is kept as a ``NUMBER_KEY`` object."""
    text = F.try_variant_get(value, "$", "string")
    return F.substr(text, F.lit(len(NUMBER_OBJECT_START) + 1), F.length(text) - len(NUMBER_OBJECT_START) - 2)


def variant_text(value: Column) -> Column:
    """A scalar VARIANT as text: strings unquoted, numbers and booleans as written."""
    return F.when(F.schema_of_variant(value) == NUMBER_OBJECT_TYPE, _number(value)).otherwise(F.try_variant_get(value, "$", "string"))


def json_kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: VOID (null or missing), BIGINT, DECIMAL, DOUBLE,
    STRING, BOOLEAN, OBJECT or ARRAY.

    BIGINT is an integer literal within 64 bits; DECIMAL a number with a fraction
    or a larger integer; DOUBLE a number written with an exponent.
    """
    schema = F.schema_of_variant(value)
    leading = F.substring_index(F.substring_index(schema, "<", 1), "(", 1)
    number = (
        F.when(_number(value).rlike("[eE]"), DOUBLE)
        .when(_number(value).rlike("[.]") | _number(value).try_cast("bigint").isNull(), DECIMAL)
        .otherwise(INTEGER)
    )
    return F.when(schema == NUMBER_OBJECT_TYPE, number).otherwise(F.coalesce(leading, F.lit(NULL)))


def object_text(record: Column) -> Column:
    """The JSON text of a VARIANT object, with its numbers as written."""
    return F.regexp_replace(F.to_json(record), r'\{"\\u0000":"(-?[0-9][0-9.eE+-]*+)"\}', "$1")


# Ends the list that a text is parsed in.
LAST = "end-of-entry"


def with_exact_object(df: DataFrame, text: Column, output: str) -> DataFrame:
    """Add ``output``: ``text`` as a VARIANT object when it is exactly one JSON object.

    White space around the object is allowed.  The text is parsed as the first
    element of a list that ends with ``LAST``: trailing text is then a syntax
    error, a second value a second element, and text that closes the list itself
    leaves it without its end.
    """
    items_name = f"__{output}_items"
    staged = df.withColumn(
        items_name,
        F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{LAST}"]'))), "$", VARIANT_ARRAY),
    )
    only_name = f"__{output}_only"
    items = F.col(items_name)
    alone = (F.size(items) == 2) & (variant_text(F.try_element_at(items, F.lit(2))) == LAST)
    staged = staged.withColumn(only_name, F.when(alone, F.try_element_at(items, F.lit(1))))
    only = F.col(only_name)
    return staged.withColumn(
        output, F.when(F.try_variant_get(only, "$", VARIANT_OBJECT).isNotNull(), only)
    ).drop(items_name, only_name)
