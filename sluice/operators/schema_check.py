"""Check parsed JSON records against a declared table schema and type them.

A record fits a table when a row built from it would be accepted.  Keys match
field names ignoring case.  The first refusal reason wins, in this order:

1. ``duplicate_field`` - two distinct keys equal ignoring case;
2. ``unknown_field`` - a key that names no field;
3. ``missing_required`` - a REQUIRED field absent or JSON null;
4. ``type_mismatch`` - a non-null value that does not fit its field.

Nested RECORD values are checked the same way; a reason found at the top level
comes before the same reason inside a nested record.  ``location`` names the
offending key (duplicate, unknown) or field path (missing, mismatch).

Value rules:

* STRING: anything but an object or array (unknown type names too);
* INTEGER: an integer literal within 64 bits, or a string holding one;
* FLOAT: a number within a double's range, or a string holding one;
* NUMERIC: the same, with at most 29 integer and 9 fraction digits;
* BOOLEAN: ``true``/``false``, or those words as strings in any case;
* BYTES: a standard padded base64 string;
* DATE ``yyyy-MM-dd``; TIME ``HH:mm:ss[.ffffff]``; DATETIME date, ``T`` or space,
  time; TIMESTAMP a DATETIME with optional ``Z`` or ``+HH:MM`` (none means UTC);
* RECORD: an object; REPEATED: an array of fitting, non-null elements.

The check is a chain of projections: the record's entries, its lower-cased
keys, one column per declared field's value, that value's JSON kind and text,
then the reasons and the typed columns.  Each step refers to the columns of
the step before, so every expression stays small, Catalyst keeps the steps
apart instead of re-evaluating shared work, and everything runs in the JVM with
no shuffle.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.fence import fence
from sluice.functions.jsontext import (
    ARRAY,
    BOOLEAN,
    INTEGER,
    NULL,
    NUMBER_KINDS,
    OBJECT,
    STRING,
    VARIANT_ARRAY,
    json_kind,
    object_entries,
    variant_text,
)
from sluice.operators.declared_schema import DeclaredField, DeclaredSchema

DUPLICATE_FIELD = "duplicate_field"
UNKNOWN_FIELD = "unknown_field"
MISSING_REQUIRED = "missing_required"
TYPE_MISMATCH = "type_mismatch"
REASONS = (DUPLICATE_FIELD, UNKNOWN_FIELD, MISSING_REQUIRED, TYPE_MISMATCH)

# Text patterns a string value must match for the typed field kinds.
INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
BASE64_TEXT = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
DATE_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_TEXT = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
DATETIME_TEXT = f"{DATE_TEXT}[T ]{TIME_TEXT}"
ZONE_TEXT = r"(Z|[+-][0-9]{2}:[0-9]{2})?"

NUMERIC_INTEGER_DIGITS = 29
NUMERIC_FRACTION_DIGITS = 9


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _numeric_digits_fit(text: Column) -> Column:
    """The number in ``text`` has at most 29 integer and 9 fraction digits (outer zeros not counted)."""
    mantissa = F.regexp_extract(text, r"^[+-]?([0-9]*[.]?[0-9]*)", 1)
    # Most numbers have no exponent, and a cast that fails costs far more than the comparison.
    written = F.nullif(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1), F.lit(""))
    exponent = F.coalesce(written.try_cast("int"), F.lit(0))
    digits = F.regexp_replace(mantissa, "[.]", "")
    zeros = F.length(F.regexp_extract(digits, "(0*)$", 1))
    significant = F.length(F.regexp_extract(digits, "^0*([0-9]*)$", 1))
    places = F.length(F.regexp_extract(mantissa, "[.]([0-9]*)$", 1)).cast("long") - exponent
    fits = (significant - places <= NUMERIC_INTEGER_DIGITS) & (places - zeros <= NUMERIC_FRACTION_DIGITS)
    return (significant == 0) | fits


def _decimal(text: Column) -> Column:
    """The exact number in ``text``; zero whatever its exponent, which Spark's cast refuses if it is large."""
    return F.when(text.rlike(r"^[+-]?[0.]+[eE]"), F.lit("0")).otherwise(text).try_cast("decimal(38,9)")


def scalar_fits(type_name: str, kind: Column, text: Column) -> Column:
    """Whether a non-null JSON value of ``kind`` with text ``text`` fits ``type_name``."""
    is_string = kind == F.lit(STRING)
    if type_name == "INTEGER":
        return (kind == F.lit(INTEGER)) | (
            is_string & text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull()
        )
    if type_name == "FLOAT":
        number = kind.isin(*NUMBER_KINDS) | (is_string & text.rlike(NUMBER_TEXT))
        return number & (F.abs(text.try_cast("double")) < float("inf"))
    if type_name == "NUMERIC":
        number = kind.isin(*NUMBER_KINDS) | (is_string & text.rlike(NUMBER_TEXT))
        return number & _numeric_digits_fit(text) & _decimal(text).isNotNull()
    if type_name == "BOOLEAN":
        return (kind == F.lit(BOOLEAN)) | (is_string & F.lower(text).isin("true", "false"))
    if type_name == "BYTES":
        return is_string & text.rlike(BASE64_TEXT)
    if type_name == "DATE":
        return is_string & text.rlike(rf"^{DATE_TEXT}\z") & text.try_cast("date").isNotNull()
    if type_name == "TIME":
        return is_string & text.rlike(rf"^{TIME_TEXT}\z")
    if type_name == "DATETIME":
        return is_string & text.rlike(rf"^{DATETIME_TEXT}\z") & text.try_cast("timestamp_ntz").isNotNull()
    if type_name == "TIMESTAMP":
        return is_string & text.rlike(rf"^{DATETIME_TEXT}{ZONE_TEXT}\z") & text.try_cast("timestamp").isNotNull()
    if type_name == "RECORD":
        return kind == F.lit(OBJECT)
    return ~kind.isin(OBJECT, ARRAY)


def scalar_value(type_name: str, text: Column) -> Column:
    """Typed column value of a fitting scalar (``text`` is the value as text)."""
    if type_name == "INTEGER":
        return text.try_cast("bigint")
    if type_name == "FLOAT":
        return text.try_cast("double")
    if type_name == "NUMERIC":
        return _decimal(text)
    if type_name == "BOOLEAN":
        return F.lower(text) == F.lit("true")
    if type_name == "BYTES":
        return F.try_to_binary(text, F.lit("base64"))
    if type_name == "DATE":
        return text.try_cast("date")
    if type_name == "DATETIME":
        return text.try_cast("timestamp_ntz")
    if type_name == "TIMESTAMP":
        return text.try_cast("timestamp")
    return text


# ---------------------------------------------------------------------------
# Element-level checks (used inside arrays, where columns cannot be staged)
# ---------------------------------------------------------------------------


def _element_fits(field: DeclaredField, element: Column) -> Column:
    kind = json_kind(element)
    if field.is_record:
        return kind == F.lit(OBJECT)
    return (kind != F.lit(NULL)) & scalar_fits(field.check_type, kind, variant_text(element))


def _object_reasons(entries: Column, fields: tuple[DeclaredField, ...], prefix: str) -> dict[str, Column]:
    """First location per reason inside one object (unstaged; for array elements)."""
    keys = F.map_keys(entries)
    lowered = F.transform(keys, lambda k: F.lower(k))
    duplicate = F.size(F.array_distinct(lowered)) < F.size(lowered)
    by_name = F.when(~duplicate, F.map_from_arrays(lowered, F.map_values(entries)))
    names = _names_array(fields)
    out = {
        DUPLICATE_FIELD: F.when(duplicate, F.concat(F.lit(prefix), _duplicate_key(keys))),
        UNKNOWN_FIELD: _prefixed(prefix, _first(F.filter(keys, lambda k: ~F.array_contains(names, F.lower(k))))),
    }
    missing, mismatch = [], []
    for f in fields:
        value = F.try_element_at(by_name, F.lit(f.name.lower()))
        kind = json_kind(value)
        present = kind != F.lit(NULL)
        if f.required:
            missing.append(F.when(~present, F.lit(prefix + f.name)))
        if f.repeated:
            fits = (kind == F.lit(ARRAY)) & F.forall(
                F.try_variant_get(value, "$", VARIANT_ARRAY), _fits_of(f)
            )
        else:
            fits = scalar_fits(f.check_type, kind, variant_text(value))
        mismatch.append(F.when(present & ~fits, F.lit(prefix + f.name)))
    out[MISSING_REQUIRED] = F.coalesce(*missing, _null_str())
    out[TYPE_MISMATCH] = F.coalesce(*mismatch, _null_str())
    return out


def _fits_of(field: DeclaredField):
    return lambda e: _element_fits(field, e)


def _reason_of(field: DeclaredField, prefix: str, reason: str):
    return lambda e: _object_reasons(object_entries(e), field.fields, prefix)[reason]


def _names_array(fields: tuple[DeclaredField, ...]) -> Column:
    if not fields:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(f.name.lower()) for f in fields])


def _duplicate_key(keys: Column) -> Column:
    return _first(F.filter(keys, lambda k: F.size(F.filter(keys, lambda j: F.lower(j) == F.lower(k))) > 1))


def _prefixed(prefix: str, name: Column) -> Column:
    return F.when(name.isNotNull(), F.concat(F.lit(prefix), name))


def _element_typed(field: DeclaredField, element: Column) -> Column:
    if field.is_record:
        entries = object_entries(element)
        keys = F.transform(F.map_keys(entries), lambda k: F.lower(k))
        by_name = F.map_from_arrays(keys, F.map_values(entries))
        members = []
        for f in field.fields:
            value = F.try_element_at(by_name, F.lit(f.name.lower()))
            members.append(_value_typed_unstaged(f, value).alias(f.name))
        return F.when(json_kind(element) == F.lit(OBJECT), F.struct(*members))
    return scalar_value(field.check_type, variant_text(element))


def _value_typed_unstaged(field: DeclaredField, value: Column) -> Column:
    if field.repeated:
        converted = F.transform(F.try_variant_get(value, "$", VARIANT_ARRAY), lambda e: _element_typed(field, e))
        return F.coalesce(converted, F.array().cast(field.data_type()))
    return _element_typed(field, value)


# ---------------------------------------------------------------------------
# Staged checks over a DataFrame
# ---------------------------------------------------------------------------


@dataclass
class _StagedLevel:
    """Column names of one staged object level."""

    fields: tuple[DeclaredField, ...]
    prefix: str
    keys: str
    duplicate: str
    values: list[str] = dc_field(default_factory=list)
    kinds: list[str] = dc_field(default_factory=list)
    texts: list[str] = dc_field(default_factory=list)
    nested: dict[int, "_StagedLevel"] = dc_field(default_factory=dict)


_SHARED: dict[DeclaredSchema, "RecordCheck"] = {}


class RecordCheck:
    """Schema check and typed conversion of parsed records for one table."""

    @classmethod
    def for_schema(cls, schema: DeclaredSchema) -> "RecordCheck":
        """The shared check of a declared schema (its built steps are reused)."""
        if schema not in _SHARED:
            _SHARED[schema] = cls(schema)
        return _SHARED[schema]

    def __init__(self, schema: DeclaredSchema):
        self.schema = schema
        self._memo: dict[tuple, tuple[list[dict[str, Column]], list[str]]] = {}

    # -- staging -----------------------------------------------------------

    def _plan_steps(self, record: Column, tag: str) -> tuple[list[dict[str, Column]], _StagedLevel, list[str]]:
        """The projections that stage one record: a list of ``withColumns`` steps.

        Steps depend only on the schema and column names, so they are built once
        per record column and tag and reused for every DataFrame checked.
        """
        counter = itertools.count()
        created: list[str] = []
        steps: list[dict[str, Column]] = []

        def name(kind: str) -> str:
            n = f"__{tag}_{kind}{next(counter)}"
            created.append(n)
            return n

        top = _StagedLevel(self.schema.fields, "", keys=name("keys"), duplicate=name("dup"))
        # Level by level: entries -> keys/dup/by-name -> values -> kinds/texts,
        # then nested RECORD levels from the staged values.
        frontier = [top]
        entries_of = {id(top): object_entries(record)}
        while frontier:
            step_entries = {}
            for lvl in frontier:
                step_entries[name("entries")] = (lvl, entries_of[id(lvl)])
            steps.append({n: e for n, (lvl, e) in step_entries.items()})
            step = {}
            bn_names = {}
            for n, (lvl, _) in step_entries.items():
                lowered = F.transform(F.map_keys(F.col(n)), lambda k: F.lower(k))
                step[lvl.keys] = F.map_keys(F.col(n))
                dup = F.size(F.array_distinct(lowered)) < F.size(lowered)
                step[lvl.duplicate] = dup
                bn = name("byname")
                bn_names[id(lvl)] = bn
                step[bn] = F.when(~dup, F.map_from_arrays(lowered, F.map_values(F.col(n))))
            steps.append(step)
            step = {}
            for lvl in frontier:
                for f in lvl.fields:
                    v = name("v")
                    lvl.values.append(v)
                    step[v] = F.try_element_at(F.col(bn_names[id(lvl)]), F.lit(f.name.lower()))
            steps.append(step)
            step = {}
            nxt = []
            for lvl in frontier:
                for i, f in enumerate(lvl.fields):
                    k, t = name("k"), name("t")
                    lvl.kinds.append(k)
                    lvl.texts.append(t)
                    v = F.col(lvl.values[i])
                    step[k] = json_kind(v)
                    step[t] = variant_text(v)
                    if f.is_record and not f.repeated:
                        child = _StagedLevel(f.fields, lvl.prefix + f.name + ".", keys=name("keys"), duplicate=name("dup"))
                        entries_of[id(child)] = object_entries(v)
                        lvl.nested[i] = child
                        nxt.append(child)
            steps.append(step)
            frontier = nxt
        return steps, top, created

    def _locations(self, lvl: _StagedLevel) -> dict[str, list[Column]]:
        keys = F.col(lvl.keys)
        names = _names_array(lvl.fields)
        out: dict[str, list[Column]] = {
            DUPLICATE_FIELD: [F.when(F.col(lvl.duplicate), F.concat(F.lit(lvl.prefix), _duplicate_key(keys)))],
            UNKNOWN_FIELD: [_prefixed(lvl.prefix, _first(F.filter(keys, lambda k: ~F.array_contains(names, F.lower(k)))))],
            MISSING_REQUIRED: [],
            TYPE_MISMATCH: [],
        }
        nested: dict[str, list[Column]] = {r: [] for r in REASONS}
        for i, f in enumerate(lvl.fields):
            kind, text, value = F.col(lvl.kinds[i]), F.col(lvl.texts[i]), F.col(lvl.values[i])
            present = kind != F.lit(NULL)
            path = F.lit(lvl.prefix + f.name)
            if f.required:
                out[MISSING_REQUIRED].append(F.when(~present, path))
            if f.repeated:
                elements = F.try_variant_get(value, "$", VARIANT_ARRAY)
                fits = (kind == F.lit(ARRAY)) & F.forall(elements, _fits_of(f))
                if f.is_record:
                    for reason in REASONS:
                        per = F.transform(elements, _reason_of(f, lvl.prefix + f.name + ".", reason))
                        nested[reason].append(F.when(present & fits, _first(F.filter(per, lambda x: x.isNotNull()))))
            elif f.is_record:
                fits = kind == F.lit(OBJECT)
                inner = self._locations(lvl.nested[i])
                for reason, cols in inner.items():
                    nested[reason].extend(F.when(present & fits, c) for c in cols)
            else:
                fits = scalar_fits(f.check_type, kind, text)
            out[TYPE_MISMATCH].append(F.when(present & ~fits, path))
        for reason in REASONS:
            out[reason].extend(nested[reason])
        return out

    def _typed(self, lvl: _StagedLevel) -> list[Column]:
        cols = []
        for i, f in enumerate(lvl.fields):
            kind, text, value = F.col(lvl.kinds[i]), F.col(lvl.texts[i]), F.col(lvl.values[i])
            if f.repeated:
                typed = _value_typed_unstaged(f, value)
            elif f.is_record:
                typed = F.when(kind == F.lit(OBJECT), F.struct(*self._typed(lvl.nested[i])))
            else:
                typed = scalar_value(f.check_type, text)
            cols.append(typed.cast(f.data_type()).alias(f.name))
        return cols

    # -- public ------------------------------------------------------------

    def _steps(
        self, record: str, typed: str | None, tag: str, reason_col: str = "reason", location_col: str = "location"
    ) -> tuple[list[dict[str, Column]], list[str]]:
        """The ``withColumns`` steps of one check and the temporary columns they leave."""
        key = (record, typed, tag, reason_col, location_col)
        reason_name, location_name = reason_col, location_col
        if key not in self._memo:
            steps, top, created = self._plan_steps(F.col(record), tag)
            locations = self._locations(top)
            has_record = F.col(record).isNotNull()
            firsts = {}
            for reason, cols in locations.items():
                firsts[f"__{tag}_first_{reason}"] = F.coalesce(*cols, _null_str()) if cols else _null_str()
            steps.append(firsts)
            reason_col = location_col = None
            for reason in REASONS:
                loc = F.col(f"__{tag}_first_{reason}")
                cond = loc.isNotNull()
                reason_col = F.when(cond, F.lit(reason)) if reason_col is None else reason_col.when(cond, F.lit(reason))
                location_col = F.when(cond, loc) if location_col is None else location_col.when(cond, loc)
            final = {reason_name: F.when(has_record, reason_col), location_name: F.when(has_record, location_col)}
            steps.append(final)
            if typed is not None:
                fits = has_record & F.col(reason_name).isNull()
                steps.append({typed: F.when(fits, F.struct(*self._typed(top)))})
            self._memo[key] = (steps, created + list(firsts))
        return self._memo[key]

    def check(
        self, df: DataFrame, record: str = "record", typed: str | None = None, tag: str = "chk", fenced: bool = True
    ) -> DataFrame:
        """Add ``reason`` and ``location`` for the VARIANT object in column ``record``.

        With ``typed`` set, also add a struct column of that name holding the
        table row for records that fit (null otherwise).  Null records get null
        reason, location and row.  ``fenced=False`` leaves the fence to the
        caller, who may stack several checks under one fence.
        """
        steps, temporary = self._steps(record, typed, tag)
        out = df
        for step in steps:
            out = out.withColumns(step)
        out = out.drop(*temporary)
        if not fenced:
            return out
        return fence(out, ["reason", "location"] + ([typed] if typed else []))
