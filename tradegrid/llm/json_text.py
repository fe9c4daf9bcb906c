"""Column expressions that serialize VARIANT values as canonical JSON."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    create_map,
    exists,
    lit,
    map_concat,
    map_filter,
    regexp_extract_all,
    regexp_replace,
    to_json,
    to_variant_object,
    transform,
    when,
)

from tradegrid.functions.fields import format_number_field

# Matches one token of JSON text: a string, a number or a run of other characters.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]*+|[^"\d-]++'


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def has_numeric_overflow(text: Column) -> Column:
    """Check whether JSON text contains a number that overflows a double, which a VARIANT would turn into Infinity."""
    has_infinity = exists(
        _tokenize(text),
        lambda token: F.abs(token.try_cast("double")).eqNullSafe(math.inf),
    )
    return when(text.rlike(r"\d[eE]\+?\d\d|\d{200}"), has_infinity).otherwise(False)


def canonical(value: Column) -> Column:
    """Serialize a VARIANT as compact JSON with sorted keys. Numbers have no exponent and no redundant zeros or sign."""

    def normalize_token(token: Column) -> Column:
        formatted = regexp_replace(
            format_number_field(token.try_cast("double") + 0.0), r"\.0$", ""
        )
        return when(token.rlike(r"^-?\d.*(E|\.0$)"), formatted).otherwise(token)

    def normalize_numbers(text: Column) -> Column:
        normalized = array_join(transform(_tokenize(text), normalize_token), "")
        return when(text.rlike(r"\.(0\b|\d+E)"), normalized).otherwise(text)

    # Wrap the text in a single-element array so that to_json is evaluated once rather than once per reference.
    return transform(array(to_json(value)), normalize_numbers)[0]


def canonical_object(source: Column | None = None, **fields: Column) -> Column:
    """Serialize ``fields`` as a ``canonical`` JSON object, merged with any other fields of the VARIANT ``source``."""
    entries = create_map(
        *(
            part
            for name, value in fields.items()
            for part in (lit(name), value.cast("variant"))
        )
    )
    if source is not None:
        other_entries = map_filter(
            source.try_cast("map<string, variant>"), lambda name, _: ~name.isin(*fields)
        )
        entries = coalesce(map_concat(other_entries, entries), entries)
    return canonical(to_variant_object(entries))
