"""Strict parsing of complete JSON documents into arrays of VARIANT records.

Spark rejects a VARIANT that exceeds 128 MiB or has duplicate keys, so an array is never stored as a single VARIANT. If
an element is rejected, parsing falls back to *pieces*: the top-level values of an array or object, as text. A space is
inserted after every quote beforehand as a marker that distinguishes string values from other JSON types.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    concat_ws,
    format_string,
    from_json,
    get,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    replace,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    translate,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from pricepanel.functions.binding import let

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "damage",
}


def parse_member(rest: Column, data_type: str) -> Column:
    """Parse the leading value of ``rest``, the remainder of a valid object. Return null if it is not ``data_type``."""
    value_field = "member: value"
    corrupt_field = "member: damage"
    options = _PARSER_OPTIONS | {"columnNameOfCorruptRecord": corrupt_field}
    parsed = from_json(
        concat(lit(f'{{"{value_field}":'), rest),
        f"`{value_field}` {data_type}, `{corrupt_field}` string",
        options,
    )
    return let(
        parsed, lambda result: when(result[corrupt_field].isNull(), result[value_field])
    )


def parse_whole(text: Column, data_type: str) -> Column:
    """Parse the text as exactly one JSON value of ``data_type``. Return null if invalid or followed by other content.

    ``from_json`` stops reading after the first value, so it would accept ``[1] junk``. To detect trailing content, a
    sentinel key that the text cannot contain (its own hash) is appended and must be the next key parsed.
    """
    sentinel_key = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"frame":{"value":'), text, lit(',"'), sentinel_key, lit('":null}}')
    )
    parsed = from_json(
        wrapped, f"frame map<string,{data_type}>, damage string", _PARSER_OPTIONS
    )

    def is_fully_parsed(result: Column) -> Column:
        return result["damage"].isNull() & (
            map_keys(result["frame"]) == array(lit("value"), sentinel_key)
        )

    return get(F.filter(array(parsed), is_fully_parsed), 0)["frame"]["value"]


def _add_string_markers(text: Column) -> Column:
    return replace(text, lit('"'), lit('" '))


def _remove_string_markers(piece: Column) -> Column:
    return replace(piece, lit('" '), lit('"'))


def _extract_string(piece: Column) -> Column:
    return _remove_string_markers(substr(piece, lit(2)))


def _to_json_text(piece: Column) -> Column:
    quoted = btrim(to_json(array(_extract_string(piece))), lit("[]"))
    return when(piece.startswith(" "), quoted).otherwise(
        coalesce(_remove_string_markers(piece), lit("null"))
    )


def _variant_placeholder(piece: Column) -> Column:
    """Return a small placeholder of the same JSON type for a value that cannot be stored as a VARIANT."""
    return (
        when(piece.startswith("["), "[null]")
        .when(piece.startswith("{"), '{"":null}')
        .otherwise('"?"')
    )


def _deduplicate_members(members: Column) -> Column:
    """Deduplicate object members by key, ordering by ``first`` position and keeping the ``last`` position and value."""

    def deduplicate(sorted_entries: Column) -> Column:
        def get_group_boundaries(offset: int) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: ~entry["key"].eqNullSafe(
                    get(sorted_entries, i + offset)["key"]
                ),
            )

        def merge_entries(first: Column, last: Column) -> Column:
            positions = first["place"].alias("first"), last["place"].alias("last")
            return struct(
                *positions, last["key"].alias("key"), last["value"].alias("value")
            )

        return sort_array(
            zip_with(get_group_boundaries(-1), get_group_boundaries(1), merge_entries)
        )

    def add_position(entry: Column, position: Column) -> Column:
        return struct(
            entry["key"].alias("key"),
            position.alias("place"),
            entry["value"].alias("value"),
        )

    return let(sort_array(transform(map_entries(members), add_position)), deduplicate)


def _as_variant(piece: Column) -> Column:
    def serialize_member(entry: Column) -> Column:
        value = let(
            _to_json_text(entry["value"]),
            lambda text: when(try_parse_json(text).isNotNull(), text),
        )
        return concat_ws(
            ":",
            _to_json_text(entry["key"]),
            coalesce(value, _variant_placeholder(entry["value"])),
        )

    members = _deduplicate_members(
        from_json(piece, "map<string,string>", _PARSER_OPTIONS)
    )
    rebuilt_json = when(
        piece.startswith("{"),
        format_string("{%s}", array_join(transform(members, serialize_member), ",")),
    )
    return coalesce(
        *map(
            try_parse_json,
            (_to_json_text(piece), rebuilt_json, _variant_placeholder(piece)),
        )
    )


def parse_list(
    text: Column, parse: Callable[[Column, str], Column] = parse_whole
) -> Column:
    """Parse a JSON array for use with :func:`list_elements`. Return null if the text is not a valid array."""

    def add_text_fallback(variants: Column) -> Column:
        pieces = when(
            variants.isNull(), parse(_add_string_markers(text), "array<string>")
        )
        return struct(variants.alias("variants"), pieces.alias("pieces"))

    parse_results = transform(array(parse(text, "array<variant>")), add_text_fallback)
    return get(
        F.filter(
            parse_results,
            lambda parsed: parsed["variants"].isNotNull()
            | parsed["pieces"].isNotNull(),
        ),
        0,
    )


def list_elements(parsed: Column) -> Column:
    """Return the elements of a parsed array as variants, keeping the last value of any duplicate key."""
    return let(
        parsed,
        lambda result: coalesce(
            result["variants"], transform(result["pieces"], _as_variant)
        ),
    )


def parse_object(text: Column) -> Column:
    """Return the ``key`` and ``start`` position of a JSON object's first top-level array, or null for non-objects.

    Both fields are null if there is no such array. A duplicate key takes the position of its first occurrence and the
    value of its last. The start is found by counting preceding opening brackets, so Unicode-escaped ones are masked.
    """

    def find_first_array(members: Column) -> Column:
        def locate_member(member: Column) -> Column:
            preceding = F.slice(map_entries(members), 1, member["last"])
            bracket_count = regexp_count(
                concat_ws("", preceding["key"], preceding["value"], member["key"]),
                lit(r"\["),
            )
            start = (
                length(
                    call_function("substring_index", text, lit("["), bracket_count + 1)
                )
                + 1
            )
            key = translate(_extract_string(member["key"]), "\ufffe", "[")
            return struct(
                key.alias("key"), when(member.isNotNull(), start).alias("start")
            )

        array_members = F.filter(
            _deduplicate_members(members),
            lambda member: member["value"].startswith("["),
        )
        return when(members.isNotNull(), let(get(array_members, 0), locate_member))

    masked_text = replace(
        replace(text, lit(r"\u005b"), lit(r"\ufffe")), lit(r"\u005B"), lit(r"\ufffe")
    )
    return let(
        parse_whole(_add_string_markers(masked_text), "map<string,string>"),
        find_first_array,
    )
