"""Strict JSON parsing for string columns."""

from __future__ import annotations

from filmhouse.functions.parsing import matches, to_integer

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Spark ignores trailing content after the first JSON value. Parsing the text as the first entry
# of an array that ends in this sentinel shows whether it was exactly one value.
_END_SENTINEL = "end of the delivered text"

# Chunk size for parsing large id arrays.
ENTRIES_PER_CHUNK = 20_000

JSON_WHITESPACE = r"[ \t\r\n]*+"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_INTEGER_PART = "-?(?:0|[1-9][0-9]*+)"


def is_json_object(text: str) -> str:
    """Check whether the text is exactly one JSON object. The result is never null."""
    starts_with_brace = rf"startswith(trim(LEADING ' \t\r\n' FROM {text}), '{{')"
    values = f"from_json({_wrap_with_sentinel(text)}, 'array<string>', {_STRICT_JSON_OPTIONS})"
    return f"coalesce({starts_with_brace} AND slice({values}, 2, 2) = array('{_END_SENTINEL}'), false)"


def parse_json_objects(text: str) -> str:
    """Parse the entries of a top-level JSON array of any size, or return null for any other text.

    Each object becomes an array of ``key`` and ``value`` string pairs, keeping the last value of a duplicate key.
    Non-object entries become null.
    """
    # Spark returns every JSON value as a string, so prefix actual strings with "s" to tell them apart.
    prefixed = f"""regexp_replace({text}, r'"({_STRING_CONTENT}"?)', '"s$1')"""
    wrapped = f"""from_json(concat('[', {prefixed}, ',["{_END_SENTINEL}"]]'), 'array<array<string>>', {_STRICT_JSON_OPTIONS})"""
    entries = f"get(filter(array({wrapped}), frame -> slice(frame, 2, 2) = array(array('{_END_SENTINEL}'))), 0)[0]"
    fields = f"if(startswith(entry, '{{'), reverse(map_entries(from_json(entry, 'map<string, string>'))), NULL)"
    deduped = (
        "filter(fields, (field, n) -> array_position(fields.key, field.key) = n + 1)"
    )
    unprefixed = "struct(substr(f.key, 2) AS key, substr(f.value, 1 + int(startswith(f.value, 's'))) AS value)"
    return f"transform(transform({entries}, entry -> {fields}), fields -> transform({deduped}, f -> {unprefixed}))"


def is_json_null(value: str) -> str:
    """Check whether the variant is SQL NULL or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def json_string(value: str) -> str:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def json_number(value: str, data_type: str = "double") -> str:
    """Return the variant's value if it is a JSON number that fits ``data_type``, otherwise null."""
    is_number = (
        f"left(schema_of_variant({value}), 7) IN ('BIGINT', 'DOUBLE', 'DECIMAL')"
    )
    return f"if({is_number}, try_cast({value} AS {data_type}), NULL)"


def split_json_array(text: str, chunk_size: int = ENTRIES_PER_CHUNK) -> str:
    """Split a JSON array's contents at commas into chunks for ``parse_chunk_ids``; null if brackets are missing.

    Ids never contain commas, so only arrays that are already invalid id lists can be split incorrectly.
    """
    contents = "substr(bare, 2, length(bare) - 2)"
    chunks = f"regexp_extract_all(concat(',', {contents}), '(?:,[^,]*+){{1,{chunk_size}}}+', 0)"
    split_expr = rf"""CASE WHEN {matches("bare", rf"\[{JSON_WHITESPACE}\]")} THEN array(',null')
                    WHEN startswith(bare, '[') AND endswith(bare, ']') THEN {chunks} END"""
    return f"transform(array({_trim_json_whitespace(text)}), bare -> {split_expr})[0]"


def parse_chunk_ids(chunk: str) -> str:
    """Parse comma-prefixed JSON entries into ids in order, dropping nulls; null if any entry is invalid."""
    all_plain_integers = matches(chunk, "(?:, ?[1-9][0-9]{0,17}+)++")
    entries = f"split(substr({chunk}, 2), ',')"
    parsed_per_entry = (
        f"flatten(transform({entries}, entry -> {parse_entry_ids('entry')}))"
    )
    return f"if({all_plain_integers}, CAST({entries} AS array<bigint>), {parsed_per_entry})"


def parse_entry_ids(entry: str) -> str:
    """Parse one JSON entry into a single-id array, an empty array for JSON null, or null if invalid.

    A valid id is a number (truncated to an integer) or an integer string, and must fit in 64 bits.
    """
    token = _trim_json_whitespace(entry)
    id_expr = f"""CASE
        WHEN {matches(token, rf"{_INTEGER_PART}(?:[.][0-9]++)?")} THEN try_cast(substring_index({token}, '.', 1) AS bigint)
        WHEN {matches(token, rf"{_INTEGER_PART}(?:[.][0-9]++)?[eE][+-]?[0-9]{{1,3}}")}
            THEN try_cast(try_cast({token} AS decimal(38,18)) AS bigint)
        WHEN {matches(token, f'"{_STRING_CONTENT}"')} THEN {to_integer(f"get_json_object({token}, '$')")} END"""
    return (
        f"if({token} = 'null', array(), nullif(array({id_expr}), array(bigint(NULL))))"
    )


def _trim_json_whitespace(text: str) -> str:
    return rf"btrim({text}, ' \t\r\n')"


def _wrap_with_sentinel(text: str) -> str:
    return f"""concat('[', {text}, ',"{_END_SENTINEL}"]')"""
