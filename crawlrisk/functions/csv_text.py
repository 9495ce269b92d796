"""Parse CSV records and fields into arrays, for files with an unknown or untrusted schema.

Unlike Spark's CSV reader, these expressions need no fixed column count and allow records to be numbered.
Records end with LF, CR or CRLF, and empty lines are skipped. A double-quoted field may contain commas, line breaks
and escaped (doubled) quotes. An unclosed quote extends to the end of the input. No other characters are special.
"""

from crawlrisk.functions.sql import (
    all_matches,
    count_matches,
    first_match,
    let,
    literals,
    matches,
    struct,
)

# Field values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
# Consumes unquoted text across multiple fields at once. A quote opens quoted text only at the start of a field.
_RECORD = rf'(?:(?:[^"\r\n]+|(?<![^,\r\n])"{_QUOTED_TEXT}"?+|")++)'
_INTEGER = r"[+-]?+[0-9]++"

# Possible parser states at the start of a byte block, and the prefix that puts the parser in each state.
BETWEEN_RECORDS, _AT_FIELD_START, _IN_PLAIN_FIELD, _IN_QUOTED_FIELD = range(4)
_PARSER_STATE_PREFIXES = ("", ",", "x", '"')


def split_records(text: str) -> str:
    """Split CSV text into an array of raw records."""
    return all_matches(text, _RECORD, 0)


def first_record(text: str) -> str:
    """Return the first raw record, or an empty string if there is none."""
    return first_match(text, _RECORD, 0)


def drop_first_record(text: str) -> str:
    """Return the text without its first record."""
    return first_match(text, rf"(?s){_RECORD}(.*+)")


def fields(record: str) -> str:
    """Split a record from `split_records` into unquoted field values."""
    pattern = rf'(?s)^"({_QUOTED_TEXT})"?+(.*+)'
    unquoted = f"""concat(replace({first_match("field", pattern, 1)}, '""', '"'), {first_match("field", pattern, 2)})"""
    raw_fields = all_matches(f"concat(',', {record})", f",({_FIELD})")
    unquoted_fields = f"""transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted}, field))"""
    return f"""IF(contains({record}, '"'), {unquoted_fields}, split({record}, ','))"""


def format_record(values: str) -> str:
    """Serialize non-empty values as a newline-terminated CSV record, quoting as needed so that they round-trip."""
    quoted_item = """concat('"', replace(item, '"', '""'), '"')"""
    needs_quotes = matches("item", r'[,"\r\n]')
    formatted_item = f"IF({needs_quotes}, {quoted_item}, item)"
    return (
        f"concat(array_join(transform({values}, item -> {formatted_item}), ','), '\\n')"
    )


def null_if_missing(field: str) -> str:
    """Convert a field to null if it is one of `MISSING_TOKENS`. Whitespace is not trimmed."""
    return f"IF({field} IN ({literals(MISSING_TOKENS)}), NULL, {field})"


def is_number(field: str, sql_type: str) -> str:
    """Check whether a field is a plain `int`, `bigint` or `double` literal. Spark's casts are far more lenient."""
    if sql_type == "double":
        return matches(
            field, rf"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE]{_INTEGER})?+\z"
        )
    is_integer = matches(field, rf"^{_INTEGER}\z")
    return f"({is_integer} AND try_cast({field} AS {sql_type}) IS NOT NULL)"


def scan_block_states(data: str) -> str:
    """Scan a byte block from the middle of a file, returning one result per possible initial parser state.

    Each result has `n_records`, the number of records that end in the block; `n_bytes`, the byte count up to the
    last record boundary (0 if there is none); and `next`, the initial parser state of the following block.
    """
    complete_fields = rf"^(?:{_FIELD},)*+"
    in_quotes = matches("tail", rf'{complete_fields}"{_QUOTED_TEXT}\z')
    # The state after a closing quote is equivalent to the start of a field: another quote reopens the quoted text.
    at_field_start = matches("tail", rf'{complete_fields}(?:"{_QUOTED_TEXT}")?+\z')
    end_state = f"""CASE
        WHEN tail = '' THEN {BETWEEN_RECORDS}
        WHEN {in_quotes} THEN {_IN_QUOTED_FIELD}
        WHEN {at_field_start} THEN {_AT_FIELD_START}
        ELSE {_IN_PLAIN_FIELD} END"""
    scan_result = struct(
        {
            "n_records": count_matches("whole", _RECORD),
            "n_bytes": "greatest(length(whole) - length(lead_in), 0)",
            "next": let("tail", "substring(block, length(whole) + 1)", end_state),
        }
    )
    complete_records = first_match("block", rf"^(?:(?:{_RECORD})?+[\r\n])*+", 0)
    body = let(
        "block",
        f"concat(lead_in, decode({data}, 'ISO-8859-1'))",
        let("whole", complete_records, scan_result),
    )
    # The unquoted states give the same result unless the block is empty or starts with a quote or line break.
    can_share_scan = f"hex(substring({data}, 1, 1)) NOT IN ('', '22', '0A', '0D')"
    prefixes = f"IF({can_share_scan}, array({literals(_PARSER_STATE_PREFIXES[_IN_PLAIN_FIELD:])}), array({literals(_PARSER_STATE_PREFIXES)}))"
    all_results = f"concat(array_repeat(scanned[0], {len(_PARSER_STATE_PREFIXES)} - size(scanned)), scanned)"
    return let("scanned", f"transform({prefixes}, lead_in -> {body})", all_results)
