"""Decode and normalize text: UTF-8, line endings, case, percent-encoding and HTML character references."""

import html
import html.entities
import sys
import zlib
from functools import cache

from crawlrisk.functions.sql import (
    all_matches,
    first_match,
    let,
    literal,
    matches,
    replace_matches,
)

# Matches well-formed UTF-8 byte sequences, with each byte read as one Latin-1 character.
_UTF8_SEQUENCE = (
    r"[\x00-\x7F]++"
    r"|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)
_CHARACTER_REFERENCE = r"&(?:#[0-9]++|#[xX][0-9a-fA-F]++|[A-Za-z][A-Za-z0-9]*+);"
# Target hash bucket size for the character reference tables. Each lookup scans only one bucket.
_REFERENCES_PER_BUCKET = 16


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters only."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def lower_case(text: str) -> str:
    """Lowercase Unicode text. `text` is evaluated repeatedly, so it should be a cheap expression.

    The first call to Spark's `lower` in a JVM spends seconds loading case mapping tables, so it is used only for
    the rare values that may contain non-ASCII uppercase characters.
    """
    is_lowercase = matches(text, r"^[\x00-@\[-\x7F\p{Ll}\p{Lo}]*+\z")
    is_ascii_safe = matches(text, r"^[\x00-\x7F\p{Ll}\p{Lo}]*+\z")
    return f"CASE WHEN {is_lowercase} THEN {text} WHEN {is_ascii_safe} THEN {lower_ascii(text)} ELSE lower({text}) END"


def normalize_line_endings(text: str) -> str:
    """Convert CRLF and CR line endings to LF."""
    return replace_matches(text, r"\r\n?", "\n")


def decode_utf8_dropping_invalid(data: str) -> str:
    """Decode bytes as UTF-8, dropping invalid bytes. A validly encoded U+FFFD is preserved."""
    as_text = f"CAST({data} AS STRING)"
    valid_bytes = replace_matches(
        f"decode({data}, 'ISO-8859-1')", rf"((?:{_UTF8_SEQUENCE})++)|[\x80-\xFF]", "$1"
    )
    return f"IF(is_valid_utf8({as_text}), {as_text}, CAST(encode({valid_bytes}, 'ISO-8859-1') AS STRING))"


def decode_page(data: str) -> str:
    """Decode a saved page as UTF-8, dropping invalid bytes and normalizing line endings to LF."""
    return normalize_line_endings(decode_utf8_dropping_invalid(data))


def percent_decode(text: str) -> str:
    """Percent-decode text once, as UTF-8. '+' and malformed escapes are preserved; invalid bytes become U+FFFD."""
    sanitized = replace_matches(
        "replace(escaped, '+', '%2B')", r"%(?![0-9A-Fa-f]{2})", "%25"
    )
    # Java replaces an encoded surrogate with a single U+FFFD, whereas Unicode recommends one per byte.
    sanitized = replace_matches(sanitized, r"(?i)%ED(?=%[AB][0-9A-F])", "%FF")
    return let(
        "escaped", text, f"IF(contains(escaped, '%'), url_decode({sanitized}), escaped)"
    )


def decode_character_references(text: str) -> str:
    """Decode named and numeric HTML character references ending in ';', in one pass. `text` should be cheap."""
    tokens = all_matches(text, rf"{_CHARACTER_REFERENCE}|&|[^&]++", 0)
    decoded = f"""CASE
        WHEN piece = '&' OR NOT startswith(piece, '&') THEN piece
        WHEN startswith(piece, '&#') THEN {let("code", _parse_code_point("piece"), _code_point_to_char("code"))}
        ELSE {_bucketed_lookup(_named_characters(), "piece", otherwise="piece")} END"""
    return f"IF(contains({text}, '&'), array_join(transform({tokens}, piece -> {decoded}), ''), {text})"


def _parse_code_point(reference: str) -> str:
    # Eight significant digits already exceed the Unicode range in either base, so further digits can be ignored.
    digits = first_match(reference, r"^&#[xX]?+0*+(\w{0,8})")
    return f"bigint(conv(concat('0', {digits}), IF({matches(reference, '^&#[xX]')}, 16, 10), 10))"


def _code_point_to_char(code_point: str) -> str:
    # Prepend a byte order mark so that the decoder does not strip an actual U+FEFF.
    decoded = (
        f"decode(unhex(concat('0000FEFF', lpad(hex({code_point}), 8, '0'))), 'UTF-32')"
    )
    character = _bucketed_lookup(
        _remapped_characters(), f"concat('&#', {code_point}, ';')", otherwise=decoded
    )
    is_invalid = (
        f"{code_point} > {sys.maxunicode} OR {code_point} BETWEEN {0xD800} AND {0xDFFF}"
    )
    return f"IF({is_invalid}, '\N{REPLACEMENT CHARACTER}', {character})"


@cache
def _named_characters() -> dict[str, str]:
    return {
        f"&{name}": text
        for name, text in html.entities.html5.items()
        if name.endswith(";")
    }


@cache
def _remapped_characters() -> dict[str, str]:
    """Map references to control codes and noncharacters to their Windows-1252 characters or to empty strings."""
    plane_ends = [
        plane + offset
        for plane in range(0, sys.maxunicode, 0x10000)
        for offset in (0xFFFE, 0xFFFF)
    ]
    decoded = {
        code: html.unescape(f"&#{code};")
        for code in [*range(0xA0), *range(0xFDD0, 0xFDF0), *plane_ends]
    }
    return {f"&#{code};": text for code, text in decoded.items() if text != chr(code)}


def _bucketed_lookup(mapping: dict[str, str], key: str, otherwise: str) -> str:
    """Look up a key in a CRC32-bucketed hash table, where each bucket is a string like 'unknown &gt;> &amp;&'.

    Every task must deserialize and compare its plan's literals, and a few strings are far cheaper than a large map.
    """
    buckets = ["unknown"] * (len(mapping) // _REFERENCES_PER_BUCKET + 1)
    for name, text in mapping.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)] += f" {name}{text}"
    bucket = (
        f"split({literal('  '.join(buckets))}, '  ')[crc32({key}) % {len(buckets)}]"
    )
    entry = f"substring_index(substring_index({bucket}, {key}, -1), ' ', 1)"
    return let("entry", entry, f"IF(entry = 'unknown', {otherwise}, entry)")
