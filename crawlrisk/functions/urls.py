"""Parse raw URLs and check their components.

Spark's `parse_url` rejects many URLs found in phishing feeds and hides user info, so parsing is implemented here.
It accepts any string and returns null only for null input.
"""

import sys
from functools import cache
from itertools import groupby

from crawlrisk.functions.sql import (
    count_matches,
    first_match,
    let,
    literal,
    matches,
    replace_matches,
)
from crawlrisk.functions.text import lower_ascii, lower_case

# URL shortener domains, matched as substrings of the host.
SHORTENING_SERVICES = ("bit.ly", "goo.gl", "tinyurl.com", "ow.ly", "t.co")

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+"
# A hexadecimal, octal or decimal number, limited to the significant digits needed for a 32-bit value.
_IPV4_COMPONENT = r"(?:0x(?=[0-9a-f])0*+[0-9a-f]{0,8}|0++[0-7]{0,11}|[1-9][0-9]{0,9})"


def _extract_url_part(url: str, pattern: str) -> str:
    """Match at the start of the URL, ignoring leading spaces and control characters and any tab or line break."""
    return first_match(
        replace_matches(url, r"[\t\r\n]", ""), rf"(?s)^[\x00-\x20]*+{pattern}"
    )


def extract_scheme(url: str) -> str:
    """Extract the lowercased scheme, or an empty string if there is none."""
    return lower_ascii(_extract_url_part(url, rf"({_SCHEME}):"))


def extract_netloc(url: str) -> str:
    """Extract the raw user info, host and port. Empty unless '//' starts the URL or follows its scheme."""
    return _extract_url_part(url, rf"(?:{_SCHEME}:)?+//([^/?#]*)")


def extract_path_query_fragment(url: str) -> str:
    """Extract the path, query and fragment: everything after the scheme and netloc."""
    return _extract_url_part(url, rf"(?:{_SCHEME}:)?+(?://[^/?#]*+)?+(.*)")


def extract_origin(url: str) -> str:
    """Extract the scheme and netloc, which together determine the robots.txt file that applies to the URL."""
    return f"concat({extract_scheme(url)}, '://', {extract_netloc(url)})"


def extract_host(url: str) -> str:
    """Extract the host from a URL; see `extract_host_from_netloc`."""
    return let("authority", extract_netloc(url), extract_host_from_netloc("authority"))


def extract_host_from_netloc(netloc: str) -> str:
    """Return the lowercased netloc up to its first colon. User info is not stripped: 'u:p@h.test' yields 'u'."""
    return lower_case(f"substring_index({netloc}, ':', 1)")


def is_malformed_netloc(netloc: str) -> str:
    """Check whether a netloc contains '[' without ']', or vice versa."""
    return f"(contains({netloc}, '[') != contains({netloc}, ']'))"


def is_ip_address(hostname: str) -> str:
    """Check whether a host is an IPv4 address in any notation that browsers accept.

    An address has one to four decimal, octal or hexadecimal components, and the last fills the remaining bytes.
    """
    components = f"""transform(split({hostname}, '[.]'), part -> bigint(CASE
        WHEN startswith(part, '0x') THEN conv(substring(part, 3), 16, 10)
        WHEN startswith(part, '0') THEN conv(part, 8, 10)
        ELSE part END))"""
    in_range = """forall(slice(numbers, 1, size(numbers) - 1), number -> number <= 255)
        AND element_at(numbers, -1) < pow(256, 5 - size(numbers))"""
    is_well_formed = matches(
        hostname, rf"^{_IPV4_COMPONENT}(?:\.{_IPV4_COMPONENT}){{0,3}}\z"
    )
    return f"IF({is_well_formed}, {let('numbers', components, in_range)}, false)"


def uses_shortening_service(hostname: str) -> str:
    """Check whether a host contains a URL shortener domain as a substring."""
    return (
        "("
        + " OR ".join(
            f"contains({hostname}, {literal(domain)})" for domain in SHORTENING_SERVICES
        )
        + ")"
    )


def count_digits(text: str) -> str:
    """Count Unicode digits in any script, including superscript and circled digits."""
    return count_matches(text, _digit_pattern())


@cache
def _digit_pattern() -> str:
    """Build a digit regex from Python's Unicode tables, since Java has no character class for Numeric_Type=Digit."""
    code_points = [
        ord(digit)
        for digit in filter(str.isdigit, map(chr, range(0x80, sys.maxunicode + 1)))
    ]
    runs = [
        [code for _, code in run]
        for _, run in groupby(enumerate(code_points), lambda item: item[1] - item[0])
    ]
    ranges = "".join(rf"\x{{{run[0]:X}}}-\x{{{run[-1]:X}}}" for run in runs)
    return rf"[0-9]|(?=[^\x00-\x7F])[{ranges}]"
