"""Extract start tags, scripts and the title from HTML without building a DOM tree.

No feature depends on nesting outside the title, so a single left-to-right scan per page is enough. Tags inside
comments, script and style bodies, and quoted attribute values are ignored. An unclosed comment, script or style
extends to the end of the page, and a truncated final tag is ignored.
"""

from collections.abc import Collection, Iterable, Mapping

from crawlrisk.functions.sql import (
    all_matches,
    count_matches,
    first_match,
    let,
    literal,
    struct,
)
from crawlrisk.functions.text import decode_character_references, lower_ascii

_NAME_END = r"(?=[\s/>])"
_TAG_NAME = r"[a-z][^\s/>]*+"
# A name with an optional double-quoted, single-quoted or unquoted value. An unclosed quote consumes all that follows.
_ATTRIBUTE = r"""[^\s/>][^\s/=>]*+(?:\s*+=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))?+"""
# Everything after the tag name, through the closing '>'.
_TAG_REST = rf"(?:[\s/]++|{_ATTRIBUTE})*+>"
# Matches after an attribute name and captures the value: quoted, unquoted, or empty if there is none.
_VALUE = (
    r"""(?:\s*+=\s*+["']?+)?+((?<=")[^"]*+|(?<=')[^']*+|(?<=[=\s])[^\s>]*+|)["']?+"""
)
_COMMENT_TEXT = r"(?:[^-]++|-(?!->))*+"
# HTML elements that cannot have content.
_VOID_ELEMENTS = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
# Precedes each tag in an outline. It terminates any tag or script, even inside quotes, so neither can contain it.
_TAG_DELIMITER = "\"'>\"'></script>"

# Java lookbehind steps by code point only if the pattern contains a character above U+FFFF; U+10000 is a letter.
_WORD_CHARACTER = "[\\p{L}\\p{N}_.\U00010000-]"
# Starting at '@' avoids scanning every word. A trailing '@' is consumed because its local part is already matched.
_EMAIL = rf"@(?<={_WORD_CHARACTER}@){_WORD_CHARACTER}++@?+"


def _text_until_end_tag_pattern(tag: str) -> str:
    return rf"(?:[^<]++|<(?!/{tag}\s*+>))*+"


def _raw_text_element_pattern(tag: str) -> str:
    """Build a regex that matches a script or style element from after its '<' through its end tag."""
    return rf"{tag}{_NAME_END}{_TAG_REST}{_text_until_end_tag_pattern(tag)}(?:</{tag}\s*+>)?+"


def _skip_to_tag_pattern(tags: Iterable[str]) -> str:
    """Build a regex that skips text and markup up to the next start tag named in `tags`."""
    other_element = rf"{_raw_text_element_pattern('script')}|{_raw_text_element_pattern('style')}|{_TAG_NAME}{_TAG_REST}"
    after_bracket = "|".join(
        [
            rf"!--{_COMMENT_TEXT}",
            r"[/!?][^>]*+",  # an end tag, a doctype or a processing instruction
            r"(?![a-z])",  # a literal '<' in text
            rf"(?!(?:{'|'.join(tags)}){_NAME_END})(?:{other_element})",
        ]
    )
    # Java matches a greedy character class faster than a possessive one, and most of a page is plain text.
    return rf"(?>[^<]*)(?:<(?:{after_bracket})[^<]*)*+"


def _skip_to_attribute_pattern(name: str) -> str:
    """Build a regex that skips a tag's attributes up to the next one with the given name."""
    return rf"(?:[\s/]++|(?!{name}[\s/=>]){_ATTRIBUTE})*+"


def _delimited_tag_pattern(tags: Iterable[str]) -> str:
    return rf"{_TAG_DELIMITER}<(?i)(?:{'|'.join(tags)}){_NAME_END}"


def extract_start_tags(html: str, tags: Collection[str]) -> str:
    """Extract the raw text of each start tag named in `tags`, in document order. Scripts include their body."""
    tag_pattern = rf"<(?:{_raw_text_element_pattern('script')}|{_TAG_NAME}{_TAG_REST})"
    # Anchor each match to the end of the previous one, so that none can start inside a comment or a quoted value.
    return all_matches(html, rf"(?i)\G{_skip_to_tag_pattern(tags)}({tag_pattern})")


def parse_element(start_tag: str, attributes: Collection[str]) -> str:
    """Parse a tag from `extract_start_tags` into a struct of its lowercased `tag` and decoded attributes.

    Field names use '_' in place of '-'. A missing attribute is null and a valueless one is an empty string. If an
    attribute is repeated, the last value is used.
    """
    names = f"(?:{'|'.join(attributes)})"
    raw_attrs = all_matches(
        start_tag,
        rf"(?is)\G(?:^<\w++)?+{_skip_to_attribute_pattern(names)}(?:({names}{_VALUE})|>.*)",
    )
    value = let(
        "raw",
        first_match("mention", rf"^[\w-]++{_VALUE}"),
        decode_character_references("raw"),
    )
    pair = struct(
        {"name": lower_ascii(first_match("mention", r"^([\w-]++)")), "value": value}
    )
    fields = {
        name.replace(
            "-", "_"
        ): f"try_element_at(filter(pairs, pair -> pair.name = '{name}'), -1).value"
        for name in attributes
    }
    pairs = f"transform(array_remove({raw_attrs}, ''), mention -> {pair})"
    return let(
        "pairs",
        pairs,
        struct({"tag": lower_ascii(first_match(start_tag, r"^<(\w++)")), **fields}),
    )


def build_tag_outline(html: str, tags: Collection[str]) -> str:
    """Build an outline of the page: the tags from `extract_start_tags`, joined into one delimited string.

    A few regex searches over this string are much cheaper than an interpreted lambda per element and feature.
    """
    return f"concat({literal(_TAG_DELIMITER)}, array_join({extract_start_tags(html, tags)}, {literal(_TAG_DELIMITER)}))"


def count_tags(outline: str, tag: str) -> str:
    """Count the elements with the given tag name in an outline from `build_tag_outline`."""
    return count_matches(outline, _delimited_tag_pattern([tag]))


def extract_script_bodies(outline: str) -> str:
    """Extract the raw body of each script in an outline. An unclosed script yields an empty string."""
    body = _text_until_end_tag_pattern("script")
    return all_matches(
        outline, rf"{_delimited_tag_pattern(['script'])}{_TAG_REST}({body}(?=<)|)"
    )


def extract_raw_attribute_values(
    outline: str, tags: Collection[str], attribute: str, absent_as_empty: bool = False
) -> str:
    """Extract an attribute's undecoded value from each element in an outline that is named in `tags`.

    Elements without the attribute are skipped, or yield an empty string if `absent_as_empty` is set.
    """
    attr_pattern = rf"(?:{_skip_to_attribute_pattern(attribute)}{attribute}{_VALUE}){'*+' if absent_as_empty else '++'}"
    return all_matches(outline, _delimited_tag_pattern(tags) + attr_pattern)


def decode_attribute_values(values: Mapping[str, str]) -> str:
    """Decode several arrays from `extract_raw_attribute_values` and return them as a struct.

    The arrays share one decoding expression because it embeds a large entity lookup table.
    """
    decoded_values = f"transform(found, raw -> {decode_character_references('raw')})"
    arrays = (
        f"transform(array({', '.join(values.values())}), found -> {decoded_values})"
    )
    return let(
        "arrays",
        arrays,
        struct({name: f"arrays[{index}]" for index, name in enumerate(values)}),
    )


def extract_title(html: str) -> str:
    """Extract the decoded text of the first title, or an empty string unless it has exactly one child node.

    Text runs, elements and comments each count as a node. A single element is unwrapped recursively, so
    '<b>A</b>' yields 'A' while 'A<b>B</b>' yields an empty string. A single comment yields its undecoded text.
    """
    content = first_match(
        html,
        rf"(?i)^{_skip_to_tag_pattern(['title'])}<title{_TAG_REST}({_text_until_end_tag_pattern('title')})",
    )
    end_tags = r"(?:</[^>]*+>)*+"
    wrapper_tags = rf"(?:<(?!(?:{_VOID_ELEMENTS}|script|style){_NAME_END}){_TAG_NAME}{_TAG_REST}(?<!/>))*+"
    truncated_tag = rf"<(?!!--|[/!?][^>]*+>|{_TAG_NAME}{_TAG_REST}).*+"

    def extract_single_node(node_pattern: str) -> str:
        return first_match(
            "inside", rf"(?is)^{end_tags}{wrapper_tags}{node_pattern}{end_tags}\z"
        )

    text_patterns = [
        rf"((?:[^<]++|<(?![a-z/!?])|{truncated_tag})*+)",
        *(
            rf"<{tag}{_NAME_END}{_TAG_REST}({_text_until_end_tag_pattern(tag)})(?=<)"
            for tag in ("script", "style")
        ),
    ]
    text = f"IF(contains(inside, '<'), concat({', '.join(map(extract_single_node, text_patterns))}), inside)"
    comment = extract_single_node(rf"<!--({_COMMENT_TEXT})(?:-->)?+")
    text_or_comment = (
        f"concat({let('raw', text, decode_character_references('raw'))}, {comment})"
    )
    return let("inside", content, text_or_comment)


def count_emails(text: str) -> str:
    """Count non-overlapping 'word@word' matches, where a word may contain dots, hyphens and underscores."""
    return f"IF(contains({text}, '@'), {count_matches(text, _EMAIL)}, 0)"
