"""Strict JSON parsing built on Spark's more lenient JSON functions.

Spark validates syntax and converts values, but ignores content after the first value and reformats
numbers that it reads as strings. Object members are therefore extracted from the raw text.
"""

from collections.abc import Sequence

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
_JSON_OPTIONS_SQL = (
    f"map{tuple(part for option in _STRICT_JSON_OPTIONS.items() for part in option)}"
)

NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

_WHITESPACE = r"' \t\r\n'"
_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_STRING_OR_REST = (
    r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\[u]\p{XDigit}{4})*+(?:(")|(?s:.*))'
)
_TOKEN = r"[\[\]{},]|(?:" + _STRING + r'|[^"\[\]{},]++)++'


def bind_variable(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, evaluating it once and only if reached."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_leading_object(text: str, schema_ddl: str) -> str:
    """Parse the leading JSON object with the given schema and corrupt record column ``unread``."""
    return f"from_json({text}, '{schema_ddl}, unread string', {_JSON_OPTIONS_SQL})"


def ends_at_first_brace(text: str) -> str:
    """Check that only whitespace follows the first closing brace, ruling out trailing content."""
    trimmed = f"if(endswith({text}, '}}'), {text}, rtrim({_WHITESPACE}, {text}))"
    without_last_byte = (
        f"string(substr(binary({trimmed}), 1, octet_length({trimmed}) - 1))"
    )
    return f"(NOT contains({without_last_byte}, '}}'))"


def parse_members(text: str) -> str:
    """Return the members in order, or null unless the text is exactly one valid JSON object.

    Each member has a decoded ``key``, a raw ``value`` and its full raw ``text``.
    Well-formed strings are emptied before syntax validation because Spark rejects long keys.
    """
    masked_json = f"""regexp_replace({text}, r'{_STRING_OR_REST}', '"$1')"""
    is_object = f"to_json({parse_leading_object(masked_json, 'absent int')}) = '{{}}'"
    return f"CASE WHEN {is_object} THEN {_split_top_level(text)} END"


def get_member_value(object_members: str, predicate: str) -> str:
    """Return the raw value of the last ``member`` matching the predicate, or JSON ``null``."""
    last_match = f"try_element_at(filter({object_members}, member -> {predicate}), -1)"
    return f"coalesce({last_match}.value, 'null')"


def as_string(value: str) -> str:
    """Minify a raw JSON value and quote it as a JSON string. Strings and nulls are unchanged."""
    minified = rf"regexp_replace({value}, r'({_STRING})|\s+', '$1')"
    escaped = rf"""replace(replace({minified}, r'\', r'\\'), '"', r'\"')"""
    return (
        f"""if(left({value}, 1) IN ('"', 'n'), {value}, concat('"', {escaped}, '"'))"""
    )


def json_type(value: str) -> str:
    """Return the type of a raw JSON value: string, number, boolean, null, object or array."""
    return f"""decode(left({value}, 1), '"', 'string', 't', 'boolean', 'f', 'boolean',
        'n', 'null', '{{', 'object', '[', 'array', 'number')"""


def extract_unknown_members(text: str, known_keys: Sequence[str]) -> str:
    """Return members with unknown keys verbatim as one JSON object, or null if there are none.

    The text must be an object containing every known key. An extra member requires an extra comma,
    so counting commas first avoids reparsing most messages.
    """
    comma_count = f"octet_length({text}) - octet_length(replace({text}, ','))"
    unknown_members = f"filter({_split_top_level(text)}, member -> member.key NOT IN {tuple(known_keys)}).text"
    unknown_json = f"concat('{{', array_join({unknown_members}, ','), '}}')"
    return f"""CASE WHEN {comma_count} >= {len(known_keys)}
        THEN get(array_remove(array({unknown_json}), '{{}}'), 0) END"""


def _split_top_level(text: str) -> str:
    """Split a valid leading JSON object on top-level commas. Return null on trailing content."""
    merge = """(so_far, token) -> named_struct(
        'place', so_far.place + 1,
        'depth', CASE
            WHEN so_far.depth = 0 AND so_far.place > 0 THEN NULL
            WHEN token IN ('{', '[') THEN so_far.depth + 1
            WHEN token IN ('}', ']') THEN so_far.depth - 1
            ELSE so_far.depth END,
        'ends', if(so_far.depth = 1 AND token IN (',', '}'),
            concat(so_far.ends, array(so_far.place)), so_far.ends))"""
    initial_state = (
        "named_struct('place', 0, 'depth', 0, 'ends', cast(array() AS array<int>))"
    )
    prev_end = "coalesce(get(walk.ends, n - 1), 0)"
    raw_member = f"btrim(array_join(slice(tokens, {prev_end} + 2, stop - {prev_end} - 1), ''), {_WHITESPACE})"
    finish = f"walk -> if(walk.depth = 0, transform(walk.ends, (stop, n) -> {raw_member}), NULL)"
    tokens = f"regexp_extract_all(btrim({text}, {_WHITESPACE}), r'{_TOKEN}', 0)"
    raw_members = bind_variable(
        "tokens", tokens, f"aggregate(tokens, {initial_state}, {merge}, {finish})"
    )

    quoted_key = f"concat('[', regexp_extract(piece, r'{_STRING}', 0), ']')"
    key = rf"""if(contains(piece, r'\'),
        from_json({quoted_key}, 'array<string>', {_JSON_OPTIONS_SQL})[0], split_part(piece, '"', 2))"""
    value = rf"regexp_replace(piece, r'^{_STRING}\s*:\s*', '')"
    parse_member = (
        f"piece -> named_struct('key', {key}, 'value', {value}, 'text', piece)"
    )
    return f"transform(array_remove({raw_members}, ''), {parse_member})"
