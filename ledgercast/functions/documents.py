"""SQL expressions for inspecting JSON documents stored as variants and for redacting credentials."""

import re
from collections.abc import Sequence

from ledgercast.functions.names import text_literal

# Top-level keys (case-insensitive) that mark a response as an error. Providers also send "Error Message", and "Note"
# or "Information" for quota notices; add those and "_error" to have such responses refetched.
ERROR_KEYS = ("error",)

_END_SENTINEL = "end of the wrapped document"
_URL_API_KEY_PATTERN = r"apikey=(?<=(?:\A|[?&])apikey=)[^&]*"
_JSON_API_KEY_PATTERN = (
    r'apikey=(?<=(?:[?&"]|\\u0026)apikey=)[^&"\\]*+(?:\\(?!u0026).[^&"\\]*+)*+'
)

# Matches a key distinguishable from surrounding JSON: four or more URL-safe characters, not a number, boolean or null.
_DISTINCTIVE_API_KEY_PATTERN = (
    r"\Aapikey=((?!(?:[-.0-9eE]+|true|false|null)\z)[-.%\w]{4,})\z"
)

# A key shorter than this could be part of an ordinary word.
_LONG_API_KEY_LENGTH = 8


def parse_document(text: str) -> str:
    """Parse ``text`` into the wrapped variant that this module's functions expect. Never fails on malformed input.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore wrapped in an array
    and followed by a sentinel, which is the second element only if there is no trailing content.
    """
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def is_well_formed(document: str) -> str:
    """Check whether the parsed text was exactly one JSON value."""
    return f"(try_variant_get({document}, '$[1]', 'STRING') <=> '{_END_SENTINEL}')"


def value_at(document: str, path: str, data_type: str) -> str:
    """Return the value at ``path`` (e.g. ``.a.b``; empty for the root), or null if it is missing or the cast fails."""
    return f"try_variant_get({document}, '$[0]{path}', '{data_type}')"


def integer_at(document: str, path: str) -> str:
    """Return the JSON integer at ``path``, or null for anything else, including ``"200"`` and ``200.0``."""
    is_integer = f"schema_of_variant({value_at(document, path, 'VARIANT')}) = 'BIGINT'"
    return f"IF({is_integer}, {value_at(document, path, 'INT')}, NULL)"


def keys_at(document: str, path: str) -> str:
    """Return the keys of the object at ``path``, or null if there is no object. Nested values are not copied."""
    return f"map_keys({value_at(document, path, 'MAP<STRING, ARRAY<BOOLEAN>>')})"


def length_at(document: str, path: str) -> str:
    """Return the length of the array at ``path``, or null if there is no array. Nested values are not copied."""
    return f"array_size({value_at(document, path, 'ARRAY<BOOLEAN>')})"


def json_type_at(document: str, path: str) -> str:
    """Return the type at ``path`` (``object``, ``array`` or ``scalar``), or null for a JSON null or missing value."""
    return f"""CASE WHEN {keys_at(document, path)} IS NOT NULL THEN 'object'
                    WHEN {length_at(document, path)} IS NOT NULL THEN 'array'
                    WHEN {value_at(document, path, "STRING")} IS NOT NULL THEN 'scalar' END"""


def has_content(
    document: str, path: str, error_keys: Sequence[str] = ERROR_KEYS
) -> str:
    """Check whether a response is a non-empty array, or a non-empty object with none of ``error_keys``."""
    keys = keys_at(document, path)
    error_pattern = rf"(?i)\A(?:{'|'.join(map(re.escape, error_keys))})\z"
    no_error = f"NOT exists({keys}, name -> name RLIKE {text_literal(error_pattern)})"
    return f"coalesce({length_at(document, path)} > 0, array_size({keys}) > 0 AND {no_error}, false)"


def is_success(status: str) -> str:
    """Check whether an HTTP status is 2xx; false if it is null."""
    return f"coalesce({status} BETWEEN 200 AND 299, false)"


def redact_url(url: str) -> str:
    """Redact the value of the ``apikey`` parameter in ``url``."""
    return f"regexp_replace({url}, {text_literal(_URL_API_KEY_PATTERN)}, 'apikey=REDACTED')"


def redact_json_text(text: str, url: str | None = None) -> str:
    """Redact the ``apikey`` parameter of every URL in JSON text, which may be truncated or otherwise malformed.

    Standalone occurrences of the key from ``url`` (by default, from the first URL in the text) are also redacted.
    """
    source, pattern = (
        (url, _URL_API_KEY_PATTERN) if url else (text, _JSON_API_KEY_PATTERN)
    )
    key = f"regexp_extract(regexp_substr({source}, {text_literal(pattern)}), {text_literal(_DISTINCTIVE_API_KEY_PATTERN)})"
    redacted = f"regexp_replace({text}, {text_literal(_JSON_API_KEY_PATTERN)}, 'apikey=REDACTED')"
    word_pattern = f"concat({text_literal(r'\b\Q')}, {key}, {text_literal(r'\E\b')})"
    return f"""IF(length({key}) BETWEEN 1 AND {_LONG_API_KEY_LENGTH - 1}, regexp_replace({redacted}, {word_pattern}, 'REDACTED'),
                  replace({redacted}, coalesce({key}, ''), 'REDACTED'))"""
