"""Parsing raw record text into a VARIANT, with strict JSON rules, as SQL expressions.

Spark's JSON parser stops at the end of the first value and ignores what follows, so
``{"a":1} x`` would parse. To reject trailing text, the record is parsed inside a list
together with a hash of its own text: ``[<text>,<xxhash64(text)>]``. Only when the list has
exactly that hash as its second element did the text hold one complete JSON value. Text that
tries to close the list early cannot reproduce its own hash, so it is reported as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordsmith.functions import coerce as C


def error_id(raw: str) -> str:
    """A non-negative 64-bit id that depends only on the raw text (or bytes)."""
    return f"(xxhash64({raw}) & 9223372036854775807)"


def text_hash(text: str) -> str:
    return f"xxhash64({text})"


def wrapped_parse(text: str, h: str) -> str:
    """The parse of ``[<text>,<hash>]``; ``h`` is SQL for the text's hash."""
    return f"try_parse_json(concat('[', {text}, ',', CAST({h} AS STRING), ']'))"


def parsed_flag(h: str, wrapped: str) -> str:
    """True when the wrapped parse shows the text was exactly one JSON value."""
    return f"coalesce(try_variant_get({wrapped}, '$[1]', 'bigint') = {h}, false)"


def parsed_document(h: str, wrapped: str) -> str:
    return f"CASE WHEN {parsed_flag(h, wrapped)} THEN try_variant_get({wrapped}, '$[0]', 'variant') END"


def unwrap_body(document: str, key: str = "body") -> str:
    """If the object holds an object under ``key``, that object replaces it, once."""
    body = f"try_variant_get({document}, {C.q(variant_path(key))}, 'variant')"
    is_object = f"(try_variant_get({body}, '$', 'struct<__probe:variant>') IS NOT NULL)"
    return f"CASE WHEN {is_object} THEN {body} ELSE {document} END"


def utf8_valid(data: str) -> str:
    return f"coalesce(is_valid_utf8({data}), false)"


def variant_path(*names: str) -> str:
    """A VARIANT path for nested object keys, quoting keys that are not plain identifiers."""
    parts = []
    for n in names:
        if n.isidentifier():
            parts.append(f".{n}")
        else:
            parts.append("['" + n.replace("\\", "\\\\").replace("'", "\\'") + "']")
    return "$" + "".join(parts)


def encode_payload(line: Column) -> Column:
    """Strip Unicode white space around a line and encode it as UTF-8 bytes, unvalidated."""
    return F.encode(C.strip_ws_col(line), "UTF-8")
