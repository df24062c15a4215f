"""Column functions on text: trimming, null tokens, titles, ids and keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, functions as F

from workflux.settings import NULL_TOKENS, OTHER

# Leading or trailing characters that Python's str.strip() removes: Unicode
# white space plus the four ASCII separators 0x1c-0x1f.
_STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# One leading ordinal such as "3." or "12." plus the white space after it.
_ORDINAL_PREFIX = r"(?U)^\d+\.\s*"
# The DNS namespace of RFC 4122, as hex.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _STRIP, "")


def canonical_name(c: Column | str) -> Column:
    """A name without what people rarely see: outer white space, repeated or unusual inner white space, and case."""
    return F.lower(ustrip(F.regexp_replace(_col(c), r"(?U)[\s\x1c-\x1f]+", " ")))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after stripping."""
    c = _col(c)
    return c.isNull() | (ustrip(c) == "")


def null_token_literals(tokens: Iterable[str] = NULL_TOKENS) -> list[Column]:
    """The null tokens as literals, built once and shared by many columns."""
    return [F.lit(t) for t in tokens]


def null_token_to_null(c: Column | str, tokens: Iterable[str | Column] = NULL_TOKENS) -> Column:
    """NULL where the value exactly equals a null token, else the value.

    ``tokens`` may be the shared literals of :func:`null_token_literals`. They are looked up as a set: searching an array
    needs so much generated code for each column that the JVM doesn't compile the method of a wide table.
    """
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def extract_ticket_number(c: Column | str) -> Column:
    """Text before the first 'от' ("from"), without '№', stripped.

    A title without 'от' is returned unchanged; 'от' also matches inside a
    word, so 'Работа' gives 'Раб'.
    """
    c = _col(c)
    cut = ustrip(F.translate(F.substring_index(c, "от", 1), "№", ""))
    return F.when(c.contains("от"), cut).otherwise(c)


def strip_ordinal_prefix(c: Column | str) -> Column:
    """Remove one leading 'digits.' prefix with its white space, then strip."""
    return ustrip(F.regexp_replace(_col(c), _ORDINAL_PREFIX, ""))


def map_category(c: Column | str, mapping: Mapping[str, str], default: str = OTHER) -> Column:
    """Exact, case-sensitive recode through ``mapping``; NULL or unmapped gives ``default``.

    The mapping is one literal text that Spark turns into a constant map while planning: building it entry by entry
    costs several calls into the JVM for each.
    """
    lookup = F.from_json(F.lit(json.dumps(dict(mapping))), "map<string,string>")
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit(default))


def parse_id_list(c: Column | str) -> Column:
    """Ids from dictionary-literal text such as "{'results': [2, 1]}".

    NULL, malformed, non-dictionary, keyless or null-valued input gives an
    empty array; order and repeats are kept.
    """
    parsed = F.from_json(_col(c), "results array<bigint>", {"allowSingleQuotes": "true"})
    return F.coalesce(parsed["results"], F.array().cast("array<bigint>"))


def id_list_text(c: Column | str) -> Column:
    """Render an id-list struct as its dictionary-literal text, NULL for a NULL list."""
    ids = _col(c)["results"]
    body = F.array_join(F.transform(ids, lambda x: x.cast("string")), ", ")
    return F.when(ids.isNotNull(), F.concat(F.lit("{'results': ["), body, F.lit("]}")))


def first_token_contains(c: Column | str, fragments: Iterable[str]) -> Column:
    """True when the lower-cased text before the first comma contains a fragment.

    NULL text gives False, so callers can negate the result safely.
    """
    head = F.lower(F.substring_index(_col(c), ",", 1))
    hit = F.lit(False)
    for frag in fragments:
        hit = hit | head.contains(frag)
    return F.coalesce(hit, F.lit(False))


def starts_with_any(c: Column | str, prefixes: Iterable[str]) -> Column:
    """True when the stripped, lower-cased text starts with a prefix; NULL gives False."""
    head = F.lower(ustrip(_col(c)))
    hit = F.lit(False)
    for prefix in prefixes:
        hit = hit | head.startswith(prefix)
    return F.coalesce(hit, F.lit(False))


def uuid5_dns(key: Column | str) -> Column:
    """Version-5 UUID of the key's UTF-8 bytes in the DNS namespace (RFC 4122 4.3)."""
    digest = F.sha1(F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(_col(key), "UTF-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
