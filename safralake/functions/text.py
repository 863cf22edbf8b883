"""Column expressions for cleaning, splitting and normalising text."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    decode,
    get,
    instr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

from safralake.functions.columns import ColumnOrName, as_column


def trim(text: ColumnOrName) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` only removes spaces."""
    return regexp_replace(text, r"(?U)^\s++|\s(?<!\s\s)\s*+\z", "")


def has_text(text: ColumnOrName) -> Column:
    """Return whether the string contains a non-whitespace character."""
    return as_column(text).rlike(r"(?U)\S")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_bom(text: ColumnOrName) -> Column:
    """Remove a leading byte-order mark."""
    text = as_column(text)
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def decode_bytes(raw: Column, encoding: Column) -> Column:
    """Decode bytes using ``encoding``, which is ``utf-8`` or ``latin-1``."""
    return when(encoding == "utf-8", raw.cast("string")).otherwise(
        decode(raw, "ISO-8859-1")
    )


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a regex group, returning null instead of an empty string if there is no match."""
    return empty_to_null(regexp_extract(text, pattern, group))


def split_name_state(label: ColumnOrName) -> tuple[Column, Column]:
    """``Vale Alto (MT)`` as name and state. Without such a suffix the state is null."""
    suffix_pattern = r"\(([A-Z]{2})\)\z"
    return trim(regexp_replace(label, suffix_pattern, "")), regexp_extract_or_null(
        label, suffix_pattern
    )


def format_place_label(name: ColumnOrName, state: ColumnOrName) -> Column:
    """Name and state as ``Vale Alto (MT)``."""
    return concat(name, lit(" ("), state, lit(")"))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a header name, replacing spaces, hyphens and dots with ``_``."""
    return translate(lower(trim(name)), " -.", "___")


def split_csv_line(line: ColumnOrName, separator: str) -> Column:
    """Split a CSV line into an array of fields, unquoting double-quoted ones.

    Unlike ``from_csv``, this needs no schema and distinguishes empty fields from missing ones.
    """
    line = as_column(line)
    escaped_sep = re.escape(separator)
    field_pattern = rf'{escaped_sep}((?:"[^"]*+(?:""[^"]*+)*+"?)?+[^{escaped_sep}]*+)'
    # A line never contains a newline, so newlines can safely replace separators outside quotes.
    newline_delimited = regexp_replace(
        concat(lit(separator), line), field_pattern, "\n$1"
    )
    # Match from an opening quote or the previous match up to an escaped quote or the field's end.
    quoted_pattern = r'(?:(?<=\n)"|\G(?=[^\n]))([^"\n]*+)(?:"(")|"?([^\n]*+))'
    unquoted = substr(
        regexp_replace(newline_delimited, quoted_pattern, "$1$2$3"), lit(2)
    )
    # Fast path: if no field has an embedded quote or separator, the quotes can simply be stripped.
    simple_field = f'(?:"[^"{escaped_sep}]*+"|[^"{escaped_sep}]*+)'
    is_simple = ~line.contains('"') | line.rlike(
        rf"^{simple_field}(?:{escaped_sep}{simple_field})*+\z"
    )
    without_quotes = replace(line, lit('"'), lit(""))
    return when(is_simple, split(without_quotes, escaped_sep)).otherwise(
        split(unquoted, "\n")
    )


@cache
def _build_nfkd_map() -> dict[str, str]:
    """Map non-ASCII characters to their ASCII-folded NFKD form, if it has letters or digits."""
    mapping = {}
    for character in filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000))):
        decomposed = unicodedata.normalize("NFKD", character)
        unaccented = "".join(
            char for char in decomposed if not unicodedata.combining(char)
        ).lower()
        if re.search("[a-z0-9]", unaccented):
            mapping[character] = re.sub("[^a-z0-9]", "_", unaccented)
    return mapping


def _fold_to_ascii(text: Column) -> Column:
    single_char_map = {
        old: new for old, new in _build_nfkd_map().items() if len(new) == 1
    }
    multi_char_map = {
        old: new for old, new in _build_nfkd_map().items() if len(new) > 1
    }
    compound_chars = "".join(multi_char_map)
    expansions = split(lit(" ".join(multi_char_map.values())), " ")
    expanded_chars = transform(
        split(text, ""),
        lambda char: coalesce(
            get(expansions, instr(lit(compound_chars), char) - 1), char
        ),
    )
    # Ligatures and fractions expand to multiple characters, which ``translate`` cannot produce.
    skip_expansion = text.rlike(r"^[\x00-\x7f\xc0-\xff\p{M}]*+\z")
    expanded = when(skip_expansion, text).otherwise(array_join(expanded_chars, ""))
    return translate(
        expanded, "".join(single_char_map), "".join(single_char_map.values())
    )


def slug(text: ColumnOrName) -> Column:
    """Lower-case ASCII words joined by ``_``: ``Radiação (kJ/m²)`` gives ``radiacao_kj_m2``.

    Case, accents, Unicode form and punctuation do not change the slug, so it serves as a join key
    for names.
    """
    unaccented = regexp_replace(_fold_to_ascii(as_column(text)), r"\p{M}+", "")
    return lower(btrim(regexp_replace(unaccented, "[^A-Za-z0-9]+", "_"), lit("_")))
