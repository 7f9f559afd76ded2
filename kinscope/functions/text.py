"""Column expressions for strings: lengths, tokens, file names and id hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"
_SUPPLEMENTARY_CHAR_PATTERN = r"[\x{10000}-\x{10FFFF}]"


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    char_count = F.length(text)
    is_ascii = F.octet_length(text) == char_count
    supplementary_count = F.when(is_ascii, 0).otherwise(
        F.regexp_count(text, F.lit(_SUPPLEMENTARY_CHAR_PATTERN))
    )
    return char_count.cast("bigint") + supplementary_count


def total_length(values: Column | str) -> Column:
    """Return the total UTF-16 length of an array of strings. Nulls count as 0."""
    return utf16_length(F.concat_ws("", values))


def tokens(text: Column | str) -> Column:
    """Tokenize the lowercased text into maximal runs of letters or numbers. Null input returns null."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def has_word(text: Column | str, word: str) -> Column:
    """Check whether ``word`` is one of the text's tokens, ignoring case. Never returns null."""
    search_term = F.lower(F.lit(word))
    # The substring check short-circuits the much slower tokenization for most rows.
    is_match = F.contains(F.lower(text), search_term) & F.array_contains(
        tokens(text), search_term
    )
    return F.coalesce(is_match, F.lit(False))


def file_name(path: Column | str) -> Column:
    """Return the last segment of a slash-separated path, ignoring trailing slashes."""
    return F.substring_index(F.rtrim(path, F.lit("/")), "/", -1)


def string_hash(text: Column | str) -> Column:
    """Compute Java's ``String.hashCode``: base 31 over UTF-16 code units, wrapped to a signed 32-bit integer."""
    code_units = F.regexp_extract_all(
        F.hex(F.encode(text, "UTF-16BE")), F.lit(".{4}"), 0
    )
    return F.aggregate(
        code_units,
        F.expr("0L"),
        lambda acc, code_unit: (acc * 31 + F.conv(code_unit, 16, 10).cast("bigint"))
        % 2**32,
        lambda acc: ((acc + 2**31) % 2**32 - 2**31).cast("int"),
    )
