"""Trimming, word splitting and URL decoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    collate,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    try_url_decode,
    when,
)

# Characters removed by trimming: U+0000 to U+0020 (control characters and space).
TRIM_CHARS = "".join(chr(code) for code in range(0x21))
# Word delimiters: space, tab, line feed, carriage return and form feed.
SEPARATORS = r" \t\n\r\f"
WORD_PATTERN = f"[^{SEPARATORS}]+"
CONTROL_CHAR_PATTERN = r"[\x00-\x1f]"
# A hex digit: the letters A to F, ASCII or fullwidth, or any decimal digit below U+10000.
HEX_DIGIT_PATTERN = r"[0-9A-Fa-fＡ-Ｆａ-ｆ[\p{Nd}&&[\x00-\uffff]]]"
# A percent sign that is not followed by two hex digits, or by a sign and one hex digit.
INVALID_ESCAPE_PATTERN = rf"%(?![-+{HEX_DIGIT_PATTERN}]{HEX_DIGIT_PATTERN})"


def _starts_with_trim_char(text: Column) -> Column:
    """Check only the first byte, so most values can skip the expensive trim. Also true for an empty string."""
    return text < "!"


def trim_text(text: Column) -> Column:
    """Strip leading and trailing control characters and spaces. Unicode spaces are preserved."""
    needs_trim = _starts_with_trim_char(text) | _starts_with_trim_char(
        substring(text, -1, 1)
    )
    return when(needs_trim, btrim(text, lit(TRIM_CHARS))).otherwise(text)


def to_lowercase(text: Column) -> Column:
    """Lowercase using the UNICODE collation, so the result is independent of the JVM locale and session config."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty after trimming."""
    return _starts_with_trim_char(text) & (btrim(text, lit(TRIM_CHARS)) == "")


def split_words(line: Column) -> Column:
    """Split the trimmed line into words, preserving order, case, punctuation and Unicode normalization form.

    Lines without control characters, the common case, take a fast path that splits on spaces.
    """
    regex_words = regexp_extract_all(btrim(line, lit(TRIM_CHARS)), lit(WORD_PATTERN), 0)
    space_split_words = array_remove(split(line, " "), "")
    return when(line.rlike(CONTROL_CHAR_PATTERN), regex_words).otherwise(
        space_split_words
    )


def first_word(line: Column) -> Column:
    """Extract the first word without splitting the whole line. Return null if the line is blank."""
    return when(~is_blank(line), regexp_extract(trim_text(line), WORD_PATTERN, 0))


def last_word(line: Column) -> Column:
    """Extract the last word without splitting the whole line. Return null if the line is blank."""
    return when(
        ~is_blank(line),
        regexp_extract(
            trim_text(line), f"(?s)(?:.*[{SEPARATORS}])?({WORD_PATTERN})", 1
        ),
    )


def decode_url(text: Column) -> Column:
    """Decode form-URL-encoded UTF-8 text. An invalid escape yields null, and invalid UTF-8 bytes become U+FFFD.

    Following JVM semantics, an escape is any two characters that parse as a non-negative hexadecimal
    number, so ``%+9`` is a tab, ``%-0`` is U+0000 and ``%-1`` is invalid.
    """
    plus_decoded = replace(text, lit("+"), lit(" "))
    return when(~text.contains("%"), plus_decoded).when(
        ~text.rlike(INVALID_ESCAPE_PATTERN), try_url_decode(text)
    )


def escape_line_breaks(text: Column) -> Column:
    """Percent-encode line breaks so that a value stays on a single output line."""
    return replace(replace(text, lit("\n"), lit("%0A")), lit("\r"), lit("%0D"))
