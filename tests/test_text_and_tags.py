"""Tests for word and tag parsing on edge-case values. All malformed text is synthetic."""

import pytest
from pyspark.sql.functions import col

from tagatlas.functions.tags import parse_tags, parse_distinct_tags, tag_array_size
from tagatlas.functions.text import is_blank, split_words
from tagatlas.operators.tags import merge_counts, tag_occurrences
from tagatlas.operators.words import (
    get_blank_line_count,
    count_empty_lines,
    count_words_and_blanks,
    non_blank_lines,
)
from tagatlas.plans.tagging.cleaning import count_machine_tags
from tagatlas.session import session_settings
from tests.frames import make_df, rows


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("The the the,", ["The", "the", "the,"]),
        ("  a \t b\fa ", ["a", "b", "a"]),
        ("  a   b ", ["a", "b"]),
        ("", []),
        (" \t\x0b", []),
        ("\x01a\x0bb\x01", ["a\x0bb"]),
        ("\x00 a \x01 b", ["a", "\x01", "b"]),
        ("\xa0", ["\xa0"]),
    ],
)
def test_splits_words_and_detects_blank_lines(spark, line, expected):
    actual = (
        make_df(spark, "line string", [(line,)])
        .select(split_words(col("line")), is_blank(col("line")))
        .first()
    )
    assert tuple(actual) == (expected, not expected)


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        ("Paris,+PARIS+", ["paris", "paris"]),
        ("Caf%C3%A9,,New+York", ["café", "new york"]),
        ("a%2Cb", ["a", "b"]),
        ("a%252Cb", ["a,b"]),
        ("%2541", ["A"]),
        ("c%2B%2B", ["c  "]),
        ("%2B", [" "]),
        ("ok,100%", []),
        ("ok,%+1", ["ok"]),
        ("a%+9b,a%-0b", ["a\tb", "a\x00b"]),
        ("%４ａ,%٤١", ["j", "a"]),
        ("a%25%2B9b", ["a\tb"]),
        ("ok,%-1", []),
        ("ok,%1+", []),
        ("ok,%4\N{MATHEMATICAL BOLD DIGIT ONE}", []),
        ("ok,100%25", ["ok", "100%"]),
        ("a%2Bb%25", ["a+b%"]),
        ("%09a%09b%09", ["a\tb"]),
        ("%FF", ["\N{REPLACEMENT CHARACTER}"]),
        ("ΟΔΟΣ,İ", ["οδος", "i\N{COMBINING DOT ABOVE}"]),
        (",+,", []),
        ("", []),
        (None, []),
    ],
)
def test_parses_tags_as_rows_and_arrays(spark, field, expected):
    photos = make_df(spark, "user_tags string", [(field,)])
    tags_col = col("user_tags")
    assert [row.tag for row in tag_occurrences(photos).collect()] == expected
    tags, distinct_tags, num_tags = photos.select(
        parse_tags(tags_col), parse_distinct_tags(tags_col), tag_array_size(tags_col)
    ).first()
    assert (tags or [], distinct_tags or [], num_tags) == (
        expected,
        sorted(set(expected)),
        len(expected),
    )


def test_blank_lines_are_counted_alongside_words(spark):
    lines = make_df(spark, "line string", [(" a b ",), ("",), ("\t\x01",), ("a",)])
    assert rows(non_blank_lines(lines)) == [("a",), ("a b",)]
    assert rows(count_empty_lines(lines)) == [(2,)]
    assert get_blank_line_count(count_words_and_blanks(lines)) == 2
    assert get_blank_line_count(count_words_and_blanks(non_blank_lines(lines))) == 0


def test_merge_counts_is_idempotent(spark):
    tag_counts = [
        ("A", "x", 2),
        ("A", "x", -2),
        ("A", " ", 1),
        ("A", "", 5),
        ("A", None, 5),
        ("", "X", 3),
    ]
    merged_df = merge_counts(
        make_df(spark, "country string, tag string, cnt bigint", tag_counts)
    )
    assert (
        rows(merged_df)
        == rows(merge_counts(merged_df))
        == [("", "X", 3), ("A", " ", 1), ("A", "x", 0)]
    )


@pytest.fixture(params=["en", "tr"])
def any_locale(spark, request):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(request.param))
    yield
    locale_class.setDefault(original_locale)


@pytest.mark.usefixtures("any_locale")
@pytest.mark.parametrize("icu", ["true", "false"])
def test_lowercasing_is_independent_of_locale_and_icu_config(spark, icu):
    expected = {
        "ΑΣ-Α": "ας-α",
        "\u2c2f": "\u2c5f",
        "İx": "i\u0307x",
        "ÉIRE": "éire",
        "IRIS": "iris",
    }
    schema = "country string, user_tags string, machine_tags string"
    photos = make_df(
        spark, schema, [(text, text, f"{text}:{text}=1") for text in expected]
    ).repartition(2)
    with session_settings(spark, {"spark.sql.icu.caseMappings.enabled": icu}):
        tags = tag_occurrences(photos).select("country", "tag")
        assert (rows(tags), tags.dtypes[1]) == (
            sorted(expected.items()),
            ("tag", "string"),
        )
        assert rows(count_machine_tags(photos)) == sorted(
            (text, lowercase, lowercase, 1, 1) for text, lowercase in expected.items()
        )
