"""Fuzz tests comparing text parsing with plain Python on thousands of random strings. All inputs are synthetic."""

import codecs
import random
import re
from urllib.parse import unquote_plus

from pyspark.sql.functions import col, explode, lit

from tagatlas.functions.tags import parse_tags
from tagatlas.functions.text import first_word, last_word, split_words
from tagatlas.operators.tags import tag_occurrences
from tagatlas.sources.counts import read_tag_counts
from tagatlas.sources.lines import explode_file_lines
from tests.frames import make_df, rows

PADDING = "".join(map(chr, range(33)))


def random_values(fragments, n=4000):
    rng, empty = random.Random(11), fragments[0][:0]
    return list(
        enumerate(
            empty.join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(n)
        )
    )


def reference_url_decode(text):
    text = text.replace("%+", "%0").replace("%-0", "%00")
    return None if re.search("%(?![0-9a-fA-F]{2})", text) else unquote_plus(text)


def test_word_splitting_matches_reference(spark):
    lines = random_values(
        [*"aB,é📷   \t\n\r\f\x00\x0b\x1f\x7f\x85\xa0\N{LINE SEPARATOR}"]
    )
    expected_words = [
        (n, re.findall("[^ \t\n\r\f]+", line.strip(PADDING))) for n, line in lines
    ]
    line = col("line")
    result_df = make_df(spark, "n int, line string", lines).select(
        "n", split_words(line), first_word(line), last_word(line)
    )
    assert rows(result_df) == [
        (n, words, (words or [None])[0], (words or [None])[-1])
        for n, words in expected_words
    ]


def test_tag_parsing_matches_reference(spark):
    fields = random_values(
        [
            *"aF20É📷,,+- %",
            "%25",
            "%25",
            "%2B",
            "%2c",
            "%09",
            "%00",
            "%C3",
            "%A9",
            "%e2%82",
            "%FF",
        ]
    )
    expected = []
    for n, field in fields:
        tokens = (
            token.strip(PADDING).lower()
            for token in (reference_url_decode(field) or "").split(",")
        )
        expected += [
            (n, reference_url_decode(token) or token) for token in tokens if token
        ]
    photos = make_df(spark, "n int, user_tags string", fields)
    assert rows(tag_occurrences(photos)) == sorted(expected)
    assert rows(photos.select("n", explode(parse_tags(col("user_tags"))))) == sorted(
        expected
    )


def test_count_line_parsing_matches_reference(spark):
    lines = random_values([*"aé📷::\t\t \x01+-0177.\x85", "\t5"])
    expected = []
    for n, line in lines:
        key, _, count = line.strip(PADDING).rpartition("\t")
        if ":" in key and re.fullmatch("[+-]?[0-9]+", count.strip(PADDING)):
            expected.append((n, *key.split(":", 1), int(count.strip(PADDING))))
    assert (
        rows(read_tag_counts(make_df(spark, "n int, line string", lines))) == expected
    )


def test_explode_file_lines_matches_reference(spark):
    single_bytes = [
        bytes([byte]) for byte in b"a\r\n\x00\x80\x9f\xa0\xc2\xe0\xed\xf0\xf4\xff"
    ]
    contents = random_values([codecs.BOM_UTF8, *single_bytes])
    expected = [
        (n, line_no, line.decode(errors="replace"))
        for n, content in contents
        for line_no, line in enumerate(
            content.removeprefix(codecs.BOM_UTF8).splitlines(), 1
        )
    ]
    files_df = make_df(spark, "file_id bigint, content binary", contents).withColumn(
        "file_name", lit("a/b")
    )
    assert rows(explode_file_lines(files_df)) == expected
