"""Tests for reading and parsing raw text. All malformed lines are synthetic."""

import datetime
import gzip
import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from tagatlas.functions import fields
from tagatlas.plans import ingest
from tagatlas.sinks.text import write_boxes
from tagatlas.sources.boxes import InvalidBoxesError, load_regions
from tagatlas.sources.counts import read_tag_counts
from tagatlas.sources.lines import read_lines, explode_file_lines
from tagatlas.sources.photos import read_photos
from tagatlas.sources.tables import BOX_SCHEMA, load_table, table_path
from tests.frames import make_df, make_photo_line, rows, write_lines, write_tables
from tests.odd_tables import PACKED_FILES

BOX_HEADER = "ordinal,country,min_lon,min_lat,max_lon,max_lat,centre_lon,centre_lat"


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            fields.as_double,
            {
                " 1.5\x01": 1.5,
                "1.5d": 1.5,
                "1E-1": 0.1,
                "1.": 1.0,
                "+.5F": 0.5,
                "0x1p3": 8.0,
                "-Infinity": -math.inf,
            },
            [
                "",
                " ",
                ".",
                "1,5",
                "inf",
                "nan",
                "NaNd",
                "0x1",
                "1_0",
                "1e",
                "\xa01",
                "١",
            ],
        ),
        (
            fields.as_int,
            {"+7": 7, "-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", " 1", "1.0", "1e3", "+", "٣"],
        ),
        (
            fields.as_bigint,
            {"-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1\n"],
        ),
        (
            fields.as_clock_time,
            {"2015-09-27 02:30:00": datetime.datetime(2015, 9, 27, 2, 30)},
            [
                "2015-02-29 00:00:00",
                "0000-01-01 00:00:00",
                "2015-01-01 24:00:00",
                "2015-01-01 00:00:60",
                "2015-01-01",
            ],
        ),
        (
            fields.as_epoch_time,
            {
                "0": datetime.datetime(1970, 1, 1),
                "9999999999": datetime.datetime(2286, 11, 20, 17, 46, 39),
            },
            ["-1", "+1", "10000000000"],
        ),
    ],
)
def test_field_parsers_return_null_for_invalid_values(
    spark, reader, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    text_df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(text_df.select("text", reader(col("text"))).collect()) == expected


def test_read_photos_requires_twelve_fields_and_ignores_extra_fields(spark):
    values = make_photo_line(photo_id=1, title='"open', latitude=2, marker=1).split(
        "\t"
    )
    lines = [(n, "\t".join((values + ["x"] * 7)[:n])) for n in (0, 11, 12, 23, 30)]
    photos = read_photos(make_df(spark, "n_fields int, line string", lines))
    assert rows(
        photos.select("n_fields", "title", "longitude", "latitude", "marker")
    ) == [
        (12, '"open', None, 2.0, None),
        (23, '"open', None, 2.0, 1),
        (30, '"open', None, 2.0, 1),
    ]


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("FR:paris\t7", [("FR", "paris", 7)]),
        ("FR:geo:lat\tx\t7", [("FR", "geo:lat\tx", 7)]),
        (" FR:é \t +5 ", [("FR", "é ", 5)]),
        (":\t-3", [("", "", -3)]),
        ("FR:a 7", []),
        ("FR\t7", []),
        ("FR:a\t1.5", []),
        ("FR:a\t", []),
        ("7", []),
    ],
)
def test_count_lines_are_split_on_last_tab_and_first_colon(spark, line, expected):
    assert rows(read_tag_counts(make_df(spark, "line string", [(line,)]))) == expected


def test_explode_file_lines_matches_text_reader(spark, odd_dir, tmp_path):
    for name, content in PACKED_FILES.items():
        (tmp_path / name.split("/")[-1]).write_bytes(content)
    exploded_df = explode_file_lines(load_table(spark, odd_dir, "text_files"))
    assert rows(exploded_df.select("line")) == rows(
        read_lines(spark, [str(tmp_path)]).select("line")
    )


def test_read_lines_combines_directories_compressed_files_and_parquet_tables(
    spark, tmp_path
):
    write_lines(tmp_path / "texts" / "deep" / "a.txt", ["nested"])
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"zipped\n"))
    write_tables(tmp_path, corpus_lines=[(1, "c.txt", "tabled")])
    paths = [
        str(tmp_path / name) for name in ("texts", "b.txt.gz", "corpus_lines.parquet")
    ]
    assert rows(read_lines(spark, paths).select("line")) == [
        ("nested",),
        ("tabled",),
        ("zipped",),
    ]


def test_read_lines_does_not_deduplicate_paths(spark, tmp_path):
    repeated_path, single_path = (
        write_lines(tmp_path / f"{name}.txt", [name]) for name in ("twice", "once")
    )
    assert rows(
        read_lines(spark, [repeated_path, single_path, repeated_path]).select("line")
    ) == [("once",), ("twice",), ("twice",)]


def test_read_lines_reads_file_once_per_matching_path(spark, tmp_path):
    inner_path = write_lines(tmp_path / "in" / "sub" / "a.txt", ["inner"])
    write_lines(tmp_path / "in" / "sub-b.txt", ["outer"])
    paths = [
        inner_path,
        f"file:{tmp_path}/in/",
        f"{tmp_path}/in/sub",
        f"{tmp_path}/in/*/a.*",
    ]
    assert rows(read_lines(spark, paths).select("line")) == [("inner",)] * 4 + [
        ("outer",)
    ]


def test_boxes_round_trip_through_csv(spark, tmp_path):
    boxes = make_df(
        spark,
        BOX_SCHEMA,
        [(0, " a", 0.1 + 0.2, -1e-300, 1 / 3, 1e21, 0.0, 5.0), (1, 'N,"A', *[0.0] * 6)],
    )
    write_boxes(boxes, str(tmp_path / "boxes"))
    assert rows(load_regions(spark, str(tmp_path / "boxes"))) == rows(boxes)


@pytest.mark.parametrize(
    ("second_box", "fault"),
    [
        ("1,BB,0,0,1,1,0,", "missing value"),
        ("1,,0,0,1,1,0,0", "missing value"),
        ("1,BB,0,0,NaN,1,0,0", "missing value"),
        ("0,BB,0,0,1,1,0,0", "repeated ordinals"),
        ("1,AA,0,0,1,1,0,0", "repeated codes"),
    ],
)
def test_invalid_box_files_are_rejected(spark, tmp_path, second_box, fault):
    path = write_lines(
        tmp_path / "boxes.csv", [BOX_HEADER, "0,AA,0,0,1,1,0,0", second_box]
    )
    with pytest.raises(InvalidBoxesError, match=fault):
        load_regions(spark, path)


def test_box_table_allows_duplicate_codes_but_rejects_duplicate_ordinals(
    spark, tmp_path
):
    def write_and_load_boxes(second_ordinal):
        boxes = [(ordinal, "AA", 0, 0, 1, 1, 0, 0) for ordinal in (0, second_ordinal)]
        data_dir = write_tables(tmp_path / str(second_ordinal), country_boxes=boxes)
        return load_regions(spark, table_path(data_dir, "country_boxes"))

    assert write_and_load_boxes(1).count() == 2
    with pytest.raises(InvalidBoxesError, match="repeated ordinals"):
        write_and_load_boxes(0)


def test_box_csv_with_swapped_columns_or_invalid_number_is_rejected(spark, tmp_path):
    swapped_header = BOX_HEADER.replace("min_lon,min_lat", "min_lat,min_lon")
    for name, lines in {
        "swapped": [swapped_header, "0,AA,0,0,1,1,0,0"],
        "bad": [BOX_HEADER, "0,AA,x,0,1,1,0,0"],
    }.items():
        with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
            load_regions(spark, write_lines(tmp_path / f"{name}.csv", lines))


def test_ingest_quarantines_all_rejected_lines(spark, odd_dir, tmp_path):
    for query, table, ignored_lines in [
        (ingest.read_photos, "photo_lines", set()),
        (ingest.read_tag_counts, "count_lines", {"", "  "}),
    ]:
        loaded_ids = {
            row.line_id
            for row in query(spark, odd_dir, str(tmp_path / table)).collect()
        }
        lines = rows(load_table(spark, odd_dir, table).select("line_id", "line"))
        rejected = [
            (line_id, line)
            for line_id, line in lines
            if line_id not in loaded_ids and line not in ignored_lines
        ]
        assert rejected
        assert (
            rows(spark.read.parquet(str(tmp_path / table / "quarantine"))) == rejected
        )


def test_audit_quarantines_only_malformed_lines(spark, tmp_path):
    lines = {
        "empty_line": "",
        "short_row": " ",
        "no_coordinates": make_photo_line(longitude="x"),
        "bad_coordinates": make_photo_line(longitude="1,5", latitude=1),
        "no_country": make_photo_line(longitude="NaN", latitude=1, user_tags="%"),
        "no_tags": make_photo_line(longitude=1, latitude=1),
        "bad_escape": make_photo_line(longitude=1, latitude=1, user_tags="a,%"),
        "no_usable_tag": make_photo_line(longitude=1, latitude=1, user_tags=",+"),
        "counted": make_photo_line(longitude=1, latitude=1, user_tags="a,A"),
    }
    data_dir = write_tables(
        tmp_path,
        photo_lines=[
            (line_id, "f", line) for line_id, line in enumerate(lines.values())
        ],
        country_boxes=[(0, "AA", 0, 0, 2, 2, 1, 1)],
    )
    audit_df = ingest.photo_line_audit(spark, data_dir, str(tmp_path / "quarantine"))
    assert rows(audit_df) == sorted(
        ("f", outcome, 1, 2 if outcome == "counted" else 0) for outcome in lines
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "file_name", "outcome", "line"
    )
    assert rows(quarantine_df) == [
        ("f", name, lines[name])
        for name in ("bad_coordinates", "bad_escape", "short_row")
    ]
