"""Test queries on small synthetic inputs against hand-computed results."""

import datetime

import pytest

from tagatlas.plans import geography, jobs, rankings, tagging
from tests.frames import make_photo_line, rows, write_tables

# The boxes overlap from longitude 6 to 10, and their centres are equidistant from longitude 8.
BOXES = [
    (0, "AA", 0.0, 0.0, 10.0, 10.0, 5.0, 5.0),
    (1, "BB", 6.0, 0.0, 16.0, 10.0, 11.0, 5.0),
]
# WIDE_Z sorts first by UTF-8 bytes; CAMERA sorts first by UTF-16 code units.
WIDE_Z = "\N{FULLWIDTH LATIN SMALL LETTER Z}"
CAMERA = "\N{CAMERA}"


def make_photo(owner, tags, longitude=1, latitude=5, **fields):
    return {
        "user_nsid": owner,
        "user_tags": tags,
        "longitude": longitude,
        "latitude": latitude,
        **fields,
    }


@pytest.fixture
def on_photos(spark, tmp_path):
    def run_query(query, *photos):
        photos_with_ids = [
            {"photo_id": photo_id, **record}
            for photo_id, record in enumerate(photos, 1)
        ]
        return rows(
            query(
                spark,
                write_tables(tmp_path, photos=photos_with_ids, country_boxes=BOXES),
            )
        )

    return run_query


@pytest.fixture
def on_files(spark, tmp_path):
    def run_query(query, *tags_by_file):
        lines = [
            (
                file_index,
                f"dump/{file_index}",
                make_photo_line(user_tags=",".join(tags), longitude=1, latitude=1),
            )
            for file_index, tags in enumerate(tags_by_file)
        ]
        return rows(
            query(spark, write_tables(tmp_path, photo_lines=lines, country_boxes=BOXES))
        )

    return run_query


def test_top_tag_lists_break_ties_by_utf16_and_exact_rankings_by_utf8(on_files):
    assert on_files(jobs.top_tags_by_country, [WIDE_Z, CAMERA]) == [
        ("AA", f"{CAMERA}:1, {WIDE_Z}:1")
    ]
    assert on_files(jobs.top_tags_exact, [CAMERA, WIDE_Z]) == [
        ("AA", 1, WIDE_Z, 1),
        ("AA", 2, CAMERA, 1),
    ]


def test_per_file_top_30_cutoff_breaks_ties_by_utf16(on_files):
    # The two tags tie for rank 30 in the first file, so only CAMERA keeps its count from that file.
    filler_tags = [f"t{i:02}" for i in range(29)]
    ((_, top_tags),) = on_files(
        jobs.top_tags_by_country, [*filler_tags, WIDE_Z, CAMERA], [WIDE_Z, CAMERA] * 5
    )
    assert top_tags.split(", ") == [
        f"{CAMERA}:6",
        f"{WIDE_Z}:5",
        *(f"{tag}:1" for tag in filler_tags[:8]),
    ]


def test_pruning_loss(on_files):
    # The exact ranking starts with "big" (6) and "thin" (4). Pruning to ten tags per file drops "thin" from both
    # files, and the single "big" from the second.
    first_file_tags = ["big"] * 5 + [f"a{i}" for i in range(9)] * 3 + ["thin"] * 2
    second_file_tags = ["big"] + [f"b{i}" for i in range(10)] * 3 + ["thin"] * 2
    assert on_files(rankings.pruning_loss, first_file_tags, second_file_tags) == [
        ("AA", 1, 1, 1, 1, False),
        ("AA", 3, 0, 0, 0, True),
        ("AA", 10, 0, 0, 0, True),
    ]


def test_suspect_geotags(on_photos):
    # "tower" has two of its three owners in AA. "sky" is split evenly, and "rare" has only two owners in total.
    aa_photos = [
        make_photo("ann", "tower,sky,rare"),
        make_photo("ann", "rare"),
        make_photo("bob", "tower,sky"),
    ]
    bb_photos = [
        make_photo("cy", "tower,tower,sky,rare", 15),
        make_photo("di", "sky", 15),
    ]
    assert on_photos(tagging.suspect_geotags, *aa_photos, *bb_photos) == [
        (4, "BB", "tower", "AA", 2, 3)
    ]


def test_tag_count_cube(on_photos):
    dated_photo = make_photo(
        "ann", "a,a,b", date_taken=datetime.datetime(2018, 12, 31), marker=0
    )
    assert on_photos(
        tagging.tag_count_cube,
        dated_photo,
        make_photo("bob", "a", marker=0),
        make_photo("cy", None, marker=1),
    ) == [
        (0, "AA", None, 0, 1, 1, 1),
        (0, "AA", 2018, 0, 3, 2, 1),
        (1, "AA", None, None, 1, 1, 1),
        (1, "AA", 2018, None, 3, 2, 1),
        (2, "AA", None, 0, 4, 2, 2),
        (3, "AA", None, None, 4, 2, 2),
        (4, None, None, 0, 1, 1, 1),
        (4, None, 2018, 0, 3, 2, 1),
        (5, None, None, None, 1, 1, 1),
        (5, None, 2018, None, 3, 2, 1),
        (6, None, None, 0, 4, 2, 2),
        (7, None, None, None, 4, 2, 2),
    ]


def test_refit_box_centres(on_photos):
    # Initially AA has longitudes 0, 1 and 7.4, and BB has 10. With centres at 2.8 and 10, 7.4 is reassigned to BB.
    photos = [make_photo("ann", None, longitude) for longitude in (0, 1, 7.4, 10, 99)]
    assert on_photos(geography.refit_box_centres, *photos) == [
        (0, "AA", 0.5, 5.0, 3, 2),
        (1, "BB", pytest.approx(8.7), 5.0, 1, 2),
    ]


def test_photo_hotspots(on_photos):
    # Cells (0, 0) and (-1, 1) are diagonally adjacent. Cell (1, 0) has only one owner, so (2, 0) is isolated.
    connected = [
        make_photo("ann", "pier,pier,pier", 0, 0),
        make_photo("bob", "sea", 0.06, 0.06),
    ]
    connected += [
        make_photo("ann", "pier", -0.01, 0.07),
        make_photo("cy", "sea", -0.06, 0.1),
    ]
    disconnected = [
        make_photo("ann", None, 0.07, 0),
        make_photo("ann", None, 0.08, 0),
        make_photo("ann", None, 0.13, 0),
    ]
    assert on_photos(
        geography.photo_hotspots,
        *connected,
        *disconnected,
        make_photo("bob", "", 0.14, 0),
    ) == [
        (-1, 1, 2, 4, 3, "sea"),
        (2, 0, 1, 2, 2, None),
    ]


def test_density_tiles(on_photos):
    photos = [
        make_photo("ann", "b,b", 0.25, -0.25),
        make_photo("ann", "a", 0.75, -0.25),
        make_photo("bob", None, 0.75, -0.75),
    ]
    tiles = on_photos(geography.density_tiles, *photos, make_photo("cy", "a", 181, 0))
    assert [tile for tile in tiles if tile[0] in (0, 1, 6)] == [
        (0, 0, -1, 3, 2, "b"),
        (1, 0, -1, 1, 1, "b"),
        (1, 1, -2, 1, 1, None),
        (1, 1, -1, 1, 1, "a"),
        (6, 16, -16, 1, 1, "b"),
        (6, 48, -48, 1, 1, None),
        (6, 48, -16, 1, 1, "a"),
    ]


def test_rising_tags(on_photos):
    tags_by_year = {2015: "a,a,b", 2016: "a,b,b,b,c,c", 2018: "b"}
    photos = [
        make_photo("ann", tags, date_uploaded=datetime.datetime(year, 1, 1))
        for year, tags in tags_by_year.items()
    ]
    assert on_photos(rankings.rising_tags, *photos, make_photo("ann", "undated")) == [
        ("AA", 2015, 1, "a", 2, 0, 2),
        ("AA", 2015, 2, "b", 1, 0, 1),
        ("AA", 2016, 1, "b", 3, 1, 2),
        ("AA", 2016, 2, "c", 2, 0, 2),
        ("AA", 2018, 1, "b", 1, 0, 1),
    ]


def test_locate_by_timeline(on_photos):
    def photo_at(hours, longitude=None, owner="ann"):
        return make_photo(
            owner,
            None,
            longitude,
            date_taken=datetime.datetime(1970, 1, 1) + datetime.timedelta(hours=hours),
        )

    # Photo 3 is midway between the two geotagged photos, photo 4 exactly 24 hours after the second, photo 5 just later.
    photos = [
        photo_at(-2, 1),
        photo_at(4, 15),
        photo_at(1),
        photo_at(28, 999),
        photo_at(28.001),
        photo_at(4, owner="bob"),
    ]
    assert on_photos(geography.locate_by_timeline, *photos) == [
        (3, 1, 1.0, 5.0, 3 * 3600, "AA"),
        (4, 2, 15.0, 5.0, 24 * 3600, "BB"),
        (5, None, None, None, None, None),
        (6, None, None, None, None, None),
    ]
