"""Edge-case rows for a small test dataset. All data is synthetic, including the malformed text."""

import datetime
import math
import random

from tests.frames import make_photo_line

BOXES = [
    (0, "ZZ", 0.0, 0.0, 10.0, 10.0, 5.0, 5.0),
    (1, "BB", 6.0, 0.0, 16.0, 10.0, 11.0, 5.0),
    (2, "PP", 17.0, 5.0, 17.0, 5.0, 17.0, 5.0),
    (3, "WW", 170.0, -10.0, -170.0, 10.0, 180.0, 0.0),
    (4, "NA", 4.0, 4.0, 6.0, 12.0, 5.0, 5.0),
    (5, "01", -500.0, -95.0, -150.0, -60.0, 0.0, 0.0),
    (6, "UP", 40.0, 50.0, 50.0, 40.0, 45.0, 45.0),
    (7, "EM", 100.0, 60.0, 110.0, 70.0, 105.0, 65.0),
]
BOX_CORRECTIONS = [
    (2, "PP", 15.0, 0.0, 30.0, 10.0, 17.0, 5.0),
    (8, "WW", 170.0, -10.0, 180.0, 10.0, 175.0, 0.0),
]
POINTS = [
    *[(1.0, 1.0)] * 6,
    *[(1 + step / 16, 1 + step / 16) for step in range(1, 5)],
    (0.0, 0.0),
    (-0.0, 0.0),
    (-0.03125, 0.0),
    (9.0, 5.0),
    (8.0, 5.0),
    (16.0, 5.0),
    (17.0, 5.0),
    (5.0, 5.5),
    (5.0, 11.0),
    (175.0, 0.0),
    (-179.0, 20.0),
    (180.0, 90.0),
    (-180.0, -90.0),
    (-300.0, -70.0),
    (45.0, 45.0),
    (1e300, 1.0),
    (math.nan, 1.0),
    (1.0, math.inf),
    (None, 1.0),
    (None, None),
]
TAGS = [
    *["sun", "sea", "sand"] * 4,
    "Sun",
    "+SEA+",
    "snow",
    "ski",
    "Caf%C3%A9",
    "cafe%CC%81",
    "New+York",
    "a%2Cb",
    "a%252Cb",
    "%2541",
    "c%2B%2B",
    "%2B",
    "100%25",
    "%09a%09b%09",
    "line%0Afeed",
    "geo%3Alat",
    "%FF",
    "%EF%BC%BA",
    "%F0%9F%93%B7",
    "%C2%A0",
    "",
    "+",
]
TAG_FIELDS = [
    None,
    "",
    "ok,100%",
    "ok,%+1,a%+9b,c%-0d,%４ａ,%٤١",
    ",+,",
    "fir,pine",
    "pine,fir,larch",
    "larch,yew",
]
CAPTIONS = [None, "", "The+the+the%2C", "%01a%0Bb+%0Ac", "50%", "+", "The+end"]
MACHINE_TAGS = [
    None,
    "",
    "Geo%3ALat%3D1,+geo%3Alat%3D2+",
    "a%3Ab%3Ac%3Dd%3De",
    "a%3Db%3Ac,%3Ab%3Dc,a%3Ab%3D",
    "a:b=%",
]
COORDINATE_FIELDS = [
    " 1.5 ",
    "1.5d",
    "1e0",
    "+.5F",
    "2.",
    "0x1.8p1",
    "1,5",
    "null",
    "nan",
    "-Infinity",
    "1_0",
    " ",
    "",
]
TEXT_LINES = [
    "",
    " \t\x0b",
    "The the the,",
    "  a \t b\fa ",
    "\x01a\x0bb\x01",
    "\xa0",
    "x\N{LINE SEPARATOR}y z\x85",
    "a",
    "b a b a",
]
COUNT_LINES = [
    "ZZ:geo:lat\tx\t7",
    " ZZ:a \t +5 ",
    ":\t-3",
    "ZZ:a 7",
    "ZZ\t7",
    "ZZ:a\t1.5",
    "ZZ:a\t",
    "",
    "  ",
    "ZZ\t7:8",
    "zz:Sun\t0",
    "BB:big\t2147483648",
    "BB:huge\t9223372036854775808",
    "BB:sun\t007",
    "a\tb:c\t1",
    "BB:x\t1e3",
    "BB:largest\t9223372036854775807",
]
PACKED_FILES = {
    "a/mixed.txt": b"\xef\xbb\xbfone\r\ntwo\rthree\n\n\xef\xbb\xbffour",
    "a/empty.txt": b"",
    "a/mark-only.txt": b"\xef\xbb\xbf",
    "a/one-blank.txt": b"\r\n",
    "_a/broken.txt": b"\xe2\x82\nx\xff\xfey \xf0\x9f\x98\r\r\n\xc2\x85\n",
    "a/_hidden.txt": b"unseen",
    "a/.hidden": b"unseen",
}
START_TIME = datetime.datetime(2015, 12, 27, 23, 0)


def build_tables() -> dict[str, list]:
    """Return the rows of all eight tables, keyed by table name."""
    rng = random.Random(7)
    photos = [_random_photo(rng) for _ in range(400)]
    photos += [photos[0]] * 60
    dump_lines = [_random_dump_line(rng) for _ in range(300)] + [
        "",
        " ",
        "\t" * 10,
        "\t" * 11,
        "photo_id\tuser_nsid",
    ]
    count_lines = COUNT_LINES * 2 + [
        f"ZZ:t{rng.randrange(40)}\t{rng.randrange(-1, 9)}" for _ in range(80)
    ]
    tally_tags = [
        None,
        "",
        " ",
        "Sun",
        "sun",
        "sea",
        "line\nfeed",
        "a\tb",
        *(f"t{n}" for n in range(12)),
    ]
    return {
        "photos": photos,
        "photo_lines": _make_line_table(rng, dump_lines),
        "count_lines": _make_line_table(rng, count_lines),
        "corpus_lines": [
            *_make_line_table(rng, rng.choices(TEXT_LINES, k=300)),
            (2**62, "only/blank.txt", " "),
        ],
        "text_files": [
            (file_id, name, content)
            for file_id, (name, content) in enumerate(PACKED_FILES.items())
        ],
        "tag_tallies": [
            (
                n % 3,
                rng.choice(["ZZ", "ZZ", "BB", "WW", "zz", ""]),
                rng.choice(tally_tags),
                rng.randint(-4, 6),
            )
            for n in range(300)
        ],
        "country_boxes": BOXES,
        "box_fixes": BOX_CORRECTIONS,
    }


def _random_photo(rng: random.Random) -> dict:
    longitude, latitude = rng.choice(POINTS)
    tags = [*rng.choices(TAGS, k=rng.randrange(6)), f"t{rng.randrange(40)}"]
    uploaded_at = START_TIME + datetime.timedelta(
        days=rng.choice([0, 0, 5, 800]), minutes=30 * rng.randrange(8)
    )
    return {
        "photo_id": rng.randrange(-20, 300),
        "user_nsid": rng.choice(["bulk", "bulk", "bulk", "Bulk", "", *"abcde"]),
        "date_taken": rng.choice(
            [
                None,
                datetime.datetime(1, 1, 1),
                datetime.datetime(9999, 12, 31),
                uploaded_at,
            ]
        ),
        "date_uploaded": rng.choice(
            [
                None,
                uploaded_at,
                uploaded_at,
                uploaded_at + datetime.timedelta(microseconds=1),
            ]
        ),
        "title": rng.choice(CAPTIONS),
        "description": rng.choice(CAPTIONS),
        "user_tags": rng.choice(TAG_FIELDS) if rng.random() < 0.3 else ",".join(tags),
        "machine_tags": rng.choice(MACHINE_TAGS),
        "longitude": longitude,
        "latitude": latitude,
        "farm_id": rng.choice([None, 1, 2]),
        "marker": rng.choice([None, 0, 0, 1]),
    }


def _random_dump_line(rng: random.Random) -> str:
    fields = _random_photo(rng) | {
        "photo_id": rng.choice(
            [rng.randrange(200, 500), rng.randrange(200, 500), "+7", " 8", "9" * 20]
        ),
        "date_taken": rng.choice(
            [
                "2016-02-29 23:59:59",
                "2015-02-29 00:00:00",
                "0000-01-01 00:00:00",
                "2016",
            ]
        ),
        "date_uploaded": rng.choice(
            ["0", "9999999999", "10000000000", "-1", "1443277800"]
        ),
        "accuracy": rng.choice(["16", "-1", "2147483648", "1.0", ""]),
    }
    if rng.random() < 0.25:
        fields["longitude"] = rng.choice(COORDINATE_FIELDS)
    values = [*make_photo_line(**fields).split("\t"), "extra", "extra"]
    return "\t".join(values[: rng.choice([23, 23, 23, 23, 25, 12, 11])])


def _make_line_table(rng: random.Random, lines: list[str]) -> list[tuple]:
    """Spread the lines over three interleaved files, with non-contiguous line IDs that start below zero."""
    return [
        (n**3 - 1000, f"folder/{rng.choice('aabc')}.txt", line)
        for n, line in enumerate(lines)
    ]
