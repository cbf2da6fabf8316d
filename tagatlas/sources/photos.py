"""Raw photo dumps: one record per line, tab-separated, without header or quoting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, size, split, struct, when

from tagatlas.functions import fields
from tagatlas.sources.tables import PHOTO_FIELDS

FIELD_POSITIONS = {name: position for position, name in enumerate(PHOTO_FIELDS)}
# A valid record must include every field up to and including latitude.
MIN_FIELDS = FIELD_POSITIONS["latitude"] + 1
GEOTAG_FIELDS = ("user_tags", "longitude", "latitude")

_PARSER_BY_TYPE = {
    "string": fields.as_text,
    "int": fields.as_int,
    "bigint": fields.as_bigint,
    "double": fields.as_double,
}
_PARSER_BY_NAME = {
    "date_taken": fields.as_clock_time,
    "date_uploaded": fields.as_epoch_time,
}


def split_fields(lines: DataFrame, columns: Sequence[str] = GEOTAG_FIELDS) -> DataFrame:
    """Add the ``fields`` array, splitting each line only as far as the requested columns require."""
    n_fields = max(MIN_FIELDS, *(FIELD_POSITIONS[name] + 1 for name in columns))
    return lines.withColumn("fields", split("line", "\t", n_fields + 1))


def has_min_fields() -> Column:
    """Return whether a split line has enough fields to be a valid record."""
    return size("fields") >= MIN_FIELDS


def raw_field(name: str) -> Column:
    """Return the unparsed value of a field, or null if the line is too short to contain it."""
    return get("fields", FIELD_POSITIONS[name])


def typed_field(name: str) -> Column:
    """Parse a field to its schema type, returning null if it is missing, empty or invalid."""
    parser = _PARSER_BY_NAME.get(name) or _PARSER_BY_TYPE[PHOTO_FIELDS[name]]
    return parser(raw_field(name)).alias(name)


def read_photos(
    lines: DataFrame, columns: Sequence[str] = tuple(PHOTO_FIELDS)
) -> DataFrame:
    """Parse ``line`` into the requested typed columns, dropping lines with too few fields.

    Text stays URL-encoded. The record is emitted through a generator to block predicate pushdown;
    each filter pushed into a projection would split and parse the line again.
    """
    record = struct(*(typed_field(name) for name in columns))
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return split_fields(lines, columns).select(
        *passthrough_cols, inline(when(has_min_fields(), array(record)))
    )


def find_short_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`read_photos` drops for having too few fields."""
    return split_fields(lines).filter(~has_min_fields()).drop("fields")


def valid_coordinates(photos: DataFrame) -> DataFrame:
    """Keep records with non-null longitude and latitude. Ranges are not checked."""
    return photos.filter(col("longitude").isNotNull() & col("latitude").isNotNull())
