r"""DuckDB reference SQL for cross-checking query results on a second engine.

Each query's SQL is in a ``.sql`` file named after the query, next to its code. It may use the tables
in a data directory, the CTEs in ``shared_inputs.sql``, and two macros that take a column name:
``trim_padding(x)`` and ``form_decode(x)``.
"""

import re
import unicodedata
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent
_SQL_FILES = {
    path.stem: path
    for folder in ("plans", "streaming")
    for path in (_PACKAGE_DIR / folder).rglob("*.sql")
}

# Matches one complete or truncated percent-encoded UTF-8 sequence; otherwise a single escape or literal text.
_UTF8_UNIT = (
    "(?is)%(?:C[2-9A-F]|D.)%[89AB]."
    "|(?:%E0%[AB].|%ED%[89].|%E[1-9ABCEF]%[89AB].)(?:%[89AB].)?"
    "|(?:%F0%[9AB].|%F[1-3]%[89AB].|%F4%8.)(?:%[89AB].){0,2}"
    "|%..|[^%]+"
)
# Maps non-ASCII hex digits to their ASCII equivalents: decimal digits below U+10000, and fullwidth A to F.
_NON_ASCII_DIGITS = {
    **{
        chr(code): str(unicodedata.decimal(chr(code)))
        for code in range(0x80, 0x10000)
        if chr(code).isdecimal()
    },
    **dict(zip("ＡＢＣＤＥＦａｂｃｄｅｆ", "ABCDEFabcdef", strict=True)),
}
# Normalizes percent escapes that contain a sign or a non-ASCII digit to two ASCII hex digits.
_NORMALIZE_ESCAPES_SQL = rf"""CASE WHEN regexp_matches(@, '%.?[^0-9A-Fa-f]') THEN array_to_string(list_transform(
    string_split(@, '%'), lambda chunk, place: if(place = 1, chunk, regexp_replace(
        translate(chunk[:2], '{"".join(_NON_ASCII_DIGITS)}', '{"".join(_NON_ASCII_DIGITS.values())}'),
        '^(?:\+(.)|-(0))', '0\1\2') || chunk[3:])), '%') ELSE @ END"""
_SQL_MACROS = {
    "trim_padding": r"regexp_replace(@, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')",
    "form_decode": f"""[CASE WHEN regexp_full_match(plain, '(?s)([^%]|%[0-9A-Fa-f]{{2}})*') THEN array_to_string(
        [coalesce(try(url_decode(unit)), chr(65533))
         FOR unit IN regexp_extract_all(replace(plain, '+', ' '), '{_UTF8_UNIT}')], '') END
        FOR plain IN [{_NORMALIZE_ESCAPES_SQL}]][1]""",
}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(_SQL_FILES.keys() - {"shared_inputs"})


def load_sql(query_name: str) -> str:
    """Load a query's SQL file and render it as an executable statement."""
    return render_sql(_SQL_FILES[query_name].read_text(encoding="utf-8"))


def render_sql(query_sql: str) -> str:
    """Prepend the shared CTEs to a statement and expand its macros."""
    shared_ctes = _SQL_FILES["shared_inputs"].read_text(encoding="utf-8")
    statement = f"{shared_ctes}SELECT * FROM (\n{query_sql})"
    macro_pattern = rf"({'|'.join(_SQL_MACROS)})\((\w+)\)"
    return re.sub(
        macro_pattern,
        lambda match: _SQL_MACROS[match[1]].replace("@", match[2]),
        statement,
    )
