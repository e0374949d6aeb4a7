"""DuckDB SQL fragments shared by several queries."""

from __future__ import annotations

ACCESS_COLUMNS = """stop_time, start_time, client_ip, access_unit, hostname,
    input_bytes, output_bytes, called_st_id, session_id, load_day"""

LATEST_SUBSCRIBERS = """(
    SELECT user_id, full_name, birth_date FROM subscribers
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_no DESC) = 1
)"""

TAG_LIST = (
    "list_distinct([lower(translate(t, '<>', '')) FOR t IN string_split(tags, '><')])"
)

# Access lines parsed into a 1-indexed list of unquoted `fields`, which is null if the quoting is malformed.
_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
CSV_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD}(?:,{_CSV_FIELD})*') THEN [
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line_text, ',({_CSV_FIELD})', 1)
    ] END AS fields
    FROM access_lines
)"""

# Well-formed <row> lines from the forum exports, with attribute names in `names` and unescaped values in `texts`.
_XML_ESCAPE = "&(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);"
FORBIDDEN_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"
_XML_VALUE = "|".join(
    f"{quote}(?:[^{quote}<&{FORBIDDEN_XML_CHARS}]|{_XML_ESCAPE})*{quote}"
    for quote in ('"', "''")
)
_XML_ATTRIBUTE = rf"[ \t]+([\pL_:][\pL\d_:.-]*)[ \t]*=[ \t]*({_XML_VALUE})"
XML_ROWS = rf"""(
    SELECT file_id, line_no, regexp_extract_all(line_text, '{_XML_ATTRIBUTE}', 1) AS names, [
        coalesce(array_to_string([
            CASE WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::INT)
                 WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT)
                 WHEN piece = '&amp;' THEN '&' WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>'
                 WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN ''''
                 ELSE replace(piece, chr(9), ' ') END
            FOR piece IN regexp_extract_all(quoted[2:-2], '&[^;]+;|[^&]+')
        ], ''), '')
        FOR quoted IN regexp_extract_all(line_text, '{_XML_ATTRIBUTE}', 2)
    ] AS texts
    FROM forum_lines
    WHERE regexp_full_match(line_text, '[[:space:]]*<row(?:{_XML_ATTRIBUTE})*[ \t]*/>[[:space:]]*')
      AND len(list_distinct(names)) = len(names)
)"""


def xml_attribute(name: str) -> str:
    """Return SQL that extracts an attribute value from a row of ``XML_ROWS``."""
    return f"texts[list_position(names, '{name}')]"


def accounting_attribute(name: str) -> str:
    """Return SQL that extracts the last value assigned to an attribute in an accounting ``record_text``."""
    matches = (
        rf"regexp_extract_all(record_text, '(?m)^[ \t\v\f]*{name}[ \t\v\f]*=(.*)$', 1)"
    )
    return f"nullif(nullif(regexp_replace({matches}[-1], '[[:space:]]', '', 'g'), ''), 'NA')"


def parse_integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that casts optionally signed digits to an integer, yielding null on other input or on overflow."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def parse_access_time(expr: str) -> str:
    """Return SQL that parses a ``yyyyMMddHHmmss`` timestamp, yielding null if it is invalid."""
    return _parse_timestamp(expr, r"\d{14}", "%Y%m%d%H%M%S")


def parse_forum_time(expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-ddTHH:mm:ss.SSS`` timestamp, yielding null if it is invalid."""
    return _parse_timestamp(
        expr, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}", "%Y-%m-%dT%H:%M:%S.%g"
    )


def _parse_timestamp(expr: str, pattern: str, time_format: str) -> str:
    parsed = f"try_strptime({expr}, '{time_format}')"
    is_exact_match = f"regexp_full_match({expr}, '{pattern}') AND strftime({parsed}, '{time_format}') = {expr}"
    return f"CASE WHEN {is_exact_match} AND {expr} NOT LIKE '0000%' THEN {parsed} END"


def parse_access_fields(fields: str) -> str:
    """Return SQL that projects a list of fields into the ten access columns. Timestamps remain strings."""
    columns = [name.strip() for name in ACCESS_COLUMNS.split(",")]
    int_cols = ("input_bytes", "output_bytes", "called_st_id")
    exprs = {
        name: f"nullif({fields}[{position}], '')"
        for position, name in enumerate(columns, 1)
    }
    return ", ".join(
        f"{parse_integer(expr) if name in int_cols else expr} AS {name}"
        for name, expr in exprs.items()
    )


# Non-empty access lines with their typed fields and `reject_reason`.
TYPED_ACCESS_LINES = f"""(
    WITH judged AS (
        SELECT file_id, line_text, CASE WHEN len(fields) <= 10 THEN fields END AS accepted,
            CASE WHEN fields IS NULL THEN 'broken_quoting' WHEN len(fields) > 10 THEN 'too_many_fields' END
                AS reject_reason
        FROM {CSV_LINES} WHERE line_text <> ''
    )
    SELECT * REPLACE ({parse_access_time("stop_time")} AS stop_time, {parse_access_time("start_time")} AS start_time)
    FROM (SELECT file_id, line_text, {parse_access_fields("accepted")}, reject_reason FROM judged)
)"""
