"""Split CSV text held in a column into records and fields.

Spark's CSV reader works on paths and cannot report errors per file when reading many files. These
expressions work on file contents, so each file can be validated in full before its rows are used.

Dialect: commas separate fields, LF or CRLF ends a record, and empty lines are skipped. A field
that starts with a quote may contain commas, line breaks and doubled quotes. All repetitions in the
patterns are possessive, so matching takes linear time and long fields cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n|\z)'
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_TEXT}'
_ANY_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+{_UNQUOTED_TEXT}'

RECORD_PATTERN = rf"{_LINE_WITHOUT_QUOTES}|(?!\r?\n|\z){_ANY_FIELD}(?:,{_ANY_FIELD})*+"
CLOSED_RECORD_PATTERN = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+(?:\r?\n|\z)"
CLOSED_TEXT_PATTERN = (
    rf"\A{_CLOSED_FIELD}(?:\r?\n{_LINE_WITHOUT_QUOTES}|(?:,|\r?\n){_CLOSED_FIELD})*+\z"
)
FIELD_AND_COMMA_PATTERN = rf"({_ANY_FIELD}),"
QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT})"(.*+)'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def split_records(text: Column) -> Column:
    """Split file contents into records, header first. An unclosed quote consumes the remainder."""
    without_bom = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2)))
    return regexp_extract_all(without_bom.otherwise(text), lit(RECORD_PATTERN), 0)


def extract_first_record(text: Column) -> Column:
    """Return the first record in ``text``, or an empty string if there is none."""
    return regexp_extract(text, RECORD_PATTERN, 0)


def has_open_quote(text: Column) -> Column:
    """Check whether ``text``, which may contain multiple records, ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(CLOSED_TEXT_PATTERN)


def ends_quoted_record(text: Column) -> Column:
    """Check whether ``text``, which starts inside a quoted field, completes the open record."""
    return concat(lit('"'), text).rlike(CLOSED_RECORD_PATTERN)


def extract_record_continuation(text: Column) -> Column:
    """Extract the rest of the open record from ``text``, which starts inside a quoted field."""
    return substr(extract_first_record(concat(lit('"'), text)), lit(2))


def count_fields(record: Column) -> Column:
    """Count the fields in a record, using a simple comma count if it has no quotes."""
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), size(_extract_raw_fields(record))).otherwise(
        comma_count + 1
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values, preserving whitespace."""
    unquoted = transform(_extract_raw_fields(record), _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(FIELD_AND_COMMA_PATTERN), 1)


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)
