"""Column expressions that extract fields from access-log lines.

A well-formed line is `host ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "method endpoint protocol" status bytes`. Each field
is the first match of its own regex, so one malformed part does not prevent the other fields from being parsed.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    find_in_set,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    rlike,
    substring,
    substring_index,
)

OK = 200
NOT_FOUND = 404

PATTERN_NAMES = ("host", "timestamp", "request", "status", "content_size")
REQUEST_GROUPS = {"method": 2, "endpoint": 3, "protocol": 4}
NUMERIC_TYPES = {"status": "int", "content_size": "bigint", "response_time": "bigint"}

# Month abbreviations used in web server logs.
MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"


@dataclass(frozen=True)
class LogFormat:
    """Java regexes for a log format. Each captures its field in group 1; `request` also captures its three parts."""

    host: str
    timestamp: str
    request: str
    status: str
    content_size: str
    size_ends_line: bool = False


# Common Log Format. The host must contain an interior dot, the protocol is optional, and the size ends the line.
# Matching stays linear on long malformed lines: the host uses an atomic group, and the request is only tried at a
# token's first quote, since a match at any later quote implies a match at the first.
COMMON_LOG = LogFormat(
    host=r"^((?>\S+\.\S{2,}))\s",
    timestamp=r"\[(\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]",
    request=r'\A(?>[^"]*)(?>"\S*[^"]*)*?"(((?>\S+))\s(\S+)(?:\s+(\S*))?)"',
    status=r"\s(\d\d\d)\s",
    content_size=r"\s(\d+)\z",
    size_ends_line=True,
)

# Logs with dotless hosts or trailing referrer, user agent and timing fields. Status and size follow the request.
EXTENDED_LOG = LogFormat(
    host=r"^(\S+)\s",
    timestamp=r"\[(\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]",
    request=r'"(([^\s"]+) +([^\s"]+)(?: +([^\s"]+))?) *"',
    status=r'" (\d{3})(?: |\z)',
    content_size=r'" \d{3} (\d+)(?: |\z)',
)

LOG_FORMATS = {"common": COMMON_LOG, "extended": EXTENDED_LOG}

# Optional fields that some servers append after the size, in either format.
TRAILER_GROUPS = {"referrer": 1, "agent": 2, "response_time": 3}
_TRAILER = r'" \d{3} \S+ "([^"]*)" "([^"]*)"(?: (\d+))?\s*\z'


def _get_search_text(
    field_name: str, line: Column | str, log_format: LogFormat
) -> Column | str:
    """Limit the search for a trailing size to the last two tokens, which is much faster than scanning the full line."""
    return (
        substring_index(line, " ", -2)
        if field_name == "content_size" and log_format.size_ends_line
        else line
    )


def has_match(
    pattern_name: str, line: Column | str = "value", log_format: LogFormat = COMMON_LOG
) -> Column:
    """Check whether a line matches the named pattern, one of `PATTERN_NAMES`."""
    return rlike(
        _get_search_text(pattern_name, line, log_format),
        lit(getattr(log_format, pattern_name)),
    )


def log_field(
    field_name: str, line: Column | str = "value", log_format: LogFormat = COMMON_LOG
) -> Column:
    """Extract a field from a log line, returning null if it is missing, empty or overflows its type."""
    line = _get_search_text(field_name, line, log_format)
    if field_name in TRAILER_GROUPS:
        text = nullif(
            regexp_extract(line, _TRAILER, TRAILER_GROUPS[field_name]), lit("-")
        )
    else:
        pattern = (
            log_format.request
            if field_name in REQUEST_GROUPS
            else getattr(log_format, field_name)
        )
        text = regexp_extract(line, pattern, REQUEST_GROUPS.get(field_name, 1))
    text = nullif(text, lit(""))
    return (
        text.try_cast(NUMERIC_TYPES[field_name])
        if field_name in NUMERIC_TYPES
        else text
    )


def request_parts(
    line: Column | str = "value", log_format: LogFormat = COMMON_LOG
) -> Column:
    """Extract method, endpoint and optional protocol as an array, at about half the cost of three `log_field` calls."""
    return regexp_extract_all(
        regexp_extract(line, log_format.request, 1), lit(r"\S+"), 0
    )


def parse_timestamp_ntz(timestamp: Column | str) -> Column:
    """Parse `dd/Mon/yyyy:HH:mm:ss +zzzz`, ignoring the UTC offset. Return null for invalid timestamps.

    The result has no time zone, so it is unaffected by the session time zone and daylight saving.
    """
    year = nullif(substring(timestamp, 8, 4), lit("0000"))
    month = find_in_set(substring(timestamp, 4, 3), lit(MONTHS)).cast("string")
    day = substring(timestamp, 1, 2)
    time_of_day = substring(timestamp, 13, 8)
    dash = lit("-")
    return concat(year, dash, month, dash, day, lit(" "), time_of_day).try_cast(
        "timestamp_ntz"
    )


def is_not_found() -> Column:
    """Check whether `status` is 404."""
    return col("status") == NOT_FOUND


def is_not_ok() -> Column:
    """Check whether `status` is non-null and not 200; this includes 201 and redirects."""
    return col("status") != OK


def is_server_error() -> Column:
    """Check whether `status` is in the 5xx range."""
    return col("status").between(500, 599)


def is_valid_request() -> Column:
    """Check whether a parsed line has non-null `time`, `endpoint` and `status`."""
    return (
        col("time").isNotNull()
        & col("endpoint").isNotNull()
        & col("status").isNotNull()
    )
