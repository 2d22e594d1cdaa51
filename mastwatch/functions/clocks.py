"""SQL expressions for sender timestamp parsing and UTC date arithmetic.

All expressions are independent of the session time zone and the system locale.
"""

from mastwatch.functions.numeric import floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The accepted subset of ISO 8601. Spark's cast is more lenient: it accepts "2025" or "18:00:00".
_DATE = r"\d\d\d\d-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_ZONE = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = rf"\A{_DATE}(?:[T ]{_TIME}(?:{_ZONE})?)?\z"


def is_timestamp(text: str) -> str:
    """Check that the string is a valid date, or a valid datetime with an optional UTC offset."""
    is_valid_date = f"coalesce({_sender_local_date(text)} >= DATE'0001-01-01', false)"
    return f"({text} RLIKE r'{_TIMESTAMP_PATTERN}' AND {is_valid_date})"


def parse_timestamp(text: str) -> str:
    """Parse a validated timestamp string. The zone defaults to UTC and the time to midnight."""
    return f"""try_cast(CASE
        WHEN endswith({text}, 'Z') THEN {text}
        WHEN octet_length({text}) = 10 THEN concat({text}, 'T00:00:00Z')
        WHEN substr({text}, -6, 1) IN ('+', '-') THEN {text}
        ELSE concat({text}, 'Z') END AS TIMESTAMP_LTZ)"""


def sender_local_hour(text: str) -> str:
    """Extract the hour in the sender's local time, without converting to UTC."""
    return (
        f"if(octet_length({text}) = 10, 0L, try_cast(substr({text}, 12, 2) AS BIGINT))"
    )


def sender_local_weekday(text: str) -> str:
    """Return the English weekday name in the sender's local time."""
    return f"get(array{WEEKDAYS}, weekday({_sender_local_date(text)}))"


def period_number(timestamp: str, seconds: int) -> str:
    """Return the number of whole periods of the given length from the epoch to the timestamp."""
    return floor_div(f"unix_micros({timestamp})", seconds * MICROS_PER_SECOND)


def period_start(timestamp: str, seconds: int) -> str:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return f"timestamp_seconds({period_number(timestamp, seconds)} * {seconds})"


def add_seconds(timestamp: str, seconds: int) -> str:
    """Add elapsed seconds to a timestamp, regardless of DST changes in the session time zone."""
    return f"timestamp_micros(unix_micros({timestamp}) + {seconds * MICROS_PER_SECOND})"


def timestamp_sort_key(timestamp: str, tiebreaker: str) -> str:
    """Pack a timestamp and a bigint tiebreaker into a single decimal sort key.

    Unlike a struct, a decimal is fixed-width, so ``max`` can use hash aggregation and avoid a sort.
    """
    return f"(cast(unix_micros({timestamp}) AS decimal(18)) * {2**64}BD + {tiebreaker})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_number(timestamp, DAY)}))"


def utc_hour(timestamp: str) -> str:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return f"pmod({period_number(timestamp, HOUR)}, 24)"


def start_of_week(date: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({date}, weekday({date}))"


def start_of_day(date: str) -> str:
    """Return the timestamp of midnight UTC on a date."""
    return f"timestamp_seconds(unix_date({date}) * {DAY}L)"


def _sender_local_date(text: str) -> str:
    """Extract the sender's local date. The cast ignores the time component."""
    return f"try_cast({text} AS DATE)"
