"""SQL fragments for the DuckDB reference queries that tests compare Spark results against.

These deliberately share nothing with the Spark implementation, including its regex patterns.
"""

# DuckDB's `\s` does not match the vertical tab.
_WHITESPACE = r"[ \t\n\x0B\f\r]"
_NON_WHITESPACE = r"[^ \t\n\x0B\f\r]"

PATTERNS = {
    "host": rf"^({_NON_WHITESPACE}+\.{_NON_WHITESPACE}{{2,}}){_WHITESPACE}",
    "timestamp": r"\[(\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]",
    "request": f'"({_NON_WHITESPACE}+){_WHITESPACE}({_NON_WHITESPACE}+){_WHITESPACE}*({_NON_WHITESPACE}*)"',
    "status": rf"{_WHITESPACE}(\d{{3}}){_WHITESPACE}",
    "content_size": rf"{_WHITESPACE}(\d+)$",
}


def parsed(relation: str, patterns: dict[str, str] = PATTERNS) -> str:
    """Build a subquery that adds the parsed fields and `time` to the raw log lines in `relation`."""
    return f"""(
        SELECT *, CASE
            WHEN regexp_full_match("timestamp", '../[A-Z][a-z][a-z]/....:([01].|2[0-3]):[0-5].:[0-5].*')
                AND "timestamp"[8:11] <> '0000'
            THEN try_strptime("timestamp"[1:20], '%d/%b/%Y:%H:%M:%S') END AS "time"
        FROM (
            SELECT *,
                nullif(regexp_extract(value, '{patterns["host"]}', 1), '') AS host,
                nullif(regexp_extract(value, '{patterns["timestamp"]}', 1), '') AS "timestamp",
                nullif(regexp_extract(value, '{patterns["request"]}', 1), '') AS method,
                nullif(regexp_extract(value, '{patterns["request"]}', 2), '') AS endpoint,
                nullif(regexp_extract(value, '{patterns["request"]}', 3), '') AS protocol,
                try_cast(regexp_extract(value, '{patterns["status"]}', 1) AS INT) AS status,
                try_cast(regexp_extract(value, '{patterns["content_size"]}', 1) AS BIGINT) AS content_size
            FROM {relation}))"""


def words(relation: str, column: str = "value") -> str:
    """Build a subquery that tokenizes `column` into one row per word, dropping stop words and keeping other columns."""
    return rf"""(
        SELECT * FROM (
            SELECT *, regexp_replace(token, '[^a-z0-9]', '', 'g') AS word
            FROM (SELECT * EXCLUDE ({column}), unnest(regexp_split_to_array(lower({column}), '[ \r\n]')) AS token
                  FROM {relation}))
        WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words))"""


def top_n(relation: str, column: str, n: int, condition: str = "true") -> str:
    """Build a query for the `n` most frequent non-null values of `column`, with `count` and `rank`."""
    return f"""
        SELECT {column}, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS rank
        FROM {relation} WHERE {column} IS NOT NULL AND {condition} GROUP BY {column} QUALIFY rank <= {n}"""


def pair_counts(requests: str) -> str:
    """Build a query that counts requests per weekday and endpoint."""
    return f"""
        SELECT dayname("time") AS weekday, endpoint, count(*) AS count
        FROM {requests} WHERE "time" IS NOT NULL AND endpoint IS NOT NULL GROUP BY 1, 2"""


def fewest_not_found_years(requests: str) -> str:
    """Build a query for the 10 years with the fewest 404 responses."""
    return f"""
        SELECT *, row_number() OVER (ORDER BY count, year)::INT AS rank
        FROM (SELECT year("time")::INT AS year, count(*) AS count
              FROM {requests} WHERE status = 404 AND "time" IS NOT NULL GROUP BY 1)
        QUALIFY rank <= 10"""


def summary(requests: str, max_pairs: int = 10) -> str:
    """Build a query that unions the endpoint/weekday report and the yearly 404 report."""
    return f"""
        SELECT 'endpoint_weekday' AS report, row_number() OVER (ORDER BY count DESC, endpoint, weekday)::INT AS rank,
            weekday, endpoint, NULL::INT AS year, count
        FROM ({pair_counts(requests)}) QUALIFY rank <= {max_pairs}
        UNION ALL
        SELECT 'not_found_years', rank, NULL, NULL, year, count FROM ({fewest_not_found_years(requests)})"""


def sessionized_requests(requests: str) -> str:
    """Build a subquery that adds a per-host session number, `visit`, to requests with a non-null host and time."""
    return f"""(
        SELECT *, sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY host ORDER BY "time") AS visit
        FROM (SELECT *, epoch("time") - lag(epoch("time")) OVER (PARTITION BY host ORDER BY "time") AS pause
              FROM {requests} WHERE host IS NOT NULL AND "time" IS NOT NULL))"""


ACCESS_REQUESTS = parsed("access_log")
SERVER_REQUESTS = parsed("server_log")
MESSAGES = parsed("(SELECT * REPLACE (decode(value) AS value) FROM log_messages)")
STREAMED_REQUESTS = (
    f"(SELECT * FROM {MESSAGES} WHERE value IS DISTINCT FROM 'end_of_file')"
)
CORPUS_WORDS = words("corpus_lines")
