"""URL filtering with a small set of host and path rules and a blocklist of any size. Runs entirely in the JVM."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
)

from logwright.functions.rows import pushdown_barrier
from logwright.llm.bloom import BITS_PER_KEY, MAX_FILTER_BYTES, KeyList

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that only identify the traffic source.
_TRACKING_PARAMETER = r"^(?i:utm_\w+|gclid|fbclid|msclkid|mc_cid|mc_eid|ref)(=|\z)"


class Rule(NamedTuple):
    """An allow or block rule for the prefix `path` on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as `example.net/en/`."""
        return self.host + self.path


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, group), lit(""))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`. Empty for null or without `://`."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`. Empty for null or without `://`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Removes the scheme, credentials, `www.`, default port, fragment, tracking parameters, and duplicate or trailing
    slashes. The remaining query parameters are sorted. Case is preserved in the path and parameters.
    """
    url = trim(url)
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), r"/\.?(?=/|\z)", "")
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def build_url_list(
    urls: DataFrame,
    bits_per_url: float = BITS_PER_KEY,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> KeyList:
    """Build a `KeyList` of canonical `url` values with a blocked Bloom filter. URLs without a host are ignored."""
    return KeyList(
        urls.select(pushdown_barrier(canonical_url("url").alias("url"))),
        bits_per_url,
        max_filter_bytes,
    )


def _find_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
    return matched_rule


def classify_urls(
    pages: DataFrame, blocklist: KeyList, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Classify each row by its `url`, adding or replacing `host, path, canonical_url, listed, rule, verdict`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, `rule` is null and the
    verdict is `block` for a blocklisted URL and `allow` otherwise. A null or empty URL, or one without `://`, has an
    empty host and path and is allowed. Duplicate rows are preserved.
    """
    url_parts = {
        "host": url_host("url"),
        "path": url_path("url"),
        "canonical_url": canonical_url("url"),
    }
    parsed = pages.drop(*url_parts).select(
        "*", pushdown_barrier(*(part.alias(name) for name, part in url_parts.items()))
    )
    rule = _find_matching_rule(rules, col("host"), col("path"))
    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    flagged = blocklist.mark(parsed, "canonical_url", "listed")
    return flagged.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], blocklist_verdict)}
    )
