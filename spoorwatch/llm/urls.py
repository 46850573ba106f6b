"""URL parsing column expressions that tolerate malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_REGEX = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)(:\d*)?)?"
    r"([^?#]*)\??([^#]*)"
)
_HOST, _PORT, _PATH, _QUERY = range(1, 5)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host, or an empty string if the URL has none."""
    return _extract_url_part(url, _HOST)


def url_key(url: Column | str) -> Column:
    """Build a SURT-style key such as `org,example,blog)/a?b=1`, so a site's URLs sort together.

    The key reverses the host and ignores case, scheme, user info, `www.`, default ports, fragment
    and query parameter order. It contains no whitespace. A null URL is treated as empty.
    """
    labels = F.split(F.regexp_replace(extract_host(url), r"^www\d*\.|\.$", ""), r"\.")
    query = F.array_join(
        F.sort_array(F.split(_extract_url_part(url, _QUERY), "&")), "&"
    )
    key = F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(_extract_url_part(url, _PORT), "^:(80|443)?$", ""),
        F.lit(")"),
        F.regexp_replace(_extract_url_part(url, _PATH), "^/?", "/"),
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""),
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), _URL_REGEX, group)
