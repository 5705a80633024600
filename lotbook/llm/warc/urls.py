"""SURT-style URL index keys, which sort all pages of a site and its subdomains together."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_URL = "about:blank"

# Capture groups: host without "www.", port, path, query.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?(\[[^\]/]*\]|[^/?#:]*)"
    r"(:[0-9]+)?/?([^?#]*)\??([^#]*)"
)
_DEFAULT_PORTS = (":80", ":443")


def target_uri(url: Column | str) -> Column:
    """Sanitize a URL for use in a header by escaping spaces and removing control characters."""
    escaped = F.replace(
        F.trim(F.regexp_replace(url, r"\p{Cntrl}", "")), F.lit(" "), F.lit("%20")
    )
    return F.coalesce(F.nullif(escaped, F.lit("")), F.lit(UNKNOWN_URL))


def _extract_url_part(uri: Column | str, group: int) -> Column:
    return F.regexp_extract(F.lower(uri), _URL_PATTERN, group)


def host_key(uri: Column | str) -> Column:
    """Return the host's labels in reverse order, e.g. ``com,example,shop``."""
    return F.array_join(F.reverse(F.split(_extract_url_part(uri, 1), r"\.")), ",")


def url_key(uri: Column | str) -> Column:
    """The key of a ``target_uri``, as in ``com,example)/a?x=1&y=2``.

    Case, scheme, user, "www.", default ports, the fragment and the order of parameters don't count.
    """
    port = F.when(
        ~_extract_url_part(uri, 2).isin(*_DEFAULT_PORTS), _extract_url_part(uri, 2)
    )
    parameters = F.array_join(
        F.sort_array(F.split(_extract_url_part(uri, 4), "&")), "&"
    )
    query = F.concat(F.lit("?"), F.nullif(parameters, F.lit("")))
    return F.concat_ws(
        "", host_key(uri), port, F.lit(")/"), _extract_url_part(uri, 3), query
    )
