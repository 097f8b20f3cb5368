"""URL identities as native Column expressions.

Two identities are used throughout the library:

* the *fetch identity* (:func:`normalize_url`) decides whether two links name
  the same resource to download: scheme and authority are lower-cased and the
  fragment is dropped, everything else is kept as written;
* the *join identity* (:func:`url_key`) decides whether a crawled page and a
  search result are the same page: authority plus path, without trailing
  slashes, query, fragment or ``;params``, all lower-cased.

Both are written with ``regexp_extract`` instead of ``parse_url`` because
``parse_url`` rejects URLs with spaces and drops the port from the host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme ':' ['//' authority] path ['?' query] ['#' fragment], as in RFC 3986 appendix B.
_URL_PARTS = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(url: Column, idx: int) -> Column:
    return F.regexp_extract(url, _URL_PARTS, idx)


def url_scheme(url: Column | str) -> Column:
    return _part(_col(url), 1)


def url_authority(url: Column | str) -> Column:
    """Lower-cased authority (user info, host and port), '' when absent."""
    return F.lower(_part(_col(url), 3))


def url_path(url: Column | str) -> Column:
    """Path including any ``;params``, before ``?`` and ``#``."""
    return _part(_col(url), 4)


def url_path_no_params(url: Column | str) -> Column:
    """Path without the ``;params`` suffix of its last segment."""
    return F.regexp_replace(url_path(url), r";[^/]*$", "")


def normalize_url(url: Column | str) -> Column:
    """Fetch identity: lower-case scheme and authority, drop the fragment.

    Path, params and query keep their case; an empty ``?`` marker is dropped.
    """
    u = _col(url)
    scheme = _part(u, 1)
    has_auth = _part(u, 2) != ""
    query = _part(u, 6)
    return F.when(u.isNull(), F.lit(None)).otherwise(
        F.concat(
            F.when(scheme != "", F.concat(F.lower(scheme), F.lit(":"))).otherwise(F.lit("")),
            F.when(has_auth, F.concat(F.lit("//"), F.lower(_part(u, 3)))).otherwise(F.lit("")),
            _part(u, 4),
            F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        )
    )


def url_key(url: Column | str) -> Column:
    """Join identity: authority plus path, trailing slashes removed, lower-cased."""
    u = _col(url)
    path = F.regexp_replace(url_path_no_params(u), r"/+$", "")
    return F.when(u.isNull(), F.lit(None)).otherwise(F.lower(F.concat(_part(u, 3), path)))


def stable_id(value: Column | str) -> Column:
    """First 16 hex digits of the SHA-1 of the UTF-8 bytes."""
    return F.substring(F.sha1(_col(value)), 1, 16)


def query_id(query: Column | str) -> Column:
    """Query id: stable id of the lower-cased query."""
    return stable_id(F.lower(_col(query)))


# File extensions that a crawl never follows (images, archives, fonts, media, styles, scripts).
ASSET_EXTENSIONS = (
    ".pdf", ".zip", ".tar", ".gz", ".bz2", ".png", ".jpg", ".jpeg", ".gif", ".svg", ".ico",
    ".css", ".js", ".woff", ".woff2", ".ttf", ".eot", ".mp4", ".webm", ".mp3", ".wav",
)

_ASSET_PATTERN = r"(" + "|".join(e.replace(".", r"\.") for e in ASSET_EXTENSIONS) + r")$"


def in_crawl_scope(link: Column | str, domain: Column | str) -> Column:
    """Same site as ``domain`` (equal host or a subdomain) and not an asset file."""
    auth = url_authority(link)
    dom = F.lower(_col(domain))
    same_site = (auth == dom) | auth.endswith(F.concat(F.lit("."), dom))
    is_asset = F.lower(url_path_no_params(link)).rlike(_ASSET_PATTERN)
    return same_site & ~is_asset
