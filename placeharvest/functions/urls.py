"""Validate, canonicalize and resolve URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeharvest.functions.text import ascii_lower, strip

# Missing-value placeholders written by spreadsheets and DataFrame libraries.
MISSING_VALUES = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Captures an http(s) URL's origin, its host, and the remainder up to the fragment.
_WEB_URL = r"\A((?i:https?)://([A-Za-z0-9.-]++)(?::[0-9]++)?)(?=[/?#]|\z)/?([^#]*+)"
_DEFAULT_PORT = r"\A(?:(http://[^:]++):80|(https://[^:]++):443)\z"
# Scheme, authority, path and query of any URI (RFC 3986, appendix B), each with its delimiter.
_URI = r"\A([A-Za-z][A-Za-z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?"
_OTHER_SCHEME = r"\A(?!https?:)[A-Za-z][A-Za-z0-9+.-]*+:"
_PLAIN_ORIGIN = r"\Ahttps?://[^/?#\[\]]*+(?![\[\]])"
_INVALID_AUTHORITY_BRACKET = r"\A//(?!(?:[^\[\]]*@)?\[[^\[\]]+\](?::[0-9]*)?\z).*[\[\]]"


def is_valid_link(link: Column) -> Column:
    """Check that a link is not null, blank or a missing-value placeholder."""
    return link.isNotNull() & ~link.isin(*MISSING_VALUES) & (strip(link) != "")


def url_host(link: Column | str) -> Column:
    """Return the lowercase host, or null if the link is not an http(s) URL."""
    return F.nullif(ascii_lower(F.regexp_extract(strip(link), _WEB_URL, 2)), F.lit(""))


def canonicalize_url(link: Column | str) -> Column:
    """Trim a URL, lowercase its origin and drop any default port or fragment. Null if invalid."""
    origin, path_and_query = (
        F.regexp_extract(strip(link), _WEB_URL, group) for group in (1, 3)
    )
    canonical_origin = F.regexp_replace(ascii_lower(origin), _DEFAULT_PORT, "$1$2")
    return F.concat(F.nullif(canonical_origin, F.lit("")), F.lit("/"), path_and_query)


def has_other_scheme(uri: Column) -> Column:
    """Check whether a URI reference has an explicit scheme other than http(s)."""
    return uri.rlike(_OTHER_SCHEME)


def is_resolved_url(uri: Column) -> Column:
    """Return true only for http(s) URLs where ``resolve_uri`` would just drop the fragment."""
    return uri.rlike(_PLAIN_ORIGIN) & ~uri.contains("/.")


def parse_uri(uri: Column | str) -> Column:
    """Parse a URI into a struct of scheme, authority, path and query. Missing parts are empty."""
    groups = enumerate(("scheme", "authority", "path", "query"), 1)
    return F.struct(
        *(F.regexp_extract(uri, _URI, group).alias(name) for group, name in groups)
    )


def resolve_uri(base: Column, relative: Column) -> Column:
    """Resolve one ``parse_uri`` struct against another (RFC 3986, 5.2), omitting the fragment.

    Returns null if the authority has brackets that do not delimit an IP literal.
    """
    has_origin = (relative["scheme"] != "") | (relative["authority"] != "")
    same_document = ~has_origin & (relative["path"] == "")
    base_dir = F.when((base["authority"] != "") & (base["path"] == ""), "/").otherwise(
        F.regexp_extract(base["path"], r"(?s)\A.*/", 0)
    )
    is_absolute = has_origin | relative["path"].startswith("/")
    merged_path = F.concat(
        F.when(is_absolute, "").otherwise(base_dir), relative["path"]
    )
    inherits_query = same_document & (relative["query"] == "")
    parts = [
        F.when(relative["scheme"] != "", relative["scheme"]).otherwise(base["scheme"]),
        F.when(has_origin, relative["authority"]).otherwise(base["authority"]),
        F.when(same_document, base["path"]).otherwise(
            _remove_dot_segments(merged_path)
        ),
        F.when(inherits_query, base["query"]).otherwise(relative["query"]),
    ]
    return F.when(
        ~relative["authority"].rlike(_INVALID_AUTHORITY_BRACKET), F.concat(*parts)
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), apply_segment
    )
    return F.when(path.contains("/."), F.array_join(resolved_segments, "/")).otherwise(
        path
    )
