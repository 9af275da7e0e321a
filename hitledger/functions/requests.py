"""Column expressions for HTTP requests: path, query string, status class and user agent."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions of static assets: stylesheets, scripts, images and fonts.
_ASSET_EXTENSIONS = (
    "css",
    "js",
    "map",
    "gif",
    "ico",
    "jpeg",
    "jpg",
    "png",
    "svg",
    "webp",
    "ttf",
    "woff",
    "woff2",
)


def request_target(request: Column) -> Column:
    """Return the target from `METHOD target PROTOCOL`, or null unless there are exactly three non-empty parts."""
    parts = F.split(request, " ", 4)
    return F.when((F.size(parts) == 3) & ~F.array_contains(parts, ""), F.get(parts, 1))


def request_path(request: Column) -> Column:
    """Return the target before its first `?` without URL decoding, or null for a malformed request."""
    return F.substring_index(request_target(request), "?", 1)


def is_asset(path: Column) -> Column:
    """Return whether a path refers to a static asset, which pages embed and which has no links of its own."""
    return path.rlike(rf"(?i)\.({'|'.join(_ASSET_EXTENSIONS)})\z")


def text_after(text: Column, separator: str) -> Column:
    """Return the substring after the first `separator`, or an empty string if it is not found."""
    return F.substr(
        text, F.length(F.substring_index(text, separator, 1)) + len(separator) + 1
    )


def query_params(request: Column) -> Column:
    """Return the non-empty `name=value` items of a request's query string, without URL decoding."""
    return F.array_remove(F.split(text_after(request_target(request), "?"), "&"), "")


def is_ok(status: Column) -> Column:
    """Return whether the status is informational, a success or a redirect (1xx-3xx)."""
    return status.between(100, 399)


def is_client_error(status: Column) -> Column:
    """Return whether the status is a client error (4xx)."""
    return status.between(400, 499)


def is_server_error(status: Column) -> Column:
    """Return whether the status is a server error (5xx)."""
    return status.between(500, 599)


def agent_family(user_agent: Column) -> Column:
    """Return the user agent's leading product name with ASCII letters lowercased, or `unknown`."""
    product = F.substring_index(F.substring_index(F.ltrim(user_agent), " ", 1), "/", 1)
    family = F.translate(product, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(~product.isin("", "-"), family).otherwise("unknown")
