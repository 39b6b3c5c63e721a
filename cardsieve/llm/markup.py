"""Column expressions that extract a web page's visible text, declared language and URL components."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

# Markup and boilerplate to strip: comments, scripts, styles, navigation, footers, tags and entities.
_NON_CONTENT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[^<>]*+>)|&#?\w{1,32};"
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)

# Common second-level labels under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL = "ac|co|com|edu|gob|gouv|gov|net|org"


def visible_text(html: Column) -> Column:
    return regexp_replace(html, _NON_CONTENT_PATTERN, " ")


def declared_language(html: Column) -> Column:
    """Extract the lowercase primary language code from the html element, else a content-language tag, else null."""
    codes = (
        get(regexp_extract_all(html, lit(pattern), 1), 0) for pattern in _DECLARATIONS
    )
    return lower(coalesce(*codes))


def extract_host(url: Column) -> Column:
    """Extract the lowercase host without user info, port or trailing dot, or an empty string if there is none."""
    return lower(
        regexp_extract(
            url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:.\s])", 1
        )
    )


def extract_domain(host: Column) -> Column:
    """Extract the registered domain: the last two labels, or three under a second-level suffix such as co.uk."""
    has_second_level = host.rlike(rf"\.({_SECOND_LEVEL})\.[a-z]{{2}}$")
    return when(has_second_level, substring_index(host, ".", -3)).otherwise(
        substring_index(host, ".", -2)
    )


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain, or an empty string for an IP address or a hostname without dots."""
    return regexp_extract(host, r"\.([a-z][a-z0-9-]*)$", 1)
