"""Allow and block rules for URLs, matched through an inverted index on their rarest tokens.

A token is a run of ASCII letters and digits. Each rule is indexed by one token that every matching
URL must contain: the one that occurs in the fewest URLs. Joining on a URL's tokens then yields its
candidate rules, and regular expressions are evaluated only for those candidates.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.frames import saved, temp_column_name
from wattloom.operators.joins import join_lookup

VERDICTS = ("allow", "block")
MAX_BROADCAST_BYTES = 32 << 20

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A token next to a wildcard may be only a substring of the URL's token.
_WHOLE_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"
# Sentinel token added to every URL; used as the index key for rules with no token of their own.
_MATCH_ANY = ""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    A rule has a ``verdict``, a ``host`` and a ``path``. It matches URLs on that host or its
    subdomains by path prefix; ``*`` is a wildcard within the host or the path. The longest rule
    takes precedence, with ties going to block rules. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. Duplicate rows are preserved.
    A rule without a path matches all paths; one without a host or a valid verdict raises an error.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    parsed_pages = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    address = F.concat("host", "path")
    tokens = F.array_distinct(F.regexp_extract_all("address", F.lit(_TOKEN_PATTERN), 0))
    url_tokens = parsed_pages.select(address.alias("address")).select(
        "address", F.explode(F.array_append(tokens, _MATCH_ANY)).alias("token")
    )

    precedence = F.struct(F.length("rule").alias("length"), "verdict", "rule")
    join_key = temp_column_name()
    match_col = temp_column_name()
    best_matches = (
        url_tokens.join(
            _broadcast_if_small(saved(index_rules(rules, url_tokens))), "token"
        )
        .where(F.regexp_like("address", "pattern"))
        .groupBy(F.col("address").alias(join_key))
        .agg(F.max(precedence).alias(match_col))
    )
    keyed_pages = parsed_pages.select(
        address.alias(join_key), F.struct("*").alias("page")
    )
    joined = join_lookup(keyed_pages, best_matches, [join_key], "left").select(
        "page.*", match_col
    )
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    return joined.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its regex and its least frequent ``token`` in ``url_tokens``."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    literal_tokens = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path, F.lit("*")), F.lit(_WHOLE_TOKEN_PATTERN), 0
    )
    is_valid = F.col("verdict").isin(*VERDICTS) & host.isNotNull()
    validation_error = F.raise_error(
        f"a URL rule needs a host and one of the verdicts {VERDICTS}"
    )
    rule_tokens = rules.select(
        F.concat(host, path).alias("rule"),
        F.when(is_valid, F.col("verdict")).otherwise(validation_error).alias("verdict"),
        pattern.alias("pattern"),
        F.explode_outer(literal_tokens).alias("token"),
    ).fillna({"token": _MATCH_ANY})
    rule_token_counts = join_lookup(
        rule_tokens, url_tokens.groupBy("token").count(), ["token"], "left"
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    return rule_token_counts.groupBy("rule", "verdict", "pattern").agg(
        rarest_token.alias("token")
    )


def _broadcast_if_small(index: DataFrame) -> DataFrame:
    """Broadcast a small index. Larger ones use a shuffle join, where Spark splits skewed tokens."""
    row_overhead = 64
    (size_bytes,) = index.select(
        F.sum(F.octet_length(F.concat(*index.columns)) + row_overhead)
    ).first()
    return F.broadcast(index) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else index


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _wildcard_to_regex(text: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)
