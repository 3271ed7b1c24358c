"""Filter URLs against host and path allowlists and blocklists, using only built-in DataFrame functions.

Each URL is expanded into the expressions a rule could match: a host suffix followed by a path prefix.
Their SHA-256 digests are prefiltered by joining on the first few bytes of the rule digests, which are
small enough to broadcast even when the full rules are not. Only the remaining candidates are joined
on the full digest, and the longest matching rule takes precedence.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.sql import exprs
from daybook.llm.frames import (
    MAX_BROADCAST_ROWS,
    join_salted,
    look_up,
    salt_bitmask,
    stage,
    unwrap_rows,
)

RULE_DDL = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_RULE_BYTES = 32 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULE_OVERHEAD_BYTES = 96


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` in ``pages`` (``page_id``, ``url``).

    The host extends from the first ``://`` to ``/``, ``?``, ``#`` or the end, so it includes any port, and its
    ASCII letters are lowercased. The path continues to ``?``, ``#`` or the end. Both are empty if the URL is null
    or has no ``://``. A row of ``rules`` (``RULE_DDL``) matches its host and all subdomains when its path is a
    prefix of the URL's path. Precedence goes to the longest rule, then the longer host, then block over allow.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    An empty rule host matches every host, and an empty or null rule path matches every path. A rule with a null
    host, an unknown verdict, a slash in its host or a path without a leading slash raises ``ValueError``.
    All pages and other columns are preserved, including null ids and duplicates; empty input returns no rows.
    URLs are only expanded at lengths that occur in the rules, so very long URLs produce no extra expressions.
    """
    if default not in (ALLOW, BLOCK) or prefix_bytes < 1:
        raise ValueError(
            f"default must be {ALLOW!r} or {BLOCK!r}, and prefix_bytes at least 1"
        )
    prefix = F.substring("digest", 1, prefix_bytes).alias("prefix")
    unique_rules = stage(_deduplicate_rules(rules), "url-rules")
    stats = unique_rules.agg(
        *exprs(
            "count(*) AS n_rules",
            f"coalesce(sum(octet_length(precedence.rule) + {_RULE_OVERHEAD_BYTES}), 0) AS n_bytes",
            "collect_set(n_labels) AS label_counts",
            "collect_set(path_length) FILTER (WHERE ends_in_slash) AS folder_lengths",
            "collect_set(path_length) FILTER (WHERE NOT ends_in_slash) AS other_lengths",
            "max(fault) AS fault",
        )
    ).first()
    if stats.fault:
        raise ValueError(f"malformed URL rule (verdict, host, path): {stats.fault}")

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed = pages.select(
        F.struct("*").alias("row"), "page_id", host.alias("host"), path.alias("path")
    )
    # Truncate URLs to the part any rule can match, so pages of a large site share a join key that is evaluated once.
    path_prefix = F.left(
        "path", F.lit(max(stats.folder_lengths + stats.other_lengths, default=0))
    )
    host_suffix = F.substring_index("host", ".", -max(stats.label_counts, default=0))
    keyed_pages = parsed.withColumn("place", F.concat(host_suffix, path_prefix))
    url_keys = keyed_pages.groupBy("place").agg(salt_bitmask("page_id"))

    expanded = _expand_url_expressions(
        url_keys, stats.label_counts, stats.folder_lengths, stats.other_lengths
    ).select("*", prefix)
    candidates = _broadcast_or_salted_join(
        expanded,
        unique_rules.select(prefix).distinct(),
        "prefix",
        stats.n_rules <= MAX_BROADCAST_ROWS,
    )
    matches = _broadcast_or_salted_join(
        candidates,
        unique_rules.select("digest", "precedence"),
        "digest",
        stats.n_bytes <= MAX_BROADCAST_RULE_BYTES,
    )
    best_matches = matches.groupBy("place", "salt_bits").agg(
        F.max("precedence").alias("winner")
    )
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("winner.rule"),
        "verdict": F.coalesce("winner.verdict", F.lit(default)),
    }
    return unwrap_rows(
        join_salted(keyed_pages, best_matches, "place", "page_id", "left"),
        "row",
        new_columns,
    )


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows of ``pages`` that ``apply_url_rules`` allows, with only their original columns."""
    with_verdicts = apply_url_rules(
        pages.select(F.struct("*").alias("page"), "page_id", "url"), rules, default
    )
    return unwrap_rows(with_verdicts.filter(F.col("verdict") == ALLOW), "page", {})


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, and derive their digest, host and path metadata, and ``precedence``.

    ``fault`` holds the offending rule as a string if validation fails, and is null otherwise.
    """
    normalised = rules.select(
        "verdict",
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    is_valid = f"verdict IN ('{ALLOW}', '{BLOCK}') AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    error_expr = (
        f"max(if({is_valid}, NULL, string(struct(verdict, host, path)))) AS fault"
    )
    return (
        normalised.groupBy("host", "path")
        .agg(
            *exprs(
                f"if(bool_or(verdict = '{BLOCK}'), '{BLOCK}', '{ALLOW}') AS verdict",
                error_expr,
            )
        )
        .selectExpr(
            f"{_sha256_sql('host || path')} AS digest",
            "if(host = '', 0, size(split(host, '[.]'))) AS n_labels",
            "length(path) AS path_length",
            "endswith(path, '/') AS ends_in_slash",
            """struct(length(host || path) AS length, length(host) AS host_length, host || path AS rule, verdict)
               AS precedence""",
            "fault",
        )
    )


def _expand_url_expressions(
    places: DataFrame,
    label_counts: Sequence[int],
    folder_lengths: Sequence[int],
    other_lengths: Sequence[int],
) -> DataFrame:
    """Explode each URL key (``place``) into one ``digest`` per host suffix and path prefix that could match a rule."""
    label_counts_sql, folder_lengths_sql, other_lengths_sql = (
        f"cast(array({', '.join(map(str, sorted(values)))}) AS array<int>)"
        for values in (label_counts, folder_lengths, other_lengths)
    )
    host = "substring_index(place, '/', 1)"
    prefix_lengths = f"""array_union(filter({folder_lengths_sql}, cut -> substr(path, cut, 1) = '/'),
                           filter({other_lengths_sql}, cut -> cut <= length(path)))"""
    suffixes = f"array_distinct(transform({label_counts_sql}, n_labels -> substring_index(host, '.', -n_labels)))"
    digests = f"transform(cuts, cut -> {_sha256_sql('suffix || left(path, cut)')})"
    return (
        places.selectExpr(
            "*", f"{host} AS host", f"substr(place, length({host}) + 1) AS path"
        )
        .selectExpr("*", f"{prefix_lengths} AS cuts")
        .selectExpr("*", f"explode({suffixes}) AS suffix")
        .selectExpr(*places.columns, f"explode({digests}) AS digest")
    )


def _broadcast_or_salted_join(
    expressions: DataFrame, table: DataFrame, key: str, can_broadcast: bool
) -> DataFrame:
    """Broadcast ``table`` if possible; otherwise salt the join, as common expressions such as ``com/`` cause skew."""
    return (
        expressions.join(F.broadcast(table), key)
        if can_broadcast
        else look_up(expressions, table, key, "place")
    )


def _sha256_sql(expression: str) -> str:
    return f"unhex(sha2({expression}, 256))"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
