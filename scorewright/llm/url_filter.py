"""Allow or block pages using rules on the URL's host and path.

Each URL generates one candidate key per rule that could match it: an action, the host or a parent
domain, and a path prefix. A Bloom filter cascade built over the candidate keys of all pages gives
an exact membership test against the rules, so classifying the pages needs no join, shuffle or
Python worker.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
)

from scorewright.llm.bloom_cascade import BloomCascade
from scorewright.llm.expressions import let
from scorewright.llm.tables import materialize_and_free_shuffles

ACTIONS = ("allow", "block")
# Captures the host (group 1) and path (group 2) of a URL.
URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
RULES_PER_CASCADE = 4_000_000

RULE_MATCH_TYPE = "struct<length: int, host_length: int, action: string, rule: string>"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and its ``verdict`` based on each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path follows it, up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. A null path is treated as empty, and rules
    without a host are ignored. The longest match takes precedence, with ties going to the longer
    host, then to block. If no rule matches, ``rule`` is null and the verdict is ``default``. Rule
    sets larger than ``rules_per_cascade`` are applied in batches.

    All rows are preserved, including duplicates. Existing columns with these names are replaced.
    """
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2))
    pages = pages.withColumns(
        {
            "host": _ascii_lower(host),
            "path": path,
            "rule": lit(None).cast(RULE_MATCH_TYPE),
        }
    )
    rules = rules.filter("host != ''").select(
        "action",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    num_rules, num_invalid_actions, host_depths, path_lengths = rules.agg(
        count("*"),
        count("*") - count_if(col("action").isin(*ACTIONS)),
        collect_set(size(split("host", r"\."))),
        collect_set(length("path")),
    ).first()
    if num_invalid_actions or default not in ACTIONS:
        raise ValueError("An action is either allow or block.")

    candidates = _candidate_rules(sorted(host_depths), sorted(path_lengths))
    candidate_keys = pages.select(
        explode(transform(candidates, _rule_key)).alias("key")
    )
    rule_keys = rules.select(_rule_key(struct("*")).alias("key"))
    num_batches = math.ceil(num_rules / rules_per_cascade)
    for batch in range(num_batches):
        batch_keys = rule_keys.filter(pmod(F.hash("key"), lit(num_batches)) == batch)
        best_match = _best_matching_rule(
            candidates, BloomCascade(batch_keys, candidate_keys)
        )
        pages = (materialize_and_free_shuffles(pages) if batch else pages).withColumn(
            "rule", greatest("rule", best_match)
        )
    best_match = col("rule")
    verdict = coalesce(best_match["action"], lit(default))
    return pages.withColumns({"rule": best_match["rule"], "verdict": verdict})


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _rule_key(rule: Column) -> Column:
    return concat_ws(
        " ", rule["action"], length(rule["host"]), rule["host"], rule["path"]
    )


def _candidate_rules(host_depths: list[int], path_lengths: list[int]) -> Column:
    """List the rules that could match a page, given the host label counts and path lengths in use."""

    def distinct_substrings(sizes: list[int], extract) -> Column:
        return array_distinct(
            transform(array(*map(lit, sizes)).cast("array<int>"), extract)
        )

    def expand_actions(host: Column, path: Column) -> Column:
        fields = (host.alias("host"), path.alias("path"))
        return array(
            *(struct(lit(action).alias("action"), *fields) for action in ACTIONS)
        )

    def expand_paths(host: Column, prefixes: Column) -> Column:
        return flatten(transform(prefixes, lambda path: expand_actions(host, path)))

    host_suffixes = distinct_substrings(
        host_depths, lambda n: call_function("substring_index", "host", lit("."), -n)
    )
    path_prefixes = distinct_substrings(path_lengths, lambda n: left("path", n))
    return let(
        path_prefixes,
        lambda prefixes: flatten(
            transform(host_suffixes, lambda h: expand_paths(h, prefixes))
        ),
    )


def _best_matching_rule(candidates: Column, cascade: BloomCascade) -> Column:
    def to_match_struct(rule: Column) -> Column:
        name = concat(rule["host"], rule["path"])
        return struct(length(name), length(rule["host"]), rule["action"], name).cast(
            RULE_MATCH_TYPE
        )

    matches = F.filter(candidates, lambda rule: let(_rule_key(rule), cascade.holds))
    return array_max(transform(matches, to_match_struct))
