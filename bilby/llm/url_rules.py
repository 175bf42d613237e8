"""URL filter rules, found by their rarest literal token.

Each rule is a regular expression with literal tokens that every matching URL has. It is
indexed under the token that the fewest URLs have. A URL's tokens fetch its few candidate
rules, and only those run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[./]"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched from the start of host and path; of several matches the highest ``rank`` wins."""
    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def tokens_of(address: str) -> set[str]:
    return set(re.split(SEPARATORS, address)) - {""}


def site_rule(verdict: str, prefix: str) -> Rule:
    """A rule for a host with its subdomains and all paths that start alike, such as ``example.com/en/``.

    Longer rules outrank shorter ones and all page rules.
    """
    whole = prefix[:prefix.rindex("/") + 1]  # a last, open path part may go on in the URL
    return Rule(prefix, verdict, rf"(?:[^/]*\.)?{re.escape(prefix)}", tuple(sorted(tokens_of(whole))), len(prefix))


def page_rule(verdict: str, part: str) -> Rule:
    """A rule for paths with a part of this name, with or without a file ending."""
    return Rule(f"*/{part}", verdict, rf"[^/]*/(?:[^/]*/)*{re.escape(part)}(?:[./]|$)", (part,), 0)


# Pages of these names hold forms and lists, not text.
PAGE_RULES = [page_rule("block", part) for part in ("login", "signin", "signup", "register", "cart", "checkout", "wp-admin")]


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumns({"host": F.translate(host, upper, lower),
                              "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def index_rules(addresses: DataFrame, rules: Sequence[Rule]) -> dict[str | None, list[Rule]]:
    """The rules by their rarest token among ``host`` and ``path``; those without tokens are under None.

    Only counts of tokens that rules have are gathered.
    """
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_intersect(F.split(F.concat("host", "path"), SEPARATORS), F.array(*map(F.lit, wanted)).cast("array<string>"))
    counts = dict(map(tuple, addresses.select(F.explode(tokens).alias("token")).groupBy("token").count().collect()))
    index: dict[str | None, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None), []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` (null if none fits) and ``verdict``."""
    addresses = with_address(pages, url)
    index = index_rules(addresses, rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compiled = {t: [(re.compile(r.pattern, re.DOTALL), r) for r in found] for t, found in index.items()}
        for batch in batches:
            rows = []
            for address in batch:
                fits = [r for t in (None, *tokens_of(address)) for p, r in compiled.get(t, ()) if p.match(address)]
                best = max(fits, key=lambda r: (r.rank, r.name), default=None)
                rows.append((best.name, best.verdict) if best else (None, default))
            yield pd.DataFrame(rows, columns=["rule", "verdict"], dtype=object)
    return addresses.withColumn("__judged", judge(F.concat("host", "path"))).select(
        *addresses.columns, "__judged.rule", "__judged.verdict")
