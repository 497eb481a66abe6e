"""Judge URLs by rules, and those that no rule fits by how they read.

Two character models learn from the URLs that the rules accept and reject: how likely each
character is after the four before it, falling back to shorter contexts where those are rare. A URL
is judged by the mean difference of its log-likelihoods. Case, digits and signs are kept as they
are, so the models grow with the variety of the URLs; they are tables and never gathered anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import saved

_SIZE = 5  # a character and the four before it
_PARTS = 4  # hosts are dealt into so many parts, each of which is left out of one fit
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the path begins with `path`."""

    host: str
    path: str
    allow: bool


RULES = (
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for a null URL or one without ://."""
    rest = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://((?s:.*))$", 1), F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit("allow" if rule.allow else "block").alias("verdict"))).otherwise(found)
    return found


def _grams(name: Column) -> Column:
    """Every character with the four before it, from the first character to an end sign."""
    padded = F.concat(F.lit("^" * (_SIZE - 1)), name, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - _SIZE + 1), lambda i: F.substring(padded, i, F.lit(_SIZE)))


def character_models(urls: DataFrame, weight: float = 4.0) -> DataFrame:
    """For each gram of urls (name, verdict or null, part from 1): the log-likelihood ratios of its last character.

    The first ratio comes from all URLs, the one at k from those outside part k; it is null where these
    lack accepted or rejected ones. Each context takes `weight` observations from the next shorter one,
    and the shortest from a uniform choice. The counts of the more frequent verdict are scaled down to
    those of the other, so that characters which neither has seen speak for none of them.
    """
    n = {f"{v}{k}": F.count(F.when((F.col("verdict") == v) & (F.col("part") != k), 1)) for v in ("allow", "block") for k in range(_PARTS + 1)}
    seen = urls.select("verdict", "part", F.explode(_grams(F.col("name"))).alias("gram")).groupBy("gram").agg(*(c.alias(name) for name, c in n.items()))
    seen = saved(seen, "url-grams")
    total, scale = seen.agg(*(F.sum(c).alias(c) for c in n)).first(), {}
    for k in range(_PARTS + 1):
        both = {c: total[c] or 0 for c in (f"allow{k}", f"block{k}")}
        scale |= {c: F.lit(min(both.values()) / x if min(both.values()) else None).cast("double") for c, x in both.items()}
    seen = seen.select("gram", *((F.col(c) * scale[c]).alias(c) for c in n))
    likely = None
    for size in range(1, _SIZE + 1):
        counts = seen.groupBy(F.substring("gram", _SIZE - size + 1, size).alias("gram")).agg(*(F.sum(c).alias(c) for c in n)) if size < _SIZE else seen
        context = Window.partitionBy(F.substring("gram", 1, size - 1))  # no more rows than there are characters
        of_context = {c: F.sum(c).over(context) for c in n}
        if likely is None:
            p = {c: (F.col(c) + 1) / (of_context[c] + F.count("*").over(context)) for c in n}
        else:
            shorter = likely.select(F.col("gram").alias("end"), *(F.col(c).alias(f"p_{c}") for c in n))
            counts = counts.join(shorter, F.substring("gram", 2, size - 1) == F.col("end"))
            p = {c: (F.col(c) + weight * F.col(f"p_{c}")) / (of_context[c] + weight) for c in n}
        likely = counts.select("gram", *(p[c].alias(c) for c in n))
    return likely.select("gram", F.array(*(F.log(f"allow{k}") - F.log(f"block{k}") for k in range(_PARTS + 1))).alias("ratios"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, max_lost: float = 0.02, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of pages: its id, host, path, rule, verdict and score.

    Where no rule fits, rule is null and the verdict comes from score, the mean log-likelihood ratio
    per character: URLs that read more like rejected ones are blocked if they also lie below the limit
    that only a share max_lost of the accepted URLs stay under when their hosts are left out of the
    fit, as a new host is unknown to it, too. If no accepted host can be left out, the limit comes
    from the scores themselves. URLs without host and path are allowed, and so are all that no rule
    fits when the rules accept none or reject none; these have no score. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    parts = parts.select("id", "host", "path", "found.rule", "found.verdict", F.concat("host", "path").alias("name"))
    part = (F.pmod(F.xxhash64("host"), F.lit(_PARTS)) + 1).cast("int")
    names = saved(parts.where("name != ''").select("name", "verdict", part.alias("part")).distinct(), "url-names")
    grams = names.select("name", "verdict", "part", F.explode(_grams(F.col("name"))).alias("gram")).join(character_models(names), "gram")
    accepted = F.col("verdict") == "allow"
    left_out = F.avg(F.when(accepted, F.get("ratios", F.col("part"))))
    scored = saved(grams.groupBy("name", "verdict").agg(F.avg(F.get("ratios", F.lit(0))).alias("score"), left_out.alias("left_out")), "url-scores")
    lowest = lambda score: F.percentile_approx(score, max_lost, 10_000)
    limit = scored.agg(F.coalesce(lowest(F.col("left_out")), lowest(F.when(accepted, F.col("score"))))).first()[0]
    low = F.coalesce(F.col("score") < min(limit or 0.0, 0.0), F.lit(False))
    verdict = F.coalesce("verdict", F.when(low, "block").otherwise("allow"))
    return parts.join(scored.select("name", "score"), "name", "left").select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "score")
