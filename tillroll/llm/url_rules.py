"""URL filter: stated rules first, then rules mined from the URLs that they judge.

Spark's FP-growth finds combinations of URL tokens that are frequent among the URLs that a stated rule judged, and of
which nearly every one was judged alike. Combinations pruned by support and confidence become mined rules. They match
through an inverted index: each rule hangs on its rarest token, and only rules on a URL's own tokens are tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pages import url_parts

_VERDICT = "verdict="


class StatedRule(NamedTuple):
    """Judges a host and its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        return ((F.col("host") == self.host) | F.col("host").endswith("." + self.host)) & F.col("path").startswith(self.path)


class MinedRule(NamedTuple):
    """Judges every URL that has all of the tokens."""

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def url_tokens() -> Column:
    """Distinct tokens of host and path: the host's last label, its other words, and path words with numbers as 0."""
    labels = F.split("host", r"\.")
    zone = F.array(F.concat(F.lit("zone="), F.element_at(labels, -1)))
    words = F.transform(F.split(F.array_join(F.slice(labels, 1, F.greatest(F.size(labels) - 1, F.lit(0))), "-"), "-"), lambda x: F.concat(F.lit("host="), x))
    folders = F.transform(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "0"), r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path="), x))
    return F.filter(F.array_distinct(F.concat(zone, words, folders)), lambda x: ~x.endswith("="))


def alike_tokens(judged: DataFrame, min_support: float = 0.002) -> dict[str, str]:
    """The tokens on at least `min_support` of the rows, each with the first of those that are on just the same rows.

    Words of a site's fixed folders always come together. One of them tells as much as all, while FP-growth would
    list every combination of them. A row has few tokens, so few of them can be on that share of the rows.
    """
    rows = judged.count()
    baskets = judged.groupBy(F.array_sort("tokens").alias("tokens"), "verdict").agg(F.count("*").alias("n"))
    marks = [F.xxhash64("tokens", "verdict", F.lit(seed)).alias(f"mark{seed}") for seed in (0, 1)]
    spread = baskets.select(F.explode("tokens").alias("token"), "n", *marks).groupBy("token").agg(F.sum("n").alias("n"), F.bit_xor("mark0").alias("mark0"), F.bit_xor("mark1").alias("mark1"))
    groups = spread.where(F.col("n") >= min_support * rows).groupBy("n", "mark0", "mark1").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    return {token: group.tokens[0] for group in groups.select("tokens").collect() for token in group.tokens}


def _sure_rules(judged: DataFrame, min_support: float) -> list[MinedRule]:
    """Single tokens whose rows were all judged alike."""
    rows = judged.count()
    tokens = judged.select(F.explode("tokens").alias("token"), "verdict").groupBy("token").agg(
        F.count("*").alias("n"), F.count("verdict").alias("judged"), F.min("verdict").alias("verdict"), F.max("verdict").alias("other"))
    sure = tokens.where((F.col("n") >= min_support * rows) & (F.col("judged") == F.col("n")) & (F.col("verdict") == F.col("other")))
    return [MinedRule((x.token,), x.verdict, 1.0, x.n / rows) for x in sure.collect()]


def mine_rules(judged: DataFrame, min_support: float = 0.002, min_confidence: float = 0.95, most_tokens: int = 3) -> list[MinedRule]:
    """Rules of up to `most_tokens` tokens from rows with columns tokens and verdict.

    Support and confidence are shares of the given rows. A row with a null verdict speaks against every rule that
    fits it, so leave out rows that merely were not judged. A rule is dropped when a part of its tokens says the
    same as surely. At least `min_support` of the rows must have a rule's tokens and verdict, which bounds the
    number of rules. Tokens that decide alone take no part in FP-growth, as no combination with them could be surer.
    """
    sure = _sure_rules(judged, min_support)
    judged = judged.withColumn("tokens", F.array_except("tokens", F.lit([rule.tokens[0] for rule in sure]).cast("array<string>")))
    label = F.when(F.col("verdict").isNotNull(), F.array(F.concat(F.lit(_VERDICT), F.col("verdict")))).otherwise(F.array().cast("array<string>"))
    baskets = judged.select(F.concat("tokens", label).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    found = found.where(F.element_at("consequent", 1).startswith(_VERDICT) & (F.size("antecedent") <= most_tokens))
    rules = sure + [MinedRule(tuple(sorted(x.antecedent)), x.consequent[0][len(_VERDICT) :], x.confidence, x.support) for x in found.collect()]
    kept: list[MinedRule] = []
    for rule in sorted(rules, key=lambda x: (len(x.tokens), x.tokens, x.verdict)):
        if not any(x.verdict == rule.verdict and x.confidence >= rule.confidence and set(x.tokens) < set(rule.tokens) for x in kept):
            kept.append(rule)
    return kept


def _index(rules: list[MinedRule]) -> dict[str, list[MinedRule]]:
    """Each rule under the one of its tokens that the fewest rules share; the surest rules come first."""
    uses: dict[str, int] = {}
    for rule in rules:
        for token in rule.tokens:
            uses[token] = uses.get(token, 0) + 1
    index: dict[str, list[MinedRule]] = {}
    for rule in sorted(rules, key=_order):
        index.setdefault(min(rule.tokens, key=lambda x: (uses[x], x)), []).append(rule)
    return index


def _order(rule: MinedRule) -> tuple:
    """Surest first, then the one with more tokens, then block before allow."""
    return -rule.confidence, -len(rule.tokens), rule.verdict != "block", rule.tokens


def judge_urls(pages: DataFrame, rules: list[StatedRule], url: str = "url", otherwise: str = "allow", min_support: float = 0.002, min_confidence: float = 0.95) -> DataFrame:
    """Add host, path, rule and verdict to every row.

    The longest stated rule that fits decides and is named in `rule`. Other URLs have no rule name; the surest
    rule mined from the URLs with one decides them, or `otherwise` where none matches. A null URL, or one without "://", has an empty
    host and path. All other columns stay, except older ones of these names; repeated rows are judged alike.
    """
    host, path = url_parts(F.col(url))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x.name), x.name)):
        name, verdict = F.when(rule.fits(), rule.name).otherwise(name), F.when(rule.fits(), rule.verdict).otherwise(verdict)
    rows = rows.withColumns({"rule": name, "verdict": verdict, "tokens": url_tokens()})
    judged = rows.where("verdict is not null").select("tokens", "verdict")
    alike = alike_tokens(judged, min_support)
    told = judged.withColumn("tokens", F.array_intersect("tokens", F.lit(sorted(set(alike.values()))).cast("array<string>")))
    shared = pages.sparkSession.sparkContext.broadcast((_index(mine_rules(told, min_support, min_confidence)), alike))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, alike = shared.value
        for batch in batches:
            answers = []
            for given, tokens in zip(batch.column("verdict").to_pylist(), batch.column("tokens").to_pylist()):
                if given is None:
                    own = {alike.get(token, token) for token in tokens}
                    matches = [rule for token in own for rule in index.get(token, ()) if own.issuperset(rule.tokens)]
                    given = min(matches, key=_order).verdict if matches else otherwise
                answers.append(given)
            at = batch.schema.get_field_index("verdict")
            yield batch.set_column(at, "verdict", pa.array(answers, pa.string()))

    judged = rows.mapInArrow(judge, rows.schema)
    kept = [F.col("row")[name].alias(name) for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    return judged.select(*kept, "host", "path", "rule", "verdict")
