"""URL verdicts from listed rules, extended by mined association rules.

Listed rules name a host and the start of a path.  The URLs they cover are
labelled examples: frequent combinations of URL tokens are mined from them,
and those that predict one verdict with enough support and confidence judge
the URLs that no listed rule covers.  Mined rules are looked up through an
index from each rule's rarest token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.llm.columns import read_table

ALLOW, BLOCK = "allow", "block"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Tokens are the last host labels and the first path parts, so many of each.
TOKENS_EACH = 3
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.9


@dataclass(frozen=True)
class ListedRule:
    """A verdict for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


LISTED = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")


def url_host(url: str) -> Column:
    """The host of a URL with small letters; empty for NULL or without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1), _CAPITALS, _SMALL)


def url_path(url: str) -> Column:
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def listed_rule(host: str, path: str, rules: tuple[ListedRule, ...]) -> Column:
    """The longest listed rule that fits, as a struct of its text and verdict; NULL if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col(host) == rule.host) | F.col(host).endswith("." + rule.host)) & F.col(path).startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: str, path: str) -> Column:
    """Host labels counted from the right and path parts from the left, each marked with its place."""
    labels = F.slice(F.reverse(F.split(F.col(host), "\\.")), 1, TOKENS_EACH)
    parts = F.slice(F.split(F.col(path), "/"), 2, TOKENS_EACH)
    return F.filter(F.concat(_marked(labels, "host"), _marked(parts, "path")), lambda t: ~t.endswith(":"))


def _marked(tokens: Column, mark: str) -> Column:
    return F.transform(tokens, lambda token, place: F.concat(F.lit(mark), place.cast("string"), F.lit(":"), token))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(tokens, verdict, confidence)`` mined from ``labelled(tokens, verdict)``.

    At most 2 ** (2 * TOKENS_EACH) / min_support combinations can have the
    support, so the result has a fixed bound for any input.
    """
    verdict = F.concat(F.lit("verdict:"), F.col("verdict"))
    items = labelled.select(F.concat("tokens", F.array(verdict)).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    return (mined.where(F.col("consequent")[0].startswith("verdict:") & ~F.exists("antecedent", lambda t: t.startswith("verdict:")))
            .select(F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
                    "confidence", "support"))


def judge(pages: DataFrame, rules: tuple[ListedRule, ...] = LISTED, default: str = ALLOW) -> DataFrame:
    """``(page_id, host, path, rule, verdict, confidence)`` for every page.

    ``rule`` is the listed rule, else NULL.  Without one, the mined rule with
    the highest confidence decides, then the one with more tokens, then block
    before allow; ``default`` decides where none fits, as for a NULL URL.
    Equal rows are judged once.
    """
    parsed = (pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
              .withColumn("listed", listed_rule("host", "path", rules)).withColumn("tokens", url_tokens("host", "path")))
    mined = mine_rules(parsed.where("listed IS NOT NULL").select("tokens", "listed.verdict"))

    # Each rule hangs on its rarest token: the one in the fewest rules.
    listed = mined.withColumn("token", F.explode("tokens"))
    uses = listed.groupBy("token").agg(F.count("*").alias("uses"))
    index = (listed.join(uses, "token").groupBy("tokens", "verdict", "confidence").agg(F.min_by("token", F.struct("uses", "token")).alias("token"))
             .withColumnRenamed("tokens", "needed").withColumnRenamed("verdict", "mined"))
    open_pages = parsed.withColumn("token", F.explode_outer(F.when(F.col("listed").isNull(), F.col("tokens"))))
    # The number of mined rules has a fixed bound, see mine_rules().
    matched = open_pages.join(F.broadcast(index), "token", "left")
    fits = F.size(F.array_except("needed", "tokens")) == 0
    best = F.max(F.when(fits, F.struct("confidence", F.size("needed").alias("size"), "mined")))
    return (matched.groupBy("page_id", "host", "path", "listed").agg(best.alias("best"))
            .select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                    F.coalesce("listed.verdict", "best.mined", F.lit(default)).alias("verdict"), "best.confidence"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge(read_table(spark, folder, "pages"))
