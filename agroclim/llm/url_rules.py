"""URL filtering by a curated rule list and by association rules mined from judged URLs.

URLs that the list decides serve as labelled examples.  FP-growth finds the
combinations of URL tokens that go with a verdict, among all tokens of each
URL.  Two things keep long URLs cheap and lose no rule: tokens that always occur
together count as one, and a token that always has the same verdict is not
combined with others.  Rules with too little confidence or too few hosts behind
them, and rules that a shorter one makes redundant, are pruned.  A URL that the
list leaves open gets the verdict of the most confident rule whose tokens it all
has.  Rules are found by an inverted index with one entry per rule, its rarest
token.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agroclim.llm.tables import stored
from agroclim.llm.text import ascii_lower
from agroclim.sources.tables import read_table


@dataclass(frozen=True)
class ListedRule:
    """A curated verdict for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


LISTED_RULES = (
    ListedRule("block", "net", "/"),
    ListedRule("allow", "example.net", "/en/"),
    ListedRule("block", "example.com", "/de/"),
    ListedRule("allow", "org", "/fr/"),
)
# Share of the judged URLs that must hold a rule's tokens and verdict.
MIN_SUPPORT = 0.005
# Different hosts whose URLs must do so: one site's pages prove nothing about others.
MIN_HOSTS = 5
# Share of the judged URLs with a rule's tokens that must have its verdict.
MIN_CONFIDENCE = 0.9
# Verdict where neither the list nor a mined rule speaks.
DEFAULT_VERDICT = "allow"
_VERDICT_MARK = "verdict="


def url_host(url: Column) -> Column:
    """Host in lower case: from the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path: from the end of the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[ListedRule]) -> Column:
    """The longest curated rule that fits, as a struct of rule and verdict; NULL if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits)


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct words of host and path, sorted; numbers, which name single pages, are left out."""
    pieces = F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda t: F.rlike(t, F.lit(r"\p{L}")))))


def matching_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``sets`` (tokens, ...) with each ``rule`` all of whose tokens they hold."""
    index = rules.select(F.col("rarest").alias("token"), F.struct(*[c for c in rules.columns if c != "rarest"]).alias("rule"))
    looked_up = sets.select("*", F.explode("tokens").alias("token")).join(index, "token")
    return looked_up.where(F.size(F.array_except("rule.antecedent", "tokens")) == 0).drop("token")


def least_support(judged: DataFrame, min_support: float = MIN_SUPPORT) -> float:
    """Share of the judged URLs that a rule needs: fewer URLs than hosts needed can't make one."""
    count = judged.agg(F.sum("urls")).first()[0] or 0
    return min(1.0, max(min_support, MIN_HOSTS / max(count, 1)))


def word_groups(judged: DataFrame) -> DataFrame:
    """``token`` and ``word``, which stands for all tokens that occur in just the same judged URLs.

    Such tokens are interchangeable in rules.  Tokens of too few URLs or hosts
    for any rule are left out.
    """
    examples = stored(judged.withColumn("example", F.monotonically_increasing_id()), "judged-urls")
    least = examples.agg(F.sum("urls") * least_support(examples)).first()[0] or 0
    same_urls = [F.bit_xor(F.xxhash64("example", F.lit(k))).alias(f"urls_{k}") for k in range(2)]
    tokens = examples.select("*", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count_distinct("host").alias("hosts"), F.sum("urls").alias("n"), *same_urls
    )
    usable = tokens.where((F.col("hosts") >= MIN_HOSTS) & (F.col("n") >= F.lit(least) * (1 - 1e-9)))
    return usable.select("token", F.min("token").over(Window.partitionBy("n", "urls_0", "urls_1")).alias("word"))


def in_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``sets`` (tokens, ...) with ``words``, the groups that their tokens belong to."""
    # Each grouped token is in a least share of all URLs, so there are few.
    looked_up = sets.select("*", F.explode_outer("tokens").alias("token")).join(F.broadcast(groups), "token", "left")
    return looked_up.groupBy(*sets.columns).agg(F.collect_set("word").alias("words"))


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules antecedent -> verdict from ``judged`` (tokens, host, verdict, urls), without redundant ones.

    ``urls`` is the number of URLs with these tokens, host and verdict.  Returns
    antecedent, rarest (its rarest token), verdict, confidence and support, the
    number of URLs behind the rule.
    """
    examples = stored(judged, "rule-examples")
    least = least_support(examples, min_support)
    tokens = examples.select("host", "verdict", "urls", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count_distinct("host").alias("hosts"), F.sum("urls").alias("n"), F.min("verdict").alias("verdict"), F.max("verdict").alias("other")
    )
    tokens = stored(tokens.where(F.col("hosts") >= MIN_HOSTS), "url-words")
    # A token that always has one verdict is a rule by itself, and no combination with it is surer.
    sure = tokens.where("verdict = other").select(F.array("token").alias("antecedent"), "verdict", F.lit(1.0).alias("confidence"), F.col("n").alias("support"))
    sure = sure.where(F.col("support") >= F.lit(least) * (examples.agg(F.sum("urls")).first()[0] or 0) * (1 - 1e-9))
    open_tokens = F.broadcast(tokens.where("verdict <> other").agg(F.collect_list("token").alias("open")))  # one row
    items = examples.crossJoin(open_tokens).select(
        F.array_append(F.array_intersect("tokens", "open"), F.concat(F.lit(_VERDICT_MARK), "verdict")).alias("items"),
        F.explode(F.sequence(F.lit(1).cast("long"), "urls")),
    )
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=0.0).fit(items)
    marked = F.filter("items", lambda t: F.startswith(t, F.lit(_VERDICT_MARK)))
    itemsets = model.freqItemsets.select(
        F.array_sort(F.array_except("items", marked)).alias("antecedent"), F.replace(F.get(marked, F.lit(0)), F.lit(_VERDICT_MARK), F.lit("")).alias("verdict"), "freq"
    )
    counted = itemsets.where("size(antecedent) > 0").groupBy("antecedent").agg(
        F.max(F.when(F.col("verdict").isNull(), F.col("freq"))).alias("n"),
        F.collect_list(F.when(F.col("verdict").isNotNull(), F.struct("verdict", F.col("freq").alias("support")))).alias("by_verdict"),
    )
    confident = counted.select("antecedent", "n", F.inline("by_verdict")).select("antecedent", "verdict", (F.col("support") / F.col("n")).alias("confidence"), "support")
    confident = stored(confident.where(F.col("confidence") >= min_confidence).unionByName(sure), "url-combinations")
    keyed = stored(
        confident.select("antecedent", F.explode("antecedent").alias("token")).join(tokens.select("token", "n"), "token").groupBy("antecedent").agg(
            F.min_by("token", F.struct("n", "token")).alias("rarest")
        ),
        "url-rule-words",
    )
    hosts = matching_rules(examples, keyed).groupBy("rule.antecedent", "verdict").agg(F.count_distinct("host").alias("hosts"))
    rules = confident.join(hosts.where(F.col("hosts") >= MIN_HOSTS), ["antecedent", "verdict"]).join(keyed, "antecedent")
    rules = stored(rules.select("antecedent", "rarest", "verdict", "confidence", "support"), "url-rules")
    # A rule is redundant if some of its tokens alone give the same verdict as surely.
    shorter = (
        matching_rules(rules.select(F.col("antecedent").alias("tokens")).distinct(), rules)
        .where("size(rule.antecedent) < size(tokens)")
        .groupBy(F.col("tokens").alias("antecedent"), "rule.verdict")
        .agg(F.max("rule.confidence").alias("best"))
    )
    best = F.coalesce("best", F.lit(0.0))
    return rules.join(stored(shorter, "url-rule-parts"), ["antecedent", "verdict"], "left").where(best < F.col("confidence")).drop("best")


def judge_urls(pages: DataFrame, rules: Sequence[ListedRule] = LISTED_RULES, url_column: str = "url") -> DataFrame:
    """``row`` (the row of ``pages`` as a struct), host, path, rule and verdict of its URL.

    NULL or malformed URLs have an empty host and path.  ``rule`` names the
    curated rule, NULL where a mined rule or the default decided.  Of several
    mined rules the most confident counts, then the better supported one, then
    ``block``.
    """
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    parts = F.struct(host.alias("host"), path.alias("path"), listed_rule(host, path, rules).alias("listed"), url_tokens(host, path).alias("tokens"))
    split = pages.select(F.struct("*").alias("row"), F.explode(F.array(parts)).alias("_url"))
    sets = stored(
        split.groupBy("_url.tokens", "_url.host", F.col("_url.listed.verdict").alias("verdict")).agg(F.count("*").alias("urls")), "url-tokens"
    )
    judged = sets.where("verdict IS NOT NULL")
    groups = stored(word_groups(judged), "url-word-groups")
    mined_rules = mine_rules(in_groups(judged, groups).drop("tokens").withColumnRenamed("words", "tokens"))
    open_sets = in_groups(sets.where("verdict IS NULL").select("tokens").distinct(), groups).withColumnsRenamed({"tokens": "_tokens", "words": "tokens"})
    order = F.struct("rule.confidence", "rule.support", "rule.verdict")
    mined = stored(matching_rules(open_sets, mined_rules).groupBy("_tokens").agg(F.max_by("rule.verdict", order).alias("_mined")), "url-verdicts")
    verdict = F.coalesce("_url.listed.verdict", "_mined", F.lit(DEFAULT_VERDICT)).alias("verdict")
    joined = split.join(mined, F.col("_url.tokens") == F.col("_tokens"), "left")
    return joined.select("row", "_url.host", "_url.path", F.col("_url.listed.rule").alias("rule"), verdict)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, curated rule and verdict for the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).select("row.page_id", "host", "path", "rule", "verdict")
