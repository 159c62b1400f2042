"""Allow and block verdicts for page addresses: listed rules first, then boosted trees.

The rules decide the addresses they fit. Those are also the labelled examples from
which gradient-boosted trees learn to judge all other addresses by how they are
written: lengths, depth, share of digits, entropy, parameters, and how often
addresses with the same host suffix are blocked. All of it runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.llm.sampling import bounded_sample

#: Different labelled addresses that the trees are fitted on, at most.
LABELLED = 20_000
TREES, DEPTH = 12, 4
#: Blocked and allowed addresses that every suffix counts as having besides its own.
PRIOR = 2.0


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null address or one without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), letters, letters.lower())
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(rules: Iterable[UrlRule], value: str) -> Column:
    """``value`` ("name" or "verdict") of the longest rule that fits ``host`` and ``path``, else null."""
    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fitting = [F.when(r.fits(F.col("host"), F.col("path")), F.lit(getattr(r, value))) for r in longest_first]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _count(column: str, characters: str) -> Column:
    return F.length(F.regexp_replace(column, f"[^{characters}]", "")).cast("double")


def _with_features(pages: DataFrame, blocked_by_suffix: DataFrame) -> tuple[DataFrame, list[str]]:
    url = F.coalesce("url", F.lit(""))
    entropy = F.expr(
        "aggregate(array_distinct(filter(split(lexical, ''), c -> c != '')), 0D, (sum, c) -> sum - "
        "(length(lexical) - length(replace(lexical, c, ''))) / length(lexical) * log2((length(lexical) - length(replace(lexical, c, ''))) / length(lexical)))"
    )
    features = {
        "url_length": F.length("lexical").cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "depth": _count("path", "/"),
        "subdomains": _count("host", "."),
        "hyphens": _count("host", "-"),
        "digits": _count("lexical", "0-9") / F.greatest(F.length("lexical"), F.lit(1)),
        "parameters": _count("lexical", "?&"),
        "entropy": entropy,
        "suffix_blocked": F.coalesce("suffix_blocked", F.lit(0.5)),
    }
    pages = pages.withColumn("lexical", url).join(blocked_by_suffix, "suffix", "left")
    return pages.withColumns(features), list(features)


def judged_urls(spark: SparkSession, pages: DataFrame, rules: Iterable[UrlRule] = RULES) -> DataFrame:
    """Host, path, fitting rule and verdict for each row of ``pages`` (``page_id`` and ``url``).

    A rule's verdict is final; other addresses get that of the trees. If the rules give
    fewer than two kinds of examples, all others are allowed. Null and odd addresses
    are judged like any other, with an empty host and path. Other columns are not read.
    """
    rules = tuple(rules)
    parts = with_host_and_path(pages.select("page_id", "url")).withColumn("suffix", F.substring_index("host", ".", -1))
    parts = parts.withColumn("rule", matching_rule(rules, "name")).withColumn("ruled", matching_rule(rules, "verdict"))
    labelled = parts.where("ruled IS NOT NULL").withColumn("label", F.when(F.col("ruled") == "block", 1.0).otherwise(0.0))
    by_suffix = labelled.groupBy("suffix").agg(((F.sum("label") + PRIOR) / (F.count("label") + 2 * PRIOR)).alias("suffix_blocked"))
    by_suffix = F.broadcast(by_suffix)  # A rule fits hosts of one suffix only, so there are no more rows than rules.

    examples = bounded_sample(labelled.select("url", "host", "path", "suffix", "label").distinct(), LABELLED, "url")
    columns = ["page_id", "host", "path", "rule"]
    if examples.select("label").distinct().count() < 2:
        return parts.select(*columns, F.coalesce("ruled", F.lit("allow")).alias("verdict"))
    rows, features = _with_features(examples, by_suffix)
    together = VectorAssembler(inputCols=features, outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(together.transform(rows).select("features", "label"))
    rest, _ = _with_features(parts, by_suffix)
    scored = trees.transform(together.transform(rest)).withColumn("blocked", vector_to_array("probability")[1])
    learned = F.when(F.col("blocked") > 0.5, "block").otherwise("allow")
    return scored.select(*columns, F.coalesce("ruled", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the address of every page of a corpus folder."""
    return judged_urls(spark, spark.read.parquet(f"{folder}/pages.parquet"))
