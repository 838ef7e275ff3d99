"""URL verdicts: a list of host and path rules, extended by mined rules.

The listed rules judge the URLs they fit.  Their verdicts are the labels from
which frequent combinations of URL tokens are mined; combinations that mean
"block" with high confidence judge the URLs that no listed rule fits.

A rule that blocks a whole domain blocks whatever stands there, so its verdicts
alone say nothing about a token.  A combination is used only if it is more
frequent in what two listed rules block than in comparable pages that nothing
blocks.  Tokens that the rules name are left out: they would restate the rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import workspace

#: (host, path, verdict); a rule fits a host, its subdomains, and paths that start with its path.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
MAX_TOKENS = 3
#: Standard errors by which a combination must be more frequent in the pages that a rule blocks.
MARGIN = 3.0
BLOCK = "verdict:block"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def listed_rule(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, null if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, rule_verdict).otherwise(verdict)
    return name, verdict


def tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens of a URL: labels of its host, its top domain, path segments and query names."""
    labels = F.split(host, r"\.")
    named = [F.transform(labels, lambda x: F.concat(F.lit("host:"), x)),
             F.array(F.concat(F.lit("top:"), F.element_at(labels, -1))),
             F.transform(F.filter(F.split(path, "/"), lambda x: x != ""), lambda x: F.concat(F.lit("path:"), x)),
             F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1)),
                         lambda x: F.concat(F.lit("query:"), x))]
    return F.array_distinct(F.concat(*named))


def named(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The tokens that the rules themselves name."""
    found = {f"path:{x}" for _, path, _ in rules for x in path.split("/") if x}
    for host, _, _ in rules:
        labels = host.split(".")
        found |= {f"top:{labels[-1]}", *(f"host:{x}" for x in labels)}
    return F.array(*map(F.lit, sorted(found))).cast("array<string>")


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(id, needs, confidence)``: token combinations that mean block.

    ``labelled`` has ``tokens`` and ``verdict``.  A combination is dropped if
    a part of it is as sure.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = (model.associationRules
             .where((F.col("consequent")[0] == BLOCK) & (F.size("antecedent") <= MAX_TOKENS))
             .select(F.array_sort("antecedent").alias("needs"), "confidence"))
    part = found.select(F.col("needs").alias("part"), F.col("confidence").alias("part_confidence"))
    surplus = (F.size("part") < F.size("needs")) & (F.size(F.array_except("part", "needs")) == 0) \
        & F.array_contains("needs", F.col("part")[0]) & (F.col("part_confidence") >= F.col("confidence"))
    parts = found.select("*", F.explode("needs").alias("token")) \
        .join(part.select("*", F.explode("part").alias("token")), "token").where(surplus).select("needs").distinct()
    return found.join(parts, "needs", "left_anti").withColumn("id", F.concat_ws(" ", "needs"))


def matching(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """Rows of ``urls`` with each mined combination that their ``tokens`` hold.

    The index lists each combination under its first token, so a URL is
    compared only with combinations that start with one of its own tokens.
    It is what every task gets a copy of: the least support bounds its size,
    while the URLs and their tokens grow without bound.
    """
    index = mined.select(F.col("needs")[0].alias("token"), "needs", "id", "confidence")
    return (urls.select("*", F.explode("tokens").alias("token")).join(F.broadcast(index), "token")
            .where(F.size(F.array_except("needs", "tokens")) == 0))


def borne_out(judged: DataFrame, mined: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """The ``id`` of each mined combination that two listed rules bear out.

    A rule bears a combination out if it is more frequent in the pages that
    the rule blocks than in unblocked pages below the same path, by more than
    ``MARGIN`` standard errors.
    """
    areas = {host + path: path for host, path, verdict in rules if verdict == "block"}
    if len(areas) < 2:
        return mined.select("id").limit(0)
    area = F.create_map(*[F.lit(x) for pair in areas.items() for x in pair])[F.col("rule")]
    around = F.filter(F.array(*map(F.lit, sorted(set(areas.values())))), lambda x: F.col("path").startswith(x))
    blocked = F.coalesce(F.col("verdict") == "block", F.lit(False))
    pages = judged.select("tokens", F.when(blocked, F.col("rule")).alias("rule"),
                          F.explode(F.when(blocked, F.array(area)).otherwise(around)).alias("area"))
    pages_of = pages.groupBy("rule", "area").count()
    held = matching(pages, mined).groupBy("id", "rule", "area").count()
    own = (held.where("rule is not null").withColumnRenamed("count", "own_held")
           .join(pages_of.where("rule is not null").withColumnRenamed("count", "own"), ["rule", "area"]))
    compared = (own.join(pages_of.where("rule is null").select("area", F.col("count").alias("others")), "area")
                .join(held.where("rule is null").select("id", "area", F.col("count").alias("others_held")),
                      ["id", "area"], "left").fillna(0, ["others_held"]))
    share = (F.col("own_held") + F.col("others_held")) / (F.col("own") + F.col("others"))
    error = F.sqrt(share * (1 - share) * (1 / F.col("own") + 1 / F.col("others")))
    return (compared.where(F.col("own_held") / F.col("own") - F.col("others_held") / F.col("others") > MARGIN * error)
            .groupBy("id").count().where("count > 1").select("id"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, mined)`` for every row of ``pages``.

    ``rule`` names the listed rule that decided; otherwise ``mined`` names the
    token combination that blocks, if any.  URLs that nothing blocks are
    allowed, as are nulls and texts without ``://``, whose host and path are
    empty.  Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    url = F.coalesce("url", F.lit(""))
    judged = (pages.select("page_id", url.alias("url"),
                           F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER).alias("host"),
                           F.regexp_extract(url, ADDRESS, 2).alias("path")))
    rule, verdict = listed_rule(rules, F.col("host"), F.col("path"))
    folder = workspace.run_folder(spark, "url-filter")
    (judged.withColumns({"rule": rule, "verdict": verdict, "tokens": tokens(F.col("host"), F.col("path"), F.col("url"))})
     .drop("url").write.parquet(f"{folder}/judged"))
    judged = spark.read.parquet(f"{folder}/judged")
    labelled = judged.where("verdict is not null")
    if labelled.isEmpty():
        return judged.select("page_id", "host", "path", "rule", F.lit("allow").alias("verdict"),
                             F.lit(None).cast("string").alias("mined"))
    mine(labelled.withColumn("tokens", F.array_except("tokens", named(rules)))).write.parquet(f"{folder}/rules")
    mined = spark.read.parquet(f"{folder}/rules")
    open_urls = judged.where("verdict is null").select("tokens").distinct()
    blocked = (matching(open_urls, mined.join(borne_out(judged, mined, rules), "id"))
               .groupBy("tokens").agg(F.max_by("id", F.struct("confidence", "id")).alias("mined")))
    return (judged.join(blocked, "tokens", "left")
            .withColumn("mined", F.when(F.col("verdict").isNull(), F.col("mined")))
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("mined").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
                    "mined"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the URLs of the ``pages`` table."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet"))
