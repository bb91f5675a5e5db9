"""Judging web addresses by rules and, where none fits, by the template of their path.

The paths of each host form a tree by segments. Segments that vary (numbers, or very many
values below one parent) become wildcards, so that each path gets a template. Addresses that a rule judges
are the labelled examples. Branches of one parent with about the same share of allowed examples are merged, and a
template is blocked if its share, smoothed by what is known of the same template on all hosts, is below one half.
Where no host has an example of a template, the nearest branch above it that has some stands in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

#: A parent's segments vary if it has at least this many, and one for every three addresses.
MANY = 20
#: Weight of the wider knowledge, in examples.
PRIOR = 5.0


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (such as ``example.com/en/``) that fits, else null. A rule fits its host and all
    subdomains where the path starts with the rule's."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: F.concat(F.lit("/"), s)), "")


def _templates(paths: DataFrame) -> DataFrame:
    """Add ``parent`` and ``template`` to rows with host, path and n.

    Goes down the trees level by level. Below a branch of fewer than ``MANY`` paths no segments vary, so these paths are finished at once.
    """
    segments = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "*"), "/"), lambda s: s != "")
    going = materialize(paths.withColumn("_left", segments).withColumn("template", F.lit("")).withColumn("parent", F.lit("")), "path-levels")
    finished = going.where(F.size("_left") == 0)
    while not (going := going.where(F.size("_left") > 0)).isEmpty():
        children = going.groupBy("host", "template").agg(F.count("*").alias("_paths"), F.approx_count_distinct(F.get("_left", F.lit(0))).alias("_kinds"), F.sum("n").alias("_all"))
        varies = (F.col("_kinds") >= MANY) & (F.col("_kinds") * 3 >= F.col("_all"))
        taken = F.when(F.col("_paths") < MANY, F.size("_left")).otherwise(1)
        children = materialize(children, "path-branches")  # so that the join can split a branch with very many paths
        going = (going.join(children, ["host", "template"]).withColumn("_taken", taken)
                 .withColumn("parent", F.concat("template", _joined(F.slice("_left", F.lit(1), F.col("_taken") - 1))))
                 .withColumn("template", F.concat("template", F.when((F.col("_paths") >= MANY) & varies, "/*").otherwise(_joined(F.slice("_left", F.lit(1), F.col("_taken"))))))
                 .withColumn("_left", F.slice("_left", F.col("_taken") + 1, F.size("_left"))))
        going = materialize(going.select(finished.columns), "path-levels")
        finished = finished.union(going.where(F.size("_left") == 0))
    return finished.drop("_left")


def _branches_above(template: Column) -> Column:
    """The branches that lead to a template, without the host's root and the template itself."""
    segments = F.split(template, "/")  # the first is empty
    return F.transform(F.filter(F.sequence(F.lit(1), F.size(segments)), lambda n: (n > 1) & (n < F.size(segments))), lambda n: F.array_join(F.slice(segments, F.lit(1), n), "/"))


def _share(allowed: str, judged: str, prior: Column) -> Column:
    return (F.col(allowed) + PRIOR * prior) / (F.col(judged) + PRIOR)


def judge(pages: DataFrame, key: str, url: str, rules: dict[str, str]) -> DataFrame:
    """For each page its ``key``, host, path, rule (null if none fits), template and verdict (allow or block).

    ``rules`` gives the verdict of each rule. A null or odd address has an empty host and path and is judged like
    any other. Without a single labelled example all unlabelled addresses are allowed.
    """
    parsed = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    paths = parsed.groupBy("host", "path").agg(F.count("*").alias("n"))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    ruled = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    paths = materialize(_templates(paths).withColumn("rule", rule).withColumn("ruled", ruled), "paths")

    leaves = paths.groupBy("host", "parent", "template").agg(
        F.sum(F.when(F.col("ruled") == "allow", F.col("n")).otherwise(0)).alias("allowed"),
        F.sum(F.when(F.col("ruled").isNotNull(), F.col("n")).otherwise(0)).alias("judged"))
    overall = F.broadcast(leaves.agg((F.coalesce(F.sum("allowed"), F.lit(0)) + 1) / (F.coalesce(F.sum("judged"), F.lit(0)) + 1)).toDF("all_share"))
    anywhere = (leaves.groupBy("template").agg(F.sum("allowed").alias("a"), F.sum("judged").alias("j")).join(overall)
                .select("template", "j", _share("a", "j", F.col("all_share")).alias("wide_share")))
    branches = (leaves.where("judged > 0").select("host", F.explode(_branches_above(F.col("template"))).alias("branch"), "allowed", "judged")
                .groupBy("host", "branch").agg(F.sum("allowed").alias("a"), F.sum("judged").alias("j")))
    above = (leaves.where("judged = 0").select("host", "template", F.explode(_branches_above(F.col("template"))).alias("branch")).join(branches, ["host", "branch"])
             .groupBy("host", "template").agg(F.max_by(_share("a", "j", F.lit(0.5)), F.length("branch")).alias("above_share")))
    wide = F.when(F.col("j") == 0, F.col("above_share"))
    leaves = (leaves.join(anywhere, "template").join(above, ["host", "template"], "left")
              .withColumn("wide_share", F.coalesce(wide, "wide_share")).drop("above_share", "j"))
    leaves = leaves.withColumn("like", F.round(_share("allowed", "judged", F.col("wide_share")), 1))
    merged = leaves.groupBy("host", "parent", "like").agg(F.sum("allowed").alias("a"), F.sum("judged").alias("j"), F.avg("wide_share").alias("wide"))
    purity = (leaves.select("host", "parent", "template", "like").join(merged, ["host", "parent", "like"])
              .select("host", "parent", "template", _share("a", "j", F.col("wide")).alias("purity")))
    learned = F.when(F.col("purity") < 0.5, "block").otherwise("allow")
    verdicts = materialize(paths.join(purity, ["host", "parent", "template"])
                           .select("host", "path", "rule", "template", F.coalesce("ruled", learned).alias("verdict")), "url-verdicts")
    return parsed.join(verdicts, ["host", "path"]).select(key, "host", "path", "rule", "template", "verdict")
