"""URL filtering by host rules and by learned path templates.

A rule such as ``org/`` or ``example.org/es/`` holds for its host, every
subdomain, and every path that starts with the rule's path; the longest
fitting rule decides. For URLs without a rule, each host's paths form a tree
of templates: positions where nearly every URL has its own value become
``*``. Labels are summed up the tree, and at every depth sibling branches
whose labelled shares do not differ significantly pool their evidence. A URL
is judged by the deepest node above it that has labels, and blocked when that
node's smoothed share of blocked ones is high.

Everything is built from DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A position is variable when it has at least this many values and their
#: number is at least this share of the URLs that reach it.
VARIABLE_VALUES = 8
VARIABLE_SHARE = 0.3

#: Siblings are pooled while their blocked shares lie within this many standard errors.
SIMILAR_ERRORS = 1.96

#: Evidence of this many labels, half of them blocked, is added to every node, so hosts without labels are allowed.
PRIOR_LABELS = 4.0
BLOCK_SHARE = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``); both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_verdicts(urls: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``host, path, rule, verdict`` of the rows of ``urls`` (distinct ``host, path``) that a rule fits.

    ``rules`` are pairs of rule and verdict. Of rules with equal length the alphabetically last wins.
    """
    spark = urls.sparkSession
    table = spark.createDataFrame(list(rules), "rule string, rule_verdict string").select(
        "rule", "rule_verdict", F.substring_index("rule", "/", 1).alias("_owner"), F.expr("substring(rule, instr(rule, '/'))").alias("_path")
    )
    labels = F.split("host", r"\.")
    owners = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = urls.select("host", "path", F.explode(owners).alias("_owner")).join(F.broadcast(table), "_owner")
    return (
        fits.where(F.startswith("path", "_path"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "rule", "rule_verdict")).alias("best"))
        .select("host", "path", "best.rule", F.col("best.rule_verdict").alias("verdict"))
    )


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to rows of ``host, path, n``: the path with variable segments as ``*``.

    One step for each depth, which only looks at nodes that enough paths reach; what follows a smaller node can't be variable.
    """
    parts = F.split("path", "/")
    rows = urls.select("*", F.slice(parts, 2, F.size(parts)).alias("_rest"), F.lit("").alias("template"))
    finished = []
    while True:
        part = F.get("_rest", F.lit(0))
        values = rows.where(part.isNotNull()).groupBy("host", "template", part.alias("_part")).agg(F.count("*").alias("paths"), F.sum("n").alias("n"))
        nodes = values.groupBy("host", "template").agg(F.count("*").alias("values"), F.sum("paths").alias("paths"), F.sum("n").alias("urls"))
        variable = (F.col("values") >= VARIABLE_VALUES) & (F.col("values") >= VARIABLE_SHARE * F.col("urls"))
        nodes = stage(nodes.where(F.col("paths") >= VARIABLE_VALUES).select("host", "template", variable.alias("_any")), "url-nodes")
        met = rows.join(nodes, ["host", "template"], "left")
        whole = F.concat("template", F.when(F.size("_rest") > 0, F.lit("/")).otherwise(""), F.array_join("_rest", "/"))
        stays = F.col("_any").isNull() | part.isNull()
        finished.append(met.where(stays).withColumn("template", whole).drop("_rest", "_any"))
        deeper = F.concat("template", F.lit("/"), F.when(F.col("_any"), "*").otherwise(part))
        rest = F.slice("_rest", 2, F.size("_rest"))
        rows = stage(met.where(~stays).withColumns({"template": deeper, "_rest": rest}).drop("_any"), "url-templates")
        if rows.isEmpty():
            break
    out = finished[0]
    for more in finished[1:]:
        out = out.unionByName(more)
    return out


def _nodes_above(templates: DataFrame, *columns: str) -> DataFrame:
    """One row for each template and node on its way from the root: ``depth, parent, node``."""
    parts = F.split("template", "/")
    depths = templates.select("host", "template", *columns, parts.alias("_parts"), F.explode(F.sequence(F.lit(1), F.size(parts))).alias("depth"))
    node, parent = (F.array_join(F.slice("_parts", F.lit(1), F.col("depth") - k), "/") for k in (0, 1))
    return depths.select("host", "template", *columns, "depth", F.when(F.col("depth") > 1, parent).alias("parent"), node.alias("node"))


def template_verdicts(templates: DataFrame) -> DataFrame:
    """``host, template, blocked_share, template_verdict`` from rows with ``n_labelled`` and ``n_blocked``."""
    sums = [F.sum(c).alias(c) for c in ("n_labelled", "n_blocked")]
    leaves = stage(templates.groupBy("host", "template").agg(*sums), "url-leaves")
    labelled = _nodes_above(leaves.where("n_labelled > 0"), "n_labelled", "n_blocked")
    labelled = labelled.groupBy("host", "depth", "parent", "node").agg(*sums).withColumn("_share", F.col("n_blocked") / F.col("n_labelled"))

    siblings = Window.partitionBy("host", "depth", "parent").orderBy("_share", "node")
    before, n_before = F.lag("_share").over(siblings), F.lag("n_labelled").over(siblings)
    pooled = (F.col("n_blocked") + before * n_before) / (F.col("n_labelled") + n_before)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n_labelled") + 1 / n_before))
    apart = F.coalesce(F.col("_share") - before > SIMILAR_ERRORS * error, F.lit(False))
    branches = labelled.withColumn("_apart", apart.cast("int")).withColumn("_branch", F.sum("_apart").over(siblings))
    branch = Window.partitionBy("host", "depth", "parent", "_branch")
    smoothed = (F.sum("n_blocked").over(branch) + PRIOR_LABELS / 2) / (F.sum("n_labelled").over(branch) + PRIOR_LABELS)
    known = branches.select("host", "node", "depth", smoothed.alias("blocked_share"))

    met = _nodes_above(leaves).join(known, ["host", "node", "depth"], "left")
    nearest = F.max_by("blocked_share", F.when(F.col("blocked_share").isNotNull(), F.col("depth")))
    judged = met.groupBy("host", "template").agg(F.coalesce(nearest, F.lit(0.5)).alias("blocked_share"))
    return judged.withColumn("template_verdict", F.when(F.col("blocked_share") >= BLOCK_SHARE, "block").otherwise("allow"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Judge every row of ``pages`` (``page_id, url``): ``host, path, rule, verdict, template, blocked_share``.

    The URLs that ``rules`` decide are the labelled examples of the path
    templates, which judge the rest. Repeated rows and repeated URLs stay and
    get equal verdicts. A null or malformed URL has an empty host and path and
    is judged like any other host's. No rows in, no rows out.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = stage(rows.groupBy("host", "path").agg(F.count("*").alias("n")), "urls")
    ruled = urls.join(rule_verdicts(urls, rules), ["host", "path"], "left")
    labels = {
        "n_labelled": F.when(F.col("verdict").isNotNull(), F.col("n")).otherwise(0),
        "n_blocked": F.when(F.col("verdict") == "block", F.col("n")).otherwise(0),
    }
    templates = stage(path_templates(ruled.withColumns(labels)), "judged-urls")
    judged = templates.join(template_verdicts(templates), ["host", "template"]).select(
        "host", "path", "rule", F.coalesce("verdict", "template_verdict").alias("verdict"), "template", "blocked_share"
    )
    return rows.join(judged, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")
