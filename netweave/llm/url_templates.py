"""URL verdicts from path templates, with DataFrame functions alone.

The URLs of a host form a tree of path segments. Segments with digits are variable and
become ``*``. Level by level, a branch whose share of bad labels does not differ
significantly from that of its siblings joins them under ``*``, and so does a branch
without labels: a new page gets the verdict of the pages like it. A template is blocked
when its smoothed share of bad labels reaches ``BLOCKED_SHARE``: each template begins
with ``PRIOR_PAGES`` pages of the share that all labelled pages have.

Only counts by host and path are shuffled for the tree, and each level is stored; the join
back to the pages has one row per path on its other side, so Spark can split a host of any
size. A node is finished when no branch below it could stand for itself.

Explicit rules come first: a rule fits its host and all subdomains if the path starts
with the rule's; the longest that fits decides, and of equally long ones the first.

Defined results for odd rows: a null URL, or one without ``://``, has an empty host and path and is
judged like any other; unlabelled templates have the common share; null labels count as
none. Repeated rows are judged each; columns named like the results are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from netweave.llm.components import stored
from netweave.session import run_folder

BLOCKED_SHARE = 0.5
PRIOR_PAGES = 10
#: Standard errors by which a branch must differ to stand for itself.
DIFFERENT = 2.58

#: A path segment with a digit.
_VARIABLE = r"(?<![^/])[^/0-9]*+[0-9][^/]*+"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    found = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(found, _URL, 1), _CAPITALS, _SMALL), F.regexp_extract(found, _URL, 2)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; rules are (verdict, host/path)."""
    none = F.lit(None).cast("string")
    name, verdict = none, none
    for action, rule in sorted(rules, key=lambda r: len(r[1])) if rules else []:
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, action).otherwise(verdict)
    return name, verdict


def _branched(paths: DataFrame, level: int) -> DataFrame:
    """``paths`` with the level's branch added to ``template``, or ``*`` where it is like its siblings."""
    node = ["host", "template"]
    paths = paths.withColumn("branch", F.split_part("shape", F.lit("/"), F.lit(level + 2)))
    own = paths.where("labelled > 0").groupBy(*node, "branch").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k"))
    all_ = own.groupBy(*node).agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    rest, share = F.col("all_n") - F.col("n"), F.col("all_k") / F.col("all_n")
    error = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / rest))
    apart = F.abs(F.col("k") / F.col("n") - (F.col("all_k") - F.col("k")) / rest) > DIFFERENT * error
    alone = (own.join(all_, node).where(F.when(rest > 0, apart).otherwise(F.lit(False)))
             .select(*node, "branch", F.col("branch").alias("name")))
    return paths.join(alone, [*node, "branch"], "left").select(
        "host", "shape", F.concat_ws("/", "template", F.coalesce("name", F.lit("*"))).alias("template"), "labelled", "bad")


def _nodes(paths: DataFrame, level: int, common: float | None) -> DataFrame:
    """The labelled templates so far: whether they have to be told apart further, and whether they are blocked."""
    n, k = F.col("n"), F.col("k")
    # Among so few pages, or pages all alike, no branch can differ significantly.
    undecided = (k > 0) & (k < n) & (n > DIFFERENT ** 2) & (F.col("depth") > level)
    smoothed = (k + PRIOR_PAGES * F.lit(common).cast("double")) / (n + PRIOR_PAGES)
    return (paths.where("labelled > 0").groupBy("host", "template")
            .agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k"), F.max(F.size(F.split("shape", "/")) - 1).alias("depth"))
            .select("host", "template", undecided.alias("open"), (smoothed >= BLOCKED_SHARE).alias("blocked")))


def _blocked(paths: DataFrame) -> DataFrame:
    """(host, shape) of the paths whose template is blocked."""
    folder = run_folder(paths.sparkSession, "url-templates")
    paths = stored(paths.withColumn("template", F.lit("")), f"{folder}/paths-0")
    common = paths.agg(F.try_divide(F.sum("bad"), F.sum("labelled"))).first()[0]
    found, level = [], 0
    while True:
        nodes = stored(_nodes(paths, level, common), f"{folder}/nodes-{level}")
        found.append(paths.join(nodes.where("blocked and not open"), ["host", "template"]).select("host", "shape"))
        if nodes.where("open").isEmpty():
            return reduce(DataFrame.union, found)
        undecided = paths.join(nodes.where("open"), ["host", "template"], "left_semi")
        level += 1
        paths = stored(_branched(undecided, level - 1), f"{folder}/paths-{level}")


def judge(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of ``url``.

    ``labels`` has ``url`` and ``bad`` (boolean) of labelled pages.
    """
    host, path = host_and_path(F.col("url"))

    def shaped(frame: DataFrame) -> DataFrame:
        return (frame.withColumns({"host": host, "path": path})
                .withColumn("_shape", F.regexp_replace("path", _VARIABLE, "*")))

    known = shaped(labels.where("bad is not null").select("url", "bad")).select(
        "host", "_shape", F.lit(1).alias("labelled"), F.col("bad").cast("int").alias("bad"))
    every = shaped(pages.select("url")).select("host", "_shape", F.lit(0).alias("labelled"), F.lit(0).alias("bad"))
    blocked = _blocked(known.union(every).groupBy("host", F.col("_shape").alias("shape"))
                       .agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")))
    verdicts = blocked.select("host", F.col("shape").alias("_shape"), F.lit(True).alias("_blocked"))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rule, decided = fitting_rule(F.col("host"), F.col("path"), rules)
    return (shaped(pages.select(kept)).join(verdicts, ["host", "_shape"], "left")
            .select(*kept, "host", "path", rule.alias("rule"),
                    F.coalesce(decided, F.when(F.col("_blocked"), "block").otherwise("allow")).alias("verdict")))
