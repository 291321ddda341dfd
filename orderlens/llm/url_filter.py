"""Judge page addresses by rules, and those without a rule by path templates learned from the others.

Paths are generalised into templates host by host: a segment that holds digits, or that takes very
many values below one branch, becomes ``*``. Pages that a rule decides label their template. Branches that differ
only in their last named segment are siblings. Those whose share of blocked pages doesn't differ from
their siblings' beyond chance are merged with them, and a branch without labels takes the share of its
labelled siblings. A page without a rule is blocked when the smoothed share of its branch is over a half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import save

# The last segment of a template that is not general.
LAST_NAMED = r"(?<![^/*])[^/*]++(?=[/*]*$)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """The host after the first ``://`` with A-Z lower-cased, and the path up to ``?`` or ``#``; else both empty."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_for(host: F.Column, path: F.Column, rules: list[tuple[str, str]]) -> tuple[F.Column, F.Column]:
    """The longest fitting rule and its verdict, or nulls.

    ``rules`` holds ``(verdict, "host/path")``. A rule fits its host and every subdomain when the
    path starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):  # later ones take precedence
        domain, _, start = text.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + domain)) & F.startswith(path, F.lit("/" + start))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def path_templates(paths: DataFrame, levels: int, most_values: int) -> DataFrame:
    """Add ``template`` to rows with ``host`` and ``segments``; segments after ``levels`` become one ``**``."""
    paths = paths.withColumn("template", F.lit(""))
    for level in range(levels):
        segment = F.get("segments", F.lit(level))
        values = paths.groupBy("host", "template").agg(F.approx_count_distinct(segment).alias("values"))
        general = F.when(segment.rlike("[0-9]") | (F.col("values") > most_values), F.lit("*")).otherwise(segment)
        paths = paths.join(values, ["host", "template"]).withColumn(
            "template", F.when(segment.isNull(), F.col("template")).otherwise(F.concat_ws("/", "template", general))
        )
        paths = save(paths.drop("values"), "path-templates")
    deeper = F.when(F.size("segments") > levels, F.lit("/**")).otherwise(F.lit(""))
    return paths.withColumn("template", F.concat("template", deeper))


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
    levels: int = 4, most_values: int = 50, prior: float = 0.25, weight: float = 4.0,
) -> DataFrame:
    """One row per input row: the id, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_share``.

    Smoothing counts ``weight`` more pages, of which the share ``prior`` is blocked. For a branch without
    labels each sibling counts as one page, however many it has: by default two blocked siblings leave
    it allowed, three block it. A null address has an empty host and path and is allowed. Very long
    addresses are judged as a whole. Null ids and repeated rows are kept; other columns, such as the
    page's content, are not read. No rows give no rows.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "decided": verdict})

    is_labelled, is_blocked = F.col("decided").isNotNull().cast("int"), (F.col("decided") == "block").cast("int")
    counts = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    paths = rows.groupBy("host", "path").agg(
        F.sum(is_labelled).alias("labelled"), F.sum(F.coalesce(is_blocked, F.lit(0))).alias("blocked")
    )
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    paths = path_templates(paths.withColumn("segments", segments), levels, most_values)

    own = F.try_divide("blocked", "labelled")
    branches = paths.groupBy("host", "template").agg(*counts).withColumns({"family": F.regexp_replace("template", LAST_NAMED, "*"), "own": own})
    families = branches.groupBy("host", "family").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"),
        F.count("own").alias("siblings"), F.coalesce(F.sum("own"), F.lit(0.0)).alias("blocked_siblings"),
    )
    whole = F.try_divide("all_blocked", "all_labelled")
    spread = F.sqrt(F.try_divide(whole * (1 - whole), "labelled"))
    alike = F.abs(F.col("own") - whole) <= 2 * spread  # within two standard errors
    pooled = lambda own, merged, inherited: (
        F.when(F.col("labelled") == 0, F.col(inherited)).when(alike, F.col(merged)).otherwise(F.col(own))
    )
    blocked, labelled = pooled("blocked", "all_blocked", "blocked_siblings"), pooled("labelled", "all_labelled", "siblings")
    share = (blocked + weight * prior) / (labelled + weight)
    judged = branches.join(families, ["host", "family"]).select("host", "template", share.alias("blocked_share"))
    judged = paths.select("host", "path", "template").join(judged, ["host", "template"]).select("host", "path", "blocked_share")
    learned = F.when(F.col("blocked_share") > 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return rows.join(judged, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "blocked_share"
    )
