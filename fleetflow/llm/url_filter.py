"""Judge URLs: by rules first, then by how good the pages under the same path template are.

Every host has a tree of path segments.  Numbers in a segment read as 0; segments
that lead to few pages are variable and become a wildcard; branches whose pages are
alike in labels and in what follows are merged.  What a page's path reads like in
its host's tree is its template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fleetflow.llm.shared_folder import write_and_read

# Words that name unwanted offers in addresses; parts of host names and paths are compared with them.
UNWANTED_WORDS = (
    "ads adserver adult bet bets betting casino escort gambling jackpot lottery nude payday pharmacy pills poker porn "
    "replica sex slots spam spyware torrent viagra warez xxx"
).split()
LEVELS = 4
LEAST_PAGES = 20
LEAST_SHARE = 0.01
CLOSENESS = 1.36  # of two shares, in units of 1/sqrt(pages): alike branches differ by more once in twenty
PURITY = 0.5
COUNTS = ("pages", "labelled", "good", "ends", "numbers")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the rules (``host/path``) that fits a host or its parent domains and the start of the path; else null.

    Of rules of equal length, the one with the longer host wins.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), -r.find("/"), r)):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def names_unwanted(host: Column, path: Column, words: list[str] = UNWANTED_WORDS) -> Column:
    """True if a part of the host or path, between any signs, is one of the words."""
    parts = F.split(F.lower(F.concat_ws("/", host, path)), "[^a-z]+")
    return F.arrays_overlap(parts, F.array(*map(F.lit, words)))


def alike(one: dict, other: dict) -> bool:
    """True unless two branches differ, beyond chance, in their share of good labels, of paths that end or of numbers that follow."""
    for part, whole in (("good", "labelled"), ("ends", "pages"), ("numbers", "pages")):
        n, m = one[whole], other[whole]
        if n and m and abs(one[part] / n - other[part] / m) > CLOSENESS * (n**-0.5 + m**-0.5):
            return False
    return True


def merge_branches(branches: list[dict]) -> list[tuple[str, str]]:
    """(segment, name of its merged branch); branches are compared in order of their share of good labels."""
    groups: list[dict] = []
    for branch in sorted(branches, key=lambda b: (b["good"] / max(b["labelled"], 1), b["segment"])):
        if groups and alike(groups[-1], branch):
            groups[-1]["segments"].append(branch["segment"])
            for count in COUNTS:
                groups[-1][count] += branch[count]
        else:
            groups.append(branch | {"segments": [branch["segment"]]})
    return [(segment, "|".join(sorted(g["segments"]))) for g in groups for segment in g["segments"]]


def _name_branches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(r["host"], r["template"], *named) for r in batch.to_pylist() for named in merge_branches(r["branches"])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else [[]] * 4)], ["host", "template", "segment", "branch"])


def _descend(paths: DataFrame, level: int) -> DataFrame:
    """Add a level to the template of every path that reaches it."""
    follows = F.coalesce(F.get("segments", F.lit(level + 1)), F.lit(""))
    here = paths.where(F.size("segments") > level).groupBy("host", "template", F.get("segments", F.lit(level)).alias("segment")).agg(
        *(F.sum(c).alias(c) for c in ("pages", "labelled", "good")),
        F.sum(F.when(follows == "", F.col("pages")).otherwise(0)).alias("ends"),
        F.sum(F.when(follows.contains("0"), F.col("pages")).otherwise(0)).alias("numbers"),
    )
    nodes = here.groupBy("host", "template").agg(F.sum("pages").alias("all_pages"))
    common = here.where(F.col("pages") >= LEAST_PAGES).join(nodes, ["host", "template"]).where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
    # A node has 1 / LEAST_SHARE common branches at most.
    branches = common.groupBy("host", "template").agg(F.collect_list(F.struct("segment", *COUNTS)).alias("branches"))
    named = branches.mapInArrow(_name_branches, "host string, template string, segment string, branch string")
    longer = F.when(F.col("segment").isNotNull(), F.concat("template", F.lit("/"), F.coalesce("branch", F.lit("*")))).otherwise(F.col("template"))
    joined = paths.withColumn("segment", F.get("segments", F.lit(level))).join(named, ["host", "template", "segment"], "left")
    return write_and_read(joined.withColumn("template", longer).select(paths.columns))


def path_templates(pages: DataFrame) -> DataFrame:
    """Template and purity of all paths of ``pages`` (``host``, ``segments``, ``good``: true, false or null)."""
    paths = write_and_read(pages.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("good").alias("labelled"), F.count_if("good").alias("good"), F.lit("").alias("template")))
    for level in range(LEVELS):
        paths = _descend(paths, level)
    labelled, good = paths.agg(F.sum("labelled"), F.sum("good")).first()
    usual = good / labelled if labelled else 1.0
    purity = (F.sum("good") + usual) / (F.sum("labelled") + 1)
    templates = paths.groupBy("host", "template").agg(purity.alias("purity"))
    return paths.select("host", "segments", "template").join(templates, ["host", "template"])


def judge_urls(
    pages: DataFrame, block: list[str], allow: list[str], url_column: str = "url", good: Column | None = None, purity: float = PURITY
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` (allow or block) to every page.

    The longest rule of ``block`` and ``allow`` (host/path, for the host and all its subdomains) decides; there
    should be no more than some hundred.  Where none fits, a page is blocked if the purity of its
    template is below ``purity``: the share of good pages among the labelled ones, counted together
    with one page of the usual share.  ``good`` labels pages true, false or null (unknown); by default an address
    is bad if it holds one of ``UNWANTED_WORDS``.

    A null or odd URL has an empty host and path, which count as a host of their own.
    Repeated rows are judged each; existing columns of the new names are replaced.  Segments after the
    fourth do not part templates.  All tables but the pages are aggregated first; a host with many pages is
    split by adaptive joins.
    """
    host, path = host_of(F.col(url_column)), path_of(F.col(url_column))
    segments = F.filter(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda s: s != "")
    more = F.when(F.size(segments) > LEVELS, F.array(F.lit("more"))).otherwise(F.array().cast("array<string>"))
    key = F.concat(F.slice(segments, 1, LEVELS), more)
    label = ~names_unwanted(host, path) if good is None else good
    templates = path_templates(pages.select(host.alias("host"), key.alias("segments"), label.alias("good")))

    kept = pages.drop("host", "path", "rule", "template", "purity", "verdict")
    rule = longest_rule(F.col("page.host"), F.col("page.path"), [*block, *allow])
    rows = kept.select(F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row"), F.struct(host.alias("host"), path.alias("path")).alias("page"), key.alias("key"))
    rows = rows.join(templates, (F.col("page.host") == templates["host"]) & (F.col("key") == templates["segments"]), "left")
    by_rule = F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
    by_template = F.when(F.col("purity") < purity, "block").otherwise("allow")
    return rows.select("row.*", "page.host", "page.path", rule.alias("rule"), "template", "purity").withColumn("verdict", F.coalesce(by_rule, by_template))
