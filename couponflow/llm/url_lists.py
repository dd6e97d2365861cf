"""Filter web captures by dated URL lists: each capture meets the entries that held when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponflow.llm.storage import stored


def _parts(url: Column) -> tuple[Column, Column]:
    """Labels of a URL's host, and the segments of its path."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)[^/?#]*([^?#]*)"
    labels = F.split(F.rtrim(F.lower(F.regexp_extract(url, parts, 1)), F.lit(".")), r"\.")
    return labels, F.filter(F.split(F.lower(F.regexp_extract(url, parts, 2)), "/"), lambda s: s != "")


def url_keys(url: str | Column, depth: int | None = None) -> Column:
    """All patterns that cover a URL: its host, every parent domain, and the host with each number of
    leading path segments, up to ``depth`` if no pattern names more. Scheme, user, port, query and
    letter case do not count. A null or hostless URL has none."""
    labels, segments = _parts(F.col(url) if isinstance(url, str) else url)
    host = F.array_join(labels, ".")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(segments if depth is None else F.slice(segments, 1, depth), lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(segments, 1, i + 1), "/")))
    return F.when(host != "", F.concat(domains, paths)).otherwise(F.array().cast("array<string>"))


def entry_key(pattern: str) -> Column:
    """A list entry in the form of ``url_keys``. It may be a URL, or have a slash at its end or ``*.`` before the host."""
    text = F.regexp_replace(F.trim(F.col(pattern)), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    labels, segments = _parts(F.concat(F.lit("//"), F.regexp_replace(text, r"^(?:\*?\.)", "")))
    return F.nullif(F.array_join(F.concat(F.array(F.array_join(labels, ".")), segments), "/"), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated entries (``pattern``, ``verdict``, ``listed_on``) into intervals that do not overlap.

    An entry holds from its day until the next one of its pattern; one without verdict ends the
    listing. Of several on one day, ``block`` comes before other verdicts. Entries without pattern
    or day are ignored.
    """
    known = entries.withColumn("pattern", entry_key("pattern")).where("pattern IS NOT NULL AND listed_on IS NOT NULL").groupBy("pattern", "listed_on")
    daily = known.agg(F.when(F.max(F.coalesce(F.col("verdict") == "block", F.lit(False))), "block").otherwise(F.max("verdict")).alias("verdict"))
    until = F.lead("listed_on").over(Window.partitionBy("pattern").orderBy("listed_on"))
    return daily.withColumn("until", until).where("verdict IS NOT NULL")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (``url``, ``fetched_on`` and others) with the ``pattern`` and ``verdict`` that held
    when they were fetched, the longest pattern first; ``kept`` is false where the verdict is ``block``.

    Captures without URL or day, or without a pattern, are kept. Equal captures are judged once. The
    intervals are stored, so that a join can split patterns that cover very many captures.
    """
    captures = captures.drop("pattern", "verdict", "kept")
    intervals = stored(validity(entries).withColumnRenamed("listed_on", "since"), "url-intervals")
    depth = intervals.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    fetched = captures.select("url", "fetched_on").where("url IS NOT NULL AND fetched_on IS NOT NULL").distinct()
    active = (F.col("fetched_on") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_on") < F.col("until")))
    found = (
        fetched.withColumn("pattern", F.explode(url_keys("url", depth)))
        .join(intervals, "pattern")
        .where(active)
        .groupBy("url", "fetched_on")
        .agg(F.max(F.struct(F.length("pattern"), "pattern", "verdict")).alias("best"))
        .select("url", "fetched_on", "best.pattern", "best.verdict")
    )
    return captures.join(found, ["url", "fetched_on"], "left").select(*(F.col(f"`{c}`") for c in captures.columns), "pattern", "verdict", F.coalesce(F.col("verdict") != "block", F.lit(True)).alias("kept"))
