"""Judge urls by rules and, where none fits, by character language models.

The urls that a rule judges teach two smoothed variable-order Markov models of
bytes, one for accepted and one for rejected urls.  A url without a rule is
accepted if its log-likelihood under the first exceeds that under the second
by a margin per byte.  All of these urls are counted; for the margin, every
fifth is scored by models that have learned from the others only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.context_tree import ContextTree, of_counts, tally, within
from strata.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (verdict, host, path): a rule holds for the host and all its subdomains where the path starts with the rule's.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: A context has statistics of its own if it stands before at least one in so many bytes; this bounds the models' size.
CONTEXT_SHARE = 200_000
#: Steps of a bit per byte in which the margin is sought.
MARGIN_STEPS = 1000


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else null; of equally long ones the first."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, h, p in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        found = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass
class UrlModel:
    """``tree`` has the classes allow and block; ``margin`` is in bits per byte."""
    tree: ContextTree
    margin: float = 0.0

    def preference(self, urls: list[bytes]) -> np.ndarray:
        """How many bits per byte fewer an accepted url's statistics need than a rejected one's."""
        if len(self.tree.labels) < 2:
            return np.full(len(urls), 0.0 if self.tree.labels != ["block"] else -1.0)
        bits = self.tree.code_lengths(urls)
        return (bits[:, 1] - bits[:, 0]) / np.maximum([len(u) for u in urls], 1)


def count_grams(urls: DataFrame, order: int) -> DataFrame:
    """How often each gram (see ``tally``) occurs in the urls of each ``verdict`` and ``held``: these, ``gram`` and ``n``."""
    def count(batches):
        for batch in batches:
            for (verdict, held), part in batch.groupby(["verdict", "held"]):
                grams, n = tally(part["url"].tolist(), order)
                yield pd.DataFrame({"verdict": verdict, "held": held, "gram": grams, "n": n})

    rows = urls.select("verdict", "held", F.col("url").cast("binary").alias("url"))
    counted = rows.mapInPandas(count, "verdict string, held boolean, gram bigint, n bigint")
    return counted.groupBy("verdict", "held", "gram").agg(F.sum("n").alias("n"))


def best_margin(steps: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The cut between ascending ``steps`` with the highest shares of good urls from it on and of bad ones below it."""
    right = 1 - (np.cumsum(good) - good) / good.sum() + (np.cumsum(bad) - bad) / bad.sum()
    best = int(right.argmax())
    return float(steps[best] + steps[max(best - 1, 0)]) / 2


def train(judged: DataFrame, order: int = 4, least: int = 4) -> UrlModel:
    """Fit and calibrate on all different judged urls (``url``, ``verdict``).

    With urls of one verdict only, all urls get that verdict; with none, all are accepted.
    """
    checkpoint_dir(judged.sparkSession)
    urls = judged.where("url is not null").select("verdict", "url").distinct().withColumn("held", F.pmod(F.xxhash64("url"), F.lit(5)) == 0)
    counted = count_grams(urls, order).checkpoint()
    least = max(least, (counted.agg(F.sum("n")).first()[0] or 0) // CONTEXT_SHARE)
    # A context's bytes are above zero, so that its number tells its length.
    lengths = [F.col("gram").bitwiseAND((1 << (8 * (back + 1))) - 1) for back in range(1, order + 1)]
    contexts = counted.select("n", F.explode(F.array_distinct(F.array(*[F.shiftright(x, 8) for x in lengths]))).alias("context"))
    common = contexts.groupBy("context").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("context").toArrow()
    kept = judged.sparkSession.sparkContext.broadcast(np.sort(common["context"].to_numpy()))

    @F.pandas_udf("bigint")
    def shortened(grams: pd.Series) -> pd.Series:
        return pd.Series(within(grams.to_numpy(), kept.value, order))

    table = counted.groupBy("verdict", "held", shortened("gram").alias("gram")).agg(F.sum("n").alias("n")).toArrow().to_pandas()

    def learned(rows: pd.DataFrame) -> UrlModel:
        wide = rows.pivot_table(index="verdict", columns="gram", values="n", aggfunc="sum", fill_value=0)
        return UrlModel(of_counts(list(wide.index), order, wide.columns.to_numpy(np.int64), wide.to_numpy(), least))

    model, others = learned(table), learned(table[~table["held"].astype(bool)])
    if len(others.tree.labels) == 2:
        step = F.round(preference_of(F.col("url"), others) * MARGIN_STEPS).cast("bigint")
        scored = urls.where("held").groupBy(step.alias("step")).agg(
            F.count_if(F.col("verdict") == "allow").alias("good"), F.count_if(F.col("verdict") == "block").alias("bad"))
        found = scored.toArrow().to_pandas().sort_values("step")
        if min(found["good"].sum(), found["bad"].sum()) >= 10:
            model.margin = best_margin(found["step"].to_numpy() / MARGIN_STEPS, found["good"].to_numpy(), found["bad"].to_numpy())
    return model


def preference_of(url: Column, model: UrlModel) -> Column:
    """``UrlModel.preference`` of a url column; a null url counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def preference(urls: pd.Series) -> pd.Series:
        return pd.Series(shared.value.preference(urls.tolist()))

    return preference(F.coalesce(url, F.lit("")).cast("binary"))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Verdict of every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` (allow or block) and ``preference``, the models' difference in
    bits per byte.  A null url is judged as an empty one.
    """
    host, path = host_and_path()
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    model = train(rows.where("found is not null").select("url", "found.verdict"))
    scored = rows.withColumn("preference", preference_of(F.col("url"), model))
    by_model = F.when(F.col("preference") >= model.margin, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", by_model).alias("verdict"), "preference")


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge(spark.read.parquet(f"{root}/pages.parquet"))
