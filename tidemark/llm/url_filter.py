"""Accepting or rejecting web addresses by rules, and by character language models where no rule fits.

Two language models, one of accepted and one of rejected addresses, give each
character a probability after the characters before it.  Both know runs of
several lengths, up to whole words, and fall back on the shorter context where
a longer one is rare.  An address is rejected when the mean difference of its
log-likelihoods passes a threshold that separates the addresses with known
verdicts best.  The models are a table that grows with the addresses; all of
it runs as built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

# Characters in a run: the last one is judged after the others.
RUN_LENGTHS = (1, 2, 3, 5, 8)
# A context that occurs less often leaves the judgement to the shorter one.
LEAST_CONTEXT = 5
SMOOTHING = 4.0


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for null and for text without ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def matching_rule(rules: Sequence[UrlRule], value: str) -> Column:
    """``value`` (``name`` or ``verdict``) of the longest rule that fits ``host`` and ``path``, or null."""
    found = [F.when(((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host)))
                    & F.startswith(F.col("path"), F.lit(r.path)), F.lit(getattr(r, value)))
             for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*found, F.lit(None).cast("string"))


def address_text(url: Column) -> Column:
    """What the models read of an address: all that follows ``://``, in lower case."""
    return F.lower(F.regexp_replace(url, r"^(?s).*?://", ""))


def character_runs(text: Column) -> Column:
    """All runs of RUN_LENGTHS characters, overlapping ones too."""
    return F.concat(*[F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}})).")) for n in RUN_LENGTHS])


def fit_weights(labelled: DataFrame, path: str) -> DataFrame:
    """(run, step): how much more a run speaks for rejection than the next shorter one at its end, in thousandths.

    ``labelled`` has ``text``, the boolean ``rejected`` and ``n``, how often the
    address occurs.  A run's weight is the difference of two log-probabilities
    of its last character after the others, each smoothed by that of the next
    shorter run.  The steps of all runs that end at a character add up to the
    weight of the longest one known.  Tables are written below ``path``.
    """
    def total(n: str) -> Column:
        return F.sum(n).over(Window.partitionBy("context"))

    runs = labelled.select("rejected", "n", F.explode(character_runs(F.col("text"))).alias("run")).groupBy("run").agg(
        F.sum(F.when(F.col("rejected"), F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("rejected"), 0).otherwise(F.col("n"))).alias("accepted"))
    length = F.char_length("run")
    counts = stored(
        runs.withColumn("context", F.substring("run", F.lit(1), length - 1)).withColumns({
            "all_rejected": total("rejected"), "all_accepted": total("accepted"),
            "followers": F.count("*").over(Window.partitionBy("context"))})
        .where((length == 1) | (F.col("all_rejected") + F.col("all_accepted") >= LEAST_CONTEXT)), f"{path}/counts")

    def level(rows: DataFrame, smoothing: Column | float, number: int) -> DataFrame:
        """Probabilities smoothed by ``low_rejected`` and ``low_accepted``, and the weight they make."""
        chance = {f"p_{n}": (F.col(n) + smoothing * F.col(f"low_{n}")) / (F.col(f"all_{n}") + smoothing)
                  for n in ("rejected", "accepted")}
        weight = F.round(1000 * F.log(F.col("p_rejected") / F.col("p_accepted"))).cast("long")
        return stored(rows.withColumns(chance).withColumn("weight", weight).select(
            "run", "p_rejected", "p_accepted", "weight", (F.col("weight") - F.col("low_weight")).alias("step")),
            f"{path}/runs-{number}")

    # Single characters are smoothed as if each had occurred once more.
    even = 1 / F.col("followers")
    levels = [level(counts.where(length == 1).withColumns(
        {"low_rejected": even, "low_accepted": even, "low_weight": F.lit(0)}), F.col("followers"), 1)]
    for shorter, number in zip(RUN_LENGTHS, RUN_LENGTHS[1:]):
        low = levels[-1].select(F.col("run").alias("end"), F.col("p_rejected").alias("low_rejected"),
                                F.col("p_accepted").alias("low_accepted"), F.col("weight").alias("low_weight"))
        longer = counts.where(length == number).withColumn("end", F.substring("run", number - shorter + 1, shorter))
        levels.append(level(longer.join(low, "end"), SMOOTHING, number))
    return reduce(DataFrame.unionByName, [x.select("run", "step") for x in levels])


def mean_weights(addresses: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``score`` to rows with ``id`` and ``text``: the mean weight of the text's characters, 0 if none is known."""
    sums = addresses.select("id", F.explode(character_runs(F.col("text"))).alias("run")).join(weights, "run").groupBy(
        "id").agg(F.sum("step").alias("sum"))
    return addresses.join(sums, "id", "left").withColumn(
        "score", F.coalesce("sum", F.lit(0)) / F.char_length("text") / 1000).drop("sum")


def calibrate(scored: DataFrame) -> float | None:
    """The score that parts accepted and rejected rows with fewest errors, as shares of each class.

    Scores are counted in bins of 0.01, each ``n`` times.  None without rows of both classes.
    """
    bins = sorted(scored.groupBy(F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(F.col("score") * 100)))
                                 .cast("int").alias("bin"))
                  .agg(F.sum(F.when(F.col("rejected"), F.col("n")).otherwise(0)),
                       F.sum(F.when(F.col("rejected"), 0).otherwise(F.col("n")))).collect())
    rejected, accepted = sum(r for _, r, _ in bins), sum(a for _, _, a in bins)
    if not rejected or not accepted:
        return None
    # A threshold between two bins makes all of the lower ones accepted; it lies in the middle of the gap.
    best, threshold, missed, kept = 2.0, None, 0, 0
    for (bin_, r, a), (before, _, _) in zip([*bins, (bins[-1][0] + 2, 0, 0)], [(bins[0][0] - 2, 0, 0), *bins]):
        if (errors := missed / rejected + 1 - kept / accepted) < best:
            best, threshold = errors, (before + bin_ + 1) / 200
        missed, kept = missed + r, kept + a
    return threshold


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """Add host, path, rule, score and verdict (``allow`` or ``block``) to each row.

    The longest rule that fits decides.  Rows that no rule fits are judged by
    the models, which learn from all rows that a rule decides: those with a
    score at or over the threshold are blocked.  Null and empty addresses have
    an empty host and path and are allowed, as is everything that no rule fits
    when the rules decide no row of one of the two classes.
    """
    path = new_work_dir(pages.sparkSession, "url-filter")
    parts = with_url_parts(pages).withColumns({
        "rule": matching_rule(rules, "name"), "_known": matching_rule(rules, "verdict"),
        "_url": F.col("url").cast("string")})
    # Each address is read once, however often it occurs; its number is fixed by being written.
    addresses = stored(
        parts.groupBy("_url").agg(F.first(F.col("_known") == "block").alias("rejected"), F.count("*").alias("n")).select(
            F.monotonically_increasing_id().alias("id"), "_url", address_text(F.col("_url")).alias("text"),
            "rejected", "n").where("text <> ''"), f"{path}/addresses")
    weights = fit_weights(addresses.where("rejected is not null"), path)
    scored = stored(mean_weights(addresses, weights), f"{path}/scored")
    threshold = calibrate(scored.where("rejected is not null"))
    judged = F.lit("allow") if threshold is None else F.when(F.col("_score") >= threshold, "block").otherwise("allow")
    return (parts.join(scored.select("_url", F.col("score").alias("_score")), "_url", "left")
            .withColumns({"score": F.coalesce("_score", F.lit(0.0)), "verdict": F.coalesce("_known", judged)})
            .drop("_known", "_url", "_score"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the address of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score")
