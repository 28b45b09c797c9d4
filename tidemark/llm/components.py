"""Connected components of links between rows, without bringing links or components together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a long, b long); the component is its smallest id.

    Each round lets every id follow its first neighbour and then merges those
    that met.  First means smallest in every other round, which is quick for
    groups around a small id, and first in a random order in the rounds
    between, which leaves a fraction of the ids whatever the links look like.
    Rounds are written to the shared folder, so a lost executor costs no more
    than its tasks.  Null ends, repeated links and links to oneself are ignored.
    """
    path = new_work_dir(links.sparkSession, "components")
    links = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long"))
                    .where("a <> b").distinct(), f"{path}/links-0")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        n = len(steps)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def turn(column: str):
            turn = F.xxhash64(column, F.lit(n)) if n % 2 else F.col(column)
            return F.struct(turn.alias("turn"), F.col(column).alias("id"))

        first = both.groupBy("a").agg(F.min(turn("b")).alias("first")).select(
            F.col("a").alias("id"), F.least(turn("a"), F.col("first"))["id"].alias("next"))
        steps.append(first := stored(first, f"{path}/steps-{n}"))
        left, right = (first.select(F.col("id").alias(end), F.col("next").alias(f"next_{end}")) for end in "ab")
        links = stored(links.join(left, "a").join(right, "b").select(
            F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
            .where("a <> b").distinct(), f"{path}/links-{n + 1}")
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    roots = steps[-1]
    for step in reversed(steps[:-1]):
        later = roots.select(F.col("id").alias("next"), F.col("next").alias("root"))
        roots = step.join(later, "next", "left").select("id", F.coalesce("root", "next").alias("next"))
    roots = stored(roots, f"{path}/roots")
    smallest = roots.groupBy("next").agg(F.min(F.least("id", "next")).alias("component_id"))
    return stored(roots.join(smallest, "next").select("id", "component_id"), f"{path}/components")
