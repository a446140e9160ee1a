"""Connect similar rows that meet in regions, without comparing all pairs of a large group.

A similarity join first gives every row the regions in which a partner could meet it. Here each
region is joined by pivots: one member is compared with all others, the linked ones join its
component, and regions whose members all belong to one component are finished. What is left
after a few rounds is compared pair by pair, but only across components and only where the
distances to the pivot allow a link (triangle inequality). So no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import settled, written

ROUNDS = 2


def components(edges: DataFrame) -> DataFrame:
    """``id`` and the smallest id connected with it, for every end ``a`` or ``b`` of an edge.

    Edges are drawn alternately to the smallest neighbour among larger and among smaller ids
    until only stars are left, which takes few rounds even for long chains.
    """
    def towards_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        return pairs.join(least, "u")

    edges = written(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                              F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.*")
        large = towards_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v").distinct()
        small = towards_least(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u != v").distinct()
        edges = written(small.select(F.col("v").alias("a"), F.col("u").alias("b")), "edges")
    return edges.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("component")).distinct()


def _met(members: DataFrame) -> DataFrame:
    """The ``members`` whose region holds another id."""
    busy = members.groupBy("region").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return written(members.join(busy.select("region"), "region", "left_semi").dropDuplicates(["region", "id"]), "regions")


def shared_regions(members: DataFrame, classes: Callable[[Column], Column] | None = None) -> DataFrame:
    """The ``members`` (region, id, info) that meet another id, each set of members only once.

    ``classes`` may give an array of classes from a row's info; only rows with a common class meet.
    """
    met = _met(members)
    if classes:
        met = _met(met.withColumn("class", F.explode(classes(F.col("info")))).select(F.xxhash64("region", "class").alias("region"), "id", "info"))
    sets = met.groupBy("region").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id", "info")).alias("x"), F.sum(F.shiftright("id", 24)).alias("s"))
    return written(met.join(sets.groupBy("n", "x", "s").agg(F.min("region").alias("region")).select("region"), "region", "left_semi"), "regions")


def link_regions(members: DataFrame, possible: Callable[[Column, Column], Column], prepare: Callable[[DataFrame], Callable[[DataFrame], DataFrame]],
                 radius: float, rounds: int = ROUNDS, classes: Callable[[Column], Column] | None = None,
                 shared: bool = False) -> DataFrame:
    """Components (``id``, ``component``) of the links among members of common regions.

    ``members``: region, id and ``info``, a struct from which ``possible`` tells cheaply that two
    rows may be linked; the member with the least ``info`` is its region's first pivot.
    ``prepare`` gets the ids that met and returns a function that adds ``distance``, a metric, to
    pairs ``a``, ``b``; a distance of at most ``radius`` is a link, and pairs that it leaves out or gives no distance are none.
    Pairs also name the least ``region`` in which they met; rows that are much alike mostly meet in the same few.
    ``shared`` says that ``members`` are stored and come from :func:`shared_regions`.
    """
    left = (members if shared else shared_regions(members, classes)).withColumn("near", F.lit(None).cast("double")).withColumn("color", F.col("id"))
    measure, links = prepare(left.select("id").distinct()), None

    def measured(pairs: DataFrame) -> DataFrame:
        once = pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.min("region").alias("region"))
        return written(measure(once), "distances")

    def joined(found: DataFrame) -> DataFrame:
        nonlocal links
        new = found.where(F.col("distance") <= radius).select("a", "b")
        links = new if links is None else links.unionByName(new)
        return written(components(links), "components")

    def mixed(colored: DataFrame) -> DataFrame:
        several = colored.groupBy("region").agg(F.min("color").alias("low"), F.max("color").alias("high")).where("low < high")
        return colored.join(several.select("region"), "region", "left_semi")

    for _ in range(rounds):
        pivots = left.groupBy("region").agg(F.min(F.struct("info", "id")).alias("pivot"))
        facing = left.join(pivots, "region").where(F.col("id") != F.col("pivot.id"))
        pairs = facing.where(possible(F.col("info"), F.col("pivot.info"))).select("region", F.col("id").alias("x"), F.col("pivot.id").alias("y"))
        found = measured(pairs)
        done = joined(found)
        seen = facing.withColumn("a", F.least("id", "pivot.id")).withColumn("b", F.greatest("id", "pivot.id")).join(found, ["a", "b"], "left")
        colored = (seen.select("region", "id", "info", F.col("distance").alias("near")).join(done, "id", "left")
                   .withColumn("color", F.coalesce("component", "id")).drop("component"))
        left = settled(lambda: mixed(written(colored, "regions")), "regions")
        if left.isEmpty():
            return done
    one = left.select("region", F.col("id").alias("x"), F.col("info").alias("x_info"), F.col("near").alias("x_near"), F.col("color").alias("x_color"))
    two = left.select("region", F.col("id").alias("y"), F.col("info").alias("y_info"), F.col("near").alias("y_near"), F.col("color").alias("y_color"))
    apart = F.coalesce(F.abs(F.col("x_near") - F.col("y_near")) <= radius + 1e-9, F.lit(True))
    pairs = one.join(two, "region").where((F.col("x_color") < F.col("y_color")) & apart & possible(F.col("x_info"), F.col("y_info")))
    return joined(measured(pairs.select("region", "x", "y")))
