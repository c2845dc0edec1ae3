"""Connected components of links, and the search for those links inside buckets of candidates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import WorkTables, stored


def components(links: DataFrame, tables: WorkTables | None = None) -> DataFrame:
    """``links`` (a, b: long) to (node, component): the smallest node that each linked node reaches.

    Every round hangs each node's neighbours below the smallest of them, first the larger
    neighbours, then the smaller, until all hang directly below it.  Rounds grow with the
    logarithm of the longest chain.  Nodes whose only link is to themselves or to a null are left out.
    The result is the table ``component-edges`` of ``tables``, and holds until the next call with it.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    tables = tables or WorkTables(links.sparkSession)
    while True:
        edges = tables.store(edges, "component-edges")
        # Done once each node hangs below one other, and nothing hangs below such a node.
        ends = edges.select("node", F.lit(1).alias("above"), F.lit(0).alias("below")).union(edges.select("component", F.lit(0), F.lit(1)))
        tangled = ends.groupBy("node").agg((F.sum("above") + F.max("below")).alias("ends")).filter("ends > 1")
        if tangled.count() == 0:
            return edges
        both = edges.toDF("u", "v").union(edges.select("component", "node"))
        least = both.groupBy("u").agg(F.min("v").alias("least"))
        large = both.join(least, "u").filter("v > u").select("v", F.least("u", "least").alias("m"))
        smallest = large.groupBy("v").agg(F.min("m").alias("least"))
        small = large.join(smallest, "v").filter("m <> least").select("m", "least")
        edges = small.union(smallest).toDF("node", "component").distinct()


def rare_keys(sets: DataFrame, percent: int) -> DataFrame:
    """The few rarest members of each set, one of which any similar set shares: key, place, size and left.

    ``sets`` has place and shingles (array<long>, distinct).  Two sets with a Jaccard similarity
    of ``percent`` or more have at least that share of either in common, so whichever order all
    follow, the first ``n - ceil(percent * n) + 1`` members of both meet.  Rarest first, sets
    with many members of their own meet nobody.  ``size`` is n, and ``left`` counts the members
    from this one on that other sets have too.
    """
    members = sets.select("place", F.explode("shingles").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("sets")).filter("sets > 1")
    # Members of one set alone are the rarest of all; they need no order, only their number.
    ordered = members.join(shared, "key").groupBy("place").agg(F.array_sort(F.collect_list(F.struct("sets", "key"))).alias("common"))
    sized = ordered.join(sets.select("place", F.size("shingles").cast("long").alias("size")), "place")
    tried = F.size("common") - F.ceil(F.col("size") * percent / 100) + 1
    first = F.slice("common", F.lit(1), F.greatest(tried, F.lit(0)).cast("int"))
    members = sized.select("place", "size", F.size("common").alias("common"), F.posexplode(first["key"]).alias("at", "key"))
    return members.select("key", "place", "size", (F.col("common") - F.col("at")).cast("long").alias("left"))


def bucket_classes(
    buckets: DataFrame,
    percent: int,
    confirm: Callable[[DataFrame], DataFrame],
    narrow: Callable[[DataFrame], DataFrame],
    links: DataFrame | None = None,
) -> DataFrame:
    """Components of all links between members of the same bucket, without comparing all pairs.

    ``buckets`` has key, place (a node) and places (the bucket's number of nodes, two or more).
    ``confirm`` takes pairs (hub, place) and returns those that are links as (a, b): sets with
    a Jaccard similarity of ``percent`` or more.  ``links`` are links known before.

    First, one hub in each bucket meets all others.  It is the node with the most company in
    all its buckets, so a large group of copies has the same hub nearly everywhere, the one
    most like the rest.  For members that stay in other components (column place), ``narrow``
    gives new buckets by :func:`rare_keys`.  There, members still apart meet more hubs each
    round.  Two sets meet first at their rarest common member, and share no more than what
    either has left from there on; if that is too little, they aren't compared.  A hub that has
    met the whole bucket is done, and so is a bucket in one component, so no link between
    different components is missed.  Returns (node, component).
    """

    def enough(left: Column, sizes: Column) -> Column:
        """Whether sets of these sizes together can be alike with ``left`` members in common."""
        return left * (100 + percent) >= sizes * percent

    def in_components(rows: DataFrame, classes: DataFrame | None, sized: bool = True) -> DataFrame:
        """The rows with their component, of buckets where different components can still be linked."""
        rows = rows.select("key", "place", "size", "left")
        if classes is None:
            rows = rows.withColumn("component", F.col("place"))
        else:
            rows = rows.join(classes.withColumnRenamed("node", "place"), "place", "left").withColumn("component", F.coalesce("component", "place"))
        if sized:
            smallest = rows.groupBy("key").agg(F.min("size").alias("smallest"))
            rows = rows.join(smallest, "key").filter(enough(F.col("left"), F.col("size") + F.col("smallest"))).drop("smallest")
        ends = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return rows.join(ends.filter("low < high").select("key"), "key")

    with WorkTables(buckets.sparkSession) as tables:
        company = buckets.groupBy("place").agg(F.sum("places").alias("left"))
        # Nothing is known of sizes yet, and with none given every pair may be alike.
        live = tables.store(buckets.join(company, "place").select("key", "place", F.lit(0).cast("long").alias("size"), "left", F.col("place").alias("component")), "buckets")
        known, classes, hubs, turn = links, None, 1, 0
        while not live.isEmpty():
            first = Window.partitionBy("key").orderBy(F.desc("left"), "place")
            ranked = live.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= hubs)
            chosen = tables.store(ranked.select("key", F.col("place").alias("hub"), F.col("component").alias("own"), F.col("size").alias("hub_size"), F.col("left").alias("hub_left")), "hubs")
            later = (F.col("left") < F.col("hub_left")) | ((F.col("left") == F.col("hub_left")) & (F.col("place") > F.col("hub")))
            alike = enough(F.least("left", "hub_left"), F.col("size") + F.col("hub_size"))
            pairs = live.join(chosen, "key").filter(later & alike & (F.col("component") != F.col("own"))).select("hub", "place").distinct()
            new = tables.store(confirm(pairs), "links")
            rest = live.join(chosen.select("key", F.col("hub").alias("place")), ["key", "place"], "left_anti")
            if not new.isEmpty():
                classes = components(new if known is None else known.union(new), tables)
                known = classes.toDF("a", "b")  # they link the same nodes as all links so far
            if turn == 0:
                rest = tables.store(in_components(rest, classes, sized=False).select("place").distinct(), "places-apart")
                if rest.isEmpty():
                    break
                rest = narrow(rest)
            else:
                hubs *= 32
            live = tables.store(in_components(rest, classes), "buckets")
            turn += 1
        if classes is None:
            empty = buckets.select(F.col("place").alias("a"), F.col("place").alias("b")).limit(0)
            classes = components(empty if known is None else known, tables)
        return stored(classes, "classes")
