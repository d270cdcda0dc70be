"""Priority allocation of capacity-limited items (serial dictatorship, in rounds).

Students are served one at a time in priority order, each taking its
best-ranked choice that still has a seat. With one priority order shared by
all items, that outcome equals student-proposing deferred acceptance (Gale and
Shapley, 1962), which runs in set form:

1. every item keeps a cutoff, the worst priority it still admits (open at first);
2. every student proposes to its best-ranked choice whose cutoff it meets;
3. an item with more proposers than seats tightens its cutoff to the priority
   of its ``seats``-th best proposer;
4. repeat until no item is oversubscribed; the proposals are the allocation.

Only students whose subject has just turned them away propose again; all others keep their place.
The seats-th best proposer of a popular item is found without sorting all of its proposers: they
are first counted per priority level and block of student ids, a running sum over
these finds the block where the seats run out, and only that block's students are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.session import checkpointed

def priority(level: Column, student: Column) -> Column:
    """Sortable priority: smaller is served first (level ascending, then student id)."""
    return F.struct(level.alias("level"), student.alias("student"))


#: Students with ids in one block of this size are ranked together.
BLOCK = 4096


def allocate(choices: DataFrame, capacity: DataFrame) -> DataFrame:
    """Allocate students to items.

    ``choices``: student, item, rank, level (smaller level = higher priority;
    one level per student). ``capacity``: item, seats. Returns student, item.
    """
    seats = checkpointed(capacity.filter(F.col("seats") > 0).select("item", "seats"))
    block = F.floor(F.col("student") / BLOCK).alias("block")
    offers = choices.join(seats.select("item"), "item", "left_semi").select(
        "student", "item", "rank", "level", block, priority(F.col("level"), F.col("student")).alias("prio")
    )
    offers = checkpointed(offers.repartition("student"))
    cutoffs = seats.select("item", F.lit(None).cast(offers.schema["prio"].dataType).alias("cutoff"))
    place = ["item", "level", "block"]
    seekers, held = offers, None
    while True:
        admitted = seekers.join(cutoffs, "item").filter(F.col("cutoff").isNull() | (F.col("prio") <= F.col("cutoff")))
        proposals = admitted.groupBy("student").agg(F.min_by(F.struct(*place, "prio"), F.struct("rank", "item")).alias("p")).select("student", "p.*")
        held = checkpointed(proposals if held is None else held.unionByName(proposals))
        # The block in which each oversubscribed item gives away its last seat.
        counts = held.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).join(seats, "item")
        upto = F.sum("n").over(Window.partitionBy("item").orderBy("level", "block"))
        last = counts.withColumn("upto", upto).withColumn("demand", F.sum("n").over(Window.partitionBy("item"))).filter(
            (F.col("demand") > F.col("seats")) & (F.col("upto") >= F.col("seats")) & (F.col("upto") - F.col("n") < F.col("seats"))
        )
        ranked = held.join(last.select(*place, (F.col("seats") - F.col("upto") + F.col("n")).alias("left")), place)
        ranked = ranked.withColumn("position", F.row_number().over(Window.partitionBy("item").orderBy("prio")))
        tighter = checkpointed(ranked.filter(F.col("position") == F.col("left")).select("item", F.col("prio").alias("last_in")))
        if tighter.isEmpty():
            return held.select("student", "item")
        judged = held.join(tighter, "item", "left")
        turned_away = F.col("last_in").isNotNull() & (F.col("prio") > F.col("last_in"))
        seekers = offers.join(judged.filter(turned_away).select("student"), "student", "left_semi")
        held = judged.filter(~turned_away).select("student", *place, "prio")
        cutoffs = checkpointed(cutoffs.join(tighter, "item", "left").select("item", F.coalesce("last_in", "cutoff").alias("cutoff")))
