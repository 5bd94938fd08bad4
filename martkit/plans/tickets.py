"""How long tickets stay open, and through whose hands they go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.config import ensure_checkpoint_dir

# Links followed between two looks at how much is left to distribute.
STEPS = 8


def resolution_survival(issues: DataFrame) -> DataFrame:
    """Share of tickets still open after a number of days, per priority: the Kaplan-Meier estimate.

    ``issues`` holds the current tickets with ``days_to_resolve`` (the age so far while open).  An open ticket counts as
    at risk up to its age, and leaves afterwards, instead of being left out or taken for resolved.  Tickets are
    counted per age first, so the ordered pass runs over ages, not tickets.
    """
    ages = (issues.groupBy("priority_label", F.greatest("days_to_resolve", F.lit(0)).cast("int").alias("days"))
            .agg(F.count("*").alias("tickets"), F.count_if("is_resolved").alias("resolved")))
    priority = Window.partitionBy("priority_label")
    older = priority.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    younger = priority.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = ages.withColumn("at_risk", F.sum("tickets").over(older)).where("resolved > 0")
    stays = 1 - F.col("resolved") / F.col("at_risk")
    return at_risk.select("priority_label", "days", "at_risk", "resolved", F.product(stays).over(younger).alias("share_open"))


def ticket_links(issues: DataFrame) -> DataFrame:
    """``sender``, ``receiver`` and ``links``: tickets from their reporter to their assignee, and sub-tasks from the
    parent's assignee to their own.  Links without an end, or from a person to themselves, don't count."""
    reported = issues.select(F.col("reporter").alias("sender"), F.col("assignee").alias("receiver"))
    parents = issues.select(F.col("issue_id").alias("parent_issue_id"), F.col("assignee").alias("sender"))
    handed_on = issues.join(parents, "parent_issue_id").select("sender", F.col("assignee").alias("receiver"))
    return (reported.unionAll(handed_on).where("sender != receiver").groupBy("sender", "receiver")
            .agg(F.count("*").alias("links")))


def flow_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``person``, ``links_in``, ``links_out`` and ``flow_rank``, the PageRank weighted by links, of all ends of ``links``.

    Everyone starts with one unit and sends ``damping`` times what arrives along their links; the rank is what has
    passed through a person, scaled to add up to 1.  What people without outgoing links would spread evenly over
    everyone only adds to the starting unit, which the scaling takes out.  The search ends when all that is still on
    its way could not change anyone by more than the ``tolerance``.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    links = links.checkpoint()
    people = (links.select(F.col("sender").alias("person"), F.lit(0).alias("links_in"), F.col("links").alias("links_out"))
              .unionAll(links.select("receiver", "links", F.lit(0))).groupBy("person")
              .agg(F.sum("links_in").alias("links_in"), F.sum("links_out").alias("links_out")).checkpoint())
    # Each person also hands their own total on to themselves, so that a step reads the state once.
    shares = (links.join(people.select(F.col("person").alias("sender"), "links_out"), "sender")
              .select(F.col("sender").alias("person"), "receiver", (F.col("links") / F.col("links_out") * damping).alias("share"))
              .unionAll(people.select("person", F.col("person").alias("receiver"), F.lit(None).cast("double"))).checkpoint())
    state = people.select("person", F.lit(1.0).alias("moving"), F.lit(1.0).alias("total"))
    while True:
        for _ in range(STEPS):
            arrived = F.sum(F.coalesce(F.col("share") * F.col("moving"), F.lit(0.0)))
            state = (state.join(shares, "person").groupBy(F.col("receiver").alias("person"))
                     .agg(arrived.alias("moving"), (F.sum(F.when(F.col("share").isNull(), F.col("total"))) + arrived).alias("total")))
        state = state.checkpoint()
        left, everything = state.agg(F.sum("moving"), F.sum("total")).first()
        if not left or left * damping / (1 - damping) <= tolerance:
            break
    return people.join(state, "person").select(
        "person", "links_in", "links_out", (F.col("total") / F.lit(everything or 1.0)).alias("flow_rank"))
