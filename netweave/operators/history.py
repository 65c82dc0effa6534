"""States over time: what changes between versions, and the next event after each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netweave.operators.intent import COMPARED_FIELDS


def with_next(rows: DataFrame, key: list[str], at: str, event: Column, name: str, same_time: bool = False) -> DataFrame:
    """Add ``name``: the time of the first row with ``event`` after each row of the same key.

    With ``same_time`` a row at the very same time counts too. The event is looked for within
    the same hour and, failing that, among the first events of later hours, so a key with very
    many rows is not ordered in one task. Key columns must not be null.
    """
    rows = rows.withColumn("_hour", F.date_trunc("hour", at)).withColumn("_event", F.when(event, F.col(at)))
    # Latest first, so that each frame only grows.
    here = (Window.partitionBy(*key, "_hour").orderBy(F.unix_micros(at).desc())
            .rangeBetween(Window.unboundedPreceding, 0 if same_time else -1))
    later = Window.partitionBy(*key).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*key, "_hour").agg(F.min("_event").alias("_first")).select(
        *key, "_hour", F.min("_first").over(later).alias("_later"))
    return (rows.withColumn("_here", F.min("_event").over(here)).join(hours, [*key, "_hour"])
            .withColumn(name, F.coalesce("_here", "_later")).drop("_hour", "_event", "_here", "_later"))


def interface_changes(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """(host, interface, field, changed_at, value) for what each version changes; a host's first changes nothing.

    ``versions`` has (host, at), ``facts`` (host, at, interface, intent). Each fact stands for the
    new state in its own version and for the old state in the next one.
    """
    first = versions.groupBy("host").agg(F.min("at").alias("first_at"))
    sequence = with_next(versions, ["host"], "at", F.lit(True), "next_at").join(first, "host")
    states = facts.join(sequence, ["host", "at"]).select("host", "interface", "intent", F.inline(F.array(
        F.struct(F.when(F.col("at") > F.col("first_at"), F.col("at")).alias("changed_at"), F.lit(True).alias("is_new")),
        F.struct(F.col("next_at").alias("changed_at"), F.lit(False).alias("is_new"))))).where("changed_at is not null")
    met = states.groupBy("host", "interface", "changed_at").agg(
        F.first(F.when(~F.col("is_new"), F.col("intent")), ignorenulls=True).alias("old"),
        F.first(F.when(F.col("is_new"), F.col("intent")), ignorenulls=True).alias("new"))
    presence = F.array(F.struct(F.lit("presence").alias("field"), F.when(F.col("new").isNotNull(), "present").alias("value")))
    differing = F.array_compact(F.array(*(F.when(
        ~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.struct(F.lit(f).alias("field"), F.col(f"new.{f}").alias("value")))
        for f in COMPARED_FIELDS)))
    return met.select("host", "interface", "changed_at", F.inline(
        F.when(F.col("old").isNull() | F.col("new").isNull(), presence).otherwise(differing))).select(
        "host", "interface", "field", "changed_at", "value")


def with_superseded(changes: DataFrame) -> DataFrame:
    """Add ``superseded_at``: when the changed field changes again, or the interface appears or leaves."""
    key = ["host", "interface", "field"]
    gone = changes.where("field = 'presence' and value is null").select(
        "host", "interface", F.explode(F.array(*(F.lit(f) for f in COMPARED_FIELDS))).alias("field"), "changed_at",
        F.lit(None).cast("string").alias("value"), F.lit(False).alias("is_change"))
    events = changes.withColumn("is_change", F.lit(True)).unionByName(gone)
    return with_next(events, key, "changed_at", F.lit(True), "superseded_at").where("is_change").drop("is_change")


def running_states(changes: DataFrame, files: DataFrame, facts: DataFrame) -> DataFrame:
    """(host, interface, field, at, value) as seen in uploads, for interfaces with changes.

    ``files`` has (host, upload_id, at) for every upload with a file for the host, ``facts``
    (host, upload_id, interface, other). Where an interface was removed, uploads without it count too.
    """
    seen = F.array(F.struct(F.lit("presence").alias("field"), F.lit("present").alias("value")), *(
        F.struct(F.lit(f).alias("field"), F.col(f"other.{f}").alias("value")) for f in COMPARED_FIELDS))
    changed = changes.select("host", "interface").distinct()
    held = (facts.join(changed, ["host", "interface"], "left_semi").join(files, ["host", "upload_id"])
            .select("host", "interface", "at", F.inline(seen)))
    removed = changes.where("field = 'presence' and value is null").select("host", "interface").distinct()
    lacking = (removed.join(files, "host").join(facts, ["host", "upload_id", "interface"], "left_anti")
               .select("host", "interface", "at", F.lit("presence").alias("field"), F.lit(None).cast("string").alias("value")))
    return held.unionByName(lacking)


def with_deployed(changes: DataFrame, seen: DataFrame) -> DataFrame:
    """Add ``deployed_at``: when a changed value was first seen running before it was superseded."""
    # Within a struct, null equals null.
    held = F.struct("value").alias("held")
    key = ["host", "interface", "field", "held"]
    rows = (changes.select("host", "interface", "field", held, F.col("changed_at").alias("at"), "superseded_at", F.lit(False).alias("seen"))
            .unionByName(seen.distinct().select("host", "interface", "field", held, "at",
                                                F.lit(None).cast("timestamp").alias("superseded_at"), F.lit(True).alias("seen"))))
    found = with_next(rows, key, "at", F.col("seen"), "first_seen", same_time=True).where("not seen")
    in_time = F.col("superseded_at").isNull() | (F.col("first_seen") < F.col("superseded_at"))
    return found.select("host", "interface", "field", F.col("at").alias("changed_at"), "held.value", "superseded_at",
                        F.when(in_time, F.col("first_seen")).alias("deployed_at"))
