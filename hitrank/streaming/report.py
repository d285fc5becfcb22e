"""The daily report over a stream of log lines.

Each micro-batch is one load (see ``hitrank.plans.loads``): it is parsed once,
its hits are merged into the stored ones, its malformed lines are quarantined,
and the days it touched are ranked again.  After a failure Spark runs the last
batch again under the same number, which replaces that load's own output.
Together with the checkpoint this gives each line exactly one count.  No
watermark is set: a late line of any age updates its day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitrank.operators.quality import enforce
from hitrank.operators.ranking import check_keys
from hitrank.plans.loads import apply_load, finish_load, finished_loads, stored_hits, stored_malformed_count
from hitrank.plans.tables import ensure_load_quarantine
from hitrank.plans.workspace import shared_folder


def stored_tallies(spark: SparkSession, state: str) -> DataFrame:
    """Current hit counts per ``(sort_col, value, dt)`` from all finished batches."""
    return stored_hits(spark, state, finished_loads(spark, state))


def start_daily_report(
    lines: DataFrame,
    checkpoint: str,
    state: str,
    result_table: str | None = None,
    top_n: int = 3,
    keys: Sequence[str] = ("visitor", "url"),
    tolerance: int | None = None,
    trigger: dict | None = None,
    quarantine_table: str | None = None,
):
    """Start the streaming report over ``lines`` (a streaming DataFrame with ``line``).

    ``checkpoint`` keeps the stream's progress and ``state`` its tallies, and
    its malformed lines unless ``quarantine_table`` names a table for them
    (see ``ensure_load_quarantine``).  With ``result_table`` the touched rankings are rewritten after
    every batch.  With ``tolerance``, a batch that brings the running malformed
    count above it fails the query with ``TooManyMalformedLines``; that batch's
    malformed lines are already stored.  Returns the ``StreamingQuery``.
    """
    names = check_keys(list(keys))
    shared_folder(lines.sparkSession)
    if quarantine_table is not None:
        ensure_load_quarantine(lines.sparkSession, quarantine_table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, load = batch.sparkSession, batch_id + 1
        apply_load(batch, state, load, names, result_table, top_n, quarantine_table)
        finish_load(spark, state, load)
        if tolerance is not None:
            enforce(stored_malformed_count(spark, state, load), tolerance)

    writer = lines.select("line").writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
