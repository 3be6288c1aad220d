"""The scheduled runs over a bar store: cleanup, ingest, processing, load, and the refresh that
chains them.

Each run is one or a few Spark jobs; no rows pass through the driver. A run writes its results
to the store's tables and returns a DataFrame over what it wrote, so a report never recomputes
from inputs that have since changed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from candela.functions.rounding import nan_to_null
from candela.operators.bars import current_bars, keep_tracked, rows_per_symbol, stale_symbols
from candela.operators.indicators import compute_features
from candela.operators.reports import latest_snapshot, row_count, spike_report, spikes
from candela.plans.tables import shared_folder
from candela.schemas import BAR_COLUMNS, FEATURE_COLUMNS, FEATURE_SCHEMA
from candela.sources import payloads as pl
from candela.sources.store import (
    BARS,
    CLEANUP_REPORT,
    FEATURES,
    INGEST_REPORT,
    REJECTIONS,
    BarStore,
    only_symbols,
    symbols_of,
)


#: Report tables of the refreshes that extend the history or publish by changes.
EXTENDED_BARS, CHANGES = "extended_bars", "feature_changes"
TOLERANCE = 1e-9


def land_bars(store: BarStore, landed: DataFrame) -> None:
    """Import landed bar files (``<symbol>_daily.csv`` rows with ``file_name``) into the store:
    each symbol's own file, one row per date. Stale copies are not imported."""
    store.replace_bars(current_bars(landed))


def cleanup(store: BarStore, tracked: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Remove symbols no longer tracked from the bar and feature layers.

    ``stored`` lists the stored symbols when the landed files hold more than the store imported
    (stale copies of a symbol without its own file); by default the store's bar layer does.

    The feature layer is also checked itself: a run that stopped between the layers may have left a
    symbol there that has no bars any more.

    Returns the (layer, symbol) rows removed. The list is written before anything is removed,
    so the report survives the removal it describes.
    """
    symbols = store.bars() if stored is None else stored
    stale = stale_symbols(symbols, tracked, layers=(BARS, FEATURES))
    stale = stale.union(stale_symbols(store.features(), tracked, layers=(FEATURES,))).distinct()
    report = store.write_table(stale, CLEANUP_REPORT)
    store.drop_symbols(report)
    return report


def ingest(store: BarStore, payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Land each tracked symbol's latest payload; returns the rows written per symbol.

    An accepted payload replaces all of its symbol's stored bars, even dates it lacks; a
    rejected one leaves them as they were and adds a row to the ``rejections`` table. The
    latest payloads are classified once and checkpointed to the shared folder, so the bars, the
    rejections and the report read one result.
    """
    shared_folder(store.spark)
    # The raw body is not needed once classified (the reason text is already derived from it).
    classified = pl.classify_payloads(pl.latest_payloads(payloads, tracked)).drop("body").checkpoint()
    accepted = pl.classified_bars(classified)
    store.replace_bars(accepted)
    store.write_table(
        classified.filter(F.col("reason_kind").isNotNull()).select(
            "symbol", "fetch_id", "status", "reason_kind", "reason"
        ),
        REJECTIONS,
    )
    return store.write_table(rows_per_symbol(accepted), INGEST_REPORT)


def process(store: BarStore) -> DataFrame:
    """Read every stored bar file, add the indicators per symbol, replace each symbol's
    features, and report the volume spikes newest first."""
    store.replace_features(compute_features(store.bars()))
    return spike_report(store.features())


@dataclass
class LoadReport:
    table: DataFrame
    row_count: DataFrame
    spikes: DataFrame
    latest_snapshot: DataFrame


def load(store: BarStore) -> LoadReport:
    """Publish all feature files as one queryable table, then report on it."""
    table = store.publish()
    return LoadReport(
        table=table,
        row_count=row_count(table),
        spikes=spikes(table, date_as_text=False),
        latest_snapshot=latest_snapshot(table),
    )


class RefreshStepFailed(RuntimeError):
    """A refresh stopped at this step; later steps did not run."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"refresh failed at step '{step}': {cause}")
        self.step = step


@dataclass
class RefreshResult:
    removed: DataFrame
    ingested: DataFrame
    spikes: DataFrame
    load: LoadReport


def daily_refresh(store: BarStore, payloads: DataFrame, tracked: DataFrame) -> RefreshResult:
    """Cleanup, ingest, processing and load, in order, stopping at the first failed step.

    Running it twice on the same inputs leaves the same stored bars and the same table.
    """
    steps = {
        "cleanup": lambda: cleanup(store, tracked),
        "ingest": lambda: ingest(store, payloads, tracked),
        "processing": lambda: process(store),
        "load": lambda: load(store),
    }
    done = {}
    for name, step in steps.items():
        try:
            done[name] = step()
        except Exception as exc:
            raise RefreshStepFailed(name, exc) from exc
    return RefreshResult(done["cleanup"], done["ingest"], done["processing"], done["load"])


def extend_history(store: BarStore, payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """A refresh that lets history grow: each symbol's new payload, behind the stored bars that are older.

    A split may lie between the two. On the earliest date on which both have a close above 0, the ratio of the closes
    gives the factor by which older prices are multiplied and older volumes divided. Symbols without an accepted
    payload keep their bars, untracked ones go. Returns the rows written, with their ``source`` and ``factor``.
    """
    fresh = pl.ingest_bars(payloads, tracked)
    stored = keep_tracked(store.bars(), tracked)
    first = fresh.groupBy("symbol").agg(F.min("date").alias("first"))
    close = lambda bars, name: bars.select("symbol", "date", nan_to_null("close").alias(name)).where(f"{name} > 0")
    ratio = F.min_by(F.col("new") / F.col("old"), "date").alias("ratio")
    ratios = close(fresh, "new").join(close(stored, "old"), ["symbol", "date"]).groupBy("symbol").agg(ratio)
    older = stored.join(first, "symbol", "left").where("first is null or date < first").join(ratios, "symbol", "left")
    factor = F.when(F.col("first").isNotNull(), F.col("ratio"))
    older = older.withColumn("factor", F.coalesce(factor, F.lit(1.0))).select(
        "date", *((F.col(c) * F.col("factor")).alias(c) for c in ("open", "high", "low", "close")),
        (F.col("volume") / F.col("factor")).alias("volume"), "symbol", F.lit("stored").alias("source"), "factor",
    )
    rows = fresh.select(*BAR_COLUMNS, F.lit("payload").alias("source"), F.lit(1.0).alias("factor")).union(older)
    extended = store.write_table(rows, EXTENDED_BARS)
    store.replace_bars(extended)
    cleanup(store, tracked)
    return extended


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or has otherwise, and the keys of those that are gone.

    Numbers within a relative TOLERANCE are equal, as sums in another order differ in their last bits.
    """
    values = [field for field in FEATURE_SCHEMA.fields if field.name not in ("symbol", "date")]

    def same(field) -> Column:
        old, new = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
        if not isinstance(field.dataType, DoubleType):
            return old.eqNullSafe(new)
        near = F.abs(old - new) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new))
        return old.eqNullSafe(new) | F.coalesce(near, F.lit(False))

    side = lambda df, name: df.select("symbol", "date", F.struct(*(f.name for f in values)).alias(name))
    both = side(before, "old").join(side(after, "new"), ["symbol", "date"], "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
    change = change.when(~reduce(Column.__and__, map(same, values)), "changed")
    return both.select("symbol", "date", change.alias("change"), "new.*").where("change is not null")


def publish_changes(store: BarStore, payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Refresh the stored layers and bring the published table up to date by what changed; returns the changes.

    The changes are written before they are applied, so that downstream copies can follow by the same
    rows. Unchanged rows of the published table are taken over as they are.
    """
    cleanup(store, tracked)
    ingest(store, payloads, tracked)
    process(store)
    published = store.published()
    changes = store.write_table(_changed(published, store.features()), CHANGES)
    kept = published.join(changes.select("symbol", "date"), ["symbol", "date"], "left_anti").select(*FEATURE_COLUMNS)
    store.publish(kept.union(changes.where("change <> 'removed'").select(*FEATURE_COLUMNS)))
    return changes


def ingested_bars(store: BarStore) -> DataFrame:
    """The stored bars of the symbols the latest ingest run accepted."""
    return only_symbols(store.bars(), symbols_of(store.spark.table(store.table(INGEST_REPORT))))
