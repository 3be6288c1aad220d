"""Expected-result SQL for the store queries that SQL can state, for DuckDB over the table views."""

from __future__ import annotations

from candela.plans.feature_sql import CURRENT_BARS_SQL, FEATURES_CTE, FEATURES_SQL

# The stored bar layer read back after writing it.
WRITE_BARS_CSV_SQL = CURRENT_BARS_SQL

# The feature folder, or the published table, read back after writing it.
WRITE_FEATURES_SQL = FEATURES_SQL
READ_FEATURES_SQL = FEATURES_SQL
PUBLISH_TABLE_SQL = FEATURES_SQL
COMPUTE_FEATURES_SQL = FEATURES_SQL
LOAD_FEATURE_TABLE_SQL = FEATURES_SQL

# Stored symbols, per layer, that the watch list no longer holds (exact match).
CLEANUP_STALE_SYMBOLS_SQL = """
SELECT layer, symbol
FROM (SELECT DISTINCT symbol FROM bars WHERE symbol NOT IN (SELECT symbol FROM tracked)) s,
     (VALUES ('bars'), ('features')) l(layer)"""

# The storage run's spike report: the date stays a DATE.
LOAD_SPIKES_SQL = f"""WITH {FEATURES_CTE}
SELECT symbol, date, volume, avg_volume_20,
  round(round(price_gap_pct * 1e6) / 1e4) / 100 + 0.0 AS gap_pct
FROM f WHERE volume_spike ORDER BY date DESC, symbol"""
