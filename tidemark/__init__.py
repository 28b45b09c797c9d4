"""tidemark: change data capture and validity-interval (type 2) history on Spark.

The library turns a feed of row-change envelopes into typed change events,
sets aside malformed records with a reason, keeps a validity-interval history
per entity in batch or with Structured Streaming, and answers current-state
and point-in-time questions.  Every operator is a DataFrame -> DataFrame
function built from Spark's own expressions, so the same code serves batch
backfills and streaming micro-batches.
"""

from tidemark.spec import HistorySpec, HISTORY_COLUMNS, EVENT_COLUMNS

__all__ = ["HistorySpec", "HISTORY_COLUMNS", "EVENT_COLUMNS"]
