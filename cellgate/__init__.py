"""cellgate: a Spark-native data-quality gate for change-data-capture feeds.

Change messages (Kafka key/value pairs holding a JSON change envelope) are
decoded, passed through a fixed sequence of envelope gates, checked against
versioned per-table rules, split into clean, quarantine and unrouted outputs,
and summarised in quality reports.  Every step is a DataFrame -> DataFrame
function, so the same code serves batch jobs and Structured Streaming.
"""

from cellgate.session import ensure_conf, shared_dir
from cellgate.sources.tables import GateTables, load_tables

__all__ = ["ensure_conf", "shared_dir", "GateTables", "load_tables"]
