"""Named jobs and reports over the gate's tables, each (spark, root) -> DataFrame."""
