"""netweave: fleet-scale checking and generation of network configuration data on Spark.

The library turns a device inventory, per-host YAML intent documents and uploaded
router configurations into DataFrames, validates the documents against declarative
rule sets, extracts and audits layer-3 interface tables, and renders configuration
text from validated intent. Every job is a lazy DataFrame plan; the only Python that
runs on executors is the batched YAML decode in ``netweave.functions.yamldoc``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
