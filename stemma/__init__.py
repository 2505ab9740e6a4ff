"""stemma: version lineage and history rebuilding on Apache Spark.

The library turns legacy software registries (decoded spreadsheet rows or CSV
exports) into root-to-tip version chains, folds those chains into a branching
commit history per product family, and attaches each version's archived source
snapshot, producing tables of chains, commits, refs, files and changes.

Every step is a DataFrame transformation; the subpackages are:

- ``stemma.functions``: column expressions (references, dates, messages, blob ids).
- ``stemma.sources``: readers and writers (sheets, CSV text, archives, stored tables).
- ``stemma.operators``: relational building blocks (registry, lineage graph,
  history, snapshots, reports, distributed ranking).
- ``stemma.plans``: end-to-end jobs and the named queries over a folder of tables.
- ``stemma.streaming``: incremental ingestion with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
