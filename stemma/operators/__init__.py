"""Relational building blocks: registry, lineage graph, history, snapshots, reports."""
