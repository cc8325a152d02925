"""linkrank: link analysis over revision histories on Apache Spark.

The package turns edit-history dumps into link graphs, ranks pages by damped
link voting (PageRank without normalisation, as several historical programs
computed it), and produces the degree, backlink, comparison and word-count
tables that go with it. Everything is expressed with DataFrame built-ins so that
Catalyst plans it and the work spreads over a cluster.

Layout:

- ``sources``: reading dump records, result files and saved rank state; writers.
- ``functions``: column-level building blocks (time parsing, link cleaning,
  tokenising, title folding).
- ``operators``: table-level steps (snapshots, graph tables, the ranking loop,
  statistics, sketches, top-k).
- ``plans``: end-to-end jobs, one function per job, taking a session and the
  folder that holds the input tables.
- ``streaming``: Structured Streaming jobs that keep tables current as dump
  files arrive.
"""

__all__ = ["session"]
