"""fieldwork: Spark jobs for text corpora, fixed-width weather readings and incident records.

The package is organised by layer:

* ``functions`` - column expressions (tokenisers, distance, KML text).
* ``sources``   - parsers, readers and writers (raw lines to typed rows, key-value text, KML files).
* ``operators`` - DataFrame transformations (counts, profiles, searches, maps, clustering).
* ``plans``     - ready-to-run jobs over a folder of Parquet tables, one function per job.
* ``streaming`` - Structured Streaming versions of the jobs that must keep up with arriving lines.

Every operator is lazy: it returns a DataFrame and leaves the action to the caller.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
