"""finpassage: Spark jobs that turn financial news and Q&A corpora into passages and training data.

The package is a set of plain DataFrame functions grouped by role:

* ``sources``   -- reading and writing tables, record files and the keyed vector table
* ``functions`` -- column expressions: HTML to text, cleaning, tokens, vectors, prompts
* ``operators`` -- DataFrame-to-DataFrame jobs: parsing, chunking, search, dedup, profiling
* ``plans``     -- whole jobs composed from the operators (indexing, curation, SFT data)
* ``streaming`` -- Structured Streaming versions of the news index
* ``jobs``      -- one function per named job, taking ``(spark, tables_dir)``
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
