"""qaflow: question-and-answer dataset pipelines on Spark DataFrames.

The library turns landed API pages and raw CSV snapshots of a Q&A site into
one clean, deduplicated, newest-first question dataset, and runs the analyses
built on top of it (tags, timing, answers, forecasts).

Modules:

* ``qaflow.sources``   - readers for the landed tables and for real folders of files
* ``qaflow.functions`` - column expressions (CSV cells, tags, times, JSON envelopes)
* ``qaflow.operators`` - DataFrame-to-DataFrame steps (paging, snapshots, dedup, analytics)
* ``qaflow.sinks``     - CSV writers that produce exact, named files
* ``qaflow.plans``     - end-to-end pipelines and one job per named query
* ``qaflow.streaming`` - Structured Streaming versions of ingestion and merging
"""

__version__ = "0.1.1"
