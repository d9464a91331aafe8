"""cinestat: movie catalogue and ratings analytics on Apache Spark.

The package turns raw movie listings, movie/genre pairs and user ratings into
typed Spark tables and answers questions about them with DataFrame plans that
Catalyst can optimise: profit leaders per year, the share of generous raters,
genre summaries, description length trends, per-genre top raters, data quality
reports, time series, approximate sketches, streaming updates and a few models.

Layout:

* ``cinestat.session``   - session settings and the shared work folder
* ``cinestat.schemas``   - the fixed schemas of the three tables
* ``cinestat.functions`` - reusable ``Column`` expressions (year, profit, words)
* ``cinestat.sources``   - readers, the feed line parser and report writers
* ``cinestat.operators`` - generic DataFrame operators (top-n per group, ...)
* ``cinestat.plans``     - the analyses, each a function of DataFrames
* ``cinestat.streaming`` - Structured Streaming versions of the analyses
* ``cinestat.jobs``      - runnable jobs: ``job(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"
