"""Payment-transaction analytics and fraud scoring on Spark.

Every operator is a plain function from DataFrames to a DataFrame (or a
streaming query), so the same code serves batch history and live streams:

* ``sources``   - tables, CSV uploads, message topics and prediction stores
* ``functions`` - column expressions: strict number parsing, JSON codec,
                  hashing for repeatable sampling, linear scoring
* ``operators`` - profiling, account features, time windows, sampling,
                  fixed-model scoring and reports, MLlib training
* ``streaming`` - the scoring stream, windowed and stateful stream features
* ``plans``     - named end-to-end queries over a folder of tables
"""

__all__ = ["schema", "session"]
