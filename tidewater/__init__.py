"""tidewater: Spark-native pipelines from raw trip, ride and food-security data to tested, report-ready tables.

Sub-packages:

* ``functions``  -- column expressions shared by every pipeline (keys, labels, exact rounding, trimming).
* ``sources``    -- readers: Parquet tables and monthly files, CSV seeds, landed snapshot objects, paged JSON feeds,
                    message topics.
* ``operators``  -- DataFrame-to-DataFrame building blocks: cleaning, staging, joins, marts, data-quality checks,
                    skew-safe sessionization.
* ``plans``      -- end-to-end jobs ``(spark, root) -> DataFrame`` that read the landed tables under ``root``,
                    build the marts, write what must be stored and return the result.
* ``streaming``  -- Structured Streaming jobs: message publishing, route sessions, hourly counters, exactly-once landing.
* ``llm``        -- preparation of text corpora for language-model training; nothing else depends on it.
"""

__version__ = "0.1.0"
