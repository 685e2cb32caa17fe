"""Spark analytics for GPU video-transcoding load tests.

The package turns the raw material such tests leave behind -- monitor
telemetry, raw GPU probe text, process tables, encoder logs, run
configurations, host inventories, output-tree listings and frame metadata --
into utilisation statistics, output audits, capacity checks, live alerts and
a graded report per run.  Every operator is a ``DataFrame -> DataFrame``
function keyed by ``run_id`` so one job answers for any number of runs.

Layout:

* ``sources``   -- table readers, file-format readers and writers, keyed tables
* ``functions`` -- reusable column expressions and skew-safe ordering helpers
* ``operators`` -- the analytical operators, grouped by subject
* ``plans``     -- end-to-end jobs that read a folder of tables and run operators
* ``streaming`` -- Structured Streaming ingest and live views
"""

__version__ = "0.1.0"
