"""orderlens: cleaning and sales analytics for customer, order and product data on Spark.

The package is a set of composable DataFrame functions:

* ``orderlens.functions`` -- column expressions (text, dates, numbers, statuses);
* ``orderlens.sources`` -- table readers, CSV/JSON sinks and upload-file parsing;
* ``orderlens.operators`` -- cleaning, enrichment, reports, quality checks and dashboard views;
* ``orderlens.plans`` -- end-to-end jobs that read inputs and write versioned outputs;
* ``orderlens.streaming`` -- incremental versions of the cleaning and revenue jobs.
"""

__version__ = "0.1.0"
