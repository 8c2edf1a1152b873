"""clicklens: click-attribution and click-fraud analytics on Spark.

The package turns a mobile ad-click log into conversion reports, per-click
behavioural features and tree-ensemble models that predict whether a click
leads to an app download.  Every job is a Spark DataFrame plan:

* ``sources``    -- reading the click tables, the raw CSV feed and CSV staging;
* ``functions``  -- column expressions (time parts, hour rounding, delays, wrap-around);
* ``operators``  -- DataFrame -> DataFrame building blocks (deduplication,
  distributed ranking, group features, ROC/AUC, approximate sketches);
* ``models``     -- distributed learners and cross-validation;
* ``plans``      -- end-to-end jobs that read tables and return or write results;
* ``streaming``  -- Structured Streaming versions of the ingest and monitors.
"""

__version__ = "0.1.0"
