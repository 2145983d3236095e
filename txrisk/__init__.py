"""Transaction features, fraud scoring and model upkeep on Spark.

Modules by layer:

* ``txrisk.sources``: reading the feed and profiles, table sinks, ingest,
  the model store and the SQL runner.
* ``txrisk.functions``: calendar, clock and hash column expressions.
* ``txrisk.operators``: trailing windows, row selection, feed checks, label
  merging, linear-model scoring and explanation, metrics, encoding, fitting.
* ``txrisk.plans``: the feature tables, training and scoring jobs,
  monitoring reports, and the standard runs over a data folder.
* ``txrisk.streaming``: incremental ingest, label updates and scoring.
"""

__version__ = "0.1.0"
