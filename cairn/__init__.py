"""cairn: prediction-table jobs expressed as Spark DataFrame plans.

The package turns raw order, listing, parcel and question tables into
features, encodings, model scores, blends and submissions. Every job is a
function of a SparkSession and a folder of Parquet tables that returns a
DataFrame; the heavy lifting is left to Catalyst (joins, aggregates,
windows) and MLlib, with pandas used only inside grouped tasks where an
algorithm needs it (expected-F1 basket search).

Subpackages:

* ``sources``   -- declared table schemas, CSV/Parquet readers and writers,
                   the reusable stored-table helper.
* ``functions`` -- Column builders (calendar, geometry, text measures).
* ``operators`` -- reusable DataFrame operators (ranking, quantile bins,
                   encodings, folds, calibration, correlation, expected F1,
                   models).
* ``plans``     -- the jobs of each domain: baskets, listings, parcels and
                   question pairs.
* ``streaming`` -- incremental versions of two aggregate jobs.
"""

__all__ = ["session"]
