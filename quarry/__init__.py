"""quarry: statistics and machine-learning jobs expressed as Spark DataFrame plans.

The package reads raw tables, profiles and cleans them, builds reproducible
splits, turns categories and text into features, fits regression,
classification, clustering and PCA models with ``pyspark.ml`` and reports
their quality -- every step a DataFrame-in, DataFrame-out operator that
Catalyst can optimise and a cluster can scale out.

Subpackages:

* ``sources``    -- readers for delimited text, labelled lines and tables.
* ``functions``  -- column expressions: hashing, parsing, text rules.
* ``operators``  -- reusable table operators (profiles, quantiles, splits,
  text features, encoders, models, metrics).
* ``plans``      -- end-to-end jobs over named input tables.
* ``streaming``  -- Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"
