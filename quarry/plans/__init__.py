"""End-to-end jobs over named input tables.

Each public job takes ``(spark, root)`` -- the session and the folder that
holds the input tables -- and returns its result table.  The reusable steps
live in ``quarry.operators``; jobs only name columns and parameters.
"""
