"""The named analyses. Each takes a :class:`~starsight.sources.Star` (and parameters)
and returns a lazy DataFrame; none of them collects data to the driver.

Modules that state a result exactly also carry the same analysis as DuckDB SQL
(constants ending in ``_SQL``) over views named after the tables; the test suite
runs both and compares them. Where an analysis depends on an as-of date, the SQL
reads it as ``coalesce(getvariable('as_of'), current_date)``.
"""
