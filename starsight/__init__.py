"""starsight: sales analytics over a star schema, written as Spark DataFrame jobs.

The package turns three warehouse tables (customers, products, order lines) and the
raw comma-separated deliveries that feed them into typed tables, KPIs, rankings,
trends, segments and reports. Every analysis is a function from DataFrames to a
lazy DataFrame, so Catalyst plans it and executors run it; nothing is collected.

Layout:
    sources/    schemas, reading the warehouse, parsing delivered files
    functions/  column expressions shared by the analyses (date parts, labels, ...)
    operators/  reusable relational building blocks (dimension joins, top-n, ranks, ...)
    plans/      the named analyses and reports
    sinks/      writing tables, views, snapshots and loads
    streaming/  incremental versions of the loads and aggregates
    jobs.py     one entry point per analysis taking (spark, warehouse_dir)
"""

__version__ = "0.1.0"
