"""Offline credit-risk feature jobs on Spark.

The package turns loan applications, repayments, carrier call logs, address books
and vendor risk reports into model-ready tables: cleaned phone networks,
point-in-time network features per application, flattened fraud-report signals,
borrower risk segments, call-graph rankings and components, and labelled
training tables.

Layout:

* ``functions`` - column expressions shared by every job (phone rules, time
  parsing, exact rounding, status codes).
* ``sources`` - reading tables and snapshots, text imports, stage writes, JDBC.
* ``operators`` - DataFrame-to-DataFrame operators, one module per area.
* ``plans`` - jobs that read a folder of tables and run the operators.
* ``streaming`` - Structured Streaming ingest jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
