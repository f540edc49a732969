"""cartlens: purchase analytics on Spark.

Counts what shoppers buy, places buyers by matching IPv4 addresses to
network blocks, and reports the top categories, products and spending
countries.  Raw event lines are landed from a stream into date folders and
loaded into typed tables.  Everything runs as Spark DataFrame, SQL and
Structured Streaming jobs built from Spark's own operators.

Layout:

* ``functions``  - column expressions (addresses, CIDR blocks, raw lines);
* ``operators``  - reusable DataFrame operators (top-k, range join, runs,
  range merging, heavy hitters);
* ``plans``      - the reports and audits as DataFrame-to-DataFrame functions;
* ``sources``    - tables, landed files, CSV dimensions, JDBC, generator;
* ``streaming``  - the line stream ingest and running results;
* ``jobs``       - ready-to-run jobs of ``(spark, tables_dir)``;
* ``sql``        - SQL functions and views for ``spark.sql`` users.
"""

__version__ = "0.1.0"
