"""shelfrank: content ranking, recommendation and product search on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``operators``  - the relational building blocks (quality scores, top-N,
  label-based recommendation, weighted title index, search scorers, feeds).
* ``functions``  - column expressions shared by the operators (tokenising,
  UTF-16 lengths, Java-style trimming and number printing).
* ``sources`` / ``sinks`` - table loading, landed text lines, and the text
  line formats that downstream loaders read and write.
* ``plans``      - runnable jobs of ``(spark, tables_dir)`` that load the
  tables, run the operators, store outputs and return a DataFrame.
* ``streaming``  - Structured Streaming variants of the jobs.
"""

__version__ = "0.1.0"
