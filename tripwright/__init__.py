"""Spark jobs for loading, publishing and analysing taxi trip records.

The package is organised by role:

* ``datasets``   - what each data set looks like (columns, types, file names, table names)
* ``sources``    - readers for CSV, Parquet, monthly file sets, URLs and catalog tables
* ``functions``  - column expressions: null tokens, checked casts, timestamps, zone labels
* ``operators``  - DataFrame building blocks: file-order row index, unions, zone joins, tip maxima
* ``sinks``      - catalog tables, published Parquet data sets and external tables
* ``plans``      - the end-to-end jobs (loads, publishes and zone reports)
* ``streaming``  - incremental, restartable versions of the loads and reports
"""
