"""Stacked damage classification on Spark.

A library of DataFrame operators and ``pyspark.ml`` stages that clean wildlife-strike
report tables, sample and fold them, encode categories and free text without label
leakage, fit out-of-fold base models and meta-models, tune a decision threshold,
diagnose the ensemble and score new reports in batch or as a stream.

Sub-packages:

* ``functions`` - column expressions shared by every operator (stripping, parsing,
  portable hashes, threshold grids, distributed ranks).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks and estimators.
* ``sources`` - table readers, the CSV scan and the export writers.
* ``plans`` - end-to-end jobs that read named tables from a folder.
* ``streaming`` - Structured Streaming scoring of arriving reports.
"""

__version__ = "0.1.0"
