"""fleetpulse: taxi trip analytics on Spark DataFrames and Structured Streaming.

Subpackages:

* ``functions`` - zone-free wall-clock time and exact-number column expressions;
* ``operators`` - DataFrame -> DataFrame steps: cleaning, speeds, money,
  drivers, traffic, trailing leaders, feed checks, approximate counts;
* ``sources`` - trip files, delivered CSV lines and report files;
* ``plans`` - multi-step jobs: batch reports, traffic statistics, the
  real-time leader board, report requests and incremental merges;
* ``streaming`` - the same reports kept current on streams;
* ``jobs`` - one ``(spark, tables_dir)`` function per job.
"""
