"""tablewise: profiling, cleaning and injury-risk modelling of messy tables on Spark.

Every public function takes and returns Spark DataFrames (or Spark ML models) and
expresses its work with the DataFrame / SQL API, so Catalyst plans it and the
cluster runs it.  Modules:

* ``functions``  column expressions shared by the operators (names, missing values,
  number extraction, dates, dictionary matching).
* ``sources``    readers: Parquet tables, headed CSV files, raw CSV drop lines.
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, profiling,
  versions, intervals, features and models).
* ``plans``      the injury-analytics jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  Structured Streaming jobs that keep tables current as data lands.
"""

__version__ = "0.1.0"
