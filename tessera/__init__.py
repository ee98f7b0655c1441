"""tessera: Spark-native feature engineering, profiling, statistics and model evaluation.

The library turns large, related tables (an applicant with credit histories,
a loan book, football leagues) into model-ready feature tables, profiles and
cleans them, measures dependency between columns, and trains, evaluates and
serves models, all with Spark DataFrame, MLlib and Structured Streaming APIs.

Sub-packages:

* ``sources``   - declared schemas, table readers and writers (Parquet, CSV, images)
* ``functions`` - column expressions and small numeric helpers
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, profiling,
  roll-ups, panels, sampling, preprocessing, statistics, metrics, models)
* ``plans``     - end-to-end jobs that read a folder of tables and return a result
* ``streaming`` - validation and scoring of request logs as a stream
"""

__version__ = "0.1.0"
