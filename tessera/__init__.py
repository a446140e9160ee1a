"""tessera: classification and recommendation jobs written as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- declared table schemas, readers, validation and quarantine of raw inputs.
* ``functions`` -- column expressions (tokenising, vector arithmetic, bitmap decoding).
* ``operators`` -- DataFrame-in / DataFrame-out building blocks: nearest neighbours, naive
  Bayes, ID3 trees, factor-model scoring, ranking metrics, ALS training, upserts, sketches.
* ``plans``     -- end-to-end jobs that read a folder of tables and return one result table.
* ``streaming`` -- Structured Streaming versions of the ingest, monitoring and scoring jobs.
"""

__version__ = "0.1.0"
