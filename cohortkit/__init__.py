"""Cohort analytics on Spark.

Turns visit-level inpatient records into one feature row per patient, profiles
those features against a severity outcome, and fits and evaluates a
class-balanced logistic model, all as Spark DataFrame jobs.

Sub-packages:

* ``functions``  column expressions (text recoding, date parsing, row-wise flags)
* ``sources``    typed table readers, the raw intake folder, versioned table sinks
* ``operators``  table operators (rollups, profiles, splits, scaling, models)
* ``plans``      end-to-end jobs built from the operators
* ``streaming``  Structured Streaming versions of the intake and patient jobs
"""

__version__ = "0.1.0"
