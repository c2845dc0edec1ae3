"""Whole jobs over a folder of Parquet tables.

Every public function here takes ``(spark, folder)``, reads the tables it
needs from ``folder`` and returns the job's result as a DataFrame.  Jobs that
write (reports, snapshots, keyed tables) write under the session's work folder
(see :mod:`quarry.session`) and return what they read back from storage.
"""
