"""Named end-to-end queries.

Each query is a function of ``(spark, data_dir)`` that reads the landed tables
of one data folder and returns a DataFrame; the streaming and storing ones
write under the session's shared folder (see :mod:`roadflow.session`) and
return what they stored.  ``roadflow.plans.jobs`` runs the production jobs
from the command line.
"""
