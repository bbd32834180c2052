"""labflow: reconcile laboratory sequencing metadata and export it, on Spark.

Reads project, sample and library tables of a laboratory database, the quote
workbook and the registry of known projects; finds the quotes that have
recent, identified samples but are not yet registered; and writes one
de-duplicated metadata file and one sample sheet file per project key.
"""

__version__ = "0.1.0"
