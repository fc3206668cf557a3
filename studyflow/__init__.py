"""studyflow: catalog, version, validate, publish and audit file-based datasets on Spark.

A *study* is a folder of files ``/<org>/<study>/<path>`` on a remote store. From complete
listings of that store, the fetched blobs and the prior catalog, studyflow derives the next
catalog (orgs, studies, fingerprinted versions, manifests, access lists), runs caller-supplied
validation and loading with fallback, reconciles portal users and grants, and reports status
and history. Every operator is a DataFrame transformation over whole tables.
"""

__version__ = "0.1.0"
