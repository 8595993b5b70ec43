"""Payment-ledger analytics and column-catalog migration as Spark jobs.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations, ``sources``
readers and writers, ``plans`` the batch jobs built from them and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
