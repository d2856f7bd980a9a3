"""Spark jobs for audience measurement and market research on weighted panels.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` batch jobs and ``streaming`` streaming jobs.
"""

__version__ = "0.1.0"
