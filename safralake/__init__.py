"""Crop, soil, weather, land-cover and emission analytics by municipality and year, on PySpark.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations,
``sources`` readers and writers, ``plans`` batch jobs and ``streaming`` incremental jobs.
"""

__version__ = "0.2.0"
