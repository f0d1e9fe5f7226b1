"""Reports and analyses, implemented as DataFrame transformations.

Parameter names indicate which dataset a function expects:

``records``  raw meter records, including invalid rows and duplicates
``trips``    cleaned, enriched metered trips, as in the data lake's processed zone
``facts``    trips conformed to the warehouse fact table schema
``rides``    raw ride-hail records
``zones``    the city zone lookup table
"""
