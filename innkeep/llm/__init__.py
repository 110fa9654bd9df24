"""Jobs that prepare text corpora for training language models.

Each module holds one job over plain DataFrames. Shared helpers: ``blocks`` (array
views of texts inside tasks), ``components`` (connected components of a link table)
and ``scratch`` (tables written between steps).
"""
