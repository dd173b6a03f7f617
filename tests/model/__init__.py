"""Brute-force reference implementations of every query, using plain Python over the full input.

``get_reference_model(folder).<query name>()`` returns the query's expected rows as tuples.
"""

from functools import cache

from tests.model.stored import StoredDataModel

get_reference_model = cache(StoredDataModel)
