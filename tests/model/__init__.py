"""Brute-force reference model of the queries: pure Python, row by row, with state in dicts.

It shares no code with the package. ``expected(name, data)`` returns a query's rows as dicts.
"""

from tests.model import delivery, feeds, reports, sites, state, stories
from tests.model.data import Data

__all__ = ["Data", "expected", "is_modelled"]

_MODULES = (feeds, stories, state, delivery, sites, reports)


def is_modelled(name):
    return any(callable(getattr(module, name, None)) for module in _MODULES)


def expected(name, data):
    return next(getattr(module, name) for module in _MODULES if hasattr(module, name))(
        data
    )
