"""A Spark retail warehouse that builds a star schema and retention mart from daily increments."""

import logging

from tallyhouse.operators.constraints import RefusedDataError
from tallyhouse.sources.warehouse import Warehouse

__all__ = ["RefusedDataError", "Warehouse"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
