"""Cartlake: validated, masked and deduplicated cart events on Spark, and the abandonment analytics built on them."""

from cartlake.declarations import CART, ORDER_EXPORT, Declaration, Field
from cartlake.functions.masking import MaskingKey
from cartlake.plans.load import LoadRun, Paths, RunSummary, load
from cartlake.settings import LoadSettings
from cartlake.storage.lake import Lake
from cartlake.storage.quarantine import Quarantine

__all__ = [
    "CART",
    "ORDER_EXPORT",
    "Declaration",
    "Field",
    "Lake",
    "LoadRun",
    "LoadSettings",
    "MaskingKey",
    "Paths",
    "Quarantine",
    "RunSummary",
    "load",
]
