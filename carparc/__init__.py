"""Carparc: Spark jobs that aggregate the registered car fleet by brand, model and build year."""

from carparc.models.layers import Layers
from carparc.rules import REVISED, STANDARD, Rules
from carparc.sources.warehouse import Warehouse

__all__ = ["REVISED", "STANDARD", "Layers", "Rules", "Warehouse"]
