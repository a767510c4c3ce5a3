"""Subscription plan codes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Plan names by code: 1 = AG, 2 = DemiTarif, 3 = DemiTarifVisa.
TARIF_NAMES = {1: "AG", 2: "DemiTarif", 3: "DemiTarifVisa"}


def tarif_name(code) -> Column:
    """The plan's name for codes 1-3, null for any other code or null."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for number, name in TARIF_NAMES.items():
        expr = (F.when(code == number, F.lit(name)) if expr is None
                else expr.when(code == number, F.lit(name)))
    return expr
