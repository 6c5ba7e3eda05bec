"""Business codes and labels: risk bands, cold-chain labels and warehouse ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.text import col_

RISK_HIGH = "ALTO RIESGO"
RISK_MEDIUM = "RIESGO MEDIO"
RISK_LOW = "BAJO RIESGO"

COLD_LABEL = "REFRIGERADO"
DRY_LABEL = "CARGA SECA"

# Request cold-chain flags that mean refrigerated storage (warehouse 2).
COLD_FLAGS: dict[str, int] = {"SI": 2, "DARES - REFRIGERADOS": 2, "NO": 1}
DEFAULT_WAREHOUSE = 1

UNSPECIFIED = "NO ESPECIFICADO"
PENDING_NOTE = "PENDIENTE"
EXTERNAL_DEPARTMENT = "INSTITUCIÓN EXTERNA / NO APLICA"
EXTERNAL_PLACE = "LABORATORIO PRIVADO / PROVEEDOR"


def risk_band(score: str | Column, high: float = 0.70, medium: float = 0.40) -> Column:
    """'ALTO RIESGO' from ``high``, 'RIESGO MEDIO' from ``medium``, else (null too) 'BAJO RIESGO'."""
    s = col_(score)
    return (F.when(s >= F.lit(high).cast("decimal(5,2)"), F.lit(RISK_HIGH))
             .when(s >= F.lit(medium).cast("decimal(5,2)"), F.lit(RISK_MEDIUM))
             .otherwise(F.lit(RISK_LOW)))


def cold_chain_label(flag: str | Column) -> Column:
    """'REFRIGERADO' when the flag is 1, else 'CARGA SECA' (null included)."""
    return F.when(col_(flag) == 1, F.lit(COLD_LABEL)).otherwise(F.lit(DRY_LABEL))


def map_values(c: str | Column, mapping: dict[str, int], default: int) -> Column:
    """Exact-text lookup of ``c`` in ``mapping``; misses and nulls give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_(c)),
                      F.lit(default)).cast("long")


def warehouse_id(flag: str | Column) -> Column:
    """Warehouse 2 for the refrigerated flags (exact text), 1 for anything else."""
    return map_values(flag, COLD_FLAGS, DEFAULT_WAREHOUSE)
