"""Monthly lead time, the open-note worklist and match rivals on hand-computed rows (all invented)."""

from datetime import date
from decimal import Decimal

from martflow.operators import matching

FACTS = ("nro_pecosa string, id_ubicacion long, id_fecha_emision_pecosa int, id_fecha_salida_almacen int, "
         "anulado boolean, monto_total decimal(14,2), riesgo_sal decimal(5,2)")
ROWS = [("n1", 1, 20240105, 20240110, False, Decimal("10.00"), None),
        ("n1", 1, 20240131, 20240131, False, None, None),
        ("n2", 2, 20240210, 20240209, False, Decimal("5.50"), Decimal("0.20")),
        ("n3", 1, 20240201, None, False, Decimal("7.00"), Decimal("0.70")),
        ("n3", 1, 20240220, 20249999, False, None, Decimal("0.10")),
        ("n4", 1, None, None, False, None, None),
        ("n5", 1, 20240301, None, True, Decimal("1.00"), None)]


def test_match_rivals(spark):
    master = spark.createDataFrame(
        [(1, "A1", "SANTA ROSA"), (2, "A1", "OTRO"), (3, "B2", "SANTA ROSA"), (4, "C3", "SANTA ROSA DE LIMA"),
         (5, None, "VILLA MARIA DEL TRIUNFO")], "fila int, cod_ue string, nombre string")
    places = spark.createDataFrame([(1, "A1", "SANTA ROSA"), (2, "ZZ", "SANTA ROSA"), (3, None, "MARIA TRIUNFO"),
                                    (4, "YY", "NADA PARECIDO"), (5, "C3", "SANTA ROSA DE LIMA")],
                                   "id_ubicacion long, codigo_destino string, punto_destino string")
    got = sorted(map(tuple, matching.match_rivals(places, master).collect()))
    assert got == [(1, "codigo", 1, 1, 1, 2, True), (2, "nombre", 1, 0, 1, 2, True),
                   (3, "tokens", 5, 0, 0, 0, False), (5, "codigo", 4, 0, 0, 0, False)]
