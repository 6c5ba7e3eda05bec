"""Column layouts of the extract, the staging table and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The 37 raw extract columns, in file order.
RAW_COLUMNS: list[str] = [
    "disa_diresa", "codigo_destino", "punto_destino", "estrategias", "responsable",
    "anio_cd", "n_cd", "referencia_siga", "fec_creacion_cd", "referencia_cd",
    "fec_pedido", "anio_pecosa", "mes_pecosa", "fec_emision_pecosa", "n_pecosa",
    "n_cargo_pecosa", "fecha_cargo_pecosa", "fecha_entrega_cargo_pecosa",
    "fec_recepcion_tramite", "fec_salida_de_pecosa_y_producto_del_almacen",
    "fec_salida_programada", "fec_recepcion_atencion", "fec_llegada_programada",
    "fec_llegada_dares", "fec_llegada_destino", "nombre_del_recepcionista",
    "fec_de_conciliacion", "fec_anulacion_de_pecosa", "anulados", "codigo_siga",
    "codigo_sismed", "producto", "lotes", "fec_vencimiento", "cantidades",
    "precio_unitario", "total",
]

# Seven raw columns the source system always leaves empty; staging drops them.
EMPTY_COLUMNS: list[str] = [
    "fecha_entrega_cargo_pecosa", "fec_recepcion_tramite", "fec_salida_programada",
    "fec_recepcion_atencion", "fec_llegada_programada", "fec_llegada_dares",
    "fec_llegada_destino",
]

# The same seven columns by the names that the source's own headers map to.
EMPTY_HEADERS: list[str] = [
    "fecha_entrega_cargo_pecosa", "fec_ent_pecosa_en_recepcion_de_almacen_tramite",
    "fec_salida_pecosa_y_producto_del_almacen_segun_transportista_programacion", "fec_de_rec_en_alm_para_atencion",
    "fec_llegada_producto_a_destino_segun_transportista_programacion", "fec_de_llegada_a_destino_segun_dares",
    "fec_llegada_del_producto_a_destino",
]

STAGED_COLUMNS: list[str] = [c for c in RAW_COLUMNS if c not in EMPTY_COLUMNS]

# The eight date columns that survive staging.
DATE_COLUMNS: list[str] = [
    "fec_creacion_cd", "fec_pedido", "fec_emision_pecosa", "fecha_cargo_pecosa",
    "fec_salida_de_pecosa_y_producto_del_almacen", "fec_de_conciliacion",
    "fec_anulacion_de_pecosa", "fec_vencimiento",
]

# Staged text columns that get a placeholder instead of null.
TEXT_DEFAULTS: dict[str, str] = {
    "estrategias": "NO ESPECIFICADO",
    "responsable": "NO ESPECIFICADO",
    "referencia_cd": "NO ESPECIFICADO",
    "anio_cd": "0",
    "n_cd": "0",
    "n_cargo_pecosa": "0",
}

LINE_ID_COLUMNS: list[str] = ["source_file", "line_no"]

STAGED_TYPES: dict[str, T.DataType] = {
    "anulados": T.BooleanType(),
    "cantidades": T.IntegerType(),
    "precio_unitario": T.DecimalType(14, 6),
    "total": T.DecimalType(16, 2),
}


def staged_schema(with_line_id: bool = True) -> T.StructType:
    """Declared layout of the typed staging table."""
    fields = []
    if with_line_id:
        fields += [T.StructField("source_file", T.StringType()),
                   T.StructField("line_no", T.IntegerType())]
    for c in STAGED_COLUMNS:
        fields.append(T.StructField(c, STAGED_TYPES.get(c, T.StringType())))
    return T.StructType(fields)


FACT_COLUMNS: list[str] = [
    "id_hecho", "id_producto", "id_ubicacion", "id_estrategia", "id_fecha_pedido",
    "id_fecha_emision_pecosa", "id_fecha_cargo_pecosa", "id_fecha_salida_almacen",
    "id_fecha_vencimiento", "id_fecha_conciliacion", "id_fecha_anulacion",
    "nro_pecosa", "nro_cd", "nro_cargo_pecosa", "nro_lote",
    "responsable_coordinacion", "nombre_recepcionista_sistema", "anulado",
    "cantidad_despachada", "precio_unitario", "monto_total",
    "dias_vida_util_lote_emision", "riesgo_sal",
]

# Fact date keys: role name -> key column.  The first five are foreign keys to
# the calendar (null = no date); the last two use -1 for "no date".
FACT_DATE_KEYS: dict[str, str] = {
    "fecha_pedido": "id_fecha_pedido",
    "fecha_emision_pecosa": "id_fecha_emision_pecosa",
    "fecha_cargo_pecosa": "id_fecha_cargo_pecosa",
    "fecha_salida_almacen": "id_fecha_salida_almacen",
    "fecha_vencimiento": "id_fecha_vencimiento",
    "fecha_conciliacion": "id_fecha_conciliacion",
    "fecha_anulacion": "id_fecha_anulacion",
}

LOCATION_COLUMNS: list[str] = [
    "id_ubicacion", "codigo_destino", "disa_diresa", "punto_destino", "departamento",
    "provincia", "distrito", "latitud", "longitud",
]
PRODUCT_COLUMNS: list[str] = ["id_producto", "codigo_siga", "codigo_sismed", "descripcion"]
STRATEGY_COLUMNS: list[str] = ["id_estrategia", "estrategia", "meta"]

COORDINATE_TYPE = T.DecimalType(12, 8)
SCORE_TYPE = T.DecimalType(5, 2)
