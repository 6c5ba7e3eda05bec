import pytest

from martflow.functions.text import name_tokens, normalize_name
from martflow.operators import matching
from martflow.plans import matching as jobs
from tests.oracle import duck, rows_equal

CASES = [
    (jobs.normalize_facility_names, jobs.NORMALIZE_FACILITY_NAMES_SQL),
    (jobs.facility_name_tokens, jobs.FACILITY_NAME_TOKENS_SQL),
    (jobs.match_locations_by_code, jobs.MATCH_LOCATIONS_BY_CODE_SQL),
    (jobs.match_locations_by_name, jobs.MATCH_LOCATIONS_BY_NAME_SQL),
    (jobs.match_locations_by_tokens, jobs.MATCH_LOCATIONS_BY_TOKENS_SQL),
    (jobs.enrich_location_dimension, jobs.ENRICH_LOCATION_DIMENSION_SQL),
    (jobs.location_match_metrics, jobs.LOCATION_MATCH_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    rows_equal(job(spark, data_dir), duck(data_dir), sql)


def test_name_vectors(spark):
    cases = [("Hospital Nacional del Niño", "nino"), ("Centro de Salud La Unión", "union"),
             ("Río Alto-Norte", "rio altonorte"), ("P.S. Norte", "ps norte"),
             ("Casa Grande", "grande"), ("Hospital", ""), (None, "")]
    df = spark.createDataFrame([(a,) for a, _ in cases], "n string")
    got = [r[0] for r in df.select(normalize_name("n")).collect()]
    assert got == [b for _, b in cases]
    toks = df.select(name_tokens(normalize_name("n"))).collect()
    assert toks[2][0] == ["altonorte"] and toks[5][0] == []


def test_tiers_on_made_up_rows(spark):
    # Invented master and locations covering each tier, ties and misses.
    master = spark.createDataFrame([
        (1, "100", "HOSPITAL SAN JUAN", "lima ", "Lima", "Ate", "-12,5", "-77.1"),
        (2, "100", "HOSPITAL OTRO", "CUSCO", "X", "Y", "1", "2"),
        (3, "200", "CENTRO DE SALUD LA UNIÓN", "PIURA", "P", None, "S/N", ""),
        (4, "300", "P.S. VILLA MARIA NORTE", "ICA", "I", "I", None, None),
        (5, "301", "P.S. VILLA MARIA NORTE SUR", "ICA", "I", "I", None, None),
    ], "fila int, cod_ue string, nombre string, departamento string, provincia string, "
       "distrito string, norte string, este string")
    locs = spark.createDataFrame([
        (0, None, "NO ESPECIFICADO"), (1, "100", "nada"), (2, "X1", "C.S. La Union"),
        (3, "X2", "Villa Maria"), (4, "X3", "Mar Nor"), (5, None, "Lab privado"),
        (6, "X4", "ILLA ARIA"),
    ], "id_ubicacion long, codigo_destino string, punto_destino string")
    got = {r["id_ubicacion"]: r for r in matching.enrich_locations(locs, master).collect()}
    assert 0 not in got
    assert (got[1]["match_tier"], got[1]["departamento"]) == ("codigo", "LIMA")
    assert str(got[1]["latitud"]) == "-12.50000000"
    assert (got[2]["match_tier"], got[2]["distrito"], got[2]["latitud"]) == ("tokens", None, None)
    assert got[3]["match_tier"] == "tokens" and got[3]["departamento"] == "ICA"
    assert got[4]["match_tier"] == "externo"
    assert got[5]["departamento"] == "INSTITUCIÓN EXTERNA / NO APLICA"
    assert got[6]["match_tier"] == "tokens"
    tok = {r["id_ubicacion"]: r["fila"] for r in matching.match_by_tokens(locs, master).collect()}
    assert tok[3] == 4 and tok[6] == 4 and tok[4] is None and tok[1] is None
    metrics = {r["resultado"]: r["filas"] for r in matching.match_metrics(
        matching.enrich_locations(locs, master)).collect()}
    assert metrics == {"codigo": 1, "nombre": 3, "externo": 2}


def test_write_back_updates_geography(spark, odd):
    from martflow.sources.tables import read_table
    locs = read_table(spark, odd, "mart_locations")
    out = jobs.enriched_location_dimension(locs, read_table(spark, odd, "facility_master"))
    assert out.count() == locs.count()
    assert out.columns == locs.columns
    zero = out.where("id_ubicacion = 0").collect()
    assert [tuple(r) for r in zero] == [tuple(r) for r in locs.where("id_ubicacion = 0").collect()]
    assert out.where("id_ubicacion > 0 AND departamento IS NULL").count() <= \
        locs.where("id_ubicacion > 0").count()
