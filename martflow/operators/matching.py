"""Matching locations to the facility master, and enriching their geography.

Three tiers, each "first master row (smallest fila) wins":

1. code: exact equality of the destination code with the master code;
2. name: equality of normalized names (non-empty);
3. tokens: every word of 4+ characters of the normalized location name is a
   substring of the normalized master name.

Tier 3 is a theta join.  It is made an equi-join without losing matches:
any master name that contains a probe word contains each of its 4-grams, so
each distinct probe is joined only to the master rows holding its rarest
4-gram, and candidates are then verified.  Only rows unmatched by the
cheaper tiers reach tier 3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.codes import EXTERNAL_DEPARTMENT, EXTERNAL_PLACE
from martflow.functions.numbers import decimal_or_null
from martflow.functions.text import name_tokens, normalize_name, strip
from martflow.schema import COORDINATE_TYPE

GRAM = 4
GEOGRAPHY = ["departamento", "provincia", "distrito", "latitud", "longitud"]


def normalized_master(master: DataFrame) -> DataFrame:
    """Master rows with their normalized name, computed once."""
    return master.select(F.col("fila").cast("int").alias("fila"), "cod_ue",
                         normalize_name("nombre").alias("nombre_norm"))


def master_tokens(master: DataFrame) -> DataFrame:
    return normalized_master(master).select(
        "fila", name_tokens("nombre_norm").alias("tokens"))


def _members(locations: DataFrame) -> DataFrame:
    return locations.where(F.col("id_ubicacion") > 0)


def match_by_code(locations: DataFrame, master: DataFrame) -> DataFrame:
    """Tier 1: smallest fila whose cod_ue equals codigo_destino exactly."""
    first = (master.where(F.col("cod_ue").isNotNull()).groupBy("cod_ue")
                   .agg(F.min(F.col("fila").cast("int")).alias("fila")))
    locs = _members(locations).select("id_ubicacion", "codigo_destino")
    return (locs.join(first, locs["codigo_destino"] == first["cod_ue"], "left")
                .select("id_ubicacion", "fila"))


def match_by_name(locations: DataFrame, master: DataFrame) -> DataFrame:
    """Tier 2: smallest fila whose normalized name equals the location's (non-empty)."""
    first = (normalized_master(master).where(F.col("nombre_norm") != "")
             .groupBy("nombre_norm").agg(F.min("fila").alias("fila")))
    locs = _members(locations).select("id_ubicacion",
                                      normalize_name("punto_destino").alias("nombre_norm"))
    return locs.join(first, "nombre_norm", "left").select("id_ubicacion", "fila")


def _grams(s: Column) -> Column:
    """Distinct 4-grams of a string (empty when shorter than 4)."""
    n = F.length(s) - (GRAM - 1)
    return F.array_distinct(F.when(n > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.substr(s, i, F.lit(GRAM)))).otherwise(F.array().cast("array<string>")))


def token_candidates(probes: DataFrame, master: DataFrame) -> DataFrame:
    """Smallest master fila containing every token, per distinct token list."""
    return token_matches(probes, master).groupBy("tokens").agg(F.min("fila").alias("fila"))


def token_matches(probes: DataFrame, master: DataFrame) -> DataFrame:
    """Every master fila whose name contains all tokens, per distinct token list.

    ``probes`` has a ``tokens`` column (non-empty arrays).  Each probe picks
    the 4-gram with the fewest master postings; a gram no master row holds
    rules the probe out without any candidate.
    """
    norm = normalized_master(master)
    postings = (norm.select("fila", "nombre_norm",
                            F.explode(_grams(F.col("nombre_norm"))).alias("gram")))
    freq = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    distinct_probes = probes.select("tokens").distinct()
    probe_grams = (distinct_probes
                   .select("tokens", F.explode("tokens").alias("tok"))
                   .select("tokens", F.explode(_grams(F.col("tok"))).alias("gram"))
                   .join(freq, "gram", "left")
                   .withColumn("freq", F.coalesce("freq", F.lit(0))))
    chosen = probe_grams.groupBy("tokens").agg(
        F.min_by(F.struct("gram", "freq"), F.struct("freq", "gram")).alias("g")
    ).select("tokens", F.col("g.gram").alias("gram"))
    cands = chosen.join(postings, "gram")
    return cands.where(F.forall("tokens", lambda t: F.contains(F.col("nombre_norm"), t))).select(
        "tokens", "fila")


def match_by_tokens(locations: DataFrame, master: DataFrame, min_len: int = 4) -> DataFrame:
    """Tier 3: smallest fila whose normalized name contains every long probe word."""
    locs = _members(locations).select(
        "id_ubicacion", name_tokens(normalize_name("punto_destino"), min_len).alias("tokens"))
    probes = locs.where(F.size("tokens") > 0)
    best = token_candidates(probes, master)
    return locs.join(best, "tokens", "left").select("id_ubicacion", "fila")


def master_geography(master: DataFrame) -> DataFrame:
    """Place names stripped and upper-cased, coordinates parsed (decimal comma allowed)."""
    return master.select(
        F.col("fila").cast("int").alias("fila"),
        F.upper(strip("departamento")).alias("departamento"),
        F.upper(strip("provincia")).alias("provincia"),
        F.upper(strip("distrito")).alias("distrito"),
        decimal_or_null("norte", 12, 8, comma=True).alias("latitud"),
        decimal_or_null("este", 12, 8, comma=True).alias("longitud"))


def matched_rows(locations: DataFrame, master: DataFrame) -> DataFrame:
    """Tier and master row of every member with id > 0: code first, then name, then tokens."""
    by_code = match_by_code(locations, master).withColumnRenamed("fila", "f1")
    by_name = match_by_name(locations, master).withColumnRenamed("fila", "f2")
    tiers12 = by_code.join(by_name, "id_ubicacion")
    rest_ids = tiers12.where(F.col("f1").isNull() & F.col("f2").isNull()).select("id_ubicacion")
    rest = locations.join(rest_ids, "id_ubicacion", "left_semi")
    by_tokens = match_by_tokens(rest, master).withColumnRenamed("fila", "f3")
    tiers = tiers12.join(by_tokens, "id_ubicacion", "left")
    return tiers.select(
        "id_ubicacion",
        F.coalesce("f1", "f2", "f3").alias("fila"),
        F.when(F.col("f1").isNotNull(), F.lit("codigo"))
         .when(F.col("f2").isNotNull(), F.lit("nombre"))
         .when(F.col("f3").isNotNull(), F.lit("tokens"))
         .otherwise(F.lit("externo")).alias("match_tier"))


def enrich_locations(locations: DataFrame, master: DataFrame) -> DataFrame:
    """Tier and geography of every member with id > 0.

    Unmatched members get the external labels and null coordinates.
    """
    geo = master_geography(master)
    j = matched_rows(locations, master).join(geo, "fila", "left")
    matched = F.col("match_tier") != "externo"
    return j.select(
        "id_ubicacion", "match_tier",
        F.when(matched, F.col("departamento")).otherwise(F.lit(EXTERNAL_DEPARTMENT))
         .alias("departamento"),
        F.when(matched, F.col("provincia")).otherwise(F.lit(EXTERNAL_PLACE)).alias("provincia"),
        F.when(matched, F.col("distrito")).otherwise(F.lit(EXTERNAL_PLACE)).alias("distrito"),
        F.when(matched, F.col("latitud")).cast(COORDINATE_TYPE).alias("latitud"),
        F.when(matched, F.col("longitud")).cast(COORDINATE_TYPE).alias("longitud"))


def match_metrics(enriched: DataFrame) -> DataFrame:
    """Members per outcome: 'codigo', 'nombre' (name or tokens) and 'externo', zeros kept."""
    t = F.col("match_tier")
    g = enriched.agg(F.count_if(t == "codigo").alias("codigo"),
                     F.count_if(t.isin("nombre", "tokens")).alias("nombre"),
                     F.count_if(t == "externo").alias("externo"))
    return g.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("resultado"), F.col(k).cast("long").alias("filas"))
        for k in ["codigo", "nombre", "externo"]])).alias("s")).select("s.*")


TIERS = ["codigo", "nombre", "tokens", "externo"]


def tier_counts(enriched: DataFrame) -> DataFrame:
    """Members per match tier (code, name, tokens, external), zeros included."""
    t = F.col("match_tier")
    g = enriched.agg(*[F.count_if(t == k).alias(k) for k in TIERS])
    return g.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("match_tier"), F.col(k).cast("long").alias("filas"))
        for k in TIERS])).alias("s")).select("s.*")


def match_rivals(locations: DataFrame, master: DataFrame, min_len: int = 4) -> DataFrame:
    """Per matched member: its tier, its master row, and how many other rows each tier would accept.

    ``competidor`` tells whether the tier used, or a cheaper one, had another candidate.
    """
    name = normalize_name("punto_destino")
    members = _members(locations).select("id_ubicacion", "codigo_destino", name.alias("nombre_norm"),
                                         name_tokens(name, min_len).alias("tokens"))
    used = members.join(matched_rows(locations, master).where("match_tier <> 'externo'"), "id_ubicacion")
    rows = normalized_master(master)
    by_tier = {
        "codigo": rows.where("cod_ue is not null").select(F.col("cod_ue").alias("codigo_destino"), F.col("fila").alias("otra")),
        "nombre": rows.where("nombre_norm <> ''").select("nombre_norm", F.col("fila").alias("otra")),
        "tokens": token_matches(used.where(F.size("tokens") > 0), master).withColumnRenamed("fila", "otra"),
    }
    out = used
    for tier, candidates in by_tier.items():
        key = candidates.columns[0]
        rivals = (used.select("id_ubicacion", "fila", key).join(candidates, key).where("otra <> fila")
                      .groupBy("id_ubicacion").agg(F.count(F.lit(1)).alias(f"rivales_{tier}")))
        out = out.join(rivals, "id_ubicacion", "left").withColumn(
            f"rivales_{tier}", F.coalesce(f"rivales_{tier}", F.lit(0).cast("long")))
    code, named, worded = (F.col(f"rivales_{t}") > 0 for t in by_tier)
    tier = F.col("match_tier")
    return out.select("id_ubicacion", "match_tier", "fila", *[f"rivales_{t}" for t in by_tier],
                      (code | (named & (tier != "codigo")) | (worded & (tier == "tokens"))).alias("competidor"))
