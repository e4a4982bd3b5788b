"""Brute-force DuckDB reference queries that the tests use to verify the matching jobs."""

from carparc.functions.sql import (
    corrected_model_key_from_normalized,
    fold_accents,
    model_key_from_normalized,
    normalize,
    total,
)
from carparc.models.sql import (
    CONSOLIDATED_MART,
    FLEET_IN_SCOPE,
    KEYED_ALIASES,
    MODEL_SPECS,
    NAME_OUTCOMES,
    NAME_PARTS,
    STAGED_CATALOG,
    STAGED_FLEET,
)
from carparc.quality.sql import TYPED_FLEET
from carparc.sources.sql import LATEST_VERSIONS

LARGEST_UNMATCHED = f"""
WITH sums AS (
    SELECT mes_referencia, marca_bruta, modelo_base, if(has_brand, 'not_in_catalog', 'no_alias') AS reason,
           {total("quantity")} AS vehicles, count(DISTINCT marca_modelo) AS spellings
    FROM ({TYPED_FLEET}) JOIN ({NAME_OUTCOMES}) USING (marca_modelo)
    WHERE ano IS NOT NULL AND quantity > 0 AND NOT is_matched GROUP BY ALL
)
SELECT mes_referencia, (row_number() OVER (
           PARTITION BY mes_referencia ORDER BY vehicles DESC, marca_bruta NULLS LAST, modelo_base NULLS LAST
       ))::INTEGER AS position, * EXCLUDE (mes_referencia)
FROM sums QUALIFY position <= 100
"""

MODELS_WITHOUT_FLEET = f"""
WITH staged AS (SELECT DISTINCT marca_padrao AS marca, modelo_base, true AS is_staged FROM ({STAGED_FLEET}))
SELECT marca, modelo_base, n_versoes,
       CASE WHEN marca IS NULL THEN 'no_brand_name'
            WHEN NOT EXISTS (SELECT 1 FROM brand_aliases WHERE marca_padrao = s.marca) THEN 'no_alias_target'
            WHEN is_staged THEN 'only_invalid_rows' ELSE 'not_registered' END AS reason
FROM ({MODEL_SPECS}) s
LEFT JOIN staged USING (marca, modelo_base)
ANTI JOIN ({CONSOLIDATED_MART}) USING (marca, modelo_base)
"""

CATALOG_REFRESH_IMPACT = f"""
WITH new_specs AS (WITH catalog_versions AS ({LATEST_VERSIONS}) SELECT * FROM ({MODEL_SPECS})),
sums AS (
    SELECT mes_referencia, marca_padrao AS marca, modelo_base, {total("qtd_veiculos")} AS vehicles
    FROM ({STAGED_FLEET}) WHERE ano IS NOT NULL AND qtd_veiculos > 0 GROUP BY ALL
)
SELECT mes_referencia, marca, modelo_base,
       CASE WHEN o.n_versoes IS NULL THEN 'enters' WHEN n.n_versoes IS NULL THEN 'leaves'
            ELSE 'specs_change' END AS change,
       vehicles
FROM sums LEFT JOIN ({MODEL_SPECS}) o USING (marca, modelo_base) LEFT JOIN new_specs n USING (marca, modelo_base)
WHERE (o.n_versoes IS NULL) <> (n.n_versoes IS NULL) OR o.motores IS DISTINCT FROM n.motores
   OR o.combustiveis IS DISTINCT FROM n.combustiveis OR o.potencia_cv_mediana IS DISTINCT FROM n.potencia_cv_mediana
"""

MERGED_SPELLINGS = f"""
WITH names AS (
    SELECT mes_referencia, marca_padrao AS marca, modelo_base, marca_modelo_raw, marca_bruta, modelo_norm,
           sum(qtd_veiculos) AS n
    FROM ({FLEET_IN_SCOPE}) GROUP BY ALL
)
SELECT mes_referencia, marca, modelo_base, {total("n")} AS vehicles, count(DISTINCT marca_modelo_raw) AS spellings,
       count(DISTINCT marca_bruta) AS brand_spellings, count(DISTINCT modelo_norm) AS model_variants,
       first(marca_modelo_raw ORDER BY n DESC, marca_modelo_raw) AS top_spelling, max(n) / sum(n) AS top_share
FROM names GROUP BY ALL
"""

REGISTERED_MODELS = f"""
SELECT marca_padrao AS marca, modelo_base, count(*) AS row_count
FROM ({STAGED_FLEET}) WHERE marca_padrao IS NOT NULL AND modelo_base <> '' GROUP BY ALL
"""

NEAREST_CATALOG_MODELS = f"""
WITH specs AS ({MODEL_SPECS}),
unknown AS (SELECT * FROM ({REGISTERED_MODELS}) ANTI JOIN specs USING (marca, modelo_base) WHERE len(modelo_base) >= 4),
near AS (
    SELECT u.*, s.modelo_base AS candidate, n_versoes, levenshtein(u.modelo_base, s.modelo_base) AS edits
    FROM unknown u JOIN specs s USING (marca) WHERE edits <= 2
)
SELECT marca, modelo_base, first(candidate ORDER BY edits, n_versoes DESC, candidate) AS suggested_base,
       min(edits)::INTEGER AS distance, count(*) AS candidates, row_count
FROM near GROUP BY ALL
"""

SPELLING_CLUSTERS = f"""
WITH RECURSIVE models AS ({REGISTERED_MODELS}),
links AS (
    SELECT marca, a.modelo_base AS here, b.modelo_base AS there FROM models a JOIN models b USING (marca)
    WHERE least(len(here), len(there)) >= 5 AND levenshtein(here, there) = 1
),
reach(marca, modelo_base, here) AS (
    SELECT marca, modelo_base, modelo_base FROM models
    UNION SELECT marca, modelo_base, there FROM reach JOIN links USING (marca, here)
)
SELECT m.*, first(o.modelo_base ORDER BY o.row_count DESC, o.modelo_base) AS canonical_base, count(*) AS cluster_size
FROM models m JOIN reach r USING (marca, modelo_base) JOIN models o ON o.marca = r.marca AND o.modelo_base = r.here
GROUP BY ALL
"""

CLOSEST_VERSIONS = f"""
WITH trims AS (
    SELECT marca_padrao AS marca, modelo_base, modelo_norm, count(*) AS row_count FROM ({FLEET_IN_SCOPE}) GROUP BY ALL
),
versions AS (SELECT *, string_split({normalize("modelo_nome")}, ' ') AS words FROM ({STAGED_CATALOG}))
SELECT marca, modelo_norm, row_count, modelo_codigo, modelo_nome,
       len(list_intersect(words, string_split(modelo_norm, ' ')))
           / len(list_distinct(words || string_split(modelo_norm, ' '))) AS similarity,
       motor, potencia_cv, combustivel
FROM trims JOIN versions USING (marca, modelo_base)
QUALIFY row_number() OVER (PARTITION BY marca, modelo_norm ORDER BY similarity DESC, modelo_codigo, modelo_nome) = 1
"""

CLEAN_ALIASES = f"""
SELECT spelling AS marca_bruta, min(target) AS marca_padrao
FROM (SELECT {normalize("marca_bruta")} AS spelling, {normalize("marca_padrao")} AS target FROM brand_aliases)
WHERE spelling <> '' AND target <> '' GROUP BY spelling
"""

ALIAS_CHAINS = f"""
WITH RECURSIVE clean AS ({CLEAN_ALIASES}),
moves AS (SELECT * FROM clean WHERE marca_bruta <> marca_padrao),
walks(alias_key, reached, hops) AS (
    SELECT marca_bruta, marca_bruta, 0 FROM clean
    UNION ALL SELECT alias_key, marca_padrao, hops + 1 FROM walks JOIN moves ON marca_bruta = reached
              WHERE hops < (SELECT count(*) FROM clean)
),
ends AS (SELECT * FROM walks ANTI JOIN moves ON marca_bruta = reached),
registered AS (
    SELECT marca_bruta, count(*) AS n FROM fleet_landed JOIN ({NAME_PARTS}) USING (marca_modelo) GROUP BY ALL
)
SELECT marca_bruta AS alias_key, marca_padrao AS direct_target, reached AS final_brand, hops,
       reached IS NULL AS in_loop, coalesce(n, 0) AS row_count
FROM clean LEFT JOIN registered USING (marca_bruta) LEFT JOIN ends ON ends.alias_key = clean.marca_bruta
"""

ALIAS_PROPOSALS = f"""
WITH unknown AS (
    SELECT marca_bruta, nullif(modelo_base, '') AS modelo_base
    FROM fleet_landed JOIN ({NAME_OUTCOMES}) USING (marca_modelo) WHERE marca_bruta <> '' AND NOT has_brand
),
brands AS (SELECT marca_bruta, count(DISTINCT modelo_base) AS models, count(*) AS row_count FROM unknown GROUP BY ALL),
shared AS (
    SELECT marca_bruta, marca AS suggested_marca, count(DISTINCT modelo_base) AS shared_models
    FROM unknown JOIN ({MODEL_SPECS}) USING (modelo_base) WHERE marca IS NOT NULL GROUP BY ALL
)
SELECT marca_bruta, suggested_marca, models, shared_models,
       levenshtein(marca_bruta, suggested_marca)::INTEGER AS distance, row_count
FROM shared JOIN brands USING (marca_bruta)
QUALIFY row_number() OVER (PARTITION BY marca_bruta ORDER BY shared_models DESC, distance, suggested_marca) = 1
"""

CLEAN_ALIAS_COMPARISON = f"""
WITH clean AS ({CLEAN_ALIASES}),
clean_mart AS (WITH brand_aliases AS (SELECT * FROM clean) SELECT * FROM ({CONSOLIDATED_MART}))
SELECT mes_referencia, marca, modelo_base, ano, coalesce(d.qtd_veiculos, 0) AS default_vehicles,
       coalesce(c.qtd_veiculos, 0) AS clean_vehicles, clean_vehicles - default_vehicles AS difference
FROM ({CONSOLIDATED_MART}) d FULL JOIN clean_mart c USING (mes_referencia, marca, modelo_base, ano)
"""

MULTIWORD_SPLITS = f"""
WITH imports AS (
    SELECT marca_modelo, concat_ws(' ', marca_bruta, modelo_norm) AS rest FROM ({NAME_PARTS}) WHERE imported
)
SELECT marca_modelo, marca_bruta, marca_padrao, nullif(substr(rest, len(marca_bruta) + 2), '') AS modelo_norm
FROM imports JOIN ({CLEAN_ALIASES}) ON starts_with(rest || ' ', marca_bruta || ' ') AND contains(marca_bruta, ' ')
QUALIFY row_number() OVER (PARTITION BY marca_modelo ORDER BY len(marca_bruta) DESC) = 1
"""

MULTIWORD_IMPORTS = f"""
WITH keyed AS (SELECT *, {model_key_from_normalized("modelo_norm")} AS modelo_base FROM ({MULTIWORD_SPLITS}))
SELECT marca_modelo, marca_bruta, marca_padrao, k.modelo_base, s.marca IS NOT NULL AS in_catalog, count(*) AS row_count
FROM keyed k JOIN fleet_landed USING (marca_modelo)
LEFT JOIN ({MODEL_SPECS}) s ON s.marca = k.marca_padrao AND s.modelo_base = k.modelo_base
GROUP BY ALL
"""

WRONGLY_MERGED_KEYS = f"""
WITH texts AS (
    SELECT source, modelo, {normalize("modelo")} AS normalized, count(*) AS row_count
    FROM (
        SELECT 'catalog' AS source, modelo_nome AS modelo FROM catalog_versions
        UNION ALL SELECT 'fleet', modelo_norm FROM fleet_landed JOIN ({NAME_PARTS}) USING (marca_modelo)
    )
    GROUP BY source, modelo
)
SELECT source, modelo, {model_key_from_normalized("normalized")} AS modelo_base,
       {corrected_model_key_from_normalized("normalized")} AS corrected_base, row_count
FROM texts WHERE modelo_base <> corrected_base
"""

REVISED_VERSIONS = rf"""
WITH patterns(priority, fuel, pattern) AS (
    VALUES (1, 'Diesel', 'diesel|tdi|crdi|dci'), (2, 'Eletrico', 'eletric|100%|ev\b'), (3, 'Hibrido', 'hybrid|hibrid'),
           (4, 'Flex', 'flex'), (5, 'Gasolina', 'gasolina|gas\.'), (6, 'Alcool', 'etanol|\balcool\b')
),
folded AS (
    SELECT *, {fold_accents("modelo_nome")} AS name, {normalize("modelo_nome")} AS normalized FROM ({STAGED_CATALOG})
)
SELECT *, {corrected_model_key_from_normalized("normalized")} AS corrected_base,
       (SELECT arg_min(fuel, priority) FROM patterns WHERE regexp_matches(lower(name), pattern)) AS fuel
FROM folded
"""

REVISED_FUELS = f"""
WITH revised AS (
    SELECT marca, modelo_base, string_agg(DISTINCT fuel, '; ' ORDER BY fuel) AS revised_combustiveis
    FROM ({REVISED_VERSIONS}) GROUP BY ALL
)
SELECT mes_referencia, marca, modelo_base, combustiveis, revised_combustiveis, {total("qtd_veiculos")} AS vehicles
FROM ({CONSOLIDATED_MART}) JOIN revised USING (marca, modelo_base)
WHERE combustiveis IS DISTINCT FROM revised_combustiveis GROUP BY ALL
"""

REVISED_MATCHES = f"""
WITH resplit AS (SELECT marca_modelo, marca_bruta, modelo_norm FROM ({MULTIWORD_SPLITS})),
parts AS (
    SELECT * FROM resplit
    UNION ALL SELECT marca_modelo, marca_bruta, modelo_norm FROM ({NAME_PARTS}) ANTI JOIN resplit USING (marca_modelo)
),
keyed AS (
    SELECT marca_modelo, marca_padrao AS marca, {corrected_model_key_from_normalized("modelo_norm")} AS modelo_base
    FROM parts JOIN ({CLEAN_ALIASES}) USING (marca_bruta)
),
specs AS (
    SELECT marca, corrected_base AS modelo_base, string_agg(DISTINCT motor, '; ' ORDER BY motor) AS motores,
           string_agg(DISTINCT fuel, '; ' ORDER BY fuel) AS combustiveis,
           median(potencia_cv)::DOUBLE AS potencia_cv_mediana
    FROM ({REVISED_VERSIONS}) WHERE corrected_base <> '' GROUP BY ALL
)
SELECT * FROM keyed JOIN specs USING (marca, modelo_base)
"""

ALIAS_AUDIT = f"""
WITH keyed AS (SELECT *, {normalize("marca_bruta")} AS alias_key FROM brand_aliases),
brands AS (SELECT {normalize("marca_nome")} FROM catalog_versions)
SELECT marca_bruta, marca_padrao, alias_key,
       (SELECT count(*) FROM keyed WHERE alias_key = a.alias_key) AS key_rows,
       (SELECT count(DISTINCT marca_padrao) FROM keyed WHERE alias_key = a.alias_key) AS key_targets,
       CASE WHEN marca_padrao IS NULL THEN 'missing' WHEN marca_padrao IN (SELECT * FROM brands) THEN 'ok'
            WHEN {normalize("marca_padrao")} IN (SELECT * FROM brands) THEN 'needs_normalising'
            ELSE 'not_in_catalog' END AS target_status
FROM (SELECT DISTINCT * FROM keyed) a
"""

VEHICLES_BY_REMEDY = f"""
WITH specs AS ({MODEL_SPECS}),
chained AS (SELECT (alias_key, modelo_base) FROM ({ALIAS_CHAINS}) JOIN specs ON marca = final_brand),
proposed AS (SELECT (marca_bruta, modelo_base) FROM ({ALIAS_PROPOSALS}) JOIN specs ON marca = suggested_marca),
near AS (
    SELECT (marca_bruta, n.modelo_base) FROM ({NEAREST_CATALOG_MODELS}) n
    JOIN ({REGISTERED_MODELS}) r ON r.marca = n.marca AND r.modelo_base = suggested_base AND r.row_count > n.row_count
    JOIN ({KEYED_ALIASES}) ON n.marca = marca_padrao
),
remedies AS (
    SELECT marca_modelo,
           CASE WHEN marca_modelo IN (SELECT marca_modelo FROM ({REVISED_MATCHES})) THEN 'revised_rules'
                WHEN (marca_bruta, modelo_base) IN (FROM chained) THEN 'alias_chain'
                WHEN (marca_bruta, modelo_base) IN (FROM proposed) THEN 'proposed_alias'
                WHEN (marca_bruta, modelo_base) IN (FROM near) THEN 'nearest_model' ELSE 'none' END AS remedy
    FROM ({NAME_OUTCOMES}) WHERE NOT is_matched
)
SELECT mes_referencia, remedy, {total("quantity")} AS vehicles
FROM ({TYPED_FLEET}) JOIN remedies USING (marca_modelo)
WHERE ano IS NOT NULL AND quantity > 0 GROUP BY mes_referencia, remedy
"""
