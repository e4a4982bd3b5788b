"""DuckDB reference queries for the data quality checks, run on the input tables to get expected test results."""

from carparc.functions.sql import month_start, normalize, parse_quantity, total, year
from carparc.models.sql import (
    CONSOLIDATED_MART,
    DATED_MUNICIPALITY_MART,
    FLEET_IN_SCOPE,
    FLEET_WITH_WHEELS,
    MODEL_SPECS,
    MUNICIPALITY_MART,
    NAME_OUTCOMES,
    STAGED_FLEET,
)
from carparc.sources.sql import LANDED_DUMP

TYPED_FLEET = f"SELECT *, {year('ano_fabricacao')} AS ano, {parse_quantity('qtd_veiculos')} AS quantity FROM fleet_landed"

FUEL_COVERAGE_GATE = f"""
WITH sums AS (
    SELECT mes_referencia, sum(qtd_veiculos) AS whole, sum(if(combustiveis IS NULL, NULL, qtd_veiculos)) AS part
    FROM (SELECT DISTINCT mes_referencia FROM fleet_landed) LEFT JOIN ({CONSOLIDATED_MART}) USING (mes_referencia)
    GROUP BY ALL
)
SELECT mes_referencia, whole::BIGINT AS frota_total, part::BIGINT AS frota_com_spec,
       ((part * 10000 // whole + 5) // 10)::DOUBLE / 10 AS cobertura_pct,
       (part * 10 < whole * 7) IS NOT TRUE AS passed, (part * 10 >= whole * 7) IS TRUE AS passed_strict
FROM sums
"""

STAGING_TEST_REPORT = f"""
WITH brands AS (SELECT DISTINCT marca FROM ({MODEL_SPECS})),
counts AS (
    SELECT mes_referencia, count(*) AS tested,
           count(*) - count(uf) AS uf_not_null,
           count(*) - count(municipio) AS municipio_not_null,
           count(*) - count(marca_padrao) AS marca_padrao_not_null,
           count(*) - count(ano) AS ano_not_null,
           count(*) - count(qtd_veiculos) AS qtd_veiculos_not_null,
           count(*) - count(nullif(modelo_base, '')) AS modelo_base_not_empty,
           count(*) FILTER (WHERE qtd_veiculos < 1) AS qtd_veiculos_range,
           count(marca_padrao) - count(marca) AS marca_in_catalog
    FROM ({STAGED_FLEET}) LEFT JOIN brands ON marca = marca_padrao GROUP BY ALL
)
SELECT mes_referencia, test_name, tested, failures, failures = 0 AS passed
FROM counts UNPIVOT (failures FOR test_name IN (COLUMNS(* EXCLUDE (mes_referencia, tested))))
"""

SCOPE_SHARE = f"""
WITH landed AS (SELECT mes_referencia, {total("quantity", "quantity > 0")} AS n FROM ({TYPED_FLEET}) GROUP BY ALL),
kept AS (SELECT mes_referencia, {total("qtd_veiculos")} AS n FROM ({FLEET_IN_SCOPE}) GROUP BY ALL)
SELECT mes_referencia, landed.n AS raw_vehicles, coalesce(kept.n, 0) AS in_scope_vehicles,
       100 * in_scope_vehicles / nullif(raw_vehicles, 0) AS scope_pct
FROM landed LEFT JOIN kept USING (mes_referencia)
"""

SCOPE_FUNNEL = f"""
SELECT mes_referencia, uf,
       CASE WHEN marca_modelo IS NULL THEN 'no_name' WHEN NOT has_brand THEN 'no_alias' WHEN ano IS NULL THEN 'bad_year'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' WHEN NOT is_matched THEN 'not_in_catalog'
            ELSE 'in_scope' END AS outcome,
       count(*) AS row_count, {total("quantity", "quantity > 0")} AS vehicles
FROM ({TYPED_FLEET}) LEFT JOIN ({NAME_OUTCOMES}) USING (marca_modelo) GROUP BY ALL
"""

SCOPE_ACCURACY = f"""
WITH fleet_landed AS (SELECT marca_modelo FROM name_labels)
SELECT tipo_veiculo, tipo_veiculo IN ('AUTOMOVEL', 'COMERCIAL LEVE') AS is_light, count(*) AS labels,
       count(*) FILTER (WHERE is_matched) AS kept, if(is_light, labels - kept, kept) / labels AS error_rate
FROM name_labels JOIN ({NAME_OUTCOMES}) USING (marca_modelo) GROUP BY tipo_veiculo
"""

OFFICIAL_COVERAGE = f"""
WITH classified AS (SELECT mes_referencia, uf, sum(qtd_veiculos) AS n FROM ({MUNICIPALITY_MART}) GROUP BY ALL),
official AS (
    SELECT mes_referencia, uf, sum(quantidade) AS n FROM official_totals
    WHERE tipo_veiculo IN ('AUTOMOVEL', 'COMERCIAL LEVE') GROUP BY ALL
),
states AS (
    SELECT coalesce(c.mes_referencia, o.mes_referencia) AS mes_referencia, coalesce(c.uf, o.uf) AS state,
           c.n AS classified, o.n AS official
    FROM classified c FULL JOIN official o ON c.mes_referencia = o.mes_referencia AND c.uf IS NOT DISTINCT FROM o.uf
),
levels AS (
    SELECT mes_referencia, level, if(level = 'state', state, NULL) AS uf,
           {total("classified")} AS classified_vehicles, {total("official")} AS official_vehicles
    FROM (SELECT *, unnest(['state', 'national']) AS level FROM states) GROUP BY ALL
)
SELECT *, official_vehicles - classified_vehicles AS gap_vehicles,
       if(official_vehicles > 0, 100 * classified_vehicles / official_vehicles, NULL) AS coverage_pct
FROM levels
"""

ATTRIBUTE_COVERAGE = f"""
WITH flags AS (
    SELECT mes_referencia, qtd_veiculos, unnest(['fuel', 'engine', 'power', 'wheel']) AS attribute,
           unnest([combustiveis, motores, potencia_cv_mediana::VARCHAR, coalesce(aros, pneus)]) AS known
    FROM ({FLEET_WITH_WHEELS})
)
SELECT mes_referencia, attribute, {total("qtd_veiculos")} AS total_vehicles,
       {total("qtd_veiculos", "known IS NOT NULL")} AS covered_vehicles,
       100 * covered_vehicles / total_vehicles AS coverage_pct
FROM flags GROUP BY mes_referencia, attribute
"""

LAYER_TOTALS = f"""
WITH staged AS ({STAGED_FLEET}),
layer_rows(step, mes_referencia, quantity) AS (
    SELECT 1, mes_referencia, quantity FROM ({TYPED_FLEET})
    UNION ALL SELECT 2, mes_referencia, qtd_veiculos FROM staged
    UNION ALL SELECT 3, mes_referencia, qtd_veiculos FROM staged
              WHERE qtd_veiculos > 0 AND ano IS NOT NULL AND marca_padrao IS NOT NULL
    UNION ALL SELECT 4, mes_referencia, qtd_veiculos FROM ({FLEET_IN_SCOPE})
    UNION ALL SELECT 5, mes_referencia, qtd_veiculos FROM ({MUNICIPALITY_MART})
    UNION ALL SELECT 6, mes_referencia, qtd_veiculos FROM ({CONSOLIDATED_MART})
),
sums AS (
    SELECT step, mes_referencia, count(*) AS n, {total("quantity", "quantity > 0")} AS v FROM layer_rows GROUP BY ALL
),
grid AS (
    SELECT mes_referencia, unnest([1, 2, 3, 4, 5, 6]) AS step,
           unnest(['landed', 'staged', 'valid', 'in_scope', 'municipality', 'consolidated']) AS layer
    FROM (SELECT DISTINCT mes_referencia FROM fleet_landed)
)
SELECT mes_referencia, step, layer, coalesce(n, 0) AS row_count, coalesce(v, 0) AS vehicles,
       vehicles - lag(vehicles) OVER (PARTITION BY mes_referencia ORDER BY step) AS vehicle_change
FROM grid LEFT JOIN sums USING (mes_referencia, step)
"""

DUPLICATE_KEYS = f"""
SELECT mes_referencia, uf, municipio, marca_modelo, ano_fabricacao, count(*) AS row_count,
       count(DISTINCT [quantity]) AS distinct_quantities, {total("quantity", "quantity > 0")} AS vehicles,
       vehicles - {total("DISTINCT quantity", "quantity > 0")} AS repeated_vehicles
FROM ({TYPED_FLEET}) GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
"""

REDELIVERY_CHANGES = f"""
WITH sides AS (
    SELECT *, {parse_quantity("qtd_veiculos")} AS quantity
    FROM (SELECT true AS is_old, * FROM fleet_landed UNION ALL BY NAME SELECT false AS is_old, * FROM ({LANDED_DUMP}))
    QUALIFY count(DISTINCT is_old) OVER (PARTITION BY mes_referencia) = 2
)
SELECT mes_referencia, uf, municipio, marca_modelo, ano_fabricacao,
       count(*) FILTER (WHERE is_old) AS old_rows, count(*) FILTER (WHERE NOT is_old) AS new_rows,
       {total("quantity", "is_old AND quantity > 0")} AS old_vehicles,
       {total("quantity", "NOT is_old AND quantity > 0")} AS new_vehicles,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change
FROM sides GROUP BY 1, 2, 3, 4, 5 HAVING old_rows <> new_rows OR old_vehicles <> new_vehicles
"""

PLACE_MONTHS = f"""
WITH grid AS (
    SELECT uf, municipio, unnest(
        (SELECT list(DISTINCT mes_referencia) FROM fleet_landed WHERE {month_start("mes_referencia")} IS NOT NULL)
    ) AS mes_referencia
    FROM (SELECT DISTINCT uf, municipio FROM fleet_landed)
),
counts AS (
    SELECT g.*, count(f.mes_referencia) AS row_count
    FROM grid g LEFT JOIN fleet_landed f ON f.mes_referencia = g.mes_referencia
         AND f.uf IS NOT DISTINCT FROM g.uf AND f.municipio IS NOT DISTINCT FROM g.municipio
    GROUP BY ALL
)
SELECT *, (median(row_count) OVER (PARTITION BY uf, municipio))::DOUBLE AS median_rows FROM counts
"""

VOLUME_ALERTS = f"""
SELECT *, if(row_count < median_rows, 'low', 'high') AS alert
FROM ({PLACE_MONTHS}) WHERE median_rows >= 10 AND row_count NOT BETWEEN median_rows / 2 AND median_rows * 1.5
"""

DELIVERY_FAULTS = f"""
WITH doubled AS (
    SELECT [uf, municipio, mes_referencia] AS delivery FROM (SELECT *, count(*) AS n FROM fleet_landed GROUP BY ALL)
    GROUP BY ALL HAVING 2 * sum(n // 2) >= sum(ceil(n / 2))
),
judged AS (
    SELECT *, {month_start("mes_referencia")} AS month_start,
           if(delivery IS NOT NULL AND row_count >= 10, 2, 1) AS copies,
           median_rows >= 10 AND row_count / copies < median_rows / 2 AS is_short,
           CASE WHEN is_short THEN 'cut_short' WHEN copies = 2 THEN 'doubled'
                WHEN delivery IS NOT NULL OR row_count < median_rows / 2 THEN 'suspected' END AS fault
    FROM ({PLACE_MONTHS}) LEFT JOIN doubled ON delivery IS NOT DISTINCT FROM [uf, municipio, mes_referencia]
)
SELECT f.uf, f.municipio, f.mes_referencia, f.fault, f.row_count,
       f.median_rows, arg_max(s.mes_referencia, s.month_start) AS source_month,
       arg_max(s.copies, s.month_start) AS copies
FROM judged f LEFT JOIN judged s ON s.uf IS NOT DISTINCT FROM f.uf AND s.municipio IS NOT DISTINCT FROM f.municipio
     AND s.month_start <= f.month_start AND NOT s.is_short
WHERE f.fault IS NOT NULL GROUP BY ALL
"""

REPAIRED_MUNICIPALITY_MART = f"""
WITH repairs AS (SELECT * FROM ({DELIVERY_FAULTS}) WHERE source_month IS NOT NULL),
mended AS (
    SELECT f.* REPLACE (r.mes_referencia AS mes_referencia)
    FROM fleet_landed f JOIN repairs r ON r.source_month = f.mes_referencia
         AND r.uf IS NOT DISTINCT FROM f.uf AND r.municipio IS NOT DISTINCT FROM f.municipio
    QUALIFY (row_number() OVER (
        PARTITION BY r.mes_referencia, f.uf, f.municipio, marca_modelo, ano_fabricacao, {parse_quantity("qtd_veiculos")}
    ) - 1) % copies = 0
    UNION ALL
    SELECT f.* FROM fleet_landed f ANTI JOIN repairs r ON r.mes_referencia = f.mes_referencia
         AND r.uf IS NOT DISTINCT FROM f.uf AND r.municipio IS NOT DISTINCT FROM f.municipio
)
SELECT m.*, fault FROM (WITH fleet_landed AS (FROM mended) FROM ({MUNICIPALITY_MART})) m
LEFT JOIN repairs r ON r.mes_referencia = m.mes_referencia
     AND r.uf IS NOT DISTINCT FROM m.uf AND r.municipio IS NOT DISTINCT FROM m.municipio
"""

COUNT_SPIKES = f"""
WITH beside AS (
    SELECT * EXCLUDE (month_start),
           max(qtd_veiculos) OVER (series RANGE BETWEEN INTERVAL 31 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
               AS previous_vehicles,
           max(qtd_veiculos) OVER (series RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 31 DAY FOLLOWING)
               AS next_vehicles
    FROM ({DATED_MUNICIPALITY_MART})
    WINDOW series AS (PARTITION BY marca, modelo_base, ano, uf, municipio ORDER BY month_start)
)
SELECT *, qtd_veiculos - greatest(previous_vehicles, next_vehicles) AS excess_vehicles
FROM beside
WHERE qtd_veiculos >= 10 * previous_vehicles AND qtd_veiculos >= 10 * next_vehicles AND excess_vehicles >= 20
"""

MUNICIPALITY_COVERAGE = f"""
WITH official AS (
    SELECT mes_referencia, {normalize("uf")} AS state_key, {normalize("municipio")} AS town_key,
           min([uf, municipio]) AS place, {total("quantidade")} AS official_vehicles
    FROM official_totals
    WHERE tipo_veiculo IN ('AUTOMOVEL', 'COMERCIAL LEVE') AND uf IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL
),
classified AS (
    SELECT mes_referencia, {normalize("uf")} AS state_key, {normalize("municipio")} AS town_key, sum(qtd_veiculos) AS n
    FROM ({MUNICIPALITY_MART}) GROUP BY mes_referencia, uf, municipio
)
SELECT mes_referencia, place[1] AS uf, place[2] AS municipio, count(n) AS spellings,
       {total("n")} AS classified_vehicles, official_vehicles,
       if(official_vehicles > 0, 100 * classified_vehicles / official_vehicles, NULL) AS coverage_pct
FROM official LEFT JOIN classified USING (mes_referencia, state_key, town_key)
GROUP BY mes_referencia, place, official_vehicles
"""

UNKNOWN_PLACES = f"""
WITH official AS (SELECT DISTINCT uf, municipio FROM official_totals),
unknown AS (
    SELECT mes_referencia, uf, municipio, {total("qtd_veiculos")} AS vehicles
    FROM ({MUNICIPALITY_MART}) ANTI JOIN official USING (uf, municipio) GROUP BY ALL
)
SELECT u.*, count(o.uf) AS candidates, if(count(o.uf) = 1, min(o.uf), NULL) AS official_uf,
       if(count(o.uf) = 1, min(o.municipio), NULL) AS official_municipio
FROM unknown u LEFT JOIN official o
  ON {normalize("u.uf")} = {normalize("o.uf")} AND {normalize("u.municipio")} = {normalize("o.municipio")}
GROUP BY ALL
"""

NAME_DRIFT = f"""
WITH months AS (
    SELECT mes_referencia, rank() OVER (ORDER BY {month_start("mes_referencia")}) AS turn
    FROM (SELECT DISTINCT mes_referencia FROM fleet_landed) WHERE {month_start("mes_referencia")} IS NOT NULL
),
seen AS (
    SELECT DISTINCT turn, marca_modelo, is_matched
    FROM fleet_landed JOIN months USING (mes_referencia) JOIN ({NAME_OUTCOMES}) USING (marca_modelo)
),
debuts AS (SELECT marca_modelo, is_matched, min(turn) AS turn FROM seen GROUP BY ALL),
gone AS (SELECT turn + 1 AS turn, marca_modelo FROM seen EXCEPT SELECT turn, marca_modelo FROM seen)
SELECT mes_referencia,
       (SELECT count(*) FROM seen WHERE turn = m.turn) AS names,
       (SELECT count(*) FROM debuts WHERE turn = m.turn) AS new_names,
       (SELECT count(*) FROM debuts WHERE turn = m.turn AND NOT is_matched) AS new_unmatched,
       (SELECT count(*) FROM gone WHERE turn = m.turn) AS vanished_names
FROM months m
"""
