"""Reference DuckDB queries for the reports. Tests run them on the input tables to get expected results."""

from carparc.functions.sql import month_start, total
from carparc.matching.sql import CLOSEST_VERSIONS
from carparc.models.sql import (
    CONSOLIDATED_MART,
    DATED_MUNICIPALITY_MART,
    FITMENT_SIZES,
    FLEET_IN_SCOPE,
    MODEL_SPECS,
    MUNICIPALITY_MART,
    NAME_PARTS,
    STAGED_CATALOG,
)

TOP_MODELS = f"""
SELECT mes_referencia, (row_number() OVER largest)::INTEGER AS position, marca, modelo_base, ano, qtd_veiculos,
       combustiveis, potencia_cv_mediana
FROM ({CONSOLIDATED_MART})
WINDOW largest AS (PARTITION BY mes_referencia ORDER BY qtd_veiculos DESC, marca, modelo_base, ano)
QUALIFY position <= 20
"""

TOP_MODELS_PER_PLACE = f"""
WITH models AS (
    SELECT mes_referencia, uf, municipio, marca, modelo_base, {total("qtd_veiculos")} AS vehicles
    FROM ({MUNICIPALITY_MART}) GROUP BY ALL
)
SELECT mes_referencia, uf, municipio,
       (row_number() OVER (place ORDER BY vehicles DESC, marca, modelo_base))::INTEGER AS position,
       marca, modelo_base, vehicles, vehicles / sum(vehicles) OVER place AS share
FROM models WINDOW place AS (PARTITION BY mes_referencia, uf, municipio) QUALIFY position <= 5
"""

BRAND_SHARES = f"""
WITH brands AS (
    SELECT mes_referencia, uf, marca, {total("qtd_veiculos")} AS vehicles FROM ({MUNICIPALITY_MART}) GROUP BY ALL
),
shares AS (SELECT *, vehicles / sum(vehicles) OVER (PARTITION BY mes_referencia, uf) AS share FROM brands)
SELECT *, (rank() OVER (state ORDER BY vehicles DESC))::INTEGER AS brand_rank,
       sum(share * share) OVER state AS concentration
FROM shares WINDOW state AS (PARTITION BY mes_referencia, uf)
"""

MODEL_PARETO = f"""
SELECT mes_referencia, marca, modelo_base, ano, qtd_veiculos, row_number() OVER largest AS position,
       (sum(qtd_veiculos) OVER largest)::BIGINT AS cumulative_vehicles,
       cumulative_vehicles / sum(qtd_veiculos) OVER (PARTITION BY mes_referencia) AS cumulative_share
FROM ({CONSOLIDATED_MART})
WINDOW largest AS (PARTITION BY mes_referencia ORDER BY qtd_veiculos DESC, marca, modelo_base, ano)
"""

PLACE_ROLLUP = f"""
SELECT mes_referencia,
       CASE grouping(uf, municipio) WHEN 0 THEN 'municipality' WHEN 1 THEN 'state' ELSE 'national' END AS level,
       uf, municipio, marca, {total("qtd_veiculos")} AS vehicles, count(DISTINCT [marca, modelo_base]) AS models
FROM ({MUNICIPALITY_MART}) GROUP BY mes_referencia, ROLLUP (uf, municipio), ROLLUP (marca)
"""

MODEL_AFFINITY = f"""
WITH models AS (
    SELECT mes_referencia, uf, marca, modelo_base, {total("qtd_veiculos")} AS vehicles
    FROM ({MUNICIPALITY_MART}) GROUP BY ALL
)
SELECT *, vehicles / sum(vehicles) OVER (PARTITION BY mes_referencia, uf) AS state_share,
       sum(vehicles) OVER (PARTITION BY mes_referencia, marca, modelo_base)
           / sum(vehicles) OVER (PARTITION BY mes_referencia) AS national_share,
       state_share / national_share AS affinity
FROM models
"""

FLEET_AGE = f"""
WITH aged AS (SELECT *, greatest(year(month_start) - ano, 0)::INTEGER AS age FROM ({DATED_MUNICIPALITY_MART})),
cumulative AS (
    SELECT *, sum(qtd_veiculos) OVER (place ORDER BY age) AS younger, sum(qtd_veiculos) OVER place AS everyone
    FROM aged WINDOW place AS (PARTITION BY mes_referencia, uf, municipio)
)
SELECT mes_referencia, uf, municipio, {total("qtd_veiculos")} AS vehicles,
       sum(age * qtd_veiculos) / sum(qtd_veiculos) AS mean_age,
       min(age) FILTER (WHERE 2 * younger >= everyone) AS median_age,
       min(age) FILTER (WHERE 10 * younger >= 9 * everyone) AS p90_age
FROM cumulative GROUP BY ALL
"""

FUEL_MIX = f"""
WITH options AS (
    SELECT *, string_split(coalesce(combustiveis, 'unknown'), '; ') AS fuels
    FROM ({MUNICIPALITY_MART}) JOIN ({MODEL_SPECS}) USING (marca, modelo_base)
)
SELECT mes_referencia, uf, fuel, {total("qtd_veiculos", "len(fuels) = 1")} AS min_vehicles,
       {total("qtd_veiculos")} AS max_vehicles, sum(qtd_veiculos / len(fuels)) AS split_vehicles
FROM (SELECT *, unnest(fuels) AS fuel FROM options) GROUP BY ALL
"""

POWERTRAINS = f"""
WITH stated AS (
    WITH catalog_versions(marca_codigo, marca_nome, modelo_codigo, modelo_nome) AS (
        SELECT DISTINCT '', '', '', marca_modelo FROM fleet_landed
    )
    FROM ({STAGED_CATALOG})
)
SELECT mes_referencia, uf, coalesce(s.combustivel, v.combustivel) AS combustivel, coalesce(s.motor, v.motor) AS motor,
       {total("qtd_veiculos")} AS vehicles,
       weighted_avg(coalesce(s.potencia_cv, v.potencia_cv), qtd_veiculos) AS mean_power_cv,
       weighted_avg(similarity, qtd_veiculos) AS mean_similarity
FROM ({FLEET_IN_SCOPE}) f JOIN ({CLOSEST_VERSIONS}) v ON v.marca = f.marca_padrao AND v.modelo_norm = f.modelo_norm
JOIN stated s ON s.modelo_nome = f.marca_modelo_raw
GROUP BY ALL
"""

BUILD_YEARS = f"""
SELECT mes_referencia, ano, {total("qtd_veiculos")} AS vehicles, count(DISTINCT [marca, f.modelo_base]) AS models,
       {total("qtd_veiculos", "imported")} / vehicles AS imported_share,
       {total("qtd_veiculos", "potencia_cv_mediana IS NOT NULL")} AS vehicles_with_power,
       sum(potencia_cv_mediana * qtd_veiculos) / vehicles_with_power AS mean_power_cv
FROM ({FLEET_IN_SCOPE}) f
JOIN ({NAME_PARTS}) n ON n.marca_modelo = f.marca_modelo_raw
JOIN ({MODEL_SPECS}) s ON s.marca = f.marca_padrao AND s.modelo_base = f.modelo_base
GROUP BY mes_referencia, ano
"""

GROWTH_BY_MONTH = f"""
WITH months AS (
    SELECT mes_referencia, {month_start("mes_referencia")} AS month_start, {total("qtd_veiculos")} AS vehicles
    FROM (SELECT DISTINCT mes_referencia FROM fleet_landed) LEFT JOIN ({CONSOLIDATED_MART}) USING (mes_referencia)
    GROUP BY mes_referencia
)
SELECT m.*, p.vehicles AS previous_vehicles, 100 * (m.vehicles - p.vehicles) / nullif(p.vehicles, 0) AS growth_pct
FROM months m LEFT JOIN months p ON p.month_start + INTERVAL 1 MONTH = m.month_start
"""

MODEL_CHANGES = f"""
WITH mart AS ({DATED_MUNICIPALITY_MART}),
months AS (SELECT DISTINCT mes_referencia, month_start FROM mart),
steps AS (
    SELECT l.mes_referencia, l.month_start AS later, e.month_start AS earlier
    FROM months l JOIN months e ON e.month_start + INTERVAL 1 MONTH = l.month_start
)
SELECT s.mes_referencia, uf, marca, modelo_base, {total("qtd_veiculos", "month_start = later")} AS vehicles,
       {total("qtd_veiculos", "month_start = earlier")} AS previous_vehicles,
       vehicles - previous_vehicles AS net_change,
       CASE WHEN previous_vehicles = 0 THEN 'new' WHEN vehicles = 0 THEN 'gone' WHEN net_change > 0 THEN 'up'
            WHEN net_change < 0 THEN 'down' ELSE 'same' END AS status
FROM steps s JOIN mart ON month_start IN (later, earlier) GROUP BY 1, 2, 3, 4
"""

ATTRITION = f"""
WITH national AS (
    SELECT month_start, marca, modelo_base, ano, sum(qtd_veiculos) AS n FROM ({DATED_MUNICIPALITY_MART}) GROUP BY ALL
),
following AS (SELECT * REPLACE ((month_start - INTERVAL 1 MONTH)::DATE AS month_start) FROM national)
SELECT marca, greatest(year(month_start) - ano, 0)::INTEGER AS age, count(*) AS observations,
       {total("b.n")} AS vehicles_before, {total("a.n")} AS vehicles_after,
       (vehicles_before - vehicles_after) / vehicles_before AS net_loss_rate
FROM national b LEFT JOIN following a USING (month_start, marca, modelo_base, ano)
WHERE month_start IN (SELECT month_start FROM following) GROUP BY 1, 2
"""

MODEL_FORECAST = f"""
WITH mart AS ({DATED_MUNICIPALITY_MART}),
zeros AS (
    SELECT *, unnest((SELECT list(DISTINCT month_start) FROM mart)) AS month_start, 0 AS qtd_veiculos
    FROM (SELECT DISTINCT uf, marca, modelo_base FROM mart)
),
points AS (
    SELECT uf, marca, modelo_base, month_start, {total("qtd_veiculos")} AS y,
           date_diff('month', (SELECT max(month_start) FROM mart), month_start) - 1 AS x
    FROM (SELECT * FROM mart UNION ALL BY NAME SELECT * FROM zeros) GROUP BY 1, 2, 3, 4
)
SELECT uf, marca, modelo_base, arg_max(y, x) AS last_vehicles, if(count(*) > 1, regr_slope(y, x), 0) AS monthly_trend,
       (max(month_start) + INTERVAL 1 MONTH)::DATE AS forecast_month,
       greatest(if(count(*) > 1, regr_intercept(y, x), avg(y)), 0) AS forecast_vehicles
FROM points GROUP BY ALL
"""

TYRE_OPTIONS = f"""
WITH sizes AS (
    SELECT marca, modelo_base, ano, list(DISTINCT pneu) AS tyres
    FROM ({FITMENT_SIZES}) WHERE pneu IS NOT NULL GROUP BY ALL
)
SELECT mes_referencia, uf, qtd_veiculos, coalesce(tyres, [NULL]) AS tyres
FROM ({MUNICIPALITY_MART}) LEFT JOIN sizes USING (marca, modelo_base, ano)
"""

TYRE_DEMAND = f"""
SELECT mes_referencia, uf, pneu, {total("qtd_veiculos")} AS fitting_vehicles,
       sum(qtd_veiculos / len(tyres)) AS split_vehicles
FROM (SELECT *, unnest(tyres) AS pneu FROM ({TYRE_OPTIONS})) GROUP BY ALL
"""
