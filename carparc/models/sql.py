"""DuckDB reference queries that compute each layer from the input tables. Tests use them for expected results."""

from carparc.functions.sql import (
    model_key_from_normalized,
    model_key,
    month_start,
    normalize,
    parse_quantity,
    year,
)
from carparc.sources.sql import RESPONSE_ENTRIES, USABLE_RESPONSES

NORMALIZED_NAMES = f"""
SELECT marca_modelo, {normalize("marca_modelo")} AS nome_norm, count(*) AS row_count
FROM fleet_landed WHERE marca_modelo IS NOT NULL GROUP BY marca_modelo
"""

NAME_PARTS = f"""
WITH halves AS (
    SELECT marca_modelo,
           {normalize("regexp_extract(marca_modelo, '^[^/]*')")} AS prefix,
           {normalize("regexp_replace(marca_modelo, '^[^/]*/', '')")} AS rest,
           prefix IN ('I', 'IMP', 'IMPORT') AS imported
    FROM (SELECT DISTINCT marca_modelo FROM fleet_landed WHERE marca_modelo IS NOT NULL)
)
SELECT marca_modelo,
       if(imported, regexp_extract(rest, '^[^ ]*'), prefix) AS marca_bruta,
       if(imported, nullif(regexp_extract(rest, ' (.*)', 1), ''), rest) AS modelo_norm,
       imported
FROM halves
"""

KEYED_NAMES = f"SELECT *, {model_key_from_normalized('modelo_norm')} AS modelo_base FROM ({NAME_PARTS})"

MODEL_KEYS = f"""
WITH texts AS (
    SELECT 'catalog' AS source, modelo_nome AS modelo FROM catalog_versions
    UNION SELECT 'fleet', modelo_norm FROM ({NAME_PARTS})
)
SELECT source, modelo, {model_key("modelo")} AS modelo_base FROM texts WHERE modelo IS NOT NULL
"""

KEYED_ALIASES = (
    f"SELECT {normalize('marca_bruta')} AS marca_bruta, marca_padrao FROM brand_aliases"
)

STAGED_FLEET = f"""
SELECT uf, municipio, marca_modelo AS marca_modelo_raw, marca_bruta, marca_padrao, modelo_norm, modelo_base,
       {year("ano_fabricacao")} AS ano, {parse_quantity("qtd_veiculos")} AS qtd_veiculos, mes_referencia
FROM fleet_landed
LEFT JOIN ({KEYED_NAMES}) USING (marca_modelo)
LEFT JOIN ({KEYED_ALIASES}) USING (marca_bruta)
"""

STAGED_CATALOG = rf"""
WITH fuel_words(priority, fuel, word) AS (
    VALUES (1, 'Diesel', 'diesel'), (1, 'Diesel', 'tdi'), (1, 'Diesel', 'crdi'), (1, 'Diesel', 'dci'),
           (2, 'Eletrico', 'eletric'), (2, 'Eletrico', '100%'), (3, 'Hibrido', 'hybrid'), (3, 'Hibrido', 'hibrid'),
           (4, 'Flex', 'flex'), (5, 'Gasolina', 'gasolina'), (5, 'Gasolina', 'gas.'), (6, 'Alcool', 'etanol')
)
SELECT marca_codigo, modelo_codigo, {normalize("marca_nome")} AS marca, modelo_nome,
       {model_key("modelo_nome")} AS modelo_base,
       nullif(regexp_extract(modelo_nome, '\d\.\d'), '') AS motor,
       TRY_CAST(regexp_extract(modelo_nome, '(\d\d\d?)[\s\v]*[cC][vV]', 1) AS INTEGER) AS potencia_cv,
       (SELECT arg_min(fuel, priority) FROM fuel_words WHERE contains(lower(modelo_nome), word)) AS combustivel
FROM catalog_versions
"""

MODEL_SPECS = f"""
SELECT marca, modelo_base, count(*) AS n_versoes,
       nullif(array_to_string(list_sort(list_distinct(list(motor))), '; '), '') AS motores,
       nullif(array_to_string(list_sort(list_distinct(list(combustivel))), '; '), '') AS combustiveis,
       median(potencia_cv)::DOUBLE AS potencia_cv_mediana
FROM ({STAGED_CATALOG}) WHERE modelo_base <> '' GROUP BY marca, modelo_base
"""

NAME_OUTCOMES = f"""
SELECT n.marca_modelo, n.marca_bruta, n.modelo_base,
       count(a.marca_padrao) > 0 AS has_brand, count(s.marca) > 0 AS is_matched
FROM ({KEYED_NAMES}) n
LEFT JOIN ({KEYED_ALIASES}) a ON a.marca_bruta = n.marca_bruta
LEFT JOIN ({MODEL_SPECS}) s ON s.marca = a.marca_padrao AND s.modelo_base = n.modelo_base
GROUP BY ALL
"""

FLEET_IN_SCOPE = f"""
SELECT * FROM ({STAGED_FLEET}) f
SEMI JOIN ({MODEL_SPECS}) s ON s.marca = f.marca_padrao AND s.modelo_base = f.modelo_base
WHERE f.ano IS NOT NULL AND f.qtd_veiculos > 0
"""

MUNICIPALITY_MART = f"""
SELECT marca_padrao AS marca, modelo_base, ano, uf, municipio, sum(qtd_veiculos)::BIGINT AS qtd_veiculos, mes_referencia
FROM ({FLEET_IN_SCOPE}) GROUP BY ALL
"""

CONSOLIDATED_MART = f"""
SELECT marca, modelo_base, ano, sum(qtd_veiculos)::BIGINT AS qtd_veiculos,
       motores, combustiveis, potencia_cv_mediana, mes_referencia
FROM ({MUNICIPALITY_MART}) LEFT JOIN ({MODEL_SPECS}) USING (marca, modelo_base) GROUP BY ALL
"""

FITMENT_SIZES = f"""
SELECT DISTINCT {normalize("marca")} AS marca, {model_key("modelo")} AS modelo_base, ano,
       nullif(upper(replace(aro, ' ', '')), '') AS aro, nullif(upper(replace(pneu, ' ', '')), '') AS pneu
FROM wheel_fitments
"""

FLEET_WITH_WHEELS = f"""
WITH sizes AS (
    SELECT marca, modelo_base, ano, string_agg(DISTINCT aro, '; ' ORDER BY aro) AS aros,
           string_agg(DISTINCT pneu, '; ' ORDER BY pneu) AS pneus
    FROM ({FITMENT_SIZES}) GROUP BY ALL
)
SELECT * FROM ({CONSOLIDATED_MART}) LEFT JOIN sizes USING (marca, modelo_base, ano)
"""

FLEET_WITH_NEAREST_WHEELS = f"""
WITH sizes AS (
    SELECT marca, modelo_base, ano AS listed_year, string_agg(DISTINCT aro, '; ' ORDER BY aro) AS aros,
           string_agg(DISTINCT pneu, '; ' ORDER BY pneu) AS pneus
    FROM ({FITMENT_SIZES}) WHERE coalesce(aro, pneu) IS NOT NULL GROUP BY ALL
)
SELECT m.*, listed_year, aros, pneus
FROM ({CONSOLIDATED_MART}) m
LEFT JOIN sizes s ON s.marca = m.marca AND s.modelo_base = m.modelo_base AND abs(listed_year - ano) <= 3
QUALIFY row_number() OVER (
    PARTITION BY m.marca, m.modelo_base, ano, mes_referencia ORDER BY abs(listed_year - ano), listed_year
) = 1
"""

DATED_MUNICIPALITY_MART = f"""
SELECT * FROM (SELECT *, {month_start("mes_referencia")} AS month_start FROM ({MUNICIPALITY_MART}))
WHERE month_start IS NOT NULL
"""

FLEET_COUNT_PERIODS = f"""
WITH marked AS (
    SELECT *, (lag(qtd_veiculos) OVER series = qtd_veiculos
               AND lag(month_start) OVER series + INTERVAL 1 MONTH = month_start) IS NOT TRUE AS begins
    FROM ({DATED_MUNICIPALITY_MART})
    WINDOW series AS (PARTITION BY marca, modelo_base, ano, uf, municipio ORDER BY month_start)
),
numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY marca, modelo_base, ano, uf, municipio ORDER BY month_start) AS run
    FROM marked
)
SELECT marca, modelo_base, ano, uf, municipio, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*)::INTEGER AS months, qtd_veiculos
FROM numbered GROUP BY marca, modelo_base, ano, uf, municipio, qtd_veiculos, run
"""

CATALOG_VERSION_PERIODS = f"""
WITH calls AS (
    SELECT response_id, fetched_at, row_number() OVER brand AS call_no, lead(fetched_at) OVER brand AS next_fetch
    FROM ({USABLE_RESPONSES})
    WINDOW brand AS (PARTITION BY marca_codigo ORDER BY fetched_at, response_id)
),
listed AS (
    SELECT response_id, marca_codigo, modelo_codigo, max(modelo_nome) AS modelo_nome
    FROM ({RESPONSE_ENTRIES}) WHERE modelo_codigo IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *,
           call_no - row_number() OVER (PARTITION BY marca_codigo, modelo_codigo, modelo_nome ORDER BY call_no) AS run
    FROM listed JOIN calls USING (response_id)
)
SELECT marca_codigo, modelo_codigo, arg_min(response_id, call_no) AS first_response_id, modelo_nome,
       min(fetched_at) AS valid_from, arg_max_null(next_fetch, call_no) AS valid_to, count(*) AS responses
FROM numbered GROUP BY marca_codigo, modelo_codigo, modelo_nome, run
"""
