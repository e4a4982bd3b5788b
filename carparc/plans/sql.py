"""DuckDB reference queries over the input tables, used by the tests to verify job outputs."""

from carparc.functions.sql import normalize, parse_quantity, strip, total, year
from carparc.matching.sql import REVISED_MATCHES
from carparc.models.sql import CONSOLIDATED_MART, MUNICIPALITY_MART
from carparc.quality.sql import FUEL_COVERAGE_GATE, TYPED_FLEET
from carparc.sources.sql import (
    LANDED_DUMP,
    LANDED_RECORDS,
    LATEST_RESPONSE_ENTRIES,
    LATEST_VERSIONS,
    LISTED_BRANDS,
    RECORD_FIELDS,
)

MART_TEST_REPORT = f"""
WITH months AS (SELECT DISTINCT mes_referencia FROM fleet_landed),
municipality AS (
    SELECT mes_referencia, 'municipality' AS mart,
           count(present) - count(marca) AS marca_not_null,
           count(present) - count(modelo_base) AS modelo_base_not_null,
           count(present) - count(ano) AS ano_not_null,
           count(present) - count(qtd_veiculos) AS qtd_veiculos_not_null,
           count(*) FILTER (WHERE ano NOT BETWEEN 1900 AND 2027) AS ano_range,
           count(*) FILTER (WHERE qtd_veiculos < 1) AS qtd_veiculos_range
    FROM months LEFT JOIN (SELECT *, true AS present FROM ({MUNICIPALITY_MART})) USING (mes_referencia) GROUP BY 1
),
national AS (
    SELECT *, row_number() OVER (PARTITION BY mes_referencia, marca, modelo_base, ano) AS copy_no
    FROM ({CONSOLIDATED_MART})
),
consolidated AS (
    SELECT mes_referencia, 'consolidated' AS mart,
           count(copy_no) - count(qtd_veiculos) AS qtd_veiculos_not_null,
           count(*) FILTER (WHERE copy_no = 2) AS unique_key,
           count(*) FILTER (WHERE potencia_cv_mediana NOT BETWEEN 20 AND 1000) AS power_range,
           if(bool_and(passed), 0, 1)::BIGINT AS fuel_coverage
    FROM ({FUEL_COVERAGE_GATE}) LEFT JOIN national USING (mes_referencia) GROUP BY 1
)
SELECT *, failures = 0 AS passed FROM (
    SELECT * FROM municipality UNPIVOT (failures FOR test_name IN (COLUMNS(* EXCLUDE (mes_referencia, mart))))
    UNION ALL
    SELECT * FROM consolidated UNPIVOT (failures FOR test_name IN (COLUMNS(* EXCLUDE (mes_referencia, mart))))
)
"""

REJECTED_RECORDS = f"""
SELECT file_name, record_no, mes_referencia, raw_text,
       CASE WHEN raw_text = '' THEN 'empty' WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) < 5 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason,
       if(raw_text = '', 0, len(fields))::INTEGER AS field_count
FROM ({RECORD_FIELDS}) WHERE record_no <> 1 AND len(fields) IS DISTINCT FROM 5
"""

LOAD_ACCOUNT = f"""
WITH landed AS (
    SELECT file_name, record_no, true AS is_landed, marca_modelo,
           {year("ano_fabricacao")} AS ano, {parse_quantity("qtd_veiculos")} AS quantity
    FROM ({LANDED_RECORDS})
)
SELECT file_name, mes_referencia,
       count(*) FILTER (WHERE record_no <> 1) AS records_read,
       count(*) FILTER (WHERE record_no <> 1 AND is_landed IS NULL) AS records_rejected,
       count(is_landed) AS rows_landed,
       count(is_landed) - count(marca_modelo) AS null_names,
       count(is_landed) - count(ano) AS bad_years,
       count(is_landed) - count(quantity) AS bad_quantities,
       {total("quantity", "quantity > 0")} AS vehicles
FROM dump_records LEFT JOIN landed USING (file_name, record_no) GROUP BY file_name, mes_referencia
"""

LANDED_BY_HEADER = f"""
WITH records AS ({RECORD_FIELDS}),
headers AS (SELECT file_name, [{normalize("f")} FOR f IN fields] AS names FROM records WHERE record_no = 1),
accepted AS (
    SELECT *, [nullif({strip("f")}, '') FOR f IN fields] AS v
    FROM records JOIN headers USING (file_name)
    WHERE record_no <> 1 AND len(fields) = len(names)
      AND list_has_all(names, ['UF', 'MUNICIPIO', 'MARCA MODELO', 'ANO FABRICACAO VEICULO CRV', 'QTD VEICULOS'])
)
SELECT file_name, v[list_position(names, 'UF')] AS uf, v[list_position(names, 'MUNICIPIO')] AS municipio,
       v[list_position(names, 'MARCA MODELO')] AS marca_modelo,
       v[list_position(names, 'ANO FABRICACAO VEICULO CRV')] AS ano_fabricacao,
       v[list_position(names, 'QTD VEICULOS')] AS qtd_veiculos, mes_referencia
FROM accepted
"""

DUMP_SAMPLE = """
SELECT file_name, mes_referencia, record_no, raw_text FROM dump_records WHERE record_no = 1 OR (record_no - 2) % 300 = 0
"""

FLEET_AFTER_DELIVERY = f"""
WITH delivered AS ({LANDED_DUMP})
SELECT * FROM delivered
UNION ALL BY NAME
SELECT * FROM fleet_landed ANTI JOIN delivered USING (mes_referencia)
"""

REFRESHED_MART = f"""
WITH after_delivery AS ({FLEET_AFTER_DELIVERY})
SELECT *, mes_referencia IN (SELECT mes_referencia FROM ({LANDED_DUMP})) AS refreshed
FROM (WITH fleet_landed AS (SELECT * FROM after_delivery) SELECT * FROM ({CONSOLIDATED_MART}))
"""

ASSEMBLED_CATALOG = f"""
SELECT nullif(marca_codigo, '') AS marca_codigo, marca_nome, modelo_codigo, modelo_nome
FROM ({LATEST_RESPONSE_ENTRIES}) JOIN ({LISTED_BRANDS}) USING (marca_codigo)
"""

MERGED_CATALOG = f"""
WITH sides AS (
    SELECT * FROM (
        SELECT 'old' AS side, * FROM catalog_versions UNION ALL BY NAME SELECT 'new' AS side, * FROM ({LATEST_VERSIONS})
    )
    WHERE marca_codigo IS NOT NULL AND modelo_codigo IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, marca_codigo, modelo_codigo ORDER BY modelo_nome DESC NULLS LAST, marca_nome DESC NULLS LAST
    ) = 1
)
SELECT marca_codigo, modelo_codigo,
       if(n.side IS NULL, o.marca_nome, n.marca_nome) AS marca_nome,
       if(n.side IS NULL, o.modelo_nome, n.modelo_nome) AS modelo_nome,
       CASE WHEN o.side IS NULL THEN 'inserted' WHEN n.side IS NULL THEN 'retired'
            WHEN o.marca_nome IS DISTINCT FROM n.marca_nome OR o.modelo_nome IS DISTINCT FROM n.modelo_nome
            THEN 'updated' ELSE 'unchanged' END AS status,
       CASE WHEN status = 'updated' THEN o.modelo_nome END AS previous_nome
FROM (SELECT * FROM sides WHERE side = 'old') o
FULL JOIN (SELECT * FROM sides WHERE side = 'new') n USING (marca_codigo, modelo_codigo)
"""

REVISED_CONSOLIDATED_MART = f"""
SELECT marca, modelo_base, ano, sum(quantity)::BIGINT AS qtd_veiculos, motores, combustiveis, potencia_cv_mediana,
       mes_referencia
FROM ({TYPED_FLEET}) JOIN ({REVISED_MATCHES}) USING (marca_modelo) WHERE ano IS NOT NULL AND quantity > 0 GROUP BY ALL
"""
