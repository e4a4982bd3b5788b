"""DuckDB reference queries over the input tables. The tests compare the readers' output against them."""

from carparc.functions.sql import strip

_FIELD = '("(?:[^"]|"")*"|[^";][^;]*|)'

RECORD_FIELDS = f"""
WITH texts AS (
    SELECT *, if(record_no = 1, ltrim(raw_text, chr(65279)), raw_text) || ';' AS text FROM dump_records
)
SELECT file_name, mes_referencia, record_no, raw_text,
       CASE WHEN regexp_full_match(text, '(?:{_FIELD};)*') THEN
           [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(text, '{_FIELD};', 1)]
       END AS fields
FROM texts
"""

LANDED_RECORDS = f"""
WITH records AS ({RECORD_FIELDS}),
stripped AS (
    SELECT *, [nullif({strip("f")}, '') FOR f IN fields] AS v FROM records WHERE record_no <> 1 AND len(fields) = 5
)
SELECT file_name, record_no, v[1] AS uf, v[2] AS municipio, v[3] AS marca_modelo, v[4] AS ano_fabricacao,
       v[5] AS qtd_veiculos, mes_referencia
FROM stripped
"""

LANDED_DUMP = f"SELECT * EXCLUDE (file_name, record_no) FROM ({LANDED_RECORDS})"

LATEST_DOCUMENT = """
WITH documents AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM catalog_documents)
SELECT doc FROM documents
WHERE json_type(doc, '$.marcas') = 'ARRAY' AND json_type(doc, '$.modelos') = 'OBJECT'
ORDER BY fetched_at DESC, document_id DESC
LIMIT 1
"""

LISTED_BRANDS = f"""
WITH lists AS (SELECT json_extract(doc, '$.marcas[*]') AS brands FROM ({LATEST_DOCUMENT})),
entries AS (SELECT unnest(brands) AS brand, generate_subscripts(brands, 1) AS place FROM lists)
SELECT brand ->> 'codigo' AS marca_codigo, nullif(arg_max_null(brand ->> 'nome', place), '') AS marca_nome
FROM entries GROUP BY 1
"""

LATEST_VERSIONS = f"""
WITH lists AS (
    SELECT unnest(map_entries((doc -> 'modelos')::MAP(VARCHAR, JSON)), recursive := true) FROM ({LATEST_DOCUMENT})
),
entries AS (SELECT key AS marca_codigo, unnest(json_extract(value, '$[*]')) AS entry FROM lists)
SELECT nullif(marca_codigo, '') AS marca_codigo, marca_nome,
       nullif(entry ->> 'codigo', '') AS modelo_codigo, nullif(entry ->> 'nome', '') AS modelo_nome
FROM entries LEFT JOIN ({LISTED_BRANDS}) USING (marca_codigo)
"""

USABLE_RESPONSES = """
WITH answers AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM brand_responses)
SELECT response_id, fetched_at, marca_codigo, json_extract(doc, '$.modelos[*]') AS versions
FROM answers
WHERE http_status = 200 AND json_type(doc, '$.modelos') = 'ARRAY'
"""

RESPONSE_ENTRIES = f"""
WITH entries AS (
    SELECT response_id, fetched_at, marca_codigo, unnest(versions) AS entry, generate_subscripts(versions, 1) AS place
    FROM ({USABLE_RESPONSES})
)
SELECT response_id, place::INTEGER AS position, fetched_at, marca_codigo,
       nullif(entry ->> 'codigo', '') AS modelo_codigo, nullif(entry ->> 'nome', '') AS modelo_nome
FROM entries
"""

LATEST_RESPONSE_ENTRIES = f"""
WITH latest AS (
    SELECT response_id FROM ({USABLE_RESPONSES})
    QUALIFY row_number() OVER (PARTITION BY marca_codigo ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT marca_codigo, position, response_id, fetched_at, modelo_codigo, modelo_nome
FROM ({RESPONSE_ENTRIES}) JOIN latest USING (response_id)
"""
