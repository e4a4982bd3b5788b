"""Input table schemas and column groups shared across jobs."""

MONTH = "mes_referencia"
PLACE = ("uf", "municipio")
MODEL = ("marca", "modelo_base")
MODEL_YEAR = (*MODEL, "ano")
SPECS = ("motores", "combustiveis", "potencia_cv_mediana")

# PLACE reordered to lead a window's partition keys. Spark sorts fastest with the highest-cardinality key first.
PLACE_FINEST_FIRST = ("municipio", "uf")

# The fields of a dump record, in their usual order.
DUMP_FIELDS = ("uf", "municipio", "marca_modelo", "ano_fabricacao", "qtd_veiculos")

# The grain of the landed fleet table.
LANDED_KEY = (MONTH, *PLACE, "marca_modelo", "ano_fabricacao")

INPUT_SCHEMAS = {
    "fleet_landed": (
        "uf string, municipio string, marca_modelo string, ano_fabricacao string, qtd_veiculos string, "
        "mes_referencia string"
    ),
    "dump_records": "file_name string, mes_referencia string, record_no bigint, raw_text string",
    "brand_aliases": "marca_bruta string, marca_padrao string",
    "catalog_versions": "marca_codigo string, marca_nome string, modelo_codigo string, modelo_nome string",
    "catalog_documents": "document_id bigint, fetched_at timestamp_ntz, body string",
    "brand_responses": (
        "response_id bigint, fetched_at timestamp_ntz, marca_codigo string, http_status int, body string"
    ),
    "official_totals": "uf string, municipio string, tipo_veiculo string, quantidade bigint, mes_referencia string",
    "name_labels": (
        "label_id bigint, marca_modelo string, tipo_veiculo string, marca_codigo string, modelo_codigo string"
    ),
    "trim_labels": (
        "check_id bigint, marca_modelo string, ano_fabricacao string, variant string, generation int, trim string"
    ),
    "wheel_fitments": "marca string, modelo string, ano int, aro string, pneu string",
}
