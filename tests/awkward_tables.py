"""Small input tables covering edge cases. All names and corrupted texts are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from carparc.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}

HEADER = "\ufeffUF;Município;Marca Modelo;Ano Fabricação Veículo CRV;Qtd. Veículos"


def to_arrow_table(table: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the named input table's schema."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, INPUT_SCHEMAS[table].split(", "))
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(folder: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for table in INPUT_SCHEMAS:
        parquet.write_table(
            to_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


ALIASES = [
    ("ARVO", "ARVO"),
    ("AV", "ARVO"),
    ("A.V.", "ARVO"),
    ("A V", "ARVO"),
    ("Brënn", "BRENN"),
    ("BRENN", "ARVO"),
    ("BRENN", None),
    ("TOR HAL", "TOR HAL"),
    ("TOR HAL SUL", "BRENN"),
    ("KEL-VOS", "KEL-VOS"),
    ("NULO", None),
    ("CHAIN1", "CHAIN2"),
    ("CHAIN2", "CHAIN3"),
    ("CHAIN3", "AV"),
    ("OUTSIDE", "NOWHERE"),
    ("PING", "PONG"),
    ("PONG", "PING"),
    ("INTO", "PING"),
    ("--", "ARVO"),
    ("", ""),
    (None, "ARVO"),
    (None, None),
    (' pad, "quoted"\n', " ARVO "),
]

CATALOG = [
    ("1", "Arvo", "10", "Lumo GZ 1.0 8V 70cv Flex"),
    ("1", "Arvo", "10", "Lumo GZ 1.0 8V 70cv Flex"),
    ("1", "Arvo", "9", "Lumo GZ 1.0 8V 70cv Flex "),
    ("1", "Arvo", "11", "LUMO Sport 12.5 1132 CV Gas."),
    ("1", "Arvo", "11", "Lumo Sport 1,6 7cv Álcool"),
    ("1", "Arvo", "12", "Grand Lumo 2.0 15cv TDI"),
    ("1", "Arvo", "13", "New 418 EV"),
    ("1", "Arvo", "14", "HR-V 1.8 Híbrido"),
    ("1", "Arvo", "15", "Velmora Elétrico 150cv"),
    ("1", "Arvo", "16", "Velmira 100% 95cv"),
    ("1", "Arvo", "17", "Onlybad 1.0"),
    ("1", "Arvo", "18", "Unseen 1.0"),
    ("1", "Arvo", "19", None),
    ("1", "Arvo", "20", "---"),
    ("2", "Brënn", "21", "Lumo 1.4 Etanol"),
    ("2", "Brënn", "22", "Straße 3.0 Hybrid Flex"),
    ("3", "Tor Hal", "30", "Falin 2.8 177cv Diesel"),
    ("4", "Kel-Vos", "40", "Dovu 2.4 Gasolina"),
    ("5", None, "50", "Orfa 1.0 Flex"),
]

NAMES = [
    *[
        "ARVO/LUMO GZ 1.0",
        "AV/LUMO SPORT",
        "A.V./lumo",
        "I/ARVO LUMO GZ",
        "ARVO/LÚMO\xa0GZ",
        "/LUMO",
    ]
    * 3,
    *[
        "BRENN/LUMO",
        "brënn/STRAßE",
        "ARVO/GRAND LUMO",
        "ARVO/NEW 418",
        "ARVO/NEW 206",
        "ARVO/CR-V",
        "ARVO/HR V",
    ]
    * 2,
    *[
        "ARVO/VELMORA",
        "ARVO/VELMARA",
        "ARVO/VELMARAS",
        "ARVO/VELMARES",
        "ARVO/VLEMORA",
        "ARVO/LUMMO",
        "ARVO/LUMOX",
    ],
    *[
        "TOR HAL/FALIN",
        "I/TOR HAL FALIN CD",
        "IMP/TOR HAL",
        "IMPORT/TOR HAL SUL LUMO",
        "I/TOR HALO",
        "I/KEL VOS DOVU",
    ],
    *[
        "KEL-VOS/DOVU",
        "NULO/LUMO",
        "ARVOO/LUMO",
        "ARVOO/VELMORA",
        "ARVOO/",
        "PING/X",
        "CHAIN1/LUMO",
        "ARVO/SCR VUNDO",
    ],
    *[
        "I/",
        "I",
        "IMP/ARVO",
        "ARVO",
        "ARVO//LUMO/GZ",
        "",
        " ",
        "改装/🚗",
        "ARVO/LUMO\nBLINDADO",
        "Sem Informação",
        None,
    ],
    "ARVO/LUMO " + "ANEXO 12 " * 200,
    "ARVO/" + "LONGKEY" * 150,
]
LOCATIONS = [("VZ", "PORTO")] * 6 + [
    ("VZ", "Pôrto"),
    ("vz", "PORTO"),
    ("KT", "VILA"),
    ("KT", "vila"),
    ("KT", None),
]
LOCATIONS += [(None, "PORTO"), (None, None), ("", "")]
YEARS = ["1999", "2000", "2014", "2015", "2027"] * 4 + [
    "1900",
    "02010",
    "1899",
    "2028",
    "2011.0",
    " 2010",
    "2010\n",
]
YEARS += ["99999999999", "", None]
QUANTITIES = ["1.0", " 7.0", "7", "2.0"] * 4 + ["2.5", "-2.5", "0.4", "0", "1e2", "+.5"]
QUANTITIES += ["4,0", "n/d", "1e30", " ", None]
ROWS_PER_MONTH = {
    "novembro_2025": 150,
    "dezembro_2025": 150,
    "janeiro_2026": 400,
    "marco_2026": 150,
    "abril_2026": 150,
}
ROWS_PER_MONTH |= {"março 2026/x=1%41+": 10, "abril_1899": 10, "007": 10, "": 10}


def _build_fleet_rows() -> list[tuple]:
    choice = random.Random(7).choice
    rows = [
        (*choice(LOCATIONS), choice(NAMES), choice(YEARS), choice(QUANTITIES), month)
        for month, row_count in ROWS_PER_MONTH.items()
        for _ in range(row_count)
    ]
    return [
        *rows,
        *rows[::9],
        ("VZ", "PORTO", "ARVO/ONLYBAD", "0", "1.0", "marco_2026"),
        ("ZZ", "SÓ", None, "2010", "3.0", "junho_2026"),
        ("VZ", "PORTO", "ARVO/NEW 418", "2010", "3.0", "julho_2026"),
        ("VZ", "PORTO", "ARVO/LUMO", "2010", "n/d", "teste"),
    ]


DUMP_FILES = {
    ("may_1.TXT", "maio_2026"): [
        HEADER,
        "VZ;PORTO;ARVO/LUMO GZ 1.0;2010; 7.0",
        "",
        "VZ;PORTO;ARVO/LUMO GZ 1.0;2010; 7.0",
        '"KT";"VILA";"ARVO/LUMO ""GZ""; X";"2011";" 2.5"',
        'KT;VILA;"ARVO/LUMO\nVZ;PORTO;ARVO/LUMO;2010;9\n\nBLINDADO";2011;1',
        '"VZ\n";"\nPORTO";"ARVO/VELMORA\n";2011;"1\n"',
        'KT;VILA;ARVO/LUMO ARO 15";2012; 2.0',
        'KT; "VILA;ARVO\\LUMO\\";2012; 2.0',
        'KT;VILA;"ARVO/LUMO" GZ;2012; 2.0',
        'KT;VILA;"NEVER CLOSED;2012; 2.0',
        "\xa0KT\t; VILA ;ARVO/GRAND LUMO ; Sem Informação\xa0;n/d\r",
        '"";"""";;;""',
        ";;;;",
        "VZ;PORTO;ARVO/LUMO;2010",
        "VZ;PORTO;ARVO/LUMO;2010;1;",
        " ",
        HEADER,
        'VZ;PORTO;"' + 'A""B;' * 4000 + '";2010;1',
        'VZ;PORTO;"ARVO/LU',
    ],
    ("may 2 (é).TXT", "maio_2026"): [
        HEADER,
        *[f"S{n % 7};X;BRENN/LUMO;2020;{n}" for n in range(310)],
    ],
    ("april.TXT", "abril_2026"): [
        HEADER,
        "VZ;PORTO;AV/LUMO SPORT;2015;7",
        "VZ;PORTO;AV/LUMO SPORT;1999;1",
    ],
    ("march_without_cars.TXT", "marco_2026"): [HEADER, "VZ;PORTO;MOTO/CG 125;2015;7"],
    ("january_wider.TXT", "janeiro_2026"): [
        '\ufeff"Qtd. Veículos";Extra;uf;UF;MUNICIPIO;Marca/Modelo;Ano Fabricação Veículo CRV',
        "3;x;VZ;ignored;PORTO;ARVO/LUMO;2010",
    ],
    ("other_names.TXT", "agosto_2026"): [
        "\ufeffA;B;C;D;E",
        "VZ;PORTO;ARVO/LUMO;2010;1",
    ],
    ("narrow.TXT", "agosto_2026"): ["\ufeffA;B;C", "1;2;3"],
    ("header_only.TXT", "setembro_2026"): [HEADER],
}

DUMP_RECORDS = [
    *[
        (*file, record_no, text)
        for file, texts in DUMP_FILES.items()
        for record_no, text in enumerate(texts, start=1)
    ],
    ("no_header.TXT", "agosto_2026", 2, "VZ;PORTO;ARVO/LUMO;2010;4"),
]


def _make_catalog_entries(*pairs: tuple) -> list[dict]:
    return [{"codigo": code, "nome": name} for code, name in pairs]


_CATALOG_JSON = json.dumps(
    {
        "marcas": _make_catalog_entries(
            ("1", "Wrong"),
            ("2", "Brenn"),
            ("3", "Tor Hal"),
            ("1", "Arvo"),
            ("6", ""),
            ("8", "Silent"),
        ),
        "modelos": {
            "1": [
                *_make_catalog_entries(
                    (10, "Lumo GZ 1.0 8V 70cv Flex"),
                    (15, "Velmora 2.0 Flex"),
                    (60, "Velmara"),
                    (60, "Velmara"),
                ),
                *_make_catalog_entries(
                    (19, ""),
                    (16, None),
                    (None, "No code"),
                    (12, "Grand Lumo 2.0 15cv TDI"),
                ),
                {},
            ],
            "2": _make_catalog_entries((21, "Lumo 1.4 Etanol")),
            "3": [],
            "6": _make_catalog_entries(("007", " padded ")),
            "7": [*_make_catalog_entries((70, "Unlisted brand")), None, 5],
            "9": {"aviso": "no list"},
        },
    }
)

DOCUMENTS = [
    (
        1,
        datetime(2026, 3, 1),
        '{"marcas": [], "modelos": {"1": [{"codigo": 1, "nome": "Loses the tie"}]}}',
    ),
    (2, datetime(2026, 3, 1), _CATALOG_JSON),
    (3, datetime(2026, 1, 1), '{"marcas": [], "modelos": {}}'),
    (4, datetime(2026, 4, 1), _CATALOG_JSON[:-1]),
    (5, datetime(2026, 4, 2), _CATALOG_JSON + " trailing"),
    (6, datetime(2026, 4, 3), f"[{_CATALOG_JSON}]"),
    (7, datetime(2026, 4, 4), '{"marcas": [], "modelos": []}'),
    (8, datetime(2026, 4, 5, 1, 2, 3, 456789), '{"modelos": {}}'),
    (9, datetime(2026, 4, 6), ""),
]


def _make_models_response(*pairs: tuple) -> str:
    return json.dumps(
        {"modelos": _make_catalog_entries(*pairs), "anos": [{"codigo": "2026-1"}]}
    )


_API_RESPONSES = [
    (5, "1", 200, _make_models_response((10, "Lumo"), (11, "Névoa"))),
    (1, "1", 200, _make_models_response((10, "Lumo"), (11, "Névoa"), (12, None))),
    (
        2,
        "1",
        200,
        _make_models_response(
            (10, "Lumo"), (10, "Lumo II"), (12, ""), (None, "No code")
        ),
    ),
    (2, "1", 429, '{"error": "too many calls"}'),
    (2, "1", 200, _make_models_response((10, "Lumo"), (11, "Névoa"))),
    (3, "1", 200, _make_models_response()),
    (6, "1", 200, _make_models_response((10, "Cut off"))[:-1]),
    (6, "1", 200, _make_models_response((10, "Cut off"))[:-9]),
    (6, "1", 200, _make_models_response((10, "Trailing")) + "}"),
    (6, "1", 200, f"[{_make_models_response((10, 'In a list'))}]"),
    (6, "1", 200, "{'modelos': []}"),
    (6, "1", 200, '{"modelos": {"codigo": 1}}'),
    (6, "1", 200, '{"modelos": null}'),
    (6, "1", 200, "<html>down</html>"),
    (6, "1", 200, ""),
    (6, "1", 200, None),
    (7, "1", 500, _make_models_response((10, "Wrong status"))),
    (7, "1", None, None),
    (4, "2", 200, _make_models_response()),
    (1, "2", 200, _make_models_response((21, "Lumo"))),
    (1, "3", 200, '{"modelos": [{"codigo": 30, "nome": " Falin "}, null, 5, {}]}'),
    (1, "8", 429, None),
    (1, "99", 200, _make_models_response((1, "Unlisted"))),
]

TABLES = {
    "fleet_landed": _build_fleet_rows(),
    "dump_records": DUMP_RECORDS,
    "brand_aliases": ALIASES,
    "catalog_versions": CATALOG,
    "catalog_documents": DOCUMENTS,
    "brand_responses": [
        (response_id, datetime(2026, 3, day, 23, 59, 59), *response)
        for response_id, (day, *response) in enumerate(_API_RESPONSES)
    ],
    "official_totals": [
        *[
            ("VZ", "PORTO", "AUTOMOVEL", 500, month)
            for month in ("janeiro_2026", "janeiro_2026", "maio_2026")
        ],
        ("VZ", "PORTO", "MOTOCICLETA", 900, "marco_2026"),
        ("KT", "VILA", "COMERCIAL LEVE", 80, "janeiro_2026"),
        ("KT", "Vila", "AUTOMOVEL", None, "abril_2026"),
        ("vz", None, "AUTOMOVEL", -5, "janeiro_2026"),
        (None, "PORTO", "AUTOMOVEL", 10, "janeiro_2026"),
    ],
    "name_labels": [
        (1, "ARVO/LUMO GZ 1.0", "AUTOMOVEL", "1", "10"),
        (2, "ARVO/LUMO GZ 1.0", "MOTOCICLETA", "2", "21"),
        (3, "BRENN/LUMO", "COMERCIAL LEVE", "2", "21"),
        (4, "MOTO/CG 125", "MOTOCICLETA", None, None),
        (5, "KEL-VOS/DOVU", "AUTOMOVEL", None, None),
        (6, "KEL-VOS/DOVU", "AUTOMOVEL", "4", "40"),
        (7, "", "REBOQUE", "5", "50"),
        (8, "ARVO/VELMARA", "AUTOMOVEL", "1", "15"),
    ],
    "wheel_fitments": [
        ("arvo", "lumo", 2015, "6Jx15", "195/65 R15"),
        ("arvo", "lumo-gz", 2015, "6jx15", "195/65r15"),
        ("arvo", "lumo", 2015, "7Jx16", "205/55R16"),
        ("arvo", "lumo", 2014, None, "205/55R16"),
        ("arvo", "lumo", 2000, "5Jx13", " "),
        ("arvo", "lumo", 1999, "", None),
        ("arvo", "grand-lumo", 2015, "7Jx17", "225/50R17"),
        ("tor-hal", "falin", 2014, "7Jx17", "225/50R17"),
    ],
}
