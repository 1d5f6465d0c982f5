"""Small test tables. All people, places, products and malformed text here are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dosetally.campaign import EXPORT_COLUMNS, REGION_STATES

_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    "dose_records": pa.schema(
        {
            "seq": "int64",
            **dict.fromkeys(EXPORT_COLUMNS, "string"),
            "received_at": _TIMESTAMP,
        }
    ),
    "export_lines": pa.schema(
        {"file_name": "string", "line_no": "int64", "line_text": "string"}
    ),
    "run_timings": pa.schema(
        {
            "run_id": "int64",
            "engine": "string",
            "engine_no": "int32",
            "started_at": _TIMESTAMP,
            "machine": "string",
        }
        | {"cores": "int32", "ram_gb": "int32", "input_bytes": "int64"}
        | {"read_s": "double", "transform_s": "double", "aggregate_s": "double"}
    ),
    "state_regions": pa.schema({"state": "string", "region": "string"}),
    "municipalities": pa.schema(
        {
            "municipality_code": "string",
            "municipality_name": "string",
            "state": "string",
            "population": "int64",
        }
    ),
}
REGIONS = [
    {"state": state, "region": region}
    for region, states in REGION_STATES.items()
    for state in states
]
ARRIVAL = datetime(2022, 1, 2, 23, 0, tzinfo=UTC)

STATES = ["SP"] * 8 + [
    "sp",
    "BA",
    "BA",
    "RJ",
    "AC",
    "RS",
    " SP",
    "SP ",
    '"BA"',
    "XX",
    "NA",
    "não",
    " ",
    "",
    None,
]
LABELS = [
    *["COVID-19 ALFAVAX - LOTE A"] * 3,
    "COVID-19 ALFAVAX",
    "COVID-19 ALFAVAZ",
    "COVID-19 ALFAVÁZ",
    "COVID-19 ALFVÁZ",
    "COVID-19 OMEGA-2 - LOTE A",
    "COVID-19 OMEGA-3",
    "COVID-19 OMEG",
    "covid-19 DELTA - LOTE A",
    "COVID-19\u00a0DELTA\u00a0 - X",
    "COVID-19\tDELTA\t",
    "COVID-19 - ALFAVAX",
    "COVID-19  - ALFAVAX",
    '"COVID-19 DELTA"',
    "COVID-19",
    "-SEM NOME",
    "\U0001f489GAMA;X",
    "\uff21GAMA;X",
    "null",
    " ",
    "",
    None,
]
INVALID_DATES = [
    "2021-02-30",
    "2021-7-5",
    "16/07/2021",
    "2021-07-15T00:00:00",
    "2021-07-15\n",
    " 2021-07-15",
    "",
    None,
]
EDGE_CASE_DATES = [
    "1900-01-01",
    "1899-12-31",
    "0201-03-04",
    "2020-02-29",
    "2031-01-01",
    "0000-01-01",
    "9999-12-31",
]
EDGE_CASE_AGES = [
    "0",
    "11",
    "12",
    "17",
    "18",
    "39",
    "40",
    "59",
    "60",
    "007",
    "120",
    "121",
    "-1",
    "41.0",
    " 5",
    "٤١",
    "",
    None,
]
EDGE_CASE_TRAILING_FIELDS = [
    ';"ALFA""";"x"',
    ';"A ""B""; C";"x"',
    ';"""";""',
    ';"A\rB";"x\r"',
    ';"A"  ;"x"',
]
MUNICIPALITY_CODES = [f"10000{i}" for i in range(10)]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all five tables to ``output_dir`` as Parquet. Omitted tables are empty, except ``state_regions``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, REGIONS if name == "state_regions" else [])
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def create_doses_df(spark, records: list[dict]):
    """Create a dose DataFrame, defaulting to a sequential ``seq``, a fixed ``received_at`` and nulls elsewhere."""
    rows = [
        {"seq": seq, "received_at": ARRIVAL} | record
        for seq, record in enumerate(records, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS["dose_records"]))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, duplicates, boundary values and hot keys covering a third of the rows."""
    rng = random.Random(seed)
    doses = _generate_edge_case_doses(rng)
    populations = [1000, 0, None, -5, 10, 200, 30, 4, 50, 60]
    states = ["SP", "SP", "BA", "ZZ", "RJ", "AC", "RS", "sp", "BA", "SP"]
    municipalities = [
        {
            "municipality_code": code,
            "municipality_name": f"VILA {state}",
            "state": state,
            "population": population,
        }
        for code, state, population in zip(
            [*MUNICIPALITY_CODES[1:], "200000"], states, populations
        )
    ]
    return {
        "dose_records": doses,
        "export_lines": _generate_edge_case_lines(rng, doses),
        "run_timings": _generate_edge_case_timings(rng),
        "municipalities": municipalities,
    }


def _generate_edge_case_record(rng: random.Random) -> dict:
    def generate_skewed_key(prefix: str, cardinality: int) -> str | None:
        return rng.choice(
            [f"{prefix}-hot"] * 7
            + [f"{prefix}-{rng.randrange(cardinality)}"] * 12
            + ["", None]
        )

    dose_date = date(2021, 7, 1) + timedelta(
        rng.choice([0, 1, 6, 7, 90, 91, 177, 178, 180, 181, 185, 186])
    )
    return {
        name: rng.choice(["a", 'b "c"', "d;e", "f\ng", " ", "NaN", "", None])
        for name in EXPORT_COLUMNS
    } | {
        "document_id": generate_skewed_key("doc", 400),
        "paciente_id": generate_skewed_key("patient", 120),
        "paciente_idade": rng.choice(EDGE_CASE_AGES),
        "paciente_nascimento": rng.choice(
            ["1980-05-06"] * 12 + INVALID_DATES + EDGE_CASE_DATES
        ),
        "paciente_municipio_codigo": rng.choice([*MUNICIPALITY_CODES, "", None]),
        "paciente_uf": rng.choice(STATES),
        "local_codigo": generate_skewed_key("facility", 60),
        "local_municipio_codigo": rng.choice([*MUNICIPALITY_CODES, "", None]),
        "local_uf": rng.choice([*STATES, "MG"]),
        "vacina_lote": rng.choice(["AL1", "al1 ", " OM2", "\tOM2", " ", "", None]),
        "vacina_data": rng.choice(
            [dose_date.isoformat()] * 60 + INVALID_DATES + EDGE_CASE_DATES
        ),
        "vacina_dose": rng.choice(
            [
                "1ª Dose",
                "\u00a02ª Dose",
                "Dose Única",
                "2º Reforço ",
                "reforço",
                "",
                None,
            ]
        ),
        "vacina_codigo": rng.choice(["401", "401", "402", "403", "?", "", None]),
        "vacina_nome": rng.choice(LABELS),
    }


def _generate_edge_case_doses(rng: random.Random) -> list[dict]:
    records = [_generate_edge_case_record(rng) for _ in range(700)]
    records += [record | {"paciente_uf": '""'} for record in rng.sample(records, 5)]
    records += [record | {"vacina_nome": '"'} for record in rng.sample(records, 5)]
    records += [
        record | {"paciente_cep": rng.choice(["", None])}
        for record in rng.choices(records, k=100)
    ]
    records += rng.choices(records, k=100)
    rng.shuffle(records)
    delays = [
        timedelta(minutes=30 * rng.randrange(120), microseconds=rng.choice([0, 0, 1]))
        for _ in records
    ]
    return [
        {"seq": 3 * index - 30, **record, "received_at": ARRIVAL + delay}
        for index, (record, delay) in enumerate(zip(records, delays))
    ]


def _generate_edge_case_lines(rng: random.Random, doses: list[dict]) -> list[dict]:
    def format_row(values, quote_all: bool = True) -> str:
        values = [value or "" for value in values]
        quoted_values = ['"' + value.replace('"', '""') + '"' for value in values]
        return ";".join(
            quoted if quote_all or set(raw) & set('";\n') else raw
            for raw, quoted in zip(values, quoted_values)
        )

    def generate_rows(columns, count: int, quote_all: bool = True) -> list[str]:
        rows = []
        for _ in range(count):
            record = _generate_edge_case_record(rng)
            line_break = rng.choice([" "] * 9 + ["\n"])
            record = {
                name: value and value.rstrip("\n").replace("\n", line_break)
                for name, value in record.items()
            }
            values = [record.get(name.lower(), "x") for name in columns]
            variants = [values] * 20 + [
                values[: rng.randrange(1, len(values))],
                [*values, "extra"],
            ]
            rows.append(
                rng.choice(
                    [format_row(rng.choice(variants), quote_all)] * 30
                    + ["", "  ", format_row(columns, quote_all)]
                )
            )
        return rows

    header = list(EXPORT_COLUMNS)
    upper_header = [name.upper() for name in header]
    swapped_header = [header[1], header[0], *header[2:]]
    renamed_header = [
        "manufacturer",
        'a "b"',
        "",
        "x;y",
        "vacina_lote",
        "VACINA_LOTE",
        '"paciente_id"',
    ]
    dose_lines = [format_row(dose[name] for name in header) for dose in doses]
    dose_lines = [text for text in dose_lines if "\n" not in text]
    files = {
        "a.csv": [
            "\ufeff" + format_row(header),
            *generate_rows(header, 150),
            format_row(["SP"] * 30) + ';"COVID-19 AL\ufffd',
        ],
        "b 1+1%.csv": [
            format_row(upper_header, False),
            *generate_rows(upper_header, 80, False),
            format_row(header),
            "cut;her",
        ],
        "c.csv": [
            format_row(swapped_header),
            *generate_rows(swapped_header, 30),
            format_row(["AM"] * 30) + ';"',
        ],
        "d.csv": [format_row(header)],
        "e[1].csv": [
            format_row(renamed_header),
            *generate_rows(renamed_header, 10),
            '"never closed',
            "",
            "at all",
        ],
        "f.csv": [
            format_row([*header, "situacao"]),
            *generate_rows([*header, "situacao"], 20),
            "",
        ],
        "g.csv": [format_row(header), *dose_lines],
        "h.csv": ["", format_row(["TO"] * 32), *generate_rows(header, 3)],
        "i.csv": [
            " \t",
            format_row(header),
            "\t",
            *[format_row(["PI"] * 30) + suffix for suffix in EDGE_CASE_TRAILING_FIELDS],
        ],
    }
    lines = [
        {"file_name": name, "line_no": 5 + 2 * index, "line_text": text}
        for name, records in files.items()
        for index, text in enumerate("\n".join(records).split("\n"))
    ]
    rng.shuffle(lines)
    return lines


def _generate_edge_case_timings(rng: random.Random) -> list[dict]:
    durations = [1.0, 1.0, 2.0, 2.0, 3.5, 0.25, 40.0] * 3 + [
        0.0,
        -1.0,
        float("nan"),
        float("inf"),
        None,
    ]
    sizes = [2**30 - 1, 2**30, 2**30 + 5, 2**31, 1, 0, None]
    entries = [
        {
            "run_id": run_id,
            "engine": engine,
            "engine_no": rng.randrange(1, 3),
            "started_at": ARRIVAL,
            "machine": rng.choice(["big", "big", "", None]),
            "input_bytes": rng.choice(sizes),
            **{
                stage: rng.choice(durations)
                for stage in ("read_s", "transform_s", "aggregate_s")
            },
        }
        for run_id in range(130)
        for engine in rng.sample(
            ["Spark", "Pandas", "Python puro", "spark"], rng.randrange(1, 5)
        )
    ]
    fixed_timing = {
        "engine_no": 9,
        "started_at": ARRIVAL,
        "read_s": 0.1,
        "transform_s": 0.1,
        "aggregate_s": 0.1,
    }
    entries += [
        fixed_timing
        | {"run_id": run_id, "engine": "steady", "input_bytes": 10**9 * run_id}
        for run_id in (1, 2, 3)
    ]
    entries += [
        fixed_timing
        | {"run_id": run_id, "engine": "one size", "input_bytes": 2**53 - 1}
        for run_id in (1, 2)
    ]
    return entries + rng.choices(entries, k=40)
