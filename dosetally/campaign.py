"""Campaign reference data: the export schema, regions and dose names."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The columns of an export file, in file order. All are strings.
EXPORT_COLUMNS = (
    "document_id",
    "paciente_id",
    "paciente_idade",
    "paciente_nascimento",
    "paciente_sexo",
    "paciente_raca_codigo",
    "paciente_raca_nome",
    "paciente_municipio_codigo",
    "paciente_pais_codigo",
    "paciente_municipio_nome",
    "paciente_pais_nome",
    "paciente_uf",
    "paciente_cep",
    "paciente_nacionalidade",
    "local_codigo",
    "local_razao_social",
    "local_nome",
    "local_municipio_codigo",
    "local_municipio_nome",
    "local_uf",
    "vacina_grupo_codigo",
    "vacina_grupo_nome",
    "vacina_categoria_codigo",
    "vacina_categoria_nome",
    "vacina_lote",
    "vacina_fabricante_nome",
    "vacina_fabricante_ref",
    "vacina_data",
    "vacina_dose",
    "vacina_codigo",
    "vacina_nome",
    "sistema_origem",
)

# Substrings a column name must contain to match each role.
ROLE_KEYWORDS = {
    "state": ("uf",),
    "vaccine": ("vacina_nome",),
    "facility_state": ("local", "uf"),
}

# Brazil's five regions and their state codes.
REGION_STATES = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}

# The values of ``vacina_dose``. Later boosters have an ordinal prefix, as in "2º Reforço".
FIRST_DOSE = "1ª Dose"
SECOND_DOSE = "2ª Dose"
SINGLE_DOSE = "Dose Única"
BOOSTER = "Reforço"

# Each dose's position in the vaccination schedule.
DOSE_STEPS = {
    FIRST_DOSE: 1,
    SINGLE_DOSE: 1,
    SECOND_DOSE: 2,
    BOOSTER: 3,
    "2º Reforço": 4,
    "3º Reforço": 5,
}

# Sentinel value that source systems write for a missing date.
PLACEHOLDER_DATE = date(1900, 1, 1)

# A record is late if it arrives more than this many days after the dose.
ON_TIME_DAYS = 7

# Report placeholders for an unknown state, region or age, and for a missing product code.
UNKNOWN_LABEL = "unknown"
UNKNOWN_CODE = "?"


def state_regions(spark: SparkSession) -> DataFrame:
    """Build the default ``(state, region)`` lookup table for callers that do not have their own."""
    pairs = [
        F.struct(F.lit(state).alias("state"), F.lit(region).alias("region"))
        for region, states in REGION_STATES.items()
        for state in states
    ]
    return spark.tvf.inline(F.array(*pairs))
