"""Fixed names, types and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the report and of the fact table.
FACT_COLUMNS = [
    "id_transacao",
    "cpf_aluno",
    "data_transacao",
    "mes_referencia",
    "valor",
    "curso",
    "cep_cobranca",
    "cidade",
    "uf",
    "bairro",
    "venda_em_feriado",
    "horas_assistidas",
    "percentual_conclusao",
    "data_processamento_utc",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("id_transacao", T.StringType()),
        T.StructField("cpf_aluno", T.StringType()),
        T.StructField("data_transacao", T.DateType()),
        T.StructField("mes_referencia", T.StringType()),
        T.StructField("valor", T.DecimalType(12, 2)),
        T.StructField("curso", T.StringType()),
        T.StructField("cep_cobranca", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("bairro", T.StringType()),
        T.StructField("venda_em_feriado", T.BooleanType()),
        T.StructField("horas_assistidas", T.DecimalType(10, 2)),
        T.StructField("percentual_conclusao", T.DecimalType(5, 2)),
        T.StructField("data_processamento_utc", T.TimestampType()),
    ]
)

# Maximum text lengths of the fact table columns (VARCHAR/CHAR limits).
FACT_TEXT_LIMITS = {
    "id_transacao": 50,
    "cpf_aluno": 20,
    "mes_referencia": 7,
    "cep_cobranca": 8,
    "uf": 2,
}

# Content columns of a raw sales export, in file order.
RAW_SALES_COLUMNS = [
    "id_transacao",
    "cpf_aluno",
    "nome_aluno",
    "data_transacao",
    "valor_brl",
    "plano_adquirido",
    "cep_cobranca",
]

# Raw sales column aliases and the canonical names they take.
SALES_ALIASES = {"valor_brl": "valor", "plano_adquirido": "curso"}

# Columns a sales export must carry (canonical names) and the optional one.
REQUIRED_SALES_COLUMNS = ["id_transacao", "cpf_aluno", "data_transacao", "valor", "curso", "cep_cobranca"]

# Members an engagement record must carry and the optional metrics.
REQUIRED_ENGAGEMENT_FIELDS = ["cpf_aluno", "mes_referencia"]
OPTIONAL_ENGAGEMENT_FIELDS = ["horas_assistidas", "percentual_conclusao"]
ENGAGEMENT_FIELDS = REQUIRED_ENGAGEMENT_FIELDS + OPTIONAL_ENGAGEMENT_FIELDS

# Spreadsheet-style texts read as null in delimited exports (the default
# null markers of the pandas CSV reader), compared exactly and untrimmed.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# HTTP statuses of the lookup services that are worth another attempt,
# and the number of attempts per key.
RETRYABLE_STATUSES = [429, 500, 502, 503, 504]
MAX_ATTEMPTS = 4

# Whole-value pattern of a masked taxpayer id: ***.ddd.ddd-**
MASKED_CPF_PATTERN = r"^\*{3}\.[0-9]{3}\.[0-9]{3}-\*{2}\z"

# Default processing instant of a run, in UTC.
DEFAULT_RUN_INSTANT = "2026-01-01T00:00:00Z"

ADDRESS_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("cep", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("bairro", T.StringType()),
    ]
)

HOLIDAY_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("ano", T.IntegerType()),
        T.StructField("datas", T.ArrayType(T.StringType())),
    ]
)
