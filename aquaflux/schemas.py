"""Column names, schemas and constants of the telemetry layers.

The column names are shared by the producers' messages, the silver and gold
layers and the SQL views; every function in the package defaults to them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five measures of one reading, in the order the producers write them.
MEASURES = ("vazao_lps", "pressao_psi", "ph_agua", "turbidez_unt", "cloro_residual_mg_l")

# Event fields that stay text in silver.
TEXT_FIELDS = (
    "event_id",
    "hidrometro_id",
    "unidade_operacional",
    "cidade",
    "estado",
    "status_sistema",
    "operador_responsavel",
)

# Status a healthy reading carries; any other non-null text is an alert.
NORMAL_STATUS = "NORMAL"

# Risk bands of the leak-risk view, from the nearest-centroid distance.
BAND_NORMAL = "OPERACAO_NORMAL"
BAND_MODERATE = "RISCO_MODERADO"
BAND_CRITICAL = "RISCO_CRITICO_ANOMALIA"
MODERATE_THRESHOLD = 1.5
CRITICAL_THRESHOLD = 2.5

MODEL_NAME = "perfil_operacao_kmeans"

SILVER_PARTITIONS = ("estado", "ano", "mes")
GOLD_PARTITIONS = ("estado",)
GOLD_KEYS = ("estado", "cidade", "unidade_operacional", "data_leitura")

_S = T.StringType()
_D = T.DoubleType()

# Bronze event as read from a landed line: every leaf is text, cast later.
RAW_READING_SCHEMA = T.StructType([T.StructField(m, _S) for m in MEASURES])
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", _S),
        T.StructField("hidrometro_id", _S),
        T.StructField("unidade_operacional", _S),
        T.StructField("cidade", _S),
        T.StructField("estado", _S),
        T.StructField("timestamp", _S),
        T.StructField("leitura", RAW_READING_SCHEMA),
        T.StructField("status_sistema", _S),
        T.StructField("operador_responsavel", _S),
    ]
)
RAW_FIELDS = tuple(f.name for f in RAW_EVENT_SCHEMA.fields)

# The 13 typed event columns shared by bronze flattening and silver.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", _S),
        T.StructField("hidrometro_id", _S),
        T.StructField("unidade_operacional", _S),
        T.StructField("cidade", _S),
        T.StructField("estado", _S),
        T.StructField("timestamp_evento", T.TimestampType()),
        *[T.StructField(m, _D) for m in MEASURES],
        T.StructField("status_sistema", _S),
        T.StructField("operador_responsavel", _S),
    ]
)
EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)

SILVER_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("data_processamento", T.DateType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("mes", _S),
        T.StructField("dia", _S),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("estado", _S),
        T.StructField("cidade", _S),
        T.StructField("unidade_operacional", _S),
        T.StructField("data_leitura", T.DateType()),
        T.StructField("total_leituras", T.LongType()),
        T.StructField("avg_vazao_lps", _D),
        T.StructField("max_vazao_lps", _D),
        T.StructField("avg_pressao_psi", _D),
        T.StructField("max_pressao_psi", _D),
        T.StructField("avg_ph_agua", _D),
        T.StructField("avg_turbidez_unt", _D),
        T.StructField("avg_cloro_residual", _D),
        T.StructField("total_alertas_anomalia", T.LongType()),
        T.StructField("data_processamento_gold", T.TimestampType()),
    ]
)
GOLD_COLUMNS = tuple(f.name for f in GOLD_SCHEMA.fields)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("centroid_id", T.LongType()),
        T.StructField("feature", _S),
        T.StructField("feature_mean", _D),
        T.StructField("feature_stddev", _D),
        T.StructField("centroid_z", _D),
        T.StructField("model_name", _S),
        T.StructField("trained_at", T.TimestampType()),
    ]
)
MODEL_COLUMNS = tuple(f.name for f in MODEL_SCHEMA.fields)

# Raw broker messages as landed: one row per line of a bronze file.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("landing_path", _S),
        T.StructField("value", _S),
    ]
)
