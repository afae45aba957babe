"""Reading the six raw tables with explicit schemas.

The tables arrive raw: dates of contracts and the plan price are text, as they
were typed. Every read passes the schema below, so nothing is ever inferred
and a file with a drifted type fails loudly at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "dim_planos": _schema(
        ("plano_id", LongType()),
        ("nome_plano", StringType()),
        ("franquia_dados_gb", IntegerType()),
        ("minutos_inclusos", LongType()),
        ("preco_mensal", StringType()),
    ),
    "dim_clientes": _schema(
        ("customer_id", LongType()),
        ("nome", StringType()),
        ("idade", IntegerType()),
        ("genero", StringType()),
        ("cidade", StringType()),
        ("estado", StringType()),
        ("tipo_residencia", StringType()),
        ("renda_estimada", DoubleType()),
    ),
    "fato_contratos": _schema(
        ("contrato_id", LongType()),
        ("customer_id", LongType()),
        ("plano_id", LongType()),
        ("data_inicio", StringType()),
        ("data_cancelamento", StringType()),
        ("fidelidade_meses", IntegerType()),
        ("status", StringType()),
        ("motivo_cancelamento", StringType()),
    ),
    "fato_pagamentos": _schema(
        ("pagamento_id", LongType()),
        ("customer_id", LongType()),
        ("ano_mes", StringType()),
        ("valor_fatura", DoubleType()),
        ("valor_pago", DoubleType()),
        ("dias_atraso", IntegerType()),
        ("foi_pago", BooleanType()),
    ),
    "fato_uso_mensal": _schema(
        ("uso_mensal_id", LongType()),
        ("customer_id", LongType()),
        ("ano_mes", StringType()),
        ("dados_consumidos_gb", DecimalType(8, 2)),
        ("minutos_utilizados", LongType()),
        ("sms_enviados", LongType()),
        ("roaming_minutos", LongType()),
        ("congestao_rede", StringType()),
    ),
    "fato_tickets": _schema(
        ("ticket_id", LongType()),
        ("customer_id", LongType()),
        ("data_abertura", DateType()),
        ("data_fechamento", DateType()),
        ("categoria", StringType()),
        ("status", StringType()),
        ("sla_atingido", StringType()),
    ),
}

TABLE_NAMES = tuple(RAW_SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of a table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the six raw tables under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @property
    def plans(self) -> DataFrame:
        return self.raw("dim_planos")

    @property
    def customers(self) -> DataFrame:
        return self.raw("dim_clientes")

    @property
    def contracts(self) -> DataFrame:
        return self.raw("fato_contratos")

    @property
    def payments(self) -> DataFrame:
        return self.raw("fato_pagamentos")

    @property
    def usage(self) -> DataFrame:
        return self.raw("fato_uso_mensal")

    @property
    def tickets(self) -> DataFrame:
        return self.raw("fato_tickets")
