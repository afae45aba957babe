"""Conforming raw tables into clean ones.

Facts arrive with copies, late rows and several month formats. Each conform
step is a projection plus one keyed de-duplication, so it is a single shuffle on
a key with no hot value (invoice, usage row and ticket ids are unique apart
from their copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_billing_month
from churnlens.functions.text import col_of, gender_code, normalize_label, strip_ws, valid_uf

CONGESTION_LEVELS = ("baixa", "media", "alta")
NOT_REPORTED = "nao informado"


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` to all shuffle partitions, which Spark then never merges into fewer, larger ones."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _once(rows: DataFrame, key: str) -> DataFrame:
    """Each row once, where rows that share ``key`` are copies.

    Texts are grouped on and other columns taken from any copy. So a hash aggregate
    suffices, and of the latter Spark reads only those that a report uses. Rows are
    dealt by ``key`` before they are grouped: few are copies, so grouping them where
    they are read would only hold all that a task reads in memory.
    """
    texts = [c for c, kind in rows.dtypes if kind == "string"]
    others = [F.first(c).alias(c) for c in rows.columns if c != key and c not in texts]
    return deal(rows, key).groupBy(key, *texts).agg(*others)


def _split_by_month(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a readable month, each once; raw rows whose month is unreadable)."""
    with_month = df.withColumn("mes", parse_billing_month("ano_mes"))
    good = _once(with_month.where(F.col("mes").isNotNull()).drop("ano_mes"), key)
    bad = with_month.where(F.col("mes").isNull()).drop("mes")
    return good, bad


def conform_payments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Invoices: one row per pagamento_id with a normalised month, and the quarantine."""
    good, bad = _split_by_month(raw, "pagamento_id")
    return (
        good.select("pagamento_id", "customer_id", "mes", "valor_fatura", "valor_pago", "dias_atraso", "foi_pago"),
        bad,
    )


def congestion_level(c) -> F.Column:
    """'baixa', 'media' or 'alta' after trimming, lower-casing and dropping accents; else null."""
    raw, s = col_of(c), normalize_label(c)
    # Most labels are clean already, and comparing them costs less than normalising them.
    return F.when(raw.isin(*CONGESTION_LEVELS), raw).when(s.isin(*CONGESTION_LEVELS), s)


def conform_usage(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usage rows: one per uso_mensal_id with a normalised month and congestion level."""
    good, bad = _split_by_month(raw, "uso_mensal_id")
    return (
        good.select(
            "uso_mensal_id",
            "customer_id",
            "mes",
            "dados_consumidos_gb",
            "minutos_utilizados",
            "sms_enviados",
            "roaming_minutos",
            congestion_level("congestao_rede").alias("congestao_rede"),
        ),
        bad,
    )


def sla_flag(c) -> F.Column:
    s = F.lower(strip_ws(c))
    return F.when(s == "sim", F.lit(True)).when(s.isin("nao", "não"), F.lit(False))


def conform_tickets(raw: DataFrame) -> DataFrame:
    """Tickets: one per ticket_id, normalised labels, SLA flag and days to close."""
    opened, closed = F.col("data_abertura"), F.col("data_fechamento")
    days = F.datediff(closed, opened)
    return _once(raw, "ticket_id").select(
        "ticket_id",
        "customer_id",
        "data_abertura",
        "data_fechamento",
        normalize_label("categoria").alias("categoria"),
        normalize_label("status").alias("status"),
        sla_flag("sla_atingido").alias("sla_atingido"),
        F.when(days >= 0, days).alias("dias_para_fechar"),
        F.coalesce(closed < opened, F.lit(False)).alias("fechado_antes_de_abrir"),
    )


def conform_customers(raw: DataFrame) -> DataFrame:
    """Customers without exact copies, with state, gender and age normalised.

    Rows of one id that differ are all kept (nothing says which is current) and
    flagged with id_repetido.
    """
    distinct = raw.distinct()
    repeated = distinct.groupBy("customer_id").agg((F.count(F.lit(1)) > 1).alias("id_repetido"))
    idade = F.col("idade")
    return distinct.join(repeated, on="customer_id", how="left").select(
        "customer_id",
        "nome",
        F.when(idade.between(0, 120), idade).alias("idade"),
        gender_code("genero").alias("genero"),
        "cidade",
        valid_uf("estado").alias("uf"),
        "tipo_residencia",
        "renda_estimada",
        "id_repetido",
    )


def parse_price(c) -> F.Column:
    """Decimal-comma price text to a double: '1.099,00' -> 1099.0, '39,90' -> 39.9; junk -> null."""
    text = F.regexp_replace(F.regexp_replace(strip_ws(c), r"\.", ""), ",", ".")
    number = F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text)
    return number.cast("double")


def clean_plan_catalog(raw: DataFrame) -> DataFrame:
    """Typed plan catalogue: stripped names, numeric prices, unlimited minutes flagged."""
    minutes = F.col("minutos_inclusos")
    return raw.select(
        "plano_id",
        strip_ws("nome_plano").alias("nome_plano"),
        "franquia_dados_gb",
        F.when(minutes != -1, minutes).alias("minutos_inclusos"),
        F.coalesce(minutes == -1, F.lit(False)).alias("minutos_ilimitados"),
        parse_price("preco_mensal").alias("preco_mensal"),
    )


def category_or_unknown(c) -> F.Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(NOT_REPORTED))

