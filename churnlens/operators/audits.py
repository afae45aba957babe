"""Audits of the raw star schema.

Files carry no constraints, so each declared constraint becomes a counting
job. Every audit is one aggregate per table (a partial aggregate on each task,
then a tiny final one); keyed audits first reduce rows per key, so a hot key
costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date_lenient
from churnlens.functions.text import strip_ws

# Columns that may be null: an active contract has no cancellation date or
# reason, and an open ticket has no close date.
NULLABLE = {
    ("fato_contratos", "data_cancelamento"),
    ("fato_contratos", "motivo_cancelamento"),
    ("fato_tickets", "data_fechamento"),
}

PRIMARY_KEYS = {
    "dim_planos": "plano_id",
    "dim_clientes": "customer_id",
    "fato_contratos": "contrato_id",
    "fato_pagamentos": "pagamento_id",
    "fato_uso_mensal": "uso_mensal_id",
    "fato_tickets": "ticket_id",
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("fato_contratos", "customer_id", "dim_clientes", "customer_id"),
    ("fato_contratos", "plano_id", "dim_planos", "plano_id"),
    ("fato_pagamentos", "customer_id", "dim_clientes", "customer_id"),
    ("fato_uso_mensal", "customer_id", "dim_clientes", "customer_id"),
    ("fato_tickets", "customer_id", "dim_clientes", "customer_id"),
)

# Allowed values of the checked categorical columns.
DOMAINS = {
    ("dim_clientes", "genero"): ("F", "M", "O"),
    ("dim_clientes", "tipo_residencia"): ("casa", "apartamento", "rural", "condominio", "empresa"),
    ("fato_contratos", "status"): ("ativo", "cancelado", "suspenso"),
    ("fato_tickets", "status"): ("aberto", "em andamento", "fechado", "resolvido"),
}

# Columns declared VARCHAR(255).
VARCHAR_255 = (
    ("dim_clientes", "nome"),
    ("dim_clientes", "genero"),
    ("dim_clientes", "cidade"),
    ("dim_clientes", "tipo_residencia"),
    ("dim_planos", "nome_plano"),
    ("fato_contratos", "status"),
    ("fato_tickets", "status"),
    ("fato_contratos", "motivo_cancelamento"),
    ("fato_pagamentos", "ano_mes"),
    ("fato_uso_mensal", "ano_mes"),
    ("fato_tickets", "categoria"),
    ("fato_tickets", "sla_atingido"),
)

PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls per required column of every table; blank text is not null here."""
    frames = []
    for name, df in tables.items():
        cols = [c for c in df.columns if (name, c) not in NULLABLE]
        one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = one.selectExpr(
            f"stack({len(cols)}, " + ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols) + ") AS (coluna, nulos)"
        )
        frames.append(stacked.select(F.lit(name).alias("tabela"), "coluna", "nulos"))
    return _union(frames)


def primary_key_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for name, key in PRIMARY_KEYS.items():
        df = tables[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        one = per_key.agg(
            F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("nulas"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") >= 2)).alias("repetidas"),
            F.sum("n").alias("linhas"),
            F.count_if(F.col(key).isNotNull()).alias("distintas"),
        )
        frames.append(
            one.select(
                F.lit(name).alias("tabela"),
                F.lit(key).alias("chave"),
                F.coalesce(F.col("nulas"), F.lit(0)).cast("bigint").alias("chaves_nulas"),
                F.col("repetidas").cast("bigint").alias("chaves_repetidas"),
                F.coalesce(F.col("linhas") - F.col("distintas") - F.col("nulas"), F.lit(0)).cast("bigint").alias(
                    "linhas_excedentes"
                ),
            )
        )
    return _union(frames)


def foreign_key_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """References without a parent row. Both sides are counted per key in one aggregate, so no join has to sort them."""
    frames = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        refs = tables[child].where(F.col(ccol).isNotNull()).select(F.col(ccol).alias("k"), F.lit(1).alias("n"))
        keys = tables[parent].select(F.col(pcol).alias("k"), F.lit(0).alias("n"))
        per_key = refs.unionByName(keys).groupBy("k").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
        one = per_key.where("least = 1").agg(F.sum("n").alias("linhas"), F.count(F.lit(1)).alias("chaves"))
        frames.append(
            one.select(
                F.lit(f"{child}.{ccol} -> {parent}.{pcol}").alias("relacao"),
                F.coalesce(F.col("linhas"), F.lit(0)).cast("bigint").alias("linhas_orfas"),
                F.col("chaves").cast("bigint").alias("chaves_orfas"),
            )
        )
    return _union(frames)


def domain_counts(tables: Mapping[str, DataFrame], domains: Mapping[tuple[str, str], Sequence[str]] = DOMAINS) -> DataFrame:
    frames = []
    for (name, col), allowed in domains.items():
        c = F.col(col)
        bad = c.isNotNull() & ~c.isin(*allowed)
        one = tables[name].agg(
            F.count_if(bad).alias("violacoes"), F.count_distinct(F.when(bad, c)).alias("valores_distintos")
        )
        frames.append(
            one.select(
                F.lit(name).alias("tabela"),
                F.lit(col).alias("coluna"),
                F.col("violacoes").cast("bigint").alias("violacoes"),
                F.col("valores_distintos").cast("bigint").alias("valores_distintos"),
            )
        )
    return _union(frames)


def _fails_date(c: str) -> F.Column:
    text = strip_ws(c)
    return text.isNotNull() & (text != "") & parse_date_lenient(c).isNull()


def _fails_number(c: str) -> F.Column:
    text = strip_ws(c)
    return text.isNotNull() & (text != "") & ~text.rlike(PLAIN_NUMBER)


def type_bound_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    rules: dict[str, list[tuple[str, str, F.Column]]] = {}
    for name, col in VARCHAR_255:
        rules.setdefault(name, []).append((col, "comprimento", F.length(col) > 255))
    rules.setdefault("dim_clientes", []).append(("estado", "comprimento", F.length("estado") > 2))
    rules.setdefault("fato_contratos", []).append(("data_inicio", "tipo", _fails_date("data_inicio")))
    rules["fato_contratos"].append(("data_cancelamento", "tipo", _fails_date("data_cancelamento")))
    rules.setdefault("dim_planos", []).append(("preco_mensal", "tipo", _fails_number("preco_mensal")))
    gb = F.col("dados_consumidos_gb")
    rules.setdefault("fato_uso_mensal", []).append(
        ("dados_consumidos_gb", "precisao", gb.isNotNull() & ((F.abs(gb) >= 10**6) | (gb != F.round(gb, 2))))
    )
    frames = []
    for name, specs in rules.items():
        one = tables[name].agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(specs)])
        rows = ", ".join(f"'{col}', '{rule}', CAST(r{i} AS BIGINT)" for i, (col, rule, _) in enumerate(specs))
        stacked = one.selectExpr(f"stack({len(specs)}, {rows}) AS (coluna, regra, violacoes)")
        frames.append(stacked.select(F.lit(name).alias("tabela"), "coluna", "regra", "violacoes"))
    return _union(frames)


def exact_duplicate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and copies per table (nulls equal to nulls)."""
    frames = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        one = per_row.agg(F.sum("n").alias("linhas"), F.count(F.lit(1)).alias("linhas_distintas"))
        frames.append(
            one.select(
                F.lit(name).alias("tabela"),
                F.coalesce(F.col("linhas"), F.lit(0)).cast("bigint").alias("linhas"),
                F.col("linhas_distintas").cast("bigint").alias("linhas_distintas"),
                F.coalesce(F.col("linhas") - F.col("linhas_distintas"), F.lit(0)).cast("bigint").alias("copias"),
            )
        )
    return _union(frames)


def typed_star(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six tables with their declared types; failed conversions become null."""
    typed = dict(tables)
    plans = tables["dim_planos"]
    price = strip_ws("preco_mensal")
    typed["dim_planos"] = plans.withColumn(
        "preco_mensal", F.when(price.rlike(PLAIN_NUMBER), price).cast("double")
    )
    typed["fato_contratos"] = tables["fato_contratos"].withColumns(
        {"data_inicio": parse_date_lenient("data_inicio"), "data_cancelamento": parse_date_lenient("data_cancelamento")}
    )
    return typed


def type_failure_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and values failing their declared type, per table."""
    failures = {
        "dim_planos": [_fails_number("preco_mensal")],
        "fato_contratos": [_fails_date("data_inicio"), _fails_date("data_cancelamento")],
    }
    frames = []
    for name, df in tables.items():
        conds = failures.get(name, [])
        fails = reduce(lambda a, b: a + b, [F.count_if(c) for c in conds]) if conds else F.lit(0)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("linhas"), fails.alias("falhas")).select(
                F.lit(name).alias("tabela"),
                F.col("linhas").cast("bigint").alias("linhas"),
                F.col("falhas").cast("bigint").alias("falhas_de_tipo"),
            )
        )
    return _union(frames)
