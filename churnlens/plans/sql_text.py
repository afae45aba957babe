"""SQL fragments for the DuckDB statements that restate each report by definition.

The reference statements are written the plain way (contracts crossed with
months, facts joined row by row), independently of the Spark plans, so the
tests compare two different derivations of the same numbers. The tables are
DuckDB views named after the raw tables.
"""

from __future__ import annotations

# White space of any kind, as an RE2 class: Unicode White_Space plus U+001C..U+001F.
WS_CLASS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

ISO_DATE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?$"
)


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def parse_date(x: str) -> str:
    day = f"regexp_extract({strip(x)}, '{ISO_DATE}', 1)"
    return f"CAST(try_strptime(NULLIF({day}, ''), '%Y-%m-%d') AS DATE)"


def rate(num: str, den: str, empty: str = "0.0") -> str:
    """num / den rounded half to even to 4 decimals; ``empty`` when den is 0."""
    return (
        f"(CASE WHEN ({den}) <> 0 THEN round_even(CAST({num} AS DOUBLE) / ({den}) * 10000, 0) / 10000 "
        f"ELSE {empty} END + 0.0)"
    )


def month(d: str) -> str:
    return f"strftime({d}, '%Y-%m')"


def billing_month(x: str) -> str:
    """yyyy-MM from yyyy-MM, yyyy/MM, MM/yyyy or yyyyMM, else null."""
    t = strip(x)
    y = (
        f"COALESCE(NULLIF(regexp_extract({t}, '^([0-9]{{4}})[-/]?([0-9]{{2}})$', 1), ''), "
        f"NULLIF(regexp_extract({t}, '^([0-9]{{2}})/([0-9]{{4}})$', 2), ''))"
    )
    m = (
        f"COALESCE(NULLIF(regexp_extract({t}, '^([0-9]{{4}})[-/]?([0-9]{{2}})$', 2), ''), "
        f"NULLIF(regexp_extract({t}, '^([0-9]{{2}})/([0-9]{{4}})$', 1), ''))"
    )
    return f"(CASE WHEN {m} BETWEEN '01' AND '12' AND {y} IS NOT NULL THEN {y} || '-' || {m} END)"


def accents(x: str) -> str:
    return f"translate({x}, 'áàâãäéèêëíìîïóòôõöúùûüç', 'aaaaaeeeeiiiiooooouuuuc')"


def label(x: str) -> str:
    return accents(f"lower({strip(x)})")


PARSED_CONTRACTS = f"""
parsed AS (
  SELECT contrato_id, customer_id, plano_id, fidelidade_meses, status, motivo_cancelamento,
         {parse_date('data_inicio')} AS s, {parse_date('data_cancelamento')} AS e
  FROM fato_contratos
)"""

CALENDAR = """
bounds AS (SELECT date_trunc('month', min(s)) AS lo, date_trunc('month', max(e)) AS hi FROM parsed),
cal AS (
  SELECT CAST(g.m AS DATE) AS m, CAST(last_day(g.m) AS DATE) AS l
  FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 MONTH) AS g(m)
  WHERE bounds.lo <= bounds.hi
)"""

FLOW_METRICS = f"""
CAST(base AS BIGINT) AS base_ativos_inicio, CAST(canc AS BIGINT) AS cancelamentos,
CAST(act AS BIGINT) AS novas_ativacoes, CAST(act - canc AS BIGINT) AS net_adds,
{rate('canc', 'base')} AS taxa_churn, {rate('act - canc', 'base')} AS taxa_crescimento_liquido"""

FLOW_COUNTS = """
count(*) FILTER (WHERE p.s IS NOT NULL AND p.s <= cal.m AND (p.e IS NULL OR p.e >= cal.m)) AS base,
count(*) FILTER (WHERE p.e BETWEEN cal.m AND cal.l) AS canc,
count(*) FILTER (WHERE p.s BETWEEN cal.m AND cal.l) AS act"""

_STATE_OR_UNKNOWN = "COALESCE(estado, 'Não informado')"
CUSTOMER_STATE = f"upper({strip(_STATE_OR_UNKNOWN)})"

LABELLED = f"""
observed AS (SELECT max(greatest(s, e)) AS as_of FROM parsed),
labelled AS (
  SELECT p.*,
    CASE WHEN p.e IS NOT NULL OR COALESCE(lower({strip('p.status')}) = 'cancelado', false) THEN 'cancelou'
         WHEN p.s IS NOT NULL THEN 'ativo' END AS status_churn
  FROM parsed p
),
dated AS (
  SELECT l.*, CASE WHEN status_churn = 'cancelou' THEN e WHEN status_churn = 'ativo' THEN observed.as_of END AS ref
  FROM labelled l, observed
)"""

# One row per contrato_id, kept by the current-state rule: a parsed cancellation
# first, then a 'cancelado' status, then the greatest raw row.
CURRENT_CONTRACTS = f"""
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY contrato_id
      ORDER BY CASE WHEN {parse_date('data_cancelamento')} IS NOT NULL THEN 2
                    WHEN lower({strip('status')}) = 'cancelado' THEN 1 ELSE 0 END DESC,
               contrato_id DESC NULLS LAST, customer_id DESC NULLS LAST, plano_id DESC NULLS LAST,
               data_inicio DESC NULLS LAST, data_cancelamento DESC NULLS LAST,
               fidelidade_meses DESC NULLS LAST, status DESC NULLS LAST,
               motivo_cancelamento DESC NULLS LAST) AS rn
  FROM fato_contratos
),
current_raw AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
parsed AS (
  SELECT contrato_id, customer_id, plano_id, fidelidade_meses, status, motivo_cancelamento,
         {parse_date('data_inicio')} AS s, {parse_date('data_cancelamento')} AS e
  FROM current_raw
)"""
