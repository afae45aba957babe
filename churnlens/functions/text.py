"""Text cleaning expressions.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: the Unicode White_Space property (tabs, no-break
# and other Unicode spaces) plus the ASCII separators U+001C..U+001F, which
# Python's str.strip also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
# The same characters one by one.
_WS_CHARACTERS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_INNER_WS = rf"(?U){_WS}+"

# Accented letters of Portuguese text and their plain forms, in matching order.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
_PLAIN = "aaaaaeeeeiiiiooooouuuuc"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    return F.btrim(col_of(c), F.lit(_WS_CHARACTERS))


def squeeze_ws(c: Column | str) -> Column:
    """Strip the edges and reduce inner runs of white space to one space."""
    return F.regexp_replace(strip_ws(c), _INNER_WS, " ")


def strip_accents(c: Column | str) -> Column:
    """Replace accented lower-case letters by their plain forms."""
    return F.translate(col_of(c), _ACCENTED, _PLAIN)


def normalize_label(c: Column | str) -> Column:
    """Strip white space, lower-case and drop accents: 'Cobrança ' -> 'cobranca'."""
    return strip_accents(F.lower(strip_ws(c)))


def normalize_status(c: Column | str) -> Column:
    """Contract status as compared by the labelling rules: stripped, lower-cased."""
    return F.lower(strip_ws(c))


def blank_to_null(c: Column | str) -> Column:
    """Null for null, empty or white-space-only text, else the stripped text."""
    s = strip_ws(c)
    return F.when(s != "", s)


UNKNOWN_STATE = "Não informado"


def state_label(c: Column | str) -> Column:
    """State label of the flow reports.

    A null state is first replaced by 'Não informado', then the text is
    stripped and upper-cased, so null becomes 'NÃO INFORMADO' and blank text
    becomes ''.
    """
    return F.upper(strip_ws(F.coalesce(col_of(c), F.lit(UNKNOWN_STATE))))


def unmatched_state(c: Column | str) -> Column:
    """Label for contracts whose customer has no row: 'Não informado', as written."""
    return F.coalesce(col_of(c), F.lit(UNKNOWN_STATE))


# The 27 Brazilian federative units (26 states and the federal district).
BRAZILIAN_UF_CODES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)


def valid_uf(c: Column | str) -> Column:
    """Two-letter state code after stripping and upper-casing, null if not a real code."""
    s = F.upper(strip_ws(c))
    return F.when(s.isin(*BRAZILIAN_UF_CODES), s)


def gender_code(c: Column | str) -> Column:
    """'F', 'M' or 'O' from free-text gender; anything else is null."""
    s = F.lower(strip_ws(c))
    return (
        F.when(s.isin("f", "feminino"), F.lit("F"))
        .when(s.isin("m", "masculino"), F.lit("M"))
        .when(s.isin("o", "outro"), F.lit("O"))
    )
