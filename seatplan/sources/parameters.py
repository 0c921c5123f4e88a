"""Run settings: the key/value ``parametro`` table as one typed row.

The nine settings are integers stored as text.  A missing key, a key given
twice or a value that is not a base-10 integer fails the job: a run with a
guessed setting would publish a plan nobody asked for.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The nine run settings, in the order they are reported.
SETTING_KEYS = (
    "ano_planejamento",
    "otimiza_dentro_do_ano",
    "possibilita_abertura_novas_turmas",
    "qtd_max_alunos",
    "qtd_professores_acd",
    "qtd_professores_pedagogico",
    "custo_professor",
    "custo_aluno",
    "limite_custo",
)

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def load_parameters(parametro: DataFrame) -> DataFrame:
    """One row with one BIGINT column per setting.

    Values are trimmed of surrounding white space and read as base-10
    integers; unknown keys are ignored.  Validation runs inside Spark with
    ``raise_error`` so the check travels with the plan.
    """
    value = F.regexp_replace(F.col("valor"), r"^\s+|\s+$", "")
    rows = (
        parametro.filter(F.col("chave").isin(*SETTING_KEYS))
        .select(
            "chave",
            F.when(value.rlike(_INTEGER_TEXT), value.cast("decimal(38,0)")).alias("num"),
        )
        .select(
            "chave",
            F.when(
                F.col("num").between(-(2**63), 2**63 - 1), F.col("num").cast("bigint")
            ).alias("v"),
            F.coalesce(~F.col("num").between(-(2**63), 2**63 - 1), F.lit(True)).alias("bad"),
        )
    )
    wide = rows.groupBy().pivot("chave", list(SETTING_KEYS)).agg(
        F.count(F.lit(1)).alias("n"), F.max("v").alias("v"), F.max("bad").alias("bad")
    )
    out = []
    for key in SETTING_KEYS:
        n = F.coalesce(F.col(f"{key}_n"), F.lit(0))
        checked = (
            F.when(n == 0, F.raise_error(F.lit(f"setting {key} is missing")))
            .when(n > 1, F.raise_error(F.lit(f"setting {key} is given more than once")))
            .when(F.col(f"{key}_bad"), F.raise_error(F.lit(f"setting {key} is not an integer")))
            .otherwise(F.col(f"{key}_v"))
        )
        out.append(checked.cast("bigint").alias(key))
    return wide.select(*out)


@dataclass(frozen=True)
class RunSettings:
    """The nine integer settings of a planning run."""

    ano_planejamento: int
    otimiza_dentro_do_ano: int
    possibilita_abertura_novas_turmas: int
    qtd_max_alunos: int
    qtd_professores_acd: int
    qtd_professores_pedagogico: int
    custo_professor: int
    custo_aluno: int
    limite_custo: int

    @property
    def class_cost(self) -> int:
        """Teacher cost of one open class (all teachers of both kinds)."""
        return (self.qtd_professores_acd + self.qtd_professores_pedagogico) * self.custo_professor

    def with_overrides(self, **changes: int) -> "RunSettings":
        return replace(self, **changes)


def read_settings(parametro: DataFrame) -> RunSettings:
    """Read and validate the settings with the same rules as :func:`load_parameters`.

    The parameter table is a fixed list of settings, so its rows are brought
    to the driver in one small job and checked there.
    """
    found: dict[str, list[str]] = {}
    for row in parametro.where(F.col("chave").isin(*SETTING_KEYS)).select("chave", "valor").collect():
        found.setdefault(row["chave"], []).append(row["valor"])
    values = {}
    for key in SETTING_KEYS:
        given = found.get(key, [])
        if not given:
            raise ValueError(f"setting {key} is missing")
        if len(given) > 1:
            raise ValueError(f"setting {key} is given more than once")
        text = re.sub(r"^\s+|\s+$", "", given[0] or "")
        if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
            raise ValueError(f"setting {key} is not an integer")
        values[key] = int(text)
    return RunSettings(**values)
