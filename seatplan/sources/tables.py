"""Input tables: explicit schemas and readers.

Every input is read with an explicit schema so that a missing column or a
column of the wrong type fails the job at read time instead of producing
silently wrong plans.  Parquet is the primary format.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONTACT_COLUMNS = (
    "email_aluno",
    "telefone_aluno",
    "nome_responsavel",
    "telefone_responsavel",
    "nome_escola_origem",
)


def _contacts() -> list[T.StructField]:
    return [T.StructField(c, T.StringType(), True) for c in CONTACT_COLUMNS]


SCHEMAS: dict[str, T.StructType] = {
    "aluno": T.StructType(
        [
            T.StructField("id", T.LongType(), True),
            T.StructField("nome", T.StringType(), True),
            T.StructField("cpf", T.StringType(), True),
            T.StructField("turma_id", T.LongType(), True),
            T.StructField("reprova", T.IntegerType(), True),
            T.StructField("continua", T.IntegerType(), True),
            *_contacts(),
        ]
    ),
    "formulario_inscricao": T.StructType(
        [
            T.StructField("id", T.LongType(), True),
            T.StructField("nome", T.StringType(), True),
            T.StructField("cpf", T.StringType(), True),
            T.StructField("escola_id", T.LongType(), True),
            T.StructField("serie_id", T.LongType(), True),
            T.StructField("ano_referencia", T.LongType(), True),
            T.StructField("data_inscricao", T.StringType(), True),
            *_contacts(),
        ]
    ),
    "turma": T.StructType(
        [
            T.StructField("turma_id", T.LongType(), True),
            T.StructField("escola_id", T.LongType(), True),
            T.StructField("serie_id", T.LongType(), True),
        ]
    ),
    "serie": T.StructType(
        [
            T.StructField("serie_id", T.LongType(), True),
            T.StructField("nome", T.StringType(), True),
            T.StructField("ativa", T.IntegerType(), True),
        ]
    ),
    "escola": T.StructType(
        [
            T.StructField("escola_id", T.LongType(), True),
            T.StructField("regiao_id", T.LongType(), True),
        ]
    ),
    "regiao": T.StructType(
        [
            T.StructField("regiao_id", T.LongType(), True),
            T.StructField("nome", T.StringType(), True),
        ]
    ),
    "parametro": T.StructType(
        [
            T.StructField("chave", T.StringType(), True),
            T.StructField("valor", T.StringType(), True),
        ]
    ),
}

INPUT_TABLES = tuple(SCHEMAS)


def _columns(text: str) -> T.StructType:
    return T.StructType([T.StructField(name, _KINDS[kind], True) for name, kind in (c.split() for c in text.split(", "))])


_KINDS = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "timestamp": T.TimestampNTZType()}

#: What earlier runs published, and what happened since.  A planning run doesn't need these tables.
HISTORY_SCHEMAS: dict[str, T.StructType] = {
    "execucao": _columns("execucao_id bigint, publicada_em timestamp, completa int"),
    "pub_turmas": _columns("turma_id bigint, escola_id bigint, serie_id bigint, nome string"),
    "pub_alunos": _columns("linha_id bigint, execucao_id bigint, aluno_id bigint, turma_id bigint"),
    "pub_formulario": _columns("linha_id bigint, execucao_id bigint, formulario_id bigint, turma_id bigint"),
    "desistencia": _columns("desistencia_id bigint, aluno_id bigint, saiu_em timestamp"),
    "historico_aluno": _columns(
        "historico_id bigint, aluno_id bigint, ano bigint, escola_id bigint, serie_id bigint, reprova int, continua int"
    ),
}


class SchemaMismatch(ValueError):
    """An input file lacks a column or stores it with another type."""


def _check_file_schema(found: T.StructType, wanted: T.StructType, name: str) -> None:
    types = {f.name: f.dataType for f in found.fields}
    for field in wanted.fields:
        if field.name not in types:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet`` with its explicit schema.

    With ``check`` the file footer schema is compared with the expected one
    first (a metadata-only read), so a missing column or a wrong type raises
    :class:`SchemaMismatch`.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = SCHEMAS.get(name) or HISTORY_SCHEMAS[name]
    if check:
        _check_file_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """The seven inputs of a planning run as lazy DataFrames."""

    aluno: DataFrame
    formulario_inscricao: DataFrame
    turma: DataFrame
    serie: DataFrame
    escola: DataFrame
    regiao: DataFrame
    parametro: DataFrame


def read_inputs(spark: SparkSession, data_dir: str, check: bool = True) -> Inputs:
    """Read all seven inputs of a run from ``data_dir``."""
    return Inputs(**{n: read_table(spark, data_dir, n, check) for n in INPUT_TABLES})
