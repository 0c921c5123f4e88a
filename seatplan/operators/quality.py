"""Data-quality checks and explanations over the raw rosters.

All of them are aggregations and joins over whole tables; lookups of the
small dimensions (grades, regions) are broadcast, lookups of the tables that
grow with the data (schools, classes) are left to the planner and AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import cpf_digits, next_grade_applicant, next_grade_enrolled, with_signup_time
from ..sources.parameters import RunSettings
from .ordering import materialize, running_max_before
from .rosters import active_grades, lowest_id_per_person


def distinct_forms(formulario: DataFrame) -> DataFrame:
    """One row per form id (repeated identical rows of a doubled export count once)."""
    return formulario.dropDuplicates(["id"])


def _known(df: DataFrame, key: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``key`` is not NULL and present in ``dim``."""
    present = dim.select(F.col(dim_key).alias(key)).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(present, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _shared_cpf(df: DataFrame, distinct_ids: bool) -> DataFrame:
    """Add ``cpf_shared``: the non-NULL cpf occurs on another row (or another id)."""
    counter = F.countDistinct("id") if distinct_ids else F.count(F.lit(1))
    shared = df.where(F.col("cpf").isNotNull()).groupBy("cpf").agg(counter.alias("_n")).where(F.col("_n") > 1)
    return df.join(shared.select("cpf", F.lit(True).alias("cpf_shared")), "cpf", "left").withColumn(
        "cpf_shared", F.coalesce(F.col("cpf_shared"), F.lit(False))
    )


def raw_input_check(
    aluno: DataFrame,
    formulario: DataFrame,
    turma: DataFrame,
    escola: DataFrame,
    regiao: DataFrame,
    serie: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Rows failing each data check, per table; every check always has a row."""
    y = settings.ano_planejamento
    a = _known(_shared_cpf(aluno, distinct_ids=False), "turma_id", turma, "turma_id", "turma_ok")
    a_counts = a.agg(
        F.sum(F.col("cpf").isNull().cast("int")).alias("cpf_nulo"),
        F.sum(F.col("cpf_shared").cast("int")).alias("cpf_repetido"),
        F.sum((~F.col("turma_ok")).cast("int")).alias("turma_desconhecida"),
        F.sum((F.col("reprova").isNull() | F.col("continua").isNull()).cast("int")).alias("flag_nula"),
    )
    f = with_signup_time(_shared_cpf(formulario, distinct_ids=True), out="_t")
    f = _known(f, "escola_id", escola, "escola_id", "escola_ok")
    f = _known(f, "serie_id", F.broadcast(serie), "serie_id", "serie_ok")
    f_counts = f.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in formulario.columns]))).alias("linha_repetida"),
        F.sum(F.col("cpf").isNull().cast("int")).alias("cpf_nulo"),
        F.sum(F.col("cpf_shared").cast("int")).alias("cpf_repetido"),
        F.sum((~F.col("escola_ok")).cast("int")).alias("escola_desconhecida"),
        F.sum((~F.col("serie_ok")).cast("int")).alias("serie_desconhecida"),
        F.sum(
            F.coalesce(~F.col("ano_referencia").between(y - 5, y), F.lit(True)).cast("int")
        ).alias("ano_invalido"),
        F.sum(F.col("_t").isNull().cast("int")).alias("data_invalida"),
    )
    t = _known(_known(turma, "escola_id", escola, "escola_id", "escola_ok"), "serie_id", F.broadcast(serie), "serie_id", "serie_ok")
    t_counts = t.agg(
        F.sum((~F.col("escola_ok")).cast("int")).alias("escola_desconhecida"),
        F.sum((~F.col("serie_ok")).cast("int")).alias("serie_desconhecida"),
    )
    e = _known(escola, "regiao_id", F.broadcast(regiao), "regiao_id", "regiao_ok")
    e_counts = e.agg(F.sum((~F.col("regiao_ok")).cast("int")).alias("regiao_desconhecida"))

    def melt(counts: DataFrame, table: str) -> DataFrame:
        pairs = ", ".join(f"'{c}', `{c}`" for c in counts.columns)
        return counts.selectExpr(f"stack({len(counts.columns)}, {pairs}) as (verificacao, linhas)").select(
            F.lit(table).alias("tabela"), "verificacao", F.coalesce(F.col("linhas"), F.lit(0)).cast("bigint").alias("linhas")
        )

    return (
        melt(a_counts, "aluno")
        .unionByName(melt(f_counts, "formulario_inscricao"))
        .unionByName(melt(t_counts, "turma"))
        .unionByName(melt(e_counts, "escola"))
    )


def signup_quarantine(formulario: DataFrame, escola: DataFrame, serie: DataFrame, settings: RunSettings) -> DataFrame:
    """Every distinct form with ``motivo``: the first reason it cannot be placed or prioritised, else NULL."""
    forms = with_signup_time(distinct_forms(formulario), out="_t")
    forms = _known(forms, "escola_id", escola, "escola_id", "escola_ok")
    projected = next_grade_applicant(
        F.col("serie_id"), F.col("ano_referencia"), settings.ano_planejamento, settings.otimiza_dentro_do_ano
    )
    offered = F.broadcast(active_grades(serie).select(F.col("serie_id").alias("_proj"), F.lit(True).alias("serie_ok")))
    forms = forms.withColumn("_proj", projected).join(offered, "_proj", "left")
    motivo = (
        F.when(F.col("cpf").isNull(), "cpf_nulo")
        .when(~F.col("escola_ok"), "escola_desconhecida")
        .when(F.col("serie_ok").isNull(), "serie_fora_da_oferta")
        .when(F.col("_t").isNull(), "data_invalida")
    )
    return forms.withColumn("motivo", motivo).drop("_proj", "escola_ok", "serie_ok", "_t")


def cpf_layout_duplicates(aluno: DataFrame, formulario: DataFrame) -> DataFrame:
    """National numbers written in two or more layouts across both rosters."""
    a = aluno.where(F.col("cpf").isNotNull()).select(
        "cpf", F.lit(1).alias("la"), F.lit(None).cast("bigint").alias("fid")
    )
    f = distinct_forms(formulario.select("id", "cpf")).where(F.col("cpf").isNotNull()).select(
        "cpf", F.lit(0).alias("la"), F.col("id").alias("fid")
    )
    rows = a.unionByName(f).withColumn("digitos", cpf_digits("cpf")).where(F.col("digitos") != "")
    per_text = rows.groupBy("digitos", "cpf").agg(F.sum("la").alias("la"), F.count("fid").alias("lf"))
    return (
        per_text.groupBy("digitos")
        .agg(
            F.count(F.lit(1)).alias("variantes"),
            F.sum("la").cast("bigint").alias("linhas_aluno"),
            F.sum("lf").cast("bigint").alias("linhas_formulario"),
        )
        .where(F.col("variantes") >= 2)
    )


def duplicate_person_report(aluno: DataFrame, formulario: DataFrame) -> DataFrame:
    """People (exact cpf text, NULL one person) with two or more distinct ids in a roster."""

    def report(df: DataFrame, name: str) -> DataFrame:
        ids = df.select("cpf", "id").distinct()
        return (
            ids.groupBy("cpf")
            .agg(
                F.count(F.lit(1)).alias("linhas"),
                F.min("id").alias("kept_id"),
                F.sort_array(F.collect_list("id")).alias("ids"),
            )
            .where(F.col("linhas") >= 2)
            .select(F.lit(name).alias("roster"), "cpf", "linhas", "kept_id", "ids")
        )

    return report(aluno, "aluno").unionByName(report(formulario, "formulario_inscricao"))


def enrolled_fates(aluno: DataFrame, turma: DataFrame, serie: DataFrame, settings: RunSettings) -> DataFrame:
    """Every aluno row with its current grade, kept id, projected grade and what happens to it.

    ``destino``: 'saindo', 'duplicado', 'fora_da_oferta', 'promovido' or 'repetente'.
    """
    classes = turma.select("turma_id", "escola_id", F.col("serie_id").alias("serie_atual"))
    rows = aluno.join(classes, "turma_id", "left")
    continuing = aluno.where(F.col("continua") == 1)
    kept = continuing.groupBy("cpf").agg(F.min("id").alias("kept_id"))
    rows = rows.join(kept, rows["cpf"].eqNullSafe(kept["cpf"]), "left").drop(kept["cpf"])
    projected = next_grade_enrolled(F.col("serie_atual"), F.col("reprova"), settings.otimiza_dentro_do_ano)
    offered = F.broadcast(active_grades(serie).select(F.col("serie_id").alias("_proj"), F.lit(True).alias("ofertada")))
    rows = rows.withColumn("_proj", projected).join(offered, "_proj", "left")
    destino = (
        F.when(F.coalesce(F.col("continua"), F.lit(0)) != 1, "saindo")
        .when(F.col("id") != F.col("kept_id"), "duplicado")
        .when(F.col("ofertada").isNull(), "fora_da_oferta")
        .when(F.col("_proj") == F.col("serie_atual"), "repetente")
        .otherwise("promovido")
    )
    return rows.withColumn("destino", destino).withColumnRenamed("_proj", "serie_projetada").withColumn(
        "ofertada", F.coalesce(F.col("ofertada"), F.lit(False))
    )


def grade_flow(aluno: DataFrame, turma: DataFrame, serie: DataFrame, settings: RunSettings) -> DataFrame:
    """How this year's rows flow into next year, per school and current grade."""
    fates = enrolled_fates(aluno, turma, serie, settings)

    def n(kind: str):
        return F.sum((F.col("destino") == kind).cast("int")).cast("bigint").alias(
            {"saindo": "saindo", "duplicado": "duplicados", "promovido": "promovidos",
             "repetente": "repetentes", "fora_da_oferta": "fora_da_oferta"}[kind]
        )

    return fates.groupBy("escola_id", "serie_atual").agg(
        F.count(F.lit(1)).alias("total"),
        n("saindo"), n("duplicado"), n("promovido"), n("repetente"), n("fora_da_oferta"),
    )


def roster_exclusions(
    aluno: DataFrame, formulario: DataFrame, turma: DataFrame, serie: DataFrame, settings: RunSettings
) -> DataFrame:
    """Why each raw roster row is missing from next year's rosters."""
    fates = enrolled_fates(aluno, turma, serie, settings)
    a = fates.where(F.col("destino").isin("saindo", "duplicado", "fora_da_oferta")).select(
        F.lit("aluno").alias("roster"),
        "id",
        F.when(F.col("destino") == "fora_da_oferta", "serie_fora_da_oferta").otherwise(F.col("destino")).alias("motivo"),
        F.when(F.col("destino") == "duplicado", F.col("kept_id")).alias("kept_id"),
    )
    forms = distinct_forms(formulario)
    kept = forms.groupBy("cpf").agg(F.min("id").alias("kept_id"))
    forms = forms.join(kept, forms["cpf"].eqNullSafe(kept["cpf"]), "left").drop(kept["cpf"])
    projected = next_grade_applicant(
        F.col("serie_id"), F.col("ano_referencia"), settings.ano_planejamento, settings.otimiza_dentro_do_ano
    )
    offered = F.broadcast(active_grades(serie).select(F.col("serie_id").alias("_proj"), F.lit(True).alias("ok")))
    forms = forms.withColumn("_proj", projected).join(offered, "_proj", "left")
    f = forms.select(
        F.lit("formulario_inscricao").alias("roster"),
        "id",
        F.when(F.col("id") != F.col("kept_id"), "duplicado").when(F.col("ok").isNull(), "serie_fora_da_oferta").alias("motivo"),
        F.when(F.col("id") != F.col("kept_id"), F.col("kept_id")).alias("kept_id"),
    ).where(F.col("motivo").isNotNull())
    return a.unionByName(f)


def projected_grades(aluno: DataFrame, formulario: DataFrame, turma: DataFrame, serie: DataFrame, settings: RunSettings) -> DataFrame:
    """Every raw roster row's grade now, projected grade and whether that grade is offered."""
    offered = F.broadcast(active_grades(serie).select(F.col("serie_id").alias("serie_projetada"), F.lit(True).alias("ok")))
    classes = turma.select("turma_id", F.col("serie_id").alias("serie_atual"))
    a = aluno.join(classes, "turma_id", "left").select(
        F.lit("aluno").alias("roster"),
        "id",
        "serie_atual",
        next_grade_enrolled(F.col("serie_atual"), F.col("reprova"), settings.otimiza_dentro_do_ano).alias("serie_projetada"),
    )
    f = distinct_forms(formulario).select(
        F.lit("formulario_inscricao").alias("roster"),
        "id",
        F.col("serie_id").alias("serie_atual"),
        next_grade_applicant(
            F.col("serie_id"), F.col("ano_referencia"), settings.ano_planejamento, settings.otimiza_dentro_do_ano
        ).alias("serie_projetada"),
    )
    return (
        a.unionByName(f)
        .join(offered, "serie_projetada", "left")
        .select("roster", "id", "serie_atual", "serie_projetada", F.coalesce(F.col("ok"), F.lit(False)).alias("ofertada"))
    )


def applicant_overlap(enrolled: DataFrame, applicants: DataFrame) -> DataFrame:
    """People (exact cpf) on both next year's rosters."""
    e = enrolled.where(F.col("cpf").isNotNull()).select(
        "cpf", F.col("id").alias("id_matriculado"), F.col("escola_id").alias("escola_matriculado"),
        F.col("serie_id").alias("serie_matriculado"),
    )
    a = applicants.where(F.col("cpf").isNotNull()).select(
        "cpf", F.col("id").alias("id_formulario"), F.col("escola_id").alias("escola_formulario"),
        F.col("serie_id").alias("serie_formulario"),
    )
    return e.join(a, "cpf", "inner")


def late_forms(formulario: DataFrame, threshold_seconds: int = 30 * 86400) -> DataFrame:
    """Forms signed up well before forms with smaller ids (typed in late).

    ``prior`` = latest sign-up time among forms with a smaller id.
    """
    forms = with_signup_time(distinct_forms(formulario.select("id", "data_inscricao")), out="t").select("id", "t")
    pinned: list[DataFrame] = []
    prior = running_max_before(forms.where(F.col("t").isNotNull()), "id", "t", "prior", pinned=pinned)
    gap = F.expr("timestampdiff(SECOND, t, prior)")
    late = materialize(prior.where(gap > threshold_seconds).select(
        "id",
        F.col("t").alias("data_inscricao"),
        "prior",
        F.floor(gap / F.lit(86400)).cast("bigint").alias("dias_atraso"),
    ))
    for frame in pinned:
        frame.unpersist()
    return late


def distinct_people_estimate(aluno: DataFrame, formulario: DataFrame, turma: DataFrame, escola: DataFrame, regiao: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate (HyperLogLog++) of distinct national numbers per region, across both raw rosters."""
    a = aluno.join(turma.select("turma_id", "escola_id"), "turma_id", "left").select("escola_id", "cpf")
    f = formulario.select("escola_id", "cpf")
    regions = escola.join(F.broadcast(regiao.select("regiao_id", F.col("nome").alias("regiao"))), "regiao_id", "inner").select(
        "escola_id", "regiao"
    )
    return (
        a.unionByName(f)
        .join(regions, "escola_id", "left")
        .groupBy("regiao")
        .agg(F.count(F.lit(1)).alias("linhas"), F.approx_count_distinct("cpf", rsd).cast("bigint").alias("pessoas"))
    )


def applicant_people(formulario: DataFrame) -> DataFrame:
    """One row per person (exact cpf; NULL one person): their first form and how many forms they sent."""
    first = lowest_id_per_person(
        formulario.select("cpf", "id", "nome", "escola_id", "serie_id", "ano_referencia", "data_inscricao")
    )
    counts = formulario.select("cpf", "id").distinct().groupBy("cpf").agg(F.count(F.lit(1)).alias("formularios"))
    return first.join(counts, first["cpf"].eqNullSafe(counts["cpf"]), "inner").drop(counts["cpf"]).select(
        "cpf", "id", "nome", "escola_id", "serie_id", "ano_referencia", "data_inscricao", "formularios"
    )
