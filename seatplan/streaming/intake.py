"""Structured Streaming intake of sign-up forms.

Forms arrive as Parquet files in a landing folder, in any order and in any
split into files.  Each micro-batch (``foreachBatch``) merges the new forms
into state tables and writes a new version of every result (see
:class:`~seatplan.streaming.tables.VersionedTable`):

* ``people``    - per person (exact ``cpf``, NULL one person) the form with
  the lowest id seen so far; a later form with a lower id replaces it and an
  identical repeated row changes nothing;
* ``roster``    - next year's applicant roster derived from ``people``
  (projected grade, offered grades only, parsed sign-up time);
* ``demand``    - waiting applicants per school and grade;
* ``waitlist``  - each cell's ranked waiting list (weights depend on every
  form seen, so earlier rows may move as later forms arrive);
* ``daily``     - forms and people per sign-up day from a ledger of distinct
  (form, day, cpf), so late forms revise earlier days;
* ``quarantine``- forms that cannot be placed or prioritised, with a reason,
  and ``clean`` - the other forms, once each.

The query's checkpoint records which files were processed; a restart
replays at most the unfinished batch, whose versions are rewritten in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import with_signup_time
from ..operators import quality, rosters, waitlist
from ..operators.classes import CELL
from ..operators.ordering import keep
from ..sources.parameters import RunSettings
from ..sources.tables import SCHEMAS
from .tables import VersionedTable

ROSTER_COLUMNS = [c for c in rosters.APPLICANT_COLUMNS if c != "peso_inscricao"]
RESULTS = ("people", "roster", "demand", "waitlist", "daily", "ledger", "quarantine", "clean")


class SignupIntake:
    """State and results of the sign-up stream under ``out_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        serie: DataFrame,
        escola: DataFrame,
        settings: RunSettings,
        outputs: tuple[str, ...] = ("roster", "demand", "waitlist", "daily"),
    ):
        """``outputs`` picks the results kept current each batch; the person state and
        the quarantine are always kept."""
        self.spark = spark
        self.outputs = set(outputs)
        self.out_dir = out_dir.rstrip("/")
        self.serie = serie
        self.escola = escola
        self.settings = settings
        self.tables = {name: VersionedTable(spark, f"{self.out_dir}/{name}") for name in RESULTS}

    def table(self, name: str) -> DataFrame | None:
        return self.tables[name].read()

    def quarantined(self) -> DataFrame:
        """Quarantined forms of all batches, once each."""
        return self.spark.read.parquet(f"{self.out_dir}/quarantine_batches").drop("batch").dropDuplicates(["id"])

    def clean(self) -> DataFrame:
        """Usable forms of all batches, once each."""
        return self.spark.read.parquet(f"{self.out_dir}/clean_batches").drop("batch").dropDuplicates(["id"])

    # -- one micro-batch ---------------------------------------------------------
    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        forms = batch.select(*SCHEMAS["formulario_inscricao"].fieldNames())
        # quarantine and clean forms of this batch (rewritten in place on replay)
        flagged = quality.signup_quarantine(forms, self.escola, self.serie, self.settings)
        flagged.where(F.col("motivo").isNotNull()).select(
            "id", "motivo", "serie_id", "ano_referencia", "data_inscricao"
        ).write.mode("overwrite").parquet(f"{self.out_dir}/quarantine_batches/batch={batch_id}")
        flagged.where(F.col("motivo").isNull()).drop("motivo").write.mode("overwrite").parquet(
            f"{self.out_dir}/clean_batches/batch={batch_id}"
        )

        previous = self.tables["people"].read_before(batch_id)
        incoming = rosters.lowest_id_per_person(forms)
        merged = incoming if previous is None else rosters.lowest_id_per_person(previous.unionByName(incoming))
        self.tables["people"].write(merged, batch_id)
        people = self.tables["people"].read(batch_id)

        roster_base = self._roster(people)
        if "roster" in self.outputs:
            self.tables["roster"].write(roster_base.select(*ROSTER_COLUMNS), batch_id)
        if "demand" in self.outputs:
            demand = (
                roster_base.where(F.col("escola_id").isNotNull())
                .groupBy(*CELL)
                .agg(F.count(F.lit(1)).alias("applicants"))
            )
            self.tables["demand"].write(demand, batch_id)
        if "waitlist" in self.outputs:
            # read by the count, the ranking of sign-up times and the numbering, none of which needs names or contacts
            line = keep(roster_base.select("id", *CELL, "data_inscricao"))
            pinned = [line]
            ranked = waitlist.rank_waitlist(rosters.add_signup_priority(line, line.count()), pinned=pinned)
            self.tables["waitlist"].write(
                ranked.select("escola_id", "serie_id", "id", "peso_inscricao", "posicao"), batch_id
            )
            for frame in pinned:
                frame.unpersist()
        if "daily" in self.outputs:
            self._daily(forms, batch_id)

    def _daily(self, forms: DataFrame, batch_id: int) -> None:
        # sign-up days: a ledger of distinct (form, day, cpf) keeps late forms and replays exact
        days = (
            with_signup_time(forms.select("id", "cpf", "data_inscricao"), out="t")
            .where(F.col("t").isNotNull())
            .select("id", "cpf", F.to_date("t").alias("dia"))
        )
        ledger_prev = self.tables["ledger"].read_before(batch_id)
        ledger = days if ledger_prev is None else ledger_prev.unionByName(days)
        ledger = ledger.dropDuplicates(["id", "dia", "cpf"])
        self.tables["ledger"].write(ledger, batch_id)
        ledger = self.tables["ledger"].read(batch_id)
        daily = ledger.groupBy("dia").agg(
            F.countDistinct("id").alias("formularios"), F.countDistinct("cpf").alias("pessoas")
        )
        self.tables["daily"].write(daily, batch_id)

    def _roster(self, people: DataFrame) -> DataFrame:
        projected = people.withColumn(
            "serie_id",
            F.col("serie_id")
            + (F.lit(self.settings.ano_planejamento) - F.col("ano_referencia")) * F.lit(1 - self.settings.otimiza_dentro_do_ano),
        )
        offered = with_signup_time(
            projected.join(F.broadcast(rosters.active_grades(self.serie)), "serie_id", "left_semi")
        )
        return offered.select(
            F.concat(F.lit("formulario_"), F.col("id").cast("string")).alias("cod"),
            "id",
            "nome",
            "cpf",
            "escola_id",
            "serie_id",
            F.col("data_inscricao_ts").alias("data_inscricao"),
            F.lit(None).cast("int").alias("status_id"),
            "email_aluno",
            "telefone_aluno",
            "nome_responsavel",
            "telefone_responsavel",
            "nome_escola_origem",
        )

    # -- running the stream ----------------------------------------------------------
    def run(self, landing: str, glob: str | None = None, files_per_batch: int | None = None) -> None:
        """Process every file currently in ``landing`` (``availableNow``), resuming from the checkpoint."""
        reader = self.spark.readStream.schema(SCHEMAS["formulario_inscricao"])
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(landing)
        query = (
            stream.writeStream.foreachBatch(self.merge_batch)
            .option("checkpointLocation", f"{self.out_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def stream_table(spark: SparkSession, data_dir: str, table_file: str = "formulario_inscricao.parquet") -> tuple[str, str]:
    """Landing folder and file filter for streaming one table file of ``data_dir``."""
    path = os.path.join(data_dir, table_file)
    if os.path.isdir(path):
        return path, None
    return data_dir, table_file
