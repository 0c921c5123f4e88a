"""The sign-up stream: any split into files and any order gives the batch results; restarts do not double count.

The forms are taken from the odd tables and split into several files; the
split and the order are made up for the test.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cases import golden
from compare import assert_same
from seatplan.operators import waitlist
from seatplan.plans.context import PlanningRun
from seatplan.plans.sql_statements import statements
from seatplan.sources.tables import read_table
from seatplan.streaming.intake import SignupIntake
from seatplan.streaming.person_table import PersonTable


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def _drop_files(forms, folder, parts, which):
    """Append the forms of the chosen parts as new files (later ids first, so late forms come after newer ones)."""
    for p in which:
        forms.where((F.col("id") % parts) == p).coalesce(1).write.mode("append").parquet(folder)


def test_stream_matches_batch_and_survives_restart(spark, odd_dir):
    run = PlanningRun(spark, odd_dir)
    forms = read_table(spark, odd_dir, "formulario_inscricao")
    landing = tempfile.mkdtemp(prefix="landing-")
    _drop_files(forms, landing, 3, [2, 1])
    out = tempfile.mkdtemp(prefix="stream-")

    def intake():
        return SignupIntake(spark, out, run.inputs.serie, run.inputs.escola, run.settings)

    intake().run(landing, files_per_batch=1)
    # the query stops; more forms land; a new process resumes from the checkpoint
    _drop_files(forms, landing, 3, [0])
    resumed = intake()
    resumed.run(landing, files_per_batch=1)
    sql = statements()
    assert_same(resumed.table("roster"), odd_dir, sql["signup_stream_intake"])
    assert_same(resumed.table("demand"), odd_dir, sql["signup_stream_demand"])
    assert_same(resumed.table("waitlist"), odd_dir, sql["signup_stream_waitlist"])
    assert_same(resumed.table("daily"), odd_dir, sql["signup_daily_volume"])
    versions = resumed.tables["people"].versions()
    assert len(versions) == 3
    # nothing new has landed: a rerun changes nothing
    intake().run(landing)
    assert resumed.tables["people"].versions() == versions
    assert resumed.quarantined().count() + resumed.clean().count() == forms.select("id").distinct().count()


def test_stream_replayed_batch_is_idempotent(spark, odd_dir):
    run = PlanningRun(spark, odd_dir)
    forms = read_table(spark, odd_dir, "formulario_inscricao")
    out = tempfile.mkdtemp(prefix="stream-")
    intake = SignupIntake(spark, out, run.inputs.serie, run.inputs.escola, run.settings)
    half = forms.where(F.col("id") % 2 == 0)
    rest = forms.where(F.col("id") % 2 == 1)
    intake.merge_batch(half, 0)
    intake.merge_batch(rest, 1)
    intake.merge_batch(rest, 1)  # the same batch replayed after a stop
    assert_same(intake.table("roster"), odd_dir, statements()["signup_stream_intake"])
    assert_same(intake.table("daily"), odd_dir, statements()["signup_daily_volume"])


def test_person_table_merge_is_idempotent(spark, odd_dir):
    forms = read_table(spark, odd_dir, "formulario_inscricao")
    table = PersonTable(spark, tempfile.mkdtemp(prefix="people-"))
    table.merge(forms.where(F.col("id") % 3 == 0))
    table.merge(forms)
    table.merge(forms.where(F.col("id") % 2 == 0))
    assert_same(table.read(), odd_dir, statements()["applicant_person_merge"])


def test_stream_ranks_without_names_and_contacts(spark, tables_writer, tmp_path, monkeypatch):
    folder = tables_writer(golden(budget=1000))
    run = PlanningRun(spark, folder)
    seen = []
    rank = waitlist.rank_waitlist
    monkeypatch.setattr(waitlist, "rank_waitlist", lambda line, **given: seen.extend(line.columns) or rank(line, **given))
    intake = SignupIntake(spark, str(tmp_path), run.inputs.serie, run.inputs.escola, run.settings, outputs=("waitlist",))
    intake.merge_batch(read_table(spark, folder, "formulario_inscricao"), 0)
    assert "id" in seen and not {"nome", "cpf", "email_aluno"} & set(seen)
    assert intake.table("waitlist").count() > 0
