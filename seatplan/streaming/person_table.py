"""A persistent person table of applicants, merged incrementally.

One row per person (exact ``cpf``; all NULL ``cpf`` forms are one person)
carrying that person's form with the lowest id and the number of distinct
forms they sent.  A merge inserts new people and replaces a row when a form
with a lower id arrives; merging the same forms again changes nothing,
because the form count comes from a ledger of distinct (cpf, id) pairs.
Each merge writes a new complete version (see
:class:`~seatplan.streaming.tables.VersionedTable`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rosters import lowest_id_per_person
from .tables import VersionedTable

PERSON_COLUMNS = ["cpf", "id", "nome", "escola_id", "serie_id", "ano_referencia", "data_inscricao"]


class PersonTable:
    """The persisted person table under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.people = VersionedTable(spark, f"{path.rstrip('/')}/people")
        self.ids = VersionedTable(spark, f"{path.rstrip('/')}/ids")

    def merge(self, forms: DataFrame) -> int:
        """Merge sign-up forms; returns the new version number."""
        version = (self.people.latest() or 0) + 1
        incoming = lowest_id_per_person(forms.select(*PERSON_COLUMNS))
        old_people = self.people.read()
        people = incoming if old_people is None else lowest_id_per_person(old_people.unionByName(incoming))
        new_ids = forms.select("cpf", "id").distinct()
        old_ids = self.ids.read()
        ids = new_ids if old_ids is None else old_ids.unionByName(new_ids).distinct()
        self.ids.write(ids, version)
        self.people.write(people, version)
        return version

    def read(self) -> DataFrame | None:
        """The current person table with ``formularios``, or None before the first merge."""
        people, ids = self.people.read(), self.ids.read(self.people.latest())
        if people is None:
            return None
        counts = ids.groupBy("cpf").agg(F.count(F.lit(1)).alias("formularios"))
        return people.join(counts, people["cpf"].eqNullSafe(counts["cpf"]), "left").drop(counts["cpf"]).select(
            *PERSON_COLUMNS, F.coalesce(F.col("formularios"), F.lit(0)).cast("bigint").alias("formularios")
        )
