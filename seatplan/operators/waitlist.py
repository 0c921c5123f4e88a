"""Waiting lists: each cell's applicants in priority order with the value of seating them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .classes import CELL
from .ordering import number_within


def priority_order() -> list:
    """Higher sign-up weight first (an unparseable time ranks last), then lower form id."""
    return [F.coalesce(F.col("rank_inscricao"), F.lit(0)).desc(), F.col("id").asc()]


def rank_waitlist(
    applicants: DataFrame, weights: DataFrame | None = None, pinned: list[DataFrame] | None = None
) -> DataFrame:
    """Applicants with a school, numbered ``posicao`` 1.. within their cell, with ``ganho``.

    ``ganho = peso_inscricao * peso_serie``; NULL when the grade has no
    candidate class (or when no ``weights`` are given).  Numbering is skew-safe (a school with a large share of
    the forms is split over many tasks).
    """
    with_school = applicants.where(F.col("escola_id").isNotNull())
    numbered = number_within(with_school, CELL, priority_order(), "posicao", pinned=pinned)
    if weights is None:
        return numbered
    return with_gain(numbered, weights)


def with_gain(numbered: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``peso_serie`` and ``ganho``, an applicant's value if seated."""
    # ``weights`` has one row per grade (a fixed, small list).
    return numbered.join(F.broadcast(weights.select("serie_id", "peso_serie")), "serie_id", "left").withColumn(
        "ganho", F.col("peso_inscricao") * F.col("peso_serie")
    )
