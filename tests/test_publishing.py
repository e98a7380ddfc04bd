"""Tests for formatting, exporting and publishing synthetic predictions."""

import csv
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from gavelcast.publishing.accuracy import prediction_errors
from gavelcast.session import create_local_df
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import VersionedTable
from tests.tables import auction, lot, write_tables

DATE = date(2025, 12, 11)
FOLDER = "Proyecciones/Subasta_2025-12-11/Proyecciones_-2"
NOTE = ' a, "b"\r\n\\c \N{AUTOMOBILE} '


@pytest.fixture
def scored(spark):
    rows = [
        (1, "A", 10, NOTE, " 2015.0 ", 2.675, 1),
        (1, None, 11, "", "S/I", 9.0, 1),
        (1, None, 11, None, "2016", math.nan, 2),
        (2, "A", 12, "Uno", None, 0.125, 1),
    ]
    schema = "remid int, patente string, loteid bigint, modelo string, anio string, ofertas_predichas_rf double"
    return create_local_df(spark, rows, f"{schema}, fecha_carga int").withColumn(
        "dia_remate", lit(-2)
    )


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def test_prediction_errors_evaluate_only_auctioned_lots(spark, tmp_path):
    pre_auction_ts = datetime(2024, 3, 5)
    lots = [
        lot(1, ofertas=4),
        lot(1, fecha_carga=pre_auction_ts),
        lot(2),
        lot(3, ofertas=9),
        lot(4, fecha_carga=pre_auction_ts),
    ]
    lots.append(lot(5, estadobiendescripcion="RETIRADO"))
    sources = Sources(
        spark, write_tables(tmp_path, auctions=[auction(1300)], lots=lots)
    )
    published_df = create_local_df(
        spark,
        [
            (1300, loteid, -2, prediction)
            for loteid, prediction in enumerate([5.0, 3.0, None, 1.0, 1.0], start=1)
        ],
        "remid bigint, loteid bigint, dia_remate bigint, ofertas_predichas_rf double",
    )
    errors_df = prediction_errors(published_df, sources.lots, sources.auctions)
    assert errors_df.collect() == [(1300, -2, 5, 2, 2.0, 5.0, 2.0, -0.25)]
