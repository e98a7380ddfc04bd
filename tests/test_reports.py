"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import timedelta

import pytest

from gavelcast.plans.audience import suspected_crawlers, visitor_conversion
from gavelcast.plans.demand import auction_brand_effects, reserve_price_response
from gavelcast.plans.monitoring import feature_drift
from gavelcast.plans.quality import kpi_curve_quality, point_in_time_features
from tests.tables import LOADED_AT, auction, curve_row, event, lot, write_tables


def loaded_on_day(day: int) -> dict:
    return {"fecha_carga": LOADED_AT + timedelta(days=day)}


@pytest.fixture
def data(tmp_path):
    return lambda **tables: write_tables(
        tmp_path, auctions=[auction(1300), auction(1440)], **tables
    )


def test_conversion_counts_identified_visitors_with_any_event_as_leads(spark, data):
    downloader_events = [
        event(1, "A", " Descarga_CAV"),
        event(1, "A", "oferta"),
        event(1, "B", "descarga_insp"),
    ]
    other_events = [
        event(2, "A", "compartir"),
        event(3, "A", None),
        event(4, "A", "oferta"),
        event(5, "A", "visita", -45),
    ]
    data_dir = data(
        lot_activity=[
            *downloader_events,
            *other_events,
            event(None, "A", "oferta"),
            event(6, None, "oferta"),
        ]
    )
    assert visitor_conversion(spark, data_dir).collect() == [
        (1300, 6, 2, 2, 1 / 2, 1 / 4)
    ]
    assert visitor_conversion(spark, data_dir, days=(-30, 0)).collect() == [
        (1300, 5, 2, 2, 1 / 2, 1 / 3)
    ]


def test_flags_visitors_with_high_catalog_coverage_and_no_bids_as_crawlers(spark, data):
    visits = {1: "ABCC", 2: "ABCD", 3: "AAAB", None: "EF"}
    events = [
        event(visitor, plate, "visita", -40)
        for visitor, plates in visits.items()
        for plate in plates
    ]
    data_dir = data(
        lot_activity=[*events, event(2, "D", "oferta"), event(3, "C", "compartir")]
    )
    assert suspected_crawlers(
        spark, data_dir, min_vehicles=3, min_coverage=0.75
    ).collect() == [(1300, 1, 3, 3 / 4)]
    assert (
        suspected_crawlers(spark, data_dir, min_vehicles=3, days=(-30, 0)).collect()
        == []
    )


def test_bids_are_bucketed_by_reserve_to_price_ratio(spark, data):
    prices = [
        (30.0, 100.0, 6),
        (39.0, 100.0, None),
        (100.0, 100.0, 0),
        (250.0, 100.0, 1),
    ]
    prices += [(0.0, 9.0, 5), (9.0, None, 5)]
    lots = [
        lot(n, minimo=reserve, vpca=price, ofertas=bids)
        for n, (reserve, price, bids) in enumerate(prices)
    ]
    actual = sorted(reserve_price_response(spark, data(lots=lots)).collect())
    assert actual == [("OTRO", 30, 2, 3.0, 0.5), ("OTRO", 100, 2, 0.5, 0.5)]


def test_feature_drift_uses_deciles_of_earlier_auctions_as_baseline(spark, data):
    lots = [lot(n, kilometraje=n) for n in range(10)] + [
        lot(n, remid=1440, kilometraje=n) for n in range(10, 20)
    ]
    psi = {
        row.feature: row.psi for row in feature_drift(spark, data(lots=lots)).collect()
    }
    # Baseline bin proportions are all 1.5 / 15. Current ones are 10.5 / 15 (last bin) and 0.5 / 15 (other nine).
    assert psi.pop("kilometraje") == pytest.approx(
        0.6 * math.log(7) + 9 / 15 * math.log(3)
    )
    assert set(psi.values()) == {0}


def test_point_in_time_features_differ_from_latest_values_after_late_loads(spark, data):
    loads = [("P1", -2, 5, -2), ("P2", -4, 1, -4), ("P2", -2, 8, -1)]
    curve_rows = [
        curve_row(plate, day, total, **loaded_on_day(load_day))
        for plate, day, total, load_day in loads
    ]
    p3_key = {"remid": 1300, "patente": "P3"}
    forecasts = [
        {**p3_key, "proyeccion_bi": bids, **loaded_on_day(day)}
        for bids, day in [(2.0, -3), (4.0, 0)]
    ]
    data_dir = data(
        lots=[lot(1), lot(2), lot(3)], kpi_curve=curve_rows, bi_projections=forecasts
    )
    assert sorted(
        row[1:] for row in point_in_time_features(spark, data_dir).collect()
    ) == [
        ("P1", -2, 5, 5, None, 5, None, False),
        ("P2", -4, 1, 1, None, 8, None, True),
        ("P3", None, None, None, 2.0, None, 4.0, True),
    ]


def test_curve_quality_reports_gaps_duplicates_conflicts_decreases_and_late_loads(
    spark, data
):
    loads = [
        (-9, 4, -9),
        (-9, 4, -9),
        (-8, 5, -8),
        (-8, 7, -6),
        (-6, None, -6),
        (-5, 6, -5),
    ]
    curve_rows = [
        curve_row("P1", day, total, **loaded_on_day(load_day))
        for day, total, load_day in loads
    ]
    assert kpi_curve_quality(spark, data(kpi_curve=curve_rows)).collect() == [
        (1300, "P1", -9, -5, 1, 2, 1, 1, 1)
    ]


def test_single_pass_fits_auction_factors_before_brand_factors(spark, data):
    sales = [(1300, "A", 4), (1300, "B", 2), (1440, " A", None)]
    lots = [
        lot(n, remid=remid, nombremarca=brand, ofertas=bids)
        for n, (remid, brand, bids) in enumerate(sales)
    ]
    factors = {
        row.member: row.factor
        for row in auction_brand_effects(spark, data(lots=lots), passes=1).collect()
    }
    # The global mean is 2 bids per lot.
    assert factors == pytest.approx(
        {"1300": 7 / 5, "1440": 1 / 3, "A": 5 / (1 + 2 * (7 / 5 + 1 / 3)), "B": 3 / 3.8}
    )
