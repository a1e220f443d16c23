"""Tests for the models: holdout accuracy, data leakage and edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.compare import assert_same_rows, sql_rows
from tests.plans import assert_plan_scales
from tests.rows import NOON, ZONES, frame, trip
from tripstrata.functions.clock import timestamp_ntz_literal
from tripstrata.models import queries
from tripstrata.models.demand import cluster_hourly_profiles, forecast_week
from tripstrata.models.duration import predict_durations
from tripstrata.models.rate_codes import infer_rate_codes
from tripstrata.models.tariff import fit_tariffs
from tripstrata.models.tips import score_generous_tips
from tripstrata.models.unusual import score_trips
from tripstrata.plans.silver import build_silver_view, to_silver
from tripstrata.schema import DROPOFF_TIME, PICKUP_TIME, ZONE_SCHEMA
from tripstrata.sources.tables import read_table

DURATION_TRIPS_SQL = "FROM silver WHERE duration BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100"
TIP_TRIPS_SQL = """FROM silver WHERE payment_type = 1 AND isfinite(fare_amount) AND fare_amount > 0
            AND isfinite(tip_amount) AND tip_amount >= 0"""
HOLDOUT_PREDICATE = "pickup >= '2024-03-01'"


def override_trips_since(trips, cutoff: datetime, **overrides):
    """Override columns with SQL expressions for trips picked up at or after `cutoff`."""
    since_cutoff = col(PICKUP_TIME) >= timestamp_ntz_literal(cutoff)
    return trips.withColumns(
        {
            name: when(since_cutoff, expr(sql)).otherwise(col(name))
            for name, sql in overrides.items()
        }
    )


def test_tariffs_match_numpy_least_squares(spark, data_dir):
    statement = """
        SELECT pickup_month, vendorid, list([1, trip_distance, duration / 60, fare_amount]) FROM silver
        WHERE ratecodeid = 1 AND fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100
          AND duration > 0 AND duration <= 21600
        GROUP BY ALL HAVING count(*) >= 30"""
    expected = []
    for month, vendor, rows in sql_rows(statement, data_dir):
        features = np.array(rows)[:, :3]
        fares = np.array(rows)[:, 3]
        coefficients = np.linalg.lstsq(features, fares)[0]
        rmse = math.sqrt(np.mean((features @ coefficients - fares) ** 2))
        expected.append((month, vendor, len(rows), *coefficients.tolist(), rmse))
    assert expected
    assert_same_rows(queries.fit_fare_tariff(spark, data_dir), expected)


def test_tariff_is_null_for_constant_or_collinear_features(spark):
    generators = {
        1: lambda n: (1.1, 60 * n),
        2: lambda n: (0.3 * n, 7 * n + 60),
        3: lambda n: (0.1 * n, 60 + n * n),
    }
    rows = [
        trip(
            seconds=seconds,
            vendorid=vendor,
            trip_distance=miles,
            fare_amount=3 + 2 * miles + seconds / 120,
        )
        for vendor, generate_features in generators.items()
        for miles, seconds in map(generate_features, range(1, 38))
    ]
    fitted = {
        row.vendorid: row[3:]
        for row in fit_tariffs(frame(spark, rows).repartition(5)).collect()
    }
    assert fitted == {
        1: (None,) * 4,
        2: (None,) * 4,
        3: pytest.approx((3, 2, 0.5, 0), abs=1e-6),
    }


def test_duration_mae_is_at_most_half_of_median_baseline(spark, city):
    [(median,)] = sql_rows(
        f"SELECT median(duration) {DURATION_TRIPS_SQL} AND NOT {HOLDOUT_PREDICATE}",
        city,
    )
    scored = queries.predict_trip_duration(spark, city).toPandas()
    mae = (scored.predicted_seconds - scored.actual_seconds).abs().mean()
    assert mae <= 0.5 * (scored.actual_seconds - median).abs().mean()


def test_duration_model_scores_all_holdout_trips_without_leakage(spark, awkward):
    silver = build_silver_view(spark, awkward)
    scored = predict_durations(silver, queries.TRAIN_BEFORE)
    columns = "pickup, pulocationid, dolocationid, trip_distance, duration"
    assert_same_rows(
        scored.drop("predicted_seconds"),
        sql_rows(
            f"SELECT {columns} {DURATION_TRIPS_SQL} AND {HOLDOUT_PREDICATE}", awkward
        ),
    )
    assert all(0 < row.predicted_seconds < math.inf for row in scored.collect())
    assert_plan_scales(scored)

    delayed_dropoff = f"{DROPOFF_TIME} + INTERVAL 1 HOUR * int({DROPOFF_TIME} - {PICKUP_TIME} = INTERVAL 10 MINUTE)"
    perturbed = override_trips_since(
        silver, queries.TRAIN_BEFORE, fare_amount="0", **{DROPOFF_TIME: delayed_dropoff}
    )
    rescored = predict_durations(perturbed, queries.TRAIN_BEFORE)
    assert_same_rows(rescored.drop("actual_seconds"), scored.drop("actual_seconds"))


def test_tip_model_meets_auc_and_calibration_thresholds(spark, city):
    scored = queries.predict_generous_tip(spark, city).toPandas()
    positives = scored.generous.sum()
    negatives = (~scored.generous).sum()
    auc = (
        scored.probability.rank()[scored.generous].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.75
    assert abs(scored.probability.mean() - scored.generous.mean()) <= 0.04


def test_tip_model_scores_all_holdout_card_trips_without_leakage(spark, awkward):
    silver = build_silver_view(spark, awkward)
    scored = score_generous_tips(silver, queries.TRAIN_BEFORE)
    columns = "vendorid, pickup, pulocationid, dolocationid, fare_amount, 4 * tip_amount >= fare_amount"
    assert_same_rows(
        scored.drop("probability"),
        sql_rows(f"SELECT {columns} {TIP_TRIPS_SQL} AND {HOLDOUT_PREDICATE}", awkward),
    )
    assert all(0 <= row.probability <= 1 for row in scored.collect())
    assert_plan_scales(scored)

    perturbed = override_trips_since(
        silver, queries.TRAIN_BEFORE, tip_amount="tip_amount * 9", total_amount="0"
    )
    assert_same_rows(
        score_generous_tips(perturbed, queries.TRAIN_BEFORE).drop("generous"),
        scored.drop("generous"),
    )


def test_rate_code_model_outperforms_majority_class_baseline(spark, city):
    holdout = queries.infer_rate_code(spark, city).where("row_role = 'test'").toPandas()
    assert (holdout.predicted_code != holdout.ratecodeid).sum() <= 0.2 * (
        holdout.ratecodeid != 1
    ).sum()


def test_rate_code_model_assigns_known_codes_to_all_non_training_trips_without_leakage(
    spark, awkward
):
    silver = build_silver_view(spark, awkward)
    scored = infer_rate_codes(silver, queries.TRAIN_BEFORE)
    statement = f"""SELECT pickup, pulocationid, dolocationid, trip_distance, fare_amount, ratecodeid,
                           if(ratecodeid BETWEEN 1 AND 6, 'test', 'fill')
                    FROM silver WHERE (ratecodeid BETWEEN 1 AND 6 AND NOT {HOLDOUT_PREDICATE}) IS NOT TRUE"""
    assert_same_rows(scored.drop("predicted_code"), sql_rows(statement, awkward))
    assert {row.predicted_code for row in scored.collect()} <= {1, 2, 6}
    assert_plan_scales(scored)

    rescored = infer_rate_codes(
        override_trips_since(silver, queries.TRAIN_BEFORE, ratecodeid="4"),
        queries.TRAIN_BEFORE,
    )
    assert_same_rows(
        rescored.drop("ratecodeid", "row_role"), scored.drop("ratecodeid", "row_role")
    )


@pytest.mark.parametrize(
    "model", [predict_durations, score_generous_tips, infer_rate_codes]
)
@pytest.mark.parametrize("training_trips", [0, 1])
def test_models_handle_empty_or_single_row_training_set(spark, model, training_trips):
    trips = frame(
        spark, [trip()] * training_trips + [trip(datetime(2024, 3, 2), pulocationid=3)]
    )
    [row] = model(
        to_silver(trips, frame(spark, ZONES, ZONE_SCHEMA)), queries.TRAIN_BEFORE
    ).collect()
    assert 0 <= row[-1] < math.inf


def test_forecast_outperforms_previous_week_baseline(spark, city):
    forecast = queries.forecast_zone_demand(spark, city).toPandas()
    total_abs_error = (forecast.forecast_trips - forecast.actual_trips).abs().sum()
    assert (
        total_abs_error
        < 0.9 * (forecast.last_week_trips - forecast.actual_trips).abs().sum()
    )


def test_forecast_covers_every_zone_and_day_without_leakage(spark, data_dir):
    silver = build_silver_view(spark, data_dir)
    zones = read_table(spark, data_dir, "zones")
    pickups = Counter(
        sql_rows(
            "SELECT pulocationid, pickup_date FROM silver WHERE pickup IS NOT NULL",
            data_dir,
        )
    )
    days = [date(2024, 3, 25) + timedelta(offset) for offset in range(7)]
    forecast = forecast_week(silver, zones, days[0])

    zone_ids = [row.locationid for row in zones.collect()]
    expected = [
        (zone, day, pickups[zone, day], pickups[zone, day - timedelta(7)])
        for zone in zone_ids
        for day in days
    ]
    assert_same_rows(forecast.drop("forecast_trips"), expected)
    active_zones = {zone for zone, day in pickups if day < days[0]}
    assert all(
        0 <= row.forecast_trips <= (1e9 if row.locationid in active_zones else 0)
        for row in forecast.collect()
    )
    perturbed = override_trips_since(silver, datetime(2024, 3, 25), pulocationid="1")
    assert_same_rows(
        forecast_week(perturbed, zones, days[0]).drop("actual_trips"),
        forecast.drop("actual_trips"),
    )


def test_forecast_uses_full_pickup_history(spark, zones):
    old_trips = [
        trip(datetime(2023, 9, 24, 12)),
        trip(datetime(2019, 3, 3), pulocationid=2),
    ] * 50
    forecast = forecast_week(
        to_silver(frame(spark, old_trips), zones), zones, date(2024, 3, 25)
    )
    sunday = date(2024, 3, 31)
    assert_same_rows(
        forecast.where("forecast_trips > 0").select("locationid", "pickup_date"),
        [(1, sunday), (2, sunday)],
    )


def test_every_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for zone, hour in sql_rows(
        "SELECT pulocationid, hour(pickup) FROM silver WHERE pickup IS NOT NULL",
        data_dir,
    ):
        hourly_counts[zone][hour] += 1
    profiles = {
        zone: counts / counts.sum()
        for zone, counts in hourly_counts.items()
        if counts.sum() >= 20
    }
    rows = queries.cluster_zone_profiles(spark, data_dir).collect()
    clusters = {
        row.cluster_id: [r.pulocationid for r in rows if r.cluster_id == row.cluster_id]
        for row in rows
    }
    centroids = {
        label: np.mean([profiles[zone] for zone in members], axis=0)
        for label, members in clusters.items()
    }

    assert len(rows) == len(profiles) and len(clusters) == 4
    assert all(label == min(members) for label, members in clusters.items())
    for zone, trip_count, peak_hour, cluster_id, distance in rows:
        distances = {
            label: np.linalg.norm(profiles[zone] - centroid)
            for label, centroid in centroids.items()
        }
        assert (trip_count, peak_hour) == (
            hourly_counts[zone].sum(),
            hourly_counts[zone].argmax(),
        )
        assert (
            distance
            == pytest.approx(distances[cluster_id])
            == pytest.approx(min(distances.values()))
        )
    assert_same_rows(
        cluster_hourly_profiles(build_silver_view(spark, data_dir).repartition(3)), rows
    )


@pytest.mark.parametrize(
    "hours, clusters", [((5, 5, 5), [1, 1, 1]), ((5, 9, 5), [1, 2, 1])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, clusters):
    trips = [
        trip(NOON.replace(hour=hour), pulocationid=zone)
        for zone, hour in enumerate(hours, 1)
    ] * 20
    assert [
        row.cluster_id
        for row in sorted(cluster_hourly_profiles(frame(spark, trips)).collect())
    ] == clusters


def test_injected_anomalies_are_flagged_with_correct_reason(spark, city):
    silver = build_silver_view(spark, city)
    normal_trips = silver.where(
        "delivery_id = 1 AND ratecodeid = 1 AND payment_type = 1 AND trip_distance BETWEEN 1 AND 20"
    )
    # Inject synthetic anomalies into copies of real trips. The vendor ID identifies the anomaly type.
    anomalies = {
        "fare": {
            "fare_amount": "fare_amount * 12",
            "total_amount": "total_amount + fare_amount * 11",
        },
        "distance": {"trip_distance": "trip_distance * 100"},
        "duration": {DROPOFF_TIME: f"{DROPOFF_TIME} + INTERVAL 20 HOUR"},
        "tip": {
            "tip_amount": "fare_amount * 8",
            "total_amount": "total_amount - tip_amount + fare_amount * 8",
        },
        "total": {"total_amount": "total_amount + 40"},
        "distance unreadable": {"trip_distance": "double('NaN')"},
        "distance zero": {"trip_distance": "0D"},
    }
    for vendor_id, overrides in enumerate(anomalies.values(), 100):
        anomalous_trips = normal_trips.withColumns(
            {name: expr(sql) for name, sql in overrides.items()}
        )
        silver = silver.union(anomalous_trips.withColumn("vendorid", lit(vendor_id)))
    scored = score_trips(silver).toPandas()

    assert scored[scored.vendorid < 100].unusual.mean() < 0.04
    for vendor_id, anomaly in enumerate(anomalies, 100):
        injected = scored[scored.vendorid == vendor_id]
        assert (injected.unusual & (injected.reason == anomaly.split()[0])).mean() > 0.9


def test_reversals_are_not_flagged_for_negative_amounts_alone(spark, city):
    scored = queries.score_unusual_trips(spark, city).toPandas()
    reversals = scored[scored.total_amount < 0]
    assert len(reversals) > 100 and reversals.unusual.mean() < 0.04


def test_every_trip_gets_a_finite_anomaly_score(spark, awkward):
    scored = queries.score_unusual_trips(spark, awkward)
    assert_same_rows(
        scored.select(*scored.columns[:9]),
        build_silver_view(spark, awkward).select(*scored.columns[:9]),
    )
    assert all(0 <= row.score < math.inf and row.reason for row in scored.collect())
    assert_plan_scales(scored)
