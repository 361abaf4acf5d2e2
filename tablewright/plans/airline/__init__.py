"""Airline revenue management: from ticket, booking and flight exports to booking curves and fare models."""

from tablewright.plans.airline import (
    fares,
    sales,
    seats,
    segments,
    staging,
    training,
    weather,
)

JOBS = (
    staging.ingest_airline_files,
    staging.split_airline_archive,
    seats.booking_curves,
    seats.flight_capacity_check,
    seats.ticket_booking_reconciliation,
    seats.shortest_sales_windows,
    sales.unmatched_ticket_audit,
    fares.list_fare_restoration,
    fares.fare_analysis_table,
    fares.fare_segment_cube,
    fares.fare_outliers,
    weather.fare_weather_features,
    training.snapshot_training_table,
    training.train_fare_model,
    training.score_booking_snapshots,
    training.fare_training_table,
    training.fare_data_report,
    training.fare_model_training,
    training.fare_batch_scoring,
    segments.fare_segment_experiments,
    segments.fare_flight_holdout,
    segments.fare_principal_components,
    segments.fare_clusters,
    segments.fare_cluster_elbow,
    segments.fare_cluster_regression,
)
