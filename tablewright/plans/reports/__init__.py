"""Spreadsheet report jobs: vehicle statistics validated against lookup tables, and meat ledgers with multi-row headers."""

from tablewright.plans.reports import arrivals, ledgers, vehicles

JOBS = (
    vehicles.vehicle_master_refresh,
    vehicles.domestic_report_load,
    vehicles.vehicle_year_overview,
    vehicles.import_report_load,
    vehicles.report_column_types,
    arrivals.ingest_vehicle_sales,
    arrivals.ingest_report_quality,
    ledgers.stock_ledger_load,
    ledgers.shipment_ledger_load,
    ledgers.stock_order_lag_model,
)
