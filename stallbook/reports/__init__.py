"""KPI views and dashboard reports."""
