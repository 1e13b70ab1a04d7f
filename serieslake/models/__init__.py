"""Time series models for forecasting, risk scoring, clustering and factor analysis."""
