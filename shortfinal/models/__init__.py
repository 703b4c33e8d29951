"""Models fitted on the approaches and states: predictions, forecasts, routes and anomalies."""
