"""Models trained on traffic: abuse and bot scoring, clustering, forecasting, latency and route discovery."""
