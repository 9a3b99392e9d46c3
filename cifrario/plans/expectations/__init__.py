"""Market analysts' forecasts of inflation and the exchange rate."""
