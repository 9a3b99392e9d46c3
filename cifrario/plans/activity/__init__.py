"""Economic activity: the monthly estimator, industry and construction."""
