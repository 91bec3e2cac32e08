"""Model fitting, forecasting and optimization. Spark aggregates the data; only model parameters
are assumed to be small."""
