"""Fuel-model building blocks: encoding, scaling, metrics, regressors, registry."""
