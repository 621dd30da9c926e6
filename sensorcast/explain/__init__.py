"""Shapley attributions of forecasts, and the tables behind their plots."""
