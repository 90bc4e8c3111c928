"""Forecasting and machine learning models for soil moisture."""
