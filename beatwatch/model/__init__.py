"""Incident models: severity classification and evaluation, forecasting and outlier detection."""
