"""Baseline, forecasting and clustering models fitted to stored bars.

``volumes`` always refers to the output of :func:`tickwright.operators.bars.volume_series`.
"""
