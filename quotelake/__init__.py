"""quotelake: a Spark-native pipeline for stock and coin quote feeds.

Raw JSON quote messages are landed, validated and deduplicated into typed history
tables, from which dashboard datasets are kept current in batch or incrementally:
latest-price KPIs, volume-to-market-cap ratios, latest-day mean prices with absolute and
relative volatility, and daily candlesticks.
"""

__version__ = "0.1.0"
