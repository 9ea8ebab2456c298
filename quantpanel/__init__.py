"""quantpanel: equity research analytics as Spark DataFrame jobs.

Raw price feeds, statement pages and news listing pages become clean tables;
clean tables become valuation ratios, time-series features, training windows,
per-ticker forecasts and their evaluation.  Every job is a DataFrame plan over
the whole panel of tickers: series are keyed by ticker code and ordered by date
through window specifications, never by collecting them to the driver.
"""

__version__ = "0.1.0"
