"""KPIs, reports and refresh jobs for a subscription-box shop, on Apache Spark."""

__version__ = "0.1.0"
