"""DataFrame-to-DataFrame operators: features, data quality and the business reports."""
