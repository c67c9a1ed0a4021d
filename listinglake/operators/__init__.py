"""DataFrame -> DataFrame operators: cleaning, market aggregates, features,
valuation, reports, histories, data quality, statistics, sampling, crawl
planning and monitoring, and the title language model."""
