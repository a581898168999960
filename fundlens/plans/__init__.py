"""DataFrame-to-DataFrame jobs: ledger, prices, holdings, reports,
workforce, public filings, data checks and the pay-gap model."""
