"""DataFrame operators: bars, holdings, portfolio aggregates, reports and rendering."""
