"""Analysis of the price panel: indicators, risk, market indices, cross-sections and peers."""
